"""Regularised additive effect models.

The model predicts ``mu + b_1[key_1] + ... + b_f[key_f]`` where the effects are
fitted once, in order, each on what the earlier ones leave:

    b_j[k] = sum over rows with key_j = k of (rating - mu - earlier effects) / (n + lambda)

NULL keys form their own group and match NULL when scoring.  Predictions are
not clipped, and a row whose key has no fitted effect gets a NULL prediction.

How it runs on Spark:

* A whole grid of penalties is fitted at once.  Each effect table stores one
  ``b`` value per penalty (an array), built from one ``sum`` per penalty in a
  single aggregate, so the fact table is scanned once per high-cardinality
  factor however long the grid is.
* High-cardinality factors (movie, user) are fitted by joining the fact table
  with the earlier effect tables and aggregating on the new key; adaptive
  execution splits the blockbuster movie's skewed join partition, and partial
  aggregation absorbs hot keys before each shuffle.
* Low-cardinality factors (genre combination, release year, rating year) are
  fitted on a cell table: one aggregate of residual sums over the combined
  trailing keys, whose size is bounded by the number of key combinations.  The
  sequential fit then runs on those cells only: the sum of residuals of a key
  equals the sum over its cells of (cell sum - cell count * earlier cell
  effects), so no further pass over the fact table is needed.
* Every effect table and the cell table are materialised (written once) before
  the next stage reads them, which keeps plans short, recovery after a lost
  executor cheap, and the tables' sizes known when rows are scored.
* One exception: millions of users times a grid of penalties are many times the
  ratings themselves.  Such a table is neither written nor shuffled.  Each use sums it
  up again, for the penalties it needs, from narrow rows dealt by user, and rows that
  are scored are brought to it.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The model's factors in fitting order: (effect name, key column).
DEFAULT_FACTORS = (("movie", "movieId"), ("user", "userId"),
                   ("genres", "genres"), ("year", "year_released"))
# Factors fitted on the bounded cell table rather than by row joins.
CELL_FACTORS = ("genres", "year", "rated_year", "movie_age")

# Effect tables of up to this many bytes are sent to every executor for scoring.
MOST_SENT = 128 << 20

# Rows in one partition of those that are dealt by key.
DEALT_ROWS = 1 << 20

Persist = Callable[[str, DataFrame], DataFrame]


def checkpoint_persist(name: str, df: DataFrame) -> DataFrame:
    """Default materialisation: a reliable checkpoint in the shared folder."""
    return df.checkpoint(eager=True)


def penalty_grid(start: float, stop: float, step: float) -> list[float]:
    """Inclusive grid start, start+step, ..., stop computed without drift."""
    n = int(round((stop - start) / step))
    return [round(start + i * step, 10) for i in range(n + 1)]


def _match_columns(df: DataFrame, key: str) -> list[Column]:
    """``key`` as two columns without NULLs, which are equal where the keys are, NULL or not."""
    return [F.coalesce(F.col(key), F.lit(0).cast(df.schema[key].dataType)).alias("_value"),
            F.isnull(key).alias("_null")]


def _b(name: str, k: int) -> Column:
    return F.col(f"b_{name}")[k]


@dataclass
class EffectModel:
    """Fitted effects: ``mu`` and one table per factor with columns key, n, b.

    Factors in ``sum_form`` also store ``s``, the residual sum, which is the
    same for every penalty; their effect at penalty l is s / (n + l).  Joins
    then carry two numbers per row instead of one value per penalty.
    """
    mu: float
    lambdas: list[float]
    factors: list[tuple[str, str]]
    tables: dict[str, DataFrame] = field(default_factory=dict)
    n_rows: int = 0
    sum_form: set = field(default_factory=set)
    sizes: dict[str, int] = field(default_factory=dict)  # keys per factor
    without_null: set = field(default_factory=set)  # factors fitted on rows that all have a key

    def b(self, name: str, k: int) -> Column:
        """The effect of factor ``name`` at penalty index k, on a row from ``attach``."""
        if name in self.sum_form:
            return F.col(f"s_{name}") / (F.col(f"n_{name}") + F.lit(self.lambdas[k]))
        return _b(name, k)

    def attached_columns(self, n_factors: int | None = None) -> list[str]:
        cols = []
        for name, _ in self.factors[: n_factors or len(self.factors)]:
            cols += [f"n_{name}", f"s_{name}"] if name in self.sum_form else [f"b_{name}"]
        return cols

    def effect(self, name: str, k: int = 0) -> DataFrame:
        """(key, n, b) for one factor at penalty index k."""
        key = dict(self.factors)[name]
        return self.tables[name].select(key, "n", F.col("b")[k].alias("b"))

    def at(self, lambdas: Sequence[float]) -> EffectModel:
        """The same model with only these of its penalties, in this order."""
        picked = [self.lambdas.index(lam) for lam in lambdas]
        tables = {name: table.withColumn("b", F.array(*[F.col("b")[k] for k in picked]))
                  for name, table in self.tables.items()}
        return replace(self, lambdas=[self.lambdas[k] for k in picked], tables=tables)

    def _bytes(self, name: str) -> int:
        """Generous size in memory of a factor's joined columns."""
        values = 2 if name in self.sum_form else len(self.lambdas)
        return self.sizes[name] * (128 + 8 * values)

    def attach(self, df: DataFrame, n_factors: int | None = None) -> DataFrame:
        """Left-join each factor's effects onto ``df`` (see ``attached_columns``).

        Tables of up to ``MOST_SENT`` bytes are sent to every executor, so no row is
        shuffled by genre or year, where a few values hold most rows; larger ones, the
        users' as a rule, are joined by a shuffle.  A single penalty's values are narrower
        than their keys and are joined before it, those of a grid after it.
        """
        out = df
        factors = self.factors[: n_factors or len(self.factors)]
        grid = len(self.lambdas) > 1
        for name, key in sorted(factors, key=lambda factor: (
                grid and self._bytes(factor[0]) <= MOST_SENT, self._bytes(factor[0]))):
            if name in self.sum_form:
                value = [F.col("n").alias(f"n_{name}"), F.col("s").alias(f"s_{name}")]
            else:
                value = [F.col("b").alias(f"b_{name}")]
            if "_value" in self.tables[name].columns:  # dealt by key already: only ``out`` is shuffled
                out = out.select("*", *_match_columns(out, key)).join(
                    self.tables[name].select("_value", "_null", *value), ["_value", "_null"], "left").drop("_value", "_null")
                continue
            table = self.tables[name].select(F.col(key).alias("_k"), *value)
            if self._bytes(name) <= MOST_SENT:
                table = F.broadcast(table)
            # plain equality leaves rows that are dealt by this key where they are
            same = out[key] == table["_k"] if name in self.without_null else out[key].eqNullSafe(table["_k"])
            out = out.join(table, same, "left").drop("_k")
        return out

    def prediction(self, n_factors: int, k: int) -> Column:
        expr = F.lit(self.mu)
        for name, _ in self.factors[:n_factors]:
            expr = expr + self.b(name, k)
        return expr

    def transform(self, df: DataFrame, n_factors: int | None = None, k: int = 0,
                  output: str = "pred") -> DataFrame:
        """``df`` plus the prediction at penalty index ``k`` (NULL for unseen keys)."""
        f = n_factors or len(self.factors)
        scored = self.attach(df, f)
        return scored.withColumn(output, self.prediction(f, k)).drop(*self.attached_columns(f))


def _array_of(cols: Sequence[Column]) -> Column:
    return F.array(*cols)


def fit_effects(train: DataFrame, lambdas: Sequence[float], factors=DEFAULT_FACTORS,
                label: str = "rating", persist: Persist = checkpoint_persist,
                mu: float | None = None, user_buckets: int | None = None) -> EffectModel:
    """Fit the sequential regularised effects for every penalty in ``lambdas``.

    ``user_buckets`` tells that ``train`` is stored in so many buckets by user, which are
    then summed up where they are.
    """
    lambdas = [float(x) for x in lambdas]
    factors = list(factors)
    L = len(lambdas)
    y = F.col(label)
    row_factors = [f for f in factors if f[0] not in CELL_FACTORS]
    cell_factors = [f for f in factors if f[0] in CELL_FACTORS]
    if factors != row_factors + cell_factors:
        raise ValueError("low-cardinality factors must come after movie and user factors")

    stats = train.agg(F.avg(label).alias("mu"), F.count("*").alias("n"),
                      *[F.approx_count_distinct(key).alias(f"keys_{name}") for name, key in row_factors],
                      *[F.count_if(F.isnull(key)).alias(f"nulls_{name}") for name, key in row_factors]).first()
    if mu is None:
        mu = stats["mu"]
    model = EffectModel(mu=mu, lambdas=lambdas, factors=factors, n_rows=stats["n"],
                        without_null={name for name, _ in row_factors if not stats[f"nulls_{name}"]})
    if mu is None:  # empty training table: nothing to fit
        return model

    fitted: list[tuple[str, str]] = []
    for name, key in row_factors:
        joined = model.attach(train.select(label, key, *[k for _, k in fitted]), len(fitted)) \
            if fitted else train.select(label, key)
        resid = [y - F.lit(mu) - sum((model.b(n, k) for n, _ in fitted), F.lit(0.0))
                 for k in range(L)]
        if not fitted:
            # residual is the same for every penalty: one sum suffices
            agg = joined.groupBy(key).agg(F.count("*").alias("n"), F.sum(resid[0]).alias("s"))
            table = agg.select(key, "n", "s", _array_of(
                [F.col("s") / (F.col("n") + F.lit(lam)) for lam in lambdas]).alias("b"))
            model.sum_form.add(name)
        else:
            model.sizes[name] = stats[f"keys_{name}"]
            dealt = L > 1 and model._bytes(name) > MOST_SENT
            groups = [key]
            if dealt:
                # no more tasks than needed: each sends on a sum per cell and penalty
                parts = user_buckets or max(stats["n"] // DEALT_ROWS, 2 * train.sparkSession.sparkContext.defaultParallelism)
                if name not in model.without_null:
                    groups = ["_value", "_null"]
                    joined = joined.select(label, *_match_columns(joined, key), *model.attached_columns(len(fitted)))
                joined = joined.repartition(parts, *groups)
            agg = joined.groupBy(*groups).agg(F.count("*").alias("n"),
                                              *[F.sum(r).alias(f"s{k}") for k, r in enumerate(resid)])
            effect = _array_of([F.col(f"s{k}") / (F.col("n") + F.lit(lam)) for k, lam in enumerate(lambdas)])
            if dealt:
                value = F.col(key) if groups == [key] else F.when(~F.col("_null"), F.col("_value")).alias(key)
                model.tables[name] = agg.select(value, "n", effect.alias("b"), *[g for g in groups if g != key])
                fitted.append((name, key))
                continue
            table = agg.select(key, "n", effect.alias("b"))
        model.tables[name] = persist(f"effect_{name}", table)
        model.sizes[name] = model.tables[name].count()
        fitted.append((name, key))

    if cell_factors:
        cell_keys = [k for _, k in cell_factors]
        joined = model.attach(train.select(label, *cell_keys, *[k for _, k in fitted]), len(fitted))
        resid = [y - F.lit(mu) - sum((model.b(n, k) for n, _ in fitted), F.lit(0.0))
                 for k in range(L)]
        cells = joined.groupBy(*cell_keys).agg(
            F.count("*").alias("n"), _array_of([F.sum(r) for r in resid]).alias("s"))
        cells = persist("effect_cells", cells)
        done: list[tuple[str, str]] = []
        for name, key in cell_factors:
            c = cells
            for prev, pkey in done:
                t = model.tables[prev].select(F.col(pkey).alias("_k"), F.col("b").alias(f"b_{prev}"))
                c = c.join(t, c[pkey].eqNullSafe(t["_k"]), "left").drop("_k")
            adj = [F.col("s")[k] - F.col("n") * sum((_b(p, k) for p, _ in done), F.lit(0.0))
                   for k in range(L)]
            agg = c.groupBy(key).agg(F.sum("n").alias("n"),
                                     *[F.sum(a).alias(f"s{k}") for k, a in enumerate(adj)])
            table = agg.select(key, F.col("n").cast("long").alias("n"), _array_of(
                [F.col(f"s{k}") / (F.col("n") + F.lit(lam)) for k, lam in enumerate(lambdas)])
                .alias("b"))
            model.tables[name] = persist(f"effect_{name}", table)
            model.sizes[name] = model.tables[name].count()
            done.append((name, key))
    return model


def rmse_by_penalty(model: EffectModel, test: DataFrame, label: str = "rating",
                    n_factors: Sequence[int] | None = None) -> DataFrame:
    """Test RMSE for every (number of factors, penalty): one pass over ``test``.

    Each scored row is expanded once per number of factors and grouped by it,
    so the aggregate holds one sum per penalty (not one per factor count and
    penalty), which keeps it small enough for generated code.  A prediction is
    NULL when any of its keys has no effect, and then the RMSE of that number
    of factors is NULL for every penalty.
    """
    counts = list(n_factors or range(1, len(model.factors) + 1))
    top = max(counts)
    keys = list(dict.fromkeys(k for _, k in model.factors[:top]))
    names = [n for n, _ in model.factors[:top]]
    scored = model.attach(test.select(label, *keys), top)
    f = F.col("n_factors")
    expanded = scored.select(label, *model.attached_columns(top),
                             F.explode(F.array(*[F.lit(c) for c in counts])).alias("n_factors"))

    def pred(k: int) -> Column:
        expr = F.lit(model.mu) + model.b(names[0], k)
        for j, n in enumerate(names[1:], start=2):
            expr = expr + F.when(f >= j, model.b(n, k)).otherwise(F.lit(0.0))
        return expr

    y = F.col(label)
    aggs = [F.count("*").alias("rows"), F.count_if(pred(0).isNull()).alias("nulls")]
    for k in range(len(model.lambdas)):
        err = y - pred(k)
        aggs.append(F.sum(err * err).alias(f"se_{k}"))
    # without test rows every count of factors still has its penalties, with no score
    grid = test.sparkSession.createDataFrame([(c,) for c in counts], "n_factors int")
    totals = grid.join(expanded.groupBy("n_factors").agg(*aggs), "n_factors", "left")
    per_lambda = F.array(*[F.struct(F.lit(lam).cast("double").alias("lambda"),
                                    F.col(f"se_{k}").alias("se"))
                           for k, lam in enumerate(model.lambdas)])
    return totals.select("n_factors", "rows", "nulls", F.inline(per_lambda)).select(
        F.col("n_factors").cast("int"), "lambda",
        F.when((F.col("nulls") == 0) & (F.col("rows") > 0),
               F.sqrt(F.col("se") / F.col("rows"))).cast("double").alias("rmse"))


def rmse_expr(label: str = "rating", pred: str = "pred") -> Column:
    """Aggregate: sqrt(mean((label - pred)^2)), NULL if any prediction is NULL or no rows."""
    err = F.col(label) - F.col(pred)
    return F.when((F.count_if(F.col(pred).isNull()) == 0) & (F.count("*") > 0),
                  F.sqrt(F.avg(err * err)))
