"""Low-rank factorisation of the residuals of the additive effect model.

The four effects explain the average level of users, movies, genres and years;
what is left is the user-movie interaction.  Spark ML's alternating least
squares factorises those residuals in blocks spread over the cluster (no
user x movie matrix is formed).  ALS needs 32-bit ids: when the ids exceed that
range, users and movies are first given dense positions by a parallel global
sort, so any ids will do.

``tuned_predictions`` chooses the number of factors and their penalty by the error on
ratings held out from training, and predicts test ratings that took no part in it.
"""

from __future__ import annotations

from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .effects import EffectModel, Persist, fit_effects, rmse_by_penalty
from .ranking import global_positions
from .sampling import holdout

# What the search tries: penalties of the effects, and ranks and penalties of the factors.
LAMBDAS = (0.5, 1.0, 2.0, 5.0, 10.0)
RANKS = (4, 8)
FACTOR_PENALTIES = (0.02, 0.05)

TEST_SHARE = "0.2"

INT_MAX = 2 ** 31 - 1


def _dense_ids(df: DataFrame, key: str, persist) -> DataFrame:
    ids = df.select(key).distinct()
    return global_positions(ids, [F.col(key).asc()], pos_col=f"{key}_ix", persist=persist) \
        .withColumn(f"{key}_ix", F.col(f"{key}_ix").cast("int"))


def _id_maps(train: DataFrame, persist):
    """(users, movies) id -> 32-bit index tables, or None when ids already fit."""
    r = train.agg(F.min("userId").alias("u0"), F.max("userId").alias("u1"),
                  F.min("movieId").alias("m0"), F.max("movieId").alias("m1")).first()
    if all(v is not None and 0 <= v <= INT_MAX for v in r):
        return None
    return _dense_ids(train, "userId", persist), _dense_ids(train, "movieId", persist)


def _indexed(df: DataFrame, maps, how: str) -> DataFrame:
    if maps is None:  # ids already fit ALS's 32-bit indices
        return (df.withColumn("userId_ix", F.col("userId").cast("int"))
                .withColumn("movieId_ix", F.col("movieId").cast("int")))
    users, movies = maps
    return df.join(users, "userId", how).join(movies, "movieId", how)


def _factors(rows: DataFrame, rank: int, reg: float, max_iter: int, seed: int):
    """Factors of what ``base`` leaves of the ratings."""
    als = ALS(userCol="userId_ix", itemCol="movieId_ix", ratingCol="resid", rank=rank,
              regParam=reg, maxIter=max_iter, seed=seed, coldStartStrategy="nan",
              nonnegative=False, implicitPrefs=False)
    return als.fit(rows.select("userId_ix", "movieId_ix", (F.col("rating") - F.col("base")).alias("resid")))


def _corrected(fitted, rows: DataFrame) -> DataFrame:
    """Adds ``pred``: the base prediction plus the factors' part, if both ids are known."""
    scored = fitted.transform(rows.fillna(-1, subset=["userId_ix", "movieId_ix"]))
    return scored.withColumn("pred", F.col("base") + F.when(F.isnan("prediction"), F.lit(0.0))
                             .otherwise(F.col("prediction")))


def tuned_predictions(table: DataFrame, persist: Persist, max_iter: int = 8, seed: int = 1) -> DataFrame:
    """Test ratings with their prediction by the effects alone (``base``) and with factors (``pred``).

    A fifth of ``table`` is the test set.  A fifth of the rest judges every setting; the
    best one is then refitted on all of the rest.
    """
    split = persist("split", holdout(table, seed, TEST_SHARE, "test", "train", cold_start="drop"))
    train, test = (split.where(F.col("split") == part).select(table.columns) for part in ("train", "test"))
    inner = persist("inner_split", holdout(train, seed + 1, TEST_SHARE, "judge", "fit", cold_start="drop"))
    fit, judge = (inner.where(F.col("split") == part).select(table.columns) for part in ("fit", "judge"))

    effects = fit_effects(fit, LAMBDAS, persist=lambda name, df: persist(f"inner_{name}", df))
    curve = rmse_by_penalty(effects, judge, n_factors=[len(effects.factors)])
    lam = curve.orderBy(F.col("rmse").asc_nulls_last(), "lambda").first()["lambda"]
    maps = _id_maps(train, lambda df: persist(f"positions_of_{df.columns[0]}", df))
    tuned = effects.at([lam])
    rows = [persist(f"residuals_{name}", _indexed(tuned.transform(part, output="base"), maps, "inner"))
            for name, part in (("fit", fit), ("judge", judge))]

    def judged(setting: tuple[int, float]) -> float:
        error = F.col("rating") - F.col("pred")
        found = _corrected(_factors(rows[0], *setting, max_iter, seed), rows[1]).agg(F.avg(error * error)).first()[0]
        return float("inf") if found is None else found

    best = min(((rank, reg) for rank in RANKS for reg in FACTOR_PENALTIES), key=judged)
    final = fit_effects(train, [lam], persist=lambda name, df: persist(f"final_{name}", df))
    factors = _factors(_indexed(final.transform(train, output="base"), maps, "inner"), *best, max_iter, seed)
    return _corrected(factors, _indexed(final.transform(test, output="base"), maps, "inner")).select(
        "userId", "movieId", "rating", "base", F.col("pred").cast("double"))


def residual_factorisation(train: DataFrame, test: DataFrame, model: EffectModel,
                           lam_index: int = 0, rank: int = 10, reg: float = 1.0,
                           max_iter: int = 5, seed: int = 1, persist=None) -> DataFrame:
    """Test RMSE of the four effects alone and with factorised residuals.

    Returns rows (method, rank, reg, rmse, n).  The default penalty is strong:
    most users have only a few ratings, and lightly penalised factors fit their
    noise (on the bundled data reg 0.1 raises the test RMSE from 0.822 to
    0.871, while reg 1.0 leaves it unchanged).
    """
    persist = persist or (lambda df: df.checkpoint(eager=True))
    maps = _id_maps(train, persist)
    fit_rows = _indexed(model.transform(train, k=lam_index, output="base"), maps, "inner")
    scored = _indexed(model.transform(test, k=lam_index, output="base"), maps, "left")
    with_factors = _corrected(_factors(fit_rows, rank, reg, max_iter, seed), scored)
    err0 = F.col("rating") - F.col("base")
    err1 = F.col("rating") - F.col("pred")
    stats = with_factors.agg(
        F.count("*").alias("n"),
        F.when(F.count_if(F.col("base").isNull()) == 0, F.sqrt(F.avg(err0 * err0))).alias("r0"),
        F.when(F.count_if(F.col("base").isNull()) == 0, F.sqrt(F.avg(err1 * err1))).alias("r1"))
    return stats.select(F.inline(F.array(
        F.struct(F.lit("four effects").alias("method"), F.lit(0).alias("rank"),
                 F.lit(0.0).alias("reg"), F.col("r0").alias("rmse"), F.col("n").alias("n")),
        F.struct(F.lit("four effects + residual factors").alias("method"), F.lit(rank).alias("rank"),
                 F.lit(reg).alias("reg"), F.col("r1").alias("rmse"), F.col("n").alias("n")))))
