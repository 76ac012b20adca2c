"""Stratified, seeded hold-outs and key samples.

The draw is exact and reproducible: within each stratum rows are ordered by the
MD5 digest of ``seed:userId:movieId`` and the first ``ceil(n * p)`` are drawn.
Ordering a whole stratum in one window would put a quarter of the data into one
task, so instead the digest cutoff of each stratum is located by histogram
refinement on digest prefixes: one aggregate counts rows per (stratum, 3 hex
digits), at most 4 x 4096 small rows a task, whose running sums (a window over that
small table) pick the bucket holding the cutoff; only one row per stratum
reaches the driver.  A large bucket is refined with the next digits until only
a few thousand rows remain, and those are fetched and sorted.  Labelling is then a map-only comparison against literal
cutoffs, independent of partitioning and row order.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import ceil_times, draw_digest
from ..functions.quantiles import exact_quantiles

PREFIX_CHARS = 3
FETCH_LIMIT = 10000

# Up to this many movies (some 50 MB) are sent to every executor.
MOST_SENT = 1 << 20


@dataclass(frozen=True)
class Strata:
    """Quartile breaks of a label: q0 = minimum, q1..q3 interpolated quartiles."""
    breaks: tuple

    def stratum(self, label: Column) -> Column:
        """Number of k in 1..3 with label > q[k] and q[k] > q[k-1]."""
        q = self.breaks
        expr = F.lit(0)
        for k in (1, 2, 3):
            if q[k] is not None and q[k - 1] is not None and q[k] > q[k - 1]:
                expr = expr + F.when(label > F.lit(q[k]), 1).otherwise(0)
        return expr.cast("int")


def quartile_strata(df: DataFrame, label: str = "rating") -> Strata:
    """Strata breaks from the exact minimum and interpolated quartiles of ``label``."""
    qs = exact_quantiles(df, label, [0.0, 0.25, 0.5, 0.75])
    return Strata(tuple(qs[f] for f in (0.0, 0.25, 0.5, 0.75)))


def rating_strata(df: DataFrame, label: str = "rating", p=0.1) -> DataFrame:
    """One row per non-empty stratum: bounds, size and draw size ceil(n * p)."""
    strata = quartile_strata(df, label)
    return (df.where(F.col(label).isNotNull())
            .groupBy(strata.stratum(F.col(label)).alias("stratum"))
            .agg(F.min(label).alias("lo"), F.max(label).alias("hi"), F.count("*").alias("n"))
            .withColumn("n_drawn", ceil_times(F.col("n"), p)))


def _boundaries(hist: DataFrame, want: Column) -> list:
    """Per stratum, the bucket holding the ``want``-th row and the rank inside it.

    ``hist`` has (stratum, prefix, count); the running count per stratum is a
    window over this small table, so only one row per stratum is collected.
    """
    running = Window.partitionBy("stratum").orderBy("prefix") \
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    h = (hist.withColumn("total", F.sum("count").over(Window.partitionBy("stratum")))
         .withColumn("want", want)
         .withColumn("cum", F.sum("count").over(running)))
    before = F.col("cum") - F.col("count")
    return (h.where((before < F.col("want")) & (F.col("want") <= F.col("cum")))
            .select("stratum", "prefix", "count", (F.col("want") - before).alias("rank"))
            .collect())


def _digest_cutoffs(keyed: DataFrame, p) -> dict[int, str]:
    """Digest of the ceil(n*p)-th smallest row of each stratum (n = stratum size).

    ``keyed`` has columns ``stratum`` and ``digest`` (32 hex characters).
    Strata that draw nothing are absent from the result.
    """
    width = PREFIX_CHARS
    hist = keyed.groupBy("stratum", F.substring("digest", 1, width).alias("prefix")).count()
    pending = {r["stratum"]: (r["prefix"], r["rank"], r["count"])
               for r in _boundaries(hist, ceil_times(F.col("total"), p))}
    cutoffs: dict[int, str] = {}
    while pending:
        fetch = {s: v for s, v in pending.items() if v[2] <= FETCH_LIMIT or len(v[0]) >= 32}
        refine = {s: v for s, v in pending.items() if s not in fetch}
        if fetch:
            cond = F.lit(False)
            for s, (prefix, _, _) in fetch.items():
                cond = cond | ((F.col("stratum") == s) & F.col("digest").startswith(prefix))
            by_stratum: dict[int, list] = {}
            for r in keyed.where(cond).select("stratum", "digest").collect():  # small buckets
                by_stratum.setdefault(r["stratum"], []).append(r["digest"])
            for s, (_, rank, _) in fetch.items():
                cutoffs[s] = sorted(by_stratum[s])[rank - 1]
        pending = {}
        if refine:
            width += PREFIX_CHARS
            cond = F.lit(False)
            want = F.lit(None).cast("long")
            for s, (prefix, rank, _) in refine.items():
                cond = cond | ((F.col("stratum") == s) & F.col("digest").startswith(prefix))
                want = F.when(F.col("stratum") == s, F.lit(rank)).otherwise(want)
            hist = (keyed.where(cond)
                    .groupBy("stratum", F.substring("digest", 1, width).alias("prefix")).count())
            pending = {r["stratum"]: (r["prefix"], r["rank"], r["count"])
                       for r in _boundaries(hist, want)}
    return cutoffs


def stratified_draw(df: DataFrame, seed: int, p, label: str = "rating",
                    keys=("userId", "movieId"), strata: Strata | None = None) -> DataFrame:
    """Add ``stratum`` and ``drawn``: the first ceil(n*p) rows of each stratum by digest."""
    strata = strata or quartile_strata(df, label)
    keyed = df.withColumn("stratum", strata.stratum(F.col(label))) \
              .withColumn("digest", draw_digest(seed, *keys))
    cutoffs = _digest_cutoffs(keyed.select("stratum", "digest"), p)
    cutoff = F.lit(None).cast("string")
    for s, c in cutoffs.items():
        cutoff = F.when(F.col("stratum") == s, F.lit(c)).otherwise(cutoff)
    drawn = F.coalesce(F.col("digest") <= cutoff, F.lit(False))
    return keyed.withColumn("drawn", drawn).drop("digest")


def holdout(df: DataFrame, seed: int, p, held_label: str, rest_label: str,
            cold_start: str, label: str = "rating", user: str = "userId",
            movie: str = "movieId") -> DataFrame:
    """Label every row of ``df`` for a hold-out whose users and movies are all known.

    A drawn row is held out (``held_label``) when its movie and its user each
    occur in some undrawn row.  Other drawn rows ("cold start") either return to
    the rest (``cold_start='return'``) or are marked 'discarded' (``'drop'``).
    Adds ``stratum``, ``drawn``, ``unseen_user``, ``unseen_movie`` and ``split``.

    The known-key sets are de-duplicated map-side before their shuffle, and only
    the drawn rows (a fraction p) are joined against them; undrawn rows pass
    straight through a union.  Known movies are sent to the drawn rows unless there are
    more than ``MOST_SENT``, so rows stored in buckets by user are not shuffled at all.
    """
    if cold_start not in ("return", "drop"):
        raise ValueError("cold_start must be 'return' or 'drop'")
    labelled = stratified_draw(df, seed, p, label=label, keys=(user, movie))
    undrawn = labelled.where(~F.col("drawn"))
    drawn = labelled.where(F.col("drawn"))
    known_movies = undrawn.select(movie).distinct().withColumn("_m", F.lit(True))
    if df.agg(F.approx_count_distinct(movie)).first()[0] <= MOST_SENT:
        known_movies = F.broadcast(known_movies)
    known_users = undrawn.select(user).distinct().withColumn("_u", F.lit(True))
    checked = (drawn.join(known_movies, movie, "left").join(known_users, user, "left")
               .withColumn("unseen_movie", F.col("_m").isNull())
               .withColumn("unseen_user", F.col("_u").isNull())
               .drop("_m", "_u"))
    cold = F.col("unseen_movie") | F.col("unseen_user")
    moved = F.lit(rest_label) if cold_start == "return" else F.lit("discarded")
    checked = checked.withColumn("split", F.when(cold, moved).otherwise(F.lit(held_label)))
    rest = (undrawn.withColumn("unseen_movie", F.lit(None).cast("boolean"))
            .withColumn("unseen_user", F.lit(None).cast("boolean"))
            .withColumn("split", F.lit(rest_label)))
    return rest.unionByName(checked.select(*rest.columns))


def sample_keys(df: DataFrame, key: str, k: int, seed: int) -> DataFrame:
    """The k distinct keys with the smallest digest of ``seed:key`` (ties by key).

    A top-k by (digest, key): each task keeps its own k best rows before the
    single final merge, so no task sees more than k rows per input partition.
    """
    keys = df.select(key).distinct().withColumn("_d", draw_digest(seed, key))
    picked = keys.orderBy("_d", key).limit(k)
    return picked.select(
        F.row_number().over(Window.orderBy("_d", key)).cast("int").alias("pos"), key)
