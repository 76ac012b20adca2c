"""Descriptive statistics of a rating table.

All of these are grouped aggregates: Spark combines them map-side, so the
blockbuster movie or a very active user costs no more than any other key, and
only one row per group crosses the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import calendar_year
from ..functions.quantiles import multi_quantiles
from .ranking import global_positions, small_positions, top_k_with_ties

NUMERIC_TYPES = ("bigint", "int", "double", "float", "smallint", "tinyint", "decimal")


def column_summary(df: DataFrame) -> DataFrame:
    """Per column: rows, NULLs, and for numbers min, quartiles, mean and max.

    Quartiles are exact and interpolated at position 1 + f(n-1).
    """
    numeric = [c for c, t in df.dtypes if t.split("(")[0] in NUMERIC_TYPES]
    aggs = [F.count("*").alias("n")]
    for c, _ in df.dtypes:
        aggs.append(F.count_if(F.col(c).isNull()).alias(f"{c}__nulls"))
        if c in numeric:
            x = F.col(c).cast("double")
            aggs += [F.min(x).alias(f"{c}__min"), F.max(x).alias(f"{c}__max"),
                     F.avg(x).alias(f"{c}__mean")]
    base = df.agg(*aggs)
    quart = multi_quantiles(df, numeric, [0.25, 0.5, 0.75])
    rows = []
    for c, _ in df.dtypes:
        def stat(name):
            return F.col(f"{c}__{name}") if c in numeric else F.lit(None).cast("double")

        def q(f):
            v = quart.get(c, {}).get(f)
            return F.lit(v).cast("double")
        rows.append(F.struct(
            F.lit(c).alias("column"), F.col("n").cast("long").alias("n"),
            F.col(f"{c}__nulls").cast("long").alias("nulls"),
            stat("min").alias("min"), q(0.25).alias("q1"), q(0.5).alias("median"),
            stat("mean").alias("mean"), q(0.75).alias("q3"), stat("max").alias("max")))
    return base.select(F.inline(F.array(*rows)))


def count_by(df: DataFrame, *keys: str, name: str = "n") -> DataFrame:
    return df.groupBy(*keys).agg(F.count("*").alias(name))


def distinct_counts(df: DataFrame) -> DataFrame:
    """Exact distinct users, movies and genre combinations; NULL counts as a value."""
    return df.agg(
        F.count_distinct(F.struct("userId")).alias("n_users"),
        F.count_distinct(F.struct("movieId")).alias("n_movies"),
        F.count_distinct(F.struct("genres")).alias("n_genres"))


def matrix_density(df: DataFrame) -> DataFrame:
    counts = df.agg(F.count("*").alias("n_ratings"),
                    F.count_distinct("userId").alias("n_users"),
                    F.count_distinct("movieId").alias("n_movies"))
    cells = (F.col("n_users").cast("long") * F.col("n_movies").cast("long"))
    return counts.select(
        "n_ratings", "n_users", "n_movies", cells.alias("cells"),
        F.when(cells > 0, F.col("n_ratings") / cells).cast("double").alias("density"))


def genre_popularity(df: DataFrame) -> DataFrame:
    counts = count_by(df, "genres")
    return small_positions(counts, [F.col("n").desc(), F.col("genres").asc_nulls_last()])


def genre_rating_interval(df: DataFrame, min_n: int = 100000) -> DataFrame:
    stats = (df.groupBy("genres")
             .agg(F.count("*").alias("n"), F.avg("rating").alias("avg"),
                  (F.stddev_samp("rating") / F.sqrt(F.count("*"))).alias("se"))
             .where(F.col("n") >= min_n)
             .withColumn("se", F.when(F.col("n") > 1, F.col("se")))
             .withColumn("lo", F.col("avg") - 2 * F.col("se"))
             .withColumn("hi", F.col("avg") + 2 * F.col("se")))
    return small_positions(stats, [F.col("avg").asc(), F.col("genres").asc_nulls_last()])


def most_rated_movies(df: DataFrame, persist=None) -> DataFrame:
    counts = count_by(df, "movieId", "title")
    ranked = global_positions(counts, [F.col("n").desc(), F.col("movieId").asc()], persist=persist)
    return ranked.withColumn("pos", F.col("pos").cast("int"))


def ratings_per_year(df: DataFrame, since: int = 1993, as_of_year: int = 2018) -> DataFrame:
    """Per movie released since ``since``: count, years to ``as_of_year``, mean, rate."""
    # title and year are fixed per movie in the rating table, so they join the
    # grouping key: a hash aggregate, where min(title) would sort every row
    per_movie = (df.where(F.col("year_released").isNotNull() & (F.col("year_released") >= since))
                 .groupBy("movieId", "title", F.col("year_released").alias("year"))
                 .agg(F.count("*").alias("n"), F.avg("rating").alias("rating")))
    years = (F.lit(as_of_year) - F.col("year")).cast("int")
    return per_movie.select(
        "movieId", "title", "n", years.alias("years"), "rating",
        F.when(years > 0, F.col("n") / years).cast("double").alias("rate"))


def top_by_yearly_rate(per_year: DataFrame, k: int = 25) -> DataFrame:
    return top_k_with_ties(per_year.where(F.col("rate").isNotNull()), "rate", k)


def mean_by_release_year(df: DataFrame) -> DataFrame:
    return df.groupBy("year_released").agg(F.count("*").alias("n"), F.avg("rating").alias("rating"))


def mean_by_user(df: DataFrame, min_ratings: int = 0, min_users: int = 100) -> DataFrame:
    """Users' mean ratings; empty unless at least ``min_users`` users qualify."""
    per_user = (df.groupBy("userId").agg(F.count("*").alias("n"), F.avg("rating").alias("mean"))
                .where(F.col("n") >= min_ratings))
    per_user = per_user.checkpoint(eager=True)
    return per_user if per_user.count() >= min_users else per_user.limit(0)


def ratings_by_rated_year(df: DataFrame) -> DataFrame:
    half = F.col("rating") != F.floor(F.col("rating"))
    return (df.groupBy(calendar_year("timestamp").alias("year_rated"))
            .agg(F.count("*").alias("n"), F.avg("rating").alias("mean_rating"),
                 F.avg(half.cast("double")).alias("half_star_share")))


def approx_quantiles(df: DataFrame, columns=("rating", "timestamp"),
                     fractions=(0.25, 0.5, 0.75), accuracy: int = 10000) -> DataFrame:
    """Greenwald-Khanna sketch per column: rank error at most N / accuracy."""
    fr = list(fractions)
    q = df.agg(*[F.percentile_approx(F.col(c).cast("double"), fr, accuracy).alias(c)
                 for c in columns])
    rows = [F.struct(F.lit(c).alias("column"), F.lit(f).alias("fraction"),
                     F.col(c)[i].cast("double").alias("value"))
            for c in columns for i, f in enumerate(fr)]
    return q.select(F.inline(F.array(*rows)))


def approx_distinct_counts(df: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimates with a relative standard error of ``rsd``; a few kilobytes of state per task at any scale."""
    return df.agg(F.approx_count_distinct("userId", rsd).alias("n_users"),
                  F.approx_count_distinct("movieId", rsd).alias("n_movies"))


def movie_profile(main: DataFrame, per_year: DataFrame, movie_effects: DataFrame) -> DataFrame:
    """One row per movie: catalogue fields, activity, yearly rate and effect."""
    # catalogue fields are fixed per movie in the rating table: grouping by them
    # keeps the aggregate a hash aggregate (a string min would sort every row)
    stats = main.groupBy("movieId", "title", "genres", "year_released").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"))
    return (stats.join(per_year.select("movieId", "rate"), "movieId", "left")
            .join(movie_effects.select("movieId", F.col("b").alias("b_i")), "movieId", "left"))


def user_profile(main: DataFrame, user_effects: DataFrame) -> DataFrame:
    stats = main.groupBy("userId").agg(
        F.count("*").alias("n"), F.avg("rating").alias("mean_rating"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"),
        F.count_if(F.col("rating") >= 4).alias("n_movies_liked"))
    return stats.join(user_effects.select("userId", F.col("b").alias("b_u")), "userId", "left")
