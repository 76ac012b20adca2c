"""Hold-out jobs: strata, the seeded draw, the two splits, their sizes and samples.

The validation split (seed 1, 10%) returns cold-start rows to main; the tuning
split of main (seed 755, 20%) discards them.  Both splits are materialised by
the pipeline and written partitioned by their label column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import reshape, sampling
from . import reference_sql as R
from .context import TABLE_COLUMNS, VALIDATION_P, pipeline_for

SAMPLE_SIZE, SAMPLE_SEED = 100, 1


def rating_strata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartile strata of the clean ratings with sizes and draw sizes (p = 0.1)."""
    return sampling.rating_strata(pipeline_for(spark, data_dir).clean_ratings(), "rating",
                                  VALIDATION_P)


def stratified_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every rating-table row with its stratum and whether the seed-1 draw takes it."""
    return pipeline_for(spark, data_dir).outer_split().select("userId", "movieId", "stratum",
                                                              "drawn")


def validation_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rating table rows labelled main or validation (written as a table)."""
    return pipeline_for(spark, data_dir).outer_split().select(*TABLE_COLUMNS, "split")


def train_test_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main rows labelled train or test; drawn cold-start rows are left out."""
    inner = pipeline_for(spark, data_dir).inner_split()
    return inner.where(F.col("split") != "discarded").select(*TABLE_COLUMNS, "split")


def holdout_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows in, drawn, kept, moved and remaining for both hold-outs."""
    p = pipeline_for(spark, data_dir)

    def sizes(split: DataFrame, name: str, held: str, rest: str) -> DataFrame:
        return split.agg(
            F.lit(name).alias("holdout"),
            F.count("*").alias("input"),
            F.count_if(F.col("drawn")).alias("drawn"),
            F.count_if(F.col("split") == held).alias("kept"),
            (F.count_if(F.col("drawn")) - F.count_if(F.col("split") == held)).alias("moved"),
            F.count_if(F.col("split") == rest).alias("remaining"))
    return (sizes(p.outer_split(), "validation", "validation", "main")
            .unionByName(sizes(p.inner_split(), "test", "test", "train")))


def cold_start_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drawn rows whose user or movie is unseen: returned (validation) or discarded (test)."""
    p = pipeline_for(spark, data_dir)
    cols = ["userId", "movieId", "rating", "unseen_user", "unseen_movie"]
    outer = (p.outer_split().where(F.col("drawn") & (F.col("split") == "main"))
             .select(F.lit("validation").alias("holdout"), *cols))
    inner = (p.inner_split().where(F.col("split") == "discarded")
             .select(F.lit("test").alias("holdout"), *cols))
    return outer.unionByName(inner)


def sample_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 distinct users of main with the smallest digest of seed:userId."""
    return sampling.sample_keys(pipeline_for(spark, data_dir).main(), "userId",
                                SAMPLE_SIZE, SAMPLE_SEED)


def incidence_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rated-or-not grid for 100 sampled users x 100 movies those users rated."""
    main = pipeline_for(spark, data_dir).main()
    users = sampling.sample_keys(main, "userId", SAMPLE_SIZE, SAMPLE_SEED)
    rated_by_sample = main.join(users.select("userId"), "userId", "left_semi")
    movies = sampling.sample_keys(rated_by_sample, "movieId", SAMPLE_SIZE, SAMPLE_SEED)
    return reshape.incidence_grid(main, users, movies)


# ------------------------------------------------------------------ reference SQL

_BASE = R.with_ctes(R.PIPELINE_CTES)

RATING_STRATA_SQL = R.with_ctes(R.CLEAN_RATINGS_CTE, R.CLEAN_MOVIES_CTE, R.RATING_TABLE_CTE,
                                R.OUTER_SPLIT_CTES) + """
SELECT stratum, min(rating) AS lo, max(rating) AS hi, count(*) AS n,
       CAST(ceil(count(*) * 0.1) AS BIGINT) AS n_drawn
FROM outer_strat GROUP BY stratum"""

STRATIFIED_SPLIT_SQL = _BASE + "SELECT userId, movieId, stratum, drawn FROM outer_split"

VALIDATION_HOLDOUT_SQL = _BASE + f"SELECT {R.TABLE_COLS}, split FROM outer_split"

TRAIN_TEST_HOLDOUT_SQL = _BASE + \
    f"SELECT {R.TABLE_COLS}, split FROM inner_split WHERE split <> 'discarded'"

HOLDOUT_COUNTS_SQL = _BASE + """
SELECT 'validation' AS holdout, count(*) AS input, count(*) FILTER (WHERE drawn) AS drawn,
       count(*) FILTER (WHERE split = 'validation') AS kept,
       count(*) FILTER (WHERE drawn AND split = 'main') AS moved,
       count(*) FILTER (WHERE split = 'main') AS remaining
FROM outer_split
UNION ALL
SELECT 'test', count(*), count(*) FILTER (WHERE drawn), count(*) FILTER (WHERE split = 'test'),
       count(*) FILTER (WHERE split = 'discarded'), count(*) FILTER (WHERE split = 'train')
FROM inner_split"""

COLD_START_ROWS_SQL = _BASE + """
SELECT 'validation' AS holdout, userId, movieId, rating, unseen_user, unseen_movie
FROM outer_split WHERE drawn AND split = 'main'
UNION ALL
SELECT 'test', userId, movieId, rating, unseen_user, unseen_movie
FROM inner_split WHERE split = 'discarded'"""

SAMPLE_USERS_SQL = _BASE + """
SELECT CAST(row_number() OVER (ORDER BY d, userId) AS INTEGER) AS pos, userId FROM (
  SELECT userId, md5('1:' || CAST(userId AS VARCHAR)) AS d FROM (SELECT DISTINCT userId FROM main))
QUALIFY pos <= 100"""

INCIDENCE_SAMPLE_SQL = _BASE + """,
su AS (
  SELECT userId FROM (SELECT DISTINCT userId FROM main)
  ORDER BY md5('1:' || CAST(userId AS VARCHAR)), userId LIMIT 100),
sm AS (
  SELECT movieId FROM (SELECT DISTINCT movieId FROM main WHERE userId IN (SELECT userId FROM su))
  ORDER BY md5('1:' || CAST(movieId AS VARCHAR)), movieId LIMIT 100)
SELECT sm.movieId, su.userId,
       EXISTS (SELECT 1 FROM main m WHERE m.movieId = sm.movieId AND m.userId = su.userId) AS rated
FROM sm CROSS JOIN su"""
