"""Exploration jobs over main (and train / clean ratings where stated).

Counts, distinct counts, shapes, popularity rankings, rating distributions,
per-year activity, histograms, trend curves and a user-by-title pivot.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import histogram as H
from ..operators import profiling as P
from ..operators import activity, reshape, smoothing
from ..operators.ranking import first_k, top_k_with_ties
from . import reference_sql as R
from .context import TABLE_COLUMNS, pipeline_for

# Default parameters of the jobs.
TOP_MOVIES_K = 5
TOP_RATINGS_K = 5
TOP_RATE_K = 25
SINCE_YEAR, AS_OF_YEAR = 1993, 2018
GENRE_MIN_N = 100000
PIVOT_USERS = list(range(1, 11))
FIRST_ROWS_K = 6
MEAN_BY_USER_MIN_RATINGS = 0


def _main(spark, data_dir) -> DataFrame:
    return pipeline_for(spark, data_dir).main()


def column_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.column_summary(_main(spark, data_dir).select(*TABLE_COLUMNS))


def ratings_per_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.count_by(_main(spark, data_dir), "movieId")


def ratings_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.count_by(_main(spark, data_dir), "userId")


def distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.distinct_counts(_main(spark, data_dir))


def matrix_density(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.matrix_density(_main(spark, data_dir))


def distinct_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _main(spark, data_dir).select("movieId", "title").distinct()


def genre_popularity(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.genre_popularity(_main(spark, data_dir))


def genre_rating_interval(spark: SparkSession, data_dir: str, min_n: int = GENRE_MIN_N) -> DataFrame:
    return P.genre_rating_interval(_main(spark, data_dir), min_n)


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.most_rated_movies(_main(spark, data_dir))


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.count_by(_main(spark, data_dir), "rating")


def top_movies_with_ties(spark: SparkSession, data_dir: str, k: int = TOP_MOVIES_K) -> DataFrame:
    return top_k_with_ties(P.count_by(_main(spark, data_dir), "movieId"), "n", k)


def top_rating_values(spark: SparkSession, data_dir: str, k: int = TOP_RATINGS_K) -> DataFrame:
    return top_k_with_ties(P.count_by(_main(spark, data_dir), "rating"), "n", k)


def ratings_per_year(spark: SparkSession, data_dir: str, since: int = SINCE_YEAR,
                     as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return P.ratings_per_year(_main(spark, data_dir), since, as_of_year)


def top_by_yearly_rate(spark: SparkSession, data_dir: str, k: int = TOP_RATE_K,
                       since: int = SINCE_YEAR, as_of_year: int = AS_OF_YEAR) -> DataFrame:
    return P.top_by_yearly_rate(ratings_per_year(spark, data_dir, since, as_of_year), k)


def mean_by_release_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.mean_by_release_year(_main(spark, data_dir))


def mean_by_user(spark: SparkSession, data_dir: str, min_ratings: int = MEAN_BY_USER_MIN_RATINGS) -> DataFrame:
    return P.mean_by_user(pipeline_for(spark, data_dir).train(), min_ratings)


def ratings_by_rated_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.ratings_by_rated_year(pipeline_for(spark, data_dir).clean_ratings())


def approx_rating_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_quantiles(pipeline_for(spark, data_dir).clean_ratings())


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return P.approx_distinct_counts(pipeline_for(spark, data_dir).clean_ratings())


def first_rows(spark: SparkSession, data_dir: str, k: int = FIRST_ROWS_K) -> DataFrame:
    rows = first_k(_main(spark, data_dir), [F.col("userId"), F.col("movieId")], k)
    return rows.select("pos", *TABLE_COLUMNS)


def table_shape(spark: SparkSession, data_dir: str) -> DataFrame:
    main = _main(spark, data_dir)
    return main.agg(F.count("*").alias("n_rows"),
                    F.lit(len(TABLE_COLUMNS)).cast("int").alias("n_columns"))


def movie_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.histogram(ratings_per_movie(spark, data_dir), "n", bins=30, log10=True)


def user_activity_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.histogram(ratings_per_user(spark, data_dir), "n", bins=30, log10=True)


def user_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return H.histogram(mean_by_user(spark, data_dir), "mean", bins=30)


def release_year_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Loess curve (span 0.75, degree 2) of mean rating by release year, 80 grid points."""
    points = mean_by_release_year(spark, data_dir).where(F.col("year_released").isNotNull())
    # one point per release year, aggregated from the whole table: written once
    # (a checkpoint in the shared folder) before the bandwidth passes read it
    return smoothing.loess(points, "year_released", "rating",
                           persist=lambda df: df.checkpoint(eager=True))


def release_year_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """The curve of ``release_year_trend`` with its standard error and 95% band."""
    points = mean_by_release_year(spark, data_dir).where(F.col("year_released").isNotNull())
    return smoothing.loess_band(points, "year_released", "rating",
                                persist=lambda df: df.checkpoint(eager=True))


def popularity_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised spline curve and 95% band of mean rating against ratings per year."""
    points = ratings_per_year(spark, data_dir).where(F.col("rate").isNotNull())
    return smoothing.spline_smooth(points, "rate", "rating")


def active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Different users per day, month and year, as rolling numbers from one stored summary a day."""
    p = pipeline_for(spark, data_dir)
    return activity.active_users(p.store.materialise(
        "daily_users", p.fingerprint("ratings"), lambda: activity.daily_summaries(p.ratings())))


def user_movie_pivot(spark: SparkSession, data_dir: str, users: Sequence[int] = PIVOT_USERS,
                     k: int = TOP_MOVIES_K) -> DataFrame:
    """Cells of listed users x top movies; the wide layout is written as a table."""
    p = pipeline_for(spark, data_dir)
    main = p.main()
    top = top_movies_with_ties(spark, data_dir, k)
    cells = reshape.pivot_cells(main, top, p.clean_movies(), list(users))
    key = [p.fingerprint("ratings", "movies"), list(users), k]
    p.store.materialise("user_movie_pivot_wide", key, lambda: reshape.pivot_wide(cells))
    return cells


# ------------------------------------------------------------------ reference SQL

_BASE = R.with_ctes(R.PIPELINE_CTES)


def _long_summary() -> str:
    parts = []
    for c in ["userId", "movieId", "rating", "timestamp", "title", "genres", "year_released"]:
        q = f'"{c}"'
        if c in ("title", "genres"):
            stats = ("NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, NULL::DOUBLE, "
                     "NULL::DOUBLE")
        else:
            stats = (f"min({q})::DOUBLE, quantile_cont({q}, 0.25)::DOUBLE, "
                     f"quantile_cont({q}, 0.5)::DOUBLE, avg({q})::DOUBLE, "
                     f"quantile_cont({q}, 0.75)::DOUBLE, max({q})::DOUBLE")
        parts.append(f"SELECT '{c}' AS \"column\", count(*) AS n, count(*) - count({q}) AS nulls, "
                     f"{stats} FROM main")
    return "\nUNION ALL ".join(parts)


COLUMN_SUMMARY_SQL = _BASE + "SELECT * FROM (" + _long_summary() + \
    ") t(\"column\", n, nulls, min, q1, median, mean, q3, max)"

RATINGS_PER_MOVIE_SQL = _BASE + "SELECT movieId, count(*) AS n FROM main GROUP BY movieId"

RATINGS_PER_USER_SQL = _BASE + "SELECT userId, count(*) AS n FROM main GROUP BY userId"

DISTINCT_COUNTS_SQL = _BASE + """
SELECT count(DISTINCT userId) AS n_users, count(DISTINCT movieId) AS n_movies,
       count(DISTINCT genres) + max(CASE WHEN genres IS NULL THEN 1 ELSE 0 END) AS n_genres
FROM main"""

MATRIX_DENSITY_SQL = _BASE + """
SELECT n_ratings, n_users, n_movies, n_users * n_movies AS cells,
       CASE WHEN n_users * n_movies > 0 THEN n_ratings / (n_users * n_movies) END AS density
FROM (SELECT count(*) AS n_ratings, count(DISTINCT userId) AS n_users,
             count(DISTINCT movieId) AS n_movies FROM main)"""

DISTINCT_TITLES_SQL = _BASE + "SELECT DISTINCT movieId, title FROM main"

GENRE_POPULARITY_SQL = _BASE + """
SELECT genres, n, CAST(row_number() OVER (ORDER BY n DESC, genres ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT genres, count(*) AS n FROM main GROUP BY genres)"""

GENRE_RATING_INTERVAL_SQL = _BASE + f"""
SELECT genres, n, avg, se, avg - 2 * se AS lo, avg + 2 * se AS hi,
       CAST(row_number() OVER (ORDER BY avg ASC, genres ASC NULLS LAST) AS INTEGER) AS pos
FROM (SELECT genres, count(*) AS n, avg(rating) AS avg,
             CASE WHEN count(*) > 1 THEN stddev_samp(rating) / sqrt(count(*)) END AS se
      FROM main GROUP BY genres HAVING count(*) >= {GENRE_MIN_N})"""

MOST_RATED_MOVIES_SQL = _BASE + """
SELECT movieId, title, n, row_number() OVER (ORDER BY n DESC, movieId ASC) AS pos
FROM (SELECT movieId, title, count(*) AS n FROM main GROUP BY movieId, title)"""

RATING_DISTRIBUTION_SQL = _BASE + "SELECT rating, count(*) AS n FROM main GROUP BY rating"

TOP_MOVIES_WITH_TIES_SQL = _BASE + f"""
SELECT movieId, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT movieId, count(*) AS n FROM main GROUP BY movieId)
QUALIFY rank <= {TOP_MOVIES_K}"""

TOP_RATING_VALUES_SQL = _BASE + f"""
SELECT rating, n, CAST(rank() OVER (ORDER BY n DESC) AS INTEGER) AS rank
FROM (SELECT rating, count(*) AS n FROM main GROUP BY rating)
QUALIFY rank <= {TOP_RATINGS_K}"""

_PER_YEAR = f"""
per_year AS (
  SELECT movieId, title, n, years, rating,
         CASE WHEN years > 0 THEN n / years END AS rate
  FROM (SELECT movieId, min(title) AS title, count(*) AS n,
               CAST({AS_OF_YEAR} - min(year_released) AS INTEGER) AS years,
               avg(rating) AS rating
        FROM main WHERE year_released >= {SINCE_YEAR} GROUP BY movieId))"""

RATINGS_PER_YEAR_SQL = _BASE + "," + _PER_YEAR + "\nSELECT * FROM per_year"

TOP_BY_YEARLY_RATE_SQL = _BASE + "," + _PER_YEAR + f"""
SELECT *, CAST(rank() OVER (ORDER BY rate DESC) AS INTEGER) AS rank
FROM per_year WHERE rate IS NOT NULL QUALIFY rank <= {TOP_RATE_K}"""

MEAN_BY_RELEASE_YEAR_SQL = _BASE + \
    "SELECT year_released, count(*) AS n, avg(rating) AS rating FROM main GROUP BY year_released"

_MEAN_BY_USER = f"""
per_user_mean AS (
  SELECT userId, count(*) AS n, avg(rating) AS mean FROM train GROUP BY userId
  HAVING count(*) >= {MEAN_BY_USER_MIN_RATINGS}),
mean_by_user AS (
  SELECT * FROM per_user_mean WHERE (SELECT count(*) FROM per_user_mean) >= 100)"""

MEAN_BY_USER_SQL = _BASE + "," + _MEAN_BY_USER + "\nSELECT * FROM mean_by_user"

RATINGS_BY_RATED_YEAR_SQL = R.with_ctes(R.CLEAN_RATINGS_CTE) + """
SELECT CAST(year(make_timestamp(CAST("timestamp" AS BIGINT) * 1000000)) AS INTEGER) AS year_rated,
       count(*) AS n, avg(rating) AS mean_rating,
       avg(CASE WHEN rating <> floor(rating) THEN 1.0 ELSE 0.0 END) AS half_star_share
FROM clean_ratings GROUP BY 1"""

FIRST_ROWS_SQL = _BASE + f"""
SELECT CAST(row_number() OVER (ORDER BY userId, movieId) AS INTEGER) AS pos, {R.TABLE_COLS}
FROM main QUALIFY pos <= {FIRST_ROWS_K}"""

TABLE_SHAPE_SQL = _BASE + "SELECT count(*) AS n_rows, 7 AS n_columns FROM main"


def _histogram_sql(values: str, x: str, bins: int) -> str:
    return f"""
hv AS (SELECT {x} AS x FROM {values} WHERE {x} IS NOT NULL),
hw AS (SELECT CASE WHEN max(x) > min(x) THEN (max(x) - min(x)) / {bins - 1} ELSE 0.1 END AS w,
              min(x) AS lo, max(x) AS hi FROM hv),
hb AS (SELECT CAST(ceil(x / w - 0.5) AS BIGINT) AS bin FROM hv, hw),
hr AS (SELECT CAST(ceil(lo / w - 0.5) AS BIGINT) AS a, CAST(ceil(hi / w - 0.5) AS BIGINT) AS b,
              w FROM hw)
SELECT g.bin, g.bin * hr.w AS center, count(hb.bin) AS n
FROM (SELECT unnest(range(a, b + 1)) AS bin FROM hr) g CROSS JOIN hr
LEFT JOIN hb ON hb.bin = g.bin
GROUP BY g.bin, hr.w"""


MOVIE_ACTIVITY_HISTOGRAM_SQL = _BASE + """,
per_movie AS (SELECT movieId, count(*) AS n FROM main GROUP BY movieId),""" + \
    _histogram_sql("per_movie", "log10(n)", 30)

USER_ACTIVITY_HISTOGRAM_SQL = _BASE + """,
per_user AS (SELECT userId, count(*) AS n FROM main GROUP BY userId),""" + \
    _histogram_sql("per_user", "log10(n)", 30)

USER_MEAN_HISTOGRAM_SQL = _BASE + "," + _MEAN_BY_USER + "," + \
    _histogram_sql("mean_by_user", "mean", 30)
