"""Readers for the rating log and the movie catalogue.

All readers declare their schema, so no job pays for schema inference and a
file with an unexpected layout fails at the scan instead of deep in a plan.
Parquet scans keep predicate and column pushdown: callers select and filter
the returned DataFrame and Catalyst pushes both into the reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

RATINGS_SCHEMA = T.StructType([
    T.StructField("userId", T.LongType()),
    T.StructField("movieId", T.LongType()),
    T.StructField("rating", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

MOVIES_SCHEMA = T.StructType([
    T.StructField("movieId", T.LongType()),
    T.StructField("title", T.StringType()),
    T.StructField("genres", T.StringType()),
])

LINES_SCHEMA = T.StructType([T.StructField("line", T.StringType())])


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "ratings"))


def read_panel_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ratings of a panel whose members rate many movies each."""
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_path(data_dir, "panel_ratings"))


def read_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(MOVIES_SCHEMA).parquet(table_path(data_dir, "movies"))


def read_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "rating_lines"))


def read_movie_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.schema(LINES_SCHEMA).parquet(table_path(data_dir, "movie_lines"))


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw ``::`` text files (one record per line) as a ``line`` column."""
    return spark.read.text(path).withColumnRenamed("value", "line")
