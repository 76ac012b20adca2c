"""Continuous jobs over the rating lines read as a stream.

Outputs and progress live in a folder under the shared work root that is keyed
by the source, so running a job again resumes where it stopped: files already
committed are not read again and no row is written twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.tables import table_path
from ..store import digest, is_folder
from ..streaming import ingest
from .context import pipeline_for
from .prepare import INGEST_RATING_LINES_SQL


def watched_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str, str]:
    """Folder to watch, names of its files, and the folder for outputs and progress.

    A table stored as a folder is watched as it is: each new part file is a new
    batch, and progress belongs to the folder's path.  A single file is a finished
    table, so its progress belongs to that state of the file.
    """
    p = pipeline_for(spark, data_dir)
    path = table_path(p.data_dir, "rating_lines")
    if is_folder(spark, path):
        return path, "*", f"{p.store.root}/streams/{name}-{digest(path)}"
    folder, _, file = path.rpartition("/")
    return folder, file, f"{p.store.root}/streams/{name}-{digest(p.fingerprint('rating_lines'))}"


def stream_ingest_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the ingest stream over everything available and return the ratings table."""
    folder, files, out = watched_source(spark, data_dir, "ingest_rating_lines")
    ratings_dir, _ = ingest.run_ingest_stream(spark, folder, files, out)
    return ingest.read_ingested(spark, ratings_dir)


def stream_movie_rating_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the counting stream over everything available and return current counts."""
    folder, files, out = watched_source(spark, data_dir, "running_counts")
    return ingest.read_counts(spark, ingest.run_count_stream(spark, folder, files, out))


# ------------------------------------------------------------------ reference SQL

STREAM_INGEST_RATING_LINES_SQL = INGEST_RATING_LINES_SQL

STREAM_MOVIE_RATING_COUNTS_SQL = "WITH parsed AS (" + INGEST_RATING_LINES_SQL + """)
SELECT movieId, count(*) AS n, avg(rating) AS mean_rating FROM parsed
WHERE rating IN (0.5, 1.0, 1.5, 2.0, 2.5, 3.0, 3.5, 4.0, 4.5, 5.0)
GROUP BY movieId"""
