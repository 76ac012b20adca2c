"""Structured Streaming versions of the rating-line ingest and per-movie counts.

Both jobs read raw lines from a folder (or file pattern) as a file stream, so
new files are picked up as they land, and both keep their progress in a
checkpoint folder under the shared work root: after a stop, a restart resumes
from the last committed batch.

* Ingest writes parsed rows and quarantined lines with Spark's file sink, which
  commits each batch exactly once through its metadata log; readers of the sink
  folder see only committed files.  Two queries share the source, one per sink.
* Counts keep running (count, sum) per movie in the state store and emit the
  changed movies of each batch (update mode).  ``foreachBatch`` appends them to a
  folder of the batch's own; a batch replayed after a failure appends identical
  rows, so readers take, per movie, the row of the latest batch and duplicates are
  harmless.  Every ``BATCHES_PER_SNAPSHOT`` batches the current counts are written as a
  snapshot: readers take the newest one and the few batches after it, so their
  work grows with the number of movies, not with the life of the stream.
* A model's error is kept per calendar month, so a row counts in its own month however
  late it arrives.  There are few months: each batch writes all of them, and readers
  take the newest batch.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.columns import calendar_month, calendar_year, is_valid_rating
from ..operators.effects import EffectModel
from ..sources.lines import RATING_COLUMNS, rejected_rows, tag_rating_lines, valid_rows
from ..sources.tables import LINES_SCHEMA, RATINGS_SCHEMA
from ..store import VersionLog, _hadoop_path

BATCHES_PER_SNAPSHOT = 16

COUNTS_SCHEMA = "movieId long, n long, total double"

ERRORS_SCHEMA = "year long, month int, n long, n_unseen long, squares double, errors double"


def line_stream(spark: SparkSession, folder: str, file_glob: str = "*.parquet",
                files_per_batch: int | None = None) -> DataFrame:
    """Parquet files of raw lines landing in ``folder`` whose names match ``file_glob``."""
    reader = spark.readStream.schema(LINES_SCHEMA).option("pathGlobFilter", file_glob)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_ingest_stream(spark: SparkSession, folder: str, file_glob: str, out_dir: str,
                      available_now: bool = True) -> tuple[str, str]:
    """Parse lines continuously into ``<out>/ratings`` and ``<out>/quarantine``.

    With ``available_now`` the queries process everything present and stop;
    otherwise they keep running and the caller manages them.
    """
    tagged = tag_rating_lines(line_stream(spark, folder, file_glob))
    outputs = {"ratings": valid_rows(tagged, RATING_COLUMNS),
               "quarantine": rejected_rows(tagged)}
    queries = []
    for name, df in outputs.items():
        writer = (df.writeStream.format("parquet")
                  .option("path", f"{out_dir}/{name}")
                  .option("checkpointLocation", f"{out_dir}/_progress/{name}")
                  .outputMode("append"))
        writer = writer.trigger(availableNow=True) if available_now else writer
        queries.append(writer.start())
    if available_now:
        for q in queries:
            q.awaitTermination()
    return f"{out_dir}/ratings", f"{out_dir}/quarantine"


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.schema(RATINGS_SCHEMA).parquet(table_dir)


def run_count_stream(spark: SparkSession, folder: str, file_glob: str, out_dir: str,
                     available_now: bool = True):
    """Running count and rating sum per movie over parsed half-star ratings."""
    parsed = valid_rows(tag_rating_lines(line_stream(spark, folder, file_glob)), RATING_COLUMNS)
    counted = (parsed.where(is_valid_rating("rating"))
               .groupBy("movieId")
               .agg(F.count("*").alias("n"), F.sum("rating").alias("total")))
    changes_dir = f"{out_dir}/batches"

    def append_changes(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{changes_dir}/{batch_id:09d}")
        if batch_id % BATCHES_PER_SNAPSHOT == BATCHES_PER_SNAPSHOT - 1:
            write_snapshot(batch.sparkSession, changes_dir, batch_id)

    writer = (counted.writeStream.outputMode("update")
              .option("checkpointLocation", f"{out_dir}/_progress/counts")
              .foreachBatch(append_changes))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return changes_dir


def write_snapshot(spark: SparkSession, changes_dir: str, batch_id: int) -> None:
    """Store the counts after batch ``batch_id``, unless a replay of that batch finds them stored."""
    log = VersionLog(spark, f"{changes_dir}-snapshots")
    if batch_id not in log.versions():
        folder = f"{changes_dir}-snapshots/counts-{uuid.uuid4().hex}"
        latest_counts(spark, changes_dir).write.parquet(folder)
        log.append({"folder": folder}, batch_id)


def latest_counts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """(movieId, n, total): each movie's row from its latest batch."""
    fs, home = _hadoop_path(spark, changes_dir)
    batches = sorted(s.getPath().getName() for s in fs.listStatus(home)) if fs.exists(home) else []
    newest = VersionLog(spark, f"{changes_dir}-snapshots").newest()
    parts = [(-1, newest[1]["folder"])] if newest else []
    parts += [(int(b), f"{changes_dir}/{b}") for b in batches if newest is None or int(b) > newest[0]]
    changes = spark.createDataFrame([], f"{COUNTS_SCHEMA}, batch_id long")
    for batch_id, path in parts:
        changes = changes.unionByName(spark.read.schema(COUNTS_SCHEMA).parquet(path)
                                      .withColumn("batch_id", F.lit(batch_id).cast("long")))
    # a movie has one row per batch (a replayed batch repeats it exactly), so the two
    # max_by picks come from the same row; fixed-width buffers keep this a hash aggregate
    return changes.groupBy("movieId").agg(
        F.max_by("n", "batch_id").alias("n"), F.max_by("total", "batch_id").alias("total"))


def read_counts(spark: SparkSession, changes_dir: str) -> DataFrame:
    """Current (movieId, n, mean_rating)."""
    return latest_counts(spark, changes_dir).select(
        "movieId", "n", (F.col("total") / F.col("n")).alias("mean_rating"))


def run_error_stream(spark: SparkSession, folder: str, file_glob: str, out_dir: str, model: EffectModel,
                     catalogue: DataFrame, available_now: bool = True, files_per_batch: int | None = None) -> str:
    """Score parsed half-star ratings with ``model`` and sum up its errors per calendar month."""
    parsed = valid_rows(tag_rating_lines(line_stream(spark, folder, file_glob, files_per_batch)), RATING_COLUMNS)
    rated = parsed.where(is_valid_rating("rating")).join(
        catalogue.select("movieId", "genres", "year_released"), "movieId", "left")
    error = F.col("pred") - F.col("rating")
    summed = (model.transform(rated)
              .groupBy(calendar_year("timestamp").cast("long").alias("year"), calendar_month("timestamp").alias("month"))
              .agg(F.count("*").alias("n"), F.count_if(F.col("pred").isNull()).alias("n_unseen"),
                   F.sum(error * error).alias("squares"), F.sum(error).alias("errors")))
    months_dir = f"{out_dir}/months"

    def write_months(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").parquet(f"{months_dir}/{batch_id:09d}")  # a replay repeats the same months

    writer = (summed.writeStream.outputMode("complete")
              .option("checkpointLocation", f"{out_dir}/_progress/months")
              .foreachBatch(write_months))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return months_dir


def read_errors(spark: SparkSession, months_dir: str) -> DataFrame:
    """(year, month, n, n_unseen, rmse, mean_error) after the newest complete batch."""
    fs, home = _hadoop_path(spark, months_dir)
    batches = sorted(s.getPath().getName() for s in fs.listStatus(home)) if fs.exists(home) else []
    done = [b for b in batches if fs.exists(_hadoop_path(spark, f"{months_dir}/{b}/_SUCCESS")[1])]
    rows = (spark.read.schema(ERRORS_SCHEMA).parquet(f"{months_dir}/{done[-1]}") if done
            else spark.createDataFrame([], ERRORS_SCHEMA))
    scored = F.nullif(F.col("n") - F.col("n_unseen"), F.lit(0))
    return rows.dropDuplicates(["year", "month"]).select(
        "year", "month", "n", "n_unseen", F.sqrt(F.col("squares") / scored).alias("rmse"),
        (F.col("errors") / scored).alias("mean_error"))
