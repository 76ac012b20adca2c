"""Helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import work_root

# A word is a run of anything but the ASCII blanks: space, tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"

# Rows of one group are numbered in this many slices (a power of two), so that a
# group holding a third of a table is still spread over many tasks.
SLICE_BITS = 10


def fresh_folder(spark: SparkSession, name: str) -> str:
    """A new folder name under the shared work folder; nothing else uses it."""
    return f"{work_root(spark)}/llm/{name}-{uuid.uuid4().hex}"


def stored(rows: DataFrame, name: str) -> DataFrame:
    """Write ``rows`` once to the shared folder and read them back.

    This cuts the lineage with files every executor can see, and gives the
    optimiser measured sizes, so it broadcasts a table only when it is small.
    """
    path = fresh_folder(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def tidied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same batches; after each, memory that Arrow keeps for later goes back to the system.

    A worker process outlives its task, and what it keeps would add up with the next job's needs.
    """
    for batch in batches:
        yield batch
        del batch
        pa.default_memory_pool().release_unused()


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def group_key(column: Column) -> Column:
    """A non-null text key for a nullable column; keeps code-point order, null last."""
    text = column.cast("string")
    return F.when(text.isNull(), F.lit("1")).otherwise(F.concat(F.lit("0"), text))


def leading_bits(spot: str) -> Column:
    """Slice number of a row ordered by a 64-bit hash."""
    return F.shiftright(F.col(spot), 64 - SLICE_BITS)


def add_starts(rows: DataFrame, group: str, cut: Column, order: list[str], size: str | Column,
               start: str) -> DataFrame:
    """Lay the rows of each group end to end and add where each one starts.

    ``start`` is the sum of ``size`` over the earlier rows of the group.  ``cut``
    numbers the slices of a group and must not fall as ``order`` rises: slices are
    summed first, then rows within their slice, so no task holds a whole group.
    ``rows`` is read twice; pass a stored table.
    """
    size = F.col(size) if isinstance(size, str) else size
    sliced = rows.withColumn("_slice", cut).withColumn("_size", size.cast("long"))
    totals = sliced.groupBy(group, "_slice").agg(F.sum("_size").alias("_total"))
    earlier = Window.partitionBy(group).orderBy("_slice").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select(group, "_slice",
                            F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(group, "_slice").orderBy(*order).rowsBetween(
        Window.unboundedPreceding, -1)
    return (sliced.withColumn("_within", F.coalesce(F.sum("_size").over(within), F.lit(0)))
            .join(offsets, [group, "_slice"])
            .withColumn(start, F.col("_before") + F.col("_within"))
            .drop("_slice", "_size", "_before", "_within"))
