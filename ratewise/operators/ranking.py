"""Ordering, positions and top-k with ties.

* ``top_k_with_ties`` keeps every row whose rank (1 + number of rows with a
  strictly better value) is at most k.  Spark plans ``rank() <= k`` with a
  per-partition group limit first, so only the candidates of each partition
  reach the final window.
* ``first_k`` is an ordered limit: each task keeps its k best rows.
* ``global_positions`` numbers all rows of a large table in a total order
  without funnelling them through one task: a range-partitioned sort, then per
  partition the row index plus the row count of all earlier partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, by: str, k: int, descending: bool = True,
                    rank_col: str = "rank") -> DataFrame:
    order = F.col(by).desc() if descending else F.col(by).asc()
    ranked = df.withColumn(rank_col, F.rank().over(Window.orderBy(order)).cast("int"))
    return ranked.where(F.col(rank_col) <= k)


def first_k(df: DataFrame, order: Sequence[Column], k: int, pos_col: str = "pos") -> DataFrame:
    """The first k rows in ``order`` with positions 1..k."""
    head = df.orderBy(*order).limit(k)
    return head.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def small_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos") -> DataFrame:
    """Positions over a table known to be small (e.g. one row per genre combination)."""
    return df.withColumn(pos_col, F.row_number().over(Window.orderBy(*order)).cast("int"))


def global_positions(df: DataFrame, order: Sequence[Column], pos_col: str = "pos",
                     persist=None) -> DataFrame:
    """Positions 1..n in a total order, computed in parallel.

    ``order`` must be a total order (end with a unique key) for the result to be
    deterministic.
    """
    ordered = (df.orderBy(*order)
               .withColumn("_part", F.spark_partition_id())
               .withColumn("_mono", F.monotonically_increasing_id()))
    ordered = persist(ordered) if persist else ordered.checkpoint(eager=True)
    # one small row per partition: the rows of all earlier ones
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ordered.groupBy("_part").count().select(
        "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    local = F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33)
    return (ordered.join(F.broadcast(offsets), "_part")
            .withColumn(pos_col, (F.col("_before") + local + 1).cast("long"))
            .drop("_part", "_mono", "_before"))
