"""Equal-width histograms centred on multiples of the bin width.

With ``bins`` bins over values x: w = (max - min) / (bins - 1), or 0.1 when all
values are equal; a value falls in bin b = ceil(x / w - 0.5), so bins are
right-closed and centred on b * w.  Every bin from the minimum's to the
maximum's is returned, empty ones with n = 0.

Cost: one aggregate for min and max, one for the counts (at most ``bins + 1``
groups after map-side combining), and a join with the generated bin range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def histogram(values: DataFrame, column: str, bins: int = 30, log10: bool = False) -> DataFrame:
    x = F.log10(F.col(column)) if log10 else F.col(column).cast("double")
    pts = values.select(x.alias("x")).where(F.col("x").isNotNull())
    lo_hi = pts.agg(F.min("x").alias("lo"), F.max("x").alias("hi")).first()
    spark: SparkSession = values.sparkSession
    if lo_hi["lo"] is None:
        return spark.createDataFrame([], "bin BIGINT, center DOUBLE, n BIGINT")
    lo, hi = lo_hi["lo"], lo_hi["hi"]
    width = (hi - lo) / (bins - 1) if hi > lo else 0.1
    bin_of = F.ceil(F.col("x") / F.lit(width) - F.lit(0.5)).cast("long")
    counts = pts.groupBy(bin_of.alias("bin")).agg(F.count("*").alias("n"))
    first = pts.sparkSession.range(1).select(
        F.ceil(F.lit(lo) / F.lit(width) - F.lit(0.5)).cast("long").alias("a"),
        F.ceil(F.lit(hi) / F.lit(width) - F.lit(0.5)).cast("long").alias("b")).first()
    grid = spark.range(first["a"], first["b"] + 1).withColumnRenamed("id", "bin")
    return (grid.join(counts, "bin", "left")
            .select("bin", (F.col("bin") * F.lit(width)).alias("center"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))
