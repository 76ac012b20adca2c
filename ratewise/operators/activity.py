"""Active users over rolling periods, answered from one small summary per day.

A summary holds a day's number of ratings and a sketch of its users.  Sketches of any
days combine into the sketch of all their users, each counted once, so no period needs
the ratings again.  A rolling period would still combine hundreds of sketches per day;
instead the calendar is cut into blocks as long as the period.  Every period then is the
end of one block and the start of the next, and the running unions of a block, forwards and
backwards, hold all of these: two sketches are combined per day, whatever the length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.columns import floor_divide
from .cleaning import valid_ratings

# Base-2 logarithm of a sketch's registers: a standard error of about 0.8%.
SKETCH_BITS = 14


def daily_summaries(ratings: DataFrame) -> DataFrame:
    """day (UTC, from 1970-01-01), n and users (a sketch) of the valid ratings, exact repeats counted once."""
    rows = valid_ratings(ratings).select("userId", "movieId", "rating", "timestamp").distinct()
    return rows.groupBy(floor_divide(F.col("timestamp"), 86400).alias("day")).agg(
        F.count("*").alias("n"), F.hll_sketch_agg("userId", SKETCH_BITS).alias("users"))


def rolling_users(summaries: DataFrame, days: int) -> DataFrame:
    """day and users_<days>: different users in the calendar days that end with each listed day."""
    first = F.col("day") - (days - 1)
    # the first day of a period may have no ratings: it takes part without users
    marked = summaries.select("day", "users").unionByName(
        summaries.select(first.alias("day"), F.lit(None).cast("binary").alias("users")))
    block = marked.withColumn("block", floor_divide(F.col("day"), days))

    def running(order: Column) -> Column:
        frame = Window.partitionBy("block").orderBy(order).rangeBetween(Window.unboundedPreceding, Window.currentRow)
        return F.when(F.count("users").over(frame) > 0, F.hll_union_agg("users").over(frame))

    unions = block.select("day", "users", running(F.col("day").asc()).alias("so_far"),
                          running(F.col("day").desc()).alias("onwards"))
    starts = unions.where("users IS NULL").select((F.col("day") + (days - 1)).alias("day"), "onwards")
    both = unions.where("users IS NOT NULL").select("day", "so_far").join(starts, "day")
    union = F.coalesce(F.hll_union("so_far", "onwards"), "so_far")
    return both.select("day", F.hll_sketch_estimate(union).alias(f"users_{days}"))


def active_users(summaries: DataFrame, periods: tuple[int, ...] = (1, 30, 365)) -> DataFrame:
    """day, n and users_<period> for every period, from stored summaries alone."""
    out = summaries.select("day", "n")
    for days in periods:
        out = out.join(rolling_users(summaries, days), "day")
    return out
