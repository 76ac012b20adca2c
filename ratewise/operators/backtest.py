"""How well the effect model predicts each year from the years before it.

One model per cut-off year would read all ratings once per year and factor.  Here
every effect table has one array slot per year instead: slot k holds the effect fitted
on the ratings of the first k years, so a single pass per factor fits all models, and
one more pass scores every rating with the slot of its own year.  The number of passes
does not depend on the number of years.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import calendar_year
from .effects import MOST_SENT, Persist, checkpoint_persist

SCHEMA = "year long, n_train long, n_scored long, n_unseen long, rmse double, rmse_mean double"


def _slots(years: int, value) -> Column:
    """An array of ``value(k)`` for the slots 0 to ``years - 1``."""
    return F.array(*(value(k) for k in range(years)))


def yearly_backtest(table: DataFrame, lam: float, persist: Persist = checkpoint_persist) -> DataFrame:
    """year, n_train, n_scored, n_unseen, rmse, rmse_mean: one row per calendar year with ratings.

    Scored are the ratings whose user and movie both occur in earlier years; ``rmse_mean``
    is the error of predicting the earlier years' mean.
    """
    spark = table.sparkSession
    dated = table.withColumn("year", calendar_year("timestamp").cast("long")).where(F.col("year").isNotNull())
    totals = sorted(dated.groupBy("year").agg(F.count("*"), F.sum("rating")).collect())  # one row per year
    years = len(totals)
    if not years:
        return spark.createDataFrame([], SCHEMA)
    before, means, n, total = [], [], 0, 0.0
    for _, rows, stars in totals:
        before.append(n)
        means.append(total / n if n else None)
        n, total = n + rows, total + stars

    slot = (F.array_position(F.lit([y for y, _, _ in totals]), F.col("year")) - 1).cast("int")
    rows = dated.select("userId", "movieId", "genres", "year_released", "rating", slot.alias("slot"))

    def mean(k: int) -> Column:
        return F.lit(means[k]).cast("double")

    def earlier(k: int, value: Column) -> Column:
        return F.sum(F.when(F.col("slot") < k, value))

    def shrunk(total: Column, n: Column) -> Column:  # NULL where the key has no earlier rating
        return F.when(n > 0, total / (n + F.lit(lam)))

    # a movie's ratings are first summed by year, which absorbs the most rated ones
    by_year = rows.groupBy("movieId", "slot").agg(F.count("*").alias("n"), F.sum("rating").alias("s"))
    movies = persist("backtest_movies", by_year.groupBy("movieId").agg(_slots(years, lambda k: shrunk(
        earlier(k, F.col("s") - F.col("n") * mean(k)), earlier(k, F.col("n")))).alias("b_movie")))
    # sent to the ratings, which then stay where they are and are not shuffled with their arrays
    sent = movies.count() * (64 + 8 * years) <= MOST_SENT
    with_movies = rows.join(F.broadcast(movies) if sent else movies, "movieId")

    def residual(k: int, *effects: str) -> Column:
        left = F.col("rating") - mean(k)
        for effect in effects:
            left = left - F.col(effect)[k]
        return left

    users = persist("backtest_users", with_movies.groupBy("userId").agg(_slots(years, lambda k: shrunk(
        earlier(k, residual(k, "b_movie")), earlier(k, F.lit(1)))).alias("b_user")))
    with_users = with_movies.join(users, "userId")

    # genre combinations and release years are few: one table of sums serves both
    cells = persist("backtest_cells", with_users.groupBy("genres", "year_released").agg(_slots(years, lambda k: F.struct(
        earlier(k, F.lit(1)).alias("n"), earlier(k, residual(k, "b_movie", "b_user")).alias("s"))).alias("sums"))
        .select("genres", "year_released", F.posexplode("sums").alias("slot", "sums"))
        .select("genres", "year_released", "slot", "sums.n", "sums.s").where("n > 0"))
    genres = cells.groupBy("genres", "slot").agg(shrunk(F.sum("s"), F.sum("n")).alias("b_genres"))
    genres = persist("backtest_genres", genres.select(F.col("genres").alias("g"), F.col("slot").alias("g_slot"), "b_genres"))
    rest = cells.join(genres, F.col("genres").eqNullSafe(F.col("g")) & (F.col("slot") == F.col("g_slot")))
    released = persist("backtest_released", rest.groupBy(F.col("year_released").alias("y"), F.col("slot").alias("y_slot")).agg(
        shrunk(F.sum(F.col("s") - F.col("n") * F.col("b_genres")), F.sum("n")).alias("b_year")))

    own = F.col("slot") + 1
    scored = (with_users.select("genres", "year_released", "rating", "slot", F.element_at("b_movie", own).alias("b_movie"),
                                F.element_at("b_user", own).alias("b_user"))
              .join(genres, F.col("genres").eqNullSafe(F.col("g")) & (F.col("slot") == F.col("g_slot")), "left")
              .join(released, F.col("year_released").eqNullSafe(F.col("y")) & (F.col("slot") == F.col("y_slot")), "left"))
    known = F.col("b_movie").isNotNull() & F.col("b_user").isNotNull()
    base = F.element_at(F.lit([m if m is not None else 0.0 for m in means]), own)
    plain = F.col("rating") - base
    error = plain - F.col("b_movie") - F.col("b_user") - F.col("b_genres") - F.col("b_year")
    return scored.groupBy("slot").agg(
        F.count_if(known).alias("n_scored"), F.count_if(~known).alias("n_unseen"),
        F.sqrt(F.avg(F.when(known, error * error))).alias("rmse"),
        F.sqrt(F.avg(F.when(known, plain * plain))).alias("rmse_mean")).select(
        F.element_at(F.lit([y for y, _, _ in totals]), own).alias("year"),
        F.element_at(F.lit(before), own).cast("long").alias("n_train"), "n_scored", "n_unseen", "rmse", "rmse_mean")
