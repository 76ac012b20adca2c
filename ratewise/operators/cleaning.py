"""Cleaning of the rating log and the catalogue, the wide rating table, and
defect reports.

Shuffle budget: ``clean_ratings`` is one shuffle and hash aggregation on (userId,
movieId), a key with no hot value; ``clean_movies`` aggregates the small catalogue; the
wide table is one left join on movieId, to which the catalogue is sent, so that a
blockbuster's ratings stay where they are; only a catalogue of more than
``MOST_SENT`` movies is joined by a shuffle, whose skew adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import (calendar_year, is_valid_rating, title_matches, title_name,
                                 title_year, title_year_group)

RATING_COLUMNS = ["userId", "movieId", "rating", "timestamp"]
TABLE_COLUMNS = ["userId", "movieId", "rating", "timestamp", "title", "genres", "year_released"]

# Raw ratings that one task groups; their groups take some 100 MB of memory.
DEALT_ROWS = 1 << 19

# Parts by user of a small log, enough to keep some cores busy.
LEAST_BUCKETS = 12

# Timestamps below this leave room for a rating in the same BIGINT.
MOST_PACKED = 1 << 58

# Catalogues of up to this many movies (some 200 MB) are sent to every executor.
MOST_SENT = 1 << 20


def user_buckets(ratings: DataFrame) -> int:
    """Parts into which the log is dealt by user: a number that follows from its length alone."""
    return max(ratings.count() // DEALT_ROWS, LEAST_BUCKETS)


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Rows with a half-star rating and a timestamp."""
    return ratings.where(is_valid_rating("rating") & F.col("timestamp").isNotNull())


def clean_ratings(ratings: DataFrame, user_buckets: int | None = None) -> DataFrame:
    """One valid rating per (userId, movieId): the latest, ties by larger rating.

    Exact repeats collapse naturally.  A valid rating is a half star, so
    (timestamp, rating) packs into one number, ``timestamp * 16 + 2 * rating``,
    whose maximum is the latest row with ties going to the larger rating.  The
    max of a number is a hash aggregate with no sort (a struct maximum would sort
    every row first).  A BIGINT holds it unless the log has timestamps from about
    2^58 on; then it is a decimal, which is exact for all of them but slower.

    Nearly all pairs are different, so combining rows before the shuffle would only
    fill memory with groups of one row.  Rows are dealt by pair first, so many to a
    task that its groups fit in memory at any size of the log.  With ``user_buckets`` they
    are dealt into so many parts by user instead, for a table that is stored that way.
    """
    log = ratings.agg(F.count("*").alias("n"), F.min("timestamp").alias("first"), F.max("timestamp").alias("last")).first()
    tasks = max(log["n"] // DEALT_ROWS, ratings.sparkSession.sparkContext.defaultParallelism)
    last = F.col("last")
    if max(abs(log["first"] or 0), abs(log["last"] or 0)) < MOST_PACKED:
        packed = F.col("timestamp") * 16 + (F.col("rating") * 2).cast("long")
        halves, timestamp = last.bitwiseAND(15), F.shiftright(last, 4)
    else:
        packed = (F.col("timestamp").cast("decimal(20,0)") * F.lit(16)
                  + (F.col("rating") * 2).cast("decimal(2,0)")).cast("decimal(24,0)")
        halves = F.pmod(last, F.lit(16).cast("decimal(24,0)"))
        timestamp = ((last - halves) / F.lit(16)).cast("long")
    latest = (valid_ratings(ratings.select(*RATING_COLUMNS)).select("userId", "movieId", packed.alias("last"))
              .repartition(*((user_buckets, "userId") if user_buckets else (tasks, "userId", "movieId")))
              .groupBy("userId", "movieId")
              .agg(F.max("last").alias("last")))
    return latest.select("userId", "movieId", (halves.cast("double") / 2).alias("rating"), timestamp.alias("timestamp"))


def clean_movies(movies: DataFrame) -> DataFrame:
    """One row per movieId with its title split into name and release year.

    Among conflicting rows the smallest raw title wins, then the smallest
    genres with NULL last (strings compare by code point).
    """
    best = (movies.groupBy("movieId")
            .agg(F.min(F.struct(F.col("title"), F.col("genres").isNull().alias("g_null"),
                                F.col("genres"))).alias("best")))
    return best.select(
        "movieId",
        F.col("best.title").alias("raw_title"),
        title_name("best.title").alias("title"),
        F.col("best.genres").alias("genres"),
        title_year("best.title").alias("year_released"))


def build_rating_table(clean_rating_rows: DataFrame, clean_movie_rows: DataFrame, *more: str) -> DataFrame:
    """Every clean rating with title, genres and release year (NULL if unknown).

    ``more`` names further columns of the ratings to keep.
    """
    catalogue = clean_movie_rows.select("movieId", "title", "genres", "year_released")
    if catalogue.count() <= MOST_SENT:
        catalogue = F.broadcast(catalogue)
    return (clean_rating_rows.join(catalogue, "movieId", "left")
            .select(*TABLE_COLUMNS, *more))


def _long_form(df: DataFrame, kinds: list[str]) -> DataFrame:
    """One-row aggregate -> one (defect, n) row per column."""
    return df.select(F.inline(F.array(*[
        F.struct(F.lit(k).alias("defect"), F.col(k).cast("long").alias("n")) for k in kinds])))


def rating_quality_report(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """Counts of each defect kind in the raw rating log (all eight kinds present)."""
    catalogue = (clean_movies(movies).select("movieId", "year_released")
                 .withColumn("in_catalogue", F.lit(True)))
    valid = is_valid_rating("rating") & F.col("timestamp").isNotNull()

    # Per distinct row: how many copies.  Repeats beyond the first are defects.
    copies = (ratings.groupBy("userId", "movieId", "rating", "timestamp")
              .agg(F.count("*").alias("copies")))
    # Re-rates: distinct valid rows beyond the first per (userId, movieId).
    pair_rows = (copies.where(valid).groupBy("userId", "movieId")
                 .agg(F.count("*").alias("versions")))

    per_row = ratings.join(catalogue, "movieId", "left").agg(
        F.count("*").alias("total"),
        F.count_if(F.col("rating").isNull()).alias("null_rating"),
        F.count_if(F.col("rating").isNotNull() & ~is_valid_rating("rating")).alias("bad_rating"),
        F.count_if(F.col("timestamp").isNull()).alias("null_timestamp"),
        F.count_if(F.col("in_catalogue").isNull()).alias("orphan_movie"),
        F.count_if(valid & F.col("year_released").isNotNull()
                   & (calendar_year("timestamp") < F.col("year_released"))).alias("before_release"),
    )
    repeats = copies.agg(F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("exact_repeat"))
    rerates = pair_rows.agg(F.coalesce(F.sum(F.col("versions") - 1), F.lit(0)).alias("rerate"))
    return (_long_form(per_row, ["null_rating", "bad_rating", "null_timestamp", "orphan_movie",
                                 "before_release", "total"])
            .unionByName(_long_form(repeats, ["exact_repeat"]))
            .unionByName(_long_form(rerates, ["rerate"])))


def catalogue_quality_report(movies: DataFrame) -> DataFrame:
    """Counts of defects in the movie catalogue (all seven kinds present)."""
    distinct_rows = (movies.groupBy("movieId", "title", "genres")
                     .agg(F.count("*").alias("copies")))
    per_id = distinct_rows.groupBy("movieId").agg(F.count("*").alias("versions"))
    group = title_year_group("title")
    counts = distinct_rows.agg(
        F.coalesce(F.sum(F.col("copies") - 1), F.lit(0)).alias("repeat_row"),
        F.count_if(~title_matches("title")).alias("no_year_match"),
        F.count_if(title_matches("title") & ~group.rlike(r"^[0-9]+$")).alias("non_integer_year"),
        F.count_if(F.col("genres").isNull()).alias("null_genres"),
        F.count_if(F.col("genres") == "").alias("empty_genres"),
        F.count_if(F.col("genres") == "(no genres listed)").alias("no_genres_listed"),
    )
    conflicts = per_id.agg(F.count_if(F.col("versions") > 1).alias("conflicting_id"))
    return (_long_form(counts, ["repeat_row", "no_year_match", "non_integer_year",
                                "null_genres", "empty_genres", "no_genres_listed"])
            .unionByName(_long_form(conflicts, ["conflicting_id"])))
