"""Reshaping: a user-by-title pivot and a rated-or-not incidence grid.

Both produce a grid whose two sides are bounded by parameters (a list of users
and a top-k of movies; two samples of k keys), so the grid has at most
|side 1| x |side 2| cells.  The grid is generated by exploding the small side
onto each row of the other, never by joining two data-sized tables.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class PivotConflict(ValueError):
    """Two distinct movies share a column title, or a cell has two ratings."""


def pivot_cells(main: DataFrame, top_movies: DataFrame, raw_titles: DataFrame,
                users: Sequence[int]) -> DataFrame:
    """(userId, movieId, raw_title, rating) for listed users x top movies.

    Only users with at least one rating of a top movie appear; missing cells
    carry a NULL rating.  Movies that are not in the catalogue have a NULL title.
    """
    movies = top_movies.select("movieId").join(raw_titles.select("movieId", "raw_title"),
                                               "movieId", "left")
    movie_rows = movies.collect()  # a top-k list: bounded by k plus ties
    titles = [r["raw_title"] for r in movie_rows]
    known = [t for t in titles if t is not None]
    if len(set(known)) != len(known):
        raise PivotConflict("two distinct top movies share the title column "
                            + repr(sorted(t for t in known if known.count(t) > 1)[:1]))
    ids = [r["movieId"] for r in movie_rows]
    user_list = [int(u) for u in users]
    rated = (main.where(F.col("userId").isin(user_list) & F.col("movieId").isin(ids))
             .groupBy("userId", "movieId")
             .agg(F.count("*").alias("c"), F.first("rating").alias("rating")))
    if rated.where(F.col("c") > 1).limit(1).count() > 0:
        raise PivotConflict("a user has two ratings for one movie")
    active = rated.select("userId").distinct()
    grid = active.select("userId", F.inline(F.array(*[
        F.struct(F.lit(m).cast("long").alias("movieId"), F.lit(t).cast("string").alias("raw_title"))
        for m, t in zip(ids, titles)])))
    return (grid.join(rated.select("userId", "movieId", "rating"), ["userId", "movieId"], "left")
            .select("userId", "movieId", "raw_title", "rating"))


def pivot_wide(cells: DataFrame) -> DataFrame:
    """One row per user and one column per title (the cells laid out wide).

    The column of a movie without a title is named by its movieId, in brackets if a
    title reads the same.
    """
    titles = {r["movieId"]: r["raw_title"] for r in cells.select("movieId", "raw_title").distinct().collect()}

    def name(movie: int) -> str:
        if titles[movie] is not None:
            return titles[movie]
        return f"({movie})" if str(movie) in titles.values() else str(movie)

    movies = sorted(titles, key=name)
    wide = cells.groupBy("userId").pivot("movieId", movies).agg(F.first("rating"))
    return wide.toDF("userId", *map(name, movies))


def incidence_grid(main: DataFrame, users: DataFrame, movies: DataFrame) -> DataFrame:
    """(movieId, userId, rated) for every pair of the two samples."""
    user_ids = [r["userId"] for r in users.select("userId").collect()]  # k sampled keys
    grid = movies.select("movieId", F.explode(F.array(*[F.lit(u).cast("long") for u in user_ids]))
                         .alias("userId")) if user_ids else \
        movies.select("movieId", F.lit(None).cast("long").alias("userId")).limit(0)
    rated = (main.where(F.col("userId").isin(user_ids))
             .select("movieId", "userId").distinct().withColumn("rated", F.lit(True)))
    return (grid.join(rated, ["movieId", "userId"], "left")
            .select("movieId", "userId", F.coalesce("rated", F.lit(False)).alias("rated")))
