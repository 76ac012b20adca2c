"""Taking a new catalogue into the current one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def merge_catalogues(old: DataFrame, new: DataFrame) -> DataFrame:
    """The updated catalogue, with what happened to each movie in ``change``.

    Both sides have one row per movie, as ``clean_movies`` makes them.  A movie is 'added',
    'missing' from the new catalogue (its old row stays), 'changed' or the 'same'.  Empty
    genres in a new row mean that they are not given, so the old ones stay, NULL included.
    Texts are compared exactly, and NULL equals only NULL.
    """
    o, n = F.col("old"), F.col("new")
    rows = (old.select("movieId", F.struct("raw_title", "title", "genres", "year_released").alias("old"))
            .join(new.select("movieId", F.struct("raw_title", "title", "genres", "year_released").alias("new")),
                  "movieId", "full"))
    genres = F.when(n.isNull() | (o.isNotNull() & (n["genres"] == "")), o["genres"]).otherwise(n["genres"])
    same = n["raw_title"].eqNullSafe(o["raw_title"]) & genres.eqNullSafe(o["genres"])
    change = (F.when(o.isNull(), "added").when(n.isNull(), "missing").when(same, "same").otherwise("changed"))
    latest = F.coalesce(n, o)
    return rows.select("movieId", change.alias("change"), latest["raw_title"].alias("raw_title"),
                       latest["title"].alias("title"), genres.alias("genres"),
                       latest["year_released"].alias("year_released"))
