"""The dense core of the ratings: every user and every movie left has enough ratings.

Dropping a user can push a movie below its minimum, and the reverse, so both are judged in
turn until nothing more goes.  Only the keys that are left are written in each round; the
ratings are scanned for the two columns that the counts need and never rewritten, and each
count is combined before the shuffle, so that a movie which everybody rates does no harm.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .effects import Persist, checkpoint_persist


def dense_core(ratings: DataFrame, min_user: int, min_movie: int,
               persist: Persist = checkpoint_persist) -> DataFrame:
    """The largest subset of ``ratings`` with ``min_user`` rows per user and ``min_movie`` per movie.

    The subset is unique: a row that has to go in one order of judging has to go in any
    other.  Rows keep their values.  The result has no rows if no other subset qualifies.
    """
    pairs = ratings.select("userId", "movieId")
    left: dict[str, tuple[DataFrame, int]] = {}
    turn = 0
    while True:
        key, other, least = (("userId", "movieId", min_user), ("movieId", "userId", min_movie))[turn % 2]
        rows = pairs.join(left[other][0], other, "left_semi") if other in left else pairs
        keys = persist(f"{key}_{turn}", rows.groupBy(key).agg(F.count("*").alias("n"))
                       .where(F.col("n") >= least).select(key))
        before, n = left[key][1] if key in left else None, keys.count()
        left[key] = keys, n
        # the same keys as in the last round leave the other side as it is, too
        if n == 0 or n == before:
            break
        turn += 1
    core = ratings
    for key, (keys, _) in left.items():
        core = core.join(keys, key, "left_semi")
    return core.select(*ratings.columns)
