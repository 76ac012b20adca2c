"""Top-k unrated movies per user under an additive effect model.

For a fixed user the prediction mu + b_user + (b_movie + b_genres + b_year)
orders movies by the movie part alone, so every user's best unrated movies are
the first movies of one global ranking that the user has not rated.  The job
therefore never forms user x movie pairs:

1. rank all movies once by their movie score (a parallel global sort);
2. for each user, collect the positions of their rated movies among the top D
   positions (at most D values per user) and take the first k unrated positions,
   which lie within the first (k + rated count) positions;
3. users who rated almost all of the top D are retried with D four times
   larger, so the search is exact for everyone, and stops at the catalogue size;
4. the candidates are scored with the full prediction and ranked per user, ties
   by movieId.

The movie score and the full prediction add the same effects in another order, so
movies whose scores differ by a rounding error may change places.  Each position
therefore knows its ``reach``, the last position that could still overtake it, and
every unrated movie up to the k-th one's reach is a candidate.

The searched top of the ranking carries the movies' effects and is sent to every
executor while it has at most ``MOST_SENT`` movies; users' rows are then shuffled by
user only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .effects import EffectModel
from .ranking import global_positions

# Scores closer than this may be equal but for rounding: sums of a few effects of
# single-digit size are exact to about 1e-14.
TOLERANCE = 1e-9

# Movies at the top of the ranking that are sent to every executor (about 100 MB).
MOST_SENT = 1_000_000


def ranked_movies(main: DataFrame, model: EffectModel, lam_index: int, persist) -> DataFrame:
    """movieId, its effects b_*, its position ``pos`` and that position's ``reach``."""
    # genres and year are fixed per movie in the rating table
    scored = main.select("movieId", "genres", "year_released").distinct()
    effects = []
    for name, key in model.factors:
        if name != "user":
            table = model.effect(name, lam_index).select(F.col(key).alias("_k"), F.col("b").alias(f"b_{name}"))
            scored = scored.join(table, scored[key].eqNullSafe(table["_k"]), "left").drop("_k")
            effects.append(f"b_{name}")
    score = sum((F.coalesce(F.col(b), F.lit(float("-inf"))) for b in effects), F.lit(0.0))
    ranked = global_positions(scored.select("movieId", *effects, score.alias("score")),
                              [F.col("score").desc(), F.col("movieId").asc()], persist=persist)

    # scores within the tolerance lie in the same step or in the next one
    ranked = ranked.withColumn("step", F.floor(F.greatest("score", F.lit(-1e6)) / TOLERANCE))
    steps = ranked.groupBy("step").agg(
        F.max("pos").alias("end"), F.min(F.struct(*effects)).alias("low"), F.max(F.struct(*effects)).alias("high"))
    below = steps.select((F.col("step") + 1).alias("step"), F.col("end").alias("end_below"))
    # movies with the very same effects have the same prediction and keep their order
    same = F.col("end_below").isNull() & (F.col("low") == F.col("high"))
    reach = F.when(same, F.col("pos")).otherwise(F.coalesce("end_below", "end"))
    return persist(ranked.join(steps, "step").join(below, "step", "left")
                   .select("movieId", *effects, "pos", reach.alias("reach")))


def first_unrated(pairs: DataFrame, ranked: DataFrame, k: int, persist) -> tuple[DataFrame, int]:
    """(userId, cands): the positions of each user's first k unrated movies, up to the last one's reach.

    ``pairs`` holds the rated (userId, movieId), ``ranked`` the movies with ``pos`` and ``reach``.
    Also returns how many positions had to be searched.
    """
    n_movies = ranked.count()
    users = pairs.select("userId").distinct()

    def unrated(last: Column) -> Column:
        """Positions 1 .. last without the rated ones: a hash set drops them, in order."""
        return F.when(last >= 1, F.array_except(F.sequence(F.lit(1).cast("long"), last), "rated"))

    depth = max(8 * k, 64)
    chosen: list[DataFrame] = []
    while True:
        d = min(depth, n_movies)
        rated = (pairs.join(top(ranked, d, "movieId", "pos"), "movieId")
                 .groupBy("userId").agg(F.collect_list("pos").alias("rated")))
        found = users.join(rated, "userId", "left").withColumn(
            "rated", F.coalesce("rated", F.array().cast("array<long>")))
        # the first k unrated positions lie within 1 .. k + |rated|
        first = F.slice(unrated(F.least(F.lit(d).cast("long"), (F.size("rated") + k).cast("long"))), 1, k)
        found = found.withColumn("first", first).withColumn("pos", F.array_max("first"))
        found = persist(found.join(top(ranked, d, "pos", "reach"), "pos", "left").select(
            "userId", "rated", "reach", (F.size("first") >= k).alias("enough")))
        complete = F.lit(d >= n_movies) | (F.col("enough") & (F.col("reach") <= d))
        chosen.append(found.where(complete).select("userId", unrated(F.col("reach")).alias("cands")))
        if d >= n_movies:
            break
        users = found.where(~complete).select("userId")
        if users.isEmpty():
            break
        depth *= 4

    cands = chosen[0]
    for more in chosen[1:]:
        cands = cands.unionByName(more)
    return cands, d


def top(ranked: DataFrame, d: int, *columns: str) -> DataFrame:
    """Columns of the first d ranked movies, sent to every executor if they are few enough."""
    rows = ranked.where(F.col("pos") <= d).select(*columns)
    return F.broadcast(rows) if d <= MOST_SENT else rows


def recommend_top_k(main: DataFrame, model: EffectModel, k: int = 10, lam_index: int = 0,
                    persist=None) -> DataFrame:
    """(userId, rank, movieId, pred) for each user of ``main``."""
    persist = persist or (lambda df: df.checkpoint(eager=True))
    ranked = ranked_movies(main, model, lam_index, persist)
    cands, d = first_unrated(main.select("userId", "movieId"), ranked, k, persist)
    names = [name for name, _ in model.factors]
    if "user" in names:
        own = model.effect("user", lam_index).select(F.col("userId").alias("_k"), F.col("b").alias("b_user"))
        cands = cands.join(own, cands["userId"].eqNullSafe(own["_k"]), "left").drop("_k")
    picked = cands.withColumn("pos", F.explode("cands")).drop("cands").join(
        top(ranked, d, "pos", "movieId", *(f"b_{name}" for name in names if name != "user")), "pos")
    pred = F.lit(model.mu)
    for name in names:
        pred = pred + F.col(f"b_{name}")
    best = Window.partitionBy("userId").orderBy(F.col("pred").desc(), F.col("movieId").asc())
    return (picked.withColumn("pred", pred).withColumn("rank", F.row_number().over(best).cast("int"))
            .where(F.col("rank") <= k)
            .select("userId", "rank", "movieId", "pred"))


def most_rated_unrated(main: DataFrame, k: int = 10, persist=None) -> DataFrame:
    """(userId, rank, movieId): the most rated movies that each user of ``main`` has not rated."""
    persist = persist or (lambda df: df.checkpoint(eager=True))
    counts = main.groupBy("movieId").agg(F.count("*").alias("n"))
    ranked = global_positions(counts, [F.col("n").desc(), F.col("movieId").asc()], persist=persist)
    ranked = ranked.withColumn("reach", F.col("pos"))  # counts are exact: nothing can overtake
    cands, d = first_unrated(main.select("userId", "movieId"), ranked, k, persist)
    return (cands.select("userId", F.posexplode("cands").alias("at", "pos"))
            .join(top(ranked, d, "pos", "movieId"), "pos")
            .select("userId", (F.col("at") + 1).cast("int").alias("rank"), "movieId"))


def list_quality(lists: DataFrame, liked: DataFrame, movies: int, names: list[str], k: int = 10) -> DataFrame:
    """How many liked movies the first 1 to k places of users' lists find, and how many movies they show.

    ``lists`` has list, userId, rank and movieId; ``liked`` the (userId, movieId) to find; ``movies``
    is the number of movies there are.  One row per name in ``names`` and place.
    """
    spark = lists.sparkSession
    per_user = liked.groupBy("userId").agg(F.count("*").alias("liked"))
    users = per_user.count()
    found = (lists.join(liked.join(per_user, "userId"), ["userId", "movieId"]).groupBy("list", "rank")
             .agg(F.count("*").alias("found"), F.sum(1 / F.col("liked")).alias("shares")))
    # a movie is covered from the first place it has in any list
    covered = (lists.groupBy("list", "movieId").agg(F.min("rank").alias("rank"))
               .groupBy("list", "rank").agg(F.count("*").alias("new")))
    places = spark.createDataFrame([(name, place) for name in names for place in range(1, k + 1)], "list string, rank int")
    so_far = Window.partitionBy("list").orderBy("rank")

    def up_to(column: str) -> Column:
        return F.coalesce(F.sum(column).over(so_far), F.lit(0))

    sums = places.join(found, ["list", "rank"], "left").join(covered, ["list", "rank"], "left").select(
        "list", F.col("rank").alias("k"), F.lit(users).cast("long").alias("users"), up_to("found").alias("hits"),
        up_to("shares").cast("double").alias("shares"), up_to("new").alias("shown"))
    return sums.select("list", "k", "users", "hits", F.try_divide("hits", F.col("k") * F.col("users")).alias("precision"),
                       F.try_divide("shares", "users").alias("recall"),
                       F.try_divide("shown", F.lit(movies)).alias("coverage"))
