"""Modelling jobs: the effect models, the penalty sweep, the leaderboard, the
final model, its scores, diagnostics, extensions and recommendations.

All models come from two fits held by the pipeline: the four-factor sweep on
train over the whole penalty grid (every smaller model is a prefix of it, and
penalty 0 gives the unregularised models), and the four-factor refit on main at
the tuned penalty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.columns import calendar_year
from ..operators import cleaning, effects, factorise, intervals, recommend
from ..operators.effects import rmse_expr
from ..operators.histogram import histogram
from ..operators.profiling import movie_profile as _movie_profile
from ..operators.profiling import user_profile as _user_profile
from ..sources import tables
from . import reference_sql as R
from .context import pipeline_for
from .explore import _histogram_sql, ratings_per_year
from .prepare import INGEST_RATING_LINES_SQL, ingest_rating_lines

EXTREME_K = 10
RECOMMEND_K = 10
METHODS = [
    (1, "Just the average"),
    (2, "Movie Effect Model"),
    (3, "Movie + User Effects Model"),
    (4, "Movie Effects Regularized"),
    (5, "Movie + User Effects Regularized"),
    (6, "Movie + User + Genres Effects Regularized"),
    (7, "Movie + User + Genres + Year Released Effects Regularized"),
    (8, "RMSE_Validation_Set"),
]


def _effect_at(spark, data_dir, name: str, lam: float, label: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    model = p.sweep_model
    key = dict(model.factors)[name]
    if lam not in model.lambdas:
        raise ValueError(f"penalty {lam} is not on the fitted grid {model.lambdas}")
    k = model.lambdas.index(lam)
    return model.tables[name].select(key, "n", F.col("b")[k].alias(label))


def model_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu = mean training rating and its RMSE on test."""
    p = pipeline_for(spark, data_dir)
    mu = p.sweep_model.mu
    return p.test().withColumn("pred", F.lit(mu)).agg(
        F.lit(mu).cast("double").alias("mu"), rmse_expr("rating", "pred").alias("rmse"))


def model_movie(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_at(spark, data_dir, "movie", 0.0, "b_i")


def model_movie_user(spark: SparkSession, data_dir: str) -> DataFrame:
    return _effect_at(spark, data_dir, "user", 0.0, "b_u")


def _penalty(spark, data_dir, f: int, lam: float | None) -> float:
    """The penalty asked for, else the tuned one of the model with ``f`` factors."""
    if lam is not None:
        return float(lam)
    return pipeline_for(spark, data_dir).best_lambdas[f][0]


def model_reg_movie(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    return _effect_at(spark, data_dir, "movie", _penalty(spark, data_dir, 1, lam), "b_i")


def model_reg_user(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    return _effect_at(spark, data_dir, "user", _penalty(spark, data_dir, 2, lam), "b_u")


def model_reg_genre(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    return _effect_at(spark, data_dir, "genres", _penalty(spark, data_dir, 3, lam), "b_g")


def model_reg_year(spark: SparkSession, data_dir: str, lam: float | None = None) -> DataFrame:
    return _effect_at(spark, data_dir, "year", _penalty(spark, data_dir, 4, lam), "b_y")


def movie_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """10 equal-width bins of the unregularised movie effects."""
    return histogram(model_movie(spark, data_dir), "b_i", bins=10)


def lambda_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """(n_factors, lambda, rmse) for the whole grid: 162 rows (written as a table)."""
    return pipeline_for(spark, data_dir).lambda_sweep()


def best_lambda(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per number of factors: the smallest RMSE, ties by the smaller penalty, NULL last."""
    curves = pipeline_for(spark, data_dir).lambda_sweep()
    w = Window.partitionBy("n_factors").orderBy(F.col("rmse").asc_nulls_last(),
                                                F.col("lambda").asc())
    return (curves.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1)
            .select("n_factors", "lambda", "rmse"))


def predict_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validation rows scored by the final model refitted on main."""
    p = pipeline_for(spark, data_dir)
    return p.final_model.transform(p.validation()).select("userId", "movieId", "rating", "pred")


def validation_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    lam = p.best_lambdas[4][0]
    return predict_ratings(spark, data_dir).agg(
        F.lit(lam).cast("double").alias("lambda"), rmse_expr("rating", "pred").alias("rmse"),
        F.count("*").alias("n"))


def model_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight-step leaderboard (written as a table with the penalty curves)."""
    p = pipeline_for(spark, data_dir)
    curves = p.lambda_sweep()
    best = p.best_lambdas

    def build() -> DataFrame:
        steps = [model_mean(spark, data_dir).select(
            F.lit(1).alias("step"), F.lit(None).cast("double").alias("penalty"), "rmse")]
        for step, f in ((2, 1), (3, 2)):
            steps.append(curves.where((F.col("n_factors") == f) & (F.col("lambda") == 0.0))
                         .select(F.lit(step).alias("step"), F.col("lambda").alias("penalty"),
                                 "rmse"))
        for step, f in ((4, 1), (5, 2), (6, 3), (7, 4)):
            steps.append(curves.where((F.col("n_factors") == f) & (F.col("lambda") == best[f][0]))
                         .select(F.lit(step).alias("step"), F.col("lambda").alias("penalty"),
                                 "rmse"))
        steps.append(validation_rmse(spark, data_dir).select(
            F.lit(8).alias("step"), F.col("lambda").alias("penalty"), "rmse"))
        board = steps[0]
        for s in steps[1:]:
            board = board.unionByName(s)
        names = F.create_map(*[x for step, m in METHODS for x in (F.lit(step), F.lit(m))])
        return board.select(F.col("step").cast("int"), names[F.col("step")].alias("method"),
                            F.col("penalty").cast("double"), F.col("rmse").cast("double"))

    key = [p.fingerprint("ratings", "movies"), "leaderboard"]
    return p.store.materialise("model_leaderboard", key, build)


def final_model_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """mu and the four effect tables of the final model, one row per effect."""
    p = pipeline_for(spark, data_dir)
    model = p.final_model

    def build() -> DataFrame:
        parts = [p.main().agg(F.lit("mean").alias("factor"), F.lit(None).cast("string").alias("key"),
                              F.count("*").alias("n"), F.lit(model.mu).cast("double").alias("b"))]
        for name, key in model.factors:
            parts.append(model.tables[name].select(
                F.lit(name).alias("factor"), F.col(key).cast("string").alias("key"),
                F.col("n").cast("long").alias("n"), F.col("b")[0].alias("b")))
        out = parts[0]
        for part in parts[1:]:
            out = out.unionByName(part)
        return out

    key = [p.fingerprint("ratings", "movies"), model.lambdas]
    return p.store.materialise("final_model_effects", key, build, partition_by=("factor",)) \
        .select("factor", "key", "n", "b")


def _extremes(spark, data_dir, with_titles: bool = True) -> DataFrame:
    effects_df = model_movie(spark, data_dir)
    top = effects_df.orderBy(F.col("b_i").desc(), F.col("movieId").asc()).limit(EXTREME_K)
    bottom = effects_df.orderBy(F.col("b_i").asc(), F.col("movieId").asc()).limit(EXTREME_K)
    w_top = Window.orderBy(F.col("b_i").desc(), F.col("movieId").asc())
    w_bot = Window.orderBy(F.col("b_i").asc(), F.col("movieId").asc())
    both = (top.select(F.lit("top").alias("side"), F.row_number().over(w_top).cast("int").alias("pos"),
                       "movieId", "n", "b_i")
            .unionByName(bottom.select(F.lit("bottom").alias("side"),
                                       F.row_number().over(w_bot).cast("int").alias("pos"),
                                       "movieId", "n", "b_i")))
    if not with_titles:
        return both
    # main's titles come from the cleaned catalogue (one row per movie), so the
    # twenty titles are looked up there instead of in a pass over main
    titles = pipeline_for(spark, data_dir).clean_movies().select("movieId", "title")
    return both.join(titles, "movieId", "left")


def extreme_effect_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extremes(spark, data_dir).select("side", "pos", "movieId", "title", "b_i")


def extreme_effect_support(spark: SparkSession, data_dir: str) -> DataFrame:
    return _extremes(spark, data_dir, with_titles=False).select("side", "pos", "movieId", "n")


def single_genre_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalised effect per single genre after movie and user effects.

    Residual sums are first aggregated per genre combination (a bounded table),
    and only those rows are split into single genres.
    """
    p = pipeline_for(spark, data_dir)
    lam = p.best_lambdas[2][0]
    model = p.sweep_model.at([lam])
    resid = F.col("rating") - F.lit(model.mu) - (F.lit(0.0) + model.b("movie", 0) + model.b("user", 0))
    per_combo = (model.attach(p.train().select("rating", "movieId", "userId", "genres"), 2)
                 .groupBy("genres").agg(F.count("*").alias("n"), F.sum(resid).alias("s")))
    singles = per_combo.select(
        F.explode(F.array_distinct(F.filter(F.split(F.col("genres"), r"\|"), lambda g: g != "")))
        .alias("genre"), "n", "s")
    return (singles.groupBy("genre").agg(F.sum("n").alias("n"), F.sum("s").alias("s"))
            .select("genre", F.col("n").cast("long"),
                    (F.col("s") / (F.col("n") + F.lit(lam))).alias("b")))


def rated_year_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """A fifth effect for the calendar year of rating, and the five-effect test RMSE."""
    p = pipeline_for(spark, data_dir)
    lam = p.best_lambdas[4][0]
    factors = list(effects.DEFAULT_FACTORS) + [("rated_year", "year_rated")]
    train = p.train().withColumn("year_rated", calendar_year("timestamp"))
    test = p.test().withColumn("year_rated", calendar_year("timestamp"))
    key = [p.fingerprint("ratings", "movies"), "rated_year", lam]
    model = effects.fit_effects(train, [lam], factors=factors, persist=p._persist("rated_year", key))
    scored = model.transform(test).agg(F.count("*").alias("n"), rmse_expr("rating", "pred").alias("r"))
    yearly = model.tables["rated_year"].select(
        F.col("year_rated").cast("int"), F.col("n").cast("long"), F.col("b")[0].alias("b_r"))
    return yearly.unionByName(scored.select(F.lit(None).cast("int").alias("year_rated"),
                                            F.col("n").cast("long"), F.col("r").alias("b_r")))


def residual_matrix_factorisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions for a fifth of the panel's ratings, without (``base``) and with (``pred``) shared tastes.

    The panel's members rate enough movies to learn tastes from; the rating log's users
    mostly do not.
    """
    p = pipeline_for(spark, data_dir)
    key = p.fingerprint("panel_ratings", "movies")

    def build() -> DataFrame:
        panel = cleaning.clean_ratings(tables.read_panel_ratings(spark, data_dir))
        table = p.store.materialise("panel_table", key, lambda: cleaning.build_rating_table(panel, p.clean_movies()))
        return factorise.tuned_predictions(table, p._persist("panel", key))

    return p.store.materialise("panel_predictions", key, build)


def model_gain_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much better each leaderboard model is than each earlier one on test, with a 95% interval."""
    p = pipeline_for(spark, data_dir)
    best = p.best_lambdas
    settings = [(1, 0.0), (2, 0.0), *((f, best[f][0]) for f in (1, 2, 3, 4))]
    model = p.sweep_model.at(sorted({lam for _, lam in settings}))
    predictions = [F.lit(model.mu), *(model.prediction(f, model.lambdas.index(lam)) for f, lam in settings)]
    return intervals.gain_intervals(model.attach(p.test()), [F.col("rating") - x for x in predictions],
                                    ["userId", "movieId"])


def movie_age_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Effect of a movie's age when it was rated, and the test error at each age without and with it."""
    p = pipeline_for(spark, data_dir)
    lam = p.best_lambdas[4][0]
    age = (calendar_year("timestamp").cast("long") - F.col("year_released")).alias("age")
    train, test = p.train().select("*", age), p.test().select("*", age)
    key = [p.fingerprint("ratings", "movies"), lam]
    model = effects.fit_effects(train, [lam], factors=[*effects.DEFAULT_FACTORS, ("movie_age", "age")],
                                persist=p._persist("movie_age", key))
    four, five = (F.col("rating") - model.prediction(n, 0) for n in (4, 5))
    judged = model.attach(test).groupBy(F.col("age").alias("tested")).agg(
        F.count("*").alias("n_test"), F.sqrt(F.avg(four * four)).alias("rmse_before"),
        F.sqrt(F.avg(five * five)).alias("rmse_after"))
    fitted = model.effect("movie_age").withColumnRenamed("n", "n_train")
    both = fitted.join(judged, fitted["age"].eqNullSafe(judged["tested"]), "full")
    return both.select(F.coalesce("age", "tested").alias("age"), F.coalesce("n_train", F.lit(0)).alias("n_train"),
                       F.coalesce("n_test", F.lit(0)).alias("n_test"), "b", "rmse_before", "rmse_after")


def recommend_top_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return recommend.recommend_top_k(p.main(), p.final_model, k=RECOMMEND_K)


def score_rating_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score a new batch of rating lines (cleaned) with the published final model."""
    p = pipeline_for(spark, data_dir)
    batch = cleaning.clean_ratings(ingest_rating_lines(spark, data_dir))
    batch = batch.join(p.clean_movies().select("movieId", "genres", "year_released"),
                       "movieId", "left")
    return p.final_model.transform(batch).select("userId", "movieId", "rating", "pred")


def validation_error_by_support(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final-model validation error by decade of the movie's main rating count."""
    p = pipeline_for(spark, data_dir)
    # the final model was fitted on main, so its stored movie table already
    # holds each movie's main rating count: no second pass over main
    support = p.final_model.effect("movie").select("movieId", "n")
    scored = predict_ratings(spark, data_dir).join(support, "movieId", "left")
    bucket = (F.length(F.col("n").cast("string")) - 1).cast("int")
    return (scored.groupBy(bucket.alias("bucket"))
            .agg(F.count("*").alias("rows"), rmse_expr("rating", "pred").alias("rmse"),
                 F.avg(F.col("pred") - F.col("rating")).alias("mean_error")))


def movie_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return _movie_profile(p.main(), ratings_per_year(spark, data_dir),
                          p.final_model.effect("movie"))


def user_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    p = pipeline_for(spark, data_dir)
    return _user_profile(p.main(), p.final_model.effect("user"))


# ------------------------------------------------------------------ reference SQL

_SWEEP = R.with_ctes(R.PIPELINE_CTES, R.SWEEP_CTES)
_FINAL = R.with_ctes(R.PIPELINE_CTES, R.FINAL_CTES)


def _best_lam(f: int) -> str:
    return f"(SELECT lam FROM best WHERE n_factors = {f})"


MOVIE_EFFECT_HISTOGRAM_SQL = _SWEEP + """,
movie_effects AS (SELECT b_i FROM sw_bi WHERE lam = 0),""" + _histogram_sql("movie_effects", "b_i", 10)

LAMBDA_SWEEP_SQL = _SWEEP + 'SELECT n_factors, lam AS "lambda", rmse FROM sweep'

BEST_LAMBDA_SQL = _SWEEP + 'SELECT n_factors, lam AS "lambda", rmse FROM best'

MODEL_MEAN_SQL = R.with_ctes(R.PIPELINE_CTES) + """
SELECT (SELECT avg(rating) FROM train) AS mu,
       sqrt(avg((rating - (SELECT avg(rating) FROM train)) ^ 2)) AS rmse
FROM test"""

MODEL_MOVIE_SQL = _SWEEP + "SELECT movieId, n, b_i FROM sw_bi WHERE lam = 0"
MODEL_MOVIE_USER_SQL = _SWEEP + "SELECT userId, n, b_u FROM sw_bu WHERE lam = 0"
MODEL_REG_MOVIE_SQL = _SWEEP + f"SELECT movieId, n, b_i FROM sw_bi WHERE lam = {_best_lam(1)}"
MODEL_REG_USER_SQL = _SWEEP + f"SELECT userId, n, b_u FROM sw_bu WHERE lam = {_best_lam(2)}"
MODEL_REG_GENRE_SQL = _SWEEP + f"SELECT genres, n, b_g FROM sw_bg WHERE lam = {_best_lam(3)}"
MODEL_REG_YEAR_SQL = _SWEEP + \
    f"SELECT year_released, n, b_y FROM sw_by WHERE lam = {_best_lam(4)}"

PREDICT_RATINGS_SQL = _FINAL + "SELECT userId, movieId, rating, p4 AS pred FROM fin_scored"

VALIDATION_RMSE_SQL = _FINAL + \
    f'SELECT (SELECT lam FROM final_lambda) AS "lambda", {R.rmse_sql("p4")} AS rmse, ' \
    'count(*) AS n FROM fin_scored'

MODEL_LEADERBOARD_SQL = _FINAL + f"""
SELECT * FROM (
  SELECT 1 AS step, 'Just the average' AS method, NULL::DOUBLE AS penalty,
         (SELECT sqrt(avg((rating - (SELECT avg(rating) FROM train)) ^ 2)) FROM test) AS rmse
  UNION ALL SELECT 2, 'Movie Effect Model', 0.0, rmse FROM sweep WHERE n_factors = 1 AND lam = 0
  UNION ALL SELECT 3, 'Movie + User Effects Model', 0.0, rmse FROM sweep
    WHERE n_factors = 2 AND lam = 0
  UNION ALL SELECT 4, 'Movie Effects Regularized', lam, rmse FROM best WHERE n_factors = 1
  UNION ALL SELECT 5, 'Movie + User Effects Regularized', lam, rmse FROM best WHERE n_factors = 2
  UNION ALL SELECT 6, 'Movie + User + Genres Effects Regularized', lam, rmse FROM best
    WHERE n_factors = 3
  UNION ALL SELECT 7, 'Movie + User + Genres + Year Released Effects Regularized', lam, rmse
    FROM best WHERE n_factors = 4
  UNION ALL SELECT 8, 'RMSE_Validation_Set', (SELECT lam FROM final_lambda), {R.rmse_sql("p4")}
    FROM fin_scored)"""

FINAL_MODEL_EFFECTS_SQL = _FINAL + """
SELECT 'mean' AS factor, NULL::VARCHAR AS "key", n, mu AS b FROM fin_mu
UNION ALL SELECT 'movie', CAST(movieId AS VARCHAR), n, b_i FROM fin_bi
UNION ALL SELECT 'user', CAST(userId AS VARCHAR), n, b_u FROM fin_bu
UNION ALL SELECT 'genres', genres, n, b_g FROM fin_bg
UNION ALL SELECT 'year', CAST(year_released AS VARCHAR), n, b_y FROM fin_by"""

_EXTREMES = """,
titles AS (SELECT DISTINCT movieId, title FROM main),
ext AS (
  SELECT 'top' AS side, CAST(row_number() OVER (ORDER BY b_i DESC, movieId) AS INTEGER) AS pos,
         movieId, n, b_i FROM sw_bi WHERE lam = 0 QUALIFY pos <= 10
  UNION ALL
  SELECT 'bottom', CAST(row_number() OVER (ORDER BY b_i ASC, movieId) AS INTEGER) AS pos,
         movieId, n, b_i FROM sw_bi WHERE lam = 0 QUALIFY pos <= 10)"""

EXTREME_EFFECT_TITLES_SQL = _SWEEP + _EXTREMES + """
SELECT side, pos, e.movieId, t.title, b_i FROM ext e LEFT JOIN titles t USING (movieId)"""

EXTREME_EFFECT_SUPPORT_SQL = _SWEEP + _EXTREMES + "SELECT side, pos, movieId, n FROM ext"

SINGLE_GENRE_EFFECTS_SQL = _SWEEP + f""",
res AS (
  SELECT f.genres, f.rating - m.mu - bi.b_i - bu.b_u AS r, bi.lam
  FROM train f, sw_mu m
  JOIN sw_bi bi ON bi.movieId = f.movieId AND bi.lam = {_best_lam(2)}
  JOIN sw_bu bu ON bu.userId = f.userId AND bu.lam = bi.lam),
per_genre AS (
  SELECT g AS genre, r, lam FROM (
    SELECT list_distinct(list_filter(string_split(genres, '|'), lambda x: x <> '')) AS gs, r, lam
    FROM res), unnest(gs) AS u(g))
SELECT genre, count(*) AS n, sum(r) / (count(*) + any_value(lam)) AS b
FROM per_genre GROUP BY genre"""

_RATED_YEAR = """,
lam5 AS (SELECT lam FROM best WHERE n_factors = 4),
r5 AS (
  SELECT f.*, CAST(year(make_timestamp(f."timestamp" * 1000000)) AS INTEGER) AS year_rated,
         f.rating - m.mu - bi.b_i - bu.b_u - bg.b_g - yr.b_y AS r4
  FROM train f, sw_mu m
  JOIN sw_bi bi ON bi.movieId = f.movieId AND bi.lam = (SELECT lam FROM lam5)
  JOIN sw_bu bu ON bu.userId = f.userId AND bu.lam = bi.lam
  JOIN sw_bg bg ON bg.genres IS NOT DISTINCT FROM f.genres AND bg.lam = bi.lam
  JOIN sw_by yr ON yr.year_released IS NOT DISTINCT FROM f.year_released AND yr.lam = bi.lam),
br AS (
  SELECT year_rated, count(*) AS n, sum(r4) / (count(*) + (SELECT lam FROM lam5)) AS b_r
  FROM r5 GROUP BY year_rated),
t5 AS (
  SELECT s.rating, s.p4 + br.b_r AS p5
  FROM sw_scored s JOIN test t ON t.userId = s.userId AND t.movieId = s.movieId
  LEFT JOIN br ON br.year_rated = CAST(year(make_timestamp(t."timestamp" * 1000000)) AS INTEGER)
  WHERE s.lam = (SELECT lam FROM lam5))"""

RATED_YEAR_EFFECTS_SQL = _SWEEP + _RATED_YEAR + f"""
SELECT year_rated, n, b_r FROM br
UNION ALL SELECT NULL, count(*), {R.rmse_sql('p5')} FROM t5"""

MOVIE_AGE_EFFECTS_SQL = _SWEEP + """,
lam4 AS (SELECT lam FROM best WHERE n_factors = 4),
trained AS (
  SELECT CAST(year(make_timestamp(f."timestamp" * 1000000)) AS BIGINT) - f.year_released AS age,
         f.rating - m.mu - bi.b_i - bu.b_u - bg.b_g - yr.b_y AS r
  FROM train f, sw_mu m
  JOIN sw_bi bi ON bi.movieId = f.movieId AND bi.lam = (SELECT lam FROM lam4)
  JOIN sw_bu bu ON bu.userId = f.userId AND bu.lam = bi.lam
  JOIN sw_bg bg ON bg.genres IS NOT DISTINCT FROM f.genres AND bg.lam = bi.lam
  JOIN sw_by yr ON yr.year_released IS NOT DISTINCT FROM f.year_released AND yr.lam = bi.lam),
aged AS (SELECT age, count(*) AS n, sum(r) / (count(*) + (SELECT lam FROM lam4)) AS b FROM trained GROUP BY age),
tested AS (
  SELECT CAST(year(make_timestamp(t."timestamp" * 1000000)) AS BIGINT) - t.year_released AS age, s.rating - s.p4 AS r
  FROM test t JOIN sw_scored s ON s.userId = t.userId AND s.movieId = t.movieId AND s.lam = (SELECT lam FROM lam4)),
judged AS (
  SELECT t.age, count(*) AS n, sqrt(avg(r * r)) AS rmse_before, sqrt(avg((r - b) * (r - b))) AS rmse_after
  FROM tested t LEFT JOIN aged a ON a.age IS NOT DISTINCT FROM t.age GROUP BY t.age)
SELECT coalesce(a.age, j.age) AS age, coalesce(a.n, 0) AS n_train, coalesce(j.n, 0) AS n_test, b, rmse_before, rmse_after
FROM aged a FULL JOIN judged j ON a.age IS NOT DISTINCT FROM j.age"""

RECOMMEND_TOP_MOVIES_SQL = _FINAL + """,
mv AS (SELECT movieId, min(genres) AS genres, min(year_released) AS year_released
       FROM main GROUP BY movieId),
us AS (SELECT DISTINCT userId FROM main),
cand AS (
  SELECT u.userId, v.movieId,
         m.mu + bi.b_i + bu.b_u + bg.b_g + yr.b_y AS pred
  FROM us u CROSS JOIN mv v CROSS JOIN fin_mu m
  JOIN fin_bi bi ON bi.movieId = v.movieId
  JOIN fin_bu bu ON bu.userId = u.userId
  JOIN fin_bg bg ON bg.genres IS NOT DISTINCT FROM v.genres
  JOIN fin_by yr ON yr.year_released IS NOT DISTINCT FROM v.year_released
  WHERE NOT EXISTS (SELECT 1 FROM main r WHERE r.userId = u.userId AND r.movieId = v.movieId))
SELECT userId, CAST(row_number() OVER (PARTITION BY userId ORDER BY pred DESC, movieId)
                    AS INTEGER) AS rank, movieId, pred
FROM cand QUALIFY rank <= 10"""

VALIDATION_ERROR_BY_SUPPORT_SQL = _FINAL + f""",
support AS (SELECT movieId, count(*) AS n FROM main GROUP BY movieId)
SELECT CAST(length(CAST(s.n AS VARCHAR)) - 1 AS INTEGER) AS bucket, count(*) AS rows,
       {R.rmse_sql('p4')} AS rmse, avg(p4 - rating) AS mean_error
FROM fin_scored f LEFT JOIN support s USING (movieId) GROUP BY 1"""

MOVIE_PROFILE_SQL = _FINAL + """,
per_year AS (
  SELECT movieId, CASE WHEN 2018 - min(year_released) > 0
                       THEN count(*) / (2018 - min(year_released)) END AS rate
  FROM main WHERE year_released >= 1993 GROUP BY movieId)
SELECT m.movieId, min(title) AS title, min(genres) AS genres,
       min(year_released) AS year_released, count(*) AS n, avg(rating) AS mean_rating,
       any_value(py.rate) AS rate, any_value(bi.b_i) AS b_i
FROM main m LEFT JOIN per_year py USING (movieId) LEFT JOIN fin_bi bi USING (movieId)
GROUP BY m.movieId"""

USER_PROFILE_SQL = _FINAL + """
SELECT m.userId, count(*) AS n, avg(rating) AS mean_rating, min("timestamp") AS first_ts,
       max("timestamp") AS last_ts, count(*) FILTER (WHERE rating >= 4) AS n_movies_liked,
       any_value(bu.b_u) AS b_u
FROM main m LEFT JOIN fin_bu bu USING (userId) GROUP BY m.userId"""

SCORE_RATING_LINES_SQL = _FINAL + ",\nparsed_batch AS (" + INGEST_RATING_LINES_SQL + ")," + \
    R.clean_ratings_cte("parsed_batch", "batch") + """
SELECT b.userId, b.movieId, b.rating,
       m.mu + bi.b_i + bu.b_u + bg.b_g + yr.b_y AS pred
FROM batch b CROSS JOIN fin_mu m
LEFT JOIN clean_movies c ON c.movieId = b.movieId
LEFT JOIN fin_bi bi ON bi.movieId = b.movieId
LEFT JOIN fin_bu bu ON bu.userId = b.userId
LEFT JOIN fin_bg bg ON bg.genres IS NOT DISTINCT FROM c.genres
LEFT JOIN fin_by yr ON yr.year_released IS NOT DISTINCT FROM c.year_released"""
