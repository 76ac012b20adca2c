"""The effect model on a hand-computed example (values are exact fractions)."""

from __future__ import annotations

from fractions import Fraction as Q

import pytest

from ratewise.operators import cleaning, effects

# made-up catalogue and ratings, small enough to fit by hand
MOVIES = [(1, "Alpha (1995)", "Action|Comedy"), (2, "Beta (Le Beta) (1995)", "Drama"),
          (3, "Gamma (1980)", "Drama"), (4, "Delta (2001)", "Action|Comedy")]
TRAIN = [(1, 1, 5.0), (1, 2, 3.0), (1, 3, 4.5), (2, 1, 4.0), (2, 2, 2.0), (3, 1, 4.5),
         (3, 3, 3.5), (3, 4, 1.5)]
TEST = [(1, 4, 3.0), (2, 3, 3.5), (3, 2, 2.5)]

# (factor, penalty) -> {key: effect}, and (n_factors, penalty) -> test RMSE
EXPECTED = {
    ("movie", 0): {1: Q(1), 2: Q(-1), 3: Q(1, 2), 4: Q(-2)},
    ("movie", 1): {1: Q(3, 4), 2: Q(-2, 3), 3: Q(1, 3), 4: Q(-1)},
    ("user", 0): {1: Q(1, 2), 2: Q(-1, 2), 3: Q(-1, 6)},
    ("user", 1): {1: Q(19, 48), 2: Q(-13, 36), 3: Q(-13, 48)},
    ("genres", 0): {"Action|Comedy": Q(1, 12), "Drama": Q(-1, 12)},
    ("genres", 1): {"Action|Comedy": Q(37, 720), "Drama": Q(-71, 720)},
    ("year", 0): {1980: Q(-1, 12), 1995: Q(1, 60), 2001: Q(1, 12)},
    ("year", 1): {1980: Q(73, 540), 1995: Q(59, 1080), 2001: Q(-281, 720)},
}
RMSE = {(1, 0): 0.912871, (1, 1): 0.396746, (2, 0): 0.585314, (2, 1): 0.071946,
        (3, 0): 0.550673, (3, 1): 0.081779, (4, 0): 0.508811, (4, 1): 0.256072}


def _table(spark, rows):
    ratings = spark.createDataFrame([(u, m, r, 0) for u, m, r in rows],
                                    "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT")
    movies = spark.createDataFrame(MOVIES, "movieId BIGINT, title STRING, genres STRING")
    return cleaning.build_rating_table(ratings, cleaning.clean_movies(movies))


@pytest.fixture(scope="module")
def fitted(spark):
    train, test = _table(spark, TRAIN), _table(spark, TEST)
    model = effects.fit_effects(train, [0.0, 1.0])
    return model, test


def test_mean(fitted):
    model, _ = fitted
    assert model.mu == pytest.approx(3.5)


@pytest.mark.parametrize("factor,k", [(f, k) for f in ("movie", "user", "genres", "year")
                                      for k in (0, 1)])
def test_effects_are_exact(fitted, factor, k):
    model, _ = fitted
    key = dict(model.factors)[factor]
    got = {r[key]: r["b"] for r in model.effect(factor, k).collect()}
    want = EXPECTED[(factor, k)]
    assert set(got) == set(want)
    for key_value, value in want.items():
        assert got[key_value] == pytest.approx(float(value), abs=1e-12)


def test_test_rmse_per_factor_count_and_penalty(fitted):
    model, test = fitted
    rows = effects.rmse_by_penalty(model, test).collect()
    got = {(r["n_factors"], r["lambda"]): r["rmse"] for r in rows}
    for (f, lam), value in RMSE.items():
        assert got[(f, float(lam))] == pytest.approx(value, abs=1e-6)


def test_batched_grid_equals_separate_fits(spark, fitted):
    model, test = fitted
    single = effects.fit_effects(_table(spark, TRAIN), [1.0])
    for name, key in model.factors:
        a = {r[key]: r["b"] for r in model.effect(name, 1).collect()}
        b = {r[key]: r["b"] for r in single.effect(name, 0).collect()}
        assert a.keys() == b.keys()
        for x in a:
            assert a[x] == pytest.approx(b[x], abs=1e-12)


def test_unseen_movie_gives_null_prediction_and_rmse(spark, fitted):
    model, _ = fitted
    unseen = _table(spark, [(1, 4, 3.0)]).withColumn("movieId", effects.F.lit(99).cast("long"))
    scored = model.transform(unseen).collect()
    assert scored[0]["pred"] is None
    rows = effects.rmse_by_penalty(model, unseen).collect()
    assert all(r["rmse"] is None for r in rows)


def test_null_year_group_applies_when_scoring(spark):
    # a made-up catalogue with one title that has no year
    movies = spark.createDataFrame([(1, "No Year", "Drama"), (2, "Dated (1990)", "Drama")],
                                   "movieId BIGINT, title STRING, genres STRING")
    ratings = spark.createDataFrame([(1, 1, 4.0, 0), (2, 1, 3.0, 0), (1, 2, 2.0, 0), (2, 2, 5.0, 0)],
                                    "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT")
    table = cleaning.build_rating_table(ratings, cleaning.clean_movies(movies))
    model = effects.fit_effects(table, [0.0])
    years = {r["year_released"] for r in model.effect("year").collect()}
    assert years == {None, 1990}
    preds = model.transform(table).collect()
    assert all(r["pred"] is not None for r in preds)
