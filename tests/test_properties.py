"""Laws the jobs must satisfy, checked against brute force or exact round trips."""

from __future__ import annotations

import shutil
import tempfile
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import cleaning, effects, profiling, recommend, sampling, smoothing
from ratewise.plans import explore, holdouts, modelling
from ratewise.plans.context import pipeline_for
from ratewise.sources import tables


def test_validation_split_laws(spark, sf001):
    split = holdouts.validation_holdout(spark, sf001)
    table = pipeline_for(spark, sf001).rating_table()
    assert split.count() == table.count()
    assert split.select("userId", "movieId").distinct().count() == split.count()
    main = split.where("split = 'main'")
    val = split.where("split = 'validation'")
    assert val.join(main.select("movieId").distinct(), "movieId", "left_anti").count() == 0
    assert val.join(main.select("userId").distinct(), "userId", "left_anti").count() == 0


def test_test_split_laws(spark, sf001):
    counts = {r["holdout"]: r for r in holdouts.holdout_counts(spark, sf001).collect()}
    v, t = counts["validation"], counts["test"]
    assert v["kept"] + v["remaining"] == v["input"]
    assert t["kept"] + t["moved"] + t["remaining"] == t["input"]
    assert t["input"] == v["remaining"]


def test_draw_does_not_depend_on_partitioning(spark, sf001):
    table = pipeline_for(spark, sf001).rating_table()
    a = sampling.stratified_draw(table, 1, "0.1").where("drawn").select("userId", "movieId")
    b = sampling.stratified_draw(table.repartition(17, "rating"), 1, "0.1") \
        .where("drawn").select("userId", "movieId")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_histogram_counts_sum_to_the_input(spark, sf001):
    total = sum(r["n"] for r in explore.movie_activity_histogram(spark, sf001).collect())
    assert total == explore.ratings_per_movie(spark, sf001).count()


def test_loess_reproduces_a_quadratic(spark):
    xs = np.arange(0, 40, dtype=float)
    pts = spark.createDataFrame([(float(x), float(2 - 0.5 * x + 0.03 * x * x)) for x in xs],
                                "x DOUBLE, y DOUBLE")
    rows = smoothing.loess(pts, "x", "y").collect()
    assert len(rows) == 80
    for r in rows:
        assert r["fit"] == pytest.approx(2 - 0.5 * r["x"] + 0.03 * r["x"] ** 2, abs=1e-6)


def test_spline_matches_the_generating_curve(spark):
    rng = np.random.default_rng(3)
    xs = rng.uniform(0, 10, 3000)
    ys = np.sin(xs) + rng.normal(0, 0.1, xs.size)
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x DOUBLE, y DOUBLE")
    rows = smoothing.spline_smooth(pts, "x", "y").collect()
    err = max(abs(r["fit"] - np.sin(r["x"])) for r in rows if 0.5 < r["x"] < 9.5)
    assert err < 0.1
    assert all(r["lo"] <= r["fit"] <= r["hi"] for r in rows)


def test_spline_reproduces_a_cubic_exactly(spark):
    # the penalty acts on the knot terms only, so a cubic is fitted exactly
    def cubic(x):
        return 3.2 + 0.4 * x - 0.05 * x ** 2 + 0.002 * x ** 3

    xs = np.linspace(0, 30, 1500)
    pts = spark.createDataFrame([(float(a), float(cubic(a))) for a in xs], "x DOUBLE, y DOUBLE")
    rows = smoothing.spline_smooth(pts, "x", "y").orderBy("pos").collect()
    assert len(rows) == 80
    for r in rows:
        assert r["fit"] == pytest.approx(cubic(r["x"]), abs=1e-6)
        assert r["hi"] - r["lo"] < 1e-4


def test_popularity_trend_is_the_spline_of_its_points(spark, sf001):
    points = explore.ratings_per_year(spark, sf001).where("rate IS NOT NULL") \
        .select("rate", "rating").toPandas()
    local = spark.createDataFrame([(float(a), float(b)) for a, b in points.itertuples(index=False)],
                                  "rate DOUBLE, rating DOUBLE").repartition(3)
    want = smoothing.spline_smooth(local, "rate", "rating").orderBy("pos").collect()
    got = explore.popularity_trend(spark, sf001).orderBy("pos").collect()
    assert [r["pos"] for r in got] == list(range(1, 81))
    assert points["rate"].min() == pytest.approx(got[0]["x"])
    assert points["rate"].max() == pytest.approx(got[-1]["x"])
    for g, w in zip(got, want):
        for c in ("x", "fit", "se", "lo", "hi"):
            assert g[c] == pytest.approx(w[c], rel=1e-6, abs=1e-9)
        assert g["lo"] <= g["fit"] <= g["hi"]


def test_approximate_answers_are_within_their_bounds(spark, sf001):
    clean = pipeline_for(spark, sf001).clean_ratings()
    n = clean.count()
    for r in explore.approx_rating_quantiles(spark, sf001).collect():
        col = F.col(r["column"]).cast("double")
        below = clean.where(col < r["value"]).count()
        at_or_below = clean.where(col <= r["value"]).count()
        assert below <= r["fraction"] * n + 0.01 * n
        assert at_or_below >= r["fraction"] * n - 0.01 * n
    est = explore.approx_distinct_counts(spark, sf001).first()
    exact_users = clean.select("userId").distinct().count()
    exact_movies = clean.select("movieId").distinct().count()
    assert abs(est["n_users"] - exact_users) <= 0.05 * exact_users
    assert abs(est["n_movies"] - exact_movies) <= 0.05 * exact_movies


def test_recommendations_match_brute_force(spark):
    rng = np.random.default_rng(11)
    # made-up ratings: 60 users, 40 movies, one user who rated nearly everything
    rows = []
    for u in range(60):
        k = 39 if u == 0 else int(rng.integers(1, 12))
        for m in (int(x) for x in rng.choice(40, size=k, replace=False)):
            rows.append((u, m, float(rng.integers(1, 11)) / 2, 0, f"g{m % 3}", 1990 + m % 4))
    main = spark.createDataFrame(rows, "userId BIGINT, movieId BIGINT, rating DOUBLE, "
                                       "timestamp BIGINT, genres STRING, year_released INT")
    model = effects.fit_effects(main, [2.0])
    got = recommend.recommend_top_k(main, model, k=5).toPandas()
    eff = {name: {r[0]: r["b"] for r in model.effect(name).collect()}
           for name, _ in model.factors}
    movies = {m: (g, y) for _, m, _, _, g, y in rows}
    rated = {}
    for u, m, *_ in rows:
        rated.setdefault(u, set()).add(m)
    for u in rated:
        cands = []
        for m, (g, y) in movies.items():
            if m in rated[u]:
                continue
            pred = model.mu + eff["movie"][m] + eff["user"][u] + eff["genres"][g] + eff["year"][y]
            cands.append((-pred, m))
        want = [m for _, m in sorted(cands)[:5]]
        have = got[got.userId == u].sort_values("rank")["movieId"].tolist()
        assert have == want


def test_recommendations_search_deeper_for_heavy_raters(spark):
    rng = np.random.default_rng(5)
    # made-up ratings: 300 movies; a few users rated 280 to 299 of them, so
    # their unrated movies lie beyond the first search depths
    rows = []
    for u in range(30):
        k = int(rng.integers(280, 300)) if u < 4 else int(rng.integers(1, 20))
        for m in (int(x) for x in rng.choice(300, size=k, replace=False)):
            rows.append((u, m, float(rng.integers(1, 11)) / 2, 0, f"g{m % 5}", 1980 + m % 7))
    main = spark.createDataFrame(rows, "userId BIGINT, movieId BIGINT, rating DOUBLE, "
                                       "timestamp BIGINT, genres STRING, year_released INT")
    model = effects.fit_effects(main, [1.0])
    got = recommend.recommend_top_k(main, model, k=10).toPandas()
    eff = {name: {r[0]: r["b"] for r in model.effect(name).collect()}
           for name, _ in model.factors}
    movies = {m: (g, y) for _, m, _, _, g, y in rows}
    rated = {}
    for u, m, *_ in rows:
        rated.setdefault(u, set()).add(m)
    for u in rated:
        cands = sorted((-(model.mu + eff["movie"][m] + eff["user"][u] + eff["genres"][g]
                          + eff["year"][y]), m)
                       for m, (g, y) in movies.items() if m not in rated[u])
        want = [m for _, m in cands[:10]]
        have = got[got.userId == u].sort_values("rank")["movieId"].tolist()
        assert have == want, u


def test_leaderboard_has_eight_steps(spark, sf001):
    board = modelling.model_leaderboard(spark, sf001).orderBy("step").collect()
    assert [r["step"] for r in board] == list(range(1, 9))
    assert board[6]["penalty"] == board[7]["penalty"]
    assert all(r["rmse"] is not None for r in board)


def test_no_python_udfs_in_the_model_plans(spark, sf001):
    p = pipeline_for(spark, sf001)
    plans = [effects.rmse_by_penalty(p.sweep_model, p.test()),
             modelling.predict_ratings(spark, sf001),
             holdouts.validation_holdout(spark, sf001)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_fact_table_aggregates_are_hash_aggregates(spark, sf001):
    # a sort-based aggregate sorts every input row; over the rating log and the
    # rating table only hash aggregates (combined map-side) should appear
    p = pipeline_for(spark, sf001)
    main = p.main()
    plans = [cleaning.clean_ratings(tables.read_ratings(spark, sf001)),
             profiling.ratings_per_year(main),
             explore.top_by_yearly_rate(spark, sf001),
             modelling.movie_profile(spark, sf001),
             modelling.user_profile(spark, sf001),
             explore.ratings_per_movie(spark, sf001),
             explore.genre_popularity(spark, sf001),
             recommend.recommend_top_k(main, p.final_model, k=3)]
    for df in plans:
        text = df._jdf.queryExecution().executedPlan().toString()
        assert "SortAggregate" not in text, text


def test_split_readers_prune_partitions_and_columns(spark, sf001):
    # the hold-outs are written partitioned by split: a reader of one split
    # lists only that folder, and a two-column projection reads two columns
    p = pipeline_for(spark, sf001)
    for df, split in ((p.validation(), "validation"), (p.main(), "main"),
                      (p.test(), "test"), (p.train(), "train")):
        text = df.select("userId", "rating")._jdf.queryExecution().executedPlan().toString()
        assert "PartitionFilters: [isnotnull(split" in text and "(split#" in text, text
        assert f"= {split})" in text, text
        assert "ReadSchema: struct<userId:bigint,rating:double>" in text, text


def _numpy_loess(xs, ys, grid, span=0.75):
    n = len(xs)
    q = int(np.floor(span * n))
    out = []
    for x0 in grid:
        d = np.abs(xs - x0)
        h = np.sort(d)[q - 1]
        w = np.where(d < h, (1 - (d / h) ** 3) ** 3, 0.0)
        if (w > 0).sum() < 3:
            out.append(None)
            continue
        u = xs - x0
        X = np.stack([np.ones_like(u), u, u * u], axis=1)
        beta = np.linalg.solve(X.T @ (w[:, None] * X), X.T @ (w * ys))
        out.append(beta[0])
    return out


def test_release_year_trend_matches_brute_force(spark, sf001):
    points = explore.mean_by_release_year(spark, sf001).where("year_released IS NOT NULL").toPandas()
    xs = points["year_released"].to_numpy(float)
    ys = points["rating"].to_numpy(float)
    rows = explore.release_year_trend(spark, sf001).orderBy("pos").collect()
    grid = np.linspace(xs.min(), xs.max(), 80)
    want = _numpy_loess(xs, ys, grid)
    assert [r["pos"] for r in rows] == list(range(1, 81))
    for r, g, w in zip(rows, grid, want):
        assert r["x"] == pytest.approx(g)
        if w is None:
            assert r["fit"] is None
        else:
            assert r["fit"] == pytest.approx(w, abs=1e-8)


def _numpy_loess_weights(xs, at, span=0.75):
    """One row per place: the weight of every point's y in the fit there."""
    rows = []
    for x0 in at:
        u = xs - x0
        h = np.sort(np.abs(u))[int(span * len(xs)) - 1]
        w = np.clip(1 - (np.abs(u) / h) ** 3, 0, None) ** 3
        X = np.stack([np.ones_like(u), u, u * u], axis=1)
        rows.append(np.linalg.solve(X.T @ (w[:, None] * X), X.T * w)[0])
    return np.array(rows)


def test_release_year_band_matches_brute_force(spark, sf001):
    points = explore.mean_by_release_year(spark, sf001).where("year_released IS NOT NULL").toPandas()
    xs, ys = points["year_released"].to_numpy(float), points["rating"].to_numpy(float)
    rows = explore.release_year_band(spark, sf001).orderBy("pos").toPandas()
    # the variance comes from a fit at every point here, not from interpolated ones
    own = _numpy_loess_weights(xs, xs)
    free = len(xs) - 2 * np.trace(own) + (own ** 2).sum()
    deviation = np.sqrt(((ys - own @ ys) ** 2).sum() / free)
    weights = _numpy_loess_weights(xs, np.linspace(xs.min(), xs.max(), 80))
    se = deviation * np.sqrt((weights ** 2).sum(axis=1))
    assert np.allclose(rows["fit"], weights @ ys, atol=1e-8)
    assert np.allclose(rows["se"] / rows["se"][0], se / se[0], rtol=1e-6)
    assert np.allclose(rows["se"], se, rtol=0.01)
    assert np.allclose(rows["hi"] - rows["lo"], 2 * smoothing.Z95 * rows["se"])


def test_loess_band_of_few_points(spark):
    empty = spark.createDataFrame([], "x DOUBLE, y DOUBLE")
    assert smoothing.loess_band(empty, "x", "y").count() == 0
    same = spark.createDataFrame([(2.0, 1.0), (2.0, 3.0), (None, 1.0)], "x DOUBLE, y DOUBLE")
    assert {(r["fit"], r["se"]) for r in smoothing.loess_band(same, "x", "y").collect()} == {(None, None)}


def test_loess_bandwidth_search_on_many_points_matches_brute_force(spark):
    # More distinct distances per grid point than one pass brings back, so the
    # bandwidth search refines buckets; repeated x values add ties at the cut.
    rng = np.random.default_rng(11)
    xs = rng.uniform(0, 50, 3500)
    xs = np.concatenate([xs, xs[:500]])
    ys = np.cos(xs / 8) + rng.normal(0, 0.2, xs.size)
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in zip(xs, ys)], "x DOUBLE, y DOUBLE")
    rows = smoothing.loess(pts, "x", "y").orderBy("pos").collect()
    grid = [r["x"] for r in rows]
    want = _numpy_loess(xs, ys, np.array(grid))
    for r, w in zip(rows, want):
        assert r["fit"] == pytest.approx(w, abs=1e-8)


def test_user_movie_pivot_matches_brute_force(spark, sf001):
    p = pipeline_for(spark, sf001)
    main = p.main().toPandas()
    titles = p.clean_movies().select("movieId", "raw_title").toPandas()
    counts = main.groupby("movieId").size()
    top = counts[counts >= counts.sort_values(ascending=False).iloc[4]].index
    users = list(range(1, 11))
    rated = main[main.userId.isin(users) & main.movieId.isin(top)]
    want = set()
    for u in sorted(set(rated.userId)):
        for m in top:
            cell = rated[(rated.userId == u) & (rated.movieId == m)]["rating"]
            want.add((u, int(m), titles.set_index("movieId").loc[m, "raw_title"],
                      float(cell.iloc[0]) if len(cell) else None))
    got = {(r["userId"], r["movieId"], r["raw_title"], r["rating"])
           for r in explore.user_movie_pivot(spark, sf001).collect()}
    assert got == want


def test_factorisation_improves_held_out_error_on_low_rank_data(spark):
    from ratewise.operators.factorise import residual_factorisation
    # made-up ratings with a rank-2 user x movie interaction on top of additive effects
    rng = np.random.default_rng(21)
    users, movies = rng.normal(0, 1, (300, 2)), rng.normal(0, 1, (120, 2))
    rows = []
    for u in range(300):
        for m in rng.choice(120, size=40, replace=False):
            m = int(m)
            r = 3.5 + 0.3 * np.sin(m) + 0.2 * np.cos(u) + 0.6 * float(users[u] @ movies[m])
            rows.append((u, m, float(r + rng.normal(0, 0.1)), 0, "g", 2000,
                         "test" if rng.random() < 0.2 else "train"))
    df = spark.createDataFrame(rows, "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT, "
                                     "genres STRING, year_released INT, part STRING")
    train, test = df.where("part = 'train'"), df.where("part = 'test'")
    model = effects.fit_effects(train, [1.0])
    test = test.join(train.select("userId").distinct(), "userId", "left_semi") \
               .join(train.select("movieId").distinct(), "movieId", "left_semi")
    res = {r["method"]: r["rmse"] for r in
           residual_factorisation(train, test, model, rank=4, reg=0.05, max_iter=10).collect()}
    assert res["four effects + residual factors"] < 0.7 * res["four effects"]
