"""Scoring at scale: what is shuffled, and ties that only rounding decides."""

from __future__ import annotations

import pytest

from ratewise.operators import effects, recommend
from ratewise.plans import modelling
from ratewise.plans.context import pipeline_for


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_scored_rows_are_not_shuffled_by_genre_or_year(spark, sf0001):
    p = pipeline_for(spark, sf0001)
    model, test = p.sweep_model, p.test()
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for df in (effects.rmse_by_penalty(model, test), modelling.predict_ratings(spark, sf0001)):
            text = plan_of(df)
            assert "BroadcastHashJoin" in text
            assert "hashpartitioning(coalesce(genres" not in text
            assert "hashpartitioning(coalesce(year_released" not in text
        text = plan_of(recommend.recommend_top_k(p.main(), p.final_model, k=3))
        assert "BroadcastHashJoin [pos" in text and "SortMergeJoin [pos" not in text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_large_effect_tables_are_joined_by_a_shuffle_with_the_same_result(spark, sf0001, monkeypatch):
    p = pipeline_for(spark, sf0001)
    sent = {tuple(r) for r in p.final_model.transform(p.validation()).collect()}
    monkeypatch.setattr(effects, "MOST_SENT", 0)
    assert {tuple(r) for r in p.final_model.transform(p.validation()).collect()} == sent


def test_user_effects_of_many_penalties_are_not_shuffled(spark, sf0001, monkeypatch):
    p = pipeline_for(spark, sf0001)
    nobody = [(None, 1, 4.0, "g", 2000), (None, 2, 1.5, "g", 2000)]  # made-up rows without a user
    train, test = (rows.select("userId", "movieId", "rating", "genres", "year_released").unionByName(
        spark.createDataFrame(nobody, "userId long, movieId long, rating double, genres string, year_released int"))
        for rows in (p.train(), p.test()))
    grid = effects.penalty_grid(0, 5, 0.25)

    def found(model) -> tuple:
        curve = {r[:2]: r[2] for r in effects.rmse_by_penalty(model, test, n_factors=[2]).collect()}
        return curve, {r["userId"]: r["b"] for r in model.effect("user", 3).collect()}

    small = found(effects.fit_effects(train, grid))
    monkeypatch.setattr(effects, "MOST_SENT", 0)
    model = effects.fit_effects(train, grid)
    curve, users = found(model)
    assert curve == pytest.approx(small[0], abs=1e-9)
    assert None in users and users == pytest.approx(small[1], abs=1e-9)

    def shuffled(df) -> list[str]:
        df.collect()
        text = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
        return [line for line in text.splitlines() if " Exchange " in line]

    assert len([x for x in shuffled(model.attach(test.select("userId", "rating", "movieId"), 2)) if "_value" in x]) == 2
    # one penalty alone takes one sum per user
    plan = model.at([1.0]).tables["user"].select("userId", "b")._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("sum(") == 1


def test_movies_equal_but_for_rounding_are_ranked_by_their_full_prediction(spark):
    # made-up effects: every movie's effects add up to 0.3 but for rounding errors
    movies = {m: (0.1 * m, 0.3 - 0.1 * m) for m in range(60)}
    users = {0: 0.7, 1: -0.123, 2: 1 / 3}
    rows = [(0, m, 3.0, f"g{m}", 2000) for m in range(0, 60, 7)] + [(1, m, 3.0, f"g{m}", 2000) for m in range(60)
                                                                    if m % 5] + [(2, 5, 3.0, "g5", 2000)]
    rows += [(3, m, 3.0, f"g{m}", 2000) for m in range(60)]  # rated everything
    main = spark.createDataFrame(rows, "userId long, movieId long, rating double, genres string, year_released int")
    tables = {
        "movie": spark.createDataFrame([(m, 1, [b]) for m, (b, _) in movies.items()], "movieId long, n long, b array<double>"),
        "user": spark.createDataFrame([(u, 1, [b]) for u, b in users.items()], "userId long, n long, b array<double>"),
        "genres": spark.createDataFrame([(f"g{m}", 1, [b]) for m, (_, b) in movies.items()],
                                        "genres string, n long, b array<double>"),
        "year": spark.createDataFrame([(2000, 1, [0.05])], "year_released int, n long, b array<double>"),
    }
    model = effects.EffectModel(3.5, [0.0], list(effects.DEFAULT_FACTORS), tables)
    found = recommend.recommend_top_k(main, model, k=4).collect()
    rated = {(r[0], r[1]) for r in rows}
    for u, own in users.items():
        order = sorted((-(3.5 + b + own + g + 0.05), m) for m, (b, g) in movies.items() if (u, m) not in rated)
        assert [r["movieId"] for r in sorted(found, key=lambda r: r["rank"]) if r["userId"] == u] == [m for _, m in order[:4]]
    assert not [r for r in found if r["userId"] == 3]
