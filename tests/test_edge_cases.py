"""Edge cases of parsing, cleaning, splitting, ranking and binning."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise.functions.quantiles import exact_quantiles
from ratewise.operators import cleaning, histogram, profiling, ranking, reshape, sampling


def _lines(spark, values):
    return spark.createDataFrame([(v,) for v in values], "line STRING")


def test_titles_split_at_the_last_parenthesised_group(spark):
    # made-up catalogue rows with odd titles
    movies = spark.createDataFrame(
        [(1, "Beta (Le Beta) (1995)", "Drama"), (2, "Serial (2007-)", None), (3, "No Year", ""),
         (4, "Blank (1999) ", "Drama"), (5, "Zeta (1990)", "B"), (5, "Alpha (1991)", None),
         (5, "Alpha (1991)", "A")],
        "movieId BIGINT, title STRING, genres STRING")
    got = {r["movieId"]: (r["raw_title"], r["title"], r["genres"], r["year_released"])
           for r in cleaning.clean_movies(movies).collect()}
    assert got[1] == ("Beta (Le Beta) (1995)", "Beta (Le Beta)", "Drama", 1995)
    assert got[2] == ("Serial (2007-)", "Serial", None, None)
    assert got[3] == ("No Year", None, "", None)
    assert got[4] == ("Blank (1999) ", None, "Drama", None)
    assert got[5] == ("Alpha (1991)", "Alpha", "A", 1991)


def test_clean_ratings_keeps_latest_then_larger(spark):
    # made-up rating log with repeats, re-rates and invalid values
    ratings = spark.createDataFrame(
        [(1, 1, 3.0, 10), (1, 1, 3.0, 10), (1, 1, 4.0, 20), (1, 1, 2.0, 20), (2, 1, 4.25, 5),
         (2, 1, None, 6), (2, 2, 5.0, None), (3, 9, 0.5, 1), (3, 9, 6.0, 2)],
        "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT")
    got = sorted(tuple(r) for r in cleaning.clean_ratings(ratings).collect())
    assert got == [(1, 1, 4.0, 20), (3, 9, 0.5, 1)]


def test_clean_ratings_handles_times_before_1970_and_half_stars(spark):
    # made-up rows: negative epoch seconds, a tie on time, every half step
    rows = [(1, 1, 3.0, -5), (1, 1, 4.5, -5), (1, 1, 5.0, -6), (2, 2, 0.5, 0), (2, 2, 0.5, -1)]
    rows += [(3, m, m / 2, 1_700_000_000) for m in range(1, 11)]
    ratings = spark.createDataFrame(rows, "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT")
    got = sorted(tuple(r) for r in cleaning.clean_ratings(ratings).collect())
    want = [(1, 1, 4.5, -5), (2, 2, 0.5, 0)] + [(3, m, m / 2, 1_700_000_000) for m in range(1, 11)]
    assert got == want


def test_quartiles_interpolate(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,)], "x DOUBLE")
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    assert (q[0.25], q[0.5], q[0.75]) == pytest.approx((1.75, 2.5, 4.75))


def test_quartiles_by_refinement_match_numpy(spark):
    import numpy as np
    values = [(int(v),) for v in np.random.default_rng(7).integers(0, 10 ** 12, 50000)]
    df = spark.createDataFrame(values, "x BIGINT")
    q = exact_quantiles(df, "x", [0.25, 0.5, 0.75])
    arr = np.array([v for (v,) in values], dtype=float)
    for f in (0.25, 0.5, 0.75):
        assert q[f] == pytest.approx(float(np.quantile(arr, f)), rel=1e-12)


def test_distinct_counts_count_null_as_a_value(spark):
    df = spark.createDataFrame([(1, 1, "A"), (2, 1, None), (2, 1, "")],
                               "userId BIGINT, movieId BIGINT, genres STRING")
    r = profiling.distinct_counts(df).first()
    assert (r["n_users"], r["n_movies"], r["n_genres"]) == (2, 1, 3)


def test_rate_is_null_in_the_release_year(spark):
    df = spark.createDataFrame([(1, 1, 4.0, 0, "A", "x", 2018), (1, 2, 3.0, 0, "B", "x", 2008)],
                               "userId BIGINT, movieId BIGINT, rating DOUBLE, timestamp BIGINT, "
                               "title STRING, genres STRING, year_released INT")
    got = {r["movieId"]: r["rate"] for r in profiling.ratings_per_year(df).collect()}
    assert got == {1: None, 2: pytest.approx(0.1)}


def test_top_k_keeps_ties(spark):
    df = spark.createDataFrame([(1, 5), (2, 4), (3, 4), (4, 3)], "id INT, n INT")
    assert ranking.top_k_with_ties(df, "n", 2).count() == 3
    assert ranking.first_k(df, [F.col("n").desc(), F.col("id")], 2).count() == 2


def test_global_positions_are_consecutive(spark):
    df = spark.range(0, 5000).select((F.col("id") * 7 % 5000).alias("v")).repartition(13)
    rows = ranking.global_positions(df, [F.col("v").desc()]).collect()
    assert sorted(r["pos"] for r in rows) == list(range(1, 5001))
    assert all(r["pos"] == 5000 - r["v"] for r in rows)


def test_histogram_bins_are_right_closed_and_centred(spark):
    df = spark.createDataFrame([(0.0,), (0.5,), (1.0,), (2.0,)], "x DOUBLE")
    got = [(r["bin"], r["center"], r["n"]) for r in
           histogram.histogram(df, "x", bins=3).orderBy("bin").collect()]
    assert got == [(0, 0.0, 2), (1, 1.0, 1), (2, 2.0, 1)]


def test_histogram_of_equal_values_uses_width_a_tenth(spark):
    df = spark.createDataFrame([(2.0,), (2.0,)], "x DOUBLE")
    got = histogram.histogram(df, "x", bins=30).collect()
    assert [(r["bin"], r["n"]) for r in got] == [(20, 2)]


def test_user_means_need_a_hundred_users(spark):
    def users(n):
        return spark.createDataFrame([(u, 1, 3.0) for u in range(n)],
                                     "userId BIGINT, movieId BIGINT, rating DOUBLE")
    assert profiling.mean_by_user(users(99)).count() == 0
    assert profiling.mean_by_user(users(100)).count() == 100


def test_equal_ratings_form_one_stratum(spark):
    df = spark.createDataFrame([(u, 1, 4.0) for u in range(11)],
                               "userId BIGINT, movieId BIGINT, rating DOUBLE")
    drawn = sampling.stratified_draw(df, seed=1, p="0.1")
    assert {r["stratum"] for r in drawn.collect()} == {0}
    assert drawn.where("drawn").count() == 2


def test_cold_start_rows_return_or_drop(spark):
    # movie 99 has one rating, so drawing it leaves the movie unseen
    rows = [(u, m, float(1 + (u + m) % 5)) for u in range(40) for m in range(5)] + [(0, 99, 5.0)]
    df = spark.createDataFrame(rows, "userId BIGINT, movieId BIGINT, rating DOUBLE")
    for seed in range(1, 200):
        labelled = sampling.stratified_draw(df, seed=seed, p="0.5")
        if labelled.where("movieId = 99 AND drawn").count():
            break
    kept = sampling.holdout(df, seed, "0.5", "validation", "main", cold_start="return")
    dropped = sampling.holdout(df, seed, "0.5", "test", "train", cold_start="drop")
    assert kept.where("movieId = 99").first()["split"] == "main"
    assert dropped.where("movieId = 99").first()["split"] == "discarded"
    assert kept.count() == df.count()


def test_pivot_rejects_shared_titles(spark):
    main = spark.createDataFrame([(1, 1, 4.0), (1, 2, 3.0)],
                                 "userId BIGINT, movieId BIGINT, rating DOUBLE")
    top = spark.createDataFrame([(1,), (2,)], "movieId BIGINT")
    titles = spark.createDataFrame([(1, "Same (1990)"), (2, "Same (1990)")],
                                   "movieId BIGINT, raw_title STRING")
    with pytest.raises(reshape.PivotConflict):
        reshape.pivot_cells(main, top, titles, [1])
