"""Jobs around a model in use, against plain versions on small made-up rows."""

from __future__ import annotations

import math
import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.operators import backtest, catalogue, dense_core, effects, intervals, recommend
from ratewise.plans import modelling
from ratewise.sources import tables
from ratewise.store import input_fingerprint
from ratewise.streaming import ingest

TABLE = "userId long, movieId long, rating double, timestamp long, title string, genres string, year_released int"


def made_up_ratings(users: int = 60, movies: int = 25) -> list[tuple[int, int, float]]:
    """Movie 0 is rated by all; user 0 rates everything; some users give one value only."""
    rng = random.Random(5)
    return [(u, m, 3.0 if u % 9 == 1 else rng.randint(1, 10) / 2)
            for u in range(users) for m in range(movies) if u == 0 or m == 0 or rng.random() < 0.2]


def rating_table(spark, rows):
    return spark.createDataFrame([(u, m, r, 0, f"Film {m}", "Drama", 1990) for u, m, r in rows], TABLE)


def test_backtest_of_one_year_or_none(spark):
    table = rating_table(spark, made_up_ratings())
    (only,) = backtest.yearly_backtest(table, 1.0).collect()
    assert tuple(only) == (1970, 0, 0, table.count(), None, None)
    assert backtest.yearly_backtest(table.limit(0), 1.0).collect() == []


def test_lists_without_liked_movies_have_no_ratios(spark):
    lists = spark.createDataFrame([("a", 1, 1, 7), ("a", 1, 2, 8), ("a", 2, 1, 7)], "list string, userId long, rank int, movieId long")
    liked = spark.createDataFrame([(1, 8), (1, 9), (3, 7)], "userId long, movieId long")
    rows = sorted(tuple(r) for r in recommend.list_quality(lists, liked, 4, ["a", "b"], 2).collect())
    assert rows == [("a", 1, 2, 0, 0.0, 0.0, 0.25), ("a", 2, 2, 1, 0.25, 0.25, 0.5),
                    ("b", 1, 2, 0, 0.0, 0.0, 0.0), ("b", 2, 2, 0, 0.0, 0.0, 0.0)]
    nobody = recommend.list_quality(lists, liked.limit(0), 4, ["a"], 2).collect()
    assert [(r["users"], r["hits"], r["precision"], r["recall"]) for r in nobody] == [(0, 0, None, None)] * 2


def test_readers_of_running_counts_start_from_a_snapshot(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(ingest, "BATCHES_PER_SNAPSHOT", 2)
    landing = str(tmp_path / "lines")
    for batch in range(5):
        spark.createDataFrame([(f"{batch}::{m}::{batch + 1}::9",) for m in range(batch + 1)], "line string") \
            .coalesce(1).write.mode("append").parquet(landing)
        changes = ingest.run_count_stream(spark, landing, "*.parquet", str(tmp_path / "out"))
    counts = {r["movieId"]: (r["n"], r["mean_rating"]) for r in ingest.read_counts(spark, changes).collect()}
    assert counts == {m: (5 - m, sum(range(m + 1, 6)) / (5 - m)) for m in range(5)}
    files = ingest.latest_counts(spark, changes).inputFiles()
    assert files and not any(f"/{b:09d}/" in f for f in files for b in range(4))  # only batch 4 is read beside the snapshot


def test_gain_intervals_equal_plain_resampling(spark):
    rng = np.random.default_rng(3)
    common = rng.normal(0, 1, 5000)
    errors = np.stack([common, 0.97 * common + rng.normal(0, 0.2, 5000), common], axis=1)
    rows = spark.createDataFrame([(i, *map(float, e)) for i, e in enumerate(errors)], "id long, a double, b double, c double")
    found = intervals.gain_intervals(rows, [F.col(c) for c in "abc"], ["id"]).collect()
    draws = [np.sqrt((errors[rng.integers(0, 5000, 5000)] ** 2).mean(axis=0)) for _ in range(2000)]
    lo, hi = np.quantile([d[0] - d[1] for d in draws], [0.025, 0.975])
    first = found[0]
    assert first["gain"] == pytest.approx(np.sqrt((errors[:, 0] ** 2).mean()) - np.sqrt((errors[:, 1] ** 2).mean()))
    assert abs(first["lo"] - lo) < 0.15 * (hi - lo) and abs(first["hi"] - hi) < 0.15 * (hi - lo)
    assert tuple(found[1]) == (1, 3, 0.0, 0.0, 0.0)
    assert all(r["lo"] is None for r in intervals.gain_intervals(rows.limit(0), [F.col("a"), F.col("b")], ["id"]).collect())


def test_shared_tastes_improve_predictions(spark, sf001):
    error = lambda c: F.sqrt(F.avg((F.col("rating") - F.col(c)) ** 2))
    base, pred = modelling.residual_matrix_factorisation(spark, sf001).agg(error("base"), error("pred")).first()
    assert pred < 0.9 * base


def test_a_replaced_part_file_changes_the_fingerprint(spark, tmp_path):
    part = tmp_path / "t.parquet" / "day=1" / "part-0"
    part.parent.mkdir(parents=True)
    seen = []
    for k, text in enumerate(["one", "two"]):
        part.write_text(text)
        os.utime(part, (1000 + k, 1000 + k))
        seen.append(input_fingerprint(spark, str(tmp_path / "t.parquet")))
    assert seen[0] != seen[1]


def test_the_dense_core_equals_dropping_rows_one_by_one(spark):
    # made up; the chain of users 100 to 119 falls apart link by link
    rows = {(u, m) for u, m, _ in made_up_ratings()} | {(u, 500 + u + k) for u in range(100, 120) for k in (0, 1)}
    data = spark.createDataFrame(sorted((u, m, 3.0, u * m) for u, m in rows),
                                 "userId long, movieId long, rating double, timestamp long").repartition(3)
    for min_user, min_movie in ((1, 1), (2, 2), (5, 9), (7, 13), (99, 99)):
        left, before = set(rows), None
        while left != before:
            before = set(left)
            for u, m in before:
                if sum(x == u for x, _ in left) < min_user or sum(y == m for _, y in left) < min_movie:
                    left.discard((u, m))
        core = dense_core.dense_core(data, min_user, min_movie)
        assert sorted(tuple(r) for r in core.collect()) == sorted((u, m, 3.0, u * m) for u, m in left)
    assert dense_core.dense_core(data.limit(0), 2, 2).collect() == []


def test_a_catalogue_taken_in_twice_changes_nothing(spark):
    columns = "movieId long, raw_title string, title string, genres string, year_released int"
    old = spark.createDataFrame([(1, "A (1990)", "A", "X", 1990), (2, "B", None, None, None), (3, "C", None, "Y", None),
                                 (4, "D", None, None, None), (5, "E", None, "Z", None)], columns)
    new = spark.createDataFrame([(1, "a (1990)", "a", "", 1990), (2, "B", None, "", None), (3, "C", None, "Y|Z", None),
                                 (4, "D", None, "Q", None), (6, "F", None, "", None)], columns)
    updated = catalogue.merge_catalogues(old, new)
    assert sorted(tuple(r) for r in updated.collect()) == [
        (1, "changed", "a (1990)", "a", "X", 1990), (2, "same", "B", None, None, None),
        (3, "changed", "C", None, "Y|Z", None), (4, "changed", "D", None, "Q", None),
        (5, "missing", "E", None, "Z", None), (6, "added", "F", None, "", None)]
    again = catalogue.merge_catalogues(updated.drop("change"), new)
    assert {r["movieId"]: r["change"] for r in again.collect()} == {
        5: "missing", **dict.fromkeys((1, 2, 3, 4, 6), "same")}
    assert {r["change"] for r in catalogue.merge_catalogues(old, new.limit(0)).collect()} == {"missing"}


def test_a_stopped_error_stream_counts_every_row_once(spark, tmp_path):
    model = effects.fit_effects(rating_table(spark, made_up_ratings()), [1.0])
    films = spark.createDataFrame([(m, "Drama", 1990) for m in range(25)], "movieId long, genres string, year_released int")
    (tmp_path / "in").mkdir()
    lines = [["1::0::4::0", "2::0::3::2678400", "999::0::2::5", "x"], ["1::0::4::0", "1::0::9::0"], ["3::0::1::-1", "3::0::1::7"]]
    for k, part in enumerate(lines):  # each run finds one more file
        spark.createDataFrame([(x,) for x in part], "line string").toPandas().to_parquet(tmp_path / "in" / f"{k}.parquet")
        months = ingest.run_error_stream(spark, str(tmp_path / "in"), "*.parquet", str(tmp_path / "out"), model, films)
    found = {(r["year"], r["month"]): r for r in ingest.read_errors(spark, months).collect()}
    rated = spark.createDataFrame([(1, 0, 4.0), (1, 0, 4.0), (3, 0, 1.0)], "userId long, movieId long, rating double")
    errors = [r["pred"] - r["rating"] for r in model.transform(rated.join(films, "movieId")).collect()]
    january = found[1970, 1]
    assert set(found) == {(1970, 1), (1970, 2)} and (january["n"], january["n_unseen"]) == (4, 1)
    assert january["rmse"] == pytest.approx(math.sqrt(sum(e * e for e in errors) / 3))
    assert january["mean_error"] == pytest.approx(sum(errors) / 3)
