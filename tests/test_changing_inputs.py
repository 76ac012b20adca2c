"""Jobs on tables that change shape: folders of part files, replaced files, empty batches, odd values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from ratewise import store
from ratewise.functions.columns import calendar_year
from ratewise.operators import cleaning, effects, reshape
from ratewise.plans import modelling
from ratewise.sources import tables

LINES = ["1::10::4::900000000", "2::10::3.5::900000001", "2::11::5::900000002", "broken"]


def write(spark, folder, name, rows, schema, mode="overwrite"):
    spark.createDataFrame(rows, schema).write.mode(mode).parquet(tables.table_path(str(folder), name))


def small_catalogue(spark, folder):
    write(spark, folder, "movies", [(m, f"Film {m} (1990)", "Drama") for m in range(6)], tables.MOVIES_SCHEMA)


def test_models_follow_replaced_ratings(spark, tmp_path):
    small_catalogue(spark, tmp_path)
    for stars in (2.0, 4.0):
        write(spark, tmp_path, "ratings", [(u, m, stars, 900000000) for u in range(30) for m in range(6)],
              tables.RATINGS_SCHEMA)
        assert modelling.model_mean(spark, str(tmp_path)).first()["mu"] == pytest.approx(stars)


@pytest.mark.parametrize("timestamp", [2**63 - 1, -2**63, 600000000000000000, -1, 0])
def test_any_timestamp_survives_cleaning(spark, timestamp):
    rows = spark.createDataFrame([(1, 1, 4.5, timestamp)], tables.RATINGS_SCHEMA)
    assert tuple(cleaning.clean_ratings(rows).first()) == (1, 1, 4.5, timestamp)


def test_calendar_year_of_far_timestamps(spark):
    seconds = {0: 1970, -1: 1969, 951782400: 2000, 1483228799: 2016, 1483228800: 2017,
               1483228800 + 146097 * 86400 * 1000: 402017, -62135596801: 0}
    rows = spark.createDataFrame([(s,) for s in seconds], "s long").select("s", calendar_year("s").alias("y"))
    assert {r["s"]: r["y"] for r in rows.collect()} == seconds
    assert spark.range(1).select(calendar_year(F.lit(2**63 - 1))).first()[0] is None


def test_sweep_without_test_rows_has_its_penalties(spark):
    train = spark.createDataFrame([(1, 1, "a", 1990, 3.0), (2, 1, "a", 1990, 4.0)],
                                  "userId long, movieId long, genres string, year_released int, rating double")
    model = effects.fit_effects(train, [0.0, 1.0])
    curves = effects.rmse_by_penalty(model, train.limit(0)).collect()
    assert len(curves) == 8 and all(r["rmse"] is None for r in curves)


def test_pivot_names_untitled_movies_by_their_id(spark):
    main = spark.createDataFrame([(1, 7, 3.0), (1, 8, 4.0)], "userId long, movieId long, rating double")
    titles = spark.createDataFrame([(9, "x")], "movieId long, raw_title string")
    cells = reshape.pivot_cells(main, main.select("movieId").distinct(), titles, [1])
    assert reshape.pivot_wide(cells).first().asDict() == {"userId": 1, "7": 3.0, "8": 4.0}


def test_ratings_are_dealt_by_pair_before_they_are_grouped(spark):
    # groups of one row each, made before the shuffle, would fill a task's memory
    ratings = spark.createDataFrame([(1, 1, 4.0, 10), (1, 1, 3.5, 20), (2, 1, 5.0, 10)],
                                    "userId long, movieId long, rating double, timestamp long")
    cleaned = cleaning.clean_ratings(ratings)
    plan = cleaned._jdf.queryExecution().executedPlan().toString().split("Exchange ")
    assert len(plan) == 2 and "HashAggregate" in plan[0] and "HashAggregate" not in plan[1]
    assert {tuple(r) for r in cleaned.collect()} == {(1, 1, 3.5, 20), (2, 1, 5.0, 10)}


def test_tables_of_several_folders_are_written_without_a_sort(spark, tmp_path):
    name, during = "spark.sql.maxConcurrentOutputFileWriters", []
    before = spark.conf.get(name, None)
    rows = spark.range(100, numPartitions=1).select("id", (F.col("id") % 3).alias("part"))
    with store._open_files(spark):
        during.append(spark.conf.get(name))
    written = store.TableStore(spark, str(tmp_path)).materialise("parts", "all", lambda: rows, partition_by=("part",))
    assert during == [str(store.MOST_FILES)] and spark.conf.get(name, None) == before
    assert {tuple(r) for r in written.collect()} == {(i, i % 3) for i in range(100)}
