"""What must not grow faster than the rating log: sizes of stored tables, sums that tasks send on, kept memory."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from ratewise import store
from ratewise.llm import common
from ratewise.operators import cleaning, effects
from ratewise.plans.context import pipeline_for

LOG = "userId long, movieId long, rating double, timestamp long"


def test_a_stored_table_holds_each_title_once_a_file(spark, tmp_path):
    titles = 40_000  # made-up titles of 32 letters, each on about five rows
    title = F.md5(F.pmod(F.xxhash64("id"), F.lit(titles)).cast("string"))
    rows = spark.range(5 * titles).select(title.alias("title")).coalesce(1)
    store.TableStore(spark, str(tmp_path)).materialise("titles", "all", lambda: rows)
    [file] = (tmp_path / "tables").rglob("*.parquet")
    column = pq.read_metadata(file).row_group(0).column(0)
    assert column.total_uncompressed_size < 2 * 36 * titles


def test_tables_in_buckets_are_grouped_and_joined_without_a_shuffle(spark, tmp_path):
    rows = spark.range(1000).select((F.col("id") % 50).alias("user"), "id", (F.col("id") % 3).cast("string").alias("part"))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for _ in range(2):  # written, then found by another store
            table = store.TableStore(spark, str(tmp_path)).materialise(
                "dealt", "all", lambda: rows.repartition(4, "user"), partition_by=("part",), buckets=("user", 4))
            assert {tuple(r) for r in table.select("user", "id", "part").collect()} == {(i % 50, i, str(i % 3)) for i in range(1000)}
            joined = table.where("part = '1'").join(table.groupBy("user").agg(F.count("*").alias("n")), "user")
            assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
            assert {r["n"] for r in joined.collect()} == {20}
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    none = store.TableStore(spark, str(tmp_path)).materialise(
        "dealt", "none", lambda: rows.limit(0), partition_by=("part",), buckets=("user", 4))
    assert none.columns == ["user", "id", "part"] and none.count() == 0


def test_ratings_are_shuffled_by_user_once(spark, sf0001, monkeypatch):
    monkeypatch.setattr(effects, "MOST_SENT", 0)
    p = pipeline_for(spark, sf0001)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        user_effects = p.final_model.tables["user"].withColumnRenamed("n", "n_user")
        for rows in (p.rating_table(), p.main(), p.validation(), p.train(), p.test()):
            text = rows.join(user_effects, "userId", "left")._jdf.queryExecution().executedPlan().toString()
            assert "Exchange" not in text, text
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_user_effects_are_summed_in_no_more_tasks_than_needed(spark, sf0001, monkeypatch):
    monkeypatch.setattr(effects, "MOST_SENT", 0)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "300")
    try:
        users = effects.fit_effects(pipeline_for(spark, sf0001).train(), [0.0, 1.0]).tables["user"]
        plan = users._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert f", {2 * spark.sparkContext.defaultParallelism}), REPARTITION_BY_NUM" in plan


def test_latest_ratings_are_exact_for_any_timestamp_and_packed_in_a_long_if_they_fit(spark):
    # made-up ratings: re-rates, ties at one time, times before 1970
    rows = [(1, 1, 4.0, 100), (1, 1, 0.5, 101), (1, 2, 3.0, -7), (1, 2, 5.0, -7), (2, 1, 2.5, 0), (2, 2, 4.5, 10**17 + 1)]
    kept = {(1, 1, 0.5, 101), (1, 2, 5.0, -7), (2, 1, 2.5, 0), (2, 2, 4.5, 10**17 + 1)}
    usual = cleaning.clean_ratings(spark.createDataFrame(rows, LOG))
    assert {tuple(r) for r in usual.collect()} == kept
    assert "decimal" not in usual._jdf.queryExecution().analyzed().toString()
    far = [(3, 1, 1.0, 2**63 - 1), (3, 2, 1.5, -2**63)]
    assert {tuple(r) for r in cleaning.clean_ratings(spark.createDataFrame(rows + far, LOG)).collect()} == kept | set(far)


def test_tasks_give_back_memory_after_each_batch(monkeypatch):
    class Pool:
        released = 0

        def release_unused(self) -> None:
            self.released += 1

    pool = Pool()
    monkeypatch.setattr(common.pa, "default_memory_pool", lambda: pool)
    batches = [pa.RecordBatch.from_pydict({"id": [i]}) for i in range(3)]
    assert list(common.tidied(iter(batches))) == batches and pool.released == 3
