"""Exact deduplication of a stream of documents with disk-backed keyed state.

Documents arrive in batches.  ``remember`` feeds a batch's fingerprints to a
Structured Streaming aggregation whose state lives in RocksDB and never expires:
per digest it retains the largest identifier seen, the file that holds that
document, and the number of rows.  ``resolve`` reads the state back and labels
documents against it; every hit is confirmed by comparing its full bytes with
those of the document that stays, so two texts that merely share a digest are
never merged.  If that document came in an earlier batch it is read from the file that
the state names; only rows that came from no file are trusted by their digest.
Everything is DataFrame and streaming operators.

Two texts are equal when identical after lower-casing A to Z only; a null text
counts as empty.  Rows that repeat both text and identifier are labelled alike;
``drop_copies`` keeps one of them.  Null identifiers sort below all others.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, fresh_folder, stored

# Keep the state on disk; don't reserve megabytes of it for each of many small stores.
STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}

# Copies of one text compared against one copy of the original; beyond it the
# original is repeated, so that a huge group is compared by many tasks.
GROUP_SLICE = 2000


def normalised(text: Column) -> Column:
    """The text with A to Z in lower case; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    only_ascii = F.octet_length(text) == F.char_length(text)  # then lower() is exact, and faster
    return F.when(only_ascii, F.lower(text)).otherwise(
        F.translate(text, string.ascii_uppercase, string.ascii_lowercase))


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def remember(batch: DataFrame, home: str, key: str = "doc_id", text: str = "text",
             digest=sha256) -> None:
    """Add a batch of documents to the state kept under ``home``.

    The batch's fingerprints are appended to an inbox folder and a streaming run
    consumes what is new there.  Stopped runs resume from the stream's own
    progress log, so no batch is counted twice.
    """
    spark = batch.sparkSession
    prints = batch.select(
        F.unhex(digest(normalised(F.col(text)))).alias("digest"),
        F.struct(F.col(key).alias("id"), F.input_file_name().alias("file")).alias("row"))
    prints.write.mode("append").parquet(f"{home}/inbox")
    session = spark.newSession()  # the state settings stay out of the caller's session
    session.conf.set("spark.sql.shuffle.partitions", spark.conf.get("spark.sql.shuffle.partitions"))
    for name, value in STATE_CONF.items():
        session.conf.set(name, value)
    (session.readStream.schema(prints.schema).parquet(f"{home}/inbox")
     .groupBy("digest").agg(F.max("row").alias("last"), F.count(F.lit(1)).alias("n"))
     .writeStream.format("noop").outputMode("update")
     .option("checkpointLocation", f"{home}/state")
     .trigger(availableNow=True).start().awaitTermination())


def state(spark: SparkSession, home: str) -> DataFrame:
    """The retained rows: digest, keep_id, file, group_size."""
    kept = spark.read.format("statestore").load(f"{home}/state")
    last = F.col("value")["max"]
    return kept.select(F.col("key")["digest"].alias("digest"), last["id"].alias("keep_id"),
                       last["file"].alias("file"), F.col("value")["count"].alias("group_size"))


def resolve(batch: DataFrame, home: str, key: str = "doc_id", text: str = "text",
            digest=sha256) -> DataFrame:
    """Label every document against the state: key, keep_id, group_size, kept, digest.

    Documents the state has not seen stand alone.
    """
    words = normalised(F.col(text))
    rows = batch.select(F.col(key).alias("id"), words.alias("text"),
                        F.unhex(digest(words)).alias("digest"))
    judged = stored(
        rows.join(state(batch.sparkSession, home), "digest", "left").select(
            "id", "digest", F.when(F.col("group_size") > 1, F.col("text")).alias("text"),
            F.when(F.col("group_size").isNull(), F.col("id")).otherwise(F.col("keep_id"))
            .alias("keep_id"),
            F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size")), "judged")

    # hits: the full bytes must equal those of the document that stays
    hits = judged.where(F.col("group_size") > 1)
    slices = F.expr(f"group_size div {GROUP_SLICE} + 1")
    here = hits.where(F.col("id").eqNullSafe(F.col("keep_id"))).dropDuplicates(["digest"]).select(
        "digest", "group_size", F.col("text").alias("original"))
    originals = here.unionByName(earlier_originals(hits, here, home, key, text, digest)).select(
        "digest", "original", F.explode(F.sequence(F.lit(0), (slices - 1).cast("int"))).alias("slice"))
    clashing = stored(
        hits.withColumn("slice", F.pmod(F.xxhash64("id"), slices).cast("int"))
        .join(originals, ["digest", "slice"]).where(F.col("text") != F.col("original"))
        .select("digest").distinct(), "clashes")
    labels = judged
    if not clashing.isEmpty():  # different texts behind one digest: group these by their text
        apart = judged.join(clashing, "digest", "left_semi")
        texts = apart.groupBy("digest", "text").agg(F.max("id").alias("keep_id"),
                                                    F.count(F.lit(1)).alias("group_size"))
        labels = judged.join(clashing, "digest", "left_anti").unionByName(
            apart.drop("keep_id", "group_size").join(texts, ["digest", "text"]))
    return labels.select(F.col("id").alias(key), "keep_id", "group_size",
                         F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
                         F.lower(F.hex("digest")).alias("digest"))


def earlier_originals(hits: DataFrame, here: DataFrame, home: str, key: str, text: str, digest) -> DataFrame:
    """digest, group_size, original: documents that stay but came in an earlier batch, read from their files."""
    spark = hits.sparkSession
    absent = stored(hits.select("digest").distinct().join(here, "digest", "left_anti")
                    .join(state(spark, home), "digest").where("file <> ''"), "absent")
    files = [r["file"] for r in absent.select("file").distinct().collect()]
    if not files:
        return here.limit(0)
    words = normalised(F.col(text))
    read = spark.read.parquet(*files).select(F.col(key).alias("id"), words.alias("original"),
                                             F.unhex(digest(words)).alias("digest"))
    same = (read["digest"] == absent["digest"]) & read["id"].eqNullSafe(absent["keep_id"])
    return read.join(absent, same).select(absent["digest"], "group_size", "original").dropDuplicates(["digest"])


def drop_copies(batch: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one row of each text left, all columns unchanged."""
    home = fresh_folder(batch.sparkSession, "seen")
    remember(batch, home, key, text)
    kept = (resolve(batch, home, key, text).where("kept")
            .select(F.col(key).alias("id"), "digest").distinct())
    rows = batch.select(F.struct("*").alias("row"), F.col(key).alias("id"),
                        sha256(normalised(F.col(text))).alias("digest"))
    same = [F.col("rows.id").eqNullSafe(F.col("kept.id")), F.col("rows.digest") == F.col("kept.digest")]
    return (rows.alias("rows").join(kept.alias("kept"), same, "left_semi")
            .dropDuplicates(["id", "digest"]).select("row.*"))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the identifier of the copy that stays in its place."""
    rows, home = documents(spark, data_dir), fresh_folder(spark, "seen")
    remember(rows, home)
    return resolve(rows, home).withColumnRenamed("digest", "text_sha256")
