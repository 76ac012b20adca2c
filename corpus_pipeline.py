"""From raw documents to training sequences, stage by stage.

Toxic documents go first, then exact copies, then near copies; what is left is
mixed to the sources' target weights and packed.  Every stage is written as Parquet
before the next one starts, so a failed run repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ratewise.llm import common, mixing, near_dedup, packing, stream_dedup, toxicity


def reject_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones calls toxic."""
    return toxicity.drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return stream_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_dedup.drop_near_copies(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Leave out or repeat documents until the sources have their target weights."""
    return mixing.mix_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenise the documents and pack them into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("reject toxic documents", reject_toxic),
    ("drop exact copies", drop_exact_copies),
    ("drop near copies", drop_near_copies),
    ("mix sources", mix_sources),
    ("pack sequences", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Take the documents of ``data_dir`` through all stages; returns the packed pieces."""
    docs = common.documents(spark, data_dir)
    for name, stage in STAGES:
        docs = common.stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
