"""Packing documents into training sequences with a controlled mixture.

Every source is a queue of shuffled documents, cut into blocks of as many tokens as
the source may send per window, and ``LEAST_PIECE`` at least.  Deficit round-robin
serves the queues window by window, each as long as a sequence: in each window a source's
credit grows by its share of the window's tokens, and it sends blocks while its credit
covers them; what is left carries over to the next window.  A block therefore leaves in
the first window whose accumulated credit reaches the block's end in its queue, which is
a division once the queue is summed up, so credit carries across windows and partitions
without any task seeing a whole queue.  The windows are laid end to end and cut into
sequences, so only the last sequence is padded.

Defined cases: null and empty texts hold the end token alone; a null source is a
source of its own; repeated rows are packed as separate documents; an empty table
gives no pieces.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import add_starts, documents, group_key, leading_bits, stored, tidied
from .tokens import ROWS_AT_ONCE, encoder

SEQUENCE_TOKENS = 4096
WINDOW_TOKENS = SEQUENCE_TOKENS
WINDOWS_PER_SLICE = 1024

# Documents are cut into pieces of about this many tokens, or more, to keep the proportions.
LEAST_PIECE = 256


def encode(rows: DataFrame, end_id: int, key: str = "doc_id", text: str = "text",
           source: str = "source", vocabulary: str | None = None) -> DataFrame:
    """row, id, source, tokens, ids: every document's ids (32-bit, little-endian) and end token."""
    narrow = rows.select(F.col(key).alias("id"), group_key(F.col(source)).alias("source"),
                         F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, row = encoder(vocabulary), TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in (batch.slice(i, ROWS_AT_ONCE) for i in range(0, batch.num_rows, ROWS_AT_ONCE)):
                ids = words.encode_column(part.column("text"), end_id)
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(row, row + len(ids)), pa.int64()), part.column("id"), part.column("source"),
                    pc.divide(pc.binary_length(ids), 4), ids.cast(pa.binary())],
                    ["row", "id", "source", "tokens", "ids"])
                row += len(ids)

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(lambda batches: tidied(run(batches)), f"row long, id {kind}, source string, tokens long, ids binary")


def plan(queue: DataFrame, targets: dict[str, float] | None = None) -> DataFrame:
    """row, start, length, position: pieces of documents, and where they stand among all tokens.

    ``queue`` has row, id, source and tokens.  ``targets`` are the sources' shares of
    every window; by default their shares of all tokens, so all queues end together.
    """
    spark = queue.sparkSession
    sizes = {r["source"]: r["n"] for r in queue.groupBy("source").agg(F.sum("tokens").alias("n")).collect()}
    shares = {s: (targets or sizes).get(s, 0) for s in sizes}
    total = sum(shares.values())
    # a source without a target is served as if it had one token of every 64 windows
    credits = {s: max(1 / 64, WINDOW_TOKENS * n / total if total else 1.0) for s, n in shares.items()}
    served = spark.createDataFrame([(s, c, max(LEAST_PIECE, ceil(c))) for s, c in credits.items()],
                                   "source string, credit double, block long")
    queued = add_starts(queue.withColumn("spot", F.xxhash64(F.lit("pack"), "id")), "source",
                        leading_bits("spot"), ["spot", "id", "row"], "tokens", "at").join(served, "source")
    cut = queued.withColumn("n", F.explode(F.expr("sequence(at div block, (at + tokens - 1) div block)")))
    first = F.greatest("at", F.col("n") * F.col("block"))
    end = F.least(F.col("at") + F.col("tokens"), (F.col("n") + 1) * F.col("block"))
    pieces = stored(cut.select(
        "row", "source", F.lit(0).alias("line"), first.alias("at"), (first - F.col("at")).alias("start"),
        (end - first).alias("length"),
        F.floor(((F.col("n") + 1) * F.col("block") - 1) / F.col("credit")).alias("window")), "pieces")
    return add_starts(pieces, "line", F.expr(f"window div {WINDOWS_PER_SLICE}"),
                      ["window", "source", "at"], "length", "position").select("row", "start", "length", "position")


def pack(encoded: DataFrame, targets: dict[str, float] | None = None,
         length: int = SEQUENCE_TOKENS) -> DataFrame:
    """The pieces of all documents: id, tokens, start, length, sequence_id, offset, ids.

    ``encoded`` is a stored table of ``encode``.  Pieces of one sequence fill it from
    offset 0 without gaps.
    """
    placed = encoded.join(plan(encoded.drop("ids"), targets), "row")
    end = F.col("position") + F.col("length")

    def piece(sequence):
        first = F.greatest(F.col("position"), sequence * length)
        size = F.least(end, (sequence + 1) * length) - first
        start = F.col("start") + first - F.col("position")
        return F.struct(start.alias("start"), size.alias("length"), sequence.alias("sequence_id"),
                        (first - sequence * length).alias("offset"),
                        F.substring("ids", (start * 4 + 1).cast("int"), (size * 4).cast("int")).alias("ids"))

    pieces = F.transform(F.sequence(F.expr(f"position div {length}"),
                                    F.expr(f"(position + length - 1) div {length}")), piece)
    return placed.select("id", "tokens", F.inline(pieces))


def pack_documents(rows: DataFrame) -> DataFrame:
    """Tokenise the documents, end each with id 2, and pack them.

    One row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and ids (32-bit,
    little-endian).  A sequence's rows in order of ``offset`` are what a model is trained on.
    """
    encoded = stored(encode(rows, end_id=2), "token-ids")
    return pack(encoded).select(F.col("id").alias("doc_id"), "start", "length",
                                F.col("tokens").alias("doc_tokens"), "sequence_id", "offset", "ids")


def document_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in sequences of at most 4096 tokens, one row per piece; ids as their checksum."""
    return pack_documents(documents(spark, data_dir)).withColumn("ids_crc32", F.crc32("ids")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
