"""Which tokens of two tokenizers cover the same text, and how usual each link is.

Both tokenizers cut a text into tokens; a cut is shared where a token of either ends
at the same byte.  The alignment divides and conquers: in every stretch of text it
starts at the middle and bisects the two lists of ends in turn until it meets a shared
one, then goes on with both sides.  The stretches of a whole batch of texts are halved
at once, level by level, as array operations.  Tokens without a shared cut between them
are a group: they correspond to each other.  Tokens are linked where their bytes overlap.

How often two token identifiers are linked is counted over all documents by a shuffle
of each document's different links.

Defined cases: a null or empty text, and one that a tokenizer does not give back byte
for byte, has no tokens; strings that name special tokens are plain text; rows that
repeat an identifier are separate documents and count separately; an empty table gives
an empty result.
"""

from __future__ import annotations

import hashlib
import json
import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

BYTE_VOCABULARY, PIECE_VOCABULARY = "byte_bpe_50k.json", "piece_bpe_32k.model"

# How the byte-level vocabulary splits a text before it merges bytes.
BYTE_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Texts aligned at once.
BATCH = 250


def shared_ends(ends_a: np.ndarray, ends_b: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Places in ``ends_a`` of the ends that are in ``ends_b``, too, in rising order.

    Both arrays rise.  Text number k has the ends ``first[k]`` to ``last[k]`` of ``ends_a``; its last
    one is known to be shared.
    """
    found = [last]
    low, high = first, last  # stretches to search; ``high`` itself is left out
    while len(low := low[(some := low < high)]):
        high = high[some]
        middle = (low + high) // 2
        at, searching = middle.copy(), np.arange(len(low))
        while len(searching):  # the first shared end from the middle on
            partner = ends_b[np.searchsorted(ends_b, ends_a[at[searching]])]
            searching = searching[partner != ends_a[at[searching]]]
            at[searching] = np.searchsorted(ends_a, ends_b[np.searchsorted(ends_b, ends_a[at[searching]])])
            searching = searching[at[searching] < high[searching]]
        found.append(at[at < high])
        low, high = np.concatenate([low, at + 1]), np.concatenate([middle, high])
    return np.sort(np.concatenate(found))


def byte_values() -> dict[str, int]:
    """The byte behind each character of a byte-level vocabulary.

    Visible Latin-1 characters stand for themselves, all other bytes in turn for the
    characters from number 256 on.
    """
    visible = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + n): b for n, b in enumerate(hidden)}


class Aligner:
    """Two tokenizers: A by bytes, which gets a blank before the text, and B by pieces, which adds one."""

    def __init__(self, byte_vocabulary: str, piece_vocabulary: str):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(byte_vocabulary, encoding="utf-8") as file:
            vocabulary = json.load(file)["model"]["vocab"]
        known = byte_values()
        # identifiers rise in the order of merges; special tokens are left out, so they are plain text
        ranks = {bytes(known[c] for c in t): i for t, i in vocabulary.items() if t != "<|endoftext|>"}
        self._a = Encoding("bytes", pat_str=BYTE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self._b = SentencePieceProcessor(model_file=piece_vocabulary)
        pieces = [self._b.id_to_piece(i) for i in range(self._b.get_piece_size())]
        self.bytes_a = [t for t, _ in sorted(ranks.items(), key=lambda r: r[1])]
        self.bytes_b = [bytes([int(p[3:5], 16)]) if self._b.is_byte(i) else p.replace("▁", " ").encode()
                        for i, p in enumerate(pieces)]
        self._sizes = [np.array([len(t) for t in tokens]) for tokens in (self.bytes_a, self.bytes_b)]
        # what a token adds to the written groups: inside its side of a group, and at that side's end
        self._written = np.array([b"%d%s" % (i, mark) for n, marks in ((len(self.bytes_a), b",|"), (len(pieces), b",;"))
                                  for i in range(n) for mark in (marks[:1], marks[1:])], object)

    def encode(self, texts: list[str]) -> list[tuple[list[int], list[int]]]:
        """Identifiers of A and B for each text, or none if it does not come back from both."""
        out = []
        for text, ids_b in zip(texts, self._b.encode(texts, num_threads=1)):
            ids_a, whole = self._a.encode_ordinary(" " + text), (" " + text).encode()
            same = all(b"".join(map(table.__getitem__, ids)) == whole
                       for table, ids in ((self.bytes_a, ids_a), (self.bytes_b, ids_b)))
            out.append((ids_a, ids_b) if same else ([], []))
        return out

    def align(self, texts: list[str | None]) -> list[tuple[int, int, int, str, np.ndarray]]:
        """For each text: tokens of A and B, groups, the written groups' digest, and all links (a << 32 | b)."""
        given = [k for k, text in enumerate(texts) if text]
        encoded = dict(zip(given, self.encode([texts[k] for k in given])))
        able = [k for k in given if encoded[k][0]]
        out = [(0, 0, 0, "", np.zeros(0, np.int64))] * len(texts)
        if not able:
            return out
        ids = [np.fromiter(chain.from_iterable(encoded[k][side] for k in able), np.int64) for side in (0, 1)]
        ends = [np.cumsum(sizes[i]) for sizes, i in zip(self._sizes, ids)]
        # the place after each text's last token
        stops = [np.cumsum([len(encoded[k][side]) for k in able]) for side in (0, 1)]
        cuts = shared_ends(*ends, np.concatenate([[0], stops[0][:-1]]), stops[0] - 1)
        closes = [cuts, np.searchsorted(ends[1], ends[0][cuts])]  # the last token of each group

        # groups one after the other, with A's tokens before B's
        codes = np.empty(len(ids[0]) + len(ids[1]), np.int64)
        for side, (i, close) in enumerate(zip(ids, closes)):
            final = np.zeros(len(i), np.int64)
            final[close] = 1
            group = np.cumsum(final) - final
            other = closes[1 - side] + 1  # tokens of the other side up to the end of each group
            ahead = other[group] if side else np.concatenate([[0], other])[group]
            codes[np.arange(len(i)) + ahead] = 2 * (i + side * len(self.bytes_a)) + final
        written = self._written[codes].tolist()

        # between two neighbouring ends there is one token of either side
        pieces = np.union1d(*ends)
        at = [np.searchsorted(e, pieces) for e in ends]
        links = ids[0][at[0]] << 32 | ids[1][at[1]]
        bounds = [np.concatenate([[0], stop]) for stop in (
            *stops, np.searchsorted(cuts, stops[0]), np.searchsorted(at[0], stops[0]))]
        for n, k in enumerate(able):
            a, b, groups, link = (slice(bound[n], bound[n + 1]) for bound in bounds)
            text = b"".join(written[a.start + b.start: a.stop + b.stop])[:-1]
            out[k] = (a.stop - a.start, b.stop - b.start, groups.stop - groups.start,
                      hashlib.sha256(text).hexdigest(), links[link])
        return out


@lru_cache(maxsize=1)
def aligner(folder: str | None = None) -> Aligner:
    """The process's aligner for the vocabularies in ``folder``; by default in TOKENIZER_DIR."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    return Aligner(os.path.join(folder, BYTE_VOCABULARY), os.path.join(folder, PIECE_VOCABULARY))


def aligned(rows: DataFrame, key: str = "doc_id", text: str = "text", folder: str | None = None) -> DataFrame:
    """row, id, n_a, n_b, n_groups, n_links, groups_sha256 and the different links of every text.

    ``links`` holds each linked pair of identifiers (a << 32 | b) with how often it occurs.
    """
    narrow = rows.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pairs_of, row = aligner(folder), TaskContext.get().partitionId() << 33
        for batch in batches:
            for part in (batch.slice(i, BATCH) for i in range(0, batch.num_rows, BATCH)):
                found = pairs_of.align(part.column("text").to_pylist())
                different = [np.unique(f[4], return_counts=True) for f in found]
                ends = np.cumsum([0, *(len(pairs) for pairs, _ in different)])
                held = pa.StructArray.from_arrays(
                    [pa.array(np.concatenate([d[c] for d in different]), pa.int64()) for c in (0, 1)], ["pair", "n"])
                yield pa.RecordBatch.from_arrays([
                    pa.array(range(row, row + len(found)), pa.int64()), part.column("id"),
                    *(pa.array([f[c] for f in found], pa.int64()) for c in (0, 1, 2)),
                    pa.array([len(f[4]) for f in found], pa.int64()), pa.array([f[3] for f in found], pa.string()),
                    pa.ListArray.from_arrays(pa.array(ends, pa.int32()), held)],
                    ["row", "id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "links"])
                row += len(found)

    return narrow.mapInArrow(run, (
        f"row long, id {narrow.schema['id'].dataType.simpleString()}, n_a long, n_b long, n_groups long, "
        "n_links long, groups_sha256 string, links array<struct<pair:long,n:long>>"))


def link_counts(texts: DataFrame) -> DataFrame:
    """pair, count, best: how often two identifiers are linked, and whether b is with no other more often."""
    counts = stored(texts.select(F.inline("links")).groupBy("pair").agg(F.sum("n").alias("count")), "link-counts")
    token = F.col("pair").bitwiseAND(0xFFFFFFFF)
    most = counts.groupBy(token.alias("b")).agg(F.max("count").alias("most"))
    return stored(counts.withColumn("b", token).join(most, "b").select(
        "pair", "count", (F.col("count") == F.col("most")).alias("best")), "link-counts")


def document_alignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's alignment in numbers, with how usual its links are in all documents."""
    texts = stored(aligned(documents(spark, data_dir)), "alignments")
    # joined by a shuffle at any size: the table of links grows with the corpus
    usual = texts.select("row", F.inline("links")).join(link_counts(texts).hint("merge"), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return texts.drop("links").join(usual, "row", "left").select(
        F.col("id").alias("doc_id"), "n_a", "n_b", "n_groups", "n_links",
        F.coalesce("n_best", F.lit(0)).alias("n_best"), F.coalesce("count_sum", F.lit(0)).alias("count_sum"),
        "groups_sha256")
