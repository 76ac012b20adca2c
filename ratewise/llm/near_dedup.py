"""Near-duplicate classes by order min-hash and banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it has
occurred so far, so that repeats count.  A sketch keeps the four smallest labels
under one hash function *in text order*; two texts share it more readily the fewer
edits lie between them, and rarely if the same words come in another order.  Texts
that share one of the sketches are candidates; they are linked if an alignment of
their shingles matches at least ``SIMILARITY`` of them (matched / all different).
Classes are the connected groups of linked texts.

Equal word sequences are one text throughout.  Every two texts of a sketch are
aligned unless they are in one class already, and the order of the work makes that
the usual case.  Each text is first aligned with the most central text it shares a
sketch with, one that shares many sketches with others, as the centre of a family of
copies does.  Then follow all pairs of small sketches and, in large ones, two further
pivots: the text that shares fewest sketches and one drawn by hash.  What is left in
a large sketch are the texts outside its largest class: they are compared with all
its other texts in blocks of bounded size, where the words under common shingles rule
out pairs that no alignment can link.

Defined cases: words ignore case; a text of fewer than five words is one shingle;
texts without words, null among them, form one class; rows that repeat an
identifier share the classes of their own texts; a row without an identifier has the
class of a text with equal words, else none; an empty table gives an empty result.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from .common import documents, stored, tidied

SHINGLE = 5
SIMILARITY = 0.8

# Two texts of similarity s share a sketch with probability s^4 or so: at 0.8 they
# share none of 32 in about 5 of a hundred million cases.
SKETCHES = 32
MINIMA = 4

# Sketches of up to this many texts have all their pairs aligned.
SMALL = 8

# Larger sketches are compared in blocks of about this many texts on either side.
BLOCK = 128

# Rows are looked up in up to this many 64-bit hashes (8 MB) without a shuffle.
MOST_SENT = 2**20

_RANDOM = np.random.default_rng(5)
_FLIPS = _RANDOM.integers(0, 2**63, (SKETCHES, 1), np.uint64)
_FACTORS = _RANDOM.integers(0, 2**63, (SKETCHES, 1), np.uint64) * np.uint64(2) + np.uint64(1)
_STEP = np.uint64(0x9E3779B97F4A7C15)  # the golden ratio in 64 bits, a usual mixing factor


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * _STEP
    return x ^ (x >> np.uint64(29))


def shingles(words: list[str]) -> np.ndarray:
    """The labelled shingles in text order, all different."""
    hashes = np.array([xxh3_64_intdigest(w) for w in words], np.uint64)
    n = max(1, len(hashes) - SHINGLE + 1)
    out = np.zeros(n if words else 0, np.uint64)
    for k in range(min(SHINGLE, len(hashes))):
        out = _mixed(out + hashes[k: k + n])
    order = np.argsort(out, kind="stable")
    ranked = out[order]
    new = np.append(True, ranked[1:] != ranked[:-1])[: len(out)]
    if not new.all():  # number the repeats: places since the first of the same shingle
        places = np.arange(len(out))
        out[order] = ranked + (places - np.maximum.accumulate(np.where(new, places, 0))).astype(np.uint64) * _STEP
    return out


def sketches(labels: np.ndarray) -> np.ndarray:
    """One key per sketch: its smallest labels in text order, hashed together."""
    drawn = (labels ^ _FLIPS) * _FACTORS
    if len(labels) > MINIMA:
        places = np.sort(np.argpartition(drawn, MINIMA - 1, axis=1)[:, :MINIMA], axis=1)
    else:
        places = np.tile(np.arange(len(labels)), (SKETCHES, 1))
    keys = np.arange(SKETCHES, dtype=np.uint64)
    for column in places.T:
        keys = _mixed(keys + labels[column])
    return keys


def similarity(a: np.ndarray, b: np.ndarray, least: float = SIMILARITY) -> float:
    """Share of words that the best alignment of two texts covers; 0 if it cannot reach ``least``.

    Shingles are aligned, and an aligned shingle covers all its words: a changed word costs
    itself, not the five shingles it stands in.  Labels are all different, so the best
    alignment is the longest run of common labels that rises in both texts.  Matches further
    off the diagonal than an alignment of the wanted quality can stray are outside the band.
    """
    both = len(a) + len(b) + 2 * (SHINGLE - 1)  # words
    needed = both * least / (1 + least)
    _, at_a, at_b = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    near = np.abs(at_a - at_b) <= both - 2 * needed + 1e-9
    if SHINGLE * near.sum() < needed - 1e-9:
        return 0.0
    order = np.argsort(at_a[near])
    run_a, run_b = at_a[near][order], at_b[near][order]
    if (run_b[1:] < run_b[:-1]).any():
        rising = longest_rise(run_b.tolist())
        run_a, run_b = run_a[rising], run_b[rising]
    covered = SHINGLE + min(int(np.minimum(np.diff(run), SHINGLE).sum()) for run in (run_a, run_b))
    found = covered / (both - covered)
    return found if found >= least - 1e-9 else 0.0


def longest_rise(values: list[int]) -> list[int]:
    """Places of the longest rising run of different values, gaps allowed."""
    ends: list[int] = []  # the smallest value that ends a run of each length, and its place
    places: list[int] = []
    before = [-1] * len(values)
    for at, value in enumerate(values):
        length = bisect_left(ends, value)
        ends[length: length + 1] = [value]
        places[length: length + 1] = [at]
        before[at] = places[length - 1] if length else -1
    found = [places[-1]] if places else []
    while found and before[found[-1]] >= 0:
        found.append(before[found[-1]])
    return found[::-1]


def sketched(rows: DataFrame, key: str, text: str) -> DataFrame:
    """id, digest of the words, size in shingles, and sketch keys of every row."""
    narrow = rows.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for value in batch.column("text"):
                words = (value.as_py() or "").lower().split()
                labels = shingles(words)
                found.append((xxh3_128_digest("\n".join(words)), len(labels),
                              sketches(labels).view(np.int64) if words else np.zeros(0, np.int64)))
            yield pa.RecordBatch.from_arrays([
                batch.column("id"), pa.array([f[0] for f in found], pa.binary()),
                pa.array([f[1] for f in found], pa.int64()),
                pa.array([f[2] for f in found], pa.list_(pa.int64()))], ["id", "digest", "size", "keys"])

    kind = narrow.schema["id"].dataType.simpleString()
    return narrow.mapInArrow(lambda batches: tidied(run(batches)), f"id {kind}, digest binary, size long, keys array<long>")


def only(rows: DataFrame, ids: DataFrame) -> DataFrame:
    """The rows whose ``id`` is among ``ids``, a table of one column.

    Few identifiers are sent to every executor, so that wide rows stay where they are;
    more of them are joined by a shuffle.  Identifiers are compared by their hashes: a
    row too many is possible, and the joins that follow compare the identifiers.
    """
    wanted = stored(ids.select(F.xxhash64(ids.columns[0]).alias("wanted")).distinct(), "wanted")
    if wanted.count() <= MOST_SENT:
        wanted = F.broadcast(wanted)
    return rows.join(wanted, F.xxhash64("id") == F.col("wanted"), "left_semi")


def labelled(texts: DataFrame) -> DataFrame:
    """id and shingle labels (end to end) of rows (id, text).

    32 bits of a label are enough to align two texts: a shingle meets a wrong partner
    in a text of n shingles with probability n / 2^32.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            labels = [shingles((t.as_py() or "").lower().split()).astype(np.uint32).tobytes()
                      for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(labels, pa.binary())], ["id", "labels"])

    return texts.mapInArrow(lambda batches: tidied(run(batches)),
                            f"id {texts.schema['id'].dataType.simpleString()}, labels binary")


@lru_cache(maxsize=16)
def _pivot(labels: bytes) -> tuple[np.ndarray, frozenset]:
    found = np.frombuffer(labels, np.uint32)
    return found, frozenset(found.tolist())


def reaches(text: bytes, pivot: bytes) -> bool:
    """Whether two texts' labels reach ``SIMILARITY``; fast if equal pivots follow each other."""
    a, (b, known) = np.frombuffer(text, np.uint32), _pivot(pivot)
    covered = SHINGLE * len(known.intersection(a.tolist()))  # no alignment covers more words
    return covered * (1 + SIMILARITY) >= SIMILARITY * (len(a) + len(b)) and similarity(a, b) > 0


@F.pandas_udf(BooleanType())
def alike(texts: pd.Series, pivots: pd.Series) -> pd.Series:
    """``reaches`` for two columns of labels."""
    return pd.Series([reaches(a, b) for a, b in zip(texts, pivots)], dtype=bool)


def components(links: DataFrame) -> DataFrame:
    """node, root: the smallest node connected to each linked node, roots left out.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger ones, then to its smaller ones.
    """
    def mark(edges: DataFrame) -> tuple:
        return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("node", "root"))).first())

    edges = stored(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                   .distinct(), "links")
    before = mark(edges)
    while True:
        both = edges.unionByName(edges.select(F.col("root").alias("node"), F.col("node").alias("root")))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        up = both.where("root > node").join(least, "node").select(
            F.col("root").alias("node"), F.least("least", "node").alias("root")).distinct()
        up = stored(up, "links")
        least = up.groupBy("node").agg(F.min("root").alias("least"))
        down = up.join(least, "node").where("root > least").select(
            F.col("root").alias("node"), F.col("least").alias("root"))
        edges = stored(down.unionByName(least.withColumnRenamed("least", "root")).distinct(), "links")
        after = mark(edges)
        if after == before:
            return edges
        before = after


def candidates(members: DataFrame) -> DataFrame:
    """Pairs (a, b) of texts to align, from rows (sketch, id, size, n) with n texts to a sketch.

    ``rank`` is the share of sketches of a central pivot b, 0 for other partners.
    """
    shares = members.groupBy("id").agg(F.sum("n").alias("shares"))
    text = F.struct("shares", "id", "size")
    pivots = members.join(shares, "id").groupBy("sketch").agg(
        F.max(text).alias("centre"), F.min(text).alias("edge"),
        F.min(F.struct(F.xxhash64("id").alias("shares"), "id", "size")).alias("drawn"))
    placed = members.join(pivots, "sketch")
    small = members.where(F.col("n") <= SMALL)
    no_rank = F.lit(0).cast("long")
    others = F.array(*(F.struct(F.col(p)["id"].alias("b"), F.col(p)["size"].alias("size_b"), rank.alias("rank"))
                       for p, rank in (("centre", F.col("centre.shares")), ("edge", no_rank), ("drawn", no_rank))))
    pairs = placed.select("id", "size", F.inline(others)).unionByName(
        small.alias("x").join(small.alias("y"), "sketch").where("x.id < y.id").select(
            "x.id", "x.size", F.col("y.id").alias("b"), F.col("y.size").alias("size_b"), no_rank.alias("rank")))
    more = SHINGLE - 1  # words beyond the number of shingles
    able = F.least("size", "size_b") + more >= SIMILARITY * (F.greatest("size", "size_b") + more)
    return pairs.where((F.col("id") != F.col("b")) & able).groupBy(F.col("id").alias("a"), "b").agg(
        F.max("rank").alias("rank"))


def block_links(block: pa.Table) -> pa.Table:
    """Links (a, b) between the pivots of a block and its other texts, one for each pivot and class.

    The words of a text that stand in shingles of the pivot, in whatever order, are the
    most that an alignment can cover: where they are too few, none is tried.
    """
    labels, ids, roots = block["labels"].to_pylist(), block["id"].to_pylist(), block["root"].to_numpy()
    pivot, outer = (block[c].to_numpy().astype(bool) for c in ("pivot", "outer"))
    sizes = np.array([len(x) // 4 for x in labels])
    shingle = np.unique(np.frombuffer(b"".join(labels), np.uint32), return_inverse=True)[1]
    starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(labels)), sizes)
    places = np.flatnonzero(~pivot[owner])
    texts, in_texts = np.flatnonzero(~pivot), shingle[places]
    known, found = np.zeros(len(shingle), bool), []
    for p in np.flatnonzero(pivot):
        own = shingle[starts[p]: starts[p] + sizes[p]]
        known[own] = True
        common = places[known[in_texts]]
        known[own] = False
        new = np.minimum(np.diff(common, prepend=-SHINGLE), SHINGLE)  # words not in the common shingle before
        new[np.diff(owner[common], prepend=-1) != 0] = SHINGLE
        covered = np.bincount(owner[common], new, len(labels))
        # two outer texts meet twice, once with either as the pivot
        other = texts[np.where(outer[texts], roots[texts] > roots[p], roots[texts] != roots[p])]
        needed = (sizes[other] + sizes[p] + 2 * (SHINGLE - 1)) * SIMILARITY / (1 + SIMILARITY)
        joined = set()
        for t in other[covered[other] >= needed - 1e-6]:
            if roots[t] not in joined and reaches(labels[t], labels[p]):
                joined.add(roots[t])
                found.append((ids[p], ids[t]))
    kind = block.schema.field("id").type
    return pa.table({"a": pa.array([a for a, _ in found], kind), "b": pa.array([b for _, b in found], kind)})


def remaining_links(members: DataFrame, roots: DataFrame, labels: DataFrame) -> DataFrame:
    """Links (a, b) between texts of a large sketch that are in different classes so far.

    ``members`` is as for ``candidates``, ``roots`` as from ``components``.
    """
    placed = members.where(F.col("n") > SMALL).join(roots.toDF("id", "root"), "id", "left").select(
        "sketch", "id", "n", F.coalesce("root", "id").alias("root"))
    largest = placed.groupBy("sketch", "root").agg(F.count(F.lit(1)).alias("held")).groupBy("sketch").agg(
        F.max(F.struct("held", "root")).alias("largest"), F.count(F.lit(1)).alias("classes")).where("classes > 1")
    split = placed.join(largest, "sketch").select(
        "sketch", "id", "root", (F.col("root") != F.col("largest.root")).alias("outer"), F.xxhash64("id").alias("drawn"),
        F.ceil(F.col("n") / BLOCK).alias("across"), F.ceil((F.col("n") - F.col("largest.held")) / BLOCK).alias("down"))
    split = stored(split, "unsettled").join(labels, "id")

    def dealt(part: DataFrame, pivot: bool, own: str, every: str) -> DataFrame:
        return part.select("sketch", "id", "root", "outer", "labels", F.lit(pivot).alias("pivot"),
                           F.expr(f"pmod(drawn, {own})").alias(own),
                           F.explode(F.expr(f"sequence(0L, {every} - 1)")).alias(every))

    blocks = dealt(split, False, "across", "down").unionByName(dealt(split.where("outer"), True, "down", "across"))
    kind = members.schema["id"].dataType.simpleString()
    return blocks.groupBy("sketch", "across", "down").applyInArrow(block_links, f"a {kind}, b {kind}")


def near_classes(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every row's identifier with ``class_id``, the smallest identifier of its class."""
    prints = stored(sketched(rows, key, text), "sketches")
    texts = stored(prints.groupBy("digest").agg(
        F.min("id").alias("id"), F.any_value("size").alias("size"), F.any_value("keys").alias("keys")), "texts")
    members = texts.select("id", "size", F.explode("keys").alias("sketch"))
    shared = members.groupBy("sketch").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = stored(members.join(shared, "sketch"), "members")
    pairs = stored(candidates(members), "pairs")

    words = rows.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    compared = pairs.select(F.explode(F.array("a", "b")).alias("id")).unionByName(
        members.where(F.col("n") > SMALL).select("id"))
    labels = stored(labelled(only(words, compared)), "labels")
    if not labels.groupBy("id").count().where("count > 1").isEmpty():  # repeated identifiers
        labels = stored(labels.dropDuplicates(["id"]), "labels")

    def linked(tried: DataFrame) -> DataFrame:
        tried = stored(tried, "tried")
        texts, partners = only(labels, tried.select("a")), only(labels, tried.select("b"))
        return stored(tried.join(texts.toDF("a", "labels_a"), "a").join(partners.toDF("b", "labels_b"), "b")
                      .where(alike("labels_a", "labels_b")).select("a", "b"), "linked")

    nearest = pairs.groupBy("a").agg(F.max(F.struct("rank", "b")).alias("best")).select("a", F.col("best.b").alias("b"))
    central = linked(nearest)
    roots = components(central)
    apart = (pairs.join(roots.toDF("a", "root_a"), "a", "left").join(roots.toDF("b", "root_b"), "b", "left")
             .where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b"))
    roots = components(central.unionByName(linked(apart.join(nearest, ["a", "b"], "left_anti"))))
    rest = stored(remaining_links(members, roots, labels), "linked")
    roots = components(roots.toDF("a", "b").unionByName(rest)).toDF("id", "root")
    classes = texts.select("digest", "id").join(roots, "id", "left").select(
        "digest", F.coalesce("root", "id").alias("class_id"))
    return prints.select(F.col("id").alias(key), "digest").join(classes, "digest").select(key, "class_id")


def drop_near_copies(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents with one identifier of each class left, all columns unchanged.

    Rows without an identifier cannot be told apart, so all of them stay.
    """
    kept = near_classes(rows, key, text).where(F.col(key) == F.col("class_id")).select(
        F.col("class_id").alias("_kept")).distinct()
    return rows.join(kept, F.col(key) == F.col("_kept"), "left_semi").unionByName(
        rows.where(F.col(key).isNull()))


def document_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the class of its near copies."""
    return near_classes(documents(spark, data_dir))
