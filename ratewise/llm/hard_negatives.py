"""Hard negatives: other labels' vectors that score almost as high as an anchor's own.

Vectors are rounded to whole numbers, so that scores are exact and ties are real.
Inner products are computed by Kronecker packing: the components of several
candidates are biased to be positive and put side by side, in fields wide enough for
a whole sum, into one wide integer.  One multiplication by an anchor's component then
serves all of them, and the sums are cut out of the result.  The wide integers are
kept below 2^53, which double-precision numbers hold exactly, so that the products
run as matrix multiplications; vectors whose sums need more are packed into Python's
integers of any size instead.

Anchors are a stated query set against all rows.  They are sent to the rows in parts of
about ``ANCHORS_AT_ONCE``, so rows are never shuffled and what is sent does not grow.  Each
batch of rows returns its best few for every anchor: first those of the anchor's label (the
positives), then, in a second pass, the others that score within reach of a positive.

Defined cases: rows with a null identifier, label or vector, or with a null or non-finite
component, take no part; missing components at the end of a vector count as 0; rows
that repeat an identifier, label and vector count once, and none is a partner of its own
identifier; anchors without positives, or without negatives in reach, have no rows in the
result; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .common import stored

# Components are multiplied by this and rounded down.
SCALE = 256

# A negative scores at least this many hundredths of the positive's score, and no more than it.
LEAST_PERCENT = 80

# Anchors sent to the rows at once (about 4 MB with 64 components), and compared at once.
ANCHORS_AT_ONCE = 16_384
ANCHORS_PER_STEP = 256

# Whole numbers below two to this power are exact in double precision.
EXACT_BITS = 53


def inner_products(rows: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    """Exact inner products of all rows with all anchors (both whole numbers), one row per row."""
    low, low_anchor = int(rows.min()), int(anchors.min())
    biased, factor = rows - low, anchors - low_anchor  # nothing is negative
    width = (int(biased.max()) * int(factor.max()) * rows.shape[1]).bit_length()
    fields = max(2, EXACT_BITS // max(1, width))
    kind = np.float64 if fields * width <= EXACT_BITS else object
    packed = np.zeros((-(-len(rows) // fields), rows.shape[1]), kind)
    for k in range(fields):
        part = biased[k::fields].astype(kind)
        packed[: len(part)] += part * 2 ** (k * width)
    products = packed @ factor.astype(kind).T
    if kind is np.float64:
        products = products.astype(np.int64)
    out = np.empty((len(rows), len(anchors)), np.int64)
    # (r - low) (a - low') = r a - low' r - low a + low low', summed over the components
    bias = low * factor.sum(axis=1)[None, :] + low_anchor * rows.sum(axis=1)[:, None]
    for k in range(fields):
        mine = slice(k, None, fields)
        sums = (products[: len(out[mine])] >> k * width) & ((1 << width) - 1)
        out[mine] = sums + bias[mine]
    return out


def highest(scores: np.ndarray, places: np.ndarray, k: int) -> np.ndarray:
    """The k places with the highest scores; of equal ones, the first."""
    if len(places) > k:
        found = scores[places]
        places = places[found >= np.partition(found, -k)[-k]]
    return places[np.argsort(-scores[places], kind="stable")[:k]]


def usable(rows: DataFrame, key: str, label: str, vector: str) -> DataFrame:
    """id, label and vector of the rows that take part."""
    finite = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    return rows.where(F.col(key).isNotNull() & F.col(label).isNotNull() & finite).select(
        F.col(key).cast("long").alias("id"), F.col(label).cast("string").alias("label"),
        F.col(vector).cast("array<double>").alias("vector"))


def whole_numbers(vectors: pa.Array, size: int | None = None) -> np.ndarray:
    """Rounded components, one row per vector; short vectors are filled up with 0."""
    lengths = np.diff(vectors.offsets.to_numpy())
    out = np.zeros((len(lengths), max([1, size or 1, *lengths.tolist()])), np.int64)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.floor(vectors.flatten().to_numpy() * SCALE)
    return out


class Anchors:
    """One part of the anchors, held by every task that compares rows with them."""

    def __init__(self, table: pa.Table):
        table = table.combine_chunks()
        self.ids = table["id"].to_numpy()
        self.labels = np.array(table["label"].to_pylist(), object)
        self.vectors = whole_numbers(pa.concat_arrays(table["vector"].chunks))
        self.reach = table["reach"].to_pylist() if "reach" in table.column_names else None


def searched(rows: DataFrame, anchors: DataFrame, same_label: bool, k: int) -> DataFrame:
    """anchor, positive_score, id, score: the best k rows of every batch for every anchor.

    With ``same_label``, rows of the anchor's label; else rows of other labels, once for each
    positive score in the anchor's column ``reach``.
    """
    spark = rows.sparkSession
    parts = max(1, -(-anchors.count() // ANCHORS_AT_ONCE))
    results = []
    for part in range(parts):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(parts)) == part).toArrow()
        if chosen.num_rows:
            sent = spark.sparkContext.broadcast(Anchors(chosen))
            results.append(stored(rows.mapInArrow(comparison(sent, same_label, k), (
                "anchor long, positive_score long, id long, score long")), "compared"))
    empty = spark.createDataFrame([], "anchor long, positive_score long, id long, score long")
    return reduce(DataFrame.unionByName, results, empty)


def comparison(sent, same_label: bool, k: int):
    """The function that compares batches of rows with the anchors in ``sent``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = sent.value
        for batch in batches:
            vectors = whole_numbers(batch.column("vector"), anchors.vectors.shape[1])
            ids, labels = batch.column("id").to_numpy(), np.array(batch.column("label").to_pylist(), object)
            # in order of identifiers, each row once
            once = {(i, label, v.tobytes()): n for n, (i, label, v) in enumerate(zip(ids, labels, vectors))}
            order = np.array(sorted(once.values(), key=ids.__getitem__), np.int64)
            ids, labels, vectors = ids[order], labels[order], vectors[order]
            filled = np.pad(anchors.vectors, ((0, 0), (0, vectors.shape[1] - anchors.vectors.shape[1])))
            found: list[tuple[int, int | None, np.ndarray, np.ndarray]] = []
            for label in np.unique(anchors.labels.astype(str)) if len(ids) else ():
                mine = np.flatnonzero((labels == label) == same_label)
                asked = np.flatnonzero(anchors.labels == label)
                for start in range(0, len(asked) if len(mine) else 0, ANCHORS_PER_STEP):
                    step = asked[start: start + ANCHORS_PER_STEP]
                    for a, scores in zip(step, inner_products(vectors[mine], filled[step]).T):
                        other = ids[mine] != anchors.ids[a]
                        if same_label:
                            limits = [(None, other)]
                        else:
                            limits = [(p, other & (scores <= p) & (100 * scores >= LEAST_PERCENT * p))
                                      for p in anchors.reach[a]]
                        for positive, able in limits:
                            best = highest(scores, np.flatnonzero(able), k)
                            found.append((anchors.ids[a], positive, ids[mine][best], scores[best]))
            counts = [len(f[2]) for f in found]
            yield pa.RecordBatch.from_arrays([
                pa.array(np.repeat(np.array([f[0] for f in found], np.int64), counts)),
                pa.array([f[1] for f, n in zip(found, counts) for _ in range(n)], pa.int64()),
                *(pa.array(np.concatenate([np.zeros(0, np.int64), *(f[c] for f in found)])) for c in (2, 3))],
                ["anchor", "positive_score", "id", "score"])

    return run


def ranked(found: DataFrame, groups: list[str], k: int) -> DataFrame:
    """The first k of each group by score, ties by smaller identifier, with their rank from 1."""
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "id")
    return (found.distinct().withColumn("rank", F.row_number().over(order).cast("int"))
            .where(F.col("rank") <= k))


def hard_negatives(rows: DataFrame, anchors: Column, key: str = "vec_id", label: str = "label",
                   vector: str = "embedding", positives: int = 5, negatives: int = 5) -> DataFrame:
    """anchor_id, positive_id, rank, negative_id, positive_score, negative_score.

    ``anchors`` is true for the rows to mine negatives for; ``positives`` of them are
    taken from the anchor's label, and up to ``negatives`` are returned for each.
    """
    able = usable(rows, key, label, vector)
    asked = stored(usable(rows.where(anchors), key, label, vector), "anchors")
    best = stored(ranked(searched(able, asked, True, positives), ["anchor"], positives), "positives")
    reach = best.groupBy(F.col("anchor").alias("id")).agg(F.array_distinct(F.collect_list("score")).alias("reach"))
    others = searched(able, stored(asked.join(reach, "id"), "anchors"), False, negatives)
    near = ranked(others, ["anchor", "positive_score"], negatives)
    pairs = best.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return pairs.join(near, ["anchor", "positive_score"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
