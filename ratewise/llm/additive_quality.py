"""Document quality by a generalised additive model with pairwise interactions.

A text is reduced to a dozen measures, each cut into bins.  The model is a table of
one value per bin for every measure, plus a table over two measures for the pairs
that explain most of what is left; a document's log-odds are the sum of its bins'
values.  The tables are learnt by cyclic boosting: shallow trees are fitted in turn
to one measure at a time, and every tree is added to its measure's table.  Scoring is
therefore a lookup and an addition per table, done for whole batches, and anyone can
read or plot what the model holds against a text.

Texts are read once: the measures are stored, and training and scoring read only
those.  The model is fitted on at most ``MOST_LABELLED`` labelled documents, drawn by
a hash of their identifier.

Defined cases: null and empty texts have zeros in every measure and are scored like
others; a document with several labels counts as bad if one of them says so; a null
identifier is scored but never used for training; without labels of both kinds every
text scores the share of good labels; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

MEASURES = ["words", "word length", "longest word", "different words", "different lines", "line length",
            "capitals", "digits", "marks", "symbols", "exclamations", "other letters"]

# Documents the model is fitted on, bins of a measure, and tables over two measures.
MOST_LABELLED = 20_000
MOST_BINS = 32
MOST_PAIRS = 6

# Boosting: passes over all tables, the weight of a tree, how often it is split in
# a row, and a penalty on the values of its leaves.
CYCLES = 150
RATE = 0.1
DEPTH = 2
PENALTY = 1.0

# A document is called good from this probability on.
THRESHOLD = 0.5


def _byte_kinds() -> np.ndarray:
    """For each byte value, which of the counted kinds it belongs to."""
    kinds = ["ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".,;:'\"()-?", "#*$%&|<>@{}[]=_~^\\/+`", "!"]
    table = np.zeros((256, len(kinds) + 1))
    for k, characters in enumerate(kinds):
        table[list(characters.encode()), k] = 1
    table[0xC0:, -1] = 1  # the first byte of every letter beyond ASCII
    return table


BYTE_KINDS = _byte_kinds()


def measures(text: str | None) -> np.ndarray:
    """The values of ``MEASURES`` for one text."""
    words = text.split() if text else []
    if not words:
        return np.zeros(len(MEASURES))
    lines = [line for line in text.split("\n") if line.strip()]
    raw = np.frombuffer(text.encode(), np.uint8)
    kinds = np.bincount(raw, minlength=256) @ BYTE_KINDS
    size = sum(map(len, words))
    return np.array([len(words), size / len(words), max(map(len, words)), len(set(words)) / len(words),
                     len(set(lines)) / len(lines), len(words) / len(lines), *(kinds / size)])


def measured(rows: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """id and measures of every row."""
    narrow = rows.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = np.concatenate([[], *(measures(t.as_py()) for t in batch.column("text"))])
            ends = pa.array(np.arange(batch.num_rows + 1) * len(MEASURES), pa.int32())
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(values, pa.float64()))],
                ["id", "measures"])

    return narrow.mapInArrow(run, f"id {narrow.schema['id'].dataType.simpleString()}, measures array<double>")


def tree(slope: np.ndarray, weight: np.ndarray, depth: int = DEPTH) -> np.ndarray:
    """Leaf values, one per cell, of the tree that lowers the loss most.

    ``slope`` and ``weight`` are the first and second derivatives of the loss, summed
    per cell of a table with one axis for each measure.
    """
    total, held = slope.sum(), weight.sum()
    best, place = total**2 / (held + PENALTY) + 1e-9, None
    for axis in range(slope.ndim if depth else 0):
        others = tuple(a for a in range(slope.ndim) if a != axis)
        below, held_below = (x.sum(axis=others).cumsum()[:-1] for x in (slope, weight))
        gain = below**2 / (held_below + PENALTY) + (total - below) ** 2 / (held - held_below + PENALTY)
        if len(gain) and gain.max() > best:
            best, place = gain.max(), (axis, int(gain.argmax()) + 1)
    if place is None:
        return np.full(slope.shape, -total / (held + PENALTY))
    axis, cut = place
    parts = zip(np.split(slope, [cut], axis), np.split(weight, [cut], axis))
    return np.concatenate([tree(s, w, depth - 1) for s, w in parts], axis)


@dataclass
class AdditiveModel:
    """Cuts between the bins of each measure, and a table of values for each term."""

    start: float
    cuts: list[np.ndarray] = field(default_factory=list)
    tables: dict[tuple[int, ...], np.ndarray] = field(default_factory=dict)

    def bins(self, values: np.ndarray) -> np.ndarray:
        """The bin of every value: one row per measure."""
        return np.array([np.searchsorted(cut, values[:, i]) for i, cut in enumerate(self.cuts)], np.int64)

    def score(self, values: np.ndarray) -> np.ndarray:
        """The probability that each row of measures belongs to a good document."""
        bins, total = self.bins(values), np.full(len(values), self.start)
        for term, table in self.tables.items():
            total += table[tuple(bins[i] for i in term)]
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def fit(values: np.ndarray, good: np.ndarray) -> AdditiveModel:
    """Learn the tables from rows of measures and their labels (1 for good).

    Every fifth row is left out of the trees and decides when to stop.
    """
    share = (good.sum() + 0.5) / (len(good) + 1)
    model = AdditiveModel(float(np.log(share / (1 - share))))
    if len(set(good.tolist())) < 2:
        return model
    for column in values.T:  # halfway between seen values, so that unseen ones near a value fall on its side
        seen = np.unique(np.quantile(column, np.linspace(0, 1, MOST_BINS + 1), method="nearest"))
        model.cuts.append((seen[1:] + seen[:-1]) / 2)
    bins, total = model.bins(values), np.full(len(good), model.start)
    shape = [len(cut) + 1 for cut in model.cuts]
    learn = np.arange(len(good)) % 5 != 4
    judge = learn if learn.all() else ~learn

    def sums(term: tuple[int, ...]) -> tuple[np.ndarray, np.ndarray]:
        sizes = [shape[i] for i in term]
        cells = np.ravel_multi_index([bins[i][learn] for i in term], sizes)
        p = 1 / (1 + np.exp(-total[learn]))
        return tuple(np.bincount(cells, x, np.prod(sizes)).reshape(sizes) for x in (p - good[learn], p * (1 - p)))

    def loss() -> float:
        return float(np.logaddexp(0, np.where(good == 1, -total, total))[judge].mean())

    def boost(terms: list[tuple[int, ...]]) -> None:
        nonlocal total
        least, kept, kept_total = loss(), dict(model.tables), total.copy()
        tables = {term: np.zeros([shape[i] for i in term]) for term in terms}
        for _ in range(CYCLES):
            for term in terms:
                step = RATE * tree(*sums(term))
                tables[term] = tables[term] + step
                total += step[tuple(bins[i] for i in term)]
            if loss() < least - 1e-6:
                least, kept, kept_total = loss(), model.tables | tables, total.copy()
        model.tables, total = kept, kept_total

    def gain(term: tuple[int, ...]) -> float:
        slope, weight = sums(term)
        value = tree(slope, weight)
        return -float((value * slope + value**2 * weight / 2).sum())

    boost([(i,) for i in range(len(shape))])
    pairs = sorted(combinations(range(len(shape)), 2), key=gain, reverse=True)
    boost(pairs[:MOST_PAIRS])
    return model


def held_out(key: Column) -> Column:
    """A third of all documents, never used in training."""
    return F.coalesce(F.crc32(key.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train(values: DataFrame, labels: DataFrame, key: str = "doc_id") -> AdditiveModel:
    """Fit on stored measures of labelled documents (``quality`` 0 or 1) that are not held out."""
    known = labels.where(F.col("quality").isin(0, 1) & ~held_out(F.col(key))).groupBy(
        F.col(key).alias("id")).agg(F.min("quality").alias("good"))
    drawn = values.join(known, "id").select("measures", "good", F.xxhash64(F.lit("labelled"), "id").alias("draw"))
    sample = drawn.orderBy("draw", "measures").limit(MOST_LABELLED).toPandas()
    rows = np.array(sample["measures"].tolist(), float).reshape(-1, len(MEASURES))
    return fit(rows, sample["good"].to_numpy(float))


def scored(values: DataFrame, model: AdditiveModel) -> DataFrame:
    """Adds ``score`` to rows of measures."""

    @F.pandas_udf("double")
    def score(batch: pd.Series) -> pd.Series:
        return pd.Series(model.score(np.array(batch.tolist(), float).reshape(-1, len(MEASURES))))

    return values.withColumn("score", score("measures"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality, learnt from the labels that are not held out."""
    values = stored(measured(documents(spark, data_dir)), "measures")
    model = train(values, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return scored(values, model).select(
        F.col("id").alias("doc_id"), held_out(F.col("id")).alias("held_out"), "score",
        (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
