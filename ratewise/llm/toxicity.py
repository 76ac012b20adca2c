"""Toxicity by multiple-instance learning.

A document is a bag of sentences and only the bag is labelled.  Each sentence
gets a probability from its words, and a document is toxic if any sentence is:
``P = 1 - (1 - leak) * product(1 - p_sentence)`` (noisy-or).  The leak is the share
of toxic labels that no sentence explains; without it, long clean documents would
add up to toxic ones.  Training pushes the error of the document's label down to
the sentences that explain it, so the fitted model also locates offending
sentences in documents it has never seen.

The model is fitted on at most ``MOST_LABELLED`` labelled documents, drawn by a
hash of their identifier; scoring reads every whole text.  Defined cases: null
and empty texts, and texts without a telling word, score the leak; without labelled
examples of both kinds the model has no words and scores everything at the share of
toxic labels.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents, stored

# Documents the model is fitted on, words it may use, in how many of those documents
# a word must occur, and by how many standard errors it must be commoner in toxic
# than in clean ones (chance words would be learnt by heart).
MOST_LABELLED = 8000
MOST_WORDS = 2000
LEAST_DOCUMENTS = 5
LEAST_CONTRAST = 4.0

# A document is called toxic from this probability on.
THRESHOLD = 0.3

SENTENCE = re.compile(r"[^.!?\n]+[.!?]*")
LETTERS = re.compile(r"[^\W\d_]+")

RESULT = ("score double, offending array<struct<start:int,end:int,score:double>>")


@dataclass
class SentenceModel:
    leak: float
    bias: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)

    def document(self, text: str | None, threshold: float = THRESHOLD) -> tuple[float, list[dict]]:
        """The document's probability and its sentences at or above the threshold."""
        clean, offending = 1 - self.leak, []
        if text and not self.weights.keys().isdisjoint(LETTERS.findall(text.lower())):
            for found in SENTENCE.finditer(text):
                if words := self.weights.keys() & LETTERS.findall(found.group().lower()):
                    z = self.bias + sum(self.weights[w] for w in words)
                    p = 1 / (1 + math.exp(-max(-30.0, min(30.0, z))))
                    clean *= 1 - p
                    if p >= threshold:
                        offending.append({"start": found.start(), "end": found.end(), "score": p})
        return 1 - clean, offending


def fit(texts: list[str | None], toxic: list[int], steps: int = 300, rate: float = 0.1,
        penalty: float = 1e-5) -> SentenceModel:
    """Fit the sentence model to document labels by gradient descent (Adam)."""
    labels = np.array(toxic, float)
    counts = len(labels) - labels.sum(), labels.sum()
    seen = [Counter(), Counter()]
    for text, y in zip(texts, toxic):
        seen[y].update(set(LETTERS.findall((text or "").lower())))

    def contrast(word: str) -> float:  # standard errors by which the word is commoner in toxic documents
        p = (seen[0][word] + seen[1][word]) / len(labels)
        return (seen[1][word] / counts[1] - seen[0][word] / counts[0]) / math.sqrt(
            p * (1 - p) * (1 / counts[0] + 1 / counts[1]) + 1e-12)

    known = []
    if all(counts):
        known = sorted((-contrast(w), w) for w in seen[1] if seen[0][w] + seen[1][w] >= LEAST_DOCUMENTS)
    index = {w: i for i, (size, w) in enumerate(known[:MOST_WORDS]) if -size >= LEAST_CONTRAST}
    if not index:
        return SentenceModel((counts[1] + 0.5) / (len(labels) + 1))

    # a sentence is its telling words and the bias; the leak is one more sentence of every document
    bias, leak = len(index), len(index) + 1
    bag_of, feature_of, sentence_of = [], [], []
    for document, text in enumerate(texts):
        bags = [[index[w] for w in index.keys() & LETTERS.findall(s.lower())]
                for s in SENTENCE.findall(text or "")]
        for features in [[leak], *([*bag, bias] for bag in bags if bag)]:
            feature_of += features
            sentence_of += [len(bag_of)] * len(features)
            bag_of.append(document)
    bag_of, feature_of, sentence_of = (np.array(x, np.int64) for x in (bag_of, feature_of, sentence_of))
    x = np.zeros(len(index) + 2)
    x[bias], x[leak] = -2.0, -3.0
    first, second = np.zeros_like(x), np.zeros_like(x)
    for step in range(1, steps + 1):
        z = np.bincount(sentence_of, x[feature_of], len(bag_of))
        p = np.clip(1 / (1 + np.exp(-np.clip(z, -30, 30))), 1e-12, 1 - 1e-12)
        toxic_p = np.clip(-np.expm1(np.bincount(bag_of, np.log1p(-p), len(labels))), 1e-9, 1)
        pull = np.where(labels == 1, -(1 - toxic_p) / toxic_p, 1.0)[bag_of] * p / len(labels)
        slope = np.bincount(feature_of, pull[sentence_of], len(x))
        slope[:bias] += penalty * x[:bias]
        first = 0.9 * first + 0.1 * slope
        second = 0.99 * second + 0.01 * slope**2
        x -= rate * first / (1 - 0.9**step) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return SentenceModel(float(1 / (1 + np.exp(-x[leak]))), float(x[bias]),
                         {w: float(x[i]) for w, i in index.items()})


def held_out(key: Column) -> Column:
    """A quarter of all documents, never used in training."""
    return F.crc32(key.cast("string").cast("binary")) % 4 == 2


def train(rows: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> SentenceModel:
    """Fit on labelled documents (``toxic`` 0 or 1) that are not held out.

    The sample is drawn from identifiers alone, so only the texts drawn are moved.  A
    document with several labels is toxic if one of them says so.
    """
    known = stored(
        labels.where(F.col("toxic").isin(0, 1) & ~held_out(F.col(key)))
        .groupBy(key).agg(F.max("toxic").cast("int").alias("toxic"))
        .join(rows.select(key), key, "left_semi")
        .withColumn("draw", F.pmod(F.xxhash64(F.lit("labelled"), F.col(key)), F.lit(2**30)) / 2**30), "labelled")
    share = 1.2 * MOST_LABELLED / max(1, known.count())  # a few more than wanted, then the exact number
    drawn = known.where(F.col("draw") < share).orderBy("draw", key).limit(MOST_LABELLED).select(key, "toxic")
    sample = (rows.select(key, F.col(text).alias("_text")).join(F.broadcast(drawn), key)
              .groupBy(key).agg(F.max("_text").alias("text"), F.max("toxic").alias("toxic")).toPandas())
    sample = sample.sort_values(key)
    return fit(sample["text"].tolist(), sample["toxic"].tolist())


def toxicity(text: Column, model: SentenceModel, threshold: float = THRESHOLD) -> Column:
    """The document's score and the character spans of its offending sentences."""

    @F.pandas_udf(RESULT)
    def scored(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([model.document(t, threshold) for t in texts], columns=["score", "offending"])

    return scored(text.cast("string"))


def drop_toxic(rows: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text",
               threshold: float = THRESHOLD) -> DataFrame:
    """The documents that score below the threshold, all columns unchanged."""
    model = train(rows, labels, key, text)
    return rows.where(toxicity(F.col(text), model, threshold)["score"] < threshold)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from the labels that are not held out."""
    rows = documents(spark, data_dir)
    model = train(rows, spark.read.parquet(f"{data_dir}/labels.parquet"))
    found = rows.select("doc_id", held_out(F.col("doc_id")).alias("held_out"),
                        toxicity(F.col("text"), model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.score").alias("score"),
                        (F.col("found.score") >= THRESHOLD).cast("int").alias("predicted"),
                        F.col("found.offending").alias("offending"))
