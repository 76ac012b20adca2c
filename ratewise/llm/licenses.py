"""License statements found by an exact set-similarity join.

Every line of every text is compared with a list of license templates: a line
matches when it holds at least ``threshold`` of a template's distinct words.  The
join is exact yet skips nearly all pairs: a template's words are ordered from the
rarest in the corpus to the commonest, and a line that holds enough of them must
hold one of the first few (prefix filter), must be long enough (length filter),
and must still be able to reach the threshold from the first word they share
(positional filter).  Only then are the sets compared.

A statement may also wrap over several lines.  So runs of the text's words, a little
longer than the template, are compared in the same way wherever line ends fall.

The templates are a stated list and travel with the tasks.  Null and empty texts
have no words and no labels; an empty table gives an empty result.
"""

from __future__ import annotations

import math
import re
from collections import Counter, deque
from collections.abc import Iterator
from dataclasses import dataclass, field

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .common import documents

# Runs of ASCII letters and digits and of all other characters, in lower-cased UTF-8.
WORDS = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")

# A text that holds one of these phrases has the label, whatever surrounds it.
PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

# Statements that grant or name a license, by label.
TEMPLATES = [
    ("mit", "Released under the MIT License"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"),
    ("apache", "Licensed under the Apache License, Version 2.0"),
    ("gpl", "This work is licensed under the GNU General Public License, version 3"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted"),
    ("boost", "Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software"),
    ("ofl", "Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under a Creative Commons Attribution Non-Commercial 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under a Creative Commons Attribution Share Alike 4.0 International License"),
]

THRESHOLD = 0.9

# Words that tell licenses with nearly equal statements apart: a template that has one
# matches only where the word stands.
TELLING = {b"noncommercial", b"sharealike", b"commercial", b"alike", b"nc", b"sa", b"organization", b"font"}

# Words that never stand in a license's own statement, only in those of its relatives.
FOREIGN = {"mit": {b"organization", b"font"}}

RESULT = ("n_words long, n_base long, first_word long, last_word long, base_labels string, "
          "labels string, score double, matches array<struct<line:int,label:string,share:double>>, "
          "runs array<struct<first_word:long,label:string,share:double>>")


def words(text: str | None) -> list[bytes]:
    """Words of a text with A to Z in lower case."""
    return WORDS.findall((text or "").encode("utf-8", "replace").lower())


def word_counts(rows: DataFrame, vocabulary: set[bytes], text: str = "text") -> dict[bytes, int]:
    """How often each word of a small vocabulary occurs in all texts."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: Counter[bytes] = Counter()
        for batch in batches:
            for value in batch.column(0):
                counts.update(w for w in words(value.as_py()) if w in vocabulary)
        yield pa.RecordBatch.from_pydict(
            {"word": pa.array(list(counts), pa.binary()), "n": pa.array(list(counts.values()), pa.int64())})

    per_task = rows.select(F.col(text).cast("string")).mapInArrow(run, "word binary, n long")
    return {bytes(r["word"]): r["n"] for r in per_task.groupBy("word").agg(F.sum("n").alias("n")).collect()}


@dataclass
class TemplateIndex:
    """Finds the templates of which a set of words holds at least ``threshold``."""

    templates: list[tuple[str, list[bytes]]]  # label, distinct words from rare to common
    threshold: float = THRESHOLD
    lengths: list[int] = field(default_factory=list)  # words of each template, repeats included

    def __post_init__(self) -> None:
        self.least = [math.ceil(self.threshold * len(t) - 1e-9) for _, t in self.templates]
        self.telling = [TELLING.intersection(t) for _, t in self.templates]
        self.foreign = [FOREIGN.get(label, set()) for label, _ in self.templates]
        self.prefix: dict[bytes, list[tuple[int, int]]] = {}
        for k, (_, ordered) in enumerate(self.templates):
            for position, word in enumerate(ordered[: len(ordered) - self.least[k] + 1]):
                self.prefix.setdefault(word, []).append((k, position))

    def matches(self, block: set[bytes]) -> Iterator[tuple[str, float]]:
        for k, share in self.held(block):
            yield self.templates[k][0], share

    def runs(self, found: list[bytes]) -> Iterator[tuple[int, str, float]]:
        """Place, label and share of the runs of words that match, at most one from each place on."""
        for k, _ in self.held(set(found)):
            label, ordered = self.templates[k]
            wanted, inside = set(ordered), deque()
            for at, word in enumerate(found):
                if word not in wanted:
                    continue
                inside.append((at, word))
                while at - inside[0][0] >= self.lengths[k] / self.threshold:
                    inside.popleft()
                if len(inside) >= self.least[k]:
                    stretch = found[inside[0][0]: at + 1]
                    for _, share in (m for m in self.held({w for _, w in inside})
                                     if m[0] == k and self.foreign[k].isdisjoint(stretch)):
                        yield inside[0][0], label, share
                        inside.clear()

    def held(self, block: set[bytes]) -> Iterator[tuple[int, float]]:
        """Numbers of the matching templates, with the share of their words in the block."""
        first: dict[int, int] = {}
        for word in block & self.prefix.keys():
            for k, position in self.prefix[word]:
                first[k] = min(position, first.get(k, position))
        for k, position in sorted(first.items()):
            ordered = self.templates[k][1]
            if len(block) < self.least[k] or len(ordered) - position < self.least[k]:
                continue
            if (shared := len(block.intersection(ordered))) >= self.least[k] \
                    and self.telling[k] <= block and self.foreign[k].isdisjoint(block):
                yield k, shared / len(ordered)


def build_index(templates: list[tuple[str, str]], counts: dict[bytes, int],
                threshold: float = THRESHOLD) -> TemplateIndex:
    return TemplateIndex([(label, sorted(set(words(t)), key=lambda w: (counts.get(w, 0), w)))
                          for label, t in templates if words(t)], threshold,
                         [len(words(t)) for _, t in templates if words(t)])


def places(all_words: list[bytes], phrase: list[bytes]) -> Iterator[int]:
    """Where the phrase's words stand consecutively."""
    at = -1
    while True:
        try:
            at = all_words.index(phrase[0], at + 1)
        except ValueError:
            return
        if all_words[at: at + len(phrase)] == phrase:
            yield at


def scan(text: str | None, index: TemplateIndex, phrases: list[tuple[list[bytes], str]]) -> tuple:
    """One text's row of RESULT."""
    found = words(text)
    base = [(at, label) for phrase, label in phrases for at in places(found, phrase)]
    matches, runs = [], []
    if not index.prefix.keys().isdisjoint(found):
        for number, line in enumerate(text.split("\n")):
            matches += [{"line": number, "label": label, "share": share}
                        for label, share in index.matches(set(words(line)))]
        runs = [{"first_word": at, "label": label, "share": share} for at, label, share in index.runs(found)]
    named = {label for _, label in base}
    return (len(found), len(base), min(base)[0] if base else None, max(base)[0] if base else None,
            ",".join(sorted(named)), ",".join(sorted(named | {m["label"] for m in matches + runs})),
            1.0 if base else max((m["share"] for m in matches + runs), default=0.0), matches, runs)


def scan_licenses(rows: DataFrame, templates: list[tuple[str, str]] | None = None,
                  phrases: dict[str, str] | None = None, threshold: float = THRESHOLD,
                  key: str = "doc_id", text: str = "text") -> DataFrame:
    """Every document's phrase places, labels and matching lines."""
    templates = TEMPLATES if templates is None else templates
    vocabulary = {w for _, t in templates for w in words(t)}
    index = build_index(templates, word_counts(rows, vocabulary, text), threshold)
    wanted = [(words(p), label) for p, label in (PHRASES if phrases is None else phrases).items()]

    @F.pandas_udf(RESULT)
    def scanned(texts: pd.Series) -> pd.DataFrame:
        out = pd.DataFrame([scan(t, index, wanted) for t in texts], columns=[
            "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score", "matches", "runs"])
        return out.astype({"first_word": "Int64", "last_word": "Int64"})

    found = rows.select(F.col(key), scanned(F.col(text).cast("string")).alias("found"))
    return found.select(key, "found.*")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License phrases and statements in every document."""
    return scan_licenses(documents(spark, data_dir))
