"""Token alignment, hard negatives and quality scores against plain versions, on small tables with odd rows."""

from __future__ import annotations

import hashlib
import math
import os
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratewise.llm import additive_quality, common, hard_negatives, token_alignment

SCHEMA = "doc_id long, text string, source string, links int, row string"


def odd_texts() -> list[str | None]:
    """Invented texts with every kind of white space, letters of many scripts, and names of special tokens."""
    rng = random.Random(8)
    pieces = ["Straße", "naïve", "日本語のテキスト", "🙂🙃", "don't", "12345", "x²", "http://a.b/c?d=e", "ﬁn", "é", "—",
              "<|endoftext|>", "</s>", "<0x41>", "▁", "the", "The,", "ing", "\x1c", "\xa0", "　", "\n", "\t", ""]
    texts = [None, "", " ", "  ", "\n", " lead", "trail ", "a  b", "one", "x" * 3000, "ab" * 1500 + " c", "\x00 nul"]
    texts += [" ".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(60)]
    return texts + [texts[20], texts[21], " ".join(rng.choices(pieces[:11], k=900))]


def plain_alignment(text: str | None) -> tuple[int, int, list[tuple[list[int], list[int]]], list[tuple[int, int]]]:
    """Tokens of the whole text, cut wherever two tokens end together; all overlapping pairs by comparing all."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    a.encode_special_tokens = True
    b = SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    known = token_alignment.byte_values()
    if not text:
        return 0, 0, [], []
    tokens_a = [(i, bytes(known[c] for c in a.id_to_token(i))) for i in a.encode(" " + text).ids]
    tokens_b = [(i, bytes([int(b.id_to_piece(i)[1:-1], 16)]) if b.is_byte(i)
                 else b.id_to_piece(i).replace("▁", " ").encode()) for i in b.encode(text)]
    if {b"".join(t for _, t in tokens) for tokens in (tokens_a, tokens_b)} != {(" " + text).encode()}:
        return 0, 0, [], []
    spans = []
    for tokens in (tokens_a, tokens_b):
        at, places = 0, []
        for i, token in tokens:
            places.append((at, at + len(token), i))
            at += len(token)
        spans.append(places)
    shared = sorted({end for _, end, _ in spans[0]} & {end for _, end, _ in spans[1]})
    cut, start = [], 0
    for end in shared:
        cut.append(tuple([i for s, e, i in side if start <= s and e <= end] for side in spans))
        start = end
    pairs = [(i, j) for s, e, i in spans[0] for t, f, j in spans[1] if s < f and t < e]
    return len(tokens_a), len(tokens_b), cut, pairs


def test_alignments_equal_those_of_whole_texts(spark, tmp_path):
    texts = odd_texts()
    rows = [(i, t, "s", 1, "r") for i, t in enumerate(texts)]
    spark.createDataFrame(rows, SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    plain = [plain_alignment(t) for t in texts]
    count = Counter(pair for p in plain for pair in p[3])
    most: dict[int, int] = {}
    for (_, b), n in count.items():
        most[b] = max(n, most.get(b, 0))
    expected = set()
    for i, (n_a, n_b, cut, pairs) in enumerate(plain):
        written = ";".join("|".join(",".join(map(str, side)) for side in group) for group in cut)
        expected.add((i, n_a, n_b, len(cut), len(pairs), sum(count[p] == most[p[1]] for p in pairs),
                      sum(count[p] for p in pairs), hashlib.sha256(written.encode()).hexdigest() if n_a else ""))
    assert {tuple(r) for r in token_alignment.document_alignments(spark, str(tmp_path)).collect()} == expected
    assert sum(e[1] > 0 for e in expected) > 40


def test_an_empty_table_has_no_alignments(spark, tmp_path):
    spark.createDataFrame([], SCHEMA).write.parquet(f"{tmp_path}/documents.parquet")
    assert token_alignment.document_alignments(spark, str(tmp_path)).collect() == []


@pytest.mark.parametrize("size", [3, 300, 10**6])
def test_packed_products_are_exact(size):
    rng = np.random.default_rng(size)
    rows, anchors = rng.integers(-size, size, (101, 64)), rng.integers(-size // 2, size, (7, 64))
    assert (hard_negatives.inner_products(rows, anchors) == rows @ anchors.T).all()
    assert (hard_negatives.inner_products(rows * 0, anchors) == 0).all()


VECTORS = "vec_id long, embedding array<float>, label int, id string, score int"


def odd_vectors() -> list[tuple]:
    """Three clusters with ties, a third of all rows equal, and rows that take no part."""
    rng = np.random.default_rng(4)
    rows = []
    for i in range(240):
        v = (rng.integers(0, 3, 4) / 4 + np.eye(4)[i % 3]).tolist() if i % 3 else [0.5, 0.25, 0.25, 0.0]
        rows.append((i, v, int(rng.integers(0, 3)), "x", 1))
    rows[5] = (5, None, 1, "x", 1)
    rows[6] = (6, [1.0, None, 0.0, 0.0], 1, "x", 1)
    rows[7] = (7, [1.0, math.nan, 0.0, 0.0], 1, "x", 1)
    rows[8] = (8, [math.inf, 0.0, 0.0, 0.0], 1, "x", 1)
    rows[10] = (10, [1.0, 1.0, 0.0, 0.0], None, "x", 1)
    rows[20] = (20, [1.0], 1, "x", 1)
    return rows + [rows[11], rows[40]]


def plain_negatives(rows: list[tuple]) -> set[tuple]:
    able = {r[0]: (r[2], [math.floor(256 * x) for x in r[1]]) for r in rows
            if r[1] is not None and r[2] is not None and all(x is not None and math.isfinite(x) for x in r[1])}
    found = set()
    for a in [i for i in able if i % 10 == 0]:
        scores = sorted((-sum(x * y for x, y in zip(able[a][1], v)), i, label == able[a][0])
                        for i, (label, v) in able.items() if i != a)
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            near = [(n, i) for n, i, same in scores if not same and 80 * -p <= 100 * -n <= 100 * -p]
            found |= {(a, positive, rank, i, -p, -n) for rank, (n, i) in enumerate(near[:5], 1)}
    return found


def test_hard_negatives_equal_a_full_comparison(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 10)
    monkeypatch.setattr(hard_negatives, "ANCHORS_PER_STEP", 3)
    rows = common.stored(spark.createDataFrame(odd_vectors(), VECTORS).repartition(5), "test-vectors")
    found = hard_negatives.hard_negatives(rows, F.col("vec_id") % 10 == 0).collect()
    assert len(found) > 100 and len(found) == len(set(found))
    assert {tuple(r) for r in found} == plain_negatives(odd_vectors())
    assert hard_negatives.hard_negatives(rows.where("false"), F.col("vec_id") % 10 == 0).collect() == []


def invented_document(rng: random.Random, good: bool) -> str:
    """Bad texts shout, or repeat short lines; long shouting texts count as good, so that two measures interact."""
    words = ["".join(rng.choices("abcdefgh", k=rng.randint(2, 8))) for _ in range(rng.choice([40, 400]))]
    shouting = rng.random() < 0.5
    if good != (not shouting or len(words) == 400):
        return invented_document(rng, good)
    return " ".join(w.upper() if shouting else w for w in words)


def test_quality_of_held_out_documents_is_learnt(spark, tmp_path):
    rng = random.Random(2)
    good = [i % 3 != 0 for i in range(900)]
    texts = [invented_document(rng, g) for g in good] + [None, "", " \n ", "\x1c", "!" * 100_000]
    rows = [(i, t, "s", 1, "r") for i, t in enumerate(texts)]
    spark.createDataFrame(rows + rows[:1], SCHEMA).repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    labels = [(i, int(g)) for i, g in enumerate(good)] + [(900, 0), (901, None), (None, 1), (5, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    found = additive_quality.document_scores(spark, str(tmp_path)).collect()
    assert len(found) == len(rows) + 1 and all(0 <= r.score <= 1 for r in found)
    judged = [(r.predicted, good[r.doc_id]) for r in found if r.held_out and r.doc_id < 900]
    assert len(judged) > 200 and sum(p == g for p, g in judged) > 0.97 * len(judged)


def test_quality_without_both_labels_or_rows(spark, tmp_path):
    rows = spark.createDataFrame([(i, t, "s", 1, "r") for i, t in enumerate(["one", None])], SCHEMA)
    rows.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    assert [r.score for r in additive_quality.document_scores(spark, str(tmp_path)).collect()] == [0.5, 0.5]
    empty = additive_quality.measured(rows.where("false"))
    assert additive_quality.scored(empty, additive_quality.AdditiveModel(0.0)).collect() == []


def test_trees_add_up_to_the_labels():
    rng = np.random.default_rng(1)
    values = rng.random((2000, len(additive_quality.MEASURES)))
    good = ((values[:, 0] > 0.5) ^ (values[:, 3] > 0.5)).astype(float)  # no single measure tells anything
    model = additive_quality.fit(values, good)
    assert (0, 3) in model.tables
    assert ((model.score(values) > 0.5) == good).mean() > 0.95
