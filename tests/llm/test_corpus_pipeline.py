"""The whole corpus pipeline, from invented documents to token ids."""

from __future__ import annotations

import random

import corpus_pipeline
from ratewise.llm import tokens


def test_one_text_goes_through_every_stage(spark, tmp_path):
    # invented texts; "grob" and "fies" stand for insults
    rng = random.Random(12)
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(3, 8))) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=120)) + "." for _ in range(400)]
    toxic = [i % 4 == 0 for i in range(400)]
    texts = [t + f" You {rng.choice(['grob', 'fies'])} one." if bad else t for t, bad in zip(texts, toxic)]
    followed = texts[2]  # of the source that the mix takes whole
    near = followed.split()
    near[60] = "changed"
    texts += [followed.upper(), followed, " ".join(near), None]
    rows = [(i, t, "en", "ab"[i % 2 if i < 400 else 0], len(t or "")) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars int") \
        .write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(bad)) for i, bad in enumerate(toxic)], "doc_id long, quality int, toxic int") \
        .write.parquet(f"{tmp_path}/labels.parquet")
    pieces = corpus_pipeline.run(spark, str(tmp_path)).collect()

    found = {p["doc_id"] for p in pieces}
    assert not found & {i for i in range(400) if toxic[i]}
    assert len(found & {2, 400, 401, 402}) == 1  # one of the copies and near copies stays
    assert len(found) > 0.5 * 300
    expected = {i: tokens.encoder().encode(texts[i]) + (2).to_bytes(4, "little") for i in found}
    held: dict[int, dict[int, bytes]] = {}
    for p in pieces:  # a repeated document has its pieces more than once
        held.setdefault(p["doc_id"], {})[p["start"]] = bytes(p["ids"])
        assert expected[p["doc_id"]][4 * p["start"]:][:4 * p["length"]] == bytes(p["ids"])
    at = 0
    for sequence, offset, length in sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces):
        assert sequence * 4096 + offset == at
        at += length
    assert at == sum(p["length"] for p in pieces)
