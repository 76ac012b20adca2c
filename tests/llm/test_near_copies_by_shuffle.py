"""Near copies are the same whether texts are looked up by a broadcast or by a shuffle."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from ratewise.llm import near_dedup


def test_shuffled_lookup_and_repeated_rows(spark, monkeypatch):
    words = [f"w{i}" for i in range(120)]
    near = " ".join(words[:60] + ["changed"] + words[61:])
    other = " ".join(f"x{i}" for i in range(120))
    rows = [(1, " ".join(words)), (2, near), (2, near), (3, other), (4, None), (5, "")]
    monkeypatch.setattr(near_dedup, "MOST_SENT", 0)
    found = near_dedup.near_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (2, 1), (3, 3), (4, 4), (5, 4)]


def test_blocks_of_large_sketches_link_the_same_pairs_as_small_ones():
    rng = np.random.default_rng(3)
    texts = []
    for family in range(6):  # made-up texts of 200 words, each with copies in which every k-th word is another
        words = [f"w{w}" for w in rng.integers(0, 5000, 200)]
        texts += [[f"new{family}" if k and i % k == 3 else w for i, w in enumerate(words)] for k in (0, 40, 20, 12, 7)]
    texts.append(texts[0][100:] + texts[0][:100])  # the same words in another order
    labels = [near_dedup.shingles(t).astype(np.uint32).tobytes() for t in texts]
    n = len(texts)
    want = {(a, b) for a in range(n) for b in range(a + 1, n) if near_dedup.reaches(labels[b], labels[a])}
    assert (0, 2) in want and (0, 4) not in want  # ten words replaced, then 28
    ids = [*range(n), *range(n)]
    block = pa.table({"id": ids, "root": ids, "labels": labels * 2, "pivot": [True] * n + [False] * n,
                      "outer": [True] * (2 * n)})
    found = near_dedup.block_links(block)
    assert set(zip(found["a"].to_pylist(), found["b"].to_pylist())) == want
