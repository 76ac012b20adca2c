"""Corpus operators against brute-force versions, on small tables with odd rows."""

from __future__ import annotations

import base64
import gzip
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from ratewise.llm import (common, licenses, mixing, near_dedup, packing, quality, shards, stream_dedup,
                          token_files, tokens, toxicity, warc)

SCHEMA = "doc_id long, text string, source string, size int, digest string"


def sentence(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 7))) for _ in range(n))


def odd_rows() -> list[tuple]:
    """Invented texts: nulls, blanks, copies, a long text, repeats, and columns named like internal ones."""
    rng = random.Random(3)
    texts = [None, "", " \t\n", "one", "A b\x1cc\xa0d", "ÉCOLE école", "x " * 40, sentence(rng, 9000)]
    texts += [sentence(rng, rng.randint(5, 300)) for _ in range(30)]
    base = sentence(rng, 200).split()
    for k in range(12):
        changed = list(base)
        changed[k * 11] = f"changed{k}"
        texts += [" ".join(changed)]
    texts += [texts[9], texts[9].upper(), texts[10]]
    return [(i, t, [None, "hot", "hot", "b"][i % 4], 7, "other") for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows(spark):
    return common.stored(spark.createDataFrame(odd_rows(), SCHEMA).repartition(3), "test-rows")


@pytest.fixture(scope="module")
def empty(spark):
    return common.stored(spark.createDataFrame([], SCHEMA), "test-empty")


def lower_ascii(text: str | None) -> str:
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")


def test_exact_copies_keep_the_largest_identifier(spark, rows):
    home = common.fresh_folder(spark, "test-seen")
    half = F.col("doc_id") % 2 == 0
    for batch in (rows.where(half), rows.where(~half)):  # the state carries over between batches
        stream_dedup.remember(batch, home)
    groups: dict[str, list[int]] = {}
    for i, text, *_ in odd_rows():
        groups.setdefault(lower_ascii(text), []).append(i)
    expected = {(i, max(ids), len(ids), i == max(ids), hashlib.sha256(t.encode()).hexdigest())
                for t, ids in groups.items() for i in ids}
    assert {tuple(r) for r in stream_dedup.resolve(rows, home).collect()} == expected
    kept = stream_dedup.drop_copies(rows.unionByName(rows))
    assert kept.columns == rows.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(max(ids) for ids in groups.values())


def test_texts_behind_one_digest_stay_apart(spark, rows):
    home = common.fresh_folder(spark, "test-seen")
    weak = lambda text: F.lit("00")  # every text has this digest
    stream_dedup.remember(rows, home, digest=weak)
    found = {r.doc_id: r.keep_id for r in stream_dedup.resolve(rows, home, digest=weak).collect()}
    last = {lower_ascii(t): i for i, t, *_ in odd_rows()}
    assert found == {i: last[lower_ascii(t)] for i, t, *_ in odd_rows()}


def test_a_digest_shared_by_two_batches_keeps_both_texts(spark):
    home = common.fresh_folder(spark, "test-seen")
    weak = lambda text: F.lit("00")  # every text has this digest
    batches = [common.stored(spark.createDataFrame([(i, t)], "doc_id long, text string"), "test-batch")
               for i, t in ((2, "one"), (1, "two"), (0, "one"))]
    kept = []
    for batch in batches:
        stream_dedup.remember(batch, home, digest=weak)
        kept += [r["kept"] for r in stream_dedup.resolve(batch, home, digest=weak).collect()]
    assert kept == [True, True, False]


def test_near_classes_equal_brute_force(rows):
    labels = {i: near_dedup.shingles((t or "").lower().split()) for i, t, *_ in odd_rows()}
    root = {i: i for i in labels}
    for a in labels:
        for b in range(a):
            if near_dedup.similarity(labels[a], labels[b]) or not len(labels[a]) + len(labels[b]):
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    assert {r.doc_id: r.class_id for r in near_dedup.near_classes(rows).collect()} == root
    assert len({root[i] for i in range(38, 50)}) == 1
    kept = near_dedup.drop_near_copies(rows)
    assert kept.columns == rows.columns and {r.doc_id for r in kept.collect()} == set(root.values())


def test_all_texts_of_a_large_sketch_are_compared(spark, monkeypatch):
    # each text has moved on by 30 of 400 words, so that only neighbours are near copies
    texts = [" ".join(f"w{k}" for k in range(i * 30, i * 30 + 400)) for i in range(40)]
    sketched = near_dedup.sketched
    monkeypatch.setattr(near_dedup, "sketched", lambda *a: sketched(*a).withColumn("keys", F.array(F.lit(1).cast("long"))))
    monkeypatch.setattr(near_dedup, "BLOCK", 7)
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert {r.class_id for r in near_dedup.near_classes(data).collect()} == {0}


def test_rows_without_identifiers_pass_every_filter(spark):
    # invented texts of 60 words
    rng = random.Random(6)
    texts = [sentence(rng, 60) for _ in range(6)]
    data = [(None if i % 2 else i, t, "s", 1, "d") for i, t in enumerate(texts)]
    rows = common.stored(spark.createDataFrame(data, SCHEMA), "test-nameless")
    for kept in (near_dedup.drop_near_copies(rows), stream_dedup.drop_copies(rows)):
        assert sorted(r["text"] for r in kept.collect()) == sorted(texts)
    assert {r["text"] for r in mixing.mix_documents(rows).collect()} == set(texts)
    assert {p["doc_id"] for p in packing.pack_documents(rows).collect()} == {None, 0, 2, 4}


def test_texts_with_replaced_words_are_near_copies():
    rng = random.Random(9)
    linked = 0
    for _ in range(100):
        text = sentence(rng, 200).split()
        changed = list(text)
        for at in rng.sample(range(200), 10):
            changed[at] = "other"
        a, b = near_dedup.shingles(text), near_dedup.shingles(changed)
        shared = set(near_dedup.sketches(a).tolist()) & set(near_dedup.sketches(b).tolist())
        linked += bool(shared) and near_dedup.similarity(a, b) > 0
    assert linked >= 95
    # half of the words in common are not enough
    other = near_dedup.shingles(text[:100] + sentence(rng, 100).split())
    assert near_dedup.similarity(near_dedup.shingles(text), other) == 0


def test_alignment_counts_order():
    a = near_dedup.shingles([str(i) for i in range(200)])
    moved = near_dedup.shingles([str(i) for i in [*range(100, 200), *range(100)]])
    assert near_dedup.similarity(a, a) == 1 and near_dedup.similarity(a, moved) == 0
    assert len(set(near_dedup.shingles(["same"] * 50).tolist())) == 46


def test_mix_reaches_its_targets(rows):
    found = mixing.mixed(rows).collect()
    sizes = Counter()
    for i, text, source, *_ in odd_rows():
        sizes[source] += len(re.findall(common.WORD, text or ""))
    assert len(found) == len(odd_rows()) and all(r["taken"] <= 3 * r["size"] for r in found)
    taken, target = Counter(), {}
    for r in found:
        taken[r["source"]] += r["taken"]
        target[r["source"]] = r["target"]
    assert sum(target.values()) == pytest.approx(sum(sizes.values()))
    for source, wanted in target.items():
        assert taken[source] == pytest.approx(wanted, rel=0.02)
    assert mixing.targets({"a": 100, "b": 10}, {"a": 1, "b": 1}) == {"a": 80, "b": 30}
    assert mixing.mix_documents(rows).columns == rows.columns


def test_packing_holds_every_token_once(rows):
    encoded = common.stored(packing.encode(rows.unionByName(rows), end_id=2), "test-ids")
    pieces = packing.pack(encoded, length=256).collect()
    fill = sorted((p["sequence_id"], p["offset"], p["length"]) for p in pieces)
    at = 0
    for sequence, offset, length in fill:
        assert sequence * 256 + offset == at and offset + length <= 256
        at += length
    end = (2).to_bytes(4, "little")
    by_text = Counter()
    for p in pieces:
        by_text[p["id"]] += len(p["ids"]) // 4
    assert by_text == {i: 2 * (len(tokens.encoder().encode(t)) // 4 + 1) for i, t, *_ in odd_rows()}
    single = common.stored(packing.encode(rows, end_id=2), "test-ids")
    joined: dict[int, bytes] = {}
    for p in sorted(packing.pack(single, length=256).collect(), key=lambda p: (p["id"], p["start"])):
        assert p["start"] == len(joined.get(p["id"], b"")) // 4 and len(p["ids"]) == 4 * p["length"]
        joined[p["id"]] = joined.get(p["id"], b"") + bytes(p["ids"])
    assert joined == {i: tokens.encoder().encode(t) + end for i, t, *_ in odd_rows()}


def test_single_sequences_hold_the_mixture(spark):
    queue = [(i, i, "0a" if i % 4 else "0b", 64) for i in range(1280)]  # 20 sequences, a quarter from b
    data = common.stored(spark.createDataFrame(queue, "row long, id long, source string, tokens long"), "test-queue")
    held = Counter(r["position"] // packing.SEQUENCE_TOKENS for r in packing.plan(data).collect() if r["row"] % 4 == 0)
    assert [held[k] for k in range(20)] == [16] * 20


def test_many_sources_of_long_documents_hold_the_mixture(spark):
    queue = [(i, i, f"0{i % 20:02}", 1000) for i in range(2000)]  # 20 equal sources
    data = common.stored(spark.createDataFrame(queue, "row long, id long, source string, tokens long"), "test-queue")
    held = Counter()
    for r in packing.plan(data).collect():
        for at in (r["position"], r["position"] + r["length"] - 1):  # either end of a piece counts half of it
            held[at // (10 * packing.SEQUENCE_TOKENS), r["row"] % 20] += r["length"] / 2
    assert len(held) >= 48 * 20
    for part in range(48):
        assert all(abs(held[part, source] / 2048 - 1) <= 0.07 for source in range(20))


def test_words_encode_like_whole_texts():
    from tokenizers import Tokenizer

    whole = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], tokens.VOCABULARY))
    rng = random.Random(5)
    letters = "aabcdeeghinorstuyzABCÉéßüÿÀ"
    texts = [None, "", "İ ΣΑΣ é ́x", "a<|endoftext|>b it's 12 !? y\x85z", "p\x1cq r\x1f", "ÀÉß... ª.. x_y (z) Ǆ e\u0301.",
             *(r[1] for r in odd_rows()),
             *(" ".join("".join(rng.choices(letters, k=rng.randint(1, 14))) + "".join(rng.choices(".,!?-*", k=rng.randint(0, 3)))
                        for _ in range(2000)) for _ in range(5))]
    expected = [np.array(whole.encode(t or "", add_special_tokens=False).ids, "<u4").tobytes() for t in texts]
    column = pa.array([None, *texts], pa.string()).slice(1)  # a column that starts inside its buffers
    assert tokens.encoder().encode_column(column).to_pylist() == expected
    assert tokens.encoder().encode_column(column, 2).to_pylist() == [ids + b"\2\0\0\0" for ids in expected]
    assert tokens.encoder().encode_column(pa.array([], pa.string()), 2).to_pylist() == []
    assert tokens.encoder().encode_column(pa.array(["", None])).to_pylist() == [b"", b""]


def test_token_files_round_trip(spark, rows):
    index = token_files.write_documents(rows, common.fresh_folder(spark, "test-tokens"), end_id=1)
    end = (1).to_bytes(4, "little")
    expected = {i: tokens.encoder().encode(t) + end for i, t, *_ in odd_rows()}
    assert {r["id"]: bytes(r["ids"]) for r in token_files.read_documents(index).collect()} == expected
    some = token_files.read_documents(index.where("id in (3, 7)")).collect()
    assert {r["id"]: bytes(r["ids"]) for r in some} == {i: expected[i] for i in (3, 7)}


def test_archives_round_trip_in_chunks(spark):
    big = "<p>é</p>" * 500
    pages = [(1, "http://a/ b\r\nX: y", big), (2, None, big), (3, "u", None), (4, "u", "short"), (5, "u", "short"), (6, "u", big + "!")]
    records = warc.with_roles(spark.createDataFrame(pages, "id long, uri string, text string").select(
        "id", "uri", F.encode(F.coalesce("text", F.lit("")), "UTF-8").alias("payload")))
    manifest = warc.write_archives(warc.chunked(records, 700), common.fresh_folder(spark, "test-warc"))
    chunks = warc.read_archives(manifest, 900).orderBy("record_id", "chunk_no").collect()
    assert max(len(c["data"]) for c in chunks) == 900
    for i, _, text in pages:
        own = [c for c in chunks if c["record_id"] == f"urn:page:{i}"]
        payload = (text or "").encode()
        assert own[-1]["last"] and own[-1]["payload_digest"] == hashlib.sha256(payload).hexdigest()
        assert own[-1]["payload_bytes"] == len(payload) and own[0]["refers_to"] == ("urn:page:1" if i == 2 else None)
        assert b"".join(bytes(c["data"]) for c in own) == (b"" if i == 2 else payload)


def test_archives_of_other_origin_can_be_read(spark, tmp_path):
    body = b"<p>hello</p>" * 100
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\n"

    def record(kind: str, block: bytes, *lines: str) -> bytes:
        head = ["WARC/1.0", f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{kind}>", *lines, f"Content-Length: {len(block)}"]
        return gzip.compress("\r\n".join(head).encode() + b"\r\n\r\n" + block + b"\r\n\r\n")

    digest = base64.b32encode(hashlib.sha1(body).digest()).decode()
    page = ("WARC-Target-URI: http://a/", "Content-Type: application/http; msgtype=response")
    for name, stated in (("good", digest), ("bad", digest[::-1])):
        (tmp_path / f"{name}.warc.gz").write_bytes(
            record("warcinfo", b"software: other\r\n", "Content-Type: application/warc-fields")
            + record("request", b"GET / HTTP/1.1\r\n\r\n", "Content-Type: application/http; msgtype=request")
            + record("response", http + body, f"WARC-Payload-Digest: sha1:{stated}", *page)
            + record("resource", body, "Content-Type: text/html"))
    manifest = spark.createDataFrame([(f"file://{tmp_path}/good.warc.gz",)], "archive string")
    found = warc.read_archives(manifest, 500).where("last").collect()
    assert {(r["record_id"], r["payload_bytes"], r["payload_digest"]) for r in found} == {
        (f"urn:{kind}", len(body), hashlib.sha256(body).hexdigest()) for kind in ("response", "resource")}
    with pytest.raises(ValueError, match="damaged"):
        list(warc.records_of(f"file://{tmp_path}/bad.warc.gz", 500))


def test_shards_move_only_into_the_new_one(spark, rows):
    many = spark.range(20000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    placed = shards.shard_documents(many, shards.plain_tree(16)).toPandas()
    moved = placed[placed["shard"] != placed["grown_shard"]]
    assert set(moved["grown_shard"]) == {16} and 0.8 < len(moved) / (20000 / 17) < 1.2
    for _, group in placed.groupby("shard"):
        assert sorted(group["slot"]) == list(range(len(group))) and 0.8 < len(group) / 1250 < 1.2
    # racks of different regions may share their names
    tree = {"east": {"rack": {0: 1.0, 1: 1.0}}, "west": {"rack": {2: 1.0, 3: 1.0}}}
    placed = many.select(shards.place(F.col("doc_id"), tree).alias("shard")).groupBy("shard").count().collect()
    assert {r["shard"] for r in placed} == {0, 1, 2, 3} and all(4500 < r["count"] < 5500 for r in placed)
    odd = {r["doc_id"]: r for r in shards.shard_documents(rows, shards.plain_tree(3)).collect()}
    for i, text, *_ in odd_rows():
        assert odd[i]["size"] == len((text or "").encode()) + 1
        assert odd[i]["text_crc32"] == zlib.crc32((text or "").encode())


def test_quality_statistics_and_rules(spark, rows):
    found = {r["doc_id"]: r for r in quality.measured(rows).collect()}
    for i, text, *_ in odd_rows():
        words = re.findall(common.WORD, text or "")
        windows = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        repeated = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        assert (found[i]["n_words"], found[i]["word_chars"], found[i]["n_repeat_words"]) == (
            len(words), sum(map(len, words)), len(repeated))
    rng = random.Random(1)
    stats = [(i, 100, rng.randint(300, 900), rng.choice([0, 0, 40]), 0, 0) for i in range(600)]
    data = spark.createDataFrame(
        [(*s, int(s[3] == 0 and s[2] < 700)) for s in stats],
        "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, quality int")
    verdicts = data.select("quality", F.expr(quality.learn(data)).cast("int").alias("kept")).collect()
    assert np.mean([r["quality"] == r["kept"] for r in verdicts]) > 0.95
    assert quality.learn(data.limit(0)) == "true"


def test_license_join_equals_comparing_all_lines(spark):
    rng = random.Random(2)
    vocabulary = [w for _, t in licenses.TEMPLATES for w in t.split()] + ["the", "of", "zzz"]
    texts = ["\n".join(" ".join(rng.choices(vocabulary, k=rng.randint(0, 12))) for _ in range(4)) for _ in range(60)]
    texts += [None, "", "Under the MIT\nLicense, or the mit license."] + [t for _, t in licenses.TEMPLATES]
    data = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc_id"]: r for r in licenses.scan_licenses(data, threshold=0.6).collect()}
    for i, text in enumerate(texts):
        expected = [(n, label) for n, line in enumerate((text or "").split("\n")) for label, t in licenses.TEMPLATES
                    if len(set(licenses.words(t)) & set(licenses.words(line))) >= 0.6 * len(set(licenses.words(t))) - 1e-9
                    and licenses.TELLING & set(licenses.words(t)) <= set(licenses.words(line))
                    and not licenses.FOREIGN.get(label, set()) & set(licenses.words(line))]
        assert sorted((m["line"], m["label"]) for m in found[i]["matches"]) == sorted(expected)
    assert (found[62]["n_base"], found[62]["first_word"], found[62]["last_word"], found[62]["base_labels"]) == (2, 2, 6, "mit")


def test_license_statements_may_wrap():
    index = licenses.build_index(licenses.TEMPLATES, {})
    for label, text in [
            ("bsd", "Redistribution and use in source and binary forms, with or without\nmodification, are permitted"),
            ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software")]:
        assert licenses.scan("Some words.\n" + text + " provided that", index, [])[5] == label
    apart = "Redistribution and use in source and binary forms," + " filler" * 20 + "\nwith or without modification, are permitted"
    assert licenses.scan(apart, index, [])[5] == ""


def test_relatives_of_the_mit_license_have_labels_of_their_own():
    index = licenses.build_index(licenses.TEMPLATES, {})
    grant = "Permission is hereby granted, free of charge, to any person {}obtaining a copy\nof {} software and"
    for text, label in [(grant.format("", "this"), "mit"), (grant.format("or organization ", "the"), "boost"),
                        (grant.format("", "the Font"), "ofl"),
                        ("Permission to use, copy, modify, and/or distribute this software for any\npurpose with or "
                         "without fee is hereby granted, provided that", "isc")]:
        assert licenses.scan(text, index, [])[5] == label


def test_creative_commons_forms_stay_apart():
    index = licenses.build_index(licenses.TEMPLATES, {})
    long = "Licensed under a Creative Commons Attribution{} 4.0 International License"
    for text, labels in [(long.format(" NonCommercial"), "cc-by-nc"), (long.format(" ShareAlike"), "cc-by-sa"),
                         (long.format(""), ""),
                         (long.format(" Non-Commercial"), "cc-by-nc"), (long.format(" Share Alike"), "cc-by-sa"), ("Licensed under CC BY-NC 4.0", "cc-by-nc"),
                         ("Licensed under CC BY-SA 4.0", "cc-by-sa"), ("Licensed under CC BY 4.0", "")]:
        assert licenses.scan(text, index, [])[5] == labels


def test_toxic_sentences_are_learnt_from_document_labels(spark, rows):
    # invented texts: "grob" and "fies" stand for insults
    rng = random.Random(4)
    texts, toxic = [], []
    for i in range(600):
        parts = [sentence(rng, 8) + "." for _ in range(rng.randint(1, 30))]
        if i % 4 == 0:
            parts.insert(rng.randint(0, len(parts)), f"You {rng.choice(['grob', 'fies'])} one.")
        texts.append(" ".join(parts))
        toxic.append(int(i % 4 == 0))
    model = toxicity.fit(texts[:400], toxic[:400])
    right = [(model.document(t)[0] >= toxicity.THRESHOLD) == y for t, y in zip(texts[400:], toxic[400:])]
    assert np.mean(right) > 0.97
    score, spans = model.document("All is well. You grob one. Bye.")
    assert ["All is well. You grob one. Bye."[s["start"]:s["end"]].strip() for s in spans] == ["You grob one."]
    assert all(0 <= r[0]["score"] <= 1 for r in rows.select(toxicity.toxicity(F.col("text"), model)).collect())
    assert toxicity.fit([], []).document(None)[0] == 0.5


def test_empty_tables_give_empty_results(spark, empty):
    assert stream_dedup.drop_copies(empty).count() == 0
    assert near_dedup.near_classes(empty).count() == 0
    assert mixing.mixed(empty).count() == 0
    assert packing.pack_documents(empty).count() == 0
    assert token_files.read_documents(token_files.write_documents(empty, common.fresh_folder(spark, "t"), 1)).count() == 0
    assert shards.shard_documents(empty, shards.plain_tree(4)).count() == 0
    assert quality.measured(empty).count() == 0
    assert licenses.scan_licenses(empty).count() == 0
