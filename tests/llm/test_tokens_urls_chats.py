"""Tokenised output, URL rules, vectors and chats, on small made-up rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationlake.llm.conversations import render_chats
from stationlake.llm.neighbours import near_vectors
from stationlake.llm.packing import load_tokenizer, pack_documents
from stationlake.llm.pieces import encode_documents, load_coder
from stationlake.llm.urls import build_cascade, judge_urls


def vocabulary(name: str) -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, name)


# Invented texts with scripts, runs of spaces and marks that tokenizers treat specially.
TEXTS = [None, "", "a", "It's  two   spaces \n\n", "▁mark ▁ \x00 <|endoftext|> 漢字 😀", "word " * 5000, "x" * 3000, " lead", "trail  "]


def test_packing_places_every_id_once(spark):
    from tokenizers import Tokenizer

    path = vocabulary("byte_bpe_50k.json")
    full = Tokenizer.from_file(path)
    docs = spark.createDataFrame(list(enumerate(TEXTS * 5)), "doc_id bigint, text string")
    rows = pack_documents(docs, path, length=256, open_windows=4).collect()
    for doc_id, text in enumerate(TEXTS * 5):
        ids = np.array([*full.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in sorted((r for r in rows if r.doc_id == doc_id), key=lambda r: r.start):
            assert (r.start, r.doc_tokens) == (at, len(ids))
            assert r.ids_crc32 == zlib.crc32(ids[at : at + r.length].tobytes())
            at += r.length
        assert at == len(ids)
    fill = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == fill.get(r.sequence_id, 0)
        fill[r.sequence_id] = r.offset + r.length
    assert max(fill.values()) == 256 and sum(v < 256 for v in fill.values()) <= docs.rdd.getNumPartitions()


def test_fast_ids_equal_the_tokenizers_library():
    from tokenizers import Tokenizer

    path, rng = vocabulary("byte_bpe_50k.json"), random.Random(1)
    full, fast = Tokenizer.from_file(path), load_tokenizer(path)
    for _ in range(2000):
        text = "".join(chr(rng.choice([rng.randrange(0x300), 0x3000, 0x2028, 0x661, 0x1F600, 32, 39])) for _ in range(9))
        assert fast.encode(text).tolist() == full.encode(text, add_special_tokens=False).ids


def test_pieces_round_trip_and_score_best(spark):
    path = vocabulary("piece_bpe_32k.model")
    docs = spark.createDataFrame(list(enumerate(TEXTS)), "doc_id bigint, text string")
    assert all(r.exact for r in encode_documents(docs, path).collect())
    coder = load_coder(path)
    scores, text = dict(coder.ids.values()), "▁thereinafter" * 20
    best = [0.0]
    for end in range(1, len(text) + 1):
        known = ((k, coder.ids.get(text[k:end])) for k in range(max(0, end - coder.longest), end))
        best.append(max(best[k] + p[1] for k, p in known if p))
    assert sum(scores[i] for i in coder.stream(text)) == pytest.approx(best[-1])


def test_cascade_is_exact_on_its_universe(spark):
    keys = spark.range(3000).selectExpr("concat('k', id) AS key")
    listed = spark.range(0, 3000, 9).selectExpr("concat('k', id) AS key")
    cascade = build_cascade(listed, keys, bits_per_key=4)
    assert len(cascade.levels) > 2
    found = keys.where(cascade.contains(F.col("key")))
    assert found.count() == listed.count() == found.join(listed, "key").count()
    assert keys.where(build_cascade(listed.limit(0), keys).contains(F.col("key"))).count() == 0


def test_filters_hardly_grow_with_the_universe(spark):
    listed = spark.range(100).selectExpr("concat('k', id) AS key")
    held = []
    for size in (20_000, 1_000_000):
        keys = spark.range(size).selectExpr("concat('k', id) AS key")
        cascade = build_cascade(listed, keys)
        held.append(sum(len(level.data) for level in cascade.levels))
        assert keys.where(cascade.contains(F.col("key"))).count() == 100
    assert held[1] < 2 * held[0] < 2000


def test_longest_url_rule_wins(spark):
    cases = [
        ("http://A.Net/x/1?q#f", "a.net", "/x/1", "net/x/", "block"),
        ("http://a.net/y", "a.net", "/y", "net/", "allow"),
        ("http://a.net", "a.net", "", None, "allow"),
        ("http://anet/x/", "anet", "/x/", None, "allow"),
        ("no scheme", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages = spark.createDataFrame([(i, c[0]) for i, c in enumerate(cases)], "page_id bigint, url string")
    rules = spark.createDataFrame([("net/", "allow"), ("net/x/", "block")], "rule string, verdict string")
    got = sorted(judge_urls(pages, rules).collect())
    assert [tuple(r)[1:] for r in got] == [c[1:] for c in cases]


def test_near_vectors_equal_a_full_comparison(spark):
    rng = np.random.default_rng(5)
    x = rng.normal(size=(700, 16))
    x[100:160] = x[0] + 0.05 * rng.normal(size=(60, 16))
    x[200:220] = x[1]
    odd = [(800, None, 1), (801, [0.0] * 16, 1), (802, [float("nan")] * 16, 1), (803, [None] * 16, 1), (804, x[1].tolist(), None)]
    rows = [(i, v.tolist(), i % 2 if i > 300 else 1) for i, v in enumerate(x)] + odd
    schema = "vec_id bigint, embedding array<float>, label int"
    got = {r.vec_id: r for r in near_vectors(spark.createDataFrame(rows, schema), shard_size=300).collect()}
    unit = x.astype(np.float32).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([r[2] for r in rows[:700]])
    linked = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    np.fill_diagonal(linked, False)
    assert [got[i].n_links for i in range(700)] == linked.sum(axis=1).tolist()
    assert {got[i].component_id for i in range(100, 160)} == {0} and {got[i].component_id for i in range(200, 220)} == {1}
    assert all(got[i].n_links == 0 and got[i].kept for i in range(800, 805))


def test_near_vectors_find_single_copies_beside_a_dense_group(spark):
    rng = np.random.default_rng(7)
    x = rng.normal(size=(6000, 64))
    x[:2000] = x[0] + 0.15 * rng.normal(size=(2000, 64))
    x[5000:] = x[4000:5000] + 0.02 * rng.normal(size=(1000, 64))
    vectors = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(x)], "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: r for r in near_vectors(vectors, shard_size=3000).collect()}
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    assert [got[i].n_links for i in range(6000)] == ((unit @ unit.T >= 0.93).sum(axis=1) - 1).tolist()
    assert all(got[i + 1000].component_id == i for i in range(4000, 5000))


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # Invented chat turns.
    log = {1: ["hi"], 2: ["hi", "hello"], 3: ["hi", "hello", None], 4: ["hi", "hello", None], 5: ["hello"], 6: ["hi", "no"]}
    rows = [(c, t, "user" if t % 2 == 0 else "assistant", x) for c, turns in log.items() for t, x in enumerate(turns)]
    turns = spark.createDataFrame([*rows, rows[0], (None, 0, "user", "lost")], "conv_id bigint, turn int, role string, text string")
    got = {r.conv_id: r for r in render_chats(turns).collect()}
    assert {k: (r.n_turns, r.copies) for k, r in got.items()} == {3: (3, 2), 5: (1, 1), 6: (2, 1)}
    assert got[6].chat == "<|user|>\nhi\n<|end|>\n<|assistant|>\nno\n<|end|>\n"
    assert render_chats(turns.limit(0)).count() == 0
