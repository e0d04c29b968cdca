"""Document operators against brute force, on small made-up texts with odd rows."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import drop_near_duplicates
from stationlake.llm.passages import pack, passage_digest, remove_repeated_passages, unpack
from stationlake.llm.private import KINDS, find_private, redact
from stationlake.llm.quality import fit_attention, judged_quality, passage_features, score_quality
from stationlake.llm.rules import COUNTS, IsolationForest, apply_rules, count_shares, grow_forest, learn_rules, rule_statistics
from stationlake.llm.sketches import Sketching, joint_similarity, near_duplicates, sketch

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up_texts() -> list[tuple[int | None, str | None]]:
    """Invented words; copies, edited copies, shared passages, and empty, null and long texts."""
    rng = random.Random(4)
    words = [a + b for a in ("lo", "mi", "ra", "té", "vu", "\x1cx") for b in ("n", "st", "ka", "", "Ö", "B")]
    new = lambda n: rng.choices(words, k=n)
    shared, texts = new(60), []
    for _ in range(30):
        texts.append(" ".join(new(rng.randint(1, 90))))
    base = new(120)
    for i in range(25):  # edited copies of one text
        copy = list(base)
        for _ in range(i % 6):
            copy[rng.randrange(120)] = rng.choice(words)
        texts.append("\n".join([" ".join(copy[:50]), " ".join(copy[50:])]))
    texts += [" ".join(new(20) + shared[: 30 + i] + new(9)) for i in range(10)]
    texts += ["", " \t\n", "one", "ONE", "a b c", "A b\x0bC", " ".join(new(20_000)), " ".join(["same"] * 80)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(900, None), (3, texts[3]), (5, "another text of id five"), (None, "no id here")]
    return rows


@pytest.fixture(scope="module")
def texts():
    return made_up_texts()


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame(texts, "doc_id bigint, text string")


def ordered(rows):
    return sorted(map(tuple, rows), key=str)


def test_repeated_passages_equal_brute_force(docs, texts):
    split = [WORD.findall(t or "") for _, t in texts]
    runs = Counter(tuple(w[i : i + 35]) for w in split for i in range(len(w) - 34))
    expected = []
    for (doc_id, _), w in zip(texts, split, strict=True):
        gone = [False] * len(w)
        for i in range(len(w) - 34):
            if runs[tuple(w[i : i + 35])] > 1:
                gone[i : i + 35] = [True] * 35
        left = " ".join(x for x, g in zip(w, gone, strict=True) if not g)
        expected.append((doc_id, len(w), sum(gone), hashlib.sha256(left.encode()).hexdigest()))
    assert ordered(passage_digest(docs).collect()) == ordered(expected)


def test_repeated_passages_keep_other_columns_and_layout(spark):
    shared = " ".join(f"w{i}" for i in range(35))
    rows = [(1, f"first\n\n  {shared}  last", "x"), (2, shared, "y"), (3, None, "z")]
    docs = spark.createDataFrame(rows, "n_words int, text string, slot string")
    got = remove_repeated_passages(docs).collect()
    assert ordered((r.text, r.slot, r.n_words, r.n_removed) for r in got) == ordered(
        [("first\n\n  last", "x", 37, 35), ("", "y", 35, 35), (None, "z", 0, 0)]
    )
    assert remove_repeated_passages(docs.limit(0)).count() == 0


def test_packed_hashes_round_trip():
    hashes = np.unique(np.random.default_rng(1).integers(0, 2**64, 999, dtype=np.uint64))
    assert (unpack(pack(hashes)) == hashes).all() and len(unpack(pack(hashes[:0]))) == 0


def shingles(text: str | None) -> set:
    w = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set()


def test_near_duplicates_equal_brute_force(docs, texts):
    sets = [shingles(t) for _, t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and sets[j] and 100 * len(a & sets[j]) >= 75 * len(a | sets[j]):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    expected = []
    for (doc_id, _), s, g in zip(texts, sets, group, strict=True):
        ids = [d for (d, _), h in zip(texts, group, strict=True) if h == g and d is not None]
        least = min(ids, default=None)
        expected.append((doc_id, len(s), least, None if doc_id is None else doc_id == least))
    assert ordered(near_duplicates(docs).collect()) == ordered(expected)
    assert near_duplicates(docs.limit(0)).count() == 0


def test_near_duplicates_of_texts_without_an_id(spark):
    one, two = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    rows = [(None, one), (5, one), (4, one + " more"), (None, two), (None, two), (7, two + " more"), (8, "first " + two)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert ordered((r.doc_id, r.component_id, r.kept) for r in got) == ordered(
        [(None, 4, None), (5, 4, False), (4, 4, True), (None, 7, None), (None, 7, None), (7, 7, True), (8, 7, False)]
    )


def test_a_clean_text_outlives_a_near_copy_with_its_id(spark):
    one, clean = (" ".join(f"{c}{i}" for i in range(100)) for c in "ab")
    docs = spark.createDataFrame([(1, one), (3, one + " more"), (3, clean)], "doc_id bigint, text string")
    assert ordered(drop_near_duplicates(spark, docs, "").collect()) == ordered([(1, one), (3, clean)])


def test_sketches_merge_and_estimate_similarity():
    rng, how = np.random.default_rng(2), Sketching(bands=128)
    every = rng.integers(0, 2**64, 3000, dtype=np.uint64)
    a, b = every[:2400], every[600:]
    one, two = sketch(a, how).astype(int), sketch(b, how).astype(int)
    assert (np.maximum(one, two) == sketch(every, how)).all()
    estimate = joint_similarity(np.array([2400.0]), np.array([2400.0]), one[None], two[None], how.base)[0]
    assert abs(estimate - 0.6) < 0.08


def test_rule_counts_equal_brute_force(docs, texts):
    expected = []
    for doc_id, text in texts:
        text = text or ""
        w, lines, again = WORD.findall(text), [], 0
        for line in text.split("\n"):
            again += bool(WORD.search(line)) and line in lines
            lines.append(line)
        runs = Counter(tuple(w[i : i + 3]) for i in range(len(w) - 2))
        cover = {i + k for i in range(len(w) - 2) if runs[tuple(w[i : i + 3])] > 1 for k in range(3)}
        failed = len(w) < 50 or 100 * len(cover) > 50 * len(w)
        expected.append((doc_id, len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text)), again, len(cover), failed))
    got = apply_rules(docs, grow_forest(np.zeros((1, 3))))
    assert ordered(got.select("doc_id", *COUNTS, "base_failed").collect()) == ordered(expected)


def test_forest_isolates_the_odd_point():
    x = np.concatenate([np.random.default_rng(0).normal(size=(500, 3)), [[9.0, 9.0, 9.0]]])
    forest: IsolationForest = grow_forest(x)
    assert forest.score(x).argmax() == 500 and forest.score(x)[500] > 0.65


def labelled_pages(spark):
    """Made-up good and bad pages: prose, and the same words with symbols behind them."""
    rng = random.Random(6)
    rows = []
    for i in range(400):
        words = ["".join(rng.choices("abdegilmnorstu", k=rng.randint(2, 8))) for _ in range(rng.randint(60, 200))]
        rows.append((i, " ".join(w + "$$$" * (i % 4 == 0) for w in words), int(i % 4 != 0)))
    df = spark.createDataFrame(rows, "doc_id bigint, text string, quality int")
    return df.select("doc_id", "text"), df.select("doc_id", "quality")


def test_quality_is_learned_and_holds_on_held_out_pages(spark):
    docs, labels = labelled_pages(spark)
    rows = judged_quality(docs, labels).join(labels, "doc_id").where("held_out").collect()
    assert len(rows) > 50 and all(r.predicted == r.quality and 0 <= r.score <= 1 for r in rows)
    forest = learn_rules(docs, labels)
    assert all(r.kept == bool(r.quality) for r in apply_rules(docs, forest).join(labels, "doc_id").collect())


def test_rules_are_learned_from_every_label(spark):
    text = " ".join(f"w{i}" for i in range(50))
    docs = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit(text).alias("text"))
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 50 == 0, 0).otherwise(1).alias("quality"))
    assert ordered(count_shares(docs, labels).select("quality", "count").collect()) == [(0, 400), (1, 19_600)]


def test_quality_of_empty_texts_and_tables(spark, docs):
    assert score_quality(docs, None).where("score = 1").count() == docs.count()
    none = docs.limit(0).selectExpr("doc_id", "1 AS quality")
    assert judged_quality(docs, none).where("score IS NULL").count() == 0
    x, bounds = passage_features(pa.array(["", None, "a b"]))
    assert bounds.tolist() == [0, 1, 2, 3] and not x[:2].any()
    assert len(rule_statistics(pa.array([], pa.string()))[0]) == 0


def test_attention_gradients_match_differences():
    rng = np.random.default_rng(3)
    bags, labels = [rng.normal(size=(n, 4)) for n in (1, 3, 5)], np.array([0.0, 1.0, 1.0])
    model = fit_attention(bags, labels, hidden=3, epochs=1)
    x, bounds = np.concatenate(bags), np.cumsum([0, 1, 3, 5])

    def loss() -> float:
        s = model.forward(x, bounds)["score"]
        return -np.mean(labels * np.log(s) + (1 - labels) * np.log(1 - s))

    for name, slope in model.gradients(model.forward(x, bounds), labels).items():
        flat = model.weights[name].reshape(-1)
        flat[0] += 1e-5
        high = loss()
        flat[0] -= 2e-5
        low = loss()
        flat[0] += 1e-5
        assert abs((high - low) / 2e-5 - slope.reshape(-1)[0]) < 1e-6, name


# Invented contact data for this test.
PRIVATE = "Ask ana.b@mail.example.org or +1 (201) 555-0147, from 10.0.0.255; card 4111 1111 1111 1111."


def test_private_data_is_found_and_replaced(spark):
    adjacent = "é 4111111111111111 4012888888881881 x"  # the card pattern runs over both numbers
    clean = "In 2024 about 1200 people, 3.5 per cent, wrote to us. See 10.1.2 and 999.1.1.1."
    docs = spark.createDataFrame([(1, PRIVATE), (2, adjacent), (3, clean), (4, None), (5, "")], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in find_private(docs).collect()}
    assert [rows[1][f"n_{k}"] for k in KINDS] == [1, 1, 1, 1]
    assert rows[1].base_sha256 == hashlib.sha256(rows[1].spans.encode()).hexdigest()
    assert rows[2].n_card == 0 and rows[2].spans == "card:2:18,card:19:35"
    assert [rows[i].spans for i in (3, 4, 5)] == [""] * 3
    new = {r.doc_id: r.text for r in redact(docs).collect()}
    assert new[1] == "Ask [email] or [phone], from [ip]; card [card]."
    assert new[2] == "é [card] [card] x" and new[3] == clean and new[4] is None
