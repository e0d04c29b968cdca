"""Searches that must not slow down or change on unusual texts. All texts are made up."""

from __future__ import annotations

import os
import random
import re
import time

import numpy as np
import pytest

from stationlake.llm import pieces, private

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


@pytest.mark.parametrize("letters", ["a.@ 1", "ab1.@-_ \n", "0123.+ -(", "@.a1", "1. "])
def test_private_patterns_equal_plain_ones(letters):
    rng = random.Random(letters)
    for _ in range(4000):
        text = "".join(rng.choices(letters, k=rng.randrange(40)))
        found = [(k, *m.span()) for k, p in PLAIN.items() for m in re.finditer(p, text) if private._accepted(k, m[0])]
        assert private.pattern_spans(text) == found


@pytest.mark.parametrize("text", ["a" * 10**6, "1" * 10**6, "a1+/" * 250_000, "a@" * 500_000, "1." * 500_000])
def test_private_search_of_a_million_unbroken_characters(text):
    weights = private.fit_field()
    start = time.process_time()
    private.private_spans(text, weights)
    assert time.process_time() - start < 30  # restarting at each character would take hours


def test_words_searched_together_equal_the_stream():
    coder = pieces.PieceCoder(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = random.Random(1)
    parts = sorted(coder.ids)[::7] + ["\n", "5", "é", "É", "漢", pieces._PLAIN_MARK, "\x00"]
    words = {"".join(rng.choices(parts, k=rng.randrange(1, 6)))[:64] for _ in range(20_000)}
    found = coder.table.search(sorted(words))
    assert len(found) > 1000
    for word, ids in found.items():
        assert np.frombuffer(ids, "<i4").tolist() == list(coder.stream(word))
    assert coder.table.search([]) == {}


@pytest.mark.parametrize(
    "text", ["x" * 300 + ',"201-555-0147"', "call (201)\n555-0147 now", "call (201)  555-0147 now", "k" * 260 + "=201-555-0147&b=2"]
)
def test_private_data_is_found_anywhere_in_a_text(text):
    # Invented numbers, inside long words and across lines.
    phone = re.search(r"\(?201.*0147", text, re.DOTALL)
    assert private.private_spans(text, private.fit_field()) == ([], [("phone", *phone.span())])


def test_private_search_does_not_depend_on_its_parts(monkeypatch):
    rng = random.Random(3)
    some = ["word", "12", "201-555-0147", "(312) 555-0199", "a@b", "2024-01-02", "4111.1111.1111.1111", "+1 201 555 0147", "é"]
    text, weights = " ".join(rng.choices(some, k=500)), private.fit_field()
    whole = private.private_spans(text, weights)
    assert len(whole[1]) > 100
    for size in (1, 7, 50):
        monkeypatch.setattr(private, "_PART", size)
        assert private.private_spans(text, weights) == whole
