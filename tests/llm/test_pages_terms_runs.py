"""Page texts, source vocabularies and periodic runs, against plain versions of each."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from stationlake.llm import divergence, repeats, wrappers

# All pages, texts and words below are made up for these tests.
PAGES = "page_id bigint, url string, html string, text string"


def articles(spark, rows):
    pages = spark.createDataFrame([(i, url, html, "clash") for i, (url, html) in enumerate(rows)], PAGES)
    return {r.page_id: r for r in wrappers.extract_articles(pages).collect()}


def test_article_without_what_surrounds_it(spark):
    html = (
        '<html><head><title>T</title></head><body class="has-sidebar"><header><h1>Site</h1></header><nav>Menu</nav>'
        '<div class="cookie-notice">Accept</div><article><header><h1>Fish &amp; chips</h1></header><p>One <i>t</i>wo\n three'
        '<p>Four<br>five<script>"</p>"</script><ul><li>six<li>seven</ul><form>Name</form><div id="comments">No!</div>'
        "eight</article><aside>More</aside><footer>End</footer>"
    )
    got = articles(spark, [("http://a.org/1", html), (None, None), ("x", ""), ("http://a.org/1", "<p>a<p>b</b> c")])
    assert got[0].text == "Fish & chips\nOne two three\nFour five\nsix\nseven\neight"
    assert got[0].n_chars == len(got[0].text)
    assert [got[i].text for i in (1, 2, 3)] == ["", "", "a\nb c"]


def test_constant_nodes_of_a_host_are_template(spark):
    def page(n, extra=""):
        box = "<div><p>Made with care in town.</p></div>"
        links = f'<div><p><a href="/{n}">See page {n}</a></p></div>'
        return f"<body>{extra}{links}<div><h1>Title {n}</h1><p>Long story number {n}, told in full.</p></div>{box}</body>"

    rows = [(f"http://A.org/{n}", page(n, "<section>Today: %d</section>" % n if n == 3 else "")) for n in range(6)]
    got = articles(spark, rows + [("http://b.org/", page(9)), ("http://a.org/7", page(5))])
    for n in range(6):
        start = "Today: 3\n" if n == 3 else ""
        assert got[n].text == f"{start}Title {n}\nLong story number {n}, told in full."
    assert got[6].text.endswith("Made with care in town.")  # one page alone shows no template
    assert got[7].text == got[5].text


def test_copies_of_one_page_keep_their_text(spark):
    html = "<body><div><p>Same text everywhere.</p></div><div>Small print</div></body>"
    got = articles(spark, [("http://a.org/", html)] * 5)
    assert {r.text for r in got.values()} == {"Same text everywhere.\nSmall print"}


def best_match(a, b):
    """Size of the largest order and parent keeping match of two nested (label, children) trees."""
    if a[0] != b[0]:
        return 0
    m = [[0] * (len(b[1]) + 1) for _ in range(len(a[1]) + 1)]
    for i, x in enumerate(a[1]):
        for j, y in enumerate(b[1]):
            m[i + 1][j + 1] = max(m[i][j + 1], m[i + 1][j], m[i][j] + best_match(x, y))
    return 1 + m[-1][-1]


def test_tree_matching_is_optimal():
    rng = random.Random(4)

    def tree(depth):
        return rng.choice("ab") if depth < 3 else "r", [tree(depth - 1) for _ in range(rng.randrange(4) if depth else 0)]

    def written(t):
        return f"{t[0]}({''.join(map(written, t[1]))})"

    for _ in range(200):
        a, b = tree(3), tree(3)
        partners = wrappers.match_trees(written(a), written(b))
        assert sum(p >= 0 for p in partners) == best_match(a, b)
        used = [p for p in partners if p >= 0]
        assert used == sorted(set(used))


TERM = re.compile("[^\x00-\x40\x5b-\x60\x7b-\x7f]+")


def plain_divergence(rows, min_docs, top):
    holders, count, groups, kept = defaultdict(set), Counter(), set(), defaultdict(list)
    for i, (lang, source, text) in enumerate(rows):
        group = (lang or "", source or "")
        groups.add(group)
        for term in TERM.findall(text or ""):
            term = re.sub("[A-Z]", lambda m: m[0].lower(), term)
            holders[group[0], term].add(i)
            count[*group, term] += 1
    for (lang, term), docs in holders.items():
        if len(docs) >= min_docs:
            kept[lang].append(term)

    def shares(lang, sources):
        counts = [sum(count[lang, s, t] for s in sources) for t in kept[lang]]
        return [1 + 10**9 * (n + 2) // (sum(counts) + 2 * len(counts)) for n in counts]

    def gap(p, q):
        return (p - q) ** 2 // (p + q)

    out = []
    for lang, source in groups:
        own, others = shares(lang, [source]), [s for x, s in groups if x == lang and s != source]
        pairs = [(sum(map(gap, own, shares(lang, [o]))), o) for o in others]
        usual = shares(lang, [*others, source])
        terms = [(gap(p, q), t) for t, p, q in zip(kept[lang], own, usual, strict=True) if count[lang, source, t] and p > q]
        for part, items, limit in (("pair", pairs, len(pairs)), ("term", terms, top)):
            ranked = sorted(items, key=lambda i: (-i[0], i[1].encode()))[:limit]
            out += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ranked, 1)]
    return sorted(out)


@pytest.mark.parametrize("min_docs", [3, 10])
def test_divergence_equals_a_plain_count(spark, min_docs):
    rng = random.Random(min_docs)
    words = ["Sun", "sun,", "(SUN)", "été", "Été", "a-b", "b", "x1y", "77", "moon light", "—", "b.b"] + [f"w{c}" for c in "abcdefgh"]
    rows = [
        (rng.choice(["en", "fr", None]), rng.choice(["s", "t", "u", None]),
         rng.choice([" ", "\n\t"]).join(rng.choices(words, k=rng.randrange(9))))
        for _ in range(150)
    ]
    rows += [("de", "alone", None), ("de", "", ""), ("en", "late", "..."), rows[0], rows[0]]
    docs = spark.createDataFrame(rows, "lang string, source string, text string").repartition(5)
    got = sorted(tuple(r) for r in divergence.source_divergence(docs, min_docs, 4).collect())
    assert got == plain_divergence(rows, min_docs, 4)


def test_divergence_of_no_documents(spark):
    docs = spark.createDataFrame([], "lang string, source string, text string")
    assert divergence.source_divergence(docs).collect() == []


def plain_runs(words):
    """Every maximal stretch of 24 or more words that holds its smallest period three times."""
    runs = []
    for q in range(1, len(words) // 3 + 1):
        i = 0
        while i < len(words) - q:
            j = i
            while j < len(words) - q and words[j] == words[j + q]:
                j += 1
            part = words[i : j + q]
            shorter = any(part[p:] == part[:-p] for p in range(1, q))
            if j > i and len(part) >= max(24, 3 * q) and not shorter:
                runs.append((i, len(part), q))
            i = max(j, i + 1)
    return sorted(runs, key=lambda r: (r[0], r[2]))


def circling_words(rng):
    words = []
    while len(words) < rng.choice([5, 30, 150]):
        if rng.random() < 0.5:
            words += [str(rng.randrange(rng.choice([2, 3, 50]))) for _ in range(rng.randrange(1, 20))]
        else:
            block = [str(rng.randrange(rng.choice([1, 2, 20]))) for _ in range(rng.randrange(1, 14))]
            words += (block * 40)[: rng.randrange(1, 90)]
    return words


def test_runs_equal_a_plain_search(spark):
    rng = random.Random(3)
    texts = [circling_words(rng) for _ in range(400)] + [["x"] * 5000, []]
    rows = [(i, "\t".join(words), "clash") for i, words in enumerate(texts)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, runs string")
    got = {r.doc_id: r for r in repeats.collapse_runs(docs).collect()}
    assert got[None].text is None and got[None].runs == []
    for i, words in enumerate(texts[:-2]):
        runs = plain_runs(words)
        gone = {at for start, length, period in runs for at in range(start + period, start + length)}
        assert [tuple(r) for r in got[i].runs] == runs
        assert got[i].text.split() == [w for at, w in enumerate(words) if at not in gone]
    assert [tuple(r) for r in got[400].runs] == [(0, 5000, 1)] and got[400].text == "x"


def test_splitting_keeps_every_run():
    """Runs found after the splits are those of the whole text, also where one splits another's words off."""
    rng = random.Random(8)
    for _ in range(300):
        words = circling_words(rng)
        hashes = np.array([hash((w, 1)) & (2**64 - 1) for w in words], np.uint64)
        whole = repeats.periodic_runs(hashes)
        split = repeats.Words(hashes, hashes, hashes, np.array([0, len(hashes)]))
        parts = repeats.surviving_segments(split, 24, 3)
        found = [(low + s, n, q) for low, high in parts for s, n, q in repeats.periodic_runs(hashes[low:high])]
        assert sorted(found) == sorted(whole)


def test_digest_names_the_run_repeated_most(spark):
    text = " ".join(["a", "b"] * 13 + ["z"] + ["c"] * 30)
    docs = spark.createDataFrame([(1, text), (2, None)], "doc_id bigint, text string")
    got = {r.doc_id: r for r in repeats.run_digest(docs).collect()}
    assert (got[1].n_runs, got[1].start, got[1].length, got[1].period, got[1].exponent_milli) == (2, 27, 30, 1, 30000)
    assert (got[2].n_runs, got[2].start, got[2].period) == (0, None, None)
