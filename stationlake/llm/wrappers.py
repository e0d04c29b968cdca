"""The main text of web pages, found by comparing the pages of a host.

Pages of one host come from the same template. Each page is read into a tree of its
containers (sections, divisions and the like). The most common tree of a host is its
reference, and the others are aligned with it by simple tree matching: the largest set of
equally labelled nodes that keeps parents and order. A node whose text stays the same while
the rest of the page changes belongs to the template. Nodes whose text varies are content,
unless most of it is links.

What HTML itself marks as no part of the article (menus, sidebars, forms, adverts, comments) is
left out while reading, so hosts with a single page work too. Where a page has an
``article`` or ``main`` element, nothing outside it counts.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.words import by_bytes
from stationlake.sources.tables import shared_scratch

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("script style noscript template iframe object svg title select textarea button".split())
CHROME = frozenset("nav footer aside form dialog menu".split())
CONTAINERS = frozenset("html body div section article main header fieldset details center".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
# An opening tag ends an open paragraph, and these elements of its own kind.
SIBLINGS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}

# Words in class, id and role that mark parts around an article.
CHROME_NAMES = frozenset(
    "ad ads advert advertisement advertising adsense sponsored promo banner menu nav navbar navigation breadcrumb "
    "breadcrumbs sidebar footer masthead cookie cookies consent notice newsletter subscribe signup popup modal comment "
    "comments disqus share sharing social related pagination pager contentinfo complementary search alert dialog".split()
)
# ``no-sidebar`` or ``has-comments`` describe the page, not the element.
ABOUT_PAGE = frozenset("has no with without not is".split())
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_MAX_DEPTH = 100
_ALIKE = 8


class Page(HTMLParser):
    """One page as a tree of containers, with the text blocks of each.

    Nodes are numbered in page order. ``blocks`` holds ``(node, text)``; ``links`` counts the
    characters of link text by node; ``region`` is 2 inside an ``article``, 1 inside ``main``.
    """

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.labels, self.parents, self.region = ["page"], [-1], [0]
        self.blocks: list[tuple[int, str]] = []
        self.links: dict[int, int] = {}
        self._open: list[tuple[str, int, bool]] = [("", 0, False)]  # tag, node, left out
        self._text: list[str] = []
        self._anchors = 0
        self.feed(html)
        self.close()
        self._end_block()
        inside = [b for b in self.blocks if self.region[b[0]]]
        self.blocks = inside or self.blocks

    def _end_block(self) -> None:
        text = " ".join("".join(self._text).split())
        if text:
            self.blocks.append((self._open[-1][1], text))
        self._text = []

    def _pop(self, at: int) -> None:
        self._anchors -= sum(tag == "a" for tag, _, _ in self._open[at:])
        del self._open[at:]

    def _end_siblings(self, tag: str) -> None:
        """Close what an opening block element ends without a closing tag."""
        ends = ("p", *SIBLINGS.get(tag, ()))
        nested = CONTAINERS | {"ul", "ol", "dl", "table"}
        for at in range(len(self._open) - 1, 0, -1):
            if self._open[at][0] in nested or self._open[at][0] in CHROME:
                return
            if self._open[at][0] in ends:
                self._pop(at)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br":
            self._text.append(" ")
        if tag not in INLINE:
            self._end_block()
            self._end_siblings(tag)
        if tag in VOID:
            return
        _, node, out = self._open[-1]
        given = [_WORD.findall(name) for k, v in attrs if k in ("class", "id", "role") and v for name in v.split()]
        names = {w.lower() for words in given if words and words[0].lower() not in ABOUT_PAGE for w in words}
        if tag in ("html", "body", "main"):
            marked = False
        elif tag == "header" or (tag in CONTAINERS and "header" in names):
            marked = not self.region[node]
        else:
            marked = tag in HIDDEN or tag in CHROME or not names.isdisjoint(CHROME_NAMES)
        out = out or marked
        if tag in CONTAINERS and not out and len(self._open) < _MAX_DEPTH:
            own = 2 if tag == "article" or "articlebody" in names else int(tag == "main")
            self.labels.append(".".join([tag, *sorted(names)]))
            self.parents.append(node)
            self.region.append(max(self.region[node], own))
            node = len(self.labels) - 1
        self._open.append((tag, node, out))
        self._anchors += tag == "a"

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self._end_block()
        for at in range(len(self._open) - 1, 0, -1):
            name = self._open[at][0]
            if name == tag:
                self._pop(at)
                return
            if tag in INLINE and name not in INLINE or tag not in CONTAINERS | CHROME and name in CONTAINERS | CHROME:
                return

    def handle_data(self, data: str) -> None:
        _, node, out = self._open[-1]
        if not out:
            self._text.append(data)
            if self._anchors:
                self.links[node] = self.links.get(node, 0) + len(data.strip())


def outline(page: Page) -> tuple[str, list[int]]:
    """The page's tree as text, and the outline node of each page node.

    Every node is written as its label with its children in parentheses; nodes are numbered
    in that order. Of more than ``_ALIKE`` equal neighbours, such as the entries of a long list, the
    last ones share an outline node.
    """
    n = len(page.labels)
    children: list[list[int]] = [[] for _ in range(n)]
    for node in range(1, n):
        children[page.parents[node]].append(node)
    form, size, alike = [""] * n, [1] * n, [1] * n
    for node in range(n - 1, -1, -1):
        for before, child in zip(children[node], children[node][1:], strict=False):
            alike[child] = alike[before] + 1 if form[child] == form[before] else 1
        kept = [c for c in children[node] if alike[c] <= _ALIKE]
        form[node] = f"{page.labels[node]}({''.join(form[c] for c in kept)})"
        size[node] += sum(size[c] for c in kept)
    number = [0] * n
    for node in range(n):
        at = number[node] + 1
        for before, child in zip([0, *children[node]], children[node], strict=False):
            if alike[child] > _ALIKE:
                number[child] = number[before]
            else:
                number[child] = at
                at += size[child]
    return form[0], number


class _Tree:
    """An outline read back: label, children and written form of each node."""

    def __init__(self, text: str):
        self.labels: list[str] = []
        self.children: list[list[int]] = []
        self.forms: list[str] = []
        begun: list[tuple[int, int]] = []
        for part in re.finditer(r"([^()]*)\(|\)", text):
            if part[1] is None:
                node, start = begun.pop()
                self.forms[node] = text[start : part.end()]
            else:
                node = len(self.labels)
                if begun:
                    self.children[begun[-1][0]].append(node)
                self.labels.append(part[1])
                self.children.append([])
                self.forms.append("")
                begun.append((node, part.start()))


def match_trees(text: str, reference: str) -> list[int]:
    """For each node of an outline its partner in the reference, or -1.

    Partners have equal labels and partnered parents, keep their order, and are as many as
    possible.
    """
    a, b = _Tree(text), _Tree(reference)
    known: dict[tuple[str, str], int] = {}

    def table(i: int, j: int) -> list[list[int]]:
        left, right = a.children[i], b.children[j]
        best = [[0] * (len(right) + 1)]
        for x in left:
            row = [0]
            for k, y in enumerate(right):
                row.append(max(row[k], best[-1][k + 1], best[-1][k] + weight(x, y)))
            best.append(row)
        return best

    def weight(i: int, j: int) -> int:
        if a.labels[i] != b.labels[j]:
            return 0
        key = (a.forms[i], b.forms[j])
        if key not in known:
            known[key] = a.forms[i].count("(") if key[0] == key[1] else 1 + table(i, j)[-1][-1]
        return known[key]

    partner = [-1] * len(a.labels)
    todo = [(0, 0)]
    while todo:
        i, j = todo.pop()
        partner[i] = j
        best = table(i, j)
        x, y = len(best) - 1, len(best[0]) - 1
        while x and y:
            if best[x][y] == best[x - 1][y]:
                x -= 1
            elif best[x][y] == best[x][y - 1]:
                y -= 1
            else:
                x, y = x - 1, y - 1
                todo.append((a.children[i][x], b.children[j][y]))
    return partner


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=8).digest(), "little", signed=True)


_STATS = "host string, shape bigint, outline string, node int, region int, same bigint, rest bigint, chars bigint, links bigint"
_BLOCKS = "shape bigint, blocks array<struct<node: int, text: string>>"


def _page_stats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per page and outline node: what its text is, and what the rest of the page is."""
    for batch in by_bytes(batches, "html"):
        rows = []
        for host, html in zip(batch["host"].to_pylist(), batch["html"], strict=True):
            page = Page(html.as_py() or "")
            form, number = outline(page)
            texts: dict[int, list[str]] = {}
            links: dict[int, int] = {}
            region = {number[node]: page.region[node] for node in range(len(number))}
            for node, text in page.blocks:
                texts.setdefault(number[node], []).append(text)
            for node, size in page.links.items():
                links[number[node]] = links.get(number[node], 0) + size
            digests = {node: _digest("\n".join(parts)) for node, parts in texts.items()}
            whole, shape = sum(digests.values()), _digest(form)
            for node in digests.keys() | {0}:
                own = digests.get(node, 0)
                chars = sum(map(len, texts.get(node, ())))
                rest = (whole - own) % (1 << 63)
                rows.append((host, shape, None if node else form, node, region[node], own, rest, chars, links.get(node, 0)))
        kinds = [pa.string(), pa.int64(), pa.string(), pa.int32(), pa.int32()] + [pa.int64()] * 4
        columns = list(zip(*rows, strict=True)) or [[]] * len(kinds)
        names = [part.split()[0] for part in _STATS.split(", ")]
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names)


def _page_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text blocks of each page with their outline nodes."""
    kind = pa.list_(pa.struct([("node", pa.int32()), ("text", pa.string())]))
    for batch in by_bytes(batches, "html"):
        shapes, blocks = [], []
        for html in batch["html"]:
            page = Page(html.as_py() or "")
            form, number = outline(page)
            shapes.append(_digest(form))
            blocks.append([{"node": number[node], "text": text} for node, text in page.blocks])
        kept = {name: batch[name] for name in ("page_id", "url", "host")}
        yield pa.RecordBatch.from_pydict(kept | {"shape": pa.array(shapes, pa.int64()), "blocks": pa.array(blocks, kind)})


def _aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pairs = zip(batch["outline"].to_pylist(), batch["reference"].to_pylist(), strict=True)
        partners = pa.array([match_trees(own, reference) for own, reference in pairs], pa.list_(pa.int32()))
        yield pa.RecordBatch.from_pydict({"host": batch["host"], "shape": batch["shape"], "partners": partners})


def template_nodes(pages: DataFrame, min_pages: int = 3) -> DataFrame:
    """Per host and page outline, the nodes that belong to the host's template.

    ``pages`` has ``host`` and ``html``. A node is judged over all pages of the host that
    have it, aligned with the host's most common outline: it belongs to the template if it is on at
    least ``min_pages`` pages and half of all, always with the same text, while the rest of these
    pages differs; or if it lies outside the article and most of its text is links. The node
    that holds most of a host's text is never part of it.

    Only counts and outlines are exchanged between tasks, added up before each
    shuffle, so a host with a third of all pages is no heavier than others.
    Returns ``host, shape, dropped`` for outlines with such nodes.
    """
    stats = pages.where("host != ''").select("host", "html").mapInArrow(_page_stats, _STATS)
    nodes = stats.groupBy("host", "shape", "node").agg(
        F.max("outline").alias("outline"),
        F.count(F.lit(1)).alias("pages"),
        F.max("region").alias("region"),
        *[f(c).alias(f"{name}_{c}") for c in ("same", "rest") for name, f in (("min", F.min), ("max", F.max))],
        F.sum("chars").alias("chars"),
        F.sum("links").alias("links"),
    )
    nodes = _stored(nodes, "page-nodes")
    shapes = nodes.where("node = 0").select("host", "shape", "outline", "pages")
    hosts = shapes.groupBy("host").agg(
        F.max_by("outline", F.struct("pages", "shape")).alias("reference"), F.sum("pages").alias("host_pages")
    )
    partners = shapes.join(hosts, "host").select("host", "shape", "outline", "reference")
    partners = partners.mapInArrow(_aligned, "host string, shape bigint, partners array<int>")
    # A node without a partner is compared within its own outline.
    aligned = nodes.where("chars > 0").join(partners, ["host", "shape"]).withColumn("partner", F.expr("partners[node]"))
    aligned = aligned.withColumn("slot", F.expr("IF(partner >= 0, struct(0L AS shape, partner), struct(shape, node AS partner))"))
    slots = aligned.groupBy("host", "slot").agg(
        F.sum("pages").alias("pages"),
        F.max("region").alias("region"),
        *[f(f"{name}_{c}").alias(f"{name}_{c}") for c in ("same", "rest") for name, f in (("min", F.min), ("max", F.max))],
        F.sum("chars").alias("chars"),
        F.sum("links").alias("links"),
    )
    largest = slots.groupBy("host").agg(F.max_by("slot", F.struct("chars", "slot")).alias("largest"))
    constant = (
        (F.col("pages") >= min_pages)
        & (2 * F.col("pages") >= F.col("host_pages"))
        & (F.col("min_same") == F.col("max_same"))
        & (F.col("min_rest") != F.col("max_rest"))
    )
    menu = (F.col("region") < 2) & (2 * F.col("links") > F.col("chars"))
    template = (
        slots.join(hosts.select("host", "host_pages"), "host")
        .join(largest, "host")
        .where((F.col("slot") != F.col("largest")) & (constant | menu))
        .select("host", "slot")
    )
    return (
        aligned.select("host", "shape", "node", "slot")
        .join(template, ["host", "slot"], "left_semi")
        .groupBy("host", "shape")
        .agg(F.collect_set("node").alias("dropped"))
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    """Write an intermediate table to the shared folder; its size is known from then on."""
    path = shared_scratch(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def page_host(url: str = "url"):
    """Lower-cased host of a URL column; empty for null or without ``://``."""
    rest = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"^.*?://([^/?#]*)", 1)
    return F.lower(rest)


def extract_articles(pages: DataFrame) -> DataFrame:
    """The main text of every page: ``page_id, url, text, n_chars``.

    Blocks are joined by one line feed, white space inside a block becomes one space and
    character references are decoded. Pages without html or text give an empty string. Pages
    without a host are judged alone. Repeated rows give repeated results; further columns
    of ``pages`` are left out. ``n_chars`` counts code points.

    The tables of template nodes are stored first, so Spark knows their size and sends them to
    all tasks only if they are small.
    """
    rows = pages.select("page_id", "url", page_host().alias("host"), F.col("html").cast("string").alias("html"))
    template = _stored(template_nodes(rows), "page-templates")
    kinds = dict(pages.dtypes)
    schema = f"page_id {kinds['page_id']}, url {kinds['url']}, host string, {_BLOCKS}"
    read = rows.mapInArrow(_page_blocks, schema).join(template, ["host", "shape"], "left")
    kept = F.expr("filter(blocks, b -> dropped IS NULL OR NOT array_contains(dropped, b.node))")
    text = F.array_join(F.transform(kept, lambda b: b["text"]), "\n")
    return read.select("page_id", "url", text.alias("text")).withColumn("n_chars", F.length("text").cast("bigint"))
