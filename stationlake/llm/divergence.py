"""How the vocabulary of each source differs from that of its language.

Texts are not split into terms one by one. Each document's white-space chunks are counted,
equal chunks of the whole corpus meet once to be split into terms, and the terms then take
over the counts of their chunks. A term counts for a language if enough documents hold it; a
document that holds it in several chunks ("word", "word,") counts once.

Counts travel as one row per chunk and slice of documents, however many documents of the
slice hold it, so frequent words cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.llm.words import by_bytes, split_words, text_buffer
from stationlake.sources.tables import shared_scratch

SCALE = 1_000_000_000

# One count: the group of the documents, one document (or ``SEVERAL``) and its occurrences.
_COUNT = np.dtype([("group", "<i8"), ("doc", "<i8"), ("n", "<i8")])
SEVERAL = -1

_TERM_BYTES = np.zeros(256, bool)
_TERM_BYTES[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _strings(raw: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """Byte ranges of a buffer as a string column."""
    sizes = ends - starts
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    data = raw[np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)]
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.string(), len(starts), buffers)


def _firsts(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of values starts in equally long sorted arrays."""
    new = np.ones(len(keys[0]), bool)
    new[1:] = False
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def _chunk_counts(batch: pa.RecordBatch, enough: int) -> pa.RecordBatch:
    """One row per distinct chunk of a slice, with its counts by group and document."""
    batch = batch.take(pc.sort_indices(batch, [("lang", "ascending"), ("group", "ascending")]))
    raw, _ = text_buffer(batch["text"])
    words = split_words(batch["text"])
    row = np.repeat(np.arange(batch.num_rows), np.diff(words.bounds))
    order = np.argsort(words.hashes, kind="stable")  # by chunk, language, group and document
    chunk, row = words.hashes[order], row[order]

    by_doc = _firsts(chunk, row)
    chunk, row = chunk[by_doc], row[by_doc]
    lang, group, doc = (batch[name].to_numpy(zero_copy_only=False)[row] for name in ("lang", "group", "doc"))
    n = np.diff(by_doc, append=len(order))
    # With enough documents of a language in one slice, which ones no longer matters.
    runs = _firsts(chunk, lang)
    sizes = np.diff(runs, append=len(chunk))
    several = np.repeat(sizes >= enough, sizes)
    doc = np.where(several, SEVERAL, doc)
    kept = _firsts(chunk, group, doc)
    counts = np.empty(len(kept), _COUNT)
    counts["group"], counts["doc"] = group[kept], doc[kept]
    counts["n"] = np.add.reduceat(n, kept) if len(kept) else 0

    starts = _firsts(chunk[kept])
    word = order[by_doc[kept[starts]]]
    offsets = np.append(starts, len(counts)) * _COUNT.itemsize
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(counts.tobytes())]
    packed = pa.Array.from_buffers(pa.binary(), len(starts), buffers)
    return pa.RecordBatch.from_arrays([_strings(raw, words.starts[word], words.ends[word]), packed], ["chunk", "counts"])


def split_terms(chunks: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All terms of a column of chunks, and the chunk of each.

    A term is a run of letters A-Z, written small, and characters beyond ASCII.
    """
    raw, bounds = text_buffer(chunks)
    inside = np.zeros(len(raw) + 2, bool)
    inside[1:-1] = _TERM_BYTES[raw]
    begins = inside[1:] & ~inside[:-1]
    begins[bounds[:-1]] |= inside[bounds[:-1] + 1]
    ends = inside[:-1] & ~inside[1:]
    ends[bounds[1:]] |= inside[bounds[1:]]
    starts, ends = np.flatnonzero(begins[:-1]), np.flatnonzero(ends)
    return _strings(_LOWER[raw], starts, ends), np.searchsorted(bounds, starts, side="right") - 1


def _bits(docs: np.ndarray) -> np.ndarray:
    """One of 64 bits by document; all of them for ``SEVERAL``."""
    spread = (docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(58)
    return np.where(docs == SEVERAL, np.uint64(2**64 - 1), np.uint64(1) << spread).view(np.int64)


def _term_counts(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Counts by term and group for sorted chunks; each distinct chunk is split once."""
    chunks = batch["chunk"]
    rows = np.append(pc.not_equal(chunks[1:], chunks[:-1]).to_numpy(zero_copy_only=False), True)
    last = np.flatnonzero(rows)
    terms, owner = split_terms(chunks.take(pa.array(last)))

    packed = batch["counts"].to_pylist()
    counts = np.frombuffer(b"".join(packed), _COUNT)
    sizes = np.fromiter(map(len, packed), np.int64, len(packed)) // _COUNT.itemsize
    chunk = np.searchsorted(last, np.repeat(np.arange(batch.num_rows), sizes))
    order = np.lexsort((counts["group"], chunk))
    chunk, counts = chunk[order], counts[order]
    runs = _firsts(chunk, counts["group"])
    if not len(runs):
        return _term_rows(pa.array([], pa.string()), *[np.zeros(0, np.int64)] * 3, pa.array([], pa.list_(pa.int64())))
    totals = np.add.reduceat(counts["n"], runs)
    bits = np.bitwise_or.reduceat(_bits(counts["doc"]), runs)
    edges = np.append(runs, len(counts))

    # Every term takes over the counts of its chunk, group by group.
    low, high = np.searchsorted(chunk[runs], owner), np.searchsorted(chunk[runs], owner, side="right")
    sizes = high - low
    run = np.arange(sizes.sum()) + np.repeat(low - np.concatenate([[0], np.cumsum(sizes)[:-1]]), sizes)
    docs = pa.LargeListArray.from_arrays(pa.array(edges, pa.int64()), pa.array(counts["doc"])).take(pa.array(run))
    named = terms.take(pa.array(np.repeat(np.arange(len(terms)), sizes)))
    return _term_rows(named, counts["group"][runs][run], totals[run], bits[run], docs.cast(pa.list_(pa.int64())))


def _term_rows(terms: pa.Array, group: np.ndarray, n: np.ndarray, bits: np.ndarray, docs: pa.Array) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [terms, pa.array(group), pa.array(n), pa.array(bits), docs], ["term", "group", "n", "bits", "docs"]
    )


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = shared_scratch(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def count_terms(docs: DataFrame, min_docs: int = 10) -> tuple[DataFrame, DataFrame]:
    """Groups of documents, and how often each occurs the terms that their language keeps.

    Returns ``lang, source`` for every group, and ``lang, source, term, n`` with n above 0 for the
    terms that at least ``min_docs`` documents of the language hold. Every row of ``docs`` is a
    document of its own.

    64 bits per term tell most frequent terms from rare ones: each document sets one, so as many
    documents as bits, at least, hold the term. Documents are only listed and counted
    for terms that might have enough of them but set too few bits.
    """
    named = docs.select(
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.col("text").cast("string").alias("text"),
    )
    group = F.xxhash64("lang", "source").alias("group")
    groups = _stored(named.select("lang", "source", group).distinct(), "groups")

    def chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "text", 16 << 20):
            yield _chunk_counts(batch, min_docs)

    def terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, "chunk", 1 << 20):
            yield _term_counts(batch)

    counted = (
        named.select("text", group, F.xxhash64("lang").alias("lang"), F.monotonically_increasing_id().alias("doc"))
        .mapInArrow(chunks, "chunk string, counts binary")
        .repartition("chunk")
        .sortWithinPartitions("chunk")
        .mapInArrow(terms, "term string, group bigint, n bigint, bits bigint, docs array<bigint>")
    )
    found = _stored(counted, "term-counts").join(groups, "group")
    by_lang = found.groupBy("lang", "term").agg(F.bit_or("bits").alias("bits"), F.sum(F.size("docs")).alias("mentions"))
    sure = F.bit_count("bits") >= min_docs
    likely = by_lang.where(sure | (F.col("mentions") >= min_docs)).select("lang", "term", sure.alias("sure"))
    likely = _stored(likely, "likely-terms")
    listed = (
        found.join(likely.where("NOT sure"), ["lang", "term"], "left_semi")
        .select("lang", "term", F.explode("docs").alias("doc"))
        .distinct()
        .groupBy("lang", "term")
        .count()
        .where(F.col("count") >= min_docs)
    )
    kept = _stored(likely.where("sure").select("lang", "term").union(listed.select("lang", "term")), "kept-terms")
    counts = found.join(kept, ["lang", "term"], "left_semi").groupBy("lang", "source", "term").agg(F.sum("n").alias("n"))
    return groups.select("lang", "source"), counts


# The share of a term in a group, smoothed by two, in billionths; and how far two shares differ.
_SHARE = f"CAST(1 + (CAST({SCALE} AS DECIMAL(20,0)) * ({{n}} + 2)) div (total + 2 * kept) AS BIGINT)"
_GAP = "((({p}) - ({q})) * (({p}) - ({q}))) div (({p}) + ({q}))"


def _gap(p: str, q: str) -> str:
    return _GAP.format(p=p, q=q)


def source_divergence(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """Which sources of a language differ most from each other, and by which terms.

    Returns ``lang, source, part, item, value, rank``. Part ``pair`` compares a source with every
    other one of its language: ``value`` adds up the gap between their shares over all kept terms. Part
    ``term`` lists the ``top`` terms that a source uses more than its language does. Ranks start
    at 1 per source and part, by value and then item.

    Null ``lang`` and ``source`` are read as empty, null texts have no terms, and every
    row is a document of its own. Sources without terms are compared too. An empty table gives
    no rows.
    """
    groups, counts = count_terms(docs, min_docs)
    counts = _stored(counts, "source-terms")
    in_lang = counts.groupBy("lang", "term").agg(F.sum("n").alias("n"))
    langs = in_lang.groupBy("lang").agg(F.count(F.lit(1)).alias("kept"), F.sum("n").alias("total"))
    own = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"), F.count(F.lit(1)).alias("held"))
    sources = (
        groups.join(langs.select("lang", "kept"), "lang", "left")
        .join(own, ["lang", "source"], "left")
        .na.fill(0, ["kept", "total", "held"])
        .withColumn("absent", F.when(F.col("kept") > 0, F.expr(_SHARE.format(n=0))))
    )
    sources = _stored(sources, "sources")
    shares = counts.join(sources, ["lang", "source"]).withColumn("p", F.expr(_SHARE.format(n="n")))
    return _pairs(sources, shares).union(_terms(in_lang.join(langs, "lang"), shares, top))


def _pairs(sources: DataFrame, shares: DataFrame) -> DataFrame:
    """Gaps between any two sources of a language.

    Terms that only one source holds, or none, have the other one's share for absent terms. Their
    gaps are added up by distinct share, so only terms that both hold are compared one by one.
    """
    sides = {s: sources.select("lang", F.col("source").alias(f"source_{s}"), F.col("absent").alias(f"absent_{s}"),
                               F.col("held").alias(f"held_{s}"), "kept") for s in "ab"}
    couples = sides["a"].join(sides["b"].drop("kept"), "lang").where("source_a != source_b")
    key = ["lang", "source_a", "source_b"]

    levels = shares.groupBy("lang", F.col("source").alias("source_a"), "p").agg(F.count(F.lit(1)).alias("terms"))
    other = sides["b"].select("lang", "source_b", "absent_b")
    single = (
        levels.join(other, "lang").where("source_a != source_b")
        .groupBy(key).agg(F.sum(F.expr(f"terms * ({_gap('p', 'absent_b')})")).alias("single"))
    )
    a = shares.select("lang", "term", F.col("source").alias("source_a"), F.col("p").alias("p"), F.col("absent").alias("p0"))
    b = shares.select("lang", "term", F.col("source").alias("source_b"), F.col("p").alias("q"), F.col("absent").alias("q0"))
    # Both single sums count a shared term once too often; so does the rest.
    change = f"{_gap('p', 'q')} - {_gap('p', 'q0')} - {_gap('p0', 'q')} + {_gap('p0', 'q0')}"
    common = a.join(b, ["lang", "term"]).where("source_a < source_b").groupBy(key).agg(F.sum(F.expr(change)).alias("common"))
    mirrored = common.union(common.select("lang", "source_b", "source_a", "common"))
    value = f"coalesce(s.single, 0) + coalesce(t.single, 0) + coalesce(common, 0) + IF(kept = 0, 0, (kept - held_a - held_b) * ({_gap('absent_a', 'absent_b')}))"
    back = single.select("lang", F.col("source_b").alias("source_a"), F.col("source_a").alias("source_b"), "single")
    joined = (
        couples.join(single.alias("s"), key, "left").join(back.alias("t"), key, "left").join(mirrored, key, "left")
        .select("lang", F.col("source_a").alias("source"), F.lit("pair").alias("part"), F.col("source_b").alias("item"),
                F.expr(value).cast("bigint").alias("value"))
    )
    return joined.withColumn("rank", F.row_number().over(_best_first()))


def _terms(in_lang: DataFrame, shares: DataFrame, top: int) -> DataFrame:
    """The terms that each source uses more often than its language."""
    usual = in_lang.select("lang", "term", F.expr(_SHARE.format(n="n")).alias("q"))
    more = shares.select("lang", "source", "term", "p").join(usual, ["lang", "term"]).where("p > q")
    valued = more.select(
        "lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), F.expr(_gap("p", "q")).cast("bigint").alias("value")
    )
    return valued.withColumn("rank", F.row_number().over(_best_first())).where(F.col("rank") <= top)


def _best_first():
    return Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
