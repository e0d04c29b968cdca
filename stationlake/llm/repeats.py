"""Stretches of text that repeat themselves with a fixed period.

Generated junk often runs in circles: the same words in the same order, again and
again. A *run* is a stretch of at least ``min_words`` words that holds its period at
least ``min_repeats`` times and that no neighbouring word continues.

Every word of a run occurs in it at least ``min_repeats`` times. So a word that is
rarer than that in its segment of the text lies in no run and splits the segment, which
makes other words rare in turn. What is left when nothing splits any more is scanned lag by
lag. Ordinary prose falls apart in the first splits, whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.llm.words import Words, by_bytes, mix, split_words

RUN = T.StructType([T.StructField(name, T.LongType()) for name in ("start", "length", "period")])

# Rounds of splitting. Texts built to lose one word a round are scanned as they are then.
_ROUNDS = 40
_STEP = 0x9E3779B97F4A7C15


def surviving_segments(words: Words, min_words: int, min_repeats: int) -> list[tuple[int, int]]:
    """Ranges of words that can hold a run, after all splits at rare words."""
    at = np.arange(len(words.hashes))
    segment = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    stable: list[tuple[int, int]] = []
    for _ in range(_ROUNDS):
        if not len(at):
            return sorted(stable)
        keys = words.hashes[at] + mix(segment.astype(np.uint64) + np.uint64(1))
        order = np.argsort(keys)
        edges = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]))
        counts = np.diff(edges, append=len(order))
        common = np.empty(len(order), bool)
        common[order] = np.repeat(counts >= min_repeats, counts)
        sizes = np.bincount(segment)
        whole = np.bincount(segment, common).astype(np.int64) == sizes
        at, old = at[common], segment[common]
        if not len(at):
            return sorted(stable)
        first = np.ones(len(at), bool)
        first[1:] = (np.diff(at) > 1) | (np.diff(old) > 0)
        starts = np.flatnonzero(first)
        lengths = np.diff(starts, append=len(at))
        done = whole[old[starts]]
        for s, n in zip(at[starts[done]].tolist(), lengths[done].tolist(), strict=True):
            if n >= min_words:
                stable.append((s, s + n))
        again = ~done & (lengths >= min_words)
        keep = np.repeat(again, lengths)
        segment = np.repeat(np.cumsum(again) - 1, lengths)[keep]
        at = at[keep]
    first = np.flatnonzero(np.diff(segment, prepend=-1))
    last = np.append(first[1:], len(at)) - 1
    return sorted(stable + list(zip(at[first].tolist(), (at[last] + 1).tolist(), strict=True)))


def _reach(x: np.ndarray, lag: int, at: int, step: int) -> int:
    """First position from ``at`` on, forwards or backwards, that differs from the word ``lag`` later."""
    size = 64
    while True:
        if step > 0:
            low, high = at, min(at + size, len(x) - lag)
        else:
            low, high = max(at - size + 1, 0), at + 1
        if low >= high:
            return at
        other = np.flatnonzero(x[low:high] != x[low + lag : high + lag])
        if len(other):
            return low + int(other[0] if step > 0 else other[-1])
        at = high if step > 0 else low - 1
        size *= 2


def periodic_runs(x: np.ndarray, min_words: int = 24, min_repeats: int = 3) -> list[tuple[int, int, int]]:
    """All runs of a sequence of word hashes as ``(start, length, period)``.

    A run of period q covers two neighbouring blocks of q words that start at multiples of
    q and are equal. So each lag compares len(x) / q block hashes, and only equal neighbours
    are extended word by word. ``min_repeats`` is at least 3.
    """
    n = len(x)
    base = np.full(n + 1, _STEP, np.uint64)
    base[0] = 1
    up = np.multiply.accumulate(base)
    base[1:] = pow(_STEP, -1, 2**64)
    down = np.multiply.accumulate(base)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(x * up[:-1], out=sums[1:])
    covered = np.zeros(n, np.int64)  # where the longest known run over a word ends
    runs = []
    for lag in range(1, n // min_repeats + 1):
        edges = np.arange(0, n + 1, lag)
        blocks = (sums[edges[1:]] - sums[edges[:-1]]) * down[edges[:-1]]
        hits = np.flatnonzero(blocks[1:] == blocks[:-1]) * lag
        if not len(hits):
            continue
        # Blocks inside a run of a shorter period repeat that one.
        hits = hits[covered[hits] < hits + 2 * lag]
        end = -1
        for hit in hits.tolist():
            if hit < end:
                continue
            end = _reach(x, lag, hit, 1)
            start = _reach(x, lag, hit, -1) + 1 if hit < end else end
            length = end - start + lag
            if length >= max(min_words, min_repeats * lag) and covered[start] < start + length:
                runs.append((start, length, lag))
                np.maximum(covered[start : start + length], start + length, out=covered[start : start + length])
    return sorted(runs, key=lambda r: (r[0], r[2]))


def _collapse(batch: pa.RecordBatch, text: str, min_words: int, min_repeats: int) -> pa.RecordBatch:
    """Texts of a batch with each run cut to its first period, and the runs found."""
    column = batch.column(batch.schema.get_field_index(text))
    words = split_words(column)
    found: list[list[dict]] = [[] for _ in range(len(column))]
    gone = np.zeros(len(words.hashes), bool)
    for low, high in surviving_segments(words, min_words, min_repeats):
        row = int(np.searchsorted(words.bounds, low, side="right")) - 1
        first = int(words.bounds[row])
        for start, length, period in periodic_runs(words.hashes[low:high], min_words, min_repeats):
            gone[low + start + period : low + start + length] = True
            found[row].append({"start": low - first + start, "length": length, "period": period})
    texts = column.cast(pa.string())
    if gone.any():
        out = texts.to_pylist()
        for row, runs in enumerate(found):
            if runs:
                cut = gone[words.bounds[row] : words.bounds[row + 1]].tolist()
                out[row] = " ".join([w for w, drop in zip(split_text(out[row]), cut, strict=True) if not drop])
        texts = pa.array(out, pa.string())
    kind = pa.list_(pa.struct([(n, pa.int64()) for n in ("start", "length", "period")]))
    rest = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n not in (text, "runs")}
    return pa.RecordBatch.from_pydict(rest | {text: texts, "runs": pa.array(found, kind)})


def split_text(text: str) -> list[str]:
    """Words of one text: runs of characters other than space and tab to carriage return."""
    return [w for w in text.translate(dict.fromkeys(range(9, 14), " ")).split(" ") if w]


def collapse_runs(docs: DataFrame, text: str = "text", min_words: int = 24, min_repeats: int = 3) -> DataFrame:
    """Find periodic runs in every text and keep only the first period of each.

    Returns the columns of ``docs``, with the words left joined by one space where a text
    held a run, and ``runs`` (replacing a column of that name): start, length and smallest
    period in words, numbered from 0, by start and then period. Overlapping runs each cut
    their own repeats. Null and empty texts have no runs and stay; rows are judged one by one,
    so repeated rows give repeated results.
    """
    if min_repeats < 3:
        raise ValueError("min_repeats must be at least 3")
    names = [c for c in docs.columns if c not in (text, "runs")]
    plain = docs.select(*[f"`{c}`" for c in names], f"`{text}`")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in by_bytes(batches, text):
            yield _collapse(batch, text, min_words, min_repeats)

    found = plain.mapInArrow(run, T.StructType([*plain.schema, T.StructField("runs", T.ArrayType(RUN))]))
    return found.select(*[f"`{c}`" for c in docs.columns if c != "runs"], "runs")


def run_digest(docs: DataFrame) -> DataFrame:
    """Per document: its runs, the one repeated most often, and digests of runs and text.

    ``start``, ``length``, ``period`` and ``exponent_milli`` (a thousandth of a repeat) describe the
    run with the greatest length per period; ties go to the first. Without runs they are null.
    """
    longer = "(best, r) -> IF(r.length * best.period > best.length * r.period, r, best)"
    lines = "concat_ws('', transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')))"
    left = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    best = collapse_runs(docs.select("doc_id", "text")).select(
        "doc_id",
        F.size("runs").cast("bigint").alias("n_runs"),
        F.expr(f"aggregate(runs, get(runs, 0), {longer})").alias("best"),
        F.sha2(F.expr(lines), 256).alias("runs_sha256"),
        F.sha2(left, 256).alias("collapsed_sha256"),
    )
    return best.select(
        "doc_id",
        "n_runs",
        "best.start",
        "best.length",
        "best.period",
        F.expr("1000 * best.length div best.period").alias("exponent_milli"),
        "runs_sha256",
        "collapsed_sha256",
    )
