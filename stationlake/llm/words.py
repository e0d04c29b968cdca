"""Hashes of words and word windows, computed for whole Arrow columns at once.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. Words and windows of words are hashed to 64 bits
with polynomial hashes, so every window of a column costs a few array
operations whatever its length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa

U64 = np.uint64
_BASES = (0x9E3779B97F4A7C15, 0xD1342543DE82EF95)
_PIECE_BYTES = 1 << 20


@lru_cache(maxsize=1)
def _byte_codes() -> np.ndarray:
    return np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * U64(2) + U64(1)


@lru_cache(maxsize=8)
def _power_table(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """``base`` to the powers 0, 1, ... and their inverses, modulo 2**64."""
    out = []
    for factor in (base, pow(base, -1, 2**64)):
        steps = np.full(size, factor, dtype=np.uint64)
        steps[0] = 1
        out.append(np.multiply.accumulate(steps))
    return out[0], out[1]


def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    up, down = _power_table(base, 1 << max(16, int(size).bit_length()))
    return up[:size], down[:size]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = (x ^ (x >> U64(30))) * U64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> U64(27))) * U64(0x94D049BB133111EB)
    return x ^ (x >> U64(31))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, which bounds the memory of array operations."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def by_bytes(batches: Iterator[pa.RecordBatch], text: str, limit: int = 8 << 20) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes of ``text``, or one longer text."""
    for batch in batches:
        _, bounds = text_buffer(batch.column(batch.schema.get_field_index(text)))
        start = 0
        while start < batch.num_rows:
            end = max(start + 1, int(np.searchsorted(bounds, bounds[start] + limit, side="right")) - 1)
            yield batch.slice(start, min(end, batch.num_rows) - start)
            start = end


def text_buffer(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a string column and where each row starts (one more than rows).

    Null rows are empty.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks() if column.num_chunks != 1 else column.chunk(0)
    if isinstance(column, pa.ChunkedArray):
        column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.cast(pa.large_string()).fill_null("")
    if not len(column):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset : column.offset + len(column) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


@dataclass(frozen=True)
class Words:
    """Words of several texts: hashes, byte ranges, and each text's first word."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Hash of every run of ``size`` words inside one text, and its first word."""
        n = len(self.hashes) - size + 1
        if n <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, np.int64)
        up, down = _powers(_BASES[1], len(self.hashes))
        sums = np.zeros(len(self.hashes) + 1, np.uint64)
        np.cumsum(self.hashes * up, out=sums[1:])
        hashes = mix((sums[size:] - sums[:n]) * down[:n])
        counts = np.diff(self.bounds)
        last = np.repeat(self.bounds[1:], counts)[:n]  # end of the text that word i is in
        first = np.flatnonzero(np.arange(n) + size <= last)
        return hashes[first], first


def split_words(column: pa.Array | pa.ChunkedArray, fold_case: bool = False) -> Words:
    """Words of every text of a column; ``fold_case`` reads A-Z as a-z."""
    raw, rows = text_buffer(column)
    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    word = ~space
    first = word.copy()
    first[1:] &= space[:-1]
    cut = rows[:-1][rows[:-1] < len(raw)]
    first[cut] = word[cut]
    last = word.copy()
    last[:-1] &= space[1:]
    cut = rows[1:][rows[1:] > 0] - 1
    last[cut] = word[cut]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    codes = _byte_codes()
    if fold_case:
        codes = codes.copy()
        codes[65:91] = codes[97:123]
    hashes = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        # About a megabyte at a time keeps the power tables small.
        end = max(at + 1, int(np.searchsorted(ends, starts[at] + _PIECE_BYTES)))
        low, high = starts[at], ends[end - 1]
        up, down = _powers(_BASES[0], high - low + 1)
        sums = np.zeros(high - low + 1, np.uint64)
        np.cumsum(codes[raw[low:high]] * up[:-1], out=sums[1:])
        s, e = starts[at:end] - low, ends[at:end] - low
        hashes[at:end] = mix((sums[e] - sums[s]) * down[s])
        at = end
    return Words(hashes, starts, ends, np.searchsorted(starts, rows))
