"""Removal of word passages that occur more than once in a corpus.

A passage of at least ``window`` words that is found at two places contains,
at either place, one whole *anchor block*: a run of ``(window + 1) // 2``
words that starts at a multiple of its length in its document. So it is
enough to index the anchor blocks, probe them with every rolling window of the
same length, and extend the hits: full windows around a hit are compared with
those around other hits, and neighbouring repeated windows join into maximal
repeated passages.

Documents are dealt to chunks once. A chunk sends, to each hash range, its
distinct window hashes as one packed row, and gets back those that other
chunks hold too. A passage found in a third of all documents therefore costs
one entry per chunk, not one per document or pair of documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.words import Words, split_words

CHUNK = "passage chunk"
_REQUEST = f"`{CHUNK}` int, slot int, seen binary, asked binary"
_REPLY = f"`{CHUNK}` int, found binary"


def pack(hashes: np.ndarray) -> bytes:
    """Ascending hashes as byte planes of their differences, which compress well."""
    steps = np.diff(hashes, prepend=np.uint64(0)).astype("<u8")
    return steps.view(np.uint8).reshape(-1, 8).T.tobytes()


def unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8).reshape(8, -1)
    return np.cumsum(np.ascontiguousarray(planes.T).view("<u8").ravel(), dtype=np.uint64)


def _member(values: np.ndarray, ascending: np.ndarray) -> np.ndarray:
    """Whether each value is in an ascending array."""
    if not len(ascending):
        return np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(ascending, values), len(ascending) - 1)
    return ascending[at] == values


def _twice(ascending: np.ndarray) -> np.ndarray:
    """Distinct values that an ascending array holds more than once."""
    again = ascending[1:][ascending[1:] == ascending[:-1]]
    return again[np.flatnonzero(np.diff(again, prepend=again[:1] ^ np.uint64(1)))]


def _requests(chunk: int, hashes: np.ndarray, asked: np.ndarray, slots: int, bits: int) -> pa.Table:
    """Distinct hashes of a chunk, and those it asks about, cut into hash ranges."""
    seen, asked = np.unique(hashes), np.unique(asked)
    edges = (np.arange(1, slots, dtype=object) * (1 << bits) // slots).astype(np.uint64)
    parts = [np.split(a, np.searchsorted(a, edges)) for a in (seen, asked)]
    rows = [(i, pack(s), pack(a)) for i, (s, a) in enumerate(zip(*parts, strict=True)) if len(s)]
    return pa.table(
        {
            CHUNK: pa.array([chunk] * len(rows), pa.int32()),
            "slot": pa.array([r[0] for r in rows], pa.int32()),
            "seen": pa.array([r[1] for r in rows], pa.binary()),
            "asked": pa.array([r[2] for r in rows], pa.binary()),
        }
    )


def _answer(table: pa.Table) -> pa.Table:
    """For one hash range: which of the hashes a chunk asks about others hold too."""
    shared = _twice(np.sort(np.concatenate([unpack(x.as_py()) for x in table["seen"]])))
    chunks, found = [], []
    for chunk, asked in zip(table[CHUNK].to_pylist(), table["asked"], strict=True):
        hit = unpack(asked.as_py())
        hit = hit[_member(hit, shared)]
        if len(hit):
            chunks.append(chunk)
            found.append(pack(hit))
    return pa.table({CHUNK: pa.array(chunks, pa.int32()), "found": pa.array(found, pa.binary())})


class _Finder:
    """Steps that run on one chunk of documents."""

    def __init__(self, text: str, window: int, slots: int, anchor_bits: int):
        self.text, self.window, self.slots = text, window, slots
        self.block = (window + 1) // 2
        self.drop = np.uint64(64 - anchor_bits)
        self.anchor_bits = anchor_bits

    def _anchors(self, words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all block-long windows; those of the anchor blocks, and where they start."""
        rolling, first = words.windows(self.block)
        offset = first - words.bounds[np.searchsorted(words.bounds, first, side="right") - 1]
        fixed = offset % self.block == 0
        rolling = rolling >> self.drop
        return rolling, rolling[fixed], first[fixed]

    def probe(self, table: pa.Table) -> pa.Table:
        """Index this chunk's anchor blocks and probe with all its windows."""
        rolling, blocks, _ = self._anchors(split_words(table[self.text]))
        return _requests(_chunk_of(table), rolling, blocks, self.slots, self.anchor_bits)

    def _near_hits(self, words: Words, replies: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        """Full windows that hold an anchor block found at another place."""
        rolling, blocks, at = self._anchors(words)
        hit = _member(blocks, _gathered(replies)) | _member(blocks, _twice(np.sort(rolling)))
        near = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(near, np.maximum(at[hit] - (self.window - self.block), 0), 1)
        np.add.at(near, at[hit] + 1, -1)
        full, first = words.windows(self.window)
        keep = np.cumsum(near)[first] > 0
        return full[keep], first[keep]

    def extend(self, table: pa.Table, replies: pa.Table) -> pa.Table:
        """Ask which full windows around the hits are repeated."""
        if not len(table):
            return _requests(0, *[np.zeros(0, np.uint64)] * 2, self.slots, 64)
        full, _ = self._near_hits(split_words(table[self.text]), replies)
        return _requests(_chunk_of(table), full, full, self.slots, 64)

    def remove(self, table: pa.Table, replies: pa.Table) -> pa.Table:
        """Cut the words of repeated windows out of the texts.

        ``replies`` holds both kinds of answers, told apart by ``full``.
        """
        full_replies = replies.filter(replies["full"])
        words = split_words(table[self.text])
        full, first = self._near_hits(words, replies.filter(pa.compute.invert(replies["full"])))
        repeated = first[_member(full, _gathered(full_replies)) | _member(full, _twice(np.sort(full)))]
        cover = np.zeros(len(words.hashes) + 1, np.int64)
        np.add.at(cover, repeated, 1)
        np.add.at(cover, repeated + self.window, -1)
        gone = np.cumsum(cover)[:-1] > 0
        total = np.concatenate([[0], np.cumsum(gone)])
        n_removed = total[words.bounds[1:]] - total[words.bounds[:-1]]
        texts = table[self.text].combine_chunks() if table.num_rows else table[self.text]
        if n_removed.any():
            texts = _without(table[self.text], words, gone, n_removed)
        out = {n: table[n] for n in table.column_names if n not in (CHUNK, "n_words", "n_removed")}
        out[self.text] = texts
        return pa.table(out | {"n_words": np.diff(words.bounds), "n_removed": n_removed})


def _chunk_of(table: pa.Table) -> int:
    return table[CHUNK][0].as_py() if len(table) else 0


def _gathered(replies: pa.Table) -> np.ndarray:
    parts = [unpack(x.as_py()) for x in replies["found"]]
    return np.sort(np.concatenate(parts)) if parts else np.zeros(0, np.uint64)


def _without(texts: pa.ChunkedArray, words: Words, gone: np.ndarray, n_removed: np.ndarray) -> pa.Array:
    """Texts without the words marked ``gone``, the rest left as it is laid out."""
    out, base = [], 0
    for i, text in enumerate(texts):
        size = text.as_buffer().size if text.is_valid else 0
        if not n_removed[i]:
            out.append(text.as_py())
        else:
            raw = text.as_buffer().to_pybytes()
            low, high = words.bounds[i], words.bounds[i + 1]
            flips = np.flatnonzero(np.diff(gone[low:high].astype(np.int8), prepend=0, append=0))
            cuts = np.concatenate([words.starts[low:high] - base, [size]])[flips]
            keep = [0, *cuts.tolist(), size]
            out.append(b"".join(raw[a:b] for a, b in zip(keep[::2], keep[1::2], strict=True)).decode())
        base += size
    return pa.array(out, pa.string())


def remove_repeated_passages(
    docs: DataFrame,
    text: str = "text",
    window: int = 35,
    chunk_bytes: int = 6 << 20,
    anchor_bits: int = 48,
) -> DataFrame:
    """Cut every passage of ``window`` or more words that occurs twice from ``docs``.

    A word goes when some run of ``window`` consecutive words of its document
    that covers it also starts at any other place of the corpus, the same
    document included; every copy goes. Runs are judged on the input. The rest
    of a text keeps its layout.

    Returns the columns of ``docs`` with ``text`` cut, and ``n_words`` and
    ``n_removed`` (bigint, replacing columns of these names). Null texts stay
    null with 0 words; repeated rows count as documents of their own, so they
    remove each other. ``anchor_bits`` is the width of the hashes that choose
    places to compare; full windows are compared by 64 bits. ``chunk_bytes``
    is how much text a task holds at once, whatever the size of the corpus; the texts are
    measured for it first.
    """
    spark = docs.sparkSession
    size = docs.agg(F.sum(F.octet_length(F.col(f"`{text}`")))).first()[0] or 0
    chunks = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // chunk_bytes))
    # Few hash ranges keep the number of packed rows, chunks times ranges, low.
    finder = _Finder(text, window, max(8, chunks // 4), anchor_bits)
    names = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    key = F.xxhash64(*[F.col(f"`{c}`") for c, kind in docs.dtypes if kind in ("bigint", "int", "string")])
    dealt = docs.select(*[f"`{c}`" for c in names], F.pmod(key, F.lit(chunks)).cast("int").alias(CHUNK))
    held = dealt.groupBy(CHUNK)

    def asked(requests: DataFrame) -> DataFrame:
        return requests.groupBy("slot").applyInArrow(_answer, _REPLY)

    anchors = asked(held.applyInArrow(lambda docs: finder.probe(docs), _REQUEST))
    full = asked(held.cogroup(anchors.groupBy(CHUNK)).applyInArrow(lambda d, r: finder.extend(d, r), _REQUEST))
    replies = anchors.withColumn("full", F.lit(False)).union(full.withColumn("full", F.lit(True)))
    schema = dealt.drop(CHUNK).schema.add("n_words", "long").add("n_removed", "long")
    return held.cogroup(replies.groupBy(CHUNK)).applyInArrow(lambda d, r: finder.remove(d, r), schema)


def passage_digest(docs: DataFrame) -> DataFrame:
    """Per document: word counts and the SHA-256 of the words left, joined by one space."""
    left = F.btrim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[ \t-\r]+", " "))
    return remove_repeated_passages(docs.select("doc_id", "text")).select(
        "doc_id", "n_words", "n_removed", F.sha2(left, 256).alias("kept_sha256")
    )
