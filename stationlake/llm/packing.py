"""Packing of tokenised documents into training sequences of one length.

Each partition keeps a fixed number of sequences open. What is left of a
document after its full sequences goes to the open one that it fills best. When
it fits nowhere and no more may be opened, the fullest one is filled up with
its beginning and emitted. At the end of the partition the sequences still
open are merged, so at most one sequence per partition is not full.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# How byte-level vocabularies of this kind split a text before merging bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_FIELDS = ("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")


class ByteTokenizer:
    """Ids of a byte-level BPE vocabulary file in the ``tokenizers`` JSON format.

    Ids equal ``Tokenizer.from_file(path).encode(text, add_special_tokens=False)``.
    """

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        # The file writes printable bytes as themselves and the others from U+0100 on.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        letters = {chr(b): b for b in plain}
        letters |= {chr(256 + i): b for i, b in enumerate(sorted(set(range(256)) - set(plain)))}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        ranks = {
            bytes(letters[c] for c in token): i
            for token, i in spec["model"]["vocab"].items()
            if token not in self.special
        }
        self._fast = tiktoken.Encoding(
            os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )
        self._path, self._full = path, None

    def encode(self, text: str) -> np.ndarray:
        # Long runs without a split point exceed what the fast splitter backtracks.
        if len(text) < 1_000_000 and not any(s in text for s in self.special):
            try:
                return self._fast.encode_to_numpy(text, disallowed_special=())
            except ValueError:
                pass
        self._full = self._full or Tokenizer.from_file(self._path)
        return np.array(self._full.encode(text, add_special_tokens=False).ids, np.uint32)


@lru_cache(maxsize=2)
def load_tokenizer(path: str) -> ByteTokenizer:
    return ByteTokenizer(path)


class Packer:
    """Open sequences of one partition; closed ones go to ``rows``."""

    def __init__(self, length: int, open_windows: int, first_id: int):
        self.length, self.limit, self.next_id = length, open_windows, first_id
        self.free: list[tuple[int, int]] = []  # (tokens free, sequence), ascending
        self.held: dict[int, list[tuple]] = {}
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        total, at = len(ids), 0
        while total - at >= self.length:
            self._close(self._open([(doc_id, at, ids[at : at + self.length], total)]))
            at += self.length
        while at < total:
            rest = total - at
            spot = bisect_left(self.free, (rest, -1))
            if spot == len(self.free):
                if len(self.free) < self.limit:
                    insort(self.free, (self.length - rest, self._open([(doc_id, at, ids[at:], total)])))
                    return
                spot = 0
            free, sequence = self.free.pop(spot)
            taken = min(free, rest)
            self.held[sequence].append((doc_id, at, ids[at : at + taken], total))
            at += taken
            if free > taken:
                insort(self.free, (free - taken, sequence))
            else:
                self._close(sequence)

    def _open(self, pieces: list[tuple]) -> int:
        self.next_id += 1
        self.held[self.next_id] = pieces
        return self.next_id

    def _close(self, sequence: int) -> None:
        offset = 0
        for doc_id, start, ids, total in self.held.pop(sequence):
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((doc_id, start, len(ids), crc, total, sequence, offset))
            offset += len(ids)

    def finish(self) -> None:
        """Merge what is still open: lay the pieces end to end and cut at full length."""
        left = [piece for _, sequence in self.free for piece in self.held.pop(sequence)]
        self.free, pieces, room = [], [], self.length
        for doc_id, start, ids, total in left:
            while len(ids):
                head, ids = ids[:room], ids[room:]
                pieces.append((doc_id, start, head, total))
                start, room = start + len(head), room - len(head)
                if not room:
                    self._close(self._open(pieces))
                    pieces, room = [], self.length
        if pieces:
            self._close(self._open(pieces))


def pack_documents(
    docs: DataFrame, tokenizer_file: str, length: int = 2048, open_windows: int = 64, end_id: int = 1
) -> DataFrame:
    """Tokenise ``docs`` (``doc_id`` bigint, ``text``) and pack all ids into sequences.

    A document is the ids of its text and then ``end_id``; a null or empty text
    is that id alone. Long documents are cut, and each id lies in exactly one
    piece. Returns one row per piece: ``doc_id``; ``start``, the document's ids
    before it; ``length``; ``ids_crc32`` of its little-endian 32-bit ids;
    ``doc_tokens``; the ``sequence_id`` it lies in and its ``offset`` there.
    Rows that repeat a ``doc_id`` are packed as documents of their own.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(tokenizer_file)
        packer = Packer(length, open_windows, TaskContext.get().partitionId() << 40)

        def taken() -> pa.RecordBatch:
            rows, packer.rows = packer.rows, []
            columns = zip(*rows, strict=True) if rows else [()] * len(PIECE_FIELDS)
            return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], list(PIECE_FIELDS))

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                packer.add(doc_id, np.append(tokenizer.encode(text.as_py() or ""), np.uint32(end_id)))
            yield taken()
        packer.finish()
        yield taken()

    return docs.select("doc_id", "text").mapInArrow(pack, ", ".join(f"{f} bigint" for f in PIECE_FIELDS))
