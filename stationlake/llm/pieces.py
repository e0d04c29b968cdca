"""SentencePiece ids by streaming Viterbi search, and back to text.

The segmentation with the highest sum of piece scores is found from left to
right. Only the positions that a piece can still reach back to are kept; as soon
as all their best paths run through one boundary, the ids before it are final.
No piece of the vocabulary continues from another character into a space mark,
so paths always meet there: each word is searched on its own. The short words of a
batch are searched side by side, each distinct one once.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame

MARK = "▁"  # stands for a space inside pieces
_PLAIN_MARK = "\ud800"  # the mark as a character of a text; no text holds this code
_KEPT_WORDS = 1 << 20
_SHORT = 64  # characters of a word that is looked up and kept


class _PieceTable:
    """The same search for many short words at once, one array operation per position.

    Pieces form a tree with one column per common character. Words with other characters, or
    characters that no piece covers, are left out.
    """

    def __init__(self, pieces: dict[str, tuple[int, float]], columns: int = 256):
        counts = Counter(c for p in pieces for c in p)
        chars = set(sorted(counts, key=lambda c: (not c.isascii(), -counts[c], c))[: columns - 1])
        self.column = np.zeros(0x110000, np.uint8)
        self.column[[*map(ord, sorted(chars))]] = np.arange(1, len(chars) + 1)
        held = {p: v for p, v in pieces.items() if chars.issuperset(p)}
        nodes = {"": 1} | {p: i for i, p in enumerate(sorted({p[:n] for p in held for n in range(1, len(p) + 1)}), 2)}
        self.next = np.zeros((len(nodes) + 1, columns), np.int32)  # node 0 leads nowhere
        self.piece, self.score = np.full(len(nodes) + 1, -1, np.int32), np.zeros(len(nodes) + 1)
        for prefix, node in nodes.items():
            if prefix:
                self.next[nodes[prefix[:-1]], self.column[ord(prefix[-1])]] = node
            if prefix in held:
                self.piece[node], self.score[node] = held[prefix]

    def search(self, words: list[str]) -> dict[str, bytes]:
        """Best ids of the words that can be searched here."""
        if not any(words):
            return {}
        codes = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4")
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        # Every word has one more boundary than characters; column 0 ends it.
        first = np.concatenate([[0], np.cumsum(sizes + 1)])
        slot = np.arange(len(codes)) + np.repeat(np.arange(len(words)), sizes)
        column = np.zeros(first[-1], np.uint8)
        column[slot] = self.column[codes]
        offset = slot - np.repeat(first[:-1], sizes)

        starts, node, length, found = slot, np.ones(len(slot), np.int32), 0, []
        while len(starts):
            node = self.next[node, column[starts + length]]
            length += 1
            alive = node > 0
            starts, node, offset = starts[alive], node[alive], offset[alive]
            hit = self.piece[node] >= 0
            found.append((starts[hit], np.full(hit.sum(), length), node[hit], offset[hit]))
        start, size, node, offset = map(np.concatenate, zip(*found, strict=True))
        order = np.argsort(offset * _SHORT * 2 + size, kind="stable")
        start, size, node, offset = start[order], size[order], node[order], offset[order]
        edges = np.flatnonzero(np.diff(offset * _SHORT * 2 + size, prepend=-1, append=-1))

        best, back = np.full(first[-1], -np.inf), np.zeros(first[-1], np.int32)
        best[first[:-1]] = 0
        for low, high in zip(edges[:-1], edges[1:], strict=True):  # by start, then length
            end = start[low:high] + size[low]
            score = best[start[low:high]] + self.score[node[low:high]]
            better = score > best[end]
            best[end[better]], back[end[better]] = score[better], node[low:high][better]

        depth = np.zeros(len(self.piece), np.int64)
        depth[node] = size
        at, left, steps = first[1:] - 1, np.flatnonzero(np.isfinite(best[first[1:] - 1])), []
        complete = left
        while len(left):
            step = back[at[left]]
            steps.append((left, self.piece[step]))
            at[left] -= depth[step]
            left = left[at[left] > first[left]]
        if not steps:
            return {}
        owner, ids = (np.concatenate(x)[::-1] for x in zip(*steps, strict=True))
        order = np.argsort(owner, kind="stable")
        data, ends = ids[order].astype("<i4").tobytes(), np.cumsum(np.bincount(owner, minlength=len(words))) * 4
        return {words[i]: data[ends[i - 1] if i else 0 : ends[i]] for i in complete.tolist()}


class PieceCoder:
    """Encoder and decoder for a SentencePiece model file with byte pieces.

    Text comes back exactly, also when it holds characters outside the vocabulary
    or the space mark itself; these become one id per UTF-8 byte.
    """

    def __init__(self, path: str):
        model = sentencepiece.SentencePieceProcessor(model_file=path)
        self.ids: dict[str, tuple[int, float]] = {}
        self.byte_ids, self.data = [0] * 256, []
        for i in range(model.get_piece_size()):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                self.byte_ids[int(piece[3:-1], 16)] = i
                self.data.append(bytes([int(piece[3:-1], 16)]))
            elif model.is_control(i) or model.is_unknown(i):
                self.data.append(b"")
            else:
                self.ids[piece] = (i, model.get_score(i))
                self.data.append(piece.replace(MARK, " ").encode())
        self.longest = max(map(len, self.ids))
        # Pieces by text, and an empty entry for every other text that a piece begins with.
        self.starts = {p[:n]: () for p in self.ids for n in range(1, len(p))} | self.ids
        self.outside = min(s for _, s in self.ids.values()) - 10
        self.cuts = not any(MARK in p.lstrip(MARK) for p in self.ids)
        self.words: dict[str, bytes] = {}
        ascii_bytes = {chr(b): (i, self.outside) for b, i in enumerate(self.byte_ids[:128])}
        self.table = _PieceTable(ascii_bytes | self.ids)

    def stream(self, text: str) -> Iterator[int]:
        """Ids of ``text`` (spaces as marks), each as soon as it is certain."""
        low, known, longest, total = -1e300, self.starts, self.longest, len(text)
        # Kept positions, up to the furthest that a piece can reach: best score, last step and its ids.
        base, scores, back = 0, [0.0] + [low] * longest, [(0, ())] + [(1, ())] * longest
        for start in range(total):
            at = start - base
            own, to = scores[at], at
            for end in range(start + 1, min(start + longest, total) + 1):
                found = known.get(text[start:end])
                if found is None:
                    break
                to += 1
                if found and own + found[1] > scores[to]:
                    scores[to], back[to] = own + found[1], (end - start, found[:1])
            scores.append(low)
            back.append((1, ()))
            if own + self.outside > scores[at + 1]:
                data = (MARK if text[start] == _PLAIN_MARK else text[start]).encode()
                scores[at + 1], back[at + 1] = own + self.outside, (1, tuple(self.byte_ids[b] for b in data))
            if at >= 4 * longest and (meet := self._meeting(scores, back, at + 1)):
                yield from self._path(back, meet)
                base, scores, back = base + meet, scores[meet:], [(0, ()), *back[meet + 1 :]]
        yield from self._path(back, len(text) - base)

    @staticmethod
    def _meeting(scores: list[float], back: list[tuple], first: int) -> int:
        """Last boundary that the best paths to all positions from ``first`` on share."""
        ends = {i for i in range(first, len(back)) if scores[i] > -1e300}
        while len(ends) > 1:
            last = max(ends)
            ends.remove(last)
            ends.add(last - back[last][0])
        return ends.pop()

    @staticmethod
    def _path(back: list[tuple], end: int) -> list[int]:
        steps = []
        while end > 0:
            steps.append(back[end][1])
            end -= back[end][0]
        return [i for ids in reversed(steps) for i in ids]

    def _word(self, word: str) -> bytes:
        known = self.words.get(word)
        return np.fromiter(self.stream(word), "<i4").tobytes() if known is None else known

    def learn(self, texts: list[str]) -> None:
        """Look up the words of some texts that are not known yet, all at once."""
        if not self.cuts:
            return
        seen = {w for t in texts for w in self._parts(t.replace(MARK, _PLAIN_MARK)) if len(w) <= _SHORT}
        if len(self.words) + len(seen) > _KEPT_WORDS:
            self.words.clear()
        new = [w for w in seen if w not in self.words]
        for at in range(0, len(new), 50_000):
            self.words.update(self.table.search(new[at : at + 50_000]))
        for word in new:
            if word not in self.words:
                self.words[word] = np.fromiter(self.stream(word), "<i4").tobytes()

    @staticmethod
    def _parts(text: str) -> list[str]:
        """Words with the spaces before them as marks."""
        parts = text.split(" ")
        if "" not in parts:
            return [MARK + p for p in parts]
        out, runs = [], 1
        for part in parts:  # a run of spaces belongs to the word after it
            if part:
                out.append(MARK * runs + part)
                runs = 0
            runs += 1
        return [*out, MARK * (runs - 1)] if runs > 1 else out

    def encode(self, text: str) -> np.ndarray:
        """Ids of ``text``, with a space put before it as the vocabulary expects."""
        if not text:
            return np.zeros(0, np.int32)
        text = text.replace(MARK, _PLAIN_MARK)
        if not self.cuts:
            return np.fromiter(self.stream(MARK + text.replace(" ", MARK)), np.int32)
        return np.frombuffer(b"".join(map(self._word, self._parts(text))), "<i4")

    def decode(self, ids: np.ndarray) -> str:
        return b"".join(map(self.data.__getitem__, ids.tolist()))[1:].decode()


@lru_cache(maxsize=2)
def load_coder(path: str) -> PieceCoder:
    return PieceCoder(path)


def encode_documents(docs: DataFrame, model_file: str) -> DataFrame:
    """``doc_id``, ``ids`` (array<int>) and ``exact`` for every row of ``docs``.

    ``exact`` says whether the ids decode to the very text. Null and empty texts
    have no ids.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = load_coder(model_file)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                part = batch.slice(start, 1000)
                texts = [t or "" for t in part["text"].to_pylist()]
                coder.learn(texts)
                ids = [coder.encode(t) for t in texts]
                ends = pa.array(np.cumsum([0, *map(len, ids)]), pa.int32())
                lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
                exact = pa.array([coder.decode(i) == t for i, t in zip(ids, texts, strict=True)])
                yield pa.RecordBatch.from_pydict({"doc_id": part["doc_id"], "ids": lists, "exact": exact})

    return docs.select("doc_id", "text").mapInArrow(encoded, "doc_id bigint, ids array<int>, exact boolean")
