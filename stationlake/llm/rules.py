"""Rule statistics of documents, and an isolation forest over them.

The rules count what low-grade pages have too much of. Fixed limits drop very
short and mostly repeated texts. For the rest, an isolation forest measures how
few random splits separate a document's shares of symbols, capitals and
exclamation marks from those of ordinary documents; labelled documents set the
path length below which one is dropped. Repetition below the fixed limit does
not count against a document: good ones repeat lines as often as bad ones.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.words import in_slices, split_words, text_buffer

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SHARES = ("symbols", "capitals", "marks")
_SYMBOLS = b"#*$%&|<>"


def rule_statistics(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Per text the ``COUNTS``, and the ``SHARES`` that the forest splits on."""
    raw, rows = text_buffer(texts)
    words = split_words(texts)
    n_words = np.diff(words.bounds)

    def total(flags: np.ndarray, at: np.ndarray) -> np.ndarray:
        sums = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return sums[at[1:]] - sums[at[:-1]]

    space = (raw == 32) | ((raw >= 9) & (raw <= 13))
    word_chars = total(((raw & 0xC0) != 0x80) & ~space, rows)
    n_symbols = total(np.isin(raw, np.frombuffer(_SYMBOLS, np.uint8)), rows)
    capitals = total((raw >= 65) & (raw <= 90), rows)
    marks = total((raw == 33) | (raw == 63), rows)
    again = np.zeros(len(n_words), np.int64)
    data = raw.tobytes()
    for i, (a, b) in enumerate(zip(rows, rows[1:], strict=False)):
        full = [line for line in data[a:b].split(b"\n") if line and not line.isspace()]
        again[i] = len(full) - len(set(full))

    hashes, first = words.windows(3)
    keys = hashes ^ (np.searchsorted(words.bounds, first, side="right").astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    order = np.argsort(keys)
    same = keys[order][1:] == keys[order][:-1]
    twice = first[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]] if len(keys) else first
    cover = np.zeros(len(words.hashes) + 3, bool)
    for i in range(3):
        cover[twice + i] = True
    repeated = total(cover[: len(words.hashes)], words.bounds)
    n = np.maximum(n_words, 1)
    shares = [n_symbols / n, capitals / np.maximum(word_chars, 1), marks / n]
    # In coarse steps, so that ordinary documents agree and are hard to separate.
    steps = np.round(8 * np.minimum(np.stack(shares, axis=1), 2))
    return np.stack([n_words, word_chars, n_symbols, again, repeated], axis=1), steps


def average_path(n: np.ndarray) -> np.ndarray:
    """Mean depth of an unsuccessful search in a random binary tree of ``n`` points."""
    n = np.asarray(n, float)
    return np.where(n > 1, 2 * (np.log(np.maximum(n - 1, 1)) + 0.5772156649) - 2 * (n - 1) / np.maximum(n, 1), 0)


@dataclass
class IsolationForest:
    """Trees in heap order: node ``i`` has the children ``2i+1`` and ``2i+2``.

    ``feature`` is -1 at leaves, and ``depth`` holds their path length.
    """

    feature: np.ndarray
    split: np.ndarray
    depth: np.ndarray
    levels: int
    points: int
    limit: float = 1.0

    def score(self, x: np.ndarray) -> np.ndarray:
        """Anomaly score from 0 to 1: higher for shorter paths."""
        paths = np.zeros(len(x))
        rows = np.arange(len(x))
        for feature, split, depth in zip(self.feature, self.split, self.depth, strict=True):
            node = np.zeros(len(x), np.int64)
            for _ in range(self.levels):
                f = feature[node]
                right = x[rows, np.maximum(f, 0)] >= split[node]
                node = np.where(f < 0, node, 2 * node + 1 + right)
            paths += depth[node]
        return 2.0 ** (-paths / len(self.feature) / max(float(average_path(self.points)), 1e-9))


def grow_forest(
    x: np.ndarray, trees: int = 100, points: int = 256, seed: int = 3, weights: np.ndarray | None = None
) -> IsolationForest:
    """Grow each tree on ``points`` random rows, to the mean depth of such a tree.

    ``weights`` says how many points each row of ``x`` stands for (default: one).
    """
    rng = np.random.default_rng(seed)
    points = min(points, len(x) if weights is None else max(1, int(weights.sum())))
    share = None if weights is None else weights / weights.sum()
    levels = max(1, int(np.ceil(np.log2(max(points, 2)))))
    shape = (trees, 2 ** (levels + 1) - 1)
    forest = IsolationForest(np.full(shape, -1), np.zeros(shape), np.zeros(shape), levels, points)
    for t in range(trees):
        open_nodes = [(0, 0, x[rng.choice(len(x), points, replace=weights is not None, p=share)])]
        while open_nodes:
            node, level, held = open_nodes.pop()
            spread = np.flatnonzero(np.ptp(held, axis=0) > 0) if len(held) > 1 else []
            if level == levels or not len(spread):
                forest.depth[t, node] = level + average_path(len(held))
                continue
            f = rng.choice(spread)
            at = rng.uniform(held[:, f].min(), held[:, f].max())
            right = held[:, f] >= at
            forest.feature[t, node], forest.split[t, node] = f, at
            open_nodes += [(2 * node + 1, level + 1, held[~right]), (2 * node + 2, level + 1, held[right])]
    return forest


def counted_quantile(values: np.ndarray, counts: np.ndarray, q: float) -> float:
    """The smallest value that at least a share ``q`` of all counted ones do not exceed."""
    order = np.argsort(values)
    reached = np.cumsum(counts[order])
    return float(values[order][np.searchsorted(reached, q * reached[-1])])


def count_shares(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """How many labelled documents of each quality have the same shares.

    Documents under the fixed limits are left out. Shares come in 17 steps each, so
    there are at most 4,913 rows a quality, however many documents are labelled.
    """
    marked = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").cast("int").alias("quality"))
    )

    def shares(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            if batch.num_rows:
                counts, x = rule_statistics(batch["text"])
                steps = dict(zip(SHARES, map(pa.array, x.T.astype(np.int32)), strict=True))
                yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"]} | steps).filter(pa.array(~base_failed(counts)))

    # Only ids and steps meet the labels, so no text is shuffled.
    schema = ", ".join(["doc_id bigint", *(f"{c} int" for c in SHARES)])
    found = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("bigint"), "text").mapInArrow(shares, schema)
    return found.join(marked, "doc_id").groupBy("quality", *SHARES).count()


def learn_rules(docs: DataFrame, labels: DataFrame, clean_loss: float = 0.001) -> IsolationForest:
    """Grow the forest and set its limit on all labelled documents.

    Those labelled bad weigh at most a twentieth of the good ones in the trees, so
    bad ones are rare points. The limit drops at most ``clean_loss`` of
    the good ones and lies halfway to the bad ones beyond it. Without good labels nothing is dropped.
    """
    found = count_shares(docs, labels).toArrow()
    x = np.stack([found[c].to_numpy() for c in SHARES], axis=1).astype(float)
    good, counts = found["quality"].to_numpy() == 1, found["count"].to_numpy()
    if not good.any():
        return grow_forest(np.zeros((1, 3)))
    order = np.lexsort([good, *x.T])
    x, good, counts = x[order], good[order], counts[order]  # the order in which rows arrive does not matter
    n_good, n_bad = counts[good].sum(), counts[~good].sum()
    forest = grow_forest(x, weights=np.where(good, 1, min(1, n_good / 20 / max(n_bad, 1))) * counts)
    score = forest.score(x)
    limit = counted_quantile(score[good], counts[good], 1 - clean_loss)
    above = ~good & (score > limit)
    # Halfway to the bad ones that it drops anyway.
    forest.limit = (limit + counted_quantile(score[above], counts[above], 0.01)) / 2 if above.any() else limit + 1e-9
    return forest


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Under 50 words, or over half of the words in repeated three-word phrases."""
    n_words, repeated = counts[:, 0], counts[:, 4]
    return (n_words < 50) | (100 * repeated > 50 * n_words)


def apply_rules(docs: DataFrame, forest: IsolationForest) -> DataFrame:
    """Per document its ``COUNTS``, ``base_failed``, ``kept`` and ``anomaly`` (the forest's score).

    Null texts have no words and fail. ``docs`` needs ``doc_id`` (bigint) and ``text``.
    """

    def judged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            if batch.num_rows:
                counts, x = rule_statistics(batch["text"])
                failed, score = base_failed(counts), forest.score(x)
                out = {"doc_id": batch["doc_id"]} | dict(zip(COUNTS, map(pa.array, counts.T.copy()), strict=True))
                kept = ~failed & (score <= forest.limit)
                yield pa.RecordBatch.from_pydict(out | {"base_failed": failed, "kept": kept, "anomaly": score})

    schema = ", ".join(["doc_id bigint", *(f"{c} bigint" for c in COUNTS), "base_failed boolean, kept boolean, anomaly double"])
    return docs.select("doc_id", "text").mapInArrow(judged, schema)
