"""Document quality from passages, by attention-based multiple-instance learning.

A document is a bag of passages of ``PASSAGE_WORDS`` words. Every passage is
encoded from its writing style: shares of character classes, word shape and
repetition. A gated attention layer weighs the passages, and the weighted mean
of their encodings is scored, so a bad stretch counts even in a long text.
Labels are given for whole documents only.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from stationlake.llm.words import in_slices, split_words, text_buffer

PASSAGE_WORDS = 64
# Character classes whose shares describe a passage; bytes over 127 are letters of other scripts.
_CLASSES = ("abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "0123456789", ".", ",", "!?", "|", "#*$%&<>",
            "'\"()[]{}", "-_=+/\\:;@~^`", "\n")
N_FEATURES = len(_CLASSES) + 6


def passage_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Feature rows of all passages, and where each text's passages start.

    Every text has at least one passage; that of a text without words is zero.
    """
    raw, _ = text_buffer(texts)
    words = split_words(texts)
    counts = np.diff(words.bounds)
    passages = np.maximum(-(-counts // PASSAGE_WORDS), 1)
    bounds = np.concatenate([[0], np.cumsum(passages)])
    out = np.zeros((bounds[-1], N_FEATURES), np.float32)
    if not len(words.hashes):
        return out, bounds
    place = np.arange(len(words.hashes)) - np.repeat(words.bounds[:-1], counts)
    owner = np.repeat(bounds[:-1], counts) + place // PASSAGE_WORDS
    size = int(bounds[-1])
    n_words = np.maximum(np.bincount(owner, minlength=size), 1)
    # Bytes belong to the passage of the last word that starts at or before them.
    spans = np.diff(np.append(words.starts, len(raw)))
    text_owner = np.repeat(owner, spans)
    body = raw[words.starts[0] :]
    n_bytes = np.maximum(np.bincount(text_owner, minlength=size), 1)
    table = np.full(256, len(_CLASSES), np.int64)
    for i, letters in enumerate(_CLASSES):
        table[list(letters.encode())] = i
    width = len(_CLASSES) + 1
    shares = np.bincount(text_owner * width + table[body], minlength=size * width).reshape(size, width)
    out[:, : len(_CLASSES)] = np.sqrt(shares[:, :-1] / n_bytes[:, None])

    def per_word(mask: np.ndarray, among: np.ndarray) -> np.ndarray:
        return np.bincount(among, weights=mask, minlength=size) / n_words

    column = len(_CLASSES)
    for run in (1, 3):
        hashes, first = words.windows(run)
        text_of = np.searchsorted(words.bounds, first, side="right").astype(np.uint64)
        keys = hashes ^ (text_of * np.uint64(0x9E3779B97F4A7C15))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        again = np.zeros(len(keys), bool)
        again[order[1:]] = keys[1:] == keys[:-1]
        out[:, column] = per_word(again, owner[first])
        column += 1
    length = words.ends - words.starts
    tail = table[raw[words.ends - 1]]
    out[:, column] = np.bincount(owner, weights=length, minlength=size) / n_words / 10
    out[:, column + 1] = per_word((length == 1) & (tail >= 6), owner)
    out[:, column + 2] = per_word(tail >= 5, owner)
    out[:, column + 3] = np.bincount(owner, minlength=size) / PASSAGE_WORDS
    return out, bounds


@dataclass
class AttentionModel:
    """Encoder, gated attention and scorer; ``weights`` by name."""

    weights: dict[str, np.ndarray]
    mean: np.ndarray
    scale: np.ndarray

    def forward(self, x: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
        w, v = self.weights, {}
        v["x"] = np.clip((x - self.mean) / self.scale, -8, 8)
        v["h"] = np.tanh(v["x"] @ w["encode"] + w["encode_bias"])
        v["view"], v["gate"] = np.tanh(v["h"] @ w["view"]), 1 / (1 + np.exp(-(v["h"] @ w["gate"])))
        logits = (v["view"] * v["gate"]) @ w["attend"]
        of = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
        odds = np.exp(logits - np.maximum.reduceat(logits, bounds[:-1])[of])
        v["share"] = odds / np.add.reduceat(odds, bounds[:-1])[of]
        v["bag"] = np.add.reduceat(v["share"][:, None] * v["h"], bounds[:-1])
        v["score"] = 1 / (1 + np.exp(-(v["bag"] @ w["score"] + w["score_bias"][0])))
        v["of"] = of
        return v

    def gradients(self, v: dict[str, np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        """Gradients of the mean log loss."""
        w = self.weights
        error = (v["score"] - labels) / len(labels)
        d_bag = (error[:, None] * w["score"])[v["of"]]
        pull = (d_bag * v["h"]).sum(axis=1)
        mean_pull = np.bincount(v["of"], weights=v["share"] * pull)[v["of"]]
        d_logit = (v["share"] * (pull - mean_pull))[:, None]
        both = v["view"] * v["gate"]
        d_view = d_logit * w["attend"] * v["gate"] * (1 - v["view"] ** 2)
        d_gate = d_logit * w["attend"] * both * (1 - v["gate"])
        d_h = v["share"][:, None] * d_bag + d_view @ w["view"].T + d_gate @ w["gate"].T
        d_code = d_h * (1 - v["h"] ** 2)
        return {
            "encode": v["x"].T @ d_code, "encode_bias": d_code.sum(axis=0),
            "view": v["h"].T @ d_view, "gate": v["h"].T @ d_gate, "attend": (d_logit * both).sum(axis=0),
            "score": v["bag"].T @ error, "score_bias": error.sum(keepdims=True),
        }


def fit_attention(
    bags: list[np.ndarray], labels: np.ndarray, hidden: int = 24, epochs: int = 60, seed: int = 7
) -> AttentionModel:
    """Fit on bags of passage features with Adam. Needs at least one bag."""
    rng = np.random.default_rng(seed)
    every = np.concatenate(bags)
    d = every.shape[1]
    shapes = {"encode": (d, hidden), "encode_bias": (hidden,), "view": (hidden, hidden), "gate": (hidden, hidden),
              "attend": (hidden,), "score": (hidden,), "score_bias": (1,)}
    weights = {k: rng.normal(0, 0.5 / np.sqrt(s[0]), s) * (not k.endswith("bias")) for k, s in shapes.items()}
    model = AttentionModel(weights, every.mean(axis=0), every.std(axis=0) + 0.02)
    first, second = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    step = 0
    for _ in range(epochs):
        for part in np.array_split(rng.permutation(len(bags)), max(1, len(bags) // 128)):
            step += 1
            bounds = np.cumsum([0, *(len(bags[i]) for i in part)])
            values = model.forward(np.concatenate([bags[i] for i in part]), bounds)
            for k, g in model.gradients(values, labels[part]).items():
                g = g + 1e-4 * weights[k]
                first[k] = 0.9 * first[k] + 0.1 * g
                second[k] = 0.999 * second[k] + 0.001 * g**2
                rate = 0.01 * np.sqrt(1 - 0.999**step) / (1 - 0.9**step)
                weights[k] -= rate * first[k] / (np.sqrt(second[k]) + 1e-8)
    return model


def learn_quality(docs: DataFrame, labels: DataFrame, sample: int = 6000) -> AttentionModel | None:
    """Fit the model on at most ``sample`` labelled documents, chosen by a hash of their id.

    ``labels`` has ``doc_id`` and ``quality`` (0 or 1). Only passage features of
    the sample reach the driver. Returns None when no document is labelled.
    """
    chosen = (
        labels.where("quality IS NOT NULL AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.max("quality").alias("quality"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(sample)
    )

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            if batch.num_rows:
                x, bounds = passage_features(batch["text"])
                rows = [x[a:b].astype("<f4").tobytes() for a, b in zip(bounds, bounds[1:], strict=False)]
                yield pa.RecordBatch.from_pydict({"quality": batch["quality"].cast(pa.int32()), "bag": rows})

    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .select("quality", "text")
        .mapInArrow(features, "quality int, bag binary")
        .toArrow()
    )
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(b.as_py(), "<f4").reshape(-1, N_FEATURES) for b in rows["bag"]]
    return fit_attention(bags, rows["quality"].to_numpy().astype(float))


def score_quality(docs: DataFrame, model: AttentionModel | None) -> DataFrame:
    """``docs`` with ``score`` (0 to 1, higher: good quality likelier), from ``text`` alone.

    Null and empty texts are scored as one passage without words. Without a
    model every score is 1. A column ``score`` of ``docs`` is replaced.
    """

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in in_slices(batches):
            score = np.ones(batch.num_rows)
            if batch.num_rows and model:
                score = model.forward(*passage_features(batch["text"]))["score"]
            yield batch.append_column("score", pa.array(score))

    rest = docs.drop("score")
    return rest.mapInArrow(scored, T.StructType([*rest.schema, T.StructField("score", T.DoubleType())]))


def training_rows(labels: DataFrame) -> DataFrame:
    """Labels outside the quarter of ids that is held out."""
    return labels.where(~held_out())


def held_out():
    return F.crc32(F.col("doc_id").cast("string")) % 4 == 2


def judged_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Score and verdict per document, learned without the held-out quarter."""
    scored = score_quality(docs.select("doc_id", "text"), learn_quality(docs, training_rows(labels)))
    return scored.select(
        "doc_id",
        F.coalesce(held_out(), F.lit(False)).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
