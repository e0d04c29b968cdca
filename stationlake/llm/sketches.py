"""Near-duplicate documents by SetSketch registers.

A document is the set of its distinct five-word shingles. Register ``i`` of
its sketch holds the smallest of the shingles' exponentially distributed
hashes on a logarithmic scale, cut to a fixed range: sketches of parts merge
by taking the larger register, and the share of equal registers follows the
Jaccard similarity.

Documents that agree on a whole band of registers are candidates. The joint
likelihood of all registers screens them, and the full shingle sets confirm
them. Candidates are formed with one leader per band value first; only
documents that stay in different groups are compared further, so a large group
of copies costs a few comparisons per document instead of all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.llm.words import in_slices, mix, split_words
from stationlake.operators.components import connected_components
from stationlake.sources.tables import checkpoint_root


@dataclass(frozen=True)
class Sketching:
    """Shape of the sketches: bands of registers, and the registers' scale.

    A register is ``1 - log_base(x)`` of its smallest hash ``x`` (exponential
    with rate ``rate``), rounded down and cut to 0 .. 65535.
    """

    words: int = 5
    bands: int = 32
    band_registers: int = 4
    base: float = 1.001
    rate: float = 20.0

    @property
    def registers(self) -> int:
        return self.bands * self.band_registers


def shingle_sets(texts: pa.ChunkedArray, size: int) -> Iterator[np.ndarray]:
    """Each text's distinct shingle hashes, ascending.

    A text of fewer than ``size`` words is one shingle; one without words has none.
    """
    words = split_words(texts, fold_case=True)
    hashes, first = words.windows(size)
    at = np.searchsorted(first, words.bounds)
    for i in range(len(words.bounds) - 1):
        low, high = words.bounds[i], words.bounds[i + 1]
        if at[i] < at[i + 1]:
            yield np.unique(hashes[at[i] : at[i + 1]])
        elif low < high:
            places = np.arange(1, high - low + 1, dtype=np.uint64)
            yield mix(words.hashes[low:high] + places).sum(keepdims=True)
        else:
            yield np.zeros(0, np.uint64)


def sketch(shingles: np.ndarray, how: Sketching) -> np.ndarray:
    """SetSketch registers of a set of 64-bit hashes."""
    seeds = np.random.default_rng(10).integers(1, 2**63, how.registers, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    least = np.full(how.registers, np.iinfo(np.uint64).max)
    for part in np.array_split(shingles, len(shingles) // 4096 + 1):
        # The smallest hash gives the smallest exponential value, so only it is transformed.
        least = np.minimum(least, ((part ^ (part >> np.uint64(29))) * seeds[:, None]).min(axis=1))
    exponential = -np.log1p(-(least.astype(np.float64) + 0.5) / 2.0**64) / how.rate
    level = np.floor(1 - np.log(np.maximum(exponential, 1e-300)) / np.log(how.base))
    return np.clip(level, 0, 65535).astype("<u2")


def _sketch_rows(batches: Iterator[pa.RecordBatch], how: Sketching) -> Iterator[pa.RecordBatch]:
    for batch in in_slices(batches):
        sets = list(shingle_sets(pa.chunked_array([batch["text"]]), how.words))
        keys = [_set_key(s) if len(s) else None for s in sets]
        yield pa.RecordBatch.from_pydict(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "set_id": pa.array(keys, pa.binary()),
                "n_shingles": pa.array([len(s) for s in sets], pa.int64()),
                "registers": pa.array([sketch(s, how).tobytes() if len(s) else None for s in sets], pa.binary()),
            }
        )


def _set_key(shingles: np.ndarray) -> bytes:
    return np.array([np.bitwise_xor.reduce(mix(shingles)), shingles.sum(dtype=np.uint64)], "<u8").tobytes()


def _set_rows(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """Shingle sets of the texts that are their class's own (rows may share a ``doc_id``)."""
    for batch in in_slices(batches):
        found = list(shingle_sets(pa.chunked_array([batch["text"]]), words))
        own = [len(s) > 0 and _set_key(s) == k.as_py() for s, k in zip(found, batch["set_id"], strict=True)]
        batch = batch.filter(pa.array(own, pa.bool_()))
        sets = [s.view(np.int64) for s, keep in zip(found, own, strict=True) if keep]
        ends = np.cumsum([0, *map(len, sets)])
        values = np.concatenate([np.zeros(0, np.int64), *sets])
        shingles = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values))
        yield pa.RecordBatch.from_pydict({"class": batch["class"], "shingles": shingles})


def joint_similarity(n_a: np.ndarray, n_b: np.ndarray, a: np.ndarray, b: np.ndarray, base: float) -> np.ndarray:
    """Most likely Jaccard similarity of two sets from their sizes and registers.

    ``a`` and ``b`` hold one row of registers per pair. How many registers of
    the first are larger, and how many of the second, follow known
    probabilities for each similarity; the likeliest similarity on a grid wins.
    """
    more, less = (a > b).sum(axis=1)[:, None], (a < b).sum(axis=1)[:, None]
    same = a.shape[1] - more - less
    u = (n_a / (n_a + n_b))[:, None]
    most = np.minimum(u, 1 - u) / np.maximum(u, 1 - u)
    j = np.linspace(0, 1, 201)[None, :] * most

    def p(x: np.ndarray) -> np.ndarray:
        return -np.log1p(-np.clip(x, 0, 1) * (base - 1) / base) / np.log(base)

    larger, smaller = p(u - (1 - u) * j), p(1 - u - u * j)
    equal = np.maximum(1 - larger - smaller, 1e-12)
    odds = more * np.log(np.maximum(larger, 1e-12)) + less * np.log(np.maximum(smaller, 1e-12)) + same * np.log(equal)
    return np.take_along_axis(j, odds.argmax(axis=1)[:, None], axis=1)[:, 0]


def _screen(batches: Iterator[pa.RecordBatch], base: float, least: float) -> Iterator[pa.RecordBatch]:
    """Pairs whose registers make a similarity of at least ``least`` likely."""
    for batch in batches:
        if batch.num_rows:
            a, b = (
                np.stack([np.frombuffer(x.as_py(), "<u2") for x in batch[c]]).astype(np.int32)
                for c in ("registers_a", "registers_b")
            )
            sizes = [batch[c].to_numpy().astype(float) for c in ("n_a", "n_b")]
            keep = joint_similarity(*sizes, a, b, base) >= least
            yield batch.select(["a", "b"]).filter(pa.array(keep))


def near_duplicates(
    docs: DataFrame, similarity: float = 0.75, how: Sketching = Sketching(), margin: float = 0.2, with_hash: bool = False
) -> DataFrame:
    """Group ``docs`` (``doc_id`` bigint, ``text``) by links of near-equal shingle sets.

    Two documents are linked when the Jaccard similarity of their shingle sets,
    with A-Z read as a-z, is at least ``similarity``; groups are the connected
    components. Returns per row ``doc_id``, ``n_shingles``, ``component_id``
    (the smallest ``doc_id`` of its group) and ``kept`` (it is that document).
    Null texts and texts without words have no shingles and form groups of
    their own; rows that repeat a ``doc_id`` are judged by their own texts, and
    ``with_hash`` adds ``text_hash`` (``xxhash64`` of the text) to tell them apart.

    With the default 32 bands of 4 registers a pair at the threshold shares no
    band with a probability of 5 in a million. Pairs whose likeliest similarity
    is over ``margin`` below the threshold are not confirmed on full sets.
    """
    spark = docs.sparkSession
    checkpoint_root(spark)
    # Finds a text again. Rows without an id go by their text, each text once.
    text_hash = F.xxhash64("text").alias("text_hash")
    row_key = F.coalesce("doc_id", text_hash).alias("row_key")
    sketched = (
        docs.select("doc_id", text_hash, "text")
        .mapInArrow(
            lambda rows: _sketch_rows(rows, how),
            "doc_id bigint, text_hash bigint, set_id binary, n_shingles bigint, registers binary",
        )
        .checkpoint()
    )
    # Equal sets are one class from here on; the checkpoint fixes the class numbers.
    classes = (
        sketched.where("set_id IS NOT NULL")
        .withColumn("row_key", F.coalesce("doc_id", "text_hash"))
        .groupBy("set_id")
        .agg(F.min(F.struct(F.isnull("doc_id").alias("no_id"), "doc_id", "row_key", "n_shingles", "registers")).alias("own"))
        .select(F.monotonically_increasing_id().alias("class"), "set_id", "own.*")
        .drop("no_id")
        .checkpoint()
    )
    members = _band_members(classes, how)
    with_id, without = docs.where("doc_id IS NOT NULL"), docs.where("doc_id IS NULL")
    sets = (
        with_id.select(row_key, "text")
        .union(without.select(row_key, "text").distinct())
        .join(members.select("class").distinct().join(classes, "class").select("class", "row_key", "set_id"), "row_key")
        .select("class", "set_id", "text")
        .mapInArrow(lambda rows: _set_rows(rows, how.words), "class bigint, shingles array<bigint>")
        .checkpoint()
    )

    def confirmed(pairs: DataFrame) -> DataFrame:
        likely = pairs
        for s in ("a", "b"):
            own = classes.select(
                F.col("class").alias(s), F.col("n_shingles").alias(f"n_{s}"), F.col("registers").alias(f"registers_{s}")
            )
            likely = likely.join(own, s)
        full = likely.select("a", "b", "n_a", "n_b", "registers_a", "registers_b").mapInArrow(
            lambda rows: _screen(rows, how.base, similarity - margin), "a bigint, b bigint"
        )
        for s in ("a", "b"):
            full = full.join(sets.select(F.col("class").alias(s), F.col("shingles").alias(f"set_{s}")), s)
        shared = F.size(F.array_intersect("set_a", "set_b"))
        union = F.size("set_a") + F.size("set_b") - shared
        return full.where(shared >= F.lit(similarity) * union).select(F.col("a").alias("src"), F.col("b").alias("dst"))

    led = members.where("class <> leader")
    best = led.groupBy(F.col("class").alias("a")).agg(F.max(F.struct("weight", "leader")).alias("best"))
    links = confirmed(best.select("a", F.col("best.leader").alias("b"))).checkpoint()
    groups = connected_components(links)
    links = links.union(confirmed(_across(members, groups, sets, similarity))).checkpoint()
    labelled = _labelled(sketched, classes, connected_components(links))
    return labelled if with_hash else labelled.drop("text_hash")


def _band_members(classes: DataFrame, how: Sketching) -> DataFrame:
    """Classes that share a band value with others, and the value's leader.

    The leader is the class that shares its band values with the most others: in
    a group of edited copies, the one closest to what was copied.
    """
    width = 2 * how.band_registers
    keys = [F.xxhash64(F.lit(i), F.substring("registers", i * width + 1, width)) for i in range(how.bands)]
    banded = classes.select("class", F.explode(F.array(*keys)).alias("band_key"))
    shared = banded.groupBy("band_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    members = banded.join(shared, "band_key").checkpoint()
    weights = members.groupBy("class").agg(F.sum("n").alias("weight"))
    weighted = members.join(weights, "class").select("band_key", "class", "weight")
    leaders = weighted.groupBy("band_key").agg(F.max(F.struct("weight", "class")).alias("top"))
    return (
        members.join(leaders, "band_key")
        .select("band_key", "class", F.col("top.class").alias("leader"), F.col("top.weight").alias("weight"))
        .checkpoint()
    )


def _across(members: DataFrame, groups: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Pairs of different groups that could still be linked.

    Of a class that shares a band value with another group, only its rarest
    shingles are compared: two similar sets have one of these in common, and
    what is left after it bounds their overlap. Heavily edited copies of one
    text differ in exactly these shingles, so they are told apart without
    comparing them to each other.
    """
    grouped = members.join(groups, F.col("class") == F.col("node"), "left").select(
        F.col("band_key").alias("key"), "class", F.coalesce("component", "class").alias("component")
    )

    def mixed(rows: DataFrame) -> DataFrame:
        """Rows of keys that more than one group has."""
        spread = rows.groupBy("key").agg(F.min("component").alias("low"), F.max("component").alias("high"))
        return rows.join(spread.where("low <> high").select("key"), "key")

    compared = mixed(grouped).select("class", "component").distinct().checkpoint()
    held = sets.join(compared, "class").select("class", "component", F.explode("shingles").alias("key"))
    counts = held.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    size = F.size("shingles")
    # Shingles that no other compared class has come first in the order and match nothing.
    ranked = (
        held.join(counts, "key")
        .groupBy("class", "component")
        .agg(F.sort_array(F.collect_list(F.struct("n", "key"))).alias("common"))
        .join(sets.select("class", size.alias("size")).distinct(), "class")
    )
    needed = F.ceil(F.lit(similarity) * F.col("size"))
    rarest = F.slice("common", F.lit(1), F.greatest(F.size("common") - needed + 1, F.lit(0)).cast("int"))
    rows = (
        ranked.select("class", "component", "size", F.size("common").alias("shared"), F.posexplode(rarest).alias("at", "entry"))
        .select(F.col("entry.key").alias("key"), "class", "component", "size", (F.col("shared") - F.col("at")).alias("left"))
        .checkpoint()
    )

    def enough(overlap: Column, sizes: Column) -> Column:
        return (1 + similarity) * overlap >= similarity * sizes - 1e-6

    least = rows.groupBy("key").agg(F.min("size").alias("least"))
    possible = rows.join(least, "key").where(enough(F.col("left"), F.col("size") + F.col("least")))
    rows = mixed(possible.drop("least")).checkpoint()
    a, b = rows.alias("a"), rows.alias("b")
    return (
        a.join(
            b,
            (F.col("a.key") == F.col("b.key"))
            & (F.col("a.class") < F.col("b.class"))
            & (F.col("a.component") != F.col("b.component"))
            & enough(F.least("a.left", "b.left"), F.col("a.size") + F.col("b.size")),
        )
        .select(F.col("a.class").alias("a"), F.col("b.class").alias("b"))
        .distinct()
    )


def _labelled(sketched: DataFrame, classes: DataFrame, groups: DataFrame) -> DataFrame:
    grouped = classes.join(groups, F.col("class") == F.col("node"), "left").select(
        "set_id", "doc_id", F.coalesce("component", "class").alias("component")
    )
    least = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    by_class = grouped.join(least, "component").select("set_id", "component_id")
    component = F.coalesce("component_id", "doc_id")
    return (
        sketched.select("doc_id", "text_hash", "set_id", "n_shingles")
        .join(by_class, "set_id", "left")
        .select("doc_id", "n_shingles", component.alias("component_id"), (F.col("doc_id") == component).alias("kept"), "text_hash")
    )
