"""Near-equal embeddings, found by comparing all vectors of a label.

Vectors are dealt to shards of bounded size, and every pair of shards is
compared in full with matrix products, one block of rows at a time, so no link
is missed. A graph index that looks at a part of each shard takes longer at
this shard size and finds fewer links. Links are counted and joined to
components where they are found; they are never stored one by one.
"""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.components import connected_components
from stationlake.sources.tables import checkpoint_root

_BATCH = 256


def _unit(vectors: np.ndarray) -> np.ndarray:
    """Unit vectors in double precision."""
    wide = vectors.astype(np.float64)
    wide /= np.abs(wide).max(axis=1, keepdims=True)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _pack_shard(table: pa.Table) -> pa.Table:
    """One row holding a shard's vectors."""
    vectors = table["vector"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
    out = io.BytesIO()
    np.savez(out, vectors=vectors, ids=table["class"].to_numpy(), copies=table["copies"].to_numpy())
    return pa.table({"label": table["label"][:1], "shard": table["shard"][:1], "vectors": pa.array([out.getvalue()], pa.binary())})


def _local_roots(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest node of each node's component."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        for side in (a, b):
            np.minimum.at(new, side, low)
            np.minimum.at(new, root[side], low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _linked_rows(batches: Iterator[pa.RecordBatch], least: float) -> Iterator[pa.RecordBatch]:
    """Compare one shard's vectors with another's: links per vector, and what joins their components."""
    for batch in batches:
        for own, other in zip(batch["own"], batch["other"], strict=True):
            a, b = (dict(np.load(io.BytesIO(x.as_py()))) for x in (own, other))
            same = own == other
            unit_a, unit_b = _unit(a["vectors"]), _unit(b["vectors"])
            ids = a["ids"] if same else np.concatenate([a["ids"], b["ids"]])
            links, root = np.zeros(len(ids)), np.arange(len(ids))
            for part in np.array_split(np.arange(len(unit_a)), len(unit_a) // _BATCH + 1):
                near = unit_a[part] @ unit_b.T >= least
                if same:
                    near[np.arange(len(part)), part] = False
                q, k = np.nonzero(near)
                links[part] += np.bincount(q, b["copies"][k], len(part))
                q = part[q]
                if not same:
                    k += len(unit_a)
                    links += np.bincount(k, a["copies"][q], len(ids))
                apart = root[q] != root[k]
                root = _local_roots(len(ids), root[q[apart]], root[k[apart]])[root]
            has = np.flatnonzero(links)
            yield pa.RecordBatch.from_pydict({"src": ids[has], "dst": ids[root[has]], "n": links[has].astype(np.int64)})


def near_vectors(embeddings: DataFrame, least: float = 0.93, shard_size: int = 8192) -> DataFrame:
    """Links of ``embeddings`` (``vec_id``, ``embedding``, ``label``) with cosine of ``least`` or more.

    Vectors are compared when their labels are equal and not null. Returns per
    row ``vec_id``; ``n_links``, how many other rows it is linked with;
    ``component_id``, the smallest ``vec_id`` reachable by links; and ``kept``,
    whether that is its own. A vector that is null, zero, or holds a null or
    non-finite component links with nothing, nor do vectors of different
    lengths. Equal vectors are compared once.
    """
    checkpoint_root(embeddings.sparkSession)
    fine = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("label").isNotNull() & fine & F.exists("embedding", lambda x: x != 0)
    rows = embeddings.select("vec_id", "label", F.when(usable, F.col("embedding")).alias("vector"))
    classes = (
        rows.where("vector IS NOT NULL")
        .groupBy("label", "vector")
        .agg(F.count(F.lit(1)).alias("copies"), F.min("vec_id").alias("vec_id"))
        .withColumn("class", F.monotonically_increasing_id())
        .withColumn("size", F.size("vector"))
        .checkpoint()
    )
    shards = classes.groupBy("label", "size").agg(F.ceil(F.count(F.lit(1)) / shard_size).alias("shards"))
    dealt = classes.join(shards, ["label", "size"]).select(
        F.struct("label", "size").alias("label"), F.pmod(F.xxhash64("class"), "shards").alias("shard"), "class", "copies", "vector"
    )
    label_type = dealt.schema["label"].dataType.simpleString()
    packed = dealt.groupBy("label", "shard").applyInArrow(
        lambda t: _pack_shard(t), f"label {label_type}, shard bigint, vectors binary"
    ).checkpoint()
    a, b = packed.alias("a"), packed.alias("b")
    links = (
        a.join(b, (F.col("a.label") == F.col("b.label")) & (F.col("a.shard") <= F.col("b.shard")))
        .select(F.col("a.vectors").alias("own"), F.col("b.vectors").alias("other"))
        .repartition(int(embeddings.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        .mapInArrow(lambda batches: _linked_rows(batches, least), "src bigint, dst bigint, n bigint")
        .checkpoint()
    )
    groups = connected_components(links)
    counts = links.groupBy(F.col("src").alias("class")).agg(F.sum("n").alias("n"))
    known = (
        classes.join(counts, "class", "left")
        .join(groups, F.col("class") == F.col("node"), "left")
        .select("label", "vector", "vec_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                F.coalesce("component", "class").alias("component"))
    )
    least_ids = known.groupBy("component").agg(F.min("vec_id").alias("component_id"))
    by_vector = known.drop("vec_id").join(least_ids, "component")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(by_vector, ["label", "vector"], "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )
