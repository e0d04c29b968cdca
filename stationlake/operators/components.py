"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.sources.tables import checkpoint_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` with the smallest node of its component.

    ``edges`` has the columns ``src`` and ``dst`` of one orderable type, in any
    direction, repeats and self-loops allowed; rows with a null end are
    ignored. Returns ``node`` and ``component``, one row per node; an empty
    edge table gives an empty result.

    Each round a node takes the smallest label among its own and its
    neighbours', then the label of that label (pointer jumping), so long
    chains need few rounds. Rounds go on until no label changes, and each is
    checkpointed to the session's shared folder, which keeps plans short and
    survives lost executors.
    """
    checkpoint_root(edges.sparkSession)
    ends = edges.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    both = ends.union(ends.select("dst", "src")).distinct().checkpoint()
    labels = both.groupBy(F.col("src").alias("node")).agg(
        F.least(F.col("node"), F.min("dst")).alias("component")
    ).checkpoint()
    while True:
        offers = (
            both.join(labels, F.col("dst") == F.col("node"))
            .groupBy("src")
            .agg(F.min("component").alias("offer"))
        )
        nearer = labels.join(offers, F.col("node") == F.col("src")).select(
            "node", F.col("component").alias("old"), F.least("component", "offer").alias("near")
        )
        # The label is itself a node; its own label is at least as small.
        heads = labels.select(F.col("node").alias("head"), F.col("component").alias("beyond"))
        moved = (
            nearer.join(heads, F.col("near") == F.col("head"))
            .select("node", F.least("near", "beyond").alias("component"), "old")
            .checkpoint()
        )
        labels = moved.select("node", "component")
        if moved.where(F.col("component") != F.col("old")).isEmpty():
            return labels
