"""Connected components of an undirected graph given as an edge table.

Minimum-label propagation with pointer jumping: every node starts with the
smallest id among itself and its neighbours; each round a node takes the
smallest label among its neighbours and then the label of its label.  Labels
are always node ids of the same component, and the loop ends when no label
changes, so every node ends with the smallest id of its component.  Pointer
jumping shortens long chains, so the number of rounds grows with the
logarithm of the diameter rather than the diameter itself.

Each round's labels are checkpointed to the session's shared checkpoint
folder, which cuts the lineage and lets a lost executor's work be read back
instead of recomputed from the first round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cobuy.sources.store import use_shared_checkpoint_dir


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``node``, ``component`` (smallest node id of its component).

    Every node that appears in an edge gets a row.
    """
    use_shared_checkpoint_dir(edges.sparkSession)
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull()
    )
    adjacency = (
        pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        .distinct()
        .checkpoint()
    )
    labels = (
        adjacency.groupBy(F.col("a").alias("node"))
        .agg(F.least(F.col("a"), F.min("b")).alias("label"))
        .checkpoint()
    )
    while True:
        from_neighbours = (
            adjacency.join(labels.select(F.col("node").alias("a"), "label"), "a")
            .groupBy(F.col("b").alias("node"))
            .agg(F.min("label").alias("neighbour_label"))
        )
        propagated = labels.join(from_neighbours, "node", "left").select(
            "node", F.least("label", F.coalesce("neighbour_label", "label")).alias("label")
        )
        jumped = propagated.join(
            propagated.select(F.col("node").alias("label"), F.col("label").alias("label_of_label")),
            "label",
            "left",
        ).select("node", F.least("label", F.coalesce("label_of_label", "label")).alias("label"))
        updated = jumped.checkpoint()
        changed = (
            updated.join(labels.select("node", F.col("label").alias("previous")), "node")
            .where(F.col("label") != F.col("previous"))
            .limit(1)
            .count()
        )
        labels = updated
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))


def component_sizes(components: DataFrame) -> DataFrame:
    """Adds ``size``, the number of nodes in each node's component."""
    sizes = components.groupBy("component").agg(F.count("*").alias("size"))
    return components.join(sizes, "component").select("node", "component", "size")
