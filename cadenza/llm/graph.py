"""Connected components of a graph given as an edge table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadenza.session import checkpoint_root


def component_labels(edges: DataFrame) -> DataFrame:
    """Label every node of ``edges`` (a, b) with the smallest node it can reach.

    Returns (node, label).  Each round takes the smallest label among a node's
    neighbours and then jumps to the label of that label, so long chains settle
    in few rounds.  Minima combine before the shuffle and joins split large
    keys, so a node with very many neighbours needs no task of its own.  Labels
    are checkpointed each round, which keeps the plan short.
    """
    checkpoint_root(edges.sparkSession)
    both = edges.select("a", "b").union(edges.select("b", "a")).where("a != b").distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("low"))
    labels = labels.select("node", F.least("node", "low").alias("label")).checkpoint()
    while True:
        near = both.join(labels, F.col("b") == F.col("node")).groupBy("a").agg(F.min("label").alias("near"))
        step = labels.join(near, F.col("node") == F.col("a")).select(
            "node", F.col("label").alias("old"), F.least("label", "near").alias("label")
        )
        parent = labels.select(F.col("node").alias("label"), F.col("label").alias("up"))
        new = (
            step.join(parent, "label", "left")
            .select("node", "old", F.least("label", F.coalesce("up", "label")).alias("label"))
            .checkpoint()
        )
        labels = new.select("node", "label")
        if new.where("label != old").isEmpty():
            return labels
