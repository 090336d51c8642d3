"""Connected components of a bipartite graph, as iterated DataFrame joins.

Nodes are *left* keys (e-mails) and *right* keys (device serials); every
edge links one of each. Each left node's label starts as itself. A round

1. gives every right node the smallest label among its left neighbours, and
   every left node the smallest label among its right neighbours;
2. also gives that label to the node which the left node's old label names,
   so whole trees of labels are hooked onto smaller ones, not single nodes;
3. follows every label one step, to its own label.

Labels only decrease and always name a left node of the same component, so
at the fixed point each left node is labelled with the smallest left node
of its component. The number of rounds grows with the logarithm of a
chain's length. Rounds repeat until no label changes; each round's labels
are checkpointed to the reliable checkpoint folder, cutting the lineage.
Every label lookup goes through the skew-aware join, since all nodes of a
big component share one label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from consentlake.operators.joins import keyed_join
from consentlake.session import ensure_checkpoint_dir


def _reliable(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def _smallest_neighbour(edges: DataFrame, labels: DataFrame, source: str, target: str, **join_options) -> DataFrame:
    """The smallest label among each ``target`` node's ``source`` neighbours."""
    named = labels.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
    return (
        keyed_join(edges, named, [F.col(source)], [F.col("_node")], "inner", **join_options)
        .groupBy(F.col(target).alias("node"))
        .agg(F.min("_label").alias("label"))
    )


def bipartite_components(edges: DataFrame, **join_options) -> tuple[DataFrame, DataFrame]:
    """Label every node with the smallest left node of its component.

    ``edges`` has columns ``left`` and ``right`` (no NULLs). Returns
    ``(left_labels, right_labels)`` with columns ``(node, label)``.
    """
    edges = _reliable(edges.select("left", "right").distinct())
    labels = _reliable(edges.select(F.col("left").alias("node")).distinct().withColumn("label", F.col("node")))
    while True:
        right_labels = _smallest_neighbour(edges, labels, "left", "right", **join_options)
        spread = _smallest_neighbour(edges, right_labels, "right", "left", **join_options)
        moved = _reliable(spread.join(labels.withColumnRenamed("label", "old"), "node"))
        hooks = moved.groupBy(F.col("old").alias("node")).agg(F.min("label").alias("hook"))
        hooked = _reliable(
            moved.join(hooks, "node", "left").select("node", "old", F.least("label", "hook").alias("label"))
        )
        parents = hooked.select(F.col("node").alias("_node"), F.col("label").alias("_label"))
        jumped = _reliable(
            keyed_join(hooked, parents, [F.col("label")], [F.col("_node")], "inner", **join_options).select(
                "node", "old", F.col("_label").alias("label")
            )
        )
        labels = jumped.select("node", "label")
        if jumped.where("label != old").isEmpty():
            return labels, _smallest_neighbour(edges, labels, "left", "right", **join_options)


def component_sizes(left_labels: DataFrame, right_labels: DataFrame, **join_options) -> DataFrame:
    """Per left node: its label and the numbers of left and right nodes sharing it."""
    lefts = left_labels.groupBy("label").agg(F.count(F.lit(1)).cast("long").alias("left_nodes"))
    rights = right_labels.groupBy(F.col("label").alias("_rl")).agg(F.count(F.lit(1)).cast("long").alias("right_nodes"))
    sizes = lefts.join(rights, lefts["label"] == rights["_rl"], "left").select(
        F.col("label").alias("_label"), "left_nodes", F.coalesce("right_nodes", F.lit(0).cast("long")).alias("right_nodes")
    )
    return keyed_join(left_labels, sizes, [F.col("label")], [F.col("_label")], "inner", **join_options).select(
        "node", "label", "left_nodes", "right_nodes"
    )
