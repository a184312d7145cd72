"""Connected components via iterative graph contraction, implemented with joins and aggregations."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least

from tickerloom.llm.staging import Stage, staged


def connected_components(edges_df: DataFrame, stage: Stage = staged) -> DataFrame:
    """Return ``node, label`` rows for edges ``a, b``. Each component's smallest node is its label and has no row.

    Each iteration merges every node into its smallest neighbour. With randomly ordered node IDs, such as hashes,
    the iteration count is logarithmic even for long chains. No component is ever collected on a single machine.
    """
    merge_history = []
    while not (edges_df := stage(_canonicalize_edges(edges_df), "links")).isEmpty():
        merges_df = edges_df.groupBy(col("a").alias("node")).agg(
            F.min("b").alias("label")
        )
        merge_history.append(stage(merges_df, "merges"))
        edges_df = relabel_nodes(
            relabel_nodes(edges_df, "a", merge_history[-1]), "b", merge_history[-1]
        )
    labels_df = merge_history.pop() if merge_history else edges_df.toDF("node", "label")
    for merges_df in reversed(merge_history):
        later_labels_df = labels_df.join(merges_df, "node", "left_anti")
        labels_df = stage(
            relabel_nodes(merges_df, "label", labels_df).unionByName(later_labels_df),
            "labels",
        )
    return labels_df


def relabel_nodes(df: DataFrame, column: str, labels_df: DataFrame) -> DataFrame:
    """Replace the node IDs in ``column`` with their labels, leaving nodes without a label unchanged."""
    joined_df = df.join(
        labels_df.select(col("node").alias(column), col("label").alias("new_label")),
        column,
        "left",
    )
    return joined_df.withColumn(column, coalesce("new_label", column)).select(
        df.columns
    )


def _canonicalize_edges(edges_df: DataFrame) -> DataFrame:
    """Drop self-loops, orient each edge from its larger node to its smaller one, and deduplicate."""
    endpoints = greatest("a", "b").alias("a"), least("a", "b").alias("b")
    return edges_df.filter(col("a") != col("b")).select(*endpoints).distinct()
