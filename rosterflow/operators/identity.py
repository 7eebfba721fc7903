"""Groups of characters linked through shared names.

Nodes are characters (``source_id``, ``id``) and every name key links the characters that bear it.
Each character is linked to the smallest character with the same key, which keeps the groups and
needs one edge per character and key. ``star_components`` finds the groups.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.operators.components import star_components


def connected_components(edges: DataFrame, node_cols: list[str], key_col: str) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``edges`` has the node columns and ``key_col``. Output: node columns, ``rep`` (a struct of the
    smallest node's columns) and ``size`` (nodes in the component).
    """
    edges = edges.select(F.struct(*[F.col(c) for c in node_cols]).alias("node"), key_col).distinct()
    hubs = edges.groupBy(key_col).agg(F.min("node").alias("hub"))
    roots = star_components(edges.join(hubs, key_col).select("node", "hub"))
    labels = (edges.select("node").distinct().join(roots, "node", "left")
              .select("node", F.coalesce("root", "node").alias("label")))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return (labels.join(sizes, "label")
            .select(*[F.col(f"node.{c}").alias(c) for c in node_cols], F.col("label").alias("rep"), "size"))
