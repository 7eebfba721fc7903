"""Connected components of a graph given as a DataFrame of edges.

The edges are rewritten by two alternating steps until nothing changes. The "large star" step links
every larger neighbour of a node to the smallest node it can see, the "small star" step does the
same for the smaller neighbours. Both keep the components as they are, and what is left at the end
is one star per component around its smallest node. The number of steps grows with the logarithm of
the size, also for long chains. Both steps are a partially aggregated ``min`` and a join, so a node
with very many neighbours costs no single task, and each result is checkpointed to the shared folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rosterflow.session import checkpoint_root


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("dst", "src")).toDF("node", "near")
    least = both.groupBy("node").agg(F.min("near").alias("least"))
    return (both.where("near > node").join(least, "node")
            .select(F.col("near").alias("src"), F.least("node", "least").alias("dst")).distinct())


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("near"))
    least = down.groupBy("node").agg(F.min("near").alias("least"))
    return (down.join(least, "node")
            .select(F.when(F.col("near") == F.col("least"), F.col("node")).otherwise(F.col("near")).alias("src"),
                    F.col("least").alias("dst")).distinct())


def star_components(edges: DataFrame) -> DataFrame:
    """``edges`` has two columns of one orderable type. Returns (node, root) for every node that has
    a neighbour: ``root`` is the smallest node of its component. Nulls and loops are ignored."""
    checkpoint_root(edges.sparkSession)
    a, b = edges.columns
    edges = edges.select(F.col(a).alias("src"), F.col(b).alias("dst")).where("src <> dst").distinct()
    edges = edges.checkpoint(eager=True)
    seen = None
    while True:
        edges = _small_star(_large_star(edges)).checkpoint(eager=True)
        now = tuple(edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first())
        if now == seen:
            break
        seen = now
    return (edges.select(F.col("src").alias("node"), F.col("dst").alias("root"))
            .union(edges.select("dst", "dst").distinct()))
