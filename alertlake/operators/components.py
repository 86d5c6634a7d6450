"""Connected components of an undirected graph held as DataFrames.

Alternating stars: every edge points from a node to a smaller one. The large
star moves each node's larger neighbours to the smallest node it knows; the
small star moves its smaller neighbours there. Both keep the components as
they are, and the edges shrink to one star per component, centred on its
smallest node, in a number of rounds that grows with the square of the
logarithm of the graph's size at worst. Long chains need about as many rounds
as dense groups do.

A round is two joins on the smallest neighbour of a node, found by a grouped
``min`` that is partially aggregated, so a centre with a huge degree is cheap.
Each round ends by storing the edges in the shared folder, which cuts the
lineage and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertlake.session import materialize


def _stars(edges: DataFrame) -> DataFrame:
    """One large and one small star over ``(a, b)`` edges with ``a > b``."""
    ends = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = ends.groupBy(F.col("a").alias("b")).agg(F.min("b").alias("_low"))
    large = edges.join(lowest, "b").select("a", F.least("b", "_low").alias("b")).distinct()
    centre = large.groupBy("a").agg(F.min("b").alias("_low"))
    moved = large.join(centre, "a").select(F.col("b").alias("a"), F.col("_low").alias("b"))
    return moved.where("a != b").unionByName(centre.select("a", F.col("_low").alias("b"))).distinct()


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node; ``component`` is the smallest
    node of its component in the column type's order.

    ``nodes`` has a column ``node``; ``edges`` has ``src`` and ``dst`` and
    is read as undirected. Edge ends must appear among the nodes."""
    src, dst = F.col("src"), F.col("dst")
    stars = materialize(
        edges.where(src != dst).select(F.greatest(src, dst).alias("a"), F.least(src, dst).alias("b")).distinct(), "cc-edges"
    )
    state = None
    while True:
        seen = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if seen == state:
            break
        state = seen
        if seen[0]:
            stars = materialize(_stars(stars), "cc-edges")
    return (
        nodes.select("node").distinct()
        .join(stars.select(F.col("a").alias("node"), F.col("b").alias("component")), "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
