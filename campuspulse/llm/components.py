"""Connected components of an edge table, by joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from campuspulse.llm.storage import materialise


def _smallest_neighbour(edges: DataFrame) -> DataFrame:
    return edges.groupBy("u").agg(F.min("v").alias("low"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every larger neighbour of each node to the node's smallest neighbour, or to the node if it is smaller."""
    both = edges.union(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = _smallest_neighbour(both).select("u", F.least("u", "low").alias("low"))
    return both.filter("v > u").join(low, "u").select(F.col("v").alias("u"), F.col("low").alias("v")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them. Every row has u > v."""
    low = _smallest_neighbour(edges)
    moved = edges.join(low, "u").filter("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.union(low.select("u", F.col("low").alias("v"))).distinct()


def connected_components(pairs: DataFrame) -> DataFrame:
    """(node, component) for every value in the two columns of ``pairs``; a component is named by its smallest node.

    Alternates the two star steps until nothing changes; the number of rounds grows with the logarithm of the longest
    path. Each round is written to the shared folder, so a lost executor repeats one round at most. Pairs of equal
    values and repeated pairs have no effect; an empty table gives an empty table.
    """
    a, b = (F.col(c) for c in pairs.columns)
    edges = pairs.filter(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    edges = materialise(edges, "components")
    summary = None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == summary or not state[0]:
            break
        summary = state
        edges = materialise(_small_star(_large_star(edges)), "components")
    roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots)
