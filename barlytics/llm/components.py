"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlytics.llm.text import saved


def settled(edges: DataFrame) -> bool:
    """Whether every node has at most one smaller neighbour, and none that has one is itself a smaller one."""
    roles = edges.select("a", F.lit(1).alias("up"), F.lit(0).alias("down")).union(edges.select("b", F.lit(0), F.lit(1)))
    counts = roles.groupBy("a").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up > 1 or (up = 1 and down = 1)").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of ``edges`` (a, b) with the smallest node they can reach.

    Nodes that reach no smaller one have no row. The result can stand for its edges when
    more are added later, and then little is left to do.

    Each round joins every node to the smallest neighbour of its neighbourhood, first
    for the larger neighbours and then for the smaller ones, until all edges lead there.
    The number of rounds grows with the logarithm of the longest path. Only minima are
    taken per node, so a node with very many edges is no problem. Loops and repeated
    edges are allowed; no edges give an empty table.
    """
    edges = edges.toDF("a", "b")
    edges = saved(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct())
    while not settled(edges):
        both = edges.union(edges.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
        edges = saved(smaller.where("a > b").distinct())
    return edges.toDF("node", "component")
