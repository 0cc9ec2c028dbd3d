"""Connected components of a graph of links, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentgrid.llm.storage import cut_lineage, release, release_shuffles


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
    return both.join(least, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("least")).select(F.col("b").alias("a"), F.col("least").alias("b"))
    return moved.unionByName(least.withColumnRenamed("least", "b")).distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node with a link; a component is named by its smallest node.

    `links` has the long columns a and b.  Each round points nodes at the smallest neighbour of their
    neighbours, so the rounds grow with the logarithm of the number of nodes, not with the length of chains.
    Rounds end when a round changes nothing.  No links give an empty table.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges, before = cut_lineage(ordered.where(F.col("a") != F.col("b")).distinct()), None
    while True:
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("b", "a").cast("decimal(38)"))).first()
        if state == before or not state[0]:
            break
        before, old = state, edges
        edges = cut_lineage(_small_star(_large_star(old)))
        release(old)
        release_shuffles(links.sparkSession)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
