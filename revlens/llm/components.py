"""Connected components of an edge table that no single task could hold."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.llm.scratch import written


def connected_components(edges: DataFrame) -> DataFrame:
    """Map every node of ``edges`` (columns ``a``, ``b``; longs) to its component's smallest node.

    Edges are rewired towards the smallest neighbour of each node, first from
    its larger neighbours and then from its smaller ones, until they form one
    star per component.  A hub costs no more than its edges: the minimum is a
    partial aggregate and the join back can be split by adaptive execution.

    Returns ``node``, ``root``; nodes without an edge to another node, and
    edges with a null end, do not appear.  An empty table gives an empty table.
    """
    stars = written(_down(edges), "edges")
    before, now = None, _fingerprint(stars)
    while now != before:
        stars = written(_down(_small_star(_down(_large_star(stars)))), "edges")
        before, now = now, _fingerprint(stars)
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _down(edges: DataFrame) -> DataFrame:
    """Each edge once, from its larger to its smaller node."""
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect the larger neighbours of each node to its smallest neighbour or itself."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    # Larger neighbours of b are the a of its edges; b's own smallest neighbour is in `smallest`.
    low_of_b = smallest.select(F.col("a").alias("b"), "low")
    return edges.join(low_of_b, "b", "left").select("a", F.coalesce("low", "b").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("low"))
    rewired = edges.join(smallest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return rewired.union(smallest.select("a", F.col("low").alias("b")))
