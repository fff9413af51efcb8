"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rentwise.llm.frames import saved


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every node of ``links(a, b)``.

    Each round turns every node's links into links to its smallest neighbour, first for the larger
    neighbours and then for the smaller ones, until only stars around the smallest nodes are left.
    The number of rounds grows with the logarithm of the graph's size.  Neighbours are compared by
    aggregates and joins, so a node with many links is never gathered in one place.  Links from a
    node to itself keep that node in the result; rows with a null end are ignored.
    """
    both = links.where("a IS NOT NULL AND b IS NOT NULL")
    nodes = both.select(F.explode(F.array("a", "b")).alias("node")).distinct()
    edges = saved(_downward(both), "links")
    state = _fingerprint(edges)
    while state[0]:
        every = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = every.groupBy("a").agg(F.min("b").alias("least")).select("a", F.least("a", "least").alias("least"))
        larger = every.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = _downward(larger)
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = saved(_downward(smaller.unionByName(least.select("a", F.col("least").alias("b")))), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            break
    return nodes.join(edges.select(F.col("a").alias("node"), F.col("b").alias("root")), "node", "left").select(
        "node", F.coalesce("root", "node").alias("root")
    )


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger to its smaller end."""
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    """Two numbers that change when the set of links does."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
