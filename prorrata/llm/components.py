"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prorrata.session import store


def connected_components(links: DataFrame) -> DataFrame:
    """Find the smallest node that every linked node can reach.

    `links` has the columns `a` and `b`, in any direction, with repeats, loops and nulls
    allowed (a link with a null end is no link). Returns `node` and `component` for every node
    that reaches a smaller one; any other node is its own component.

    Each pass hangs a node's larger neighbours on its smallest one, then does the same
    seen from below, so that every component shrinks to a star around its smallest node
    in a number of passes that grows with the logarithm of its size. Neighbours are never
    gathered in one place: a pass is made of minima and joins.
    """
    edges = store(links.where("a != b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to"))
                  .distinct(), "links")
    state = _fingerprint(edges)
    while True:
        edges = store(_hang_below(_hang_above(edges)), "links")
        before, state = state, _fingerprint(edges)
        if state == before:
            return edges.select("node", F.col("to").alias("component"))


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(20,0)"))).first())


def _hang_above(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest of the node and its neighbours."""
    both = edges.union(edges.select("to", "node"))
    lowest = both.groupBy("node").agg(F.least("node", F.min("to")).alias("lowest"))
    return (both.join(lowest, "node").where("to > node")
            .select(F.col("to").alias("node"), F.col("lowest").alias("to")).distinct())


def _hang_below(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    lowest = edges.groupBy("node").agg(F.min("to").alias("lowest"))
    moved = edges.join(lowest, "node").where("to != lowest").select(F.col("to").alias("node"), F.col("lowest").alias("to"))
    return moved.union(lowest.select("node", F.col("lowest").alias("to"))).distinct()
