"""Connected components of a graph that is too large for one machine.

The edges are rewritten in turns until every node hangs on the smallest node of its
component: first each node hands its larger neighbours to its smallest neighbour, then
its smaller ones.  Both steps keep components as they are, and the number of turns grows
with the logarithm of the graph's size.  Each turn is written out, so a lost executor
costs at most one turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelflow.llm.stored import stored


def _hang(edges: DataFrame) -> DataFrame:
    """Edges (node, other) with ``least``, the smallest of the node and all its others."""
    least = edges.groupBy("node").agg(F.least("node", F.min("other")).alias("least"))
    return edges.join(least, "node")


def _turn(edges: DataFrame) -> DataFrame:
    """One turn over edges (node, other) with node > other."""
    both = edges.unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    larger = _hang(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    hung = _hang(larger.distinct())
    smaller = hung.select(F.explode(F.array("node", "other")).alias("node"), F.col("least").alias("other"))
    return smaller.where(F.col("node") != F.col("other")).distinct()


def _state(edges: DataFrame) -> tuple[int, int]:
    row = edges.agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node", "other")).alias("hash")).first()
    return row.n, row.hash


def connected_components(links: DataFrame, left: str = "left", right: str = "right") -> DataFrame:
    """``node, component`` for every node with a link to another node; ``component`` is the
    smallest node that can be reached, the node itself included."""
    ends = links.select(F.greatest(left, right).alias("node"), F.least(left, right).alias("other"))
    edges = stored(ends.where(F.col("node") != F.col("other")).distinct(), "links")
    before = _state(edges)
    while before[0]:
        edges = stored(_turn(edges), "links")
        after = _state(edges)
        if after == before:
            break
        before = after
    members = edges.select("node", F.col("other").alias("component"))
    roots = edges.select(F.col("other").alias("node"), F.col("other").alias("component")).distinct()
    return members.unionByName(roots)
