"""Connected components of a graph too large for one machine.

Alternating star contraction: each round points every node's larger neighbours,
then every node itself, to the smallest node around. The edges shrink to one
star per component in a number of rounds that grows with the logarithm of the
component's size. Every round is two aggregations and joins, stored with
``checkpoint`` so that a lost executor repeats one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(edges: DataFrame, keep_larger_only: bool) -> DataFrame:
    """Link the neighbours of each ``u`` to the smallest of ``u`` and its neighbours."""
    low = edges.groupBy("u").agg(F.min("v").alias("low")).select(
        "u", F.least("u", "low").alias("low"))
    near = edges.join(low, "u")
    if keep_larger_only:
        near = near.filter(F.col("v") > F.col("u"))
    links = near.select(F.col("v").alias("a"), F.col("low").alias("b"))
    if not keep_larger_only:
        links = links.unionByName(low.select(F.col("u").alias("a"), F.col("low").alias("b")))
    return links.filter("a != b").select(F.greatest("a", "b").alias("u"),
                                         F.least("a", "b").alias("v")).distinct()


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """``node, root`` for every node with an edge; ``root`` is the component's smallest node.

    Edges may repeat, run both ways or join a node to itself; those with a NULL
    end are ignored. Nodes without an edge to another node do not appear.
    """
    a, b = F.col(left), F.col(right)
    stars = (edges.filter(a.isNotNull() & b.isNotNull() & (a != b))
             .select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
             .distinct().checkpoint())
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            return stars.select(F.col("u").alias("node"), F.col("v").alias("root"))
        seen = state
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        stars = _to_smallest(_to_smallest(both, True), False).checkpoint()
