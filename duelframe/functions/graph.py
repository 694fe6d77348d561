"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duelframe.functions.storage import stored


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """(node, component) for every node of ``edges``; the component is its smallest node.

    Alternates the large-star and small-star steps: every node hands its
    larger neighbours, then its smaller ones, to the smallest node it knows.
    Edges become stars around the smallest nodes in a number of rounds that
    grows with the logarithm of the graph's size, not with its longest chain.
    The loop ends when a round changes nothing. A node's neighbours are
    never gathered in one place: only their minimum is, by a partial
    aggregate, and joined back. Null ends and loops are left out.
    """
    u, v, low = F.col("u"), F.col("v"), F.col("low")
    stars = stored(
        edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).where((F.col(a) != F.col(b))).distinct(),
        "edges",
    )
    seen = None
    while True:
        state = stars.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first()
        if state == seen or state[0] == 0:
            break
        seen = state
        both = stars.union(stars.select(v.alias("u"), u.alias("v")))
        lowest = both.groupBy("u").agg(F.min("v").alias("low")).select("u", F.least("u", "low").alias("low"))
        large = both.where(v > u).join(lowest, "u").select(v.alias("u"), low.alias("v")).distinct()
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u").select(F.explode(F.array(F.struct(v.alias("u"), low.alias("v")), F.struct("u", low.alias("v")))).alias("e"))
        stars = stored(small.select("e.u", "e.v").where(u != v).distinct(), "edges")
    return stars.select(u.alias("node"), v.alias("component")).union(stars.select(v.alias("node"), v.alias("component")).distinct())
