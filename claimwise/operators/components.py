"""Connected components of a graph given as an edge table.

Edges are rewired in two alternating steps until they form stars.  In the
first, every node links its larger neighbours to the smallest node it knows;
in the second, every node links its smaller neighbours, and itself, to the
smallest of them.  Distances to the smallest node of a component shrink
geometrically, so a long chain needs a logarithmic number of rounds, and no
round limit is needed.

Each step is a grouped minimum (combined map-side) joined back to the edges.
That join reads all edges of one node in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimwise.plans.storage import stored


def _link_to_smallest(edges: DataFrame, include_self: bool) -> DataFrame:
    """Edges ``(u, v)`` become ``(v, smallest)`` with the smallest of u and its neighbours in ``edges``."""
    smallest = edges.groupBy("u").agg(F.min("v").alias("_least")).select(
        "u", F.least("u", "_least").alias("_least")
    )
    linked = edges.join(smallest, "u").select(F.col("v").alias("u"), F.col("_least").alias("v"))
    if include_self:
        linked = linked.unionByName(smallest.select("u", F.col("_least").alias("v")))
    return linked.where(F.col("u") != F.col("v")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(u, v)``; component is its smallest reachable node.

    Both columns hold one comparable type.  Edges with a NULL end and loops
    are ignored, so a node without any other edge is absent from the result.
    """
    edges = stored(
        edges.where(F.col("u") != F.col("v"))
        .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct(),
        "components",
    )
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = both.where(F.col("v") > F.col("u"))
        smallest = both.groupBy("u").agg(F.min("v").alias("_least")).select(
            "u", F.least("u", "_least").alias("_least")
        )
        starred = larger.join(smallest, "u").select(F.col("v").alias("u"), F.col("_least").alias("v")).distinct()
        edges = stored(_link_to_smallest(starred, include_self=True), "components")
        state = edges.agg(
            F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))
        ).first()
        if state == seen:
            break
        seen = state
    roots = edges.select(F.col("v").alias("node")).distinct().select("node", F.col("node").alias("component"))
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
