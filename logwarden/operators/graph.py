"""Connected components over edges or shared groups, by alternating stars.

Every round links each node's larger neighbours to its smallest neighbour, then each node's
smaller neighbours to the smallest of them. Chains halve in length, so the number of rounds
grows with the logarithm of the longest one, and the edges never outnumber the given ones by
much. Members of a group are linked to its smallest member instead of to each other. Edges are
checkpointed every round, so the lineage stays short and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import checkpointed


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def component_labels(edges: DataFrame) -> DataFrame:
    """(node, component) of every node with an edge, from rows (a, b) in any direction.

    The component is its smallest node. Edges from a node to itself and edges with a NULL end
    are ignored.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, state = checkpointed(edges), None
    while True:
        settled = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if settled == state:
            break
        state = settled
        both = edges.union(edges.select("b", "a"))
        low = _lowest(both)
        larger = both.filter("b > a").join(low, "a").select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        low = _lowest(larger)
        smaller = larger.join(low, "a").filter("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        edges = checkpointed(smaller.union(low).distinct())
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        edges.select("b", "b").distinct()
    )


def group_links(memberships: DataFrame) -> DataFrame:
    """Edges (a, b) that connect the members of every group, from rows (node, group)."""
    first = memberships.groupBy("group").agg(F.min("node").alias("b"), F.max("node").alias("last"))
    shared = first.filter("b != last").select("group", "b")
    return memberships.join(shared, "group").select(F.col("node").alias("a"), "b").filter("a != b").distinct()


def connected_components(memberships: DataFrame, node: str = "node", group: str = "group") -> DataFrame:
    """(node, component, component_size) for every node; component is the smallest node.

    ``memberships`` has one row per (node, group). Nodes in no shared group are their own
    component of size 1.
    """
    members = memberships.select(F.col(node).alias("node"), F.col(group).alias("group"))
    labels = component_labels(group_links(members))
    nodes = members.select("node").distinct().join(labels, "node", "left")
    nodes = checkpointed(nodes.select("node", F.coalesce("component", "node").alias("component")))
    sizes = nodes.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return nodes.join(sizes, "component").select("node", "component", "component_size")
