"""Graphs held as tables: what is connected, and what shared things connect."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from domainsift.session import materialize


def _lowest(edges: DataFrame) -> DataFrame:
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b); a component is named by its lowest node.

    Alternates two steps until nothing changes: every node links its higher neighbours to its lowest
    one, then its lower neighbours. Trees get flat in about log(nodes) rounds. Lowest
    neighbours are map-side minima joined back, so a node with very many links is never gathered.
    """
    edges = edges.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges, before = materialize(edges, "edges"), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        before = state
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        higher = both.join(_lowest(both), "a").filter("b > a").select(
            F.col("b").alias("a"), F.least("a", "low").alias("b")
        ).distinct()
        lowest = _lowest(higher)
        lower = higher.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a != b")
        edges = materialize(lower.unionByName(lowest.withColumnRenamed("low", "b")).distinct(), "edges")


def clusters_by_shared(uses: DataFrame, nodes: int, hub_uses: int, hub_share: float) -> DataFrame:
    """(node, component) of the nodes that share an item with another one, directly or through others.

    ``uses`` has distinct rows (node, item). An item is a hub, and links nothing, if more than ``hub_uses`` nodes and more than
    the share ``hub_share`` of all ``nodes`` use it. Any other item links its users to the first of them: as
    many links as users, not as pairs of users.
    """
    items = uses.groupBy("item").agg(F.min("node").alias("first"), F.count(F.lit(1)).alias("users"))
    hub = (F.col("users") > hub_uses) & (F.col("users") / nodes > hub_share)
    linking = items.filter((F.col("users") > 1) & ~hub).select("item", "first")
    return components(uses.join(linking, "item").select(F.col("node").alias("a"), F.col("first").alias("b")))
