"""Distributed connected components for graphs too large for a single task."""

from __future__ import annotations

from pyspark.sql import DataFrame

from crashmart.functions.expressions import aliased_columns
from crashmart.operators.joins import with_group_totals
from crashmart.runtime.scratch import ScratchDir


def connected_components(edges: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Label each ``node`` with its ``root``, the smallest node ID in its component.

    Edges must run from a ``high`` to a ``low`` node ID. Root nodes have no row in the result.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components
    in MapReduce and Beyond" (2014). The edge count never grows, long paths halve in each
    iteration, and the edges of high-degree nodes are distributed across tasks.
    """
    edges = scratch.keep(edges.select("high", "low").filter("high > low").distinct())
    while not _is_star_forest(edges):
        edges = scratch.keep(_small_star(scratch.keep(_large_star(edges))).distinct())
    return edges.selectExpr("high AS node", "low AS root")


def component_members(components: DataFrame) -> DataFrame:
    """Add a row per root and a ``group_size`` column to the output of ``connected_components``."""
    members = components.union(components.selectExpr("root AS node", "root").distinct())
    return with_group_totals(members, ["root"], "node", group_size="count(*)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    adjacency_df = edges.selectExpr("stack(2, high, low, low, high) AS (node, other)")
    joined_df = with_group_totals(adjacency_df, ["node"], "other", lowest="min(other)")
    return joined_df.filter("other > node").selectExpr(
        "other AS high", "least(lowest, node) AS low"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined_df = with_group_totals(edges, ["high"], "low", lowest="min(low)")
    return joined_df.selectExpr("if(low = lowest, high, low) AS high", "lowest AS low")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node has either just one outgoing edge or only incoming edges."""
    endpoints = edges.selectExpr("posexplode(array(low, high)) AS (points, node)")
    degrees = endpoints.groupBy("node").agg(
        *aliased_columns(links="count(*)", outgoing="sum(points)")
    )
    return degrees.filter("outgoing > 0 AND links > 1").isEmpty()
