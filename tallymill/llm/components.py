"""Connected components using alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Neither step increases the edge count,
and each is an aggregation followed by a join, so the neighbours of a high-degree node are never collected in a single
task. The edges are materialized to shared storage after every step.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.llm.frames import prepare_lookup_table
from tallymill.runtime.scratch import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Return each ``node`` and its ``component``, the smallest node reachable over the (``left``, ``right``) edges.

    Only nodes that can reach a smaller node are returned; any other node is its own component id. Edges are undirected
    and may contain duplicates. Self-loops and edges with a null endpoint are ignored.
    """
    endpoints = alias_columns(high="greatest(left, right)", low="least(left, right)")
    edges = materialize(links.filter("left != right").select(endpoints).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_large_star(edges))
        if _is_star_forest(edges):
            break
        edges = materialize(_small_star(edges))
    return edges.select(alias_columns(node="high", component="low"))


def _min_neighbours(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_lookup_table(
        edges.groupBy(F.col("high").alias(join_key)).agg(F.min("low").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of that node and its neighbours."""
    edges_with_min = edges.join(_min_neighbours(edges, "low"), "low", "left")
    return edges_with_min.select(
        "high", *alias_columns(low="coalesce(smallest, low)")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    edges_with_min = edges.join(_min_neighbours(edges, "high"), "high")
    return edges_with_min.select(
        alias_columns(high="if(low = smallest, high, low)", low="smallest")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, high, true, low, false) AS (node, is_high)")
    nodes = endpoints.groupBy("node").agg(
        *alias_columns(unsettled="bool_or(is_high) AND count(*) > 1")
    )
    return nodes.filter("unsettled").count() == 0
