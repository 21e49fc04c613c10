"""Account and organizational unit hierarchies, defined by parent links that may dangle or form cycles."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tallymill.functions.columns import alias_columns
from tallymill.functions.measures import ratio, total
from tallymill.runtime.scratch import materialize

_DOUBLINGS_PER_PASS = 2


def account_edges(accounts: DataFrame) -> DataFrame:
    return accounts.selectExpr(
        "'account' AS dimension", "account_id AS node_id", "parent_id"
    )


def unit_edges(units: DataFrame) -> DataFrame:
    return units.selectExpr("kind AS dimension", "unit_id AS node_id", "parent_id")


def _double_paths(paths: DataFrame) -> DataFrame:
    """Run one pointer-jumping step: extend each path with the path of its next node."""
    next_paths = paths.selectExpr(
        "dimension", "node_id AS via", "chain AS onward_chain", "next_id AS onward_next"
    )
    # A completed path joins to itself, which is a no-op and avoids skew on a null join key.
    return (
        paths.selectExpr("*", "nvl(next_id, node_id) AS via")
        .join(next_paths, ["dimension", "via"], "left")
        .selectExpr(
            "dimension",
            "node_id",
            "nvl(array_union(chain, onward_chain), chain) AS chain",
            "onward_next AS next_id",
        )
    )


def build_ancestor_chains(edges: DataFrame) -> DataFrame:
    """Return each node's ``chain`` (the node, then its distinct ancestors) and whether it reaches a cycle.

    Every join doubles the chain length, so the number of joins is logarithmic in the depth. This runs
    eagerly and materializes each pass in the shared scratch directory.
    """
    paths = edges.selectExpr(
        "dimension", "node_id", "array(node_id) AS chain", "parent_id AS next_id"
    )
    while True:
        for _ in range(_DOUBLINGS_PER_PASS):
            paths = _double_paths(paths)
        paths = materialize(paths)
        if paths.filter("NOT array_contains(chain, next_id)").isEmpty():
            return paths.selectExpr(
                "dimension", "node_id", "chain", "next_id IS NOT NULL AS has_loop"
            )


def compute_node_positions(chains: DataFrame) -> DataFrame:
    """Derive each node's root, depth and path from ``build_ancestor_chains``; null in or below a cycle, which has no root."""
    return chains.selectExpr(
        "*", "CASE WHEN NOT has_loop THEN reverse(chain) END AS route"
    ).selectExpr(
        "dimension",
        "node_id",
        "route[0] AS root_id",
        "array_size(route) - 1 AS depth",
        "array_join(CAST(route AS array<string>), '/') AS path",
        "has_loop",
    )


def _explode_to_ancestors(
    monthly: DataFrame, chains: DataFrame, node_col: str
) -> DataFrame:
    """Replicate each node's rows for the node and all its ancestors; ``member_id`` holds the original node."""
    members = monthly.withColumnRenamed(node_col, "member_id")
    return members.join(
        chains.selectExpr("node_id AS member_id", f"explode(chain) AS {node_col}"),
        "member_id",
    )


def roll_up_accounts(activity: DataFrame, chains: DataFrame) -> DataFrame:
    """Return each account's own monthly amount and its total including all descendants."""
    monthly = activity.groupBy("account_id", "month").agg(
        *alias_columns(amount=total("amount"))
    )
    return (
        _explode_to_ancestors(monthly, chains, "account_id")
        .groupBy("account_id", "month")
        .agg(
            *alias_columns(
                own_amount=total("amount", where="member_id = account_id"),
                total_amount=total("amount"),
                posting_accounts="count(*)",
            )
        )
    )


def consolidate(income: DataFrame, chains: DataFrame) -> DataFrame:
    """Fully consolidate each subsidiary's monthly results with those of its descendants, without eliminations."""
    return (
        _explode_to_ancestors(income, chains, "subsidiary_id")
        .groupBy("subsidiary_id", "month")
        .agg(
            *alias_columns(
                reporting_entities="count(*)",
                revenue=total("revenue"),
                gross_margin=total("gross_margin"),
                gross_margin_pct=ratio("sum(gross_margin)", "sum(revenue)"),
                opex=total("opex"),
                net_income=total("net_income"),
            )
        )
    )
