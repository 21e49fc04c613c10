"""Parsing of raw CRM deal pulls and aggregation of sales metrics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Expr, as_column, alias_columns
from tallymill.functions.dates import (
    elapsed_days,
    timestamp_literal,
    month_index,
    month_start,
    quarter_start,
    utc_date,
)
from tallymill.functions.measures import (
    money,
    ratio,
    ratio_or_zero,
    relative_change,
    total,
)
from tallymill.functions.text import (
    crm_flag,
    parse_double,
    parse_money,
    parse_timestamp,
)
from tallymill.operators.series import sum_by_keys, time_series_window
from tallymill.operators.versions import get_latest_records
from tallymill.periods import shift_month
from tallymill.runtime.sizing import broadcast_if_small

DEAL_COLUMNS = (
    "deal_id",
    "deal_name",
    "amount",
    "probability",
    "stage_id",
    "pipeline_id",
    "owner_id",
    "customer_id",
    "lead_source",
    "closed_at",
    "created_at",
    "modified_at",
    "pulled_at",
    "is_open",
    "is_won",
    "is_lost",
)
OPEN_METRICS = ("open_count", "open_amount", "weighted_amount")
FORECAST_METRICS = ("commit_amount", "best_case_amount", "early_amount")

# Minimum probability (percent) for an open deal to be forecast as commit or best case.
COMMIT_MIN_PROBABILITY = 80
BEST_CASE_MIN_PROBABILITY = 50
# A deal is stale when its idle time exceeds this multiple of the median.
STALE_FACTOR = 2
# Default owner name and stage order for entries missing from the CRM catalog.
UNASSIGNED = "Unassigned"
UNKNOWN_STAGE_ORDER = 99


def parse_deals(raw_deals: DataFrame) -> DataFrame:
    """Cast string deal properties to typed columns. Invalid numbers become 0 and invalid timestamps become null.

    The CRM's two flags can be inconsistent, so the output has three booleans instead of a single status:
    a deal that is won but not closed is both open and won.
    """
    is_closed = crm_flag("is_closed")
    is_won = crm_flag("is_won")
    return raw_deals.withColumns(
        {
            "amount": F.nvl(parse_money("amount"), F.lit(0)),
            "probability": F.nvl(parse_double("probability"), F.lit(0)),
            **{
                name: parse_timestamp(name)
                for name in ("closed_at", "created_at", "modified_at")
            },
            "is_open": ~is_closed,
            "is_won": is_won,
            "is_lost": is_closed & ~is_won,
        }
    ).drop("is_closed")


def latest_pulls(pulls: DataFrame) -> DataFrame:
    return get_latest_records(pulls, ["deal_id"], ["pulled_at"])


def get_latest_deals(pulls: DataFrame) -> DataFrame:
    """Deduplicate to the latest pull of each deal and parse it."""
    return parse_deals(latest_pulls(pulls))


def _sum_open_amount(condition: str) -> Column:
    return total("amount", where=f"is_open AND {condition}")


_METRIC_AGGREGATES = {
    "open_count": lambda: "count_if(is_open)",
    "open_amount": lambda: total("amount", where="is_open"),
    "weighted_amount": lambda: "nvl(sum(amount * probability / 100) FILTER (WHERE is_open), 0)",
    "commit_amount": lambda: _sum_open_amount(
        f"probability >= {COMMIT_MIN_PROBABILITY}"
    ),
    "best_case_amount": lambda: _sum_open_amount(
        f"probability >= {BEST_CASE_MIN_PROBABILITY} AND probability < {COMMIT_MIN_PROBABILITY}"
    ),
    "early_amount": lambda: _sum_open_amount(
        f"probability < {BEST_CASE_MIN_PROBABILITY}"
    ),
    "won_count": lambda: "count_if(is_won)",
    "lost_count": lambda: "count_if(is_lost)",
    "won_amount": lambda: total("amount", where="is_won"),
    "win_rate": lambda: ratio(
        "count_if(is_won)", "count_if(is_won) + count_if(is_lost)"
    ),
    "avg_deal_size": lambda: ratio(total("amount", where="is_won"), "count_if(is_won)"),
    "avg_cycle_days": lambda: F.avg(
        F.when(F.col("is_won"), elapsed_days("created_at", "closed_at"))
    ),
}


def figures(*metrics: str) -> list[Column]:
    """Return the named aggregates over parsed deals. All reports share these definitions to stay consistent."""
    return alias_columns(**{name: _METRIC_AGGREGATES[name]() for name in metrics})


def coverage(amount: str, quota: Decimal) -> Column:
    return ratio_or_zero(amount, F.lit(max(quota, 0)))


def velocity() -> Column:
    """Return sales velocity: the expected value won per day from open deals."""
    return ratio_or_zero(
        "open_count * win_rate * avg_deal_size", "greatest(avg_cycle_days, 0)"
    )


def sales_summary(
    deals: DataFrame, quota: Decimal, by: Sequence[str] = ()
) -> DataFrame:
    """Summarize open pipeline, forecast categories, all-time outcomes, sales velocity and quota coverage."""
    outcome_metrics = ["avg_deal_size", "avg_cycle_days", "win_rate"]
    return (
        deals.groupBy(*by)
        .agg(*figures(*OPEN_METRICS, *FORECAST_METRICS, "won_amount", *outcome_metrics))
        .fillna(0, outcome_metrics)
        .withColumns(
            {
                "velocity": velocity(),
                "quota": money(F.lit(quota)),
                "coverage": coverage("open_amount", quota),
            }
        )
    )


def forecast_categories(
    deals: DataFrame, quota: Decimal, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate commit, best-case, early and won amounts per close quarter, with quota coverage for each row."""
    return (
        deals.filter("is_open OR is_won")
        .groupBy(
            *by, *alias_columns(close_quarter=quarter_start(utc_date("closed_at")))
        )
        .agg(
            *figures(*FORECAST_METRICS, "open_amount", "weighted_amount", "won_amount")
        )
        .withColumns(
            {
                "coverage": coverage("open_amount", quota),
                "weighted_coverage": coverage("weighted_amount", quota),
            }
        )
    )


def quarterly_outcomes(deals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate won and lost deals per close quarter."""
    return (
        deals.filter("is_won OR is_lost")
        .groupBy(*by, *alias_columns(quarter=quarter_start(utc_date("closed_at"))))
        .agg(
            *figures(
                "won_count",
                "lost_count",
                "win_rate",
                "won_amount",
                "avg_deal_size",
                "avg_cycle_days",
            )
        )
        .filter("quarter IS NOT NULL")
    )


def closed_deal_analysis(deals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Extend ``quarterly_outcomes`` with the prior calendar quarter's win rate, null if it had no wins or losses."""
    prior_quarter_window = time_series_window(by, month_index("quarter")).rangeBetween(
        -3, -3
    )
    return quarterly_outcomes(deals, by).withColumn(
        "prior_win_rate", F.max("win_rate").over(prior_quarter_window)
    )


def with_owner_name(rows: DataFrame, owners: DataFrame) -> DataFrame:
    return rows.join(broadcast_if_small(owners), "owner_id", "left").fillna(
        UNASSIGNED, ["owner_name"]
    )


def with_stage(rows: DataFrame, stages: DataFrame) -> DataFrame:
    """Join the stage catalog. Unmatched stages use their ID as the label; matched stages keep theirs, even if null."""
    return rows.join(broadcast_if_small(stages), "stage_id", "left").withColumns(
        {
            "stage_label": F.expr("IF(display_order IS NULL, stage_id, stage_label)"),
            "display_order": F.expr(f"nvl(display_order, {UNKNOWN_STAGE_ORDER})"),
            "stage_probability": F.expr("nvl(stage_probability, 0)"),
        }
    )


def with_labels(deals: DataFrame, stages: DataFrame, owners: DataFrame) -> DataFrame:
    """Add ``stage_label`` and ``owner_name`` from the ``sources.crm_catalog`` lookup tables."""
    return with_owner_name(with_stage(deals, stages), owners)


def stage_funnel(
    deals: DataFrame, stages: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate open deals per stage, weighting amounts by stage probability rather than deal probability."""
    totals = (
        deals.filter("is_open AND stage_id IS NOT NULL")
        .groupBy(*by, "stage_id")
        .agg(*alias_columns(deal_count="count(*)", total_amount=total("amount")))
    )
    return with_stage(totals, stages).select(
        *by,
        "stage_id",
        "stage_label",
        "display_order",
        "stage_probability",
        "deal_count",
        "total_amount",
        *alias_columns(
            avg_amount=ratio("total_amount", "deal_count"),
            weighted_amount="total_amount * stage_probability / 100",
        ),
    )


def rep_scorecard(deals: DataFrame, owners: DataFrame) -> DataFrame:
    """Aggregate open pipeline and outcomes per owner ID, so reps with the same name are not merged."""
    metrics = (
        *OPEN_METRICS,
        "won_count",
        "lost_count",
        "won_amount",
        "win_rate",
        "avg_cycle_days",
    )
    totals = (
        deals.filter("owner_id IS NOT NULL")
        .groupBy("owner_id")
        .agg(*figures(*metrics))
        .fillna(0, ["win_rate"])
    )
    return with_owner_name(totals, owners).select("owner_id", "owner_name", *metrics)


def deal_aging(
    deals: DataFrame, stages: DataFrame, owners: DataFrame, as_of: date | datetime
) -> DataFrame:
    """Compute days since each open deal was last modified, and flag stale deals relative to the overall median.

    The exact median is cheap at any scale: only a count per distinct ``days_idle`` value is shuffled, not the deals.
    """
    open_deals = deals.filter("is_open").withColumn(
        "days_idle",
        F.nvl(elapsed_days("modified_at", timestamp_literal(as_of)), F.lit(0)),
    )
    return (
        with_labels(open_deals, stages, owners)
        .select(
            "deal_id",
            "deal_name",
            "owner_name",
            "stage_label",
            "amount",
            "closed_at",
            "days_idle",
        )
        .withColumn("median_days", open_deals.agg(F.median("days_idle")).scalar())
        .withColumn("is_stale", F.expr(f"days_idle > {STALE_FACTOR} * median_days"))
    )


def month_end_snapshots(pulls: DataFrame, through: date) -> DataFrame:
    """Return the latest parsed pull per deal and month, valid for the month ends from ``since`` through ``until``."""
    pulls_with_month = pulls.filter(
        F.col("pulled_at") < timestamp_literal(shift_month(through, 1))
    ).withColumn("since", month_start(utc_date("pulled_at")))
    next_snapshot_month = F.lead("since").over(time_series_window(["deal_id"], "since"))
    snapshots = parse_deals(
        get_latest_records(pulls_with_month, ["deal_id", "since"], ["pulled_at"])
    )
    return snapshots.withColumn(
        "until", F.coalesce(F.add_months(next_snapshot_month, -1), F.lit(through))
    )


def open_deal_trend(pulls: DataFrame, through: date) -> DataFrame:
    """Reconstruct open pipeline metrics as of each month end from the pull history.

    ``month_end_snapshots`` are aggregated per validity interval first, so only the intervals are exploded into months.
    """
    intervals = (
        month_end_snapshots(pulls, through)
        .groupBy(
            "since",
            *alias_columns(further_months=month_index("until") - month_index("since")),
        )
        .agg(*figures(*OPEN_METRICS))
        .selectExpr("*", "explode(sequence(0, further_months)) AS months_on")
    )
    monthly = sum_by_keys(
        ["month"],
        intervals.selectExpr("add_months(since, months_on) AS month", *OPEN_METRICS),
    )
    prior_amount = F.lag("open_amount").over(time_series_window([]))
    return monthly.withColumns(
        {
            "amount_change": F.col("open_amount") - prior_amount,
            "change_pct": relative_change("open_amount", prior_amount),
        }
    )


def search(
    records: DataFrame,
    filter_groups: Sequence[Sequence[Expr]],
    properties: Sequence[str],
) -> DataFrame:
    """Select ``properties`` from records matching every condition of any group, or from all if there are no groups."""
    predicates = [
        reduce(and_, map(as_column, group), F.lit(True)) for group in filter_groups
    ]
    return (records.filter(reduce(or_, predicates)) if predicates else records).select(
        *properties
    )
