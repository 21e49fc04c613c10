"""Sales metrics for closed periods: deal outcomes, open pipeline at period end and the resulting new ARR."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import literal_struct_array, alias_columns
from tallymill.functions.dates import month_start, quarter_start, utc_date, in_periods
from tallymill.functions.measures import ratio, relative_change
from tallymill.operators import deals
from tallymill.operators.series import (
    sum_by_keys,
    unpivot_metrics,
    explode_periods,
    label_periods,
    time_series_window,
)
from tallymill.periods import Period

OUTCOME_METRICS = (
    "won_count",
    "lost_count",
    "won_amount",
    "win_rate",
    "avg_deal_size",
    "avg_cycle_days",
)
PIPELINE_METRICS = ("open_count", "open_amount", *deals.FORECAST_METRICS)
PERIOD_METRICS = (
    *OUTCOME_METRICS,
    *PIPELINE_METRICS,
    "stage_weighted_amount",
    "stage_coverage",
    "velocity",
)


def closed_deals_by_period(
    latest_deals: DataFrame, periods: Sequence[Period]
) -> DataFrame:
    """Return won and lost deals, with one row for each period that contains the close date."""
    closed_deals = latest_deals.filter("is_won OR is_lost").withColumn(
        "close_date", utc_date("closed_at")
    )
    return label_periods(closed_deals, "close_date", periods).drop(
        "close_date", "period_start", "period_end"
    )


def period_results(
    latest_deals: DataFrame,
    snapshots: DataFrame,
    stages: DataFrame,
    periods: Sequence[Period],
    quota: Decimal,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute ``PERIOD_METRICS`` per period from the latest deals and their ``deals.month_end_snapshots``.

    When ``by`` is empty, periods with no deals get a row of zeros.
    """
    keys = ("period", *by)
    last_month = F.add_months("period_end", -1)
    open_snapshots = snapshots.filter("is_open").select("*", explode_periods(periods))
    period_end_deals = deals.with_stage(
        open_snapshots.filter(last_month.between(F.col("since"), F.col("until"))),
        stages,
    )
    weighted_amount = alias_columns(
        stage_weighted_amount="sum(amount * stage_probability / 100)"
    )
    metric_dfs = [
        closed_deals_by_period(latest_deals, periods)
        .groupBy(*keys)
        .agg(*deals.figures(*OUTCOME_METRICS)),
        period_end_deals.groupBy(*keys).agg(
            *deals.figures(*PIPELINE_METRICS), *weighted_amount
        ),
    ]
    if not by:
        metric_dfs.append(
            latest_deals.sparkSession.range(1, numPartitions=1)
            .select(explode_periods(periods))
            .select("period")
        )
    derived_metrics = {
        "stage_coverage": deals.coverage("stage_weighted_amount", quota),
        "velocity": deals.velocity(),
    }
    return sum_by_keys(keys, *metric_dfs).withColumns(derived_metrics)


def compare_to_prior_period(results: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Compare each metric with its prior-period value, returning one row per period and metric.

    ``results`` is the ``period_results`` output for both ``periods`` and their preceding periods.
    """
    label_pairs = sorted(
        {(period.label, period.preceding().label) for period in periods}
    )
    period_pairs = literal_struct_array(label_pairs, period="string", prior="string")
    metrics = unpivot_metrics(
        results, PERIOD_METRICS, keep=["period"]
    ).withColumnRenamed("period", "span")
    comparison_df = metrics.select("*", F.inline(period_pairs)).selectExpr(
        "period",
        "metric",
        "IF(span = period, value, 0) AS current_value",
        "IF(span = prior, value, 0) AS prior_value",
    )
    change_cols = alias_columns(
        change="current_value - prior_value",
        change_pct=relative_change("current_value", "prior_value"),
    )
    return sum_by_keys(["period", "metric"], comparison_df).select("*", *change_cols)


def new_arr_per_won_deal(
    latest_deals: DataFrame,
    arr: DataFrame,
    first_invoices: DataFrame,
    trailing_period: Period,
) -> DataFrame:
    """Compute won deal counts and the new ARR attributed to them, per quarter and over a trailing period.

    A customer's ARR in the month of its first invoice is attributed to its latest win on or before the invoice date.
    Wins are pre-aggregated by customer and day, so even the largest customer has at most one row per day.
    """
    new_business = (
        first_invoices.withColumn("month", month_start("first_invoice_date"))
        .join(arr.filter("arr > 0"), ["customer_id", "month"])
        .select("customer_id", "first_invoice_date", "arr")
    )
    won_deals = latest_deals.filter("is_won AND closed_at IS NOT NULL")
    daily_wins = won_deals.groupBy(
        "customer_id", *alias_columns(day=utc_date("closed_at"))
    ).agg(*alias_columns(won_count="count(*)"))
    is_attributed = (
        "day <= first_invoice_date AND nvl(next_win > first_invoice_date, true)"
    )
    attribution_df = (
        daily_wins.withColumn(
            "next_win", F.lead("day").over(time_series_window(["customer_id"], "day"))
        )
        .join(new_business, "customer_id", "left")
        .selectExpr(
            "day",
            "won_count",
            f"IF({is_attributed}, 1, 0) AS linked_count",
            f"IF({is_attributed}, arr, 0) AS new_arr",
        )
    )
    quarter_span = F.struct(
        alias_columns(span=F.lit("quarter"), period_start=quarter_start("day"))
    )
    trailing_span = F.struct(
        alias_columns(
            span=F.lit(trailing_period.label), period_start=F.lit(trailing_period.start)
        )
    )
    spans = F.when(
        in_periods("day", [trailing_period]), F.array(quarter_span, trailing_span)
    ).otherwise(F.array(quarter_span))
    trailing_placeholder = latest_deals.sparkSession.range(1, numPartitions=1).select(
        F.inline(F.array(trailing_span))
    )
    totals = sum_by_keys(
        ["span", "period_start"],
        attribution_df.select(F.inline(spans), "*").drop("day"),
        trailing_placeholder,
    )
    return totals.withColumn("avg_deal_size", ratio("new_arr", "won_count"))
