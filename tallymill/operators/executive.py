"""Executive summaries that combine ledger, subscription and deal metrics."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import month_start, quarter_start, utc_date
from tallymill.functions.measures import ratio, relative_change, total
from tallymill.operators.arr import quarter_end_arr
from tallymill.operators.deals import quarterly_outcomes
from tallymill.operators.series import (
    sum_by_keys,
    unpivot_metrics,
    fill_gaps,
    time_series_window,
    union_all,
)
from tallymill.periods import shift_month

FLASH_METRICS = {
    "financial": ("revenue", "gross_margin_pct", "opex", "ebitda", "cash_balance"),
    "saas": ("ending_arr", "nrr", "grr", "magic_number"),
    "deals": ("open_amount", "weighted_amount", "coverage", "win_rate"),
}


def finance_flash(
    results: DataFrame, growth: DataFrame, sales: DataFrame, month: date
) -> DataFrame:
    """Build the monthly flash report as rows of ``metric``, ``section`` and ``value``.

    ``results`` is ``statements.monthly_results`` covering the month and the full cash history. ``growth`` and
    ``sales`` are the single-row outputs of ``efficiency.growth_efficiency`` and ``deals.sales_summary``.
    """
    month_col = F.col("month")
    month_totals = {
        name: total(name, where=month_col == month)
        for name in ("revenue", "gross_margin", "opex", "ebitda")
    }
    financial = results.agg(
        *alias_columns(
            **month_totals,
            cash_balance=total("cash_movement", where=month_col <= month),
        )
    ).withColumn("gross_margin_pct", ratio("gross_margin", "revenue"))
    sections = zip(FLASH_METRICS.items(), (financial, growth, sales), strict=True)
    return union_all(
        *(
            unpivot_metrics(df, metrics).select(
                "metric", F.lit(section).alias("section"), "value"
            )
            for (section, metrics), df in sections
        )
    )


def top_movers(
    activity: DataFrame, arr: DataFrame, deals: DataFrame, month: date, places: int = 3
) -> DataFrame:
    """Return the top P&L accounts, customers and reps by absolute month-over-month change in amount, ARR and wins."""
    prior_month = shift_month(month, -1)
    won_deals = deals.filter("is_won AND owner_id IS NOT NULL").withColumn(
        "month", month_start(utc_date("closed_at"))
    )
    amounts_by_area = {
        "account": activity.filter("statement = 'PL'").selectExpr(
            "account_id AS id", "month", "amount"
        ),
        "customer": arr.selectExpr("customer_id AS id", "month", "arr AS amount"),
        "owner": won_deals.selectExpr("owner_id AS id", "month", "amount"),
    }
    month_col = F.col("month")
    month_totals = alias_columns(
        prior_value=total("amount", where=month_col == prior_month),
        current_value=total("amount", where=month_col == month),
    )
    sort_order = [F.abs("change").desc(), F.col("entity")]
    # orderBy + limit keeps only the top N rows per partition, so the window below ranks just a few rows per area.
    top_n_dfs = [
        amounts.filter(month_col.isin(prior_month, month))
        .groupBy("id")
        .agg(*month_totals)
        .select(
            "*",
            *alias_columns(
                area=F.lit(area),
                entity="CAST(id AS string)",
                change="current_value - prior_value",
            ),
        )
        .drop("id")
        .filter("change <> 0")
        .orderBy(*sort_order)
        .limit(places)
        for area, amounts in amounts_by_area.items()
    ]
    rank = F.row_number().over(Window.partitionBy("area").orderBy(*sort_order))
    return union_all(*top_n_dfs).select(
        "area", rank.alias("place"), "entity", "prior_value", "current_value", "change"
    )


def board_figures(
    results: DataFrame, arr: DataFrame, deals: DataFrame, last_quarter: date
) -> DataFrame:
    """Compute quarterly results, cash, ARR, wins and quarter-over-quarter growth from the first posted quarter on."""
    ledger_cols = ("revenue", "gross_margin", "ebitda", "net_income", "cash_movement")
    quarter_window = time_series_window([], "quarter")
    totals = sum_by_keys(
        ["quarter"],
        results.select(
            *ledger_cols,
            *alias_columns(quarter=quarter_start("month"), posted_months="1"),
        ),
        quarter_end_arr(arr),
        quarterly_outcomes(deals).select(
            "quarter", "won_amount", "won_count", "lost_count"
        ),
    )
    reporting_quarters = totals.withColumn(
        "posted_months", F.sum("posted_months").over(quarter_window)
    ).filter("posted_months > 0")
    return fill_gaps(
        reporting_quarters, [], last_quarter, axis="quarter", step=3
    ).select(
        "quarter",
        "revenue",
        ratio("gross_margin", "revenue").alias("gross_margin_pct"),
        "ebitda",
        "net_income",
        F.sum("cash_movement").over(quarter_window).alias("cash_balance"),
        "ending_arr",
        "won_amount",
        ratio("won_count", "won_count + lost_count").alias("win_rate"),
        relative_change("revenue", F.lag("revenue").over(quarter_window)).alias(
            "revenue_growth"
        ),
        relative_change("ending_arr", F.lag("ending_arr").over(quarter_window)).alias(
            "arr_growth"
        ),
    )
