"""Annual recurring revenue (ARR) movements, waterfalls and bridges.

The input is sparse: one row of ``arr`` per ``customer_id`` and ``month``, where a missing row means 0.
It is never densified to all customers and months; instead, a row without a successor emits its customer's
churn month. Each customer's window partition is bounded by the number of months, regardless of billing volume.
Columns in ``by`` must be constant per customer, such as industry or home subsidiary.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.dates import month_index
from tallymill.functions.measures import money, ratio, total
from tallymill.operators.series import (
    explode_periods,
    fill_gaps,
    time_series_window,
    union_all,
)
from tallymill.periods import Period

WATERFALL_MOVEMENTS = (
    "new_arr",
    "expansion_arr",
    "contraction_arr",
    "churned_arr",
    "unclassified_arr",
)
BRIDGE_MOVEMENTS = (
    "new_arr",
    "reactivated_arr",
    "expansion_arr",
    "contraction_arr",
    "churned_arr",
)

_MOVEMENT_TYPE_SQL = """CASE
    WHEN previous_arr < 0 OR current_arr < 0 THEN 'unclassified'
    WHEN previous_arr = current_arr THEN 'flat'
    WHEN previous_arr = 0 THEN 'new'
    WHEN current_arr = 0 THEN 'churn'
    WHEN current_arr > previous_arr THEN 'expansion'
    ELSE 'contraction' END"""


def _classify_movements(arr_pairs: DataFrame) -> DataFrame:
    return arr_pairs.select(
        "*",
        *alias_columns(
            change="current_arr - previous_arr", movement=_MOVEMENT_TYPE_SQL
        ),
    )


def _month_over_month_movements(arr: DataFrame) -> DataFrame:
    """Classify month-over-month changes. Each row's ``next_month`` is the month to compare it with, or null if none."""
    window = time_series_window(["customer_id"], "month_no")
    lag_lead_cols = {
        "arr_before": F.when(
            F.lag("next_month").over(window) == F.col("month"),
            F.lag("arr").over(window),
        ),
        "goes_on": F.lead("month").over(window) == F.col("next_month"),
    }
    changes_sql = """inline(array(
        struct(month AS change_month, nvl(arr_before, 0) AS previous_arr, arr AS current_arr),
        struct(IF(goes_on, NULL, next_month) AS change_month, arr AS previous_arr, 0 AS current_arr)))"""
    return _classify_movements(
        arr.withColumns(lag_lead_cols)
        .selectExpr("* EXCEPT (month)", changes_sql)
        .filter("change_month IS NOT NULL")
        .withColumnRenamed("change_month", "month")
    )


def _sum_movement(movement: str) -> Column:
    return total("abs(change)", where=sql_in_list("movement", [movement]))


def movement_aggregates() -> dict[str, Column]:
    """Return aggregates over classified movements. Decreases are positive; ``unclassified_arr`` keeps its sign."""
    return {
        "beginning_arr": total("previous_arr"),
        "new_arr": _sum_movement("new"),
        "expansion_arr": _sum_movement("expansion"),
        "contraction_arr": _sum_movement("contraction"),
        "churned_arr": _sum_movement("churn"),
        "unclassified_arr": total("change", where="movement = 'unclassified'"),
        "ending_arr": total("current_arr"),
    }


def monthly_movements(arr: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Classify each customer's change from the preceding month with any billing; the first month starts from 0.

    The input is scanned twice, once to collect its distinct months, so materialize it if it is expensive to compute.
    """
    calendar = arr.selectExpr("array_sort(collect_set(month))").scalar()
    movements = _month_over_month_movements(
        arr.withColumn("calendar", calendar).selectExpr(
            "*",
            "int(array_position(calendar, month)) AS month_no",
            "get(calendar, month_no) AS next_month",
        )
    )
    return movements.select(
        *by, "customer_id", "month", "previous_arr", "current_arr", "change", "movement"
    )


def period_movements(
    arr: DataFrame, periods: Sequence[Period], by: Sequence[str] = ()
) -> DataFrame:
    """Classify each customer once per period, comparing the month before the period with its last month."""
    is_opening = "month = add_months(period_start, -1)"
    is_closing = "month = add_months(period_end, -1)"
    return _classify_movements(
        arr.select("*", explode_periods(periods))
        .filter(f"{is_opening} OR {is_closing}")
        .groupBy(*by, "period", "customer_id")
        .agg(
            *alias_columns(
                previous_arr=total("arr", where=is_opening),
                current_arr=total("arr", where=is_closing),
            )
        )
    )


def quarter_end_arr(arr: DataFrame) -> DataFrame:
    """Return the rows for the last month of each quarter, as ``quarter`` and ``ending_arr``."""
    return arr.filter("month(month) IN (3, 6, 9, 12)").selectExpr(
        "trunc(month, 'quarter') AS quarter", "arr AS ending_arr"
    )


def waterfall(arr: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``monthly_movements`` by month. ``unclassified_arr`` captures negative ARR, so every row reconciles."""
    return (
        monthly_movements(arr, by)
        .groupBy(*by, "month")
        .agg(*alias_columns(**movement_aggregates()))
    )


def waterfall_total(
    monthly: DataFrame, by: Sequence[str] = (), **extra_aggs: str
) -> DataFrame:
    """Roll up a waterfall to its first beginning ARR, total movements and last ending ARR. Empty input gives no row."""
    aggs = alias_columns(
        beginning_arr="min_by(beginning_arr, month)",
        **{name: f"sum({name})" for name in WATERFALL_MOVEMENTS},
        ending_arr="max_by(ending_arr, month)",
        **extra_aggs,
    )
    return monthly.groupBy(*by).agg(*aggs).filter("ending_arr IS NOT NULL")


def with_total_row(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Append a total row with a null month to a waterfall."""
    return union_all(monthly, waterfall_total(monthly, by))


def _with_calendar_columns(arr: DataFrame) -> DataFrame:
    return arr.withColumns(
        {"month_no": month_index("month"), "next_month": F.add_months("month", 1)}
    )


def _build_calendar_bridge(
    arr: DataFrame,
    first_invoices: DataFrame,
    through: date,
    by: Sequence[str],
    **extra_aggs: Column,
) -> DataFrame:
    is_reactivated = (
        "movement = 'new' AND trunc(first_invoice_date, 'month') IS DISTINCT FROM month"
    )
    movement_aggs = {
        **movement_aggregates(),
        "reactivated_arr": _sum_movement("reactivated"),
    }
    bridge_aggs = {
        name: movement_aggs[name]
        for name in ("beginning_arr", *BRIDGE_MOVEMENTS, "ending_arr")
    }
    monthly = (
        _month_over_month_movements(arr)
        .join(first_invoices, "customer_id", "left")
        .withColumn(
            "movement", F.expr(f"IF({is_reactivated}, 'reactivated', movement)")
        )
        .groupBy(*by, "month")
        .agg(*alias_columns(**bridge_aggs, **extra_aggs))
    )
    return fill_gaps(monthly, by, through)


def build_bridge(
    arr: DataFrame, first_invoices: DataFrame, through: date, by: Sequence[str] = ()
) -> DataFrame:
    """Build the ARR bridge by calendar month over the full history, separating reactivated customers from new ones.

    ``residual`` is the change not explained by the movements, and is nonzero only if a customer has negative ARR.
    Columns in ``by`` can come from either input; adding them to ``first_invoices`` (one row per customer) is cheaper.
    """
    expected_ending = "beginning_arr + new_arr + reactivated_arr + expansion_arr - contraction_arr - churned_arr"
    pct_cols = {
        name.replace("_arr", "_pct"): ratio(name, "beginning_arr")
        for name in BRIDGE_MOVEMENTS
    }
    monthly = _build_calendar_bridge(
        _with_calendar_columns(arr), first_invoices, through, by
    )
    return monthly.select(
        "*", *alias_columns(residual=f"ending_arr - ({expected_ending})", **pct_cols)
    )


def build_rolling_bridge(
    arr: DataFrame,
    first_invoices: DataFrame,
    through: date,
    months: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Build the ARR bridge over the trailing ``months`` at each month end, with gross and net revenue retention.

    Retention compares each customer's ARR at the start and end of the window, so customers both acquired and churned
    within it are excluded.
    """
    lookahead_window = time_series_window(["customer_id"], "month_no").rangeBetween(
        months, months
    )
    in_cohort = "current_arr > 0 AND later_arr >= 0"
    monthly = _build_calendar_bridge(
        _with_calendar_columns(arr).withColumn(
            "later_arr", money(F.first("arr").over(lookahead_window))
        ),
        first_invoices,
        through,
        by,
        will_lose=total(
            "current_arr - later_arr", where=f"{in_cohort} AND later_arr < current_arr"
        ),
        will_gain=total(
            "later_arr - current_arr", where=f"{in_cohort} AND later_arr > current_arr"
        ),
    )
    trailing_window = time_series_window(by).rowsBetween(1 - months, 0)
    rolling = monthly.withColumns(
        {
            "months_covered": F.count("month").over(trailing_window).cast("int"),
            "beginning_arr": F.first("beginning_arr").over(trailing_window),
            **{name: F.sum(name).over(trailing_window) for name in BRIDGE_MOVEMENTS},
            "lost": F.lag("will_lose", months).over(time_series_window(by)),
            "gained": F.lag("will_gain", months).over(time_series_window(by)),
        }
    )
    retention = alias_columns(
        grr=ratio("beginning_arr - lost", "beginning_arr"),
        nrr=ratio("beginning_arr - lost + gained", "beginning_arr"),
    )
    return rolling.select(
        *by,
        "month",
        "months_covered",
        "beginning_arr",
        *BRIDGE_MOVEMENTS,
        "ending_arr",
        *retention,
    )
