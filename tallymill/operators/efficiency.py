"""Growth efficiency metrics: retention, magic number, lifetime value (LTV) and customer acquisition cost (CAC)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.measures import (
    money,
    ratio,
    ratio_or_zero,
    relative_change,
    classify_trend,
)
from tallymill.functions.text import contains_any
from tallymill.operators.arr import (
    movement_aggregates,
    period_movements,
    quarter_end_arr,
    waterfall_total,
)
from tallymill.operators.series import (
    sum_by_keys,
    unpivot_metrics,
    explode_periods,
    fill_gaps,
    label_periods,
    time_series_window,
)
from tallymill.periods import Period
from tallymill.policy import COST_OF_REVENUE, REVENUE, STANDARD_POLICY, AccountingPolicy

UNIT_ECONOMICS_COLUMNS = (
    "beginning_arr",
    "ending_arr",
    "new_customers",
    "active_customers",
    "churn_rate",
    "grr",
    "nrr",
    "gross_margin_pct",
    "spend",
    "implementation_spend",
    "magic_number",
    "ltv",
    "cac",
    "ltv_cac",
    "payback_months",
)
HEADLINE_COLUMNS = (
    "ending_arr",
    "mrr",
    "new_arr",
    "expansion_arr",
    "grr",
    "nrr",
    "spend",
    "magic_number",
    "ltv",
    "ltv_cac",
    "payback_months",
    "win_rate",
    "avg_cycle_days",
    "avg_deal_size",
)
COMPARED_METRICS = (
    "ending_arr",
    "active_customers",
    "grr",
    "nrr",
    "magic_number",
    "ltv_cac",
    "cac",
    "payback_months",
)
LOWER_IS_BETTER = ("cac", "payback_months")

# Each rating scale has three thresholds and the labels of the four resulting bands.
MAGIC_NUMBER_SCALE = (
    (0.5, 0.75, 1.0),
    ("inefficient", "acceptable", "efficient", "highly efficient"),
)
LTV_CAC_SCALE = (
    (1.0, 3.0, 5.0),
    ("losing money", "needs improvement", "healthy", "very healthy"),
)


def growth_efficiency(
    arr: DataFrame,
    spend: DataFrame,
    periods: Sequence[Period],
    by: Sequence[str] = (),
    further: Sequence[DataFrame] = (),
) -> DataFrame:
    """Compute ARR movements, retention and the magic number per period, using actual opening ARR.

    ``spend`` is the output of ``billing.sales_spend``. Columns of any extra DataFrames in ``further`` are also summed
    per period and ``by``. If ``by`` is empty, periods with no activity still get a row.
    """
    keys = (*by, "period")
    counts = {
        "new_customers": "count_if(movement = 'new')",
        "active_customers": "count_if(current_arr > 0)",
    }
    inputs = [
        period_movements(arr, periods, by)
        .groupBy(*keys)
        .agg(*alias_columns(**movement_aggregates(), **counts)),
        label_periods(spend, "month", periods).select(*keys, "net_amount"),
        *further,
    ]
    if not by:
        inputs.append(
            arr.sparkSession.range(1, numPartitions=1)
            .select(explode_periods(periods))
            .select("period")
        )
    return sum_by_keys(keys, *inputs).select(
        "*",
        *alias_columns(
            spend="abs(net_amount)",
            churn_rate=ratio("contraction_arr + churned_arr", "beginning_arr"),
            grr="1 - churn_rate",
            nrr=F.col("grr") + ratio("expansion_arr", "beginning_arr"),
            magic_number=ratio("ending_arr - beginning_arr", "spend"),
        ),
    )


def unit_economics(
    arr: DataFrame,
    spend: DataFrame,
    activity: DataFrame,
    periods: Sequence[Period],
    by: Sequence[str] = (),
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Extend ``growth_efficiency`` with LTV, CAC and payback, using margin and implementation cost from the ledger.

    A metric with a zero denominator is null, and the null propagates to all metrics derived from it.
    """
    in_code_range = F.col("code").between(*policy.implementation_codes)
    is_implementation = in_code_range & contains_any(
        "account_name", policy.implementation_names
    )
    ledger = label_periods(activity.drop("period_start"), "month", periods).select(
        *by,
        "period",
        *alias_columns(
            revenue=f"IF({sql_in_list('section', [REVENUE])}, -amount, 0)",
            gross_margin=f"IF({sql_in_list('section', [REVENUE, COST_OF_REVENUE])}, -amount, 0)",
            implementation_spend=F.when(is_implementation, F.col("amount")),
        ),
    )
    metric_cols = alias_columns(
        gross_margin_pct=ratio("gross_margin", "revenue"),
        ltv=ratio("(new_arr + expansion_arr) * gross_margin_pct", "churn_rate"),
        cac=ratio("spend + implementation_spend", "new_customers"),
        ltv_cac=ratio("ltv", "cac"),
        arpu=ratio("ending_arr", "active_customers"),
        payback_months=ratio("cac", "gross_margin_pct * arpu / 12"),
    )
    growth = growth_efficiency(arr, spend, periods, by, further=[ledger])
    return growth.select("*", *metric_cols).select(
        *by, "period", *UNIT_ECONOMICS_COLUMNS
    )


def magic_number_trend(
    arr: DataFrame, spend: DataFrame, last_quarter: date
) -> DataFrame:
    """Compute the quarterly magic number: net new ARR divided by same-quarter and by prior-quarter sales spend.

    Both definitions are in use; the lagged one accounts for the delay between spend and revenue. The series starts
    at the first quarter with ending ARR or spend. That quarter's opening ARR is unknown, so the metrics derived from
    it are null.
    """
    totals = sum_by_keys(
        ["quarter"],
        quarter_end_arr(arr),
        spend.selectExpr("trunc(month, 'quarter') AS quarter", "net_amount"),
    )
    quarter_window = time_series_window([], "quarter")
    quarters = fill_gaps(totals, [], last_quarter, axis="quarter", step=3).select(
        "quarter",
        "ending_arr",
        *alias_columns(
            net_new_arr=F.col("ending_arr") - F.lag("ending_arr").over(quarter_window),
            spend="abs(net_amount)",
            prior_spend=F.lag(F.abs("net_amount")).over(quarter_window),
        ),
    )
    return quarters.withColumns(
        {
            "magic_number": ratio("net_new_arr", "spend"),
            "lagged_magic_number": ratio("net_new_arr", "prior_spend"),
        }
    )


def _rate_metric(
    metric: str, thresholds: Sequence[float], ratings: Sequence[str]
) -> Column:
    """Bucket a metric into ratings. Lower bounds are inclusive, except that the top threshold must be exceeded."""
    value = F.col(metric)
    return (
        F.when(value < thresholds[0], ratings[0])
        .when(value < thresholds[1], ratings[1])
        .when(value <= thresholds[2], ratings[2])
        .when(value > thresholds[2], ratings[3])
    )


def efficiency_bands(economics: DataFrame, by: Sequence[str]) -> DataFrame:
    """Rate the magic number and LTV/CAC of ``unit_economics`` rows; a null metric gets a null rating."""
    return economics.select(
        *by,
        "magic_number",
        _rate_metric("magic_number", *MAGIC_NUMBER_SCALE).alias("magic_band"),
        "ltv_cac",
        _rate_metric("ltv_cac", *LTV_CAC_SCALE).alias("ltv_cac_band"),
    )


def compare_periods(
    economics: DataFrame, current: Period, prior: Period, by: Sequence[str] = ()
) -> DataFrame:
    """Compare two ``unit_economics`` periods, returning one row per key metric with its change and trend."""
    period_values = {
        name: F.max(F.when(F.col("period") == period.label, F.col("value")))
        for name, period in (("current_value", current), ("prior_value", prior))
    }
    change_cols = alias_columns(
        change="current_value - prior_value",
        change_pct=relative_change("current_value", "prior_value"),
        trend=classify_trend(
            "change", higher_is_better=f"NOT {sql_in_list('metric', LOWER_IS_BETTER)}"
        ),
    )
    metrics = unpivot_metrics(economics, COMPARED_METRICS, keep=[*by, "period"])
    return (
        metrics.groupBy(*by, "metric")
        .agg(*alias_columns(**period_values))
        .select("*", *change_cols)
    )


def headline_metrics(
    waterfall: DataFrame,
    spend: DataFrame,
    sales: DataFrame,
    gross_margin: float = 0.70,
    customer_count: int = 1,
) -> DataFrame:
    """Build the subscription report's one-row summary from a period's waterfall, spend and ``deals.sales_summary``.

    These are rough estimates that need no prior-period or ledger data. The waterfall opens at 0, so retention is
    based on the first month's ending ARR (or 1 if there is only one month). Efficiency metrics use placeholders: an
    opening ARR of 1 and the given ``gross_margin`` and ``customer_count``. Zero denominators yield 0. Prefer
    ``unit_economics`` for decision-making.
    """
    arr_totals = waterfall_total(
        waterfall,
        retention_base="IF(count(*) > 1, min_by(ending_arr, month), 1)",
        opening_arr="1",
    )
    margin = F.lit(gross_margin)
    metric_cols = alias_columns(
        mrr=money("ending_arr / 12"),
        lost_arr="contraction_arr + churned_arr",
        grr=ratio_or_zero("retention_base - lost_arr", "retention_base"),
        nrr=ratio_or_zero(
            "retention_base + expansion_arr - lost_arr", "retention_base"
        ),
        spend="abs(net_amount)",
        magic_number=ratio_or_zero("ending_arr - opening_arr", "spend"),
        ltv=ratio_or_zero(
            F.expr("new_arr + expansion_arr") * margin, ratio("lost_arr", "opening_arr")
        ),
        cac=ratio("spend", F.lit(customer_count)),
        ltv_cac=ratio_or_zero("ltv", "cac"),
        payback_months=ratio_or_zero(
            "cac", ratio("mrr", F.lit(customer_count)) * margin
        ),
    )
    inputs = sum_by_keys(
        [],
        arr_totals,
        spend.select("net_amount"),
        sales.select("win_rate", "avg_cycle_days", "avg_deal_size"),
    )
    return inputs.select("*", *metric_cols).select(*HEADLINE_COLUMNS)
