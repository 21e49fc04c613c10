"""Income statement forecasts. Growth compounds monthly, by the twelfth root of the annual growth factor."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import literal_struct_array, alias_columns
from tallymill.functions.dates import month_index, month_start, utc_date
from tallymill.functions.measures import ratio, total
from tallymill.operators.accounts import classify_accounts
from tallymill.operators.series import sum_by_keys, unpivot_lines, time_series_window
from tallymill.operators.statements import INCOME_LINES, income_statement
from tallymill.periods import shift_month
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.settings import Assumptions

PROJECTED_COLUMNS = (
    "revenue",
    "gross_margin",
    "sales_marketing",
    "research",
    "general_admin",
    "ebit",
    "tax",
    "net_income",
)
_PROJECTED_REVENUE_SQL = "base_revenue * pow(1 + growth, months_ahead / 12)"


def explode_scenarios(scenarios: Sequence[Assumptions]) -> Column:
    """Return a generator expression that yields one row per scenario, with the fields of ``Assumptions``."""
    field_types = dict.fromkeys(Assumptions._fields, "double") | {"scenario": "string"}
    return F.inline(literal_struct_array(scenarios, **field_types))


def build_assumptions_table(
    spark: SparkSession, scenarios: Sequence[Assumptions]
) -> DataFrame:
    return spark.range(1, numPartitions=1).select(explode_scenarios(scenarios))


def _project_income_lines(rows: DataFrame) -> DataFrame:
    """Derive the P&L lines from each row's ``revenue`` and assumptions. Losses do not produce a tax credit."""
    return rows.selectExpr(
        "*",
        "revenue * gross_margin_pct AS gross_margin",
        "revenue * sm_pct AS sales_marketing",
        "revenue * rd_pct AS research",
        "revenue * ga_pct AS general_admin",
        "gross_margin - sales_marketing - research - general_admin AS ebit",
        "greatest(ebit, 0) * tax_rate AS tax",
        "ebit - tax AS net_income",
    )


def _baseline_aggregates() -> list[Column]:
    return alias_columns(base_month="max(month)", base_revenue="max_by(revenue, month)")


def forecast_pl(
    income: DataFrame,
    through: date | Column,
    scenarios: Sequence[Assumptions],
    horizon: int = 12,
    by: Sequence[str] = (),
) -> DataFrame:
    """Project each group's P&L for ``horizon`` months from its last actual month, under every scenario."""
    if horizon < 1:
        raise ValueError("the horizon must be at least one month")
    forecast_months = (
        income.filter(F.col("month") <= through)
        .groupBy(*by)
        .agg(*_baseline_aggregates())
        .filter("base_month IS NOT NULL")
        .select("*", explode_scenarios(scenarios))
        .selectExpr("*", f"explode(sequence(1, {horizon:d})) AS months_ahead")
        .selectExpr(
            "*",
            "add_months(base_month, months_ahead) AS month",
            f"{_PROJECTED_REVENUE_SQL} AS revenue",
        )
    )
    return _project_income_lines(forecast_months).select(
        *by, "scenario", "month", *PROJECTED_COLUMNS
    )


def full_year_outlook(
    income: DataFrame,
    last_closed: date,
    assumptions: Assumptions,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return twelve months of P&L for each group with postings by ``last_closed``, on an actual or forecast ``basis``.

    Closed months without postings are 0. Later months grow from the group's latest actual month, as in ``forecast_pl``.
    """
    actuals = income.filter(F.col("month") <= last_closed)
    actuals_struct = F.struct(*PROJECTED_COLUMNS)
    current_year_entry = F.when(
        F.year("month") == last_closed.year, F.struct("month", actuals_struct)
    )
    months = (
        actuals.groupBy(*by)
        .agg(
            *_baseline_aggregates(),
            *alias_columns(
                by_month=F.map_from_entries(F.collect_list(current_year_entry))
            ),
        )
        .filter("base_month IS NOT NULL")
        .withColumn(
            "month",
            F.explode(
                F.lit(
                    [
                        last_closed.replace(month=month_number)
                        for month_number in range(1, 13)
                    ]
                )
            ),
        )
        .select("*", explode_scenarios([assumptions]))
        .withColumn("months_ahead", month_index("month") - month_index("base_month"))
        .selectExpr(
            "*",
            "try_element_at(by_month, month) AS booked",
            f"{_PROJECTED_REVENUE_SQL} AS revenue",
        )
    )
    is_closed = F.col("month") <= last_closed
    line_columns = {
        name: F.when(is_closed, F.expr(f"nvl(booked.{name}, 0)")).otherwise(F.col(name))
        for name in PROJECTED_COLUMNS
    }
    basis = F.when(is_closed, "actual").otherwise("forecast")
    return _project_income_lines(months).select(
        *by, "month", *alias_columns(basis=basis, **line_columns)
    )


def fit_assumptions(income: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Estimate the forecast rates from months with revenue: growth by a log-linear fit, the rest as ratios of sums."""
    slope = F.regr_slope(F.log("revenue"), month_index("month"))
    rate_numerators = {
        "gross_margin_pct": "gross_margin",
        "sm_pct": "sales_marketing",
        "rd_pct": "research",
        "ga_pct": "general_admin",
    }
    return (
        income.filter("revenue > 0")
        .groupBy(*by)
        .agg(
            *alias_columns(
                months_used="CAST(count(*) AS int)",
                growth=F.expm1(slope * 12),
                **{
                    rate: ratio(f"sum({line})", "sum(revenue)")
                    for rate, line in rate_numerators.items()
                },
                tax_rate=ratio("sum(tax)", "greatest(sum(ebt), 0)"),
            )
        )
    )


def generate_year_months(spark: SparkSession, year: int) -> DataFrame:
    return spark.range(1, 13, numPartitions=1).selectExpr(
        f"make_date({year:d}, id, 1) AS month"
    )


def budgeted_income(
    budget: DataFrame, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return monthly ``budget_revenue`` and ``budget_net_income`` from the budget's income statement."""
    statement = income_statement(classify_accounts(budget, policy))
    return statement.selectExpr(
        "month", "revenue AS budget_revenue", "net_income AS budget_net_income"
    )


def _combine_actuals_and_forecast(
    income: DataFrame,
    deals: DataFrame,
    monthly_budget: DataFrame,
    last_closed: date,
    scenarios: Sequence[Assumptions],
) -> DataFrame:
    """Return one row per scenario and month of the year, with ``basis``, all P&L lines and the budget columns.

    Months through ``last_closed`` use actuals, and later months are projected from that month's revenue. Each open deal
    also adds a twelfth of its probability-weighted amount to every month from its expected close onward, as
    ``deal_revenue``. Overdue deals start in the first projected month, and deals without a close date are excluded.
    """
    open_deals = deals.filter("is_open AND closed_at IS NOT NULL").select(
        *alias_columns(
            month=F.greatest(
                month_start(utc_date("closed_at")), F.lit(shift_month(last_closed, 1))
            ),
            starting_deals="amount * probability / 100 / 12",
        )
    )
    actuals = income.select(
        "month", *alias_columns(**{f"booked_{name}": name for name in INCOME_LINES})
    )
    months = sum_by_keys(
        ["month"],
        generate_year_months(income.sparkSession, last_closed.year),
        actuals,
        monthly_budget,
        open_deals,
    )
    inputs = months.filter(F.year("month") == last_closed.year).withColumns(
        {
            "months_ahead": month_index("month") - month_index(F.lit(last_closed)),
            "base_revenue": F.max(
                F.when(F.col("month") == last_closed, F.col("booked_revenue"))
            ).over(time_series_window([])),
            "deal_revenue": F.sum("starting_deals").over(time_series_window([])),
        }
    )
    revenue_forecast = inputs.select("*", explode_scenarios(scenarios)).selectExpr(
        "*", f"{_PROJECTED_REVENUE_SQL} + deal_revenue AS revenue"
    )
    forecast_formulas = {name: name for name in PROJECTED_COLUMNS} | {
        "cost_of_revenue": "revenue - gross_margin",
        "opex": "sales_marketing + research + general_admin",
        "other_expense": "0D",
        "ebt": "ebit",
    }
    line_columns = {
        name: F.expr(f"IF(months_ahead > 0, {formula}, booked_{name})")
        for name, formula in forecast_formulas.items()
    }
    basis = F.expr("IF(months_ahead > 0, 'forecast', 'actual')")
    return _project_income_lines(revenue_forecast).withColumns(
        {**line_columns, "basis": basis}
    )


def reforecast(
    activity: DataFrame,
    deals: DataFrame,
    monthly_budget: DataFrame,
    last_closed: date,
    assumptions: Assumptions,
) -> DataFrame:
    """Compare actuals through ``last_closed`` and a forecast for the rest of its calendar year with ``budgeted_income``."""
    return _combine_actuals_and_forecast(
        income_statement(activity), deals, monthly_budget, last_closed, [assumptions]
    ).selectExpr(
        "month",
        "basis",
        "revenue",
        "deal_revenue",
        "net_income",
        "budget_revenue",
        "budget_net_income",
        "revenue - budget_revenue AS revenue_variance",
        "net_income - budget_net_income AS net_income_variance",
    )


def reforecast_pl(
    income: DataFrame,
    deals: DataFrame,
    budget: DataFrame,
    last_closed: date,
    scenarios: Sequence[Assumptions],
) -> DataFrame:
    """Reforecast every P&L line under every scenario, with annual totals. ``budget`` is also an income statement."""
    monthly_budget = budget.select(
        "month", *alias_columns(**{f"budget_{name}": name for name in INCOME_LINES})
    )
    months = _combine_actuals_and_forecast(
        income, deals, monthly_budget, last_closed, scenarios
    )
    unpivoted = months.select(
        "scenario",
        "month",
        "basis",
        unpivot_lines(INCOME_LINES, amount="{}", budget="budget_{}"),
    )
    group_keys = ["scenario", "line", "month"]
    aggregates = alias_columns(
        basis="IF(grouping(month) = 1, 'year', min(basis))",
        amount="sum(amount)",
        budget=total("budget"),
    )
    return (
        unpivoted.groupingSets([group_keys, group_keys[:2]], *group_keys)
        .agg(*aggregates)
        .selectExpr("*", "amount - budget AS variance")
    )
