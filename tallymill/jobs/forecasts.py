"""Forecast reports: actuals versus earlier forecasts, and the full-year P&L under multiple scenarios."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import forecast, statements, variance
from tallymill.operators.accounts import classify_accounts
from tallymill.operators.controls import itemized, require_itemized_totals_match
from tallymill.periods import Period, first_day, shift_month
from tallymill.plans.books import BY_SUBSIDIARY, Books
from tallymill.plans.ledger import income_statement
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.settings import (
    BASE_CASE,
    CLOSE_MONTH,
    MATERIALITY_THRESHOLD,
    SCENARIOS,
    Assumptions,
    Threshold,
)
from tallymill.sinks.outputs import OutputFolder

_DEFAULT_CUTOFFS = 4


def _line_order() -> Column:
    return F.array_position(F.lit(list(statements.INCOME_LINES)), F.col("line"))


@scratch_scope()
def forecast_variance_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    cutoffs: Sequence[str] | None = None,
    assumptions: Assumptions = BASE_CASE,
    material: Threshold = MATERIALITY_THRESHOLD,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Compare each subsidiary's actual P&L with the forecasts as of earlier closes, and explain material variances.

    ``cutoffs`` are the months of those closes, by default the four before ``month``. Returns the full comparison.
    """
    close_month = first_day(month)
    cutoff_months = set(map(first_day, cutoffs or ())) or {
        shift_month(close_month, -n - 1) for n in range(_DEFAULT_CUTOFFS)
    }
    if max(cutoff_months) >= close_month:
        raise ValueError(f"every cutoff must lie before {month}")
    income = materialize(income_statement(spark, data_dir, policy=policy))
    income_by_cutoff = income.withColumn(
        "cutoff", F.explode(F.lit(sorted(cutoff_months)))
    )
    keys = ("cutoff", *BY_SUBSIDIARY)
    projected = forecast.forecast_pl(
        income_by_cutoff, F.col("cutoff"), [assumptions], by=keys
    )
    in_horizon = (F.col("month") > F.col("cutoff")) & (F.col("month") <= close_month)
    comparison = variance.forecast_variance(
        income_by_cutoff.filter(in_horizon),
        projected.filter(in_horizon),
        keys,
        material,
    )
    sort_cols = (*keys, "month", _line_order())
    with OutputFolder(spark, output, file_format).publish(
        month=month, assumptions=assumptions._asdict()
    ) as snapshot:
        snapshot.write(
            actual_vs_forecast=comparison.drop("comment").orderBy(*sort_cols),
            material_variances=comparison.filter("is_material").orderBy(*sort_cols),
        )
    return snapshot.read("actual_vs_forecast")


@scratch_scope()
def reforecast_pl_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    scenarios: Sequence[Assumptions] = SCENARIOS,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Reforecast every line of the year's P&L under each scenario and compare it with the original budget.

    Months through ``month`` are locked to actuals. Returns the statement, with a total per scenario and line.
    """
    if len({case.scenario for case in scenarios}) < len(scenarios):
        raise ValueError("scenarios need different names")
    books = Books(spark, data_dir, policy)
    activity = materialize(
        books.activity(Period.year_to_date(month), only="statement = 'PL'")
    )
    budget_pl = statements.income_statement(
        classify_accounts(books.budget(Period.year_of(month)), policy)
    )
    actual_pl = statements.income_statement(activity)
    full_year_pl = forecast.reforecast_pl(
        actual_pl, books.deals(), budget_pl, first_day(month), scenarios
    )
    with OutputFolder(spark, output, file_format).publish(month=month) as snapshot:
        snapshot.write(
            statement=full_year_pl.orderBy(
                "scenario", _line_order(), F.asc_nulls_last("month")
            ),
            assumptions=forecast.build_assumptions_table(spark, scenarios),
        )
        actuals_exprs = {
            name: f"IF(basis = 'actual' AND line = '{name}', amount, 0)"
            for name in statements.EARNINGS_EXPRS
        }
        keys = ["scenario", "month"]
        expected = itemized(
            activity.select("*", forecast.explode_scenarios(scenarios)),
            keys,
            **statements.EARNINGS_EXPRS,
        )
        require_itemized_totals_match(
            {
                "the locked months": (
                    expected,
                    itemized(snapshot.read("statement"), keys, **actuals_exprs),
                )
            }
        )
    return snapshot.read("statement")
