"""Monthly close and planning queries: checklist, variances, forecasts and executive summaries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from decimal import Decimal
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import (
    close_tasks,
    efficiency,
    executive,
    forecast,
    statements,
    variance,
)
from tallymill.operators.deals import sales_summary
from tallymill.periods import Period, first_day
from tallymill.plans.books import BY_DEPARTMENT, BY_SUBSIDIARY, Books
from tallymill.plans.ledger import income_statement
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import materialize
from tallymill.settings import (
    AS_OF,
    BASE_CASE,
    CLOSE_MONTH,
    MATERIALITY_THRESHOLD,
    QUOTA,
    SCENARIOS,
    SIGNIFICANCE_THRESHOLD,
    Assumptions,
    Threshold,
)


def close_task_status(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each close task with its due date and red/amber/green (RAG) status."""
    return Books(spark, data_dir, policy).tasks(as_of)


def close_timeline(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the start, due and end dates and the late task count for each phase of each subsidiary's close."""
    return close_tasks.close_timeline(
        Books(spark, data_dir).table("close_task_log"), as_of, policy.holidays
    )


def variance_review(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    material: Threshold = MATERIALITY_THRESHOLD,
    significant: Threshold = SIGNIFICANCE_THRESHOLD,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return material and significant P&L budget variances for all closed months, with commentary."""
    books = Books(spark, data_dir, policy)
    close_period = Period.month(month)
    budget = materialize(books.budget().filter(F.col("month") < close_period.end))
    budget_period = Period(
        "budgeted",
        budget.agg(F.min("month")).first()[0] or close_period.end,
        close_period.end,
    )
    activity = books.activity(budget_period, only="statement = 'PL'")
    return variance.variance_review(
        activity, budget, close_period.start, material, significant, policy
    )


def bva_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Roll up year-to-date budget vs. actuals by P&L line item, section and department."""
    books = Books(spark, data_dir, policy)
    year_to_date = Period.year_to_date(month)
    return variance.variance_rollup(
        books.activity(year_to_date, by=BY_DEPARTMENT),
        books.budget(year_to_date),
        policy,
    )


def forecast_pl(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    scenarios: Sequence[Assumptions] = SCENARIOS,
    horizon: int = 12,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Forecast each subsidiary's P&L from its last month of actuals under each scenario."""
    income = income_statement(spark, data_dir, policy=policy)
    return forecast.forecast_pl(
        income, first_day(month), scenarios, horizon, BY_SUBSIDIARY
    )


def full_year_outlook(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    assumptions: Assumptions = BASE_CASE,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return each subsidiary's monthly P&L for the year: actuals through the last closed month, then forecast."""
    income = income_statement(spark, data_dir, policy=policy)
    return forecast.full_year_outlook(
        income, first_day(month), assumptions, BY_SUBSIDIARY
    )


def fitted_assumptions(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    months: int = 12,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Estimate each subsidiary's six forecast rates from its trailing actuals."""
    activity = Books(spark, data_dir, policy).activity(
        Period.ending(month, months), by=BY_SUBSIDIARY
    )
    return forecast.fit_assumptions(
        statements.income_statement(activity, BY_SUBSIDIARY), BY_SUBSIDIARY
    )


def trailing_growth(books: Books, month: str) -> DataFrame:
    """Compute ARR, retention and the SaaS magic number for the trailing twelve months through ``month``."""
    ttm_period = Period.ending(month, 12)
    return efficiency.growth_efficiency(*books.growth_inputs(ttm_period), [ttm_period])


def finance_flash(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    quota: Decimal = QUOTA,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the monthly executive summary: thirteen KPIs from the ledger, subscriptions and open deals."""
    books = Books(spark, data_dir, policy)
    activity, growth = run_concurrently(
        spark,
        partial(books.activity, Period.month(month), history_of=statements.IS_CASH),
        partial(trailing_growth, books, month),
    )
    results = statements.monthly_results(activity, policy=policy)
    return executive.finance_flash(
        results, growth, sales_summary(books.deals(), quota), first_day(month)
    )


def flash_top_movers(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    top_n: int = 3,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the accounts, customers and reps with the largest changes in the month, for the summary's callouts."""
    books = Books(spark, data_dir, policy)
    comparison_period = Period.ending(month, 2)
    return executive.top_movers(
        books.activity(comparison_period),
        books.recurring_arr(comparison_period),
        books.deals(),
        first_day(month),
        top_n,
    )
