"""Subscription queries: revenue, ARR movements, retention and unit economics."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import arr, efficiency, estimates, segments
from tallymill.operators.series import label_periods
from tallymill.periods import Period, first_day
from tallymill.plans.books import BY_SUBSIDIARY, Books
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import materialize
from tallymill.settings import AS_OF, CLOSE_MONTH, CLOSE_QUARTER


def customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return invoiced revenue by customer and month."""
    return (
        Books(spark, data_dir)
        .revenue()
        .select("customer_id", "month", "customer_name", "revenue")
    )


def recurring_revenue(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return MRR and ARR per customer, from subscription fees only."""
    return Books(spark, data_dir, policy).recurring_arr()


def first_invoice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's earliest invoice date, used to identify new business and assign sign-up cohorts."""
    return Books(spark, data_dir).first_invoices()


def sm_spend(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return monthly spend charged to sales departments, which the policy matches by name."""
    return Books(spark, data_dir, policy).sales_spend()


def period_slice(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str] = ("TTM", CLOSE_QUARTER, CLOSE_MONTH, "2025-01:2025-12"),
    as_of: date = AS_OF,
) -> DataFrame:
    """Label transactions with each reporting period they fall in."""
    transactions = Books(spark, data_dir).table("erp_transactions")
    return label_periods(
        transactions, "tran_date", [Period.parse(spec, as_of) for spec in periods]
    ).select(
        "period",
        "transaction_id",
        "period_start",
        "period_end",
        "tran_type",
        "tran_date",
        "customer_id",
    )


def arr_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each customer's month-over-month change in invoiced ARR as new, expansion, contraction or churn."""
    return arr.monthly_movements(materialize(Books(spark, data_dir).invoiced_arr()))


def arr_waterfall(
    spark: SparkSession, data_dir: str, *, period: str = "TTM", as_of: date = AS_OF
) -> DataFrame:
    """Build the monthly invoiced ARR waterfall for a period, with a zero opening balance and a total row."""
    invoiced_arr = materialize(
        Books(spark, data_dir).invoiced_arr(Period.parse(period, as_of))
    )
    return arr.with_total_row(arr.waterfall(invoiced_arr))


def arr_bridge(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the recurring ARR bridge by calendar month, with actual opening balances and reactivations broken out."""
    books = Books(spark, data_dir, policy)
    return arr.build_bridge(
        books.recurring_arr(), books.first_invoices(), first_day(month)
    )


def arr_bridge_by_industry(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the monthly ARR bridge by customer industry, to attribute growth and churn."""
    books = Books(spark, data_dir, policy)
    customers = books.first_invoices().join(books.segments(), "customer_id")
    return arr.build_bridge(
        books.recurring_arr(), customers, first_day(month), ["industry"]
    )


def rolling_arr(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    months: int = 12,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the ARR bridge over a rolling window at each month end, with gross and net retention."""
    books = Books(spark, data_dir, policy)
    return arr.build_rolling_bridge(
        books.recurring_arr(), books.first_invoices(), first_day(month), months
    )


def cohort_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute dollar and customer retention curves by sign-up quarter."""
    return segments.cohort_retention(
        Books(spark, data_dir, policy).recurring_arr(), first_day(month)
    )


def retention_by_industry(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "TTM",
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute gross and net revenue retention by customer industry for a period."""
    books = Books(spark, data_dir, policy)
    report_period = Period.parse(period, as_of)
    return segments.segment_retention(
        books.recurring_arr(*report_period.edges()),
        books.segments(),
        report_period,
        ["industry"],
    )


def arpu_segments(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute average ARR per paying customer, overall and by industry, size band and sign-up cohort."""
    books = Books(spark, data_dir, policy)
    report_period = Period.month(month)
    return segments.arpu(
        books.recurring_arr(report_period),
        books.segments(),
        books.first_invoices(),
        report_period.start,
    )


def _compute_unit_economics(
    books: Books, periods: Sequence[Period], by: Sequence[str] = ()
) -> DataFrame:
    (recurring_arr, sales_spend), activity = run_concurrently(
        books.spark,
        partial(books.growth_inputs, *periods, by=by),
        partial(books.activity, *periods, by=by),
    )
    if by:
        recurring_arr = recurring_arr.join(books.segments(), "customer_id")
    return efficiency.unit_economics(
        recurring_arr, sales_spend, activity, periods, by, books.policy
    )


def unit_economics(
    spark: SparkSession,
    data_dir: str,
    *,
    periods: Sequence[str] = ("TTM", "prior TTM", CLOSE_QUARTER),
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute retention, SaaS magic number, LTV, CAC and payback for each period."""
    return _compute_unit_economics(
        Books(spark, data_dir, policy), [Period.parse(spec, as_of) for spec in periods]
    )


def efficiency_bands(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "TTM",
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Rate the sales efficiency of each subsidiary with customers by magic number and LTV/CAC ratio."""
    books = Books(spark, data_dir, policy)
    subsidiaries = books.segments().select(*BY_SUBSIDIARY).dropna().distinct()
    metrics = _compute_unit_economics(
        books, [Period.parse(period, as_of)], BY_SUBSIDIARY
    )
    return efficiency.efficiency_bands(
        subsidiaries.join(metrics, list(BY_SUBSIDIARY), "left"), BY_SUBSIDIARY
    )


def magic_number_trend(
    spark: SparkSession,
    data_dir: str,
    *,
    quarter: str = CLOSE_QUARTER,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute the quarterly SaaS magic number using both same-quarter and prior-quarter sales spend."""
    books = Books(spark, data_dir, policy)
    return efficiency.magic_number_trend(
        books.recurring_arr(), books.sales_spend(), Period.quarter(quarter).start
    )


def saas_period_comparison(
    spark: SparkSession,
    data_dir: str,
    *,
    period: str = "TTM",
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compare key subscription metrics with the prior period of equal length, marking each as improved or declined."""
    current_period = Period.parse(period, as_of)
    periods = (current_period, current_period.preceding())
    return efficiency.compare_periods(
        _compute_unit_economics(Books(spark, data_dir, policy), periods), *periods
    )


def approx_billed_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct invoiced customers per subsidiary for each month and its trailing twelve months."""
    return estimates.estimate_billed_customers(
        Books(spark, data_dir).table("erp_transactions"), BY_SUBSIDIARY
    )


def approx_customer_arr_quantiles(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute approximate customer ARR quantiles by month, for defining size tiers."""
    return estimates.estimate_arr_quantiles(
        Books(spark, data_dir, policy).recurring_arr()
    )
