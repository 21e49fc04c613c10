"""Revenue and spend aggregations over ERP transaction headers and lines.

Lines are aggregated per transaction before they are joined to headers. The join reuses that partitioning, so the
aggregation adds no shuffle, and partial aggregation reduces a very large transaction to one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import any_of, alias_columns, sql_in_list
from tallymill.functions.dates import month_index, month_start, in_periods
from tallymill.functions.measures import money, total
from tallymill.functions.text import folded, contains_any
from tallymill.operators.accounts import parse_account_code
from tallymill.operators.matching import in_any_range, in_key_ranges
from tallymill.operators.series import time_series_window
from tallymill.periods import Period
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.sizing import broadcast_if_small

# ERP document type codes.
INVOICE = "CustInvc"
PAYMENT = "CustPymt"
SUPPLIER_PAYMENT = "VendPymt"
CREDIT_NOTE = "CustCred"
SALES_ORDER = "SalesOrd"
SPEND_DOCUMENT_TYPES = ("VendBill", "Journal", "ExpRept")


def _is_document(doc_types: Sequence[str], periods: Sequence[Period]) -> Column:
    return F.expr(sql_in_list("tran_type", doc_types)) & in_periods(
        "tran_date", periods
    )


def documents(
    transactions: DataFrame, doc_types: Sequence[str], periods: Sequence[Period] = ()
) -> DataFrame:
    """Filter headers by document type and period, and add the transaction ``month``."""
    return transactions.filter(_is_document(doc_types, periods)).withColumn(
        "month", month_start("tran_date")
    )


def filter_invoices(
    transactions: DataFrame, periods: Sequence[Period] = ()
) -> DataFrame:
    return documents(transactions, [INVOICE], periods)


def document_totals(lines: DataFrame) -> DataFrame:
    """Aggregate ``line_count`` and ``amount`` per document, excluding the header line, which repeats the total."""
    detail_lines = lines.filter("is_mainline = 'F'")
    return detail_lines.groupBy("transaction_id").agg(
        *alias_columns(line_count="count(*)", amount="sum(amount)")
    )


def _documents_with_totals(
    transactions: DataFrame,
    lines: DataFrame,
    doc_types: Sequence[str],
    periods: Sequence[Period],
) -> DataFrame:
    headers = documents(transactions, doc_types, periods)
    if periods:
        lines = lines.filter(in_key_ranges(headers, "transaction_id", per="month"))
    return headers.join(document_totals(lines), "transaction_id")


def customer_revenue(
    transactions: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    periods: Sequence[Period] = (),
) -> DataFrame:
    """Aggregate invoiced ``revenue``, ``invoice_count`` and ``last_entered_at`` per known customer and month.

    Customers are joined after the aggregation to avoid skew: by then, each has only one row per month.
    """
    return (
        _documents_with_totals(transactions, lines, [INVOICE], periods)
        .groupBy("customer_id", "month")
        .agg(
            *alias_columns(
                invoice_count="count(*)",
                revenue=total("amount"),
                last_entered_at="max(created_at)",
            )
        )
        .join(customers.select("customer_id", "customer_name"), "customer_id")
    )


def annualize_revenue(revenue: DataFrame) -> DataFrame:
    """Treat each customer's monthly revenue as ``mrr`` and multiply it by 12 to get ``arr``."""
    return revenue.selectExpr(
        "customer_id", "month", "revenue AS mrr", "revenue * 12 AS arr"
    )


def subscription_accounts(accounts: DataFrame, policy: AccountingPolicy) -> DataFrame:
    """Return a lookup table of recurring-fee account IDs, flagged with ``is_fee``."""
    fee_accounts = accounts.filter(
        parse_account_code().between(*policy.recurring_codes)
    )
    return broadcast_if_small(fee_accounts.selectExpr("account_id", "true AS is_fee"))


def _sales_departments(units: DataFrame, policy: AccountingPolicy) -> DataFrame:
    sales_units = units.filter(
        F.expr("kind = 'department'")
        & contains_any("unit_name", policy.sales_department_names)
    )
    return broadcast_if_small(
        sales_units.selectExpr("unit_id AS department_id", "true AS is_sales")
    )


def recurring_revenue(
    transactions: DataFrame,
    lines: DataFrame,
    customers: DataFrame,
    accounts: DataFrame,
    periods: Sequence[Period] = (),
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compute ``mrr`` and ``arr`` per customer and month from subscription fees, not services or one-time charges."""
    fee_lines = lines.join(
        subscription_accounts(accounts, policy), "account_id", "left_semi"
    )
    return annualize_revenue(
        customer_revenue(transactions, fee_lines, customers, periods)
    )


def find_billing_gaps(monthly_revenue: DataFrame, close_month: date) -> DataFrame:
    """Find runs of unbilled months after a month with revenue, given ``customer_revenue`` through ``close_month``.

    A gap is ``to_confirm`` if it starts in the close month, and ``lapsed`` if it starts earlier and is still open.
    Otherwise it is ``caught_up`` if the next billed month has an invoice for itself and for each missed month, or
    ``skipped`` if not.
    """
    next_billed = F.lead(F.struct("month", "revenue", "invoice_count")).over(
        time_series_window(["customer_id"])
    )
    months_missed = F.nvl(
        month_index("after.month") - 1, month_index(F.lit(close_month))
    ) - month_index("month")
    status = """CASE WHEN after IS NULL THEN IF(months_missed = 1, 'to_confirm', 'lapsed')
                     ELSE IF(after.invoice_count > months_missed, 'caught_up', 'skipped') END"""
    gaps = monthly_revenue.withColumn("after", next_billed).withColumn(
        "months_missed", months_missed
    )
    return gaps.filter("revenue > 0 AND months_missed > 0").select(
        "customer_id",
        *alias_columns(
            gap_start="add_months(month, 1)", gap_end="add_months(month, months_missed)"
        ),
        "months_missed",
        *alias_columns(
            mrr_before="revenue",
            expected_amount=money("revenue * months_missed"),
            mrr_after="after.revenue",
        ),
        *alias_columns(invoices_after="after.invoice_count", status=status),
    )


def first_invoices(transactions: DataFrame) -> DataFrame:
    """Return the date and quarter of each customer's first invoice."""
    return (
        filter_invoices(transactions)
        .groupBy("customer_id")
        .agg(
            *alias_columns(
                first_invoice_date="min(tran_date)",
                signup_quarter="trunc(min(tran_date), 'quarter')",
            )
        )
    )


def customer_segments(customers: DataFrame) -> DataFrame:
    """Return each customer's subsidiary and normalized industry, defaulting blank industries to ``unknown``."""
    industry = F.nvl(F.nullif(folded("industry"), F.lit("")), F.lit("unknown"))
    return customers.select(
        "customer_id", "subsidiary_id", *alias_columns(industry=industry)
    )


def sales_spend(
    transactions: DataFrame,
    lines: DataFrame,
    units: DataFrame,
    by: Sequence[str] = (),
    periods: Sequence[Period] = (),
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Sum sales departments' bills, journals and expense reports per month and the header columns in ``by``."""
    sales_lines = lines.join(
        _sales_departments(units, policy), "department_id", "left_semi"
    )
    return (
        _documents_with_totals(transactions, sales_lines, SPEND_DOCUMENT_TYPES, periods)
        .groupBy(*by, "month")
        .agg(*alias_columns(line_count="sum(line_count)", net_amount=total("amount")))
        .withColumn("spend", F.abs("net_amount"))
    )


class Measure(NamedTuple):
    """Line and header predicates that select the amounts to sum. All matching documents fall within ``during``."""

    lines: Column
    headers: Column
    during: Sequence[Period] = ()

    @classmethod
    def invoiced(cls, *periods: Period) -> Measure:
        return cls(F.lit(True), _is_document([INVOICE], periods), periods)

    @classmethod
    def fees(cls, *periods: Period) -> Measure:
        return cls(F.col("is_fee"), _is_document([INVOICE], periods), periods)

    @classmethod
    def sales_spend(cls, *periods: Period) -> Measure:
        return cls(
            F.col("is_sales"), _is_document(SPEND_DOCUMENT_TYPES, periods), periods
        )


def monthly_totals(
    transactions: DataFrame,
    lines: DataFrame,
    accounts: DataFrame,
    units: DataFrame,
    measures: Mapping[str, Measure],
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Aggregate several measures per customer, subsidiary and month in a single scan of the lines.

    A measure is null where it has no matching lines. An initial scan of the headers collects each measure's
    transaction ID range per month, and lines outside those ranges are filtered out before the aggregation.
    """
    key = F.col("transaction_id")
    headers = transactions.filter(
        any_of(measure.headers for measure in measures.values())
    )
    headers = headers.withColumn("month", month_start("tran_date"))
    matching_ids = {
        name: F.when(measure.headers, key) for name, measure in measures.items()
    }
    id_bounds = {
        name: F.array(F.min(ids), F.max(ids)) for name, ids in matching_ids.items()
    }
    monthly_bounds = headers.groupBy("month").agg(*alias_columns(**id_bounds)).collect()
    range_filters = {
        name: in_any_range("transaction_id", (row[name] for row in monthly_bounds))
        for name in measures
    }
    filters = {
        name: measure.lines & range_filters[name] for name, measure in measures.items()
    }
    per_document = (
        lines.filter(F.expr("is_mainline = 'F'") & any_of(range_filters.values()))
        .join(subscription_accounts(accounts, policy), "account_id", "left")
        .join(_sales_departments(units, policy), "department_id", "left")
        .filter(any_of(filters.values()))
        .groupBy(key)
        .agg(
            *alias_columns(
                **{
                    name: F.sum(F.when(cond, F.expr("nvl(amount, 0)")))
                    for name, cond in filters.items()
                }
            )
        )
    )
    sums = {
        name: F.sum(F.when(measure.headers, F.col(name)))
        for name, measure in measures.items()
    }
    joined = headers.join(per_document, "transaction_id")
    return joined.groupBy("customer_id", "subsidiary_id", "month").agg(
        *alias_columns(**sums)
    )


def arr_from_totals(totals: DataFrame, measure: str, customers: DataFrame) -> DataFrame:
    """Derive ``mrr`` and ``arr`` per known customer and month from one ``monthly_totals`` measure."""
    revenue = (
        totals.dropna(subset=measure)
        .groupBy("customer_id", "month")
        .agg(*alias_columns(revenue=total(measure)))
    )
    return annualize_revenue(revenue.join(customers, "customer_id", "left_semi"))


def spend_from_totals(
    totals: DataFrame, measure: str, by: Sequence[str] = ()
) -> DataFrame:
    """Sum one ``monthly_totals`` measure into a ``net_amount`` per month."""
    return (
        totals.dropna(subset=measure)
        .groupBy(*by, "month")
        .agg(*alias_columns(net_amount=total(measure)))
    )
