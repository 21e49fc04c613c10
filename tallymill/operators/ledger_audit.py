"""Audit checks that identify the transactions and lines behind reconciliation differences.

Lines are aggregated per transaction before the header join, so very large journals are reduced
map-side and every join is one-to-one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import add_business_days, utc_date
from tallymill.functions.measures import money, total
from tallymill.operators.billing import document_totals, filter_invoices
from tallymill.operators.ledger import (
    IS_POSTING_PERIOD,
    line_aggregates,
    posting_periods,
)
from tallymill.operators.matching import with_exists_flag
from tallymill.policy import REVENUE, STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.sizing import broadcast_if_small

REPORTED_DISPOSITIONS = ("unmapped", "balance_sheet", "profit_and_loss")


def classify_line_dispositions(
    lines: DataFrame, transactions: DataFrame, accounts: DataFrame, periods: DataFrame
) -> DataFrame:
    """Summarize all ledger lines by disposition: the statement they map to, or the first reason they are excluded."""
    totals = (
        with_exists_flag(lines, transactions, "transaction_id", "has_header")
        .groupBy("has_header", "account_id", "period_id")
        .agg(
            *line_aggregates(), *alias_columns(null_amounts="count_if(amount IS NULL)")
        )
        .join(
            accounts.selectExpr("account_id", "true AS has_account", "statement"),
            "account_id",
            "left",
        )
        .join(
            periods.selectExpr(
                "period_id", f"nvl({IS_POSTING_PERIOD}, false) AS is_posting"
            ),
            "period_id",
            "left",
        )
    )
    disposition = """CASE
        WHEN NOT has_header THEN 'no_transaction'
        WHEN has_account IS NULL THEN 'no_account'
        WHEN is_posting IS NULL THEN 'no_period'
        WHEN NOT is_posting THEN 'excluded_period'
        WHEN statement IS NULL THEN 'unmapped'
        WHEN statement = 'BS' THEN 'balance_sheet'
        ELSE 'profit_and_loss' END"""
    return totals.groupBy(*alias_columns(disposition=disposition)).agg(
        *alias_columns(
            line_count="sum(line_count)",
            null_amounts="sum(null_amounts)",
            debits=total("debits"),
            credits=total("credits"),
            net_amount=total("debits - credits"),
        )
    )


def find_unbalanced_transactions(
    lines: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Return transactions whose debits and credits differ, or whose lines have no header."""
    headers = transactions.selectExpr(
        "transaction_id", "tran_type", "tran_date", "true AS found"
    )
    return (
        lines.groupBy("transaction_id")
        .agg(*line_aggregates())
        .join(headers, "transaction_id", "left")
        .selectExpr(
            "transaction_id",
            "tran_type",
            "tran_date",
            "found IS NOT NULL AS has_header",
            "line_count",
            "debits",
            "credits",
            "debits - credits AS imbalance",
        )
        .filter("imbalance <> 0 OR NOT has_header")
    )


def find_cutoff_exceptions(
    lines: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    periods: DataFrame,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return postings outside their document's month (``shifted``) or entered after the period lock (``backdated``)."""
    lock_day = add_business_days(
        "last_day(month)", policy.lock_business_day, policy.holidays
    )
    months = posting_periods(periods).select(
        "period_id", *alias_columns(posted_month="month", lock_day=lock_day)
    )
    finding = F.when(
        F.expr("posted_month <> trunc(tran_date, 'month')"), "shifted"
    ).when(utc_date("created_at") > F.col("lock_day"), "backdated")
    return (
        lines.join(broadcast_if_small(accounts), "account_id", "left_semi")
        .join(broadcast_if_small(months), "period_id")
        .groupBy("transaction_id", "posted_month", "lock_day")
        .agg(*line_aggregates())
        .join(transactions, "transaction_id")
        .select(
            "transaction_id",
            "posted_month",
            "tran_type",
            "tran_date",
            "created_at",
            *alias_columns(finding=finding),
            "debits",
        )
        .filter("finding IS NOT NULL")
    )


def revenue_tie_out(
    transactions: DataFrame,
    document_lines: DataFrame,
    ledger_lines: DataFrame,
    accounts: DataFrame,
) -> DataFrame:
    """Return invoices whose billed total differs from the revenue posted to the ledger."""
    revenue_accounts = accounts.filter(F.col("section") == REVENUE).selectExpr(
        "account_id", "true AS is_revenue"
    )
    posted_revenue = (
        ledger_lines.join(broadcast_if_small(revenue_accounts), "account_id", "left")
        .groupBy("transaction_id")
        .agg(*alias_columns(posted=total("-amount", where="is_revenue")))
    )
    return (
        filter_invoices(transactions)
        .join(document_totals(document_lines), "transaction_id", "left")
        .join(posted_revenue, "transaction_id", "left")
        .select(
            "transaction_id",
            "customer_id",
            "tran_date",
            *alias_columns(
                billed_amount=money("amount"),
                posted_amount=money("posted"),
                difference="billed_amount - posted_amount",
                reason="IF(posted IS NULL, 'not_posted', 'amount_differs')",
            ),
        )
        .filter("difference <> 0")
    )
