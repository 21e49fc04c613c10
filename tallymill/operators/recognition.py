"""Revenue recognition: the deferred revenue rollforward and the bridge from invoices to the ledger.

Lines are filtered to the few relevant accounts and aggregated per transaction before the join to the headers.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.dates import month_start
from tallymill.functions.measures import total
from tallymill.operators.billing import CREDIT_NOTE, INVOICE, subscription_accounts
from tallymill.operators.ledger import (
    near_accounts,
    filter_lines_by_accounts,
    posting_periods,
)
from tallymill.operators.series import sum_by_keys, fill_gaps, time_series_window
from tallymill.operators.statements import is_statement_line
from tallymill.policy import (
    CURRENT_LIABILITIES,
    DEFERRED_REVENUE,
    REVENUE,
    STANDARD_POLICY,
    AccountingPolicy,
)
from tallymill.runtime.sizing import broadcast_if_small

_IS_INVOICE = sql_in_list("tran_type", [INVOICE])


def deferred_revenue_rollforward(
    lines: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    periods: DataFrame,
    through: date,
) -> DataFrame:
    """Roll deferred revenue forward from opening to closing balance, per subsidiary and month.

    Invoices contribute their net amount. For other transactions, credits are additions; debits are ``recognized``
    if the same transaction credits revenue on any line, and are other reductions otherwise.
    """
    is_deferred = is_statement_line(CURRENT_LIABILITIES, DEFERRED_REVENUE)
    relevant_accounts = accounts.filter(
        f"{is_deferred} OR {sql_in_list('section', [REVENUE])}"
    )
    account_flags = broadcast_if_small(
        relevant_accounts.selectExpr("account_id", f"{is_deferred} AS is_deferred")
    )
    entries = (
        filter_lines_by_accounts(lines, relevant_accounts)
        .join(account_flags, "account_id")
        .filter("is_deferred OR amount < 0")
        .join(broadcast_if_small(posting_periods(periods)), "period_id")
        .groupBy(
            "transaction_id",
            *alias_columns(place="IF(is_deferred, struct(subsidiary_id, month), NULL)"),
        )
        .agg(
            *alias_columns(
                debits=total("amount", where="amount > 0"),
                credits=total("-amount", where="amount < 0"),
            )
        )
        .withColumn(
            "credits_revenue",
            F.bool_or(F.isnull("place")).over(Window.partitionBy("transaction_id")),
        )
        .filter("place IS NOT NULL")
        .join(transactions.select("transaction_id", "tran_type"), "transaction_id")
    )
    movements = {
        "invoiced": total("credits - debits", where=_IS_INVOICE),
        "other_additions": total("credits", where=f"NOT {_IS_INVOICE}"),
        "recognized": total("debits", where=f"NOT {_IS_INVOICE} AND credits_revenue"),
        "other_reductions": total(
            "debits", where=f"NOT {_IS_INVOICE} AND NOT credits_revenue"
        ),
    }
    monthly_movements = entries.groupBy("place.subsidiary_id", "place.month").agg(
        *alias_columns(**movements)
    )
    net_change = F.expr("invoiced + other_additions - recognized - other_reductions")
    closing_balance = F.sum(net_change).over(time_series_window(["subsidiary_id"]))
    return fill_gaps(monthly_movements, ["subsidiary_id"], through).select(
        "subsidiary_id",
        "month",
        *alias_columns(opening_balance=closing_balance - net_change),
        *movements,
        *alias_columns(closing_balance=closing_balance),
    )


def recognition_bridge(
    lines: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    periods: DataFrame,
    document_lines: DataFrame,
    customers: DataFrame,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Reconcile recurring fees billed to known customers with the ledger's subscription revenue, per month.

    ``recognized`` always equals ``mrr + posting_gap - moved_out + moved_in + other_invoices + credit_notes +
    other_entries``. Each large table is scanned once.
    """
    fee_accounts = subscription_accounts(accounts, policy)
    account_prefilter = near_accounts(
        accounts.filter(F.col("code").between(*policy.recurring_codes))
    )
    billed_lines, posted_lines = (
        df.filter(account_prefilter).join(fee_accounts, "account_id", "left_semi")
        for df in (document_lines.filter("is_mainline = 'F'"), lines)
    )
    posted_lines = posted_lines.join(
        broadcast_if_small(posting_periods(periods)), "period_id"
    )
    document_totals = sum_by_keys(
        ["transaction_id", "posted_in"],
        billed_lines.selectExpr("transaction_id", "amount AS billed"),
        posted_lines.selectExpr(
            "transaction_id", "month AS posted_in", "-amount AS posted"
        ),
    )
    keys = ["customer_id", "tran_type", "dated_in", "posted_in"]
    headers = transactions.withColumn("dated_in", month_start("tran_date")).join(
        document_totals, "transaction_id", "left"
    )
    totals = sum_by_keys(
        keys,
        headers.filter(f"{_IS_INVOICE} OR posted_in IS NOT NULL").select(
            *keys, "billed", "posted"
        ),
    )

    # Unpivot each total into a row for its transaction month (known customers' invoices only) and one for its posting month.
    unpivoted_df = (
        totals.join(
            customers.selectExpr("customer_id", "true AS is_known"),
            "customer_id",
            "left",
        )
        .withColumn("is_billing", F.expr(f"{_IS_INVOICE} AND is_known IS NOT NULL"))
        .selectExpr(
            "*",
            "stack(2, IF(is_billing, dated_in, NULL), true, posted_in, false) AS (month, by_date)",
        )
        .filter("month IS NOT NULL")
    )
    return unpivoted_df.groupBy("month").agg(
        *alias_columns(
            mrr=total("billed", where="by_date"),
            arr=total("billed * 12", where="by_date"),
            posting_gap=total("posted - billed", where="by_date"),
            moved_out=total("posted", where="by_date AND posted_in <> dated_in"),
            moved_in=total(
                "posted", where="NOT by_date AND is_billing AND posted_in <> dated_in"
            ),
            other_invoices=total("posted", where=f"{_IS_INVOICE} AND NOT is_billing"),
            credit_notes=total("posted", where=sql_in_list("tran_type", [CREDIT_NOTE])),
            other_entries=total(
                "posted",
                where=f"NOT {sql_in_list('tran_type', [INVOICE, CREDIT_NOTE])}",
            ),
            recognized=total("posted", where="NOT by_date"),
        )
    )
