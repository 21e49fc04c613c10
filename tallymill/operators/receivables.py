"""Accounts receivable balances and aging. Payments do not reference invoices, so they settle the oldest charges first (FIFO)."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.measures import money, total
from tallymill.operators.billing import CREDIT_NOTE, INVOICE, PAYMENT, documents
from tallymill.operators.series import time_series_window

# Inclusive upper bound, in days, of each aging bucket except the oldest.
AGING_BOUNDS = (30, 60, 90)
_CUSTOMER_DAY_KEYS = ["customer_id", "tran_date"]


def customer_documents(
    transactions: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Return invoices, payments and credit notes through ``as_of``, with their signed effect on the balance as ``value``."""
    headers = documents(transactions, [INVOICE, PAYMENT, CREDIT_NOTE]).filter(
        F.col("tran_date") <= as_of
    )
    gross_amounts = (
        lines.filter("is_mainline = 'T'")
        .groupBy("transaction_id")
        .agg(*alias_columns(gross=total("amount")))
    )
    signed_amount = f"IF({sql_in_list('tran_type', [INVOICE])}, gross, -gross)"
    return headers.join(gross_amounts, "transaction_id").select(
        "transaction_id",
        "tran_type",
        *_CUSTOMER_DAY_KEYS,
        *alias_columns(value=signed_amount),
    )


def settle_by_day(documents_df: DataFrame) -> DataFrame:
    """Compute the ``charged``, ``credited`` and still ``unsettled`` amounts per customer and day.

    Documents are pre-aggregated by day, so even the largest customer's window has at most one row per day.
    """
    aggregates = alias_columns(
        charged=total("value", where="value > 0"),
        credited=total("-value", where="value < 0"),
    )
    daily_totals = (
        documents_df.filter("customer_id IS NOT NULL")
        .groupBy(*_CUSTOMER_DAY_KEYS)
        .agg(*aggregates)
    )
    cumulative_charges = F.sum("charged").over(
        time_series_window(["customer_id"], "tran_date")
    )
    total_credits = F.sum("credited").over(Window.partitionBy("customer_id"))
    return daily_totals.withColumn(
        "unsettled",
        money(
            F.greatest(F.least("charged", cumulative_charges - total_credits), F.lit(0))
        ),
    )


def compute_aging(
    daily_settlements: DataFrame,
    customers: DataFrame,
    as_of: date,
    bounds: Sequence[int] = AGING_BOUNDS,
) -> DataFrame:
    """Compute aging buckets and unapplied credit from ``settle_by_day`` output, for customers with a non-zero balance."""
    if not bounds or any(low >= high for low, high in pairwise((-1, *bounds))):
        raise ValueError("the bucket bounds must be rising numbers of days")
    age_days = F.datediff(F.lit(as_of), "tran_date")
    buckets = {
        f"days_{low + 1}_{high}": age_days.between(low + 1, high)
        for low, high in pairwise((-1, *bounds))
    }
    buckets[f"days_over_{bounds[-1]}"] = age_days > bounds[-1]
    aggregates = {
        "balance": total("charged - credited"),
        **{
            name: total("unsettled", where=condition)
            for name, condition in buckets.items()
        },
        "unapplied": money("greatest(sum(credited - charged), 0)"),
        "oldest_open_date": "min(tran_date) FILTER (WHERE unsettled > 0)",
    }
    balances = (
        daily_settlements.groupBy("customer_id")
        .agg(*alias_columns(**aggregates))
        .filter("balance <> 0")
    )
    return balances.join(customers, "customer_id", "left").select(
        "customer_id", "customer_name", *aggregates
    )


def open_charges(
    documents_df: DataFrame, daily_settlements: DataFrame, as_of: date
) -> DataFrame:
    """Return the charges that are not fully settled, with ``open_amount`` and ``age_days``.

    Same-day charges have the same age. Each customer has at most one partially settled day, on which lower
    transaction IDs are settled first.
    """
    charges = documents_df.filter("value > 0").join(
        daily_settlements.filter("unsettled > 0"), _CUSTOMER_DAY_KEYS
    )
    reverse_running_total = F.sum("value").over(
        Window.partitionBy(*_CUSTOMER_DAY_KEYS, "alone").orderBy(
            F.desc("transaction_id")
        )
    )
    return (
        charges.withColumn(
            "alone", F.expr("IF(unsettled = charged, transaction_id, NULL)")
        )
        .select(
            *documents_df.columns,
            *alias_columns(
                open_amount=money(
                    F.least(
                        "value", F.expr("unsettled + value") - reverse_running_total
                    )
                ),
                age_days=F.datediff(F.lit(as_of), "tran_date"),
            ),
        )
        .filter("open_amount > 0")
    )
