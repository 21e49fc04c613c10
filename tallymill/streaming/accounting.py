"""Streaming jobs for ERP and close checklist data. Each returns its output table once the stream terminates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.columns import alias_columns
from tallymill.functions.measures import total
from tallymill.operators import billing, close_tasks, ledger
from tallymill.operators.matching import in_key_ranges
from tallymill.operators.series import sum_by_keys
from tallymill.plans.books import BY_SUBSIDIARY, Books
from tallymill.sinks.merging import id_block, merge_into, refresh_subtotals
from tallymill.sinks.outputs import PendingSnapshot
from tallymill.streaming.runner import AVAILABLE_NOW, StreamConfig, run_stream


def stream_trial_balance(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update the trial balance per subsidiary and month as ledger lines arrive.

    A transaction's header must be stored before its lines arrive; lines without one are not posted.
    """
    books = Books(spark, data_dir)
    group_keys = (*BY_SUBSIDIARY, "account_id", "month")

    def process_batch(lines: DataFrame, snapshot: PendingSnapshot) -> None:
        headers = books.table("erp_transactions").filter(
            in_key_ranges(lines, "transaction_id")
        )
        dimensions = books.tables("gl_accounts", "accounting_periods")
        activity = ledger.account_activity(lines, headers, *dimensions, BY_SUBSIDIARY)
        # Zero-balance accounts are excluded from the trial balance, but their turnover is kept for later postings.
        merge_into(
            snapshot,
            "turnover",
            activity.select(*group_keys, "line_count", "debits", "credits"),
            lambda rows: sum_by_keys(group_keys, rows),
        )
        snapshot.write(
            trial_balance=snapshot.read("turnover")
            .selectExpr("*", "debits - credits AS balance")
            .filter("balance <> 0")
        )

    return run_stream(books, "ledger_lines", output, process_batch, pace).read(
        "trial_balance"
    )


def _aggregate_by_customer_month(rows: DataFrame) -> DataFrame:
    return rows.groupBy("customer_id", "month").agg(
        *alias_columns(
            invoice_count="sum(invoice_count)",
            revenue=total("revenue"),
            arr=total("revenue * 12"),
            last_entered_at="max(last_entered_at)",
        )
    )


def stream_customer_revenue(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update each customer's monthly revenue and ARR as invoices arrive, including backdated ones.

    An invoice's lines and customer must be stored before its header arrives.
    """
    books = Books(spark, data_dir)

    def process_batch(headers: DataFrame, snapshot: PendingSnapshot) -> None:
        lines = books.table("transaction_lines").filter(
            in_key_ranges(headers, "transaction_id")
        )
        revenue = billing.customer_revenue(headers, lines, books.table("erp_customers"))
        merge_into(
            snapshot,
            "customer_revenue",
            revenue,
            _aggregate_by_customer_month,
            partition_by="month",
        )

    return run_stream(books, "erp_transactions", output, process_batch, pace).read(
        "customer_revenue"
    )


def stream_close_progress(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update month-end close progress per subsidiary, month and phase as task updates arrive."""

    def process_batch(updates: DataFrame, snapshot: PendingSnapshot) -> None:
        states = updates.drop("notes").withColumn(
            "block", id_block(snapshot, "tasks", "task_id")
        )
        updated_partitions = merge_into(
            snapshot, "tasks", states, close_tasks.latest_updates, partition_by="block"
        )
        subtotals = refresh_subtotals(
            snapshot, "tasks", updated_partitions, close_tasks.close_progress
        )
        snapshot.write(progress=close_tasks.combine_progress(subtotals))

    return run_stream(
        Books(spark, data_dir), "close_task_log", output, process_batch, pace
    ).read("progress")
