"""Operators for the store layout of the three large ERP tables: partitioned by ``month``, bucketed by transaction."""

from __future__ import annotations

from collections.abc import Collection, Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, quoted
from tallymill.functions.dates import month_start
from tallymill.operators.ledger import line_aggregates
from tallymill.operators.series import sum_by_keys, union_all
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

HEADERS = "erp_transactions"
DOCUMENT_LINES = "transaction_lines"
LEDGER = "ledger_lines"
POSTING_MONTHS_TABLE = "posting_months"
_DEBIT_CREDIT_COLUMNS = ("debits", "credits")


def with_document_month(lines: DataFrame, headers: DataFrame) -> DataFrame:
    """Add the ``month`` of each line's header, or null if no header matches."""
    return lines.join(
        headers.select("transaction_id", "month"), "transaction_id", "left"
    )


def with_posting_month(lines: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the start ``month`` of each line's period, regardless of period type, or null if no period matches."""
    period_months = broadcast_if_small(
        periods.select("period_id", *alias_columns(month=month_start("start_date")))
    )
    return lines.join(period_months, "period_id", "left").select(
        *lines.columns, "month"
    )


def with_row_hash(df: DataFrame) -> DataFrame:
    """Add a ``row_hash`` of all columns except ``month``. Hashing before a join avoids shuffling those columns.

    Spark's hash functions skip nulls, so each column's null flag is hashed too. Otherwise a value could move to
    an adjacent null column without changing the hash.
    """
    columns = [F.col(quoted(name)) for name in sorted(df.columns) if name != "month"]
    return df.withColumn("row_hash", F.xxhash64(*columns, *map(F.isnull, columns)))


def month_digests(df: DataFrame) -> dict[str, str]:
    """Return an order-independent digest of each month's rows for change detection, keyed by ``str(month)``."""
    totals = df.groupBy("month").agg(
        *alias_columns(
            n_rows="count(*)", checksum="sum(CAST(row_hash AS decimal(20, 0)))"
        )
    )
    return {
        str(month): f"{n_rows}:{checksum}"
        for month, n_rows, checksum in totals.collect()
    }


def filter_months(df: DataFrame, months: Collection[str]) -> DataFrame:
    """Filter to the given months, specified in the key format of ``month_digests``."""
    return df.filter(
        F.nvl(F.col("month").cast("string"), F.lit(str(None))).isin(*months)
    )


def compute_store_totals(headers: DataFrame, **line_tables: DataFrame) -> DataFrame:
    """Aggregate counts and amounts by ``table_name``, ``month`` and the transaction's ``header_month``.

    ``unmatched_rows`` counts lines without a header and headers without lines. Each table is scanned once, eagerly.
    For tables read from a store, per-transaction work stays within a bucket and only monthly aggregates are shuffled.
    """
    keys = ["table_name", "month", "header_month"]
    header_months = headers.select(
        "transaction_id", *alias_columns(header_month="month", is_header="true")
    )
    # Count each header once: on its first line, or on its own row if it has no lines.
    totals = materialize(
        _union_and_number_lines(line_tables)
        .join(header_months, F.expr("owner_id = transaction_id"), "full")
        .groupBy(*keys)
        .agg(
            *line_aggregates(),
            *alias_columns(
                n_firsts="count_if(is_first)",
                n_headers="count_if(is_header AND nvl(no, 1) = 1)",
            ),
        )
    )
    line_totals = totals.filter("table_name IS NOT NULL").select(
        *keys,
        *alias_columns(row_count="line_count", transaction_count="n_firsts"),
        *alias_columns(unmatched_rows="IF(header_month IS NULL, line_count, 0)"),
        *_DEBIT_CREDIT_COLUMNS,
    )
    header_totals = totals.filter("n_headers > 0").select(
        *alias_columns(
            table_name=F.lit(HEADERS), month="header_month", header_month="header_month"
        ),
        *alias_columns(row_count="n_headers", transaction_count="n_headers"),
        *alias_columns(unmatched_rows="IF(table_name IS NULL, n_headers, 0)"),
    )
    return sum_by_keys(keys, line_totals, header_totals)


def _union_and_number_lines(line_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Union the line tables and add ``no``, the row number within each transaction.

    ``is_first`` flags a transaction's first line in each table and month.
    """
    # Spark preserves bucketing through a union only if the ID is aliased to a new name with no table qualifier.
    line_dfs = (
        df.select(
            "month",
            "amount",
            *alias_columns(owner_id="transaction_id", table_no=F.lit(table_index)),
        )
        for table_index, df in enumerate(line_tables.values())
    )
    transaction_window = Window.partitionBy("owner_id").orderBy("table_no", "month")
    row_number = F.row_number().over(transaction_window)
    numbered = union_all(*line_dfs).withColumns(
        {"no": row_number, "is_first": F.rank().over(transaction_window) == row_number}
    )
    return numbered.withColumn(
        "table_name", F.get(F.lit(list(line_tables)), "table_no")
    )


def monthly_control_totals(totals: DataFrame) -> DataFrame:
    return sum_by_keys(["table_name", "month"], totals.drop("header_month"))


def posting_months(totals: DataFrame) -> DataFrame:
    """Map each ledger ``month`` to every ``header_month`` that contains headers for its lines."""
    return (
        totals.filter(F.col("table_name") == LEDGER)
        .select("month", "header_month")
        .dropna()
    )
