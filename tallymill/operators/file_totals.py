"""Per-file ledger aggregates that can be updated incrementally without rescanning the ledger.

Lines are aggregated by file, account and period before any account or period lookup, so changes to those tables do not
require rereading lines. Lines without a header are aggregated per transaction, with its id stored in ``waiting_for``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import any_of, alias_columns
from tallymill.functions.measures import total
from tallymill.operators.matching import (
    bit_set,
    bitset_difference,
    compute_key_ranges,
    with_bitset_membership,
)
from tallymill.operators.series import union_all

HEADER_BITSETS_SCHEMA = "file_id bigint, word bigint, held bigint, last_entry timestamp"
FILE_TOTALS_SCHEMA = """
    file_id bigint, account_id bigint, period_id bigint, waiting_for bigint, first_id bigint, last_id bigint,
    line_count bigint, debits decimal(38,2), credits decimal(38,2)"""
_GROUP_KEYS = ("file_id", "account_id", "period_id")


def header_sets(transactions: DataFrame) -> DataFrame:
    """Build a bitset of the transaction ids in each header file."""
    return bit_set(
        transactions,
        "transaction_id",
        ["file_id"],
        *alias_columns(last_entry="max(created_at)"),
    )


def updated(
    totals: DataFrame, new_lines: DataFrame, header_bitset: DataFrame
) -> DataFrame:
    """Merge lines from new files into ``totals`` and post pending rows whose transaction id is in ``header_bitset``."""
    id_columns = dict.fromkeys(("waiting_for", "first_id", "last_id"), "transaction_id")
    measures = alias_columns(
        line_count="1L", debits="greatest(amount, 0)", credits="greatest(-amount, 0)"
    )
    pending = union_all(
        totals.filter("waiting_for IS NOT NULL"),
        new_lines.select(*_GROUP_KEYS, *alias_columns(**id_columns), *measures),
    )
    return (
        union_all(
            totals.filter("waiting_for IS NULL"),
            with_bitset_membership(pending, header_bitset, "waiting_for", "has_header"),
        )
        .groupBy(
            *_GROUP_KEYS,
            *alias_columns(waiting_for="IF(has_header, NULL, waiting_for)"),
        )
        .agg(
            *alias_columns(
                first_id="min(first_id)",
                last_id="max(last_id)",
                line_count="sum(line_count)",
            ),
            *alias_columns(debits=total("debits"), credits=total("credits")),
        )
    )


def find_files_with_deleted_headers(
    totals: DataFrame, dropped_bitsets: DataFrame, header_bitset: DataFrame
) -> DataFrame:
    """Return the files whose posted lines may reference a header that was in ``dropped_bitsets`` and no longer exists."""
    deleted_ranges = compute_key_ranges(
        bitset_difference(dropped_bitsets, header_bitset, "transaction_id"),
        "transaction_id",
    )
    overlaps = any_of(
        (F.col("first_id") <= high) & (F.col("last_id") >= low)
        for low, high in deleted_ranges
    )
    return (
        totals.filter(F.isnull("waiting_for") & overlaps).select("file_id").distinct()
    )
