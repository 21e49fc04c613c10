"""Incremental refresh of the monthly account actuals table as late postings arrive."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.dates import epoch_micros, timestamp_literal
from tallymill.operators import file_totals
from tallymill.operators.controls import compare_totals, require_empty, require_tie
from tallymill.operators.ledger import posting_periods
from tallymill.operators.matching import union_bitsets
from tallymill.operators.series import sum_by_keys, union_all
from tallymill.operators.store import HEADERS, LEDGER
from tallymill.plans.books import Books
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.runtime.sizing import broadcast_if_small
from tallymill.sinks.merging import get_partition_values
from tallymill.sinks.outputs import Dataset, Snapshot, OutputFolder
from tallymill.sources.extracts import read_table
from tallymill.sources.files import list_files, read_rows_from_files

TABLE_NAME = "monthly_actuals"
KEY_COLUMNS = ("account_id", "month")
FIRST_LOAD_BEFORE = date(2026, 4, 4)


@scratch_scope()
def load_postings(
    books: Books, folder: OutputFolder, entered_before: date | datetime | None = None
) -> Snapshot:
    """Sync the table with the posted lines, optionally limited to transactions entered before ``entered_before``.

    State is stored alongside the table: a manifest of processed extract files, the ids in each header file, and the
    totals of each ledger file. Only files missing from the manifest are read, and the state of removed files is
    dropped. Lines that arrive before their header are posted from the stored totals once it arrives. A ledger file is
    re-read only if one of its headers may have been deleted.

    Only month partitions whose totals changed are overwritten. The table and state are published atomically, so a
    restart cannot skip or double-count a line.
    """
    current = folder.current()
    cutoff = entered_before and epoch_micros(entered_before)
    files = materialize(
        union_all(
            *(
                list_files(books.spark, books.extracts_dir, name)
                for name in (HEADERS, LEDGER)
            )
        )
    )
    manifest = current.read_or_empty("files", files.schema.toDDL())
    if cutoff != current.notes.get("entered_before_micros"):
        manifest = manifest.filter(F.col("extract") == LEDGER)
    is_unchanged = (
        "files" in current.datasets
        and _exclude_files(files, manifest)
        .union(_exclude_files(manifest, files))
        .isEmpty()
    )
    state = (
        {}
        if is_unchanged
        else _read_changes(
            books, current, files, _filter_to_files(files, manifest), entered_before
        )
    )
    posted_totals = materialize(
        _aggregate_posted_totals(
            current.read("file_totals") if is_unchanged else state["file_totals"], books
        )
    )

    changed_months, updates = None, posted_totals
    if TABLE_NAME in current.datasets:
        changed_months = get_partition_values(
            compare_totals(posted_totals, current.read(TABLE_NAME), KEY_COLUMNS).filter(
                "NOT ties"
            ),
            "month",
        )
        if is_unchanged and not changed_months:
            return current
        updates = posted_totals.filter(
            F.col("month").isin(list(map(date.fromisoformat, changed_months)))
        )
    with folder.publish(entered_before_micros=cutoff) as snapshot:
        snapshot.write(
            **{
                TABLE_NAME: Dataset(
                    updates, partition_by="month", replacing=changed_months
                )
            },
            **state,
        )
        require_tie(
            TABLE_NAME, posted_totals.drop(*KEY_COLUMNS), snapshot.read(TABLE_NAME)
        )
        high_watermark = (
            snapshot.read("header_sets")
            .selectExpr("unix_micros(max(last_entry))")
            .first()[0]
        )
        snapshot.notes["entered_through_micros"] = high_watermark
    return snapshot


def _filter_to_files(df: DataFrame, files: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(files), "file_id", "left_semi")


def _exclude_files(df: DataFrame, files: DataFrame) -> DataFrame:
    return df.join(broadcast_if_small(files), "file_id", "left_anti")


def _read_changes(
    books: Books,
    current: Snapshot,
    files: DataFrame,
    unchanged_files: DataFrame,
    entered_before: date | datetime | None,
) -> dict[str, DataFrame]:
    """Build the manifest, header bitsets and file totals for ``files``, reusing the state of ``unchanged_files``."""

    def read_extract(extract: str, skipped_files: DataFrame) -> DataFrame:
        files_to_read = (
            _exclude_files(files.filter(F.col("extract") == extract), skipped_files)
            if "files" in current.datasets
            else None
        )
        return read_rows_from_files(
            read_table(books.spark, books.extracts_dir, extract), files_to_read
        )

    transactions = read_extract(HEADERS, unchanged_files)
    old_bitsets = current.read_or_empty(
        "header_sets", file_totals.HEADER_BITSETS_SCHEMA
    )
    if entered_before is not None:
        transactions = transactions.filter(
            F.col("created_at") < timestamp_literal(entered_before)
        )
    bitsets = materialize(
        union_all(
            _filter_to_files(old_bitsets, unchanged_files),
            file_totals.header_sets(transactions),
        )
    )
    header_ids = materialize(union_bitsets(bitsets))

    old_totals = current.read_or_empty("file_totals", file_totals.FILE_TOTALS_SCHEMA)
    reusable_files = _exclude_files(
        unchanged_files,
        file_totals.find_files_with_deleted_headers(
            old_totals, _exclude_files(old_bitsets, unchanged_files), header_ids
        ),
    )
    totals = materialize(
        file_totals.updated(
            _filter_to_files(old_totals, reusable_files),
            read_extract(LEDGER, reusable_files),
            header_ids,
        )
    )
    return {"files": files, "header_sets": bitsets, "file_totals": totals}


def _aggregate_posted_totals(totals: DataFrame, books: Books) -> DataFrame:
    accounts, periods = books.tables("gl_accounts", "accounting_periods")
    return _aggregate_monthly(
        totals.filter("waiting_for IS NULL")
        .join(broadcast_if_small(posting_periods(periods)), "period_id")
        .join(broadcast_if_small(accounts), "account_id", "left_semi")
    )


def _aggregate_monthly(totals: DataFrame) -> DataFrame:
    return sum_by_keys(
        KEY_COLUMNS,
        totals.selectExpr(
            *KEY_COLUMNS,
            "line_count",
            "debits",
            "credits",
            "debits - credits AS amount",
        ),
    )


def ledger_month_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    first_load_before: date | datetime = FIRST_LOAD_BEFORE,
    verify: bool = False,
) -> DataFrame:
    """Refresh the monthly account actuals table, overwriting only the month partitions affected by late postings.

    If the table does not exist, an initial load creates it from transactions entered before ``first_load_before``.
    Later runs read only new and changed files; ``verify`` also reconciles the table against the full ledger.
    Returns the amount for each account and month before and after the refresh.
    """
    books = Books(spark, data_dir)
    folder = OutputFolder(spark, output)
    before = folder.current()
    if TABLE_NAME not in before.datasets:
        before = load_postings(books, folder, first_load_before)
    after = load_postings(books, folder)
    if verify:
        comparison = compare_totals(
            _aggregate_monthly(books.activity()), after.read(TABLE_NAME), KEY_COLUMNS
        )
        require_empty(
            "monthly actuals that differ from the ledger", comparison.filter("NOT ties")
        )

    changes = sum_by_keys(
        KEY_COLUMNS,
        before.read(TABLE_NAME).selectExpr(
            *KEY_COLUMNS, "amount AS amount_before", "-line_count AS late_lines"
        ),
        after.read(TABLE_NAME).selectExpr(
            *KEY_COLUMNS, "amount AS amount_after", "line_count AS late_lines"
        ),
    )
    months = {*before.partitions(TABLE_NAME), *after.partitions(TABLE_NAME)}
    replaced_months = [
        month
        for month in months
        if before.paths(TABLE_NAME, [month]) != after.paths(TABLE_NAME, [month])
    ]
    month_replaced = F.col("month").cast("string").isin(replaced_months)
    return changes.select(
        *KEY_COLUMNS,
        "amount_before",
        "amount_after",
        "late_lines",
        month_replaced.alias("month_replaced"),
    )
