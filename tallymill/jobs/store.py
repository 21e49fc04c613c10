"""Maintain a persistent store of the large ERP tables, partitioned and bucketed for reporting."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.dates import month_start
from tallymill.operators import store
from tallymill.operators.controls import (
    ControlError,
    ObservedTotals,
    checksum_aggregates,
)
from tallymill.operators.ledger import line_aggregates
from tallymill.operators.store import DOCUMENT_LINES, HEADERS, LEDGER
from tallymill.plans.books import EXTRACTS_STORE_METADATA_KEY, Books
from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import scratch_scope
from tallymill.runtime.sizing import estimate_size_bytes
from tallymill.runtime.storage import Storage
from tallymill.sinks.buckets import BucketSpec, catalog_scope
from tallymill.sinks.outputs import Dataset, PendingSnapshot, Snapshot, OutputFolder

_TABLES = (HEADERS, DOCUMENT_LINES, LEDGER)
_DIGESTS_METADATA_KEY = "month_digests"
# A single task sorts, joins and aggregates each bucket, and rows take about 30 times their Parquet size in memory.
_BYTES_PER_BUCKET = 16 * 2**20
_FEWEST_BUCKETS, _MOST_BUCKETS = 4, 2**16


@scratch_scope()
def erp_store_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    buckets: int | None = None,
    refresh: bool = False,
) -> DataFrame:
    """Load ERP headers, document lines and ledger lines into a store partitioned by month and bucketed by transaction.

    Any report can use the store's directory as its ``data_dir``. Month filters then prune partitions regardless of how
    ids were assigned, and lines join to headers without a shuffle. Each bucket is processed by one task, both here and
    in those reports, so ``buckets`` defaults to one per 16 MiB of the largest table on disk, rounded up to a power of two.

    Each extract is scanned once. Row counts, amounts and a checksum of all values are collected during the write, and
    the store is published only if they match on read-back. The same read-back produces the control totals per table
    and month, which are returned.

    With ``refresh``, an existing store in ``output`` keeps its bucket count, and only the months in which a table
    differs from its extract are rewritten. Inserted, updated, moved and deleted rows are all detected. This takes one
    scan of each extract, plus a second scan of those that changed. Unless ``buckets`` is given, a store whose buckets
    would exceed twice the target size is fully reloaded with more buckets instead.
    """
    books = Books(spark, data_dir)
    snapshot_store = OutputFolder(spark, output)
    metadata = {
        EXTRACTS_STORE_METADATA_KEY: Storage(spark, books.extracts_dir).qualified(
            books.extracts_dir
        )
    }
    max_table_bytes = max(_get_table_size_bytes(books, name) for name in _TABLES)
    if refresh and _can_refresh(snapshot_store.current(), buckets, max_table_bytes):
        with catalog_scope(spark), snapshot_store.publish(**metadata) as snapshot:
            _refresh_changed_months(snapshot, books, buckets)
        return snapshot.read("control_totals")

    extracts = {name: books.table(name) for name in _TABLES}
    bucket_spec = BucketSpec(
        "month",
        "transaction_id",
        _choose_bucket_count(max_table_bytes) if buckets is None else buckets,
    )
    if not 1 <= bucket_spec.count <= _MOST_BUCKETS:
        raise ValueError(f"buckets must be from 1 to {_MOST_BUCKETS}")
    sources = {
        name: ObservedTotals(
            df,
            checksum_aggregates(df.columns)
            + (line_aggregates() if name != HEADERS else []),
        )
        for name, df in extracts.items()
    }
    with catalog_scope(spark), snapshot_store.publish(
        **metadata, **{_DIGESTS_METADATA_KEY: {}}
    ) as snapshot:

        def write_table(name: str, df: DataFrame) -> None:
            snapshot.write(**{name: Dataset(df, buckets=bucket_spec)})

        _write_partitioned_tables(
            snapshot,
            books,
            {name: source.rows for name, source in sources.items()},
            write_table,
        )
        targets = {
            name: source.of_copy(snapshot.read(name))
            for name, source in sources.items()
        }
        stored_tables = {name: target.rows for name, target in targets.items()}
        totals = store.compute_store_totals(stored_tables.pop(HEADERS), **stored_tables)
        for name, source in sources.items():
            source.require_same(f"the stored {name}", targets[name])
        _write_totals(snapshot, totals)
    return snapshot.read("control_totals")


def _write_partitioned_tables(
    snapshot: PendingSnapshot,
    books: Books,
    tables: Mapping[str, DataFrame],
    write_table: Callable[[str, DataFrame], None],
) -> None:
    """Add ``month`` to each table and pass it to ``write_table``. Document lines use their stored header's month."""

    def write_documents() -> None:
        write_table(
            HEADERS, tables[HEADERS].withColumn("month", month_start("tran_date"))
        )
        write_table(
            DOCUMENT_LINES,
            store.with_document_month(tables[DOCUMENT_LINES], snapshot.read(HEADERS)),
        )

    def write_ledger() -> None:
        snapshot.write(accounting_periods=books.table("accounting_periods"))
        write_table(
            LEDGER,
            store.with_posting_month(
                tables[LEDGER], snapshot.read("accounting_periods")
            ),
        )

    run_concurrently(snapshot.spark, write_documents, write_ledger)


def _can_refresh(snapshot: Snapshot, buckets: int | None, table_bytes: int) -> bool:
    """Return whether a store exists and its bucket count is caller-specified, at the maximum or still sufficient."""
    if EXTRACTS_STORE_METADATA_KEY not in snapshot.notes:
        return False
    bucket_count = BucketSpec(*snapshot.datasets[HEADERS]["buckets"]).count
    return (
        buckets is not None
        or bucket_count == _MOST_BUCKETS
        or table_bytes <= 2 * bucket_count * _BYTES_PER_BUCKET
    )


def _refresh_changed_months(
    snapshot: PendingSnapshot, books: Books, buckets: int | None
) -> None:
    """Overwrite the month partitions whose digests differ from the source.

    The store's digests are cached in the snapshot metadata, so only the first refresh has to compute them.
    """
    bucket_spec = BucketSpec(*snapshot.datasets[HEADERS]["buckets"])
    cached_digests = snapshot.notes[_DIGESTS_METADATA_KEY]
    if buckets not in (None, bucket_spec.count):
        raise ValueError(
            f"the store has {bucket_spec.count} buckets; to change that, load it without refresh"
        )
    paths_before = [snapshot.paths(name) for name in _TABLES]

    def write_changes(name: str, df: DataFrame) -> None:
        source_digests = store.month_digests(df)
        stored_digests = (
            cached_digests[name]
            if name in cached_digests
            else store.month_digests(store.with_row_hash(snapshot.read(name)))
        )
        if stale_months := {
            month for month, _ in source_digests.items() ^ stored_digests.items()
        }:
            changed_df = store.filter_months(df, stale_months).drop("row_hash")
            snapshot.write(
                **{
                    name: Dataset(
                        changed_df, replacing=stale_months, buckets=bucket_spec
                    )
                }
            )
            written_digests = store.month_digests(
                store.with_row_hash(snapshot.read(name, stale_months))
            )
            if mismatched_months := sorted(
                month
                for month in stale_months
                if written_digests.get(month) != source_digests.get(month)
            ):
                raise ControlError(
                    f"the stored {name} does not tie to its source in the months {mismatched_months}"
                )
        cached_digests[name] = source_digests

    _write_partitioned_tables(
        snapshot,
        books,
        {name: store.with_row_hash(books.table(name)) for name in _TABLES},
        write_changes,
    )
    if paths_before != [snapshot.paths(name) for name in _TABLES]:
        stored_tables = {name: snapshot.read(name) for name in _TABLES}
        _write_totals(
            snapshot,
            store.compute_store_totals(stored_tables.pop(HEADERS), **stored_tables),
        )


def _write_totals(snapshot: PendingSnapshot, totals: DataFrame) -> None:
    snapshot.write(
        control_totals=store.monthly_control_totals(totals),
        **{store.POSTING_MONTHS_TABLE: store.posting_months(totals)},
    )


def _get_table_size_bytes(books: Books, name: str) -> int:
    """Return a source table's size. Store tables use file sizes, as Spark has no estimate and treats them as unbounded."""
    if books.store:
        return sum(
            map(Storage(books.spark, books.data_dir).size, books.store.paths(name))
        )
    return estimate_size_bytes(books.table(name))


def _choose_bucket_count(table_bytes: int) -> int:
    required_buckets = table_bytes // _BYTES_PER_BUCKET
    return min(max(2 ** required_buckets.bit_length(), _FEWEST_BUCKETS), _MOST_BUCKETS)
