"""Incremental load of ERP transaction header history into a merge-on-read table, from extracts and API pulls.

Each step publishes a snapshot together with a log of the inputs it ingested, so a restart processes only the rest.
"""

from __future__ import annotations

from datetime import date, datetime
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.operators.matching import having_match
from tallymill.plans.books import Books
from tallymill.runtime.scratch import materialize, materialize_all, scratch_scope
from tallymill.settings import CLOSE_DAY
from tallymill.sinks.history import HistoryTable
from tallymill.sinks.outputs import Snapshot, OutputFolder
from tallymill.sources import pages
from tallymill.sources.extracts import read_table
from tallymill.sources.files import list_files, read_rows_from_files

HEADERS = HistoryTable(
    "headers",
    key="transaction_id",
    moment="modified_at",
    values=("tran_type", "tran_date", "customer_id", "subsidiary_id"),
    precedence=("extract_no", "pull_id", "page_no", "position"),
    source="response_id",
)
_NULL_PAGE_COLUMNS = {
    "pull_id": "bigint(NULL)",
    "page_no": "int(NULL)",
    "position": "int(NULL)",
    "response_id": "bigint(NULL)",
}
_RESPONSES_SCHEMA = "response_id bigint, pull_id bigint, page_no int, is_readable boolean, transaction_ids array<bigint>"


def transaction_history_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    batches: int = 3,
    compact: bool = False,
) -> DataFrame:
    """Append new versions of each ERP transaction header to the history table, and return all versions.

    The first run loads the full extract. Each run then ingests new extract files, and new API responses in up to
    ``batches`` batches of pulls. The extract takes precedence over a pull with the same modification time, and
    late-arriving edits are ordered by modification time. ``compact`` merges the appended changes into the base table
    at the end of the run, which speeds up reads.
    """
    return HEADERS.versions(
        _update_history(Books(spark, data_dir), output, batches, compact)
    )


def headers_as_of(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    moment: date | datetime = CLOSE_DAY,
) -> DataFrame:
    """Update the header history, and return the version of each header that was in effect at ``moment``.

    Headers whose earliest known version is later are excluded. Use ``read_headers`` to read without ingesting.
    """
    return HEADERS.as_of(
        _update_history(Books(spark, data_dir), output, batches=1, compact=False),
        moment,
    )


def read_headers(
    spark: SparkSession, output: str, moment: date | datetime
) -> DataFrame:
    """Read the headers as of ``moment`` from an existing history table."""
    return HEADERS.as_of(OutputFolder(spark, output).current(), moment)


@scratch_scope()
def compact_history(folder: OutputFolder) -> None:
    """Merge appended changes into the base table and compact each log into one directory. Results are unchanged."""
    if HEADERS.changes in folder.current().datasets:
        with folder.publish() as snapshot:
            HEADERS.compact(snapshot)
            log_names = snapshot.datasets.keys() & {"responses", "quarantine"}
            snapshot.write(
                **{name: snapshot.read(name).hint("rebalance") for name in log_names}
            )


@scratch_scope()
def _update_history(
    books: Books, output: str | None, batches: int, compact: bool
) -> Snapshot:
    if batches < 1:
        raise ValueError("batches must be at least 1")
    folder = OutputFolder(books.spark, output)
    _ingest_extract(books, folder)
    _ingest_pulls(books, folder, batches)
    if compact:
        compact_history(folder)
    return folder.current()


def _ingest_extract(books: Books, folder: OutputFolder) -> None:
    current = folder.current()
    source_args = (books.spark, books.extracts_dir, "erp_transactions")
    files = materialize(list_files(*source_args))
    new_files = None
    if HEADERS.name in current.datasets:
        new_files = materialize(
            files.join(current.read("extract_files"), "file_id", "left_anti")
        )
        if new_files.isEmpty():
            return
    with folder.publish() as snapshot:
        lineage_cols = alias_columns(
            extract_no=F.lit(snapshot.number), **_NULL_PAGE_COLUMNS
        )
        incoming = read_rows_from_files(read_table(*source_args), new_files).select(
            "*", *lineage_cols
        )
        if new_files is None:
            HEADERS.create(snapshot, incoming)
        else:
            # A re-exported extract mostly duplicates existing rows. Joining on a struct makes the comparison null-safe.
            content = F.struct(HEADERS.key, HEADERS.moment, *HEADERS.values).alias(
                "content"
            )
            existing = having_match(
                HEADERS.observations(current).filter("extract_no IS NOT NULL"),
                incoming,
                HEADERS.key,
            )
            HEADERS.append(
                snapshot,
                incoming.select("*", content).join(
                    existing.select(content), "content", "left_anti"
                ),
            )
        snapshot.write(extract_files=files)


def _ingest_pulls(books: Books, folder: OutputFolder, batches: int) -> None:
    """Ingest API responses that are not yet logged. A retry retracts the items of the page it supersedes."""
    logged_responses = folder.current().read_or_empty("responses", _RESPONSES_SCHEMA)
    responses = books.table("api_pages").filter(
        F.col("object_type") == pages.ERP_OBJECT
    )
    new_pages = materialize(
        pages.parse_pages(responses.join(logged_responses, "response_id", "left_anti"))
    )
    quantiles = [(i + 1) / batches for i in range(batches)]
    if not (
        batch_bounds := new_pages.agg(
            F.percentile_approx("pull_id", quantiles)
        ).first()[0]
    ):
        return

    page_keys = ["pull_id", "page_no"]
    new_responses = new_pages.select(
        "response_id", *page_keys, *alias_columns(is_readable="problem IS NULL")
    ).distinct()
    latest_readable = (
        new_responses.unionByName(
            logged_responses.drop("transaction_ids").join(
                new_responses, page_keys, "left_semi"
            )
        )
        .filter("is_readable")
        .groupBy(page_keys)
        .agg(*alias_columns(standing="max(response_id)"))
    )
    current_pages = pages.deduplicate_pages(new_pages).join(
        latest_readable, page_keys, "left"
    )
    items = pages.materialize_entries(
        pages.parse_erp_items(
            current_pages.filter("problem IS NOT NULL OR response_id = standing")
        )
    )
    valid_items = items.filter("problem IS NULL").withColumn(
        "extract_no", F.expr("int(NULL)")
    )
    ids_by_response = valid_items.groupBy("response_id").agg(
        F.collect_set(HEADERS.key).alias("transaction_ids")
    )
    superseded = logged_responses.join(latest_readable, page_keys).filter(
        "response_id < standing"
    )
    response_log, retractions = materialize_all(
        new_responses.join(ids_by_response, "response_id", "left"),
        superseded.select(
            "pull_id", "response_id", F.explode("transaction_ids").alias(HEADERS.key)
        ),
    )
    for lower_bound, upper_bound in pairwise([None, *sorted(set(batch_bounds))]):
        in_batch = (F.col("pull_id") <= upper_bound) & (
            lower_bound is None or F.col("pull_id") > lower_bound
        )
        with folder.publish() as snapshot:
            HEADERS.append(
                snapshot, valid_items.filter(in_batch), retractions.filter(in_batch)
            )
            snapshot.append(
                responses=response_log.filter(in_batch),
                quarantine=pages.quarantine(items.filter(in_batch)),
            )
