"""Ingest raw API pages and planning sheets into typed tables. Invalid records go to the ``quarantine`` dataset."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.controls import compute_control_totals, require_tie
from tallymill.plans.books import Books
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.sinks.outputs import Dataset, OutputFolder
from tallymill.sources import budget_sheets, pages

ERP_ITEM_COLUMNS = (
    "pull_id",
    "page_no",
    "position",
    "transaction_id",
    "tran_type",
    "tran_date",
    "customer_id",
    "subsidiary_id",
    "modified_at",
    "problem",
)


@scratch_scope()
def erp_page_ingest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Parse raw ERP result pages into a table of transaction headers, quarantining invalid pages and items.

    Returns all items; ``problem`` is null for those that were loaded into the table.
    """
    deduplicated_pages = materialize(
        pages.deduplicate_pages(Books(spark, data_dir).pages(pages.ERP_OBJECT))
    )
    items = pages.materialize_entries(pages.parse_erp_items(deduplicated_pages))
    expected_counts = deduplicated_pages.filter("problem IS NULL").selectExpr(
        "array_size(entries) AS row_count"
    )
    with OutputFolder(spark, output).publish() as snapshot:
        snapshot.write(
            transactions=items.filter("problem IS NULL").select(*ERP_ITEM_COLUMNS),
            invalid_items=items.filter(
                "problem IS NOT NULL AND position IS NOT NULL"
            ).select(*ERP_ITEM_COLUMNS),
            quarantine=pages.quarantine(items),
        )
        written = snapshot.read("transactions").union(snapshot.read("invalid_items"))
        require_tie("the ERP items", expected_counts, compute_control_totals(written))
    return written


@scratch_scope()
def _ingest_crm_objects(
    books: Books, output: str | None, object_type: str, properties: Sequence[str]
) -> DataFrame:
    records = pages.materialize_entries(pages.crm_records(books.pages(object_type)))
    latest_records = pages.latest_records(records).select(
        "id", *pages.property_columns(properties), "fetched_at"
    )
    with OutputFolder(books.spark, output).publish() as snapshot:
        snapshot.write(
            **{object_type: latest_records}, quarantine=pages.quarantine(records)
        )
    return snapshot.read(object_type)


def contacts_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    properties: Sequence[str] = pages.CONTACT_PROPERTIES,
) -> DataFrame:
    """Flatten raw CRM contact pages into a table with the latest record for each contact."""
    return _ingest_crm_objects(Books(spark, data_dir), output, "contacts", properties)


def companies_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    properties: Sequence[str] = pages.COMPANY_PROPERTIES,
) -> DataFrame:
    """Flatten raw CRM company pages into a typed table with the latest record for each company."""
    return _ingest_crm_objects(
        Books(spark, data_dir), output, "companies", properties
    ).drop("fetched_at")


def load_budget(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load the planning sheets into a budget table by account, department and month, partitioned by month."""
    sheets = Books(spark, data_dir).table("budget_lines")
    with OutputFolder(spark, output).publish() as snapshot:
        snapshot.write(
            budget=Dataset(budget_sheets.monthly_budget(sheets), partition_by="month"),
            quarantine=budget_sheets.rejected_rows(sheets),
        )
    return snapshot.read("budget")


def pull_resume_points(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Check each paginated pull for completeness, and publish the page from which to resume each incomplete one."""
    with OutputFolder(spark, output).publish() as snapshot:
        snapshot.write(pulls=pages.get_resume_points(Books(spark, data_dir).pages()))
        snapshot.write(
            to_resume=snapshot.read("pulls")
            .filter("NOT is_complete")
            .select("pull_id", "resume_page")
        )
    return snapshot.read("pulls")
