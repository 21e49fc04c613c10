"""Data discovery queries for the ERP and CRM: catalogs, hierarchies, profiles and lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import sql_in_list
from tallymill.operators import estimates, hierarchy, profiling
from tallymill.operators.reconciliation import compare_customer_lists
from tallymill.operators.series import union_all
from tallymill.plans.books import Books
from tallymill.sources import crm_catalog, records
from tallymill.sources.pages import (
    CRM_OBJECTS,
    crm_records,
    latest_records,
    property_columns,
    extract_record_ids,
)

PROFILED_TABLES = (
    "erp_transactions",
    "transaction_lines",
    "ledger_lines",
    "erp_customers",
)

# Table name and key column for each ERP record type.
RECORD_TYPES = {
    "customer": ("erp_customers", "customer_id"),
    "transaction": ("erp_transactions", "transaction_id"),
    "account": ("gl_accounts", "account_id"),
    "period": ("accounting_periods", "period_id"),
    "unit": ("org_units", "unit_id"),
}


def stage_catalog(
    spark: SparkSession, data_dir: str, *, sales_process: str | None = None
) -> DataFrame:
    """List sales stages with their order and probability, optionally filtered to one sales process."""
    stages = crm_catalog.stages(Books(spark, data_dir).table("crm_catalog"))
    return (
        stages
        if sales_process is None
        else stages.filter(F.col("pipeline_id") == sales_process)
    )


def property_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CRM data dictionary, with each property's type, group and allowed values."""
    return crm_catalog.properties(Books(spark, data_dir).table("crm_catalog"))


def dimension_hierarchy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the root, depth and path of every account, department, class, subsidiary and location."""
    accounts, units = Books(spark, data_dir).tables("gl_accounts", "org_units")
    return hierarchy.compute_node_positions(
        hierarchy.build_ancestor_chains(
            hierarchy.account_edges(accounts).union(hierarchy.unit_edges(units))
        )
    )


def record_lookup(
    spark: SparkSession,
    data_dir: str,
    *,
    record_type: str = "customer",
    ids: DataFrame | str = "crm_deals",
) -> DataFrame:
    """Look up ERP records by ID in bulk, by default the customers referenced by deals.

    ``ids`` is a DataFrame or the name of an extract, and must contain the record type's key column.
    """
    if record_type not in RECORD_TYPES:
        raise ValueError(
            f"unknown record type {record_type!r}; choose from {tuple(RECORD_TYPES)}"
        )
    books, (table, key) = Books(spark, data_dir), RECORD_TYPES[record_type]
    records = profiling.with_typed_flags(books.table(table))
    return profiling.lookup_records(
        records, books.table(ids) if isinstance(ids, str) else ids, key
    )


def erp_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count populated, blank and null values in each column of the large accounting tables."""
    books = Books(spark, data_dir)
    profiles = {
        name: profiling.profile_columns(books.table(name)) for name in PROFILED_TABLES
    }
    return union_all(
        *(
            profile.select(F.lit(name).alias("table_name"), "*")
            for name, profile in profiles.items()
        )
    )


def crm_property_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile which CRM properties are populated, including undeclared and declared but unused properties."""
    records = latest_records(crm_records(Books(spark, data_dir).pages(*CRM_OBJECTS)))
    return profiling.profile_properties(
        records,
        property_catalog(spark, data_dir).filter(
            sql_in_list("object_type", CRM_OBJECTS)
        ),
    )


def approx_crm_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct record count of each CRM object type directly from the raw API pages."""
    return estimates.estimate_distinct_records(
        extract_record_ids(Books(spark, data_dir).pages(*CRM_OBJECTS))
    )


def customer_list_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile ERP customers with CRM companies to find missing records, duplicates and name mismatches."""
    books = Books(spark, data_dir)
    companies = latest_records(crm_records(books.pages("companies"))).select(
        *property_columns(["name", "customer_id"])
    )
    return compare_customer_lists(books.table("erp_customers"), companies)


def pull_field_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift between consecutive complete pulls: added, removed or retyped fields, including nested ones."""
    return records.detect_schema_drift(
        records.materialize_pages(Books(spark, data_dir).table("api_pages"))
    )
