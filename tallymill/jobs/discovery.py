"""Jobs that build the ERP and CRM data dictionaries, the first step in configuring an accounting policy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import sql_in_list
from tallymill.operators import profiling
from tallymill.operators.series import sum_by_keys, union_all
from tallymill.plans.books import Books
from tallymill.sinks.outputs import OutputFolder
from tallymill.sources import crm_catalog
from tallymill.sources.pages import CRM_OBJECTS, extract_record_ids

PROPERTY_DICTIONARIES = {
    "deal_properties": "deals",
    "contact_properties": "contacts",
    "company_properties": "companies",
}


def erp_discovery_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the ERP data dictionary: chart of accounts, the four dimensions, transaction types and a summary.

    Returns the union of all entries, with nulls in columns that do not apply to a dataset.
    """
    books = Books(spark, data_dir)
    accounts, units = map(
        profiling.with_typed_flags, books.tables("gl_accounts", "org_units")
    )
    transaction_types = profiling.profile_transactions(books.table("erp_transactions"))
    datasets = {
        "account": accounts.orderBy("account_number", "account_id"),
        **{
            kind: units.filter(sql_in_list("kind", [kind])).orderBy(
                "unit_name", "unit_id"
            )
            for kind in profiling.UNIT_KINDS
        },
        "transaction_type": transaction_types.orderBy(
            F.desc("record_count"), "tran_type"
        ),
    }
    with OutputFolder(spark, output, file_format).publish() as snapshot:
        snapshot.write(**datasets)
        snapshot.write(
            summary=profiling.record_counts(
                {name: snapshot.read(name) for name in datasets}
            )
        )

    read = snapshot.read
    hierarchy_cols = ("parent_id", "is_inactive")
    return union_all(
        read("account").selectExpr(
            "'account' AS dataset",
            "string(account_id) AS entry",
            "account_name AS name",
            "account_number",
            "account_type",
            *hierarchy_cols,
        ),
        union_all(*map(read, profiling.UNIT_KINDS)).selectExpr(
            "kind AS dataset",
            "string(unit_id) AS entry",
            "unit_name AS name",
            *hierarchy_cols,
            "country",
        ),
        read("transaction_type").selectExpr(
            "'transaction_type' AS dataset",
            "tran_type AS entry",
            "* EXCEPT (tran_type)",
        ),
        read("summary").selectExpr(
            "'summary' AS dataset", "dataset AS entry", "entry_count AS record_count"
        ),
    )


def _count_crm_records(books: Books) -> DataFrame:
    """Count distinct records per object type, using the extract for deals and readable API pages for the rest."""
    api_record_ids = extract_record_ids(books.pages("contacts", "companies"))
    deal_ids = books.table("crm_deals").selectExpr(
        "'deals' AS object_type", "string(deal_id) AS id"
    )
    object_types = books.spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(CRM_OBJECTS))).alias("dataset")
    )
    records = (
        api_record_ids.union(deal_ids)
        .distinct()
        .selectExpr("object_type AS dataset", "1 AS entry_count")
    )
    return sum_by_keys(["dataset"], object_types, records)


def crm_discovery_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the CRM data dictionary: stages, the properties of each object type, owners and record counts.

    Returns the summary: the entry count per dataset and the record count per object type.
    """
    books = Books(spark, data_dir)
    catalog = books.table("crm_catalog")
    properties = crm_catalog.properties(catalog)
    definitions = {
        "stages": crm_catalog.stages(catalog).orderBy(
            "pipeline_id", "display_order", "stage_id"
        ),
        **{
            name: properties.filter(sql_in_list("object_type", [kind]))
            for name, kind in PROPERTY_DICTIONARIES.items()
        },
        "owners": crm_catalog.owners(catalog),
    }
    with OutputFolder(spark, output, file_format).publish() as snapshot:
        snapshot.write(**definitions, record_counts=_count_crm_records(books))
        definition_counts = profiling.record_counts(
            {name: snapshot.read(name) for name in definitions}
        )
        snapshot.write(summary=definition_counts.union(snapshot.read("record_counts")))
    return snapshot.read("summary")
