"""Record linkage between CRM companies and ERP customers that share no join key."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators.controls import require_empty
from tallymill.operators.linking import link_by_name
from tallymill.operators.matching import anti_join
from tallymill.plans.books import Books
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.sinks.outputs import OutputFolder
from tallymill.sources import pages


@scratch_scope()
def company_linking_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    threshold: Decimal = Decimal("0.5"),
    file_format: str = "parquet",
) -> DataFrame:
    """Fuzzy-match CRM companies without a valid customer id to unlinked ERP customers by name, one to one.

    Publishes the proposed ``links`` with both names, least similar first, and the unmatched companies and customers.
    Returns each company's status: ``linked``, ``taken`` (all its candidates had better matches) or ``no_candidate``.
    """
    books = Books(spark, data_dir)
    records = pages.latest_records(pages.crm_records(books.pages("companies")))
    crm_companies = materialize(
        records.select("id", *pages.property_columns(["name", "customer_id"]))
    )
    erp_customers = books.table("erp_customers")
    companies = anti_join(crm_companies, erp_customers, "customer_id").selectExpr(
        "id AS company_id", "name AS company_name"
    )
    customers = anti_join(erp_customers, crm_companies, "customer_id").select(
        "customer_id", "customer_name"
    )
    match_results = link_by_name(
        companies.toDF("id", "name"), customers.toDF("id", "name"), threshold
    ).selectExpr(
        "left_id AS company_id",
        "right_id AS customer_id",
        "similarity",
        "candidate_count",
        "IF(right_id IS NOT NULL, 'linked', IF(candidate_count > 0, 'taken', 'no_candidate')) AS status",
    )
    with OutputFolder(spark, output, file_format).publish(
        threshold=threshold
    ) as snapshot:
        snapshot.write(companies=match_results)
        company_results = snapshot.read("companies").join(companies, "company_id")
        links = company_results.filter("status = 'linked'").join(
            customers, "customer_id"
        )
        proposed_links = links.select(
            *companies.columns, *customers.columns, "similarity"
        )
        snapshot.write(
            links=proposed_links.orderBy("similarity", "company_id"),
            unlinked_companies=company_results.filter("status <> 'linked'").drop(
                "customer_id", "similarity"
            ),
            unlinked_customers=customers.join(links, "customer_id", "left_anti"),
        )
        for key in ("company_id", "customer_id"):
            require_empty(
                "records that are linked twice",
                snapshot.read("links").groupBy(key).count().filter("count > 1"),
            )
    return snapshot.read("companies")
