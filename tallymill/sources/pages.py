"""Parse stored responses from paginated ERP and CRM API pulls into pages, items and records.

Invalid rows are never dropped silently: they are flagged in the ``problem`` column, which is null for valid rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import (
    Expr,
    as_column,
    expand_struct_once,
    alias_columns,
)
from tallymill.functions.text import (
    parse_date,
    parse_digits,
    parse_money,
    parse_timestamp,
)
from tallymill.operators.versions import get_latest_records
from tallymill.runtime.scratch import materialize
from tallymill.sources.schemas import (
    CRM_RECORD_SCHEMA,
    CRM_RECORD_ID_SCHEMA,
    ERP_ITEM_SCHEMA,
    PAGE_BODY_SCHEMA,
)

ERP_OBJECT = "transaction"
CRM_OBJECTS = ("deals", "contacts", "companies")
RECORD_KEY = ("object_type", "id")
RECORD_ORDER = ("fetched_at", "response_id", "position")

# Properties fetched by default.
DEAL_PROPERTIES = (
    "deal_name",
    "amount",
    "probability",
    "stage_id",
    "pipeline_id",
    "owner_id",
    "lead_source",
    "closed_at",
    "created_at",
    "modified_at",
    "is_won",
    "is_closed",
)
CONTACT_PROPERTIES = (
    "firstname",
    "lastname",
    "email",
    "company",
    "lifecyclestage",
    "created_at",
    "modified_at",
)
COMPANY_PROPERTIES = (
    "name",
    "domain",
    "industry",
    "employees",
    "annual_revenue",
    "customer_id",
    "created_at",
    "modified_at",
)

_PROPERTY_PARSERS = {
    "employees": lambda text: parse_digits(text, "int"),
    "annual_revenue": parse_money,
    "customer_id": parse_digits,
    "created_at": parse_timestamp,
    "modified_at": parse_timestamp,
}
_REQUIRED_ITEM_FIELDS = ("transaction_id", "tran_type", "tran_date", "modified_at")
_LINEAGE_COLUMNS = ("response_id", "pull_id", "object_type", "page_no", "fetched_at")
_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def _is_valid_json(text: Column) -> Column:
    """Check that a string is valid JSON, with no truncation or trailing content.

    from_json ignores anything after the first value and recovers from some errors inside a struct. To detect both, the
    string is parsed as an opaque element of an array that must end with a sentinel: the string's own SHA-256 digest,
    which the string cannot contain.
    """
    digest = F.sha2(text, 256)
    elements = F.from_json(
        F.concat(F.lit("["), text, F.lit(',"'), digest, F.lit('"]')),
        "array<string>",
        _STRICT_JSON_OPTIONS,
    )
    return F.slice(elements, 2, 2).eqNullSafe(F.array(digest))


def _get_entries(page: Column, is_erp: Column) -> Column:
    return F.when(is_erp, page["items"]).otherwise(page["results"])


def _quote_string_entries(entries: Column, is_erp: Column) -> Column:
    """Re-quote string entries so that a string containing JSON is not mistaken for an object.

    Both parse to the same text. However, quotes inside a string are escaped, so a string entry contains none once the
    body's escape sequences are masked. Only bodies with escaped quotes need this second parse.
    """
    masked_page = F.from_json(
        F.regexp_replace("body", r"\\.", "_"), PAGE_BODY_SCHEMA, _STRICT_JSON_OPTIONS
    )
    quoted_entries = F.zip_with(
        entries,
        _get_entries(masked_page, is_erp),
        lambda entry, masked: F.when(masked.contains('"'), entry).otherwise(
            F.concat(F.lit('"'), entry, F.lit('"'))
        ),
    )
    return F.when(
        F.col("body").contains(r"\"") | F.col("body").contains(r"\u0022"),
        quoted_entries,
    ).otherwise(entries)


def parse_pages(
    responses_df: DataFrame,
    erp_objects: Sequence[str] = (ERP_OBJECT,),
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse each response into one row with ``entries`` (an array of JSON strings), ``is_final`` and ``problem``.

    Responses for ``erp_objects`` use the ERP response format, and all others use the CRM format. ``keep`` lists
    additional columns to pass through.
    """
    body = F.col("body")
    parsed = F.struct(
        alias_columns(
            page=F.from_json(body, PAGE_BODY_SCHEMA, _STRICT_JSON_OPTIONS),
            is_valid=_is_valid_json(body),
        )
    )
    is_erp = F.col("object_type").isin(*erp_objects)
    has_more = F.when(is_erp, F.expr("page.hasMore = 'true'")).otherwise(
        F.expr("get_json_object(page.paging, '$.next.after') <> ''")
    )
    return responses_df.select("*", expand_struct_once(parsed)).select(
        *_LINEAGE_COLUMNS,
        *keep,
        *alias_columns(
            entries=_quote_string_entries(_get_entries(F.col("page"), is_erp), is_erp),
            is_final=~has_more.eqNullSafe(True),
            problem="""CASE WHEN http_status IS DISTINCT FROM 200 THEN 'http_error'
                            WHEN NOT is_valid THEN 'invalid_json'
                            WHEN entries IS NULL THEN 'no_record_list' END""",
            unreadable_body="CASE WHEN problem IS NOT NULL THEN body END",
        ),
    )


def explode_page_entries(pages_df: DataFrame, schema: str) -> DataFrame:
    """Return one row per entry, parsed with ``schema``; an invalid page yields one row with a null ``position``."""
    exploded_df = pages_df.selectExpr(
        "*", "posexplode_outer(IF(problem IS NULL, entries, NULL)) AS (position, entry)"
    )
    return exploded_df.filter("position IS NOT NULL OR problem IS NOT NULL").select(
        *_LINEAGE_COLUMNS,
        "position",
        "problem",
        *alias_columns(payload="nvl(entry, unreadable_body)"),
        expand_struct_once(F.from_json("entry", schema)),
    )


def flag_problem(entries_df: DataFrame, problem: Expr) -> DataFrame:
    """Apply an additional quarantine rule; rows that are already flagged keep their first reason."""
    return entries_df.withColumn("problem", F.coalesce("problem", as_column(problem)))


def deduplicate_pages(pages_df: DataFrame) -> DataFrame:
    """Deduplicate retries by keeping the latest valid response per pull and page, plus all invalid responses."""
    keyed_df = pages_df.withColumn(
        "failure", F.expr("IF(problem IS NULL, NULL, response_id)")
    )
    return get_latest_records(
        keyed_df, ["pull_id", "page_no", "failure"], ["response_id"]
    ).drop("failure")


def parse_erp_items(pages_df: DataFrame) -> DataFrame:
    """Parse pages into typed transaction headers; ``problem`` names the first missing or invalid required field."""
    typed_df = explode_page_entries(pages_df, ERP_ITEM_SCHEMA).withColumns(
        {
            "transaction_id": parse_digits("transaction_id"),
            "tran_date": parse_date("tran_date"),
            "customer_id": parse_digits("customer_id"),
            "subsidiary_id": parse_digits("subsidiary_id"),
            "modified_at": parse_timestamp("modified_at"),
        }
    )
    return flag_problem(
        typed_df,
        F.coalesce(*(F.when(F.isnull(name), name) for name in _REQUIRED_ITEM_FIELDS)),
    )


def crm_records(pages_df: DataFrame) -> DataFrame:
    """Parse pages into CRM records, including duplicates, each with an ``id`` and a ``properties`` map.

    If a record has duplicate property keys, the last value is kept.
    """
    dedup_properties_sql = """CASE
        WHEN size(properties) = size(array_distinct(map_keys(properties))) THEN properties
        ELSE map_from_entries(filter(map_entries(properties),
            (entry, n) -> NOT array_contains(slice(map_keys(properties), n + 2, size(properties)), entry.key))) END"""
    records_df = explode_page_entries(pages_df, CRM_RECORD_SCHEMA).withColumn(
        "properties", F.expr(dedup_properties_sql)
    )
    return flag_problem(records_df, "CASE WHEN nvl(id, '') = '' THEN 'no_id' END")


def materialize_entries(entries_df: DataFrame) -> DataFrame:
    """Materialize entries for reuse by a table and its quarantine. Only invalid entries keep their raw payload."""
    return materialize(
        entries_df.withColumn("payload", F.expr("IF(problem IS NULL, NULL, payload)"))
    )


def extract_record_ids(pages_df: DataFrame) -> DataFrame:
    """Return the object type and id of each valid record, including duplicates, without parsing properties."""
    return (
        explode_page_entries(pages_df, CRM_RECORD_ID_SCHEMA)
        .filter("id <> ''")
        .select(*RECORD_KEY)
    )


def latest_records(records_df: DataFrame) -> DataFrame:
    """Return the latest valid version of each record. Missing properties are not filled from older versions."""
    valid_df = records_df.filter("problem IS NULL").select(
        *RECORD_KEY, *RECORD_ORDER, "properties"
    )
    return get_latest_records(valid_df, RECORD_KEY, RECORD_ORDER)


def property_columns(names: Sequence[str]) -> list[Column]:
    """Extract properties as columns, parsing known numeric and timestamp properties; the rest remain strings."""
    raw_cols = {name: F.col("properties")[name] for name in names}
    return alias_columns(
        **{
            name: _PROPERTY_PARSERS.get(name, lambda x: x)(col)
            for name, col in raw_cols.items()
        }
    )


def quarantine(entries_df: DataFrame) -> DataFrame:
    """Return the distinct invalid pages and entries, with their rejection reason and raw payload."""
    invalid_df = entries_df.filter("problem IS NOT NULL")
    return invalid_df.selectExpr(
        *_LINEAGE_COLUMNS, "position", "problem AS reason", "payload"
    ).distinct()


def get_resume_points(pages_df: DataFrame) -> DataFrame:
    """Return each pull's response, page and record counts, whether it is complete and, if not, the page to resume from.

    Each response also emits a placeholder for the next page, so the first gap is the lowest expected page
    without a valid response. This requires only aggregations, regardless of how many pages a pull has.
    """
    responses_df = pages_df.selectExpr(
        "response_id",
        "pull_id",
        "CAST(page_no AS bigint) AS page_no",
        "problem IS NULL AS is_good",
        "array_size(entries) AS records",
        "is_final",
    ).distinct()
    valid_response_id_sql = "CASE WHEN arrived AND is_good THEN response_id END"
    page_stats_df = (
        responses_df.selectExpr("*", "explode(array(true, false)) AS arrived")
        .groupBy("pull_id", *alias_columns(page_no="IF(arrived, page_no, page_no + 1)"))
        .agg(
            *alias_columns(
                responses="count_if(arrived)",
                failed="count_if(arrived AND NOT is_good)",
                is_good="bool_or(arrived AND is_good)",
                records=f"max_by(records, {valid_response_id_sql})",
                is_final=f"max_by(is_final, {valid_response_id_sql})",
            )
        )
    )
    pull_stats_df = page_stats_df.groupBy("pull_id").agg(
        *alias_columns(
            responses="sum(responses)",
            failed_responses="sum(failed)",
            good_pages="count_if(is_good)",
            record_count="nvl(sum(records), 0)",
            first_gap="""CASE WHEN NOT bool_or(is_good AND page_no = 0) THEN 0
                              ELSE min(page_no) FILTER (WHERE page_no > 0 AND NOT is_good) END""",
            final_page="min(page_no) FILTER (WHERE page_no >= 0 AND is_final)",
        )
    )
    return pull_stats_df.selectExpr(
        "* EXCEPT (first_gap, final_page)",
        "nvl(final_page < first_gap, false) AS is_complete",
        "CASE WHEN NOT is_complete THEN CAST(first_gap AS int) END AS resume_page",
    )
