"""Source system profiling: dimensions, record volumes and field completeness."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

from tallymill.functions.columns import alias_columns, quoted, text_literal
from tallymill.functions.measures import ratio
from tallymill.functions.text import erp_flag
from tallymill.operators.series import sum_by_keys, union_all
from tallymill.runtime.scratch import materialize

UNIT_KINDS = ("department", "class", "subsidiary", "location")
NULL_RATE_THRESHOLD = 0.5


def with_typed_flags(records: DataFrame) -> DataFrame:
    """Convert the ``is_...`` columns of an ERP table to booleans."""
    return records.withColumns(
        {name: erp_flag(name) for name in records.columns if name.startswith("is_")}
    )


def lookup_records(records: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Return one row per distinct non-null ID in column ``key``, with a ``found`` flag and the matching record, if any."""
    distinct_ids = ids.select(key).dropna().distinct()
    joined_df = distinct_ids.join(
        records.select(F.lit(True).alias("found"), "*"), key, "left"
    )
    return joined_df.fillna(False, ["found"])


def profile_transactions(transactions: DataFrame) -> DataFrame:
    """Return the record count and date range for each transaction type."""
    return transactions.groupBy("tran_type").agg(
        *alias_columns(
            record_count="count(*)",
            earliest_date="min(tran_date)",
            latest_date="max(tran_date)",
        )
    )


def record_counts(datasets: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ``entry_count`` of each named dataset, including empty datasets."""
    return union_all(
        *(
            df.agg(*alias_columns(dataset=F.lit(name), entry_count="count(*)"))
            for name, df in datasets.items()
        )
    )


def _with_null_rate(counts: DataFrame, total_col: str, threshold: float) -> DataFrame:
    null_rate = ratio("null_count", total_col)
    return counts.withColumns(
        {
            "null_share": null_rate,
            "is_flagged": (null_rate > threshold).eqNullSafe(True),
        }
    )


def _column_counts(field: StructField) -> str:
    column = quoted(field.name)
    blank_count_sql = (
        f"count_if(trim({column}) = '')"
        if isinstance(field.dataType, StringType)
        else "0L"
    )
    return f"struct({text_literal(field.name)} AS column_name, count({column}) AS present, {blank_count_sql} AS blank_count)"


def profile_columns(df: DataFrame, threshold: float = NULL_RATE_THRESHOLD) -> DataFrame:
    """Count null, blank and populated values per column in one pass, flagging null rates above the threshold."""
    counts = (
        df.selectExpr(
            "count(*) AS row_count",
            f"array({', '.join(map(_column_counts, df.schema))}) AS counts",
        )
        .selectExpr("row_count", "inline(counts)")
        .selectExpr(
            "column_name",
            "row_count",
            "row_count - present AS null_count",
            "blank_count",
            "present - blank_count AS populated_count",
        )
    )
    return _with_null_rate(counts, "row_count", threshold)


def profile_properties(
    records: DataFrame,
    catalog_properties: DataFrame,
    threshold: float = NULL_RATE_THRESHOLD,
) -> DataFrame:
    """Count null, blank and populated values for every CRM property found in the records or declared in the catalog.

    Runs eagerly: the per-property counts are materialized because the number of distinct property names is unbounded.
    """
    property_keys = ["object_type", "property_name"]
    # Count each record on its first property (or a null placeholder if it has none), so one pass yields record and value counts.
    exploded_df = records.selectExpr(
        "object_type", "posexplode_outer(properties) AS (slot, property_name, value)"
    )
    indicators = exploded_df.selectExpr(
        *property_keys,
        "CAST(nvl(slot, 0) = 0 AS int) AS records",
        "CAST(trim(value) = '' AS int) AS blank_count",
        "CAST(trim(value) <> '' AS int) AS populated_count",
    )
    property_counts = materialize(
        sum_by_keys(
            property_keys,
            indicators,
            catalog_properties.selectExpr(*property_keys, "1 AS declarations"),
        )
    )
    type_counts = property_counts.groupBy("object_type").agg(
        *alias_columns(record_count="sum(records)")
    )
    counts = (
        property_counts.join(type_counts, "object_type")
        .filter("property_name IS NOT NULL")
        .selectExpr(
            *property_keys,
            "declarations > 0 AS in_catalog",
            "record_count",
            "record_count - blank_count - populated_count AS null_count",
            "blank_count",
            "populated_count",
        )
    )
    return _with_null_rate(counts, "record_count", threshold)
