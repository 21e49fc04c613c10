"""Schemaless records, stored as VARIANT values to preserve every key and type."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import expand_struct_once, alias_columns
from tallymill.runtime.scratch import materialize_all, materialize_with_settings
from tallymill.sources.pages import ERP_OBJECT, parse_pages, deduplicate_pages

PULL_KEY = ("object_type", "pull_id")
_ALLOW_DUPLICATE_KEYS_CONF = {"spark.sql.variant.allowDuplicateKeys": "true"}


def json_type(value: Column) -> Column:
    """Return a VARIANT's JSON type: ``string``, ``number``, ``boolean``, ``object``, ``array`` or ``null``."""
    variant_type = F.lower(
        F.substring_index(F.nvl(F.schema_of_variant(value), F.lit("VOID")), "<", 1)
    )
    type_map = {"void": "null"} | {
        name: name for name in ("string", "boolean", "object", "array")
    }
    return F.nvl(
        F.map_from_arrays(F.lit(list(type_map)), F.lit(list(type_map.values())))[
            variant_type
        ],
        F.lit("number"),
    )


def materialize_pages(responses: DataFrame) -> DataFrame:
    """Materialize the deduplicated pages, with their item count as ``n_items`` and their JSON objects as ``records``.

    ``skipped`` holds the ``position`` and ``payload`` of every non-object item. If an object has duplicate keys,
    at any depth, the last value is kept.
    """

    def parse_records(pages: DataFrame) -> DataFrame:
        path = F.when(F.col("object_type") == ERP_OBJECT, "$.items").otherwise(
            "$.results"
        )
        items = F.when(
            F.isnull("problem"),
            F.variant_get(F.parse_json("body"), path, "array<variant>"),
        )
        return pages.select(
            "*", expand_struct_once(F.struct(alias_columns(items=items)))
        ).select(
            *(name for name in pages.columns if name != "body"),
            *alias_columns(
                records=F.filter("items", lambda item: json_type(item) == "object"),
                skipped=F.array_compact(F.transform("items", _describe_skipped_item)),
            ),
        )

    pages = (
        parse_pages(responses, keep=["body"])
        .withColumn("n_items", F.array_size("entries"))
        .drop("entries")
    )
    return materialize_with_settings(
        _ALLOW_DUPLICATE_KEYS_CONF, deduplicate_pages(pages), parse_records
    )


def _describe_skipped_item(item: Column, position: Column) -> Column:
    details = F.struct(
        alias_columns(position=position, payload=F.nvl(F.to_json(item), F.lit("null")))
    )
    return F.when(json_type(item) != "object", details)


def explode_fields(df: DataFrame, record_col: str) -> DataFrame:
    """Explode a VARIANT object column into one ``key`` and ``value`` row per field, dropping the original column."""
    return df.lateralJoin(
        df.sparkSession.tvf.variant_explode(F.col(record_col).outer())
    ).drop(record_col, "pos")


def get_result_pages(pages: DataFrame) -> DataFrame:
    """Return the pull's ``is_complete`` flag and the ``first_row_no`` for each valid page from ``materialize_pages``.

    A pull's result consists of page 0 through the first final page, provided there are no gaps. All other pages get
    a null row number. The window functions process only page metadata, not the records.
    """
    page_window = Window.partitionBy("pull_id").orderBy("page_no")
    preceding_window = page_window.rowsBetween(Window.unboundedPreceding, -1)
    pull_window = Window.partitionBy("pull_id")
    has_valid_page_no = F.col("page_no") >= 0
    n_rows = F.when(F.col("page_no") >= 0, F.col("n_rows"))
    is_contiguous = (
        F.count_if(has_valid_page_no).over(preceding_window) == F.col("page_no")
    ) & (F.count_if(has_valid_page_no & F.col("is_final")).over(preceding_window) == 0)
    return (
        pages.filter("problem IS NULL")
        .select(
            "response_id",
            "pull_id",
            "page_no",
            "is_final",
            *alias_columns(n_rows="n_items - size(skipped)"),
        )
        .withColumns(
            {
                "unbroken": is_contiguous,
                "rows_before": F.nvl(F.sum(n_rows).over(preceding_window), F.lit(0)),
            }
        )
        .withColumn(
            "is_complete", F.bool_or(F.expr("unbroken AND is_final")).over(pull_window)
        )
        .selectExpr(
            "response_id",
            "is_complete",
            "IF(is_complete AND unbroken, rows_before, NULL) AS first_row_no",
        )
    )


def unpivot_records(records: DataFrame, columns: DataFrame) -> DataFrame:
    """Unpivot each ``record`` to one row per ``column_name`` of its pull, with strings as text and the rest as JSON."""
    column_names = columns.groupBy("pull_id").agg(
        F.collect_list("column_name").alias("names")
    )
    joined = records.join(column_names, "pull_id").select(
        "*", expand_struct_once(F.expr("struct(record::map<string, variant> AS own)"))
    )
    exploded = joined.withColumn("column_name", F.explode("names")).withColumn(
        "value", F.expr("own[column_name]")
    )
    is_present = F.expr("map_contains_key(own, column_name)")
    return exploded.select(
        "pull_id",
        "row_no",
        "column_name",
        *alias_columns(
            value_type=F.when(is_present, json_type(F.col("value"))).otherwise(
                "absent"
            ),
            text_value="IF(value_type = 'string', value::string, NULL)",
            json_value="IF(value_type IN ('string', 'null'), NULL, to_json(value))",
        ),
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Return the count (``filled_count``) and ``types`` of non-null values per pull and field ``path``.

    Nested objects are traversed to any depth; arrays are not. Each iteration aggregates one nesting level map-side
    and passes only the nested objects on to the next.
    """
    objects = records.select(*PULL_KEY, "record", *alias_columns(prefix="''"))
    level_counts = []
    while not level_counts or not objects.isEmpty():
        fields = explode_fields(objects, "record").select(
            *PULL_KEY,
            "value",
            *alias_columns(path="prefix || key", kind=json_type(F.col("value"))),
        )
        nested = fields.filter("kind = 'object'").select(
            *PULL_KEY, *alias_columns(record="value", prefix="path || '.'")
        )
        counts, objects = materialize_all(
            fields.groupBy(*PULL_KEY, "path", "kind").count(), nested
        )
        level_counts.append(counts)
    aggregations = alias_columns(
        filled_count="sum(IF(kind = 'null', 0, count))",
        types="nullif(array_join(sort_array(collect_set(nullif(kind, 'null'))), ','), '')",
    )
    return (
        reduce(DataFrame.union, level_counts)
        .groupBy(*PULL_KEY, "path")
        .agg(*aggregations)
    )


def detect_schema_drift(pages: DataFrame) -> DataFrame:
    """Compare the field profile of each complete, non-empty pull with the previous one of the same object type."""
    complete_pages = pages.join(
        get_result_pages(pages).filter("is_complete"), "response_id", "left_semi"
    )
    object_type_window = Window.partitionBy("object_type").orderBy(
        "started_at", "pull_id"
    )
    pulls = (
        complete_pages.groupBy(*PULL_KEY)
        .agg(
            *alias_columns(
                started_at="min(fetched_at)",
                has_records="bool_or(n_items > size(skipped))",
            )
        )
        .filter("has_records")
        .select(
            *PULL_KEY,
            F.lag("pull_id").over(object_type_window).alias("previous_pull_id"),
        )
    )
    # Emit two rows per pull, so that one join matches both its own profile and the previous pull's.
    stacked_pulls = pulls.selectExpr(
        "*", "stack(2, pull_id, true, previous_pull_id, false) AS (seen, is_own)"
    )
    profile = profile_fields(
        complete_pages.select(*PULL_KEY, F.explode("records").alias("record"))
    )
    comparison = (
        stacked_pulls.join(
            profile.withColumnRenamed("pull_id", "seen"), ["object_type", "seen"]
        )
        .groupBy(*PULL_KEY, "path", "previous_pull_id")
        .agg(
            *alias_columns(
                filled_count="sum(IF(is_own, filled_count, 0))",
                types="max(IF(is_own, types, NULL))",
            ),
            *alias_columns(previous_types="max(IF(is_own, NULL, types))"),
            *alias_columns(is_new="bool_and(is_own)", is_there="bool_or(is_own)"),
        )
    )
    change_sql = """CASE WHEN previous_pull_id IS NULL THEN 'first' WHEN is_new THEN 'new' WHEN NOT is_there THEN 'vanished'
                     WHEN types <> previous_types THEN 'retyped' ELSE 'same' END"""
    return comparison.withColumn("change", F.expr(change_sql)).drop(
        "is_new", "is_there"
    )
