"""Load ERP query results into tables, inferring each schema from the result's items."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import expand_struct_once, alias_columns
from tallymill.operators.controls import itemized, require_itemized_totals_match
from tallymill.operators.series import union_all
from tallymill.plans.books import Books
from tallymill.runtime.scratch import materialize, scratch_scope
from tallymill.runtime.sizing import broadcast_if_small
from tallymill.sinks.outputs import OutputFolder
from tallymill.sources import records
from tallymill.sources.pages import ERP_OBJECT

# Maps the JSON types observed in a column to the Spark type it is read as. All other columns stay VARIANT.
_PRIMITIVE_TYPES = {(): "string", ("string",): "string", ("boolean",): "boolean"}


@scratch_scope()
def erp_result_tables_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load each complete ERP pull as a table, inferring its schema from its items.

    All pulls share the ``rows`` dataset, with one VARIANT per item, so the work does not grow with the number of pulls.
    Use ``read_result`` to read a single pull with one column per key. Unreadable pages, incomplete pulls and non-object
    items go to ``quarantine``. Returns one row per cell with its type, including cells whose key is missing from an item.
    """
    pages = records.materialize_pages(
        Books(spark, data_dir)
        .table("api_pages")
        .filter(F.col("object_type") == ERP_OBJECT)
    )
    joined_pages = pages.join(
        broadcast_if_small(materialize(records.get_result_pages(pages))),
        "response_id",
        "left",
    )
    result_pages = joined_pages.filter("first_row_no IS NOT NULL")
    lineage_cols = ("pull_id", "page_no", "response_id")
    exploded_df = result_pages.select(
        "pull_id", "first_row_no", F.posexplode("records").alias("place", "record")
    )
    reason = (
        "coalesce(problem, IF(is_complete, 'outside_the_result', 'incomplete_pull'))"
    )
    with OutputFolder(spark, output).publish() as snapshot:
        snapshot.write(
            rows=exploded_df.selectExpr(
                "pull_id", "first_row_no + place AS row_no", "record"
            ).orderBy("pull_id", "row_no"),
            pulls=result_pages.groupBy("pull_id").agg(
                *alias_columns(pages="count(*)", items="sum(n_items)")
            ),
            quarantine=union_all(
                result_pages.select(
                    *lineage_cols,
                    *alias_columns(reason="'not_an_object'"),
                    F.inline("skipped"),
                ),
                joined_pages.filter("first_row_no IS NULL").select(
                    *lineage_cols,
                    *alias_columns(reason=reason, payload="unreadable_body"),
                ),
            ),
        )
        rows_df = snapshot.read("rows")
        value_type = F.nullif(records.json_type(F.col("value")), F.lit("null"))
        grouped_fields = records.explode_fields(rows_df, "record").groupBy(
            "pull_id", *alias_columns(column_name="key")
        )
        snapshot.write(
            columns=grouped_fields.agg(
                *alias_columns(
                    types=F.sort_array(F.collect_set(value_type)),
                    first_row_no="min(row_no)",
                )
            )
        )
        written_df = rows_df.select("pull_id").union(
            snapshot.read("quarantine").filter("position IS NOT NULL").select("pull_id")
        )
        source_totals = itemized(result_pages, ["pull_id"], items="n_items")
        written_totals = itemized(written_df, ["pull_id"], items="1")
        require_itemized_totals_match(
            {"the ERP results": (source_totals, written_totals)}
        )
    return records.unpivot_records(rows_df, snapshot.read("columns"))


def read_result(spark: SparkSession, output: str, pull_id: int) -> DataFrame:
    """Read a pull in source order, with one column per key. Raises ``KeyError`` if it is unknown or incomplete."""
    snapshot = OutputFolder(spark, output).current()
    pull_filter = F.col("pull_id") == pull_id
    if snapshot.read("pulls").filter(pull_filter).isEmpty():
        raise KeyError(f"{output} holds no complete pull {pull_id}")
    columns = (
        snapshot.read("columns")
        .filter(pull_filter)
        .orderBy("first_row_no", "column_name")
        .collect()
    )
    column_types = {
        column.column_name: _PRIMITIVE_TYPES.get(tuple(column.types), "variant")
        for column in columns
    }
    rows_df = snapshot.read("rows").filter(pull_filter).orderBy("row_no")
    parsed_df = rows_df.select(
        expand_struct_once(F.expr("struct(record::map<string, variant> AS own)"))
    )
    return parsed_df.select(
        [
            F.col("own")[name].cast(data_type).alias(name)
            for name, data_type in column_types.items()
        ]
    )
