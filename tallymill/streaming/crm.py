"""Streaming jobs for CRM data. Each returns its output table once the stream terminates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.text import parse_digits
from tallymill.operators import deals, stages
from tallymill.operators.series import sum_by_keys
from tallymill.plans.books import Books
from tallymill.runtime.concurrency import run_concurrently
from tallymill.sinks.merging import (
    append_new_rows,
    id_block,
    merge_into,
    refresh_subtotals,
)
from tallymill.sinks.outputs import PendingSnapshot
from tallymill.sources import pages
from tallymill.streaming.runner import AVAILABLE_NOW, StreamConfig, run_stream

_DEAL_STATE_COLUMNS = (
    "deal_id",
    "pulled_at",
    "owner_id",
    "stage_id",
    "amount",
    "probability",
    "is_open",
)
_REP_STAGE_KEY = ("owner_id", "stage_id")


def _aggregate_open_deals(states: DataFrame, by: Sequence[str]) -> DataFrame:
    return (
        states.filter("is_open")
        .groupBy(*by, *_REP_STAGE_KEY)
        .agg(*deals.figures(*deals.OPEN_METRICS))
    )


def stream_open_deals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Incrementally update open deal count and value per rep and stage, retracting deals that move or close."""

    def process_batch(pulls: DataFrame, snapshot: PendingSnapshot) -> None:
        # Keep closed deals in the state table so that a late-arriving older pull cannot reopen them.
        states = deals.parse_deals(pulls).select(
            *_DEAL_STATE_COLUMNS,
            *alias_columns(block=id_block(snapshot, "deals", "deal_id")),
        )
        updated_partitions = merge_into(
            snapshot, "deals", states, deals.latest_pulls, partition_by="block"
        )
        snapshot.write(
            open_deals=sum_by_keys(
                _REP_STAGE_KEY,
                refresh_subtotals(
                    snapshot, "deals", updated_partitions, _aggregate_open_deals
                ),
            )
        )

    return run_stream(
        Books(spark, data_dir), "crm_deals", output, process_batch, pace
    ).read("open_deals")


def stream_stage_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Build a deduplicated, append-only log of stage changes from overlapping deal pulls."""

    def process_batch(pulls: DataFrame, snapshot: PendingSnapshot) -> None:
        partition_col = id_block(snapshot, "stage_changes", "deal_id")
        changes = (
            stages.stage_changes(pulls)
            .drop("position")
            .withColumn("block", partition_col)
        )
        append_new_rows(snapshot, "stage_changes", changes, partition_by="block")

    return (
        run_stream(Books(spark, data_dir), "crm_deals", output, process_batch, pace)
        .read("stage_changes")
        .drop("block")
    )


def _get_latest_with_first_fetch(records: DataFrame) -> DataFrame:
    group_keys = (*pages.RECORD_KEY, "block")
    sort_key = F.struct(*pages.RECORD_ORDER)
    latest = F.max_by(sort_key.withField("properties", F.col("properties")), sort_key)
    aggregated = records.groupBy(*group_keys).agg(
        *alias_columns(newest=latest, first_fetched_at="min(first_fetched_at)")
    )
    return aggregated.select(*group_keys, "newest.*", "first_fetched_at")


def stream_crm_ingest(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    pace: StreamConfig = AVAILABLE_NOW,
) -> DataFrame:
    """Ingest raw CRM pages, upserting the latest version of every deal, contact and company.

    The stored table keeps all properties as a map; the returned DataFrame has one summary row per record.
    """

    def process_batch(responses: DataFrame, snapshot: PendingSnapshot) -> None:
        crm_pages = pages.parse_pages(
            responses.filter(sql_in_list("object_type", pages.CRM_OBJECTS))
        )
        records = pages.materialize_entries(pages.crm_records(crm_pages))
        partition_col = id_block(
            snapshot, "records", F.nvl(parse_digits("id"), F.xxhash64("id"))
        )
        valid_records = records.filter("problem IS NULL").withColumns(
            {"first_fetched_at": F.col("fetched_at"), "block": partition_col}
        )
        invalid_records = pages.quarantine(records).withColumn(
            "block", id_block(snapshot, "quarantine", "response_id")
        )
        run_concurrently(
            spark,
            lambda: merge_into(
                snapshot,
                "records",
                valid_records,
                _get_latest_with_first_fetch,
                partition_by="block",
            ),
            lambda: append_new_rows(
                snapshot, "quarantine", invalid_records, partition_by="block"
            ),
        )

    ingested_records = run_stream(
        Books(spark, data_dir), "api_pages", output, process_batch, pace
    ).read("records")
    return ingested_records.selectExpr(
        *pages.RECORD_KEY,
        "response_id",
        "fetched_at",
        "first_fetched_at",
        "properties['modified_at'] AS modified_at",
        "nvl(array_size(array_compact(map_values(properties))), 0) AS property_count",
    )
