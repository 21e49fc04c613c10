"""Deal stage history, aging, duration and conversion within a sales pipeline."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import elapsed_days, timestamp_literal
from tallymill.functions.measures import ratio
from tallymill.operators.deals import STALE_FACTOR
from tallymill.operators.versions import get_latest_records
from tallymill.runtime.sizing import broadcast_if_small

STAGE_VISIT_COLUMNS = (
    "deal_id",
    "stay_no",
    "stage_id",
    "entered_at",
    "left_at",
    "next_stage_id",
    "days",
)


def stage_changes(deals: DataFrame, *extra_cols: str) -> DataFrame:
    """Explode ``stage_history`` with ``position`` and the deal's ``extra_cols``, dropping entries with no stage or timestamp."""
    entries = deals.select(
        "deal_id", *extra_cols, F.posexplode("stage_history").alias("position", "entry")
    )
    return entries.select("deal_id", *extra_cols, "position", "entry.*").dropna(
        subset=["stage_id", "entered_at"]
    )


def build_stage_visits(deals: DataFrame, *extra_cols: str) -> DataFrame:
    """Expand one row per deal into one row per stage visit. Consecutive entries for the same stage form a single visit.

    Each window partition holds only the history from one input row. Deals taken directly from
    ``deals.get_latest_deals`` are already partitioned by ID, so the windows need no shuffle.
    """
    # Histories are listed newest first, so break timestamp ties by descending position.
    history_window = Window.partitionBy("deal_id").orderBy(
        "entered_at", F.desc("position")
    )
    return (
        stage_changes(deals, *extra_cols)
        .withColumn("stage_before", F.lag("stage_id").over(history_window))
        .filter("stage_before IS DISTINCT FROM stage_id")
        .withColumns(
            {
                "stay_no": F.row_number().over(history_window),
                "left_at": F.lead("entered_at").over(history_window),
                "next_stage_id": F.lead("stage_id").over(history_window),
            }
        )
        .withColumn("days", elapsed_days("entered_at", "left_at"))
        .select(*STAGE_VISIT_COLUMNS, *extra_cols)
    )


def current_stage_visits(deals: DataFrame, as_of: date | datetime) -> DataFrame:
    """Return each open deal's latest stage and the number of days it has spent in that stage."""
    return (
        build_stage_visits(deals.filter("is_open"), "owner_id", "amount")
        .filter("left_at IS NULL")
        .withColumn(
            "days_in_stage", elapsed_days("entered_at", timestamp_literal(as_of))
        )
        .select(
            "deal_id", "stage_id", "owner_id", "amount", "entered_at", "days_in_stage"
        )
    )


def median_days_in_stage(current_visits: DataFrame) -> DataFrame:
    """Compute the exact median ``days_in_stage`` per stage from ``current_stage_visits``.

    Only a count per distinct value is shuffled, not the individual deals.
    """
    return current_visits.groupBy("stage_id").agg(
        *alias_columns(stage_median_days="median(days_in_stage)")
    )


def stage_aging(current_visits: DataFrame, medians: DataFrame) -> DataFrame:
    """Flag stale deals by comparing ``current_stage_visits`` with the ``median_days_in_stage`` of their stage."""
    return current_visits.join(broadcast_if_small(medians), "stage_id").selectExpr(
        *current_visits.columns,
        "stage_median_days",
        f"days_in_stage > {STALE_FACTOR} * stage_median_days AS is_stale",
    )


def stage_duration(deals: DataFrame) -> DataFrame:
    """Compute duration statistics for completed stage visits, per pipeline and stage."""
    first_visit = F.min("stay_no").over(Window.partitionBy("deal_id", "stage_id"))
    return (
        build_stage_visits(deals, "pipeline_id")
        .filter("left_at IS NOT NULL")
        .withColumn("first_visit", first_visit)
        .groupBy("pipeline_id", "stage_id")
        .agg(
            *alias_columns(
                stay_count="count(*)",
                deal_count="count_if(stay_no = first_visit)",
                median_days="median(days)",
                avg_days="avg(days)",
                max_days="max(days)",
            )
        )
    )


def stage_conversion(deals: DataFrame, catalog_stages: DataFrame) -> DataFrame:
    """Compute the fraction of deals entering each stage that advanced directly to the next stage in their pipeline."""
    stage_keys = ["pipeline_id", "stage_id"]
    pipeline_window = Window.partitionBy("pipeline_id").orderBy(
        "display_order", "stage_id"
    )
    transitions = (
        get_latest_records(
            catalog_stages.dropna(subset=stage_keys),
            stage_keys,
            ["entry_id", "position"],
        )
        .select(
            *stage_keys,
            *alias_columns(successor=F.lead("stage_id").over(pipeline_window)),
        )
        .filter("successor IS NOT NULL")
    )
    counts = (
        build_stage_visits(deals, "pipeline_id")
        .join(broadcast_if_small(transitions), stage_keys)
        .groupBy("deal_id", *stage_keys)
        .agg(*alias_columns(moved_on="bool_or(next_stage_id = successor)"))
        .groupBy(*stage_keys)
        .agg(*alias_columns(entered="count(*)", advanced="count_if(moved_on)"))
    )
    return (
        transitions.withColumnRenamed("successor", "next_stage_id")
        .join(counts, stage_keys, "left")
        .fillna(0, ["entered", "advanced"])
        .withColumn("conversion_rate", ratio("advanced", "entered"))
    )
