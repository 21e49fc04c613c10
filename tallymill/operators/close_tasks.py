"""Status and progress of the month-end close checklist, derived from the task update log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import add_business_days, month_start, utc_date
from tallymill.functions.text import folded
from tallymill.operators.versions import get_latest_records
from tallymill.runtime.scratch import materialize

PHASE_KEY = ("subsidiary_id", "month", "phase")


def latest_updates(log: DataFrame) -> DataFrame:
    """Return the latest update for each task, regardless of arrival order."""
    return get_latest_records(log, ["task_id"], ["updated_at", "update_id"])


def _with_status(tasks: DataFrame) -> DataFrame:
    status = folded("status")
    return tasks.withColumns(
        {
            "month": month_start("close_month"),
            "status": status,
            "is_open": ~status.eqNullSafe("complete"),
        }
    )


def _business_days_after_month_end() -> Column:
    """Parse ``due_rule`` into an offset: ``EOM`` is 0, ``EOM - 2`` is -2, ``BD +3`` is 3; invalid rules are null."""
    rule = F.replace("due_rule", F.lit(" "))
    offset_days = F.regexp_extract(rule, r"[+-]\d+", 0).try_cast("int")
    return F.when(rule.rlike(r"(?i)\AEOM\z"), 0).when(
        rule.rlike(r"(?i)\A(EOM-|BD\+)0*[1-9]\d?\z"), offset_days
    )


def _with_due_date(tasks: DataFrame, holidays: Sequence[date]) -> DataFrame:
    due_date = add_business_days("last_day(close_month)", F.col("due_in"), holidays)
    return tasks.withColumn("due_in", _business_days_after_month_end()).withColumn(
        "due_date", due_date
    )


def compute_task_status(
    tasks: DataFrame, as_of: date, holidays: Sequence[date] = ()
) -> DataFrame:
    """Compute each task's due date and red/amber/green (RAG) status from its latest update.

    A task is red if it is blocked or open and overdue, amber if it is open and due by the next business day, and
    green otherwise.
    """
    as_of_date = F.lit(as_of)
    due_date = F.col("due_date")
    rag_status = (
        F.when(
            F.expr("status = 'blocked'") | (F.col("is_open") & (due_date < as_of_date)),
            "Red",
        )
        .when(
            F.col("is_open") & (due_date <= add_business_days(as_of_date, 1, holidays)),
            "Amber",
        )
        .otherwise("Green")
    )
    return (
        _with_due_date(_with_status(tasks), holidays)
        .select(
            "task_id",
            "subsidiary_id",
            "month",
            "phase",
            "task_name",
            "status",
            "is_open",
            "due_date",
        )
        .withColumn("rag", rag_status)
    )


def close_progress(tasks: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Count complete, blocked and open tasks per subsidiary, month and phase, given their latest updates."""
    return (
        _with_status(tasks)
        .groupBy(*by, *PHASE_KEY)
        .agg(
            *alias_columns(
                task_count="count(*)",
                complete_count="count_if(NOT is_open)",
                blocked_count="count_if(status = 'blocked')",
                open_count="count_if(is_open)",
                last_update_at="max(updated_at)",
            )
        )
    )


def combine_progress(partial_progress: DataFrame) -> DataFrame:
    """Merge partial ``close_progress`` aggregates computed over disjoint sets of tasks."""
    counts = {
        name: f"sum({name})"
        for name in partial_progress.columns
        if name.endswith("_count")
    }
    return partial_progress.groupBy(*PHASE_KEY).agg(
        *alias_columns(**counts, last_update_at="max(last_update_at)")
    )


def close_timeline(
    log: DataFrame, as_of: date, holidays: Sequence[date] = ()
) -> DataFrame:
    """Compute the start time, latest due date and end time per subsidiary, month and phase.

    A task's completion time is its first ``Complete`` update since it was last open. A phase ends when its last task
    completes, and reopening any task resets the end time to null. A task is late if it was completed after its due
    date (UTC), or is still open and was due before ``as_of``.
    """
    status = folded("status")
    sort_key = F.struct("updated_at", "update_id")
    tasks = log.groupBy("task_id").agg(
        *alias_columns(
            state=F.max_by(
                F.struct("subsidiary_id", "close_month", "phase", "due_rule", "status"),
                sort_key,
            ),
            started_at=F.min(
                F.when(
                    status.isin("in progress", "blocked", "complete"),
                    F.col("updated_at"),
                )
            ),
            last_open=F.max(F.when(~status.eqNullSafe("complete"), sort_key)),
        )
    )
    tasks = materialize(tasks.select("task_id", "state.*", "started_at", "last_open"))
    completions = (
        log.filter(status == "complete")
        .join(tasks.select("task_id", "last_open"), "task_id")
        .filter(F.isnull("last_open") | (sort_key > F.col("last_open")))
        .groupBy("task_id")
        .agg(*alias_columns(completed_at="min(updated_at)"))
    )
    return (
        _with_due_date(
            _with_status(tasks.join(completions, "task_id", "left")), holidays
        )
        .groupBy(*PHASE_KEY)
        .agg(
            *alias_columns(
                task_count="count(*)",
                started_at="min(started_at)",
                due_date="max(due_date)",
                ended_at="IF(bool_or(is_open), NULL, max(completed_at))",
                late_count=F.count_if(
                    F.nvl(utc_date("completed_at"), F.lit(as_of)) > F.col("due_date")
                ),
            )
        )
    )
