"""Helpers for reading and comparing results."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import DataFrame, SparkSession

from tallymill.crosscheck import build_query
from tallymill.runtime.sizing import BROADCAST_THRESHOLD_KEY
from tallymill.sinks.outputs import PendingSnapshot
from tallymill.sources.schemas import SCHEMAS

NO_BROADCAST_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_THRESHOLD_KEY: "-1",
}


def records(df: DataFrame) -> list[dict]:
    """Collect rows as dicts, preserving row order, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def one(df: DataFrame) -> dict:
    (record,) = records(df)
    return record


def pick(record: dict, columns: str) -> tuple:
    return tuple(record[name] for name in columns.split())


def values(df: DataFrame, columns: str) -> list[tuple]:
    """Collect the given space-separated columns as tuples, sorted with nulls first."""
    return sorted(
        (pick(record, columns) for record in records(df)), key=_nulls_first_key
    )


def collect_by_key(df: DataFrame, key: str, columns: str) -> dict:
    """Collect rows into a dict by a unique key column. Values are scalars for one column, or tuples for several."""
    rows = values(df, f"{key} {columns}")
    by_key = {row[0]: row[1] if len(row) == 2 else row[1:] for row in rows}
    assert len(by_key) == len(rows)
    return by_key


def _nulls_first_key(row) -> list:
    return [(value is not None, value) for value in row]


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    """Run the named query's reference SQL in an in-memory DuckDB database and return the result."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SCHEMAS:
            path = Path(data_dir, f"{table}.parquet")
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        return connection.sql(build_query(name)).to_arrow_table()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that both tables have the same rows in any order. Floats must match within 1e-9, other values exactly."""
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    float_columns = [
        field.name for field in actual.schema if pa.types.is_floating(field.type)
    ]

    def sort_rows(table: pa.Table) -> list[dict]:
        return sorted(
            table.to_pylist(),
            key=lambda row: _nulls_first_key(
                v for name, v in row.items() if name not in float_columns
            ),
        )

    for actual_row, expected_row in zip(
        sort_rows(actual), sort_rows(expected), strict=True
    ):
        approx_values = {
            name: pytest.approx(float(expected_row[name]), rel=1e-9, abs=1e-9)
            for name in float_columns
            if expected_row[name] is not None
        }
        assert actual_row == expected_row | approx_values


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def executed_plan_nodes(df: DataFrame) -> list:
    """Run a query and return the nodes of its final physical plan."""
    df.collect()
    nodes = [df._jdf.queryExecution().executedPlan().executedPlan()]
    for node in nodes:
        children = node.children()
        is_stage = node.nodeName().endswith("QueryStage")
        nodes += (
            [node.plan()] if is_stage else map(children.apply, range(children.size()))
        )
    return nodes


def max_shuffle_rows(df: DataFrame) -> int:
    """Run a query and return the row count of its largest shuffle."""
    shuffles = [
        node for node in executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return max(
        (node.metrics().apply("shuffleRecordsWritten").value() for node in shuffles),
        default=0,
    )


def total_shuffle_bytes(df: DataFrame) -> int:
    """Run a query and return the total shuffle bytes written."""
    shuffles = [
        node for node in executed_plan_nodes(df) if node.nodeName() == "Exchange"
    ]
    return sum(node.metrics().apply("shuffleBytesWritten").value() for node in shuffles)


@contextmanager
def scans_during(spark: SparkSession, data_dir: str) -> Iterator[Counter]:
    """Count file scans per source table across all queries run in the block. The counter is populated on exit."""
    scans = Counter()
    with nodes_during(spark) as nodes:
        yield scans
    for node in nodes:
        scans.update(
            re.findall(rf"FileScan.*{re.escape(data_dir)}/(\w+)\.parquet", node)
        )


@contextmanager
def nodes_during(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the plan node descriptions of all queries run in the block. The list is populated on exit."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def get_execution_ids() -> set:
        listener_bus.waitUntilEmpty()
        executions = status_store.executionsList()
        return {
            execution.executionId()
            for execution in map(executions.apply, range(executions.size()))
        }

    existing_ids = get_execution_ids()
    descriptions = []
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "5000"}):
        yield descriptions
    for execution_id in get_execution_ids() - existing_ids:
        nodes = status_store.planGraph(execution_id).allNodes()
        descriptions += [node.desc() for node in map(nodes.apply, range(nodes.size()))]


class SimulatedJobFailure(Exception):
    """Raised by tests to simulate a job crash."""


@contextmanager
def stopping_after_writing(dataset: str) -> Iterator[None]:
    """Fail the job after it writes the dataset's files but before it publishes them."""
    original_write = PendingSnapshot.write

    def write_then_fail(snapshot, **datasets):
        original_write(snapshot, **datasets)
        if dataset in datasets:
            raise SimulatedJobFailure

    with patch.object(PendingSnapshot, "write", write_then_fail):
        yield


@contextmanager
def losing_a_row_of(dataset: str) -> Iterator[None]:
    """Simulate a faulty write by dropping one row when the unpublished dataset is read back."""
    original_read = PendingSnapshot.read

    def read_with_missing_row(snapshot, name, partitions=None):
        df = original_read(snapshot, name, partitions)
        return df.offset(1) if name == dataset else df

    with patch.object(PendingSnapshot, "read", read_with_missing_row):
        yield
