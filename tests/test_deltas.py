"""Tests for merge-on-read upserts, which append changes as deltas."""

from pathlib import Path

import pytest

from tallymill.jobs.upserts import TRANSACTIONS, VersionedTable, transaction_upsert
from tallymill.operators.controls import ControlError
from tallymill.sinks.outputs import OutputFolder
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    collect_by_key,
    losing_a_row_of,
    stopping_after_writing,
)
from tests.test_ingest import item

TABLE = VersionedTable("records", key="id", version="version", on_newer="updated")
N_RECORDS = 40_000


def versions(spark, version: int, step: int = 1, stop: int = N_RECORDS):
    """Generate every `step`-th record at the given version. The default ID range spans eight key blocks."""
    df = spark.range(0, stop, step, 2)
    return df.selectExpr(
        "id * 200 AS id",
        f"{version} AS version",
        f"sha2(string(id + {version}), 256) AS content",
    )


def upsert(store: OutputFolder, extract, incoming, max_deltas: int):
    return TABLE.upsert(store, extract, incoming, store.spark.range(0), max_deltas)


def total_parquet_bytes(paths) -> int:
    return sum(
        file.stat().st_size for path in paths for file in Path(path).rglob("*.parquet")
    )


def test_sparse_updates_write_small_deltas_and_match_full_rebuild(spark, output):
    store = OutputFolder(spark, output)
    extract = versions(spark, 1)
    upsert(store, extract, extract.limit(0), 2)
    base_paths, latest_versions = store.current().paths(TABLE.name), dict.fromkeys(
        range(N_RECORDS), 1
    )
    for version, step, n_deltas in [(3, 200, 1), (2, 300, 2), (4, 30_000, 0)]:
        incoming_keys = range(0, N_RECORDS + 1000, step)
        actions = {
            key: "updated" if key in latest_versions else "inserted"
            for key in incoming_keys
            if latest_versions.get(key, 0) < version
        }
        latest_versions |= dict.fromkeys(actions, version)
        merged_df = upsert(
            store, extract, versions(spark, version, step, incoming_keys.stop), 2
        )
        assert merged_df.count() == len(latest_versions)
        assert collect_by_key(merged_df, "id", "version action") == {
            200 * key: (latest, actions.get(key, "kept"))
            for key, latest in latest_versions.items()
        }
        snapshot = store.current()
        assert TABLE.n_deltas(snapshot) == n_deltas
        if n_deltas:
            assert (
                snapshot.paths(TABLE.name) == base_paths
                and total_parquet_bytes(snapshot.paths(TABLE.deltas))
                < total_parquet_bytes(base_paths) / 50
            )


def test_delta_writes_are_atomic_and_idempotent(spark, output):
    store = OutputFolder(spark, output)
    extract = versions(spark, 1, stop=9)
    incoming = versions(spark, 2, 2, stop=9)
    initial_rows = upsert(store, extract, extract.limit(0), 5).drop("action").toArrow()
    for inject_fault, expected_error in (stopping_after_writing, SimulatedJobFailure), (
        losing_a_row_of,
        ControlError,
    ):
        with inject_fault(TABLE.deltas), pytest.raises(expected_error):
            upsert(store, extract, incoming, 5)
        assert_same_rows(
            TABLE.read(store.current()).select(extract.columns).toArrow(), initial_rows
        )
    for _ in range(2):
        assert collect_by_key(upsert(store, extract, incoming, 5), "id", "version") == {
            200 * n: 2 - n % 2 for n in range(9)
        }
        assert TABLE.n_deltas(store.current()) == 1


def test_delta_includes_new_api_pages_and_new_extract_rows(spark, company, output):
    company.header("CustInvc", "2026-03-01", transaction_id=1, memo="keep me")
    transaction_upsert(spark, company.save(), output, max_deltas=1)
    company.header("VendBill", "2026-03-02", transaction_id=2, memo="late")
    company.page("transaction", {"items": [item(1)]})
    merged_df = transaction_upsert(spark, company.save(), output, max_deltas=1)
    assert collect_by_key(merged_df, "transaction_id", "tran_type action") == {
        1: ("Journal", "updated"),
        2: ("VendBill", "kept"),
    }
    snapshot = OutputFolder(spark, output).current()
    assert TRANSACTIONS.n_deltas(snapshot) == 1
    assert collect_by_key(TRANSACTIONS.read(snapshot), "transaction_id", "memo") == {
        1: "keep me",
        2: "late",
    }
