"""Tests for the merge-on-read history table of transaction headers. The API items are synthetic."""

from pathlib import Path

import pytest

from tallymill.jobs.history import (
    HEADERS,
    compact_history,
    read_headers,
    transaction_history_job,
)
from tallymill.operators.controls import ControlError
from tallymill.sinks.history import HistoryTable
from tallymill.sinks.outputs import OutputFolder
from tests.company import utc_timestamp
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    collect_by_key,
    losing_a_row_of,
    max_shuffle_rows,
    run_reference_sql,
    stopping_after_writing,
    values,
)
from tests.test_ingest import DISTANT_BLOCK_ID, item


def test_history_matches_full_rebuild_after_late_updates_retries_failures_and_compaction(
    spark, company, output
):
    store = OutputFolder(spark, output)

    def run_and_verify_history() -> list:
        versions_df = transaction_history_job(spark, company.save(), output)
        assert_same_rows(
            versions_df.toArrow(),
            run_reference_sql("transaction_history_job", company.save()),
        )
        return values(
            versions_df.filter("transaction_id = 1"),
            "version_no customer_id changed_fields",
        )

    for transaction_id in (1, DISTANT_BLOCK_ID):
        company.header("Journal", "2026-04-01", transaction_id=transaction_id)
    company.page(
        "transaction",
        {"items": [item(1, customer_id="9"), item(1, "2026-04-09"), item("x")]},
        pull_id=1,
    )
    company.page(
        "transaction",
        {"items": [item(1, "2026-04-09", customer_id="7"), item(2)]},
        pull_id=2,
    )
    assert run_and_verify_history() == [(1, None, None), (2, 7, "customer_id")]
    assert values(store.read("quarantine"), "reason") == [("transaction_id",)]

    changed_block_path, unchanged_block_path = store.current().paths(HEADERS.name)
    with losing_a_row_of(HEADERS.name), pytest.raises(ControlError):
        compact_history(store)
    compact_history(store)
    assert HEADERS.changes not in store.current().datasets
    assert [
        path in store.current().paths(HEADERS.name)
        for path in (changed_block_path, unchanged_block_path)
    ] == [False, True]

    # Retrying pull 2 retracts its items, restoring pull 1's item. A late-arriving update then makes it a new version.
    company.page("transaction", {"items": []}, pull_id=2)
    company.page(
        "transaction",
        {"items": [item(1, "2026-04-05", tran_type="Bill", customer_id="3")]},
        pull_id=3,
    )
    company.header("Journal", "2026-04-02", transaction_id=4)
    with stopping_after_writing("responses"), pytest.raises(SimulatedJobFailure):
        run_and_verify_history()
    assert run_and_verify_history() == [
        (1, None, None),
        (2, 3, "tran_type,customer_id"),
        (3, None, "tran_type,customer_id"),
    ]

    snapshot_number = store.current().number
    transaction_history_job(spark, company.save(), output)
    assert store.current().number == snapshot_number
    for as_of, expected in ("2026-03-31", {}), (
        "2026-04-05",
        {1: 3, 4: None, DISTANT_BLOCK_ID: None},
    ):
        assert (
            collect_by_key(
                read_headers(spark, output, utc_timestamp(as_of)),
                "transaction_id",
                "customer_id",
            )
            == expected
        )


def test_write_size_and_shuffle_scale_with_number_of_changed_rows(spark, output):
    table = HistoryTable("prices", "id", "moment", ("price",), ("rank",), "source")
    store = OutputFolder(spark, output)

    def make_observations(step: int, epoch_seconds: int):
        columns = (
            f"timestamp_seconds({epoch_seconds}) AS moment",
            f"xxhash64(id, {epoch_seconds}) AS price",
            "1 AS rank",
            "1 source",
        )
        return spark.range(0, 4_000_000, step).selectExpr("id", *columns)

    def get_dataset_bytes(dataset: str) -> int:
        return sum(
            file.stat().st_size
            for path in store.current().paths(dataset)
            for file in Path(path).iterdir()
        )

    with store.publish() as first_snapshot:
        table.create(first_snapshot, make_observations(step=40, epoch_seconds=1))
    with store.publish() as second_snapshot:
        table.append(second_snapshot, make_observations(step=40_000, epoch_seconds=2))
    assert (
        second_snapshot.paths(table.name) == first_snapshot.paths(table.name)
        and len(first_snapshot.paths(table.name)) == 4
    )
    assert get_dataset_bytes(table.changes) < get_dataset_bytes(table.name) / 100
    counts_df = table.versions(second_snapshot).groupBy("version_no").count()
    assert max_shuffle_rows(counts_df) == 200 and collect_by_key(
        counts_df, "version_no", "count"
    ) == {1: 100_000, 2: 100}
