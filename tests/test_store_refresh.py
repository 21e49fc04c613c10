"""Tests for incremental store refresh, which replaces only the month partitions that differ from the extracts."""

import re
from datetime import date

import pytest

from tallymill.jobs.store import erp_store_job
from tallymill.operators.controls import ControlError
from tallymill.operators.store import DOCUMENT_LINES, HEADERS, LEDGER
from tallymill.plans.books import Books
from tallymill.plans.ledger import gl_actuals
from tallymill.sinks.outputs import OutputFolder
from tests.company import CompanyBuilder
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    executed_plan_nodes,
    losing_a_row_of,
    session_settings,
    run_reference_sql,
)

TABLES = (HEADERS, DOCUMENT_LINES, LEDGER)
JANUARY, FEBRUARY, MARCH, APRIL, MAY = (
    str(date(2026, month, 1)) for month in range(1, 6)
)


def extracts(directory, corrected: bool) -> str:
    """Write the original or corrected extracts and return their path.

    The correction changes an invoice date, moves an ID from `subsidiary_id` to `department_id`, changes the amount
    of an entry with no period, and replaces an April entry with a May entry.
    """
    company = CompanyBuilder(directory)
    company.post("2026-01", "1100", "4000", 10, company.invoice("Ash", "2026-01", 10))
    company.invoice("Birch", "2026-03" if corrected else "2026-02", 20)
    dimension_ids = (None, 7) if corrected else (7, None)
    company.post(
        "2026-02",
        "6000",
        "1000",
        30,
        subsidiary_id=dimension_ids[0],
        department_id=dimension_ids[1],
    )
    company.post("2026-01", "6000", "1000", 41 if corrected else 40, period_id=None)
    company.post("2026-05" if corrected else "2026-04", "6000", "1000", 50)
    return company.save()


def get_partition_paths(snapshot) -> dict:
    return {
        (name, month): snapshot.paths(name, [month])
        for name in TABLES
        for month in snapshot.partitions(name)
    }


@pytest.fixture(scope="module")
def refreshed(spark, tmp_path_factory):
    """Return the original and corrected extract paths, the refreshed store and its pre-refresh snapshot."""
    old_dir, new_dir = (
        extracts(tmp_path_factory.mktemp("extracts"), corrected)
        for corrected in (False, True)
    )
    output = str(tmp_path_factory.mktemp("a store"))
    erp_store_job(spark, old_dir, output, buckets=2, refresh=True)
    old_snapshot = OutputFolder(spark, output).current()
    erp_store_job(spark, new_dir, output, refresh=True)
    return old_dir, new_dir, OutputFolder(spark, output), old_snapshot


def test_refresh_loads_new_extracts_and_preserves_previous_snapshot(spark, refreshed):
    old_dir, new_dir, store, old_snapshot = refreshed
    assert_same_rows(
        store.read("control_totals").toArrow(),
        run_reference_sql("erp_store_job", new_dir),
    )
    for name in TABLES:
        assert_same_rows(
            Books(spark, store.root).table(name).toArrow(),
            Books(spark, new_dir).table(name).toArrow(),
        )
    assert_same_rows(
        old_snapshot.read(LEDGER).drop("month").toArrow(),
        Books(spark, old_dir).table(LEDGER).toArrow(),
    )


def test_refresh_writes_or_drops_only_changed_partitions(refreshed):
    old = get_partition_paths(refreshed[3])
    new = get_partition_paths(refreshed[2].current())
    assert {key for key in old if old[key] == new.get(key)} == {
        (name, JANUARY) for name in TABLES
    }
    assert old.keys() - new.keys() == {
        (HEADERS, APRIL),
        (DOCUMENT_LINES, FEBRUARY),
        (LEDGER, APRIL),
    }
    assert new.keys() - old.keys() == {
        (HEADERS, MARCH),
        (HEADERS, MAY),
        (DOCUMENT_LINES, MARCH),
        (LEDGER, MAY),
    }


def test_partitions_from_different_snapshots_join_without_shuffle(spark, refreshed):
    _, new_dir, store, _ = refreshed
    with session_settings(spark, NO_BROADCAST_CONF):
        report = gl_actuals(spark, store.root)
        joins = [
            node.toString()
            for node in executed_plan_nodes(report)
            if "Join" in node.nodeName()
        ]
    (transaction_join,) = (
        join for join in joins if re.match(r".*Join \[transaction_id", join)
    )
    assert (
        "Exchange" not in transaction_join
        and transaction_join.count("Bucketed: true") == 2
    )
    assert_same_rows(report.toArrow(), run_reference_sql("gl_actuals", new_dir))


def test_noop_failed_or_rejected_refresh_leaves_partitions_unchanged(spark, refreshed):
    old_dir, new_dir, store, _ = refreshed
    paths_before = get_partition_paths(store.current())
    with losing_a_row_of(LEDGER), pytest.raises(ControlError, match=LEDGER):
        erp_store_job(spark, old_dir, store.root, refresh=True)
    with pytest.raises(ValueError, match="2 buckets"):
        erp_store_job(spark, new_dir, store.root, buckets=4, refresh=True)
    erp_store_job(spark, new_dir, store.root, refresh=True)
    assert get_partition_paths(store.current()) == paths_before
