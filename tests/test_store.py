"""Tests for the ERP store, which is partitioned by month and bucketed by transaction ID."""

import re
from collections import Counter
from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from tallymill.jobs.store import erp_store_job
from tallymill.models.classifier import fit_and_score
from tallymill.operators import store
from tallymill.operators.billing import Measure
from tallymill.operators.controls import (
    ControlError,
    ObservedTotals,
    checksum_aggregates,
)
from tallymill.periods import Period
from tallymill.plans import ledger, planning, subscriptions
from tallymill.plans.books import Books
from tallymill.sinks.outputs import OutputFolder
from tests.company import CompanyBuilder
from tests.support import (
    NO_BROADCAST_CONF,
    SimulatedJobFailure,
    assert_same_rows,
    executed_plan_nodes,
    losing_a_row_of,
    nodes_during,
    scans_during,
    session_settings,
    stopping_after_writing,
    values,
)

TABLES = (store.HEADERS, store.DOCUMENT_LINES, store.LEDGER)
MONTHS = ("2026-01", "2026-02", "2026-03", "2026-04")


@pytest.fixture(scope="module")
def loaded(spark, tmp_path_factory):
    """Load a store and return the extracts path, the store path and the scan count per extract.

    Transaction IDs are random, so they do not correlate with dates.
    """
    company = CompanyBuilder(tmp_path_factory.mktemp("extracts"))
    rng = Random(1)
    for transaction_id in rng.sample(range(10**3, 10**9), 80):
        month = rng.choice(MONTHS)
        amount = rng.randrange(1, 500)
        company.invoice(
            f"Customer {amount % 7}", month, amount, transaction_id=transaction_id
        )
        company.post(
            month, rng.choice(["1000", "1100"]), "4000", amount, transaction_id
        )
    company.post("2026-04", "6000", "1000", 9, company.header("Journal", "2026-03-30"))
    company.post("2026-04", "6000", "1000", 11, transaction_id=-5)
    company.post("2026-04", "6000", "1000", 13, period_id=None)
    data_dir = company.save()
    output = str(tmp_path_factory.mktemp("a store"))
    with scans_during(spark, data_dir) as scan_counts:
        erp_store_job(spark, data_dir, output)
    return data_dir, output, scan_counts


def test_load_scans_each_extract_once_and_preserves_all_rows(spark, loaded):
    data_dir, output, scan_counts = loaded
    assert {name: scan_counts[name] for name in TABLES} == dict.fromkeys(TABLES, 1)
    for name in TABLES:
        assert_same_rows(
            Books(spark, output).table(name).toArrow(),
            Books(spark, data_dir).table(name).toArrow(),
        )


def test_totals_and_reconciliation_share_one_store_scan_without_shuffling_lines(
    spark, loaded, output
):
    with session_settings(spark, NO_BROADCAST_CONF), nodes_during(spark) as nodes:
        erp_store_job(spark, loaded[0], output)
    scans = [
        re.search(rf"{re.escape(output)}/edition-[^/]+/(\w+)", node)
        for node in nodes
        if "FileScan" in node
    ]
    scan_counts = Counter(scan[1] for scan in scans if scan)
    # The stored headers are scanned a second time to look up the month of each document line.
    assert [scan_counts[name] for name in TABLES] == [2, 1, 1]
    transaction_shuffles = [
        node
        for node in nodes
        if node.startswith("Exchange hashpartitioning(transaction_id")
    ]
    assert len(transaction_shuffles) == len(TABLES)


def test_store_totals_handle_duplicates_unmatched_rows_and_null_months_and_ids(spark):
    may, june = date(2026, 5, 1), date(2026, 6, 1)
    headers = [
        (1, may),
        (2, may),
        (2, june),
        (3, None),
        (4, june),
        (4, june),
        (None, may),
    ]
    documents = [(1, may, 5), (1, may, 5), (3, None, None), (9, None, -2)]
    postings = [
        (1, may, 1),
        (1, june, -1),
        (1, june, -3),
        (2, None, 7),
        (None, may, 2),
        (None, may, 2),
    ]
    line_dfs = {
        name: spark.createDataFrame(rows, "transaction_id long, month date, amount int")
        for name, rows in zip(TABLES[1:], (documents, postings))
    }
    totals = store.compute_store_totals(
        spark.createDataFrame(headers, "transaction_id long, month date"), **line_dfs
    )
    assert values(
        totals,
        "table_name month header_month row_count transaction_count debits credits",
    ) == [
        (store.HEADERS, None, None, 1, 1, 0, 0),
        (store.HEADERS, may, may, 3, 3, 0, 0),
        (store.HEADERS, june, june, 3, 3, 0, 0),
        (store.LEDGER, None, may, 1, 1, 7, 0),
        (store.LEDGER, None, june, 1, 1, 7, 0),
        (store.LEDGER, may, None, 2, 1, 4, 0),
        (store.LEDGER, may, may, 1, 1, 1, 0),
        (store.LEDGER, june, may, 2, 1, 0, 4),
        (store.DOCUMENT_LINES, None, None, 2, 2, 0, 2),
        (store.DOCUMENT_LINES, may, may, 2, 1, 10, 0),
    ]
    assert values(
        store.monthly_control_totals(totals).filter("unmatched_rows > 0"),
        "table_name unmatched_rows",
    ) == [
        (store.HEADERS, 1),
        (store.HEADERS, 2),
        (store.LEDGER, 2),
        (store.DOCUMENT_LINES, 2),
    ]


@pytest.mark.parametrize(
    "report",
    [
        ledger.gl_actuals,
        subscriptions.customer_revenue,
        planning.bva_rollup,
        planning.finance_flash,
    ],
)
def test_report_from_store_matches_report_from_extracts(spark, loaded, report):
    assert_same_rows(
        report(spark, loaded[1]).toArrow(), report(spark, loaded[0]).toArrow()
    )


@pytest.mark.parametrize("report", [ledger.gl_actuals, subscriptions.customer_revenue])
def test_lines_join_headers_without_shuffle_when_broadcast_is_disabled(
    spark, loaded, report
):
    with session_settings(spark, NO_BROADCAST_CONF):
        joins = [
            node.toString()
            for node in executed_plan_nodes(report(spark, loaded[1]))
            if "Join" in node.nodeName()
        ]
    (transaction_join,) = (
        join for join in joins if re.match(r".*Join \[transaction_id", join)
    )
    assert (
        "Exchange" not in transaction_join
        and transaction_join.count("Bucketed: true") == 2
    )


def count_scanned_partitions(df) -> dict:
    scans = [
        node for node in executed_plan_nodes(df) if "tallymill_" in node.nodeName()
    ]
    table_types = (
        "lines" if "amount" in scan.requiredSchema().simpleString() else "headers"
        for scan in scans
    )
    return {
        table_type: scan.metrics().apply("numPartitions").value()
        for table_type, scan in zip(table_types, scans)
    }


def test_multiple_measures_prune_partitions_to_union_of_their_periods(
    spark, loaded, monkeypatch
):
    monkeypatch.setattr("tallymill.plans.books.materialize", lambda df: df)
    january = Measure.invoiced(Period.month("2026-01"))
    april = Measure.fees(Period.month("2026-04"))
    for billed, n_months in (january, 2), (Measure.invoiced(), 4):
        extract_df, store_df = (
            Books(spark, path).billing_totals(fees=april, billed=billed)
            for path in loaded[:2]
        )
        assert count_scanned_partitions(store_df) == {
            "lines": n_months,
            "headers": n_months,
        }
        assert_same_rows(store_df.toArrow(), extract_df.toArrow())


def test_month_filter_scans_only_its_partition_and_matching_header_partitions(
    spark, loaded
):
    books = Books(spark, loaded[1])
    april = Period.month("2026-04")
    assert count_scanned_partitions(books.revenue(april)) == {"lines": 1, "headers": 1}
    assert count_scanned_partitions(books.activity(Period.month("2026-02"))) == {
        "lines": 1,
        "headers": 1,
    }
    assert count_scanned_partitions(books.activity(april)) == {"lines": 1, "headers": 2}
    assert values(books.activity(april).filter("code = 6000"), "amount") == [(9,)]


def test_failed_load_leaves_previous_snapshot_readable_from_new_catalog(
    spark, company, output
):
    company.post("2026-04", "6000", "1000", 5)
    tables_before = set(spark.sql("SHOW TABLES").collect())
    erp_store_job(spark, company.save(), output, buckets=1)
    company.post("2026-04", "6000", "1000", 70)
    with stopping_after_writing(store.LEDGER), pytest.raises(SimulatedJobFailure):
        erp_store_job(spark, company.save(), output, buckets=1)
    with losing_a_row_of(store.LEDGER), pytest.raises(
        ControlError, match="ledger_lines"
    ):
        erp_store_job(spark, company.save(), output, buckets=1)

    for table in set(spark.sql("SHOW TABLES").collect()) - tables_before:
        spark.sql(f"DROP TABLE {table.tableName}")
    assert values(
        OutputFolder(spark.newSession(), output).read(store.LEDGER), "amount"
    ) == [(-5,), (5,)]
    totals = erp_store_job(spark, company.save(), output, buckets=1)
    assert values(totals, "table_name row_count debits") == [
        (store.HEADERS, 2, 0),
        (store.LEDGER, 4, 75),
    ]


def test_load_does_not_change_catalog_or_break_existing_readers(spark, company, output):
    company.post("2026-04", "6000", "1000", 5)
    tables_before = spark.catalog.listTables()
    erp_store_job(spark, company.save(), output, buckets=1)
    assert spark.catalog.listTables() == tables_before

    ledger_df = OutputFolder(spark, output).read(store.LEDGER)
    tables_before = spark.catalog.listTables()
    erp_store_job(spark, company.save(), output, refresh=True)
    assert spark.catalog.listTables() == tables_before
    assert values(ledger_df, "amount") == [(-5,), (5,)]


def test_observed_totals_detect_changed_value_but_tolerate_recomputed_source(spark):
    source_df = spark.range(100).selectExpr("id", "id % 2 = 0 AS label")
    observed_totals = ObservedTotals(
        source_df.union(source_df), checksum_aggregates(source_df.columns)
    )
    observed_totals.rows.write.format("noop").mode("append").save()
    observed_totals._source = source_df
    observed_totals.require_tie("the copy", source_df)
    with pytest.raises(ControlError, match="checksum"):
        observed_totals.require_tie(
            "the copy", source_df.withColumn("id", F.greatest("id", F.lit(1)))
        )


def test_models_run_in_session_that_observed_totals_during_write(spark, loaded):
    df = spark.range(40).selectExpr("string(id % 2) AS kind", "id % 2 = 0 AS label")
    assert set(
        values(
            fit_and_score(df, df, ["kind"]).selectExpr("label = (score > 0.5) AS fits"),
            "fits",
        )
    ) == {(True,)}
