import csv
from pathlib import Path

import pytest
from pyspark.errors import ParseException

from tallymill.jobs import close, discovery, reports
from tallymill.jobs.sql_pull import erp_sql_pull_job
from tallymill.operators.controls import ControlError
from tallymill.plans.discovery import record_lookup
from tallymill.sinks.outputs import OutputFolder
from tests.company import day
from tests.odd_company import EdgeCaseCompanyBuilder
from tests.support import (
    assert_same_rows,
    collect_by_key,
    losing_a_row_of,
    one,
    pick,
    records,
    session_settings,
    run_reference_sql,
)


def test_statements_job_publishes_ordered_line_items_and_unmapped_accounts(
    spark, company, output, caplog
):
    company.post("2026-01", "5000", "4100", 30)
    company.post("2026-01", "1100", "4000", 100)
    company.post("2026-02", "9000", "TEMP", 7)
    company.post("2026-03", "1100", "4000", 5000)
    reports.financial_statements_job(
        spark, company.save(), output, start="2026-01", end="2026-02"
    )
    snapshot = OutputFolder(spark, output).current()
    january = day("2026-01")
    february = day("2026-02")
    lines = [
        pick(row, "line_item month amount")
        for row in records(snapshot.read("income_statement"))
    ]
    assert lines[:10] == [
        ("Professional Services", january, 30),
        ("Professional Services", february, 0),
        ("Professional Services", None, 30),
        ("Subscription Revenue", january, 100),
        ("Subscription Revenue", february, 0),
        ("Subscription Revenue", None, 100),
        (None, january, 130),
        (None, february, 0),
        (None, None, 130),
        ("Hosting & Infrastructure", january, 30),
    ]
    assert collect_by_key(snapshot.read("cash_flow"), "month", "net_income") == {
        january: 100,
        february: 0,
    }
    assert pick(one(snapshot.read("assumptions")), "scenario growth") == ("base", 0.2)
    assert collect_by_key(snapshot.read("unmapped"), "account_number", "amount") == {
        "9000": 7,
        "TEMP": -7,
    }
    assert "2 rows of 2 accounts" in caplog.text


def test_saas_metrics_job_publishes_summary_for_period_without_revenue(
    spark, company, output, caplog
):
    company.invoice("A", "2026-04", 100)
    company.bill("Sales", "2025-11", 40)
    reports.saas_metrics_job(spark, company.save(), output, period="2025-Q4")
    summary = one(OutputFolder(spark, output).read("summary"))
    assert pick(summary, "period ending_arr spend magic_number") == (
        "2025-Q4",
        0,
        40,
        0,
    )
    assert "no revenue" in caplog.text


def test_deal_export_writes_standard_csv_sorted_across_files(spark, company, output):
    next_steps = [
        'say "hi", then\nleave',
        " padded ",
        "確認",
        "a\r\nb",
        "lone\rreturn",
        "x" * 9000,
        "ends in \\",
        "plain",
    ]
    for deal_id in range(40):
        company.deal(
            deal_id,
            closed_at=f"2026-05-{30 - deal_id:02d}",
            next_step=next_steps[deal_id % len(next_steps)],
        )
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        reports.deal_detail(spark, company.save(), output)
    (export_dir,) = OutputFolder(spark, output).current().paths("deal_detail")
    files, exported_rows = sorted(Path(export_dir).glob("*.csv")), []
    for file in files:
        with file.open(newline="") as csv_file:
            exported_rows += csv.DictReader(csv_file)
    assert len(files) > 1
    expected_ids = [*reversed(range(30)), *range(30, 40)]
    assert [pick(row, "row_no deal_id next_step") for row in exported_rows] == [
        (str(row_no), str(deal_id), next_steps[deal_id % len(next_steps)])
        for row_no, deal_id in enumerate(expected_ids, 1)
    ]


@pytest.mark.parametrize(
    "job",
    [
        reports.financial_statements_job,
        discovery.erp_discovery_job,
        close.close_cycle_job,
    ],
)
def test_csv_reports_match_reference_sql(spark, company, output, job):
    EdgeCaseCompanyBuilder(company, seed=4).fill()
    data_dir = company.save()
    assert_same_rows(
        job(spark, data_dir, output, file_format="csv").toArrow(),
        run_reference_sql(job.__name__, data_dir),
    )
    assert {file.suffix for file in Path(output).rglob("part-*")} == {".csv"}


def test_discovery_jobs_publish_all_datasets_including_empty_ones(
    spark, company, tmp_path
):
    company.account("2", general_rate="Current", description="Second")
    company.account("1")
    company.owner("7", None, "Bose")
    # Synthetic truncated API response.
    company.page("contacts", '{"results": [{"id": "1"}, {"id"')
    data_dir = company.save()
    discovery.erp_discovery_job(spark, data_dir, str(tmp_path / "erp"))
    discovery.crm_discovery_job(spark, data_dir, str(tmp_path / "crm"))
    erp, crm = (
        OutputFolder(spark, tmp_path / name).current() for name in ("erp", "crm")
    )
    assert [
        pick(row, "account_number general_rate") for row in records(erp.read("account"))
    ] == [
        ("1", None),
        ("2", "Current"),
    ]
    assert erp.read("location").isEmpty() and crm.read("company_properties").isEmpty()
    assert pick(one(crm.read("owners")), "owner_id email first_name last_name") == (
        "7",
        "",
        "",
        "Bose",
    )
    assert collect_by_key(crm.read("record_counts"), "dataset", "entry_count") == {
        "deals": 0,
        "contacts": 0,
        "companies": 0,
    }


def test_record_lookup_accepts_dataframe_of_ids(spark, company):
    account_id = company.account("4000", is_inactive="T")
    ids_df = spark.createDataFrame(
        [(account_id,), (account_id,), (999,), (None,)], "account_id long"
    )
    result_df = record_lookup(spark, company.save(), record_type="account", ids=ids_df)
    assert collect_by_key(
        result_df, "account_id", "found account_number is_inactive"
    ) == {
        account_id: (True, "4000", True),
        999: (False, None, None),
    }


@pytest.fixture
def bookings(spark, company) -> str:
    for deal_id, (name, won_amount, booked_amount) in enumerate(
        [("same", 100, 104), ("gap", 60000, 50000), ("crm", 5, None), ("erp", None, 6)]
    ):
        customer_id = company.customer(name)
        if won_amount:
            company.deal(
                deal_id,
                amount=str(won_amount),
                is_won="true",
                closed_at="2026-04-30T23:00:00Z",
                customer_id=customer_id,
            )
        if booked_amount:
            company.document(
                "SalesOrd", "2026-04", booked_amount, "4000", customer_id=customer_id
            )
    company.post("2026-04", "1100", "4000", 12, company.invoice("same", "2026-04", 12))
    return company.save()


@pytest.mark.parametrize(
    ("job", "dataset"),
    [
        (erp_sql_pull_job, "answer"),
    ],
)
def test_missing_row_fails_control_check_and_blocks_publish(
    spark, bookings, output, job, dataset
):
    with losing_a_row_of(dataset), pytest.raises(ControlError):
        job(spark, bookings, output)
    assert OutputFolder(spark, output).current().datasets == {}


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_sql_pull_binds_parameters_and_supports_all_formats(
    spark, bookings, output, file_format
):
    query = """WITH lines AS (SELECT * FROM transaction_lines WHERE is_mainline = 'F')
        SELECT '{' || tran_type || '}' AS kind, sum(amount) AS total
        FROM erp_transactions JOIN lines USING (transaction_id)
        WHERE tran_type = :kind GROUP BY ALL;"""
    options = {"sql": query, "total_column": "total", "file_format": file_format}
    assert records(
        erp_sql_pull_job(
            spark, bookings, output, parameters={"kind": "CustInvc"}, **options
        )
    ) == [{"kind": "{CustInvc}", "total": 12}]
    empty_df = erp_sql_pull_job(
        spark, bookings, output, parameters={"kind": "' OR ''='"}, **options
    )
    assert empty_df.isEmpty() and empty_df.columns == ["kind", "total"]
    assert list(Path(output).rglob(f"part-*.{file_format}"))


def test_sql_pull_with_join_fan_out_fails_control_query(spark, bookings):
    fan_out_query = "SELECT transaction_id FROM erp_transactions JOIN transaction_lines USING (transaction_id)"
    with pytest.raises(ControlError):
        erp_sql_pull_job(
            spark,
            bookings,
            sql=fan_out_query,
            control_sql="SELECT count(*) AS row_count FROM erp_transactions",
        )


@pytest.mark.parametrize(
    "command",
    [
        "DROP VIEW gl_accounts",
        "SET a = 1",
        "INSERT INTO gl_accounts SELECT * FROM gl_accounts",
    ],
)
def test_sql_pull_rejects_non_query_statements(spark, company, command):
    with pytest.raises(ParseException):
        erp_sql_pull_job(spark, company.save(), sql=command)
    assert spark.catalog.listTables() == []
