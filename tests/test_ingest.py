"""Tests for ingestion and upsert jobs. The contacts and malformed page bodies are synthetic."""

import json
from decimal import Decimal

import pytest

from tallymill.jobs import ingest, upserts
from tallymill.jobs.ledger_refresh import ledger_month_refresh
from tallymill.operators.controls import ControlError
from tallymill.sinks.outputs import OutputFolder
from tests.company import utc_timestamp, day
from tests.support import (
    SimulatedJobFailure,
    assert_same_rows,
    collect_by_key,
    losing_a_row_of,
    one,
    pick,
    stopping_after_writing,
    values,
)


def item(transaction_id, modified_at="2026-04-01", **fields) -> dict:
    return {
        "transaction_id": str(transaction_id),
        "tran_type": "Journal",
        "tran_date": "2026-04-01",
        "modified_at": modified_at,
    } | fields


def test_erp_ingest_loads_valid_items_and_quarantines_invalid_ones(
    spark, company, output
):
    company.page("transaction", {"items": [item(1, tran_type="superseded")]}, pull_id=1)
    company.page(
        "transaction",
        {"items": [item(1), item("x"), item(3, tran_date="2026-02-30")]},
        pull_id=1,
    )
    company.page("transaction", '{"items": [{"transaction_id": "4"}', pull_id=1)
    company.page("transaction", {"items": [item(5)]}, http_status=429)
    company.page("transaction", {"status": "error"})
    assert ingest.erp_page_ingest(spark, company.save(), output).count() == 3
    store = OutputFolder(spark, output)
    assert values(store.read("transactions"), "transaction_id tran_type") == [
        (1, "Journal")
    ]
    quarantine = collect_by_key(store.read("quarantine"), "reason", "payload")
    assert quarantine.keys() == {
        "transaction_id",
        "tran_date",
        "invalid_json",
        "http_error",
        "no_record_list",
    }
    assert "2026-02-30" in quarantine["tran_date"] and quarantine[
        "invalid_json"
    ].endswith('"4"}')


def test_contacts_ingest_keeps_latest_record_with_selected_properties(
    spark, company, output
):
    company.records(
        "contacts",
        "2026-05-02",
        {"1": {"job.title": "Buyer"}, "": {"email": "nobody@example.com"}},
    )
    company.records("contacts", "2026-05-01", {"1": {"email": "old@example.com"}})
    contact = one(
        ingest.contacts_ingest(
            spark, company.save(), output, properties=["email", "job.title"]
        )
    )
    assert contact == {
        "id": "1",
        "email": None,
        "job.title": "Buyer",
        "fetched_at": utc_timestamp("2026-05-02"),
    }
    assert pick(
        one(OutputFolder(spark, output).read("quarantine")), "position reason"
    ) == (1, "no_id")


def test_malformed_json_bodies_and_string_entries_are_quarantined(
    spark, company, output
):
    valid_body = '{"results":[{"id":"1"}]}'
    suffixes = [',"x":1', ',"whole":true} junk', ',"x"]', "]", ",{}", " {}"]
    for body in [
        *(valid_body + suffix for suffix in suffixes),
        '{"results":[{"id":"1"}],"paging":{"next":tru}}',
    ]:
        company.page("contacts", body)
    company.page(
        "contacts",
        {
            "results": [
                json.dumps({"id": "2"}),
                {"id": "3", "properties": {"company": 'A "B" \\'}},
            ]
        },
    )
    company.page("contacts", r'{"results":["{\u0022id\u0022:4}"]}')
    assert values(
        ingest.contacts_ingest(spark, company.save(), output), "id company"
    ) == [("3", 'A "B" \\')]
    reason_counts_df = (
        OutputFolder(spark, output).read("quarantine").groupBy("reason").count()
    )
    assert collect_by_key(reason_counts_df, "reason", "count") == {
        "invalid_json": 7,
        "no_id": 2,
    }


def test_load_budget_sums_rows_and_counts_invalid_cells(spark, company, output):
    for cell in ("100", "100", " 2.5e2 ", "0.005", "1,200", " "):
        company.budget("6000", "2026-02", cell)
    company.add("budget_lines", account_number="6000", fiscal_year=26, m02="9")
    ingest.load_budget(spark, company.save(), output)
    snapshot = OutputFolder(spark, output).current()
    assert len(snapshot.paths("budget")) == 12
    assert pick(one(snapshot.read("budget", [day("2026-02")])), "amount bad_cells") == (
        Decimal("450.01"),
        1,
    )
    assert one(snapshot.read("quarantine"))["fiscal_year"] == 26


def test_incomplete_pulls_resume_at_first_missing_or_invalid_page(
    spark, company, output
):
    page_with_next = {"results": [], "paging": {"next": {"after": "9"}}}
    last_page = {"results": []}
    pulls = {
        1: {0: page_with_next, 1: last_page, 5: page_with_next},
        2: {0: page_with_next, 2: last_page},
        3: {0: page_with_next, 1: page_with_next},
        4: {0: "{", 1: last_page},
    }
    for pull_id, bodies in pulls.items():
        for page_no, body in bodies.items():
            company.page("deals", body, pull_id=pull_id, page_no=page_no)
    ingest.pull_resume_points(spark, company.save(), output)
    assert collect_by_key(
        OutputFolder(spark, output).read("to_resume"), "pull_id", "resume_page"
    ) == {2: 1, 3: 2, 4: 0}


DISTANT_BLOCK_ID = 5_000_000


@pytest.fixture
def edits(spark, company):
    for transaction_id in (1, 2, 3, DISTANT_BLOCK_ID):
        company.header(
            "CustInvc", "2026-04-01", transaction_id=transaction_id, customer_id=7
        )
    incoming = [
        item(1, "2026-04-02"),
        item(2, "2026-04-01"),
        item(3, "2026-03-01"),
        item(4),
        item(DISTANT_BLOCK_ID, "2026-04-02"),
    ]
    company.page("transaction", {"items": incoming})
    return company


def test_upsert_replaces_records_only_when_strictly_newer(spark, edits, output):
    merged = collect_by_key(
        upserts.transaction_upsert(spark, edits.save(), output),
        "transaction_id",
        "customer_id action",
    )
    assert merged == {
        1: (None, "updated"),
        2: (7, "kept"),
        3: (7, "kept"),
        4: (None, "inserted"),
        DISTANT_BLOCK_ID: (None, "updated"),
    }
    rerun = collect_by_key(
        upserts.transaction_upsert(spark, edits.save(), output),
        "transaction_id",
        "customer_id action",
    )
    assert rerun == {
        key: (customer_id, "kept") for key, (customer_id, _) in merged.items()
    }


def test_failed_upsert_preserves_table_and_rerun_rewrites_only_affected_partitions(
    spark, edits, output
):
    upserts.transaction_upsert(spark, edits.save(), output)
    store = OutputFolder(spark, output)
    original_paths = store.current().paths("transactions")
    edits.folder = edits.folder.with_name("next-day")
    edits.page("transaction", {"items": [item(2, "2026-05-01")]})
    with stopping_after_writing("transactions"), pytest.raises(SimulatedJobFailure):
        upserts.transaction_upsert(spark, edits.save(), output)
    assert store.current().paths("transactions") == original_paths

    merged = collect_by_key(
        upserts.transaction_upsert(spark, edits.save(), output),
        "transaction_id",
        "action",
    )
    assert merged == {
        1: "kept",
        2: "updated",
        3: "kept",
        4: "kept",
        DISTANT_BLOCK_ID: "kept",
    }
    assert [
        path in original_paths for path in store.current().paths("transactions")
    ] == [False, True]


@pytest.mark.parametrize("job", [upserts.transaction_upsert, ingest.erp_page_ingest])
def test_missing_output_row_raises_control_error(spark, edits, job):
    with losing_a_row_of("transactions"), pytest.raises(ControlError):
        job(spark, edits.save())


def test_deal_upsert_replaces_older_records_and_quarantines_invalid_ones(
    spark, company, output
):
    company.deal(1, pulled="2026-05-01", amount="10")
    company.deal(2, pulled="2026-05-02", amount="20")
    company.records(
        "deals",
        "2026-05-02",
        {"01": {"amount": "11"}, "2": {"amount": "22"}, "3": {}, "4": None, "x": {}},
    )
    merged = collect_by_key(
        upserts.deal_upsert(spark, company.save(), output), "deal_id", "amount action"
    )
    assert merged == {1: (11, "replaced"), 2: (20, "kept"), 3: (0, "inserted")}
    assert values(OutputFolder(spark, output).read("quarantine"), "reason") == [
        ("id_not_a_number",),
        ("no_properties",),
    ]


def test_deal_upsert_rerun_merges_new_extract_records(spark, company, output):
    company.deal(1, pulled="2026-05-01", amount="10", customer_id=7)
    company.records("deals", "2026-05-02", {"3": {"amount": "33"}})
    upserts.deal_upsert(spark, company.save(), output)
    company.deal(1, pulled="2026-05-03", amount="99", customer_id=7)
    company.deal(2, amount="20")
    company.deal(3, pulled="2026-05-01", amount="30", customer_id=8)
    assert collect_by_key(
        upserts.deal_upsert(spark, company.save(), output), "deal_id", "amount"
    ) == {1: 99, 2: 20, 3: 33}
    assert collect_by_key(
        OutputFolder(spark, output).read("deals"), "deal_id", "customer_id"
    ) == {1: 7, 2: None, 3: 8}


def test_upsert_preserves_columns_absent_from_page_schema(spark, company, output):
    company.header("CustInvc", "2026-03-01", transaction_id=1, memo="keep me")
    company.page("transaction", {"items": [item(1)]})
    upserts.transaction_upsert(spark, company.save(), output)
    stored_row = one(OutputFolder(spark, output).read("transactions"))
    assert pick(stored_row, "tran_type created_at memo") == (
        "Journal",
        utc_timestamp("2026-03-01"),
        "keep me",
    )


def post_backdated_journal(company, month, created_at, amount) -> int:
    return company.post(
        month,
        "6000",
        "1000",
        amount,
        company.header("Journal", month, created_at=utc_timestamp(created_at)),
    )


def test_late_postings_overwrite_only_affected_months_idempotently(
    spark, company, output
):
    post_backdated_journal(company, "2026-01", "2026-01-31", 1)
    post_backdated_journal(company, "2026-02", "2026-04-03 23:59", 20)
    post_backdated_journal(company, "2026-02", "2026-04-04", 300)
    store = OutputFolder(spark, output)
    expense_filter = f"account_id = {company.account('6000')}"

    def run_refresh() -> list:
        result_df = ledger_month_refresh(spark, company.save(), output).filter(
            expense_filter
        )
        return values(result_df, "amount_before amount_after late_lines month_replaced")

    assert run_refresh() == [(1, 1, 0, False), (20, 320, 1, True)]
    january_path, february_path = store.current().paths("monthly_actuals")
    assert "edition-1-" in january_path and "edition-2-" in february_path

    post_backdated_journal(company, "2026-02", "2026-05-01", 4000)
    with stopping_after_writing("monthly_actuals"), pytest.raises(SimulatedJobFailure):
        run_refresh()
    assert run_refresh() == [(1, 1, 0, False), (320, 4320, 1, True)]
    assert run_refresh() == [(1, 1, 0, False), (4320, 4320, 0, False)]
    assert store.current().paths("monthly_actuals")[0] == january_path


def test_refresh_with_late_lines_and_out_of_order_headers_matches_full_rebuild(
    spark, company, output, tmp_path
):
    loaded_transaction_id = post_backdated_journal(company, "2026-01", "2026-01-31", 1)
    post_backdated_journal(company, "2026-02", "2026-05-02", 20)
    ledger_month_refresh(spark, company.save(), output)
    company.line(loaded_transaction_id, "2026-01", "6000", 5)
    post_backdated_journal(company, "2026-04", "2026-05-01", 300)
    refreshed_df = ledger_month_refresh(spark, company.save(), output).filter(
        f"account_id = {company.account('6000')}"
    )
    assert values(refreshed_df, "amount_after month_replaced") == [
        (6, True),
        (20, False),
        (300, True),
    ]

    ledger_month_refresh(spark, company.save(), str(tmp_path / "rebuilt"))
    incremental_df, rebuilt_df = (
        OutputFolder(spark, root).read("monthly_actuals")
        for root in (output, tmp_path / "rebuilt")
    )
    assert_same_rows(incremental_df.toArrow(), rebuilt_df.toArrow())


def test_refresh_is_not_published_when_reconciliation_fails(spark, company, output):
    post_backdated_journal(company, "2026-01", "2026-01-31", 1)
    with losing_a_row_of("monthly_actuals"), pytest.raises(
        ControlError, match="source_debits"
    ):
        ledger_month_refresh(spark, company.save(), output)
    assert OutputFolder(spark, output).current().datasets == {}
