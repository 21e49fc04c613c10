"""Tests against hand-calculated results, using one small company per reporting area. All names are fictional."""

from decimal import Decimal

import pytest
from pytest import approx

from tallymill.jobs.ingest import companies_ingest
from tallymill.jobs.reports import quarterly_board_package
from tallymill.plans import discovery, ledger, planning, sales, subscriptions
from tallymill.streaming.accounting import (
    stream_close_progress,
    stream_customer_revenue,
)
from tests.company import utc_timestamp, day
from tests.support import collect_by_key, one, pick, values


@pytest.fixture
def subscribers(spark, company):
    """Build a company with three subscription customers.

    From April 2025 to April 2026, A's MRR expands from 100 to 500, B churns with 300, and C is new with 2,500.
    """
    company.customer("A", industry=" Retail ")
    company.customer("B", industry="retail")
    for customer, invoice_date, fee in [
        ("A", "2025-04-30", 100),
        ("B", "2025-04", 300),
        ("A", "2026-03", 200),
    ]:
        company.invoice(customer, invoice_date, fee)
    company.invoice("A", "2026-04", 500)
    company.invoice(
        "A", "2026-04-20", 70, "4100", created_at=utc_timestamp("2026-05-03")
    )
    company.invoice("C", "2026-04", 2500)
    company.bill("Sales", "2025-04", 2400)
    company.bill("Sales", "2025-09", 15600)
    return company


@pytest.fixture
def business(subscribers):
    """Extend `subscribers` with ledger postings, deals and three unmapped accounts named like statement lines."""
    company = subscribers
    for number, name in {
        "9100": "Cash & Equivalents",
        "2450": "Current Debt",
        "1950": "Intangible Assets",
    }.items():
        company.account(number, name)
    company.account("6700", "Depreciation")
    company.post("2025-12", "1000", "4000", 400)
    company.post("2026-02", "1000", "4000", 500)
    company.post("2026-02", "9100", "2450", 3)
    for debit, credit, amount in [
        ("1000", "4000", 1000),
        ("5000", "1000", 250),
        ("6700", "1600", 100),
    ]:
        company.post("2026-04", debit, credit, amount, department_id=9)
    company.post("2026-04", "9100", "2450", 7)
    company.post("2026-04", "1950", "1000", 20)
    closed_deal_fields = {
        "pipeline_id": "direct",
        "is_closed": "true",
        "created_at": "2026-01-01",
    }
    company.deal(
        1,
        pipeline_id="direct",
        amount="100000",
        probability="80",
        closed_at="2026-06-30",
    )
    company.deal(
        2,
        pipeline_id="direct",
        amount="50000",
        probability="50",
        closed_at="2026-04-01",
    )
    company.deal(
        3, amount="900", is_won="true", closed_at="2026-01-31", **closed_deal_fields
    )
    company.deal(4, amount="5", closed_at="2026-03-31", **closed_deal_fields)
    company.deal(5, amount="5", closed_at="2026-04-01", **closed_deal_fields)
    return company


def test_unmapped_accounts_named_like_statement_lines_count_as_unmapped_only(
    spark, business
):
    april = one(ledger.cash_flow(spark, business.save()).filter("month = '2026-04'"))
    assert pick(
        april, "cash_movement debt capitalized_software net_change unmapped"
    ) == (730, 0, 0, 750, 20)


def test_finance_flash_metrics(spark, business):
    assert collect_by_key(
        planning.finance_flash(spark, business.save()), "metric", "value"
    ) == approx(
        {
            "revenue": 1000,
            "gross_margin_pct": 0.75,
            "opex": 100,
            "ebitda": 750,
            "cash_balance": 1630,
        }
        | {"ending_arr": 36000, "nrr": 1.25, "grr": 0.25, "magic_number": 2}
        | {
            "open_amount": 150000,
            "weighted_amount": 105000,
            "coverage": 0.3,
            "win_rate": 1 / 3,
        }
    )


def test_quarterly_board_package_metrics(spark, business):
    columns = (
        "revenue cash_balance ending_arr won_amount win_rate revenue_growth arr_growth"
    )
    assert collect_by_key(
        quarterly_board_package(spark, business.save()), "quarter", columns
    ) == {
        day("2025-10"): (400, 400, 0, 0, None, None, None),
        day("2026-01"): (500, 900, 2400, 900, 0.5, 0.25, None),
    }


def test_budget_rollup_recomputes_variance_pct_at_each_level(spark, business):
    business.budget("4000", "2026-04", -1200, department_id=9)
    business.budget("5055", "2026-01", 200)
    business.budget("5000", "2026-05", 999)
    rollup = planning.bva_rollup(spark, business.save())
    columns = "actual budget variance_pct"
    assert values(rollup.filter("level = 'total'"), columns) == [(-1150, -1000, 0.15)]
    assert collect_by_key(rollup.filter("level = 'section'"), "section", columns) == {
        "Revenue": (-1500, -1200, 0.25),
        "Cost of Revenue": (250, 200, 0.25),
        "General & Administrative": (100, 0, None),
    }
    assert collect_by_key(
        rollup.filter("level = 'department'"), "department_id", "variance"
    ) == {None: -700, 9: 550}


def test_monthly_columns_show_revenue_as_positive(spark, business):
    pl_df = ledger.pl_monthly_columns(spark, business.save()).filter("year = 2026")
    assert collect_by_key(pl_df, "section_order", "m01 m02 m04 ytd_total") == {
        1: (0, 500, 1000, 1500),
        2: (0, 0, 250, 250),
        5: (0, 0, 100, 100),
    }


def test_account_override_requires_exact_account_number_match(spark, company):
    company.post("2026-04", "TEMP", "4010", 10)
    company.post("2026-04", "6600", "4010-01", 5)
    assert collect_by_key(
        ledger.account_overrides(spark, company.save()),
        "line_item",
        "amount_before amount_after",
    ) == {
        "Account TEMP": (10, 0),
        "G&A Expenses": (5, 15),
        "Subscription Revenue": (-15, -5),
        "Core Plan": (0, -10),
    }


def test_account_tree_rollup_includes_all_descendants(spark, company):
    root = company.account("6000")
    child = company.account("6010", parent_id=root)
    leaf = company.account("6011", parent_id=child)
    bank = company.account("1000")
    company.post("2026-04", "6010", "1000", 1)
    company.post("2026-04", "6011", "1000", 20)
    assert collect_by_key(
        ledger.account_tree_rollup(spark, company.save()),
        "account_id",
        "own_amount total_amount posting_accounts",
    ) == {root: (0, 21, 2), child: (1, 21, 2), leaf: (20, 20, 1), bank: (-21, -21, 1)}


def test_customer_revenue_includes_all_invoice_lines_in_batch_and_streaming(
    spark, subscribers
):
    subscribers.document(
        "CustCred", "2026-04", 9, "4000", customer_id=subscribers.customer("A")
    )
    subscribers.document("CustInvc", "2026-04", 9, "4000", customer_id=999)
    data_dir = subscribers.save()
    april_filter = "month = '2026-04'"
    batch_df = subscriptions.customer_revenue(spark, data_dir).filter(april_filter)
    assert collect_by_key(batch_df, "customer_name", "revenue") == {"A": 570, "C": 2500}
    streamed_df = stream_customer_revenue(spark, data_dir).filter(april_filter)
    assert values(streamed_df, "revenue invoice_count arr last_entered_at") == [
        (570, 2, 6840, utc_timestamp("2026-05-03")),
        (2500, 1, 30000, utc_timestamp("2026-04-01")),
    ]


def test_first_invoice_date_determines_signup_quarter(spark, subscribers):
    assert values(
        subscriptions.first_invoice(spark, subscribers.save()),
        "first_invoice_date signup_quarter",
    ) == [
        (day("2025-04-01"), day("2025-04")),
        (day("2025-04-30"), day("2025-04")),
        (day("2026-04-01"), day("2026-04")),
    ]


def test_period_start_is_inclusive_and_end_is_exclusive(spark, company):
    for index, header_date in enumerate(
        ["2025-04-30", "2025-12-01", "2026-03-31", "2026-04-01", "2026-05-01"]
    ):
        company.header("Journal", header_date, transaction_id=index)
    assert values(
        subscriptions.period_slice(spark, company.save()), "transaction_id period"
    ) == [
        (0, "2025-01:2025-12"),
        (1, "TTM"),
        (2, "2026-Q1"),
        (2, "TTM"),
        (3, "2026-04"),
        (3, "TTM"),
    ]


def test_industry_names_are_normalized_in_arr_bridge_and_retention(spark, subscribers):
    data_dir = subscribers.save()
    april_df = subscriptions.arr_bridge_by_industry(spark, data_dir).filter(
        "month = '2026-04'"
    )
    assert collect_by_key(
        april_df, "industry", "beginning_arr new_arr expansion_arr ending_arr"
    ) == {
        "retail": (2400, 0, 3600, 6000),
        "unknown": (0, 30000, 0, 30000),
    }
    retention = one(subscriptions.retention_by_industry(spark, data_dir))
    assert pick(retention, "industry customers churned_customers") == ("retail", 2, 1)
    assert pick(retention, "churned_arr grr nrr") == (3600, 0.25, 1.25)


def test_average_arr_by_segment(spark, subscribers):
    assert collect_by_key(
        subscriptions.arpu_segments(spark, subscribers.save()), "segment", "arpu"
    ) == {
        "all": 18000,
        **dict.fromkeys(["retail", "medium", "2025-Q2"], 6000),
        **dict.fromkeys(["unknown", "large", "2026-Q2"], 30000),
    }


def test_period_comparison_marks_higher_cac_as_declined(spark, subscribers):
    comparison = subscriptions.saas_period_comparison(spark, subscribers.save())
    assert pick(
        collect_by_key(comparison, "metric", "current_value change trend"),
        "ending_arr magic_number cac grr",
    ) == (
        (36000, 31200, "improved"),
        (2, 0, "flat"),
        (15600, 14400, "declined"),
        (0.25, None, None),
    )


def test_sales_metrics_by_process_and_quarter(spark, business):
    data_dir = business.save()
    summary = one(sales.sales_process_summary(spark, data_dir))
    assert pick(
        summary, "open_count avg_deal_size avg_cycle_days velocity coverage"
    ) == approx((2, 900, 30, 20, 0.3))
    categories = sales.forecast_categories(spark, data_dir)
    assert collect_by_key(
        categories,
        "close_quarter",
        "commit_amount best_case_amount won_amount weighted_coverage",
    ) == {
        day("2026-01"): (0, 0, 900, 0),
        day("2026-04"): (100000, 50000, 0, 0.21),
    }
    assert collect_by_key(
        sales.closed_deal_analysis(spark, data_dir),
        "quarter",
        "win_rate avg_cycle_days prior_win_rate",
    ) == {
        day("2026-01"): (0.5, 30, None),
        day("2026-04"): (0, None, 0.5),
    }


def test_catalogs_apply_defaults_for_missing_definition_fields(spark, company):
    stages = [
        None,
        {"stage_id": "a"},
        {"stage_id": "a", "display_order": 4, "metadata": {"probability": " 5"}},
    ]
    company.add(
        "crm_catalog",
        entry_id=1,
        pipeline_def={"pipeline_id": "direct", "stages": stages},
    )
    choices = [{"choice_label": label} for label in ("b", None, "a", "b")]
    company.add(
        "crm_catalog",
        entry_id=2,
        property_def={"property_name": "tier", "choices": choices},
    )
    data_dir = company.save()
    catalog = discovery.stage_catalog(spark, data_dir)
    assert values(catalog, "position display_order probability") == [
        (1, 0, ""),
        (2, 4, " 5"),
    ]
    property_row = one(discovery.property_catalog(spark, data_dir))
    assert pick(property_row, "data_type group_name hidden choices") == (
        None,
        "",
        False,
        "b; a; b",
    )


def test_column_is_flagged_only_when_null_rate_exceeds_half(spark, company):
    for name, industry, subsidiary_id in [
        ("A", "Retail", 1),
        ("B", " ", None),
        ("C", None, None),
        ("D", None, None),
    ]:
        company.customer(name, industry=industry, subsidiary_id=subsidiary_id)
    profile = discovery.erp_column_profile(spark, company.save()).filter(
        "table_name = 'erp_customers'"
    )
    column_stats = collect_by_key(
        profile, "column_name", "null_count blank_count populated_count is_flagged"
    )
    assert pick(column_stats, "industry subsidiary_id") == (
        (2, 1, 1, False),
        (3, 0, 1, True),
    )


def test_duplicate_property_key_counts_once_per_record(spark, company):
    company.page(
        "companies",
        '{"results":[{"id":"1","properties":{"name":" ","name":"A"}},{"id":"2"}]}',
    )
    company.add(
        "crm_catalog",
        entry_id=1,
        property_def={"object_type": "companies", "property_name": "tier"},
    )
    profile = discovery.crm_property_profile(spark, company.save())
    assert collect_by_key(
        profile, "property_name", "in_catalog null_count blank_count populated_count"
    ) == {
        "name": (False, 1, 0, 1),
        "tier": (True, 2, 0, 0),
    }


def test_crm_companies_are_cast_and_reconciled_with_erp_customers(spark, company):
    matched, accented, duplicated, erp_only = map(
        company.customer, ["Acme", "Émile", "Twin", "Solo"]
    )
    crm_companies = [
        (matched, " ACME "),
        (accented, "Emile"),
        (duplicated, "Twin"),
        (duplicated, "Twin"),
        (99, "New"),
    ]
    records = {
        str(i): {"customer_id": str(key), "name": name}
        for i, (key, name) in enumerate(crm_companies)
    }
    records["0"] |= {"employees": "50-100", "annual_revenue": " 1.0005e1 "}
    company.records("companies", "2026-05-02", records)
    company.records("companies", "2026-05-01", {"0": {"employees": "7"}})
    data_dir = company.save()
    acme_row = one(companies_ingest(spark, data_dir).filter("id = '0'"))
    assert pick(acme_row, "name employees annual_revenue customer_id") == (
        " ACME ",
        None,
        Decimal("10.01"),
        matched,
    )
    assert collect_by_key(
        discovery.customer_list_reconciliation(spark, data_dir), "customer_id", "status"
    ) == {
        matched: "matched",
        accented: "name_differs",
        duplicated: "duplicate",
        erp_only: "erp_only",
        99: "crm_only",
    }


def test_close_progress_counts_each_task_in_its_latest_state(spark, company):
    company.task(1, "EOM", " COMPLETE ", updated="2026-05-03")
    company.task(1, "EOM", "Blocked", updated="2026-05-01")
    company.task(2, "EOM", "Blocked")
    company.task(3, "EOM", None)
    progress = one(stream_close_progress(spark, company.save()))
    assert pick(progress, "task_count complete_count blocked_count open_count") == (
        3,
        1,
        1,
        2,
    )
    assert progress["last_update_at"] == utc_timestamp("2026-05-03")
