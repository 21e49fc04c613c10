import pytest

from tallymill.plans import ledger
from tallymill.policy import (
    STANDARD_RANGES,
    AccountOverride,
    AccountRange,
    AccountingPolicy,
)
from tests.company import utc_timestamp, day
from tests.support import collect_by_key, one, pick, values


@pytest.fixture
def one_month(spark, company) -> str:
    company.account("6700", "Depreciation")
    company.account("1600", "Accumulated Depreciation")
    entries = [
        ("1000", "3000", 5000),
        ("1100", "4000", 1000),
        ("5000", "2000", 300),
        ("6000", "1000", 200),
        ("1500", "1000", 1200),
        ("6700", "1600", 100),
        ("1000", "7000", 10),
        ("8000", "2100", 90),
    ]
    for entry in entries:
        company.post("2026-04", *entry)
    return company.save()


def test_financial_statements_reconcile_for_single_month(spark, one_month):
    income = one(ledger.income_statement(spark, one_month))
    assert pick(
        income, "revenue gross_margin gross_margin_pct ebit ebt net_income"
    ) == (1000, 700, 0.7, 400, 410, 320)
    assert pick(
        one(ledger.ebitda(spark, one_month)), "depreciation net_interest tax ebitda"
    ) == (100, -10, 90, 500)
    assert pick(
        one(ledger.balance_check(spark, one_month)),
        "assets liabilities equity is_balanced",
    ) == (5710, 390, 5320, True)
    cash_flow = one(ledger.cash_flow(spark, one_month))
    assert pick(
        cash_flow, "operating investing financing net_change cash_movement"
    ) == (-190, -1200, 5000, 3610, 3610)


def test_ebitda_addbacks_exclude_balance_sheet_accounts(spark, one_month):
    addbacks = collect_by_key(
        ledger.ebitda_addbacks(spark, one_month), "account_number", "addback"
    )
    assert addbacks == {"6700": "depreciation", "7000": "net_interest", "8000": "tax"}


def test_accounts_are_classified_by_first_four_digits(spark, company):
    expected_by_number = {
        "4099": "Subscription Revenue",
        "4000-01": "Subscription Revenue",
        "40100": "Subscription Revenue",
        "4100": "Professional Services",
        "1-4000": "Other Current Assets",
        **{
            number: f"Account {number}"
            for number in ("400", "2400", "3150", "ABC", None)
        },
    }
    expected_by_id = {
        company.account(number): line_item
        for number, line_item in expected_by_number.items()
    }
    assert (
        collect_by_key(
            ledger.classify_accounts(spark, company.save()), "account_id", "line_item"
        )
        == expected_by_id
    )


def test_classification_prefers_override_then_first_matching_range(spark, company):
    policy = AccountingPolicy(
        ranges=(AccountRange(4000, 4010, "Revenue", "Core"), *STANDARD_RANGES),
        overrides=(AccountOverride("4010", "Cost of Revenue", "Rebates"),),
    )
    expected_by_id = {
        company.account(number): line_item
        for number, line_item in {
            "4010": "Rebates",
            "4010-01": "Core",
            "4011": "Subscription Revenue",
        }.items()
    }
    assert (
        collect_by_key(
            ledger.classify_accounts(spark, company.save(), policy=policy),
            "account_id",
            "line_item",
        )
        == expected_by_id
    )


def test_statements_apply_policy_overrides(spark, company):
    company.post("2026-04", "9000", "1000", 40)
    data_dir = company.save()
    policy = AccountingPolicy(
        overrides=(AccountOverride("9000", "Research & Development", "Trials"),)
    )
    assert pick(
        one(ledger.balance_check(spark, data_dir)), "difference unmapped unexplained"
    ) == (-40, 40, 0)
    assert pick(
        one(ledger.income_statement(spark, data_dir, policy=policy)),
        "research net_income",
    ) == (40, -40)
    assert ledger.unmapped_accounts(spark, data_dir, policy=policy).isEmpty()


def test_gl_actuals_require_header_account_and_non_adjustment_period(spark, company):
    transaction_id = company.post("2026-04", "1100", "4000", 1)
    company.line(987654, "2026-04", "4000", -10)
    company.line(transaction_id, "2026-04", "4000", -100, account_id=None)
    company.line(
        transaction_id,
        "2026-04",
        "4000",
        -1000,
        period_id=company.period("2026-04", is_adjust="T"),
    )
    company.line(transaction_id, "2026-04", "4000", None)
    assert collect_by_key(
        ledger.gl_actuals(spark, company.save()), "account_number", "amount"
    ) == {"1100": 1, "4000": -1}


def test_balances_carry_forward_through_inactive_months_until_last_closed_month(
    spark, company
):
    company.post("2026-01", "1000", "4000", 70)
    company.post("2026-03", "6000", "1000", 70)
    company.post("2026-05", "1000", "4000", 999)
    cash_df = ledger.balance_sheet(spark, company.save()).filter(
        "line_item = 'Cash & Equivalents'"
    )
    assert values(cash_df, "month movement balance") == [
        (day("2026-01"), 70, 70),
        (day("2026-02"), 0, 70),
        (day("2026-03"), -70, 0),
        (day("2026-04"), 0, 0),
    ]


def test_year_over_year_labels_lower_cost_improved_and_lower_revenue_declined(
    spark, company
):
    for month, cost, revenue in [
        ("2025-02", 100, 100),
        ("2026-01", 5, 5),
        ("2026-02", 80, 80),
    ]:
        company.post(month, "6000", "1000", cost)
        company.post(month, "1000", "4000", revenue)
    february_df = ledger.pl_year_over_year(spark, company.save()).filter(
        "month = '2026-02-01'"
    )
    assert collect_by_key(
        february_df, "section", "ytd_amount prior_amount change_pct trend"
    ) == {
        "Revenue": (85, 100, -0.2, "declined"),
        "Sales & Marketing": (85, 100, -0.2, "improved"),
    }


def test_period_locks_at_end_of_third_business_day(spark, company):
    def post_journal_entry(tran_date, created_at):
        return company.post(
            "2026-03",
            "6000",
            "1000",
            1,
            company.header("Journal", tran_date, created_at=utc_timestamp(created_at)),
        )

    post_journal_entry("2026-03-31", "2026-04-03 23:59")
    backdated_id = post_journal_entry("2026-03-31", "2026-04-04")
    shifted_id = post_journal_entry("2026-02-28", "2026-03-01")
    data_dir = company.save()
    assert collect_by_key(
        ledger.cutoff_review(spark, data_dir), "transaction_id", "finding"
    ) == {
        backdated_id: "backdated",
        shifted_id: "shifted",
    }
    holiday_review_df = ledger.cutoff_review(
        spark, data_dir, policy=AccountingPolicy(holidays=(day("2026-04-03"),))
    )
    assert collect_by_key(holiday_review_df, "transaction_id", "finding") == {
        shifted_id: "shifted"
    }


def test_audit_queries_return_unreconciled_and_unbalanced_transactions(spark, company):
    company.post("2026-04", "1100", "4000", 50, company.invoice("A", "2026-04", 50))
    deferred_id = company.post(
        "2026-04", "1100", "2200", 60, company.invoice("A", "2026-04", 60)
    )
    unposted_id = company.invoice("A", "2026-04", 70)
    company.line(deferred_id, "2026-04", "1100", "0.01")
    company.post("2026-04", "1100", "4000", 5, transaction_id=987654)
    data_dir = company.save()
    assert collect_by_key(
        ledger.revenue_tie_out(spark, data_dir), "transaction_id", "difference reason"
    ) == {
        deferred_id: (60, "amount_differs"),
        unposted_id: (70, "not_posted"),
    }
    assert collect_by_key(
        ledger.unbalanced_transactions(spark, data_dir), "transaction_id", "has_header"
    ) == {
        deferred_id: True,
        987654: False,
    }
