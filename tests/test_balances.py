from decimal import Decimal

import pytest
from tallymill.plans.ledger import (
    deferred_revenue_rollforward,
    revenue_recognition_review,
)
from tests.company import utc_timestamp, day
from tests.support import collect_by_key, values


def support(
    company, item_id, account_number, amount, dated="2026-04-30", submitted="2026-05-01"
) -> None:
    item = {
        "subsidiary_id": 1,
        "account_id": company.account(account_number),
        "amount": Decimal(amount),
    }
    date_fields = {
        "submitted_at": utc_timestamp(submitted),
        "balance_date": dated and day(dated),
    }
    company.add("balance_support", item_id=item_id, **date_fields, **item)


@pytest.fixture
def evidence(spark, company):
    company.post("2026-01", "1000", "3000", 60000)
    company.post("2026-04", "1100", "4000", 500)
    company.post("2026-05", "1000", "1100", 500)
    support(company, 1, "1000", 1, submitted="2026-04-30")
    for _ in range(2):
        support(company, 1, "1000", 60000)
    support(company, 2, "1100", "499.99")
    support(company, 3, "3000", -60000, submitted="2026-04-30")
    support(company, 3, "3000", -60000, dated="2026-03-31")
    support(company, 4, "2000", -5000)
    support(company, 5, "6000", 8)
    support(company, 6, "1000", 9, dated=None)
    return company


@pytest.fixture
def debtors(spark, company):
    invoices = [
        ("01-15", 100),
        ("01-30", 30),
        ("01-30", 50),
        ("01-30", 4),
        ("03-31", 7),
    ]
    for i, (month_day, amount) in enumerate(invoices):
        company.invoice("Slow", f"2026-{month_day}", amount, transaction_id=1000 + i)
    company.invoice("Slow", "2026-05-01", 999)
    company.invoice("Ahead", "2026-04-01", 10)
    company.invoice("Even", "2026-04-01", 10)
    for customer, tran_type, amount in [
        ("Slow", "CustPymt", 120),
        ("Slow", "CustCred", 20),
        ("Ahead", "CustPymt", 25),
    ]:
        company.document(
            tran_type,
            "2026-01-01",
            amount,
            "1100",
            customer_id=company.customer(customer),
        )
    company.document(
        "CustPymt", "2026-04-30", 10, "1100", customer_id=company.customer("Even")
    )
    company.document("CustInvc", "2026-04-01", 3, "4000")
    return company


def test_deferred_revenue_rolls_forward_through_months_without_activity(spark, company):
    company.post("2026-01", "1100", "2200", 1200, company.header("CustInvc", "2026-01"))
    company.post("2026-02", "2200", "4000", 100)
    company.post("2026-02", "2200", "2210", 30)
    release_journal = company.header("Journal", "2026-04")
    company.line(release_journal, "2026-04", "2200", 50)
    company.line(release_journal, "2026-05", "4100", -50, subsidiary_id=2)
    columns = "opening_balance invoiced other_additions recognized other_reductions closing_balance"
    assert collect_by_key(
        deferred_revenue_rollforward(spark, company.save()), "month", columns
    ) == {
        day("2026-01"): (0, 1200, 0, 0, 0, 1200),
        day("2026-02"): (1200, 0, 30, 100, 30, 1100),
        day("2026-03"): (1100, 0, 0, 0, 0, 1100),
        day("2026-04"): (1100, 0, 0, 50, 0, 1050),
    }


def test_billed_fees_reconcile_to_recognized_revenue(spark, company):
    company.post("2026-03", "1100", "4000", 90, company.invoice("A", "2026-03", 100))
    company.post(
        "2026-04", "1100", "4000", 200, company.invoice("B", "2026-03-31", 200)
    )
    company.post("2026-04", "1100", "4000", 7, company.header("CustInvc", "2026-04"))
    company.post("2026-04", "4000", "1100", 30, company.header("CustCred", "2026-04"))
    company.post("2026-04", "2200", "4000", 4)
    company.header("CustInvc", "2026-05", customer_id=company.customer("A"))
    columns = "mrr posting_gap moved_out moved_in other_invoices credit_notes other_entries recognized"
    assert collect_by_key(
        revenue_recognition_review(spark, company.save()), "month", columns
    ) == {
        day("2026-03"): (300, -10, 200, 0, 0, 0, 0, 90),
        day("2026-04"): (0, 0, 0, 200, 7, -30, 4, 181),
        day("2026-05"): (0,) * 8,
    }
