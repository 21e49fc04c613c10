"""Tests for the item-level close checklist jobs. The bank statements are synthetic."""

from datetime import timedelta
from decimal import Decimal
from random import Random

import pytest

from tallymill.jobs import checklist
from tallymill.operators.bank import STATEMENT_SCHEMA, match_statement
from tallymill.operators.controls import ControlError
from tallymill.operators.schedules import AssetKind
from tallymill.sinks.outputs import OutputFolder
from tests.company import day
from tests.support import collect_by_key, losing_a_row_of, values

ITEM_SCHEMA = (
    "transaction_id bigint, subsidiary_id bigint, book_date date, amount decimal(38,2)"
)


@pytest.mark.parametrize("window", [0, 5])
def test_statement_matching_equals_sequential_greedy_matching_on_skewed_amounts(
    spark, window
):
    rng = Random(window)

    def generate_entries() -> list[tuple]:
        dates = (
            day("2026-01") + timedelta(rng.randrange(8) * rng.randrange(8))
            for _ in range(400)
        )
        keys = rng.sample(range(1000), 400)
        return [
            (key, rng.choice([1, None]), date, Decimal(rng.choice([5, 5, -5])))
            for key, date in zip(keys, dates)
        ]

    bank_lines, book_items = (
        sorted(generate_entries(), key=lambda entry: (entry[2], entry[0]))
        for _ in range(2)
    )
    unmatched = list(book_items)
    expected = {(-1, None, "bank_only")}
    for key, subsidiary, date, amount in bank_lines:
        candidates = [
            item
            for item in unmatched
            if item[1::2] == (subsidiary, amount)
            and 0 <= (date - item[2]).days <= window
        ]
        expected.add(
            (key, unmatched.pop(unmatched.index(candidates[0]))[0], "matched")
            if candidates
            else (key, None, "bank_only")
        )
    expected |= {(None, item[0], "book_only") for item in unmatched}

    statement_df = spark.createDataFrame(
        [*bank_lines, (-1, 1, None, Decimal(5))], STATEMENT_SCHEMA
    )
    result_df = match_statement(
        statement_df,
        spark.createDataFrame(book_items, ITEM_SCHEMA).selectExpr("*", "0 AS line_no"),
        window,
    )
    assert sorted(
        values(result_df, "bank_id transaction_id status"), key=str
    ) == sorted(expected, key=str)


def test_reconciles_statement_file_and_fails_control_on_dropped_open_item(
    spark, company, output, tmp_path
):
    early_id = company.post("2026-04", "1000", "1100", 50)
    late_id = company.post(
        "2026-04", "1000", "1100", 50, company.header("Journal", "2026-04-06")
    )
    path = tmp_path / "statement.csv"
    path.write_text(
        "bank_id,subsidiary_id,bank_date,amount\n1,1,2026-04-08,50\n2,1,2026-04-08,50\n3,1,2026-04-08,0\n"
    )
    result_df = checklist.bank_reconciliation_job(
        spark, company.save(), output, statement=str(path), window_days=2
    )
    assert collect_by_key(result_df, "status", "bank_id transaction_id") == {
        "matched": (1, late_id),
        "bank_only": (2, None),
        "book_only": (None, early_id),
    }
    with losing_a_row_of("book_only"), pytest.raises(ControlError, match="the books"):
        checklist.bank_reconciliation_job(spark, company.save(), output)


def test_amortization_uses_cumulative_rounding_and_extends_past_close_month(
    spark, company, output
):
    company.post("2026-01", "1200", "1000", "0.10")
    company.post("2026-03", "6000", "1200", "0.04")
    company.post("2026-04", "1200", "1000", 999)
    options = {
        "month": "2026-03",
        "kinds": [AssetKind("licence", (1200, 1200), (1200, 1200), life=4)],
    }
    monthly_df = checklist.amortization_schedule_job(
        spark, company.save(), output, **options
    )
    cents = [
        [int(100 * amount) for amount in row[1:]]
        for row in values(monthly_df, "month scheduled difference remaining")
    ]
    assert cents == [[0, 0, 10], [3, 3, 7], [2, -2, 5]]
    store = OutputFolder(spark, output)
    assert [
        100 * charge for _, charge in values(store.read("schedule"), "month charge")
    ] == [3, 2, 3, 2]
    assert values(store.read("entries_due"), "scheduled booked") == [
        (Decimal("0.02"), Decimal("0.04"))
    ]
    with losing_a_row_of("schedule"), pytest.raises(ControlError, match="1 additions"):
        checklist.amortization_schedule_job(spark, company.save(), output, **options)


def test_classifies_billing_gaps(spark, company, output):
    billed_months = {
        "late": [1, 3, 3],
        "skipped": [1, 4],
        "gone": [2],
        "due": [3, 5],
        "steady": [3, 4],
    }
    for name, months in billed_months.items():
        for month in months:
            company.invoice(name, f"2026-0{month}", 10)
    company.invoice("late", "2026-04", 0)
    company.invoice("free", "2026-02", 0)
    gaps_df = checklist.billing_completeness_job(spark, company.save(), output)
    assert collect_by_key(
        gaps_df, "status", "customer_id months_missed expected_amount invoices_after"
    ) == {
        "caught_up": (company.customer("late"), 1, 10, 2),
        "skipped": (company.customer("skipped"), 2, 20, 1),
        "lapsed": (company.customer("gone"), 2, 20, None),
        "to_confirm": (company.customer("due"), 1, 10, None),
    }
    assert values(OutputFolder(spark, output).read("open_items"), "customer_name") == [
        ("due",)
    ]


def test_infers_counterparties_and_reconciles_intercompany_balances(
    spark, company, output
):
    top = company.unit("Top", "subsidiary")
    east, west, north = (
        company.unit(name, "subsidiary", parent_id=top)
        for name in ("East", "West", "North")
    )
    company.account("1950", "Intercompany clearing")

    def post_entry(
        subsidiary: int,
        amount: int,
        account: str = "1950",
        month: str = "2026-04",
        header: int = 0,
    ) -> int:
        header = header or company.header("Journal", "2026-04-20")
        return company.post(
            month, account, "1000", amount, header, subsidiary_id=subsidiary
        )

    post_entry(west, -100, header=post_entry(east, 100))
    post_entry(east, 30)
    post_entry(north, -30, month="2026-05")
    post_entry(top, 8, "1960")
    post_entry(west, -7)
    post_entry(north, 5)
    post_entry(top, 2)
    balances_df = checklist.intercompany_reconciliation(
        spark, company.save(), output, partners={"1960": west}
    )
    unique_pairs_df = balances_df.filter(
        "(subsidiary_id > counterparty_id) IS NOT TRUE"
    )
    assert collect_by_key(
        unique_pairs_df,
        "status",
        "subsidiary_name counterparty_name balance counterparty_balance",
    ) == {
        "agreed": ("East", "West", 100, -100),
        "timing": ("East", "North", 30, 0),
        "differs": ("Top", "West", 8, -7),
        "one_sided": ("Top", "North", 0, 5),
        "no_counterparty": ("Top", None, 2, 0),
    }
    store = OutputFolder(spark, output)
    basis_by_amount = collect_by_key(
        store.read("entries").filter("amount > 0"), "amount", "basis"
    )
    assert basis_by_amount == {
        100: "transaction",
        30: "mirror",
        8: "account",
        5: "parent",
        2: None,
    }
    assert values(store.read("differences"), "difference") == [(1,), (2,), (5,), (30,)]
