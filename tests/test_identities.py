"""Property-based tests of accounting identities that must hold for any ledger."""

from itertools import pairwise

from hypothesis import Phase, given, settings
from hypothesis import strategies as st

from tallymill.plans import ledger, subscriptions
from tests.company import CompanyBuilder
from tests.odd_company import ACCOUNT_NAMES, ACCOUNT_NUMBERS
from tests.support import records

large_example_settings = settings(
    max_examples=5,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
months = st.sampled_from(
    ["2024-12", "2025-01", "2025-02", "2025-04", "2026-01", "2026-02", "2026-04"]
)
accounts = st.sampled_from(ACCOUNT_NUMBERS)
amount_strategy = st.decimals(0, 10**12, places=2)


@large_example_settings
@given(
    st.lists(
        st.tuples(
            months, accounts, accounts, amount_strategy, st.sampled_from(ACCOUNT_NAMES)
        ),
        min_size=40,
        max_size=80,
    )
)
def test_balanced_entries_produce_balanced_statements(spark, tmp_path_factory, entries):
    company = CompanyBuilder(tmp_path_factory.mktemp("books"))
    for month, debit_account, credit_account, amount, account_name in entries:
        company.account(debit_account, account_name)
        company.post(month, debit_account, credit_account, amount)
    data_dir = company.save()
    assert {
        row["unexplained"] for row in records(ledger.balance_check(spark, data_dir))
    } == {0}
    assert {
        row["net_change"] - row["unmapped"] - row["cash_movement"]
        for row in records(ledger.cash_flow(spark, data_dir))
    } == {0}


@large_example_settings
@given(
    st.lists(
        st.tuples(st.sampled_from("ABCDEFGH"), months, amount_strategy),
        min_size=20,
        max_size=40,
    )
)
def test_arr_bridge_reconciles_and_gross_retention_is_bounded(
    spark, tmp_path_factory, invoices
):
    company = CompanyBuilder(tmp_path_factory.mktemp("books"))
    for invoice in invoices:
        company.invoice(*invoice)
    data_dir = company.save()
    bridge_rows = records(subscriptions.arr_bridge(spark, data_dir).orderBy("month"))
    assert {row["residual"] for row in bridge_rows} == {0}
    assert all(
        previous["ending_arr"] == current["beginning_arr"]
        for previous, current in pairwise(bridge_rows)
    )
    for row in records(
        subscriptions.rolling_arr(spark, data_dir).filter("beginning_arr > 0")
    ):
        assert 0 <= row["grr"] <= min(1, row["nrr"])
