"""Item-level close checklist jobs: bank reconciliation, amortization, billing completeness and intercompany."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.operators import bank, billing, intercompany, schedules
from tallymill.operators.controls import (
    itemized,
    require_itemized_totals_match,
    require_empty,
    require_tie,
)
from tallymill.operators.ledger import join_accounts_and_periods
from tallymill.operators.matching import having_match
from tallymill.operators.series import sum_by_keys, union_all
from tallymill.periods import Period
from tallymill.plans.books import BY_SUBSIDIARY, Books
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.scratch import materialize, materialize_all, scratch_scope
from tallymill.settings import CLOSE_MONTH
from tallymill.sinks.outputs import OutputFolder
from tallymill.sources.extracts import read_file


def _get_account_lines(books: Books, accounts: DataFrame) -> DataFrame:
    return join_accounts_and_periods(
        books.table("ledger_lines"), accounts, books.table("accounting_periods")
    )


@scratch_scope()
def bank_reconciliation_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    statement: DataFrame | str | None = None,
    window_days: int = 5,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Match bank statement lines one-to-one with ledger cash entries, and publish the unmatched items on each side.

    ``statement`` is a DataFrame or table path with ``bank_id``, ``subsidiary_id``, ``bank_date`` and ``amount``
    (inflows are positive). It defaults to the ERP payments. Each line is matched to the oldest unmatched entry with
    the same subsidiary and amount, dated up to ``window_days`` earlier. Returns every line and entry exactly once,
    excluding those with a null or zero amount.
    """
    books = Books(spark, data_dir, policy)
    if statement is None:
        statement = bank.payments_as_statement(
            *books.tables("erp_transactions", "transaction_lines")
        )
    elif isinstance(statement, str):
        statement = read_file(spark, statement, bank.STATEMENT_SCHEMA)
    cash_lines = _get_account_lines(
        books, books.accounts().filter(F.col("code").between(*policy.cash_codes))
    )
    cash_entries = cash_lines.select(
        "transaction_id", "line_no", *BY_SUBSIDIARY, "amount"
    ).join(
        books.table("erp_transactions").selectExpr(
            "transaction_id", "tran_date AS book_date"
        ),
        "transaction_id",
    )
    typed_statement = statement.selectExpr(
        "bank_id", "bigint(subsidiary_id)", "date(bank_date)", "amount"
    )
    bank_lines, book_entries = materialize_all(
        bank.filter_nonzero_amounts(typed_statement),
        bank.filter_nonzero_amounts(cash_entries),
    )
    match_results = materialize(
        bank.match_statement(bank_lines, book_entries, window_days)
    )
    with OutputFolder(spark, output, file_format).publish(
        window_days=window_days
    ) as snapshot:
        by_status = {
            status: match_results.filter(F.col("status") == status)
            for status in ("matched", "bank_only", "book_only")
        }
        snapshot.write(**by_status)
        matched, bank_only, book_only = map(snapshot.read, by_status)
        sides = {
            "the statement": (bank_lines, matched.union(bank_only)),
            "the books": (book_entries, matched.union(book_only)),
        }
        control_totals = partial(itemized, by=BY_SUBSIDIARY, count="1", total="amount")
        require_itemized_totals_match(
            {
                side: (control_totals(source), control_totals(written))
                for side, (source, written) in sides.items()
            }
        )
    return union_all(matched, bank_only, book_only)


@scratch_scope()
def amortization_schedule_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    kinds: Sequence[schedules.AssetKind] = schedules.STANDARD_KINDS,
    file_format: str = "parquet",
) -> DataFrame:
    """Amortize each prepaid and fixed asset addition over its useful life, and compare scheduled with booked entries.

    Publishes each addition's full ``schedule``, the ``monthly`` comparison through the close month, and that
    month's ``entries_due``. Returns the monthly comparison.
    """
    books = Books(spark, data_dir)
    close_period = Period.month(month)
    asset_lines = _get_account_lines(
        books, schedules.asset_accounts(books.accounts(), kinds)
    ).filter(F.col("month") < close_period.end)
    lines = materialize(
        having_match(asset_lines, books.table("erp_transactions"), "transaction_id")
    )
    with OutputFolder(spark, output, file_format).publish(month=month) as snapshot:
        snapshot.write(schedule=schedules.schedule(lines))
        charges = snapshot.read("schedule")
        snapshot.write(
            monthly=schedules.compare_scheduled_to_booked(
                lines, charges, close_period.start
            )
        )
        snapshot.write(
            entries_due=snapshot.read("monthly").filter(
                F.col("month") == close_period.start
            )
        )
        addition_totals = sum_by_keys(
            schedules.ADDITION_KEYS,
            schedules.additions(lines).select(*schedules.ADDITION_KEYS, "amount"),
            charges.select(*schedules.ADDITION_KEYS, "charge"),
        )
        require_empty(
            "additions whose charges do not add up to their amount",
            addition_totals.filter("amount <> charge"),
        )
    return snapshot.read("monthly")


@scratch_scope()
def billing_completeness_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Find gaps of consecutive unbilled months for paying customers, and report whether catch-up billing followed.

    Publishes and returns all ``gaps``. Also publishes ``open_items``, the close month's missing invoices, largest first.
    """
    books = Books(spark, data_dir, policy)
    close_period = Period.month(month)
    transactions, lines, customers = books.tables(
        "erp_transactions", "transaction_lines", "erp_customers"
    )
    subscription_lines = lines.join(
        billing.subscription_accounts(books.table("gl_accounts"), policy),
        "account_id",
        "left_semi",
    )
    billed_revenue = billing.customer_revenue(
        transactions.filter(F.col("tran_date") < close_period.end),
        subscription_lines,
        customers,
    )
    with OutputFolder(spark, output, file_format).publish(month=month) as snapshot:
        snapshot.write(
            gaps=billing.find_billing_gaps(billed_revenue, close_period.start)
        )
        missing_invoices = (
            snapshot.read("gaps")
            .filter("status = 'to_confirm'")
            .join(customers, "customer_id")
        )
        open_items = missing_invoices.select(
            "customer_id",
            "customer_name",
            "is_inactive",
            "gap_start",
            "expected_amount",
        )
        snapshot.write(
            open_items=open_items.orderBy(F.desc("expected_amount"), "customer_id")
        )
    return snapshot.read("gaps")


@scratch_scope()
def intercompany_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    partners: Mapping[str, int] | None = None,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Reconcile month-end intercompany balances between each pair of subsidiaries, and list the differences.

    Intercompany accounts are identified by name according to the policy, or by ``partners``, which maps account
    numbers to subsidiaries. Publishes the ``entries`` with their inferred counterparty, the ``balances`` from both
    sides, and the ``differences``, one row per pair and largest first. Returns the balances.
    """
    books = Books(spark, data_dir, policy)
    period_end = Period.month(month).end
    accounts = intercompany.intercompany_accounts(
        books.accounts(), policy, partners or {}
    )
    org_units = books.table("org_units")
    headers = books.table("erp_transactions").selectExpr(
        "transaction_id", "tran_date", "subsidiary_id AS header_subsidiary_id"
    )
    posted_lines = (
        _get_account_lines(books, accounts)
        .filter("amount <> 0")
        .join(headers, "transaction_id")
    )
    lines = materialize(posted_lines.filter(F.least("month", "tran_date") < period_end))
    with OutputFolder(spark, output, file_format).publish(month=month) as snapshot:
        snapshot.write(entries=intercompany.with_counterparty(lines, org_units))
        snapshot.write(
            balances=intercompany.reconcile_balances(
                snapshot.read("entries"), org_units, period_end
            )
        )
        balances = snapshot.read("balances")
        mismatches = balances.filter(
            "difference <> 0 AND (subsidiary_id > counterparty_id) IS NOT TRUE"
        )
        snapshot.write(
            differences=mismatches.orderBy(
                F.abs("difference").desc(), *intercompany.PAIR_KEYS
            )
        )
        source_amounts = lines.filter(F.col("month") < period_end).selectExpr(
            "amount AS balance", "1 AS line_count"
        )
        require_tie("the intercompany balances", source_amounts, balances)
    return balances
