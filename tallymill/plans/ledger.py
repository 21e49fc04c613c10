"""General ledger queries: financial statements, rollups and audit reports."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tallymill.operators import hierarchy, ledger, ledger_audit, recognition, statements
from tallymill.operators.accounts import addback, build_mapping_rules
from tallymill.periods import first_day
from tallymill.plans.books import BY_DEPARTMENT, BY_SUBSIDIARY, Books
from tallymill.policy import (
    CURRENT_LIABILITIES,
    GENERAL_ADMIN,
    REVENUE,
    STANDARD_POLICY,
    AccountOverride,
    AccountingPolicy,
)
from tallymill.settings import CLOSE_MONTH

PROPOSED_OVERRIDES = (
    AccountOverride("9000", GENERAL_ADMIN, "G&A Expenses"),
    AccountOverride("TEMP", GENERAL_ADMIN, "G&A Expenses"),
    AccountOverride("2400", CURRENT_LIABILITIES, "Deferred Revenue"),
    AccountOverride("4010", REVENUE, "Core Plan"),
)


def classify_accounts(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Map each account to its statement section and line item."""
    return (
        Books(spark, data_dir, policy)
        .accounts()
        .select("account_id", "code", "section", "line_item")
    )


def gl_actuals(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Aggregate the ledger by account and posting period, including each account's line item."""
    return ledger.gl_actuals(Books(spark, data_dir, policy).activity())


def unmapped_accounts(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Return accounts not mapped to any statement, with their posting volume, so the mapping can be fixed."""
    return ledger.unmapped_accounts(
        Books(spark, data_dir, policy).activity(only="statement IS NULL")
    )


def account_overrides(
    spark: SparkSession,
    data_dir: str,
    *,
    overrides: Sequence[AccountOverride] = PROPOSED_OVERRIDES,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compare monthly line items before and after applying account overrides, to preview their impact."""
    return ledger.restate_with_overrides(
        Books(spark, data_dir).activity(), replace(policy, overrides=tuple(overrides))
    )


def mapping_rule_review(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Report usage of each account mapping rule, to identify shadowed or unused rules and unmatched accounts."""
    books = Books(spark, data_dir)
    return ledger.rule_usage(
        build_mapping_rules(spark, policy), books.table("gl_accounts"), books.activity()
    )


def income_statement(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Build each subsidiary's monthly income statement, from revenue to net income."""
    return statements.income_statement(
        Books(spark, data_dir, policy).activity(by=BY_SUBSIDIARY), BY_SUBSIDIARY
    )


def pl_monthly_columns(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Pivot P&L line items by subsidiary and year into one column per month, plus a total."""
    return statements.pl_monthly_columns(
        Books(spark, data_dir, policy).activity(by=BY_SUBSIDIARY), BY_SUBSIDIARY
    )


def pl_year_over_year(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Compare each department's monthly and year-to-date P&L sections with the prior year."""
    activity = Books(spark, data_dir, policy).activity(by=BY_DEPARTMENT)
    return statements.pl_year_over_year(activity, first_day(month), BY_DEPARTMENT)


def ebitda(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Reconcile net income to EBITDA by subsidiary and month."""
    return statements.ebitda(
        Books(spark, data_dir, policy).activity(by=BY_SUBSIDIARY), BY_SUBSIDIARY, policy
    )


def ebitda_addbacks(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Break down each subsidiary's monthly EBITDA add-backs by account."""
    activity = Books(spark, data_dir, policy).activity(
        by=BY_SUBSIDIARY, only=addback(policy).isNotNull()
    )
    return statements.ebitda_addbacks(activity, BY_SUBSIDIARY, policy)


def balance_sheet(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return month-end balances by subsidiary and line item, forward-filled for months with no activity."""
    activity = Books(spark, data_dir, policy).activity(by=BY_SUBSIDIARY)
    return statements.balance_sheet(activity, first_day(month), BY_SUBSIDIARY)


def balance_check(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Check whether each subsidiary's assets equal its liabilities plus equity at every month end."""
    activity = Books(spark, data_dir, policy).activity(by=BY_SUBSIDIARY)
    return statements.balance_check(activity, first_day(month), BY_SUBSIDIARY)


def cash_flow(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Compute each subsidiary's monthly cash flow (indirect method), along with the net change in its cash accounts."""
    return statements.cash_flow(
        Books(spark, data_dir, policy).activity(by=BY_SUBSIDIARY), BY_SUBSIDIARY, policy
    )


def account_tree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly postings for each account, including all its sub-accounts."""
    books = Books(spark, data_dir)
    ancestor_chains = hierarchy.build_ancestor_chains(
        hierarchy.account_edges(books.table("gl_accounts"))
    )
    return hierarchy.roll_up_accounts(books.activity(), ancestor_chains)


def subsidiary_consolidation(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Consolidate monthly results for each legal entity, including all its descendant subsidiaries."""
    subsidiaries = (
        Books(spark, data_dir).table("org_units").filter("kind = 'subsidiary'")
    )
    ancestor_chains = hierarchy.build_ancestor_chains(
        hierarchy.unit_edges(subsidiaries)
    )
    return hierarchy.consolidate(
        income_statement(spark, data_dir, policy=policy), ancestor_chains
    )


def unbalanced_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find transactions that are unbalanced or missing a header, to explain trial balance discrepancies."""
    return ledger_audit.find_unbalanced_transactions(
        *Books(spark, data_dir).tables("ledger_lines", "erp_transactions")
    )


def cutoff_review(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find transactions posted outside their transaction month or entered after that month's lock date."""
    return ledger_audit.find_cutoff_exceptions(
        *Books(spark, data_dir, policy).ledger(), policy
    )


def revenue_tie_out(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Find invoices whose billed lines do not reconcile with ledger revenue."""
    books = Books(spark, data_dir, policy)
    tables = books.tables("erp_transactions", "transaction_lines", "ledger_lines")
    return ledger_audit.revenue_tie_out(*tables, books.accounts())


def deferred_revenue_rollforward(
    spark: SparkSession,
    data_dir: str,
    *,
    month: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return deferred revenue by subsidiary and month: opening balance, additions, releases and closing balance."""
    return recognition.deferred_revenue_rollforward(
        *Books(spark, data_dir, policy).ledger(), first_day(month)
    )


def revenue_recognition_review(
    spark: SparkSession, data_dir: str, *, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Build the monthly bridge from billed recurring fees to ledger subscription revenue."""
    books = Books(spark, data_dir, policy)
    return recognition.recognition_bridge(
        *books.ledger(), *books.tables("transaction_lines", "erp_customers"), policy
    )
