"""Aggregation of ledger lines into account activity, the small table that all statements are built from."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Expr, any_of, as_column, alias_columns
from tallymill.functions.dates import in_periods
from tallymill.functions.measures import total
from tallymill.operators.accounts import classify_accounts, with_best_matching_rule
from tallymill.operators.matching import (
    in_any_range,
    having_match,
    in_key_ranges,
    compute_key_ranges,
)
from tallymill.operators.series import sum_by_keys
from tallymill.periods import Period
from tallymill.policy import AccountingPolicy
from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.sizing import broadcast_if_small

ACCOUNT_LABELS = ("account_number", "account_name", "account_type")
IS_POSTING_PERIOD = "is_adjust = 'F' AND is_quarter = 'F' AND is_year = 'F'"
_SHORT_REPORT_MAX_DAYS = 366


def posting_periods(periods: DataFrame, during: Sequence[Period] = ()) -> DataFrame:
    """Return the regular monthly periods. Adjustment, quarter and year periods are excluded from reporting."""
    return (
        periods.filter(IS_POSTING_PERIOD)
        .filter(in_periods("start_date", during))
        .selectExpr(
            "period_id",
            "period_name",
            "start_date AS period_start",
            "trunc(start_date, 'month') AS month",
        )
    )


def line_aggregates() -> list[Column]:
    """Return aggregates over ledger lines: ``line_count``, ``debits``, ``credits`` (positive) and the net ``amount``."""
    return alias_columns(
        line_count="count(*)",
        debits=total("amount", where="amount > 0"),
        credits=total("-amount", where="amount < 0"),
        amount=total("amount"),
    )


def filter_lines_by_accounts(lines: DataFrame, accounts: DataFrame) -> DataFrame:
    """Filter lines to the given classified accounts, pushing account id bounds down to the scan."""
    return lines.filter(near_accounts(accounts)).join(
        broadcast_if_small(accounts), "account_id", "left_semi"
    )


def near_accounts(accounts: DataFrame) -> Column:
    """Build an ``account_id`` range predicate that lets a scan skip most lines outside the given classified accounts."""
    return in_key_ranges(accounts, "account_id", per="code DIV 100")


def join_accounts_and_periods(
    lines: DataFrame, accounts: DataFrame, periods: DataFrame
) -> DataFrame:
    """Inner join lines to the given classified accounts and posting periods, adding ``month`` and the account columns."""
    months = broadcast_if_small(posting_periods(periods).select("period_id", "month"))
    pruned_lines = lines.filter(near_accounts(accounts))
    return pruned_lines.join(broadcast_if_small(accounts), "account_id").join(
        months, "period_id"
    )


def account_activity(
    lines: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    periods: DataFrame,
    by: Sequence[str] = (),
    during: Sequence[Period] = (),
    history_of: Expr | None = None,
) -> DataFrame:
    """Compute ``line_aggregates`` of posted lines per account, period and ``by``, with all account columns and the month.

    A line is posted if its transaction, account and posting period exist. Classified accounts that match
    ``history_of`` are exempt from the ``during`` filter, because balances need their full history.

    Ledger amounts are scanned once and filtered before the header join. For reports of up to a year, the lines'
    transaction ids are scanned first so that only headers in those id ranges are read.
    """
    predicate_builders = []
    if during:
        predicate_builders.append(
            partial(
                in_key_ranges,
                posting_periods(periods, during),
                "period_id",
                per="month",
            )
        )
        if history_of is not None:
            predicate_builders.append(
                partial(near_accounts, accounts.filter(history_of))
            )
        elif (
            sum((period.end - period.start).days for period in during)
            <= _SHORT_REPORT_MAX_DAYS
        ):
            lines = lines.filter(predicate_builders.pop()())
            transactions = transactions.filter(
                in_any_range(
                    "transaction_id", compute_key_ranges(lines, "transaction_id")
                )
            )
    match_headers = partial(having_match, lines, transactions, "transaction_id")
    matched, *range_predicates = run_concurrently(
        lines.sparkSession, match_headers, *predicate_builders
    )
    return _aggregate_activity(
        matched.filter(any_of(range_predicates)) if predicate_builders else matched,
        accounts,
        periods,
        by,
        during,
        history_of,
    )


def account_activity_from_store(
    lines: DataFrame,
    transactions: DataFrame,
    accounts: DataFrame,
    periods: DataFrame,
    posting_months: DataFrame,
    by: Sequence[str] = (),
    during: Sequence[Period] = (),
    history_of: Expr | None = None,
) -> DataFrame:
    """Compute ``account_activity`` from a store's tables, using a bucketed join between lines and headers.

    Only the ledger partitions for ``during`` are read. ``posting_months`` alone identifies the partitions that hold
    their headers, and dynamic partition pruning skips the rest.
    """
    if during and history_of is not None:
        lines = lines.filter(
            in_periods("month", during) | near_accounts(accounts.filter(history_of))
        )
    elif during:
        lines, selected_months = (
            df.filter(in_periods("month", during)) for df in (lines, posting_months)
        )
        header_months = broadcast_if_small(
            selected_months.selectExpr("header_month AS month")
        )
        transactions = transactions.join(header_months, "month", "left_semi")
    return _aggregate_activity(
        lines.join(transactions, "transaction_id", "left_semi"),
        accounts,
        periods,
        by,
        during,
        history_of,
    )


def _aggregate_activity(
    lines: DataFrame,
    accounts: DataFrame,
    periods: DataFrame,
    by: Sequence[str],
    during: Sequence[Period],
    history_of: Expr | None,
) -> DataFrame:
    """Aggregate lines on their integer keys before joining accounts, so high-volume accounts are reduced map-side."""
    return (
        lines.groupBy(*by, "account_id", "period_id")
        .agg(*line_aggregates())
        .join(broadcast_if_small(posting_periods(periods)), "period_id")
        .join(broadcast_if_small(accounts), "account_id")
        .filter(
            in_periods("period_start", during)
            | as_column("false" if history_of is None else history_of)
        )
    )


def gl_actuals(activity: DataFrame) -> DataFrame:
    """Sum amounts per account and posting period, debit positive. Accounts with the same labels share a row."""
    group_keys = (
        *ACCOUNT_LABELS,
        "period_name",
        "period_start",
        "code",
        "section",
        "line_item",
    )
    return activity.groupBy(*group_keys).agg(*alias_columns(amount=total("amount")))


def trial_balance(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the accounts with a nonzero net balance, debit positive."""
    return (
        activity.groupBy(*by, *ACCOUNT_LABELS)
        .agg(*alias_columns(balance=total("amount")))
        .filter("balance <> 0")
    )


def unmapped_accounts(activity: DataFrame) -> DataFrame:
    """Summarize the postings of accounts that are not mapped to any statement."""
    return (
        activity.filter("statement IS NULL")
        .groupBy("account_id", "account_number", "account_name")
        .agg(
            *alias_columns(
                line_count="sum(line_count)",
                month_count="count(DISTINCT month)",
                first_month="min(month)",
                last_month="max(month)",
                net_amount=total("debits - credits"),
                gross_amount=total("debits + credits"),
            )
        )
    )


def restate_with_overrides(activity: DataFrame, policy: AccountingPolicy) -> DataFrame:
    """Return monthly statement lines before and after applying the policy's overrides to its account ranges."""
    postings = activity.select("account_number", "account_name", "month", "amount")
    baseline = classify_accounts(postings, replace(policy, overrides=())).select(
        *postings.columns, F.struct("section", "line_item").alias("before")
    )
    unpivot_sql = """inline(array(
        struct(before.section, before.line_item, false AS restated), struct(section, line_item, true AS restated)))"""
    return (
        classify_accounts(baseline, policy)
        .selectExpr("month", "amount", unpivot_sql)
        .groupBy("section", "line_item", "month")
        .agg(
            *alias_columns(
                amount_before=total("amount", where="NOT restated"),
                amount_after=total("amount", where="restated"),
            )
        )
    )


def rule_usage(rules: DataFrame, accounts: DataFrame, activity: DataFrame) -> DataFrame:
    """Summarize the accounts and postings assigned to each mapping rule. Unmapped accounts appear under a null rule."""
    postings = sum_by_keys(
        ["account_id"], activity.select("account_id", "line_count", "amount")
    )
    accounts_with_rule = with_best_matching_rule(accounts, rules).join(
        postings, "account_id", "left"
    )
    usage = sum_by_keys(
        ["rule"],
        rules,
        accounts_with_rule.select(
            "rule", *alias_columns(account_count="1L"), "line_count", "amount"
        ),
    )
    status = """CASE WHEN rule IS NULL THEN 'unmapped' WHEN account_count = 0 THEN 'places_nothing'
                     WHEN line_count = 0 THEN 'no_postings' ELSE 'in_use' END"""
    return usage.select(
        "rule.*", "account_count", "line_count", "amount", *alias_columns(status=status)
    ).drop("tier")
