"""Straight-line schedules for prepaid expenses and fixed assets, and their reconciliation with booked entries."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import literal_struct_array, alias_columns
from tallymill.functions.measures import MONEY_TYPE, money
from tallymill.operators.series import sum_by_keys, fill_gaps, time_series_window

ADDITION_KEYS = ("kind", "transaction_id", "line_no")
SERIES_KEYS = ("subsidiary_id", "kind")


class AssetKind(NamedTuple):
    """An asset category: debits in ``cost_codes`` amortize over ``life`` months, booked as credits in ``booked_codes``."""

    kind: str
    cost_codes: tuple[int, int]
    booked_codes: tuple[int, int]
    life: int


# Prepaid expenses, and equipment with its accumulated depreciation, in the standard chart of accounts.
STANDARD_KINDS = (
    AssetKind("prepaid", cost_codes=(1200, 1299), booked_codes=(1200, 1299), life=12),
    AssetKind(
        "fixed_asset", cost_codes=(1500, 1599), booked_codes=(1600, 1699), life=36
    ),
)


def asset_accounts(accounts: DataFrame, kinds: Sequence[AssetKind]) -> DataFrame:
    """Return one row per classified account and matching asset kind, with ``holds_cost`` and ``holds_entries`` flags."""
    if any(kind.life < 1 for kind in kinds) or len({kind.kind for kind in kinds}) < len(
        kinds
    ):
        raise ValueError(
            "each kind of asset needs its own name and a life of at least a month"
        )
    kinds_array = literal_struct_array(
        kinds, kind="string", cost="array<int>", booked="array<int>", life="int"
    )
    role_flags = alias_columns(
        holds_cost="code BETWEEN cost[0] AND cost[1]",
        holds_entries="code BETWEEN booked[0] AND booked[1]",
    )
    account_kinds = accounts.select("account_id", "code", F.inline(kinds_array)).select(
        "account_id", "code", "kind", "life", *role_flags
    )
    return account_kinds.filter("holds_cost OR holds_entries")


def additions(lines: DataFrame) -> DataFrame:
    return lines.filter("holds_cost AND amount > 0")


def schedule(lines: DataFrame) -> DataFrame:
    """Compute the monthly ``charge`` and ``remaining`` balance over each addition's life, starting the month after it is added.

    The running total, not each charge, is rounded half up to cents, so the charges sum exactly to the amount.
    """

    def cumulative_charge_sql(elapsed_months: str) -> str:
        numerator = (
            f"(CAST(amount * 100 AS decimal(20, 0)) * 2 * ({elapsed_months}) + life)"
        )
        return f"CAST(({numerator} - {numerator} % (2 * life)) / (200 * life) AS decimal(20, 2))"

    addition_months = additions(lines).withColumn(
        "month_no", F.explode(F.sequence(F.lit(1), "life"))
    )
    return addition_months.select(
        "subsidiary_id",
        *ADDITION_KEYS,
        "account_id",
        "amount",
        "month_no",
        *alias_columns(
            month="add_months(month, month_no)",
            charge=f"CAST({cumulative_charge_sql('month_no')} - {cumulative_charge_sql('month_no - 1')} AS {MONEY_TYPE})",
            remaining=f"CAST(amount - {cumulative_charge_sql('month_no')} AS {MONEY_TYPE})",
        ),
    )


def compare_scheduled_to_booked(
    lines: DataFrame, charges: DataFrame, through: date
) -> DataFrame:
    """Return additions, scheduled and booked charges, and the balance per subsidiary, kind and month up to ``through``."""
    keys = (*SERIES_KEYS, "month")
    monthly_totals = sum_by_keys(
        keys,
        additions(lines).select(*keys, *alias_columns(additions="amount")),
        charges.filter(F.col("month") <= through).select(
            *keys, *alias_columns(scheduled="charge")
        ),
        lines.filter("holds_entries AND amount < 0").select(
            *keys, *alias_columns(booked="-amount")
        ),
    )
    remaining = F.sum(F.expr("additions - scheduled")).over(
        time_series_window(SERIES_KEYS)
    )
    return fill_gaps(monthly_totals, SERIES_KEYS, through).withColumns(
        {"difference": money("scheduled - booked"), "remaining": money(remaining)}
    )
