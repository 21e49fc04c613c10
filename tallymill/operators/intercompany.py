"""Reconciliation of intercompany balances between the subsidiaries of a group.

Ledger lines do not identify the counterparty, so it is inferred. ``basis`` records the first rule that applies:

- ``account``: the account is dedicated to transactions with one subsidiary.
- ``transaction``: the header and intercompany lines of the line's transaction reference exactly one other subsidiary.
- ``mirror``: one other subsidiary has the only offsetting entry of that amount among that month's documents.
- ``parent``: nothing identifies the counterparty, so it defaults to the parent company, which handles clearing.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import first_match, literal_struct_array, alias_columns
from tallymill.functions.measures import money
from tallymill.functions.text import contains_any
from tallymill.operators.series import sum_by_keys
from tallymill.policy import AccountingPolicy
from tallymill.runtime.sizing import broadcast_if_small

PAIR_KEYS = ("subsidiary_id", "counterparty_id")


def intercompany_accounts(
    accounts: DataFrame, policy: AccountingPolicy, partners: Mapping[str, int]
) -> DataFrame:
    """Return non-P&L accounts matching the policy's intercompany names, plus accounts whose number is in ``partners``."""
    partner_lookup = literal_struct_array(
        partners.items(), number="string", partner_id="bigint"
    )
    partner_id = first_match(
        partner_lookup, lambda entry: entry["number"] == F.col("account_number")
    )["partner_id"]
    matches_policy = contains_any("account_name", policy.intercompany_names) & F.expr(
        "statement IS DISTINCT FROM 'PL'"
    )
    return accounts.filter(matches_policy | partner_id.isNotNull()).select(
        "account_id", "code", *alias_columns(partner_id=partner_id)
    )


def with_counterparty(lines: DataFrame, units: DataFrame) -> DataFrame:
    """Add ``counterparty_id`` and ``basis`` to posted lines that already have ``partner_id`` and header fields."""
    parties = lines.select(
        "transaction_id",
        F.explode(F.array("subsidiary_id", "header_subsidiary_id")).alias("party"),
    )
    two_party_transactions = (
        parties.groupBy("transaction_id")
        .agg(
            *alias_columns(
                in_transaction="array(min(party), max(party))",
                n_parties="count(DISTINCT party)",
            )
        )
        .filter("n_parties = 2")
    )
    explicit_counterparty = F.coalesce(
        _counterparty_candidate("account", F.col("partner_id")),
        _counterparty_candidate("transaction", _other_subsidiary("in_transaction")),
    )
    mirror_key = F.when(
        F.isnull("stated"),
        F.expr("struct(abs(amount) AS size, trunc(tran_date, 'month') AS dated)"),
    )
    keyed_lines = (
        lines.join(two_party_transactions, "transaction_id", "left")
        .withColumn("stated", explicit_counterparty)
        .withColumn("entry", mirror_key)
    )
    mirror_pairs = (
        keyed_lines.groupBy("entry")
        .agg(
            *alias_columns(
                in_mirror="array(min(subsidiary_id), max(subsidiary_id))",
                fit="count(*) = 2 AND sum(amount) = 0",
            )
        )
        .filter("fit")
    )
    parents = broadcast_if_small(
        _filter_subsidiaries(units).select(
            "parent_id", *alias_columns(subsidiary_id="unit_id")
        )
    )
    counterparty = F.coalesce(
        "stated",
        _counterparty_candidate("mirror", _other_subsidiary("in_mirror")),
        _counterparty_candidate("parent", F.col("parent_id")),
    )
    return (
        keyed_lines.join(mirror_pairs, "entry", "left")
        .join(parents, "subsidiary_id", "left")
        .withColumn("found", counterparty)
        .select(
            "transaction_id",
            "line_no",
            "account_id",
            "tran_date",
            "month",
            "amount",
            "subsidiary_id",
            "found.*",
        )
    )


def reconcile_balances(lines: DataFrame, units: DataFrame, end: date) -> DataFrame:
    """Compare each subsidiary's balance per counterparty before ``end`` (debit positive) with the reciprocal balance.

    The two should net to 0, and their sum is the ``difference``. The status is ``timing`` if entries dated before
    ``end`` but ``posted_later`` clear it. ``assumed`` is the amount attributed to the parent by default.
    """
    is_before_end = F.col("month") < end
    posted_amount = F.when(is_before_end, F.col("amount"))
    late_amount = F.when(~is_before_end, F.col("amount"))
    own_measures = alias_columns(
        balance=posted_amount,
        line_count=is_before_end.cast("long"),
        assumed=F.when(F.col("basis") == "parent", posted_amount),
    )
    counterparty_measures = alias_columns(
        counterparty_balance=posted_amount,
        counterparty_lines=is_before_end.cast("long"),
    )
    swapped_keys = alias_columns(
        subsidiary_id="counterparty_id", counterparty_id="subsidiary_id"
    )
    balances = sum_by_keys(
        PAIR_KEYS,
        lines.select(
            *PAIR_KEYS, *own_measures, *alias_columns(posted_later=late_amount)
        ),
        lines.filter("counterparty_id IS NOT NULL").select(
            *swapped_keys,
            *counterparty_measures,
            *alias_columns(posted_later=late_amount),
        ),
    )
    for side in ("subsidiary", "counterparty"):
        names = (
            _filter_subsidiaries(units)
            .select("unit_id", "unit_name")
            .toDF(f"{side}_id", f"{side}_name")
        )
        balances = balances.join(broadcast_if_small(names), f"{side}_id", "left")
    status = """CASE WHEN counterparty_id IS NULL THEN 'no_counterparty' WHEN difference = 0 THEN 'agreed'
                     WHEN difference + posted_later = 0 THEN 'timing'
                     WHEN least(line_count, counterparty_lines) = 0 THEN 'one_sided' ELSE 'differs' END"""
    return balances.select(
        *PAIR_KEYS,
        *"subsidiary_name counterparty_name line_count balance assumed counterparty_balance posted_later".split(),
        *alias_columns(
            difference=money("balance + counterparty_balance"), status=status
        ),
    )


def _filter_subsidiaries(units: DataFrame) -> DataFrame:
    return units.filter("kind = 'subsidiary'")


def _other_subsidiary(pair_col: str) -> Column:
    return F.expr(f"IF({pair_col}[0] = subsidiary_id, {pair_col}[1], {pair_col}[0])")


def _counterparty_candidate(basis: str, candidate_id: Column) -> Column:
    return F.when(
        candidate_id != F.col("subsidiary_id"),
        F.struct(alias_columns(counterparty_id=candidate_id, basis=F.lit(basis))),
    )
