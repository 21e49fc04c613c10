"""Tests for account mappings loaded from a rules table."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.csv
import pytest

from tallymill.operators.accounts import classify_accounts
from tallymill.operators.intervals import match_values_to_ranges
from tallymill.plans import ledger
from tallymill.policy import REVENUE, AccountOverride, AccountingPolicy
from tests.support import (
    NO_BROADCAST_CONF,
    collect_by_key,
    session_settings,
    max_shuffle_rows,
    values,
)

COLUMNS = ("priority", "account_number", "low", "high", "section", "line_item")


def save_rules(tmp_path, rules: list[tuple]) -> str:
    pyarrow.csv.write_csv(
        pa.table(dict(zip(COLUMNS, zip(*rules)))), tmp_path / "rules.csv"
    )
    return str(tmp_path / "rules.csv")


def test_first_match_by_priority_applies_among_100k_overlapping_rules(spark, tmp_path):
    rng = np.random.default_rng(1)
    lows = rng.integers(0, 9000, 100_000)
    highs = lows + rng.integers(0, 2 ** rng.integers(1, 10, 100_000))
    rules = [
        (n, None, low, high, REVENUE, f"Line {n}")
        for n, (low, high) in enumerate(zip(lows, highs))
    ]
    Random(1).shuffle(rules)
    accounts_df = spark.range(10_000).selectExpr(
        "string(id) AS account_number", "'no rule' AS account_name"
    )
    classified_df = classify_accounts(
        accounts_df,
        AccountingPolicy(ranges=(), rules_table=save_rules(tmp_path, rules)),
    )
    match_masks = ((lows <= code) & (code <= highs) for code in range(10_000))
    expected = {
        code: f"Line {mask.argmax()}" if mask.any() else "no rule"
        for code, mask in enumerate(match_masks)
    }
    assert collect_by_key(classified_df, "code", "line_item") == expected


def test_range_join_avoids_row_explosion_on_wide_nested_ranges(spark):
    ranges_df = spark.range(1000).selectExpr(
        "id AS rule", "int(-id * 1000) AS low", "int(id * 1000) AS high"
    )
    ranges_df = ranges_df.union(spark.sql(f"VALUES (1000L, {-(2**31)}, {2**31 - 1})"))
    codes = [-(2**31), 2**31 - 1, *range(-500_000, 500_000, 999)]
    with session_settings(spark, NO_BROADCAST_CONF):
        matches_df = match_values_to_ranges(
            spark.createDataFrame(pa.table({"code": [*codes, None]})),
            "code",
            ranges_df,
            "rule",
        )
        assert max_shuffle_rows(matches_df) < 40 * len(codes)
        assert collect_by_key(matches_df, "code", "rule") == {
            code: min(-(-abs(code) // 1000), 1000) for code in codes
        }


def test_exact_rules_override_ranges_and_review_reports_amount_per_rule(
    spark, company, tmp_path
):
    for account_number, amount in (
        ("4000", 1),
        ("4001", 20),
        ("4002", 300),
        ("4050", 4000),
    ):
        company.post("2026-04", "TEMP", account_number, amount)
    rules = [
        (1, None, 4000, 4009, REVENUE, "By range"),
        (2, None, 4002, 4002, REVENUE, "Shadowed"),
        (3, "4001", None, None, REVENUE, "By number"),
        (4, "4000", None, None, REVENUE, "Overridden"),
    ]
    policy = AccountingPolicy(
        rules_table=save_rules(tmp_path, rules),
        overrides=(AccountOverride("4000", REVENUE, "By policy"),),
    )
    expected_amounts = {
        "By policy": -1,
        "By number": -20,
        "By range": -300,
        "Subscription Revenue": -4000,
    }
    actuals_df = ledger.gl_actuals(spark, company.save(), policy=policy)
    assert collect_by_key(actuals_df, "line_item", "amount") == expected_amounts | {
        "Account TEMP": 4321
    }
    review_df = ledger.mapping_rule_review(spark, company.save(), policy=policy)
    assert collect_by_key(
        review_df.filter("amount <> 0"), "line_item", "amount"
    ) == expected_amounts | {None: 4321}
    assert {("Shadowed",), ("Overridden",)} < set(
        values(review_df.filter("status = 'places_nothing'"), "line_item")
    )


def test_rule_with_unknown_section_raises_value_error(spark, company, tmp_path):
    policy = AccountingPolicy(
        rules_table=save_rules(tmp_path, [(1, None, 1, 2, "Revenues", "Fees")])
    )
    with pytest.raises(ValueError, match="Revenues"):
        ledger.classify_accounts(spark, company.save(), policy=policy)
