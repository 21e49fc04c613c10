import json

import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallymill.periods import Period, shift_month
from tallymill.policy import STANDARD_POLICY, AccountOverride, AccountingPolicy
from tests.company import day


@pytest.mark.parametrize(
    ("text", "start", "end"),
    [
        ("TTM", "2025-05", "2026-05"),
        ("prior TTM", "2024-05", "2025-05"),
        ("2025-Q4", "2025-10", "2026-01"),
        ("prior 2026-Q1", "2025-10", "2026-01"),
        ("2025-12", "2025-12", "2026-01"),
        ("2025-01:2025-12", "2025-01", "2025-12"),
    ],
)
def test_parses_period_strings(text, start, end):
    assert Period.parse(text, as_of=day("2026-05-31")) == Period(
        text, day(start), day(end)
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "ttm",
        "2026",
        "2026-13",
        "2026-4",
        "2026-Q5",
        "2026-05:2026-04",
        "2026-04/..",
    ],
)
def test_malformed_periods_are_rejected(text):
    with pytest.raises(ValueError):
        Period.parse(text, as_of=day("2026-05"))


def test_statement_ranges_include_their_last_month():
    assert Period.between("2025-01", "2025-12").end == day("2026-01")
    assert Period.year_to_date("2026-04").start == day("2026-01")


@given(st.dates(day("1990-01"), day("2090-01")), st.integers(1, 60))
def test_preceding_period_is_adjacent_and_has_same_length(last_month, months):
    period = Period.ending(f"{last_month:%Y-%m}", months)
    assert period.preceding().end == period.start
    assert shift_month(period.preceding().start, 2 * months) == period.end


def test_policy_json_overrides_only_specified_fields():
    override = {"account_number": "9000", "section": "Equity", "line_item": "Suspense"}
    policy = AccountingPolicy.from_json(
        json.dumps(
            {
                "overrides": [override],
                "holidays": ["2026-05-01"],
                "recurring_codes": [4000, 4199],
            }
        )
    )
    assert policy == AccountingPolicy(
        overrides=(AccountOverride(**override),),
        holidays=(day("2026-05"),),
        recurring_codes=(4000, 4199),
    )
    assert policy.ranges == STANDARD_POLICY.ranges


def test_policy_rejects_unknown_statement_section():
    with pytest.raises(ValueError, match="Revnue"):
        AccountingPolicy(overrides=(AccountOverride("1", "Revnue", "Typo"),))
