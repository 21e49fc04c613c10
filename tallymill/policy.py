"""Accounting policy: account-to-line-item mappings and classification rules."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import date
from typing import NamedTuple

REVENUE = "Revenue"
COST_OF_REVENUE = "Cost of Revenue"
SALES_MARKETING = "Sales & Marketing"
RESEARCH = "Research & Development"
GENERAL_ADMIN = "General & Administrative"
OTHER_EXPENSE = "Other Income/Expense"
INCOME_TAX = "Income Tax"
CURRENT_ASSETS = "Current Assets"
FIXED_ASSETS = "Fixed Assets"
LONG_TERM_ASSETS = "Long-Term Assets"
CURRENT_LIABILITIES = "Current Liabilities"
LONG_TERM_LIABILITIES = "Long-Term Liabilities"
EQUITY = "Equity"
UNMAPPED = "Unmapped"

# Statement sections in display order.
PL_SECTIONS = (
    REVENUE,
    COST_OF_REVENUE,
    SALES_MARKETING,
    RESEARCH,
    GENERAL_ADMIN,
    OTHER_EXPENSE,
    INCOME_TAX,
)
ASSET_SECTIONS = (CURRENT_ASSETS, FIXED_ASSETS, LONG_TERM_ASSETS)
LIABILITY_SECTIONS = (CURRENT_LIABILITIES, LONG_TERM_LIABILITIES)
BS_SECTIONS = (*ASSET_SECTIONS, *LIABILITY_SECTIONS, EQUITY)

# Line items that some reports treat differently from the rest of their section.
CASH = "Cash & Equivalents"
INTANGIBLES = "Intangible Assets"
CURRENT_DEBT = "Current Debt"
DEFERRED_REVENUE = "Deferred Revenue"
INTEREST_INCOME = "Interest Income"
INTEREST_EXPENSE = "Interest Expense"


class AccountRange(NamedTuple):
    """Maps account codes from ``low`` to ``high`` (inclusive) to a statement line item."""

    low: int
    high: int
    section: str
    line_item: str


class AccountOverride(NamedTuple):
    """Maps an exact account number to a statement line item, regardless of the account's code."""

    account_number: str
    section: str
    line_item: str


# Standard chart of accounts: income statement code ranges, followed by balance sheet code ranges.
STANDARD_RANGES = (
    AccountRange(4000, 4099, REVENUE, "Subscription Revenue"),
    AccountRange(4100, 4199, REVENUE, "Professional Services"),
    AccountRange(4200, 4299, REVENUE, "Other Revenue"),
    AccountRange(5000, 5049, COST_OF_REVENUE, "Hosting & Infrastructure"),
    AccountRange(5050, 5099, COST_OF_REVENUE, "Support Personnel"),
    AccountRange(5100, 5199, COST_OF_REVENUE, "Other COGS"),
    AccountRange(6000, 6299, SALES_MARKETING, "S&M Expenses"),
    AccountRange(6300, 6599, RESEARCH, "R&D Expenses"),
    AccountRange(6600, 6999, GENERAL_ADMIN, "G&A Expenses"),
    AccountRange(7000, 7049, OTHER_EXPENSE, INTEREST_INCOME),
    AccountRange(7050, 7099, OTHER_EXPENSE, INTEREST_EXPENSE),
    AccountRange(7100, 7199, OTHER_EXPENSE, "Other"),
    AccountRange(8000, 8099, INCOME_TAX, "Tax Expense"),
    AccountRange(1000, 1099, CURRENT_ASSETS, CASH),
    AccountRange(1100, 1199, CURRENT_ASSETS, "Accounts Receivable"),
    AccountRange(1200, 1299, CURRENT_ASSETS, "Prepaid Expenses"),
    AccountRange(1300, 1499, CURRENT_ASSETS, "Other Current Assets"),
    AccountRange(1500, 1599, FIXED_ASSETS, "Property & Equipment"),
    AccountRange(1600, 1699, FIXED_ASSETS, "Accumulated Depreciation"),
    AccountRange(1700, 1799, LONG_TERM_ASSETS, INTANGIBLES),
    AccountRange(1800, 1899, LONG_TERM_ASSETS, "Other LT Assets"),
    AccountRange(2000, 2099, CURRENT_LIABILITIES, "Accounts Payable"),
    AccountRange(2100, 2199, CURRENT_LIABILITIES, "Accrued Liabilities"),
    AccountRange(2200, 2299, CURRENT_LIABILITIES, DEFERRED_REVENUE),
    AccountRange(2300, 2399, CURRENT_LIABILITIES, CURRENT_DEBT),
    AccountRange(2500, 2599, LONG_TERM_LIABILITIES, "Long-Term Debt"),
    AccountRange(2600, 2699, LONG_TERM_LIABILITIES, "Other LT Liabilities"),
    AccountRange(3000, 3049, EQUITY, "Common Stock"),
    AccountRange(3050, 3099, EQUITY, "APIC"),
    AccountRange(3100, 3149, EQUITY, "Retained Earnings"),
    AccountRange(3200, 3249, EQUITY, "Treasury Stock"),
)


@dataclass(frozen=True)
class AccountingPolicy:
    """A company's accounting conventions. The ``*_names`` fields are matched as case-insensitive substrings."""

    ranges: tuple[AccountRange, ...] = STANDARD_RANGES
    overrides: tuple[AccountOverride, ...] = ()
    # Path to a table of additional mapping rules, of any size; see ``operators.accounts.build_mapping_rules``.
    rules_table: str | None = None
    # Account name substrings that identify the non-cash expenses added back to EBITDA.
    depreciation_names: tuple[str, ...] = ("depr",)
    amortization_names: tuple[str, ...] = ("amort",)
    stock_compensation_names: tuple[str, ...] = ("stock comp", "sbc", "stock-based")
    recurring_codes: tuple[int, int] = (4000, 4099)
    cash_codes: tuple[int, int] = (1000, 1099)
    intercompany_names: tuple[str, ...] = (
        "intercompany",
        "inter-company",
        "group clearing",
    )
    sales_department_names: tuple[str, ...] = ("sales",)
    implementation_codes: tuple[int, int] = (5000, 6999)
    implementation_names: tuple[str, ...] = ("implementation",)
    lock_business_day: int = 3
    holidays: tuple[date, ...] = ()

    def __post_init__(self) -> None:
        unknown_sections = {
            rule.section for rule in (*self.ranges, *self.overrides)
        } - {*PL_SECTIONS, *BS_SECTIONS}
        if unknown_sections:
            raise ValueError(f"unknown statement sections: {sorted(unknown_sections)}")

    @classmethod
    def from_json(cls, text: str) -> AccountingPolicy:
        """Parse a policy from a JSON object. Omitted fields keep their defaults."""
        item_parsers = {
            "ranges": lambda item: AccountRange(**item),
            "overrides": lambda item: AccountOverride(**item),
            "holidays": date.fromisoformat,
        }
        fields = json.loads(text)
        for name, value in fields.items():
            if isinstance(value, list):
                fields[name] = tuple(
                    map(item_parsers[name], value) if name in item_parsers else value
                )
        return cls(**fields)


STANDARD_POLICY = AccountingPolicy()
