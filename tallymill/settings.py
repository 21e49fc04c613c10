"""Run parameters and their defaults. No calculation uses the system clock, so reruns are deterministic."""

from __future__ import annotations

from datetime import date
from decimal import Decimal
from typing import NamedTuple

AS_OF = date(2026, 5, 5)
CLOSE_MONTH = "2026-04"
CLOSE_DAY = date(2026, 4, 30)
CLOSE_QUARTER = "2026-Q1"
QUOTA = Decimal(500_000)


class Threshold(NamedTuple):
    """A variance is flagged when it exceeds both an absolute amount and a fraction of its baseline."""

    amount: Decimal
    share: Decimal


# Variance thresholds for the monthly close.
MATERIALITY_THRESHOLD = Threshold(Decimal(5000), Decimal("0.10"))
SIGNIFICANCE_THRESHOLD = Threshold(Decimal(2500), Decimal("0.05"))


class Assumptions(NamedTuple):
    """A forecast scenario: annual revenue growth, gross margin and expenses as fractions of revenue, and tax rate."""

    scenario: str
    growth: float
    gross_margin_pct: float
    sm_pct: float
    rd_pct: float
    ga_pct: float
    tax_rate: float


# Default planning rates.
BASE_CASE = Assumptions(
    "base",
    growth=0.20,
    gross_margin_pct=0.70,
    sm_pct=0.40,
    rd_pct=0.20,
    ga_pct=0.15,
    tax_rate=0.25,
)
SCENARIOS = (
    BASE_CASE._replace(scenario="bear", growth=0.10, gross_margin_pct=0.65),
    BASE_CASE,
    BASE_CASE._replace(scenario="bull", growth=0.30, gross_margin_pct=0.80),
)
