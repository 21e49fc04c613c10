"""Monetary sums and ratios. Amounts stay decimal, so totals are exact regardless of summation order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import Expr, as_column
from tallymill.settings import Threshold

MONEY_TYPE = "decimal(38,2)"


def money(amount: Expr) -> Column:
    """Cast an amount to ``MONEY_TYPE``, the type of all monetary results, replacing null with 0."""
    return F.nvl(as_column(amount), F.lit(0)).cast(MONEY_TYPE)


def total(amount: Expr, where: Expr | None = None) -> Column:
    """Sum an amount, optionally only over rows matching ``where``; 0 if there are no non-null values."""
    amount = as_column(amount)
    return money(F.sum(amount if where is None else F.when(as_column(where), amount)))


def ratio(numerator: Expr, denominator: Expr) -> Column:
    """Divide in floating point; null when the denominator is 0."""
    return F.try_divide(as_column(numerator).cast("double"), as_column(denominator))


def ratio_or_zero(numerator: Expr, denominator: Expr) -> Column:
    return F.nvl(ratio(numerator, denominator), F.lit(0.0))


def relative_change(current: Expr, prior: Expr) -> Column:
    """Return the change as a fraction of the absolute prior value, so a smaller loss is a positive change."""
    prior = as_column(prior)
    return ratio(as_column(current) - prior, F.abs(prior))


def classify_trend(change: Expr, higher_is_better: Expr) -> Column:
    """Classify a change as ``improved``, ``declined`` or ``flat``; null when the change is null."""
    change = as_column(change)
    improved = (change > 0) == as_column(higher_is_better)
    return (
        F.when(change == 0, "flat")
        .when(improved, "improved")
        .when(~improved, "declined")
    )


def exceeds_threshold(variance: Expr, base: Expr, threshold: Threshold) -> Column:
    """Check whether a variance strictly exceeds both the absolute and the relative threshold.

    The comparison uses decimals, so a variance of exactly 10% does not exceed 10%.
    """
    abs_variance = F.abs(as_column(variance))
    return (abs_variance > threshold.amount) & (
        abs_variance > F.abs(as_column(base)) * threshold.share
    )
