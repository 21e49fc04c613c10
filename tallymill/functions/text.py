"""Strict parsers for string columns. Malformed values become null.

Spark's casts accept values that are invalid in the extracts (``NaN``, ``1d``, a bare year as a
timestamp), so each parser validates the format first.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import Expr, as_column

_NUMBER = r"[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?"
_DATE = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME = r"[T ]\d{2}:\d{2}:\d{2}(\.\d+)?"
_ZONE = r"(Z|[+-]\d{2}(:?\d{2})?)"


def _full_match(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A{pattern}\z")


def parse_money(text: Expr) -> Column:
    """Parse a decimal number with optional sign and exponent, rounding to cents (half away from zero)."""
    text = F.trim(as_column(text))
    # Rounding 1e-999999999 as a decimal would take minutes, so check the magnitude as a double first.
    magnitude = F.abs(text.try_cast("double"))
    amount = (
        F.when(magnitude < 0.001, "0")
        .when(magnitude < 1e17, text)
        .try_cast("decimal(18,2)")
    )
    return F.when(_full_match(text, _NUMBER), amount)


def parse_double(text: Expr) -> Column:
    """Parse a finite number with optional sign and exponent as a double."""
    text = F.trim(as_column(text))
    value = text.try_cast("double")
    return F.when(_full_match(text, _NUMBER) & (F.abs(value) < float("inf")), value)


def parse_digits(text: Expr, integer_type: str = "bigint") -> Column:
    """Parse an integer made up of ASCII digits only, such as an id or a headcount."""
    text = as_column(text)
    return F.when(_full_match(text, r"\d+"), text.try_cast(integer_type))


def parse_date(text: Expr) -> Column:
    """Parse a valid calendar date in ``yyyy-MM-dd`` format."""
    text = as_column(text)
    return F.when(_full_match(text, _DATE), text.try_cast("date"))


def parse_timestamp(text: Expr) -> Column:
    """Parse an ISO 8601 date or timestamp. Values without an offset are UTC, regardless of the session time zone."""
    text = F.trim(as_column(text))
    return (
        F.when(_full_match(text, _DATE + _TIME + _ZONE), text)
        .when(_full_match(text, _DATE + _TIME), F.concat(text, F.lit("Z")))
        .when(_full_match(text, _DATE), F.concat(text, F.lit("T00:00:00Z")))
        .try_cast("timestamp")
    )


def crm_flag(text: Expr) -> Column:
    """Parse a CRM boolean: true only for ``true`` (case-insensitive), and never null."""
    return _full_match(as_column(text), "(?i)true").eqNullSafe(True)


def erp_flag(text: Expr) -> Column:
    """Parse an ERP boolean, ``T`` or ``F``; anything else is null."""
    text = as_column(text)
    return F.when(text == "T", True).when(text == "F", False)


def contains_any(text: Expr, substrings: Sequence[str]) -> Column:
    """Check whether the text contains any of the literal substrings, ignoring case and word boundaries."""
    if not substrings:
        return F.lit(False)
    return as_column(text).rlike("(?iu)" + "|".join(map(re.escape, substrings)))


def folded(text: Expr) -> Column:
    """Trim and lowercase text to normalize user input for comparison."""
    return F.lower(F.trim(as_column(text)))
