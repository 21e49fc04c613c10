"""Date arithmetic. Timestamps are interpreted in UTC, so results do not depend on the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import UTC, date, datetime, time, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallymill.functions.columns import Expr, as_column
from tallymill.periods import Period

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_MICROS_PER_DAY = 86_400_000_000
_REFERENCE_MONDAY = date(1970, 1, 5)


def epoch_micros(value: date | datetime) -> int:
    """Return microseconds since the Unix epoch. Dates are treated as midnight and naive datetimes as UTC."""
    if not isinstance(value, datetime):
        value = datetime.combine(value, time())
    return (value.replace(tzinfo=value.tzinfo or UTC) - _EPOCH) // timedelta(
        microseconds=1
    )


def timestamp_literal(value: date | datetime) -> Column:
    return F.timestamp_micros(F.lit(epoch_micros(value)))


def _micros_to_days(micros: Column) -> Column:
    return ((micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / _MICROS_PER_DAY).cast(
        "int"
    )


def elapsed_days(start: Expr, end: Expr) -> Column:
    """Return the number of elapsed 24-hour days, floored: +2 hours gives 0 and -2 hours gives -1."""
    return _micros_to_days(
        F.unix_micros(as_column(end)) - F.unix_micros(as_column(start))
    )


def utc_date(timestamp: Expr) -> Column:
    return F.date_from_unix_date(_micros_to_days(F.unix_micros(as_column(timestamp))))


def month_start(day: Expr) -> Column:
    return F.trunc(as_column(day), "month")


def quarter_start(day: Expr) -> Column:
    return F.trunc(as_column(day), "quarter")


def month_index(day: Expr) -> Column:
    """Map consecutive months to consecutive integers, for month differences and window range frames."""
    day = as_column(day)
    return F.year(day) * 12 + F.month(day)


def in_periods(day: Expr, periods: Sequence[Period]) -> Column:
    """Check whether a date falls in any of the periods; always true if there are none.

    On a stored column these are simple range predicates, which are pushed down to the scan.
    """
    day = as_column(day)
    conditions = [(day >= period.start) & (day < period.end) for period in periods]
    return reduce(or_, conditions) if conditions else F.lit(True)


def add_business_days(
    day: Expr, days: Column | int, holidays: Sequence[date] = ()
) -> Column:
    """Add business days, counting from the last business day on or before ``day``.

    Business days are indexed consecutively, so the offset is an integer addition and needs no calendar table.
    """
    days_since_reference = F.datediff(as_column(day), F.lit(_REFERENCE_MONDAY))
    start_index = F.floor(days_since_reference / 7) * 5 + F.least(
        F.pmod(days_since_reference, F.lit(7)), F.lit(4)
    )
    end_index = _add_days_skipping_holidays(start_index, days, holidays)
    return F.date_add(
        F.lit(_REFERENCE_MONDAY),
        (F.floor(end_index / 5) * 7 + F.pmod(end_index, F.lit(5))).cast("int"),
    )


def _add_days_skipping_holidays(
    weekday_index: Column, days: Column | int, holidays: Sequence[date]
) -> Column:
    """Convert a weekday index to a business-day index that excludes holidays, add ``days``, and convert back."""
    holiday_indices = sorted(
        {
            (day - _REFERENCE_MONDAY).days // 7 * 5 + day.weekday()
            for day in holidays
            if day.weekday() < 5
        }
    )
    if not holiday_indices:
        return weekday_index + days
    business_index = (
        weekday_index
        - F.size(
            F.filter(F.lit(holiday_indices), lambda holiday: holiday <= weekday_index)
        )
        + days
    )
    return business_index + F.size(
        F.filter(
            F.lit(holiday_indices), lambda holiday, i: holiday - i <= business_index
        )
    )
