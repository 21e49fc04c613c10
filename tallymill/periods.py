"""Reporting periods: ranges of whole months with an inclusive start and an exclusive end."""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import date


def first_day(month: str) -> date:
    """Parse a ``YYYY-MM`` string and return the first day of that month."""
    if not re.fullmatch(r"[0-9]{4}-(0[1-9]|1[0-2])", month):
        raise ValueError(f"expected a month as YYYY-MM, got {month!r}")
    return date.fromisoformat(f"{month}-01")


def shift_month(day: date, months: int) -> date:
    """Shift ``day`` by ``months`` months and return the first day of the resulting month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, 1)


@dataclass(frozen=True)
class Period:
    """The months in ``[start, end)``, with a display label for reports."""

    label: str
    start: date
    end: date

    def __post_init__(self) -> None:
        if self.end < self.start:
            raise ValueError(f"period {self.label!r} ends before it starts")

    @classmethod
    def parse(cls, text: str, as_of: date) -> Period:
        """Resolve ``TTM``, ``2026-Q1``, ``2026-04`` or ``2025-01:2025-12``, or ``prior`` and one of these.

        The trailing twelve months leave out the month of ``as_of``, which is still running.
        A range leaves out its second month.
        """
        if text.startswith("prior "):
            return cls.parse(text.removeprefix("prior "), as_of).preceding()
        if text == "TTM":
            return cls(text, shift_month(as_of, -12), shift_month(as_of, 0))
        if "Q" in text:
            return cls.quarter(text)
        start, colon, end = text.partition(":")
        return cls(text, first_day(start), first_day(end)) if colon else cls.month(text)

    @classmethod
    def quarter(cls, quarter: str) -> Period:
        match = re.fullmatch(r"([0-9]{4})-Q([1-4])", quarter)
        if not match:
            raise ValueError(f"expected a quarter as YYYY-Qn, got {quarter!r}")
        last_month = date(int(match[1]), 3 * int(match[2]), 1)
        return cls(quarter, shift_month(last_month, -2), shift_month(last_month, 1))

    @classmethod
    def month(cls, month: str) -> Period:
        return cls.ending(month, months=1)

    @classmethod
    def ending(cls, last: str, months: int) -> Period:
        """Return a period of ``months`` months, up to and including ``last``."""
        end = shift_month(first_day(last), 1)
        return cls(
            last if months == 1 else f"{months} months to {last}",
            shift_month(end, -months),
            end,
        )

    @classmethod
    def between(cls, first: str, last: str) -> Period:
        """Return the period from ``first`` through ``last``, inclusive."""
        return cls(
            f"{first} to {last}", first_day(first), shift_month(first_day(last), 1)
        )

    @classmethod
    def year_to_date(cls, last: str) -> Period:
        return cls.ending(last, first_day(last).month)

    @classmethod
    def year_of(cls, month: str) -> Period:
        year = first_day(month).year
        return cls(str(year), date(year, 1, 1), date(year + 1, 1, 1))

    @property
    def opening_month(self) -> date:
        """The month before the period; its closing values are the period's opening values."""
        return shift_month(self.start, -1)

    @property
    def last_month(self) -> date:
        return shift_month(self.end, -1)

    def preceding(self) -> Period:
        """Return the period of the same length that ends where this one starts."""
        months = (
            (self.end.year - self.start.year) * 12 + self.end.month - self.start.month
        )
        return Period(
            f"prior {self.label}", shift_month(self.start, -months), self.start
        )

    def edges(self) -> tuple[Period, Period]:
        """Return the opening and last months, the only ones a point-to-point comparison needs to read."""
        return Period("opening", self.opening_month, self.start), Period(
            "closing", self.last_month, self.end
        )
