"""Parse manually maintained planning sheets, with one string column per month, into a typed budget."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import in_periods
from tallymill.functions.measures import total
from tallymill.functions.text import parse_money
from tallymill.periods import Period
from tallymill.sources.schemas import MONTH_COLUMNS

VALID_YEAR_RANGE = (1900, 2999)


def _has_valid_year() -> Column:
    return F.col("fiscal_year").between(*VALID_YEAR_RANGE)


def rejected_rows(sheets_df: DataFrame) -> DataFrame:
    """Return the raw sheet rows with a null or out-of-range fiscal year, with a rejection ``reason``."""
    return sheets_df.filter(~_has_valid_year().eqNullSafe(True)).withColumn(
        "reason", F.lit("unusable_fiscal_year")
    )


def monthly_budget(sheets_df: DataFrame, period: Period | None = None) -> DataFrame:
    """Aggregate the budget by account number, department and month, with debits positive.

    All rows are summed, including duplicates. Non-empty cells that cannot be parsed as numbers are excluded from
    the sum and counted in ``bad_cells`` for follow-up with the budget owner.
    """
    valid_df = sheets_df.filter(_has_valid_year())
    if period:
        valid_df = valid_df.filter(
            F.col("fiscal_year").between(period.start.year, period.last_month.year)
        )
    unpivoted_df = valid_df.select(
        "*", F.posexplode(F.array(*MONTH_COLUMNS)).alias("months_in", "cell")
    ).withColumns(
        {
            "month": F.expr("make_date(fiscal_year, months_in + 1, 1)"),
            "amount": parse_money("cell"),
        }
    )
    if period:
        unpivoted_df = unpivoted_df.filter(in_periods("month", [period]))
    return unpivoted_df.groupBy("account_number", "department_id", "month").agg(
        *alias_columns(
            account_name="min(account_name)",
            amount=total("amount"),
            bad_cells="count_if(amount IS NULL AND trim(cell) <> '')",
        )
    )
