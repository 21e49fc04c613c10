"""Reshaping aggregates: combining totals, filling time series gaps, labelling periods and unpivoting."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tallymill.functions.columns import literal_struct_array, alias_columns, quoted
from tallymill.functions.dates import month_index, in_periods
from tallymill.functions.measures import MONEY_TYPE
from tallymill.periods import Period


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def sum_by_keys(keys: Sequence[str], *dfs: DataFrame) -> DataFrame:
    """Sum all non-key columns of the DataFrames by key, using 0 where a DataFrame has no row for a key.

    Equivalent to a null-safe full outer join of the totals, but in a single shuffle.
    With no keys, the result has exactly one row.
    """
    combined_df = union_all(*dfs)
    aggregates = []
    for field in combined_df.schema:
        if field.name not in keys:
            name = quoted(field.name)
            sum_sql = f"nvl(sum({name}), 0)"
            typed_sum_sql = (
                f"CAST({sum_sql} AS {MONEY_TYPE})"
                if isinstance(field.dataType, DecimalType)
                else sum_sql
            )
            aggregates.append(F.expr(f"{typed_sum_sql} AS {name}"))
    return combined_df.groupBy(*keys).agg(*aggregates)


def time_series_window(by: Sequence[str], axis: str | Column = "month") -> WindowSpec:
    """Return a window partitioned by ``by`` and ordered by ``axis``.

    Use it on data with one row per series and month or quarter, so that partition sizes stay bounded.
    """
    return Window.partitionBy(*by).orderBy(axis)


def fill_gaps(
    df: DataFrame,
    by: Sequence[str],
    through: date | Column,
    axis: str = "month",
    step: int = 1,
) -> DataFrame:
    """Fill gaps so each series has a row every ``step`` months, from its first row up to and including ``through``.

    The input must have one row per series and month. Measure columns are 0 in the added rows, and rows after
    ``through`` are dropped. Each row is exploded into the missing months that follow it, avoiding a calendar join.
    """
    end_date = F.lit(through)
    current_index = month_index(axis)
    gap_end_index = F.coalesce(
        F.lead(current_index).over(time_series_window(by, axis)) - 1,
        month_index(end_date),
    )
    measures = [quoted(name) for name in df.columns if name not in (*by, axis)]
    return (
        df.filter(F.col(axis) <= end_date)
        .withColumn("months_to_next", gap_end_index - current_index)
        .selectExpr("*", f"explode(sequence(0, months_to_next, {step})) AS months_on")
        .selectExpr(
            *map(quoted, by),
            f"add_months({axis}, months_on) AS {axis}",
            *(f"IF(months_on = 0, {name}, 0) AS {name}" for name in measures),
        )
    )


def explode_periods(periods: Sequence[Period]) -> Column:
    """Return a generator column that emits ``period``, ``period_start`` and ``period_end`` for each distinct period."""
    rows = [
        (period.label, period.start, period.end) for period in dict.fromkeys(periods)
    ]
    return F.inline(
        literal_struct_array(
            rows, period="string", period_start="date", period_end="date"
        )
    )


def label_periods(df: DataFrame, date_col: str, periods: Sequence[Period]) -> DataFrame:
    """Return each row once for every period that contains its ``date_col``. Periods may overlap."""
    exploded_df = df.filter(in_periods(date_col, periods)).select(
        "*", explode_periods(periods)
    )
    return exploded_df.filter(
        f"{quoted(date_col)} >= period_start AND {quoted(date_col)} < period_end"
    )


def unpivot_metrics(
    df: DataFrame, metrics: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``metric`` and ``value``."""
    numeric_df = df.select(
        *keep, *alias_columns(**{name: f"CAST({name} AS double)" for name in metrics})
    )
    return numeric_df.unpivot(list(keep), list(metrics), "metric", "value")


def unpivot_lines(lines: Sequence[str], **patterns: str) -> Column:
    """Return a generator column that emits one row per ``line``, with one value column per pattern.

    Each pattern is formatted with the line name to get the source column.
    """
    rows = {
        line: {name: pattern.format(line) for name, pattern in patterns.items()}
        for line in lines
    }
    return F.inline(
        F.array(
            *(
                F.struct(alias_columns(line=F.lit(line), **row))
                for line, row in rows.items()
            )
        )
    )
