"""Subscription customer segmentation: cohorts, retention by segment, average ARR and its distribution."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import month_index
from tallymill.functions.measures import ratio, total
from tallymill.operators.arr import movement_aggregates, period_movements
from tallymill.operators.series import fill_gaps, time_series_window
from tallymill.periods import Period

# Inclusive lower ARR bounds of the medium and large customer bands.
ARR_BANDS = (5_000, 25_000)


def cohort_retention(
    arr: DataFrame, through: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute customer and dollar retention by sign-up quarter and ``age``, in months since each customer's first paid month.

    Each retention curve ends at the age reached by the cohort's newest customer, so every point covers the
    whole cohort.
    """
    first_paid_month = F.min(F.expr("CASE WHEN arr > 0 THEN month END")).over(
        Window.partitionBy("customer_id")
    )
    cohort_keys = (*by, "cohort")
    # Shift each customer's history back to the start of its sign-up quarter, so the cohort shares one timeline.
    aligned_df = (
        arr.filter(F.col("month") <= through)
        .withColumn("start", first_paid_month)
        .filter("month >= start")
        .selectExpr(
            "*",
            "trunc(start, 'quarter') AS cohort",
            "month(start) - month(cohort) AS delay",
        )
        .groupBy(*cohort_keys, *alias_columns(month="add_months(month, -delay)"))
        .agg(
            *alias_columns(
                active_customers="count_if(arr > 0)",
                arr=total("arr"),
                delay="max(delay)",
            )
        )
        .withColumn("delay", F.max("delay").over(Window.partitionBy(*cohort_keys)))
    )
    cohort_window = time_series_window(cohort_keys)
    return (
        fill_gaps(
            aligned_df,
            cohort_keys,
            through=F.add_months(F.lit(through), F.expr("-delay")),
        )
        .select(
            *cohort_keys,
            *alias_columns(
                age=month_index("month") - month_index("cohort"),
                cohort_size=F.first("active_customers").over(cohort_window),
                starting_arr=F.first("arr").over(cohort_window),
            ),
            "active_customers",
            "arr",
        )
        .withColumns(
            {
                "customer_retention": ratio("active_customers", "cohort_size"),
                "dollar_retention": ratio("arr", "starting_arr"),
            }
        )
    )


def segment_retention(
    arr: DataFrame, segments: DataFrame, period: Period, by: Sequence[str]
) -> DataFrame:
    """Compute gross and net revenue retention per segment for customers who were paying at the start of the period."""
    aggregates = movement_aggregates()
    arr_aggregates = {
        name: aggregates[name]
        for name in ("beginning_arr", "expansion_arr", "contraction_arr", "churned_arr")
    }
    retained_arr = "beginning_arr - contraction_arr - churned_arr"
    return (
        period_movements(arr, [period])
        .filter("previous_arr > 0")
        .join(segments, "customer_id")
        .groupBy(*by)
        .agg(
            *alias_columns(
                customers="count(*)",
                churned_customers="count_if(movement = 'churn')",
                **arr_aggregates,
            )
        )
        .withColumns(
            {
                "grr": ratio(retained_arr, "beginning_arr"),
                "nrr": ratio(f"{retained_arr} + expansion_arr", "beginning_arr"),
            }
        )
    )


def arpu(
    arr: DataFrame,
    segments: DataFrame,
    first_invoices: DataFrame,
    month: date,
    bands: tuple[int, int] = ARR_BANDS,
) -> DataFrame:
    """Compute average ARR per paying customer for a month, overall and by industry, ARR band and sign-up quarter."""
    arr_col = F.col("arr")
    segment_exprs = {
        "all": F.lit("all"),
        "industry": F.col("industry"),
        "arr_band": F.when(arr_col < bands[0], "small")
        .when(arr_col < bands[1], "medium")
        .otherwise("large"),
        "cohort": F.expr("concat(year(signup_quarter), '-Q', quarter(signup_quarter))"),
    }
    segment_by_dimension = F.map_from_arrays(
        F.lit(list(segment_exprs)), F.array(*segment_exprs.values())
    )
    return (
        arr.filter((F.col("month") == month) & (arr_col > 0))
        .join(segments, "customer_id")
        .join(first_invoices, "customer_id")
        .select("arr", F.explode(segment_by_dimension).alias("dimension", "segment"))
        .groupBy("dimension", "segment")
        .agg(*alias_columns(active_customers="count(*)", ending_arr=total("arr")))
        .withColumn("arpu", ratio("ending_arr", "active_customers"))
    )
