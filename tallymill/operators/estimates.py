"""Approximate aggregations using mergeable sketches, which shuffle a fixed-size sketch instead of the input rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import month_index
from tallymill.operators.billing import filter_invoices
from tallymill.operators.series import time_series_window

# 2^14 nominal entries give a standard error of about 0.8%.
_SKETCH_LG_NOM_ENTRIES = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 5_000
PERCENTILES = (25, 50, 75, 90, 99)


def estimate_distinct_records(records: DataFrame) -> DataFrame:
    """Return the fetched record count and approximate distinct count per object type.

    A theta sketch keeps the smallest hashes, so the estimate is unaffected by row order or duplicates.
    """
    return records.groupBy("object_type").agg(
        *alias_columns(
            fetched_records="count(*)",
            approx_distinct_records=F.theta_sketch_estimate(
                F.theta_sketch_agg("id", _SKETCH_LG_NOM_ENTRIES)
            ),
        )
    )


def estimate_billed_customers(
    transactions: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate the number of distinct invoiced customers per month and over the trailing twelve months (TTM).

    The TTM count merges the monthly HyperLogLog sketches, so invoices are scanned once rather than twelve times.
    """
    ttm_window = time_series_window(by, month_index("month")).rangeBetween(-11, 0)
    return (
        filter_invoices(transactions)
        .filter("customer_id IS NOT NULL")
        .groupBy(*by, "month")
        .agg(
            *alias_columns(
                invoice_count="count(*)",
                sketch=F.hll_sketch_agg("customer_id", _SKETCH_LG_NOM_ENTRIES),
            )
        )
        .withColumns(
            {
                "month_customers": F.hll_sketch_estimate("sketch"),
                "ttm_customers": F.hll_sketch_estimate(
                    F.hll_union_agg("sketch").over(ttm_window)
                ),
            }
        )
        .drop("sketch")
    )


def estimate_arr_quantiles(
    arr: DataFrame, percentiles: Sequence[int] = PERCENTILES, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate monthly ARR percentiles across paying customers. Results are actual ARR values, not interpolated."""
    estimates = F.percentile_approx(
        "arr", [percent / 100 for percent in percentiles], _QUANTILE_ACCURACY
    )
    columns = alias_columns(
        **{
            f"p{percent}_arr": f"estimates[{index}]"
            for index, percent in enumerate(percentiles)
        }
    )
    return (
        arr.filter("arr > 0")
        .groupBy(*by, "month")
        .agg(
            *alias_columns(
                active_customers="count(*)", estimates=estimates, max_arr="max(arr)"
            )
        )
        .select(*by, "month", "active_customers", *columns, "max_arr")
    )
