"""Compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

from pytest import approx

from tallymill.operators import estimates
from tallymill.periods import shift_month
from tallymill.plans.discovery import approx_crm_counts
from tests.odd_company import EdgeCaseCompanyBuilder
from tests.support import collect_by_key, records, run_reference_sql


def approx_estimate(exact: int):
    return approx(exact, abs=max(2, 0.05 * exact))


def test_estimates_record_counts_from_edge_case_pages(spark, company):
    EdgeCaseCompanyBuilder(company, seed=3).fill()
    data_dir = company.save()
    ids_by_type = defaultdict(list)
    for record in run_reference_sql("crm_records", data_dir).to_pylist():
        ids_by_type[record["object_type"]].append(record["id"])
    counts = collect_by_key(
        approx_crm_counts(spark, data_dir),
        "object_type",
        "fetched_records approx_distinct_records",
    )
    assert counts == {
        object_type: (len(ids), approx_estimate(len(set(ids))))
        for object_type, ids in ids_by_type.items()
    }


def test_high_cardinality_estimate_is_unaffected_by_duplicates_and_row_order(spark):
    unique_df = spark.range(300_000).selectExpr(
        "'deals' AS object_type", "string(id) AS id"
    )
    variants = (
        unique_df.coalesce(1),
        unique_df.union(unique_df.filter("id LIKE '%7'")).repartition(5),
    )
    first, second = (
        records(estimates.estimate_distinct_records(df))[0]["approx_distinct_records"]
        for df in variants
    )
    assert first == second == approx_estimate(300_000)


def test_ttm_counts_distinct_customers_over_twelve_calendar_months(spark):
    invoices_df = spark.range(200_000).selectExpr(
        "'CustInvc' AS tran_type",
        "add_months(DATE '2024-01-15', element_at(array(0, 1, 11, 12, 13, 30), int(id % 6) + 1)) AS tran_date",
        "nullif(pmod(hash(id), 40000) + 9000 * (id % 6), 17) AS customer_id",
    )
    customers_by_month = defaultdict(list)
    for row in records(invoices_df.dropna()):
        customers_by_month[shift_month(row["tran_date"], 0)].append(row["customer_id"])
    ttm_customers = {
        month: set().union(
            *(customers_by_month.get(shift_month(month, -lag), ()) for lag in range(12))
        )
        for month in customers_by_month
    }
    assert collect_by_key(
        estimates.estimate_billed_customers(invoices_df),
        "month",
        "invoice_count month_customers ttm_customers",
    ) == {
        month: (
            len(customers),
            approx_estimate(len(set(customers))),
            approx_estimate(len(ttm_customers[month])),
        )
        for month, customers in customers_by_month.items()
    }


def test_quantiles_are_observed_values_within_rank_tolerance(spark):
    arr_df = spark.range(120_000).selectExpr(
        "IF(id < 9, DATE '2026-01-01', DATE '2026-02-01') AS month",
        "CAST(exp(pmod(hash(id), 5000) / 250) - 2 AS decimal(38, 2)) AS arr",
    )
    active_customers = records(arr_df.filter("arr > 0"))
    for row in records(estimates.estimate_arr_quantiles(arr_df)):
        sorted_arr = sorted(
            customer["arr"]
            for customer in active_customers
            if customer["month"] == row["month"]
        )
        assert (row["active_customers"], row["max_arr"]) == (
            len(sorted_arr),
            sorted_arr[-1],
        )
        for percentile in estimates.PERCENTILES:
            min_rank = bisect_left(sorted_arr, row[f"p{percentile}_arr"]) + 1
            max_rank = bisect_right(sorted_arr, row[f"p{percentile}_arr"])
            tolerance = 0.005 * len(sorted_arr) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= percentile / 100 * len(sorted_arr)
                <= max_rank + tolerance
            )
