import pytest
from pytest import approx

from tallymill.jobs.reports import saas_metrics_job
from tallymill.operators.efficiency import efficiency_bands
from tallymill.plans import subscriptions
from tallymill.policy import AccountingPolicy
from tests.company import day
from tests.support import collect_by_key, one, pick, values

ARR_MOVEMENT_COLUMNS = (
    "beginning_arr new_arr expansion_arr contraction_arr churned_arr ending_arr"
)


def bill_monthly(company, months: str, **revenue_by_customer) -> None:
    for customer, amounts in revenue_by_customer.items():
        for month, amount in zip(months.split(), amounts, strict=True):
            if amount is not None:
                company.invoice(customer, month, amount)


@pytest.fixture
def one_quarter(spark, company) -> str:
    bill_monthly(
        company,
        "2026-01 2026-02 2026-03",
        A=(100, 150, 150),
        B=(200, 130, None),
        C=(40, None, 60),
        D=(None, 80, 100),
    )
    company.bill("Sales", "2026-02", 1000)
    company.bill("Marketing", "2026-02", 777)
    return company.save()


def test_arr_waterfall_for_one_quarter(spark, one_quarter):
    assert collect_by_key(
        subscriptions.arr_waterfall(spark, one_quarter), "month", ARR_MOVEMENT_COLUMNS
    ) == {
        day("2026-01"): (0, 4080, 0, 0, 0, 4080),
        day("2026-02"): (4080, 960, 600, 840, 480, 4320),
        day("2026-03"): (4320, 720, 240, 0, 1560, 3720),
        None: (0, 5760, 840, 840, 2040, 3720),
    }


def test_saas_metrics_for_one_quarter(spark, one_quarter):
    summary = one(saas_metrics_job(spark, one_quarter, period="2026-Q1"))
    assert pick(summary, "ending_arr mrr spend") == (3720, 310, 1000)
    assert pick(summary, "grr nrr magic_number ltv payback_months") == approx(
        (0.294118, 0.5, 3.719, 1.604167, 4.608295), abs=1e-6
    )


def test_single_month_period_has_full_retention(spark, one_quarter):
    assert pick(
        one(saas_metrics_job(spark, one_quarter, period="2026-03")),
        "grr nrr magic_number",
    ) == (1, 1, 0)


def test_arr_bridge_distinguishes_reactivated_from_new_customers(spark, one_quarter):
    bridge = collect_by_key(
        subscriptions.arr_bridge(spark, one_quarter, month="2026-05"),
        "month",
        "new_arr reactivated_arr churned_arr ending_arr",
    )
    assert bridge[day("2026-03")] == (0, 720, 1560, 3720)
    assert bridge[day("2026-04")] == (0, 0, 3720, 0)
    assert bridge[day("2026-05")] == (0, 0, 0, 0)


def test_month_without_billing_is_skipped_by_arr_movements_but_not_by_arr_bridge(
    spark, company
):
    bill_monthly(company, "2026-01 2026-03", A=(10, 10))
    data_dir = company.save()
    assert collect_by_key(
        subscriptions.arr_movements(spark, data_dir), "month", "movement"
    ) == {
        day("2026-01"): "new",
        day("2026-03"): "flat",
    }
    assert (
        collect_by_key(
            subscriptions.arr_bridge(spark, data_dir), "month", "churned_arr"
        )[day("2026-02")]
        == 120
    )


def test_negative_revenue_is_unclassified_and_waterfall_still_balances(spark, company):
    bill_monthly(company, "2026-01 2026-02 2026-03", A=(10, -5, 10))
    waterfall = collect_by_key(
        subscriptions.arr_waterfall(spark, company.save()),
        "month",
        "beginning_arr unclassified_arr ending_arr",
    )
    assert (waterfall[day("2026-02")], waterfall[day("2026-03")]) == (
        (120, -180, -60),
        (-60, 180, 120),
    )


def test_rolling_retention_compares_only_window_endpoints(spark, one_quarter):
    march = one(
        subscriptions.rolling_arr(spark, one_quarter, month="2026-03", months=2).filter(
            "month = '2026-03-01'"
        )
    )
    assert pick(march, "months_covered beginning_arr churned_arr") == (2, 4080, 2040)
    assert pick(march, "grr nrr") == approx((140 / 340, 210 / 340))


def test_cohort_retention_curve_ends_at_age_of_newest_customer(spark, one_quarter):
    curve = subscriptions.cohort_retention(spark, one_quarter)
    assert values(curve, "age cohort_size starting_arr active_customers arr") == [
        (0, 4, 5040, 4, 5040),
        (1, 4, 5040, 3, 4560),
        (2, 4, 5040, 2, 2520),
    ]


def test_policy_configures_recurring_accounts_and_sales_departments(spark, company):
    company.invoice("A", "2026-04", 100)
    company.invoice("A", "2026-04", 30, number="4100")
    company.bill("Presales", "2026-04", -7)
    company.bill("Marketing", "2026-04", 50)
    data_dir = company.save()
    custom_policy = AccountingPolicy(
        recurring_codes=(4000, 4199), sales_department_names=("sales", "marketing")
    )
    assert one(subscriptions.recurring_revenue(spark, data_dir))["arr"] == 1200
    assert (
        one(subscriptions.recurring_revenue(spark, data_dir, policy=custom_policy))[
            "arr"
        ]
        == 1560
    )
    assert pick(one(subscriptions.sm_spend(spark, data_dir)), "net_amount spend") == (
        -7,
        7,
    )
    assert (
        one(subscriptions.sm_spend(spark, data_dir, policy=custom_policy))["spend"]
        == 43
    )


def test_unit_economics_use_actual_opening_arr_margin_and_customer_counts(
    spark, company
):
    bill_monthly(
        company,
        "2025-12 2026-03",
        A=(100, 150),
        B=(100, 50),
        C=(50, None),
        D=(None, 100),
    )
    company.bill("Sales", "2026-01", 500)
    company.account("5110", "Implementation partners")
    company.post("2026-02", "1100", "4000", 500)
    company.post("2026-02", "5110", "2000", 100)
    quarter = one(
        subscriptions.unit_economics(spark, company.save(), periods=["2026-Q1"])
    )
    assert pick(quarter, "beginning_arr ending_arr new_customers active_customers") == (
        3000,
        3600,
        1,
        3,
    )
    assert pick(
        quarter, "grr nrr gross_margin_pct magic_number ltv cac payback_months"
    ) == approx((0.6, 0.8, 0.8, 1.2, 3600, 600, 7.5))


def test_lagged_magic_number_uses_prior_quarter_spend(spark, company):
    bill_monthly(company, "2025-12 2026-02 2026-03", A=(100, 999, 150))
    company.bill("Sales", "2025-10", 300)
    company.bill("Sales", "2026-03", 1200)
    assert collect_by_key(
        subscriptions.magic_number_trend(spark, company.save()),
        "quarter",
        "magic_number lagged_magic_number",
    ) == {
        day("2025-10"): (None, None),
        day("2026-01"): (0.5, 2),
    }


def test_efficiency_band_lower_bounds_are_inclusive_except_for_top_band(spark):
    metrics_df = spark.createDataFrame(
        [(0.49, 0.9), (0.5, 1.0), (0.75, 3.0), (1.0, 5.0), (1.01, None)],
        ["magic_number", "ltv_cac"],
    )
    assert collect_by_key(
        efficiency_bands(metrics_df, []), "magic_number", "magic_band ltv_cac_band"
    ) == {
        0.49: ("inefficient", "losing money"),
        0.5: ("acceptable", "needs improvement"),
        0.75: ("efficient", "healthy"),
        1.0: ("efficient", "healthy"),
        1.01: ("highly efficient", None),
    }
