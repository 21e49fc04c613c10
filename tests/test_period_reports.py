import pytest
from pytest import approx

from tallymill.jobs.forecasts import forecast_variance_job, reforecast_pl_job
from tallymill.jobs.reports import closed_period_sales_job
from tallymill.operators.controls import ControlError
from tallymill.plans.sales import new_arr_per_won_deal
from tallymill.settings import BASE_CASE
from tallymill.sinks.outputs import OutputFolder
from tests.company import day
from tests.support import collect_by_key, losing_a_row_of, pick, records, values

ZERO_GROWTH_SCENARIO = BASE_CASE._replace(growth=0.0, sm_pct=0.25)


def test_forecast_variance_uses_forecast_as_of_each_cutoff(spark, company, output):
    for month, revenue in {
        "2026-02": 100000,
        "2026-03": 110000,
        "2026-04": 80000,
    }.items():
        company.post(month, "1100", "4000", revenue)
    company.post("2026-04", "1100", "4000", 9000, subsidiary_id=None)
    report_df = forecast_variance_job(
        spark,
        company.save(),
        output,
        cutoffs=["2026-02", "2026-03"],
        assumptions=ZERO_GROWTH_SCENARIO,
    )
    assert values(
        report_df.filter("line = 'revenue'"),
        "cutoff subsidiary_id month variance variance_pct is_material",
    ) == [
        (day("2026-02"), None, day("2026-04"), 9000, 0, False),
        (day("2026-02"), 1, day("2026-03"), 10000, 0.1, False),
        (day("2026-02"), 1, day("2026-04"), -20000, -0.2, True),
        (day("2026-03"), None, day("2026-04"), 9000, 0, False),
        (day("2026-03"), 1, day("2026-04"), -30000, approx(-3 / 11), True),
    ]
    assert [row["line"] for row in records(report_df)[:3]] == [
        "revenue",
        "gross_margin",
        "sales_marketing",
    ]
    comments = [
        row["comment"]
        for row in records(OutputFolder(spark, output).read("material_variances"))
    ]
    assert "revenue is 20000.00 under forecast (100000.00): unfavorable" in comments
    assert "research is 20000.00 under forecast (20000.00): favorable" in comments


def test_reforecast_compares_every_line_to_budget_with_consistent_signs(spark, company):
    company.post("2026-04", "1100", "4000", 1000)
    company.post("2026-04", "7050", "1000", 40)
    company.post("2026-05", "1100", "4000", 5)
    company.deal(1, amount="24000", probability="50", closed_at="2026-12-31")
    company.budget("4055", "2026-12", -1500)
    company.budget("6300", "2026-12", 300)
    data_dir = company.save()
    reforecast_df = reforecast_pl_job(spark, data_dir, scenarios=[ZERO_GROWTH_SCENARIO])
    assert reforecast_df.count() == 12 * 13
    december = collect_by_key(
        reforecast_df.filter("month = '2026-12'"), "line", "amount budget"
    )
    assert pick(december, "revenue cost_of_revenue opex tax net_income") == tuple(
        map(approx, [(2000, 1500), (600, 0), (1200, 300), (50, 0), (150, 1200)])
    )
    annual_variances = collect_by_key(
        reforecast_df.filter("basis = 'year'"), "line", "variance"
    )
    assert pick(annual_variances, "revenue other_expense net_income") == approx(
        (8500, 40, 960 + 7 * 75 + 150 - 1200)
    )

    company.post("2026-01", "1100", "4000", 1)
    with losing_a_row_of("statement"), pytest.raises(
        ControlError, match="locked months"
    ):
        reforecast_pl_job(spark, company.save())


def test_closed_period_report_uses_deal_state_as_of_period_end(
    spark, company, output, caplog
):
    company.sales_process("direct", demo="20", offer="60")
    company.owner("7", "Ada", "Quill")
    common_fields = {
        "pipeline_id": "direct",
        "owner_id": "7",
        "created_at": "2026-03-01",
    }
    company.deal(
        1,
        "2026-03-31 23:59",
        amount="1000",
        stage_id="demo",
        probability="90",
        **common_fields
    )
    company.deal(
        1,
        "2026-04-21",
        amount="900",
        is_closed="true",
        is_won="true",
        closed_at="2026-04-20",
        **common_fields
    )
    company.deal(2, "2026-04-01", amount="5000", stage_id="offer", **common_fields)
    company.deal(
        2,
        "2026-05-01",
        amount="1",
        is_closed="true",
        closed_at="2026-04-10",
        **common_fields
    )
    company.deal(3, "2026-04-01", amount="777", pipeline_id="resale")
    periods = ["2026-04", "2025-Q1"]
    summary_df = closed_period_sales_job(
        spark, company.save(), output, periods=periods, sales_process="direct"
    )
    april = collect_by_key(
        summary_df.filter("period = '2026-04'"),
        "metric",
        "current_value prior_value change_pct",
    )
    assert pick(april, "win_rate commit_amount stage_weighted_amount velocity") == (
        (0.5, 0, None),
        (0, 1000, -1),
        (3000, 200, 14),
        (9, 0, None),
    )
    assert (
        summary_df.count() == 28
        and "2025-Q1" in caplog.text
        and "2026-04" not in caplog.text
    )
    store = OutputFolder(spark, output)
    assert [row["deal_id"] for row in records(store.read("decided_deals"))] == [2, 1]
    assert values(store.read("rep_results"), "owner_name won_amount open_amount") == [
        ("Ada Quill", 900, 5000)
    ]


def test_new_arr_is_attributed_to_latest_won_deal_before_first_invoice(spark, company):
    company.invoice("A", "2026-01-10", 100)
    company.invoice("A", "2026-02-10", 900)
    company.invoice("B", "2026-01-10", 50, "4100")
    won_deals = zip(
        "AAAAB",
        ["2025-04-30", "2026-01-10T23:00:00", "2026-01-10", "2026-04-01", "2026-01-01"],
    )
    for deal_id, (customer, closed_at) in enumerate(won_deals):
        company.deal(
            deal_id,
            is_won="true",
            closed_at=closed_at,
            customer_id=company.customer(customer),
        )
    deal_sizes_df = new_arr_per_won_deal(spark, company.save())
    assert values(
        deal_sizes_df, "span period_start won_count linked_count avg_deal_size"
    ) == [
        ("TTM", day("2025-05"), 4, 1, 300),
        ("quarter", day("2025-04"), 1, 0, 0),
        ("quarter", day("2026-01"), 3, 1, 400),
        ("quarter", day("2026-04"), 1, 0, 0),
    ]
