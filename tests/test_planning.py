from decimal import Decimal

from pytest import approx

from tallymill.plans import planning
from tallymill.policy import AccountingPolicy
from tallymill.settings import BASE_CASE, Threshold
from tests.company import utc_timestamp, day
from tests.support import collect_by_key, one, pick, values


def test_close_task_due_dates_and_rag_statuses_for_april(spark, company):
    tasks = {
        1: ("EOM", "Complete", "2026-04-30", "Green"),
        2: ("eom - 2", "In Progress", "2026-04-28", "Red"),
        3: ("BD +2", None, "2026-05-04", "Red"),
        4: ("BD +3", "Not Started", "2026-05-05", "Amber"),
        5: ("BD+4", "Not Started", "2026-05-06", "Amber"),
        6: ("BD +5", "Not Started", "2026-05-07", "Green"),
        7: ("BD +0", "Not Started", None, "Green"),
        8: ("asap", " BLOCKED ", None, "Red"),
    }
    for task_id, (rule, status, _, _) in tasks.items():
        company.task(task_id, rule, status)
    company.task(1, "EOM", "Blocked", updated="2026-04-20")
    task_statuses = collect_by_key(
        planning.close_task_status(spark, company.save()), "task_id", "due_date rag"
    )
    assert task_statuses == {
        task_id: (due_date and day(due_date), rag)
        for task_id, (_, _, due_date, rag) in tasks.items()
    }


def test_due_dates_and_amber_window_skip_holidays(spark, company):
    company.task(1, "BD +1", "Not Started")
    status_df = planning.close_task_status(
        spark,
        company.save(),
        as_of=day("2026-04-30"),
        policy=AccountingPolicy(holidays=(day("2026-05-01"),)),
    )
    assert pick(one(status_df), "due_date rag") == (day("2026-05-04"), "Amber")


def test_phase_ends_at_last_task_completion_unless_a_task_is_reopened(spark, company):
    company.task(1, "BD +1", "Not Started", updated="2026-04-20")
    company.task(1, "BD +1", "In Progress", updated="2026-04-29")
    company.task(1, "BD +1", "Complete", updated="2026-05-02")
    company.task(2, "BD +2", "Complete", updated="2026-05-04 23:59")
    columns = "started_at due_date ended_at late_count"
    timeline = pick(one(planning.close_timeline(spark, company.save())), columns)
    assert timeline == (
        utc_timestamp("2026-04-29"),
        day("2026-05-04"),
        utc_timestamp("2026-05-04 23:59"),
        1,
    )
    company.task(1, "BD +1", "In Progress", updated="2026-05-05")
    assert pick(
        one(planning.close_timeline(spark, company.save())), "ended_at late_count"
    ) == (None, 1)


def test_timeline_counts_open_overdue_tasks_as_late_and_ignores_repeated_completions(
    spark, company
):
    updates = {
        "04-27": "Complete",
        "04-28": "In Progress",
        "04-30": "Complete",
        "05-04": "Complete",
    }
    for month_day, status in updates.items():
        company.task(1, "BD +1", status, updated=f"2026-{month_day}")
    company.task(2, "BD +2", "Blocked", phase="Post-Close")
    company.task(3, "BD +3", "Blocked", phase="Post-Close")
    assert collect_by_key(
        planning.close_timeline(spark, company.save()), "phase", "ended_at late_count"
    ) == {
        "Close": (utc_timestamp("2026-04-30"), 0),
        "Post-Close": (None, 1),
    }


def test_outlook_uses_actuals_for_closed_months_and_forecasts_remaining_months(
    spark, company
):
    company.post("2026-09", "1100", "4000", 50)
    company.post("2026-11", "1100", "4000", 100)
    company.post("2026-12", "1100", "4000", 7)
    outlook_df = planning.full_year_outlook(
        spark,
        company.save(),
        month="2026-11",
        assumptions=BASE_CASE._replace(growth=0.0),
    )
    assert collect_by_key(outlook_df, "month", "basis revenue net_income") == {
        **{
            day(f"2026-{month_number:02d}"): ("actual", 0, 0)
            for month_number in range(1, 11)
        },
        day("2026-09"): ("actual", 50, 50),
        day("2026-11"): ("actual", 100, 100),
        day("2026-12"): ("forecast", 100, approx(-5)),
    }


def test_outlook_matches_forecast_for_subsidiary_without_recent_postings(
    spark, company
):
    company.post("2026-03", "1100", "4000", 100, subsidiary_id=1)
    company.post("2025-12", "1100", "4000", 100, subsidiary_id=2)
    data_dir = company.save()
    columns = "subsidiary_id month revenue net_income"
    outlook_df = planning.full_year_outlook(spark, data_dir)
    base_case_df = planning.forecast_pl(spark, data_dir).filter("scenario = 'base'")
    base_case_df = base_case_df.filter("month BETWEEN '2026-05' AND '2026-12'")
    assert outlook_df.count() == 24
    assert values(outlook_df.filter("basis = 'forecast'"), columns) == values(
        base_case_df, columns
    )
    may_revenue = collect_by_key(
        outlook_df.filter("month = '2026-05'"), "subsidiary_id", "revenue"
    )
    assert may_revenue == approx({1: 103.085332, 2: 107.892731})


def test_variance_review_comments_show_revenue_as_positive(spark, company):
    company.post("2026-03", "6000", "4000", 120000)
    company.budget("4000", "2026-03", -100000)
    company.budget("6000", "2026-03", 112000)
    company.budget("6000", "2026-05", 50000)
    data_dir = company.save()
    assert collect_by_key(
        planning.variance_review(spark, data_dir),
        "account_number",
        "severity is_favorable comment",
    ) == {
        "4000": (
            "material",
            True,
            "Subscription Revenue is 20000.00 over budget (100000.00): favorable",
        ),
        "6000": (
            "significant",
            False,
            "S&M Expenses is 8000.00 over budget (112000.00): unfavorable",
        ),
    }
    strict_review_df = planning.variance_review(
        spark, data_dir, material=Threshold(Decimal(1), Decimal("0.01"))
    )
    assert values(strict_review_df, "severity") == [("material",), ("material",)]


def test_forecast_compounds_growth_and_taxes_only_profit(spark, company):
    company.post("2026-02", "1100", "4000", 1000)
    company.post("2026-05", "1100", "4000", 5)
    scenarios = [
        BASE_CASE,
        BASE_CASE._replace(scenario="lean", growth=0.44, sm_pct=0.25),
    ]
    forecast_df = planning.forecast_pl(
        spark, company.save(), scenarios=scenarios, horizon=6
    )
    assert forecast_df.count() == 12
    august = collect_by_key(
        forecast_df.filter("month = '2026-08-01'"), "scenario", "revenue tax net_income"
    )
    assert august == {
        "base": approx((1095.445115, 0, -54.772256)),
        "lean": approx((1200, 30, 90)),
    }


def test_fitted_growth_recovers_compound_rate_with_missing_months(spark, company):
    for month, revenue in {
        "2025-04": 5,
        "2025-05": 1000,
        "2025-08": 1100,
        "2026-02": 1331,
    }.items():
        company.post(month, "1100", "4000", revenue)
        company.post(month, "5000", "2000", Decimal(revenue) / 4)
    assumptions = one(planning.fitted_assumptions(spark, company.save()))
    assert pick(assumptions, "months_used growth gross_margin_pct tax_rate") == approx(
        (3, 1.1**4 - 1, 0.75, 0)
    )


def test_top_movers_rank_by_absolute_change_and_break_ties_by_id(spark, company):
    for deal_id, (owner_id, close_month, amount) in enumerate(
        [("9", "04", 5), ("10", "03", 5), ("2", "04", 7), ("3", "04", 1)]
    ):
        company.deal(
            deal_id,
            owner_id=owner_id,
            closed_at=f"2026-{close_month}-15",
            amount=str(amount),
            is_won="true",
        )
    assert values(
        planning.flash_top_movers(spark, company.save()), "place entity change"
    ) == [
        (1, "2", 7),
        (2, "10", -5),
        (3, "9", 5),
    ]
