from decimal import Decimal

import pytest
from pytest import approx

from tallymill.jobs.reports import deal_report_job
from tallymill.plans import sales
from tallymill.sinks.outputs import OutputFolder
from tests.company import utc_timestamp, day
from tests.support import collect_by_key, one, pick, records, values

WON_DEAL_FIELDS = {
    "stage_id": "won",
    "probability": "100",
    "is_closed": "TRUE",
    "is_won": "true",
}


@pytest.fixture
def seven_deals(spark, company) -> str:
    company.sales_process("direct", s1="10", s2="60")
    company.owner("o1", "Ada", "Ames")
    company.owner("o2", None, "Bose")
    company.deal(
        1,
        amount="1000",
        stage_id="s1",
        owner_id="o1",
        probability="20",
        modified_at="2026-03-30",
    )
    company.deal(
        2,
        amount="2000",
        stage_id="s2",
        owner_id="o1",
        probability="50",
        modified_at="2026-03-22",
    )
    company.deal(
        3,
        amount="3000",
        stage_id="s2",
        owner_id="o2",
        probability="80",
        modified_at="2026-03-02",
        pipeline_id="direct",
    )
    company.deal(3, pulled="2026-01-01", amount="99999", stage_id="s1", owner_id="o1")
    company.deal(4, amount="n/a", stage_id="sX")
    company.deal(
        5,
        amount="4000",
        owner_id="o1",
        created_at="2026-01-01 23:00:00",
        closed_at="2026-01-31 01:00:00",
        **WON_DEAL_FIELDS
    )
    company.deal(
        6,
        amount="6000",
        owner_id="o9",
        created_at="2026-01-01",
        closed_at="2026-01-22",
        **WON_DEAL_FIELDS
    )
    company.deal(
        7,
        amount="500",
        stage_id="lost",
        owner_id="o2",
        is_closed="true",
        is_won="false",
    )
    return company.save()


def test_deal_report_computes_summary_funnel_scorecard_and_aging(
    spark, seven_deals, output
):
    summary = one(
        deal_report_job(
            spark, seven_deals, output, quota=Decimal(3000), as_of=day("2026-04")
        )
    )
    assert pick(summary, "open_count open_amount weighted_amount coverage") == (
        4,
        6000,
        3600,
        2,
    )
    assert pick(summary, "commit_amount best_case_amount early_amount won_amount") == (
        3000,
        2000,
        1000,
        10000,
    )
    assert pick(summary, "win_rate avg_cycle_days avg_deal_size velocity") == approx(
        (2 / 3, 25, 5000, 533.333333)
    )

    def read_rows(name, columns):
        return [
            pick(record, columns)
            for record in records(OutputFolder(spark, output).read(name))
        ]

    assert read_rows(
        "stage_funnel", "stage_label display_order deal_count weighted_amount"
    ) == [
        ("S1", 0, 1, 100),
        ("S2", 1, 2, 3000),
        ("sX", 99, 1, 0),
    ]
    assert read_rows(
        "rep_scorecard", "owner_name open_amount won_count lost_count"
    ) == [
        ("Ada Ames", 3000, 1, 0),
        ("Bose", 3000, 0, 1),
        ("Unassigned", 0, 1, 0),
    ]
    assert read_rows("deal_aging", "deal_id days_idle median_days is_stale") == [
        (3, 30, 6, True),
        (2, 10, 6, False),
        (1, 2, 6, False),
        (4, 0, 6, False),
    ]


def test_rerun_with_sales_process_filter_and_zero_quota_overwrites_report(
    spark, seven_deals, output
):
    deal_report_job(spark, seven_deals, output)
    summary = one(
        deal_report_job(
            spark, seven_deals, output, quota=Decimal(0), sales_process="direct"
        )
    )
    assert pick(summary, "open_amount coverage velocity") == (3000, 0, 0)
    assert values(OutputFolder(spark, output).read("deal_aging"), "deal_id") == [(3,)]


def test_empty_input_logs_warning_and_preserves_schema(spark, company, output, caplog):
    assert one(deal_report_job(spark, company.save(), output))["open_count"] == 0
    funnel_df = OutputFolder(spark, output).read("stage_funnel")
    assert funnel_df.isEmpty() and "weighted_amount" in funnel_df.columns
    assert "no deals" in caplog.text


def test_won_deal_counts_as_open_until_closed(spark, company):
    company.deal(1, is_won="True", is_closed=None)
    assert pick(
        one(sales.typed_deals(spark, company.save())), "is_open is_won is_lost"
    ) == (True, True, False)


def test_crm_search_deduplicates_matches_and_ignores_older_versions(spark, seven_deals):
    filter_groups = [
        ["is_open", "amount >= 2000"],
        ["owner_id = 'o2'"],
        ["amount > 9000"],
    ]
    result_df = sales.crm_search(
        spark,
        seven_deals,
        filter_groups=filter_groups,
        properties=["deal_id", "amount"],
    )
    assert result_df.columns == ["deal_id", "amount"]
    assert collect_by_key(result_df, "deal_id", "amount") == {2: 2000, 3: 3000, 7: 500}


@pytest.fixture
def histories(spark, company) -> str:
    company.sales_process("direct", a="10", b="50", c="90")
    history_with_reentry = [
        ("a", "2026-04-01"),
        ("a", "2026-04-03"),
        ("b", "2026-04-05"),
        ("a", "2026-04-05"),
        (None, "2026-04-06"),
        ("b", "2026-04-15"),
    ]
    company.deal(1, pipeline_id="direct", history=history_with_reentry)
    company.deal(
        2, pipeline_id="direct", history=[("a", "2026-04-01"), ("c", "2026-04-02")]
    )
    company.deal(
        3, pipeline_id="direct", history=[("b", "2026-05-04"), ("b", "2026-05-05")]
    )
    company.deal(4, pipeline_id="direct", history=[("b", "2026-05-03")])
    return company.save()


def test_stage_history_merges_consecutive_duplicates_and_starts_new_interval_on_reentry(
    spark, histories
):
    intervals_df = sales.deal_stage_history(spark, histories).filter("deal_id = 1")
    assert values(intervals_df, "stay_no stage_id entered_at next_stage_id days") == [
        (1, "a", utc_timestamp("2026-04-01"), "b", 4),
        (2, "b", utc_timestamp("2026-04-05"), "a", 0),
        (3, "a", utc_timestamp("2026-04-05"), "b", 10),
        (4, "b", utc_timestamp("2026-04-15"), None, None),
    ]


def test_stage_metrics_count_distinct_deals_and_each_completed_interval(
    spark, histories
):
    assert collect_by_key(
        sales.stage_conversion(spark, histories), "stage_id", "entered advanced"
    ) == {"a": (2, 1), "b": (3, 0)}
    assert collect_by_key(
        sales.stage_duration(spark, histories),
        "stage_id",
        "stay_count deal_count median_days",
    ) == {
        "a": (3, 2, 4),
        "b": (1, 1, 0),
    }


def test_stage_aging_flags_stale_deals_using_per_stage_median(spark, histories):
    assert collect_by_key(
        sales.stage_aging(spark, histories),
        "deal_id",
        "days_in_stage stage_median_days is_stale",
    ) == {
        1: (20, 2, True),
        2: (33, 33, False),
        3: (1, 2, False),
        4: (2, 2, False),
    }


def test_open_deal_trend_forward_fills_deal_until_next_version(spark, company):
    company.deal(1, pulled="2026-01-10", amount="50")
    company.deal(1, pulled="2026-01-31 23:59", amount="100", probability="33.3")
    company.deal(1, pulled="2026-03-01", amount="100", is_closed="true")
    company.deal(1, pulled="2026-05-01", amount="700")
    trend = values(
        sales.open_deal_trend(spark, company.save()),
        "month open_amount weighted_amount change_pct",
    )
    assert [row[1:] for row in trend] == [
        (100, approx(33.3), None),
        (100, approx(33.3), 0),
        (0, 0, -1),
        (0, 0, None),
    ]
