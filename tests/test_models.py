"""Tests for holdout accuracy on the sample data and for temporal data leakage on small inputs."""

from bisect import bisect_left, bisect_right
from statistics import mean

from pytest import approx

from tallymill.jobs.scoring import churn_risk_model, deal_win_model
from tallymill.periods import shift_month
from tallymill.sinks.outputs import OutputFolder
from tests.company import day
from tests.support import collect_by_key, one, values


def area_under_curve(outcomes: list[tuple[bool, float]]) -> float:
    negative_scores = sorted(score for label, score in outcomes if not label)
    concordant_counts = [
        (bisect_left(negative_scores, score) + bisect_right(negative_scores, score)) / 2
        for label, score in outcomes
        if label
    ]
    return mean(concordant_counts) / len(negative_scores)


def assert_accurate(
    outcomes, reported_metrics: dict, least_area: float, calibration: float
) -> None:
    assert len(outcomes) == reported_metrics["test_rows"] > 2000
    assert area_under_curve(outcomes) >= least_area
    assert mean(score for _, score in outcomes) == approx(
        mean(label for label, _ in outcomes), abs=calibration
    )
    assert reported_metrics["test_auc"] == approx(area_under_curve(outcomes), abs=1e-3)
    assert 0 < reported_metrics["training_rate"] < 1


def test_win_model_meets_holdout_auc_and_calibration_thresholds(
    spark, sample_data, output
):
    scores_df = deal_win_model(spark, str(sample_data / "sf0.1"), output)
    outcomes = values(scores_df.filter("split = 'test'"), "label win_probability")
    assert_accurate(
        outcomes,
        one(OutputFolder(spark, output).read("quality")),
        least_area=0.68,
        calibration=0.05,
    )


def test_churn_model_meets_holdout_auc_and_calibration_thresholds(
    spark, sample_data, output
):
    scores_df = churn_risk_model(spark, str(sample_data / "sf0.1"), output)
    outcomes = values(
        scores_df.filter("month = '2026-01-01'"), "churned churn_probability"
    )
    assert_accurate(
        outcomes,
        one(OutputFolder(spark, output).read("quality")),
        least_area=0.6,
        calibration=0.03,
    )


def test_holdout_labels_do_not_leak_into_win_probabilities(spark, company):
    def add_closed_deal(deal_id, source, won, closed_at, pulled_at="2026-05-01"):
        company.deal(
            deal_id,
            pulled_at,
            lead_source=source,
            is_closed="true",
            is_won=str(won),
            closed_at=closed_at,
        )

    for deal_id in range(40):
        add_closed_deal(
            deal_id,
            "referral" if deal_id < 20 else "cold",
            won=deal_id < 17 or deal_id > 37,
            closed_at="2025-12-31",
        )
    add_closed_deal(100, "referral", won=True, closed_at="2026-01-01")
    add_closed_deal(101, "cold", won=False, closed_at="2026-01-01")
    company.deal(102, lead_source="referral", probability="1", stage_id="early")
    company.deal(103, lead_source="never seen", amount="-5")
    baseline = collect_by_key(
        deal_win_model(spark, company.save()), "deal_id", "win_probability"
    )
    assert baseline[101] < baseline[103] < baseline[102] == baseline[100]

    add_closed_deal(
        100, "referral", won=False, closed_at="2026-01-01", pulled_at="2026-05-02"
    )
    assert collect_by_key(
        deal_win_model(spark, company.save()), "deal_id", "win_probability"
    ) == approx(baseline)


def test_future_transactions_change_churn_label_but_not_probability(spark, company):
    for customer in range(20):
        for month_offset in range(min(4 + customer, 13)):
            company.invoice(
                f"C{customer}",
                str(shift_month(day("2025-01"), month_offset)),
                100 * (customer + 1),
            )

    def get_january_scores():
        return collect_by_key(
            churn_risk_model(spark, company.save()).filter("month = '2026-01-01'"),
            "customer_id",
            "churned churn_probability",
        )

    baseline = get_january_scores()
    retained_customer_id = company.customer("C19")
    company.invoice("C19", "2026-02", 5)
    company.invoice("C19", "2026-04", 5)
    company.document(
        "CustCred", "2026-02", 5, "4000", customer_id=company.customer("C18")
    )
    assert get_january_scores() == {
        customer: (customer != retained_customer_id, approx(score))
        for customer, (_, score) in baseline.items()
    }


def test_single_class_training_data_falls_back_to_smoothed_win_rate(spark, company):
    company.deal(1, is_closed="true", is_won="true", closed_at="2025-06-01")
    company.deal(2)
    assert collect_by_key(
        deal_win_model(spark, company.save()), "deal_id", "win_probability"
    ) == {2: approx(2 / 3)}
