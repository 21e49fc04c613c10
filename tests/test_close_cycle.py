from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F
from pytest import approx

from tallymill.jobs import close
from tallymill.jobs.ingest import load_budget
from tallymill.operators import deals, executive, forecast, ledger, variance
from tallymill.operators.controls import ControlError
from tallymill.settings import BASE_CASE
from tallymill.sinks.outputs import OutputFolder
from tests.company import day
from tests.support import (
    SimulatedJobFailure,
    collect_by_key,
    losing_a_row_of,
    records,
    stopping_after_writing,
    values,
)


@pytest.fixture
def april(spark, company):
    for account_number, amount in {"6000": 60000, "6300": 55000, "6600": 9000}.items():
        company.post("2026-04", account_number, "1000", amount)
    company.post("2026-04", "1000", "4000", 124000)
    company.task(1, "BD +1", "Complete")
    company.task(2, "BD +2", "In Progress")
    company.task(3, "BD +5", "Blocked")
    company.task(4, "BD +5", "Blocked", close_month=day("2026-03"))
    company.deal(1, amount="24000", probability="50", closed_at="2026-02-01")
    company.deal(2, amount="12000", probability="100", closed_at="2026-07-31")
    company.deal(3, amount="99999", probability="100")
    return company


def save_with_budget(company) -> str:
    for account_number, amount in {
        "6000": 50000,
        "6300": 50000,
        "5000": 8000,
        "4000": -100000,
    }.items():
        company.budget(account_number, "2026-04", amount)
    return company.save()


EXPECTED_CLOSE_PACKAGE = {
    "checklist": (3, None),
    "trial_balance": (4, 248000),
    "bva": (5, 248000),
    "flash": (13, None),
    "deal_snapshot": (3, 135999),
    "reforecast": (12, 100000),
}


def collect_deliverable_totals(df) -> dict:
    return collect_by_key(df, "deliverable", "row_count control_total")


def test_close_window_drops_zero_balances_and_lists_blockers_first(
    spark, april, output, caplog
):
    caplog.set_level("INFO", "tallymill")
    balances_df = close.close_window_job(spark, april.save(), output)
    assert [row["account_number"] for row in records(balances_df)] == [
        "4000",
        "6000",
        "6300",
        "6600",
    ]
    assert [
        row["task_id"]
        for row in records(OutputFolder(spark, f"{output}/2026-04").read("open_items"))
    ] == [3, 2]
    assert "4 accounts with activity" in caplog.text


def test_flags_only_variances_exceeding_both_thresholds(spark, april, tmp_path):
    data_dir = save_with_budget(april)
    load_budget(spark, data_dir, str(tmp_path / "budget"))
    assert collect_by_key(
        close.post_close_job(spark, data_dir, budget=str(tmp_path / "budget")),
        "account_number",
        "variance variance_pct flag",
    ) == {
        "6000": (10000, 0.2, "OVER"),
        "6300": (5000, 0.1, None),
        "6600": (9000, 0, None),
        "5000": (-8000, -1, "UNDER"),
        "4000": (-24000, 0.24, "UNDER"),
    }


def test_missing_budget_source_yields_null_variances(spark, april):
    del april.unsaved["budget_lines"]
    assert (
        values(
            close.post_close_job(spark, april.save()),
            "budget variance variance_pct flag",
        )
        == [(None,) * 4] * 4
    )


def test_reforecast_locks_actuals_and_adds_deals_from_their_close_month(spark, april):
    zero_growth = BASE_CASE._replace(growth=0.0, sm_pct=0.25)
    forecast_by_month = collect_by_key(
        close.reforecast_job(spark, save_with_budget(april), assumptions=zero_growth),
        "month",
        "basis revenue net_income revenue_variance",
    )
    assert forecast_by_month[day("2026-04")] == ("actual", 124000, 0, 24000)
    assert forecast_by_month[day("2026-06")] == (
        "forecast",
        125000,
        approx(9375),
        125000,
    )
    assert forecast_by_month[day("2026-07")] == (
        "forecast",
        126000,
        approx(9450),
        126000,
    )


def test_failed_cycle_resumes_after_last_completed_phase(spark, april, output):
    data_dir = save_with_budget(april)
    store = OutputFolder(spark, f"{output}/2026-04")
    with stopping_after_writing("bva"), pytest.raises(SimulatedJobFailure):
        close.close_cycle_job(spark, data_dir, output)
    snapshot_after_failure = store.current()
    assert snapshot_after_failure.datasets.keys() == {
        "trial_balance",
        "checklist",
        "open_items",
    }

    assert (
        collect_deliverable_totals(close.close_cycle_job(spark, data_dir, output))
        == EXPECTED_CLOSE_PACKAGE
    )
    assert store.current().paths("trial_balance") == snapshot_after_failure.paths(
        "trial_balance"
    )

    april.post("2026-04", "6600", "4000", 1)
    assert collect_deliverable_totals(
        close.close_cycle_job(spark, april.save(), output)
    )["trial_balance"] == (4, 248002)


def test_running_phases_separately_matches_full_run_and_preserves_other_months(
    spark, april, output
):
    data_dir = save_with_budget(april)
    close.close_cycle_job(spark, data_dir, output, phase="close", month="2026-03")
    march_paths = sorted(Path(output, "2026-03").rglob("*"))
    for phase in ("reforecast", "close", "post-close"):
        package_df = close.close_cycle_job(spark, data_dir, output, phase=phase)
    assert collect_deliverable_totals(package_df) == EXPECTED_CLOSE_PACKAGE
    assert sorted(Path(output, "2026-03").rglob("*")) == march_paths


@pytest.mark.parametrize("request_", [{"phase": "pre-close"}, {"month": "April"}])
def test_invalid_arguments_write_no_output(spark, company, output, request_):
    with pytest.raises(ValueError):
        close.close_cycle_job(spark, company.save(), output, **request_)
    assert not Path(output).exists()


def test_deliverable_failing_reconciliation_is_not_published(spark, april, output):
    with losing_a_row_of("trial_balance"), pytest.raises(
        ControlError, match="trial_balance"
    ):
        close.close_window_job(spark, april.save(), output)
    assert OutputFolder(spark, f"{output}/2026-04").current().datasets == {}


@pytest.mark.parametrize(
    ("phase", "module", "calculation", "column", "mistake"),
    [
        ("close", ledger, "trial_balance", "balance", "-balance"),
        ("post-close", variance, "budget_vs_actual", "budget", "budget + 0.01"),
        ("post-close", executive, "finance_flash", "value", "value * 2"),
        ("reforecast", forecast, "reforecast", "net_income", "revenue"),
        ("reforecast", deals, "deal_aging", "amount", "amount / 12"),
    ],
)
def test_incorrect_calculation_fails_control(
    spark, april, phase, module, calculation, column, mistake
):
    original_fn = getattr(module, calculation)
    with patch.object(
        module,
        calculation,
        lambda *args: original_fn(*args).withColumn(column, F.expr(mistake)),
    ):
        with pytest.raises(ControlError):
            close.close_cycle_job(spark, save_with_budget(april), phase=phase)
