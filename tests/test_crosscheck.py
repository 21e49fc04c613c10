"""Run every entry point on sample, edge-case and empty extracts, comparing with reference SQL where available."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tallymill.catalog import entry_points
from tallymill.crosscheck import statements
from tests.company import CompanyBuilder
from tests.odd_company import EdgeCaseCompanyBuilder
from tests.support import (
    NO_BROADCAST_CONF,
    assert_same_rows,
    session_settings,
    run_reference_sql,
)

APPROXIMATE_QUERIES = {
    "approx_billed_customers",
    "approx_crm_counts",
    "approx_customer_arr_quantiles",
    "churn_risk_model",
    "deal_win_model",
}

# Disable broadcast joins so small inputs use the same join strategies as large ones, and use a non-UTC time zone.
ADVERSE_SESSION_CONF = {
    **NO_BROADCAST_CONF,
    "spark.sql.session.timeZone": "Pacific/Chatham",
}


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def runs(request, spark, tmp_path_factory):
    """Yield the data directory and a future per selected entry point. The jobs are small, so they run concurrently."""
    if request.param == "sample":
        data_dir = str(request.getfixturevalue("sample_data") / "sf0.01")
    else:
        company = CompanyBuilder(tmp_path_factory.mktemp(request.param))
        if request.param == "odd":
            EdgeCaseCompanyBuilder(company, seed=1).fill()
        data_dir = company.save()

    def run_entry_point(name):
        return entry_points()[name](spark, data_dir).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "runs" in item.fixturenames
    ]
    with session_settings(
        spark, ADVERSE_SESSION_CONF if request.param == "odd" else {}
    ):
        pool = ThreadPoolExecutor(4)
        yield data_dir, {
            case["name"]: pool.submit(run_entry_point, case["name"])
            for case in cases
            if case["runs"] == request.param
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", sorted(entry_points().keys() - APPROXIMATE_QUERIES))
def test_result_matches_reference_sql(runs, name):
    data_dir, futures = runs
    assert_same_rows(futures[name].result(), run_reference_sql(name, data_dir))


@pytest.mark.parametrize("name", sorted(APPROXIMATE_QUERIES))
def test_estimates_are_not_null(runs, name):
    assert name not in statements()
    assert runs[1][name].result().columns[-1].null_count == 0
