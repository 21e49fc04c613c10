"""Tests for bucket sizing.

Each bucket is processed by one task, so larger extracts should increase the bucket count rather than the bucket size.
"""

from random import Random

import pytest

from tallymill.jobs.store import erp_store_job
from tallymill.operators.store import DOCUMENT_LINES, HEADERS, LEDGER
from tallymill.sinks.buckets import BucketSpec
from tallymill.sinks.outputs import OutputFolder
from tests.company import CompanyBuilder
from tests.support import assert_same_rows, run_reference_sql


def extracts(directory, n_invoices: int) -> str:
    """Write extracts of posted invoices, each padded with a synthetic, incompressible 1 MiB memo."""
    company = CompanyBuilder(directory)
    rng = Random(1)
    for amount in range(1, n_invoices + 1):
        invoice_id = company.invoice(
            "Ash", "2026-01", amount, memo=rng.randbytes(2**19).hex()
        )
        company.post("2026-01", "1100", "4000", amount, invoice_id)
    return company.save()


@pytest.fixture(scope="module")
def small(spark, tmp_path_factory):
    return extracts(tmp_path_factory.mktemp("small"), 2)


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    return extracts(tmp_path_factory.mktemp("large"), 70)


def bucket_counts(spark, output: str) -> set[int]:
    datasets = OutputFolder(spark, output).current().datasets
    return {
        BucketSpec(*datasets[name]["buckets"]).count
        for name in (HEADERS, DOCUMENT_LINES, LEDGER)
    }


def test_bucket_count_scales_with_extract_size(spark, large, output):
    totals = erp_store_job(spark, large, output)
    assert bucket_counts(spark, output) == {8}
    assert_same_rows(totals.toArrow(), run_reference_sql("erp_store_job", large))


@pytest.mark.parametrize(("buckets", "expected"), [(None, 8), (2, 2)])
def test_refresh_rebuckets_larger_data_unless_bucket_count_is_explicit(
    spark, small, large, output, buckets, expected
):
    erp_store_job(spark, small, output, buckets=2)
    totals = erp_store_job(spark, large, output, buckets=buckets, refresh=True)
    assert bucket_counts(spark, output) == {expected}
    assert_same_rows(totals.toArrow(), run_reference_sql("erp_store_job", large))


def test_load_from_another_store_derives_bucket_count_from_file_sizes(
    spark, small, output
):
    erp_store_job(spark, small, f"{output}/first", buckets=1)
    totals = erp_store_job(spark, f"{output}/first", f"{output}/second")
    assert bucket_counts(spark, f"{output}/second") == {4}
    assert_same_rows(totals.toArrow(), run_reference_sql("erp_store_job", small))
