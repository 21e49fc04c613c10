"""Tests for the incremental refresh of monthly actuals from changed source files."""

import os
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallymill.jobs.ledger_refresh import (
    TABLE_NAME,
    ledger_month_refresh,
    load_postings,
)
from tallymill.operators.controls import ControlError
from tallymill.plans.books import Books
from tallymill.sinks.outputs import OutputFolder
from tests.company import CompanyBuilder
from tests.support import values


def list_table_files(company: CompanyBuilder, *tables: str) -> list[Path]:
    return [
        file
        for table in tables
        for file in sorted((company.folder / f"{table}.parquet").iterdir())
    ]


def overwrite_preserving_mtime(file: Path, content: bytes) -> None:
    original_stat = file.stat()
    file.write_bytes(content)
    os.utime(file, ns=(original_stat.st_atime_ns, original_stat.st_mtime_ns))


@contextmanager
def unreadable(files: list[Path]) -> Iterator[None]:
    """Temporarily zero-fill files so that reading them as Parquet fails, preserving sizes and timestamps."""
    original_contents = {file: file.read_bytes() for file in files}
    for file, content in original_contents.items():
        overwrite_preserving_mtime(file, bytes(len(content)))
    yield
    for file, content in original_contents.items():
        overwrite_preserving_mtime(file, content)


def test_incremental_load_reads_only_new_and_changed_files_and_matches_full_rebuild(
    spark, tmp_path, output
):
    company = CompanyBuilder(tmp_path / "the extracts")
    store = OutputFolder(spark, output)

    def load_expenses(*unreadable_files: Path) -> list:
        with unreadable(list(unreadable_files)):
            actuals_df = load_postings(Books(spark, company.save()), store).read(
                TABLE_NAME
            )
        return [
            amount
            for _, amount in values(actuals_df.filter("amount > 0"), "month amount")
        ]

    company.post("2026-01", "6000", "1000", 1)
    company.post("2026-01", "6000", "1000", 20, transaction_id=500)
    assert load_expenses() == [1]

    # Add a new file, plus the late-arriving header for unmatched lines in an already loaded file.
    loaded_files = list_table_files(company, "ledger_lines", "erp_transactions")
    company.header("Journal", "2026-01", transaction_id=500)
    company.save()
    company.post(
        "2026-02",
        "6000",
        "1000",
        300,
        company.header("Journal", "2026-02", transaction_id=900),
    )
    assert load_expenses(*loaded_files) == [21, 300]

    # Deleting a header reprocesses only the file that contains its lines.
    (january_file, february_file), header_files = list_table_files(
        company, "ledger_lines"
    ), list_table_files(company, "erp_transactions")
    header_files.pop(1).unlink()
    assert load_expenses(february_file, *header_files) == [1, 300]

    pq.write_table(pq.read_table(february_file).take([0, 0, 1, 1]), february_file)
    january_file.unlink()
    assert load_expenses(*header_files) == [600]
    snapshot_number = store.current().number
    ledger_month_refresh(spark, company.save(), output, verify=True)
    assert store.current().number == snapshot_number


def test_verify_detects_modified_file_with_unchanged_metadata(spark, company, output):
    company.post("2026-01", "6000", "1000", 1)
    load_postings(Books(spark, company.save()), OutputFolder(spark, output))
    (file,) = list_table_files(company, "ledger_lines")
    lines = pq.read_table(file)
    pq.write_table(
        lines.set_column(6, "amount", lines["amount"].take([1, 0])),
        company.folder / "swapped",
    )
    overwrite_preserving_mtime(file, (company.folder / "swapped").read_bytes())
    with pytest.raises(ControlError, match="2 monthly actuals"):
        ledger_month_refresh(spark, company.save(), output, verify=True)
