import os
from pathlib import Path

import pytest
from py4j.protocol import Py4JJavaError

from tallymill.jobs.ingest import load_budget
from tallymill.plans.sales import deal_stage_history
from tallymill.sources.extracts import read_table
from tallymill.sources.pages import explode_page_entries, parse_pages
from tallymill.sources.schemas import MONTH_COLUMNS
from tallymill.streaming.crm import stream_open_deals, stream_stage_changes
from tests.company import utc_timestamp
from tests.support import one, pick, values

DEAL_JSON_TEMPLATE = (
    '{"deal_id": %d, "pulled_at": "2026-05-01",'
    ' "stage_history": [{"stage_id": "a", "entered_at": "2026-04-01T02:00:00+02:00"}]}'
)


def test_load_budget_reads_spreadsheet_csv_export(spark, tmp_path):
    header = ",".join(
        [
            "account_number",
            "account_name",
            "department_id",
            "fiscal_year",
            *MONTH_COLUMNS,
        ]
    )
    (tmp_path / "budget_lines.csv").write_bytes(
        f'{header}\r\n6000,"Fairs, ""big""",,2026,5,"1,200"{"," * 10}\r\n'.encode(
            "utf-8-sig"
        )
    )
    budget_df = load_budget(spark, str(tmp_path)).filter("month < '2026-04-01'")
    assert [
        row[1:]
        for row in values(
            budget_df, "month account_name department_id amount bad_cells"
        )
    ] == [
        ('Fairs, "big"', None, 5, 0),
        ('Fairs, "big"', None, 0, 1),
        ('Fairs, "big"', None, 0, 0),
    ]


def test_csv_column_order_mismatch_raises(spark, tmp_path):
    (tmp_path / "erp_customers.csv").write_text(
        "customer_id,industry,customer_name,subsidiary_id,is_inactive\n1,Retail,Acme,1,F\n"
    )
    with pytest.raises(Py4JJavaError, match="header"):
        read_table(spark, str(tmp_path), "erp_customers").collect()


def test_json_extracts_load_in_batch_and_streaming_regardless_of_file_age(
    spark, tmp_path, output
):
    extract_dir = Path(tmp_path, "crm_deals.json")
    extract_dir.mkdir()
    (extract_dir / "today.json").write_text(DEAL_JSON_TEMPLATE % 1)
    for df in (
        deal_stage_history(spark, str(tmp_path)),
        stream_stage_changes(spark, str(tmp_path), output),
    ):
        assert pick(one(df), "deal_id stage_id entered_at") == (
            1,
            "a",
            utc_timestamp("2026-04-01"),
        )
    (extract_dir / "restored.json").write_text(DEAL_JSON_TEMPLATE % 2)
    os.utime(extract_dir / "restored.json", (1e9, 1e9))
    assert values(stream_stage_changes(spark, str(tmp_path), output), "deal_id") == [
        (1,),
        (2,),
    ]


def test_stream_reads_partition_columns(spark, tmp_path, output):
    for deal_id, owner_id in enumerate("ab"):
        partition_dir = Path(tmp_path, "crm_deals.json", f"owner_id={owner_id}")
        partition_dir.mkdir(parents=True)
        (partition_dir / "pull.json").write_text(DEAL_JSON_TEMPLATE % deal_id)
        totals_df = stream_open_deals(spark, str(tmp_path), output)
    assert values(totals_df, "owner_id open_count") == [("a", 1), ("b", 1)]


def test_api_pages_of_any_erp_record_type_are_parsed_into_rows(spark, company):
    company.page(
        "vendor",
        {"items": [{"id": "1", "terms": "net 30"}, {"id": "2"}], "hasMore": False},
    )
    pages_df = parse_pages(
        read_table(spark, company.save(), "api_pages"), erp_objects=["vendor"]
    )
    assert values(
        explode_page_entries(pages_df, "id string, terms string"), "id terms"
    ) == [("1", "net 30"), ("2", None)]


def test_missing_extract_error_includes_table_name(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="crm_deals"):
        deal_stage_history(spark, str(tmp_path))
