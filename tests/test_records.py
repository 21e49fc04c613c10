"""Tests for records with an unknown schema. All page bodies, including malformed ones, are synthetic."""

import pytest

from tallymill.jobs.results import erp_result_tables_job, read_result
from tallymill.operators.controls import ControlError
from tallymill.plans.discovery import pull_field_drift
from tallymill.sinks.outputs import OutputFolder
from tests.support import collect_by_key, losing_a_row_of, values


def test_result_tables_infer_schema_per_pull_and_quarantine_invalid_data(
    spark, company, output
):
    first_page = r'{"hasMore": true, "items": [{"n": "old", "n": 1.5, "N": " é\"1", "a.b": {"x": 1, "x": [2]}}, "{}", null]}'
    company.page("transaction", first_page, pull_id=1)
    company.page(
        "transaction",
        {"items": [{"n": "7", "N": None, "": True}, {}]},
        pull_id=1,
        page_no=1,
    )
    company.page("transaction", {"items": [{"beyond": 1}]}, pull_id=1, page_no=2)
    company.page("transaction", {"items": []}, pull_id=2)
    company.page("transaction", {"items": [{"n": 1}]}, pull_id=3, page_no=1)
    company.page("transaction", '{"items": [{"n"', pull_id=3)
    original_conf = spark.conf.getAll
    cells_df = erp_result_tables_job(spark, company.save(), output)
    assert cells_df.count() == 3 * 4 and spark.conf.getAll == original_conf
    assert values(
        cells_df.filter("value_type <> 'absent'"),
        "row_no column_name value_type text_value json_value",
    ) == [
        (0, "N", "string", ' é"1', None),
        (0, "a.b", "object", None, '{"x":[2]}'),
        (0, "n", "number", None, "1.5"),
        (1, "", "boolean", None, "true"),
        (1, "N", "null", None, None),
        (1, "n", "string", "7", None),
    ]
    assert values(
        OutputFolder(spark, output).read("quarantine"), "pull_id reason payload"
    ) == [
        (1, "not_an_object", '"{}"'),
        (1, "not_an_object", "null"),
        (1, "outside_the_result", None),
        (3, "incomplete_pull", None),
        (3, "invalid_json", '{"items": [{"n"'),
    ]

    result_df = read_result(spark, output, 1)
    assert result_df.dtypes == [
        ("N", "string"),
        ("a.b", "variant"),
        ("n", "variant"),
        ("", "boolean"),
    ]
    assert [(row[0], row[3]) for row in result_df.collect()] == [
        (' é"1', None),
        (None, True),
        (None, None),
    ]
    assert read_result(spark, output, 2).count() == 0
    with pytest.raises(KeyError):
        read_result(spark, output, 3)
    with losing_a_row_of("rows"), pytest.raises(ControlError):
        erp_result_tables_job(spark, company.save(), output)


def test_schema_drift_tracks_nested_fields_between_consecutive_complete_pulls(
    spark, company
):
    old_record = {
        "id": "1",
        "p": {"amount": "5", "gone": {"deep": 1}, "blank": None},
        "tags": [{"inside": 1}],
    }
    new_record = {
        "id": "1",
        "p": {"amount": 5, "blank": "x", "fresh": None},
        "tags": [],
    }
    company.page("deals", {"results": [old_record]}, "2026-05-01", pull_id=9)
    company.page(
        "deals",
        {"results": [{"broken": 1}], "paging": {"next": {"after": "1"}}},
        "2026-05-02",
    )
    company.page("deals", {"results": ["no record"]}, "2026-05-03")
    company.page("deals", {"results": [new_record, {"id": 2}]}, "2026-05-04", pull_id=7)
    drift_df = pull_field_drift(spark, company.save())
    assert set(values(drift_df.filter("pull_id <> 7"), "pull_id change")) == {
        (9, "first")
    }
    assert collect_by_key(
        drift_df.filter("previous_pull_id = 9"),
        "path",
        "filled_count types previous_types change",
    ) == {
        "id": (2, "number,string", "string", "retyped"),
        "p": (1, "object", "object", "same"),
        "p.amount": (1, "number", "string", "retyped"),
        "p.blank": (1, "string", None, "same"),
        "p.fresh": (0, None, None, "new"),
        "p.gone": (0, None, "object", "vanished"),
        "p.gone.deep": (0, None, "number", "vanished"),
        "tags": (1, "array", "array", "same"),
    }
