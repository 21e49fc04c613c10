"""Tests for the query plan properties needed to scale to large and skewed data."""

import inspect
import re
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from tallymill.catalog import entry_points
from tallymill.operators import matching
from tallymill.operators.billing import document_totals
from tallymill.operators.ordering import with_global_row_number, numbered
from tallymill.operators.versions import get_latest_records
from tallymill.periods import Period
from tallymill.plans import ledger, sales, subscriptions
from tallymill.plans.books import Books
from tallymill.runtime.sizing import BROADCAST_THRESHOLD_KEY
from tallymill.streaming import accounting
from tests.support import (
    NO_BROADCAST_CONF,
    collect_by_key,
    one,
    scans_during,
    session_settings,
    max_shuffle_rows,
    values,
)

QUERIES = {
    name: query
    for name, query in entry_points().items()
    if "output" not in inspect.signature(query).parameters
}

# At this threshold the sample dimension tables can be broadcast but the fact tables cannot, as on a cluster.
LOW_BROADCAST_THRESHOLD_CONF = {"spark.sql.autoBroadcastJoinThreshold": "30k"}


@pytest.fixture
def data_dir(sample_data) -> str:
    return str(sample_data / "sf0.01")


def get_physical_plan(df) -> str:
    with session_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "5000"}
    ):
        return df._jdf.queryExecution().executedPlan().toString()


def find_file_scan(table: str, plan: str) -> str:
    return next(
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"/{table}.parquet" in line
    )


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_queries_avoid_cartesian_joins_and_python_execution(spark, data_dir, name):
    assert not re.findall(
        r"CartesianProduct|NestedLoopJoin|EvalPython|InPandas|InArrow|ExistingRDD",
        get_physical_plan(QUERIES[name](spark, data_dir)),
    )


def test_header_join_does_not_shuffle_ledger_lines(spark, data_dir):
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        assert (
            max_shuffle_rows(ledger.gl_actuals(spark, data_dir))
            < Books(spark, data_dir).table("ledger_lines").count() / 10
        )


def test_month_filter_is_pushed_down_to_tables_without_date_column(spark, data_dir):
    books = Books(spark, data_dir)
    april = Period.month("2026-04")
    with session_settings(spark, LOW_BROADCAST_THRESHOLD_CONF):
        revenue_plan = get_physical_plan(books.revenue(april))
        activity_plan = get_physical_plan(books.activity(april))
    assert "GreaterThanOrEqual(tran_date,2026-04-01)" in find_file_scan(
        "erp_transactions", revenue_plan
    )
    assert "GreaterThanOrEqual(transaction_id," in find_file_scan(
        "transaction_lines", revenue_plan
    )
    assert "GreaterThanOrEqual(period_id," in find_file_scan(
        "ledger_lines", activity_plan
    )


def test_scans_prune_unused_columns(spark, data_dir):
    def get_scanned_columns(table, df):
        return set(
            re.findall(
                r"(\w+):",
                find_file_scan(table, get_physical_plan(df)).split("ReadSchema: ")[1],
            )
        )

    assert get_scanned_columns("crm_deals", sales.stage_funnel(spark, data_dir)) == {
        "deal_id",
        "pulled_at",
        "amount",
        "stage_id",
        "is_closed",
    }
    with patch.object(matching, "materialize", lambda df: df):
        assert get_scanned_columns(
            "erp_transactions", ledger.income_statement(spark, data_dir)
        ) == {"transaction_id"}
    assert get_scanned_columns(
        "erp_customers", subscriptions.recurring_revenue(spark, data_dir)
    ) == {"customer_id"}


@pytest.mark.parametrize(
    ("name", "tables"),
    [
        ("gl_actuals", "ledger_lines erp_transactions"),
        ("finance_flash", "ledger_lines transaction_lines crm_deals"),
        ("unit_economics", "ledger_lines transaction_lines"),
        ("saas_metrics_job", "transaction_lines crm_deals"),
        ("close_cycle_job", "ledger_lines transaction_lines crm_deals"),
        (
            "revenue_recognition_review",
            "ledger_lines transaction_lines erp_transactions",
        ),
        ("contacts_ingest", "api_pages"),
        ("deal_upsert", "api_pages"),
    ],
)
def test_large_tables_are_scanned_once(spark, data_dir, name, tables):
    with session_settings(spark, NO_BROADCAST_CONF), scans_during(
        spark, data_dir
    ) as scan_counts:
        entry_points()[name](spark, data_dir).collect()
    assert {table: scan_counts[table] for table in tables.split()} == dict.fromkeys(
        tables.split(), 1
    )


@pytest.mark.parametrize(
    "name", ["unmapped_accounts", "ebitda_addbacks", "variance_review", "finance_flash"]
)
def test_account_filter_is_pushed_down_to_ledger_scan(spark, data_dir, name):
    assert "GreaterThanOrEqual(account_id," in find_file_scan(
        "ledger_lines", get_physical_plan(QUERIES[name](spark, data_dir))
    )


def test_recognition_review_pushes_fee_account_filter_down_to_both_scans(
    spark, data_dir
):
    plan = get_physical_plan(ledger.revenue_recognition_review(spark, data_dir))
    for table in ("ledger_lines", "transaction_lines"):
        assert "GreaterThanOrEqual(account_id," in find_file_scan(table, plan)


def test_monthly_activity_prunes_header_scan_by_transaction_id_range(spark, data_dir):
    books = Books(spark, data_dir)
    with patch.object(matching, "bit_set", wraps=matching.bit_set) as bit_set_spy:
        books.activity(Period.month("2026-04"))
    headers_df = bit_set_spy.call_args.args[0]
    assert "GreaterThanOrEqual(transaction_id," in find_file_scan(
        "erp_transactions", get_physical_plan(headers_df)
    )
    assert headers_df.count() < books.table("erp_transactions").count() / 10


def test_streaming_trial_balance_aggregates_micro_batch_before_shuffle(spark, data_dir):
    shuffle_ratios = []
    original_merge = accounting.merge_into

    def measure_and_merge(draft, name, df, combine):
        shuffle_ratios.append(max_shuffle_rows(df) / df.count())
        return original_merge(draft, name, df, combine)

    with patch.object(accounting, "merge_into", measure_and_merge):
        accounting.stream_trial_balance(spark, data_dir)
    assert shuffle_ratios and max(shuffle_ratios) < 1.1


def test_key_ranges_isolate_outliers_and_merge_across_smallest_gaps(spark):
    keys = [-(2**63), -7, 0, 1, 2, 5, 1000, 2**63 - 1, None]
    df = spark.range(1).select(F.explode(F.lit(keys)).alias("key"))
    assert matching.compute_key_ranges(df, "key", most=4) == [
        (-(2**63),) * 2,
        (-7, 5),
        (1000, 1000),
        (2**63 - 1,) * 2,
    ]


def test_global_row_number_splits_skewed_group_across_tasks(spark):
    df = spark.range(9000).selectExpr("IF(id % 3 = 0, id, 0) AS kind", "-id AS place")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        numbered_df = with_global_row_number(df, ["kind", "place"], "number")
    assert [number for *_, number in values(numbered_df, "kind place number")] == list(
        range(9000)
    )
    assert len(numbered_df.inputFiles()) == 8


def test_key_range_filter_uses_separate_id_range_per_month(spark):
    keys_df = spark.sql(
        "VALUES (1, 'a'), (3, 'a'), (4, 'b'), (8, 'c'), (NULL, 'd')"
    ).toDF("id", "month")
    assert values(
        spark.range(10).where(matching.in_key_ranges(keys_df, "id", "month")), "id"
    ) == [
        (1,),
        (2,),
        (3,),
        (4,),
        (8,),
    ]


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_null_and_duplicate_keys_follow_semi_join_semantics(spark, settings):
    left_df, right_df = (
        spark.sql(f"VALUES {keys}").toDF("key")
        for keys in ("(NULL), (1), (1), (2)", "(1), (1), (NULL)")
    )
    with session_settings(spark, settings):
        assert values(matching.having_match(left_df, right_df, "key"), "key") == [
            (1,),
            (1,),
        ]


def test_stage_history_reuses_deduplication_shuffle(spark, data_dir):
    assert (
        get_physical_plan(sales.deal_stage_history(spark, data_dir)).count("Exchange")
        == 1
    )


def test_hot_key_is_reduced_to_one_row_per_task_before_shuffle(spark):
    skewed_df = spark.range(100_000, numPartitions=4).selectExpr(
        "id DIV 100000 AS transaction_id", "id AS amount", "'F' AS is_mainline"
    )
    assert (
        max_shuffle_rows(get_latest_records(skewed_df, ["transaction_id"], ["amount"]))
        == 4
    )
    assert max_shuffle_rows(document_totals(skewed_df)) == 4


@pytest.mark.parametrize(("limit", "broadcasts"), [("1000000", 2), ("10", 0)])
def test_lookup_tables_are_broadcast_only_within_threshold(
    spark, data_dir, limit, broadcasts
):
    with session_settings(spark, NO_BROADCAST_CONF | {BROADCAST_THRESHOLD_KEY: limit}):
        assert (
            get_physical_plan(sales.deal_aging(spark, data_dir)).count(
                "BroadcastHashJoin"
            )
            == broadcasts
        )


def test_skew_join_splits_hot_key_when_headers_cannot_be_broadcast(spark):
    lines_df = spark.range(90_000, numPartitions=8).selectExpr(
        "IF(id % 3 = 0, 0, id) AS key", "hash(id) AS amount"
    )
    headers_df = spark.range(0, 90_000, 2).toDF("key")
    low_skew_threshold_conf = {
        "spark.sql.shuffle.partitions": "64",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "32k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k",
    }
    with session_settings(spark, NO_BROADCAST_CONF | low_skew_threshold_conf):
        matched_df = matching.having_match(lines_df, headers_df, "key").selectExpr(
            "count(*)", "max(amount)"
        )
        assert matched_df.collect()[0][0] == 60_000
        assert "skew=true" in get_physical_plan(matched_df)


@pytest.mark.parametrize("settings", [{}, NO_BROADCAST_CONF])
def test_bitsets_match_python_sets_at_word_and_int64_boundaries(spark, settings):
    left_keys = [
        -(2**63),
        -65,
        -64,
        -1,
        0,
        1,
        62,
        63,
        64,
        127,
        2**32,
        2**32 + 1,
        2**63 - 1,
    ]
    right_keys = [*left_keys[::2], 5, 2**40]
    left_df, right_df = (
        spark.range(1).select(F.explode(F.lit(ids)).alias("key"))
        for ids in (left_keys, right_keys)
    )
    with session_settings(spark, settings):
        assert collect_by_key(
            matching.with_exists_flag(left_df, right_df, "key", "found"), "key", "found"
        ) == {key: key in right_keys for key in left_keys}
    assert one(matching.count_distinct_keys(left_df.union(right_df), "key")) == {
        "distinct_keys": len({*left_keys, *right_keys})
    }


def test_row_numbering_is_distributed_and_stable_after_cache_eviction(spark):
    df = spark.range(30_000).selectExpr(
        "id", "IF(id % 3 = 0, NULL, pmod(hash(id), 50)) AS due"
    )
    due_by_id = collect_by_key(df, "id", "due")
    expected = {
        key: row_no
        for row_no, key in enumerate(
            sorted(
                due_by_id, key=lambda key: (due_by_id[key] is None, due_by_id[key], key)
            ),
            1,
        )
    }
    settings = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    with session_settings(spark, settings), numbered(
        df, [F.asc_nulls_last("due"), F.asc("id")]
    ) as numbered_df:
        assert (
            max(
                collect_by_key(
                    numbered_df.groupBy(F.spark_partition_id().alias("task")).count(),
                    "task",
                    "count",
                ).values()
            )
            < 6_000
        )
        assert collect_by_key(numbered_df, "id", "row_no") == expected
        for cached_rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                cached_rdd.id(), True
            )
        assert collect_by_key(numbered_df.select("*"), "id", "row_no") == expected
