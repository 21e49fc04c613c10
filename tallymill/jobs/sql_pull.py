"""Run ad hoc SQL queries against the ERP extracts."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.columns import quoted
from tallymill.operators.controls import compute_control_totals, require_tie
from tallymill.sinks.outputs import Dataset, OutputFolder
from tallymill.sources.extracts import run_erp_query

BILLING_PER_CUSTOMER_SQL = """
WITH billed AS (
    SELECT transaction_id, sum(amount) AS amount
    FROM transaction_lines
    WHERE is_mainline = 'F'
    GROUP BY transaction_id
),
per_customer AS (
    SELECT customer_id, count(*) AS invoices, sum(amount) AS amount, max(tran_date) AS last_date
    FROM erp_transactions LEFT JOIN billed USING (transaction_id)
    WHERE tran_type = :tran_type
    GROUP BY customer_id
)
SELECT
    customer_id,
    customer_name,
    nvl(invoices, 0) AS invoice_count,
    CAST(nvl(amount, 0) AS decimal(38, 2)) AS invoiced_amount,
    trunc(last_date, 'month') AS last_invoice_month
FROM erp_customers LEFT JOIN per_customer USING (customer_id)
WHERE is_inactive = 'F'
"""

BILLING_CONTROL_SQL = """
WITH active AS (SELECT customer_id FROM erp_customers WHERE is_inactive = 'F')
SELECT (SELECT count(*) FROM active) AS row_count, nvl(sum(amount), 0) AS control_total
FROM (SELECT transaction_id, sum(amount) AS amount FROM transaction_lines WHERE is_mainline = 'F' GROUP BY ALL)
WHERE transaction_id IN (
    SELECT transaction_id FROM erp_transactions LEFT SEMI JOIN active USING (customer_id) WHERE tran_type = :tran_type
)
"""


def erp_sql_pull_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    sql: str | None = None,
    parameters: Mapping[str, Any] | None = None,
    total_column: str | None = None,
    control_sql: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Run a read-only SQL query against the ERP tables, then validate and publish the result.

    ``parameters`` are bound to ``:name`` markers. Before publishing, the output files are read back, and their row
    count and sum of ``total_column`` are reconciled with the source. By default the expected totals come from the
    query itself. ``control_sql`` is a stronger check: it computes ``row_count``, ``control_total`` or both
    independently, so it also catches errors in the query. If ``sql`` is omitted, the job runs the default query,
    billing per active customer.
    """
    if sql is None:
        sql = BILLING_PER_CUSTOMER_SQL
        control_sql = BILLING_CONTROL_SQL
        total_column = "invoiced_amount"
        parameters = {"tran_type": "CustInvc", **(parameters or {})}
    amount_col = quoted(total_column) if total_column else None
    result_df = run_erp_query(spark, data_dir, sql, parameters)
    expected_totals = (
        run_erp_query(spark, data_dir, control_sql, parameters)
        if control_sql
        else compute_control_totals(result_df, amount_col)
    )
    with OutputFolder(spark, output).publish(
        sql=sql, parameters=parameters
    ) as snapshot:
        snapshot.write(
            answer=Dataset(result_df, file_format), source_totals=expected_totals
        )
        require_tie(
            "the answer",
            snapshot.read("source_totals"),
            compute_control_totals(snapshot.read("answer"), amount_col),
        )
    return snapshot.read("answer")
