"""Standard report jobs: financial statements, SaaS metrics, sales reports and the board package."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.operators import (
    arr,
    deals,
    efficiency,
    executive,
    forecast,
    ledger,
    sales_periods,
    segments,
    statements,
)
from tallymill.operators.billing import Measure, arr_from_totals, spend_from_totals
from tallymill.operators.ordering import numbered
from tallymill.operators.series import explode_periods
from tallymill.periods import Period
from tallymill.plans.books import BY_SUBSIDIARY, Books
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import materialize, materialize_all, scratch_scope
from tallymill.settings import AS_OF, BASE_CASE, CLOSE_MONTH, CLOSE_QUARTER, QUOTA
from tallymill.sinks.outputs import OutputFolder

log = logging.getLogger(__name__)

DEAL_DETAIL_COLUMNS = (
    "deal_name",
    "pipeline_id",
    "stage_label",
    "owner_name",
    "amount",
    "probability",
    "created_at",
    "closed_at",
    "is_open",
    "is_won",
    "next_step",
)
_OPEN_STATE_COLUMNS = (
    "owner_id",
    "stage_id",
    "amount",
    "probability",
    "is_open",
    "since",
    "until",
)
_CLOSED_DEAL_COLUMNS = (
    "period",
    "deal_id",
    "deal_name",
    "pipeline_id",
    "stage_label",
    "owner_name",
    "amount",
    "closed_at",
    "is_won",
)


@scratch_scope()
def financial_statements_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    start: str | None = None,
    end: str = CLOSE_MONTH,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the P&L with subtotals, balance-sheet movements and cash flow for a range of months.

    The range is inclusive, and ``start`` defaults to January of the year of ``end``. The forecast assumptions
    and unmapped accounts are also published. Returns the P&L and balance-sheet lines.
    """
    report_period = Period.between(start, end) if start else Period.year_to_date(end)
    activity = materialize(
        Books(spark, data_dir, policy).activity(report_period, by=BY_SUBSIDIARY)
    )
    lines = statements.with_subtotals(statements.statement_lines(activity))
    with OutputFolder(spark, output, file_format).publish() as snapshot:
        snapshot.write(
            income_statement=statements.sort_statement_lines(
                lines.filter("statement = 'PL'")
            ),
            balance_sheet=statements.sort_statement_lines(
                lines.filter("statement = 'BS'")
            ),
            cash_flow=statements.cash_flow(activity, BY_SUBSIDIARY, policy).orderBy(
                *BY_SUBSIDIARY, "month"
            ),
            assumptions=forecast.build_assumptions_table(spark, [BASE_CASE]),
            unmapped=ledger.gl_actuals(activity.filter("statement IS NULL")).orderBy(
                "account_number", "period_start"
            ),
        )
        count_exprs = alias_columns(
            rows="count(*)",
            accounts="count(DISTINCT struct(account_number, account_name))",
        )
        row_count, account_count = snapshot.read("unmapped").agg(*count_exprs).first()
        snapshot.notes.update(
            period=report_period.label,
            unmapped_rows=row_count,
            unmapped_accounts=account_count,
        )
    if row_count:
        log.warning(
            "%d rows of %d accounts reach no statement; review the dataset 'unmapped'",
            row_count,
            account_count,
        )
    return snapshot.read("income_statement").union(snapshot.read("balance_sheet"))


@scratch_scope()
def saas_metrics_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    period: str = "TTM",
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the SaaS metrics report for a period: headline metrics, ARR waterfall and cohort retention.

    Returns the headline metrics as a single row.
    """
    books = Books(spark, data_dir, policy)
    report_period = Period.parse(period, as_of)
    measures = {
        "billed": Measure.invoiced(report_period),
        "fees": Measure.fees(),
        "spend": Measure.sales_spend(report_period),
    }
    totals, sales = run_concurrently(
        spark,
        lambda: books.billing_totals(**measures),
        lambda: materialize(deals.sales_summary(books.deals(), QUOTA)),
    )
    customers = books.table("erp_customers")
    spend = spend_from_totals(totals, "spend")
    billed_arr = arr_from_totals(totals, "billed", customers)
    recurring_arr = arr_from_totals(totals, "fees", customers)
    with OutputFolder(spark, output, file_format).publish(
        period=report_period.label
    ) as snapshot:
        snapshot.write(
            waterfall=arr.with_total_row(arr.waterfall(billed_arr)).orderBy(
                F.asc_nulls_last("month")
            ),
            cohorts=segments.cohort_retention(
                recurring_arr, report_period.last_month
            ).orderBy("cohort", "age"),
        )
        monthly_df = snapshot.read("waterfall").filter("month IS NOT NULL")
        snapshot.write(
            summary=efficiency.headline_metrics(monthly_df, spend, sales).select(
                explode_periods([report_period]), "*"
            )
        )
    if monthly_df.isEmpty():
        log.warning(
            "no revenue was invoiced in %s; the report has no waterfall",
            report_period.label,
        )
    return snapshot.read("summary").select(*efficiency.HEADLINE_COLUMNS)


@scratch_scope()
def deal_report_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    quota: Decimal = QUOTA,
    as_of: date | datetime = AS_OF,
    sales_process: str | None = None,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the sales report: summary, stage funnel, deal aging and rep scorecard.

    Covers all deals unless filtered by ``sales_process``. Returns the single-row summary.
    """
    books = Books(spark, data_dir)
    stages = books.stages()
    owners = books.owners()
    selected_df = books.deals().select(*deals.DEAL_COLUMNS)
    if sales_process is not None:
        selected_df = selected_df.filter(F.col("pipeline_id") == sales_process)
    deals_df = materialize(selected_df)
    if deals_df.isEmpty():
        log.warning("there are no deals; the report is empty")
    with OutputFolder(spark, output, file_format).publish(as_of=as_of) as snapshot:
        snapshot.write(
            summary=deals.sales_summary(deals_df, quota),
            stage_funnel=deals.stage_funnel(deals_df, stages).orderBy(
                "display_order", "stage_id"
            ),
            deal_aging=deals.deal_aging(deals_df, stages, owners, as_of).orderBy(
                F.desc("days_idle"), "deal_id"
            ),
            rep_scorecard=deals.rep_scorecard(deals_df, owners).orderBy(
                F.desc("open_amount"), "owner_id"
            ),
        )
    return snapshot.read("summary")


@scratch_scope()
def closed_period_sales_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    periods: Sequence[str] = ("TTM", CLOSE_QUARTER, CLOSE_MONTH),
    sales_process: str | None = None,
    quota: Decimal = QUOTA,
    as_of: date = AS_OF,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish period-over-period sales for closed periods, with per-rep results and the won and lost deals.

    Open deals are evaluated as of each period's end, and pipeline coverage weights them by stage probability.
    Returns the summary, one row per period and metric.
    """
    books = Books(spark, data_dir)
    report_periods = [Period.parse(text, as_of) for text in periods]
    in_scope = (
        F.lit(True) if sales_process is None else F.col("pipeline_id") == sales_process
    )
    deal_states = deals.month_end_snapshots(
        books.table("crm_deals"), max(period.last_month for period in report_periods)
    )
    closed_df, open_df = materialize_all(
        books.deals()
        .filter(in_scope)
        .filter("is_won OR is_lost")
        .select(*deals.DEAL_COLUMNS),
        deal_states.filter(in_scope).filter("is_open").select(*_OPEN_STATE_COLUMNS),
    )
    stages, owners = books.stages(), books.owners()
    results = sales_periods.period_results(
        closed_df,
        open_df,
        stages,
        [*report_periods, *map(Period.preceding, report_periods)],
        quota,
    )
    rep_results = sales_periods.period_results(
        closed_df, open_df, stages, report_periods, quota, ["owner_id"]
    )
    labeled_df = deals.with_labels(
        sales_periods.closed_deals_by_period(closed_df, report_periods), stages, owners
    )
    with OutputFolder(spark, output, file_format).publish(
        sales_process=sales_process
    ) as snapshot:
        snapshot.write(
            summary=sales_periods.compare_to_prior_period(
                results, report_periods
            ).orderBy("period", "metric"),
            rep_results=deals.with_owner_name(rep_results, owners).orderBy(
                "period", F.desc("won_amount"), "owner_id"
            ),
            decided_deals=labeled_df.select(*_CLOSED_DEAL_COLUMNS).orderBy(
                "period", "closed_at", "deal_id"
            ),
        )
    summary = snapshot.read("summary")
    active_periods = (
        summary.filter("endswith(metric, '_count') AND current_value > 0")
        .select("period")
        .collect()
    )
    for label in sorted(
        {period.label for period in report_periods}
        - {row.period for row in active_periods}
    ):
        log.warning("no deal was decided in %s or open at its end", label)
    return summary


def deal_detail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export all deals to CSV with labels and row numbers, sorted by close date with nulls last."""
    books = Books(spark, data_dir)
    labeled_df = deals.with_labels(
        books.deals(), books.stages(), books.owners()
    ).select("deal_id", *DEAL_DETAIL_COLUMNS)
    sort_order = [F.asc_nulls_last("closed_at"), F.asc("deal_id")]
    with numbered(labeled_df, sort_order) as numbered_df, OutputFolder(
        spark, output, "csv"
    ).publish() as snapshot:
        snapshot.write(
            deal_detail=numbered_df.select("deal_id", "row_no", *DEAL_DETAIL_COLUMNS)
        )
    return snapshot.read("deal_detail")


@scratch_scope()
def quarterly_board_package(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    quarter: str = CLOSE_QUARTER,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish quarter-over-quarter board metrics for every quarter up to and including ``quarter``."""
    books = Books(spark, data_dir, policy)
    results = statements.monthly_results(books.activity(), policy=policy)
    metrics = executive.board_figures(
        results, books.recurring_arr(), books.deals(), Period.quarter(quarter).start
    )
    with OutputFolder(spark, output, file_format).publish(quarter=quarter) as snapshot:
        snapshot.write(board_figures=metrics.orderBy("quarter"))
    return snapshot.read("board_figures")
