"""CRM deal queries: open pipeline value, outcomes, aging and stage transitions."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.columns import Expr
from tallymill.operators import deals, sales_periods, stages
from tallymill.periods import Period, first_day
from tallymill.plans.books import BY_PIPELINE, Books
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.scratch import materialize
from tallymill.settings import AS_OF, CLOSE_MONTH, QUOTA
from tallymill.sources import crm_catalog

# Deals to review: large high-probability open deals, won deals with no owner, and overdue add-ons.
NEEDS_ATTENTION_FILTERS = (
    ("is_open", "amount >= 25000", "probability >= 50"),
    ("is_won", "nvl(owner_id, '') = ''"),
    (
        "is_open",
        f"closed_at < TIMESTAMP '{AS_OF} 00:00:00Z'",
        "deal_name ILIKE '%add-on%'",
    ),
)
SEARCH_PROPERTIES = (
    "deal_id",
    "deal_name",
    "amount",
    "probability",
    "stage_id",
    "owner_id",
    "closed_at",
)


def typed_deals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each deal, with typed columns and open, won and lost flags."""
    return Books(spark, data_dir).deals().select(*deals.DEAL_COLUMNS)


def crm_search(
    spark: SparkSession,
    data_dir: str,
    *,
    filter_groups: Sequence[Sequence[Expr]] = NEEDS_ATTENTION_FILTERS,
    properties: Sequence[str] = SEARCH_PROPERTIES,
) -> DataFrame:
    """Select the given properties of deals that match at least one filter group."""
    return deals.search(Books(spark, data_dir).deals(), filter_groups, properties)


def sales_process_summary(
    spark: SparkSession, data_dir: str, *, quota: Decimal = QUOTA
) -> DataFrame:
    """Return the sales summary for each pipeline, measured against the quota."""
    return deals.sales_summary(Books(spark, data_dir).deals(), quota, BY_PIPELINE)


def stage_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open deal count and value by stage, with value weighted by stage probability."""
    books = Books(spark, data_dir)
    return deals.stage_funnel(books.deals(), books.stages())


def deal_aging(
    spark: SparkSession, data_dir: str, *, as_of: date | datetime = AS_OF
) -> DataFrame:
    """Return open deals with the days since their last update and a stale flag."""
    books = Books(spark, data_dir)
    return deals.deal_aging(books.deals(), books.stages(), books.owners(), as_of)


def rep_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open value, wins, losses and sales cycle per rep, sorted by weighted amount descending."""
    books = Books(spark, data_dir)
    return deals.rep_scorecard(books.deals(), books.owners()).orderBy(
        ["weighted_amount", "owner_id"], ascending=[False, True]
    )


def forecast_categories(
    spark: SparkSession, data_dir: str, *, quota: Decimal = QUOTA
) -> DataFrame:
    """Return commit, best-case, early and won amounts by pipeline and close quarter, with quota coverage."""
    return deals.forecast_categories(Books(spark, data_dir).deals(), quota, BY_PIPELINE)


def closed_deal_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute win rate, deal size and sales cycle by pipeline and quarter, compared with the prior quarter."""
    return deals.closed_deal_analysis(Books(spark, data_dir).deals(), BY_PIPELINE)


def new_arr_per_won_deal(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Divide new ARR billed after won deals by the won deal count, per quarter and for the trailing twelve months."""
    books = Books(spark, data_dir, policy)
    ttm_period = Period.parse("TTM", as_of)
    return sales_periods.new_arr_per_won_deal(
        books.deals(), books.recurring_arr(), books.first_invoices(), ttm_period
    )


def open_deal_trend(
    spark: SparkSession, data_dir: str, *, month: str = CLOSE_MONTH
) -> DataFrame:
    """Return open deal count and value as of each month end."""
    return deals.open_deal_trend(
        Books(spark, data_dir).table("crm_deals"), first_day(month)
    )


def deal_stage_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each deal's ordered stage history, with one row per stage visit."""
    return stages.build_stage_visits(Books(spark, data_dir).deals())


def stage_aging(
    spark: SparkSession, data_dir: str, *, as_of: date | datetime = AS_OF
) -> DataFrame:
    """Return open deals with the days in their current stage and a stale flag based on that stage's median."""
    current_visits = materialize(
        stages.current_stage_visits(Books(spark, data_dir).deals(), as_of)
    )
    return stages.stage_aging(
        current_visits, materialize(stages.median_days_in_stage(current_visits))
    )


def stage_conversion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fraction of deals entering each stage that advanced to the next stage."""
    books = Books(spark, data_dir)
    return stages.stage_conversion(
        books.deals(), crm_catalog.stages(books.table("crm_catalog"))
    )


def stage_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median, mean and maximum days that deals spent in each stage."""
    return stages.stage_duration(Books(spark, data_dir).deals())
