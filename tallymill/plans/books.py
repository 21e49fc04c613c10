"""Base DataFrames shared by most reports, bound to a data directory and an accounting policy."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import chain

from pyspark.sql import DataFrame, SparkSession

from tallymill.functions.columns import Expr, sql_in_list
from tallymill.functions.dates import in_periods
from tallymill.operators import billing, close_tasks, ledger
from tallymill.operators.accounts import classify_accounts
from tallymill.operators.deals import get_latest_deals
from tallymill.operators.store import (
    DOCUMENT_LINES,
    HEADERS,
    LEDGER,
    POSTING_MONTHS_TABLE,
)
from tallymill.periods import Period
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.runtime.scratch import materialize
from tallymill.sinks.outputs import Snapshot, OutputFolder
from tallymill.sources import crm_catalog
from tallymill.sources.budget_sheets import monthly_budget
from tallymill.sources.extracts import read_optional_table, read_table
from tallymill.sources.pages import parse_pages

BY_SUBSIDIARY = ("subsidiary_id",)
BY_DEPARTMENT = ("department_id",)
BY_PIPELINE = ("pipeline_id",)
EXTRACTS_STORE_METADATA_KEY = "store_of_extracts"


@dataclass(frozen=True)
class Books:
    """Data access layer over a company's extracts or a store loaded from them.

    ``during`` restricts reads to the given periods; by default, all data is read.
    Tables missing from a store are read from its source extracts.
    """

    spark: SparkSession
    data_dir: str
    policy: AccountingPolicy = STANDARD_POLICY

    @cached_property
    def store(self) -> Snapshot | None:
        snapshot = OutputFolder(self.spark, self.data_dir).current()
        return snapshot if EXTRACTS_STORE_METADATA_KEY in snapshot.notes else None

    @property
    def extracts_dir(self) -> str:
        return (
            self.store.notes[EXTRACTS_STORE_METADATA_KEY]
            if self.store
            else self.data_dir
        )

    def table(self, name: str) -> DataFrame:
        if self.store and name in self.store.datasets:
            return self.store.read(name).drop("month")
        return read_table(self.spark, self.extracts_dir, name)

    def documents(self, *during: Period) -> list[DataFrame]:
        """Return headers and document lines. A store prunes partitions outside ``during``; extracts are unfiltered."""
        if not self.store:
            return self.tables(HEADERS, DOCUMENT_LINES)
        stored_dfs = map(self.store.read, (HEADERS, DOCUMENT_LINES))
        return [
            df.filter(in_periods("month", during)).drop("month") for df in stored_dfs
        ]

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.table(name) for name in names]

    def accounts(self) -> DataFrame:
        return classify_accounts(self.table("gl_accounts"), self.policy)

    def ledger(self) -> list[DataFrame]:
        """Return ledger lines, transactions, classified accounts and periods, in the order the ledger operators expect."""
        return [
            *self.tables("ledger_lines", "erp_transactions"),
            self.accounts(),
            self.table("accounting_periods"),
        ]

    def activity(
        self,
        *during: Period,
        by: Sequence[str] = (),
        only: Expr | None = None,
        history_of: Expr | None = None,
    ) -> DataFrame:
        """Return account activity (see ``ledger.account_activity``). ``only`` filters the classified accounts."""
        lines, transactions, accounts, periods = self.ledger()
        if self.store:
            lines = self.store.read(LEDGER)
            transactions = self.store.read(HEADERS)
        if only is not None:
            lines = ledger.filter_lines_by_accounts(lines, accounts.filter(only))
        if self.store:
            posting_months = self.store.read(POSTING_MONTHS_TABLE)
            return ledger.account_activity_from_store(
                lines,
                transactions,
                accounts,
                periods,
                posting_months,
                by,
                during,
                history_of,
            )
        return ledger.account_activity(
            lines, transactions, accounts, periods, by, during, history_of
        )

    def billing_totals(self, **measures: billing.Measure) -> DataFrame:
        """Materialize ``billing.monthly_totals`` for reports that need several measures."""
        measure_periods = [measure.during for measure in measures.values()]
        during = chain(*measure_periods) if all(measure_periods) else ()
        tables = [*self.documents(*during), *self.tables("gl_accounts", "org_units")]
        return materialize(billing.monthly_totals(*tables, measures, self.policy))

    def growth_inputs(
        self, *periods: Period, by: Sequence[str] = ()
    ) -> tuple[DataFrame, DataFrame]:
        """Return recurring ARR for each period's opening and last months, and sales spend within the periods."""
        boundary_months = (
            boundary for period in periods for boundary in period.edges()
        )
        totals = self.billing_totals(
            fees=billing.Measure.fees(*boundary_months),
            spend=billing.Measure.sales_spend(*periods),
        )
        return billing.arr_from_totals(
            totals, "fees", self.table("erp_customers")
        ), billing.spend_from_totals(totals, "spend", by)

    def revenue(self, *during: Period) -> DataFrame:
        return billing.customer_revenue(
            *self.documents(*during), self.table("erp_customers"), during
        )

    def invoiced_arr(self, *during: Period) -> DataFrame:
        """Return ARR based on all invoiced revenue, including one-time charges."""
        return billing.annualize_revenue(self.revenue(*during)).drop("mrr")

    def recurring_arr(self, *during: Period) -> DataFrame:
        tables = [
            *self.documents(*during),
            *self.tables("erp_customers", "gl_accounts"),
        ]
        return billing.recurring_revenue(*tables, during, self.policy)

    def first_invoices(self) -> DataFrame:
        return billing.first_invoices(self.table("erp_transactions"))

    def segments(self) -> DataFrame:
        return billing.customer_segments(self.table("erp_customers"))

    def sales_spend(self, *during: Period, by: Sequence[str] = ()) -> DataFrame:
        tables = [*self.documents(*during), self.table("org_units")]
        return billing.sales_spend(*tables, by, during, self.policy)

    def budget(self, during: Period | None = None) -> DataFrame:
        return monthly_budget(
            read_optional_table(self.spark, self.extracts_dir, "budget_lines"), during
        )

    def tasks(self, as_of: date) -> DataFrame:
        latest_updates = close_tasks.latest_updates(self.table("close_task_log"))
        return close_tasks.compute_task_status(
            latest_updates, as_of, self.policy.holidays
        )

    def deals(self) -> DataFrame:
        return get_latest_deals(self.table("crm_deals"))

    def stages(self) -> DataFrame:
        return crm_catalog.stage_lookup(self.table("crm_catalog"))

    def owners(self) -> DataFrame:
        return crm_catalog.owner_lookup(self.table("crm_catalog"))

    def pages(self, *object_types: str) -> DataFrame:
        """Return parsed API responses for the given object types, or for all types if none are given."""
        responses = self.table("api_pages")
        return parse_pages(
            responses.filter(sql_in_list("object_type", object_types))
            if object_types
            else responses
        )
