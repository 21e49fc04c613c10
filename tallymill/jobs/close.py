"""Monthly close cycle jobs: close window, post-close and reforecast.

All four jobs publish to ``<output>/<month>/``, so they add to the same close package and never modify
another month's. Each phase is published atomically, and only after each of its deliverables has been
read back from its files and reconciled with its source.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date
from decimal import Decimal
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.dates import in_periods
from tallymill.functions.measures import MONEY_TYPE, total
from tallymill.operators import deals, executive, forecast, ledger, statements, variance
from tallymill.operators.accounts import classify_accounts
from tallymill.operators.controls import itemized, require_itemized_totals_match
from tallymill.operators.series import sum_by_keys, union_all
from tallymill.periods import Period
from tallymill.plans.books import Books
from tallymill.plans.planning import trailing_growth
from tallymill.policy import (
    GENERAL_ADMIN,
    RESEARCH,
    REVENUE,
    SALES_MARKETING,
    STANDARD_POLICY,
    AccountingPolicy,
)
from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.scratch import materialize, new_scratch_path, scratch_scope
from tallymill.settings import (
    AS_OF,
    BASE_CASE,
    CLOSE_MONTH,
    MATERIALITY_THRESHOLD,
    QUOTA,
    Assumptions,
    Threshold,
)
from tallymill.sinks.outputs import PendingSnapshot, Snapshot, OutputFolder

log = logging.getLogger(__name__)


class Phase(NamedTuple):
    """The shared inputs a phase reads, and its deliverables mapped to their control total columns."""

    inputs: tuple[str, ...]
    deliverables: Mapping[str, str | None]


PHASES = {
    "close": Phase(
        ("activity", "checklist"), {"checklist": None, "trial_balance": "balance"}
    ),
    "post-close": Phase(
        ("activity", "budget", "deals", "growth"), {"bva": "actual", "flash": None}
    ),
    "reforecast": Phase(
        ("activity", "budget", "deals"),
        {"deal_snapshot": "amount", "reforecast": "budget_revenue"},
    ),
}

_IS_REVENUE = sql_in_list("section", [REVENUE])
_IS_OPEX = sql_in_list("section", [SALES_MARKETING, RESEARCH, GENERAL_ADMIN])


class Deliverable(NamedTuple):
    """An output dataset, its expected control totals, and a function that computes them from the written data.

    Expected totals are computed directly from the posted sums and other inputs, independently of the code they check.
    """

    rows: DataFrame
    expected: Sequence[DataFrame]
    measure: Callable[[DataFrame], Sequence[DataFrame]] = lambda written: ()


def _row_count_control(df: DataFrame) -> DataFrame:
    return itemized(df, row_count="1")


def _measure_deliverable(phase: str, name: str, df: DataFrame) -> DataFrame:
    column = PHASES[phase].deliverables[name]
    control_total = total(f"abs({column})") if column else f"CAST(NULL AS {MONEY_TYPE})"
    return df.agg(
        *alias_columns(
            deliverable=F.lit(name),
            phase=F.lit(phase),
            row_count="count(*)",
            control_total=control_total,
        )
    )


def summarize_package(
    snapshot: Snapshot, phases: Sequence[str] = tuple(PHASES)
) -> DataFrame:
    """Return the row count and control total of each deliverable in a close package, computed from its files."""
    published = [
        (phase, name)
        for phase in phases
        for name in PHASES[phase].deliverables
        if name in snapshot.datasets
    ]
    return union_all(
        *(
            _measure_deliverable(phase, name, snapshot.read(name))
            for phase, name in published
        )
    )


def _write_and_reconcile(
    snapshot: PendingSnapshot, outputs: Mapping[str, Deliverable]
) -> None:
    snapshot.write(**{name: output.rows for name, output in outputs.items()})
    controls = {}
    for name, output in outputs.items():
        written = snapshot.read(name)
        controls[name] = union_all(*output.expected), union_all(
            _row_count_control(written), *output.measure(written)
        )
    require_itemized_totals_match(controls)


@dataclass(frozen=True)
class MonthlyClose:
    """The close cycle for one month, with its parameters."""

    books: Books = field(repr=False)
    month: Period
    as_of: date = AS_OF
    quota: Decimal = QUOTA
    material: Threshold = MATERIALITY_THRESHOLD
    assumptions: Assumptions = BASE_CASE
    budget: DataFrame | None = None

    @scratch_scope()
    def run(
        self, phases: Sequence[str], output: str | None, file_format: str
    ) -> Snapshot:
        """Publish the phases in order. If the same request was interrupted, resume after its last completed phase."""
        spark = self.books.spark
        store = OutputFolder(
            spark,
            f"{output or new_scratch_path(spark, 'output')}/{self.month.label}",
            file_format,
        )
        request_key = repr((list(phases), self, self.books.data_dir, self.books.policy))
        metadata = store.current().notes
        pending = (
            metadata.get("request") == request_key and metadata["pending"]
        ) or list(phases)

        inputs = self._shared_inputs(pending)
        for completed_count, phase in enumerate(pending, 1):
            with store.publish(
                request=request_key, pending=pending[completed_count:]
            ) as snapshot:
                _write_and_reconcile(snapshot, self._datasets(phase, inputs))
            log.info("published phase %s of %s", phase, self.month.label)
        return store.current()

    def _shared_inputs(self, phases: Sequence[str]) -> dict[str, DataFrame]:
        """Materialize each input the phases need once. Full ledger history is read only for cash accounts."""
        books = self.books
        period = (
            Period.year_of(self.month.label) if "reforecast" in phases else self.month
        )
        history_filter = statements.IS_CASH if "post-close" in phases else None
        readers = {
            "activity": lambda: books.activity(
                Period("closed", period.start, self.month.end),
                history_of=history_filter,
            ),
            "budget": lambda: (
                books.budget(period) if self.budget is None else self.budget
            ),
            "checklist": lambda: self._this_month(books.tasks(self.as_of)),
            "deals": lambda: books.deals().select(*deals.DEAL_COLUMNS),
            "growth": lambda: trailing_growth(books, self.month.label),
        }
        names = [
            name
            for name in readers
            if any(name in PHASES[phase].inputs for phase in phases)
        ]
        tables = run_concurrently(
            books.spark,
            *(lambda name=name: materialize(readers[name]()) for name in names),
        )
        return dict(zip(names, tables, strict=True))

    def _datasets(
        self, phase: str, inputs: Mapping[str, DataFrame]
    ) -> dict[str, Deliverable]:
        build = {
            "close": self._close,
            "post-close": self._post_close,
            "reforecast": self._reforecast,
        }[phase]
        return build(*(inputs[name] for name in PHASES[phase].inputs))

    def _this_month(self, df: DataFrame) -> DataFrame:
        return df.filter(in_periods("month", [self.month]))

    def _moved_accounts(self, activity: DataFrame) -> DataFrame:
        month_activity = self._this_month(activity).select(
            *ledger.ACCOUNT_LABELS, "debits", "credits"
        )
        return sum_by_keys(ledger.ACCOUNT_LABELS, month_activity).filter(
            "debits <> credits"
        )

    def _close(
        self, activity: DataFrame, checklist: DataFrame
    ) -> dict[str, Deliverable]:
        account_cols = ledger.ACCOUNT_LABELS
        open_items = checklist.filter("is_open")
        blockers_first = F.expr("status <=> 'blocked'").desc()
        by_due_date = (F.asc_nulls_last("due_date"), "task_id")
        net_activity = self._moved_accounts(activity)
        return {
            "trial_balance": Deliverable(
                ledger.trial_balance(self._this_month(activity)).orderBy(*account_cols),
                [
                    _row_count_control(net_activity),
                    itemized(net_activity, account_cols, balance="debits - credits"),
                ],
                lambda written: [itemized(written, account_cols, balance="balance")],
            ),
            "checklist": Deliverable(
                checklist.orderBy("subsidiary_id", *by_due_date),
                [_row_count_control(checklist)],
            ),
            "open_items": Deliverable(
                open_items.orderBy(blockers_first, *by_due_date),
                [_row_count_control(open_items)],
            ),
        }

    def _post_close(
        self,
        activity: DataFrame,
        budget: DataFrame,
        typed_deals: DataFrame,
        growth: DataFrame,
    ) -> dict[str, Deliverable]:
        return {
            "bva": self._bva(activity, self._this_month(budget)),
            "flash": self._flash(activity, typed_deals, growth),
        }

    def _bva(self, activity: DataFrame, budget: DataFrame) -> Deliverable:
        comparison = variance.budget_vs_actual(
            ledger.trial_balance(self._this_month(activity)), budget, self.material
        )
        keys = ["account_number"]
        actuals = self._moved_accounts(activity)
        totals = sum_by_keys(
            keys,
            actuals.select(*keys, "debits", "credits"),
            budget.filter(actuals.exists()).select(*keys, "amount"),
        )
        return Deliverable(
            comparison.orderBy(*keys),
            [
                _row_count_control(totals),
                itemized(totals, keys, actual="debits - credits", budget="amount"),
            ],
            lambda written: [itemized(written, keys, actual="actual", budget="budget")],
        )

    def _flash(
        self, activity: DataFrame, typed_deals: DataFrame, growth: DataFrame
    ) -> Deliverable:
        results = statements.monthly_results(activity, policy=self.books.policy)
        in_month = in_periods("month", [self.month])
        through_month_end = F.col("month") < self.month.end
        ledger_exprs = {
            "revenue": F.when(
                in_month & F.expr(_IS_REVENUE), F.expr("credits - debits")
            ),
            "opex": F.when(in_month & F.expr(_IS_OPEX), F.expr("debits - credits")),
            "cash_balance": F.when(
                through_month_end & F.expr(statements.IS_CASH),
                F.expr("debits - credits"),
            ),
        }
        reported_exprs = {
            name: f"IF(metric = '{name}', value, 0)"
            for name in (*ledger_exprs, "open_amount")
        }
        metric_rows = self.books.spark.range(
            sum(map(len, executive.FLASH_METRICS.values())), numPartitions=1
        )
        open_amount = itemized(typed_deals.filter("is_open"), open_amount="amount")
        return Deliverable(
            executive.finance_flash(
                results,
                growth,
                deals.sales_summary(typed_deals, self.quota),
                self.month.start,
            ),
            [
                _row_count_control(metric_rows),
                itemized(activity, **ledger_exprs),
                open_amount,
            ],
            lambda written: [itemized(written, **reported_exprs)],
        )

    def _reforecast(
        self, activity: DataFrame, budget: DataFrame, typed_deals: DataFrame
    ) -> dict[str, Deliverable]:
        books = self.books
        open_deals = typed_deals.filter("is_open")
        in_year = in_periods("month", [Period.year_of(self.month.label)])
        budget_income = forecast.budgeted_income(budget.filter(in_year), books.policy)
        actuals_exprs = {
            name: f"IF(basis = 'actual', {name}, 0)"
            for name in statements.EARNINGS_EXPRS
        }
        budget_revenue = classify_accounts(budget.filter(in_year), books.policy).filter(
            _IS_REVENUE
        )
        return {
            "deal_snapshot": Deliverable(
                deals.deal_aging(
                    open_deals, books.stages(), books.owners(), self.as_of
                ),
                [itemized(open_deals, row_count="1", amount="abs(amount)")],
                lambda written: [itemized(written, amount="abs(amount)")],
            ),
            "reforecast": Deliverable(
                forecast.reforecast(
                    activity,
                    open_deals,
                    budget_income,
                    self.month.start,
                    self.assumptions,
                ).orderBy("month"),
                [
                    _row_count_control(
                        forecast.generate_year_months(
                            books.spark, self.month.start.year
                        )
                    ),
                    itemized(
                        activity.filter(in_year), ["month"], **statements.EARNINGS_EXPRS
                    ),
                    itemized(budget_revenue, ["month"], budget="-amount"),
                ],
                lambda written: [
                    itemized(
                        written, ["month"], **actuals_exprs, budget="budget_revenue"
                    )
                ],
            ),
        }


def close_window_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a month's soft-close trial balance, checklist with task ratings, and open items (blockers first).

    Returns the trial balance.
    """
    cycle = MonthlyClose(Books(spark, data_dir, policy), Period.month(month), as_of)
    balances = cycle.run(["close"], output, file_format).read("trial_balance")
    if account_count := balances.count():
        log.info("%s has %d accounts with activity", month, account_count)
    else:
        log.warning("%s has no account activity yet", month)
    return balances


def post_close_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    budget: DataFrame | str | None = None,
    material: Threshold = MATERIALITY_THRESHOLD,
    quota: Decimal = QUOTA,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish a month's budget-versus-actual report, with material variances flagged, and its finance flash report.

    ``budget`` is the result of ``load_budget`` or its output directory. It defaults to the planning sheets in
    ``data_dir``; if there are none, the comparison is left blank. Returns the budget-versus-actual report.
    """
    if isinstance(budget, str):
        budget = OutputFolder(spark, budget).read("budget")
    books = Books(spark, data_dir, policy)
    cycle = MonthlyClose(
        books, Period.month(month), quota=quota, material=material, budget=budget
    )
    return cycle.run(["post-close"], output, file_format).read("bva")


def reforecast_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    month: str = CLOSE_MONTH,
    assumptions: Assumptions = BASE_CASE,
    as_of: date = AS_OF,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish the full-year reforecast as of the last closed month, and the snapshot of open deals it is based on.

    Returns the reforecast, including its variance from budget.
    """
    cycle = MonthlyClose(
        Books(spark, data_dir, policy),
        Period.month(month),
        as_of,
        assumptions=assumptions,
    )
    return cycle.run(["reforecast"], output, file_format).read("reforecast")


def close_cycle_job(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    *,
    phase: str = "all",
    month: str = CLOSE_MONTH,
    as_of: date = AS_OF,
    quota: Decimal = QUOTA,
    material: Threshold = MATERIALITY_THRESHOLD,
    assumptions: Assumptions = BASE_CASE,
    policy: AccountingPolicy = STANDARD_POLICY,
    file_format: str = "parquet",
) -> DataFrame:
    """Publish one phase or all phases to a month's close package, resuming if an earlier run was interrupted.

    Returns the row count and control total of each deliverable in the package.
    """
    if phase != "all" and phase not in PHASES:
        raise ValueError(f"unknown phase {phase!r}; choose from {(*PHASES, 'all')}")
    cycle = MonthlyClose(
        Books(spark, data_dir, policy),
        Period.month(month),
        as_of,
        quota,
        material,
        assumptions,
    )
    return summarize_package(
        cycle.run(list(PHASES) if phase == "all" else [phase], output, file_format)
    )
