"""Variance analysis of actuals against budgets and forecasts.

The budget and ledger are both debit positive, so a negative budget variance is favorable on any P&L line.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.measures import (
    MONEY_TYPE,
    exceeds_threshold,
    ratio,
    ratio_or_zero,
    total,
)
from tallymill.operators.accounts import classify_accounts
from tallymill.operators.forecast import PROJECTED_COLUMNS
from tallymill.operators.series import sum_by_keys, unpivot_lines, union_all
from tallymill.policy import STANDARD_POLICY, AccountingPolicy
from tallymill.settings import MATERIALITY_THRESHOLD, SIGNIFICANCE_THRESHOLD, Threshold

_EXPENSE_LINES = ("sales_marketing", "research", "general_admin", "tax")
_ROLLUP_LEVELS = {
    "department_line": ["department_id", "section", "line_item"],
    "department": ["department_id"],
    "line": ["section", "line_item"],
    "section": ["section"],
    "total": [],
}


def _compare_to_budget(
    actuals: DataFrame, budget: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Compute ``actual``, ``budget`` and ``variance`` by ``keys`` and account number, with 0 for a missing side.

    Uses a union and aggregation so that null keys match each other, which they would not in an equi-join.
    """
    group_keys = (*keys, "account_number")
    combined = union_all(
        actuals.selectExpr(
            *group_keys, "account_name AS ledger_name", "amount AS actual"
        ),
        budget.selectExpr(
            *group_keys, "account_name AS sheet_name", "amount AS budget"
        ),
    )
    aggs = alias_columns(
        account_name="nvl(min(ledger_name), min(sheet_name))",
        actual=total("actual"),
        budget=total("budget"),
    )
    return (
        combined.groupBy(*group_keys)
        .agg(*aggs)
        .selectExpr("*", "actual - budget AS variance")
    )


def budget_vs_actual(
    trial_balance: DataFrame,
    budget: DataFrame,
    material: Threshold = MATERIALITY_THRESHOLD,
) -> DataFrame:
    """Compare one month's trial balance with its budget by account number and flag material variances.

    ``OVER`` and ``UNDER`` follow the ledger's sign, so revenue above plan is ``UNDER``. A zero budget is never
    flagged. An empty budget gives null comparison columns, not zeros; an empty trial balance gives no rows.
    """
    actuals = trial_balance.withColumnRenamed("balance", "amount")
    direction = F.expr("IF(variance > 0, 'OVER', 'UNDER')")
    return (
        _compare_to_budget(actuals, budget, [])
        .filter(actuals.exists())
        .withColumn("budget", F.when(budget.exists(), F.col("budget")).cast(MONEY_TYPE))
        .withColumn("variance", F.expr("actual - budget"))
        .withColumns(
            {
                "variance_pct": F.when(F.expr("budget = 0"), 0.0).otherwise(
                    ratio("variance", "budget")
                ),
                "flag": F.when(
                    F.expr("budget <> 0")
                    & exceeds_threshold("variance", "budget", material),
                    direction,
                ),
            }
        )
    )


def variance_review(
    activity: DataFrame,
    budget: DataFrame,
    through: date,
    material: Threshold = MATERIALITY_THRESHOLD,
    significant: Threshold = SIGNIFICANCE_THRESHOLD,
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return material or significant monthly variances for budgeted P&L accounts, each with a generated comment."""
    severity = F.when(
        exceeds_threshold("variance", "budget", material), "material"
    ).when(exceeds_threshold("variance", "budget", significant), "significant")
    # Readers expect income to be positive, so "over" and "under" are reversed for a credit budget.
    comment = """concat(line_item, ' is ', abs(variance), IF(variance_pct > 0, ' over', ' under'),
        ' budget (', abs(budget), '): ', IF(is_favorable, 'favorable', 'unfavorable'))"""
    variances = (
        _compare_to_budget(activity, budget, ["month"])
        .filter(F.col("month") <= through)
        .filter("budget <> 0")
    )
    return (
        classify_accounts(variances, policy)
        .filter("statement = 'PL'")
        .select(
            "month",
            "account_number",
            "actual",
            "budget",
            "variance",
            *alias_columns(
                variance_pct=ratio("variance", "budget"),
                severity=severity,
                is_favorable="variance < 0",
                comment=comment,
            ),
        )
        .filter("severity IS NOT NULL")
    )


def variance_rollup(
    activity: DataFrame, budget: DataFrame, policy: AccountingPolicy = STANDARD_POLICY
) -> DataFrame:
    """Roll up P&L variance by department and line, department, line, section and total, as indicated by ``level``.

    Budget rows are classified by their own account numbers, so accounts missing from the chart are still included.
    """
    group_cols = _ROLLUP_LEVELS["department_line"]
    when_clauses = [
        f"WHEN {' AND '.join(f'grouping({name}) = {int(name not in level_cols)}' for name in group_cols)} THEN '{level}'"
        for level, level_cols in _ROLLUP_LEVELS.items()
    ]
    return (
        classify_accounts(
            _compare_to_budget(activity, budget, ["department_id"]), policy
        )
        .filter("statement = 'PL'")
        .groupingSets(list(_ROLLUP_LEVELS.values()), *group_cols)
        .agg(
            *alias_columns(
                level=f"CASE {' '.join(when_clauses)} END",
                actual=total("actual"),
                budget=total("budget"),
            )
        )
        .select("level", *group_cols, "actual", "budget")
        .select(
            "*",
            *alias_columns(
                variance="actual - budget", variance_pct=ratio("variance", "budget")
            ),
        )
    )


def forecast_variance(
    income: DataFrame,
    projected: DataFrame,
    by: Sequence[str] = (),
    material: Threshold = MATERIALITY_THRESHOLD,
) -> DataFrame:
    """Compare an income statement with ``forecast.forecast_pl`` output by month and line, with 0 for a missing side."""
    keys = (*by, "month")
    prefixed_dfs = [
        df.select(
            *keys,
            *alias_columns(**{f"{prefix}_{name}": name for name in PROJECTED_COLUMNS}),
        )
        for prefix, df in (("actual", income), ("forecast", projected))
    ]
    lines = sum_by_keys(keys, *prefixed_dfs).select(
        *keys,
        unpivot_lines(PROJECTED_COLUMNS, actual="actual_{}", forecast="forecast_{}"),
    )
    comment = f"""concat(line, ' is ', try_cast(abs(variance) AS {MONEY_TYPE}), IF(variance > 0, ' over', ' under'),
        ' forecast (', try_cast(forecast AS {MONEY_TYPE}), '): ', IF(is_favorable, 'favorable', 'unfavorable'))"""
    return lines.select(
        "*",
        *alias_columns(
            variance="actual - forecast",
            variance_pct=ratio_or_zero("variance", "forecast"),
            is_material=(F.abs("variance") > material.amount)
            & (F.abs("variance_pct") > material.share),
            is_favorable=f"IF({sql_in_list('line', _EXPENSE_LINES)}, variance < 0, variance > 0)",
            comment=comment,
        ),
    )
