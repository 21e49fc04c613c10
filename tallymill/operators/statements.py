"""Financial statements from classified account activity (see ``ledger.account_activity``).

The ledger is debit positive. Statements are built from sections and line items, not account codes, so they
reflect any change to the policy. ``by`` produces one statement per subsidiary, department or other group.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill import policy as chart
from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.dates import month_index
from tallymill.functions.measures import ratio, relative_change, total, classify_trend
from tallymill.operators.accounts import ADDBACKS, addback, section_order
from tallymill.operators.series import fill_gaps, time_series_window
from tallymill.policy import STANDARD_POLICY, AccountingPolicy

INCOME_COLUMNS = (
    "revenue",
    "cost_of_revenue",
    "gross_margin",
    "gross_margin_pct",
    "sales_marketing",
    "research",
    "general_admin",
    "opex",
    "ebit",
    "other_expense",
    "ebt",
    "tax",
    "net_income",
)
INCOME_LINES = tuple(name for name in INCOME_COLUMNS if name != "gross_margin_pct")
CASH_FLOW_COLUMNS = (
    "net_income",
    "non_cash",
    "working_capital",
    "operating",
    "capital_spend",
    "capitalized_software",
    "investing",
    "debt",
    "equity",
    "financing",
    "net_change",
    "cash_movement",
    "unmapped",
)


def _in_sections(*sections: str) -> str:
    return sql_in_list("section", sections)


def is_statement_line(section: str, line_item: str) -> str:
    """Return the SQL predicate for a statement line.

    The section is checked too, because the line name alone could also match an unmapped account with that name.
    """
    return f"({_in_sections(section)} AND {sql_in_list('line_item', [line_item])})"


IS_CASH = is_statement_line(chart.CURRENT_ASSETS, chart.CASH)
# Row-level expressions for revenue and net income, computed directly from activity for control checks.
EARNINGS_EXPRS = {
    "revenue": f"IF({_in_sections(chart.REVENUE)}, credits - debits, 0)",
    "net_income": "IF(statement = 'PL', credits - debits, 0)",
}

# Revenue is a credit; the P&L shows it as a positive number and leaves all other signs unchanged.
_DISPLAY_AMOUNT_SQL = f"IF({_in_sections(chart.REVENUE)}, -amount, amount)"


def _monthly_income(
    activity: DataFrame, by: Sequence[str], **extra_aggs: Column
) -> DataFrame:
    """Compute the monthly income statement and any extra aggregates in a single aggregation."""
    aggs = alias_columns(
        revenue=total("-amount", where=_in_sections(chart.REVENUE)),
        cost_of_revenue=total("amount", where=_in_sections(chart.COST_OF_REVENUE)),
        sales_marketing=total("amount", where=_in_sections(chart.SALES_MARKETING)),
        research=total("amount", where=_in_sections(chart.RESEARCH)),
        general_admin=total("amount", where=_in_sections(chart.GENERAL_ADMIN)),
        other_expense=total("amount", where=_in_sections(chart.OTHER_EXPENSE)),
        tax=total("amount", where=_in_sections(chart.INCOME_TAX)),
        **extra_aggs,
    )
    subtotals = alias_columns(
        gross_margin="revenue - cost_of_revenue",
        gross_margin_pct=ratio("gross_margin", "revenue"),
        opex="sales_marketing + research + general_admin",
        ebit="gross_margin - opex",
        ebt="ebit - other_expense",
        net_income="ebt - tax",
    )
    return activity.groupBy(*by, "month").agg(*aggs).select("*", *subtotals)


def income_statement(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the income statement, from revenue to net income, for every month with any posting."""
    return _monthly_income(activity, by).select(*by, "month", *INCOME_COLUMNS)


def monthly_results(
    activity: DataFrame,
    by: Sequence[str] = (),
    policy: AccountingPolicy = STANDARD_POLICY,
    **extra_aggs: Column,
) -> DataFrame:
    """Return the income statement with ``ebitda``, its add-backs as ``added_<kind>``, and ``cash_movement``."""
    addback_aggs = {
        f"added_{kind}": total("amount", where=sql_in_list("addback", [kind]))
        for kind in ADDBACKS
    }
    cash_movement = total("amount", where=IS_CASH)
    results = _monthly_income(
        activity.withColumn("addback", addback(policy)),
        by,
        cash_movement=cash_movement,
        **addback_aggs,
        **extra_aggs,
    )
    return results.selectExpr("*", f"net_income + {' + '.join(addback_aggs)} AS ebitda")


def ebitda(
    activity: DataFrame,
    by: Sequence[str] = (),
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Return the monthly reconciliation from net income to EBITDA."""
    addback_cols = alias_columns(**{kind: f"added_{kind}" for kind in ADDBACKS})
    return monthly_results(activity, by, policy).select(
        *by, "month", "net_income", *addback_cols, "ebitda"
    )


def ebitda_addbacks(
    activity: DataFrame,
    by: Sequence[str] = (),
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Break down each add-back by account and month, to verify which accounts the name patterns matched."""
    return (
        activity.withColumn("addback", addback(policy))
        .filter("addback IS NOT NULL")
        .groupBy(
            *by, "month", "addback", "account_id", "account_number", "account_name"
        )
        .agg(*alias_columns(amount=total("amount")))
    )


def cash_flow(
    activity: DataFrame,
    by: Sequence[str] = (),
    policy: AccountingPolicy = STANDARD_POLICY,
) -> DataFrame:
    """Build the cash flow statement using the indirect method.

    When debits equal credits, ``net_change - unmapped`` equals ``cash_movement``. Non-cash expenses are added
    back to operating cash flow and deducted from the category that holds their offsetting entry.
    """
    is_current = _in_sections(chart.CURRENT_ASSETS, chart.CURRENT_LIABILITIES)
    is_intangible = is_statement_line(chart.LONG_TERM_ASSETS, chart.INTANGIBLES)
    is_current_debt = is_statement_line(chart.CURRENT_LIABILITIES, chart.CURRENT_DEBT)
    results = monthly_results(
        activity,
        by,
        policy,
        working_capital=total(
            "-amount", where=f"{is_current} AND NOT {IS_CASH} AND NOT {is_current_debt}"
        ),
        fixed_assets=total("amount", where=_in_sections(chart.FIXED_ASSETS)),
        intangibles=total("amount", where=is_intangible),
        other_assets=total(
            "amount",
            where=f"{_in_sections(chart.LONG_TERM_ASSETS)} AND NOT {is_intangible}",
        ),
        debt=total(
            "-amount",
            where=f"{is_current_debt} OR {_in_sections(chart.LONG_TERM_LIABILITIES)}",
        ),
        equity_raised=total("-amount", where=_in_sections(chart.EQUITY)),
        unmapped=total("amount", where=_in_sections(chart.UNMAPPED)),
    )
    return results.selectExpr(
        "*",
        "added_depreciation + added_amortization + added_stock_compensation AS non_cash",
        "net_income + non_cash + working_capital AS operating",
        "-fixed_assets - added_depreciation AS capital_spend",
        "-intangibles - added_amortization AS capitalized_software",
        "capital_spend + capitalized_software - other_assets AS investing",
        "equity_raised - added_stock_compensation AS equity",
        "debt + equity AS financing",
        "operating + investing + financing AS net_change",
    ).select(*by, "month", *CASH_FLOW_COLUMNS)


def balance_sheet(
    activity: DataFrame, through: date, by: Sequence[str] = ()
) -> DataFrame:
    """Return each line's movement and month-end balance since its first posting. Requires the full history.

    Liabilities and equity are shown as positive numbers, and cumulative net income is reported under equity.
    """
    line_keys = (*by, "section", "line_item")
    reclassified = activity.filter("statement IS NOT NULL").withColumns(
        {
            "section": F.expr(f"IF(statement = 'PL', '{chart.EQUITY}', section)"),
            "line_item": F.expr(
                "IF(statement = 'PL', 'Cumulative Net Income', line_item)"
            ),
        }
    )
    movement = total(f"IF({_in_sections(*chart.ASSET_SECTIONS)}, amount, -amount)")
    monthly = reclassified.groupBy(*line_keys, "month").agg(
        *alias_columns(movement=movement)
    )
    return fill_gaps(monthly, line_keys, through).withColumn(
        "balance", F.sum("movement").over(time_series_window(line_keys))
    )


def balance_check(
    activity: DataFrame, through: date, by: Sequence[str] = ()
) -> DataFrame:
    """Check that assets equal liabilities plus equity at each month end.

    ``unexplained`` is the part of the difference that is not caused by unmapped accounts.
    """
    aggs = {
        "assets": total("amount", where=_in_sections(*chart.ASSET_SECTIONS)),
        "liabilities": total("-amount", where=_in_sections(*chart.LIABILITY_SECTIONS)),
        "equity": total(
            "-amount", where=_in_sections(chart.EQUITY, *chart.PL_SECTIONS)
        ),
        "unmapped": total("amount", where=_in_sections(chart.UNMAPPED)),
    }
    monthly = fill_gaps(
        activity.groupBy(*by, "month").agg(*alias_columns(**aggs)), by, through
    )
    cumulative_window = time_series_window(by)
    return monthly.withColumns(
        {name: F.sum(name).over(cumulative_window) for name in aggs}
    ).selectExpr(
        "* EXCEPT (unmapped)",
        "assets - liabilities - equity AS difference",
        "difference = 0 AS is_balanced",
        "unmapped",
        "difference + unmapped AS unexplained",
    )


def statement_lines(activity: DataFrame) -> DataFrame:
    """Return the monthly amount of each P&L and balance sheet line, with 0 in months where only other lines have activity.

    Balance sheet lines are movements with their ledger signs; use ``balance_sheet`` for balances.
    """
    line_keys = ("statement", "section", "line_item")
    report_months = activity.agg(F.collect_set("month")).scalar()
    return (
        activity.filter("statement IS NOT NULL")
        .groupBy(*line_keys, "month")
        .agg(*alias_columns(amount=total(_DISPLAY_AMOUNT_SQL)))
        .groupBy(*line_keys)
        .agg(
            *alias_columns(
                amounts="map_from_entries(collect_list(struct(month, amount)))"
            )
        )
        .withColumn("months", report_months)
        .selectExpr("*", "explode(months) AS month")
        .selectExpr(
            *line_keys, "month", "nvl(try_element_at(amounts, month), 0) AS amount"
        )
    )


def with_subtotals(lines: DataFrame) -> DataFrame:
    """Add a ``level`` column to ``statement_lines`` output, plus section subtotals and all-month totals for the P&L."""
    grouping_sets = [
        ["statement", "section", "line_item", "month"],
        ["statement", "section", "month"],
        ["statement", "section", "line_item"],
        ["statement", "section"],
    ]
    level = "concat(IF(grouping(line_item) = 0, 'line', 'section'), IF(grouping(month) = 0, '', '_total'))"
    return (
        lines.groupingSets(grouping_sets, *grouping_sets[0])
        .agg(*alias_columns(level=level, amount=total("amount")))
        .filter("statement = 'PL' OR level = 'line'")
        .select("statement", "level", "section", "line_item", "month", "amount")
    )


def sort_statement_lines(lines: DataFrame) -> DataFrame:
    """Sort by standard section order, line item and month, placing each total after its detail rows."""
    return lines.orderBy(
        section_order(), F.asc_nulls_last("line_item"), F.asc_nulls_last("month")
    )


def pl_monthly_columns(activity: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Pivot P&L lines into columns ``m01`` to ``m12`` and a total for each calendar year."""
    month_aggs = {
        f"m{month:02d}": total("shown", where=f"month(month) = {month}")
        for month in range(1, 13)
    }
    return (
        activity.filter("statement = 'PL'")
        .withColumns(
            {
                "year": F.year("month"),
                "section_order": section_order(),
                "shown": F.expr(_DISPLAY_AMOUNT_SQL),
            }
        )
        .groupBy(*by, "year", "section", "line_item", "section_order")
        .agg(*alias_columns(**month_aggs, ytd_total=total("shown")))
    )


def pl_year_over_year(
    activity: DataFrame, through: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compare monthly and year-to-date P&L section amounts with the same period in the prior year."""
    series_keys = (*by, "section")
    monthly = (
        activity.filter("statement = 'PL'")
        .groupBy(*series_keys, "month")
        .agg(*alias_columns(amount=total(_DISPLAY_AMOUNT_SQL)))
    )
    window = time_series_window(series_keys, month_index("month"))
    return (
        fill_gaps(monthly, series_keys, through)
        .withColumn(
            "ytd_amount",
            F.sum("amount").over(time_series_window([*series_keys, F.year("month")])),
        )
        .withColumns(
            {
                f"prior_{name}": F.lag(name, 12).over(window)
                for name in ("amount", "ytd_amount")
            }
        )
        .select(
            "*",
            *alias_columns(
                change="amount - prior_amount",
                change_pct=relative_change("amount", "prior_amount"),
                trend=classify_trend(
                    "change", higher_is_better=_in_sections(chart.REVENUE)
                ),
            ),
        )
    )
