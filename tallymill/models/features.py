"""Build labelled examples for the models. To avoid target leakage, features use only data known before the outcome."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns
from tallymill.functions.dates import timestamp_literal, month_index
from tallymill.operators.billing import CREDIT_NOTE, INVOICE, PAYMENT, documents
from tallymill.operators.series import sum_by_keys, time_series_window

DEAL_FEATURES = ("pipeline_id", "owner_id", "lead_source", "log_amount", "has_amount")
CHURN_FEATURES = (
    "industry",
    "subsidiary",
    "log_arr",
    "log_tenure",
    "since_last_month",
    "since_last_quarter",
    "credit_notes",
    "unpaid_month",
    "unpaid_quarter",
    "unpaid_ever",
)
# Amounts are divided by this value before the log transform, which keeps the features near zero.
_DEFAULT_DEAL_AMOUNT = 5_000


def _rounded_log(sql_expr: str, steps: int) -> Column:
    """Return the natural log rounded to the nearest ``1 / steps``, so that similar examples can be aggregated."""
    return F.expr(f"rint(ln({sql_expr}) * {steps}) / {steps}")


def build_deal_examples(deals: DataFrame, test_from: date) -> DataFrame:
    """Return deals with their features and ``split``: ``open``, or else ``train`` or ``test`` by close date.

    Closed deals without a close date are dropped. The creation date is deliberately not a feature:
    lost deals close sooner, so it would bias the model against recent deals.
    """
    closed_at = F.col("closed_at")
    cutoff = timestamp_literal(test_from)
    split = (
        F.when(F.col("is_open"), "open")
        .when(closed_at < cutoff, "train")
        .when(closed_at >= cutoff, "test")
    )
    derived = alias_columns(
        split=split,
        label="CASE WHEN NOT is_open THEN is_won END",
        has_amount="amount > 0",
        log_amount=_rounded_log(
            f"IF(amount > 0, double(amount) / {_DEFAULT_DEAL_AMOUNT}, 1)", steps=4
        ),
    )
    return (
        deals.select("*", *derived)
        .select("deal_id", "split", "label", *DEAL_FEATURES)
        .filter("split IS NOT NULL")
    )


def _count_to_category(count: Column, max_count: int) -> Column:
    """Clip a count to ``[0, max_count]`` and treat it as categorical, because its effect is highly nonlinear."""
    return F.least(F.greatest(count, F.lit(0)), F.lit(max_count)).cast("string")


def build_churn_examples(
    arr: DataFrame, transactions: DataFrame, segments: DataFrame, horizon: int
) -> DataFrame:
    """Return one example per paying customer and month; ``label`` is true if no ARR remains ``horizon`` months later.

    The churn signals are ARR contraction, credit notes, and invoices that outnumber payments. The label
    is only valid if the month at the horizon is complete.
    """
    events = documents(transactions, [INVOICE, PAYMENT, CREDIT_NOTE]).selectExpr(
        "customer_id",
        "month",
        f"int(tran_type = '{INVOICE}') - int(tran_type = '{PAYMENT}') AS unpaid",
        f"int(tran_type = '{CREDIT_NOTE}') AS credited",
    )
    monthly = sum_by_keys(
        ["customer_id", "month"], arr.select("customer_id", "month", "arr"), events
    )
    customer_window = time_series_window(["customer_id"], "month_no")
    cumulative_window = customer_window
    quarter_window = customer_window.rangeBetween(-2, 0)

    def arr_at_offset(months: int) -> Column:
        return F.max("arr").over(customer_window.rangeBetween(months, months))

    def arr_change_sign(months: int) -> Column:
        return F.nvl(
            F.signum(F.col("arr") - arr_at_offset(-months)).cast("string"),
            F.lit("unbilled"),
        )

    derived = alias_columns(
        label=F.nvl(arr_at_offset(horizon), F.lit(0)) <= 0,
        tenure=F.col("month_no") - F.min("month_no").over(cumulative_window) + 1,
        since_last_month=arr_change_sign(1),
        since_last_quarter=arr_change_sign(3),
        credit_notes=_count_to_category(F.sum("credited").over(quarter_window), 2),
        unpaid_month=_count_to_category(F.col("unpaid"), 1),
        unpaid_quarter=_count_to_category(F.sum("unpaid").over(quarter_window), 3),
        unpaid_ever=_count_to_category(F.sum("unpaid").over(cumulative_window), 5),
    )
    profile_features = alias_columns(
        subsidiary="string(subsidiary_id)",
        log_arr=_rounded_log(f"double(arr) / {_DEFAULT_DEAL_AMOUNT}", steps=2),
        log_tenure=_rounded_log("tenure", steps=1),
    )
    return (
        monthly.withColumn("month_no", month_index("month"))
        .select("customer_id", "month", "arr", *derived)
        .filter("arr > 0")
        .join(segments, "customer_id")
        .select("*", *profile_features)
        .select("customer_id", "month", "arr", "label", *CHURN_FEATURES)
    )
