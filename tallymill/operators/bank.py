"""Bank reconciliation: match statement lines one-to-one with ledger cash entries (items).

Matching is greedy, so each line's match depends on all earlier ones. However, within a subsidiary and amount, items are
matched in FIFO order, so one day's lines match a contiguous run of items. Only these runs are computed sequentially,
from one row per day. The serial work is therefore bounded by the number of days, even for the most frequent amount,
while the lines and items themselves are numbered and joined in parallel.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns, sql_in_list
from tallymill.functions.dates import utc_date
from tallymill.functions.measures import MONEY_TYPE
from tallymill.operators.billing import PAYMENT, SUPPLIER_PAYMENT, documents
from tallymill.operators.ordering import with_global_row_number
from tallymill.operators.series import union_all

STATEMENT_SCHEMA = (
    f"bank_id bigint, subsidiary_id bigint, bank_date date, amount {MONEY_TYPE}"
)

# Each day's run starts at the oldest unmatched item in the lookback window and cannot extend past the newest one.
_RUN_START_SQL = "greatest(try_element_at(runs, -1).stop, day.oldest)"
_MATCH_RUNS_SQL = f"""aggregate(
    days,
    CAST(array() AS array<struct<day int, first_line bigint, start bigint, stop bigint>>),
    (runs, day) -> array_append(runs, struct(
        day.day, day.first_line, {_RUN_START_SQL} AS start, least({_RUN_START_SQL} + day.n_lines, day.newest + 1) AS stop)))"""


def payments_as_statement(transactions: DataFrame, lines: DataFrame) -> DataFrame:
    """Build a synthetic bank statement with one line per customer or supplier payment, dated when it was entered."""
    totals = (
        lines.filter("is_mainline = 'T'")
        .groupBy("transaction_id")
        .agg(*alias_columns(paid="sum(amount)"))
    )
    payments = documents(transactions, [PAYMENT, SUPPLIER_PAYMENT]).join(
        totals, "transaction_id"
    )
    signed_amount = f"IF({sql_in_list('tran_type', [PAYMENT])}, paid, -paid)"
    statement_cols = alias_columns(
        bank_id="transaction_id", bank_date=utc_date("created_at"), amount=signed_amount
    )
    return payments.select("subsidiary_id", *statement_cols)


def filter_nonzero_amounts(df: DataFrame) -> DataFrame:
    """Cast ``amount`` to ``MONEY_TYPE`` and drop rows where it is zero or null."""
    return df.withColumn("amount", F.col("amount").cast(MONEY_TYPE)).filter(
        "amount <> 0"
    )


def match_statement(
    statement: DataFrame, items: DataFrame, window_days: int
) -> DataFrame:
    """Return one row per matched pair (``matched``), unmatched line (``bank_only``) and unmatched item (``book_only``).

    Statement lines follow ``STATEMENT_SCHEMA``; items have ``transaction_id``, ``line_no``, ``subsidiary_id``,
    ``book_date`` and ``amount``. In date and ID order, each line is matched to the oldest unmatched item with the same
    subsidiary and amount, dated up to ``window_days`` before it. Null subsidiaries match each other; rows without a
    date remain unmatched.
    """
    if window_days < 0:
        raise ValueError("window_days must not be negative")
    match_key = F.struct("subsidiary_id", "amount").alias("kind")
    lines = statement.select(
        match_key, "bank_id", "bank_date", *alias_columns(day="unix_date(bank_date)")
    )
    lines = with_global_row_number(lines, ["kind", "day", "bank_id"], "line")
    items = items.select(
        match_key,
        "transaction_id",
        "line_no",
        "book_date",
        *alias_columns(day="unix_date(book_date)"),
    )
    items = with_global_row_number(
        items, ["kind", "day", "transaction_id", "line_no"], "item"
    )

    # Give each unmatched line a unique negative join key that matches no item, to avoid skew on a single key.
    item_key_sql = (
        "IF(start + line - first_line < stop, start + line - first_line, -1 - line)"
    )
    lines_with_runs = lines.join(
        _compute_match_runs(lines, items, window_days), ["kind", "day"], "left"
    )
    return (
        lines_with_runs.select(
            "line",
            "bank_id",
            "bank_date",
            *alias_columns(bank="kind", item=item_key_sql),
        )
        .join(items, "item", "full")
        .select(
            "bank_id",
            "transaction_id",
            "line_no",
            *alias_columns(
                subsidiary_id="nvl(bank, kind).subsidiary_id",
                amount="nvl(bank, kind).amount",
            ),
            "bank_date",
            "book_date",
            *alias_columns(
                status="IF(line IS NULL, 'book_only', IF(kind IS NULL, 'bank_only', 'matched'))"
            ),
        )
    )


def _compute_match_runs(
    lines: DataFrame, items: DataFrame, window_days: int
) -> DataFrame:
    """Return, per ``kind`` and ``day``, the item range ``[start, stop)`` matched to lines from ``first_line`` on."""
    lookback_window = (
        Window.partitionBy("kind").orderBy("day").rangeBetween(-window_days, 0)
    )
    return (
        union_all(lines, items)
        .filter("day IS NOT NULL")
        .groupBy("kind", "day")
        .agg(
            *alias_columns(
                first_line="min(line)",
                n_lines="count(line)",
                first_item="min(item)",
                last_item="max(item)",
            )
        )
        .withColumns(
            {
                "oldest": F.min("first_item").over(lookback_window),
                "newest": F.max("last_item").over(lookback_window),
            }
        )
        .filter("n_lines > 0 AND oldest IS NOT NULL")
        .groupBy("kind")
        .agg(
            *alias_columns(
                days="sort_array(collect_list(struct(day, first_line, n_lines, oldest, newest)))"
            )
        )
        .select("kind", F.inline(F.expr(_MATCH_RUNS_SQL)))
    )
