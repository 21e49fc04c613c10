"""Joins and filters on an integer key that minimize the rows scanned and shuffled for very large tables.

These functions first run a small eager job on the lookup table. The large side is scanned once.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from heapq import nlargest
from itertools import accumulate, batched, chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import Expr, any_of, as_column, alias_columns
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

_PREFIX_BITS = 13


def in_any_range(key: str, ranges: Iterable[Sequence[int | None]]) -> Column:
    """Build a predicate that tests whether ``key`` is in any of the inclusive ranges. Ranges with null bounds are empty."""
    merged: list[list[int]] = []
    for low, high in sorted(
        tuple(bounds) for bounds in ranges if bounds[0] is not None
    ):
        if merged and low <= merged[-1][1] + 1:
            merged[-1][1] = max(merged[-1][1], high)
        else:
            merged.append([low, high])
    return any_of(F.col(key).between(low, high) for low, high in merged)


def in_key_ranges(wanted: DataFrame, key: str, per: Expr | None = None) -> Column:
    """Build a predicate from the min and max ``key`` in ``wanted``, optionally ``per`` month or other small grouping.

    Apply it before joining with ``wanted``: literal bounds enable file skipping, while a join does not. Extracts are
    written in entry order, so a few months or one streaming micro-batch need only a small fraction of the files.
    """
    groups = wanted.groupBy(*([] if per is None else [as_column(per)]))
    return in_any_range(
        key, (row[-2:] for row in groups.agg(F.min(key), F.max(key)).collect())
    )


def compute_key_ranges(
    rows: DataFrame, key: str, most: int = 16
) -> list[tuple[int, int]]:
    """Return up to ``most`` ranges covering all keys, split at the widest gaps so that outliers do not widen them.

    Keys are first bucketed by their leading bits, so the number of buckets is bounded regardless of the row count.
    """
    shift_sql = f"greatest(int(log2(abs(double({key})) + 1)) - {_PREFIX_BITS}, 0)"
    buckets = rows.filter(f"{key} IS NOT NULL").groupBy(
        F.expr(f"shiftleft(shiftright({key}, {shift_sql}), {shift_sql})")
    )
    bucket_ranges = sorted(
        row[-2:] for row in buckets.agg(F.min(key), F.max(key)).collect()
    )
    if not bucket_ranges:
        return []
    running_max = list(accumulate((high for _, high in bucket_ranges), max))
    gaps = [
        (prev_high, low)
        for prev_high, (low, _) in zip(running_max, bucket_ranges[1:])
        if low > prev_high + 1
    ]
    widest_gaps = sorted(nlargest(most - 1, gaps, key=lambda gap: gap[1] - gap[0]))
    return list(
        batched([bucket_ranges[0][0], *chain(*widest_gaps), running_max[-1]], 2)
    )


# Ids are mostly consecutive, so sets of ids are stored as bitsets of 64-bit words, one bit per id.
def _word_index(key: str) -> str:
    return f"shiftright({key}, 6)"


def _bit_mask(key: str) -> str:
    return f"shiftleft(1L, int({key} & 63))"


def bit_set(
    rows: DataFrame, key: str, by: Sequence[str] = (), *others: Column
) -> DataFrame:
    """Encode each group's keys as a bitset of ``word`` (index) and ``held`` (bitmask) rows, with any extra aggregates."""
    return rows.groupBy(*by, *alias_columns(word=_word_index(key))).agg(
        *alias_columns(held=f"bit_or({_bit_mask(key)})"), *others
    )


def union_bitsets(bitsets: DataFrame) -> DataFrame:
    return bitsets.groupBy("word").agg(*alias_columns(held="bit_or(held)"))


def bitset_difference(bitsets: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the keys that are in ``bitsets`` but not in the ``other`` bitset."""
    joined = bitsets.join(other.selectExpr("word", "held AS also_held"), "word", "left")
    missing_bits = joined.selectExpr(
        "word", "held & ~nvl(also_held, 0) AS bits"
    ).filter("bits <> 0")
    bit_positions = missing_bits.selectExpr(
        "*", "explode(sequence(0, 63)) AS place"
    ).filter("getbit(bits, place) = 1")
    return bit_positions.selectExpr(f"shiftleft(word, 6) + place AS {key}")


def with_bitset_membership(
    rows: DataFrame, bitset: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the materialized ``bitset`` contains the row's key."""
    return (
        rows.join(
            broadcast_if_small(bitset), F.expr(f"{_word_index(key)} = word"), "left"
        )
        .withColumn(flag, F.expr(f"nvl(held & {_bit_mask(key)}, 0) <> 0"))
        .drop("word", "held")
    )


def with_exists_flag(
    rows: DataFrame, table: DataFrame, key: str, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column indicating whether the row's key is in ``table``. Keys may repeat; nulls never match.

    The table's keys are materialized as a bitset, which has 1/64 as many rows when ids are consecutive. The bitset can
    be broadcast even when the table is far too large, which avoids shuffling ``rows``. Above the size limit the join
    falls back to a shuffle, and adaptive query execution splits skewed partitions.
    """
    return with_bitset_membership(rows, materialize(bit_set(table, key)), key, flag)


def having_match(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left semi join ``rows`` to ``table`` using ``with_exists_flag``."""
    return (
        with_exists_flag(rows, table, key, "has_match")
        .filter("has_match")
        .drop("has_match")
    )


def anti_join(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left anti join ``rows`` to ``table`` using ``with_exists_flag``."""
    return (
        with_exists_flag(rows, table, key, "has_match")
        .filter("NOT has_match")
        .drop("has_match")
    )


def count_distinct_keys(rows: DataFrame, key: str) -> DataFrame:
    """Return a single row with the exact distinct count of ``key`` as ``distinct_keys``."""
    return bit_set(rows, key).agg(
        *alias_columns(distinct_keys="nvl(sum(bit_count(held)), 0)")
    )
