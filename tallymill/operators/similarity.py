"""Exact Jaccard set similarity join using prefix filtering (Bayardo et al., 2007; Xiao et al., 2008).

When all sets are sorted in one global order, rarest element first, two sets that meet the threshold must share an element
in their prefixes. Only prefix elements are used as join keys, so very common elements, such as the letters of "Ltd",
generate no candidate pairs.
"""

from __future__ import annotations

from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import expand_struct_once, alias_columns
from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small

_MAX_PAIRS_PER_SALT = 10**6
_THRESHOLD_DIGITS = 9
_PAIR_COUNT_SQL = "double(count_if(is_left)) * count_if(NOT is_left)"


def normalize_name(name_col: str) -> Column:
    """Lowercase a name and remove everything except Unicode letters and decimal digits."""
    return F.regexp_replace(F.lower(name_col), r"[^\p{L}\p{Nd}]+", "")


def trigrams(chars_col: str) -> Column:
    """Return the distinct trigrams of an array of at least three characters."""
    trigrams_sql = f"transform(sequence(1, size({chars_col}) - 2), start -> array_join(slice({chars_col}, start, 3), ''))"
    return F.array_distinct(F.expr(trigrams_sql))


def set_similarity_join(
    left: DataFrame,
    right: DataFrame,
    threshold: Decimal | float,
    pairs_per_slice: int = _MAX_PAIRS_PER_SALT,
) -> DataFrame:
    """Return one row of ``left_set``, ``right_set`` and ``similarity`` for each pair that meets the threshold.

    Both inputs must have a ``set_id`` and its distinct ``elements``. Skewed prefix elements that generate more than
    ``pairs_per_slice`` candidate pairs are salted, which does not affect the result.
    """
    threshold_fraction = Fraction(str(threshold)).limit_denominator(
        10**_THRESHOLD_DIGITS
    )
    if not 0 < threshold_fraction <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    numerator = f"{threshold_fraction.numerator}L"
    denominator = f"{threshold_fraction.denominator}L"
    prefixes = _sort_elements_by_frequency(left, right).selectExpr(
        "*",
        f"posexplode(slice(elements, 1, int(n * ({denominator} - {numerator}) DIV {denominator}) + 1)) AS (place, element)",
    )
    pair_counts = (
        prefixes.groupBy("element")
        .agg(*alias_columns(n_left="count_if(is_left)", pairs=_PAIR_COUNT_SQL))
        .filter("pairs > 0")
    )
    salt_counts = pair_counts.selectExpr(
        "element", f"least(ceil(pairs / {pairs_per_slice}), n_left) AS n_slices"
    )
    prefixes = prefixes.join(broadcast_if_small(materialize(salt_counts)), "element")
    set_struct = F.struct("set_id", "elements", "n", "place")
    salted_left = prefixes.filter("is_left").select(
        "element",
        *alias_columns(slice="pmod(xxhash64(set_id), n_slices)", a=set_struct),
    )
    replicated_right = prefixes.filter("NOT is_left").select(
        "element",
        *alias_columns(slice="explode(sequence(0L, n_slices - 1))", b=set_struct),
    )

    def meets_threshold_sql(overlap: str) -> str:
        return f"{overlap} * ({numerator} + {denominator}) >= {numerator} * (a.n + b.n)"

    # Emit each pair only for its first shared element, which deduplicates pairs without a shuffle.
    return (
        salted_left.join(replicated_right.hint("merge"), ["element", "slice"])
        .filter(meets_threshold_sql("least(a.n - a.place, b.n - b.place)"))
        .select(
            "*",
            expand_struct_once(
                F.expr("struct(array_intersect(a.elements, b.elements) AS shared)")
            ),
        )
        .filter(f"shared[0] = element AND {meets_threshold_sql('size(shared)')}")
        .withColumn("similarity", F.expr("size(shared) / (a.n + b.n - size(shared))"))
        .select(*alias_columns(left_set="a.set_id", right_set="b.set_id"), "similarity")
    )


def _sort_elements_by_frequency(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the sets from both inputs, each with its size ``n`` and its elements sorted by ascending candidate pair count."""
    combined_df = left.withColumn("is_left", F.lit(True)).unionByName(
        right.withColumn("is_left", F.lit(False))
    )
    exploded_df = combined_df.select(
        "is_left", "set_id", F.explode("elements").alias("element")
    )
    pair_counts = broadcast_if_small(
        materialize(
            exploded_df.groupBy("element").agg(*alias_columns(pairs=_PAIR_COUNT_SQL))
        )
    )
    aggregates = alias_columns(
        elements="sort_array(collect_list(struct(pairs, element))).element",
        n="count(*)",
    )
    return materialize(
        exploded_df.join(pair_counts, "element")
        .groupBy("is_left", "set_id")
        .agg(*aggregates)
    )
