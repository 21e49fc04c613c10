"""Range joins of integers against possibly overlapping intervals, using only equi-joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import alias_columns

_NUM_BLOCK_LEVELS = 32


def match_values_to_ranges(
    df: DataFrame, value_col: str, ranges: DataFrame, rule_col: str
) -> DataFrame:
    """For each distinct 32-bit value in ``value_col`` covered by a range, return the minimum ``rule_col`` of those ranges.

    Ranges run from ``low`` to ``high``, inclusive. Each is split into aligned bins with power-of-two widths, at most
    two per width, and each bin keeps only its minimum rule. Each value then probes one bin per width, so the cost is
    linear in the number of values plus the number of ranges, regardless of range width or overlap.
    """
    levels = F.explode(F.sequence(F.lit(0), F.lit(_NUM_BLOCK_LEVELS - 1))).alias(
        "level"
    )
    bin_bounds = alias_columns(
        first_bin="-shiftright(-bigint(low), level)",
        last_bin="shiftright(bigint(high) + 1, level) - 1",
    )
    bins = (
        ranges.select("low", "high", rule_col, levels)
        .select("*", *bin_bounds)
        .filter("first_bin <= last_bin")
        .select(
            "level", F.explode(F.array("first_bin", "last_bin")).alias("bin"), rule_col
        )
        .groupBy("level", "bin")
        .agg(F.min(rule_col).alias(rule_col))
    )
    probes = df.select(value_col).distinct().select("*", levels)
    matches = probes.select(
        "*", *alias_columns(bin=f"shiftright(bigint({value_col}), level)")
    ).join(bins, ["level", "bin"])
    return matches.groupBy(value_col).agg(F.min(rule_col).alias(rule_col))
