"""Deduplication and upserts for versioned records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallymill.operators.matching import with_exists_flag
from tallymill.operators.series import union_all
from tallymill.runtime.sizing import broadcast_if_small


def get_latest_records(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the latest record for each key according to ``order_by``. Ties are assumed to be duplicates.

    Hot keys do not cause skew: Spark plans this filter as a partial top-1 (``WindowGroupLimit``)
    before the shuffle, so each task emits one row per key. Unlike ``max_by`` over a struct,
    this still allows column pruning.
    """
    window = Window.partitionBy(*keys).orderBy(*map(F.desc, order_by))
    return (
        df.withColumn("recency", F.row_number().over(window))
        .filter("recency = 1")
        .drop("recency")
    )


def upsert_if_newer(
    stored: DataFrame,
    incoming: DataFrame,
    key: str,
    version_col: str,
    update_action: str,
) -> DataFrame:
    """Upsert ``incoming`` into ``stored``. Both must have one row per key.

    An incoming row updates a stored row only if its ``version_col`` is strictly greater. All of its columns are
    then applied, including nulls; columns missing from ``incoming`` keep their stored values. The added ``action``
    column is ``inserted``, ``kept`` or the value of ``update_action``.
    Avoids a full outer join, which would shuffle the stored table regardless of the incoming batch size.
    """
    candidates = incoming.select(key, F.struct(*incoming.columns).alias("candidate"))
    is_newer = F.col("candidate")[version_col] > F.col(version_col)
    merged_cols = {
        name: F.when(is_newer, F.col("candidate")[name]).otherwise(F.col(name))
        for name in incoming.columns
    }
    merged = (
        stored.join(broadcast_if_small(candidates), key, "left")
        .withColumns(
            {**merged_cols, "action": F.when(is_newer, update_action).otherwise("kept")}
        )
        .drop("candidate")
    )
    inserts = with_exists_flag(incoming, stored, key, "is_stored").filter(
        "NOT is_stored"
    )
    return union_all(
        merged, inserts.drop("is_stored").withColumn("action", F.lit("inserted"))
    )
