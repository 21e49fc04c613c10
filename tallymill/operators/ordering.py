"""Global row numbering for large tables."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.functions.columns import literal_struct_array, alias_columns
from tallymill.runtime.scratch import materialize

# The lower 33 bits of monotonically_increasing_id hold the row offset within a partition.
_ROW_OFFSET_BITS = 33
_PARTITION_ROW_OFFSET_SQL = f"monotonically_increasing_id() & {2**_ROW_OFFSET_BITS - 1}"


@contextmanager
def numbered(rows: DataFrame, order: Sequence[Column]) -> Iterator[DataFrame]:
    """Yield the sorted rows with a consecutive, 1-based ``row_no``. ``order`` must have no ties.

    A global ``row_number`` would run in a single task. Instead, each range partition numbers its own rows
    and adds the sizes of the preceding partitions. Persisting fixes the sampled partition boundaries, so a
    partition lost with its executor is recomputed with the same rows. If the session's cache is cleared inside
    the context and the boundaries change, reading fails rather than returning incorrect row numbers.
    """
    sorted_df = rows.orderBy(*order).persist()
    try:
        partition_counts = dict(
            sorted_df.groupBy(F.spark_partition_id()).count().collect()
        )
        sizes = [
            partition_counts.get(partition_id, 0)
            for partition_id in range(max(partition_counts, default=0) + 1)
        ]
        partition_extents = literal_struct_array(
            zip(sizes, accumulate(sizes), strict=True), size="bigint", last_no="bigint"
        )
        indexed_df = sorted_df.select(
            "*",
            *alias_columns(
                extent=F.get(partition_extents, F.spark_partition_id()),
                place=_PARTITION_ROW_OFFSET_SQL,
            ),
        )
        row_no = "IF(place < extent.size, extent.last_no - extent.size + place + 1, raise_error('sorted ranges moved'))"
        yield indexed_df.select(*rows.columns, *alias_columns(row_no=row_no))
    finally:
        sorted_df.unpersist()


def with_global_row_number(
    rows: DataFrame, order: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Sort and materialize the rows, adding a consecutive, 0-based row number as ``output_col``.

    Tied rows get distinct numbers. If ``order`` starts with a grouping key, each group's numbers are consecutive.
    This can rank rows within groups of any size, whereas a window would process each group in a single task.
    Sorting samples the input, so materialize expensive inputs first.
    """
    indexed_df = materialize(
        rows.orderBy(*order).withColumn(output_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(output_col, _ROW_OFFSET_BITS).cast("int")
    partition_counts = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (partition_counts.get(i, 0) for i in range(max(partition_counts, default=0))),
        initial=0,
    )
    partition_offset = F.get(
        literal_struct_array(zip(offsets), first="bigint"), partition_id
    )["first"]
    return indexed_df.withColumn(
        output_col,
        partition_offset + F.col(output_col).bitwiseAND(2**_ROW_OFFSET_BITS - 1),
    )
