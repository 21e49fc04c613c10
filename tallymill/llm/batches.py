"""Run vectorized NumPy and Arrow code over a DataFrame in size-bounded batches."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from itertools import groupby, pairwise
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

Columns = Mapping[str, Any]
"""Columnar output: a mapping from column name to a list, NumPy array or Arrow array."""

PACKED_SCHEMA = "range long, packed binary"
CHUNK_BYTES = 2**18
BATCH_BYTES = 2**20
_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_OVERHEAD_BYTES = 64


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Regroup batches into chunks of whole rows, each with about ``chunk_bytes`` of string data."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        string_columns = (
            column
            for column in batch.columns
            if column.type in (pa.string(), pa.large_string())
        )
        row_sizes = sum(
            pc.binary_length(column).fill_null(0).to_numpy()
            for column in string_columns
        )
        offsets = buffered_bytes + lengths_to_offsets(row_sizes + _ROW_OVERHEAD_BYTES)
        start = 0
        for stop in np.flatnonzero(np.diff(offsets // chunk_bytes)) + 1:
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer, start = [], stop
        if start < len(batch):
            buffer.append(batch[start:])
        buffered_bytes = offsets[-1] % chunk_bytes
    if buffer:
        yield pa.concat_batches(buffer)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to the iterator of Arrow batches in each partition.

    The JVM and Python hold several off-heap copies of each batch, so this sets a byte limit on Arrow batches
    unless the session already has one.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, schema=arrow_schema)
        # The Python worker is reused across tasks and would otherwise retain its peak memory while idle.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to chunks of rows, so memory scales with the chunk size or longest text, not the partition size."""
    return map_partitions(
        df, lambda batches: map(func, iter_chunks(batches, chunk_bytes)), schema
    )


def reduce_ranges(
    packed_df: DataFrame,
    merge_func: Callable[[int, Iterator[list[bytes]]], Columns],
    schema: str,
) -> DataFrame:
    """Shuffle serialized partial results (``packed``) by key range (``range``) and merge them within each range.

    This shuffles one row per range, whereas an aggregation would shuffle one per key. ``merge_func`` receives the range
    id and its payloads one batch at a time, so a range does not have to fit in memory before it is merged.
    """

    def split_by_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            boundaries = np.flatnonzero(np.diff(batch["range"].to_numpy())) + 1
            yield from (
                batch[start:stop]
                for start, stop in pairwise([0, *boundaries, len(batch)])
            )

    def merge_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for range_id, range_batches in groupby(
            split_by_range(batches), lambda batch: batch["range"][0].as_py()
        ):
            yield merge_func(
                range_id, (batch["packed"].to_pylist() for batch in range_batches)
            )

    return map_partitions(
        packed_df.repartition("range").sortWithinPartitions("range"),
        merge_partition,
        schema,
    )


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
