"""File-level change tracking for jobs that read extracts incrementally.

A file is identified by its path, size and modification time, so a rewritten file appears as a removal and an addition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tallymill.sources.extracts import extract_path

_FILE_ID = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"


def list_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Return ``extract``, ``file_id``, ``path``, ``bytes`` and ``modified_at`` for each file without opening it."""
    return spark.read.load(
        extract_path(spark, data_dir, name), "binaryFile"
    ).selectExpr(
        f"'{name}' AS extract",
        f"{_FILE_ID} AS file_id",
        "path",
        "length AS bytes",
        "modificationTime AS modified_at",
    )


def read_rows_from_files(
    extract_df: DataFrame, files_df: DataFrame | None
) -> DataFrame:
    """Return rows from the given files (all if None) with their ``file_id``. Spark prunes the other files.

    The file ids are collected to the driver, which already holds the extract's full file listing.
    """
    if files_df is not None:
        file_ids = ", ".join(
            f"{row.file_id}L" for row in files_df.select("file_id").collect()
        )
        extract_df = extract_df.filter(
            f"{_FILE_ID} IN ({file_ids})" if file_ids else "false"
        )
    return extract_df.selectExpr("*", f"{_FILE_ID} AS file_id")
