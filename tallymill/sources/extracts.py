"""Read extracts from a data folder. Each is a file or folder named ``<table>.parquet``, ``.csv`` or ``.json``."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime.storage import Storage
from tallymill.sources.formats import FILE_FORMATS, READ_OPTIONS, validate_format
from tallymill.sources.schemas import ERP_SCHEMAS, SCHEMAS


def _detect_format(spark: SparkSession, data_dir: str, name: str) -> str | None:
    storage = Storage(spark, data_dir)
    return next(
        (
            suffix
            for suffix in FILE_FORMATS
            if storage.exists(f"{data_dir}/{name}.{suffix}")
        ),
        None,
    )


def _require_format(spark: SparkSession, data_dir: str, name: str) -> str:
    if file_format := _detect_format(spark, data_dir, name):
        return file_format
    raise FileNotFoundError(
        f"there is no extract {name} in {data_dir} as any of {', '.join(FILE_FORMATS)}"
    )


def extract_path(spark: SparkSession, data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.{_require_format(spark, data_dir, name)}"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return read_file(spark, extract_path(spark, data_dir, name), SCHEMAS[name])


def read_file(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a file or folder, inferring the format from its extension."""
    file_format = validate_format(path.rstrip("/").rpartition(".")[2])
    return spark.read.load(path, file_format, schema, **READ_OPTIONS[file_format])


def read_optional_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an extract, or return an empty DataFrame if it does not exist."""
    if _detect_format(spark, data_dir, name):
        return read_table(spark, data_dir, name)
    return spark.createDataFrame([], SCHEMAS[name])


def read_stream(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read an extract as a streaming file source."""
    file_format = _require_format(spark, data_dir, name)
    path = f"{data_dir}/{name}.{file_format}"
    if Storage(spark, data_dir).is_file(path):
        # The file source accepts a single file only as a glob. For a folder, a glob would hide partition columns.
        path = f"{data_dir}/{{{name}.{file_format}}}"
    # The default maxFileAge skips late-arriving files whose timestamp is over a week older than the newest file's.
    options = {
        **READ_OPTIONS[file_format],
        "maxFilesPerTrigger": files_per_batch,
        "maxFileAge": "36500d",
    }
    return spark.readStream.load(path, file_format, SCHEMAS[name], **options)


def run_erp_query(
    spark: SparkSession,
    data_dir: str,
    query: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a Spark SQL query with each available ERP table exposed as a CTE of the same name.

    The query is wrapped in a subquery, where DDL and DML are syntax errors, so it cannot modify a table, and the
    session's existing views are unaffected. This guards against mistakes but is not a sandbox: the query can still
    read anything the session can.
    """
    tables = {
        name: read_table(spark, data_dir, name)
        for name in ERP_SCHEMAS
        if _detect_format(spark, data_dir, name)
    }
    if not tables:
        raise FileNotFoundError(f"there are no ERP extracts in {data_dir}")
    ctes = ", ".join(f"{name} AS (SELECT * FROM {{{name}}})" for name in tables)
    escaped_query = (
        query.strip().removesuffix(";").replace("{", "{{").replace("}", "}}")
    )
    return spark.sql(
        f"WITH {ctes} SELECT * FROM (\n{escaped_query}\n)",
        dict(parameters or {}),
        **tables,
    )
