"""Read and write bucketed tables: partitioned by one column, and bucketed and sorted by a join key.

Tables with matching bucket specs can be joined and aggregated on that key without a shuffle. Spark gets bucketing
metadata only from its catalog, so each reading session registers the directories as an external table, and no
persistent metastore is required. Each partition is registered with its own location, so it can be replaced without
moving the others.
"""

from __future__ import annotations

import hashlib
import threading
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tallymill.functions.columns import quoted, text_literal
from tallymill.runtime.storage import Storage

_NULL_KEY = str(None)
_NULL_IN_FOLDER_NAMES = "__HIVE_DEFAULT_PARTITION__"
_registration_lock = threading.Lock()
_table_name_prefix: ContextVar[str] = ContextVar("name_prefix", default="tallymill_")


class BucketSpec(NamedTuple):
    """Table layout: one directory per ``partition_by`` value (including null), with ``count`` buckets of one file each."""

    partition_by: str
    column: str
    count: int


def write_bucketed(df: DataFrame, path: str, buckets: BucketSpec) -> dict[str, str]:
    """Write a bucketed table to a new directory and return its partition subdirectories, keyed by ``str(value)``."""
    storage = Storage(df.sparkSession, path)
    location = storage.qualified(path)
    name = _table_name(location)
    prefix = f"{buckets.partition_by}="
    writer = df.repartition(buckets.count, buckets.column).write.partitionBy(
        buckets.partition_by
    )
    writer.bucketBy(buckets.count, buckets.column).sortBy(buckets.column).saveAsTable(
        name, "parquet", path=location
    )
    # The table is external, so dropping it does not delete the data files.
    df.sparkSession.sql(f"DROP TABLE {name}")
    partition_dirs = {
        subdir.removeprefix(prefix): subdir
        for subdir in storage.names(path)
        if subdir.startswith(prefix)
    }
    return {
        _NULL_KEY if value == _NULL_IN_FOLDER_NAMES else value: subdir
        for value, subdir in partition_dirs.items()
    }


def read_bucketed(
    spark: SparkSession,
    partition_paths: Mapping[str, str],
    schema: StructType,
    buckets: BucketSpec,
) -> DataFrame:
    """Read one or more partition directories, possibly from different writes, as a single bucketed table."""
    storage = Storage(spark, min(partition_paths.values()))
    locations = tuple(
        (key, storage.qualified(path)) for key, path in sorted(partition_paths.items())
    )
    name = _table_name(repr(locations))
    with _registration_lock:
        _register_bucketed_table(
            spark, name, locations, schema.toNullable().toDDL(), buckets
        )
    return spark.table(name)


@contextmanager
def catalog_scope(spark: SparkSession) -> Iterator[None]:
    """On exit, drop the tables registered within the ``with`` block from the catalog, keeping their data files.

    Table names get a unique prefix, so other readers of the same directories are unaffected.
    """
    prefix = f"tallymill_{uuid.uuid4().hex[:12]}_"
    token = _table_name_prefix.set(prefix)
    try:
        yield
    finally:
        _table_name_prefix.reset(token)
        for table in spark.sql(f"SHOW TABLES IN default LIKE '{prefix}*'").collect():
            spark.sql(f"DROP TABLE default.{table.tableName}")


def _table_name(location: str) -> str:
    return f"default.{_table_name_prefix.get()}{hashlib.sha256(location.encode()).hexdigest()[:24]}"


@cache
def _register_bucketed_table(
    spark: SparkSession,
    name: str,
    locations: tuple[tuple[str, str], ...],
    columns: str,
    buckets: BucketSpec,
) -> None:
    bucket_col = quoted(buckets.column)
    partition_col = quoted(buckets.partition_by)
    table_location = text_literal(locations[0][1].rpartition("/")[0])
    spark.sql(
        f"""
        CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet PARTITIONED BY ({partition_col})
        CLUSTERED BY ({bucket_col}) SORTED BY ({bucket_col}) INTO {buckets.count} BUCKETS LOCATION {table_location}"""
    )
    partition_clauses = (
        f"PARTITION ({partition_col} = {'NULL' if key == _NULL_KEY else text_literal(key)}) LOCATION {text_literal(path)}"
        for key, path in locations
    )
    spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(partition_clauses)}")
