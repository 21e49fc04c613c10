"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``.

A result that several branches or actions need is written there once. Unlike a cache, the table
outlives a lost executor, and its real size tells Spark whether it may be broadcast.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession

from tallymill.runtime.concurrency import run_concurrently
from tallymill.runtime.storage import Storage

_active_scope: ContextVar[ExitStack | None] = ContextVar("open_scope", default=None)


@cache
def _local_root() -> str:
    return tempfile.mkdtemp(prefix="tallymill-")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared scratch directory."""
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = _local_root()
    return f"{root.rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables materialized within the ``with`` block or decorated job."""
    with ExitStack() as scope:
        scope.callback(_active_scope.reset, _active_scope.set(scope))
        yield


def materialize(frame: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Eagerly write a DataFrame to a scratch table and read it back.

    The table is deleted when the enclosing ``scratch_scope`` exits, or at application exit if there is none.
    Set ``partition_by`` to enable partition pruning on that column.
    """
    spark = frame.sparkSession
    path = new_scratch_path(spark, "scratch")
    storage = Storage(spark, path)
    try:
        (
            frame.hint("rebalance", partition_by) if partition_by else frame
        ).write.parquet(path, None, partition_by)
    finally:
        if scope := _active_scope.get():
            scope.callback(storage.remove, path)
        else:
            storage.remove_at_exit(path)
    return spark.read.schema(frame.schema).parquet(path)


def materialize_all(*frames: DataFrame) -> list[DataFrame]:
    return run_concurrently(
        frames[0].sparkSession, *(partial(materialize, frame) for frame in frames)
    )


def materialize_with_settings(
    settings: Mapping[str, str],
    df: DataFrame,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Materialize ``transform(df)`` with SQL config overrides in a cloned session, leaving the caller's unchanged."""
    spark = df.sparkSession
    cloned_session = SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession()
    )
    for key, value in settings.items():
        cloned_session.conf.set(key, value)
    return _rebind_to_session(
        spark, materialize(transform(_rebind_to_session(cloned_session, df)))
    )


def _rebind_to_session(spark: SparkSession, frame: DataFrame) -> DataFrame:
    view_name = f"tallymill_{uuid.uuid4().hex}"
    frame.createGlobalTempView(view_name)
    try:
        return spark.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
