"""DataFrame helpers shared by the operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallymill.runtime.scratch import materialize
from tallymill.runtime.sizing import broadcast_if_small


def coalesce_empty(column: str | Column) -> Column:
    return F.coalesce(column, F.lit(""))


def select_texts(docs: DataFrame, *extra_columns: str | Column) -> DataFrame:
    """Select ``doc_id``, ``text`` as non-null valid UTF-8, and any extra columns."""
    return docs.select(
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(coalesce_empty("text")).alias("text"),
        *extra_columns,
    )


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark does not eliminate common subexpressions in lambdas."""
    return F.transform(F.array(value), body)[0]


def prepare_lookup_table(df: DataFrame) -> DataFrame:
    """Materialize the lookup side of a many-to-one join to guard against key skew on the other side.

    A small table is broadcast. A large one gets its own shuffle, which lets adaptive query execution split skewed
    partitions; it cannot do so when the join reads directly from an aggregate.
    """
    return broadcast_if_small(materialize(df))


def exclude_documents(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose ``doc_id`` is not in ``rejected``, using a null-safe anti join."""
    rejected_ids = prepare_lookup_table(rejected.select("doc_id"))
    return docs.join(
        rejected_ids, docs["doc_id"].eqNullSafe(rejected_ids["doc_id"]), "left_anti"
    )
