"""Helpers for building column lists and embedding configuration in a query plan as literals."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

Expr = Column | str
"""A Column or a SQL string: either a column name such as ``"amount"`` or an expression such as ``"a - b"``."""


def as_column(expr: Expr) -> Column:
    return F.expr(expr) if isinstance(expr, str) else expr


def alias_columns(**exprs: Expr) -> list[Column]:
    """Alias each expression with its keyword name, for use in ``select`` and ``agg``."""
    return [as_column(expr).alias(name) for name, expr in exprs.items()]


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(or_, conditions, F.lit(False))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def text_literal(text: str) -> str:
    """Escape text as a SQL string literal, also preventing Spark's ``${...}`` variable substitution."""
    return "'" + re.sub(r"['\\$]", lambda match: rf"\u{ord(match[0]):04x}", text) + "'"


def sql_in_list(column: str, values: Iterable[str]) -> str:
    """Build a SQL ``IN`` predicate for a string column."""
    return f"{quoted(column)} IN ({', '.join(map(text_literal, values))})"


def literal_struct_array(rows: Iterable[Sequence], **types: str) -> Column:
    """Build a literal array of structs from a few config rows, with field names and types given as keywords.

    Searching or exploding the literal replaces a range join or a cross join with a projection.
    """
    records = [dict(zip(types, row, strict=True)) for row in rows]
    fields = ", ".join(f"{name} {data_type}" for name, data_type in types.items())
    return F.from_json(
        F.lit(json.dumps(records, default=str)),
        f"array<struct<{fields}>>",
        {"mode": "FAILFAST"},
    )


def first_match(rows: Column, predicate: Callable[[Column], Column]) -> Column:
    """Return the first array element that satisfies the predicate, or null."""
    return F.get(F.filter(rows, predicate), 0)


def expand_struct_once(struct: Column) -> Column:
    """Expand an expensive struct expression into columns, evaluating it once per row.

    Predicate pushdown copies a projected expression into every downstream filter, but Spark does
    not push a filter through a generator.
    """
    return F.inline(F.array(struct))
