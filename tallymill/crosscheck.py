"""Reference implementations of the queries in DuckDB SQL, used by the tests to verify the Spark results.

Each lives in a ``sql`` directory next to its Spark query and favours readability over speed. Extracts
are exposed as views of the same name, ``$name`` references the result of another statement, and
``read_money(text)`` and the other ``CAST_MACROS`` expand to the rules for casting strings to typed values.
"""

from __future__ import annotations

import re
from functools import cache
from pathlib import Path
from string import Template

_IS_NUMBER = r"regexp_full_match(@, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_TIME_OF_DAY = r"[T ]([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d+)?(Z|[+-]\d\d(:?\d\d)?)?"
_IS_TIMESTAMP = rf"regexp_full_match(@, ' *\d\d\d\d-\d\d-\d\d({_TIME_OF_DAY})? *')"
CAST_MACROS = {
    "money": f"CASE WHEN {_IS_NUMBER} THEN try_cast(trim(@, ' ') AS decimal(18, 2)) END",
    "double": f"CASE WHEN {_IS_NUMBER} AND isfinite(try_cast(@ AS double)) THEN try_cast(@ AS double) END",
    "id": r"CASE WHEN regexp_full_match(@, '\d+') THEN try_cast(@ AS bigint) END",
    "time": rf"""CASE WHEN {_IS_TIMESTAMP} THEN try_cast(trim(@, ' ') || CASE
        WHEN length(trim(@, ' ')) = 10 THEN 'T00:00:00Z' WHEN regexp_matches(@, ':.*[Z+-]') THEN '' ELSE 'Z'
        END AS timestamptz) END""",
}


def _expand_cast_macros(sql: str) -> str:
    return re.sub(
        r"read_(\w+)\(([^()]*)\)",
        lambda match: CAST_MACROS[match[1]].replace("@", f"({match[2]})"),
        sql,
    )


@cache
def statements() -> dict[str, Template]:
    return {
        path.stem: Template(_expand_cast_macros(path.read_text()))
        for path in Path(__file__).parent.glob("*/sql/*.sql")
    }


def _resolve_dependencies(name: str) -> list[str]:
    """Return a statement's transitive dependencies in topological order."""
    direct_deps = statements()[name].get_identifiers()
    return list(
        dict.fromkeys(
            upstream
            for dep in direct_deps
            for upstream in (*_resolve_dependencies(dep), dep)
        )
    )


def build_query(name: str) -> str:
    """Render a statement as a self-contained query, with its dependencies as CTEs."""
    aliases = {dep: f"rows_of_{dep}" for dep in _resolve_dependencies(name)}
    sql_by_name = {
        key: statements()[key].safe_substitute(aliases) for key in (*aliases, name)
    }
    if not aliases:
        return sql_by_name[name]
    ctes = ",\n".join(
        f"{alias} AS (\n{sql_by_name[dep]})" for dep, alias in aliases.items()
    )
    return f"WITH {ctes}\nSELECT * FROM (\n{sql_by_name[name]})"
