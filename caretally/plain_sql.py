"""Unoptimized reference implementations of the queries in DuckDB SQL.

Each statement has its own file in the ``sql`` directory next to the queries. A statement can
reference raw tables, shared definitions from ``_definitions.sql`` and other statements by name.
The tests compare each query, run with default parameters, against its reference SQL.
"""

from __future__ import annotations

import re
from importlib.resources import files

_SQL_FILES = {
    file.name.removesuffix(".sql"): file
    for package in ("plans", "streaming")
    for file in (files("caretally") / package / "sql").iterdir()
    if file.name.endswith(".sql")
}


def list_sql_queries() -> list[str]:
    """Return the names of the queries that have reference SQL."""
    return sorted(name for name in _SQL_FILES if not name.startswith("_"))


def load_sql(name: str) -> str:
    """Return a query's reference SQL, with the shared definitions and its dependencies as CTEs."""
    return (
        _SQL_FILES["_definitions"].read_text(encoding="utf-8")
        + f"FROM ({_build_sql_with_ctes(name)})"
    )


def _build_sql_with_ctes(name: str) -> str:
    statement = _SQL_FILES[name].read_text(encoding="utf-8")
    dependencies = sorted(
        set(re.findall(r"(?:FROM|JOIN) (\w+)", statement)) & set(_SQL_FILES)
    )
    ctes = ", ".join(f"{dep} AS ({_build_sql_with_ctes(dep)})" for dep in dependencies)
    return f"WITH {ctes} FROM ({statement})" if dependencies else statement
