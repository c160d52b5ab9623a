"""Query registry and loader for the queries' reference SQL.

The reference SQL uses the DuckDB dialect and reads views named after the input tables. Tests use
it to verify results independently. In a SQL file, `{{name}}` references the result of `name.sql`.
`{{name over some_log}}` substitutes the result of `some_log.sql` for the stored log, and
`{{name over live}}` substitutes the warehouse's live state for the source tables.
"""

from __future__ import annotations

import importlib
import inspect
import re
from collections.abc import Callable
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from changeloom.queries.workspace import Inputs

Query = Callable[[SparkSession, Inputs], DataFrame]

GROUPS = (
    "ingestion",
    "models",
    "warehouse",
    "reports",
    "checks",
    "audits",
    "monitoring",
    "upkeep",
)

_INCLUDE_PATTERN = re.compile(r"\{\{(\w+)(?: over (\w+))?\}\}")


def all_queries() -> dict[str, Query]:
    """Return the public functions defined in the `GROUPS` modules, keyed by name."""
    modules = [importlib.import_module(f"{__package__}.{group}") for group in GROUPS]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and name[0] != "_"
    }


def sql_statements() -> dict[str, str]:
    """Return the reference SQL for each query that has a SQL file, keyed by name."""
    return {
        name: sql_statement(name) for name in all_queries() if name in _read_sql_files()
    }


def sql_statement(query_name: str) -> str:
    """Render `<query_name>.sql` as a self-contained statement, expanding includes into CTEs."""
    ctes: dict[str, str] = {}

    def add_cte(name: str, source: str | None) -> str:
        alias = f"{name}_over_{source}" if source else name
        if alias not in ctes:
            sql = _INCLUDE_PATTERN.sub(
                lambda match: add_cte(match[1], match[2] or source),
                _read_sql_files()[name],
            )
            if source == "live":
                sql = re.sub(
                    r"\bsrc_(\w+)", lambda match: add_cte(f"live_{match[1]}", None), sql
                )
            elif source:
                sql = sql.replace("cdc_events", add_cte(source, None))
            ctes[alias] = sql
        return alias

    add_cte(query_name, None)
    cte_definitions = ",\n".join(f"{alias} AS (\n{sql})" for alias, sql in ctes.items())
    return f"WITH {cte_definitions}\nSELECT * FROM {query_name}"


@cache
def _read_sql_files() -> dict[str, str]:
    return {
        path.stem: path.read_text() for path in Path(__file__).parent.glob("*/*.sql")
    }
