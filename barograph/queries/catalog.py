"""Look up queries by name, along with the DuckDB reference SQL for their expected results."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from barograph.queries import (
    ingestion,
    models,
    operations,
    quality,
    reports,
    series,
    spatial,
    streams,
    warehouse,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingestion,
    warehouse,
    reports,
    quality,
    operations,
    series,
    spatial,
    streams,
    models,
)

_SQL_DIR = resources.files(__package__) / "sql"


def all_queries() -> dict[str, Query]:
    """Return all queries, keyed by function name."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def has_sql(name: str) -> bool:
    """Return whether a query has reference SQL. Approximate and model queries have none."""
    return (_SQL_DIR / f"{name}.sql").is_file()


def duckdb_sql(name: str) -> str:
    """Build a single DuckDB statement that runs a query over views named after the input tables.

    A SQL file can declare dependencies: a ``-- uses: a, b`` line includes those files as named CTEs.
    """
    cte_bodies: dict[str, str] = {}

    def load_cte(cte_name: str) -> None:
        path = (
            _SQL_DIR / f"{cte_name}.sql"
            if has_sql(cte_name)
            else _SQL_DIR / "shared" / f"{cte_name}.sql"
        )
        sql = path.read_text(encoding="utf-8")
        for dependencies in re.findall(r"^-- uses: (.+)$", sql, re.MULTILINE):
            for dependency in dependencies.split(", "):
                load_cte(dependency)
        cte_bodies.setdefault(cte_name, sql)

    load_cte(name)
    ctes = ",\n".join(
        f"{cte_name} AS (\n{sql})" for cte_name, sql in cte_bodies.items()
    )
    return f"WITH {ctes}\nSELECT * FROM {name}"
