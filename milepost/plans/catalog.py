"""Discover the named queries and load the reference SQL that defines their expected results."""

import inspect
import re
from collections.abc import Callable
from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from milepost.plans import (
    connectivity,
    dashboards,
    episodes,
    ingest,
    learning,
    live,
    places,
    registry,
    routes,
    storage,
    summaries,
    traces,
)

Query = Callable[[SparkSession, str], DataFrame]

QUERY_MODULES = (
    ingest,
    summaries,
    storage,
    dashboards,
    connectivity,
    registry,
    routes,
    traces,
    episodes,
    places,
    live,
    learning,
)

_SQL_DIR = files(__package__) / "sql"


def get_named_queries() -> dict[str, Query]:
    """Return all queries keyed by name, in ``QUERY_MODULES`` order."""
    return {
        name: function
        for module in QUERY_MODULES
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def load_sql_statements() -> dict[str, str]:
    """Load the reference DuckDB SQL for each query that has an exact SQL equivalent."""
    names = (
        entry.name.removesuffix(".sql")
        for entry in _SQL_DIR.iterdir()
        if entry.is_file()
    )
    return {name: load_sql_statement(name) for name in sorted(names)}


def load_sql_statement(name: str) -> str:
    """Load a SQL file, replacing each ``${other}`` with that file's SQL as a subquery."""
    sql = (_SQL_DIR / f"{name}.sql").read_text(encoding="utf-8")
    return re.sub(
        r"\$\{([\w/]+)}", lambda match: f"(\n{load_sql_statement(match[1])})", sql
    )
