"""Catalog of the library's named queries and their reference SQL.

A named query is a public function ``(spark, data_dir)`` in a package's ``queries`` module. If its
result can be expressed in SQL, the reference is ``sql/<name>.sql`` in the same package. That SQL
targets DuckDB, favors clarity, and is used only to verify the Spark implementation.
"""

import inspect
import re
from collections.abc import Callable
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame

PACKAGES = (
    "reports",
    "plans",
    "sources",
    "dumps",
    "audits",
    "analytics",
    "models",
    "streaming",
    "drilldowns",
)


def named_queries() -> dict[str, Callable[..., DataFrame]]:
    """Discover the named queries in each package and return them by name."""
    queries = {}
    for package in PACKAGES:
        module = import_module(f"wardledger.{package}.queries")
        for name, function in inspect.getmembers(module, inspect.isfunction):
            if function.__module__ == module.__name__ and not name.startswith("_"):
                queries[name] = function
    return queries


def sql_files() -> dict[str, Path]:
    """Return the SQL file paths by name, for both named queries and shared subqueries."""
    return {
        path.stem: path for path in sorted(Path(__file__).parent.glob("*/sql/*.sql"))
    }


def load_sql(name: str) -> str:
    """Load a SQL statement and expand its placeholders."""
    return expand_sql(sql_files()[name].read_text(encoding="utf-8"))


def expand_sql(template: str) -> str:
    """Replace each ``${name}`` placeholder with the named statement, in parentheses."""
    return re.sub(r"\$\{(\w+)\}", lambda match: f"(\n{load_sql(match[1])})", template)
