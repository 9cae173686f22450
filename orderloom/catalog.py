"""Registry of named queries: functions that take ``(spark, data_dir)`` and run a job on a directory of tables.

Queries never modify ``data_dir``. Any output is written to a new directory under
``spark.checkpoint.dir``.
"""

from __future__ import annotations

import importlib
import inspect
import pkgutil
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

Query = Callable[[SparkSession, str], DataFrame]

_PACKAGE_FOLDER = Path(__file__).parent
_QUERY_PACKAGES = (
    "analytics",
    "models",
    "plans",
    "quality",
    "reports",
    "steps",
    "streaming",
)
_INCLUDE_PATTERN = re.compile(r"^-- include (\S+)$", re.MULTILINE)
_queries: dict[str, Query] = {}


def query(function: Query) -> Query:
    """Register ``function`` in the catalog under its own name."""
    _queries[function.__name__] = function
    return function


def all_queries() -> dict[str, Query]:
    """Import the query modules and return all registered purchase-order queries, sorted by name."""
    for package in _QUERY_PACKAGES:
        for module in pkgutil.iter_modules(
            [str(_PACKAGE_FOLDER / package)], f"{__package__}.{package}."
        ):
            importlib.import_module(module.name)
    return dict(sorted(_queries.items()))


def equivalent_sql(function: Query) -> str | None:
    """Return the equivalent DuckDB SQL for a query, or None if it cannot be expressed in SQL.

    The SQL is read from ``sql/<name>.sql`` next to the query's module. Each ``-- include <path>`` line
    is expanded to common table expressions shared by multiple statements.
    """
    path = Path(inspect.getfile(function)).parent / "sql" / f"{function.__name__}.sql"
    return _read_sql(path) if path.exists() else None


def _read_sql(path: Path) -> str:
    sql = path.read_text(encoding="utf-8").strip()
    return _INCLUDE_PATTERN.sub(
        lambda match: _read_sql(_PACKAGE_FOLDER / match[1]), sql
    )
