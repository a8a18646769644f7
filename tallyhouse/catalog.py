"""Registry of named queries and their reference SQL definitions."""

from __future__ import annotations

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.integrity import queries as integrity
from tallyhouse.plans.payments import queries as payments
from tallyhouse.plans.reconciliation import queries as reconciliation
from tallyhouse.plans.users import queries as users
from tallyhouse.streaming import queries as streams

Query = Callable[[SparkSession, str], DataFrame]

_INCLUDE = re.compile(r"^-- include (\S+)$", re.MULTILINE)


def all_queries() -> dict[str, Query]:
    """Return the ``queries`` modules' public functions by name. Each takes a session and an input table directory."""
    return {
        name: function
        for module in (users, payments, reconciliation, integrity, streams)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def sql_definition(query: Query) -> str | None:
    """Return the query's equivalent DuckDB SQL over the input tables, or None for estimates and models.

    Each ``-- include <path in the package>`` line is expanded to the shared CTEs in that file.
    """
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return _read_sql(path) if path.exists() else None


def _read_sql(path: Path) -> str:
    return _INCLUDE.sub(
        lambda match: _read_sql(Path(__file__).parent / match[1]),
        path.read_text("utf-8"),
    )
