"""Column expressions that use only Spark built-in functions, so no rows are serialized to Python."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(column: Column | str) -> Column:
    """Return a Column from either a Column or a column name, as Spark's built-in functions do."""
    return F.col(column) if isinstance(column, str) else column


def quote_identifier(name: str) -> str:
    """Quote a column name for use in SQL, escaping any backticks."""
    return f"`{name.replace('`', '``')}`"


def named(name: str) -> Column:
    """Return the column with this exact name, even if it contains a dot."""
    return as_column(quote_identifier(name))
