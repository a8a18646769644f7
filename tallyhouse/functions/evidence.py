"""Serialize rows as human-readable text to include with findings."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# By default, Spark omits null fields from JSON and truncates timestamps to milliseconds.
LOSSLESS_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def row_json(row: Column | str) -> Column:
    """Serialize a struct to a JSON object, preserving field order and null fields."""
    return F.to_json(row, LOSSLESS_JSON_OPTIONS)


def delimited_payload(fields: Sequence[Column], separator: str = "|") -> Column:
    """Concatenate fields with ``separator``. Return null if any field is null, so that positions never shift."""
    first, *rest = [field.cast("string") for field in fields]
    return F.concat(first, *[F.concat(F.lit(separator), field) for field in rest])
