"""Parse CSV lines, resolving columns by name from each file's own header.

The input is a table of physical lines, ``(file_id, line_no, line_text)``, in which line 1 is the header. Files may
have reordered, extra or missing columns. Only the headers are joined; lines are not shuffled.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.csv_fields import TEXT, FieldFormat, split_fields
from tallyhouse.operators.reshape import compute_once
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import stage

# Field values treated as null, whether quoted or not.
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN")

INTEGER = FieldFormat("bigint", "-?[0-9]{1,18}")
PLAIN_DECIMAL = FieldFormat("double", rf"{INTEGER.pattern}(?:\.[0-9]+)?")
# Tools that store nullable integer columns as floating point export them with a trailing ".0".
WHOLE_NUMBER = FieldFormat("bigint", INTEGER.pattern, ignored_suffix=".0")

# Supported column types, ordered from narrowest to widest.
TYPE_FORMATS = {"bigint": WHOLE_NUMBER, "double": PLAIN_DECIMAL, "string": TEXT}


def read_headers(lines: DataFrame, separator: str) -> DataFrame:
    """Return ``(file_id, names)`` for each file with a parseable header, staged to avoid rescanning the lines."""
    headers = compute_once(
        lines.filter(F.col("line_no") == 1), names=split_fields("line_text", separator)
    )
    return stage(headers.select("file_id", "names").dropna())


def get_header_names(headers: DataFrame) -> list[str]:
    """Return the distinct names from ``read_headers``, sorted by their earliest position in any file."""
    names = (
        headers.select(F.posexplode("names").alias("at", "name"))
        .groupBy("name")
        .agg(F.min("at"))
    )
    return [
        name for name, _ in sorted(names.collect(), key=lambda row: (row[1], row[0]))
    ]


def column_names(names: Iterable[str], taken: Iterable[str] = ()) -> dict[str, str]:
    """Map header names to unique column names, numbering any that are empty or collide (Spark ignores case)."""
    columns = {}
    used_names = {"", *map(str.lower, taken)}
    for name in names:
        candidates = (f"{name}_{suffix}" if suffix > 1 else name for suffix in count(1))
        columns[name] = next(
            column for column in candidates if column.lower() not in used_names
        )
        used_names.add(columns[name].lower())
    return columns


def infer_type_rank(text: Column) -> Column:
    """Return the index in ``TYPE_FORMATS`` of the narrowest type that fits the value, or null for null input."""
    return (
        F.when(INTEGER.fits(text), 0)
        .when(PLAIN_DECIMAL.fits(text), 1)
        .when(text.isNotNull(), 2)
    )


def _split_data_lines(
    lines: DataFrame, separator: str, layouts: DataFrame
) -> DataFrame:
    data_lines = skew_aware_join(
        lines.filter(F.col("line_no") > 1), layouts, ["file_id"], "left"
    )
    return compute_once(data_lines, fields=split_fields("line_text", separator))


def parse_lines(
    lines: DataFrame,
    separator: str,
    schema: str,
    header_name: Callable[[str], str] = str,
    null_tokens: Sequence[str] = NULL_TOKENS,
) -> DataFrame:
    """Parse each data line into a typed ``row`` and a ``fault`` code, which is null for valid rows.

    ``header_name`` maps a schema column to its name in the headers. Columns missing from a header are null, columns
    not in the schema are ignored, and duplicate header names resolve to the first occurrence.
    """
    formats = {
        field.name: _get_type_format(field.dataType.simpleString())
        for field in StructType.fromDDL(schema)
    }
    positions = F.array(
        *[
            F.array_position("names", header_name(name)).cast("int") - 1
            for name in formats
        ]
    )
    layouts = read_headers(lines, separator).select(
        "file_id", F.size("names").alias("width"), positions.alias("at")
    )
    fields = F.col("fields")

    def get_raw_value(index: int) -> Column:
        text = F.get(fields, F.col("at")[index])
        return F.when(~text.isin(*null_tokens), text)

    aligned = compute_once(
        _split_data_lines(lines, separator, layouts),
        texts=F.array(*map(get_raw_value, range(len(formats)))),
    )
    raw_values = {name: F.col("texts")[index] for index, name in enumerate(formats)}
    typed = compute_once(
        aligned,
        row=F.struct(
            *[fmt.read(raw_values[name]).alias(name) for name, fmt in formats.items()]
        ),
    )

    error_code = (
        F.when(F.isnull("width"), "no_header")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != F.col("width"), "field_count")
    )
    for name, fmt in formats.items():
        if fmt is not TEXT:
            error_code = error_code.when(
                raw_values[name].isNotNull() & F.col("row")[name].isNull(),
                f"bad_{name}",
            )
    return typed.select(*lines.columns, "row", error_code.alias("fault"))


def _get_type_format(data_type: str) -> FieldFormat:
    if data_type not in TYPE_FORMATS:
        raise ValueError(
            f"a CSV column is one of {', '.join(TYPE_FORMATS)}, not {data_type}"
        )
    return TYPE_FORMATS[data_type]


def get_valid_rows(parsed: DataFrame) -> DataFrame:
    """Return the valid, typed rows from the output of ``parse_lines``."""
    return parsed.filter(F.isnull("fault")).select("row.*")


def get_malformed_lines(parsed: DataFrame) -> DataFrame:
    """Return the lines that ``parse_lines`` rejected, with their ``fault`` code."""
    return parsed.filter(F.isnotnull("fault")).drop("row")


def infer_column_types(
    lines: DataFrame, separator: str, null_tokens: Sequence[str] = NULL_TOKENS
) -> DataFrame:
    """Infer the narrowest type for each column of each file, using all lines whose field count matches the header.

    Columns with no non-null values default to ``string``.
    """
    headers = read_headers(lines, separator)
    data_lines = _split_data_lines(
        lines, separator, headers.select("file_id", F.size("names").alias("width"))
    )
    valid_lines = data_lines.filter(F.size("fields") == F.col("width"))
    values = valid_lines.select("file_id", F.posexplode("fields").alias("at", "text"))
    names = headers.select("file_id", F.posexplode("names").alias("at", "column_name"))

    text = F.col("text")
    is_null_token = text.isin(*null_tokens)
    stats = values.groupBy("file_id", "at").agg(
        F.count_if(is_null_token).alias("null_values"),
        F.count_if(~is_null_token).alias("filled_values"),
        F.max(F.when(~is_null_token, infer_type_rank(text))).alias("breadth"),
    )
    columns = names.join(stats, ["file_id", "at"], "left").fillna(
        {"null_values": 0, "filled_values": 0, "breadth": 2}
    )
    return columns.select(
        "file_id",
        (F.col("at") + 1).alias("column_pos"),
        "column_name",
        "null_values",
        "filled_values",
        F.lit(list(TYPE_FORMATS))[F.col("breadth")].alias("inferred_type"),
    )
