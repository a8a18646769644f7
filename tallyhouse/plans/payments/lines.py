"""Line parsing for payment files. All transformations are row-level and also work on streaming DataFrames."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.csv_fields import TEXT, FieldFormat, split_fields
from tallyhouse.operators.reshape import compute_once

SEPARATOR = ","

_ID_FORMAT = FieldFormat("bigint", "[0-9]{1,18}")
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"

# Field names and formats, in file order. All fields except payment_id may be empty, which is parsed as null.
FIELDS = {
    "payment_id": _ID_FORMAT,
    "user_id": _ID_FORMAT,
    "amount": FieldFormat("decimal(12,2)", r"-?[0-9]{1,10}\.[0-9]{2}"),
    "due_date": FieldFormat("date", _DATE_PATTERN),
    "paid_at": FieldFormat(
        "timestamp_ntz", f"{_DATE_PATTERN} (?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
    ),
    "channel": TEXT,
    "memo": TEXT,
}
HEADER = SEPARATOR.join(FIELDS)


def is_data_line() -> Column:
    """Return whether the line comes after its file's header."""
    return F.col("line_no") > 1


def classify_lines(lines: DataFrame) -> DataFrame:
    """Add a typed ``payment`` struct and a rejection ``reason``, which is null for valid lines."""
    text, fields = F.col("line_text"), F.col("fields")
    values = {
        name: F.nullif(F.get(fields, position), F.lit(""))
        for position, name in enumerate(FIELDS)
    }
    parsed = compute_once(
        compute_once(lines, fields=split_fields(text, SEPARATOR)),
        payment=F.struct(
            *[
                field_format.read(values[name]).alias(name)
                for name, field_format in FIELDS.items()
            ]
        ),
    )
    reason = (
        F.when(~is_data_line(), "header")
        .when(text == "", "blank")
        .when(text == HEADER, "repeated_header")
        .when(fields.isNull(), "bad_quoting")
        .when(F.size(fields) != len(FIELDS), "field_count")
    )
    for name, field_format in FIELDS.items():
        if field_format is not TEXT:
            is_null = F.isnull(f"payment.{name}")
            reason = reason.when(
                is_null if name == "payment_id" else is_null & values[name].isNotNull(),
                f"bad_{name}",
            )
    return parsed.select(*lines.columns, "payment", reason.alias("reason"))


def select_payments(classified: DataFrame) -> DataFrame:
    """Return the valid lines from ``classify_lines``, with the payment struct flattened into columns."""
    return (
        classified.filter(F.isnull("reason"))
        .select("*", "payment.*")
        .drop("payment", "reason")
    )


def select_rejects(classified: DataFrame) -> DataFrame:
    """Return the invalid data lines from ``classify_lines``, with their rejection reason."""
    return classified.filter(is_data_line() & F.isnotnull("reason")).drop("payment")


def parse_valid_payments(lines: DataFrame) -> DataFrame:
    """Parse lines and return the valid payments, without deduplicating."""
    return select_payments(classify_lines(lines))
