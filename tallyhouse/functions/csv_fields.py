"""Strict parsing of delimited lines.

Spark's CSV reader tolerates stray quotes, short rows, and loosely formatted numbers and dates. Jobs that must
account for every line need to detect malformed input, so these expressions return null instead of a best guess.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import as_column

# Marks the start of each field during unquoting. It contains a line terminator, so it cannot occur within a line.
_FIELD_SENTINEL = "\r\n\x1f"


def split_fields(line: Column | str, separator: str) -> Column:
    """Split a line into unquoted field values, or return null if the quoting is malformed.

    A valid field either contains no double quotes or separators, or is fully enclosed in double quotes with inner
    quotes escaped by doubling.
    """
    if len(separator) != 1 or separator == '"':
        raise ValueError(
            f"a separator is one character other than the double quote, not {separator!r}"
        )
    line = as_column(line)
    escaped_sep = re.escape(separator)
    # Possessive quantifiers keep matching linear and avoid stack overflows on long lines.
    field_pattern = f'{escaped_sep}(?:"((?:[^"]++|"")*+)"|([^"{escaped_sep}]*+))'
    delimited = F.concat(F.lit(separator), line)
    unquoted = F.replace(
        F.regexp_replace(delimited, field_pattern, f"{_FIELD_SENTINEL}$1$2"),
        F.lit('""'),
        F.lit('"'),
    )
    parsed_fields = F.split(
        F.substr(unquoted, F.lit(len(_FIELD_SENTINEL) + 1)), _FIELD_SENTINEL
    )
    is_well_formed = delimited.rlike(rf"\A(?:{field_pattern})++\z")
    return F.when(~line.contains('"'), F.split(line, escaped_sep)).when(
        is_well_formed, parsed_fields
    )


@dataclass(frozen=True)
class FieldFormat:
    """The required text format for values of a Spark type. Without a pattern, any string is accepted."""

    data_type: str
    pattern: str | None = None
    ignored_suffix: str | None = None

    def fits(self, text: Column) -> Column:
        """Check whether the entire string matches this format."""
        if self.pattern is None:
            return text.isNotNull()
        suffix = f"(?:{re.escape(self.ignored_suffix)})?" if self.ignored_suffix else ""
        return text.rlike(rf"\A(?:{self.pattern}){suffix}\z")

    def read(self, text: Column) -> Column:
        """Parse text as ``data_type``. Return null for a format mismatch or an invalid value, such as 30 February."""
        if self.pattern is None:
            return text
        value = (
            F.substring_index(text, self.ignored_suffix, 1)
            if self.ignored_suffix
            else text
        )
        return F.when(self.fits(text), value.try_cast(self.data_type))


TEXT = FieldFormat("string")
