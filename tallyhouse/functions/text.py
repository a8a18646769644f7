"""String matching and normalization."""

from __future__ import annotations

import re
import string
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import as_column

# Placeholder for a missing first or last name in a stored full name.
MISSING_NAME = "None"


def fold_case(text: Column | str) -> Column:
    """Lowercase ASCII letters only, unlike ``lower``, which also converts non-ASCII characters."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _keyword_pattern(keywords: Sequence[str]) -> str:
    """Build a case-insensitive regex matching any keyword. Java's ``i`` flag applies to ASCII letters only."""
    return f"(?i:{'|'.join(re.escape(keyword) for keyword in keywords)})"


def contains_any(text: Column | str, keywords: Sequence[str]) -> Column:
    """Check whether the text contains any keyword as a substring, ignoring ASCII case."""
    return as_column(text).rlike(_keyword_pattern(keywords))


def contains_word(text: Column | str, keywords: Sequence[str]) -> Column:
    """Check whether any keyword occurs as a whole word (no adjacent ASCII letter or digit), ignoring ASCII case."""
    return as_column(text).rlike(
        f"(?<![A-Za-z0-9]){_keyword_pattern(keywords)}(?![A-Za-z0-9])"
    )


def equals_ignoring_case(text: Column | str, value: str) -> Column:
    """Check whether the untrimmed text equals ``value``, ignoring ASCII case."""
    return as_column(text).rlike(rf"\A{_keyword_pattern([value])}\z")


def null_default(text: Column | str, default: str) -> Column:
    """Replace null text with ``default``."""
    return F.coalesce(text, F.lit(default))


def full_name(first_name: Column | str, last_name: Column | str) -> Column:
    """Join the first and last name with a space. The result is never null and is not trimmed."""
    return F.concat_ws(
        " ",
        null_default(first_name, MISSING_NAME),
        null_default(last_name, MISSING_NAME),
    )


def normalize_name(name: Column | str) -> Column:
    """Lowercase a name (Unicode-aware), trim surrounding spaces and collapse repeated spaces."""
    return F.regexp_replace(F.trim(F.lower(name)), " {2,}", " ")


def digits_only(text: Column | str) -> Column:
    """Remove all characters except the digits 0-9."""
    return F.regexp_replace(text, "[^0-9]+", "")


def concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names of all true conditions, or an empty string if there are none."""
    return F.concat_ws(
        ",", *[F.when(condition, name) for name, condition in conditions.items()]
    )
