"""Ratios, monetary totals and number formatting."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions import as_column

MONEY_TOTAL_TYPE = "decimal(22,2)"


def ratio(numerator: Column | str, denominator: Column | str) -> Column:
    """Return ``numerator / denominator`` as a double, or null if ``denominator`` is zero."""
    return F.try_divide(
        as_column(numerator).cast("double"), as_column(denominator).cast("double")
    )


def percentage(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide, then multiply by 100. The order affects rounding: 23 of 160 rounds to 14.37, not 14.38."""
    return ratio(numerator, denominator) * 100


def total(values: Column | str) -> Column:
    """Sum the values in a group, returning zero for empty or all-null input."""
    return F.coalesce(F.sum(values), F.lit(0))


def money_total(amounts: Column | str) -> Column:
    """Sum the amounts in a group as an exact decimal, returning zero for empty or all-null input."""
    return total(amounts).cast(MONEY_TOTAL_TYPE)


def wide_product(left_count: Column | str, right_count: Column | str) -> Column:
    """Multiply two row counts as exact decimals. A few billion rows on each side would overflow a ``bigint``."""
    return as_column(left_count).cast("decimal(18,0)") * as_column(right_count).cast(
        "decimal(18,0)"
    )


def floor_to_multiple(number: Column | str, step: Column | int) -> Column:
    """Round an integer down (toward negative infinity) to a multiple of ``step``."""
    return as_column(number) - F.pmod(number, F.lit(step))


def format_decimal(number: Column | str) -> Column:
    """Format a double with one to six decimal places and no scientific notation."""
    number = as_column(number)
    # Casting is the fast path; fall back to format_string for values that do not fit in a decimal.
    formatted = F.coalesce(
        number.try_cast("decimal(38,6)").cast("string"), F.format_string("%.6f", number)
    )
    return F.when(number.isNotNull(), F.regexp_replace(formatted, "0{1,5}$", ""))
