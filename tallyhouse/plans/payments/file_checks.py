"""File-level checks for payment files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import SLICE, SlicedWindow, group_sum, running_sum
from tallyhouse.plans.payments.lines import (
    FIELDS,
    classify_lines,
    is_data_line,
    parse_valid_payments,
)


def count_file_records(lines: DataFrame) -> DataFrame:
    """Count each file's physical lines (excluding the header), blank lines and valid lines."""
    return (
        classify_lines(lines)
        .groupBy("delivery_id", "file_id")
        .agg(
            (F.count("*") - 1).alias("records"),
            F.count_if(is_data_line() & (F.col("line_text") == "")).alias(
                "blank_lines"
            ),
            F.count_if(F.isnull("reason")).alias("valid_lines"),
        )
    )


def rejoin_broken_records(lines: DataFrame, closed_only: bool = False) -> DataFrame:
    """Reassemble multiline records that were split by line breaks inside quoted fields.

    A line with an odd number of quotes toggles the quote state: one toggle opens a multiline record and the next
    closes it. A running count of toggles therefore finds all such records without scanning a whole file in one
    task. ``closed`` is false when the file ends inside a record. An unterminated record spans the rest of its
    file, and ``closed_only`` filters it out before any text is aggregated.
    """
    quote_parity = F.regexp_count("line_text", F.lit('"')) % 2
    data = lines.filter(is_data_line()).select(
        "file_id", "line_no", "line_text", quote_parity.alias("flips")
    )
    window = SlicedWindow(data, ["file_id"], ["line_no"])
    counted = window.scan(
        window.slice(data), so_far=running_sum("flips"), in_file=group_sum("flips")
    )

    toggle_count = F.col("so_far")
    fragments = counted.filter(
        (toggle_count % 2 == 1) | (F.col("flips") == 1)
    ).withColumns(
        {
            "record_no": F.shiftright(toggle_count + 1, 1),
            "closed": (toggle_count % 2 == 0) | (toggle_count < F.col("in_file")),
            "first_line_no": F.col("line_no"),
            "last_line_no": F.col("line_no"),
            "record_text": F.col("line_text"),
        }
    )
    keys = ["file_id", "record_no", "closed"]
    records = _concat_fragments(
        _concat_fragments(
            fragments.filter("closed") if closed_only else fragments, [SLICE, *keys]
        ),
        keys,
    )
    columns = ["file_id", "first_line_no", "last_line_no", "record_text", "closed"]
    return records.filter(F.col("last_line_no") > F.col("first_line_no")).select(
        columns
    )


def _concat_fragments(fragments: DataFrame, keys: list[str]) -> DataFrame:
    sorted_fragments = F.sort_array(
        F.collect_list(F.struct("first_line_no", "record_text"))
    )
    return fragments.groupBy(keys).agg(
        F.min("first_line_no").alias("first_line_no"),
        F.max("last_line_no").alias("last_line_no"),
        F.array_join(sorted_fragments["record_text"], "\n").alias("record_text"),
    )


def recover_payments(lines: DataFrame) -> DataFrame:
    """Parse valid payments from reassembled multiline records, which line-by-line parsing would quarantine."""
    records = rejoin_broken_records(lines, closed_only=True)
    rejoined_lines = records.withColumnsRenamed(
        {"first_line_no": "line_no", "record_text": "line_text"}
    )
    return parse_valid_payments(rejoined_lines).select("file_id", "line_no", *FIELDS)
