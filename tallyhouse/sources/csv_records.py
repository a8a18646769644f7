"""Ingest CSV files of any schema. Every record is either loaded or quarantined.

A double quote opens a quoted field only at the start of the field. Inside it, separators and line breaks are literal
and a doubled quote is an escaped quote. Short records are padded with nulls, and empty lines between records are
skipped. If a quote never closes, or closes mid-field, the record is limited to its first line and parsing resumes at
the next, so an unclosed quote does not consume later records. No file is read from start to end in a single task.
"""

from __future__ import annotations

import logging
import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import named
from tallyhouse.operators.ordered import (
    SlicedWindow,
    lag_struct,
    row_number,
    running_max,
)
from tallyhouse.operators.reshape import compute_once, repeat_rows
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_lines import (
    TYPE_FORMATS,
    NULL_TOKENS,
    column_names,
    get_header_names,
    read_headers,
    infer_type_rank,
)
from tallyhouse.sources.files import scan_lines
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Store, Table

log = logging.getLogger(__name__)

LOADED = "loaded"
_QUOTED_TEXT = '(?:[^"]++|"")*+'


class LoadCounts(NamedTuple):
    """Counts of loaded and quarantined records for one load."""

    loaded: int
    quarantined: int


class CsvRecords:
    """CSV records parsed from a table of physical lines, ``(file_id, line_no, line_text)``; line 1 is the header.

    ``records`` holds each record's ``file_id``, ``first_line_no``, ``last_line_no`` and ``outcome``: ``bad_quoting``,
    ``bad_header``, ``too_many_fields`` or ``loaded``. Loaded records have ``field_values``, one per header field, with
    null tokens converted to null. Rejected records keep their raw ``record_text``.
    """

    def __init__(self, lines: DataFrame, separator: str):
        self._headers = read_headers(lines, separator)
        self._separator = separator
        self._between = re.escape(separator)
        self._field = f'(?:"{_QUOTED_TEXT}"|(?!")[^{self._between}]*+)'
        data_lines = lines.filter(F.col("line_no") > 1).select(
            "file_id", "line_no", "line_text"
        )
        self.records = stage(self._judge(self._join_lines(data_lines)))

    def counts(self) -> LoadCounts:
        """Count the loaded and quarantined records."""
        is_loaded = F.col("outcome") == LOADED
        return LoadCounts(
            *self.records.agg(F.count_if(is_loaded), F.count_if(~is_loaded)).first()
        )

    def rejects(self) -> DataFrame:
        """Return the rejected records with their raw text and outcome."""
        return self.records.filter(F.col("outcome") != LOADED).drop("field_values")

    def table(self) -> DataFrame:
        """Return the loaded records, mapping fields to columns by each file's header. Duplicate names are numbered.

        Each column is cast to the narrowest type that fits all its values, or to string if they are all null.
        """

        def deduplicate_name(name: Column, index: Column) -> Column:
            prior_count = F.size(
                F.filter(F.slice("names", 1, index), lambda other: other == name)
            )
            return F.concat_ws("_", name, F.when(prior_count > 0, prior_count + 1))

        headers = self._headers.withColumn(
            "names", F.transform("names", deduplicate_name)
        )
        columns = column_names(get_header_names(headers) or ["value"])
        positions = F.array(
            *[F.array_position("names", name).cast("int") - 1 for name in columns]
        )
        layouts = headers.select("file_id", positions.alias("at"))
        joined = skew_aware_join(
            self.records.filter(F.col("outcome") == LOADED), layouts, ["file_id"]
        )
        raw_df = joined.select(
            [F.get("field_values", F.col("at")[i]) for i in range(len(columns))]
        )
        raw_df = raw_df.toDF(*columns.values())
        type_ranks = raw_df.agg(
            *[F.max(infer_type_rank(named(name))) for name in raw_df.columns]
        ).first()
        types = [
            "string" if rank is None else list(TYPE_FORMATS)[rank]
            for rank in type_ranks
        ]
        return raw_df.select(
            [
                named(name).cast(dtype).alias(name)
                for name, dtype in zip(raw_df.columns, types)
            ]
        )

    def load(self, store: Store, name: str) -> LoadCounts:
        """Overwrite the table ``name`` and its quarantine table, ``<name>_quarantine``, and log the counts."""
        *_, counts = run_concurrently(
            store.spark,
            lambda: Table(store, name).replace(self.table()),
            lambda: Table(store, f"{name}_quarantine").replace(self.rejects()),
            self.counts,
        )
        log.info("%s: %s", name, counts)
        return counts

    def _is_complete(self, text: Column) -> Column:
        return ~text.contains('"') | text.rlike(
            rf"\A{self._field}(?:{self._between}{self._field})*+\z"
        )

    def _ends_in_quoting(self, text: Column) -> Column:
        return text.rlike(rf'\A(?:{self._field}{self._between})*+"{_QUOTED_TEXT}\z')

    def _join_lines(self, data_lines: DataFrame) -> DataFrame:
        """Assemble lines into one row of text per record. Only the lines of multiline records are aggregated."""
        text = F.col("line_text")
        continuation = F.concat(F.lit('"'), "line_text")
        quote_flags = compute_once(
            data_lines.filter(text.contains('"')),
            opens=self._ends_in_quoting(text),
            closes=self._is_complete(continuation),
            carries_on=self._ends_in_quoting(continuation),
        )
        spans = _find_multiline_spans(
            stage(quote_flags.filter("opens OR NOT carries_on").drop("line_text"))
        )
        span_lines = repeat_rows(spans, "n_lines").withColumn(
            "line_no", F.col("first_line_no") + F.col("copy_no") - 1
        )
        span_lines = stage(span_lines.select("file_id", "line_no", "first_line_no"))
        tagged_lines = skew_aware_join(
            data_lines, span_lines, ["file_id", "line_no"], "left"
        )
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", "line_text")))[
            "line_text"
        ]
        multiline_records = (
            tagged_lines.filter(F.isnotnull("first_line_no"))
            .groupBy("file_id", "first_line_no")
            .agg(
                F.max("line_no").alias("last_line_no"),
                F.array_join(sorted_lines, "\n").alias("record_text"),
            )
        )
        single_line_records = tagged_lines.filter(
            F.isnull("first_line_no") & (text != "")
        )
        return multiline_records.union(
            single_line_records.select("file_id", "line_no", "line_no", "line_text")
        )

    def _judge(self, records: DataFrame) -> DataFrame:
        def unquote(field: Column) -> Column:
            unescaped = F.replace(
                field.substr(F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
            )
            return F.when(field.startswith('"'), unescaped).otherwise(field)

        text = F.col("record_text")
        fields = F.col("fields")
        width = F.col("width")
        raw_fields = F.regexp_extract_all(
            F.concat(F.lit(self._separator), text),
            F.lit(f"{self._between}({self._field})"),
        )
        parsed_fields = F.when(~text.contains('"'), F.split(text, self._between))
        parsed_fields = parsed_fields.when(
            self._is_complete(text), F.transform(raw_fields, unquote)
        )
        widths = self._headers.select("file_id", F.size("names").alias("width"))
        outcome = (
            F.when(fields.isNull(), "bad_quoting")
            .when(width.isNull(), "bad_header")
            .when(F.size(fields) > width, "too_many_fields")
            .otherwise(LOADED)
        )
        values = F.transform(
            fields, lambda field: F.when(~field.isin(*NULL_TOKENS), field)
        )
        padded_values = F.concat(
            values, F.array_repeat(F.lit(None).cast("string"), width - F.size(fields))
        )
        return compute_once(
            skew_aware_join(records, widths, ["file_id"], "left"), fields=parsed_fields
        ).select(
            "file_id",
            "first_line_no",
            "last_line_no",
            outcome.alias("outcome"),
            F.when(outcome == LOADED, padded_values).alias("field_values"),
            F.when(outcome != LOADED, text).alias("record_text"),
        )


def _find_multiline_spans(quote_flags: DataFrame) -> DataFrame:
    """Return the ``file_id``, ``first_line_no`` and ``n_lines`` of each multiline record.

    Parsed as the start of a record, a flagged line either ``opens`` a quoted field or not. Parsed from inside quotes,
    it ``closes`` the record, continues it (``carries_on``) or is malformed. The quote state after a line equals its
    ``opens`` flag, except that a line that both opens and closes toggles the state. The state can therefore be derived
    from the last non-toggling line and the number of toggles since.
    """
    window = SlicedWindow(quote_flags, ["file_id"], ["line_no"])
    numbered = window.scan(
        window.slice(quote_flags),
        number=row_number(),
        before=lag_struct("opens", "closes"),
    )
    known_state = F.when(
        ~(F.col("before.opens") & F.col("before.closes")),
        F.struct("number", "before.opens"),
    )
    toggle_count = F.col("number") - F.coalesce("settled.number", F.lit(1))
    in_quotes = F.coalesce("settled.opens", F.lit(False)) != (toggle_count % 2 == 1)
    with_state = window.scan(numbered, settled=running_max(known_state)).withColumn(
        "ends", in_quotes & F.col("closes")
    )
    is_start = F.col("opens") & ~(in_quotes & (F.col("closes") | F.col("carries_on")))
    boundaries = stage(
        with_state.filter(is_start | F.col("ends")).select("file_id", "line_no", "ends")
    )
    spans = window.scan(window.slice(boundaries), start=lag_struct("line_no")).filter(
        "ends"
    )
    start = F.col("start.line_no")
    return spans.select(
        "file_id",
        start.alias("first_line_no"),
        (F.col("line_no") - start + 1).alias("n_lines"),
    )


def scan_csv(spark: SparkSession, path: str, separator: str) -> DataFrame:
    """Read the CSV files under ``path`` with inferred types. Fails on malformed records; ``load`` quarantines them."""
    records = CsvRecords(scan_lines(spark, path), separator)
    if reject := records.rejects().first():
        raise ValueError(
            f"{reject.outcome} at line {reject.first_line_no} of a file under {path}"
        )
    return records.table()
