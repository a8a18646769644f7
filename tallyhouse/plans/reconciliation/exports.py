"""Load the CSV exports of both sides into tables and reconcile them end to end.

``exports`` always maps each side's name to the lines of its files, ``(file_id, line_no, line_text)``.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions import named, quote_identifier
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.compare import KeyRange
from tallyhouse.operators.reshape import count_rows, union_labelled
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.reconciliation.runs import preview_findings, reconcile
from tallyhouse.plans.reconciliation.schemas import (
    APPLICATIONS,
    DIVERGENT,
    FINDING_KEY,
    FINDING_TYPE,
    GCP,
    LOCAL,
    SEPARATORS,
    TABLES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_lines import (
    column_names,
    get_valid_rows,
    get_header_names,
    infer_column_types,
    get_malformed_lines,
    parse_lines,
    read_headers,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Store, Table

log = logging.getLogger(__name__)

QUARANTINE_TABLE = "application_csv_quarantine"

# Columns to read in addition to the known schema, as {side: {column name: header name}}.
ExtraColumns = Mapping[str, Mapping[str, str]]


def split_by_side(lines: DataFrame) -> dict[str, DataFrame]:
    """Split export lines by their ``side`` column. Lines with an unknown side are ignored."""
    return {
        side: lines.filter(F.col("side") == side).drop("side") for side in SEPARATORS
    }


def _get_known_columns() -> dict[str, str]:
    return {name: name.upper() for name in StructType.fromDDL(APPLICATIONS).names}


def find_extra_columns(exports: Mapping[str, DataFrame]) -> ExtraColumns:
    """Find header columns outside the known schema. A header maps to the same column name on both sides."""
    known = _get_known_columns()
    headers = {
        side: get_header_names(read_headers(lines, SEPARATORS[side]))
        for side, lines in exports.items()
    }
    columns = column_names(
        sorted(set().union(*headers.values()) - set(known.values())), taken=known
    )
    return {
        side: {column: name for name, column in columns.items() if name in names}
        for side, names in headers.items()
    }


def _parse_export(
    side: str, lines: DataFrame, extra_columns: Mapping[str, str]
) -> DataFrame:
    schema = ", ".join(
        [
            APPLICATIONS,
            *[f"{quote_identifier(column)} string" for column in extra_columns],
        ]
    )
    return parse_lines(
        lines,
        SEPARATORS[side],
        schema,
        lambda column: extra_columns.get(column, column.upper()),
    )


def parse_exports(exports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Parse each side's data lines, mapping fields to the application schema by each file's upper-case header."""
    return {side: _parse_export(side, lines, {}) for side, lines in exports.items()}


def get_valid_export_rows(exports: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Return each side's well-formed lines as typed rows."""
    return {
        side: get_valid_rows(lines) for side, lines in parse_exports(exports).items()
    }


def get_malformed_export_lines(parsed: Mapping[str, DataFrame]) -> DataFrame:
    """Return the malformed lines from ``parse_exports`` with their side and rejection reason."""
    malformed = union_labelled(
        {side: get_malformed_lines(lines) for side, lines in parsed.items()}, "side"
    )
    return malformed.select("side", "file_id", "line_no", "fault", "line_text")


def load_exports(
    exports: Mapping[str, DataFrame],
    store: Store,
    extra_columns: ExtraColumns | None = None,
) -> dict[str, DataFrame]:
    """Overwrite each side's table (schema included) and the quarantine table, log row counts and return the tables.

    The tables contain the known columns plus any ``extra_columns`` as strings. Each line is parsed once. The store's
    directory and SQL namespace are created if they do not exist.
    """

    def parse_side(side: str) -> DataFrame:
        lines = _parse_export(
            side, exports[side], extra_columns[side] if extra_columns else {}
        )
        return stage(
            lines.withColumn(
                "line_text", F.when(F.isnotnull("fault"), F.col("line_text"))
            )
        )

    parsed = dict(
        zip(
            exports,
            run_concurrently(
                store.spark, *[partial(parse_side, side) for side in exports]
            ),
        )
    )
    tables = {side: Table(store, TABLES[side].name) for side in parsed}
    run_concurrently(
        store.spark,
        partial(
            Table(store, QUARANTINE_TABLE).replace, get_malformed_export_lines(parsed)
        ),
        *[
            partial(tables[side].replace, get_valid_rows(lines))
            for side, lines in parsed.items()
        ],
    )
    loaded = {side: table.read() for side, table in tables.items()}
    for side, row_count in count_rows(loaded).collect():
        log.info("%s: %d rows", TABLES[side].name, row_count)
    return loaded


def reconcile_exports(
    exports: Mapping[str, DataFrame],
    store: Store,
    bounds: KeyRange = KeyRange(),
    variant: str = "columns",
) -> DataFrame:
    """Load both exports, compare them, log a preview, and return the stored findings.

    The ``whole_row`` variant loads and compares every column in the headers. Columns missing from a side are null.
    """
    loaded = load_exports(
        exports, store, find_extra_columns(exports) if variant == "whole_row" else None
    )
    columns = dict.fromkeys(name for df in loaded.values() for name in df.columns)

    def align_columns(df: DataFrame) -> DataFrame:
        missing_columns = {
            name: F.lit(None).cast("string")
            for name in columns
            if name not in df.columns
        }
        return df.withColumns(missing_columns).select(*map(named, columns))

    findings = reconcile(
        align_columns(loaded[LOCAL]), align_columns(loaded[GCP]), store, variant, bounds
    )
    for finding in preview_findings(findings).collect():
        log.info("%s", finding)
    return findings


def count_by_differing_columns(
    findings: DataFrame, extra_columns: ExtraColumns
) -> DataFrame:
    """Count stored whole-row findings by type, key and the header names of the columns whose evidence differs."""
    headers = _get_known_columns() | {
        column: name
        for names in extra_columns.values()
        for column, name in names.items()
    }
    evidence = {
        side: F.from_json(f"dados_{side}", "map<string, string>")
        for side in (LOCAL, GCP)
    }
    diff_flags = {
        name: ~F.col(LOCAL)[column].eqNullSafe(F.col(GCP)[column])
        for column, name in headers.items()
    }
    diff_names = concat_matching_names(
        {name: diff_flags[name] for name in sorted(diff_flags)}
    )
    diff_cols = (
        F.when(F.col(FINDING_TYPE) == DIVERGENT, diff_names)
        .otherwise("")
        .alias("differing_columns")
    )
    return (
        findings.withColumns(evidence)
        .groupBy(FINDING_TYPE, FINDING_KEY, diff_cols)
        .agg(F.count("*").alias("total"))
    )


def detect_column_types(exports: Mapping[str, DataFrame]) -> DataFrame:
    """Infer each file's column types, setting ``type_conflict`` where a type varies across files of either side."""
    types = {
        side: infer_column_types(lines, SEPARATORS[side])
        for side, lines in exports.items()
    }
    types_df = stage(union_labelled(types, "side"))
    with_type_sets = with_group_aggregates(
        types_df, ["column_name"], {"types": F.collect_set("inferred_type")}
    )
    return with_type_sets.select(
        *types_df.columns, (F.size("types") > 1).alias("type_conflict")
    )
