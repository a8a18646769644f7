"""Reconciliation runs that persist their findings, and reports built on the stored findings."""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.compare import KeyRange
from tallyhouse.operators.ordered import running_sum, with_window_columns
from tallyhouse.operators.reshape import repeat_rows
from tallyhouse.plans.reconciliation.findings import (
    VARIANTS,
    add_audit_columns,
    compute_whole_row_findings,
)
from tallyhouse.plans.reconciliation.schemas import (
    FINDING_KEY,
    FINDING_TYPE,
    FINDINGS,
    FINDINGS_TABLE,
    KEY,
)
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import PartitionedTable, Store, Table

log = logging.getLogger(__name__)

LISTING_ORDER = [FINDING_TYPE, FINDING_KEY, "dados_local", "dados_gcp"]
PREVIEW_ROWS = 10


def get_findings_table(store: Store, variant: str) -> Table:
    """Return the table holding the findings of a variant's latest run."""
    return Table(store, f"{FINDINGS_TABLE}_{variant}", FINDINGS)


def reconcile(
    source: DataFrame,
    target: DataFrame,
    store: Store,
    variant: str = "whole_row",
    bounds: KeyRange = KeyRange(),
    key: str = KEY,
    as_of: dt.datetime | None = None,
) -> DataFrame:
    """Compare the keys within ``bounds``, write the findings, log their count per type, and return them.

    Each variant has its own table, created on the first run. Every run preserves the schema and overwrites all
    rows, including those outside the bounds, even when there are no findings.
    """
    table = get_findings_table(store, variant)
    table.replace(
        add_audit_columns(
            VARIANTS[variant](source, target, key, bounds).findings(), as_of
        )
    )
    findings = table.read()
    for finding_type, count in sorted(
        findings.groupBy(FINDING_TYPE).count().collect(),
        key=lambda row: (-row[1], row[0]),
    ):
        log.info("%s: %s %d", table.name, finding_type, count)
    return findings


def summarize_findings(
    findings: DataFrame, weight: Column | str | None = None
) -> DataFrame:
    """Count the findings of each type present, in descending order. If given, sum ``weight`` instead of counting."""
    totals = findings.groupBy(FINDING_TYPE).agg(
        (F.count("*") if weight is None else F.sum(weight)).alias(
            "total_inconsistencias"
        )
    )
    # An unpartitioned window is safe here: there is one row per type, three at most.
    rank_window = Window.orderBy(F.desc("total_inconsistencias"), FINDING_TYPE)
    return totals.withColumn("list_pos", F.row_number().over(rank_window)).orderBy(
        "list_pos"
    )


def count_findings_per_key(findings: DataFrame) -> DataFrame:
    """Count the stored findings per type and key as ``total``."""
    return findings.groupBy(FINDING_TYPE, FINDING_KEY).agg(F.count("*").alias("total"))


def filter_finding_type(findings: DataFrame, finding_type: str) -> DataFrame:
    """Return the findings of one type. On the sorted export, only that type's partition is read."""
    return findings.filter(F.col(FINDING_TYPE) == finding_type)


def preview_findings(findings: DataFrame, num_rows: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``num_rows`` findings in listing order, without the audit columns."""
    return (
        findings.drop("data_validacao", "data_processamento")
        .orderBy(LISTING_ORDER)
        .limit(num_rows)
    )


def export_sorted_findings(
    source: DataFrame,
    target: DataFrame,
    store: Store,
    key: str = KEY,
    as_of: dt.datetime | None = None,
) -> Table:
    """Write all whole-row findings in listing order, numbered from 1 in ``list_pos``.

    The table is partitioned by finding type. Within a partition, files sorted by name hold consecutive ranges.
    """
    findings = stage(compute_whole_row_findings(source, target, key))
    with_last_pos = with_window_columns(
        findings, [], LISTING_ORDER, last_pos=running_sum("copies")
    )
    numbered = repeat_rows(
        with_last_pos, "copies", at_most=findings.agg(F.max("copies")).first()[0]
    ).select(
        (F.col("last_pos") - F.col("copies") + F.col("copy_no")).alias("list_pos"),
        *findings.drop("copies").columns,
    )
    schema = f"list_pos bigint, {FINDINGS}"
    table = PartitionedTable(
        store, f"{FINDINGS_TABLE}_sorted", schema, FINDING_TYPE, keep_order=True
    )
    table.replace(add_audit_columns(numbered, as_of).orderBy(FINDING_TYPE, "list_pos"))
    return table
