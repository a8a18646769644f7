"""Reconciliation jobs and reports that run on a directory of input tables. All writes go to a scratch store."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.operators.compare import KeyRange, ComparisonRule, compare_keys
from tallyhouse.operators.reshape import union_labelled
from tallyhouse.plans.payments.lines import SEPARATOR
from tallyhouse.plans.payments.schemas import LINES
from tallyhouse.plans.reconciliation import (
    bags,
    changes,
    divergences,
    exports,
    linkage,
    missing,
    profiles,
    runs,
    screening,
)
from tallyhouse.plans.reconciliation.findings import (
    COLUMN_RULE,
    compare_columns,
    count_findings,
)
from tallyhouse.plans.reconciliation.schemas import (
    DIVERGENT,
    EXPORT_LINES,
    FINDING_KEY,
    FINDING_TYPE,
    GCP,
    INCOME,
    KEY,
    LOCAL,
    SEPARATORS,
    TABLES,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.csv_records import CsvRecords
from tallyhouse.sources.scratch import scratch_namespace
from tallyhouse.sources.tables import Store, Table

# Key ranges for the two recurring validation requests.
REQUESTED_RANGES = {
    "whole_row": KeyRange(5008804, 5008900),
    "columns": KeyRange(5008804, 5100000),
}


def _read_snapshots(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {side: table.scan(spark, data_dir) for side, table in TABLES.items()}


def _copies(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return list(_read_snapshots(spark, data_dir).values())


def _read_exports(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return exports.split_by_side(EXPORT_LINES.scan(spark, data_dir))


def snapshots_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load both CSV exports into typed tables and return their rows, labelled by side."""
    store = Store.scratch(spark, scratch_namespace(spark))
    return union_labelled(
        exports.load_exports(_read_exports(spark, data_dir), store), "side"
    )


def csv_general_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the payment files and both exports as CSV of unknown schema and return each record's load outcome."""
    store = Store.scratch(spark)
    separators = {"payments": SEPARATOR, **SEPARATORS}
    sources = {
        "payments": LINES.scan(spark, data_dir),
        **_read_exports(spark, data_dir),
    }

    def load_source(source: str) -> DataFrame:
        csv_records = CsvRecords(sources[source], separators[source])
        csv_records.load(store, source)
        return csv_records.records.drop("record_text")

    records = run_concurrently(
        spark, *[partial(load_source, source) for source in sources]
    )
    return union_labelled(dict(zip(sources, records)), "source")


def export_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the export lines that a load would quarantine, each with its rejection reason."""
    return exports.get_malformed_export_lines(
        exports.parse_exports(_read_exports(spark, data_dir))
    )


def export_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each export file and flag conflicts between files."""
    return exports.detect_column_types(_read_exports(spark, data_dir))


def reconcile_whole_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile on all columns and return the stored findings with JSON evidence."""
    return runs.reconcile(*_copies(spark, data_dir), Store.scratch(spark), "whole_row")


def reconcile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile on six columns and return the stored findings with pipe-delimited evidence."""
    return runs.reconcile(*_copies(spark, data_dir), Store.scratch(spark), "columns")


def reconcile_id_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each variant on its requested key range and count findings per id."""
    snapshots = _copies(spark, data_dir)
    store = Store.scratch(spark)
    counts = {
        variant: runs.count_findings_per_key(
            runs.reconcile(*snapshots, store, variant, bounds)
        )
        for variant, bounds in REQUESTED_RANGES.items()
    }
    return union_labelled(counts, "variant")


def reconcile_csv_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two raw exports and count column-wise findings per id."""
    return runs.count_findings_per_key(
        exports.reconcile_exports(_read_exports(spark, data_dir), Store.scratch(spark))
    )


def reconcile_exports_all_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the two raw exports on all header columns and count findings by id and differing columns."""
    lines = _read_exports(spark, data_dir)
    findings = exports.reconcile_exports(
        lines, Store.scratch(spark), variant="whole_row"
    )
    return exports.count_by_differing_columns(
        findings, exports.find_extra_columns(lines)
    )


def filter_finding_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all stored whole-row findings of type ``DIVERGENT``, with their evidence."""
    return runs.filter_finding_type(reconcile_whole_row(spark, data_dir), DIVERGENT)


def findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count whole-row findings by type, in descending order of count."""
    return runs.summarize_findings(
        count_findings(compare_keys(*_copies(spark, data_dir), KEY)), weight="total"
    )


def findings_sorted_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export all findings in sorted order and return their position, type and key."""
    export_table = runs.export_sorted_findings(
        *_copies(spark, data_dir), Store.scratch(spark)
    )
    return export_table.read().select("list_pos", FINDING_TYPE, FINDING_KEY)


def column_findings_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count column-wise findings by type, in descending order of count."""
    counts = compare_columns(*_copies(spark, data_dir)).counts()
    return runs.summarize_findings(counts, weight="total").withColumnRenamed(
        "total_inconsistencias", "total"
    )


def preview_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first ten column-wise findings by type and id, without audit columns."""
    return runs.preview_findings(
        compare_columns(*_copies(spark, data_dir)).leading_findings(runs.PREVIEW_ROWS)
    )


def missing_in_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the local rows whose id is missing from the GCP snapshot, ready to be resent."""
    local, gcp = _copies(spark, data_dir)
    return missing.find_rows_missing_from(gcp, local)


def missing_in_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the GCP rows whose id is missing from the local snapshot."""
    local, gcp = _copies(spark, data_dir)
    return missing.find_rows_missing_from(local, gcp)


def diff_whole_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row pairs that differ in any column, with both sides' typed values."""
    local, gcp = _copies(spark, data_dir)
    return divergences.compare_side_by_side(
        local, gcp, ComparisonRule(exact=local.drop(KEY).columns)
    )


def diff_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row pairs that differ under the column-wise rule, with both sides' six typed values."""
    return divergences.compare_side_by_side(*_copies(spark, data_dir), COLUMN_RULE)


def findings_between_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify findings as resolved, persisting or new between the stored snapshots and the later exports."""
    exported = exports.get_valid_export_rows(_read_exports(spark, data_dir))
    previous = compare_keys(*_copies(spark, data_dir), KEY)
    current = compare_keys(exported[LOCAL], exported[GCP], KEY)
    return changes.track_finding_status(
        count_findings(previous), count_findings(current)
    )


def source_changes_replicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source changes since the stored snapshot and check whether they were replicated to the GCP export."""
    exported = exports.get_valid_export_rows(_read_exports(spark, data_dir))
    return changes.check_change_replication(
        TABLES[LOCAL].scan(spark, data_dir), exported[LOCAL], exported[GCP]
    )


def divergent_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column name and both values for every mismatched cell in a row pair."""
    return divergences.find_mismatched_cells(*_copies(spark, data_dir))


def column_mismatch_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the rate and types of mismatches for each column."""
    return divergences.compute_mismatch_rates(*_copies(spark, data_dir))


def reconcile_variant_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the mismatches that the column-wise rule misses, by cause."""
    return divergences.find_mismatches_missed_by_rule(*_copies(spark, data_dir))


def reconcile_normalized(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the mismatches for each id as cosmetic or material."""
    return divergences.classify_mismatches(*_copies(spark, data_dir))


def reconcile_multiset(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose occurrence counts differ between the snapshots."""
    return bags.find_row_count_mismatches(*_copies(spark, data_dir))


def reconcile_range_narrowing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the id ranges in which the snapshots differ, from coarse to fine."""
    return bags.find_mismatched_key_ranges(*_copies(spark, data_dir))


def target_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a verified repair of the GCP snapshot and return the changes applied per id."""
    return bags.repair_target(
        *_copies(spark, data_dir), Table(Store.scratch(spark), TABLES[GCP].name)
    )


def missing_id_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize missing records as id ranges."""
    return missing.find_missing_key_ranges(*_copies(spark, data_dir))


def rekeyed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair unmatched records from opposite sides that are identical except for their id."""
    return missing.match_rekeyed_records(*_copies(spark, data_dir))


def unmatched_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return probable links among records with unmatched or null ids, with their learned match weights."""
    return linkage.link_records(*_copies(spark, data_dir))


def snapshot_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and min/max statistics for every column of both snapshots."""
    return profiles.profile_columns(_read_snapshots(spark, data_dir))


def snapshot_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each non-key column's distribution drift between the snapshots."""
    return profiles.compute_distribution_drift(
        *[snapshot.drop(KEY) for snapshot in _copies(spark, data_dir)]
    )


def income_quantiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate income percentiles per income type for both snapshots."""
    percentiles = profiles.approx_percentiles_by_group(
        _read_snapshots(spark, data_dir), "name_income_type", INCOME
    )
    return percentiles.withColumnRenamed(INCOME, "income")


def snapshot_overlap_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many ids and whole rows the snapshots share, using sketches of each."""
    store = Store.scratch(spark)
    sketches = [
        screening.write_overlap_sketches(df, side, store)
        for side, df in _read_snapshots(spark, data_dir).items()
    ]
    return screening.estimate_overlap(*sketches)


def missing_ids_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ids that the other side's Bloom filter reports as definitely missing."""
    snapshots = _read_snapshots(spark, data_dir)
    store = Store.scratch(spark)
    bloom_filters = [
        screening.write_key_bloom_filter(df, side, store)
        for side, df in snapshots.items()
    ]
    return screening.find_missing_keys_approx(*snapshots.values(), *bloom_filters)


def reconcile_sample_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit a deterministic 10% sample of the ids."""
    return screening.audit_sample(*_copies(spark, data_dir))
