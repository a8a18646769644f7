"""Analyze records that exist on only one side."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.compare import (
    COPY_COUNT_COLUMNS,
    filter_key_range,
    is_key_on_both_sides,
    count_row_copies,
    find_mismatch_candidates,
)
from tallyhouse.operators.ordered import running_sum, with_window_columns
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.plans.reconciliation.findings import classify_finding
from tallyhouse.plans.reconciliation.schemas import FINDING_TYPE, KEY
from tallyhouse.sources.scratch import stage


def find_rows_missing_from(
    other: DataFrame, df: DataFrame, key: str = KEY
) -> DataFrame:
    """Return the rows of ``df`` whose non-null key is missing from ``other``, including duplicates.

    Only the key column of ``other`` is read.
    """
    other_keys = stage(filter_key_range(other.select(key), key).distinct())
    return skew_aware_join(filter_key_range(df, key), other_keys, [key], "left_anti")


def find_missing_key_ranges(
    source: DataFrame, target: DataFrame, key: str = KEY
) -> DataFrame:
    """Find ranges of one side's keys that are entirely missing from the other side, such as a lost batch.

    Uses gaps and islands: only a shared key ends a range, so the running count of shared keys identifies each range.
    """
    key_counts = stage(
        count_row_copies(
            *[filter_key_range(df.select(key), key) for df in (source, target)]
        )
    )
    in_source, in_target = (F.col(count_col) > 0 for count_col in COPY_COUNT_COLUMNS)
    in_both = in_source & in_target
    return (
        with_window_columns(
            key_counts, [], [key], stretch=running_sum(in_both.cast("int"))
        )
        .filter(~in_both)
        .groupBy(classify_finding(in_source, in_target).alias(FINDING_TYPE), "stretch")
        .agg(
            F.min(key).alias("first_id"),
            F.max(key).alias("last_id"),
            F.count("*").alias("id_count"),
            F.sum(F.greatest(*COPY_COUNT_COLUMNS)).alias("row_count"),
        )
        .drop("stretch")
    )


def match_rekeyed_records(
    source: DataFrame, target: DataFrame, key: str = KEY
) -> DataFrame:
    """Pair source-only and target-only keys with identical non-key values that no other unmatched key shares."""
    in_source, in_target = (F.col(count_col) > 0 for count_col in COPY_COUNT_COLUMNS)
    value_groups = (
        find_mismatch_candidates(source, target, key)
        .filter(~is_key_on_both_sides())
        .groupBy(*source.drop(key).columns)
        .agg(
            ((F.count_if(in_source) == 1) & (F.count_if(in_target) == 1)).alias(
                "unambiguous"
            ),
            F.min(F.when(in_source, F.col(key))).alias("local_id"),
            F.min(F.when(in_target, F.col(key))).alias("gcp_id"),
            *[F.sum(count_col).alias(count_col) for count_col in COPY_COUNT_COLUMNS],
        )
    )
    return (
        value_groups.filter("unambiguous")
        .groupBy("local_id", "gcp_id")
        .agg(
            F.sum("source_copies").alias("local_rows"),
            F.sum("target_copies").alias("gcp_rows"),
        )
    )
