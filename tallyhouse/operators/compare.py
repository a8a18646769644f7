"""Compare *source* and *target* versions of a table that may contain duplicate keys.

A key with m source rows and n target rows produces m x n pairs, so the tables are never joined directly. They are
first aggregated to *copy counts*: one record per distinct row, with its number of occurrences on each side. Pair counts
are derived arithmetically from these. Pairs are materialized only for mismatched keys, when each must be reported.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tallyhouse.functions.numbers import wide_product
from tallyhouse.functions.text import null_default
from tallyhouse.operators.skew import (
    HotKeys,
    aggregate_and_broadcast_join,
    aggregate_over_window,
    estimate_task_count,
)
from tallyhouse.sources.scratch import stage

SIDES = ("source", "target")
COPY_COUNT_COLUMNS = ["source_copies", "target_copies"]
VARIANT_COUNT_COLUMNS = ["source_variants", "target_variants"]

# A key's distinct rows are paired in blocks of this size to bound the work per join group.
ROWS_PER_BLOCK = 1000
MAX_BLOCKS = 4096


@dataclass(frozen=True)
class ComparisonRule:
    """Columns to compare between two rows, grouped by null handling. Unlisted columns are ignored."""

    exact: Sequence[str] = ()
    """Columns compared with null-safe equality: null matches only null."""

    if_both_known: Sequence[str] = ()
    """Columns where null matches any value."""

    null_as_empty: Sequence[str] = ()
    """Columns where null is treated as an empty string."""

    @property
    def columns(self) -> list[str]:
        """All columns compared by this rule."""
        return [*self.exact, *self.if_both_known, *self.null_as_empty]

    def differs(self, left: Column, right: Column) -> Column:
        """Return a non-null boolean column indicating whether two structs differ."""
        is_different = F.lit(False)
        for name in self.exact:
            is_different |= ~left[name].eqNullSafe(right[name])
        for name in self.if_both_known:
            is_different |= (left[name] != right[name]).eqNullSafe(True)
        for name in self.null_as_empty:
            is_different |= null_default(left[name], "") != null_default(
                right[name], ""
            )
        return is_different


@dataclass(frozen=True)
class KeyRange:
    """Optional inclusive lower and upper bounds on the key. Null keys are always excluded."""

    first: int | None = None
    last: int | None = None


def filter_key_range(
    rows: DataFrame, key: str, bounds: KeyRange = KeyRange()
) -> DataFrame:
    """Filter to non-null keys within ``bounds``. Apply to each side separately to allow predicate pushdown."""
    rows = rows.filter(F.isnotnull(key))
    if bounds.first is not None:
        rows = rows.filter(F.col(key) >= bounds.first)
    if bounds.last is not None:
        rows = rows.filter(F.col(key) <= bounds.last)
    return rows


def align_types(source: DataFrame, target: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cast columns with mismatched types to the wider type if both are numeric (so 100 equals 100.0), else string."""
    casts = {}
    for name in set(source.columns) & set(target.columns):
        types = {source.schema[name].dataType, target.schema[name].dataType}
        if len(types) > 1:
            all_numeric = all(isinstance(data_type, NumericType) for data_type in types)
            column = F.col(f"`{name}`")
            common_type = (
                source.select(column).union(target.select(column)).schema[0].dataType
                if all_numeric
                else "string"
            )
            casts[name] = column.cast(common_type)
    return (
        (source.withColumns(casts), target.withColumns(casts))
        if casts
        else (source, target)
    )


def union_sides(source: DataFrame, target: DataFrame) -> DataFrame:
    """Union source and target, giving each row a copy count of 1 for its own side and 0 for the other."""
    source, target = align_types(source, target)
    one = F.lit(1).cast("bigint")
    zero = F.lit(0).cast("bigint")
    return source.withColumns(dict(zip(COPY_COUNT_COLUMNS, (one, zero)))).unionByName(
        target.withColumns(dict(zip(COPY_COUNT_COLUMNS, (zero, one))))
    )


def sum_copies_by(rows: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Group by ``columns`` and sum the source and target copy counts."""
    return rows.groupBy(*columns).agg(
        *[F.sum(name).alias(name) for name in COPY_COUNT_COLUMNS]
    )


def count_row_copies(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return each distinct row with its ``source_copies`` and ``target_copies`` counts.

    The shuffle is on all columns and follows map-side partial aggregation, so neither hot keys nor heavily
    duplicated rows cause skew.
    """
    return sum_copies_by(union_sides(source, target), source.columns)


def row_pair_count() -> Column:
    """Return a row's pair count, ``source_copies * target_copies``, as a decimal."""
    return wide_product(*COPY_COUNT_COLUMNS)


def summarize_keys(copy_counts: DataFrame, key: str) -> DataFrame:
    """Aggregate copy counts per key into row counts per side, ``unequal_pairs`` and ``balanced`` (multiset equality)."""
    source_rows = F.sum("source_copies")
    target_rows = F.sum("target_copies")
    return copy_counts.groupBy(key).agg(
        source_rows.alias("source_rows"),
        target_rows.alias("target_rows"),
        (wide_product(source_rows, target_rows) - F.sum(row_pair_count()))
        .cast("bigint")
        .alias("unequal_pairs"),
        F.bool_and(F.col("source_copies") == F.col("target_copies")).alias("balanced"),
    )


def compare_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the ``summarize_keys`` result for every non-null key in the two tables."""
    return summarize_keys(
        count_row_copies(filter_key_range(source, key), filter_key_range(target, key)),
        key,
    )


def find_mismatch_candidates(
    source: DataFrame, target: DataFrame, key: str, bounds: KeyRange = KeyRange()
) -> DataFrame:
    """Stage and return the copy counts for keys that exist on only one side or have multiple distinct rows.

    Each row also has ``source_variants`` and ``target_variants``, the distinct row count for its key on each side.
    The result is usually a small fraction of the input, and this is the only shuffle of the full tables.
    """
    combined_df = union_sides(
        filter_key_range(source, key, bounds), filter_key_range(target, key, bounds)
    )
    variant_aggs = {
        name: F.count_if(F.col(copies_col) > 0)
        for name, copies_col in zip(VARIANT_COUNT_COLUMNS, COPY_COUNT_COLUMNS)
    }
    hot_keys = HotKeys.find(combined_df, [key])
    regular_df, hot_df = hot_keys.split(combined_df)
    # The copy counts and variant counts share one shuffle by key. Hot keys are shuffled on all columns instead.
    copy_counts = aggregate_over_window(
        sum_copies_by(regular_df.repartition(key), source.columns), [key], variant_aggs
    )
    if hot_keys:
        copy_counts = copy_counts.unionByName(
            aggregate_and_broadcast_join(
                sum_copies_by(hot_df, source.columns), [key], variant_aggs
            )
        )
    is_matched = (F.least(*COPY_COUNT_COLUMNS) > 0) & (
        F.greatest(*VARIANT_COUNT_COLUMNS) == 1
    )
    return stage(copy_counts.filter(~is_matched).hint("rebalance"))


def is_key_on_both_sides() -> Column:
    """Return whether a mismatch candidate's key exists in both source and target."""
    return F.least(*VARIANT_COUNT_COLUMNS) > 0


def copies_upper_bound(unsettled: DataFrame) -> int:
    """Return an upper bound on ``copies`` for any missing row or differing pair, without materializing them."""
    max_source_copies, max_target_copies = unsettled.agg(
        *map(F.max, COPY_COUNT_COLUMNS)
    ).first()
    return (max_source_copies or 1) * (max_target_copies or 1)


def find_missing_rows(unsettled: DataFrame, key: str) -> DataFrame:
    """Return ``(key, source, target, copies)`` for rows whose key is on only one side. The other struct is null."""
    row_struct = F.struct(
        *[
            name
            for name in unsettled.columns
            if name not in (*COPY_COUNT_COLUMNS, *VARIANT_COUNT_COLUMNS)
        ]
    )
    side_structs = [
        F.when(F.col(copies_col) > 0, row_struct).alias(side)
        for side, copies_col in zip(SIDES, COPY_COUNT_COLUMNS)
    ]
    return unsettled.filter(~is_key_on_both_sides()).select(
        key, *side_structs, F.greatest(*COPY_COUNT_COLUMNS).alias("copies")
    )


def find_differing_pairs(
    unsettled: DataFrame, key: str, rule: ComparisonRule
) -> DataFrame:
    """Return ``(key, source, target, copies)`` for differing pairs, with each side a struct of the rule's columns.

    Keys with many distinct rows are salted into a grid of blocks to distribute their pairs across the cluster.
    """
    distinct_df = unsettled.filter(is_key_on_both_sides())
    if ignored_cols := distinct_df.drop(
        key, *rule.columns, *COPY_COUNT_COLUMNS, *VARIANT_COUNT_COLUMNS
    ).columns:
        distinct_df = sum_copies_by(
            distinct_df, distinct_df.drop(*ignored_cols, *COPY_COUNT_COLUMNS).columns
        )
    join_keys = [key, "source_block", "target_block"]

    def count_blocks(side: str) -> Column:
        return F.least(
            F.ceil(F.col(f"{side}_variants") / ROWS_PER_BLOCK), F.lit(MAX_BLOCKS)
        )

    def salt_side(side: str, other_side: str) -> DataFrame:
        return distinct_df.filter(F.col(f"{side}_copies") > 0).select(
            key,
            F.struct(*rule.columns).alias(side),
            f"{side}_copies",
            F.pmod(F.xxhash64(*rule.columns), count_blocks(side)).alias(
                f"{side}_block"
            ),
            F.explode(
                F.sequence(F.lit(0).cast("bigint"), count_blocks(other_side) - 1)
            ).alias(f"{other_side}_block"),
        )

    num_partitions = estimate_task_count(
        unsettled.filter(F.col("source_copies") > 0), "target_variants"
    )
    salted_source = salt_side("source", "target").repartition(
        num_partitions, *join_keys
    )
    pairs = salted_source.join(salt_side("target", "source"), join_keys).filter(
        rule.differs(F.col("source"), F.col("target"))
    )
    return pairs.select(key, *SIDES, row_pair_count().cast("bigint").alias("copies"))
