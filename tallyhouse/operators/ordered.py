"""Ordered window functions that scale to groups of any size.

A standard window processes each group in one task, and an unpartitioned window processes all rows in one. This module
range-partitions large groups into slices, evaluates the window within each slice, and combines the result with values
carried over from the other slices, computed from one summary row per slice. Groups that fit in a task are not split.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tallyhouse.functions import as_column
from tallyhouse.functions.evidence import LOSSLESS_JSON_OPTIONS, row_json
from tallyhouse.operators.skew import SAMPLES_PER_PART, sample_for_skew

SLICE = "_slice"


@dataclass(frozen=True)
class WindowStep:
    """A window function decomposed into phases so it can be evaluated per slice.

    ``within`` evaluates it on ``value`` within one slice. ``summarize`` aggregates a slice to one value, given each
    row's sort key. ``across`` computes the carry-over from other slices using the ordered summaries.
    ``combine`` merges the local result with the carry-over, its second argument, which is null if there is none.
    """

    value: Column
    within: Callable[[Column, WindowSpec], Column]
    summarize: Callable[[Column, Column], Column]
    across: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec, frame_end: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, frame_end)


def _running_aggregate(
    value: Column,
    aggregate: Callable[[Column], Column],
    combine: Callable[[Column, Column], Column],
) -> WindowStep:
    return WindowStep(
        value,
        within=lambda column, window: aggregate(column).over(
            _cumulative_frame(window, Window.currentRow)
        ),
        summarize=lambda column, _: aggregate(column),
        across=lambda column, window: aggregate(column).over(
            _cumulative_frame(window, -1)
        ),
        combine=combine,
    )


def running_sum(value: Column | str) -> WindowStep:
    """Compute the cumulative sum up to and including the current row."""
    return _running_aggregate(
        as_column(value),
        F.sum,
        lambda local_sum, prior_sum: F.coalesce(
            local_sum + prior_sum, local_sum, prior_sum
        ),
    )


def running_max(value: Column | str) -> WindowStep:
    """Compute the cumulative maximum up to and including the current row."""
    return _running_aggregate(as_column(value), F.max, F.greatest)


def row_number() -> WindowStep:
    """Compute the 1-based row number as a 64-bit integer."""
    return running_sum(F.lit(1))


def group_sum(value: Column | str) -> WindowStep:
    """Compute the sum over the current row's entire group."""

    def sum_unbounded(column: Column, window: WindowSpec) -> Column:
        return F.sum(column).over(_cumulative_frame(window, Window.unboundedFollowing))

    return WindowStep(
        as_column(value),
        within=sum_unbounded,
        summarize=lambda column, _: F.sum(column),
        across=sum_unbounded,
        combine=lambda local_sum, group_total: F.coalesce(group_total, local_sum),
    )


def _offset_step(
    columns: Sequence[Column | str], offset_fn: Callable, boundary_agg: Callable
) -> WindowStep:
    def apply_offset(column: Column, window: WindowSpec) -> Column:
        return offset_fn(column).over(window)

    return WindowStep(
        F.struct(*columns),
        within=apply_offset,
        summarize=boundary_agg,
        across=apply_offset,
        combine=F.coalesce,
    )


def lag_struct(*columns: Column | str) -> WindowStep:
    """Get ``columns`` from the previous row as a struct, or null for a group's first row."""
    return _offset_step(columns, F.lag, F.max_by)


def lead_struct(*columns: Column | str) -> WindowStep:
    """Get ``columns`` from the next row as a struct, or null for a group's last row."""
    return _offset_step(columns, F.lead, F.min_by)


class SlicedWindow:
    """A window's partition columns and ascending sort order, with slice boundaries for the large groups in ``rows``.

    Pass an empty ``partition_by`` for a global ordering. ``order_by`` must be unique within each group. ``rows`` is
    read more than once, so stage it first if it is expensive to compute.
    """

    def __init__(
        self, rows: DataFrame, partition_by: Sequence[str], order_by: Sequence[str]
    ):
        self.by = list(partition_by)
        self.order = list(order_by)
        self._group_hash = F.xxhash64(F.lit(0), *partition_by)
        sort_keys_df = rows.select(*partition_by, *order_by)
        boundaries = self._choose_cuts(sort_keys_df)
        # Embed the boundaries as literals so a retried task assigns rows to the same slices as the original attempt.
        boundaries_json = F.lit(f"[{','.join(boundary for boundary, _ in boundaries)}]")
        self._cuts = F.sort_array(
            F.from_json(
                boundaries_json, ArrayType(sort_keys_df.schema), LOSSLESS_JSON_OPTIONS
            )
        )
        self._cut_groups = sorted({group_hash for _, group_hash in boundaries})
        self.cut_count = len(boundaries)

    def _choose_cuts(self, sort_keys_df: DataFrame) -> list[Row]:
        """Sample one ``(boundary, group hash)`` per part of each large group, at most a few per shuffle partition."""
        sample = sample_for_skew(sort_keys_df)
        if sample is None:
            return []
        rank = F.row_number().over(
            Window.partitionBy(self._group_hash).orderBy(*self.order)
        )
        boundaries = sample.withColumn("_rank", rank).filter(
            F.col("_rank") % SAMPLES_PER_PART == 0
        )
        return boundaries.select(
            row_json(F.struct(*sort_keys_df.columns)), self._group_hash
        ).collect()

    def slice(self, rows: DataFrame) -> DataFrame:
        """Add the ``SLICE`` column: the number of boundaries at or before each row, found by binary search."""
        slice_index = F.col(SLICE)
        sort_key = F.struct(*self.by, *self.order)
        rows = rows.withColumn(SLICE, F.lit(0))
        for power in reversed(range(self.cut_count.bit_length())):
            reaches_boundary = (
                F.get(self._cuts, slice_index + (2**power - 1)) <= sort_key
            )
            rows = rows.withColumn(
                SLICE, slice_index + F.when(reaches_boundary, 2**power).otherwise(0)
            )
        return rows

    def scan(self, sliced_df: DataFrame, **steps: WindowStep) -> DataFrame:
        """Add one column per step to ``sliced_df``. Rescanning the result, or a subset of it, adds no shuffle."""
        window = Window.partitionBy(SLICE, *self.by).orderBy(*self.order)
        local_df = sliced_df.withColumns(
            {name: step.within(step.value, window) for name, step in steps.items()}
        )
        if not self.cut_count:
            return local_df
        carry_over_df = F.broadcast(self._from_other_slices(sliced_df, steps))
        joined_df = local_df.withColumn("_key", F.struct(SLICE, *self.by)).join(
            carry_over_df, "_key", "left"
        )
        combined_cols = {
            name: step.combine(F.col(name), F.col("_others")[name])
            for name, step in steps.items()
        }
        return joined_df.withColumns(combined_cols).drop("_key", "_others")

    def _from_other_slices(
        self, sliced_df: DataFrame, steps: dict[str, WindowStep]
    ) -> DataFrame:
        """Compute the carry-over for each slice of a split group. Returns at most two rows per boundary."""
        sort_key = F.struct(*self.order)
        summaries = (
            sliced_df.filter(self._group_hash.isin(self._cut_groups))
            .groupBy(SLICE, *self.by)
            .agg(
                *[
                    step.summarize(step.value, sort_key).alias(name)
                    for name, step in steps.items()
                ]
            )
        )
        window = Window.partitionBy(self._group_hash, *self.by).orderBy(SLICE)
        carry_over = F.struct(
            *[
                step.across(F.col(name), window).alias(name)
                for name, step in steps.items()
            ]
        )
        return summaries.select(
            F.struct(SLICE, *self.by).alias("_key"), carry_over.alias("_others")
        )


def with_window_columns(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    **steps: WindowStep,
) -> DataFrame:
    """Add one column per step, e.g. ``with_window_columns(rows, ["payer"], ["time"], balance=running_sum("amount"))``."""
    window = SlicedWindow(rows, partition_by, order_by)
    return window.scan(window.slice(rows), **steps).drop(SLICE)


def assign_surrogate_key(
    rows: DataFrame, key_col: str, order_by: Sequence[str], after: int = 0
) -> DataFrame:
    """Assign consecutive surrogate keys in the given sort order, starting at ``after + 1``."""
    return with_window_columns(
        rows, [], order_by, **{key_col: row_number()}
    ).withColumn(key_col, F.col(key_col) + after)


def collapse_runs(
    rows: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[str],
    compare_cols: Sequence[str],
) -> DataFrame:
    """Keep the first row of each run of consecutive rows with equal ``compare_cols``, using null-safe equality.

    Adds ``run_no`` (1-based within each group), ``run_length`` and ``next_run``. ``next_run`` holds the ``order_by``
    columns of the next run's first row, or null for a group's last run.
    """
    window = SlicedWindow(rows, partition_by, order_by)
    numbered_df = window.scan(
        window.slice(rows),
        _row=row_number(),
        _rows=group_sum(F.lit(1)),
        _before=lag_struct(*compare_cols),
    )
    run_starts = numbered_df.filter(
        ~F.struct(*compare_cols).eqNullSafe(F.col("_before"))
    )
    runs = window.scan(
        run_starts,
        run_no=row_number(),
        _next=lead_struct("_row"),
        next_run=lead_struct(*order_by),
    )
    run_end = F.coalesce("_next._row", F.col("_rows") + 1)
    return runs.select(
        *rows.columns,
        "run_no",
        (run_end - F.col("_row")).alias("run_length"),
        "next_run",
    )
