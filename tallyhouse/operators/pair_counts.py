"""Count matching source-target row pairs per key without materializing the pairs.

Both public functions take copy counts (see ``compare``) and return ``(key, pairs)``, with the count as a decimal.
Their cost scales with the number of distinct rows rather than the number of pairs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import wide_product
from tallyhouse.functions.text import null_default
from tallyhouse.operators.compare import (
    COPY_COUNT_COLUMNS,
    SIDES,
    ComparisonRule,
    row_pair_count,
    sum_copies_by,
)
from tallyhouse.operators.ordered import running_sum, with_window_columns
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.sources.scratch import stage


def count_matching_pairs(
    copy_counts: DataFrame, key: str, rule: ComparisonRule
) -> DataFrame:
    """Count the pairs that match under ``rule``. Matching rows are grouped, and each group adds m x n pairs."""
    group_cols: list[Column | str] = [name for name in rule.exact if name != key]
    group_cols += [null_default(name, "").alias(name) for name in rule.null_as_empty]
    if rule.if_both_known:
        copy_counts = _expand_null_patterns(copy_counts, key, rule.if_both_known)
        combined_null_mask = F.col("source_nulls").bitwiseOR(F.col("target_nulls"))
        group_cols += ["source_nulls", "target_nulls"]
        group_cols += [
            F.when(F.getbit(combined_null_mask, F.lit(bit)) == 0, F.col(name)).alias(
                name
            )
            for bit, name in enumerate(rule.if_both_known)
        ]
    return (
        sum_copies_by(copy_counts, [key, *group_cols])
        .groupBy(key)
        .agg(F.sum(row_pair_count()).alias("pairs"))
    )


def _expand_null_patterns(
    copy_counts: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Replicate each side's rows once per null pattern found on the other side for the same key.

    Treating null as a wildcard is not an equivalence relation, so it cannot be used for grouping. For a fixed pair
    of null patterns, it reduces to equality on the columns that are non-null in both. Each row pair falls under
    exactly one combination of patterns.
    """
    null_mask = sum(
        F.isnull(name).cast("bigint") * (1 << bit) for bit, name in enumerate(columns)
    )
    pattern_aggs = {
        f"{side}_patterns": F.collect_set(
            F.when(F.col(f"{side}_copies") > 0, null_mask)
        )
        for side in SIDES
    }
    copy_counts = with_group_aggregates(copy_counts, [key], pattern_aggs)

    def expand_side(side: str, other_side: str) -> Column:
        def build_pattern_pair(other_mask: Column) -> Column:
            fields = {
                f"{side}_nulls": null_mask,
                f"{side}_copies": F.col(f"{side}_copies"),
            }
            fields |= {
                f"{other_side}_nulls": other_mask,
                f"{other_side}_copies": F.lit(0).cast("bigint"),
            }
            return F.struct(*[fields[name].alias(name) for name in sorted(fields)])

        return F.when(
            F.col(f"{side}_copies") > 0,
            F.transform(f"{other_side}_patterns", build_pattern_pair),
        ).otherwise(F.array())

    passthrough_cols = copy_counts.drop(*COPY_COUNT_COLUMNS, *pattern_aggs).columns
    return copy_counts.select(
        *passthrough_cols,
        F.inline(
            F.concat(expand_side("source", "target"), expand_side("target", "source"))
        ),
    )


def count_pairs_within_tolerance(
    copy_counts: DataFrame,
    key: str,
    exact_cols: Sequence[str],
    numeric_col: str,
    tolerance: float,
) -> DataFrame:
    """Count pairs that match on ``exact_cols`` and whose finite ``numeric_col`` differs by less than ``tolerance``.

    Uses a sweep line over the target values and the endpoints of each source value's tolerance interval. The number
    of targets in an interval is the running target count at its upper endpoint minus the count at its lower one.
    """
    value = F.col(numeric_col)
    source_copies = F.col("source_copies")
    rank_before, target_rank, rank_after = -1, 0, 1

    def make_event(
        position: Column, rank: Column, target_count: Column, weight: Column
    ) -> Column:
        return F.struct(
            position.alias("at"),
            rank.alias("rank"),
            target_count.alias("targets"),
            weight.alias("factor"),
        )

    def make_endpoint(position: Column, inclusive_rank: int, weight: Column) -> Column:
        # Rounding can put an endpoint just inside or outside the tolerance, so check the actual difference.
        rank = F.when(F.abs(position - value) < tolerance, inclusive_rank).otherwise(
            -inclusive_rank
        )
        return make_event(position, rank, F.lit(0), weight)

    events = F.array(
        make_event(value, F.lit(target_rank), F.col("target_copies"), F.lit(0)),
        make_endpoint(value - tolerance, rank_before, -source_copies),
        make_endpoint(value + tolerance, rank_after, source_copies),
    )
    events_df = (
        copy_counts.select(key, *exact_cols, F.inline(events))
        .groupBy(key, *exact_cols, "at", "rank")
        .agg(F.sum("targets").alias("targets"), F.sum("factor").alias("factor"))
    )
    running_counts = with_window_columns(
        stage(events_df),
        [key, *exact_cols],
        ["at", "rank"],
        passed=running_sum("targets"),
    )
    return running_counts.groupBy(key).agg(
        F.sum(wide_product("factor", "passed")).alias("pairs")
    )
