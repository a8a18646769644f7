"""Analysis of mismatched row pairs: affected columns, mismatch rates and severity."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from tallyhouse.functions.numbers import ratio, total, wide_product
from tallyhouse.functions.text import null_default
from tallyhouse.operators.compare import (
    COPY_COUNT_COLUMNS,
    ComparisonRule,
    find_differing_pairs,
    filter_key_range,
    copies_upper_bound,
    is_key_on_both_sides,
    row_pair_count,
    summarize_keys,
    count_row_copies,
    sum_copies_by,
    find_mismatch_candidates,
)
from tallyhouse.operators.pair_counts import (
    count_matching_pairs,
    count_pairs_within_tolerance,
)
from tallyhouse.operators.reshape import (
    CELL_VALUE_TYPES,
    repeat_rows,
    unpivot_to_cells,
    union_all,
    union_labelled,
)
from tallyhouse.plans.reconciliation.findings import COLUMN_RULE
from tallyhouse.plans.reconciliation.schemas import GCP, INCOME, KEY, LOCAL

# Income differences below half a cent are treated as rounding error.
INCOME_TOLERANCE = 0.005

_LABELS = {"source": LOCAL, "target": GCP}


def _tally_mismatched_keys(source: DataFrame, target: DataFrame, key: str) -> DataFrame:
    """Return the source and target counts of each distinct row for keys with at least one mismatched pair."""
    return find_mismatch_candidates(source, target, key).filter(is_key_on_both_sides())


def _explode_mismatched_pairs(
    source: DataFrame, target: DataFrame, key: str, rule: ComparisonRule
) -> DataFrame:
    candidates = find_mismatch_candidates(source, target, key)
    return repeat_rows(
        find_differing_pairs(candidates, key, rule),
        "copies",
        at_most=copies_upper_bound(candidates),
    )


def compare_side_by_side(
    source: DataFrame, target: DataFrame, rule: ComparisonRule, key: str = KEY
) -> DataFrame:
    """Return one row per pair that differs under ``rule``, with the rule's columns as ``local_*`` and ``gcp_*``."""
    input_columns = [key, *rule.columns]
    pairs = _explode_mismatched_pairs(
        source.select(input_columns), target.select(input_columns), key, rule
    )
    columns = [
        F.col(side)[name].alias(f"{label}_{name}")
        for name in rule.columns
        for side, label in _LABELS.items()
    ]
    return pairs.select(key, *columns)


def find_mismatched_cells(
    source: DataFrame, target: DataFrame, key: str = KEY
) -> DataFrame:
    """Return one row per pair and mismatched column, with both values as text or as numbers."""
    columns = source.drop(key).columns

    def build_cell_diff(name: str) -> Column:
        local = F.col("source")[name]
        gcp = F.col("target")[name]
        column_kind = (
            "number"
            if isinstance(source.schema[name].dataType, NumericType)
            else "text"
        )
        values = [
            (value if kind == column_kind else F.lit(None))
            .cast(data_type)
            .alias(f"{side}_{kind}")
            for kind, data_type in (("text", "string"), ("number", "double"))
            for side, value in ((LOCAL, local), (GCP, gcp))
        ]
        return F.when(
            ~local.eqNullSafe(gcp), F.struct(F.lit(name).alias("column_name"), *values)
        )

    pairs = _explode_mismatched_pairs(source, target, key, ComparisonRule(columns))
    return pairs.select(
        key, F.inline(F.array_compact(F.array(*map(build_cell_diff, columns))))
    )


def compute_mismatch_rates(
    source: DataFrame, target: DataFrame, key: str = KEY
) -> DataFrame:
    """Compute each column's mismatch rate and its counts of value mismatches, one-sided nulls and affected keys."""
    columns = source.drop(key).columns
    cells = unpivot_to_cells(
        _tally_mismatched_keys(source, target, key), [key, *COPY_COUNT_COLUMNS], columns
    )
    value_counts = sum_copies_by(cells, [key, "column_name", *CELL_VALUE_TYPES])
    is_null = F.isnull("text") & F.isnull("whole") & F.isnull("real")
    source_non_nulls, target_non_nulls = (
        total(F.when(~is_null, F.col(column))) for column in COPY_COUNT_COLUMNS
    )
    source_nulls, target_nulls = (
        total(F.when(is_null, F.col(column))) for column in COPY_COUNT_COLUMNS
    )
    metrics = {
        "different_values": wide_product(source_non_nulls, target_non_nulls)
        - total(F.when(~is_null, row_pair_count())),
        "null_in_local": source_nulls * target_non_nulls,
        "null_in_gcp": source_non_nulls * target_nulls,
    }
    per_key = value_counts.groupBy(key, "column_name").agg(
        *[count.alias(name) for name, count in metrics.items()]
    )

    key_counts = count_row_copies(
        *[filter_key_range(side.select(key), key) for side in (source, target)]
    )
    all_pairs = key_counts.agg(total(row_pair_count()).alias("pairs")).withColumn(
        "column_name", F.explode(F.lit(columns))
    )
    mismatches = sum(F.col(name) for name in metrics)
    return (
        union_all([all_pairs, per_key])
        .groupBy("column_name")
        .agg(
            *[total(name).cast("bigint").alias(name) for name in ("pairs", *metrics)],
            ratio(total(mismatches), total("pairs")).alias("mismatch_rate"),
            F.count_if(mismatches > 0).alias("ids_affected"),
        )
    )


def find_mismatches_missed_by_rule(
    source: DataFrame, target: DataFrame, key: str = KEY
) -> DataFrame:
    """Count pairs that pass the column-level rule but fail a full-row comparison, by key and cause.

    The rule is tightened in three steps until it compares full rows. Each cause counts the pairs that stop matching
    at that step.
    """
    steps = {
        "as_given": COLUMN_RULE,
        "null_against_value": ComparisonRule(
            exact=COLUMN_RULE.if_both_known, null_as_empty=COLUMN_RULE.null_as_empty
        ),
        "blank_occupation": ComparisonRule(exact=COLUMN_RULE.columns),
        "uncompared_column": ComparisonRule(exact=source.columns),
    }
    candidates = _tally_mismatched_keys(source, target, key)
    counts = union_labelled(
        {
            name: count_matching_pairs(candidates, key, rule)
            for name, rule in steps.items()
        },
        "step",
    )
    matches = {
        name: total(F.when(F.col("step") == name, F.col("pairs"))) for name in steps
    }
    missed = [
        (matches[previous] - matches[step]).cast("bigint").alias(step)
        for previous, step in pairwise(steps)
    ]
    return (
        counts.groupBy(key)
        .agg(*missed)
        .unpivot(key, None, "cause", "pairs")
        .filter(F.col("pairs") > 0)
    )


def classify_mismatches(
    source: DataFrame, target: DataFrame, key: str = KEY, numeric_column: str = INCOME
) -> DataFrame:
    """Count cosmetic and material mismatched pairs per key.

    A cosmetic pair differs only in case, leading or trailing spaces, null versus empty string, or rounding error in
    ``numeric_column``.
    """
    candidates = _tally_mismatched_keys(source, target, key)
    other_fields = source.drop(key, numeric_column).schema
    normalized = {
        field.name: F.trim(F.lower(null_default(field.name, "")))
        for field in other_fields
        if isinstance(field.dataType, StringType)
    }
    # NaN and infinity are not within tolerance of any value, including themselves, so their pairs are never cosmetic.
    comparable = candidates.filter(
        F.isnull(numeric_column) | (F.abs(numeric_column) < float("inf"))
    ).withColumns(
        {
            **normalized,
            "unknown": F.isnull(numeric_column),
            numeric_column: F.coalesce(numeric_column, F.lit(0.0)),
        }
    )
    counts = [
        summarize_keys(candidates, key).select(key, "unequal_pairs"),
        count_pairs_within_tolerance(
            comparable,
            key,
            [*other_fields.names, "unknown"],
            numeric_column,
            INCOME_TOLERANCE,
        ),
        comparable.select(key, row_pair_count().alias("identical_pairs")),
    ]
    cosmetic = (total("pairs") - total("identical_pairs")).cast("bigint")
    material = total("unequal_pairs") - cosmetic
    return (
        union_all(counts)
        .groupBy(key)
        .agg(cosmetic.alias("cosmetic_pairs"), material.alias("material_pairs"))
    )
