"""Change tracking between consecutive snapshots of the reconciled tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.reshape import (
    CELL_VALUE_TYPES,
    unpivot_to_cells,
    union_all,
    union_labelled,
)
from tallyhouse.operators.skew import skew_aware_join, with_group_aggregates
from tallyhouse.plans.reconciliation.schemas import FINDING_KEY, FINDING_TYPE, KEY
from tallyhouse.sources.scratch import stage


def track_finding_status(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Classify findings as ``new``, ``resolved`` or ``persisting`` from two runs' ``total`` per type and key."""
    runs = [
        earlier.withColumnRenamed("total", "earlier_total"),
        later.withColumnRenamed("total", "later_total"),
    ]
    earlier_total = total("earlier_total")
    later_total = total("later_total")
    status = (
        F.when(earlier_total == 0, "new")
        .when(later_total == 0, "resolved")
        .otherwise("persisting")
    )
    return (
        union_all(runs)
        .groupBy(FINDING_TYPE, FINDING_KEY)
        .agg(
            earlier_total.alias("earlier_total"),
            later_total.alias("later_total"),
            status.alias("status"),
        )
    )


def check_change_replication(
    old: DataFrame, new: DataFrame, replica: DataFrame, key: str = KEY
) -> DataFrame:
    """Return keys whose set of rows changed from ``old`` to ``new``, and whether ``replica`` matches the new set.

    Duplicates are ignored, and empty strings are treated as null, as they are after a CSV round trip.
    """
    snapshots = {"old": old, "new": new, "copy": replica}
    distinct_rows = stage(
        union_labelled(snapshots, "snapshot")
        .dropna(subset=key)
        .replace("", None)
        .groupBy(*old.columns)
        .agg(
            *[
                F.bool_or(F.col("snapshot") == name).alias(f"in_{name}")
                for name in snapshots
            ]
        )
    )
    in_old, in_new = F.col("in_old"), F.col("in_new")
    changed_keys = stage(distinct_rows.filter(in_old != in_new).select(key).distinct())
    affected_rows = stage(
        skew_aware_join(distinct_rows, changed_keys, [key], "left_semi")
    )
    flagged_rows = with_group_aggregates(
        affected_rows, [key], {"replicated": F.bool_and(F.col("in_copy") == in_new)}
    )

    columns = old.drop(key).columns
    cell_values = (
        unpivot_to_cells(flagged_rows, [key, "replicated", "in_old", "in_new"], columns)
        .groupBy(key, "replicated", "column_name", *CELL_VALUE_TYPES)
        .agg(F.bool_or(in_old).alias("in_old"), F.bool_or(in_new).alias("in_new"))
    )
    key_in_old = F.bool_or(in_old)
    key_in_new = F.bool_or(in_new)
    change_flags = {
        name: F.bool_or((F.col("column_name") == name) & (in_old != in_new))
        for name in columns
    }
    changes = cell_values.groupBy(key, "replicated").agg(
        F.when(~key_in_old, "insert")
        .when(~key_in_new, "delete")
        .otherwise("update")
        .alias("change_type"),
        F.when(key_in_old & key_in_new, concat_matching_names(change_flags))
        .otherwise("")
        .alias("changed_columns"),
    )
    return changes.select(key, "change_type", "changed_columns", "replicated")
