"""Compare and repair tables as bags (multisets) of rows, where duplicate counts matter."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import floor_to_multiple
from tallyhouse.operators.compare import (
    compare_keys,
    filter_key_range,
    summarize_keys,
    count_row_copies,
)
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.plans.reconciliation.schemas import KEY
from tallyhouse.sources.scratch import stage
from tallyhouse.sources.tables import Table

BLOCK_WIDTHS = (100_000_000, 1_000_000, 10_000, 100)


def find_row_count_mismatches(source: DataFrame, target: DataFrame) -> DataFrame:
    """Return distinct rows whose counts differ between source and target, including rows with null keys."""
    mismatches = count_row_copies(source, target).filter(
        F.col("source_copies") != F.col("target_copies")
    )
    return mismatches.toDF(*source.columns, "local_copies", "gcp_copies")


def find_mismatched_key_ranges(
    source: DataFrame,
    target: DataFrame,
    key: str = KEY,
    widths: Sequence[int] = BLOCK_WIDTHS,
) -> DataFrame:
    """Return the key ranges of each width where the tables differ, to narrow the scope of a detailed validation.

    The tables are compared once, in blocks sized to the GCD of ``widths``, then rolled up into the wider blocks.
    """
    row_counts = count_row_copies(
        filter_key_range(source, key), filter_key_range(target, key)
    )
    base_blocks = summarize_keys(
        row_counts.withColumn(key, floor_to_multiple(key, math.gcd(*widths))), key
    )
    width = F.col("block_width")
    blocks = (
        base_blocks.withColumn(
            "block_width", F.explode(F.lit(list(widths)).cast("array<bigint>"))
        )
        .groupBy(width, floor_to_multiple(key, width).alias("id_inicio"))
        .agg(
            F.sum("source_rows").alias("local_rows"),
            F.sum("target_rows").alias("gcp_rows"),
            F.bool_and("balanced").alias("balanced"),
        )
    )
    return blocks.filter(~F.col("balanced")).select(
        width,
        "id_inicio",
        (F.col("id_inicio") + (width - 1)).alias("id_fim"),
        "local_rows",
        "gcp_rows",
    )


def plan_repair(source: DataFrame, target: DataFrame, key: str = KEY) -> DataFrame:
    """Return the action needed per mismatched key to sync the target with the source. Null keys are ignored."""
    action = (
        F.when(F.col("target_rows") == 0, "insert")
        .when(F.col("source_rows") == 0, "delete")
        .otherwise("replace")
    )
    mismatched_keys = compare_keys(source, target, key).filter(~F.col("balanced"))
    return mismatched_keys.select(key, action, "target_rows", "source_rows").toDF(
        key, "repair_action", "rows_removed", "rows_written"
    )


def repair_target(
    source: DataFrame, target: DataFrame, output_table: Table, key: str = KEY
) -> DataFrame:
    """Write the target with mismatched keys synced from the source, verify the result, and return the repair plan.

    ``target`` may be ``output_table.read()``: the old rows remain readable until the write completes.
    """
    plan = stage(plan_repair(source, target, key))
    unchanged_rows = skew_aware_join(target, plan.select(key), [key], "left_anti")
    replacement_rows = skew_aware_join(source, plan.select(key), [key], "left_semi")
    output_table.replace(
        unchanged_rows.unionByName(replacement_rows).select(*target.columns)
    )
    if not plan_repair(source, output_table.read(), key).isEmpty():
        raise RuntimeError(
            f"{output_table.path} still differs from the source; did the source change during the repair?"
        )
    return plan
