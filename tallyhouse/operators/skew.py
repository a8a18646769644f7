"""Skew-aware joins and group aggregates that stay parallel when one key has a large share of the rows.

The input is split by key frequency. Rows with regular keys are shuffled as usual. Rows with one of the few hot keys
stay in their input partitions, and the matching lookup rows or aggregates are broadcast to them. Hot keys are detected
by sampling; which keys are selected does not affect the results.
"""

from __future__ import annotations

import math
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType

# A part is the largest batch of rows with the same key sent to one task. This setting is the minimum part size.
# Its default is reduced when the session's advisory partition size is too small for that many typical rows.
MIN_PART_ROWS_SETTING = "spark.tallyhouse.minPartRows"
DEFAULT_MIN_PART_ROWS = 2000

# Use several parts per task to balance the load. With more than TARGET_PARTS tasks, use one part per task.
PARTS_PER_TASK = 8
TARGET_PARTS = 4096
SAMPLES_PER_PART = 32

_BYTES_PER_FIELD, _BYTES_PER_ROW = 16, 100


def _shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def rows_per_part(spark: SparkSession, row_count: int) -> float:
    """Return a table's part size in rows. The number of parts scales with the task count, not the data volume."""
    num_tasks = _shuffle_partitions(spark)
    num_parts = max(num_tasks, min(PARTS_PER_TASK * num_tasks, TARGET_PARTS))
    advisory_rows = math.ceil(
        _bytes_setting(spark, "spark.sql.adaptive.advisoryPartitionSizeInBytes")
        / _BYTES_PER_ROW
    )
    return max(
        row_count / num_parts,
        int(
            spark.conf.get(
                MIN_PART_ROWS_SETTING, str(min(DEFAULT_MIN_PART_ROWS, advisory_rows))
            )
        ),
    )


def estimate_task_count(df: DataFrame, fanout_col: str) -> int:
    """Estimate the task count for a step that expands each row into the number of rows in ``fanout_col``.

    Spark sizes tasks by their input, so it would otherwise use a single task for a few rows that expand to billions.
    """
    spark = df.sparkSession
    output_rows = df.agg(F.sum(fanout_col)).first()[0] or 1
    return min(
        _shuffle_partitions(spark),
        math.ceil(output_rows / rows_per_part(spark, output_rows)),
    )


def sample_for_skew(df: DataFrame) -> DataFrame | None:
    """Sample about ``SAMPLES_PER_PART`` rows per part, or return None if all rows fit in one part."""
    row_count = df.count()
    part_size = rows_per_part(df.sparkSession, row_count)
    return (
        df.sample(min(1.0, SAMPLES_PER_PART / part_size), seed=0)
        if row_count > part_size
        else None
    )


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys whose row count exceeds one part. Their number is bounded by the number of parts."""

    columns: Sequence[str]
    hashes: Sequence[int] = ()

    @classmethod
    def find(cls, df: DataFrame, columns: Sequence[str]) -> HotKeys:
        """Estimate the hot keys from a sample of the key columns. Null is treated like any other key."""
        sample = sample_for_skew(df.select(*columns))
        if sample is None:
            return cls(columns)
        hot_key_counts = (
            sample.groupBy(F.xxhash64(*columns))
            .count()
            .filter(F.col("count") > SAMPLES_PER_PART)
        )
        return cls(columns, [key_hash for key_hash, _ in hot_key_counts.collect()])

    def __bool__(self) -> bool:
        return bool(self.hashes)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows with regular keys and rows with hot keys."""
        is_hot = (
            F.xxhash64(*self.columns).isin(list(self.hashes)) if self else F.lit(False)
        )
        return df.filter(~is_hot), df.filter(is_hot)


def _bytes_setting(spark: SparkSession, conf_key: str) -> int:
    conf_value = spark.conf.get(conf_key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", conf_value).groups()
    return int(number) * 1024 ** ["", "k", "m", "g", "t", "p"].index(unit)


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the table's measured, uncompressed size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = _bytes_setting(df.sparkSession, "spark.sql.autoBroadcastJoinThreshold")
    if threshold <= 0:
        return False
    row_bytes = F.lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)) or not isinstance(
            field.dataType, AtomicType
        ):
            row_bytes += F.coalesce(
                F.octet_length(F.col(field.name).cast("string")), F.lit(0)
            )
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= threshold


def skew_aware_join(
    df: DataFrame, lookup_df: DataFrame, on: list[str], how: str = "inner"
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, to a ``lookup_df`` with one row per key.

    The lookup table is broadcast if its measured size is small enough. Otherwise only its row for each hot key is
    broadcast, and the remaining keys use a shuffle join. Both inputs are read more than once.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(
            f"a lookup keeps or drops rows of its left side; {how!r} does more"
        )
    if fits_broadcast(lookup_df):
        return df.join(F.broadcast(lookup_df), on, how)
    hot_keys = HotKeys.find(df, on)
    if not hot_keys:
        return df.join(lookup_df, on, how)
    regular_df, hot_df = hot_keys.split(df)
    # Cast the join keys first, since equal values only have the same hash when their types match.
    _, hot_lookup_df = hot_keys.split(
        lookup_df.withColumns(
            {key: F.col(key).try_cast(df.schema[key].dataType) for key in on}
        )
    )
    return regular_df.join(lookup_df, on, how).unionByName(
        hot_df.join(F.broadcast(hot_lookup_df), on, how)
    )


def aggregate_over_window(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates using a window. Intended for keys that are not hot."""
    window = Window.partitionBy(*group_cols)
    return df.withColumns(
        {name: aggregate.over(window) for name, aggregate in aggregates.items()}
    )


def aggregate_and_broadcast_join(
    df: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group aggregates without shuffling the input rows. Use only for hot keys, so the broadcast stays bounded."""
    group_key = F.struct(*group_cols)
    aggregated_df = df.groupBy(group_key.alias("_group")).agg(
        *[aggregate.alias(name) for name, aggregate in aggregates.items()]
    )
    return (
        df.withColumn("_group", group_key)
        .join(F.broadcast(aggregated_df), "_group")
        .drop("_group")
    )


def with_group_aggregates(
    df: DataFrame,
    group_cols: Sequence[str],
    aggregates: Mapping[str, Column],
    hot_keys: HotKeys | None = None,
) -> DataFrame:
    """Add group aggregates to every row, like an unordered window, without shuffling a hot group into one task.

    Pass ``hot_keys`` if they are already known to skip the sampling pass.
    """
    hot_keys = HotKeys.find(df, group_cols) if hot_keys is None else hot_keys
    regular_df, hot_df = hot_keys.split(df)
    windowed_df = aggregate_over_window(regular_df, group_cols, aggregates)
    return (
        windowed_df.unionByName(
            aggregate_and_broadcast_join(hot_df, group_cols, aggregates)
        )
        if hot_keys
        else windowed_df
    )
