"""Profile and compare both sides column by column, without relying on keys. Values are counted before any shuffle."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import ratio, total
from tallyhouse.operators.compare import COPY_COUNT_COLUMNS, union_sides, sum_copies_by
from tallyhouse.operators.ordered import group_sum, running_sum, with_window_columns
from tallyhouse.operators.reshape import (
    CELL_VALUE_TYPES,
    cell_value_column,
    unpivot_to_cells,
    union_labelled,
)
from tallyhouse.sources.scratch import stage

PERCENTILES = (1, 25, 50, 75, 99)
# The relative rank error of a percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2000


def _get_column_metadata(df: DataFrame) -> DataFrame:
    """Return ``(column_name, is_text)`` rows, so that reports cover every column even when the table is empty."""
    columns = [
        F.struct(
            F.lit(field.name).alias("column_name"),
            F.lit(cell_value_column(field.dataType) == "text").alias("is_text"),
        )
        for field in df.schema
    ]
    return df.sparkSession.tvf.inline(F.array(*columns))


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact counts and min/max statistics for every column of each table, with the table name in ``side``."""
    cells = union_labelled(
        {side: unpivot_to_cells(df, [], df.columns) for side, df in tables.items()},
        "side",
    )
    frequency = F.col("count")
    numeric_value = F.coalesce("real", F.col("whole").cast("double"))
    is_null = F.isnull("text") & numeric_value.isNull()
    stats = (
        cells.groupBy(*cells.columns)
        .count()
        .groupBy("side", "column_name")
        .agg(
            F.sum(frequency).alias("row_count"),
            total(F.when(is_null, frequency)).alias("null_count"),
            F.count_if(~is_null).alias("distinct_count"),
            F.sum(F.when(F.col("text") == "", frequency)).alias("empty_count"),
            F.max(F.length("text")).alias("max_length"),
            F.min(numeric_value).alias("min_value"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    column_metadata = union_labelled(
        {side: _get_column_metadata(df) for side, df in tables.items()}, "side"
    )
    return (
        column_metadata.join(stats, ["side", "column_name"], "left")
        .fillna(0, ["row_count", "null_count", "distinct_count"])
        .withColumn(
            "empty_count", F.when(F.col("is_text"), F.zeroifnull("empty_count"))
        )
        .drop("is_text")
    )


def compute_distribution_drift(source: DataFrame, target: DataFrame) -> DataFrame:
    """Compute the exact distance, from 0 to 1, between each column's source and target distributions.

    Numeric columns use the Kolmogorov-Smirnov distance over non-null values. Text columns use the total variation
    distance, treating null as a value.
    """
    column_metadata = _get_column_metadata(source)
    text_columns = [
        field.name
        for field in source.schema
        if cell_value_column(field.dataType) == "text"
    ]
    is_text = F.col("column_name").isin(text_columns)
    cells = unpivot_to_cells(
        union_sides(source, target), COPY_COUNT_COLUMNS, source.columns
    )
    comparable_cells = cells.filter(
        is_text | F.isnotnull("whole") | F.isnotnull("real")
    )
    value_counts = with_window_columns(
        stage(sum_copies_by(comparable_cells, ["column_name", *CELL_VALUE_TYPES])),
        ["column_name"],
        list(CELL_VALUE_TYPES),
        **{
            f"{count_col}_so_far": running_sum(count_col)
            for count_col in COPY_COUNT_COLUMNS
        },
        **{
            f"{count_col}_in_all": group_sum(count_col)
            for count_col in COPY_COUNT_COLUMNS
        },
    )

    def abs_share_diff(suffix: str) -> Column:
        source_share, target_share = (
            ratio(f"{count_col}{suffix}", f"{count_col}_in_all")
            for count_col in COPY_COUNT_COLUMNS
        )
        return F.abs(source_share - target_share)

    tv_distance = F.sum(abs_share_diff("")) / 2
    distance = (
        F.when(~is_text, F.max(abs_share_diff("_so_far")))
        .when(tv_distance > 1, 1.0)
        .otherwise(tv_distance)
    )
    distances = value_counts.groupBy("column_name").agg(distance.alias("distance"))
    return column_metadata.join(distances, "column_name", "left").select(
        "column_name",
        F.when(is_text, "total_variation").otherwise("ks").alias("metric"),
        "distance",
    )


def approx_percentiles_by_group(
    tables: Mapping[str, DataFrame],
    group_col: str,
    value_col: str,
    percentiles: Sequence[int] = PERCENTILES,
) -> DataFrame:
    """Compute approximate percentiles of ``value_col`` per table and group. Each result is a value in the data.

    NaN sorts above all numbers. The sketch cannot order NaN, so it is replaced with infinity and restored using
    the count of non-NaN values.
    """
    fractions = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx(
        F.nanvl(value_col, F.lit(math.inf)), fractions, PERCENTILE_ACCURACY
    )
    non_nan_value = F.when(~F.isnan(value_col), F.col(value_col))
    group_stats = (
        union_labelled(tables, "side")
        .filter(F.isnotnull(value_col))
        .groupBy("side", group_col)
        .agg(
            F.count("*").alias("row_count"),
            F.count(non_nan_value).alias("numbers"),
            F.max(non_nan_value).alias("greatest"),
            F.map_from_arrays(F.lit(list(percentiles)), estimates).alias("estimates"),
        )
    )
    in_non_nan_range = F.col("row_count") * F.col("pct") <= F.col("numbers") * 100
    value = F.when(in_non_nan_range, F.least("estimate", "greatest")).otherwise(
        math.nan
    )
    percentile_rows = group_stats.select(
        "*", F.explode("estimates").alias("pct", "estimate")
    )
    return percentile_rows.select(
        "side", group_col, "pct", "row_count", value.alias(value_col)
    )
