"""Operators that reshape DataFrames without comparing rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType, IntegralType

from tallyhouse.operators.skew import estimate_task_count
from tallyhouse.sources.scratch import stage

COPIES_PER_CHUNK = 10_000
CELL_VALUE_TYPES = {"text": "string", "whole": "bigint", "real": "double"}


def compute_once(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Add expensive columns so they are evaluated once per row, however often they are referenced.

    Spark inlines a regular column's expression into every filter that references it, which would parse the same
    text repeatedly. Generator output is not inlined.
    """
    columns_struct = F.struct(*[column.alias(name) for name, column in columns.items()])
    return rows.select("*", F.inline(F.array(columns_struct)))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames, adding a leading ``label_col`` column with the name of each row's source DataFrame."""
    return union_all(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def count_rows(
    dfs: Mapping[str, DataFrame], label_col: str = "table_name"
) -> DataFrame:
    """Return one row per DataFrame with its ``row_count``, including empty DataFrames."""
    return union_labelled(
        {name: df.agg(F.count("*").alias("row_count")) for name, df in dfs.items()},
        label_col,
    )


def date_spine(rows: DataFrame, date_col: str) -> DataFrame:
    """Return one row per day from the minimum to the maximum of ``date_col``, inclusive."""
    return rows.agg(F.sequence(F.min(date_col), F.max(date_col)).alias("days")).select(
        F.explode("days").alias(date_col)
    )


def repeat_rows(
    rows: DataFrame, copies: str, index_col: str = "copy_no", at_most: int | None = None
) -> DataFrame:
    """Repeat each row by the count in its ``copies`` column, with a 1-based ``index_col``. ``rows`` is computed once.

    Rows are exploded without a shuffle, except those with very high counts, which are chunked and repartitioned first.
    Separating the two cases requires staging the input, unless ``at_most`` gives a small upper bound on the counts.
    """
    copy_count = F.col(copies)
    one = F.lit(1).cast("bigint")

    def explode_chunk(df: DataFrame, start_index: Column) -> DataFrame:
        return df.withColumn(
            index_col,
            F.explode(
                F.sequence(
                    start_index,
                    F.least(start_index + (COPIES_PER_CHUNK - 1), copy_count),
                )
            ),
        )

    if at_most is not None and at_most <= COPIES_PER_CHUNK:
        return explode_chunk(rows.filter(copy_count > 0), one)
    rows = stage(rows.filter(copy_count > 0))
    high_count_df = rows.filter(copy_count > COPIES_PER_CHUNK)
    chunks = high_count_df.withColumn(
        "_first", F.explode(F.sequence(one, copy_count, one * COPIES_PER_CHUNK))
    )
    exploded_chunks = explode_chunk(
        chunks.repartition(estimate_task_count(high_count_df, copies), *chunks.columns),
        F.col("_first"),
    )
    return explode_chunk(rows.filter(copy_count <= COPIES_PER_CHUNK), one).union(
        exploded_chunks.drop("_first")
    )


def cell_value_column(data_type: DataType) -> str:
    """Return the name of the ``unpivot_to_cells`` output column that holds values of ``data_type``."""
    if isinstance(data_type, IntegralType):
        return "whole"
    return "real" if isinstance(data_type, (FloatType, DoubleType)) else "text"


def unpivot_to_cells(
    rows: DataFrame, id_cols: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Unpivot ``columns`` to one row per cell, with ``column_name`` and the value in ``text``, ``whole`` or ``real``.

    Unlike ``unpivot``, this does not require a common type, so values can still be compared exactly.
    """

    def build_cell(name: str) -> Column:
        value_field = cell_value_column(rows.schema[name].dataType)
        typed_values = [
            (F.col(name) if field_name == value_field else F.lit(None))
            .cast(data_type)
            .alias(field_name)
            for field_name, data_type in CELL_VALUE_TYPES.items()
        ]
        return F.struct(F.lit(name).alias("column_name"), *typed_values)

    return rows.select(
        *id_cols, F.inline(F.array(*[build_cell(name) for name in columns]))
    )
