"""Report primary and foreign key violations for storage that does not enforce constraints."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import stage


def find_primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Return the null or duplicate values of ``key``.

    ``distinct_rows`` is the number of distinct rows with that value, so 1 means exact duplicates. Duplicate keys
    are detected from the key column alone, and only their rows are compared in full.
    """
    duplicate_keys = stage(
        df.groupBy(key)
        .agg(F.count("*").alias("_copies"))
        .filter("_copies > 1")
        .select(key)
    )
    violating_df = skew_aware_join(df, duplicate_keys, [key], "left_semi").unionByName(
        df.filter(F.isnull(key))
    )
    distinct_df = violating_df.groupBy(*df.columns).agg(F.count("*").alias("_copies"))
    key_counts = distinct_df.groupBy(F.col(key).alias("key_value")).agg(
        F.sum("_copies").alias("row_count"), F.count("*").alias("distinct_rows")
    )
    violated_rule = F.when(F.isnull("key_value"), "not_null").when(
        F.col("row_count") > 1, "unique"
    )
    report = key_counts.select(
        "key_value", violated_rule.alias("broken_rule"), "row_count", "distinct_rows"
    )
    return report.filter(F.isnotnull("broken_rule"))


def find_orphans(
    child: DataFrame,
    parent: DataFrame,
    foreign_key: str,
    parent_key: str,
    child_key: str,
) -> DataFrame:
    """Return non-null ``foreign_key`` values missing from the parent, with their row count and minimum child key.

    Child rows are aggregated before the join, so each side has one row per join key.
    """
    referenced_keys = (
        child.filter(F.isnotnull(foreign_key))
        .groupBy(F.col(foreign_key).alias("key_value"))
        .agg(F.count("*").alias("child_rows"), F.min(child_key).alias("first_child_id"))
    )
    return referenced_keys.join(
        parent.select(F.col(parent_key).alias("key_value")), "key_value", "left_anti"
    )
