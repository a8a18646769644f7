"""Deduplicate, upsert and filter rows by key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.skew import fits_broadcast, skew_aware_join
from tallyhouse.sources.scratch import stage

# Maximum number of keys pushed down to the scan as an IN list. Larger key sets use a semi join.
MAX_LISTED_KEYS = 1000


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the max row per key by ``order_by`` (nulls lowest), plus any ``aggregates`` over all the key's rows.

    Ties are broken by the remaining columns, so the result is deterministic. Partial aggregation reduces each key
    to one row per task before the shuffle.
    """
    other_cols = [
        name for name in df.columns if name not in keys and name not in order_by
    ]
    extra_aggs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_by, *other_cols)).alias("_greatest"), *extra_aggs
    )
    return max_rows.select(*keys, "_greatest.*", *aggregates).select(
        *df.columns, *aggregates
    )


def upsert_by_key(
    current_df: DataFrame,
    batch_df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    action: str | None = None,
) -> DataFrame:
    """Upsert the latest ``batch_df`` row per key, as ranked by ``order_by``, into ``current_df``.

    ``current_df`` must have one row per key and determines the output columns. Matched rows are replaced in full,
    so nulls in the batch overwrite existing values. Keys not in the batch are unchanged. ``action`` names an extra
    column set to ``inserted``, ``replaced`` or ``kept``.

    Only the batch is deduplicated. If its keys are small enough to broadcast, existing rows are not shuffled or
    sorted. Larger batches are merged in a single join, so each task sorts its partition of each side once.
    """
    latest_df = max_row_per_key(
        batch_df.select(*dict.fromkeys([*current_df.columns, *order_by])),
        keys,
        order_by,
    )
    latest_df = stage(latest_df.select(current_df.columns))
    batch_keys = latest_df.select(*keys)
    if action is None:
        return latest_df.unionByName(
            skew_aware_join(current_df, batch_keys, list(keys), "left_anti")
        )
    if not fits_broadcast(batch_keys):
        return _merge_in_one_join(current_df, latest_df, keys, action)
    unchanged_df = current_df.join(F.broadcast(batch_keys), list(keys), "left_anti")
    matched_keys = current_df.select(*keys).join(
        F.broadcast(batch_keys), list(keys), "left_semi"
    )
    upserted_df = latest_df.join(
        matched_keys.withColumn(action, F.lit("replaced")), list(keys), "left"
    ).fillna("inserted", [action])
    return upserted_df.select(*current_df.columns, action).unionByName(
        unchanged_df.withColumn(action, F.lit("kept"))
    )


def _merge_in_one_join(
    current_df: DataFrame, latest_df: DataFrame, keys: Sequence[str], action: str
) -> DataFrame:
    """Merge with a full outer join, preferring ``latest_df``, and add ``action``. Both inputs must have unique keys.

    Separate joins for unchanged and upserted rows would be co-partitioned. Spark runs the branches of such a union
    in the same task, which would then have to sort for every branch.
    """
    old_df = current_df.select(*keys, F.struct("*").alias("_old"))
    new_df = latest_df.select(*keys, F.struct("*").alias("_new"))
    merge_action = (
        F.when(F.isnull("_new"), "kept")
        .when(F.isnull("_old"), "inserted")
        .otherwise("replaced")
    )
    merged_df = old_df.join(new_df, list(keys), "full").select(
        F.coalesce("_new", "_old").alias("_row"), merge_action.alias(action)
    )
    return merged_df.select("_row.*", action)


def filter_by_keys(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the rows whose ``key`` is in ``keys_df``. Small key sets allow data skipping on files sorted by key."""
    distinct_keys = keys_df.select(key).distinct()
    key_values = [value for (value,) in distinct_keys.take(MAX_LISTED_KEYS + 1)]
    if len(key_values) <= MAX_LISTED_KEYS:
        return df.filter(F.col(key).isin(key_values))
    return skew_aware_join(df, distinct_keys, [key], "left_semi")
