"""Cheap checks to run before, or instead of, a full comparison.

Each summary is built from a single side and persisted, so the source and target never need to be co-located.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.bloom import build_bloom_filter, count_absent_keys
from tallyhouse.operators.compare import align_types, compare_keys
from tallyhouse.operators.reshape import union_labelled
from tallyhouse.plans.reconciliation.findings import classify_finding
from tallyhouse.plans.reconciliation.schemas import (
    FINDING_KEY,
    FINDING_TYPE,
    KEY,
    MISSING_IN_SOURCE,
    MISSING_IN_TARGET,
)
from tallyhouse.sources.tables import Store, Table

SUBJECTS = ["ids", "rows"]

# Items are sharded by hash across this many theta sketches, which merge in parallel and have additive estimates.
# Together they retain 2**19 hashes, for a standard error of 0.14%.
SKETCH_SHARDS = 32
LOG_SKETCH_SIZE = 14

SAMPLE_ONE_IN = 10
SAMPLE_SEED = 1


def write_overlap_sketches(
    df: DataFrame, side: str, store: Store, key: str = KEY
) -> DataFrame:
    """Write and return the theta sketches of one side's distinct keys and distinct whole rows."""
    # xxhash64 skips nulls, so also hash a null flag for each column.
    row_hash = F.xxhash64(*df.columns, *map(F.isnull, df.columns))
    hashes = F.array(F.when(F.isnotnull(key), F.xxhash64(key)), row_hash)
    items = df.select(
        F.explode(F.map_from_arrays(F.lit(SUBJECTS), hashes)).alias("subject", "item")
    ).dropna()
    sketch_table = Table(store, f"overlap_summary_{side}")
    sketch_table.replace(
        items.groupBy(
            "subject", F.pmod("item", F.lit(SKETCH_SHARDS)).alias("shard")
        ).agg(F.theta_sketch_agg("item", LOG_SKETCH_SIZE).alias("sketch"))
    )
    return sketch_table.read()


def estimate_overlap(
    source_sketches: DataFrame, target_sketches: DataFrame
) -> DataFrame:
    """Estimate distinct key and row counts for each side, their union and their intersection, using only sketches."""
    shards = source_sketches.withColumnRenamed("sketch", "local").join(
        target_sketches.withColumnRenamed("sketch", "gcp"), ["subject", "shard"], "full"
    )
    sketch_exprs = {
        "in_local": F.col("local"),
        "in_gcp": F.col("gcp"),
        "in_either": F.coalesce(
            F.theta_union("local", "gcp", LOG_SKETCH_SIZE), "local", "gcp"
        ),
        "in_both": F.theta_intersection("local", "gcp"),
    }
    subjects = shards.sparkSession.tvf.explode(F.lit(SUBJECTS)).toDF("subject")
    estimates = [
        total(F.theta_sketch_estimate(sketch)).alias(name)
        for name, sketch in sketch_exprs.items()
    ]
    return subjects.join(shards, "subject", "left").groupBy("subject").agg(*estimates)


def write_key_bloom_filter(
    df: DataFrame, side: str, store: Store, key: str = KEY
) -> DataFrame:
    """Write and return the Bloom filter of one side's keys."""
    filter_table = Table(store, f"key_filter_{side}")
    filter_table.replace(build_bloom_filter(df, key))
    return filter_table.read()


def find_missing_keys_approx(
    source: DataFrame,
    target: DataFrame,
    source_filter: DataFrame,
    target_filter: DataFrame,
    key: str = KEY,
) -> DataFrame:
    """Return keys absent from the other side's Bloom filter. All are truly missing, but a few may go undetected."""
    missing_by_type = {
        MISSING_IN_TARGET: count_absent_keys(source, key, target_filter),
        MISSING_IN_SOURCE: count_absent_keys(target, key, source_filter),
    }
    return union_labelled(missing_by_type, FINDING_TYPE).withColumnRenamed(
        key, FINDING_KEY
    )


def audit_sample(
    source: DataFrame,
    target: DataFrame,
    key: str = KEY,
    one_in: int = SAMPLE_ONE_IN,
    seed: int = SAMPLE_SEED,
) -> DataFrame:
    """Compare whole rows for a sample of keys. Sampling is by key hash, so both sides select the same keys."""
    is_sampled = F.pmod(F.xxhash64(F.lit(seed), key), F.lit(one_in)) == 0
    comparison = compare_keys(
        *[df.filter(is_sampled) for df in align_types(source, target)], key
    )
    in_source = F.col("source_rows") > 0
    in_target = F.col("target_rows") > 0
    is_match = in_source & in_target & (F.col("unequal_pairs") == 0)
    status = F.when(is_match, "OK").otherwise(classify_finding(in_source, in_target))
    return comparison.select(key, "source_rows", "target_rows", status).toDF(
        key, "local_rows", "gcp_rows", "status"
    )
