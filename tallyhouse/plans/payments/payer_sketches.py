"""Approximate distinct payer counts over any period, using one small HyperLogLog sketch per run date."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.keyed import upsert_by_key
from tallyhouse.sources.tables import Store, Table

# 2**14 registers: 8 KB per day and a standard error of 0.8%.
LOG_REGISTERS = 14


def store_daily_sketches(payments: DataFrame, store: Store) -> Table:
    """Upsert a payer sketch for each run date in ``payments``, leaving other dates unchanged."""
    table = Table(
        store, "payer_sketches", "run_date date, row_count bigint, payers binary"
    )
    daily_sketches = (
        payments.dropna(subset="user_id")
        .groupBy("run_date")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg("user_id", LOG_REGISTERS).alias("payers"),
        )
    )
    table.replace(
        upsert_by_key(table.read(), daily_sketches, ["run_date"], [])
        if table.exists()
        else daily_sketches
    )
    return table


def estimate_payers(sketches: DataFrame) -> DataFrame:
    """Estimate distinct payers at the ``day``, ``month`` and ``all`` grains, using only the sketches."""
    periods = F.create_map(
        F.lit("day"),
        "run_date",
        F.lit("month"),
        F.trunc("run_date", "month"),
        F.lit("all"),
        F.lit(None),
    )
    return (
        sketches.select(
            "row_count", "payers", F.explode(periods).alias("grain", "period_start")
        )
        .groupBy("grain", "period_start")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("payers")).alias("payers"),
        )
    )
