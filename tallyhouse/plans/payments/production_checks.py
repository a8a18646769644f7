"""Daily data quality checks on the production table."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import is_weekday
from tallyhouse.functions.numbers import money_total, total
from tallyhouse.operators.reshape import date_spine, union_labelled
from tallyhouse.plans.payments.ledger import weekday_payments

BASELINE_WEEKS = 4
LOW_FACTOR, HIGH_FACTOR = 0.5, 2.0


def reconcile_control_totals(
    deliveries: DataFrame, lines: DataFrame, payments: DataFrame
) -> DataFrame:
    """Compare each day's delivered row count and amount with production to find days that need reloading."""
    sources = {
        "delivery": deliveries.filter(is_weekday("run_date")).select("run_date"),
        "file": weekday_payments(deliveries, lines).select("run_date", "amount"),
        "stored": payments.select("run_date", "amount"),
    }
    origin, aggregates = F.col("origin"), []
    for name in ("file", "stored"):
        aggregates.append(F.count_if(origin == name).alias(f"{name}_rows"))
        aggregates.append(
            money_total(F.when(origin == name, F.col("amount"))).alias(f"{name}_amount")
        )
    has_delivery = F.bool_or(origin == "delivery").alias("delivered")
    daily_totals = (
        union_labelled(sources, "origin")
        .groupBy("run_date")
        .agg(*aggregates, has_delivery)
    )

    totals_match = (F.col("file_rows") == F.col("stored_rows")) & (
        F.col("file_amount") == F.col("stored_amount")
    )
    status = (
        F.when(~F.col("delivered"), "no_file")
        .when(totals_match, "balanced")
        .when(F.col("stored_rows") == 0, "not_loaded")
        .otherwise("unbalanced")
    )
    return daily_totals.withColumn("status", status).drop("delivered")


def monitor_volume(payments: DataFrame) -> DataFrame:
    """Compare each business day's row count with the median for that weekday over the previous four weeks.

    Missing days count as zero. ``seen_before`` counts rows whose payment was already loaded by an earlier run.
    """
    counts_per_run = payments.groupBy("payment_id", "run_date").count()
    first_runs = counts_per_run.groupBy("payment_id").agg(
        F.min("run_date").alias("run_date"),
        F.min_by("count", "run_date").alias("count"),
    )
    new_row_counts = first_runs.groupBy("run_date").agg(
        total("count").alias("new_rows")
    )
    daily_counts = (
        date_spine(payments, "run_date")
        .filter(is_weekday("run_date"))
        .join(
            payments.groupBy("run_date").agg(F.count("*").alias("row_count")),
            "run_date",
            "left",
        )
        .join(new_row_counts, "run_date", "left")
        .fillna(0)
    )
    baseline_window = (
        Window.partitionBy(F.weekday("run_date"))
        .orderBy("run_date")
        .rowsBetween(-BASELINE_WEEKS, -1)
    )
    has_full_history = F.count("*").over(baseline_window) == BASELINE_WEEKS
    count = F.col("row_count")
    baseline = F.col("baseline")
    alert = (
        F.when(count < baseline * LOW_FACTOR, "low")
        .when(count > baseline * HIGH_FACTOR, "high")
        .otherwise("none")
    )
    return daily_counts.select(
        "run_date",
        "row_count",
        (count - F.col("new_rows")).alias("seen_before"),
        F.when(has_full_history, F.percentile(count, 0.5).over(baseline_window)).alias(
            "baseline"
        ),
    ).withColumn("alert", alert)
