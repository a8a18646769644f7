"""Delivery-level checks: arrival timeliness, duplicate content and changes between redeliveries."""

from __future__ import annotations

import itertools

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import date_stamp, day_name, midnight, seconds_between
from tallyhouse.functions.numbers import money_total, total
from tallyhouse.operators.reshape import date_spine
from tallyhouse.plans.payments.deliveries import (
    ARRIVAL_ORDER,
    lines_of,
    route,
    with_record_counts,
)
from tallyhouse.plans.payments.lines import is_data_line, parse_valid_payments
from tallyhouse.sources.scratch import stage

# A run starts at midnight and polls for its delivery at this interval until it times out.
POLL_INTERVAL_SECONDS = 300
WAIT_TIMEOUT_SECONDS = 7200


def plan_routes(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each delivery's route, record count and whether it is the latest for its run date. Nothing is written."""
    latest_arrival = F.max(F.struct(*ARRIVAL_ORDER)).over(
        Window.partitionBy("run_date")
    )
    return with_record_counts(deliveries, lines).select(
        "delivery_id",
        "run_date",
        day_name("run_date").alias("day_name"),
        date_stamp("run_date").alias("run_key"),
        route().alias("route"),
        (F.struct(*ARRIVAL_ORDER) == latest_arrival).alias("is_current"),
        "records",
    )


def audit_arrivals(
    deliveries: DataFrame,
    lines: DataFrame,
    poll_interval: int = POLL_INTERVAL_SECONDS,
    timeout: int = WAIT_TIMEOUT_SECONDS,
) -> DataFrame:
    """Report each calendar day's arrival status and how many records arrived before and after the timeout."""

    def seconds_until_detected(arrival_column: str) -> Column:
        seconds = seconds_between(midnight("run_date"), arrival_column)
        return F.when(seconds <= 0, 0).otherwise(
            F.ceil(seconds / poll_interval) * poll_interval
        )

    is_on_time = seconds_until_detected("arrived_at") <= timeout
    daily_arrivals = (
        date_spine(deliveries, "run_date")
        .join(with_record_counts(deliveries, lines), "run_date", "left")
        .groupBy("run_date")
        .agg(
            F.count("delivery_id").alias("deliveries"),
            F.min("arrived_at").alias("first_arrival"),
            total(F.when(is_on_time, F.col("records"))).alias("records_in_time"),
            total(F.when(~is_on_time, F.col("records"))).alias("records_after"),
        )
    )
    wait_time = seconds_until_detected("first_arrival")
    return daily_arrivals.select(
        "run_date",
        "deliveries",
        "first_arrival",
        F.when(wait_time.isNull(), "missing")
        .when(wait_time <= timeout, "on_time")
        .otherwise("late")
        .alias("status"),
        F.when(wait_time <= timeout, wait_time).cast("int").alias("wait_seconds"),
        "records_in_time",
        "records_after",
    )


def find_stale_deliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return deliveries whose data lines, compared as a multiset, duplicate an earlier delivery.

    An order-independent checksum finds candidates without shuffling any lines. Only the candidates' lines are then
    compared as text. If that reveals a checksum collision, the search is retried with a new seed.
    """
    data = lines.filter(is_data_line())
    for seed in itertools.count():
        candidates = stage(_find_checksum_matches(deliveries, data, seed))
        if _line_counts_match(candidates, data):
            break
    return candidates.filter(F.col("delivery_id") != F.col("original_id")).select(
        "delivery_id",
        "run_date",
        "original_id",
        F.when(F.col("run_date") == F.col("original_date"), "resend")
        .otherwise("stale")
        .alias("kind"),
        "records",
    )


def _line_hash(seed: int) -> Column:
    return F.xxhash64(F.lit(seed), "line_text")


def _find_checksum_matches(
    deliveries: DataFrame, data: DataFrame, seed: int
) -> DataFrame:
    """Return deliveries that share a record count and checksum, each with the earliest delivery in its group."""
    checksums = data.groupBy("delivery_id").agg(
        F.count("*").alias("records"),
        F.sum(_line_hash(seed).cast("decimal(20,0)")).alias("checksum"),
    )
    window = Window.partitionBy("records", "checksum")
    first = F.min(F.struct("run_date", *ARRIVAL_ORDER)).over(window)
    grouped = checksums.join(deliveries, "delivery_id").withColumns(
        {
            "original_id": first["delivery_id"],
            "original_date": first["run_date"],
            "members": F.count("*").over(window),
        }
    )
    return grouped.filter(F.col("members") > 1)


def _line_counts_match(candidates: DataFrame, data: DataFrame) -> bool:
    """Return whether every line occurs the same number of times in all deliveries of its checksum group."""
    line_key = ["original_id", "members", "line_text"]
    line_counts = (
        lines_of(candidates, data)
        .groupBy(*line_key, "delivery_id")
        .agg(F.count("*").alias("copies"))
    )
    return (
        line_counts.groupBy(*line_key, "copies")
        .count()
        .filter(F.col("count") != F.col("members"))
        .isEmpty()
    )


def diff_redeliveries(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Return the payments added, removed or changed between consecutive deliveries for the same run date.

    Lines for run dates with a single delivery are filtered out before parsing.
    """
    run_date_window = Window.partitionBy("run_date").orderBy(*ARRIVAL_ORDER)
    adjacent_deliveries = deliveries.select(
        "delivery_id",
        "run_date",
        F.lag("delivery_id").over(run_date_window).alias("previous_id"),
        F.lead("delivery_id").over(run_date_window).alias("next_id"),
    ).dropna(how="all", subset=["previous_id", "next_id"])

    def diff_entry(later_column: str, earlier_column: str, sign: int) -> Column:
        delivery_pair = F.col(later_column).alias("delivery_id"), F.col(
            earlier_column
        ).alias("previous_id")
        return F.struct(*delivery_pair, F.lit(sign).alias("sign"))

    # Each line counts +1 in the diff with the previous delivery and -1 in the diff with the next one.
    diff_entries = F.array(
        diff_entry("delivery_id", "previous_id", 1),
        diff_entry("next_id", "delivery_id", -1),
    )
    payment_key = ["delivery_id", "payment_id", "run_date", "previous_id"]
    line_diffs = (
        parse_valid_payments(lines_of(adjacent_deliveries, lines))
        .select("run_date", "payment_id", "amount", "line_text", F.inline(diff_entries))
        .dropna(subset=["delivery_id", "previous_id"])
        .groupBy(*payment_key, "line_text", "amount")
        .agg(
            F.sum("sign").alias("surplus"),
            F.min("sign").alias("least_sign"),
            F.max("sign").alias("greatest_sign"),
        )
    )
    change = (
        F.when(F.min("least_sign") > 0, "added")
        .when(F.max("greatest_sign") < 0, "removed")
        .otherwise("changed")
    )
    payment_diffs = line_diffs.groupBy(*payment_key).agg(
        change.alias("change_type"),
        money_total(F.col("surplus") * F.col("amount")).alias("amount_delta"),
        F.bool_or(F.col("surplus") != 0).alias("differs"),
    )
    return payment_diffs.filter("differs").drop("differs")
