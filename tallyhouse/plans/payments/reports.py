"""Reports for the collections team. Payments are deduplicated to their latest version."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.dates import seconds_between
from tallyhouse.functions.numbers import MONEY_TOTAL_TYPE, money_total, ratio
from tallyhouse.operators.ordered import (
    lag_struct,
    running_max,
    running_sum,
    with_window_columns,
)
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.payments.ledger import latest_versions
from tallyhouse.plans.users.companies import get_current_jobs
from tallyhouse.sources.scratch import stage

PAYMENT_ORDER = ["paid_at", "payment_id"]
DOUBLE_CHARGE_SECONDS = 600


def days_late() -> Column:
    """Return the calendar days from the due date to the payment date, or 0 for an on-time payment."""
    return F.greatest(F.datediff(F.to_date("paid_at"), "due_date"), F.lit(0))


def settled_dues(payments: DataFrame, *extra_columns: str) -> DataFrame:
    """Return payments with a positive amount and non-null ``due_date`` and ``paid_at``, adding ``days_late``."""
    latest = latest_versions(payments, "amount", "due_date", "paid_at", *extra_columns)
    return (
        latest.filter(F.col("amount") > 0)
        .dropna(subset=["due_date", "paid_at"])
        .withColumn("days_late", days_late())
    )


def find_double_charges(
    payments: DataFrame, within_seconds: int = DOUBLE_CHARGE_SECONDS
) -> DataFrame:
    """Find payments made at most ``within_seconds`` after a different payment with the same payer and amount."""
    charges = stage(
        latest_versions(payments, "user_id", "amount", "paid_at")
        .dropna()
        .filter(F.col("amount") > 0)
    )
    ordered = with_window_columns(
        charges, ["user_id", "amount"], PAYMENT_ORDER, before=lag_struct(*PAYMENT_ORDER)
    )
    gap = seconds_between("before.paid_at", "paid_at")
    return ordered.filter(gap <= within_seconds).select(
        *charges.columns,
        F.col("before.payment_id").alias("previous_id"),
        gap.cast("bigint").alias("gap_seconds"),
    )


def build_statements(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return each payer's payments, numbered chronologically, with a running total.

    The payer's name is unioned in as a row with a null timestamp, so it sorts first and can be forward-filled.
    This avoids shuffling all payments a second time for a join.
    """
    entries = stage(latest_versions(payments, "user_id", "amount", "paid_at").dropna())
    statement_rows = with_window_columns(
        union_all([entries, users.select(F.col("id").alias("user_id"), "nome")]),
        ["user_id"],
        PAYMENT_ORDER,
        nome=running_max("nome"),
        entry_no=running_sum(F.isnotnull("payment_id").cast("int")),
        running_total=running_sum("amount"),
    )
    return statement_rows.dropna(subset="payment_id").select(
        "payment_id",
        "user_id",
        "nome",
        "entry_no",
        "paid_at",
        "amount",
        F.col("running_total").cast(MONEY_TOTAL_TYPE),
    )


def totals_by_company(payments: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate payments by month and the payer's current company.

    Payments are pre-aggregated by payer and month so that high-volume payers do not skew the join.
    """
    monthly_payer_totals = (
        latest_versions(payments, "run_date", "amount", "user_id")
        .groupBy("user_id", F.trunc("run_date", "month").alias("run_month"))
        .agg(F.count("*").alias("payments"), F.sum("amount").alias("amount"))
    )
    employers = get_current_jobs(companies, "nome_empresa").withColumnRenamed(
        "usuario_id", "user_id"
    )
    return (
        monthly_payer_totals.join(employers, "user_id", "left")
        .groupBy("run_month", "nome_empresa")
        .agg(
            F.sum("payments").alias("payment_count"),
            F.count("user_id").alias("payers"),
            money_total("amount").alias("total_amount"),
        )
    )


def delay_curve(payments: DataFrame) -> DataFrame:
    """Compute the cumulative share of each due month's collected amount by days late."""
    totals_by_delay = (
        settled_dues(payments)
        .groupBy(F.trunc("due_date", "month").alias("due_month"), "days_late")
        .agg(
            F.count("*").alias("payment_count"),
            money_total("amount").alias("total_amount"),
        )
    )
    month_window = Window.partitionBy("due_month")
    collected = F.sum("total_amount")
    share = ratio(
        collected.over(month_window.orderBy("days_late")), collected.over(month_window)
    )
    return totals_by_delay.withColumn("cumulative_share", share)


def find_late_payers(payments: DataFrame, users: DataFrame) -> DataFrame:
    """Return payers whose latest payment was late, with their current late-payment streak and contact details."""
    settled = stage(
        settled_dues(payments, "user_id").dropna(subset="user_id").drop("due_date")
    )
    sort_key = F.struct(*PAYMENT_ORDER)
    last_on_time = F.max(F.when(F.col("days_late") == 0, sort_key))
    with_last_on_time = with_group_aggregates(
        settled, ["user_id"], {"last_in_time": last_on_time}
    )
    in_streak = F.isnull("last_in_time") | (sort_key > F.col("last_in_time"))
    payer_stats = with_last_on_time.groupBy("user_id").agg(
        F.count("*").alias("payment_count"),
        F.count_if(in_streak).alias("streak"),
        money_total(F.when(in_streak, F.col("amount"))).alias("streak_amount"),
        F.max(F.when(in_streak, F.col("days_late"))).alias("max_days_late"),
    )
    contacts = users.select(F.col("id").alias("user_id"), "nome", "email", "telefone")
    worklist = payer_stats.filter(F.col("streak") > 0).join(contacts, "user_id", "left")
    return worklist.select(
        *contacts.columns, "payment_count", "streak", "streak_amount", "max_days_late"
    )
