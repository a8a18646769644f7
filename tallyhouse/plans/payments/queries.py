"""Entry points that run payment jobs and reports on a directory of input tables. Writes go to a scratch store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans.payments import (
    delivery_checks,
    file_checks,
    production_checks,
    reports,
)
from tallyhouse.plans.payments.payer_sketches import (
    estimate_payers,
    store_daily_sketches,
)
from tallyhouse.plans.payments.risk_model import score_late_risk
from tallyhouse.plans.payments.schemas import DELIVERIES, LINES, PRODUCTION
from tallyhouse.plans.users.schemas import COMPANIES, USERS
from tallyhouse.sources.tables import Store

FIRST_SCORED_RUN = dt.date(2023, 12, 1)


def _read_deliveries_and_lines(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [DELIVERIES.scan(spark, data_dir), LINES.scan(spark, data_dir)]


def payment_file_record_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each file's data lines and how many of them parse successfully."""
    return file_checks.count_file_records(LINES.scan(spark, data_dir))


def payments_rejoin_broken_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reassemble multiline records that were split by line breaks inside quoted fields."""
    return file_checks.rejoin_broken_records(LINES.scan(spark, data_dir))


def payments_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid payments recovered from multiline records."""
    return file_checks.recover_payments(LINES.scan(spark, data_dir))


def route_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the route and record count of every delivery, including superseded ones."""
    return delivery_checks.plan_routes(*_read_deliveries_and_lines(spark, data_dir))


def payments_arrival_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each day's payments arrived before the timeout."""
    return delivery_checks.audit_arrivals(*_read_deliveries_and_lines(spark, data_dir))


def payments_stale_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find deliveries that duplicate an earlier delivery."""
    return delivery_checks.find_stale_deliveries(
        *_read_deliveries_and_lines(spark, data_dir)
    )


def payments_redelivery_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the payments that each redelivery adds, removes or changes."""
    return delivery_checks.diff_redeliveries(
        *_read_deliveries_and_lines(spark, data_dir)
    )


def payments_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile delivered row counts and amounts with production, by day."""
    return production_checks.reconcile_control_totals(
        *_read_deliveries_and_lines(spark, data_dir), PRODUCTION.scan(spark, data_dir)
    )


def payments_volume_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag business days with unusually high or low payment volume."""
    return production_checks.monitor_volume(PRODUCTION.scan(spark, data_dir))


def payments_double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find suspected double charges."""
    return reports.find_double_charges(PRODUCTION.scan(spark, data_dir))


def payer_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payer's payments, numbered chronologically, with a running total."""
    return reports.build_statements(
        PRODUCTION.scan(spark, data_dir), USERS.scan(spark, data_dir)
    )


def payments_by_company(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate payments by month and the payer's current company."""
    return reports.totals_by_company(
        PRODUCTION.scan(spark, data_dir), COMPANIES.scan(spark, data_dir)
    )


def payment_delay_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative share of each due month's collected amount by days late."""
    return reports.delay_curve(PRODUCTION.scan(spark, data_dir))


def late_payer_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find payers whose most recent payments were late."""
    return reports.find_late_payers(
        PRODUCTION.scan(spark, data_dir), USERS.scan(spark, data_dir)
    )


def distinct_payers_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct payers per day, per month and overall from stored daily sketches."""
    return estimate_payers(
        store_daily_sketches(
            PRODUCTION.scan(spark, data_dir), Store.scratch(spark)
        ).read()
    )


def late_payment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each recent payment is late, using a model trained on earlier payments."""
    scored, _ = score_late_risk(PRODUCTION.scan(spark, data_dir), FIRST_SCORED_RUN)
    return scored
