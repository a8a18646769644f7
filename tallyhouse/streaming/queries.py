"""Queries that run a stream over all available data in a folder of input tables and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tallyhouse.plans.payments.schemas import DELIVERIES, LINES, PRODUCTION
from tallyhouse.plans.reconciliation.schemas import TABLES
from tallyhouse.plans.users.indicators import list_indicators
from tallyhouse.plans.users.schemas import COMPANIES, RESPONSES, USERS
from tallyhouse.sources.tables import Store
from tallyhouse.streaming import users
from tallyhouse.streaming.reconciliation import StreamingReconciliation


def users_upsert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest record for each user after processing all responses."""
    store = Store.scratch(spark)
    users.upsert_users(RESPONSES.stream(spark, data_dir), store).awaitTermination()
    return users.get_users_upsert_table(store).read().drop("record_pos")


def indicators_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the four indicators after applying all responses to the stored tables."""
    job = users.StreamingIndicators(Store.scratch(spark))
    initial_dfs = USERS.scan(spark, data_dir), COMPANIES.scan(spark, data_dir)
    job.start(RESPONSES.stream(spark, data_dir), *initial_dfs).awaitTermination()
    return list_indicators(job.indicators)


def reconcile_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the findings that remain open after processing all source and target rows."""
    job = StreamingReconciliation(Store.scratch(spark))
    job.start(
        *[table.stream(spark, data_dir) for table in TABLES.values()]
    ).awaitTermination()
    return job.open_findings.read()
