"""Change feed and employment history, derived from each user's records in load order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import concat_matching_names
from tallyhouse.operators.ordered import collapse_runs, lag_struct, with_window_columns
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.users.schemas import (
    JOB_DETAIL_COLUMNS,
    LOAD_ORDER,
    USER_DETAIL_COLUMNS,
)
from tallyhouse.sources.scratch import stage


def build_change_feed(records: DataFrame, users: DataFrame) -> DataFrame:
    """Classify each record as an insert, an update or unchanged, relative to the user's previous version.

    Existing users are included as records with a null timestamp, so they sort before all incoming records.
    """
    versions = union_all(
        [
            stage(records.select("id", *LOAD_ORDER, *USER_DETAIL_COLUMNS)),
            users.select("id", *USER_DETAIL_COLUMNS),
        ]
    )
    with_previous = with_window_columns(
        versions, ["id"], LOAD_ORDER, before=lag_struct(*USER_DETAIL_COLUMNS)
    ).dropna(subset="response_id")

    previous = F.col("before")
    changed_columns = concat_matching_names(
        {
            name: previous.isNotNull() & ~previous[name].eqNullSafe(F.col(name))
            for name in USER_DETAIL_COLUMNS
        }
    )
    nulled_count = sum(
        (previous[name].isNotNull() & F.isnull(name)).cast("int")
        for name in USER_DETAIL_COLUMNS
    )
    return with_previous.select(
        "response_id",
        "record_pos",
        "id",
        F.when(previous.isNull(), "insert")
        .when(changed_columns != "", "update")
        .otherwise("unchanged")
        .alias("change_type"),
        changed_columns.alias("changed_columns"),
        nulled_count.alias("erased_columns"),
    )


def build_employment_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per continuous job period. Returning to a job starts a new period."""
    jobs = stage(records.select("id", *LOAD_ORDER, *JOB_DETAIL_COLUMNS))
    return collapse_runs(jobs, ["id"], LOAD_ORDER, JOB_DETAIL_COLUMNS).select(
        F.col("id").alias("usuario_id"),
        F.col("run_no").alias("period_no"),
        *JOB_DETAIL_COLUMNS,
        F.col("fetched_at").alias("valid_from"),
        F.col("next_run.fetched_at").alias("valid_to"),
        F.col("run_length").alias("records"),
    )
