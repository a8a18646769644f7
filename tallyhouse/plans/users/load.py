"""Load responses into the user and company tables.

A load first persists its validated batch, then writes each table with the load's tag. If a run is interrupted at
any step, the next run completes that load before starting its own, and skips responses already recorded.
"""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.numbers import total
from tallyhouse.operators.keyed import upsert_by_key
from tallyhouse.operators.ordered import assign_surrogate_key
from tallyhouse.plans.users import schemas
from tallyhouse.plans.users.responses import (
    ACCEPTED,
    explode_validated_records,
    validate_responses,
)
from tallyhouse.session import run_concurrently
from tallyhouse.sources.tables import Store, Table

log = logging.getLogger(__name__)


class UserTables:
    """The tables of the user job in one store."""

    def __init__(self, store: Store):
        self.spark = store.spark
        self.users = Table(store, schemas.USERS.name, schemas.USERS.schema)
        self.companies = Table(store, schemas.COMPANIES.name, schemas.COMPANIES.schema)
        self.indicators = Table(
            store, schemas.INDICATORS.name, schemas.INDICATORS.schema
        )
        self.loaded_responses = Table(
            store, "loaded_responses", "response_id bigint, outcome string"
        )
        self.latest_load = Table(store, "latest_load")

    def ensure(
        self, users: DataFrame | None = None, companies: DataFrame | None = None
    ) -> UserTables:
        """Create the user and company tables if they do not exist, either empty or seeded with the given rows."""
        run_concurrently(
            self.spark,
            lambda: self.users.ensure(users),
            lambda: self.companies.ensure(companies),
        )
        return self


@dataclass(frozen=True)
class LoadReport:
    """Response and record counts for one load, excluding previously processed responses."""

    responses: int
    rejected_responses: int
    records_read: int
    records_loaded: int


def load_users(responses: DataFrame, tables: UserTables) -> LoadReport:
    """Load every accepted response that has not already been processed.

    Each record upserts its entire user row and appends one company row. Within a load, the last record in load order
    wins. Across loads, the later load wins, even if its response was fetched earlier.
    """
    tables.ensure()
    previous_tags = tables.latest_load.tags()
    if previous_tags:
        _apply_latest_load(tables, previous_tags[-1])
        responses = responses.join(
            tables.loaded_responses.read(), "response_id", "left_anti"
        )

    tag = f"load_{len(tables.loaded_responses.tags()) + 1}"
    tables.latest_load.replace(validate_responses(responses), tag)
    _apply_latest_load(tables, tag)

    is_accepted = F.col("outcome") == ACCEPTED
    counts = tables.latest_load.read().agg(
        F.count("*"),
        F.count_if(~is_accepted),
        total("records"),
        total(F.when(is_accepted, F.col("records"))),
    )
    report = LoadReport(*counts.first())
    log.info("%s: %s", tag, report)
    return report


def _apply_latest_load(tables: UserTables, tag: str) -> None:
    """Apply the latest load idempotently, skipping tables that already have its tag."""
    validated = tables.latest_load.read()
    records = explode_validated_records(validated)

    def upsert_users() -> None:
        tables.users.replace(
            upsert_by_key(tables.users.read(), records, ["id"], schemas.LOAD_ORDER), tag
        )

    writes = {
        tables.users: upsert_users,
        tables.companies: lambda: append_companies(records, tables.companies, tag),
    }
    pending_writes = (
        []
        if records.isEmpty()
        else [write for table, write in writes.items() if not table.has(tag)]
    )
    run_concurrently(
        tables.spark,
        lambda: tables.loaded_responses.append(validated, tag),
        *pending_writes,
    )


def append_companies(records: DataFrame, companies: Table, tag: str = "") -> None:
    """Append one company row per record, assigning sequential ids in load order after the current maximum."""
    max_id = companies.read().agg(F.max("id")).first()[0] or 0
    company_rows = records.select(
        *schemas.LOAD_ORDER,
        F.col("id").alias("usuario_id"),
        *schemas.JOB_DETAIL_COLUMNS,
    )
    companies.append(
        assign_surrogate_key(company_rows, "id", schemas.LOAD_ORDER, after=max_id), tag
    )


def with_company_row_count(users: DataFrame, companies: DataFrame) -> DataFrame:
    """Add ``company_rows``, the number of company rows that reference each user."""
    counts = companies.groupBy(F.col("usuario_id").alias("id")).agg(
        F.count("*").alias("company_rows")
    )
    return users.join(counts, "id", "left").fillna(0, ["company_rows"])
