"""Streaming updates to the user table and the indicators from responses that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.numbers import total
from tallyhouse.operators.keyed import max_row_per_key
from tallyhouse.operators.reshape import union_all
from tallyhouse.plans.users import indicators, schemas
from tallyhouse.plans.users.load import UserTables
from tallyhouse.plans.users.responses import extract_accepted_records
from tallyhouse.plans.users.schemas import LOAD_ORDER
from tallyhouse.session import run_concurrently
from tallyhouse.sources.scratch import scratch_scope, stage
from tallyhouse.sources.tables import Store, Table
from tallyhouse.streaming.runner import UpsertTable, append_batch, batch_tag, start

_LOAD_ORDER_SCHEMA = "response_id bigint, fetched_at timestamp_ntz, record_pos int"


def get_users_upsert_table(store: Store) -> UpsertTable:
    """Return the table maintained by ``upsert_users``: one record per user, with its load order columns."""
    return UpsertTable(
        store, "usuarios_live", f"{schemas.USERS.schema}, {_LOAD_ORDER_SCHEMA}", ["id"]
    )


def upsert_users(
    responses_df: DataFrame, store: Store, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert each user's latest record by load order. A late-arriving response never overwrites a newer one."""
    table = get_users_upsert_table(store)
    table.ensure()
    records_df = extract_accepted_records(responses_df).select(
        "id", *schemas.USER_DETAIL_COLUMNS, *LOAD_ORDER
    )
    latest_df = max_row_per_key(records_df, ["id"], LOAD_ORDER)
    writer = latest_df.writeStream.outputMode("update").foreachBatch(table.upsert)
    return start(writer, [table.versions], "upsert_users", trigger_interval)


class StreamingIndicators:
    """Maintains the four indicators incrementally.

    Each micro-batch looks up only its own users, subtracts their previous contributions and adds the new ones.
    Company rows with no matching user are retained and start counting once that user arrives.
    """

    def __init__(self, store: Store):
        self.store = store
        self.indicators = UserTables(store).indicators
        self._sums = Table(
            store,
            "indicator_sums",
            ", ".join(f"{name} decimal(38,0)" for name in indicators.SUM_COLUMNS),
        )
        self._departments = Table(store, "indicator_departments", "departamento string")
        self._people = UpsertTable(
            store,
            "indicator_users",
            f"id bigint, is_user boolean, idade bigint, genero string, it_rows bigint, {_LOAD_ORDER_SCHEMA}",
            ["id"],
        )

    def start(
        self,
        responses_df: DataFrame,
        users_df: DataFrame,
        companies_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start processing ``responses_df``. ``users_df`` and ``companies_df`` seed the state on the first run only."""
        existing_users_df = users_df.select(
            "id", F.lit(True).alias("is_user"), "idade", "genero"
        )
        null_load_order = {name: F.lit(None) for name in LOAD_ORDER}
        initial_df = existing_users_df.join(
            indicators.count_it_rows_per_user(companies_df), "id", "full"
        ).withColumns(null_load_order)
        run_concurrently(
            self.store.spark,
            lambda: self._people.ensure(initial_df),
            lambda: self._departments.ensure(
                companies_df.select("departamento").dropna().distinct()
            ),
            lambda: self._sums.ensure(
                indicators.compute_indicator_sums(users_df, companies_df)
            ),
        )
        self.indicators.ensure(indicators.stack_indicators(self._sums.read()))
        records_df = extract_accepted_records(responses_df).select(
            "id", "idade", "genero", "departamento", *LOAD_ORDER
        )
        tables = [self._sums, self._departments, self._people.versions]
        return start(
            records_df.writeStream.foreachBatch(self.apply),
            tables,
            "live_indicators",
            trigger_interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch of records.

        Each table is written before the tables it is derived from, so a retry can still read their previous values.
        """
        tag = batch_tag(batch_id)
        with scratch_scope():
            records_df = stage(batch_df)
            previous_df = self._people.read(only=records_df)
            updated_df = _merge_user_updates(previous_df, records_df)
            departments_df = self._departments.read()
            new_departments_df = (
                records_df.select("departamento")
                .dropna()
                .distinct()
                .join(departments_df, "departamento", "left_anti")
            )
            contributions = [
                self._sums.read(),
                previous_df.filter("is_user").select(
                    *indicators.build_contribution_columns(-1)
                ),
                updated_df.select(*indicators.build_contribution_columns()),
                new_departments_df.select(F.lit(1).alias("departments")),
            ]
            self._sums.replace(indicators.sum_contributions(contributions), tag)
            append_batch(self._departments, new_departments_df, batch_id)
            self._people.upsert(updated_df, batch_id)
        self.indicators.replace(indicators.stack_indicators(self._sums.read()), tag)


def _merge_user_updates(previous_df: DataFrame, records_df: DataFrame) -> DataFrame:
    """Return each user's latest values and total IT row count. Seeded users rank as older than any record."""
    incoming_df = records_df.withColumns(
        {"is_user": F.lit(True), "it_rows": indicators.in_it_department().cast("int")}
    )
    combined_df = union_all(
        [previous_df, incoming_df.drop("departamento")]
    ).withColumnRenamed("it_rows", "own_it_rows")
    return max_row_per_key(
        combined_df, ["id"], LOAD_ORDER, it_rows=total("own_it_rows")
    ).drop("own_it_rows")
