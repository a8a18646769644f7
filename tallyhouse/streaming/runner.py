"""Helpers for starting streaming queries, and the upsert table they use as a sink."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tallyhouse.operators.keyed import max_row_per_key, filter_by_keys
from tallyhouse.sources import folders
from tallyhouse.sources.tables import Store, Table

# State grows with the number of keys, so keep it on disk in RocksDB rather than on the executor heap.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_BATCH_TAG_PREFIX = "batch_"


def start(
    writer: DataStreamWriter,
    tables: Sequence[Table],
    name: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a streaming query that writes to ``tables`` and checkpoints to their store.

    With a ``trigger_interval`` such as ``"5 minutes"``, the query keeps polling for input; otherwise it processes
    the available data and stops. State store settings not set on the session are applied to this query only.
    """
    conf = tables[0].spark.conf
    checkpoint_path = tables[0].store.path(f"checkpoints/{name}")
    _validate_checkpoint(tables, checkpoint_path)
    temp_settings = {
        key: value
        for key, value in STATE_SETTINGS.items()
        if conf.get(key, None) is None
    }
    writer = (
        writer.trigger(processingTime=trigger_interval)
        if trigger_interval
        else writer.trigger(availableNow=True)
    )
    try:
        for key, value in temp_settings.items():
            conf.set(key, value)
        return writer.option("checkpointLocation", checkpoint_path).start()
    finally:
        for key in temp_settings:
            conf.unset(key)


def _validate_checkpoint(tables: Sequence[Table], checkpoint_path: str) -> None:
    """Reject a checkpoint that is behind the tables: it would reuse batch IDs, so new rows would look like retries."""
    file_names = (
        path.rpartition("/")[2]
        for path in folders.glob_paths(tables[0].spark, f"{checkpoint_path}/offsets/*")
    )
    last_planned_id = max(
        (int(name) for name in file_names if name.isdigit()), default=-1
    )
    for table in tables:
        last_written_id = max(
            (
                int(tag.removeprefix(_BATCH_TAG_PREFIX))
                for tag in table.tags()
                if tag.startswith(_BATCH_TAG_PREFIX)
            ),
            default=-1,
        )
        if last_written_id > last_planned_id:
            raise RuntimeError(
                f"{table.name} holds batch {last_written_id}, which the checkpoint {checkpoint_path} does not know; "
                "restore that checkpoint or use a new store"
            )


def batch_tag(batch_id: int) -> str:
    """Return the write tag for a micro-batch, which makes retries idempotent."""
    return f"{_BATCH_TAG_PREFIX}{batch_id}"


def is_batch_written(table: Table, batch_df: DataFrame, batch_id: int) -> bool:
    """Return whether the batch is already written. If so, still consume it fully so the streaming state commits."""
    already_written = table.has(batch_tag(batch_id))
    if already_written:
        batch_df.write.format("noop").mode("append").save()
    return already_written


def append_batch(
    table: Table,
    batch_df: DataFrame,
    batch_id: int,
    combine: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> None:
    """Append a micro-batch idempotently. Earlier appends are compacted first so this batch keeps its own folder."""
    if not table.has(batch_tag(batch_id)):
        table.fold(combine)
    table.append(batch_df, batch_tag(batch_id))


class UpsertTable:
    """A merge-on-read table with one row per key, maintained by a streaming query.

    Each micro-batch appends only its changed rows, sorted by key, and reads return the latest row per key. A row
    that fails the SQL predicate ``present`` is a tombstone that marks its key as deleted.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        keys: Sequence[str],
        present: str = "true",
    ):
        self.keys, self.present = list(keys), present
        self.versions = Table(store, f"{name}_versions", f"{schema}, batch_id bigint")

    def ensure(self, initial_rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist."""
        self.versions.ensure(
            None if initial_rows is None else self._as_version(initial_rows, -1)
        )

    def read(self, only: DataFrame | None = None) -> DataFrame:
        """Read the current rows, optionally limited to those whose first key column matches a value in ``only``."""
        versions_df = self.versions.read()
        if only is not None:
            versions_df = filter_by_keys(versions_df, only, self.keys[0]).select(
                versions_df.columns
            )
        return self._newest(versions_df).filter(self.present).drop("batch_id")

    def upsert(self, changed_df: DataFrame, batch_id: int) -> None:
        """Upsert a micro-batch of changed rows, one per key. Can be passed directly to ``foreachBatch``."""
        if not is_batch_written(self.versions, changed_df, batch_id):
            version_df = self._as_version(changed_df, batch_id)
            append_batch(
                self.versions,
                version_df,
                batch_id,
                lambda df: self._newest(df).orderBy(self.keys),
            )

    def _as_version(self, df: DataFrame, batch_id: int) -> DataFrame:
        return df.withColumn("batch_id", F.lit(batch_id)).sortWithinPartitions(
            self.keys
        )

    def _newest(self, versions_df: DataFrame) -> DataFrame:
        return max_row_per_key(versions_df, self.keys, ["batch_id"])
