"""Streaming full-row reconciliation of source and target rows that arrive in any order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.compare import (
    COPY_COUNT_COLUMNS,
    filter_key_range,
    union_sides,
    summarize_keys,
    sum_copies_by,
)
from tallyhouse.operators.keyed import filter_by_keys
from tallyhouse.plans.reconciliation.findings import count_findings
from tallyhouse.plans.reconciliation.schemas import FINDING_KEY, FINDING_TYPE, KEY
from tallyhouse.sources.tables import Store, Table
from tallyhouse.streaming.runner import UpsertTable, append_batch, batch_tag, start


class StreamingReconciliation:
    """Keeps ``open_findings`` equal to the result of a batch comparison of all rows seen so far.

    Row counts are stored in a table rather than in per-key streaming state, which a single hot key would overflow.
    Each micro-batch re-evaluates only its own keys, so a missing-record finding is resolved when the record arrives.
    Only changed findings are written; a resolved finding is written as a tombstone with a total of 0.
    """

    def __init__(self, store: Store, key: str = KEY):
        self.store, self.key = store, key
        schema = f"{FINDING_TYPE} string, {FINDING_KEY} bigint, total bigint"
        self.open_findings = UpsertTable(
            store, "open_findings", schema, [FINDING_KEY], present="total > 0"
        )
        self._seen = Table(store, "rows_seen")

    def start(
        self,
        source_df: DataFrame,
        target_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Start reconciling two streams with the same columns. Rows with a null key are skipped."""
        self.open_findings.ensure()
        combined_df = filter_key_range(union_sides(source_df, target_df), self.key)
        tables = [self._seen, self.open_findings.versions]
        return start(
            combined_df.writeStream.foreachBatch(self.apply),
            tables,
            "live_reconciliation",
            trigger_interval,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Add a micro-batch of unioned source and target rows to the row counts and update its keys' findings."""
        columns = batch_df.drop(*COPY_COUNT_COLUMNS).columns
        counts_df = sum_copies_by(batch_df, columns).sortWithinPartitions(self.key)
        append_batch(
            self._seen,
            counts_df,
            batch_id,
            lambda df: sum_copies_by(df, columns).sortWithinPartitions(self.key),
        )

        keys_df = self._seen.read_tagged(batch_tag(batch_id)).select(self.key)
        affected_df = filter_by_keys(self._seen.read(), keys_df, self.key)
        findings_df = count_findings(
            summarize_keys(sum_copies_by(affected_df, columns), self.key), self.key
        )
        finding = F.struct(FINDING_TYPE, "total")
        previous_df = self.open_findings.read(only=keys_df.toDF(FINDING_KEY)).select(
            FINDING_KEY, finding.alias("before")
        )
        changed_df = findings_df.join(previous_df, FINDING_KEY, "full").filter(
            ~finding.eqNullSafe(F.col("before"))
        )
        self.open_findings.upsert(changed_df.fillna(0, ["total"]), batch_id)
