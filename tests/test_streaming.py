"""Test that streaming output is unaffected by batching, arrival order, restarts and replayed batches."""

import datetime as dt
import shutil
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tallyhouse.catalog import sql_definition
from tallyhouse.operators.compare import union_sides
from tallyhouse.plans.reconciliation.schemas import TABLES
from tallyhouse.plans.users.schemas import COMPANIES, RESPONSES, USERS
from tallyhouse.sources import tables
from tallyhouse.sources.datasets import stream_parquet
from tallyhouse.sources.tables import Table
from tallyhouse.streaming import queries, users
from tallyhouse.streaming.reconciliation import StreamingReconciliation
from tests.support import (
    assert_same_rows,
    list_data_files,
    connect_duckdb,
    create_df,
    rows,
)

MISSING_IN_GCP_EXPRS = [
    "'AUSENTE_GCP' AS tipo_inconsistencia",
    "id AS id_registro",
    "1 AS total",
]


def run_user_upserts(spark, store, stream_dir, _):
    users.upsert_users(RESPONSES.stream(spark, stream_dir), store).awaitTermination()
    return users.get_users_upsert_table(store).read().drop("record_pos")


def run_indicators(spark, store, stream_dir, static_dir):
    job = users.StreamingIndicators(store)
    static_dfs = USERS.scan(spark, static_dir), COMPANIES.scan(spark, static_dir)
    job.start(RESPONSES.stream(spark, stream_dir), *static_dfs).awaitTermination()
    return job.indicators.read()


def run_reconciliation(spark, store, stream_dir, _):
    job = StreamingReconciliation(store)
    job.start(
        *[table.stream(spark, stream_dir) for table in TABLES.values()]
    ).awaitTermination()
    return job.open_findings.read()


def delete_checkpoint_commit(store, batch_id):
    """Delete a batch's checkpoint commit files to simulate a crash after its writes but before its commit."""
    (commits_dir,) = Path(store.root).glob("checkpoints/*/commits")
    for file in [*commits_dir.glob(f"{batch_id}*"), *commits_dir.glob(f".{batch_id}*")]:
        file.unlink()


@pytest.mark.parametrize(
    "table", ["indicator_departments", "indicator_users_versions", "indicadores"]
)
def test_indicators_recover_from_partially_written_batch(
    spark, store, awkward_dir, monkeypatch, table
):
    original_write = Table._write

    def write_or_fail(self, df, kind, tag):
        if tag and self.name == table:
            raise InterruptedError("stopped midway")
        original_write(self, df, kind, tag)

    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped midway"
    ):
        patch.setattr(Table, "_write", write_or_fail)
        run_indicators(spark, store, awkward_dir, awkward_dir)
    expected = (
        connect_duckdb(awkward_dir)
        .execute(sql_definition(queries.indicators_stream))
        .fetchall()
    )
    assert_same_rows(run_indicators(spark, store, awkward_dir, awkward_dir), expected)


def test_missing_record_finding_is_retracted_when_match_arrives(spark, store, tmp_path):
    schema = "id bigint, value string"
    job = StreamingReconciliation(store)

    def reconcile_batch(local, gcp):
        for side, data in {"local": local, "gcp": gcp}.items():
            create_df(spark, schema, data).write.mode("append").parquet(
                str(tmp_path / side)
            )
        streams = [
            stream_parquet(spark, str(tmp_path / side), schema)
            for side in ("local", "gcp")
        ]
        job.start(*streams).awaitTermination()
        return rows(job.open_findings.read())

    assert reconcile_batch([(1, "a"), (2, "a")], []) == [
        ("AUSENTE_GCP", 1, 1),
        ("AUSENTE_GCP", 2, 1),
    ]
    assert reconcile_batch([], [(1, "a")]) == [("AUSENTE_GCP", 2, 1)]
    assert reconcile_batch([(2, "a")], [(2, "b")]) == [("DIVERGENCIA_VALORES", 2, 2)]


def test_small_batches_on_large_state_limit_write_amplification_and_folder_count(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_WRITES", 3)
    job = StreamingReconciliation(store)
    job.open_findings.ensure(spark.range(50_000).selectExpr(*MISSING_IN_GCP_EXPRS))
    job.apply(union_sides(spark.range(50_000), spark.range(0)), 0)
    files_before = list_data_files(store.root)
    for batch_id in range(1, 6):
        job.apply(
            union_sides(spark.range(0), spark.range(batch_id, batch_id + 1)), batch_id
        )
    assert (
        sum(
            pq.read_metadata(file).num_rows
            for file in list_data_files(store.root).keys() - files_before.keys()
        )
        < 30
    )
    assert len(job.open_findings.versions.live_folders()) <= 4
    assert job.open_findings.read().count() == 49_995
