"""Test file reads and table writes. All file contents are synthetic."""

import datetime as dt
import os
from pathlib import Path
from types import SimpleNamespace

import pytest

from tallyhouse.session import run_concurrently
from tallyhouse.sources import tables
from tallyhouse.sources.csv_lines import get_malformed_lines, parse_lines
from tallyhouse.sources.datasets import scan_table
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope, stage
from tallyhouse.sources.tables import PartitionedTable, Store, Table
from tests.support import list_data_files, with_injected_failure, create_df, rows


def test_reports_parse_error_for_each_malformed_csv_line(spark):
    texts = ["id,name", "1,ok", "2.0,ok", "", '3,"open', "4,a,b", "4.5,a"]
    lines = [(1, line_no, text) for line_no, text in enumerate(texts, start=1)] + [
        (2, 1, 'id,"'),
        (2, 2, "1,a"),
    ]
    lines_df = create_df(spark, "file_id int, line_no int, line_text string", lines)
    parsed_df = parse_lines(lines_df, ",", "id bigint, name string")
    assert rows(get_malformed_lines(parsed_df).drop("line_text")) == [
        (1, 4, "field_count"),
        (1, 5, "bad_quoting"),
        (1, 6, "field_count"),
        (1, 7, "bad_id"),
        (2, 2, "no_header"),
    ]


def test_ensure_preserves_existing_rows(spark, store):
    table = Table(store, "numbers", "id bigint")
    table.ensure()
    assert rows(table.read()) == []
    table.append(spark.range(2))
    table.ensure(spark.range(9))
    assert rows(table.read()) == [(0,), (1,)]


def test_replace_can_read_from_same_table(spark, store):
    table = Table(store, "numbers", "id bigint")
    table.ensure(spark.range(2))
    table.replace(table.read().selectExpr("id + 10 AS id"))
    assert rows(table.read()) == [(10,), (11,)]
    assert rows(spark.read.parquet(*table.superseded())) == [(0,), (1,)]


def test_replace_preserves_declared_schema_and_overwrites_inferred_schema(spark, store):
    declared_table = Table(store, "declared", "id double")
    inferred_table = Table(store, "free")
    for table in (declared_table, inferred_table):
        table.replace(spark.range(1))
        table.replace(spark.range(0).selectExpr("'x' AS extra", "id"))
    assert (declared_table.read().dtypes, declared_table.read().count()) == (
        [("id", "double")],
        0,
    )
    assert inferred_table.read().dtypes == [("extra", "string"), ("id", "bigint")]


@pytest.mark.parametrize("write", [Table.replace, Table.append])
def test_writes_are_atomic_and_retries_are_idempotent(spark, store, write):
    table = Table(store, "numbers", "id bigint")
    table.ensure(spark.range(1))
    with pytest.raises(Exception, match="stopped midway"):
        write(
            table,
            spark.range(5, 7).union(with_injected_failure(spark.range(1))),
            "second",
        )
    assert rows(table.read()) == [(0,)]
    for _ in range(2):
        write(table, spark.range(5, 6), "second")
    assert rows(table.read()).count((5,)) == 1


def test_compaction_merges_folders_and_preserves_rows_and_tags(
    spark, store, monkeypatch
):
    monkeypatch.setattr(tables, "MAX_LIVE_WRITES", 2)
    table = Table(store, "numbers", "id bigint")
    table.ensure(spark.range(100, 100_000))
    base_folders = table.live_folders()
    for number in [*range(9), 3]:
        table.append(spark.range(number, number + 1), f"load_{number}")
        table.fold()
    assert table.live_folders()[:-1] == base_folders
    assert rows(table.read().filter("id < 100")) == [(number,) for number in range(9)]


def test_reading_missing_table_raises_file_not_found(store):
    with pytest.raises(FileNotFoundError, match="absent"):
        Table(store, "absent").read()


def test_namespace_is_created_and_catalog_reflects_every_write(spark, tmp_path):
    table = Table(Store(spark, str(tmp_path), namespace="published"), "numbers")
    table.replace(spark.range(1))
    table.append(spark.range(1, 2))
    assert rows(scan_table(spark, "published.numbers")) == [(0,), (1,)]
    table.replace(spark.range(1).selectExpr("'a' AS letter"))
    assert scan_table(spark, "published.numbers").collect()[0].asDict() == {
        "letter": "a"
    }


def test_replace_partitions_overwrites_only_listed_partitions_without_deleting_files(
    spark, tmp_path
):
    schema = "day string, value int"
    table = PartitionedTable(
        Store(spark, str(tmp_path), namespace="dated"), "days", schema, "day"
    )
    assert rows(table.read()) == []
    table.ensure(create_df(spark, schema, [("01", 1), ("02", 2), ("03", 3)]))
    files_before = list_data_files(table.path)
    table.replace_partitions(
        create_df(spark, schema, [("02", 20), ("04", 40)]),
        covering=["02", "03", "04", "05"],
    )
    table.append(create_df(spark, schema, [("02", 21)]))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace_partitions(with_injected_failure(table.read()), covering=["01"])
    assert (
        rows(table.read())
        == rows(spark.table("dated.days"))
        == [("01", 1), ("02", 20), ("02", 21), ("04", 40)]
    )
    assert table.superseded() == []

    table.replace_partitions(create_df(spark, schema, []), covering=["01", "02", "04"])
    assert rows(table.read()) == rows(spark.table("dated.days")) == []
    assert len(table.superseded()) == 2
    assert files_before.items() <= list_data_files(table.path).items()


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_df = stage(spark.range(3))
    with scratch_scope():
        scoped_folders = [
            create_scratch_folder(spark),
            *run_concurrently(spark, lambda: create_scratch_folder(spark)),
        ]
        assert all(Path(folder).is_dir() for folder in scoped_folders)
    assert not any(Path(folder).exists() for folder in scoped_folders)
    assert unscoped_df.count() == 3


def test_scratch_folder_requires_checkpoint_dir_on_cluster():
    mock_spark = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(mock_spark)
