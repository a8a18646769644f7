"""Helpers shared by the tests."""

import io
import math
import os
from contextlib import contextmanager, redirect_stdout
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.operators.skew import MIN_PART_ROWS_SETTING
from tests.awkward_tables import APPLICATION

# Exercise large-data code paths on small inputs: disable automatic broadcast joins and lower the hot-key threshold.
LARGE_DATA_SETTINGS = {
    MIN_PART_ROWS_SETTING: "4",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


def create_df(spark, schema, data):
    """Create a DataFrame from tuples, using Arrow to avoid starting Python workers."""
    struct = StructType.fromDDL(schema)
    table = pa.Table.from_pylist(
        [dict(zip(struct.names, row)) for row in data], to_arrow_schema(struct)
    )
    return spark.createDataFrame(table, struct)


def _sort_key(row):
    def value_key(value):
        if isinstance(value, float):
            return (2, 0) if math.isnan(value) else (1, float(f"{value:.12g}"))
        return (0, 0) if value is None else (1, value)

    return [value_key(value) for value in row]


def rows(result):
    """Return the rows of a DataFrame or list as sorted tuples, nulls first."""
    return sorted(
        map(tuple, result if isinstance(result, list) else result.collect()),
        key=_sort_key,
    )


def assert_same_rows(actual, expected):
    """Assert that both inputs contain the same multiset of rows, within floating-point tolerance."""
    actual, expected = rows(actual), rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        if actual_row != expected_row:
            approx_row = [
                (
                    pytest.approx(v, rel=1e-11, abs=1e-13, nan_ok=True)
                    if isinstance(v, float)
                    else v
                )
                for v in expected_row
            ]
            assert list(actual_row) == approx_row
    assert len(actual) == len(expected)


def connect_duckdb(data_dir):
    """Open an in-process DuckDB connection with a view for each Parquet table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


@contextmanager
def settings(spark, values):
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_values.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_physical_plan(df):
    """Return the physical plan printed by ``df.explain()``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def executed_plans(spark):
    """Yield a list that is populated on exit with the physical plan of every query run inside the block."""

    def iter_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        return (
            spark._jsparkSession.sharedState()
            .statusStore()
            .executionsList()
            .reverseIterator()
        )

    prior_executions, plans = iter_executions(), []
    last_id = (
        prior_executions.next().executionId() if prior_executions.hasNext() else -1
    )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        yield plans
    newest_first = iter_executions()
    while (
        newest_first.hasNext()
        and (execution := newest_first.next()).executionId() > last_id
    ):
        plans.append(execution.physicalPlanDescription())


def compute_expected_components(nodes, edges):
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        smaller, larger = sorted([components[src], components[dst]], key=len)
        if smaller is not larger:
            larger |= smaller
            components.update(dict.fromkeys(smaller, larger))
    return {node: min(component) for node, component in components.items()}


def list_data_files(path):
    """Map each Parquet file under ``path`` to its modification time in nanoseconds."""
    return {file: file.stat().st_mtime_ns for file in Path(path).rglob("*.parquet")}


def with_injected_failure(df):
    """The same frame, except that computing it fails, as a job that is stopped midway does."""
    return df.where(F.raise_error("stopped midway").isNull())


class LandingZone:
    """A landing directory that receives payment files in sequential deliveries."""

    def __init__(self, root):
        root.mkdir(exist_ok=True)
        self.root = root
        self.path = str(root)
        self.deliveries = 0

    def deliver(self, run_date, *files):
        """Write the next delivery with an mtime one second after the previous one. Each file is a list of lines."""
        self.deliveries += 1
        partition_dir = (
            self.root / f"run_date={run_date}" / f"delivery_id={self.deliveries}"
        )
        partition_dir.mkdir(parents=True)
        for index, lines in enumerate(files):
            file = partition_dir / f"part-{index}.csv"
            file.write_text("".join(f"{line}\n" for line in lines))
            os.utime(file, (self.deliveries, self.deliveries))


def application(key, **changes):
    """Build a credit application row with ID ``key``, overriding the defaults with ``changes``."""
    defaults = dict(
        zip(APPLICATION, [key, "F", "Y", "Y", 100.0, "Salaried", -10000, "Clerk"])
    )
    return tuple((defaults | changes).values())
