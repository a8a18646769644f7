"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

import atexit
import re
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources.folders import TemporaryFolder

_scope: ContextVar[ExitStack | None] = ContextVar("scratch_scope", default=None)


def create_scratch_folder(spark: SparkSession) -> str:
    """A new folder under ``spark.checkpoint.dir`` that lasts until its ``scratch_scope`` or the application ends."""
    return _create_temp_folder(spark).path


def _create_temp_folder(spark: SparkSession) -> TemporaryFolder:
    parent = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not parent:
        if not re.fullmatch(r"local(\[.*])?", spark.sparkContext.master):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that every executor can reach"
            )
        parent = tempfile.gettempdir()
    folder = TemporaryFolder(spark, parent)
    if scope := _scope.get():
        scope.callback(folder.remove)
    return folder


def scratch_namespace(spark: SparkSession) -> str:
    """Generate a unique SQL schema name. The schema is dropped when its ``scratch_scope`` or the program exits."""
    name = f"tallyhouse_{uuid.uuid4().hex}"

    def drop_schema() -> None:
        if spark.sparkContext._jsc is not None:
            spark.sql(f"DROP SCHEMA IF EXISTS {name} CASCADE")

    if scope := _scope.get():
        scope.callback(drop_schema)
    else:
        atexit.register(drop_schema)
    return name


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the scratch directories created in the block. Use in streaming and other long-running jobs."""
    with ExitStack() as scope:
        scope.callback(_scope.reset, _scope.set(scope))
        yield


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet and return a DataFrame that reads it back.

    Use this for expensive results that are read several times. Parquet allows row counts from footers and column
    pruning, and gives Spark size statistics for choosing a join strategy.
    """
    return _write_and_read(df, create_scratch_folder(df.sparkSession))


class IterationCheckpointer:
    """Checkpoints each iteration of a loop, deleting the previous checkpoint once the new one is written."""

    def __init__(self) -> None:
        self._folder: TemporaryFolder | None = None

    def stage(self, df: DataFrame) -> DataFrame:
        """Materialize ``df`` like ``stage``, invalidating the DataFrame returned by the previous call."""
        previous_folder, self._folder = self._folder, _create_temp_folder(
            df.sparkSession
        )
        staged = _write_and_read(df, self._folder.path)
        if previous_folder:
            previous_folder.remove()
        return staged


def _write_and_read(df: DataFrame, folder: str) -> DataFrame:
    df.write.parquet(f"{folder}/rows")
    return df.sparkSession.read.schema(df.schema).parquet(f"{folder}/rows")
