"""Read Parquet input tables with an explicit schema."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tallyhouse.sources import folders

# By default, Spark's file source skips files over a week older than the newest one seen. A backlog may be older.
MAX_FILE_AGE = "36500d"


@dataclass(frozen=True)
class Dataset:
    """A table's name and DDL schema. It is stored in the input directory as ``<name>.parquet``, a file or directory."""

    name: str
    schema: str

    def path(self, data_dir: str) -> str:
        """Return the table's path under ``data_dir``."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def scan(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from ``data_dir`` as a batch DataFrame."""
        return spark.read.schema(self.schema).parquet(self.path(data_dir))

    def stream(
        self, spark: SparkSession, data_dir: str, files_per_batch: int | None = None
    ) -> DataFrame:
        """Read the table's files from ``data_dir`` as a streaming DataFrame."""
        return stream_parquet(spark, self.path(data_dir), self.schema, files_per_batch)


def scan_table(spark: SparkSession, location: str) -> DataFrame:
    """Read ``location`` as a Parquet path if it contains a slash, else as a catalog table such as ``sales.orders``."""
    return spark.read.parquet(location) if "/" in location else spark.table(location)


def create_file_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Create a reader that reads each file once, regardless of age. With no batch size, the backlog is one batch."""
    reader = spark.readStream.option("maxFileAge", MAX_FILE_AGE)
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def stream_parquet(
    spark: SparkSession, path: str, schema: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, reading each file once."""
    entries = folders.glob_entries(spark, path)
    if len(entries) == 1 and not entries[0].is_folder:
        # The file source requires a directory or glob, so convert a single file path to a glob pattern.
        parent, slash, name = path.rpartition("/")
        path = f"{parent}{slash}{folders.build_glob_pattern([name])}"
    return (
        create_file_stream_reader(spark, files_per_batch).schema(schema).parquet(path)
    )
