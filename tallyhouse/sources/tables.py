"""Output tables stored as plain Parquet.

Parquet has no transactions, and overwriting a folder that the same job reads destroys it. Data is therefore never
modified in place or deleted: each write goes to a new folder and is committed once Spark adds the ``_SUCCESS``
marker. A job that fails midway leaves the previous rows readable. Each table supports one writer at a time.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.sources import folders
from tallyhouse.sources.scratch import create_scratch_folder

# Write kinds: full overwrite, partition overwrite, append, and compaction of the writes from a given number onward.
_ALL = "all"
_SOME = "some"
_ADD = "add"
_FROM = "from"
_WRITE_PATH_PATTERN = re.compile(
    r"(?P<path>.*/write=(?P<number>\d{8})-(?P<kind>\w+)-(?P<tag>\w*)-[0-9a-f]+)(?:/_SUCCESS)?"
)

# ``Table.fold`` only compacts a table that has more live writes than this.
MAX_LIVE_WRITES = 16


@dataclass(frozen=True)
class Store:
    """The root folder for a job's tables and streaming checkpoints.

    If ``namespace`` is set, every table is also exposed as the SQL view ``namespace.name``.
    """

    spark: SparkSession
    root: str
    namespace: str | None = None

    def __post_init__(self) -> None:
        if self.namespace is not None and not re.fullmatch(
            r"\w+(\.\w+)?", self.namespace
        ):
            raise ValueError(
                f"a namespace is a plain schema name, with or without a catalog, not {self.namespace!r}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, namespace: str | None = None) -> Store:
        """Create an empty temporary store that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark), namespace)

    def path(self, name: str) -> str:
        """Return the path of a table's folder."""
        return f"{self.root.rstrip('/')}/{name}"

    def tables(self) -> list[Table]:
        """List every table that has been written to. Schemas are omitted, as resolving live folders needs none."""
        tables: list[Table] = []
        for name in sorted(
            {
                path.split("/")[-2]
                for path in folders.glob_paths(self.spark, self.path("*/write=*"))
            }
        ):
            if partitions := folders.glob_paths(
                self.spark, self.path(f"{name}/write=*/*=*")
            ):
                tables.append(
                    PartitionedTable(
                        self,
                        name,
                        "",
                        partitions[0].rpartition("/")[2].partition("=")[0],
                    )
                )
            else:
                tables.append(Table(self, name))
        return tables


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame from a DDL schema."""
    return (
        spark.range(0)
        .select(F.lit(None).cast(StructType.fromDDL(schema)).alias("row"))
        .select("row.*")
    )


def conform_to_schema(rows: DataFrame, schema: str) -> DataFrame:
    """Select the schema's columns by name, in schema order, and cast them to the declared types."""
    return rows.select(
        [F.col(field.name).cast(field.dataType) for field in StructType.fromDDL(schema)]
    )


class _Write(NamedTuple):
    path: str
    number: int
    kind: str
    tag: str

    @property
    def since(self) -> int:
        """The sequence number of the earliest write that this write covers."""
        if self.kind.startswith(_FROM):
            return int(self.kind.removeprefix(_FROM))
        return 0 if self.kind == _ALL else self.number


def _build_writes_glob(writes: Iterable[_Write]) -> str:
    return "write=" + folders.build_glob_pattern(
        write.path.rpartition("/write=")[2] for write in writes
    )


class Table:
    """A table made up of its last committed overwrite and all subsequent appends.

    A write may have a ``tag`` of letters, digits and underscores that identifies its load or batch.
    A second write with the same tag is a no-op, which makes retries idempotent. If no ``schema`` is declared,
    the table takes the schema of the DataFrame that overwrites it.
    """

    def __init__(self, store: Store, name: str, schema: str | None = None):
        self.store = store
        self.spark = store.spark
        self.name = name
        self.schema = schema
        self.path = store.path(name)

    def exists(self) -> bool:
        """Return whether any write has been committed."""
        return bool(self._live_writes())

    def tags(self) -> list[str]:
        """Return the tags of all committed writes, oldest first."""
        return [write.tag for write in self._writes() if write.tag]

    def has(self, tag: str) -> bool:
        """Return whether a write with this tag has been committed."""
        return bool(self._writes(tag))

    def ensure(self, initial_rows: DataFrame | None = None) -> None:
        """Create the table if it does not exist, either empty or with ``initial_rows``. Existing rows are kept."""
        if not self.exists():
            self.replace(
                create_empty_df(self.spark, self.schema)
                if initial_rows is None
                else initial_rows
            )

    def read(self) -> DataFrame:
        """Read a snapshot of the current rows. Later writes do not affect the returned DataFrame."""
        return self._scan(self.live_folders())

    def read_tagged(self, tag: str) -> DataFrame:
        """Read only the rows written with ``tag``."""
        return self._scan([write.path for write in self._writes(tag)])

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._write(rows, _ALL, tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Atomically append ``rows`` without rewriting existing data."""
        self._write(rows, _ADD, tag)

    def fold(
        self, combine: Callable[[DataFrame], DataFrame] = lambda rows: rows
    ) -> None:
        """Compact the latest appends into one write, applying ``combine``, once ``MAX_LIVE_WRITES`` is exceeded.

        An older write is included only once the newer ones add up to its size. Each row is therefore rewritten a
        logarithmic number of times, and small appends never trigger a rewrite of a large table.
        """
        live_writes = self._live_writes()
        if len(live_writes) <= MAX_LIVE_WRITES:
            return
        if any(write.kind == _SOME for write in live_writes):
            raise ValueError(
                f"{self.name} has replaced partitions, which appends cannot stand for"
            )
        sizes = [folders.size(self.spark, write.path) for write in live_writes]
        start = next(
            (i for i, size in enumerate(sizes[:-2]) if size <= sum(sizes[i + 1 :])),
            len(live_writes) - 2,
        )
        self._write(
            combine(self._scan([write.path for write in live_writes[start:]])),
            f"{_FROM}{live_writes[start].since}",
            "",
        )

    def live_folders(self) -> list[str]:
        """Return the folders that contain the current rows."""
        return [write.path for write in self._live_writes()]

    def superseded(self) -> list[str]:
        """Return the folders of writes that contain no current rows, for a retention policy to expire."""
        live_paths = self.live_folders()
        return [
            write.path
            for write in self._writes()
            if not any(path.startswith(write.path) for path in live_paths)
        ]

    def _matching(self, pattern: str) -> list[_Write]:
        matches = filter(
            None,
            map(
                _WRITE_PATH_PATTERN.fullmatch,
                folders.glob_paths(self.spark, f"{self.path}/{pattern}"),
            ),
        )
        return [
            _Write(match["path"], int(match["number"]), match["kind"], match["tag"])
            for match in matches
        ]

    def _writes(self, tag: str = "*") -> list[_Write]:
        return self._matching(f"write=*-*-{tag}-*/_SUCCESS")

    def _live_writes(self) -> list[_Write]:
        """Return the committed writes that are not superseded. Superseded ones are skipped by folder name alone."""
        candidates = self._matching("write=*")
        while True:
            latest: list[_Write] = []
            for write in reversed(candidates):
                if not latest or write.number < latest[-1].since:
                    latest.append(write)
            committed = self._matching(f"{_build_writes_glob(latest)}/_SUCCESS")
            uncommitted = set(latest) - set(committed)
            if not uncommitted:
                return committed
            candidates = [write for write in candidates if write not in uncommitted]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            raise FileNotFoundError(
                f"no complete write of {self.name} under {self.path}"
            )
        return (
            self.spark.read.schema(self.schema) if self.schema else self.spark.read
        ).parquet(*paths)

    def _write(
        self, rows: DataFrame, kind: str, tag: str, subfolders: Sequence[str] = ()
    ) -> None:
        if not re.fullmatch(r"\w*", tag):
            raise ValueError(
                f"a tag holds only letters, digits and underscores, not {tag!r}"
            )
        if not (tag and self.has(tag)):
            next_number = max(
                (write.number + 1 for write in self._matching("write=*")), default=0
            )
            path = f"{self.path}/write={next_number:08d}-{kind}-{tag}-{uuid.uuid4().hex[:12]}"
            for name in subfolders:
                folders.create(self.spark, f"{path}/{name}")
            writer = self._writer(
                conform_to_schema(rows, self.schema) if self.schema else rows
            ).mode("append")
            writer.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
            ).parquet(path)
        if namespace := self.store.namespace:
            self.spark.sql(
                f"CREATE SCHEMA IF NOT EXISTS {namespace} LOCATION {self.store.path('_namespace')!r}"
            )
            self.spark.sql(
                f"CREATE OR REPLACE VIEW {namespace}.`{self.name}` AS {self._as_sql(namespace)}"
            )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return rows.write

    def _as_sql(self, namespace: str) -> str:
        """Build a SQL query that selects the current rows."""
        return " UNION ALL ".join(
            f"SELECT * FROM parquet.`{folder}`" for folder in self.live_folders()
        )


class PartitionedTable(Table):
    """A table partitioned into ``column=value`` folders, for data that is loaded and reloaded one date at a time.

    Filters on the partition column prune the other partitions. The table reads as empty before its first write.
    Unless ``keep_order`` is set, rows are rebalanced on write, which coalesces a small partition into one file and
    splits a large one across many tasks.
    """

    def __init__(
        self,
        store: Store,
        name: str,
        schema: str,
        partition_column: str,
        keep_order: bool = False,
    ):
        super().__init__(store, name, schema)
        self.column = partition_column
        self.keep_order = keep_order

    def partitions(self) -> set[str]:
        """Return the partition values that have a live folder."""
        return {folder.rpartition("=")[2] for folder in self.live_folders()}

    def replace_partitions(
        self, rows: DataFrame, covering: Iterable[object] = ()
    ) -> None:
        """Atomically overwrite the partitions present in ``rows``, leaving the others untouched.

        ``covering`` lists the partition values that ``rows`` fully covers: existing ones that get no rows are emptied.
        """
        covered_partitions = self.partitions() & set(map(str, covering))
        self._write(
            rows,
            _SOME,
            "",
            subfolders=[f"{self.column}={value}" for value in covered_partitions],
        )

    def live_folders(self) -> list[str]:
        """Return the folders of each partition's latest overwrite and subsequent appends."""
        writes = self._live_writes()
        kind_by_path = {write.path: write.kind for write in writes}
        folders_by_partition: dict[str, list[str]] = {}
        for folder in folders.glob_paths(
            self.spark, f"{self.path}/{_build_writes_glob(writes)}/{self.column}=*"
        ):
            write_path, _, partition = folder.rpartition("/")
            previous_folders = (
                folders_by_partition.get(partition, [])
                if kind_by_path[write_path] == _ADD
                else []
            )
            folders_by_partition[partition] = [*previous_folders, folder]
        return [
            folder
            for partition_folders in folders_by_partition.values()
            for folder in partition_folders
        ]

    def _scan(self, paths: Sequence[str]) -> DataFrame:
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return conform_to_schema(
            self.spark.read.schema(self.schema)
            .option("basePath", self.path)
            .parquet(*paths),
            self.schema,
        )

    def _writer(self, rows: DataFrame) -> DataFrameWriter:
        return (
            rows if self.keep_order else rows.hint("rebalance", self.column)
        ).write.partitionBy(self.column)

    def _as_sql(self, namespace: str) -> str:
        """Register all writes as one external table and return a query that selects its live partitions."""
        writes_table = f"{namespace}.`{self.name}_writes`"
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {writes_table} ({self.schema}, write string) USING parquet "
            f"PARTITIONED BY (write, {self.column}) LOCATION {folders.glob_entries(self.spark, self.path)[0].path!r}"
        )
        self.spark.catalog.recoverPartitions(writes_table)
        live_partitions = (
            ", ".join(
                repr(folder.rpartition("/write=")[2]) for folder in self.live_folders()
            )
            or "NULL"
        )
        columns = ", ".join(StructType.fromDDL(self.schema).names)
        return f"SELECT {columns} FROM {writes_table} WHERE concat(write, '/{self.column}=', {self.column}) IN ({live_partitions})"
