"""Token ids stored as Parquet list columns, laid out for single-document lookups and metadata-only reads.

A directory holds two tables, both sorted by ascending ``doc_id`` within and across files:

- ``tokens``: ``doc_id``, ``n_tokens`` and ``ids``.
- ``index``: ``doc_id``, ``start`` (the token count of all preceding documents) and ``n_tokens``. It is written last.

Row groups and pages are small, and the Parquet page index records min/max statistics for every page, so a filter on
``doc_id`` or ``start`` skips all pages that cannot match.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import ship_package_to_workers, texts_by_id
from tallyhouse.llm.tokenizer import TextEncoder
from tallyhouse.operators.ordered import running_sum, with_window_columns


@dataclass(frozen=True)
class TokenFileLayout:
    """Parquet size and encoding settings. ``encoding`` applies to ``ids``; other columns are always delta-encoded."""

    encoding: str = "dictionary"
    row_group_bytes: int = 8 << 20
    page_bytes: int = 256 << 10
    page_rows: int = 256

    def __post_init__(self) -> None:
        if self.encoding not in ("dictionary", "delta"):
            raise ValueError(
                f"ids are encoded by 'dictionary' or 'delta', not {self.encoding!r}"
            )

    def options(self) -> dict[str, object]:
        """Return the Parquet writer options. The v2 writer delta-encodes integers that are not dictionary-encoded."""
        return {
            "compression": "zstd",
            "parquet.writer.version": "v2",
            "parquet.enable.dictionary": False,
            "parquet.enable.dictionary#ids.list.element": self.encoding == "dictionary",
            "parquet.block.size": self.row_group_bytes,
            "parquet.page.size": self.page_bytes,
            "parquet.page.row.count.limit": self.page_rows,
            "parquet.page.size.row.check.min": 1,
            "parquet.page.size.row.check.max": self.page_rows,
        }


@dataclass(frozen=True)
class TokenFiles:
    """A directory of token files on storage shared by all executors."""

    spark: SparkSession
    path: str

    def write(
        self,
        docs: DataFrame,
        encoder: TextEncoder,
        layout: TokenFileLayout = TokenFileLayout(),
    ) -> None:
        """Tokenize and write all documents. Fails if the directory already contains token files.

        A null or empty text encodes to just the end token, and empty input produces two empty tables. Rows with a
        null id are dropped, and duplicate ids keep the row with the greatest text.
        """
        ordered = (
            texts_by_id(docs)
            .repartitionByRange("doc_id")
            .sortWithinPartitions("doc_id")
        )
        encoded = ordered.select("doc_id", encoder.ids("text").alias("ids"))
        tokens = encoded.select(
            "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
        )
        tokens.write.options(**layout.options()).parquet(f"{self.path}/tokens")

        end_offsets = with_window_columns(
            self.tokens().drop("ids"), [], ["doc_id"], end=running_sum("n_tokens")
        )
        index = end_offsets.select(
            "doc_id", (F.col("end") - F.col("n_tokens")).alias("start"), "n_tokens"
        )
        index.orderBy("doc_id").write.options(**layout.options()).parquet(
            f"{self.path}/index"
        )

    def tokens(self) -> DataFrame:
        """Read ``doc_id``, ``n_tokens`` and ``ids``. A filter on ``doc_id`` scans only the pages that may match."""
        return self.spark.read.schema(
            "doc_id bigint, n_tokens bigint, ids array<int>"
        ).parquet(f"{self.path}/tokens")

    def index(self) -> DataFrame:
        """Read ``doc_id``, ``start`` and ``n_tokens`` without scanning the token data."""
        return self.spark.read.schema(
            "doc_id bigint, start bigint, n_tokens bigint"
        ).parquet(f"{self.path}/index")

    def token_range(self, start: int, end: int) -> DataFrame:
        """Return the token ids at global offsets ``[start, end)``, as one slice per document with its ``start``."""
        slice_start = F.greatest("start", F.lit(start))
        slice_end = F.least(F.col("start") + F.col("n_tokens"), F.lit(end))
        overlapping = self.index().filter(
            (F.col("start") < end) & (slice_start < slice_end)
        )
        min_id, max_id = overlapping.agg(F.min("doc_id"), F.max("doc_id")).first()
        matched = (
            self.tokens()
            .filter(F.col("doc_id").between(min_id, max_id))
            .drop("n_tokens")
            .join(overlapping, "doc_id")
        )
        ids = F.slice(
            "ids",
            (slice_start - F.col("start") + 1).cast("int"),
            (slice_end - slice_start).cast("int"),
        )
        return matched.select("doc_id", slice_start.alias("start"), ids.alias("ids"))

    def checksums(self) -> DataFrame:
        """Return the index with ``ids_crc32``, the CRC-32 of each document's stored ids as little-endian int32."""
        ship_package_to_workers(self.spark)
        return self.index().join(
            self.tokens().select("doc_id", _crc32("ids").alias("ids_crc32")), "doc_id"
        )


def _crc32(ids_col: str) -> Column:
    def compute_checksums(id_lists: pa.Array) -> pa.Array:
        values = id_lists.values.to_numpy().astype("<i4", copy=False)
        return pa.array(
            [
                zlib.crc32(values[start:end])
                for start, end in pairwise(id_lists.offsets.tolist())
            ],
            pa.int64(),
        )

    return F.arrow_udf(compute_checksums, "bigint")(ids_col)
