"""Shared helpers for corpus operators: deduplication by id and Arrow-based text processing in Python workers."""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

# Approximate bytes of text per chunk, regardless of Spark's batch size. A text is never split across chunks.
CHUNK_BYTES = 1 << 20

Chunks = Iterator[tuple[np.ndarray, list[bytes]]]


def deduplicate_by_id(
    df: DataFrame, key: str = "doc_id", content: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row with the greatest ``content``.

    Only the ids are shuffled unless duplicates exist.
    """
    df = df.where(F.col(key).isNotNull())
    row_count, distinct_count = df.agg(F.count(key), F.count_distinct(key)).first()
    if row_count == distinct_count:
        return df
    max_row = F.max_by("row", F.struct(F.col("row")[content], F.to_json("row")))
    return (
        df.select(key, F.struct("*").alias("row"))
        .groupBy(key)
        .agg(max_row.alias("row"))
        .select("row.*")
    )


def texts_by_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, deduplicated by id."""
    return deduplicate_by_id(
        docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("string"))
    )


def nest_document_columns(docs: DataFrame) -> DataFrame:
    """Deduplicate by id and return ``doc_id``, ``text`` and a ``document`` struct.

    All other columns are nested in the struct to avoid name collisions.
    """
    document_struct = F.struct("*").withField("text", F.lit(""))
    return deduplicate_by_id(docs).select(
        "doc_id", F.col("text").cast("string"), document_struct.alias("document")
    )


def unnest_document_columns(nested_df: DataFrame) -> DataFrame:
    """Restore the columns passed to ``nest_document_columns``, using the current ``text``."""
    return nested_df.select(
        F.col("document").withField("text", F.col("text")).alias("document")
    ).select("document.*")


def fingerprint(value: Column | str) -> Column:
    """Return a 128-bit hash of the text (truncated SHA-256), or null for null input."""
    return F.unhex(F.substring(F.sha2(value, 256), 1, 32))


def arrow_schema(schema: str) -> pa.Schema:
    """Convert a DDL schema string to an Arrow schema."""
    return to_arrow_schema(DataType.fromDDL(schema))


def ship_package_to_workers(spark: SparkSession) -> None:
    """Add the project root to the workers' ``PYTHONPATH`` so they can import this package from a source checkout."""
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[2])
    paths = [
        path for path in environment.get("PYTHONPATH", "").split(os.pathsep) if path
    ]
    if root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join([*paths, root])


def _iter_chunks(
    texts: pa.Array, chunk_bytes: int
) -> Iterator[tuple[slice, list[bytes]]]:
    end_offsets = np.cumsum(
        pc.binary_length(texts).fill_null(0).to_numpy(), dtype=np.int64
    )
    chunk_starts = np.flatnonzero(
        np.diff(end_offsets // chunk_bytes, prepend=-1)
    ).tolist()
    for start, end in pairwise([*chunk_starts, len(texts)]):
        yield slice(start, end), [
            text or b"" for text in texts[start:end].cast(pa.large_binary()).to_pylist()
        ]
    pa.default_memory_pool().release_unused()


def map_chunks(
    docs: DataFrame,
    function: Callable[[Chunks], Iterable[Sequence]],
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Call ``function`` once per partition with an iterator over chunks of ids and UTF-8 texts.

    Null texts are passed as empty bytes. ``function`` must yield lists of columns matching ``schema``.
    """
    ship_package_to_workers(docs.sparkSession)
    output_schema = arrow_schema(schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            (batch["doc_id"][row_slice].to_numpy(), texts)
            for batch in batches
            for row_slice, texts in _iter_chunks(batch["text"], chunk_bytes)
        )
        for columns in function(chunks):
            yield pa.record_batch(list(columns), schema=output_schema)

    return docs.select("doc_id", "text").mapInArrow(process_partition, schema)


def map_texts(
    texts: pa.Array | pa.ChunkedArray,
    function: Callable[[list[bytes]], Sequence],
    arrow_type: pa.DataType,
) -> pa.Array:
    """Apply ``function`` to each chunk of UTF-8 texts within a task and concatenate the results.

    Null texts are passed as empty bytes.
    """
    chunks = [
        pa.array(function(chunk), arrow_type)
        for _, chunk in _iter_chunks(texts, CHUNK_BYTES)
    ]
    return pa.chunked_array(chunks, arrow_type).combine_chunks()


def make_text_udf(
    spark: SparkSession, function: Callable[[list[bytes]], Sequence], return_type: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF from a function that returns one value per UTF-8 text in a chunk.

    Null texts are passed as empty bytes.
    """
    ship_package_to_workers(spark)
    arrow_type = to_arrow_type(DataType.fromDDL(return_type))

    def process_batch(texts: pa.Array) -> pa.Array:
        return map_texts(texts, function, arrow_type)

    return F.arrow_udf(process_batch, return_type)
