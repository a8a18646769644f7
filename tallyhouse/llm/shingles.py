"""Compact word shingle sets for similarity joins.

A shingle unique to one document cannot contribute to an intersection, so each set is stored as its size and its
**tokens**: the shingles shared with other documents, mapped to ids that sort rarest first. To find them, all shingles
are shuffled into buckets of a fixed expected size, and the tokens are shuffled back to their documents. Both shuffles
use compressed packets, at about seven bytes per entry. Within a bucket, a shingle is identified by 48 bits of its hash.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import Chunks, map_chunks
from tallyhouse.llm.words import (
    to_list_array,
    offsets,
    positions_in,
    mix64,
    split_words,
)
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.sources.scratch import stage

SHINGLES_PER_BUCKET = 1 << 20
# Bytes of text per chunk. The shingles of a chunk are batched into one packet per bucket.
PACKED_TEXT_BYTES = 4 << 20

# Hot shingles would skew their bucket, so they are partitioned by document instead. They are detected from a
# sample of the documents; the choice of sample does not affect the resulting sets.
HOT_SAMPLE_ONE_IN = 256
HOT_SAMPLE_COUNT = 4
MAX_HOT_SHINGLES = 1 << 18

# For a set with at least this many copies, only the first document emits shingles. Duplicates of other sets are
# dropped when the tokens are joined back.
HOT_COPIES = 4
MAX_HOT_SETS = 1 << 16

_PACKED_MASK = (1 << 48) - 1
_PACKET_SCHEMA = "bucket int, packet binary"

# Token bit layout, from high to low: log2 frequency, 1-based bucket (0 if hot), index within the bucket.
_FREQUENCY_SHIFT, _BUCKET_SHIFT = 56, 28


class ShingleSets(NamedTuple):
    """The distinct shingle sets of a corpus and the mapping from documents to sets.

    ``members``: ``doc_id``, ``n_shingles`` and ``set_id``, the smallest document id with the same non-empty set.
    ``sets``: ``set_id``, ``n_shingles`` and the sorted ``tokens``, with one row per distinct non-empty set.
    """

    members: DataFrame
    sets: DataFrame


def build_shingle_sets(docs: DataFrame, size: int) -> ShingleSets:
    """Build each document's set of ``size``-word shingles. Shorter texts have one shingle, or none if blank."""
    summary = stage(_summarize(docs, size))
    min_ids = with_group_aggregates(
        summary.drop("sample"), ["digest"], {"first": F.min("doc_id")}
    )
    members = min_ids.withColumn(
        "set_id",
        F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id")),
    )

    min_buckets = (
        summary.agg(F.sum("n_shingles")).first()[0] or 0
    ) // SHINGLES_PER_BUCKET + 1
    n_partitions = min(
        min_buckets, int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    n_buckets = math.ceil(min_buckets / n_partitions) * n_partitions

    def group_by_bucket(df: DataFrame) -> GroupedData:
        return df.repartitionById(n_partitions, "bucket").groupBy("bucket")

    hot_vocab = docs.sparkSession.sparkContext.broadcast(_find_hot_shingles(summary))
    hot_sets = docs.sparkSession.sparkContext.broadcast(_find_hot_sets(summary))
    shingles = map_chunks(
        docs,
        lambda chunks: _partition_shingles(
            chunks, size, n_buckets, hot_vocab.value[0], hot_sets.value
        ),
        _PACKET_SCHEMA,
        PACKED_TEXT_BYTES,
    )
    tokens = group_by_bucket(shingles).applyInArrow(
        lambda packets: _tokenize_repeated_shingles(
            packets, n_buckets, *hot_vocab.value
        ),
        _PACKET_SCHEMA,
    )
    doc_bucket = (
        F.shiftright(F.col("route") * n_buckets, 32).cast("int").alias("bucket")
    )
    distinct_sets = members.filter("doc_id = set_id AND n_shingles > 0").select(
        "set_id", "n_shingles", doc_bucket
    )
    cogrouped = group_by_bucket(distinct_sets).cogroup(group_by_bucket(tokens))
    sets = cogrouped.applyInArrow(
        _attach_tokens, "set_id bigint, n_shingles bigint, tokens array<bigint>"
    )
    return ShingleSets(members.select("doc_id", "n_shingles", "set_id"), sets)


def log_frequency(token: Column) -> Column:
    """Return the approximate log2 document frequency of a token."""
    return F.shiftright(token, _FREQUENCY_SHIFT)


def _hash_shingles(texts: list[bytes], size: int) -> Iterator[np.ndarray]:
    """Yield the sorted, distinct shingle hashes of each text."""

    def hash_ngrams(word_hashes: np.ndarray, n: int) -> np.ndarray:
        ngram_hashes = np.zeros(max(len(word_hashes) - max(n, 1) + 1, 0), np.uint64)
        for i in range(n):
            ngram_hashes *= 0x9E3779B97F4A7C15
            ngram_hashes += word_hashes[i : i + len(ngram_hashes)]
        return mix64(ngram_hashes)

    words = split_words(texts)
    shingles = hash_ngrams(words.hashes, size)
    for start, end in pairwise(words.bounds.tolist()):
        if end - start < size:
            yield hash_ngrams(words.hashes[start:end], end - start)
        else:
            doc_shingles = np.sort(shingles[start : end - size + 1])
            yield doc_shingles[
                np.concatenate([[True], doc_shingles[1:] != doc_shingles[:-1]])
            ]


def _summarize(docs: DataFrame, size: int) -> DataFrame:
    sample_modulus = HOT_SAMPLE_ONE_IN

    def summarize_chunks(chunks: Chunks) -> Iterator[list]:
        for ids, texts in chunks:
            sets = list(_hash_shingles(texts, size))
            id_hashes = _routing_hashes(ids) >> 32
            sample_mask = id_hashes % sample_modulus == 0
            samples = [
                (s & _PACKED_MASK).view(np.int64) if sampled else None
                for s, sampled in zip(sets, sample_mask)
            ]
            yield [
                ids,
                id_hashes.view(np.int64),
                list(map(len, sets)),
                list(map(xxhash.xxh3_128_digest, sets)),
                samples,
            ]

    schema = "doc_id bigint, route bigint, n_shingles bigint, digest binary, sample array<bigint>"
    return map_chunks(docs, summarize_chunks, schema)


def _routing_hashes(doc_ids: np.ndarray) -> np.ndarray:
    return mix64(doc_ids.astype(np.uint64))


def _assign_token_ids(frequencies: np.ndarray, bucket: int) -> np.ndarray:
    log_frequencies = np.ceil(np.log2(frequencies)).astype(np.int64)
    return (
        log_frequencies << _FREQUENCY_SHIFT
        | bucket << _BUCKET_SHIFT
        | np.arange(len(frequencies))
    )


def _find_hot_shingles(summary: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the most frequent shingles in the sample and their token ids."""
    counts = (
        summary.select(F.explode("sample").alias("shingle")).groupBy("shingle").count()
    )
    hot = (
        counts.filter(F.col("count") >= HOT_SAMPLE_COUNT)
        .orderBy(F.desc("count"), "shingle")
        .limit(MAX_HOT_SHINGLES)
    )
    shingles, sample_counts = (column.to_numpy() for column in hot.toArrow().columns)
    return shingles.view(np.uint64), _assign_token_ids(
        sample_counts * HOT_SAMPLE_ONE_IN, 0
    )


def _find_hot_sets(summary: DataFrame) -> dict[bytes, int]:
    """Map the digests of the most duplicated sets to their smallest document id."""
    counts = summary.groupBy("digest").agg(
        F.min("doc_id").alias("first"), F.count("*").alias("copies")
    )
    hot = (
        counts.filter(F.col("copies") >= HOT_COPIES)
        .orderBy(F.desc("copies"), "first")
        .limit(MAX_HOT_SETS)
    )
    return {bytes(digest): min_doc_id for digest, min_doc_id, _ in hot.collect()}


def _partition_shingles(
    chunks: Chunks,
    size: int,
    n_buckets: int,
    hot_shingles: np.ndarray,
    hot_sets: dict[bytes, int],
) -> Iterator[list]:
    """Partition shingles into buckets. The emitted entries do not depend on chunking, so retries are deterministic."""
    for ids, texts in chunks:
        sets = [
            (
                doc_shingles
                if hot_sets.get(xxhash.xxh3_128_digest(doc_shingles), doc_id) == doc_id
                else doc_shingles[:0]
            )
            for doc_id, doc_shingles in zip(ids, _hash_shingles(texts, size))
        ]
        doc_ids = np.repeat(ids, list(map(len, sets)))
        routing_keys = np.concatenate(sets)
        shingles = routing_keys & _PACKED_MASK
        is_hot = positions_in(shingles, hot_shingles) >= 0
        routing_keys[is_hot] = _routing_hashes(doc_ids[is_hot])
        yield _pack(routing_keys, n_buckets, doc_ids, shingles)


def _tokenize_repeated_shingles(
    packets: pa.Table, n_buckets: int, hot_shingles: np.ndarray, hot_tokens: np.ndarray
) -> pa.Table:
    """Assign token ids to the repeated shingles in one bucket and partition the tokens by document."""
    doc_ids, shingles = _unpack(packets)
    distinct, frequencies = np.unique(shingles, return_counts=True)
    repeated = frequencies > 1
    tokens = np.concatenate(
        [
            hot_tokens,
            _assign_token_ids(frequencies[repeated], packets["bucket"][0].as_py() + 1),
        ]
    )
    indices = positions_in(shingles, np.concatenate([hot_shingles, distinct[repeated]]))
    doc_ids = doc_ids[indices >= 0]
    indices = indices[indices >= 0]
    return pa.table(
        _pack(_routing_hashes(doc_ids), n_buckets, doc_ids, tokens[indices]),
        names=packets.column_names,
    )


def _attach_tokens(sets: pa.Table, packets: pa.Table) -> pa.Table:
    doc_ids, tokens = _unpack(packets)
    rows = positions_in(doc_ids, sets["set_id"].to_numpy())
    rows, tokens = rows[rows >= 0], tokens[rows >= 0].view(np.int64)
    token_lists = to_list_array(
        tokens[np.lexsort([tokens, rows])],
        offsets(np.bincount(rows, minlength=len(sets))),
    )
    return sets.drop_columns("bucket").append_column("tokens", token_lists)


def _pack(
    routing_keys: np.ndarray, n_buckets: int, doc_ids: np.ndarray, values: np.ndarray
) -> list[pa.Array]:
    """Serialize (id, value) pairs to ``_PACKET_SCHEMA`` columns, bucketed by the upper 32 bits of the routing key.

    Ids are delta-encoded and all integers are byte-transposed, so that unused bytes compress well.
    """
    bucket_ids = ((routing_keys >> 32) * n_buckets >> 32).astype(
        np.min_scalar_type(n_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    nonempty_buckets, counts = np.unique(bucket_ids, return_counts=True)
    pairs = np.column_stack(
        [doc_ids[order].view(np.uint64), values[order].view(np.uint64)]
    )
    compressor = zstandard.ZstdCompressor(level=1)
    packets = []
    for start, end in pairwise(offsets(counts).tolist()):
        pairs[start + 1 : end, 0] = np.diff(pairs[start:end, 0])
        packets.append(compressor.compress(pairs[start:end].view(np.uint8).T.tobytes()))
    return [pa.array(nonempty_buckets, pa.int32()), pa.array(packets, pa.binary())]


def _unpack(packets: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Deserialize ``_PACKET_SCHEMA`` rows into document ids and values."""
    decompressor = zstandard.ZstdDecompressor()
    parts = [np.empty((0, 2), np.uint64)]
    for packet in packets["packet"].to_pylist():
        parts.append(
            np.frombuffer(decompressor.decompress(packet), np.uint8)
            .reshape(16, -1)
            .T.copy()
            .view(np.uint64)
        )
        np.cumsum(parts[-1][:, 0], out=parts[-1][:, 0])
    doc_ids, values = (
        np.concatenate([part[:, column] for part in parts]) for column in (0, 1)
    )
    return doc_ids.view(np.int64), values
