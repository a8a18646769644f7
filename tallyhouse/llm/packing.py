"""Best-fit decreasing bin packing of documents into training sequences, with source and cluster constraints.

A document is split only if it exceeds the sequence length, into full-length pieces and a remainder. Pieces are
hash-partitioned into shards of a fixed expected size, which distributes each source and cluster evenly. Each shard is
packed independently.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import deduplicate_by_id, ship_package_to_workers
from tallyhouse.sources.scratch import stage

_BINS_PER_SHARD = 1 << 32


@dataclass(slots=True)
class _Bin:
    """Bitmasks for one bin: ``clusters`` marks its clusters, ``sources[n]`` its sources with more than n pieces."""

    sources: list[int]
    clusters: int = 0

    def add(self, source_mask: int, cluster_mask: int) -> None:
        self.clusters |= cluster_mask
        self.sources[
            sum(1 for mask in self.sources if mask & source_mask)
        ] |= source_mask


def _to_bitmasks(values: Sequence) -> list[int]:
    """Map each distinct value to a unique single-bit mask, and null to 0."""
    bit_positions: dict = {}
    return [
        0 if value is None else 1 << bit_positions.setdefault(value, len(bit_positions))
        for value in values
    ]


def best_fit(
    sizes: Sequence[int],
    sources: Sequence,
    clusters: Sequence,
    capacity: int,
    max_per_source: int,
) -> Iterator[tuple[int, int]]:
    """Yield each item's bin index and offset, using the fullest compatible bin it fits in or opening a new one.

    Open bins are sorted by remaining capacity, then by creation order. The search starts at the first bin with enough
    capacity and skips bins that would violate the source or cluster constraint.
    """
    bins: list[_Bin] = []
    open_bins: list[tuple[int, int]] = []
    for size, source_mask, cluster_mask in zip(
        sizes, _to_bitmasks(sources), _to_bitmasks(clusters)
    ):
        for position in range(bisect_left(open_bins, (size, 0)), len(open_bins)):
            candidate = bins[open_bins[position][1]]
            if not (
                candidate.sources[-1] & source_mask or candidate.clusters & cluster_mask
            ):
                remaining, bin_index = open_bins.pop(position)
                break
        else:
            remaining, bin_index = capacity, len(bins)
            bins.append(_Bin([0] * max_per_source))
        bins[bin_index].add(source_mask, cluster_mask)
        if remaining > size:
            insort(open_bins, (remaining - size, bin_index))
        yield bin_index, capacity - remaining


def pack_documents(
    docs: DataFrame,
    capacity: int = 2048,
    max_per_source: int = 2,
    shard_pieces: int = 4096,
) -> DataFrame:
    """Pack rows of ``doc_id``, ``n_tokens``, ``source`` and ``cluster`` into bins of ``capacity`` tokens.

    A bin holds at most one piece per duplicate cluster and ``max_per_source`` pieces per source. Returns one row per
    piece with ``doc_id``, ``token_start`` (offset in the document), ``n_tokens``, ``source``, ``cluster``, ``bin_id``
    (not consecutive) and ``bin_offset``. The result is independent of row order and partitioning; ties in size are
    broken by id.

    A null source or cluster is unconstrained. Documents with a null or non-positive length produce no pieces.
    Rows with a null id are dropped; for duplicate ids, the longest document is kept.
    """
    if min(capacity, max_per_source, shard_pieces) < 1:
        raise ValueError("capacity, max_per_source and shard_pieces must be positive")
    ship_package_to_workers(docs.sparkSession)
    length = F.col("n_tokens")
    start = F.col("token_start")
    docs = stage(docs.select("doc_id", length.cast("bigint"), "source", "cluster"))
    docs = deduplicate_by_id(docs, content="n_tokens").filter(length > 0)
    n_shards = (
        docs.agg(F.sum(F.ceil(length / capacity))).first()[0] or 0
    ) // shard_pieces + 1
    pieces = docs.withColumn(
        "token_start", F.explode(F.sequence(F.lit(0), length - 1, F.lit(capacity)))
    ).select(
        "doc_id",
        start,
        F.least(length - start, F.lit(capacity)).alias("n_tokens"),
        "source",
        "cluster",
        F.pmod(F.xxhash64("doc_id", start), F.lit(n_shards)).alias("shard"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        base_bin_id = shard["shard"][0].as_py() * _BINS_PER_SHARD
        sort_keys = [
            ("n_tokens", "descending"),
            ("doc_id", "ascending"),
            ("token_start", "ascending"),
        ]
        shard = shard.drop_columns("shard").sort_by(sort_keys)
        columns = [
            shard[name].to_pylist() for name in ("n_tokens", "source", "cluster")
        ]
        bin_indices, bin_offsets = zip(*best_fit(*columns, capacity, max_per_source))
        shard = shard.append_column(
            "bin_id",
            pa.array([base_bin_id + index for index in bin_indices], pa.int64()),
        )
        return shard.append_column("bin_offset", pa.array(bin_offsets, pa.int64()))

    schema = (
        pieces.drop("shard")
        .schema.toNullable()
        .add("bin_id", "long")
        .add("bin_offset", "long")
    )
    return pieces.groupBy("shard").applyInArrow(pack_shard, schema)
