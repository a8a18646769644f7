"""Exact top-k search by inner product with MaxScore (Turtle and Flood, 1995).

Each dimension is a term whose posting list holds the weight of every vector in a shard. Vectors are dense, so the
lists need no ids and are stored as the rows of one matrix. Weights may be negative, so a term's upper bound uses its
maximum or minimum weight depending on the sign of the query component.

Vectors are hash-partitioned into shards and queries into blocks, both of a fixed expected size. Each block is searched
against each shard, and the per-shard top ``k`` results are merged. Nothing is broadcast or collected.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    arrow_schema,
    deduplicate_by_id,
    ship_package_to_workers,
)
from tallyhouse.sources.scratch import stage

_HITS_SCHEMA = "query_id bigint, vec_id bigint, score bigint"

# The initial threshold comes from fully scoring the vectors that rank best on the few terms with the highest bounds.
_SEED_TERMS, _SEEDS_PER_HIT = 12, 16


class Postings:
    """The posting lists of one shard, with the weight bounds of each. Vectors are identified by position."""

    def __init__(self, vectors: np.ndarray):
        self.lists = np.ascontiguousarray(vectors.T)
        self.highest = vectors.max(axis=0, initial=0)
        self.lowest = vectors.min(axis=0, initial=0)

    def search(self, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and scores of the top ``k`` vectors, breaking ties by lowest position."""
        bounds = np.maximum(query * self.highest, query * self.lowest)
        terms = np.flatnonzero(query)
        terms = terms[np.argsort(bounds[terms])]
        threshold = self._first_threshold(query, terms[-_SEED_TERMS:], k)

        # Terms are non-essential while their cumulative upper bound stays below the threshold.
        cumulative_bounds = np.cumsum(bounds[terms])
        split = np.searchsorted(cumulative_bounds, threshold)
        scores = query[terms[split:]] @ self.lists[terms[split:]]
        candidates = np.arange(len(scores))
        for term, remaining_bound in zip(
            terms[:split][::-1], cumulative_bounds[:split][::-1]
        ):
            competitive = np.flatnonzero(scores >= threshold - remaining_bound)
            candidates = candidates[competitive]
            scores = scores[competitive] + query[term] * self.lists[term][candidates]
        qualifying = np.flatnonzero(scores >= threshold)
        top_indices = qualifying[np.argsort(-scores[qualifying], kind="stable")[:k]]
        return candidates[top_indices], scores[top_indices]

    def _first_threshold(self, query: np.ndarray, seed_terms: np.ndarray, k: int):
        """Return a score reached by at least ``k`` vectors, or by all of them if there are fewer."""
        partial_scores = query[seed_terms] @ self.lists[seed_terms]
        n_seeds = min(_SEEDS_PER_HIT * k, len(partial_scores))
        seeds = np.argpartition(partial_scores, -n_seeds)[-n_seeds:]
        return np.sort(query @ self.lists[:, seeds])[-min(k, n_seeds)]


def quantize(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """Quantize each ``embedding`` component ``x`` to ``floor(scale * x)``.

    Returns a staged table of ``vec_id`` and ``vector``. Rows with a null id, a null embedding, or a null or non-finite
    component are dropped. Duplicate ids keep the row with the greatest embedding.
    """
    df = embeddings.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda component: F.abs(component) < float("inf"))
    vector = F.transform("embedding", lambda component: F.floor(component * scale))
    return stage(
        deduplicate_by_id(df, "vec_id", "embedding")
        .filter(is_finite)
        .select("vec_id", vector.alias("vector"))
    )


def search_top_k(
    queries: DataFrame,
    vectors: DataFrame,
    k: int,
    shard_vectors: int = 8192,
    block_queries: int = 8192,
) -> DataFrame:
    """Return each query's top ``k`` inner products as ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``.

    Both inputs must be in the format returned by ``quantize``. Self-matches by id are excluded, and ties are broken
    by lowest id. If there are fewer than ``k`` other vectors, all are returned. Shorter vectors are zero-padded.
    Scores are exact, but clamped to the signed 64-bit range.
    """
    if k < 1:
        raise ValueError("k must be positive")
    ship_package_to_workers(vectors.sparkSession)
    grid = {
        "shard": vectors.count() // shard_vectors + 1,
        "block": queries.count() // block_queries + 1,
    }
    # Set the partition count explicitly: Spark would size tasks by their small input, not by the work per grid cell.
    n_partitions = min(
        grid["shard"] * grid["block"],
        int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = arrow_schema(_HITS_SCHEMA)

    def group_by_cell(df: DataFrame, bucket_col: str, replica_col: str):
        bucketed = df.select(
            "vec_id",
            "vector",
            F.pmod(F.xxhash64("vec_id"), grid[bucket_col]).alias(bucket_col),
        )
        replica_ids = F.sequence(F.lit(0).cast("bigint"), F.lit(grid[replica_col] - 1))
        return (
            bucketed.withColumn(replica_col, F.explode(replica_ids))
            .repartition(n_partitions, *grid)
            .groupBy(*grid)
        )

    def search(block: pa.Table, shard: pa.Table) -> pa.Table:
        hits = (
            _search_shard(block, shard.sort_by("vec_id"), k)
            if len(block) and len(shard)
            else []
        )
        return (
            pa.table(list(zip(*hits)), schema=schema) if hits else schema.empty_table()
        )

    hits = (
        group_by_cell(queries, "block", "shard")
        .cogroup(group_by_cell(vectors, "shard", "block"))
        .applyInArrow(search, _HITS_SCHEMA)
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return hits.select("query_id", rank.alias("rank"), "vec_id", "score").filter(
        F.col("rank") <= k
    )


def _as_matrices(*tables: pa.Table) -> list[np.ndarray]:
    """Convert vectors to zero-padded matrices of equal width: float64 if every sum stays exact, else Python ints."""
    lengths_by_table = [
        pc.list_value_length(table["vector"]).to_numpy() for table in tables
    ]
    width = int(max(lengths.max() for lengths in lengths_by_table))
    matrices, sum_bound = [], 2 * width
    for table, lengths in zip(tables, lengths_by_table):
        matrix = np.zeros((len(lengths), width), np.int64)
        matrix[np.arange(width) < lengths[:, None]] = pc.list_flatten(
            table["vector"]
        ).to_numpy()
        sum_bound *= max(int(matrix.max(initial=1)), -int(matrix.min(initial=0)))
        matrices.append(matrix)
    return [
        matrix.astype(np.float64 if sum_bound < 2**53 else object)
        for matrix in matrices
    ]


def _search_shard(
    block: pa.Table, shard: pa.Table, k: int
) -> list[tuple[int, int, int]]:
    queries, vectors = _as_matrices(block, shard)
    postings = Postings(vectors)
    ids = shard["vec_id"].to_pylist()
    hits = []
    for query_id, query in zip(block["vec_id"].to_pylist(), queries):
        for position, score in zip(*postings.search(query, k + 1)):
            if ids[position] != query_id:
                hits.append(
                    (query_id, ids[position], max(-(2**63), min(int(score), 2**63 - 1)))
                )
    return hits
