import math

import numpy as np
import pytest

from tallyhouse.catalog import sql_definition
from tallyhouse.llm import queries
from tallyhouse.llm.top_k import Postings, quantize, search_top_k
from tests.llm.support import with_edge_cases
from tests.support import assert_same_rows, connect_duckdb, create_df, rows

EMBEDDINGS_SCHEMA = "vec_id bigint, embedding array<double>"


def compute_expected_top_k(embeddings, k):
    valid_embeddings = {
        vec_id: vector
        for vec_id, vector in embeddings
        if vector is not None and None not in vector and np.isfinite(vector).all()
    }
    vectors = {
        vec_id: [math.floor(256 * x) for x in vector]
        for vec_id, vector in valid_embeddings.items()
    }
    hits = []
    for query_id, query in vectors.items():
        candidates = [
            (-sum(a * b for a, b in zip(query, vector)), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        ]
        hits += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], 1)
        ]
    return sorted(hits)


@pytest.mark.parametrize(
    "lowest, highest, density", [(-100, 100, 1), (0, 50, 0.1), (-2, 2, 1), (-9, -1, 1)]
)
def test_max_score_matches_brute_force(lowest, highest, density):
    rng = np.random.default_rng(16)
    vectors = rng.integers(lowest, highest, (700, 24)) * (
        rng.random((700, 24)) < density
    )
    postings = Postings(vectors.astype(float))
    for query in [*vectors[:40], *-vectors[:10], np.zeros(24)]:
        expected = np.argsort(-(vectors @ query), kind="stable")[:5]
        positions, scores = postings.search(query.astype(float), 5)
        assert (list(positions), list(scores)) == (
            list(expected),
            list(vectors[expected] @ query),
        )


def test_handles_ties_and_edge_case_vectors_across_shards_and_query_blocks(spark):
    rng = np.random.default_rng(17)
    edge_case_vectors = [
        None,
        [],
        [1.0],
        [None, 1.0],
        [math.nan],
        [math.inf, 0.0],
        [-math.inf],
        [0.5] * 3000,
        [3e6, 1.0],
        [3e6, 1.1],
    ]
    embeddings = list(
        enumerate(
            [
                *rng.normal(size=(60, 6)).tolist(),
                *[[0.5, -1.0, 2.0]] * 30,
                *edge_case_vectors,
            ],
            -5,
        )
    )
    vectors_df = quantize(
        with_edge_cases(
            create_df(spark, EMBEDDINGS_SCHEMA, embeddings), "vec_id", "embedding"
        )
    )
    assert rows(
        search_top_k(vectors_df, vectors_df, 5, shard_vectors=16, block_queries=40)
    ) == compute_expected_top_k(embeddings, 5)


@pytest.mark.parametrize("count", [0, 1, 3])
def test_fewer_than_k_vectors(spark, count):
    embeddings = [(vec_id, [vec_id - 1.0, 2.0]) for vec_id in range(count)]
    vectors_df = quantize(create_df(spark, EMBEDDINGS_SCHEMA, embeddings))
    assert rows(search_top_k(vectors_df, vectors_df, 5)) == compute_expected_top_k(
        embeddings, 5
    )


def test_clamps_scores_to_int64_range(spark):
    vectors_df = quantize(
        create_df(spark, EMBEDDINGS_SCHEMA, [(0, [1e30]), (1, [1e30]), (2, [-1e30])])
    )
    assert rows(search_top_k(vectors_df.filter("vec_id = 0"), vectors_df, 5)) == [
        (0, 1, 1, 2**63 - 1),
        (0, 2, 2, -(2**63)),
    ]


def test_nearest_vectors_query_matches_duckdb(spark, sample_dir):
    query = queries.nearest_vectors
    assert_same_rows(
        query(spark, sample_dir),
        connect_duckdb(sample_dir).execute(sql_definition(query)).fetchall(),
    )
