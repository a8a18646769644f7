import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.packing import best_fit, pack_documents
from tests.llm.support import with_edge_cases, generate_text
from tests.support import create_df, rows

ITEMS_SCHEMA = "doc_id bigint, n_tokens bigint, source string, cluster bigint"


def is_valid_bin(contents, capacity, max_per_source):
    sizes, sources, clusters = zip(*contents)
    max_counts = [
        max(Counter(v for v in values if v is not None).values(), default=0)
        for values in (sources, clusters)
    ]
    return (
        sum(sizes) <= capacity
        and max_counts[0] <= max_per_source
        and max_counts[1] <= 1
    )


def assert_valid_packing(chunks, lengths, capacity):
    """Assert that each token is packed once and no bin has a gap, overflow or conflict. Return the fill ratio."""
    bins = defaultdict(list)
    packed_lengths = Counter()
    for chunk in sorted(chunks, key=lambda chunk: chunk.token_start):
        assert (
            chunk.token_start == packed_lengths[chunk.doc_id]
            and chunk.token_start % capacity == 0
        )
        packed_lengths[chunk.doc_id] += chunk.n_tokens
    for chunk in sorted(chunks, key=lambda chunk: chunk.bin_offset):
        assert chunk.bin_offset == sum(size for size, _, _ in bins[chunk.bin_id])
        bins[chunk.bin_id].append((chunk.n_tokens, chunk.source, chunk.cluster))
    assert packed_lengths == lengths
    assert all(is_valid_bin(contents, capacity, 2) for contents in bins.values())
    return packed_lengths.total() / (capacity * len(bins))


def test_best_fit_skips_tighter_bins_with_conflicts():
    placements = best_fit(
        [8, 7, 6, 2, 2],
        ["a", "b", "c", "a", None],
        [1, 2, 3, 2, None],
        capacity=10,
        max_per_source=1,
    )
    assert list(placements) == [(0, 0), (1, 0), (2, 0), (2, 6), (0, 8)]


@pytest.mark.parametrize("max_per_source", [1, 2, 3])
def test_best_fit_matches_brute_force(max_per_source):
    rng, bins, expected = random.Random(max_per_source), [], []
    choices = [range(1, 31), ["a", "a", "b", "c", None], [*range(20), None]]
    items = [tuple(map(rng.choice, choices)) for _ in range(400)]
    for item in items:
        candidate_bins = [
            bin_id
            for bin_id, contents in enumerate(bins)
            if is_valid_bin([*contents, item], 64, max_per_source)
        ]
        bin_id = max(
            candidate_bins,
            key=lambda bin_id: sum(size for size, _, _ in bins[bin_id]),
            default=len(bins),
        )
        bins += [[]] * (bin_id == len(bins))
        expected.append((bin_id, sum(size for size, _, _ in bins[bin_id])))
        bins[bin_id].append(item)
    assert list(best_fit(*zip(*items), 64, max_per_source)) == expected


def test_packing_is_order_independent_with_skew_edge_case_lengths_and_duplicates(spark):
    rng = random.Random(15)
    items = [
        (n, rng.randrange(1, 150), f"s{n % 3 and n % 20}", n % 3 == 1 and -1 or n)
        for n in range(900)
    ]
    items += [
        (900, None, "a", 1),
        (901, 0, "a", 1),
        (902, -5, "a", 1),
        (903, 50_000, None, None),
        (904, 100, None, 2),
    ]
    items_df = create_df(spark, ITEMS_SCHEMA, items)
    chunks = pack_documents(
        with_edge_cases(items_df, content="n_tokens"), capacity=100, shard_pieces=200
    ).collect()
    assert_valid_packing(
        chunks,
        {doc_id: length for doc_id, length, _, _ in items if length and length > 0},
        100,
    )
    assert rows(chunks) == rows(
        pack_documents(items_df.repartition(7), capacity=100, shard_pieces=200)
    )


def test_no_documents(spark):
    assert pack_documents(create_df(spark, ITEMS_SCHEMA, [])).collect() == []


def test_packed_sequences_query_separates_near_duplicates(spark, tmp_path):
    text = generate_text(1, 40)
    near_duplicates = [text, text, text.upper(), text.replace(" ", "  "), f"{text} w1"]
    texts = [*near_duplicates, "", "", None, generate_text(2, 40)]
    docs_df = create_df(
        spark,
        "doc_id bigint, text string, source string",
        [(*row, None) for row in enumerate(texts)],
    )
    with_edge_cases(docs_df).write.parquet(str(tmp_path / "documents.parquet"))
    doc_ids, bin_ids = zip(
        *rows(queries.packed_sequences(spark, str(tmp_path)).select("doc_id", "bin_id"))
    )
    assert doc_ids == tuple(range(len(texts)))
    assert len(set(bin_ids[:5])) == len(set(bin_ids)) == 5 and bin_ids[5] != bin_ids[6]


def test_packed_sequences_query_packs_written_tokens_with_high_fill_ratio(
    spark, sample_dir
):
    lengths = dict(
        queries.token_files(spark, sample_dir).select("doc_id", "n_tokens").collect()
    )
    assert (
        assert_valid_packing(
            queries.packed_sequences(spark, sample_dir).collect(), lengths, 2048
        )
        > 0.98
    )
