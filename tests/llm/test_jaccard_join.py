import random
from fractions import Fraction
from itertools import combinations

import pytest

from tallyhouse.catalog import sql_definition
from tallyhouse.llm import jaccard_join, queries, shingles
from tallyhouse.llm.jaccard_join import JaccardJoin
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_edge_cases,
    generate_text,
    tokenize_words,
)
from tests.support import (
    assert_same_rows,
    compute_expected_components,
    connect_duckdb,
    rows,
)


def compute_expected_shingles(texts, size):
    tokenized_texts = [tokenize_words(text) for text in texts]
    return [
        {
            tuple(words[pos : pos + size])
            for pos in range(max(len(words) - size + 1, 1))
            if words
        }
        for words in tokenized_texts
    ]


def compute_expected_links(shingle_sets, threshold):
    pairs = (
        (a, b)
        for a, b in combinations(range(len(shingle_sets)), 2)
        if shingle_sets[a] and shingle_sets[b]
    )
    scored_pairs = (
        (
            a,
            b,
            Fraction(
                len(shingle_sets[a] & shingle_sets[b]),
                len(shingle_sets[a] | shingle_sets[b]),
            ),
        )
        for a, b in pairs
    )
    return [
        (a, b, float(similarity))
        for a, b, similarity in scored_pairs
        if similarity >= Fraction(str(threshold))
    ]


def assert_expected_components(join, shingle_sets, threshold=0.75):
    roots = compute_expected_components(
        range(len(shingle_sets)),
        [link[:2] for link in compute_expected_links(shingle_sets, threshold)],
    )
    assert rows(join.components()) == [
        (doc_id, len(shingle_set), roots[doc_id])
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]


def generate_near_duplicates(seed, count):
    """Generate texts by lightly editing earlier ones, so that similarities fall on both sides of any threshold."""
    rng = random.Random(seed)
    texts = [generate_text(n, 25 + 15 * n, vocabulary=40).split() for n in range(4)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for _ in range(rng.randrange(3)):
            pos = rng.randrange(len(words) + 1)
            words[pos : pos + rng.randrange(4)] = generate_text(
                rng.random(), rng.randrange(4), 40
            ).split()
        texts.append(words)
    return [" ".join(words) for words in rng.sample(texts, count)]


@pytest.mark.parametrize("size, threshold", [(5, 0.75), (1, 0.9)])
def test_pairs_and_components_match_brute_force(
    spark, as_if_large, monkeypatch, size, threshold
):
    monkeypatch.setattr(shingles, "SHINGLES_PER_BUCKET", 1000)
    monkeypatch.setattr(shingles, "HOT_SAMPLE_ONE_IN", 8)
    monkeypatch.setattr(jaccard_join, "TOKENS_PER_BLOCK", 500)
    texts = generate_near_duplicates(size, 300)
    join = JaccardJoin(make_documents_df(spark, texts).repartition(3), size, threshold)
    shingle_sets = compute_expected_shingles(texts, size)
    assert_expected_components(join, shingle_sets, threshold)
    representative_ids = set(map(shingle_sets.index, shingle_sets))
    assert_same_rows(
        join.pairs(),
        [
            link
            for link in compute_expected_links(shingle_sets, threshold)
            if representative_ids.issuperset(link[:2])
        ],
    )


def test_threshold_is_inclusive_and_edge_case_texts_have_expected_shingles(spark):
    def make_numbered_text(prefix, n_shingles):
        return " ".join(f"{prefix}{n}" for n in range(n_shingles + 4))

    long_text = generate_text(9, 60_000)
    boundary_texts = [
        make_numbered_text("a", 100),
        make_numbered_text("a", 75),
        make_numbered_text("b", 100),
        make_numbered_text("b", 74),
    ]
    texts = [
        *boundary_texts,
        *EDGE_CASE_TEXTS,
        None,
        "",
        "ONE\n",
        "one two",
        "two one",
        "x x x x x",
        "x " * 9,
    ]
    texts += [long_text, long_text[9000:]]
    join = JaccardJoin(with_edge_cases(make_documents_df(spark, texts)))
    assert_expected_components(join, compute_expected_shingles(texts, 5))
    assert rows(join.pairs())[0] == (0, 1, 0.75)


def test_near_duplicates_form_one_group_and_shared_passage_forms_none(spark):
    base_text = generate_text(10, 150)
    passage = generate_text(11, 60)
    texts = [f"{base_text} own{n}" for n in range(500)] + [
        f"{passage} {generate_text(100 + n, 40)}" for n in range(500)
    ]
    join = JaccardJoin(make_documents_df(spark, texts))
    assert join._groups.select("group").distinct().count() == 1
    assert [row[2] for row in rows(join.components())] == [0] * 500 + list(
        range(500, 1000)
    )


def test_connects_sparse_cluster_without_probing_every_block_per_set(
    spark, monkeypatch
):
    rng = random.Random(3)
    base_words = generate_text(12, 200).split()
    texts = []
    for _ in range(600):
        words = base_words[: rng.randint(90, 200)]
        words[rng.randrange(len(words))] = f"edit{rng.randrange(9)}"
        texts.append(" ".join(words))
    original_search = JaccardJoin._search
    probe_counts = []

    def spy_search(join, groups, probes_df, *args):
        probe_counts.append(probes_df.count())
        return original_search(join, groups, probes_df, *args)

    # The cluster fills about twenty blocks.
    monkeypatch.setattr(jaccard_join, "TOKENS_PER_BLOCK", 4500)
    monkeypatch.setattr(JaccardJoin, "_search", spy_search)
    assert_expected_components(
        JaccardJoin(make_documents_df(spark, texts)),
        compute_expected_shingles(texts, 5),
    )
    assert 0 < sum(probe_counts) <= 2 * len(texts)


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_no_documents_or_no_words(spark, texts):
    assert rows(JaccardJoin(make_documents_df(spark, texts)).components()) == [
        (n, 0, n) for n in range(len(texts))
    ]


def test_near_duplicate_components_query_matches_duckdb(spark, sample_dir):
    query = queries.near_duplicate_components
    assert_same_rows(
        query(spark, sample_dir),
        connect_duckdb(sample_dir).execute(sql_definition(query)).fetchall(),
    )
