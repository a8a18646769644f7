import random

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.quality import (
    PASS_SCORE,
    document_features,
    learn_from_labels,
    learn_from_preferences,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_fold,
    with_edge_cases,
    generate_text,
    read_column_by_key,
)
from tests.support import create_df, get_physical_plan, rows

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_noisy_text(seed, noise_rate):
    """Generate synthetic text in which each word is corrupted with probability `noise_rate`."""
    rng = random.Random(seed)
    return " ".join(
        f"{word}###" if rng.random() < noise_rate else word
        for word in generate_text(seed, 300).split()
    )


def collect_scores(model, features_df):
    return [
        score
        for _, score in rows(features_df.select("doc_id", model.score("features")))
    ]


def test_preference_model_learns_ranking_and_filters_by_quantile(spark):
    docs_df = make_documents_df(
        spark, [generate_noisy_text(n, n / 100) for n in range(100)]
    )
    features_df = document_features(docs_df)
    pairs = [(a, b) for a in range(0, 100, 2) for b in range(a + 2, 100, 6)] + [
        (None, 1),
        (5000, 3),
        (4, 4),
    ]
    model = learn_from_preferences(
        features_df, create_df(spark, "better_id bigint, worse_id bigint", pairs), 0.25
    )
    held_out_scores = collect_scores(model, features_df)[1::2]
    assert all(
        better > worse for better, worse in zip(held_out_scores, held_out_scores[10:])
    )

    filtered_df = model.keep(docs_df)
    assert "Exchange" not in get_physical_plan(filtered_df)
    assert (
        len(collect_by_id(filtered_df)) == 75
        and set(range(65)) <= collect_by_id(filtered_df).keys()
    )


def test_handles_edge_case_texts_duplicate_rows_and_invalid_labels(spark):
    texts = [generate_noisy_text(n, 0.8 if n % 4 == 0 else 0) for n in range(80)] + [
        generate_text(1, 100_000),
        *EDGE_CASE_TEXTS,
    ]
    labels = [(n, int(n % 4 > 0)) for n in range(60)] * 2 + [
        (0, 1),
        (61, None),
        (None, 0),
        (999, 1),
    ]
    docs_df = with_edge_cases(make_documents_df(spark, texts))
    features_df = document_features(docs_df)
    model = learn_from_labels(
        features_df, create_df(spark, LABELS_SCHEMA, labels), max_examples=12
    )
    scores = collect_scores(model, features_df)
    assert [score >= PASS_SCORE for score in scores[:80]] == [
        n % 4 > 0 for n in range(80)
    ]
    assert len(scores) == len(texts) and all(0 <= score <= 1 for score in scores)
    assert scores[texts.index("one")] == scores[-1]
    assert model.keep(docs_df).first().__fields__ == docs_df.columns


def test_tied_documents_fall_on_same_side_of_threshold(spark):
    features_df = document_features(make_documents_df(spark, ["the same"] * 10))
    model = learn_from_labels(
        features_df,
        create_df(spark, LABELS_SCHEMA, [(n, int(n > 2)) for n in range(10)]),
    )
    assert {score >= PASS_SCORE for score in collect_scores(model, features_df)} == {
        True
    }


@pytest.mark.parametrize(
    "texts, labels",
    [([], [(0, 1)]), (["a", None], []), (["a", None], [(0, 1), (1, 1)])],
)
def test_all_documents_pass_when_label_class_is_missing(spark, texts, labels):
    features_df = document_features(make_documents_df(spark, texts))
    model = learn_from_labels(features_df, create_df(spark, LABELS_SCHEMA, labels))
    assert collect_scores(model, features_df) == pytest.approx([0.5] * len(texts))


def test_quality_scores_query_is_accurate_on_held_out_labels(spark, sample_dir):
    actual = collect_by_id(queries.quality_scores(spark, sample_dir))
    assert actual.keys() == read_column_by_key(sample_dir, "documents").keys()
    assert all(row.held_out == (get_fold(row.doc_id) == 0) for row in actual.values())
    assert all(row.predicted == (row.score >= 0.3) for row in actual.values())
    labels = read_column_by_key(sample_dir, "labels", value="quality")
    for label in (0, 1):
        held_out = [
            actual[doc_id]
            for doc_id in labels
            if labels[doc_id] == label and actual[doc_id].held_out
        ]
        assert (
            sum(row.predicted == label for row in held_out) >= 0.95 * len(held_out) > 0
        )
