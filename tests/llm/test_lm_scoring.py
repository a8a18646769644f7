import math
import random
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import queries
from tallyhouse.llm.lm_scoring import ModelSettings, score_documents
from tallyhouse.llm.log_bilinear import LogBilinear
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    get_fold,
    with_edge_cases,
    generate_text,
    read_column_by_key,
    tokenize_words,
)

SMALL_MODEL_SETTINGS = ModelSettings(network_words=4, broadcast_words=8)


def assert_expected_counts(actual, texts, is_held_out):
    tokens_by_doc = {
        doc_id: [*tokenize_words(text), None] for doc_id, text in texts.items()
    }
    counts = Counter(
        token
        for doc_id, tokens in tokens_by_doc.items()
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    assert actual.keys() == texts.keys()
    for doc_id, tokens in tokens_by_doc.items():
        base_score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        n_known = sum(token in counts for token in tokens)
        assert actual[doc_id][:5] == (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            n_known,
            total,
        )
        assert actual[doc_id].base_score == pytest.approx(base_score, rel=1e-12)
        assert -math.inf < actual[doc_id].score < 0


def random_model():
    rng = np.random.default_rng(3)
    model = LogBilinear.untrained(rng.dirichlet(np.ones(7)), context=2, dimensions=3)
    return replace(model, weights=rng.normal(size=len(model.weights)))


def test_probabilities_sum_to_one_in_every_context():
    contexts = np.repeat([[0, 1], [1, 0], [6, 6]], 7, axis=0)
    probabilities = np.exp(
        random_model().log_probabilities(contexts, np.tile(np.arange(7), 3))
    ).reshape(3, 7)
    assert probabilities.sum(axis=1) == pytest.approx([1, 1, 1])
    assert probabilities[0] != pytest.approx(probabilities[1])


def test_gradient_matches_finite_differences_of_nce_loss():
    model = random_model()
    rng = np.random.default_rng(4)
    contexts, targets, noise = (
        rng.integers(7, size=shape) for shape in [(6, 2), 6, (2, 5)]
    )

    def compute_loss(weights):
        inputs, context_weights, outputs, biases = replace(
            model, weights=weights
        )._parts()
        logits = (
            inputs[contexts].reshape(6, -1) @ context_weights @ outputs.T
            + biases
            - math.log(5)
        )
        noise_loss = sum(
            np.logaddexp(0, logits[token, noise[token // 3]]).sum()
            for token in range(6)
        )
        return np.logaddexp(0, -logits[np.arange(6), targets]).sum() + noise_loss

    steps = 1e-5 * np.eye(len(model.weights))
    numerical_gradient = [
        (compute_loss(model.weights + step) - compute_loss(model.weights - step)) / 2e-5
        for step in steps
    ]
    assert model.gradient(contexts, targets, noise) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_model_learns_word_order(spark):
    cycle = [f"word{letter}" for letter in "abcdefghij"] * 60
    texts = [
        " ".join(random.Random(5).sample(cycle, len(cycle))),
        *[" ".join(cycle)] * 100,
    ]
    actual = collect_by_id(
        score_documents(
            make_documents_df(spark, texts).coalesce(2), F.col("doc_id") < 2
        )
    )
    assert actual[0].base_score == pytest.approx(actual[1].base_score)
    assert actual[1].perplexity < 3 and actual[0].perplexity > 10


def test_class_probability_is_split_by_smoothed_word_counts(spark):
    texts = ["common " * 50 + "raring " * 3 + "daring", "raring", "daring", "unseening"]
    actual = collect_by_id(
        score_documents(
            make_documents_df(spark, texts),
            F.col("doc_id") > 0,
            ModelSettings(1, broadcast_words=1),
        )
    )
    assert [
        10 ** (actual[doc_id].score - actual[3].score) for doc_id in (1, 2)
    ] == pytest.approx([7, 3], rel=1e-4)


@pytest.mark.parametrize("held_out_from", [0, 4, 100])
def test_scores_edge_case_and_long_texts_with_empty_partial_or_full_training_split(
    spark, held_out_from
):
    texts = [
        generate_text(6, 100_000),
        *EDGE_CASE_TEXTS,
        generate_text(7, 50, vocabulary=10_000),
    ]
    result_df = score_documents(
        with_edge_cases(make_documents_df(spark, texts)),
        F.col("doc_id") >= held_out_from,
        SMALL_MODEL_SETTINGS,
    )
    assert_expected_counts(
        collect_by_id(result_df),
        dict(enumerate(texts)),
        lambda doc_id: doc_id >= held_out_from,
    )


def test_no_documents(spark):
    assert score_documents(make_documents_df(spark, []), F.lit(None)).collect() == []


def test_lm_scores_query_beats_unigram_baseline_on_held_out_documents(
    spark, sample_dir
):
    actual = collect_by_id(queries.lm_scores(spark, sample_dir))
    assert_expected_counts(
        actual,
        read_column_by_key(sample_dir, "documents"),
        lambda doc_id: get_fold(doc_id) == 1,
    )
    held_out = [row for row in actual.values() if row.held_out]
    assert sum(row.score > row.base_score for row in held_out) > 0.85 * len(held_out)
    assert sum(row.score - row.base_score for row in held_out) > 0.1 * sum(
        row.n_tokens for row in held_out
    )
