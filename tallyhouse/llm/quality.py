"""Document quality scoring with a Bradley-Terry model.

A document's **strength** is a weighted sum of features of its full text. The probability that one document is preferred
to another is the sigmoid of their strength difference. Weights are learned from preference pairs, and a quantile of the
strengths is used as the rejection threshold. Scores depend only on the text.
"""

from __future__ import annotations

import math
import string
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import make_text_udf, texts_by_id
from tallyhouse.llm.words import split_words, segment_sums
from tallyhouse.sources.scratch import stage

# The score of a document whose strength equals the threshold.
PASS_SCORE = 0.3

# The fraction of a text's bytes in each of these classes is a feature.
_BYTE_CLASSES = [
    string.ascii_lowercase.encode(),
    string.ascii_uppercase.encode(),
    string.digits.encode(),
    b" ",
    b"\n",
    b".",
    b",;:",
    b"!?",
    b"|\t",
    b"#$%&*+=@^_~",
    b"<>{}[]()/\\",
    bytes(range(128, 256)),
]
N_FEATURES = 2 * (len(_BYTE_CLASSES) + 5) + 2

_PAIRS_PER_EXAMPLE = 4
_RIDGE_PENALTY = 1e-4
_TOLERANCE = 1e-8

# Quantiles are estimated from a histogram of all strengths at this resolution, clipped to plus or minus the limit.
_BINS_PER_UNIT, _STRENGTH_LIMIT = 100, 200


def _extract_features(texts: list[bytes]) -> list[np.ndarray]:
    def count_repeats(values: np.ndarray) -> int:
        return np.count_nonzero(values[1:] == values[:-1])

    words = split_words(texts)
    lengths = words.ends - words.starts
    n_words = np.diff(words.bounds)
    histograms = np.array(
        [np.bincount(np.frombuffer(text, np.uint8), minlength=256) for text in texts]
    )
    byte_counts = np.column_stack(
        [histograms[:, list(byte_class)].sum(axis=1) for byte_class in _BYTE_CLASSES]
    )
    hashes = (words.hashes[start:end] for start, end in pairwise(words.bounds.tolist()))
    repeats = [
        (
            count_repeats(h),
            count_repeats(np.sort(h)),
            count_repeats(np.sort(h[1:] * 3 + h[:-1])),
        )
        for h in hashes
    ]
    length_counts = [
        segment_sums(mask, words.bounds) for mask in (lengths <= 3, lengths > 20)
    ]
    safe_n_words = np.maximum(n_words, 1)
    word_ratios = np.column_stack([repeats, *length_counts]) / safe_n_words[:, None]
    ratios = np.hstack(
        [byte_counts / np.maximum(histograms.sum(axis=1), 1)[:, None], word_ratios]
    )
    log_sizes = np.log1p(
        [n_words, segment_sums(lengths, words.bounds) / safe_n_words]
    ).T
    return list(np.hstack([ratios, np.sqrt(ratios), log_sizes]).astype(np.float32))


def text_features(spark: SparkSession, text: Column | str) -> Column:
    """Compute the feature vector of a text column.

    Features cover word count, mean word length and the ratios of character classes, repeated words and bigrams, and
    short and long words. All are 0 for null or empty text.
    """
    return make_text_udf(spark, _extract_features, "array<float>")(text)


def document_features(docs: DataFrame) -> DataFrame:
    """Return a materialized table of ``doc_id`` and ``features``.

    Rows with a null id are dropped; for duplicate ids, the row whose text sorts last is kept.
    """
    return stage(
        texts_by_id(docs).select(
            "doc_id", text_features(docs.sparkSession, "text").alias("features")
        )
    )


@dataclass(frozen=True)
class QualityModel:
    """Feature weights and a strength threshold, ``cut``. An untrained model passes every document with score 0.5."""

    weights: tuple[float, ...] = (0.0,) * N_FEATURES
    cut: float = math.log(PASS_SCORE / (1 - PASS_SCORE))

    def strength(self, features: Column | str) -> Column:
        """Return the weighted sum of the features."""
        terms = F.zip_with(
            features, F.lit(list(self.weights)), lambda value, weight: value * weight
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def score(self, features: Column | str) -> Column:
        """Map the strength to a score between 0 and 1, with the threshold at ``PASS_SCORE``."""
        return 1 / (
            1 + (1 / PASS_SCORE - 1) * F.exp(self.cut - self.strength(features))
        )

    def keep(self, docs: DataFrame) -> DataFrame:
        """Filter to rows with a passing score, preserving all columns. Scoring is per row and needs no shuffle."""
        return docs.filter(
            self.score(text_features(docs.sparkSession, F.col("text").cast("string")))
            >= PASS_SCORE
        )

    def cut_at_quantile(self, features: DataFrame, quantile: float) -> QualityModel:
        """Return a copy with its threshold at ``quantile`` of these documents' strengths, as closely as ties allow.

        Ties are never split, and the threshold is placed midway between the rejected and accepted documents. Empty
        input returns the model unchanged.
        """
        clipped = F.greatest(
            F.least(self.strength("features"), F.lit(_STRENGTH_LIMIT)),
            F.lit(-_STRENGTH_LIMIT),
        )
        histogram = sorted(
            features.groupBy(F.floor(clipped * _BINS_PER_UNIT).alias("bin"))
            .count()
            .collect()
        )
        if not histogram:
            return self
        bins, counts = np.array(histogram).T
        n_rejected = np.concatenate([[0], np.cumsum(counts)])
        thresholds = (
            np.concatenate(
                [[bins[0] - 1], (bins[:-1] + 1 + bins[1:]) / 2, [bins[-1] + 2]]
            )
            / _BINS_PER_UNIT
        )
        return replace(
            self,
            cut=float(
                thresholds[np.argmin(np.abs(n_rejected - quantile * n_rejected[-1]))]
            ),
        )


def learn_from_preferences(
    features: DataFrame,
    preferences: DataFrame,
    reject_fraction: float,
    max_pairs: int = 80_000,
) -> QualityModel:
    """Fit a model on (``better_id``, ``worse_id``) pairs that rejects the bottom ``reject_fraction`` of all documents.

    The weights are fitted on at most ``max_pairs`` pairs, sampled by hash. Pairs with a null or unknown id are ignored.
    """
    better, worse = (features.toDF(f"{side}_id", side) for side in ("better", "worse"))
    pairs = (
        preferences.select("better_id", "worse_id")
        .join(better, "better_id")
        .join(worse, "worse_id")
    )
    differences = pairs.withColumn(
        "features", F.zip_with("better", "worse", lambda x, y: x - y)
    )
    differences = stage(differences.drop("better", "worse"))
    model = _fit(_sample(differences, F.xxhash64("better_id", "worse_id"), max_pairs))
    return model.cut_at_quantile(features, reject_fraction)


def learn_from_labels(
    features: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> QualityModel:
    """Fit a model on rows of ``doc_id`` and ``quality``, ranking documents labeled 1 above those labeled 0.

    The weights are fitted on at most ``max_examples`` documents per label, sampled by hash. The threshold is the
    strength quantile matching the fraction labeled 0. It is computed over all labeled documents, so unlabeled
    duplicates cannot skew it. Null labels are ignored and conflicting labels resolve to 0. Returns an untrained model
    if either class is missing.
    """
    valid_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.min("quality").alias("quality"))
    )
    examples = stage(features.join(valid_labels, "doc_id"))
    counts = dict(examples.groupBy("quality").count().collect())
    if len(counts) < 2:
        return QualityModel()
    examples_by_label = [examples.filter(F.col("quality") == label) for label in (0, 1)]
    neg, pos = (
        _sample(df, F.xxhash64("doc_id"), max_examples) for df in examples_by_label
    )
    rng = np.random.default_rng(0)
    n_pairs = _PAIRS_PER_EXAMPLE * max(len(pos), len(neg))
    model = _fit(
        pos[rng.permutation(n_pairs) % len(pos)]
        - neg[rng.permutation(n_pairs) % len(neg)]
    )
    return model.cut_at_quantile(examples, counts[0] / sum(counts.values()))


def _sample(df: DataFrame, hash_col: Column, limit: int) -> np.ndarray:
    """Collect the features of the ``limit`` rows with the lowest hashes, prefiltering by hash before the sort."""
    fraction = (2 * limit + 100) / max(df.count(), 1)
    sampled = (
        df.filter(hash_col / 2.0**64 + 0.5 <= fraction)
        .orderBy(hash_col)
        .limit(limit)
        .toArrow()["features"]
    )
    return sampled.combine_chunks().flatten().to_numpy().reshape(-1, N_FEATURES)


def _fit(differences: np.ndarray) -> QualityModel:
    """Fit an L2-regularized logistic regression on feature differences (better minus worse) using Newton's method."""
    if not len(differences):
        return QualityModel()
    scale = np.sqrt(np.mean(differences**2, axis=0, dtype=np.float64)) + 0.01
    scaled = differences / scale
    weights = np.zeros(N_FEATURES)

    def loss(w: np.ndarray) -> float:
        return np.logaddexp(0, -(scaled @ w)).mean() + _RIDGE_PENALTY / 2 * w @ w

    while True:
        p_error = np.exp(-np.logaddexp(0, scaled @ weights))
        gradient = _RIDGE_PENALTY * weights - p_error @ scaled / len(scaled)
        hessian = (scaled.T * (p_error * (1 - p_error))) @ scaled / len(
            scaled
        ) + _RIDGE_PENALTY * np.eye(N_FEATURES)
        step = np.linalg.solve(hessian, gradient)
        prev_loss = loss(weights)
        while loss(weights - step) > prev_loss:
            step /= 2
        weights -= step
        if prev_loss - loss(weights) < _TOLERANCE:
            return QualityModel(tuple((weights / scale).tolist()))
