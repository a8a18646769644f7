"""Probabilistic record linkage for records with unmatched or null keys, even when some of their values changed.

Uses the Fellegi-Sunter model (1969). Each record pair is described by its mismatch pattern, the set of columns in
which it differs. A column's m-probability (agreement rate among true matches) is estimated from records that match by
key, and its u-probability (agreement rate by chance) from the value frequencies of unmatched records. The proportion
of true matches is fitted by expectation maximization (EM).

Pairs are never materialized. Blocking on the columns outside a pattern groups the records that agree on them, so
block sizes give the pair counts, and a block with one record per side is a link.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations, dropwhile

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.evidence import row_json
from tallyhouse.operators.compare import (
    COPY_COUNT_COLUMNS,
    VARIANT_COUNT_COLUMNS,
    is_key_on_both_sides,
    row_pair_count,
    union_sides,
    count_row_copies,
    sum_copies_by,
    find_mismatch_candidates,
)
from tallyhouse.operators.keyed import max_row_per_key
from tallyhouse.operators.skew import with_group_aggregates
from tallyhouse.plans.reconciliation.schemas import KEY
from tallyhouse.sources.scratch import stage

MIN_PROBABILITY = 0.5
EM_TOLERANCE = 1e-9
# Patterns up to this many bits below the match threshold are still counted, to estimate how many non-matches look alike.
NEAR_MISS_BITS = 6
# Smoothing prior: assume 0.5 changes per column in this many matched records.
PRIOR_MATCHES = 10

MismatchPattern = tuple[str, ...]
"""The columns in which two records differ."""


@dataclass(frozen=True)
class PatternScore:
    """The match weight (log2 likelihood ratio) and match probability of a mismatch pattern."""

    pattern: MismatchPattern
    weight: float
    probability: float


def link_records(
    source: DataFrame,
    target: DataFrame,
    key: str = KEY,
    min_probability: float = MIN_PROBABILITY,
) -> DataFrame:
    """Return one row per pair of unmatched records that are mutual best matches and meet ``min_probability``.

    Exact duplicates count as one record. A record with tied best matches is left unlinked. Any number of columns
    may differ: candidate patterns are selected by the learned weights alone.
    """
    columns = source.drop(key).columns
    candidates = find_mismatch_candidates(source, target, key)
    null_key_rows = count_row_copies(
        source.filter(F.isnull(key)), target.filter(F.isnull(key))
    )
    records = stage(
        _split_tally_by_side(
            candidates.filter(~is_key_on_both_sides())
            .drop(*VARIANT_COUNT_COLUMNS)
            .unionByName(null_key_rows)
        )
    )

    other_columns = {
        name: tuple(other for other in columns if other != name) for name in columns
    }
    sizes = [
        count or 0 for count in records.agg(*map(F.sum, COPY_COUNT_COLUMNS)).first()
    ]
    pair_counts = _count_pairs_agreeing_outside(
        records, columns, list(other_columns.values())
    )
    u_probs = {
        name: (pair_counts[others] + 0.5) / (math.prod(sizes) + 1)
        for name, others in other_columns.items()
    }
    m_probs = _estimate_match_agreement_rates(source, target, candidates, key)

    # Even if every record on the smaller side had a match, only 1 in max(sizes) pairs would be a true match.
    min_ratio = min_probability * max(sizes) / 2**NEAR_MISS_BITS
    patterns = _get_candidate_patterns(min_ratio, m_probs, u_probs)
    pair_counts = _count_pairs_agreeing_outside(records, columns, patterns)
    scores = score_patterns(
        {
            pattern: _count_exact_pattern_pairs(pattern, pair_counts)
            for pattern in patterns
        },
        m_probs,
        u_probs,
    )
    return _find_mutual_best_matches(records, key, columns, scores, min_probability)


def _get_candidate_patterns(
    min_ratio: float, m_probs: Mapping[str, float], u_probs: Mapping[str, float]
) -> list[MismatchPattern]:
    """Return the exact-match pattern and all patterns with a likelihood ratio of at least ``min_ratio``.

    An additional mismatch never raises the ratio, so patterns below the threshold are pruned early.
    """
    capped_u = {name: min(u_probs[name], m_probs[name]) for name in m_probs}
    ratios: dict[MismatchPattern, float] = {
        (): math.prod(m_probs[name] / capped_u[name] for name in m_probs)
    }
    for name in m_probs:
        factor = min(
            1.0,
            (1 - m_probs[name]) / (1 - capped_u[name]) * capped_u[name] / m_probs[name],
        )
        ratios |= {
            (*pattern, name): ratio * factor
            for pattern, ratio in ratios.items()
            if ratio * factor >= min_ratio
        }
    return list(ratios)


def score_patterns(
    pair_counts: Mapping[MismatchPattern, int],
    m_probs: Mapping[str, float],
    u_probs: Mapping[str, float],
) -> list[PatternScore]:
    """Score each pattern and return the scores in ascending order of match weight.

    ``m_probs`` and ``u_probs`` give each column's agreement rate among matches and non-matches. The match rate is
    fitted only to the similar pairs in ``pair_counts``. This also absorbs the excess of similar non-matches caused
    by correlated columns, such as occupation and income.
    """

    def compute_likelihoods(
        agreement_rates: Mapping[str, float],
    ) -> dict[MismatchPattern, float]:
        return {
            pattern: math.prod(
                1 - rate if name in pattern else rate
                for name, rate in agreement_rates.items()
            )
            for pattern in pair_counts
        }

    # Cap u at m: a column that agrees as often among non-matches as among matches carries no evidence.
    m_likelihoods = compute_likelihoods(m_probs)
    u_likelihoods = compute_likelihoods(
        {name: min(u_probs[name], m_probs[name]) for name in m_probs}
    )

    def compute_posterior(pattern: MismatchPattern, prior: float) -> float:
        joint_prob = prior * m_likelihoods[pattern] / sum(m_likelihoods.values())
        return joint_prob / (
            joint_prob
            + (1 - prior) * u_likelihoods[pattern] / sum(u_likelihoods.values())
        )

    match_rate, previous_rate = 0.5, 0.0
    while abs(match_rate - previous_rate) > EM_TOLERANCE * match_rate:
        expected_matches = sum(
            count * compute_posterior(pattern, match_rate)
            for pattern, count in pair_counts.items()
        )
        match_rate, previous_rate = (expected_matches + 0.5) / (
            sum(pair_counts.values()) + 1
        ), match_rate

    scores = [
        PatternScore(
            pattern,
            math.log2(m_likelihoods[pattern] / u_likelihoods[pattern]),
            compute_posterior(pattern, match_rate),
        )
        for pattern in pair_counts
    ]
    return sorted(
        scores, key=lambda score: (score.weight, -len(score.pattern), score.pattern)
    )


def _split_tally_by_side(row_counts: DataFrame) -> DataFrame:
    """Split aggregated row counts so that each row represents one record from one side."""
    return union_sides(
        *[
            row_counts.filter(F.col(count_col) > 0).drop(*COPY_COUNT_COLUMNS)
            for count_col in COPY_COUNT_COLUMNS
        ]
    )


def _count_pairs_agreeing_outside(
    records: DataFrame, columns: Sequence[str], patterns: list[MismatchPattern]
) -> dict[MismatchPattern, int]:
    """For each pattern, count the source-target pairs that agree on all columns outside it."""
    hashes = {name: F.xxhash64(name, F.isnull(name)) for name in columns}
    blocking_keys = [
        F.xxhash64(F.lit(0), *[name for name in columns if name not in pattern])
        for pattern in patterns
    ]
    blocked = records.withColumns(hashes).select(
        *COPY_COUNT_COLUMNS,
        F.posexplode(F.array(*blocking_keys)).alias("pattern", "block"),
    )
    counts = dict(
        sum_copies_by(blocked, ["pattern", "block"])
        .groupBy("pattern")
        .agg(F.sum(row_pair_count()))
        .collect()
    )
    return {
        pattern: int(counts.get(index, 0)) for index, pattern in enumerate(patterns)
    }


def _count_exact_pattern_pairs(
    pattern: MismatchPattern, pairs_agreeing_outside: Mapping[MismatchPattern, int]
) -> int:
    """Count the pairs that differ in exactly the pattern's columns, using inclusion-exclusion."""
    return sum(
        (-1) ** (len(pattern) - size) * pairs_agreeing_outside[subset]
        for size in range(len(pattern) + 1)
        for subset in combinations(pattern, size)
    )


def _estimate_match_agreement_rates(
    source: DataFrame, target: DataFrame, candidates: DataFrame, key: str
) -> dict[str, float]:
    """Estimate each column's m-probability from its agreement rate among records matched by key."""
    columns = source.drop(key).columns
    shared_key_count = (
        count_row_copies(source.select(key).dropna(), target.select(key).dropna())
        .filter(F.least(*COPY_COUNT_COLUMNS) > 0)
        .count()
    )
    changed_rows = candidates.filter(
        (F.col("source_variants") == 1) & (F.col("target_variants") == 1)
    )
    diff_flags = [
        (F.min(F.struct(name)) != F.max(F.struct(name))).alias(name) for name in columns
    ]
    change_counts = (
        changed_rows.groupBy(key)
        .agg(*diff_flags)
        .agg(*map(F.count_if, columns))
        .first()
    )
    return {
        name: 1 - (count + 0.5) / (shared_key_count + PRIOR_MATCHES)
        for name, count in zip(columns, change_counts)
    }


def _find_mutual_best_matches(
    records: DataFrame,
    key: str,
    columns: Sequence[str],
    scores: list[PatternScore],
    min_probability: float,
) -> DataFrame:
    # Drop patterns ranked below every pattern that meets the threshold: they cannot produce or outrank a link.
    scores = (
        list(dropwhile(lambda score: score.probability < min_probability, scores))
        or scores[-1:]
    )
    rank = F.col("rank")

    def mask_column(name: str) -> Column:
        ranks = [
            index for index, score in enumerate(scores) if name not in score.pattern
        ]
        return F.when(rank.isin(ranks), F.col(name)).alias(name)

    blocked = records.withColumn(
        "rank", F.explode(F.lit(list(range(len(scores)))))
    ).select(
        F.struct(key, *columns).alias("record"),
        *COPY_COUNT_COLUMNS,
        rank,
        F.struct(*map(mask_column, columns)).alias("block"),
    )
    block_sizes = {"sources": F.sum("source_copies"), "targets": F.sum("target_copies")}
    candidates = with_group_aggregates(blocked, ["rank", "block"], block_sizes).filter(
        F.least(*block_sizes) > 0
    )
    best = max_row_per_key(
        candidates, ["record", *COPY_COUNT_COLUMNS], ["rank"]
    ).filter(F.greatest(*block_sizes) == 1)
    local, gcp = (
        F.max(F.when(F.col(count_col) > 0, F.col("record")))
        for count_col in COPY_COUNT_COLUMNS
    )
    links = (
        best.groupBy("rank", "block")
        .agg(local.alias("local"), gcp.alias("gcp"))
        .dropna(subset=["local", "gcp"])
    )
    return links.select(
        F.col("local")[key].alias("local_id"),
        F.col("gcp")[key].alias("gcp_id"),
        F.lit([",".join(score.pattern) for score in scores])[rank].alias(
            "differing_columns"
        ),
        F.lit([score.weight for score in scores])[rank].alias("match_weight"),
        F.lit([score.probability for score in scores])[rank].alias("match_probability"),
        row_json("local").alias("dados_local"),
        row_json("gcp").alias("dados_gcp"),
    ).filter(F.col("match_probability") >= min_probability)
