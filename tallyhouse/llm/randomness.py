"""Statistical tests, built as column expressions, that distinguish random tokens from words, names and counters.

A token's encoding is the smallest standard alphabet containing all its characters. The token is compared with uniform
draws from that alphabet using chi-squared tests on symbols and character classes, the Wald-Wolfowitz runs test and a
serial correlation test. The sum of the statistics is small for a random token and grows with length otherwise.

The null hypothesis is therefore "ordinary text": the sum is noncentral chi-squared, with noncentrality
``TEXT_EFFECT_SIZE`` per character. A sum far *below* that rejects the null, and short tokens cannot be highly
significant. The Benjamini-Hochberg procedure runs over the whole corpus, stratified by length bucket, so the many long
words raise the threshold only for short tokens. P-values use normal approximations, so control of the false discovery
rate is approximate.
"""

from __future__ import annotations

import math
import re
from functools import reduce
from operator import add
from statistics import NormalDist
from string import ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.operators.reshape import compute_once

# Alphabets from smallest to largest, each ordered by symbol value (RFC 4648, plus conventional base 36 and base 62).
ENCODINGS = {
    "hex": digits + "abcdef",
    "upper_hex": digits + "ABCDEF",
    "base32": ascii_uppercase + "234567",
    "base36": digits + ascii_lowercase,
    "upper_base36": digits + ascii_uppercase,
    "base62": digits + ascii_uppercase + ascii_lowercase,
    "base64": ascii_uppercase + ascii_lowercase + digits + "+/",
    "base64url": ascii_uppercase + ascii_lowercase + digits + "-_",
}

# Lowercase vowels, lowercase consonants, uppercase vowels, uppercase consonants, and digits or punctuation.
_CHAR_CLASSES = ["aeiou", "b-df-hj-np-tv-z", "AEIOU", "B-DF-HJ-NP-TV-Z", "0-9+/_-"]

# Lower bound on what each character of ordinary text adds to the statistic. Camel-case names add about 1.2, words 2.
TEXT_EFFECT_SIZE = 1.0

# Evidence is measured in standard deviations and rounded down to discrete levels.
_LEVELS_PER_DEVIATION, _MAX_DEVIATIONS = 20, 9
_BANDS_PER_DOUBLING = 3


def _detect_encoding(token: Column) -> Column:
    """Return the token's encoding name and alphabet. Single-case alphabets match only if the token has a digit."""

    def match_encoding(name: str, alphabet: str) -> Column:
        digit_lookahead = "" if len(alphabet) >= 62 else "(?=[^0-9]*+[0-9])"
        is_match = token.rlike(rf"\A{digit_lookahead}[{re.escape(alphabet)}]++\z")
        return F.when(
            is_match,
            F.struct(F.lit(name).alias("name"), F.lit(alphabet).alias("alphabet")),
        )

    return F.coalesce(
        *[match_encoding(name, alphabet) for name, alphabet in ENCODINGS.items()]
    )


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, value: acc + value)


def _char_class_chi_squared(token: Column, alphabet: Column) -> Column:
    def chi_squared_term(char_class: str) -> Column:
        observed, class_size = (
            F.length(F.regexp_replace(text, f"[^{char_class}]+", ""))
            for text in (token, alphabet)
        )
        expected = class_size / F.length(alphabet) * F.length(token)
        return F.zeroifnull(F.try_divide((observed - expected) ** 2, expected))

    return reduce(add, map(chi_squared_term, _CHAR_CLASSES))


def _symbols_z(token: Column, alphabet: Column) -> Column:
    """Compute Pearson's chi-squared statistic over symbol counts, standardized by its exact mean and variance."""
    n, k = F.length(token), F.length(alphabet)
    sum_sq = _array_sum(
        F.transform(
            F.split(alphabet, ""),
            lambda char: (n - F.length(F.replace(token, char))) ** 2,
        )
    )
    return (sum_sq * k / n - n - (k - 1)) / F.sqrt(2 * (k - 1) * (1 - 1 / n))


def _sum_adjacent_products(values: Column) -> Column:
    n_pairs = F.size(values) - 1
    return _array_sum(
        F.zip_with(
            F.slice(values, 1, n_pairs), F.slice(values, 2, n_pairs), lambda x, y: x * y
        )
    )


def _runs_z(values: Column) -> Column:
    """Compute the z-score of the number of runs above and below the alphabet midpoint, assuming equal probabilities."""
    return -_sum_adjacent_products(
        F.transform(values, lambda value: F.signum(value))
    ) / F.sqrt(F.size(values) - 1)


def _serial_z(values: Column, alphabet: Column) -> Column:
    variance = (F.length(alphabet) ** 2 - 1) / 12
    return _sum_adjacent_products(values) / variance / F.sqrt(F.size(values) - 1)


def run_randomness_tests(df: DataFrame, token_col: str) -> DataFrame:
    """Add ``encoding``, ``length``, the four test statistics and ``evidence`` (standard deviations below ordinary text).

    Rows are dropped if the token is null, is shorter than two characters or matches no known alphabet.
    """
    token = F.col(token_col)
    alphabet = F.col("_encoding.alphabet")
    values = F.col("_values")
    valid = compute_once(
        df.filter(F.length(token) > 1), _encoding=_detect_encoding(token)
    ).filter(alphabet.isNotNull())
    centered = F.transform(
        F.split(token, ""),
        lambda char: F.position(char, alphabet) - (F.length(alphabet) + 1) / 2,
    )
    results = compute_once(
        compute_once(valid, _values=centered),
        encoding=F.col("_encoding.name"),
        length=F.length(token),
        kinds_chi_squared=_char_class_chi_squared(token, alphabet),
        symbols_z=_symbols_z(token, alphabet),
        runs_z=_runs_z(values),
        serial_z=_serial_z(values, alphabet),
    )
    statistic = (
        F.col("kinds_chi_squared")
        + F.col("symbols_z") ** 2
        + F.col("runs_z") ** 2
        + F.col("serial_z") ** 2
    )
    dof = (
        reduce(
            add,
            [
                alphabet.rlike(f"[{char_class}]").cast("int")
                for char_class in _CHAR_CLASSES
            ],
        )
        + 2
    )
    evidence = F.sqrt(TEXT_EFFECT_SIZE * F.col("length") + dof - 1) - F.sqrt(statistic)
    return results.withColumn("evidence", evidence).drop("_encoding", "_values")


def select_random_tokens(results: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Filter the output of ``run_randomness_tests`` to random tokens, applying Benjamini-Hochberg per length bucket.

    The procedure runs on a fixed-size table of counts per length bucket and evidence level. ``results`` is read twice.
    """
    max_level = _LEVELS_PER_DEVIATION * _MAX_DEVIATIONS
    p_values = F.lit(
        [
            NormalDist().cdf(-level / _LEVELS_PER_DEVIATION)
            for level in range(max_level + 1)
        ]
    )
    level = F.greatest(
        F.least(F.floor(F.col("evidence") * _LEVELS_PER_DEVIATION), F.lit(max_level)),
        F.lit(-1),
    )
    length_bucket = F.floor(
        F.log(F.col("length") + 0.5) * (_BANDS_PER_DOUBLING / math.log(2))
    )
    bucketed = results.withColumns(
        {"_band": length_bucket, "_level": level.cast("int")}
    )
    bucket_window = Window.partitionBy("_band")
    rank_fraction = F.sum("count").over(
        bucket_window.orderBy(F.desc("_level"))
    ) / F.sum("count").over(bucket_window)
    levels = (
        bucketed.groupBy("_band", "_level")
        .count()
        .withColumn("allowed", false_discovery_rate * rank_fraction)
    )
    significant = levels.filter(F.get(p_values, "_level") <= F.col("allowed"))
    thresholds = significant.groupBy("_band").agg(F.min("_level").alias("_bar"))
    return (
        bucketed.join(F.broadcast(thresholds), "_band")
        .filter("_level >= _bar")
        .select(results.columns)
    )
