"""Secret detection using known patterns and randomness tests. No Python code runs on the executors."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import fingerprint, texts_by_id
from tallyhouse.llm.randomness import select_random_tokens, run_randomness_tests
from tallyhouse.operators.reshape import compute_once
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import stage


class SecretPattern(NamedTuple):
    """A regex whose matches are reported only if capture group ``group`` has at least ``min_length`` characters."""

    pattern: str
    group: int = 0
    min_length: int = 1


_ASSIGNMENT = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Patterns reported regardless of randomness: credential assignments, access keys and long hex strings.
KNOWN_PATTERNS = {
    "assign": SecretPattern(_ASSIGNMENT, group=2, min_length=12),
    "access": SecretPattern("AKIA[A-Z0-9]{14,}"),
    "hex": SecretPattern("[0-9a-f]{16,}"),
}
RANDOM = "random"
SECRET_KINDS = [*KNOWN_PATTERNS, RANDOM]

_TOKEN_CHARACTER = "[A-Za-z0-9+/_-]"


def find_secrets(
    docs: DataFrame, min_token_length: int = 20, false_discovery_rate: float = 0.05
) -> DataFrame:
    """Return ``doc_id`` and ``spans``, with each secret's ``kind``, ``start`` and exclusive ``end`` in code points.

    The leftmost non-overlapping matches of each of ``KNOWN_PATTERNS`` are reported in full. Any other token of at least
    ``min_token_length`` characters flagged by the randomness tests has kind ``random``. Spans are sorted by start, then
    in ``SECRET_KINDS`` order.

    Null or empty text has no spans. Rows with a null id are dropped; for duplicate ids, the row whose text sorts last
    is kept.
    """
    docs = texts_by_id(docs)
    token_pattern = SecretPattern(
        f"(?<!{_TOKEN_CHARACTER}){_TOKEN_CHARACTER}{{{min_token_length},}}"
    )
    matches = stage(_locate_matches(docs, [*KNOWN_PATTERNS.values(), token_pattern]))
    is_token = F.col("form") == SECRET_KINDS.index(RANDOM)
    random_tokens = _find_random_tokens(matches.filter(is_token), false_discovery_rate)
    span_cols = ["doc_id", "start", "form", "end"]
    candidates = (
        matches.filter(~is_token)
        .select(span_cols)
        .union(random_tokens.select(span_cols))
    )

    known_end = F.max(F.when(~is_token, F.col("end"))).over(
        Window.partitionBy("doc_id").orderBy("start", "form")
    )
    secrets = candidates.withColumn("known_up_to", F.zeroifnull(known_end)).filter(
        ~is_token | F.expr("end > known_up_to")
    )
    grouped = secrets.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(F.struct("start", "form", "end"))).alias("spans")
    )

    def label_span(span: Column) -> Column:
        kind = F.get(F.lit(SECRET_KINDS), span["form"])
        return F.struct(
            kind.alias("kind"), span["start"].alias("start"), span["end"].alias("end")
        )

    spans = F.coalesce(F.transform("spans", label_span), F.array())
    return (
        docs.select("doc_id")
        .join(grouped, "doc_id", "left")
        .select("doc_id", spans.alias("spans"))
    )


def _find_random_tokens(tokens: DataFrame, false_discovery_rate: float) -> DataFrame:
    """Return all occurrences of the values flagged as random. Each distinct value is tested as a single hypothesis."""
    digest = fingerprint("value").alias("digest")
    results = stage(
        run_randomness_tests(tokens.select("value").distinct(), "value").select(
            digest, "length", "evidence"
        )
    )
    random_digests = stage(
        select_random_tokens(results, false_discovery_rate).select("digest")
    )
    return skew_aware_join(
        tokens.select("*", digest).drop("value"),
        random_digests,
        ["digest"],
        "left_semi",
    )


def _locate_matches(docs: DataFrame, rules: list[SecretPattern]) -> DataFrame:
    """Return one row per match, with its pattern index in ``form``. Offsets sum the preceding match and gap lengths."""

    def zip_with_gaps(index: int, rule: SecretPattern) -> Column:
        values = F.col(f"matches_{index}")
        gap_lengths = F.transform(
            F.split("text", rule.pattern), lambda gap: F.length(gap)
        )
        return F.when(
            F.size(values) > 0,
            F.arrays_zip(gap_lengths.alias("gap"), values.alias("value")),
        )

    def meets_min_length(index: int, rule: SecretPattern) -> Column:
        length = F.length(F.regexp_extract("value", rule.pattern, rule.group))
        return F.when(F.col("form") == index, length >= rule.min_length)

    match_cols = {
        f"matches_{i}": F.regexp_extract_all("text", F.lit(rule.pattern), 0)
        for i, rule in enumerate(rules)
    }
    matches_by_rule = F.array(*[zip_with_gaps(i, rule) for i, rule in enumerate(rules)])
    cumulative_window = Window.partitionBy("doc_id", "form").orderBy("number")
    return (
        compute_once(docs, **match_cols)
        .select("doc_id", F.posexplode(matches_by_rule).alias("form", "matches"))
        .select("doc_id", "form", F.posexplode("matches").alias("number", "match"))
        .select("doc_id", "form", "number", "match.*")
        .filter(F.col("value").isNotNull())
        .withColumn(
            "end", F.sum(F.col("gap") + F.length("value")).over(cumulative_window)
        )
        .filter(
            F.coalesce(*[meets_min_length(i, rule) for i, rule in enumerate(rules)])
        )
        .select(
            "doc_id",
            "form",
            (F.col("end") - F.length("value")).alias("start"),
            "end",
            "value",
        )
    )
