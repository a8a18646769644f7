"""Tests for secret scanning. All keys, tokens and passwords here are synthetic."""

import hashlib
import random
import re
from collections import Counter
from itertools import pairwise
from statistics import NormalDist

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.randomness import (
    ENCODINGS,
    select_random_tokens,
    run_randomness_tests,
)
from tallyhouse.llm.secret_scan import find_secrets
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_edge_cases,
    read_column_by_key,
)
from tests.support import create_df, get_physical_plan, rows

SECRET_PATTERNS = [
    (
        "assign",
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        12,
    ),
    ("access", "AKIA[A-Z0-9]+", 0, 18),
    ("hex", "[0-9a-f]+", 0, 16),
]


def known_by_hand(text):
    matches = [
        (kind, *match.span())
        for kind, pattern, group, min_length in SECRET_PATTERNS
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(matches, key=lambda span: span[1])


def random_encoded_string(seed, encoding, length):
    return "".join(random.Random(seed).choices(ENCODINGS[encoding], k=length))


def test_known_patterns_match_python_regex_on_edge_case_texts(spark):
    fragments = [
        "token",
        "API_Key",
        "paſſword",
        "=",
        ":",
        " ",
        '"',
        "\n",
        "AKIA",
        "ABCDEFG",
        "0123abcd",
        "xyz",
        "𝒜",
    ]
    rng = random.Random(12)
    texts = [
        "".join(rng.choices(fragments, k=80)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    texts += [
        "token=secret : " + "x" * 12,
        "a" * 15,
        "a" * 16,
        "AKIA" + "Z" * 13,
        "AKIA" + "Z" * 14,
    ]
    texts += [("é " + "0a" * 10) * 20_000]
    result_df = find_secrets(with_edge_cases(make_documents_df(spark, texts)))
    actual = [
        [tuple(span) for span in spans if span.kind != "random"]
        for _, spans in rows(result_df)
    ]
    assert actual == list(map(known_by_hand, texts))
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_randomness_statistics_match_reference_formulas(spark):
    token = random_encoded_string(13, "hex", 48)
    tokens = [(token,), (None,), ("x",), ("has a space",), ("both/and_",)]
    (actual,) = run_randomness_tests(
        create_df(spark, "token string", tokens), "token"
    ).collect()
    centered_values = [int(symbol, 16) - 7.5 for symbol in token]
    symbol_counts = Counter(token)
    chi_squared = sum(
        (symbol_counts[symbol] - 3) ** 2 / 3 for symbol in ENCODINGS["hex"]
    )
    class_counts = [
        (sum(map(symbol_counts.__getitem__, char_class)), 3 * len(char_class))
        for char_class in ("ae", "bcdf", "0123456789")
    ]
    sign_changes = sum(prev * curr < 0 for prev, curr in pairwise(centered_values))
    assert actual.encoding == "hex"
    assert actual.symbols_z == pytest.approx((chi_squared - 15) / (30 * 47 / 48) ** 0.5)
    assert actual.kinds_chi_squared == pytest.approx(
        sum(
            (observed - expected) ** 2 / expected for observed, expected in class_counts
        )
    )
    assert actual.runs_z == pytest.approx((sign_changes - 47 / 2) / (47 / 4) ** 0.5)
    assert actual.serial_z == pytest.approx(
        sum(prev * curr for prev, curr in pairwise(centered_values)) / 21.25 / 47**0.5
    )


def test_selected_tokens_match_benjamini_hochberg_per_length_band(spark):
    rng = random.Random(14)
    candidates = []
    expected = []
    for length, level_limit in [(20, 50), (40, 90), (400, 20)]:
        levels = sorted(
            (rng.randrange(-60, level_limit) for _ in range(200)), reverse=True
        )
        passing_ranks = [
            rank
            for rank, level in enumerate(levels, 1)
            if NormalDist().cdf(-level / 20) <= 0.05 * rank / 200
        ]
        band = [(length, (level + 0.5) / 20) for level in levels]
        candidates = candidates + band
        expected = expected + band[: max(passing_ranks, default=0)]
    assert (
        rows(
            select_random_tokens(
                create_df(spark, "length int, evidence double", candidates), 0.05
            )
        )
        == sorted(expected)
        != []
    )


def test_detects_random_tokens_and_ignores_words_identifiers_and_sequences(spark):
    encodings = [name for name in ENCODINGS if name != "hex"]
    keys = [
        random_encoded_string(f"{name}{n}", name, length)
        for name in encodings
        for length in (32, 40, 64)
        for n in range(10)
    ]
    non_secrets = [
        "pneumonoultramicroscopicsilicovolcanoconiosis",
        "DONAUDAMPFSCHIFFFAHRTSGESELLSCHAFT",
        "AbstractSingletonProxyFactoryBeanBuilder",
        "usr/local/share/applications/defaults",
        "test_that_the_table_is_written_once_2",
        "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789",
        "0123456789ABCDEF0123456789ABCDEF",
        "Zq7Zq7Zq7Zq7Zq7Zq7Zq7Zq7Zq7Zq7Zq7",
    ]
    texts = [
        f"é {token}."
        for token in [*keys, random_encoded_string(0, "base64", 50_000), *non_secrets]
    ] + [f"token={keys[-1]}"]
    actual = [spans for _, spans in rows(find_secrets(make_documents_df(spark, texts)))]
    assert sum(
        spans == [("random", 2, 2 + len(key))] for key, spans in zip(keys, actual)
    ) >= 0.95 * len(keys)
    assert actual[len(keys) :] == [
        [("random", 2, 50_002)],
        *[[]] * len(non_secrets),
        [("assign", 0, 70)],
    ]


def test_heavily_duplicated_word_does_not_suppress_key_detection(spark):
    texts = [
        *[random_encoded_string(seed, "base62", 24) for seed in range(5)],
        "electroencephalographers",
    ]
    actual = collect_by_id(
        find_secrets(make_documents_df(spark, [*texts, *texts[-1:] * 20_000]))
    )
    assert {doc_id: row.spans for doc_id, row in actual.items() if row.spans} == {
        doc_id: [("random", 0, 24)] for doc_id in range(5)
    }


def test_reports_every_occurrence_of_key(spark, as_if_large):
    key = random_encoded_string(1, "base62", 40)
    actual = rows(find_secrets(make_documents_df(spark, [f"{key} and {key}"] * 30)))
    assert actual == [
        (doc_id, [("random", 0, 40), ("random", 45, 85)]) for doc_id in range(30)
    ]


def test_no_documents(spark):
    assert find_secrets(make_documents_df(spark, [])).collect() == []


def test_secret_spans_query_on_sample_data(spark, sample_dir):
    actual = collect_by_id(queries.secret_spans(spark, sample_dir))
    texts = read_column_by_key(sample_dir, "documents")
    assert actual.keys() == texts.keys()
    for doc_id, text in texts.items():
        spans = known_by_hand(text)
        counts = Counter(span[0] for span in spans)
        serialized_spans = [":".join(map(str, span)) for span in spans]
        digest = hashlib.sha256(",".join(serialized_spans).encode()).hexdigest()
        assert actual[doc_id][:5] == (
            doc_id,
            counts["assign"],
            counts["access"],
            counts["hex"],
            digest,
        )
        assert [
            span
            for span in actual[doc_id].spans.split(",")
            if span and "random" not in span
        ] == serialized_spans
