from itertools import pairwise

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import corpus
from tallyhouse.llm.words import (
    LOWERCASE_PUNCTUATION_TABLE,
    LOWERCASE_WHITESPACE_TABLE,
    split_words,
)
from tests.llm.support import make_documents_df, with_edge_cases, tokenize_words
from tests.support import rows

TEXT_FRAGMENTS = st.sampled_from(
    [
        "a",
        "A",
        "b",
        "\x00",
        "é",
        " ",
        "\n",
        "\x0b",
        "\x1f",
        ".",
        "_",
        "abcdefgh",
        "x" * 60,
    ]
)


@pytest.mark.parametrize(
    "table, pattern",
    [
        (LOWERCASE_WHITESPACE_TABLE, r"[^\x20\x09-\x0D]+"),
        (LOWERCASE_PUNCTUATION_TABLE, r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"),
    ],
    ids=["white space", "punctuation"],
)
@settings(database=None, deadline=None, derandomize=True)
@given(texts=st.lists(st.lists(TEXT_FRAGMENTS).map("".join)))
def test_split_words_matches_regex_without_hash_collisions(table, pattern, texts):
    words = split_words([text.encode() for text in texts], table)
    tokens = [
        words.data[start:end].decode() for start, end in zip(words.starts, words.ends)
    ]
    assert [tokens[start:end] for start, end in pairwise(words.bounds)] == [
        tokenize_words(text, pattern) for text in texts
    ]
    assert (
        len(set(zip(tokens, words.hashes)))
        == len(set(tokens))
        == len(set(words.hashes))
    )


def test_texts_are_not_split_across_chunks():
    texts = ["abc", None, "d" * 45, "", "efghijk", "l", "mnop"]
    chunks = [chunk for _, chunk in corpus._iter_chunks(pa.array(texts), 10)]
    assert len(chunks) > 2
    assert sum(chunks, []) == [(text or "").encode() for text in texts]


def test_deduplication_keeps_max_text_per_id(spark):
    docs_df = with_edge_cases(
        make_documents_df(spark, ["a", None]).union(make_documents_df(spark, ["b"]))
    )
    round_trip_df = corpus.unnest_document_columns(
        corpus.nest_document_columns(docs_df)
    )
    assert round_trip_df.columns == docs_df.columns
    assert rows(round_trip_df.select("doc_id", "text", "row")) == [
        (0, "b", "row"),
        (1, None, "row"),
    ]
