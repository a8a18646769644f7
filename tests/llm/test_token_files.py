import os
import random
import struct
import zlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallyhouse.llm import queries, tokenizer
from tallyhouse.llm.token_files import TokenFileLayout, TokenFiles
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_edge_cases,
    generate_text,
    read_column_by_key,
)
from tests.support import get_physical_plan, rows

TEXTS = [
    *EDGE_CASE_TEXTS,
    "It's <|endoftext|> x<|endoftext|>y e \u0301e\u0301 ΟΔΟΣ \u2003 \x1c 12",
    generate_text(8, 40_000),
]


def get_tokenizer_path(name=queries.TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def compute_expected_token_ids(texts, name=queries.TOKENIZER_FILE):
    reference_tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    return [
        reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        for text in texts
    ]


@pytest.mark.parametrize("name", [queries.TOKENIZER_FILE, "byte_bpe_50k.json"])
def test_round_trip_matches_reference_tokenizer_on_edge_cases_and_duplicate_rows(
    spark, tmp_path, name
):
    token_files = TokenFiles(spark, str(tmp_path))
    encoder = tokenizer.TextEncoder(spark, get_tokenizer_path(name), 2)
    token_files.write(with_edge_cases(make_documents_df(spark, TEXTS)), encoder)
    expected = [
        (doc_id, len(ids), ids)
        for doc_id, ids in enumerate(compute_expected_token_ids(TEXTS, name))
    ]
    assert rows(token_files.tokens()) == expected
    assert rows(
        make_documents_df(spark, TEXTS).select("doc_id", encoder.count("text"))
    ) == [row[:2] for row in expected]


def test_combining_marks_and_unicode_spaces_at_word_boundaries_match_reference_tokenizer():
    fragments = [
        *" \n aZ9.'sİßΣ\u0301\u0323\u0344\u0958\u1100\u1161\u11a8\u212b\u2000\xa0\x85\x1c\x00𝒜",
        "<|endoftext|>",
    ]
    encode = tokenizer._get_encoder(Path(get_tokenizer_path()).read_text("utf-8"))
    rng = random.Random(21)
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(20_000)]
    ids, offsets = encode([text.encode() for text in texts])
    assert [
        [*ids[start:end], 2] for start, end in zip(offsets, offsets[1:])
    ] == compute_expected_token_ids(texts)


def test_word_cache_eviction_does_not_change_token_ids(monkeypatch):
    monkeypatch.setattr(tokenizer, "MAX_REMEMBERED_IDS", 500)
    encode = tokenizer._get_encoder(Path(get_tokenizer_path()).read_text("utf-8"))
    texts = [generate_text(seed, 60, vocabulary=300) for seed in range(12)]
    assert [
        [*encode([text.encode()])[0], 2] for text in texts
    ] == compute_expected_token_ids(texts)


@pytest.mark.parametrize(
    "encoding, stored_as",
    [("dictionary", "RLE_DICTIONARY"), ("delta", "DELTA_BINARY_PACKED")],
)
def test_layout_and_selective_reads(spark, tmp_path, as_if_large, encoding, stored_as):
    texts = [generate_text(seed, 100) for seed in range(400)]
    token_files = TokenFiles(spark, str(tmp_path))
    layout = TokenFileLayout(
        encoding, row_group_bytes=16 << 10, page_bytes=4 << 10, page_rows=4
    )
    token_files.write(
        make_documents_df(spark, texts).repartition(5),
        queries.production_encoder(spark),
        layout,
    )

    parquet_files = [
        pq.ParquetFile(path) for path in sorted(tmp_path.glob("tokens/*.parquet"))
    ]
    assert [
        doc_id
        for file in parquet_files
        for doc_id in file.read(["doc_id"])["doc_id"].to_pylist()
    ] == list(range(400))
    assert sum(file.num_row_groups for file in parquet_files) > len(parquet_files)
    doc_id_metadata, _, ids_metadata = map(
        parquet_files[0].metadata.row_group(0).column, range(3)
    )
    assert (
        stored_as in ids_metadata.encodings
        and "DELTA_BINARY_PACKED" in doc_id_metadata.encodings
    )
    assert doc_id_metadata.has_column_index and ids_metadata.has_offset_index

    expected = compute_expected_token_ids(texts)
    single_doc_df = token_files.tokens().filter("doc_id = 123")
    assert "EqualTo(doc_id,123)" in get_physical_plan(single_doc_df)
    assert single_doc_df.first().ids == expected[123]
    assert (
        sum((ids for _, _, ids in rows(token_files.token_range(1000, 3000))), [])
        == sum(expected, [])[1000:3000]
    )
    assert token_files.token_range(10**9, 10**9 + 5).collect() == []


def test_empty_input_writes_empty_tables_that_cannot_be_overwritten(spark, tmp_path):
    token_files = TokenFiles(spark, str(tmp_path))
    encoder = queries.production_encoder(spark)
    token_files.write(make_documents_df(spark, []), encoder)
    assert token_files.checksums().collect() == []
    with pytest.raises(Exception, match="already exists"):
        token_files.write(make_documents_df(spark, ["later"]), encoder)


def test_token_files_query_on_sample_data(spark, sample_dir):
    texts = dict(sorted(read_column_by_key(sample_dir, "documents").items()))
    expected = []
    start = 0
    for doc_id, ids in zip(texts, compute_expected_token_ids(texts.values())):
        expected.append(
            (doc_id, start, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        )
        start += len(ids)
    assert rows(queries.token_files(spark, sample_dir)) == expected
