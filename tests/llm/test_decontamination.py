import hashlib
import random
import re
from collections import defaultdict

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.window_screen import build_window_prefilter
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_edge_cases,
    generate_text,
    read_column_by_key,
    with_conflicting_columns,
    tokenize_words,
)
from tests.support import executed_plans, create_df, get_physical_plan, rows

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def make_benchmark_df(spark, items):
    return with_conflicting_columns(
        create_df(spark, "item_id bigint, text string", items)
    )


def compute_expected_hits(texts, items, window=10):
    """Yield each document's ID, word count, words outside any matching window, and matched benchmark item IDs."""
    items_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = tokenize_words(text, WORD_PATTERN)
        for pos in range(max(len(words) - window + 1, 1) if words else 0):
            items_by_ngram[tuple(words[pos : pos + window])].add(
                "" if item_id is None else str(item_id)
            )
    lengths = set(map(len, items_by_ngram))
    for doc_id, text in texts.items():
        words, hit_positions, hit_items = (
            tokenize_words(text, WORD_PATTERN),
            set(),
            set(),
        )
        for length in lengths:
            for pos in range(len(words) - length + 1):
                if item_ids := items_by_ngram.get(tuple(words[pos : pos + length])):
                    hit_positions.update(range(pos, pos + length))
                    hit_items |= item_ids
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in hit_positions
        ], sorted(hit_items)


def test_automaton_tracks_longest_match():
    rng = random.Random(18)
    items = [(str(n), rng.choices(range(3), k=rng.randrange(1, 15))) for n in range(20)]
    ngrams = {
        tuple(symbols[start:end])
        for _, symbols in items
        for start in range(15)
        for end in range(start, 16)
    }
    stream = rng.choices(range(4), [5, 5, 5, 1], k=500)
    expected = [
        max(n for n in range(end + 1) if tuple(stream[end - n : end]) in ngrams)
        for end in range(1, 501)
    ]
    assert [
        match_length for _, match_length in SuffixAutomaton(items, 5).walk(stream)
    ] == expected


def test_removes_matched_spans_and_rejects_mostly_contaminated_documents(spark):
    item = "one two three four five six seven eight nine ten eleven"
    prefix = "Ünï \U0001f600 " + generate_text(19, 20) + " ("
    suffix = "). The end."
    reformatted_item = item.upper().replace(" ", ", ")
    texts = [
        prefix + reformatted_item + suffix,
        f"{item} more",
        item[:44],
        "so Short-Item!",
        "short",
        "item",
    ]
    result_df = decontaminate(
        make_documents_df(spark, texts),
        make_benchmark_df(spark, [(10, item), (9, item[4:]), (3, "short item")]),
    )
    actual = collect_by_id(result_df)
    assert "Exchange" not in get_physical_plan(result_df)
    span = (len(prefix), len(prefix + reformatted_item))
    assert actual[0][1:8] == (35, 11, 11, ["10", "9"], [span], prefix + suffix, False)
    assert [actual[n][6:8] for n in range(1, 4)] == [
        (" more", True),
        (texts[2], False),
        ("so !", True),
    ]
    assert (actual[4].n_hit, actual[5].n_hit) == (0, 0)


@pytest.mark.parametrize("part_bytes", [1 << 20, 150])
def test_random_and_edge_case_texts_match_brute_force(spark, part_bytes):
    items = [(n, generate_text(n, 3 + n % 9, vocabulary=4)) for n in range(20)]
    items += [
        items[8],
        (30, items[8][1]),
        (31, None),
        (32, "..."),
        (None, "one"),
        (7, "x\x85y"),
    ]
    texts = [generate_text(100 + n, n, vocabulary=5) for n in range(60)] + [
        *EDGE_CASE_TEXTS,
        generate_text(20, 30_000, vocabulary=6),
    ]
    docs_df = with_edge_cases(make_documents_df(spark, texts))
    actual = collect_by_id(
        decontaminate(
            docs_df, make_benchmark_df(spark, items), window=5, part_bytes=part_bytes
        )
    )
    assert len(actual) == len(texts) and actual[texts.index(None)].text is None
    for doc_id, n_words, clean_words, hit_items in compute_expected_hits(
        dict(enumerate(texts)), items, window=5
    ):
        row = actual[doc_id]
        assert (row.n_words, row.n_hit, row["items"]) == (
            n_words,
            n_words - len(clean_words),
            hit_items,
        )
        assert tokenize_words(row.text, WORD_PATTERN) == clean_words


def test_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    items = [(n, generate_text(n, 2 + n % 30)) for n in range(300)] + [
        (300, None),
        (301, "..."),
    ]
    contaminated_texts = [
        f"{generate_text(-n, n % 4)} {' '.join(text.upper().split()[-10:])}"
        for n, text in items[:300]
    ]
    texts = [
        *contaminated_texts,
        *[generate_text(1000 + n, 200) for n in range(300)],
        *EDGE_CASE_TEXTS,
    ]
    prefilter = build_window_prefilter(
        make_benchmark_df(spark, items), 10, sum(len(text or "") for _, text in items)
    )
    candidates = collect_by_id(
        make_documents_df(spark, texts).filter(prefilter("text"))
    )
    assert set(range(300)) <= candidates.keys() and len(candidates) <= 305


def test_scans_text_column_twice_regardless_of_benchmark_part_count(
    spark, tmp_path, as_if_large
):
    items = [(n, generate_text(n, 12)) for n in range(12)]
    texts = [
        f"{generate_text(100 + n, 30)} {items[n][1] if n < 12 else ''}"
        for n in range(40)
    ]
    make_documents_df(spark, texts).write.parquet(str(tmp_path / "corpus"))
    with executed_plans(spark) as plans:
        result_df = decontaminate(
            spark.read.parquet(str(tmp_path / "corpus")),
            make_benchmark_df(spark, items),
            part_bytes=150,
        )
        actual = rows(result_df.select("doc_id", "n_hit", "items"))
    assert actual == [(n, 12, [str(n)]) if n < 12 else (n, 0, []) for n in range(40)]
    assert (
        len(
            re.findall(
                r"/corpus\]\n(?:PushedFilters.*\n)?ReadSchema.*text:string",
                "".join(plans),
            )
        )
        == 2
    )


@pytest.mark.parametrize("n_planted", [60, 0])
def test_multipart_benchmark_builds_automata_on_executors(
    spark, monkeypatch, n_planted
):
    items = [(n, generate_text(n, 12)) for n in range(12)]
    texts = [
        f"{generate_text(100 + n, 30)} {items[n % 12][1] if n < n_planted else ''}"
        for n in range(70)
    ]
    original_init = SuffixAutomaton.__init__
    items_indexed_on_driver = []

    def spy_init(self, part_items, window):
        items_indexed_on_driver.extend(part_items)
        original_init(self, part_items, window)

    monkeypatch.setattr(SuffixAutomaton, "__init__", spy_init)
    result_df = decontaminate(
        make_documents_df(spark, texts), make_benchmark_df(spark, items), part_bytes=150
    )
    actual = rows(result_df.select("doc_id", "n_words", "n_hit", "items"))
    assert actual == [
        (n, 42, 12, [str(n % 12)]) if n < n_planted else (n, 30, 0, [])
        for n in range(70)
    ]
    assert items_indexed_on_driver == []


def test_long_text_with_many_spans(spark):
    result_df = decontaminate(
        make_documents_df(spark, ["é bad word " * 200_000]),
        make_benchmark_df(spark, [(1, "bad")]),
    )
    assert result_df.select("n_hit", "text").first() == (200_000, "é  word " * 200_000)


def test_empty_tables(spark):
    assert (
        decontaminate(
            make_documents_df(spark, []), make_benchmark_df(spark, [(1, "a")])
        ).collect()
        == []
    )
    unchanged_row = decontaminate(
        make_documents_df(spark, ["a b"]), make_benchmark_df(spark, [])
    ).first()
    assert unchanged_row[:8] == (0, 2, 0, 0, [], [], "a b", False)


def test_benchmark_overlap_query_on_sample_data(spark, sample_dir):
    actual = collect_by_id(queries.benchmark_overlap(spark, sample_dir))
    texts = read_column_by_key(sample_dir, "documents")
    assert actual.keys() == texts.keys() and any(
        row.contaminated for row in actual.values()
    )
    for doc_id, n_words, clean_words, items in compute_expected_hits(
        texts, read_column_by_key(sample_dir, "benchmark", "item_id").items()
    ):
        digest = hashlib.sha256(",".join(items).encode()).hexdigest()
        assert actual[doc_id][:6] == (
            doc_id,
            n_words,
            n_words - len(clean_words),
            len(items),
            digest,
            bool(items),
        )
