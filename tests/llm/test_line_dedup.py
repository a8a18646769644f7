import random
import re
from collections import Counter
from os.path import commonprefix

import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.line_dedup import RunThresholds, deduplicate_lines
from tallyhouse.llm.suffix_array import suffix_array
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    with_edge_cases,
    read_column_by_key,
)
from tests.support import create_df, get_physical_plan, rows


def split_lines(text):
    return re.split(r"\n(?=[ \t\r\f\v]*\S)", text, flags=re.ASCII)


def get_line_keys(text):
    return [line.strip(" \t\n\r\f\v") for line in split_lines(text)]


def compute_expected_dedup(texts, thresholds=RunThresholds()):
    """Deduplicate by brute force, comparing every run of lines with all runs that start earlier."""
    seen_runs, deduplicated = set(), {}
    doc_frequencies = Counter(
        key for text in set(texts.values()) for key in set(get_line_keys(text or ""))
    )
    for doc_id, text in sorted(texts.items()):
        keys, removed_lines = get_line_keys(text or ""), set()
        for start in range(0 if keys[0] else 1, len(keys)):
            for end in range(start + 1, len(keys) + 1):
                run = tuple(keys[start:end])
                is_large = (
                    len(run) >= thresholds.min_lines
                    or sum(map(len, run)) >= thresholds.min_chars
                )
                if run in seen_runs and (
                    is_large
                    or any(doc_frequencies[key] >= thresholds.min_texts for key in run)
                ):
                    removed_lines.update(range(start, end))
                seen_runs.add(run)
        deduplicated[doc_id] = text and "\n".join(
            line for n, line in enumerate(split_lines(text)) if n not in removed_lines
        )
    return deduplicated


def assert_expected_dedup(result_df, texts, thresholds=RunThresholds()):
    actual = collect_by_id(result_df)
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == compute_expected_dedup(texts, thresholds)
    for doc_id, row in actual.items():
        for run in row.runs:
            duplicate_keys = get_line_keys(texts[doc_id])
            source_keys = get_line_keys(texts[run.source_doc_id])
            assert (run.source_doc_id, run.source_line) < (doc_id, run.first_line)
            assert (
                len(
                    commonprefix(
                        [
                            duplicate_keys[run.first_line :],
                            source_keys[run.source_line :],
                        ]
                    )
                )
                == run.n_lines
            )
        assert row.n_removed == len(
            {
                run.first_line + offset
                for run in row.runs
                for offset in range(run.n_lines)
            }
        )


def test_suffix_array_ranks_and_lcp_match_naive_sort(spark, as_if_large):
    rng = random.Random(1)
    base = rng.choices([1, 2], k=30)
    sequences = [
        (0, 0, base),
        (0, 40, base),
        (1, 5, base[3:] + [3]),
        (2, 0, [1] * 21),
        (3, 0, [1, 2] * 9),
        (4, 0, [2]),
    ]
    suffixes = sorted(
        (symbols[offset:], doc_id, start + offset)
        for doc_id, start, symbols in sequences
        for offset in range(len(symbols))
    )
    expected = [
        (
            rank,
            doc_id,
            pos,
            len(commonprefix([suffix, suffixes[rank - 1][0]])) if rank else 0,
        )
        for rank, (suffix, doc_id, pos) in enumerate(suffixes)
    ]
    result_df = suffix_array(
        create_df(spark, "doc_id bigint, start int, symbols array<int>", sequences),
        head_length=3,
    )
    assert rows(result_df.select("rank", "doc_id", "pos", "lcp")) == expected


def test_removes_duplicates_and_keeps_first_occurrence(spark):
    long_line = "word " * 51
    texts = [
        "a\nb\nc\nfirst",
        "second\n a \n\nb\r\nc\nthird",
        "b\nlone",
        f"x\n{long_line}",
        f"{long_line}\ny",
        "b\nc",
    ]
    result_df = deduplicate_lines(make_documents_df(spark, texts))
    actual = collect_by_id(result_df)
    assert [actual[doc_id].text for doc_id in range(6)] == [
        texts[0],
        "second\nthird",
        texts[2],
        texts[3],
        "y",
        "",
    ]
    assert (actual[1].n_lines, actual[1].n_removed, actual[1].runs) == (
        5,
        3,
        [(1, 3, 0, 0)],
    )
    assert not re.search("Python|Pandas|InArrow", get_physical_plan(result_df))


def test_removes_frequent_short_boilerplate_and_keeps_rare_repeats(spark):
    pages = [f"Home\nbody {n}\nContact us" for n in range(5)]
    rare_repeats = [*["Yes.\ncopied"] * 6, *[f"answer {n}\nYes." for n in range(3)]]
    actual = collect_by_id(
        deduplicate_lines(make_documents_df(spark, [*pages, *rare_repeats]))
    )
    assert [actual[n].text for n in range(5)] == [
        pages[0],
        "body 1",
        "body 2",
        "body 3",
        "body 4",
    ]
    assert (actual[4].n_removed, actual[4].runs) == (2, [(0, 1, 0, 0), (2, 1, 0, 2)])
    assert [actual[n].text for n in range(5, 14)] == [
        rare_repeats[0],
        *[""] * 5,
        *rare_repeats[6:],
    ]


# With 40 texts, min_texts=41 is unreachable, so only the run size thresholds apply.
@pytest.mark.parametrize(
    "size",
    [RunThresholds(3, 8, 41), RunThresholds(6, 1000, 41), RunThresholds(6, 1000, 32)],
    ids=str,
)
def test_random_runs_match_brute_force(spark, size):
    rng = random.Random(2)
    line_pool = ["a", "b", " b", "", "cccc", "dddddddd"]
    texts = {
        7 * n % 41 - 20: "\n".join(rng.choices(line_pool, k=rng.randrange(25)))
        for n in range(40)
    }
    assert_expected_dedup(
        deduplicate_lines(make_documents_df(spark, texts), size), texts, size
    )


def test_handles_edge_case_texts_duplicate_rows_and_frequent_passage(
    spark, as_if_large
):
    skewed_texts = [f"top\nmenu\nend {n % 9}\nown {n}" for n in range(40)]
    texts = [*EDGE_CASE_TEXTS, "w" * 5000, "\n\nsame\nsame\nsame\n", *skewed_texts]
    assert_expected_dedup(
        deduplicate_lines(with_edge_cases(make_documents_df(spark, texts))),
        dict(enumerate(texts)),
    )


def test_deduplicates_long_document(spark):
    text = "\n".join(f"line {n}" for n in range(30_000))
    actual = collect_by_id(
        deduplicate_lines(make_documents_df(spark, [text, f"new\n{text}"]))
    )
    assert (actual[0].text, actual[1].text, actual[1].runs) == (
        text,
        "new",
        [(1, 30_000, 0, 0)],
    )


def test_no_documents(spark):
    assert deduplicate_lines(make_documents_df(spark, [])).collect() == []


def test_line_dedup_query_on_sample_data(spark, sample_dir):
    actual = collect_by_id(queries.line_dedup(spark, sample_dir))
    assert {
        doc_id: row.text for doc_id, row in actual.items()
    } == compute_expected_dedup(read_column_by_key(sample_dir, "documents"))
