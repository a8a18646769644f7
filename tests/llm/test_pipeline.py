import pytest

import corpus_pipeline
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    with_edge_cases,
    generate_text,
)
from tests.support import create_df

DOCUMENTS_SCHEMA = (
    "text string, doc_id bigint, lang string, source string, n_chars bigint"
)
PASSAGE = generate_text(1, 60)
ITEM = generate_text(2, 30)
CLEAN_TEXTS = {doc_id: generate_text(doc_id, 40 + doc_id) for doc_id in range(10, 50)}
# Synthetic texts, deliberately corrupted for the test.
LOW_QUALITY_TEXTS = {
    doc_id: generate_text(doc_id, doc_id).replace(" ", "### ")
    for doc_id in range(50, 70)
}
INJECTED_TEXTS = {
    100: f"{generate_text(100, 70)}\n{PASSAGE}",
    101: f"{PASSAGE}\n{generate_text(101, 70)}",
    102: CLEAN_TEXTS[10],
    103: f"{CLEAN_TEXTS[40]} w1",
    104: f"{generate_text(104, 70)} {ITEM}",
    105: f"w1 {ITEM}",
}


def make_corpus_df(spark, texts):
    return create_df(
        spark,
        DOCUMENTS_SCHEMA,
        [
            (text, doc_id, None, f"s{doc_id % 4}", len(text or ""))
            for doc_id, text in texts.items()
        ],
    )


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    tables = {
        "documents": make_corpus_df(
            spark, CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
        ),
        "labels": create_df(
            spark,
            "doc_id bigint, quality int",
            [(doc_id, int(doc_id in CLEAN_TEXTS)) for doc_id in range(10, 70, 2)],
        ),
        "benchmark": create_df(spark, "item_id bigint, text string", [(1, ITEM)]),
    }
    for name, df in tables.items():
        df.write.parquet(str(corpus_dir / f"{name}.parquet"))
    return str(corpus_dir)


def test_each_stage_drops_or_edits_only_expected_documents(spark, data_dir):
    texts = CLEAN_TEXTS | LOW_QUALITY_TEXTS | INJECTED_TEXTS
    expected_changes = [
        (LOW_QUALITY_TEXTS, {}),
        ([102], {101: generate_text(101, 70)}),
        ([103], {}),
        ([105], {104: generate_text(104, 70) + " "}),
    ]
    for (_, run_stage), (dropped_ids, edited_texts) in zip(
        corpus_pipeline.STAGES, expected_changes
    ):
        actual = collect_by_id(run_stage(spark, make_corpus_df(spark, texts), data_dir))
        texts = {
            doc_id: text
            for doc_id, text in (texts | edited_texts).items()
            if doc_id not in dropped_ids
        }
        assert actual == collect_by_id(make_corpus_df(spark, texts))


def test_full_pipeline_packs_retained_documents(spark, data_dir):
    assert collect_by_id(corpus_pipeline.run(spark, data_dir)).keys() == {
        *CLEAN_TEXTS,
        100,
        101,
        104,
    }


@pytest.mark.parametrize("name, function", corpus_pipeline.STAGES)
def test_each_stage_handles_edge_cases_and_empty_input(spark, data_dir, name, function):
    docs_df = with_edge_cases(
        make_corpus_df(
            spark, dict(enumerate([*EDGE_CASE_TEXTS, generate_text(3, 50_000)], 200))
        )
    )
    result_df = function(spark, docs_df, data_dir)
    if name == "best_fit_packing":
        result_df = result_df.filter("token_start = 0")
    else:
        assert result_df.dtypes == docs_df.dtypes
    assert collect_by_id(result_df).keys() == set(range(200, 208)) - (
        {206} if name == "jaccard_join" else set()
    )
    assert function(spark, make_corpus_df(spark, {}), data_dir).collect() == []
