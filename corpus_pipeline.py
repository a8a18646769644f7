"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the input table directory. All but the last preserve the
input columns, including extra ones, and keep ``n_chars`` in sync with the text. Every stage drops rows with a null id,
deduplicates by id, and returns an empty result for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    unnest_document_columns,
    deduplicate_by_id,
    nest_document_columns,
)
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.quality import document_features
from tallyhouse.llm.queries import (
    pack_for_training,
    production_quality_model,
    read_table,
)
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import create_scratch_folder, scratch_scope, stage


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality classifier trained on ``labels``.

    Null text is scored as empty. If either label class is missing, all documents are kept.
    """
    return production_quality_model(document_features(docs), sf_dir).keep(
        deduplicate_by_id(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and drop documents left blank as a result.

    Documents whose text was already null or blank are kept.
    """
    deduped_df = deduplicate_lines(docs)
    return _restore_edited_documents(
        deduped_df.filter((F.col("n_removed") == 0) | F.col("text").rlike(r"\S"))
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster. Documents with no words are always kept."""
    duplicate_ids = (
        JaccardJoin(docs).components().filter("doc_id != component_id").select("doc_id")
    )
    return unnest_document_columns(
        skew_aware_join(
            nest_document_columns(docs), stage(duplicate_ids), ["doc_id"], "left_anti"
        )
    )


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove ``benchmark`` passages and drop mostly contaminated documents. Documents with no words are kept."""
    return _restore_edited_documents(
        decontaminate(docs, read_table(spark, sf_dir, "benchmark")).filter(
            ~F.col("rejected")
        )
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into sequences, returning one row per document chunk with its position in a sequence.

    Null or empty text produces only the end token.
    """
    return pack_for_training(docs)


def _restore_edited_documents(nested_df: DataFrame) -> DataFrame:
    docs = unnest_document_columns(nested_df)
    return (
        docs.withColumn("n_chars", F.length("text").cast("bigint"))
        if "n_chars" in docs.columns
        else docs
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", remove_benchmark_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result to shared storage for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = create_scratch_folder(spark)
    for name, stage_fn in STAGES:
        with scratch_scope():
            stage_fn(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
