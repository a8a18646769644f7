"""Queries that run each corpus operator with its production settings on a full table from an input directory."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import fingerprint, deduplicate_by_id
from tallyhouse.llm.decontamination import decontaminate
from tallyhouse.llm.jaccard_join import JaccardJoin
from tallyhouse.llm.line_dedup import deduplicate_lines
from tallyhouse.llm.lm_scoring import score_documents
from tallyhouse.llm.packing import pack_documents
from tallyhouse.llm.quality import (
    PASS_SCORE,
    QualityModel,
    document_features,
    learn_from_labels,
)
from tallyhouse.llm.secret_scan import KNOWN_PATTERNS, find_secrets
from tallyhouse.llm.token_files import TokenFiles
from tallyhouse.llm.tokenizer import TextEncoder
from tallyhouse.llm.top_k import quantize, search_top_k
from tallyhouse.llm.url_filter import ALLOW, BLOCK, filter_urls, create_rule_table
from tallyhouse.sources.scratch import create_scratch_folder, stage

TOKENIZER_FILE, END_ID = "word_bpe_49k.json", 2

# Documents are hashed into five folds by id. Each model holds out one fold from training.
FOLDS, QUALITY_FOLD, LANGUAGE_MODEL_FOLD = 5, 0, 1

QUERY_EVERY, NEIGHBOURS = 50, 5

# URL filter rules for the crawl, as (action, host, path).
URL_RULES = [
    (BLOCK, "net", "/"),
    (ALLOW, "example.net", "/en/"),
    (BLOCK, "example.com", "/de/"),
    (ALLOW, "org", "/fr/"),
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table from the input directory without enforcing a schema."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def production_encoder(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> TextEncoder:
    """Load the training tokenizer from ``tokenizer_dir``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    return TextEncoder(
        spark,
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE),
        END_ID,
    )


def production_quality_model(features: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality model on the labels outside the held-out fold."""
    labels = read_table(features.sparkSession, data_dir, "labels")
    return learn_from_labels(features, labels.filter(~_in_fold(QUALITY_FOLD)))


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack documents by token count. Documents with identical text form a duplicate cluster."""
    n_tokens = production_encoder(docs.sparkSession).count("text")
    cluster = F.hex(fingerprint("text"))
    return pack_documents(
        docs.select(
            "doc_id", n_tokens.alias("n_tokens"), "source", cluster.alias("cluster")
        )
    )


def _in_fold(fold: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % FOLDS == fold


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate runs of lines, keeping the first occurrence, and report each document's removed runs as JSON."""
    cleaned = deduplicate_lines(read_table(spark, data_dir, "documents"))
    return cleaned.select(
        "doc_id", "n_lines", "n_removed", F.to_json("runs").alias("runs"), "text"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a language model trained on four of the five folds."""
    return score_documents(
        read_table(spark, data_dir, "documents"), _in_fold(LANGUAGE_MODEL_FOLD)
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files, then read back each document's location, length and checksum."""
    files = TokenFiles(spark, create_scratch_folder(spark))
    files.write(read_table(spark, data_dir, "documents"), production_encoder(spark))
    return files.checksums()


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest id in its connected component of near duplicates."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and whether it meets the threshold."""
    features = document_features(read_table(spark, data_dir, "documents"))
    score = production_quality_model(features, data_dir).score("features")
    scored = features.select(
        "doc_id", _in_fold(QUALITY_FOLD).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= PASS_SCORE).cast("int"))


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's secrets: match counts per known pattern, a digest of those matches, and all spans."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
            ),
            ",",
        )

    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *[
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in KNOWN_PATTERNS
        ],
        F.sha2(serialize_spans(filter_spans(*KNOWN_PATTERNS)), 256).alias(
            "base_sha256"
        ),
        serialize_spans(F.col("spans")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document piece a position in a training sequence. Near duplicates never share a sequence."""
    docs = deduplicate_by_id(
        read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    )
    # Blank texts never match in the similarity join, so cluster their duplicates by text fingerprint.
    blank_key = F.when(~F.col("text").rlike(r"\S"), F.hex(fingerprint("text"))).alias(
        "blank"
    )
    sizes = stage(
        docs.select(
            "doc_id",
            production_encoder(spark).count("text").alias("n_tokens"),
            "source",
            blank_key,
        )
    )
    cluster = F.coalesce("blank", F.col("component_id").cast("string"))
    return pack_documents(
        sizes.join(JaccardJoin(docs).components(), "doc_id", "left").withColumn(
            "cluster", cluster
        )
    )


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top five neighbors by inner product for every fiftieth embedding, excluding self-matches."""
    vectors = quantize(read_table(spark, data_dir, "embeddings"))
    return search_top_k(
        vectors.filter(F.col("vec_id") % QUERY_EVERY == 0), vectors, NEIGHBOURS
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's benchmark contamination metrics and its decontaminated text."""
    return decontaminate(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    ).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest_match",
        "rejected",
        F.col("text").alias("clean_text"),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each page as allowed or blocked, based on the rule matching its URL or one of its aliases."""
    return filter_urls(
        read_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    )
