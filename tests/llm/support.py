"""Shared documents and helpers for the corpus operator tests. All texts are synthetic."""

import random
import re
import string
import zlib

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support import create_df

LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

# Column names that the operators use internally, plus one that needs quoting.
CONFLICTING_COLUMNS = [
    *"row document lines runs removed n_lines n_tokens n_words n_hit found starts spans items rejected".split(),
    *"score features held_out rank pos start end set_id tokens component_id cluster ids host rule value a.b".split(),
]

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n",
    "one",
    "É  Ünï\u00a0code \U0001f600\x00 x\x85y\r\n",
    "w" * 5000,
    "one",
]


def make_documents_df(spark, texts):
    """Create a documents DataFrame, using each text's dict key or zero-based index as its ``doc_id``."""
    return create_df(
        spark,
        "doc_id bigint, text string",
        texts.items() if isinstance(texts, dict) else enumerate(texts),
    )


def with_conflicting_columns(df):
    return df.select(
        "*",
        *[
            F.lit(name).alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ],
    )


def with_edge_cases(df, key="doc_id", content="text"):
    """Add a duplicate, a null-key copy and a null-content copy of every row, plus columns with conflicting names."""
    null_dfs = [
        df.withColumn(name, F.lit(None).cast(df.schema[name].dataType))
        for name in (key, content)
    ]
    return with_conflicting_columns(
        df.union(null_dfs[0]).union(df).union(null_dfs[1]).coalesce(3)
    )


def collect_by_id(df, key="doc_id"):
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def read_column_by_key(data_dir, table, key="doc_id", value="text"):
    columns = pq.read_table(
        f"{data_dir}/{table}.parquet", columns=[key, value]
    ).to_pydict()
    return dict(zip(columns[key], columns[value]))


def tokenize_words(text, pattern=r"[^\x20\x09-\x0D]+"):
    return re.findall(pattern, (text or "").translate(LOWER_CASE))


def get_fold(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 5


def generate_text(seed, num_words, vocabulary=5000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))
