"""Entity resolution for users and companies stored under multiple ids or spellings.

Group members are linked to the group's smallest member rather than pairwise, so the edge count stays linear in
the row count even when a third of all users share the same phone number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import digits_only, fold_case
from tallyhouse.operators.components import connected_components_by_group
from tallyhouse.operators.reshape import union_all
from tallyhouse.operators.skew import HotKeys, with_group_aggregates
from tallyhouse.plans.users.companies import with_clean_name
from tallyhouse.sources.scratch import stage

# Pattern generation is quadratic in text length, so longer texts are first split repeatedly into NUM_BLOCKS blocks.
MAX_SEGMENT_LENGTH = 64
NUM_BLOCKS = 16


def cluster_users_by_contact(users: DataFrame) -> DataFrame:
    """Cluster users that are transitively connected by shared emails or phone numbers.

    Emails are trimmed and compared ignoring ASCII case, phones by digits only. ``cluster_id`` is the smallest id.
    """
    email = F.when(F.col("email").contains("@"), fold_case(F.trim("email")))
    phone = F.nullif(digits_only("telefone"), F.lit(""))
    contacts = stage(
        users.select("id", F.explode(F.array(email, phone)).alias("contact")).dropna()
    )
    members = _with_cluster_id(
        users.select("id"), connected_components_by_group(contacts, "id")
    )
    return with_group_aggregates(
        members, ["cluster_id"], {"cluster_size": F.count("*")}
    )


def cluster_company_names(companies: DataFrame) -> DataFrame:
    """Cluster company names transitively at edit distance 1 and map each to its cluster's most frequent name.

    An edit inserts, deletes or substitutes one character.
    """
    spellings = companies.groupBy("nome_empresa").agg(
        F.count("*").alias("rows"), F.min("id").alias("id")
    )
    by_clean_name = with_clean_name(spellings).groupBy("clean_name")
    names = stage(
        by_clean_name.agg(F.sum("rows").alias("company_rows"), F.min("id").alias("id"))
    )
    # No hot keys: names sharing a pattern differ by one character, so the alphabet size bounds each group.
    components = connected_components_by_group(
        _generate_typo_patterns(_split_into_segments(names)),
        "id",
        HotKeys(["context", "hole", "rest"]),
    )
    aggregates = {
        "preferred": F.min(F.struct(-F.col("company_rows"), "clean_name")),
        "cluster_size": F.count("*"),
    }
    clustered = with_group_aggregates(
        _with_cluster_id(names, components), ["cluster_id"], aggregates
    )
    return clustered.select(
        "clean_name",
        "company_rows",
        F.col("preferred.clean_name").alias("canonical_name"),
        "cluster_size",
    )


def _split_into_segments(names: DataFrame) -> DataFrame:
    """Split names into short segments, each with a hash of the surrounding text as its ``context``.

    Two names are one edit apart if and only if they have segments that share a context and are one edit apart.
    """
    texts = names.select(
        "id", F.lit("").alias("context"), F.col("clean_name").alias("text")
    )
    segments = []
    while True:
        segments.append(texts.filter(F.length("text") <= MAX_SEGMENT_LENGTH))
        long_texts = texts.filter(F.length("text") >= MAX_SEGMENT_LENGTH)
        if long_texts.isEmpty():
            return union_all(segments)
        blocks = with_group_aggregates(
            stage(_split_into_blocks(long_texts)), ["context"], {"names": F.count("*")}
        )
        texts = stage(blocks.filter("names > 1").drop("names"))


def _split_into_blocks(texts: DataFrame) -> DataFrame:
    """Split each text into blocks twice: to match texts of equal length, and texts one character shorter."""
    text = F.col("text")
    base_length = F.col("base")
    block_index = F.col("block")
    splits = texts.withColumn(
        "base",
        F.explode(F.array(F.length(text), F.length(text) - 1).cast("array<bigint>")),
    )
    splits = splits.withColumn("block", F.explode(F.lit(list(range(NUM_BLOCKS)))))
    prefix_length = (block_index * base_length / NUM_BLOCKS).cast("int")
    suffix_length = (
        base_length - F.floor((block_index + 1) * base_length / NUM_BLOCKS)
    ).cast("int")
    context = F.sha2(
        F.concat_ws(
            ":",
            "context",
            base_length,
            block_index,
            F.left(text, prefix_length),
            F.right(text, suffix_length),
        ),
        256,
    )
    block_text = text.substr(
        prefix_length + 1, F.length(text) - prefix_length - suffix_length
    )
    return splits.select("id", context.alias("context"), block_text.alias("text"))


def _generate_typo_patterns(texts: DataFrame) -> DataFrame:
    """Generate patterns for each text, with a wildcard replacing each character or inserted at each position.

    A pattern is the wildcard position (``hole``) and the remaining text (``rest``). Two distinct texts share a
    pattern if and only if they are one edit apart, so candidates need no verification and no match is missed.
    """
    text, wildcard_pos = F.col("text"), F.col("hole")
    positions = texts.withColumn(
        "hole", F.explode(F.sequence(F.lit(1), F.length(text) + 1))
    )
    without_character = F.when(
        wildcard_pos <= F.length(text), F.overlay(text, F.lit(""), wildcard_pos, 1)
    )
    return positions.select(
        "id",
        "context",
        "hole",
        F.explode(F.array(text, without_character)).alias("rest"),
    ).dropna()


def _with_cluster_id(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Add ``cluster_id``, the smallest ``id`` in each node's connected component."""
    return stage(
        nodes.join(components, "id", "left").select(
            *nodes.columns, F.coalesce("root", "id").alias("cluster_id")
        )
    )
