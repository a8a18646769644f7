"""Exact Jaccard self-join on word shingles using a token-group matrix (Li, Yu and Koudas, 2021).

1. Identical shingle sets are deduplicated, and similar sets are grouped around a leader.
2. The matrix stores the union of each group's tokens. Large groups have one row per block of members.
3. Every set is used as a query. Its overlap with a union gives an upper bound on its similarity to any member, so it
   is compared only with the members of rows whose bound reaches the threshold.

Prefix filtering pairs a query only with blocks that share one of its rarest tokens. This misses no matches and keeps
common passages from causing an all-pairs comparison. Grouping affects performance only, never the result.

Words are split on ASCII whitespace, with A-Z lowercased. A text shorter than the shingle size yields one shingle. A
null text, or one without words, has no shingles and matches nothing. Rows with a null id are dropped; for duplicate
ids, the row with the greatest text is kept.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable
from fractions import Fraction

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import arrow_schema, texts_by_id
from tallyhouse.llm.shingles import log_frequency, build_shingle_sets
from tallyhouse.llm.token_matrix import Block
from tallyhouse.operators.components import connected_components
from tallyhouse.operators.reshape import compute_once, union_all
from tallyhouse.operators.skew import (
    fits_broadcast,
    skew_aware_join,
    with_group_aggregates,
)
from tallyhouse.sources.scratch import stage

# Each task compares one block of members with one block of queries. A minimum weight caps the sets per block.
TOKENS_PER_BLOCK = 1 << 18
_MIN_SET_WEIGHT = 128
# Number of MinHash values used to find a set's leader.
_LEADER_ATTEMPTS = 4

_LINKS_SCHEMA = "one bigint, other bigint"


class JaccardJoin:
    """Link documents whose sets of ``shingle_size``-word shingles have a Jaccard similarity of at least ``threshold``.

    ``members`` holds each document's ``n_shingles`` and ``set_id``, the smallest document id with the same set.
    """

    def __init__(self, docs: DataFrame, shingle_size: int = 5, threshold: float = 0.75):
        if shingle_size < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "a shingle needs a word, and the threshold must be above 0 and at most 1"
            )
        self._threshold = Fraction(threshold).limit_denominator(10_000)
        self._share_of_sizes = self._threshold / (1 + self._threshold)
        self.members, sets = build_shingle_sets(texts_by_id(docs), shingle_size)
        self._sets = stage(
            sets.filter(
                _meets_threshold(F.size("tokens"), self._threshold, F.col("n_shingles"))
            )
        )
        self._groups = stage(_assign_groups(stage(self._find_leaders())))

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id``, the smallest document id in the connected component.

        Sets already known to be connected are not compared, so the cost of a near-duplicate cluster is linear in its
        size. Only a set that matches few of its members, or narrowly misses them all, may be compared with every one.
        """
        groups = self._gather_loose_clusters()
        links = self._search(
            groups,
            self._meet_blocks(groups, "label"),
            Block.spanning_links,
            _LINKS_SCHEMA,
        )
        roots = _find_roots(groups, links)
        with_roots = self.members.join(
            roots.withColumnRenamed("node", "set_id"), "set_id", "left"
        )
        return with_roots.select(
            "doc_id", "n_shingles", F.coalesce("root", "set_id").alias("component_id")
        )

    def pairs(self) -> DataFrame:
        """Return all matching pairs of distinct sets: ``set_id``, a greater ``other_id`` and their ``similarity``."""
        candidates = self._meet_blocks(self._groups, "set_id")
        return self._search(
            self._groups,
            candidates,
            Block.all_links,
            "set_id bigint, other_id bigint, similarity double",
        )

    def _is_enough(self, overlap: Column, total_size: Column) -> Column:
        """Check whether two sets with this overlap and a combined size of ``total_size`` meet the threshold."""
        return _meets_threshold(overlap, self._share_of_sizes, total_size)

    def _find_leaders(self) -> DataFrame:
        """Find each set's ``leader``, the most representative set in any of its MinHash buckets, and its ``label``.

        The label is the most representative bucket leader that the set actually matches, or else its own id.
        """

        def min_hash(seed: int) -> Column:
            return F.array_min(
                F.transform("tokens", lambda token: F.xxhash64(token, F.lit(seed)))
            )

        log_freq_sum = F.aggregate(
            "tokens", F.lit(0.0), lambda acc, token: acc + log_frequency(token)
        )
        scored = compute_once(
            self._sets,
            standing=F.struct(
                (log_freq_sum / F.col("n_shingles")).alias("typical"), "set_id"
            ),
        )
        bucket_keys = F.explode(F.array(*map(min_hash, range(_LEADER_ATTEMPTS)))).alias(
            "key"
        )
        bucketed = stage(scored.select("set_id", "n_shingles", "standing", bucket_keys))
        with_leaders = bucketed.join(
            stage(bucketed.groupBy("key").agg(F.max("standing").alias("best"))), "key"
        )
        candidates = with_leaders.select(
            "set_id", "best", F.col("best.set_id").alias("other_id")
        ).filter("set_id != other_id")
        overlap = F.size(F.array_intersect("tokens", "other_tokens"))
        verified = (
            candidates.distinct()
            .join(self._sets.toDF("other_id", "other_size", "other_tokens"), "other_id")
            .join(self._sets, "set_id")
            .filter(self._is_enough(overlap, F.col("n_shingles") + F.col("other_size")))
        )
        combined = union_all(
            [
                with_leaders,
                verified.select("set_id", "n_shingles", F.col("best").alias("linked")),
            ]
        )
        return combined.groupBy("set_id", "n_shingles").agg(
            F.max("best")["set_id"].alias("leader"),
            F.coalesce(F.max("linked")["set_id"], "set_id").alias("label"),
        )

    def _gather_loose_clusters(self) -> DataFrame:
        """Regroup large clusters by transitively connecting sets that do not match their leader directly.

        Each unmatched set probes two blocks: one of unmatched sets and one of sets connected to its leader. This
        repeats while each pass halves the unmatched count, so the total cost is at most twice that of the first pass.
        """
        groups, prev_unmatched = self._groups, math.inf
        while (
            0
            < (n_unmatched := groups.agg(F.count("trial_group")).first()[0])
            <= prev_unmatched / 2
        ):
            probe_groups = F.explode(
                F.array("trial_group", _group_key(F.lit(None)))
            ).alias("group")
            candidates = groups.dropna(subset="trial_group").select(
                "set_id", "label", "n_shingles", probe_groups, "block"
            )
            roots = _find_roots(
                groups,
                self._search(groups, candidates, Block.spanning_links, _LINKS_SCHEMA),
            )
            groups = stage(_assign_groups(_relabel(groups, roots)))
            prev_unmatched = n_unmatched
        return groups

    def _meet_blocks(self, groups: DataFrame, exclusion_key: str) -> DataFrame:
        """Pair each set with blocks that may contain a match no larger than itself with a different ``exclusion_key``.

        For two sets to match, both must have enough tokens remaining from their rarest shared token onward. If fewer
        sets in a group contain a token than the group has blocks, the token maps only to those sets' blocks;
        otherwise it maps to all of the group's blocks.
        """
        size = F.col("n_shingles")
        key = F.col(exclusion_key)
        ratio = self._share_of_sizes
        min_overlap = F.ceil(
            size * self._threshold.numerator / self._threshold.denominator
        )
        prefix = F.slice("tokens", 1, (F.size("tokens") - min_overlap + 1).cast("int"))
        n_remaining = F.col("n_tokens").cast("bigint") - F.col("place")
        prefixes = (
            self._sets.select(
                "set_id", F.size("tokens").alias("n_tokens"), prefix.alias("rarest")
            )
            .join(groups, "set_id")
            .select("*", F.posexplode("rarest").alias("place", "token"))
            .withColumn(
                "largest_partner",
                F.floor(n_remaining * ratio.denominator / ratio.numerator) - size,
            )
        )
        postings = prefixes.filter(size <= F.col("largest_partner"))
        inverted_index = postings.groupBy("token", "group", "blocks").agg(
            F.min(size).alias("smallest"),
            F.max("largest_partner").alias("largest_query"),
            F.when(F.min(key) == F.max(key), F.min(key)).alias("sole_holder"),
            (F.count("*") < F.col("blocks")).alias("is_scarce"),
        )
        size_filter = size.between(F.col("smallest"), F.col("largest_query")) & F.expr(
            "smallest <= largest_partner"
        )
        candidates = prefixes.drop("group", "blocks").join(
            stage(inverted_index), "token"
        )
        filtered = candidates.filter(
            size_filter & ~key.eqNullSafe(F.col("sole_holder"))
        )
        rare_token = F.when(F.col("is_scarce"), F.col("token")).alias("token")
        probes = stage(
            filtered.select(
                "set_id", "label", size, "group", "blocks", rare_token
            ).distinct()
        )

        token_blocks = (
            postings.filter("blocks > 1").select("token", "group", "block").distinct()
        )
        replicated = probes.filter(F.col("token").isNull()).withColumn(
            "block", _explode_buckets("blocks")
        )
        return (
            probes.join(token_blocks, ["token", "group"])
            .unionByName(replicated)
            .drop("token", "blocks")
            .distinct()
        )

    def _with_tokens(self, rows: DataFrame) -> DataFrame:
        """Join each row to its set's tokens. Broadcasts ``rows`` when small enough, to avoid shuffling all sets."""
        rows = stage(rows)
        return self._sets.drop("n_shingles").join(
            F.broadcast(rows) if fits_broadcast(rows) else rows, "set_id"
        )

    def _matrix(self, groups: DataFrame, requested_blocks: DataFrame) -> DataFrame:
        """Build one row per requested block with its ``members`` and the ``union`` of their tokens."""
        block_sets = self._with_tokens(
            groups.join(requested_blocks, ["group", "block"])
        )
        members = F.collect_list(
            F.struct("set_id", "label", "n_shingles", "tokens")
        ).alias("members")
        rows = block_sets.groupBy(requested_blocks.columns).agg(members)
        return rows.withColumn(
            "union", F.sort_array(F.array_distinct(F.flatten("members.tokens")))
        )

    def _search(
        self,
        groups: DataFrame,
        candidates: DataFrame,
        find_links: Callable[[Block, pa.Table], Iterable],
        schema: str,
    ) -> DataFrame:
        """Run ``find_links`` on each block for every batch of queries that ``candidates`` assigns to it."""
        candidates = stage(candidates)
        result_schema = arrow_schema(schema)
        requested_blocks = stage(
            candidates.groupBy("group", "block").agg(
                F.ceil(_total_weight() / TOKENS_PER_BLOCK).alias("batches")
            )
        )
        queries = self._with_tokens(
            candidates.join(requested_blocks, ["group", "block"])
        )
        queries = queries.withColumn("batch", _hash_bucket("batches", "batch"))
        blocks = self._matrix(groups, requested_blocks).withColumn(
            "batch", _explode_buckets("batches")
        )
        ratio = self._share_of_sizes

        def search_block(block: pa.Table, batch: pa.Table) -> pa.Table:
            rows = (
                list(find_links(Block(block, ratio), batch))
                if len(block) and len(batch)
                else []
            )
            return (
                pa.table(list(zip(*rows)), schema=result_schema)
                if rows
                else result_schema.empty_table()
            )

        sides = _group_by_cell(blocks, "union", "members"), _group_by_cell(
            queries, "set_id", "label", "n_shingles", "tokens"
        )
        return sides[0].cogroup(sides[1]).applyInArrow(search_block, schema)


def _group_by_cell(rows: DataFrame, *columns: str) -> GroupedData:
    """Group by (group, block, batch). Columns are re-aliased so Spark can distinguish the two sides of the cogroup."""
    keys = ["group", "block", "batch"]
    return rows.select(*keys, *columns).toDF(*keys, *columns).groupBy(keys)


def _assign_groups(labeled_sets: DataFrame) -> DataFrame:
    """Assign each set a ``group`` and a ``block``, and record the group's block count in ``blocks``.

    Sets connected to their leader form one group of any size. The leader's other sets are less similar, so each
    block of them is a separate group. If there are several such groups, each set is assigned one as ``trial_group``.
    """
    is_close = F.col("is_close")
    part = _hash_bucket("parts", "part")
    flagged = labeled_sets.withColumn("is_close", F.col("label") == F.col("leader"))
    weighted = with_group_aggregates(
        flagged, ["leader", "is_close"], {"weight": _total_weight()}
    )
    return weighted.withColumn(
        "parts", F.ceil(F.col("weight") / TOKENS_PER_BLOCK)
    ).select(
        *labeled_sets.columns,
        _group_key(F.when(~is_close, part)).alias("group"),
        F.when(is_close, part).otherwise(0).alias("block"),
        F.when(is_close, F.col("parts")).otherwise(1).alias("blocks"),
        F.when(
            ~is_close & (F.col("parts") > 1), _group_key(_hash_bucket("parts", "trial"))
        ).alias("trial_group"),
    )


def _group_key(part: Column) -> Column:
    """Return the group key for one part of a leader's unmatched sets, or for its connected sets if ``part`` is null."""
    return F.xxhash64("leader", part)


def _find_roots(groups: DataFrame, links: DataFrame) -> DataFrame:
    return connected_components(
        links.union(groups.select("set_id", "label")), "one", "other"
    )


def _relabel(groups: DataFrame, roots: DataFrame) -> DataFrame:
    """Label each set with its component's root.

    The root also becomes the set's leader if the component contains the current leader or exceeds one block.
    """
    with_leader_roots = skew_aware_join(
        groups, roots.toDF("leader", "leader_root"), ["leader"], "left"
    )
    labeled_sets = with_leader_roots.join(
        roots.toDF("set_id", "root"), "set_id", "left"
    ).select(
        "set_id",
        "n_shingles",
        "leader",
        "leader_root",
        F.coalesce("root", "set_id").alias("label"),
    )
    weighted = with_group_aggregates(
        stage(labeled_sets), ["label"], {"weight": _total_weight()}
    )
    label = F.col("label")
    promote_root = (label == F.coalesce("leader_root", "leader")) | (
        F.col("weight") > TOKENS_PER_BLOCK
    )
    leader = F.when(promote_root, label).otherwise(F.col("leader"))
    return stage(weighted.select("set_id", "n_shingles", leader.alias("leader"), label))


def _total_weight() -> Column:
    return F.sum(F.greatest("n_shingles", F.lit(_MIN_SET_WEIGHT)))


def _hash_bucket(count_col: str, salt: str) -> Column:
    return F.pmod(F.xxhash64("set_id", F.lit(salt)), F.col(count_col))


def _explode_buckets(count_col: str) -> Column:
    return F.explode(F.sequence(F.lit(0), F.col(count_col) - 1))


def _meets_threshold(part: Column, threshold: Fraction, whole: Column) -> Column:
    return part.cast("bigint") * threshold.denominator >= whole * threshold.numerator
