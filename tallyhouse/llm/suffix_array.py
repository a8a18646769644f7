"""A suffix array with longest common prefix (LCP) lengths over many sequences, built with DataFrame operations.

Suffixes are sorted by prefix doubling (Manber and Myers, 1993), refining only the groups that are still tied
(Larsson and Sadakane, 2007). Only irreducible LCP values are computed directly (Kärkkäinen, Manzini and
Puglisi, 2009), which keeps the work within O(n log n) even for one symbol repeated a million times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import (
    SlicedWindow,
    lead_struct,
    lag_struct,
    row_number,
    running_max,
)
from tallyhouse.operators.reshape import union_all
from tallyhouse.sources.scratch import stage


def suffix_array(sequences: DataFrame, head_length: int) -> DataFrame:
    """Sort all suffixes of ``sequences``, given as non-overlapping rows of ``doc_id``, ``start`` and ``symbols``.

    Returns one row per suffix with ``doc_id``, ``pos``, ``rank`` (zero-based), ``head`` (its first ``head_length``
    symbols), ``neighbour`` (the location of the previous suffix in rank order) and ``lcp`` (the length of their
    longest common prefix). Ties between equal suffixes are broken by ``doc_id`` and ``pos``.
    """
    suffixes = _sort_by_doubling(
        stage(_explode_suffixes(sequences, head_length)), head_length
    )
    return _with_lcp(suffixes, head_length)


def _sequence_window() -> WindowSpec:
    return Window.partitionBy("doc_id", "end")


def _explode_suffixes(sequences: DataFrame, head_length: int) -> DataFrame:
    symbols, start = F.col("symbols"), F.col("start")

    def build_suffix(_: Column, index: Column) -> Column:
        head = F.array_compact(
            F.array(*[F.get(symbols, index + offset) for offset in range(head_length)])
        )
        return F.struct(
            (start + index).alias("pos"),
            head.alias("head"),
            F.get(symbols, index - 1).alias("preceding"),
        )

    exploded = sequences.select(
        "doc_id",
        (start + F.size(symbols)).alias("end"),
        F.inline(F.transform(symbols, build_suffix)),
    )
    return exploded.withColumns({"rank": F.lit(0).cast("bigint"), "agreed": F.lit(0)})


def _sort_by_doubling(suffixes: DataFrame, head_length: int) -> DataFrame:
    """Rank suffixes by ``head``, then double the prefix length each iteration. Sequences without ties exit early."""
    columns = suffixes.columns
    finished = []
    depth = head_length
    ranked = _refine_ranks(suffixes, "head", F.size("head") < head_length, 0)
    while True:
        lookahead = {
            "rank_ahead": F.lead("rank", depth).over(_sequence_window().orderBy("pos"))
        }
        ranked = stage(
            ranked.withColumns(
                {**lookahead, "has_ties": F.max("tied").over(_sequence_window())}
            )
        )
        finished.append(ranked.filter(~F.col("has_ties")).select(columns))
        tied = ranked.filter("tied")
        if not tied.count():
            return union_all(finished)
        refined = _refine_ranks(tied, "rank_ahead", F.col("rank_ahead").isNull(), depth)
        ranked = refined.unionByName(ranked.filter(F.col("has_ties") & ~F.col("tied")))
        depth *= 2


def _refine_ranks(
    suffixes: DataFrame, key: str, has_ended: Column, depth: int
) -> DataFrame:
    """Break ties by ``key`` among suffixes with the same rank, and hence the same first ``depth`` symbols.

    Large groups are split into slices. A rank is the number of suffixes known to be smaller, and ``agreed`` is the
    depth at which it last changed.
    """
    window = SlicedWindow(suffixes, ["rank"], [key, "doc_id", "pos"])
    numbered = window.scan(
        window.slice(suffixes),
        place=row_number(),
        before=lag_struct(key),
        after=lead_struct(key),
    )
    ties_previous, ties_next = (
        F.struct(key).eqNullSafe(F.col(side)) & ~has_ended
        for side in ("before", "after")
    )
    grouped = window.scan(
        numbered, smaller=running_max(F.when(~ties_previous, F.col("place") - 1))
    )
    updates = {
        "rank": F.col("rank") + F.col("smaller"),
        "agreed": F.when(F.col("smaller") > 0, depth).otherwise(F.col("agreed")),
        "tied": ties_previous | ties_next,
    }
    return grouped.withColumns(updates).select(*suffixes.drop("tied").columns, "tied")


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the common prefix length of two arrays, or 0 if either is null."""
    matches = F.array_append(
        F.zip_with(left, right, lambda x, y: x.eqNullSafe(y)), False
    )
    return F.coalesce(F.array_position(matches, False) - 1, F.lit(0)).cast("int")


def _with_lcp(suffixes: DataFrame, head_length: int) -> DataFrame:
    """Add each suffix's ``neighbour`` and ``lcp``.

    A pair preceded by the same symbol is reducible: its LCP is one less than that of the pair starting one position
    earlier, so it needs no comparison.
    """
    suffix_struct = F.struct("doc_id", "pos", "end", "head", "preceding")
    pairs = suffixes.join(
        suffixes.select(
            (F.col("rank") + 1).alias("rank"), suffix_struct.alias("other")
        ),
        "rank",
        "left",
    )
    reducible = F.coalesce(F.col("preceding") == F.col("other.preceding"), F.lit(False))
    long_lcps = _compare_beyond_heads(
        pairs.filter((F.col("agreed") > 0) & ~reducible), suffixes, head_length
    )
    direct_lcp = F.when(
        F.col("agreed") == 0, _common_prefix_length(F.col("head"), F.col("other.head"))
    ).otherwise(F.col("lcp"))
    match_end = F.max(F.col("pos") + direct_lcp).over(_sequence_window().orderBy("pos"))
    neighbour = F.struct("other.doc_id", "other.pos")
    return pairs.join(long_lcps, "rank", "left").select(
        "doc_id",
        "pos",
        "rank",
        "head",
        neighbour.alias("neighbour"),
        (match_end - F.col("pos")).alias("lcp"),
    )


def _compare_beyond_heads(
    pairs: DataFrame, suffixes: DataFrame, head_length: int
) -> DataFrame:
    """Compute the LCP of adjacent suffixes whose heads are equal.

    A pair whose tie was broken at depth ``agreed`` differs before twice that depth, so only that range is compared,
    ``head_length`` symbols at a time.
    """
    steps = F.sequence(F.col("agreed"), 2 * F.col("agreed") - 1, F.lit(head_length))
    sides = F.array(
        F.struct("doc_id", "end", "pos"),
        F.struct("other.doc_id", "other.end", "other.pos"),
    )
    lookups = pairs.withColumn("step", F.explode(steps)).select(
        "rank", "step", F.inline(sides)
    )
    heads = lookups.withColumn("pos", F.col("pos") + F.col("step")).join(
        suffixes.select("doc_id", "end", "pos", "head"),
        ["doc_id", "end", "pos"],
        "left",
    )
    head_pairs = (
        heads.repartition("rank")
        .groupBy("rank", "step")
        .agg(F.collect_list("head").alias("heads"))
    )
    head_lcp = _common_prefix_length(F.get("heads", 0), F.get("heads", 1))
    return head_pairs.groupBy("rank").agg(
        F.min(F.when(head_lcp < head_length, F.col("step") + head_lcp)).alias("lcp")
    )
