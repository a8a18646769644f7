"""Deduplicate repeated runs of lines using a suffix array. No Python code runs on the executors.

Lines are compared after trimming whitespace, and blank lines are attached to the preceding line. Line numbers start
at 0. A run of lines **qualifies** if it has at least ``min_lines`` lines or ``min_chars`` characters, or contains
**boilerplate**: a line of any length that appears in at least ``min_texts`` distinct texts. A line is removed if and
only if it is in a qualifying run that also starts at an earlier position: in a document with a smaller id, or earlier
in the same document. The first occurrence of every line is therefore kept.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import fingerprint, nest_document_columns
from tallyhouse.llm.suffix_array import suffix_array
from tallyhouse.operators.ordered import running_max, with_window_columns
from tallyhouse.operators.reshape import compute_once
from tallyhouse.operators.skew import skew_aware_join, with_group_aggregates
from tallyhouse.sources.scratch import stage

_BREAK_BEFORE_TEXT = r"\n(?=[ \t\r\f\x0B]*+\S)"
_WHITE_SPACE = " \t\n\r\f\v"

# Prefix length, in lines, of the initial suffix sort. Prefix doubling continues from there.
_FIRST_SORT_LINES = 4


@dataclass(frozen=True)
class RunThresholds:
    """Thresholds for removing a repeated run. By default, a single short line is kept unless many texts contain it."""

    min_lines: int = 2
    min_chars: int = 100
    min_texts: int = 5

    def counts(self, lines: Column) -> Column:
        """Check whether a run, given as an array of line ids, meets a size threshold or contains boilerplate."""
        n_chars = F.aggregate(lines, F.lit(0), lambda acc, line: acc + line["chars"])
        has_boilerplate = F.exists(lines, lambda line: line["boilerplate"])
        return (
            (F.size(lines) >= self.min_lines)
            | (n_chars >= self.min_chars)
            | has_boilerplate
        )


def deduplicate_lines(
    docs: DataFrame, thresholds: RunThresholds = RunThresholds()
) -> DataFrame:
    """Remove repeated runs of lines from the documents, keeping the first occurrence.

    Returns ``doc_id``, the remaining ``text``, ``n_lines``, ``n_removed``, the maximal removed ``runs``
    (``first_line``, ``n_lines``, and the earlier occurrence as ``source_doc_id`` and ``source_line``), and all other
    input columns nested in ``document``.

    Null or blank text is returned unchanged, and a text with all of its lines removed becomes an empty string.
    Rows with a null id are dropped; for duplicate ids, the row with the greatest text is kept.
    """
    nested_docs = nest_document_columns(docs)
    deletions = _plan_deletions(
        _find_later_copies(_find_repeated_segments(nested_docs, thresholds), thresholds)
    )
    # Force a sort-merge join: deletions grow with the corpus, and Spark's size estimate ignores their line arrays.
    with_deletions = nested_docs.join(deletions.hint("merge"), "doc_id", "left")
    with_lines = compute_once(with_deletions, lines=F.split("text", _BREAK_BEFORE_TEXT))
    retained_indices = F.array_except(
        F.sequence(F.lit(0), F.size("lines") - 1), "removed"
    )
    deduped_text = F.array_join(
        F.transform(retained_indices, lambda index: F.get("lines", index)), "\n"
    )
    return with_lines.select(
        "doc_id",
        F.when(F.col("removed").isNull(), F.col("text"))
        .otherwise(deduped_text)
        .alias("text"),
        F.when(F.col("text") != "", F.size("lines"))
        .otherwise(0)
        .cast("bigint")
        .alias("n_lines"),
        F.coalesce(F.array_size("removed"), F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("runs", F.array()).alias("runs"),
        "document",
    )


def _find_repeated_segments(docs: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return the line ids of each contiguous segment of non-unique lines. A repeated run never extends past one."""
    hashed = compute_once(docs.select("doc_id", "text"), text_id=F.xxhash64("text"))
    exploded = hashed.select(
        "doc_id",
        "text_id",
        F.posexplode(F.split("text", _BREAK_BEFORE_TEXT)).alias("pos", "line"),
    )
    trimmed = compute_once(exploded, trimmed=F.btrim("line", F.lit(_WHITE_SPACE)))
    line_id_cols = [
        fingerprint("trimmed").alias("id"),
        F.length("trimmed").alias("chars"),
    ]
    lines = stage(trimmed.select("doc_id", "text_id", "pos", *line_id_cols))
    repeated = with_group_aggregates(
        lines.filter("chars > 0"), ["id"], {"copies": F.count("*")}
    ).filter("copies > 1")
    segment_id = F.col("pos") - F.row_number().over(
        Window.partitionBy("doc_id").orderBy("pos")
    )
    sorted_lines = F.sort_array(
        F.collect_list(
            F.struct("pos", F.struct("id", "chars", "boilerplate").alias("line"))
        )
    )
    segments = (
        _mark_boilerplate(stage(repeated), thresholds.min_texts)
        .withColumn("stretch", segment_id)
        .groupBy("doc_id", "stretch")
        .agg(F.min("pos").alias("start"), sorted_lines["line"].alias("symbols"))
        .filter(thresholds.counts(F.col("symbols")))
    )
    return stage(
        segments.select(
            "doc_id",
            "start",
            "symbols",
            fingerprint(F.to_json("symbols")).alias("digest"),
        )
    )


def _mark_boilerplate(lines: DataFrame, min_texts: int) -> DataFrame:
    """Add the ``boilerplate`` flag. Identical texts count once, so duplicate documents do not create boilerplate."""
    text_counts = (
        lines.filter(F.col("copies") >= min_texts)
        .groupBy("id")
        .agg(F.count_distinct("text_id").alias("texts"))
    )
    boilerplate = stage(text_counts.filter(F.col("texts") >= min_texts))
    return skew_aware_join(lines, boilerplate, ["id"], "left").withColumn(
        "boilerplate", F.col("texts").isNotNull()
    )


def _find_later_copies(segments: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return ``doc_id``, ``pos``, ``n_lines`` and ``source`` for each duplicate run.

    Only the first occurrence of identical segments is added to the suffix array.
    """
    position = F.struct("doc_id", F.col("start").alias("pos"))
    with_source = with_group_aggregates(
        segments, ["digest"], {"source": F.min(position)}
    )
    duplicate_segments = with_source.filter(position != F.col("source")).select(
        "doc_id", "start", F.size("symbols"), "source"
    )
    suffixes = suffix_array(
        with_source.filter(position == F.col("source")),
        max(_FIRST_SORT_LINES, thresholds.min_lines),
    )
    return _copies_in_intervals(_lcp_intervals(suffixes, thresholds)).union(
        duplicate_segments
    )


def _lcp_intervals(suffixes: DataFrame, thresholds: RunThresholds) -> DataFrame:
    """Return adjacent suffix pairs in each LCP interval, with the interval's ``first`` suffix by position.

    An LCP (longest common prefix) interval is a range of ranks whose suffixes start with the same qualifying run.
    Intervals deeper than ``min_lines`` cover no additional lines, so they are omitted.
    """
    depths = F.sequence(F.lit(1), F.least("lcp", F.lit(thresholds.min_lines)))
    with_depth = suffixes.filter("lcp > 0").withColumn("depth", F.explode(depths))
    pairs = with_depth.withColumn("run", F.slice("head", 1, F.col("depth"))).filter(
        thresholds.counts(F.col("run"))
    )
    lower = F.struct(
        F.col("neighbour").alias("place"), (F.col("rank") - 1).alias("rank")
    )
    upper = F.struct(F.struct("doc_id", "pos").alias("place"), "rank")
    pairs = stage(
        pairs.select("run", "depth", "lcp", lower.alias("lower"), upper.alias("upper"))
    )
    return with_group_aggregates(
        pairs, ["run"], {"first": F.min(F.least("lower", "upper"))}
    )


def _copies_in_intervals(pairs: DataFrame) -> DataFrame:
    """Return every suffix except its interval's first as a duplicate whose length is the minimum LCP between them."""
    is_above_first = F.col("upper.rank") > F.col("first.rank")
    duplicates = pairs.select(
        "depth",
        "lcp",
        F.col("first.place").alias("source"),
        F.when(is_above_first, F.col("upper.place"))
        .otherwise(F.col("lower.place"))
        .alias("copy"),
        is_above_first.alias("above"),
        F.abs(F.col("upper.rank") - F.col("first.rank")).alias("distance"),
    )
    partition_cols = ["source", "depth", "above"]
    with_min_lcp = with_window_columns(
        stage(duplicates),
        partition_cols,
        ["distance"],
        least=running_max(-F.col("lcp")),
    )
    return with_min_lcp.select("copy.*", (-F.col("least")).alias("n_lines"), "source")


def _plan_deletions(duplicates: DataFrame) -> DataFrame:
    """Return each document's maximal duplicate ``runs`` and its ``removed`` line numbers."""
    end = F.col("pos") + F.col("n_lines")
    doc_window = Window.partitionBy("doc_id").orderBy(
        "pos", F.desc("n_lines"), "source"
    )
    prev_max_end = F.max(end).over(
        doc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    maximal_runs = duplicates.withColumn(
        "first_new", F.greatest("pos", prev_max_end)
    ).filter(F.col("first_new") < end)
    run = F.struct(
        F.col("pos").alias("first_line"),
        "n_lines",
        F.col("source.doc_id").alias("source_doc_id"),
        F.col("source.pos").alias("source_line"),
    )
    removed = F.flatten(F.collect_list(F.sequence("first_new", end - 1)))
    return maximal_runs.groupBy("doc_id").agg(
        F.sort_array(F.collect_list(run)).alias("runs"), removed.alias("removed")
    )
