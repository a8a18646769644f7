"""Remove text that overlaps with benchmark items from training documents.

Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased, so matching ignores ASCII case
and punctuation. Each document's words are streamed through a suffix automaton of the items, which tracks the longest
match ending at each word. A match is removed if it reaches the window length or covers an entire shorter item.

The benchmark is hash-partitioned into parts of a fixed expected size. With one part, its automaton is broadcast and
no text is shuffled. With multiple parts, documents are prefiltered with a Bloom filter of all windows, and each task
builds one part's automaton and matches one block of candidates. The corpus is read twice regardless of the part count.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    arrow_schema,
    map_texts,
    nest_document_columns,
    make_text_udf,
)
from tallyhouse.llm.suffix_automaton import SuffixAutomaton
from tallyhouse.llm.window_screen import build_window_prefilter
from tallyhouse.llm.words import (
    LOWERCASE_PUNCTUATION_TABLE,
    Words,
    positions_in,
    split_words,
)
from tallyhouse.operators.reshape import compute_once
from tallyhouse.operators.skew import skew_aware_join
from tallyhouse.sources.scratch import stage

_BOUNDARIES_TYPE = "array<struct<word: int, char: int, byte: int>>"
_MATCHES_TYPE = f"struct<n_words: bigint, longest: bigint, items: array<string>, starts: {_BOUNDARIES_TYPE}, ends: {_BOUNDARIES_TYPE}>"

# Ratio of document block size to benchmark part size, chosen to amortize the cost of building each automaton.
_PARTS_PER_BLOCK = 32


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    max_coverage: float = 0.5,
    part_bytes: int = 1 << 20,
) -> DataFrame:
    """Remove passages that match ``benchmark``, a table of ``item_id`` and ``text``, from each document.

    A word matches if it is inside a sequence of ``window`` words from an item, or a full copy of a shorter item.
    Returns ``doc_id``, ``n_words``, ``n_hit`` (matched words), ``longest_match``, the sorted ``items`` as strings, the
    matched ``spans`` (``start`` and ``end`` in code points), the cleaned ``text``, ``rejected`` (true if the fraction
    of matched words exceeds ``max_coverage``), and all other input columns nested in ``document``.

    Null text has no words and stays null. Items without words match nothing, items with the same id count as one,
    and a null ``item_id`` becomes the empty string. Documents with a null id are dropped; for duplicate ids, the row
    with the greatest text is kept.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    merged = _merge_spans(
        _combine_part_matches(
            _match_parts(nest_document_columns(docs), benchmark, window, part_bytes)
        )
    )
    span_lengths = F.zip_with(
        "opens", "closes", lambda start, end: end["word"] - start["word"]
    )
    n_words = F.col("n_words")
    n_hit = F.aggregate(span_lengths, F.lit(0), lambda acc, length: acc + length)
    return merged.select(
        "doc_id",
        "n_words",
        n_hit.cast("bigint").alias("n_hit"),
        "longest_match",
        "items",
        F.arrays_zip(
            F.col("opens.char").alias("start"), F.col("closes.char").alias("end")
        ).alias("spans"),
        F.when(F.size("opens") > 0, _text_without_spans())
        .otherwise(F.col("text"))
        .alias("text"),
        (n_hit > max_coverage * n_words).alias("rejected"),
        "document",
    )


def _combine_part_matches(matches: DataFrame) -> DataFrame:
    """Unpack ``found`` in one step, because Spark's column pruning can drop fields that are read after a generator."""
    return compute_once(
        matches,
        n_words=F.col("found")[0]["n_words"],
        longest_match=F.array_max("found.longest"),
        items=F.sort_array(F.array_distinct(F.flatten("found.items"))),
        **{
            name: F.sort_array(F.flatten(f"found.{name}"))
            for name in ("starts", "ends")
        },
    )


def _merge_spans(boundaries: DataFrame) -> DataFrame:
    """Merge overlapping spans and add their boundaries as ``opens`` and ``closes``.

    Starts and ends are sorted independently, so there is a gap wherever a start is greater than the previous end.
    """

    def has_gap_before(index: Column) -> Column:
        return F.coalesce(
            F.get("starts", index)["word"] > F.get("ends", index - 1)["word"],
            F.lit(True),
        )

    merged_starts = F.filter("starts", lambda _, index: has_gap_before(index))
    merged_ends = F.filter("ends", lambda _, index: has_gap_before(index + 1))
    return compute_once(boundaries, opens=merged_starts, closes=merged_ends)


def _text_without_spans() -> Column:
    """Return the text with its spans removed. Slices by byte, since a character offset needs a scan from the start."""

    def remove_spans(utf8: Column) -> Column:
        starts = F.array_prepend("closes.byte", 0)
        ends = F.array_append("opens.byte", F.length(utf8))
        segments = F.zip_with(
            starts,
            ends,
            lambda start, end: utf8.substr(start + 1, end - start).cast("string"),
        )
        return F.array_join(segments, "")

    # Bind the bytes to a lambda argument so they are copied once instead of once per span.
    return F.transform(F.array(F.col("text").cast("binary")), remove_spans)[0]


def _match_parts(
    docs: DataFrame, benchmark: DataFrame, window: int, part_bytes: int
) -> DataFrame:
    """Add ``found``: a base entry for every document, plus one per matching part if there are multiple parts."""
    spark = benchmark.sparkSession
    item_id = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id")
    items = (
        benchmark.select(item_id, F.col("text").cast("string"))
        .filter(F.col("text") != "")
        .distinct()
    )
    item_bytes = (
        items.agg(F.sum(F.octet_length(F.concat(*items.columns)))).first()[0] or 0
    )
    n_parts = item_bytes // part_bytes + 1
    # A matcher with no items only counts words.
    matcher_bc = spark.sparkContext.broadcast(
        _Matcher(items.collect() if n_parts == 1 else [], window)
    )
    base_matches = F.array(
        make_text_udf(
            spark, lambda texts: matcher_bc.value.match(texts), _MATCHES_TYPE
        )("text")
    )
    if n_parts == 1:
        return docs.withColumn("found", base_matches)
    items = stage(items)
    candidates = stage(
        docs.select("doc_id", "text").filter(
            build_window_prefilter(items, window, item_bytes)("text")
        )
    )
    part_matches = _match_in_tasks(
        candidates, items, window, n_parts, _PARTS_PER_BLOCK * part_bytes
    )
    joined = skew_aware_join(
        docs,
        stage(part_matches.groupBy("doc_id").agg(F.collect_list("more").alias("more"))),
        ["doc_id"],
        "left",
    )
    return joined.withColumn(
        "found", F.concat(base_matches, F.coalesce("more", F.array()))
    )


def _match_in_tasks(
    docs: DataFrame, items: DataFrame, window: int, n_parts: int, block_bytes: int
) -> DataFrame:
    """Return ``doc_id`` and ``more`` (a ``_MATCHES_TYPE`` struct) for each matching document and benchmark part."""
    n_blocks = (
        docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ) // block_bytes + 1
    n_tasks = min(
        n_parts * n_blocks,
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )
    schema = (
        f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, more {_MATCHES_TYPE}"
    )
    result_type = arrow_schema(schema).field("more").type

    def hash_bucket(n_buckets: int, *columns: str) -> Column:
        return F.pmod(F.xxhash64(*columns), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    def group_by_cell(df: DataFrame, part: Column, block: Column) -> GroupedData:
        bucketed = df.select("*", part.alias("part"), block.alias("block"))
        return bucketed.repartition(n_tasks, "part", "block").groupBy("part", "block")

    def match_block(part: pa.Table, block: pa.Table) -> pa.Table:
        part_items = (
            zip(part["item_id"].to_pylist(), part["text"].to_pylist())
            if len(block)
            else []
        )
        matches = map_texts(
            block["text"], _Matcher(list(part_items), window).match, result_type
        )
        return pa.table({"doc_id": block["doc_id"], "more": matches}).filter(
            pc.greater(matches.field("longest"), 0)
        )

    grouped_items = group_by_cell(
        items, hash_bucket(n_parts, *items.columns), explode_buckets(n_blocks)
    )
    return grouped_items.cogroup(
        group_by_cell(docs, explode_buckets(n_parts), hash_bucket(n_blocks, "doc_id"))
    ).applyInArrow(match_block, schema)


class _Matcher:
    """Suffix automaton for one benchmark part, with the vocabulary that maps words to ids."""

    def __init__(self, items: list[tuple[str, str]], window: int):
        words = split_words(
            [text.encode() for _, text in items], LOWERCASE_PUNCTUATION_TABLE
        )
        self._vocabulary, word_ids = np.unique(words.hashes, return_inverse=True)
        item_ranges = zip(items, pairwise(words.bounds))
        encoded = [
            (item_id, word_ids[start:end].tolist())
            for (item_id, _), (start, end) in item_ranges
            if end > start
        ]
        self._shortest = min([window, *[len(item_words) for _, item_words in encoded]])
        self._automaton = SuffixAutomaton(encoded, window)

    def match(self, texts: list[bytes]) -> list[tuple]:
        """Return one ``_MATCHES_TYPE`` tuple per text."""
        words = split_words(texts, LOWERCASE_PUNCTUATION_TABLE)
        word_ids = positions_in(words.hashes, self._vocabulary)
        results = [
            (n_words, 0, [], [], []) for n_words in np.diff(words.bounds).tolist()
        ]
        for text_index, ranges in self._known_stretches(word_ids, words.bounds).items():
            spans, items, longest = self._scan(word_ids, ranges)
            boundaries = list(_span_boundaries(words, text_index, spans))
            results[text_index] = (
                results[text_index][0],
                longest,
                list(items),
                boundaries[0::2],
                boundaries[1::2],
            )
        return results

    def _known_stretches(
        self, word_ids: np.ndarray, bounds: np.ndarray
    ) -> dict[int, list[tuple[int, int]]]:
        """Return each text's ranges of in-vocabulary words that are long enough to contain a match.

        Out-of-vocabulary words are skipped because they would only reset the automaton.
        """
        in_vocab = np.append(word_ids >= 0, False)
        continues_run = in_vocab & np.roll(in_vocab, 1)
        continues_run[bounds] = False
        starts = np.flatnonzero(in_vocab & ~continues_run)
        ends = np.flatnonzero(np.roll(in_vocab, 1) & ~continues_run)
        long_enough = ends - starts >= self._shortest
        starts = starts[long_enough]
        ends = ends[long_enough]
        ranges_by_text: dict[int, list[tuple[int, int]]] = {}
        for text_index, start, end in np.column_stack(
            [np.searchsorted(bounds, starts, "right") - 1, starts, ends]
        ).tolist():
            ranges_by_text.setdefault(text_index, []).append((start, end))
        return ranges_by_text

    def _scan(
        self, word_ids: np.ndarray, ranges: list[tuple[int, int]]
    ) -> tuple[list, set[str], int]:
        """Return the merged spans of matched words, the matching item ids and the longest qualifying match length."""
        spans = []
        items = set()
        longest = 0
        windows = self._automaton.windows
        for range_start, range_end in ranges:
            for end, (state, match_length) in enumerate(
                self._automaton.walk(word_ids[range_start:range_end].tolist()),
                range_start + 1,
            ):
                for length, item_ids in windows[state].items():
                    if match_length >= length:
                        start = end - length
                        while spans and spans[-1][1] >= start:
                            start = min(start, spans.pop()[0])
                        spans.append((start, end))
                        items |= item_ids
                        longest = max(longest, match_length)
        return spans, items, longest


def _span_boundaries(
    words: Words, text_index: int, spans: list[tuple[int, int]]
) -> Iterator[tuple[int, int]]:
    """Yield the start and then the end of each span as (word, character, byte) offsets within its text."""
    byte_offset = words.text_starts[text_index]
    char_offset = 0
    for start, end in spans:
        for word_index, next_byte in (
            (start, words.starts[start]),
            (end, words.ends[end - 1]),
        ):
            char_offset += len(
                words.data[byte_offset:next_byte].decode(errors="replace")
            )
            byte_offset = next_byte
            yield word_index - words.bounds[
                text_index
            ], char_offset, byte_offset - words.text_starts[text_index]
