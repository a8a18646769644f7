"""A Bloom filter over a benchmark's windows (word n-grams) that rules out non-matching documents in one pass.

The filter uses one byte per byte of benchmark text, up to ``MAX_FILTER_BYTES``. The false positive rate rises as the
filter fills, but there are no false negatives.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import Chunks, map_chunks, make_text_udf
from tallyhouse.llm.words import (
    LOWERCASE_PUNCTUATION_TABLE,
    mix64,
    split_words,
    segment_sums,
)
from tallyhouse.sources.scratch import stage

MAX_FILTER_BYTES = 1 << 26
_NUM_HASHES = 8


def build_window_prefilter(
    items: DataFrame, window: int, item_bytes: int
) -> Callable[[Column | str], Column]:
    """Build a UDF that is true for every text containing a window of an item's ``text``, with few false positives.

    It returns false for null texts and texts without words.
    """
    bitmap = np.zeros(min(item_bytes, MAX_FILTER_BYTES - 1) // 8 + 1, np.uint64)
    filter_bits = stage(_bloom_filter_bits(items, window, len(bitmap)))
    lengths = {
        length for (length,) in filter_bits.select("length").distinct().collect()
    }
    slots, masks = filter_bits.groupBy("slot").agg(F.bit_or("bit")).toArrow().columns
    bitmap[slots.to_numpy()] = masks.to_numpy().view(np.uint64)
    bitmap_bc = items.sparkSession.sparkContext.broadcast(bitmap)
    return make_text_udf(
        items.sparkSession,
        lambda texts: _might_contain_window(texts, bitmap_bc.value, lengths),
        "boolean",
    )


def _bloom_filter_bits(items: DataFrame, window: int, n_slots: int) -> DataFrame:
    """Return one row per window and hash function: the window ``length``, the filter ``slot`` and the ``bit`` mask."""

    def hash_windows(chunks: Chunks) -> Iterator[list]:
        for _, texts in chunks:
            words = split_words(texts, LOWERCASE_PUNCTUATION_TABLE)
            n_words = np.diff(words.bounds)
            window_lengths = np.repeat(np.minimum(n_words, window), n_words)
            in_bounds = np.arange(len(window_lengths)) + window_lengths <= np.repeat(
                words.bounds[1:], n_words
            )
            for length, hashes in _ngram_hashes(words.hashes, window):
                window_hashes = hashes[
                    np.flatnonzero(in_bounds & (window_lengths == length))
                ]
                for probe in range(_NUM_HASHES):
                    slots, masks = _slots_and_masks(window_hashes, probe, n_slots)
                    yield [np.full(len(slots), length), slots, masks.view(np.int64)]

    return map_chunks(
        items.select(F.lit(0).alias("doc_id"), "text"),
        hash_windows,
        "length bigint, slot bigint, bit bigint",
    )


def _might_contain_window(
    texts: list[bytes], bitmap: np.ndarray, lengths: set[int]
) -> np.ndarray:
    words = split_words(texts, LOWERCASE_PUNCTUATION_TABLE)
    is_match_start = np.zeros(len(words.hashes), bool)
    for length, hashes in _ngram_hashes(words.hashes, max(lengths, default=0)):
        if length in lengths:
            starts = np.arange(len(hashes))
            for probe in range(_NUM_HASHES):
                slots, masks = _slots_and_masks(hashes[starts], probe, len(bitmap))
                starts = starts[np.flatnonzero(bitmap[slots] & masks)]
            is_match_start[starts] = True
    return segment_sums(is_match_start, words.bounds) > 0


def _ngram_hashes(
    word_hashes: np.ndarray, max_length: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram length up to ``max_length``, with the hash of the n-gram at every start position."""
    hashes = np.zeros(len(word_hashes) + 1, np.uint64)
    for length in range(1, min(max_length, len(word_hashes)) + 1):
        hashes = mix64(hashes[:-1] + word_hashes[length - 1 :])
        yield length, hashes


def _slots_and_masks(
    hashes: np.ndarray, probe: int, n_slots: int
) -> tuple[np.ndarray, np.ndarray]:
    keys = mix64(hashes + probe)
    return ((keys >> 6) % n_slots).view(np.int64), np.uint64(1) << (keys & 63)
