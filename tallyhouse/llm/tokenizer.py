"""Tokenization with a pretrained tokenizer file from the ``tokenizers`` library."""

from __future__ import annotations

from collections.abc import Callable
from functools import lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
from pyspark.sql import Column, SparkSession
from tokenizers import Tokenizer

from tallyhouse.llm.corpus import make_text_udf
from tallyhouse.llm.words import (
    WHITESPACE_TABLE,
    Words,
    to_list_array,
    factorize,
    offsets,
    split_words,
)

# Each worker caches token ids by word and clears the cache once it exceeds this size.
MAX_REMEMBERED_IDS = 8_000_000
_WORDS_PER_CALL = 128

# If this text encodes the same whole and word by word, the tokenizer is assumed to ignore whitespace between words.
_PROBE_TEXT = " One word,  two\twords.\r\n\nIt's 12 345\x0b(é)\x0c"


class TextEncoder:
    """Column functions backed by a tokenizer file, which only needs to exist on the driver.

    Texts are encoded without truncation or the tokenizer's special tokens, and ``end_id`` is appended. Null is
    treated as an empty string.
    """

    def __init__(self, spark: SparkSession, tokenizer_file: str, end_id: int):
        self._spark, self._end_id = spark, end_id
        self._definition = spark.sparkContext.broadcast(
            Path(tokenizer_file).read_text("utf-8")
        )

    def ids(self, text: Column | str) -> Column:
        """Return the token ids of a text."""
        end_id = self._end_id

        def append_end_ids(ids: np.ndarray, bounds: np.ndarray):
            return to_list_array(
                np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
            )

        return self._column(text, append_end_ids, "array<int>")

    def count(self, text: Column | str) -> Column:
        """Return the token count of a text, including the end token."""
        return self._column(text, lambda _, bounds: np.diff(bounds) + 1, "bigint")

    def _column(
        self, text: Column | str, postprocess: Callable, return_type: str
    ) -> Column:
        definition = self._definition
        return make_text_udf(
            self._spark,
            lambda texts: postprocess(*_get_encoder(definition.value)(texts)),
            return_type,
        )(text)


@lru_cache(maxsize=1)
def _get_encoder(
    definition: str,
) -> Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]:
    """Return a function that encodes texts to flattened token ids and per-text offsets. Cached across tasks."""
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(text: str) -> list[int]:
        return tokenizer.encode(text, add_special_tokens=False).ids

    def encode_full_texts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            np.array(encode(text.decode(errors="replace")), np.int32) for text in texts
        ]
        return np.concatenate(encoded), offsets([len(ids) for ids in encoded])

    probe = " ".join(
        [
            _PROBE_TEXT,
            *[token.content for token in tokenizer.get_added_tokens_decoder().values()],
        ]
    )
    can_encode_by_word = encode(probe) == list(
        chain.from_iterable(map(encode, probe.split()))
    )
    return (
        _CachingWordEncoder(tokenizer).encode
        if can_encode_by_word
        else encode_full_texts
    )


class _CachingWordEncoder:
    """Tokenizes each distinct word once and caches the result, since most words in a corpus are repeats."""

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        self._forget()

    def _forget(self) -> None:
        """Reset the cache: sorted word hashes, each word's token offset and count, and the flattened token ids."""
        self._known = (
            np.empty(0, np.uint64),
            np.empty(0, np.int32),
            np.empty(0, np.int32),
            np.empty(0, np.int32),
        )

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        if max(map(len, self._known)) > MAX_REMEMBERED_IDS:
            self._forget()
        words = split_words(texts, WHITESPACE_TABLE)
        codes, unique_indices = factorize(words.hashes)
        hash_order = np.argsort(words.hashes[unique_indices])
        self._learn(words, unique_indices[hash_order])
        hashes, starts, lengths, ids = self._known
        cache_indices = np.empty_like(hash_order)
        cache_indices[hash_order] = np.searchsorted(
            hashes, words.hashes[unique_indices[hash_order]]
        )
        starts = starts[cache_indices][codes]
        lengths = lengths[cache_indices][codes]
        id_offsets = offsets(lengths)
        return (
            ids[
                np.repeat(starts - id_offsets[:-1], lengths) + np.arange(id_offsets[-1])
            ],
            id_offsets[words.bounds],
        )

    def _learn(self, words: Words, unique_indices: np.ndarray) -> None:
        """Encode and cache any uncached words at ``unique_indices``, which must be sorted by word hash."""
        hashes, starts, lengths, ids = self._known
        slots = np.searchsorted(hashes, words.hashes[unique_indices])
        is_new = slots == np.searchsorted(
            hashes, words.hashes[unique_indices], side="right"
        )
        new_indices = unique_indices[is_new]
        slots = slots[is_new]
        new_ids = []
        new_lengths = np.empty(len(new_indices), np.int32)
        for batch_start in range(0, len(new_indices), _WORDS_PER_CALL):
            batch = new_indices[batch_start : batch_start + _WORDS_PER_CALL]
            ranges = zip(words.starts[batch].tolist(), words.ends[batch].tolist())
            batch_words = [
                words.data[start:end].decode(errors="replace") for start, end in ranges
            ]
            encoded = self._tokenizer.encode(
                " ".join(batch_words), add_special_tokens=False
            )
            word_ends = np.cumsum([len(word) + 1 for word in batch_words]) - 1
            token_to_word = np.searchsorted(
                word_ends, [end for _, end in encoded.offsets]
            )
            new_ids.append(np.array(encoded.ids, np.int32))
            new_lengths[batch_start : batch_start + len(batch)] = np.bincount(
                token_to_word, minlength=len(batch)
            )
        self._known = (
            np.insert(hashes, slots, words.hashes[new_indices]),
            np.insert(starts, slots, len(ids) + offsets(new_lengths)[:-1]),
            np.insert(lengths, slots, new_lengths),
            np.concatenate([ids, *new_ids]),
        )
