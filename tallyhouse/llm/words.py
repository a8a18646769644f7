"""Vectorized word splitting for a chunk of texts within a task, without allocating a Python object per word.

Each word is identified by a 64-bit hash of its bytes. The collision probability for a given pair is about 5e-20.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

_SPACE = ord(" ")

# Translation tables that map every separator to a space. The last two also lowercase ASCII letters.
WHITESPACE_TABLE = bytes(
    _SPACE if bytes([byte]).isspace() else byte for byte in range(256)
)
LOWERCASE_WHITESPACE_TABLE = WHITESPACE_TABLE.lower()
LOWERCASE_PUNCTUATION_TABLE = bytes(
    byte if byte > 127 or bytes([byte]).isalnum() else _SPACE for byte in range(256)
).lower()

# Hashing is vectorized across words, eight bytes at a time. The few words longer than this are hashed individually.
_LONG_WORD_BYTES = 64
_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class Words(NamedTuple):
    """The words of a batch of texts. The words of text ``i`` are at indices ``bounds[i]:bounds[i + 1]``.

    ``starts``, ``ends`` and ``text_starts`` are offsets into ``data``, the translated texts.
    """

    hashes: np.ndarray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_starts: np.ndarray
    data: bytes


def split_words(
    texts: Sequence[bytes], table: bytes = LOWERCASE_WHITESPACE_TABLE
) -> Words:
    """Split UTF-8 texts on the bytes that ``table`` maps to spaces."""
    data = b" ".join([b"", *texts, b" " * 8]).translate(table)
    in_word = np.frombuffer(data, np.uint8) != _SPACE
    edges = np.flatnonzero(in_word[1:] != in_word[:-1])
    starts, ends = edges[0::2] + 1, edges[1::2] + 1
    text_starts = offsets([len(text) + 1 for text in texts]) + 1
    bounds = np.searchsorted(starts, text_starts)
    return Words(
        _hash_ranges(data, starts, ends), bounds, starts, ends, text_starts, data
    )


def _hash_ranges(data: bytes, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    lengths = ends - starts
    hashes = mix64(
        uint64_view[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        block = (
            uint64_view[starts[pending] + offset]
            & _PREFIX_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = mix64(mix64(hashes[pending]) ^ block)
        pending = pending[remaining > 8]
    for index in pending:
        hashes[index] = xxhash.xxh3_64_intdigest(data[starts[index] : ends[index]])
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit values in place using the bijective SplitMix64 finalizer."""
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def offsets(lengths: Sequence[int] | np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def segment_sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sum the integer values in each segment delimited by ``bounds``."""
    return np.diff(offsets(values)[bounds])


def to_list_array(values: np.ndarray, bounds: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat ``values``, using ``bounds`` as the offsets."""
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def factorize(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Dictionary-encode ``values``, returning each value's code and the index of one occurrence of each code."""
    encoded = pa.array(values).dictionary_encode()
    codes = encoded.indices.to_numpy().astype(np.intp)
    unique_indices = np.empty(len(encoded.dictionary), np.intp)
    unique_indices[codes] = np.arange(len(values))
    return codes, unique_indices


def positions_in(values: np.ndarray, value_set: np.ndarray) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )
