"""Task-local search of one token-group matrix row: a block of similar sets and the union of their tokens."""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa


class Block:
    """A searchable block of sets. Two sets match if their overlap is at least ``min_ratio`` of their summed sizes.

    Members and queries have ``set_id``, ``label``, ``n_shingles`` and sorted ``tokens``. Sets with the same label are
    already known to be connected.
    """

    def __init__(self, row: pa.Table, min_ratio: Fraction):
        self._union = row["union"][0].values.to_numpy()
        self._members = row["members"][0].values
        self._share = min_ratio
        self._sizes = self._members.field("n_shingles").to_numpy()

    def all_links(self, queries: pa.Table) -> Iterator[tuple[int, int, float]]:
        """Yield the sorted id pair and Jaccard similarity of each query's matches with a smaller (size, id)."""
        ids = self._members.field("set_id").to_pylist()
        sizes = self._sizes.tolist()
        for (query_id, _, size), matches, overlaps in self._search(queries):
            for index, overlap in zip(matches.tolist(), overlaps.tolist()):
                if (sizes[index], ids[index]) < (size, query_id):
                    yield *sorted([query_id, ids[index]]), overlap / (
                        size + sizes[index] - overlap
                    )

    def spanning_links(self, queries: pa.Table) -> set[tuple[int, int]]:
        """Return label edges with the same connectivity as all matches: at most one per query and one per member."""
        labels = np.array(self._members.field("label"))
        edges = set()
        for (_, label, _), matches, _ in self._search(queries):
            root, *others = np.unique(labels[matches]).tolist()
            edges.update((root, other) for other in [label, *others])
            if others:
                labels[np.isin(labels, others)] = root
        return edges

    def _search(
        self, queries: pa.Table
    ) -> Iterator[tuple[tuple, np.ndarray, np.ndarray]]:
        """Yield each query that has matching members, along with their indices and overlaps."""
        query_metadata = zip(
            *[queries[name].to_pylist() for name in ("set_id", "label", "n_shingles")]
        )
        tokens = queries["tokens"].combine_chunks()
        min_size = int(self._sizes.min())
        values = tokens.values.to_numpy()
        positions = np.searchsorted(self._union, values) % len(self._union)
        in_union = self._union[positions] == values
        for query, (start, end) in zip(
            query_metadata, pairwise(tokens.offsets.tolist())
        ):
            shared_positions = positions[start:end][in_union[start:end]]
            size = query[-1]
            # Overlap with the union is an upper bound for every member, so skip the block if it is too small.
            if self._is_enough(len(shared_positions), size + min_size):
                overlaps = self._overlaps(shared_positions)
                matches = np.flatnonzero(self._is_enough(overlaps, size + self._sizes))
                if len(matches):
                    yield query, matches, overlaps[matches]

    def _is_enough(self, overlap, total_size):
        return overlap * self._share.denominator >= total_size * self._share.numerator

    def _overlaps(self, positions: np.ndarray) -> np.ndarray:
        """Count each member's tokens among those at ``positions`` in the union. Positions must be ascending."""
        word_indices, starts = np.unique(positions >> 6, return_index=True)
        query_masks = np.bitwise_or.reduceat(_bit_masks(positions), starts)
        return np.bitwise_count(self._bitmaps[word_indices] & query_masks[:, None]).sum(
            axis=0, dtype=np.int64
        )

    @cached_property
    def _bitmaps(self) -> np.ndarray:
        """A bitmap matrix with one column per member and one bit per token in the union."""
        tokens = self._members.field("tokens")
        positions = np.searchsorted(self._union, tokens.flatten().to_numpy())
        member_indices = np.repeat(
            np.arange(len(tokens)), tokens.value_lengths().to_numpy()
        )
        bitmaps = np.zeros((len(self._union) // 64 + 1) * len(tokens), np.uint64)
        np.add.at(
            bitmaps,
            (positions >> 6) * len(tokens) + member_indices,
            _bit_masks(positions),
        )
        return bitmaps.reshape(-1, len(tokens))


def _bit_masks(positions: np.ndarray) -> np.ndarray:
    return np.uint64(1) << (positions & 63).astype(np.uint64)
