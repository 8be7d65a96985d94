"""An LSH forest over the vectors of one task (Bawa, Condie and Ganesan, 2005).

Each tree is a sorted array of random-hyperplane hashes, one per vector. A query starts at its longest matching
prefix. The prefix is then shortened one bit at a time, across all trees together, to find more candidates.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

from tableferry.llm.batches import distinct, concat_ranges

# Each hash is prefixed with its tree index, so that all trees can be searched in one call.
HASH_BITS = 48

_BLOCK_ROWS = 256


class Forest:
    """An LSH forest that identifies vectors by row index."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self._size, dimensions = vectors.shape
        self._trees = trees
        self._planes = np.random.default_rng(seed).standard_normal(
            (dimensions, trees * HASH_BITS), np.float32
        )
        hashes = np.empty((trees, self._size), np.int64)
        for start in range(0, self._size, _BLOCK_ROWS):
            hashes[:, start : start + _BLOCK_ROWS] = self.hash(
                vectors[start : start + _BLOCK_ROWS]
            ).T
        self._rows = np.concatenate(
            [np.argsort(tree).astype(np.int32) for tree in hashes]
        )
        hashes.sort()
        self._strings = hashes.ravel()

    def hash(self, vectors: np.ndarray) -> np.ndarray:
        """Compute each vector's hash for every tree."""
        sign_bits = vectors.astype(np.float32) @ self._planes > 0
        packed = np.zeros((len(vectors), self._trees, 8), np.uint8)
        packed[:, :, : HASH_BITS // 8] = np.packbits(sign_bits, axis=1).reshape(
            len(vectors), self._trees, -1
        )
        return packed.view("<i8")[:, :, 0] | np.arange(self._trees) << HASH_BITS

    def ascend(self, query_hashes: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
        """Yield each depth and its new candidate rows, from the query's longest prefix match up to the root."""
        starts = stops = np.searchsorted(self._strings, query_hashes)
        next_match_depth = self._longest_match(query_hashes, starts, stops)
        is_new = np.ones(self._size, bool)
        for depth in range(next_match_depth, -1, -1):
            rows = self._rows[:0]
            if depth == next_match_depth:
                suffix_mask = (1 << HASH_BITS - depth) - 1
                low, high = np.searchsorted(
                    self._strings,
                    [query_hashes & ~suffix_mask, (query_hashes | suffix_mask) + 1],
                )
                rows = self._rows[
                    concat_ranges(np.append(low, stops), np.append(starts, high))
                ]
                rows = distinct(rows[is_new[rows]])
                is_new[rows] = False
                starts = low
                stops = high
                next_match_depth = self._longest_match(query_hashes, low, high)
            yield depth, rows

    def _longest_match(
        self, query_hashes: np.ndarray, starts: np.ndarray, stops: np.ndarray
    ) -> int:
        """Return the longest prefix match length outside the given ranges. Only adjacent hashes need checking."""
        neighbours = np.stack([starts - 1, stops])
        differences = self._strings.take(neighbours, mode="clip") ^ query_hashes
        in_bounds = (neighbours >= 0) & (neighbours < len(self._strings))
        return (
            HASH_BITS
            - int(differences.min(where=in_bounds, initial=1 << HASH_BITS)).bit_length()
        )

    def chance_to_offer(self, cosine: float, depth: int) -> float:
        """Return the probability of a ``depth``-bit prefix collision in at least one tree at this cosine similarity."""
        bit_collision_prob = 1 - math.acos(min(max(cosine, -1), 1)) / math.pi
        return 1 - (1 - bit_collision_prob**depth) ** self._trees
