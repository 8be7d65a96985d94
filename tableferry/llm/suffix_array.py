"""A suffix array over one shard of training words, with vectorized search for all suffixes of a test sequence."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tableferry.llm.batches import changes


class SuffixMatches(NamedTuple):
    """The match ``length`` of each test suffix, and the suffix array range ``[low, high)`` sharing that prefix."""

    length: np.ndarray
    low: np.ndarray
    high: np.ndarray


class SuffixArray:
    """A suffix array over a sequence of non-negative integers, which must end with a unique sentinel."""

    def __init__(self, symbols: np.ndarray):
        self.order, self.rank = _sort_suffixes(symbols)
        self._first_symbols = symbols[self.order]

    def search(self, test_symbols: np.ndarray) -> SuffixSearch:
        """Precompute match ranges for a sequence. Negative symbols never match, and the sequence must end with one."""
        ranges = np.stack(
            [
                np.searchsorted(self._first_symbols, test_symbols, side)
                for side in ("left", "right")
            ]
        )
        levels = []
        while len(matched := np.flatnonzero(ranges[0] < ranges[1])):
            width = 1 << len(levels)
            levels.append(ranges.astype(np.int32))
            next_ranges = np.zeros_like(ranges)
            next_ranges[:, matched] = self.narrow(
                ranges[:, matched], width, ranges[:, matched + width]
            )
            ranges = next_ranges
        return SuffixSearch(self, levels, len(test_symbols))

    def narrow(
        self,
        head_ranges: np.ndarray,
        head_length: np.ndarray | int,
        tail_ranges: np.ndarray,
    ) -> np.ndarray:
        """Given the suffix array ranges of two phrases, return the range of their concatenation.

        Suffixes with the same head are sorted by their remainder, so each bound is a binary search on its rank.
        """
        low = np.tile(head_ranges[0], 2)
        high = np.tile(
            np.where(tail_ranges[0] < tail_ranges[1], head_ranges[1], head_ranges[0]), 2
        )
        offsets = np.tile(np.broadcast_to(head_length, head_ranges.shape[1]), 2)
        target_ranks = tail_ranges.ravel()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = (
                self.rank[self.order[middle] + offsets[active]] < target_ranks[active]
            )
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low.reshape(2, -1)


class SuffixSearch:
    """Finds matches by binary lifting over the ranges of the first 1, 2, 4, ... symbols of every test suffix.

    The cost is logarithmic in the match length, even if a long text matches in full.
    """

    def __init__(self, suffixes: SuffixArray, levels: list[np.ndarray], size: int):
        self._suffixes = suffixes
        self._levels = levels
        self._size = size

    def longest(self, limit: np.ndarray | None = None) -> SuffixMatches:
        """Find the longest matching prefix of each test suffix, optionally capped at its ``limit``."""
        length = np.zeros(self._size, np.int64)
        match_ranges = np.stack([length, length + len(self._suffixes.order)])
        all_indices = np.arange(self._size)
        for level, ranges in reversed(list(enumerate(self._levels))):
            active = (
                all_indices
                if limit is None
                else np.flatnonzero(length + (1 << level) <= limit)
            )
            extended = self._suffixes.narrow(
                match_ranges[:, active],
                length[active],
                ranges[:, active + length[active]],
            )
            has_match = extended[0] < extended[1]
            match_ranges[:, active[has_match]] = extended[:, has_match]
            length[active[has_match]] += 1 << level
        return SuffixMatches(length, *match_ranges)

    def longest_from(self, starts: np.ndarray) -> np.ndarray:
        """Return the longest match length against any test suffix for each training suffix at ``starts``.

        Test suffixes are sorted by the position of their longest match, so only the two neighbours need checking.
        """
        rank = self._suffixes.rank
        matches = self.longest()
        sort_order = np.lexsort((matches.length, matches.low))
        insertion_points = np.searchsorted(
            matches.low[sort_order], rank[starts], "right"
        )
        neighbours = sort_order.take(
            [insertion_points - 1, insertion_points], mode="clip"
        )
        length = np.zeros_like(neighbours)
        for level, ranges in reversed(list(enumerate(self._levels))):
            (low, high), tail_rank = (
                ranges[:, neighbours + length],
                rank[starts + length],
            )
            length[(low <= tail_rank) & (tail_rank < high)] += 1 << level
        return length.max(axis=0)


def _sort_suffixes(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array and its inverse by prefix doubling (Manber and Myers, 1993).

    Each pass sorts only the suffixes that are still tied (Larsson and Sadakane, 2007), which are few in natural text.
    """
    rank = symbols.astype(np.int64)
    base = max(len(symbols), int(symbols.max(initial=0)) + 1)
    order = np.arange(len(symbols))
    tied, width = np.arange(len(symbols)), 1
    while len(tied):
        starts = order[tied]
        keys = rank[starts] * base + rank.take(starts + width, mode="clip")
        sort_order = np.argsort(keys)
        order[tied] = starts = starts[sort_order]
        is_group_start = changes(keys[sort_order])
        rank[starts] = np.maximum.accumulate(np.where(is_group_start, tied, 0))
        tied = tied[~(is_group_start & np.append(is_group_start[1:], True))]
        width = 2 * width
    return order, rank
