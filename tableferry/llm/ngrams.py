"""Counts hashed character n-grams in lowercased texts. N-grams stay within one word and its surrounding spaces."""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np

from tableferry.llm.batches import changes, sizes_to_offsets, offsets_to_group_ids

_HASH_BITS = 22
N_BUCKETS = 2**_HASH_BITS

# The odd integer nearest to 2**64 divided by the golden ratio, as in Fibonacci hashing.
_MULTIPLIER = 0x9E3779B97F4A7C15

# Length normalization: the rate equals the count at _USUAL_CHARS, and lengths are clamped to at least _LEAST_CHARS.
_USUAL_CHARS, _LEAST_CHARS = 1000, 500


class NgramFeatures(NamedTuple):
    """Sparse features with one entry per (``text``, ``ngram``) pair, sorted by text and then n-gram.

    ``values`` holds each entry's log-scaled count and rate. The rate is the count divided by the square root of the
    text's relative length, since random variation in counts scales that way.
    """

    text: np.ndarray
    ngram: np.ndarray
    values: np.ndarray


class NgramCounter:
    """Counts n-grams by hash bucket. Given sorted ``buckets``, counts only those and uses their indices as ids."""

    def __init__(self, sizes: tuple[int, ...], buckets: np.ndarray | None = None):
        if min(sizes) < 3:
            raise ValueError("An n-gram needs at least three characters.")
        self._sizes = sizes
        self._buckets = buckets
        self._is_wanted = None

    def count(self, texts: Sequence[str]) -> NgramFeatures:
        padded = [f" {' '.join(text.lower().split())} " for text in texts]
        lengths = np.array([len(text) for text in padded])
        code_points = np.frombuffer("".join(padded).encode("utf-32-le"), "<u4").astype(
            np.uint64
        )
        keys = np.sort(
            np.concatenate(
                self._occurrences(
                    code_points, offsets_to_group_ids(sizes_to_offsets(lengths))
                )
            )
        )
        run_starts = np.flatnonzero(changes(keys))
        text_ids, buckets = np.divmod(keys[run_starts], N_BUCKETS)
        counts = np.diff(run_starts, append=len(keys))
        rates = (
            counts * np.sqrt(_USUAL_CHARS / np.maximum(lengths, _LEAST_CHARS))[text_ids]
        )
        ngram_ids = (
            buckets
            if self._buckets is None
            else np.searchsorted(self._buckets, buckets)
        )
        return NgramFeatures(
            text_ids, ngram_ids, np.log2(1 + np.column_stack([counts, rates]))
        )

    def _occurrences(
        self, code_points: np.ndarray, text_ids: np.ndarray
    ) -> list[np.ndarray]:
        """Return an array per n-gram size, with each occurrence's text index and bucket packed into one integer."""
        if self._is_wanted is None:
            self._is_wanted = np.zeros(N_BUCKETS, bool)
            self._is_wanted[slice(None) if self._buckets is None else self._buckets] = (
                True
            )
        spaces_before = sizes_to_offsets(code_points == ord(" "))
        hashes = np.zeros(len(code_points) + 1, np.uint64)
        keys = []
        for size in range(1, max(self._sizes) + 1):
            hashes = (hashes[:-1] + code_points[size - 1 :]) * np.uint64(_MULTIPLIER)
            if size in self._sizes:
                buckets = (hashes >> np.uint64(64 - _HASH_BITS)).view(np.int64)
                starts = np.flatnonzero(self._is_wanted[buckets])
                starts = starts[
                    spaces_before[starts + 1] == spaces_before[starts + size - 1]
                ]
                keys.append(text_ids[starts] * N_BUCKETS + buckets[starts])
        return keys
