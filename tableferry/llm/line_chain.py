"""Forward-backward algorithm for a binary linear-chain conditional random field, vectorized over many chains."""

from __future__ import annotations

import numpy as np

from tableferry.llm.batches import offsets_to_group_ids
from tableferry.llm.learning import sigmoid

# Cap the log-ratio between potentials so that their products cannot underflow to zero.
_MAX_LOG_RATIO = 30


class LineChains:
    """Consecutive, non-empty chains of lines. Label 0 is bad and 1 is good."""

    def __init__(self, offsets: np.ndarray):
        self.owner = offsets_to_group_ids(offsets)
        line_idx = np.arange(offsets[-1])
        self.n_before = line_idx - offsets[self.owner]
        self.n_after = offsets[self.owner + 1] - 1 - line_idx

    def previous(self, values: np.ndarray) -> np.ndarray:
        """Return the previous line's value for each line, or zero at the start of a chain."""
        return np.where(self.n_before > 0, np.roll(values, 1), 0)

    def following(self, values: np.ndarray) -> np.ndarray:
        """Return the next line's value for each line, or zero at the end of a chain."""
        return np.where(self.n_after > 0, np.roll(values, -1), 0)

    def marginals(self, good_scores: np.ndarray, transitions: np.ndarray) -> np.ndarray:
        """Return the pairwise marginals of (previous label, current label) per line, with shape (2, 2, lines).

        ``good_scores`` are the log-potentials of label 1, and ``transitions[a, b]`` is that of ``b`` following ``a``.
        Summing over the first axis gives each line's own marginal, including for the first line of a chain.
        """
        scores = np.clip(good_scores, -_MAX_LOG_RATIO, _MAX_LOG_RATIO)
        transition_potentials = np.exp(
            np.maximum(transitions - transitions.max(), -_MAX_LOG_RATIO)
        )
        potentials = np.where(
            self.n_before > 0, transition_potentials[:, :, None], 1
        ) * sigmoid(np.stack([-scores, scores]))

        forward = _prefix_products(potentials, self.n_before).sum(axis=0)
        backward = _prefix_products(
            potentials.transpose(1, 0, 2)[:, :, ::-1], self.n_after[::-1]
        ).sum(axis=0)[:, ::-1]
        prev_forward = np.where(self.n_before > 0, np.roll(forward, 1, axis=1), 1)
        next_backward = np.where(self.n_after > 0, np.roll(backward, -1, axis=1), 1)
        joint = prev_forward[:, None] * potentials * next_backward
        return joint / joint.sum(axis=(0, 1))


def _prefix_products(matrices: np.ndarray, n_before: np.ndarray) -> np.ndarray:
    """Compute the rescaled inclusive prefix products of the matrices within each chain.

    Each pass doubles the span of the products, so a chain of a million lines takes twenty passes.
    """
    products = matrices.copy()
    line_idx, span = np.flatnonzero(n_before), 1
    while len(line_idx):
        left = products.take(line_idx - span, axis=2)
        right = products.take(line_idx, axis=2)
        combined = left[:, :1] * right[0] + left[:, 1:] * right[1]
        products[:, :, line_idx] = combined / combined.sum(axis=(0, 1))
        span *= 2
        line_idx = line_idx[n_before[line_idx] >= span]
    return products
