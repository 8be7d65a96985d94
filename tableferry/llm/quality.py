"""Scores document quality with a linear-chain conditional random field (CRF) over lines.

The CRF labels each line good or bad based on its own features, those of the adjacent lines, and the previous
line's label. A document's score is the length-weighted mean of its lines' forward-backward marginals.

Only document-level labels are available, so line labels are latent: training maximizes the likelihood of
each document's label under that score. Training uses a bounded sample; scoring is one pass without a shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.llm.batches import map_texts, sizes_to_offsets
from tableferry.llm.learning import sample_labelled_docs, minimize
from tableferry.llm.line_chain import LineChains
from tableferry.llm.line_features import (
    FEATURE_NAMES,
    LineFeatures,
    extract_line_features,
)

# Feature weights for the current, previous and next line, followed by the four transition weights.
N_PARAMETERS = 3 * len(FEATURE_NAMES) + 4

_PERTURBATION = 1e-5


@dataclass(frozen=True)
class QualityTrainingConfig:
    """Training settings. At most ``max_examples`` documents are sampled, and those over ``max_lines`` are dropped.

    ``label_noise`` is the assumed fraction of incorrect labels, which makes the fit robust to mislabelled examples.
    """

    max_examples: int = 4_000
    max_lines: int = 250
    label_noise: float = 0.02
    penalty: float = 0.03


@dataclass(frozen=True)
class QualityModel:
    """A fitted CRF. Texts are never truncated, and a null or empty text is treated as one empty line."""

    parameters: np.ndarray

    def score(self, text: Column | str) -> Column:
        """Return the expected fraction of characters in good lines. An empty line counts as one character."""
        return map_texts(text, partial(_score_documents, self.parameters), "double")

    def line_scores(self, text: Column | str) -> Column:
        """Return the probability that each line is good. Lines scoring at least 0.5 are classified as good."""
        return map_texts(text, partial(_score_lines, self.parameters), "array<double>")


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "quality",
    training: QualityTrainingConfig = QualityTrainingConfig(),
) -> QualityModel:
    """Fit a model on a sample of labelled documents. See ``sample_labelled_docs`` for edge-case handling.

    With no examples, every score is 0.5. With only one class, every score is biased towards that class.
    """
    sample = sample_labelled_docs(docs, labels, label_column, training.max_examples)
    examples = sample.where(F.regexp_count("text", F.lit("\n")) < training.max_lines)
    features_df = examples.select(
        "place",
        "label",
        map_texts("text", _pack_line_features, "array<float>").alias("lines"),
    )
    table = features_df.toArrow().sort_by("place")
    crf = LineRandomField(_unpack_line_features(table["lines"].combine_chunks()))
    objective = partial(crf.loss, table["label"].to_numpy(), training)
    return QualityModel(
        minimize(objective, np.zeros(N_PARAMETERS), max_steps=80, tolerance=1e-5)
    )


class LineRandomField:
    """A linear-chain CRF over the lines of a batch of documents."""

    def __init__(self, lines: LineFeatures):
        self._features = lines.features.astype(np.float64)
        self._chains = LineChains(lines.offsets)
        weights = np.maximum(lines.lengths, 1)
        self._shares = (
            weights / np.bincount(self._chains.owner, weights)[self._chains.owner]
        )

    def good_lines(self, parameters: np.ndarray) -> np.ndarray:
        """Return the marginal probability that each line is good."""
        return self._chains.marginals(*self._potentials(parameters))[:, 1].sum(axis=0)

    def by_document(self, line_probs: np.ndarray) -> np.ndarray:
        """Return each document's length-weighted mean line probability."""
        return np.clip(np.bincount(self._chains.owner, self._shares * line_probs), 0, 1)

    def loss(
        self,
        labels: np.ndarray,
        training: QualityTrainingConfig,
        parameters: np.ndarray,
    ) -> tuple[float, np.ndarray]:
        """Return the L2-regularized negative log-likelihood of the document labels, and its gradient.

        The gradient of a loss on marginals is the change in expected feature counts when the line scores are
        perturbed along the loss's derivative (Domke, 2010), so it takes one extra forward-backward pass.
        """
        chains, (scores, transitions) = self._chains, self._potentials(parameters)
        joint = chains.marginals(scores, transitions)
        smoothed_labels = (2 * labels - 1) * (1 - 2 * training.label_noise)
        likelihood = 0.5 + smoothed_labels * (
            self.by_document(joint[:, 1].sum(axis=0)) - 0.5
        )

        marginal_grad = -(smoothed_labels / likelihood)[chains.owner] * self._shares
        finite_diff = (
            chains.marginals(scores + _PERTURBATION * marginal_grad, transitions)
            - joint
        ) / _PERTURBATION
        score_grad = finite_diff[:, 1].sum(axis=0)
        weight_grad = (
            np.stack(
                [score_grad, chains.following(score_grad), chains.previous(score_grad)]
            )
            @ self._features
        )
        gradient = np.append(weight_grad, finite_diff @ (chains.n_before > 0))
        l2_grad = training.penalty * parameters
        return l2_grad @ parameters / 2 - np.log(likelihood).sum(), gradient + l2_grad

    def _potentials(self, parameters: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        as_current, as_previous, as_following = (
            parameters[:-4].reshape(3, -1) @ self._features.T
        )
        scores = (
            as_current
            + self._chains.previous(as_previous)
            + self._chains.following(as_following)
        )
        return scores, parameters[-4:].reshape(2, 2)


def _score_documents(parameters: np.ndarray, texts: pa.BinaryArray) -> pa.Array:
    crf = LineRandomField(extract_line_features(texts))
    return pa.array(crf.by_document(crf.good_lines(parameters)))


def _score_lines(parameters: np.ndarray, texts: pa.BinaryArray) -> pa.Array:
    lines = extract_line_features(texts)
    return pa.ListArray.from_arrays(
        lines.offsets, LineRandomField(lines).good_lines(parameters)
    )


def _pack_line_features(texts: pa.BinaryArray) -> pa.Array:
    """Flatten each text's line features and line lengths into a single list."""
    lines = extract_line_features(texts)
    matrix = np.column_stack([lines.features, lines.lengths]).astype(np.float32)
    return pa.ListArray.from_arrays(lines.offsets * matrix.shape[1], matrix.ravel())


def _unpack_line_features(packed: pa.ListArray) -> LineFeatures:
    width = len(FEATURE_NAMES) + 1
    matrix = packed.flatten().to_numpy().reshape(-1, width)
    return LineFeatures(
        matrix[:, :-1],
        matrix[:, -1],
        sizes_to_offsets(packed.value_lengths().to_numpy()) // width,
    )
