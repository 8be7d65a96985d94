"""Score toxicity with a linear classifier on character n-grams, scaled by naive Bayes log-count ratios.

Follows Wang and Manning (2012), using logistic loss. Each hashed n-gram yields two features, both scaled by its
log-count ratio: its count and its length-normalized rate. This lets the model distinguish terms that are toxic on any
occurrence from terms that matter only at high frequency.

Spark counts n-grams over a bounded sample and selects the informative ones as features for training. Scoring takes a
single pass with no shuffle.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import materialize
from tableferry.llm.batches import (
    slice_by_bytes,
    decode_texts,
    map_texts,
    sizes_to_offsets,
    to_utf8,
)
from tableferry.llm.learning import sample_labelled_docs, minimize, sigmoid
from tableferry.llm.ngrams import N_BUCKETS, NgramCounter

THRESHOLD = 0.7

PASSAGE_CHARS = 2_000

_BATCH_BYTES = 2**17
_PASSAGE_BATCH_SIZE = 100

# Fixed-point scale: rates are summed as integers so that the model doesn't depend on summation order.
_STEPS_PER_UNIT = 64


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Training settings. Uses at most ``max_examples`` documents, excluding those longer than ``max_chars``.

    Training holds at most ``max_examples * max_features`` entries in memory.

    Beyond the top ``min_features``, an n-gram is selected only if the G statistic of its per-class counts is at least
    ``min_evidence``. Otherwise, spurious correlations would accumulate over a long text and determine the prediction.
    """

    ngram_sizes: tuple[int, ...] = (4, 5, 6, 7)
    max_examples: int = 20_000
    max_chars: int = 100_000
    min_features: int = 32
    max_features: int = 4_096
    min_evidence: float = 12.0
    smoothing: float = 1.0
    penalty: float = 3.0


@dataclass(frozen=True)
class ToxicityModel:
    """A trained classifier: n-gram hash buckets, each with a log-count ratio and two feature weights."""

    ngram_sizes: tuple[int, ...]
    buckets: np.ndarray
    ratios: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, text: Column | str, passage_chars: int = PASSAGE_CHARS) -> Column:
        """Return the probability that a text is toxic, assuming equal class priors.

        A text longer than ``passage_chars`` is split evenly into passages and gets the maximum passage score, so length
        cannot dilute toxic content. A null or empty text has no features and is scored on the bias alone.
        """
        counter = NgramCounter(self.ngram_sizes, self.buckets)
        score_batch = partial(
            _score_texts,
            counter,
            self.ratios[:, None] * self.weights,
            self.bias,
            passage_chars,
        )
        return map_texts(text, score_batch, "double", _BATCH_BYTES)


class _Examples(NamedTuple):
    """A sparse batch of labelled examples, each with ``n_entries`` consecutive (n-gram index, count, rate) entries."""

    labels: np.ndarray
    n_entries: np.ndarray
    ngrams: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch) -> _Examples:
        ngrams, *values = (
            field.to_numpy() for field in batch["entries"].flatten().flatten()
        )
        return cls(
            batch["label"].to_numpy(),
            batch["entries"].value_lengths().to_numpy(),
            ngrams,
            np.stack(values),
        )


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    label_column: str = "toxic",
    training: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Train a model on a labelled sample. See ``sample_labelled_docs`` for how edge-case rows are handled.

    Classes are weighted equally. With no examples every score is 0.5; with only one class, scores are biased toward it.
    """
    sample = sample_labelled_docs(docs, labels, label_column, training.max_examples)
    examples = sample.where(F.length("text") <= training.max_chars)
    buckets, ratios = _select_informative_ngrams(examples, training)
    extract_entries = partial(
        _extract_ngram_entries, NgramCounter(training.ngram_sizes, buckets)
    )
    entries = map_texts(
        "text",
        extract_entries,
        "array<struct<ngram int, count float, rate float>>",
        _BATCH_BYTES,
    )
    table = (
        examples.select("place", "label", entries.alias("entries"))
        .toArrow()
        .sort_by("place")
    )

    class_sizes = np.bincount(table["label"].to_numpy(), minlength=2)
    blocks = [_Examples.of(batch) for batch in table.to_batches(max_chunksize=1024)]
    loss_fn = partial(
        _logistic_loss,
        blocks,
        class_sizes.max() / np.maximum(class_sizes, 1),
        ratios,
        training.penalty,
    )
    fitted = minimize(
        loss_fn, np.zeros(2 * len(buckets) + 1), max_steps=100, tolerance=1e-5
    )
    return ToxicityModel(
        training.ngram_sizes,
        buckets,
        ratios,
        fitted[:-1].reshape(2, -1).T,
        float(fitted[-1]),
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose text scores below ``threshold``, preserving duplicates and all columns."""
    return docs.where(model.score("text") < threshold)


def _extract_ngram_entries(counter: NgramCounter, texts: pa.BinaryArray) -> pa.Array:
    counts = counter.count(decode_texts(texts))
    fields = [counts.ngram.astype(np.int32), *counts.values.astype(np.float32).T]
    entries = pa.StructArray.from_arrays(fields, ["ngram", "count", "rate"])
    return pa.ListArray.from_arrays(
        np.searchsorted(counts.text, np.arange(len(texts) + 1)), entries
    )


def _split_passages(text: str, size: int) -> list[str]:
    """Split a text evenly into passages of up to about ``size`` characters, breaking at the next space if one is near."""
    n_passages = math.ceil(len(text) / size)
    even_offsets = (len(text) * i // n_passages for i in range(1, n_passages))
    boundaries = (
        max(offset, text.find(" ", offset, offset + size // 10))
        for offset in even_offsets
    )
    return [text[start:stop] for start, stop in pairwise([0, *boundaries, len(text)])]


def _score_texts(
    counter: NgramCounter,
    effects: np.ndarray,
    bias: float,
    size: int,
    texts: pa.BinaryArray,
) -> pa.Array:
    passages_by_text = [_split_passages(text, size) for text in decode_texts(texts)]
    passages = list(chain.from_iterable(passages_by_text))
    logits = np.full(len(passages), bias)
    for start in range(0, len(passages), _PASSAGE_BATCH_SIZE):
        counts = counter.count(passages[start : start + _PASSAGE_BATCH_SIZE])
        np.add.at(
            logits,
            start + counts.text,
            (effects[counts.ngram] * counts.values).sum(axis=1),
        )
    return pa.array(
        sigmoid(
            np.maximum.reduceat(
                logits, sizes_to_offsets(list(map(len, passages_by_text)))[:-1]
            )
        )
    )


def _sum_by_class(
    counter: NgramCounter, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum a partition's n-gram rates by hash bucket and class (clean or toxic)."""
    sums = np.zeros(2 * N_BUCKETS, np.int32)
    for batch in batches:
        labels = batch["label"].to_numpy()
        for texts in slice_by_bytes(batch["text"], _BATCH_BYTES):
            counts = counter.count(decode_texts(texts))
            quantized_rates = np.rint(counts.values[:, 1] * _STEPS_PER_UNIT).astype(
                np.int32
            )
            np.add.at(
                sums, labels[counts.text] * N_BUCKETS + counts.ngram, quantized_rates
            )
            labels = labels[len(texts) :]
    clean, toxic = sums.reshape(2, -1)
    nonzero_buckets = np.flatnonzero(np.logical_or(clean, toxic))
    yield pa.record_batch(
        [nonzero_buckets, clean[nonzero_buckets], toxic[nonzero_buckets]],
        ["bucket", "clean", "toxic"],
    )


def _select_informative_ngrams(
    examples: DataFrame, training: ToxicityTrainingConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return the most discriminative hash buckets, in ascending order, and their log-count ratios."""
    counts = materialize(
        examples.select("label", to_utf8("text").alias("text"))
        .mapInArrow(
            partial(_sum_by_class, NgramCounter(training.ngram_sizes)),
            "bucket long, clean int, toxic int",
        )
        .groupBy("bucket")
        .agg(
            *(
                (F.sum(name) / _STEPS_PER_UNIT).alias(name)
                for name in ("clean", "toxic")
            )
        )
    )
    clean, toxic = F.col("clean"), F.col("toxic")
    total_clean, total_toxic = counts.agg(F.sum(clean), F.sum(toxic)).first()
    if not total_clean or not total_toxic:
        return np.empty(0, np.int64), np.empty(0)

    def g_test_term(count: Column, class_total: float) -> Column:
        expected = (clean + toxic) * class_total / (total_clean + total_toxic)
        return F.when(count > 0, 2 * count * F.log(count / expected)).otherwise(0)

    ratio = F.log((toxic + training.smoothing) / total_toxic) - F.log(
        (clean + training.smoothing) / total_clean
    )
    scored = counts.withColumns(
        {
            "evidence": g_test_term(clean, total_clean)
            + g_test_term(toxic, total_toxic),
            "ratio": ratio,
        }
    )
    top_buckets = (
        scored.orderBy(F.desc("evidence"), "bucket")
        .limit(training.max_features)
        .toArrow()
    )
    n_significant = np.count_nonzero(
        top_buckets["evidence"].to_numpy() >= training.min_evidence
    )
    selected = top_buckets[: max(n_significant, training.min_features)].sort_by(
        "bucket"
    )
    return selected["bucket"].to_numpy(), selected["ratio"].to_numpy()


def _logistic_loss(
    blocks: list[_Examples],
    class_weights: np.ndarray,
    ratios: np.ndarray,
    penalty: float,
    fitted: np.ndarray,
) -> tuple[float, np.ndarray]:
    """Return the L2-regularized loss and its gradient. The bias, ``fitted[-1]``, is only weakly regularized."""
    gradient = np.append(np.full(2 * len(ratios), penalty), 0.1) * fitted
    loss = gradient @ fitted / 2
    effects = ratios * fitted[:-1].reshape(2, -1)
    for labels, n_entries, ngrams, values in blocks:
        row_indices, sample_weights = (
            np.repeat(np.arange(len(labels)), n_entries),
            class_weights[labels],
        )
        logits = fitted[-1] + np.bincount(
            row_indices,
            (effects.take(ngrams, axis=1) * values).sum(axis=0),
            len(labels),
        )
        loss += sample_weights @ (np.logaddexp(0, logits) - labels * logits)
        errors = sample_weights * (sigmoid(logits) - labels)
        weight_gradients = [
            ratios * np.bincount(ngrams, weighted, len(ratios))
            for weighted in errors[row_indices] * values
        ]
        gradient += np.append(weight_gradients, errors.sum())
    return loss, gradient
