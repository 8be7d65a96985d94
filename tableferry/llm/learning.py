"""Shared classifier utilities: a deterministic held-out fold, a bounded training sample and an optimizer."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import materialize

Objective = Callable[[np.ndarray], tuple[float, np.ndarray]]

_SHINGLE_WORDS = 5
_SKETCH_SIZE = 3


def is_held_out(n_folds: int = 3, held_out_fold: int = 1) -> Column:
    """Return whether a row's ``doc_id`` is in the fold excluded from training. Null ids are never held out."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(held_out_fold)


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, label_column: str, max_examples: int
) -> DataFrame:
    """Return the ``text`` and ``label`` of at most ``max_examples`` documents, sampled by id hash.

    Null ids and labels other than 0 and 1 are ignored. Ids are deduplicated, with conflicting labels resolved to 1.
    Exact duplicates and most near-duplicates with the same label are also removed, so that a large cluster cannot
    dominate training. Only sampled texts are shuffled. ``place`` is a sort key that is independent of partitioning.
    """
    label = F.col(label_column)
    valid_labels_df = labels.where(label.isin(0, 1)).select(
        "doc_id", label.cast("int").alias("label")
    )
    doc_labels_df = (
        valid_labels_df.join(docs.select("doc_id"), "doc_id", "left_semi")
        .groupBy("doc_id")
        .max("label")
    )
    sample_df = (
        doc_labels_df.toDF("doc_id", "label")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    texts_df = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(sample_df), "doc_id"
    )
    examples_df = materialize(
        texts_df.groupBy(F.col("doc_id").alias("place"), "label").agg(
            F.max("text").alias("text")
        )
    )
    deduplicated_df = materialize(_deduplicate_by_minhash(examples_df))
    return examples_df.join(F.broadcast(deduplicated_df), "place").select(
        "text", "label", "place"
    )


def _deduplicate_by_minhash(examples_df: DataFrame) -> DataFrame:
    """Return the ``place`` of each example that shares no MinHash value with an earlier one of the same label."""
    starts = f"sequence(1, greatest(size(words) - {_SHINGLE_WORDS - 1}, 1))"
    minhash_exprs = [
        f"array_min(transform(shingles, shingle -> xxhash64({seed}, shingle)))"
        for seed in range(_SKETCH_SIZE)
    ]
    minhashes_df = (
        examples_df.selectExpr("place", "label", r"split(text, '\\s+') AS words")
        .withColumn(
            "shingles",
            F.expr(
                f"transform({starts}, at -> xxhash64(slice(words, at, {_SHINGLE_WORDS})))"
            ),
        )
        .selectExpr(
            "place",
            "label",
            f"posexplode(array({', '.join(minhash_exprs)})) AS (seed, lowest)",
        )
    )
    first_per_hash_df = minhashes_df.groupBy("label", "seed", "lowest").agg(
        F.min("place").alias("place")
    )
    return (
        first_per_hash_df.groupBy("place")
        .count()
        .where(F.col("count") == _SKETCH_SIZE)
        .select("place")
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Convert logits to probabilities without overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def minimize(
    objective: Objective, x0: np.ndarray, max_steps: int = 200, tolerance: float = 1e-6
) -> np.ndarray:
    """Find a local minimum using L-BFGS with backtracking line search. ``objective`` returns (value, gradient)."""
    x, (value, gradient) = x0, objective(x0)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    for _ in range(max_steps):
        step = -_apply_inverse_hessian(gradient, history)
        for _ in range(40):
            new_value, new_gradient = objective(x + step)
            if new_value <= value + 1e-4 * (gradient @ step):
                break
            step /= 2
        else:
            return x
        if step @ (new_gradient - gradient) > 1e-12:
            history.append((step, new_gradient - gradient))
        improvement = value - new_value
        x = x + step
        value = new_value
        gradient = new_gradient
        if improvement <= tolerance * max(abs(value), 1):
            break
    return x


def _apply_inverse_hessian(
    gradient: np.ndarray, history: deque[tuple[np.ndarray, np.ndarray]]
) -> np.ndarray:
    """Run the L-BFGS two-loop recursion over the history of steps and gradient differences."""
    if not history:
        return gradient / max(np.linalg.norm(gradient), 1)
    direction, alphas = gradient.copy(), []
    for step, grad_diff in reversed(history):
        alphas.append(step @ direction / (step @ grad_diff))
        direction -= alphas[-1] * grad_diff
    step, grad_diff = history[-1]
    direction *= step @ grad_diff / (grad_diff @ grad_diff)
    for (step, grad_diff), alpha in zip(history, reversed(alphas), strict=True):
        direction += (alpha - grad_diff @ direction / (step @ grad_diff)) * step
    return direction
