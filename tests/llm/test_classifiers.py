"""Tests for the quality and toxicity classifiers. All low-quality text and toxic terms here are synthetic."""

import random
import zlib
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry.execution import create_local_dataframe
from tableferry.llm.learning import sample_labelled_docs, minimize
from tableferry.llm.line_chain import LineChains
from tableferry.llm.line_features import FEATURE_NAMES, extract_line_features
from tableferry.llm.ngrams import NgramCounter
from tableferry.llm.quality import (
    N_PARAMETERS,
    LineRandomField,
    QualityTrainingConfig,
    train_quality,
)
from tableferry.llm.toxicity import ToxicityTrainingConfig, drop_toxic, train_toxicity
from tests.helpers import to_multiset, values
from tests.llm.helpers import documents, prose, with_extra_columns, words


def is_held_out(doc_id):
    return zlib.crc32(str(doc_id).encode()) % 3 == 1


def make_labels_df(spark, rows):
    return create_local_dataframe(spark, rows, "doc_id long, mark int")


def score_texts(spark, score_fn, texts):
    return values(
        documents(spark, texts).withColumn("score", score_fn("text")).orderBy("doc_id"),
        "score",
    )


def junk(generator, n_lines):
    return "\n".join(
        " ## ".join(words(generator, generator.randint(3, 20))) for _ in range(n_lines)
    )


@pytest.fixture(scope="module")
def quality_model(spark):
    rng = random.Random(0)
    texts = [(prose if i % 2 else junk)(rng, rng.randint(1, 6)) for i in range(200)]
    return train_quality(
        documents(spark, texts),
        make_labels_df(spark, [(i, i % 2) for i in range(200)]),
        "mark",
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(1)
    texts = [
        f"{prose(rng)} {'zorbix' if i % 4 == 0 else ''} {prose(rng)}"
        for i in range(400)
    ]
    return train_toxicity(
        documents(spark, texts),
        make_labels_df(spark, [(i, int(i % 4 == 0)) for i in range(400)]),
        "mark",
    )


@pytest.mark.parametrize("train", [train_quality, train_toxicity])
def test_training_handles_no_labels_or_single_class(spark, train):
    texts = [None, "", "Some words.", "\n\n", "other ## words"]
    docs = with_extra_columns(
        documents(spark, texts), "label place lines features mark"
    )
    assert score_texts(
        spark, train(docs.limit(0), make_labels_df(spark, []), "mark").score, texts
    ) == pytest.approx([0.5] * 5)
    negatives = with_extra_columns(
        make_labels_df(spark, [(i, 0) for i in range(5)]), "text label"
    )
    model = train(docs, negatives, "mark")
    assert max(score_texts(spark, model.score, texts)) < 0.5
    assert score_texts(spark, model.score, []) == []


def test_sampling_ignores_invalid_labels_and_respects_limit(spark):
    docs = documents(
        spark,
        [(1, "a"), (1, "a"), (2, None), (3, "c"), (4, "d"), (5, "a"), (None, "e")],
    )
    labels = make_labels_df(
        spark, [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (5, 1), (6, 1), (None, 1)]
    )
    assert to_multiset(
        sample_labelled_docs(docs, labels, "mark", 10).drop("place")
    ) == to_multiset([("a", 1), ("", 0)])
    assert sample_labelled_docs(docs, labels, "mark", 1).count() == 1


def test_sampling_keeps_one_document_per_near_duplicate_group(spark):
    rng = random.Random(6)
    original = prose(rng, 20)
    texts = [f"{original} {i}" if i % 2 else prose(rng, 2) for i in range(400)]
    sample = sample_labelled_docs(
        documents(spark, texts),
        make_labels_df(spark, [(i, i % 2) for i in range(400)]),
        "mark",
        1000,
    )
    assert to_multiset(values(sample, "label")) == {0: 200, 1: 1}


def test_minimize_converges_on_rosenbrock_function():
    def rosenbrock(point):
        x, y = point
        return (1 - x) ** 2 + 10 * (y - x * x) ** 2, np.array(
            [2 * (x - 1) - 40 * x * (y - x * x), 20 * (y - x * x)]
        )

    assert minimize(rosenbrock, np.zeros(2), tolerance=1e-12) == pytest.approx(
        [1, 1], abs=1e-3
    )


def test_forward_backward_matches_brute_force_marginals():
    rng = np.random.default_rng(0)
    offsets = [0, 1, 8, 10]
    emissions = rng.normal(size=10)
    transitions = rng.normal(size=(2, 2))
    expected = []
    for start, stop in pairwise(offsets):
        paths = np.array(list(product((0, 1), repeat=stop - start)))
        weights = np.exp(
            paths @ emissions[start:stop]
            + transitions[paths[:, :-1], paths[:, 1:]].sum(axis=1)
        )
        expected.extend(weights @ paths / weights.sum())
    assert LineChains(np.array(offsets)).marginals(emissions, transitions)[:, 1].sum(
        axis=0
    ) == pytest.approx(expected)


def test_random_field_gradient_matches_finite_differences():
    rng = random.Random(2)
    texts = [prose(rng, 3), junk(rng, 4), "", f"{junk(rng, 1)}\n{prose(rng, 2)}"]
    crf = LineRandomField(
        extract_line_features(pa.array([text.encode() for text in texts]))
    )
    labels = np.array([1, 0, 0, 1])
    params = np.random.default_rng(2).normal(scale=0.3, size=N_PARAMETERS)
    loss, gradient = crf.loss(labels, QualityTrainingConfig(), params)
    perturbed_losses = [
        crf.loss(labels, QualityTrainingConfig(), params + step)[0]
        for step in 1e-6 * np.eye(N_PARAMETERS)
    ]
    assert gradient == pytest.approx(
        (np.array(perturbed_losses) - loss) / 1e-6, abs=1e-3
    )


def test_line_features_are_computed_per_document():
    lines = extract_line_features(
        pa.array(["É la la.\n\nÉ la la.".encode(), "É la la.".encode()])
    )
    features = dict(zip(FEATURE_NAMES, lines.features.T.tolist(), strict=True))
    assert (lines.lengths.tolist(), lines.offsets.tolist()) == ([8, 0, 8, 8], [0, 3, 4])
    assert (features["repeats_a_line"], features["ends_with_stop"]) == (
        [0, 0, 1, 0],
        [1, 0, 1, 1],
    )


def test_quality_score_is_length_weighted_mean_of_line_scores(spark, quality_model):
    rng = random.Random(3)
    text = f"{prose(rng, 8)}\n{junk(rng, 8)}"
    (line_scores,) = score_texts(spark, quality_model.line_scores, [text])
    (doc_score,) = score_texts(spark, quality_model.score, [text])
    assert min(line_scores[:6]) > 0.5 > max(line_scores[-6:])
    assert doc_score == pytest.approx(
        np.average(line_scores, weights=list(map(len, text.split("\n"))))
    )


def test_quality_scoring_does_not_truncate_long_texts(spark, quality_model):
    rng = random.Random(4)
    good = f"{prose(rng, 50)}\n"
    bad = f"{junk(rng, 50)}\n"
    scores = score_texts(
        spark,
        quality_model.score,
        [bad * 100 + good * 500, good * 100 + bad * 500, None, ""],
    )
    assert scores[0] > 0.7 and scores[1] < 0.3 and scores[2] == scores[3]


def plain_rates(text, sizes=(4, 5, 6, 7)):
    padded = [f" {word} " for word in text.lower().split()]
    counts = Counter(
        word[i : i + size]
        for word in padded
        for size in sizes
        for i in range(len(word) - size + 1)
    )
    length_norm = np.sqrt(1000 / max(len(" ".join(text.split())) + 2, 500))
    return Counter(
        {ngram: np.log2(1 + count * length_norm) for ngram, count in counts.items()}
    )


def test_ngrams_are_counted_per_document_within_word_boundaries():
    texts = ["Ärger  ärger\nab", "", "𝄞𝄞 cd " * 300, "x"]
    counts = NgramCounter((4, 5, 6, 7)).count(texts)
    for i, text in enumerate(texts):
        assert sorted(counts.values[counts.text == i, 1]) == pytest.approx(
            sorted(plain_rates(text).values())
        )


def test_features_are_scaled_by_their_log_count_ratio(spark):
    texts = ["nice day", "zorbix day", "nice nice", "you zorbix zorbix"]
    labels = make_labels_df(spark, [(i, i % 2) for i in range(4)])
    model = train_toxicity(
        documents(spark, texts), labels, "mark", ToxicityTrainingConfig(min_evidence=0)
    )
    clean, toxic = (
        sum(map(plain_rates, texts[label::2]), Counter()) for label in (0, 1)
    )
    expected = [
        np.log((toxic[ngram] + 1) / toxic.total() * clean.total() / (clean[ngram] + 1))
        for ngram in clean + toxic
    ]
    assert sorted(model.ratios) == pytest.approx(sorted(expected), abs=0.01)


def test_drops_documents_with_one_toxic_term_regardless_of_length(
    spark, toxicity_model
):
    long_text = prose(random.Random(5), 10_000)
    rows = [
        (1, long_text),
        (2, f"{long_text} ZORBIX!"),
        (3, None),
        (4, ""),
        (4, ""),
        (None, "zor"),
        (5, "bix"),
    ]
    docs = with_extra_columns(
        documents(spark, [*rows, (6, "Zorbix")], partitions=1), "score features label"
    )
    assert to_multiset(drop_toxic(docs, toxicity_model)) == to_multiset(
        docs.where("doc_id IS NULL OR doc_id NOT IN (2, 6)")
    )
