import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableferry.execution import materialize, create_local_dataframe
from tableferry.llm.mixing import (
    MixtureLevel,
    Mixture,
    count_tokens,
    compute_leaf_budgets,
    mix_documents,
    plan_mixture,
)
from tests.helpers import to_multiset, final_plan
from tests.llm.helpers import with_extra_columns

SAMPLING_HASH_EXPR = "shiftrightunsigned(xxhash64(7, epoch, doc_id), 1)"
LEVELS = [
    MixtureLevel("domain", {"web": 3, "books": 1}),
    MixtureLevel("lang", {"xx": 0}),
    MixtureLevel("source"),
]


def corpus(spark, rows):
    schema = "doc_id long, domain string, lang string, source string, size long"
    return (
        create_local_dataframe(spark, rows, schema)
        .withColumn("text", F.expr("concat('text ', size)"))
        .repartition(3)
    )


def budgets(spark, token_counts, **mixture_kwargs):
    mixture = Mixture(LEVELS, **mixture_kwargs)
    docs = corpus(
        spark,
        [
            (doc_id, *leaf.split(), size)
            for doc_id, (leaf, size) in enumerate(token_counts.items())
        ],
    )
    budgets_df = compute_leaf_budgets(
        count_tokens(docs, mixture, F.col("size")), mixture
    )
    return {" ".join(row.path): row.budget for row in budgets_df.collect()}


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    token_counts = {
        "web en a": 50,
        "web en b": 9000,
        "web de c": 9000,
        "books en d": 9000,
    }
    assert budgets(spark, token_counts, tokens=800) == {
        "web en a": 50,
        "web en b": 250,
        "web de c": 300,
        "books en d": 200,
    }
    token_counts["web en b"] = 100
    assert budgets(spark, token_counts, tokens=800) == {
        "web en a": 50,
        "web en b": 100,
        "web de c": 450,
        "books en d": 200,
    }
    token_counts["web de c"] = 10
    assert budgets(spark, token_counts, tokens=800) == {
        "web en a": 50,
        "web en b": 100,
        "web de c": 10,
        "books en d": 640,
    }


def test_epochs_multiply_available_tokens_and_zero_weight_is_excluded(spark):
    token_counts = {"web en a": 50, "web xx b": 9000, "books en c": 7}
    assert budgets(spark, token_counts, tokens=10**6, max_epochs=3) == {
        "web en a": 150,
        "books en c": 21,
    }


def test_rounded_budgets_sum_to_total(spark):
    leaf_budgets = budgets(spark, {f"web en {i}": 1000 for i in range(7)}, tokens=1000)
    assert sum(leaf_budgets.values()) == 1000 and set(leaf_budgets.values()) == {
        142,
        143,
    }


@pytest.mark.parametrize("rows_per_range", [4, 1000])
def test_each_leaf_fills_its_budget_in_epoch_and_seeded_hash_order(
    spark, rows_per_range
):
    rng = random.Random(0)
    leaves = [("web", "en", "hot")] * 8 + [
        ("web", "en", "rare"),
        ("web", "de", "a"),
        ("books", "en", "b"),
    ]
    rows = [(doc_id, *rng.choice(leaves), rng.randint(1, 90)) for doc_id in range(600)]
    docs = corpus(spark, rows)
    mixture = Mixture(LEVELS, share=0.9, max_epochs=3, seed=7)
    candidates = (
        docs.selectExpr("*", "explode(sequence(0, 2)) AS epoch")
        .orderBy("epoch", F.expr(SAMPLING_HASH_EXPR), "doc_id")
        .collect()
    )

    expected = []
    for leaf in compute_leaf_budgets(
        count_tokens(docs, mixture, F.col("size")), mixture
    ).collect():
        remaining_budget = leaf.budget
        for doc in (
            doc
            for doc in candidates
            if list(doc[1:4]) == leaf.path and remaining_budget > 0
        ):
            expected.append(
                (
                    doc.doc_id,
                    leaf.path,
                    doc.epoch,
                    doc.size,
                    min(doc.size, remaining_budget),
                )
            )
            remaining_budget -= doc.size
    assert {epoch for _, _, epoch, _, _ in expected} == {0, 1, 2}
    assert sum(used for *_, used in expected) == round(
        0.9 * sum(size for *_, size in rows)
    )
    assert to_multiset(
        plan_mixture(docs, mixture, F.col("size"), rows_per_range)
    ) == to_multiset(expected)


def test_mixed_documents_match_plan_and_vary_by_seed(spark):
    docs = corpus(
        spark,
        [
            (doc_id, "web" if doc_id < 20 else "books", "en", "a", 10)
            for doc_id in range(100)
        ],
    )
    mixture, reseeded_mixture = (
        Mixture(LEVELS, tokens=400, max_epochs=2, seed=seed) for seed in (1, 2)
    )
    mixed = to_multiset(mix_documents(docs, mixture, F.col("size")))
    assert mixed == to_multiset(
        plan_mixture(docs, mixture, F.col("size")).select("doc_id").join(docs, "doc_id")
    )
    assert Counter(row[1] for row in mixed.elements()) == {"web": 30, "books": 10}
    reseeded_df = mix_documents(materialize(docs), reseeded_mixture, F.col("size"))
    assert mixed != to_multiset(
        reseeded_df
    ) and "Exchange hashpartitioning" not in final_plan(reseeded_df)


def test_handles_edge_case_rows(spark):
    selected = [
        (1, None, None, None, 5),
        (2, "web", "en", "a", 10**9),
        (3, "web", "de", "", 4),
    ]
    excluded = [
        selected[1],
        (3, "web", "en", "a", 9),
        (None, "web", "en", "a", 5),
        (4, *"abc", 0),
        (5, *"abc", None),
    ]
    docs = with_extra_columns(
        corpus(spark, selected + excluded),
        "path row place count epoch n_tokens draw leaf last key_0",
    )
    mixture = Mixture(LEVELS, share=5, max_epochs=2)
    plan = plan_mixture(docs, mixture, F.col("size"))
    assert to_multiset(plan) == to_multiset(
        (row[0], row[1:4], epoch, row[4], row[4])
        for row in selected
        for epoch in (0, 1)
    )
    mixed = mix_documents(docs, mixture, F.col("size"))
    assert mixed.columns == docs.columns
    assert to_multiset(mixed.select(docs.columns[:5])) == to_multiset(selected * 2)


def test_handles_empty_input_or_zero_budget(spark):
    assert (
        mix_documents(corpus(spark, []), Mixture(LEVELS), F.col("size")).collect() == []
    )
    docs = corpus(spark, [(1, "web", "en", "a", 5)])
    assert plan_mixture(docs, Mixture(LEVELS, tokens=0), F.col("size")).collect() == []


def test_rejects_invalid_mixtures():
    for factory in (
        lambda: MixtureLevel("lang", {"en": -1}),
        lambda: Mixture([]),
        lambda: Mixture(LEVELS, max_epochs=0),
    ):
        with pytest.raises(ValueError):
            factory()
