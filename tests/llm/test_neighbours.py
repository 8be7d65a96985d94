import math

import numpy as np
import pytest

from tableferry.execution import create_local_dataframe
from tableferry.llm.neighbours import ForestConfig, find_nearest_neighbours
from tableferry.llm.prefix_forest import HASH_BITS, Forest
from tests.helpers import final_plan
from tests.llm.helpers import with_extra_columns

SMALL_FOREST = ForestConfig(trees=8)


def make_embeddings_df(spark, rows):
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>"
    ).repartition(3)


def collect_ranked_neighbours(result):
    neighbours_by_query = {}
    for row in sorted(result.collect()):
        neighbours_by_query.setdefault(row.query_id, []).append((row.vec_id, row.score))
        assert row["rank"] == len(neighbours_by_query[row.query_id])
    return neighbours_by_query


def recall(neighbours_by_query, ids, vectors, k=5):
    """Return recall@k, asserting that the scores are exact cosine similarities in descending order."""
    ids, unit_vectors = np.array(ids), vectors / np.linalg.norm(
        vectors, axis=1, keepdims=True
    )
    index_by_id = {vec_id: index for index, vec_id in enumerate(ids)}
    hits = 0
    for query_id, neighbours in neighbours_by_query.items():
        cosines = np.where(
            ids == query_id, -2, unit_vectors @ unit_vectors[index_by_id[query_id]]
        )
        scores = [score for _, score in neighbours]
        assert scores == sorted(scores, reverse=True)
        assert scores == pytest.approx(
            [cosines[index_by_id[vec_id]] for vec_id, _ in neighbours], abs=1e-12
        )
        hits += len(set(ids[np.lexsort((ids, -cosines))[:k]]) & set(dict(neighbours)))
    return hits / (k * len(neighbours_by_query))


@pytest.mark.parametrize(("dimensions", "cluster_spread"), [(64, 0), (256, 0), (32, 3)])
def test_multi_wave_search_has_high_recall_across_distributions(
    spark, dimensions, cluster_spread
):
    rng = np.random.default_rng(1)
    centres = cluster_spread * rng.standard_normal((20, dimensions))
    vectors = rng.standard_normal((6000, dimensions)) + rng.choice(centres, 6000)
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    config = ForestConfig(trees=32, rows_per_shard=1200, wave_growth=2)
    neighbours_by_query = collect_ranked_neighbours(
        find_nearest_neighbours(df, df.where("vec_id % 40 = 0"), 5, config)
    )
    assert (
        len(neighbours_by_query) == 150
        and recall(neighbours_by_query, range(len(vectors)), vectors) >= 0.9
    )


def test_ascend_yields_each_row_at_its_longest_prefix_match_depth():
    vectors = np.random.default_rng(2).standard_normal((500, 16))
    forest = Forest(vectors[1:], trees=8, seed=0)
    query_hashes, *row_hashes = forest.hash(vectors).tolist()
    prefix_lengths = [
        HASH_BITS - min(map(int.__xor__, query_hashes, hashes)).bit_length()
        for hashes in row_hashes
    ]
    candidates = [
        (depth, row)
        for depth, rows in forest.ascend(np.array(query_hashes))
        for row in rows
    ]
    assert candidates == sorted(
        zip(prefix_lengths, range(499), strict=True),
        key=lambda candidate: -candidate[0],
    )
    assert next(forest.ascend(np.array(query_hashes)))[0] == max(prefix_lengths)


def test_ignores_invalid_vectors_and_breaks_ties_by_smallest_id(spark):
    valid = [
        (1, [1.0, 0.0]),
        (5, [2.0, 0.0]),
        (3, [1e300, 0.0]),
        (3, [1e300, 0.0]),
        (4, [0.0, 1e-300]),
    ]
    invalid = [
        (6, None),
        (7, [0.0, 0.0]),
        (8, [1.0, None]),
        (9, [math.nan, 1.0]),
        (10, [math.inf, 1.0]),
        (11, []),
    ]
    df = make_embeddings_df(
        spark, [*valid, *invalid, (None, [1.0, 0.0]), (12, [1.0, 0.0, 0.0])]
    )
    df = with_extra_columns(
        df, "id vector shard dimensions is_query score rank query_id"
    )
    assert collect_ranked_neighbours(
        find_nearest_neighbours(df, df, 5, SMALL_FOREST)
    ) == {
        1: [(3, 1.0), (5, 1.0), (4, 0.0)],
        3: [(1, 1.0), (5, 1.0), (4, 0.0)],
        4: [(1, 0.0), (3, 0.0), (5, 0.0)],
        5: [(1, 1.0), (3, 1.0), (4, 0.0)],
    }


def test_large_duplicate_group_returns_smallest_ids_across_shards(spark):
    vectors = np.random.default_rng(3).standard_normal((900, 8))
    vectors[::3] = vectors[0]
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    config = ForestConfig(trees=8, rows_per_shard=100, wave_growth=3)
    result = find_nearest_neighbours(df, df.where("vec_id IN (3, 600)"), 3, config)
    assert {
        query_id: list(dict(neighbours))
        for query_id, neighbours in collect_ranked_neighbours(result).items()
    } == {3: [0, 6, 9], 600: [0, 3, 6]}
    assert "Join" not in final_plan(result)


def test_handles_empty_inputs(spark):
    df = make_embeddings_df(spark, [(1, [1.0])])
    for vectors, queries in [(df, df), (df.limit(0), df), (df, df.limit(0))]:
        result = find_nearest_neighbours(vectors, queries, 5, SMALL_FOREST)
        assert result.dtypes == [
            ("query_id", "bigint"),
            ("rank", "int"),
            ("vec_id", "bigint"),
            ("score", "double"),
        ]
        assert result.collect() == []
