"""Approximate nearest neighbour search by cosine similarity, using one ``prefix_forest`` index per shard.

Vectors are shuffled once, hash-partitioned by id into bounded shards, so clusters of similar vectors cause no skew.
Queries are streamed through each shard in blocks. A query ascends the forest until any vector closer than its k-th best
would have been a candidate with the target probability (Aumüller et al., 2019), so recall is independent of the data.

Shards are searched in rounds (waves) of increasing size. Each query uses its k-th best result from earlier waves as a
threshold, so searches stop sooner and shards return only improvements. Shuffle volume per query therefore grows with
the number of waves rather than the number of shards.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.execution import materialize
from tableferry.llm.batches import changes, slice_by_key, concat_ranges
from tableferry.llm.files import SideInput, side_input
from tableferry.llm.prefix_forest import Forest

_QUERY_BATCH_SIZE = 256

# Tolerance for the float32 prefilter, well above the rounding error of a single-precision cosine.
_SCREENING_MARGIN = 1e-3


@dataclass(frozen=True)
class ForestConfig:
    """Search settings. True neighbours are found with probability >= ``recall``; more ``trees`` mean fewer candidates.

    A task holds one shard in memory. Each wave multiplies the number of searched shards by ``wave_growth``.
    """

    recall: float = 0.95
    trees: int = 128
    rows_per_shard: int = 32_768
    wave_growth: int = 32
    seed: int = 0

    def __post_init__(self):
        if not (
            0 < self.recall <= 1
            and 0 < self.trees < 2**15
            and self.rows_per_shard > 0
            and self.wave_growth > 1
        ):
            raise ValueError(
                "Recall must be a probability, trees and shards must have a size, and waves must grow."
            )

    def waves(self, n_shards: int) -> Iterator[range]:
        """Yield the range of shards to search in each wave."""
        start, stop = 0, self.wave_growth
        while start < n_shards:
            yield range(start, min(stop, n_shards))
            start, stop = stop, stop * self.wave_growth


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    shape: ForestConfig = ForestConfig(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k`` as ``query_id``, one-based ``rank``, ``vec_id`` and ``score``.

    The score is the exact cosine similarity in double precision, and ties go to the smaller id. A query never matches
    its own id or a vector of a different dimension. Rows are skipped if their id is null, or if their vector is null,
    zero or has a null or non-finite component. Duplicate ids count once, with their best score. Other columns are
    ignored, and an empty input produces an empty result.
    """
    vectors_df, queries_df = (
        _filter_valid_vectors(df, id_column, vector_column) for df in (vectors, queries)
    )
    n_shards = max(math.ceil(vectors.count() / shape.rows_per_shard), 1)
    sharded_df = vectors_df.withColumn(
        "shard", F.expr(f"int(pmod(xxhash64(id), {n_shards}))")
    )

    def search_wave(shards: range, bounded_queries_df: DataFrame) -> DataFrame:
        search_fn = partial(_search_shard, side_input(bounded_queries_df), k, shape)
        return (
            sharded_df.where(F.col("shard").between(shards[0], shards[-1]))
            .repartitionById(len(shards), "shard")
            .sortWithinPartitions("shard", "dimensions")
            .mapInArrow(search_fn, "query_id long, vec_id long, score double")
        )

    first_wave, *later_waves = shape.waves(n_shards)
    top_k_df = _select_top_k(
        search_wave(
            first_wave,
            queries_df.selectExpr("*", "double('-inf') AS last_score", "0L AS last_id"),
        ),
        k,
    )
    for wave in later_waves:
        top_k_df = materialize(top_k_df)
        kth_best_df = top_k_df.where(F.col("rank") == k).selectExpr(
            "query_id AS id", "score AS last_score", "vec_id AS last_id"
        )
        bounded_df = queries_df.join(kth_best_df, "id", "left").fillna(
            {"last_score": -math.inf, "last_id": 0}
        )
        top_k_df = _select_top_k(
            search_wave(wave, bounded_df).unionByName(top_k_df.drop("rank")), k
        )
    return top_k_df


def _filter_valid_vectors(
    rows: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    vectors_df = rows.select(
        F.col(id_column).cast("long").alias("id"), F.col(vector_column).alias("vector")
    )
    is_finite = "forall(vector, x -> abs(x) < double('inf'))"
    valid_df = vectors_df.where(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x <> 0)"
    )
    return valid_df.withColumn("dimensions", F.size("vector"))


def _select_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    pairs_df = (
        candidates_df.repartition("query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    return pairs_df.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        F.col("rank") <= k
    )


def _search_shard(
    queries: SideInput, k: int, shape: ForestConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Build a forest per shard and vector dimension, and search it for all queries of that dimension."""
    for (_, dimensions), slices in groupby(
        slice_by_key(batches, "shard", "dimensions"), lambda pair: pair[0]
    ):
        shard = _Shard(pa.concat_batches([batch for _, batch in slices]), k, shape)
        for block in queries.blocks():
            matching_queries = block.filter(pc.equal(block["dimensions"], dimensions))
            for start in range(0, len(matching_queries), _QUERY_BATCH_SIZE):
                yield shard.search(matching_queries[start : start + _QUERY_BATCH_SIZE])


class _Shard:
    def __init__(self, rows: pa.RecordBatch, k: int, shape: ForestConfig):
        self._k, self._recall = k, shape.recall
        ids, vectors = _unpack_vectors(rows)
        # Duplicate vectors share one forest entry, which lists their ids in ascending order.
        self._vectors, entry_idx = np.unique(vectors, axis=0, return_inverse=True)
        entry_idx, self._ids = np.unique(np.stack([entry_idx.ravel(), ids]), axis=1)
        self._id_offsets = np.append(np.flatnonzero(changes(entry_idx)), len(entry_idx))
        self._norms = np.linalg.norm(self._vectors, axis=1)
        self._directions = (self._vectors / self._norms[:, None]).astype(np.float32)
        self._forest = Forest(self._vectors, shape.trees, shape.seed)

    def search(self, rows: pa.RecordBatch) -> pa.RecordBatch:
        query_ids, queries = _unpack_vectors(rows)
        bounds = rows["last_score"].to_pylist(), rows["last_id"].to_pylist()
        ids, scores = zip(
            *map(
                self._nearest, query_ids, queries, self._forest.hash(queries), *bounds
            ),
            strict=True,
        )
        columns = [
            np.repeat(query_ids, [len(neighbours) for neighbours in ids]),
            np.concatenate(ids),
            np.concatenate(scores),
        ]
        return pa.record_batch(columns, ["query_id", "vec_id", "score"])

    def _nearest(
        self,
        query_id: int,
        query: np.ndarray,
        query_hashes: np.ndarray,
        kth_score: float,
        kth_id: int,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the ids and scores of up to k vectors that outrank the query's k-th best from earlier waves."""
        ids = np.empty(0, np.int64)
        scores = np.empty(0)
        min_score = kth_score
        unit_query = (query / np.linalg.norm(query)).astype(np.float32)
        for depth, candidates in self._forest.ascend(query_hashes):
            entries = candidates[
                self._directions.take(candidates, axis=0) @ unit_query
                >= min_score - _SCREENING_MARGIN
            ]
            if len(entries):
                new_ids, new_scores = self._contenders(query, entries, min_score)
                is_better = (new_ids != query_id) & (
                    (new_scores > kth_score) | (new_ids < kth_id)
                )
                ids, scores = self._best(
                    np.append(ids, new_ids[is_better]),
                    np.append(scores, new_scores[is_better]),
                )
                min_score = scores[-1] if len(scores) == self._k else kth_score
            if self._forest.chance_to_offer(min_score, depth) >= self._recall:
                break
        return ids, scores

    def _contenders(
        self, query: np.ndarray, entries: np.ndarray, min_score: float
    ) -> tuple[np.ndarray, np.ndarray]:
        # Unlike a matrix product, this rounds each row the same way regardless of its position, which preserves ties.
        scores = (self._vectors[entries] * query).sum(axis=1) / (
            self._norms[entries] * np.linalg.norm(query)
        )
        entries = entries[scores >= min_score]
        scores = scores[scores >= min_score]
        starts = self._id_offsets[entries]
        # Only the first k ids of a duplicated vector can reach the top k. Take one extra in case one is the query's id.
        stops = np.minimum(self._id_offsets[entries + 1], starts + self._k + 1)
        return self._ids[concat_ranges(starts, stops)], np.repeat(
            scores, stops - starts
        )

    def _best(
        self, ids: np.ndarray, scores: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        order = np.lexsort((ids, -scores))
        top_k_idx = order[
            np.sort(np.unique(ids[order], return_index=True)[1])[: self._k]
        ]
        return ids[top_k_idx], scores[top_k_idx]


def _unpack_vectors(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return ids and vectors, each vector scaled by a power of two to keep squares in range and cosines unchanged."""
    vectors = (
        rows["vector"].flatten().to_numpy().astype(np.float64).reshape(len(rows), -1)
    )
    exponents = np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1]
    return rows["id"].to_numpy(), np.ldexp(vectors, -exponents)
