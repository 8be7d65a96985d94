"""Links 64-bit fingerprints within a Hamming distance, using the pigeonring principle (Qin and Xiao, 2018).

The bits are arranged in a ring of m segments. If two fingerprints differ in at most d bits, there is a starting
segment from which every chain of l consecutive segments has at most l * d / m differing bits. Short chains have a
budget of zero, so their bits serve as a blocking key. Longer chains prune candidates before the full distance check.

Oversized buckets are split recursively without losing matches: the remaining bits form a new ring, to which the
same principle applies.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, count, groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import (
    collect_metadata,
    materialize,
    create_local_dataframe,
    union_all,
)
from tableferry.llm.batches import slice_by_key
from tableferry.operators.lookup import Lookup, join_lookups, materialize_keys


@dataclass(frozen=True)
class PigeonringConfig:
    """Pigeonring settings. More ``segments`` give longer keys, but each fingerprint is shuffled once per segment.

    Chains are numbered like the nodes of a tree. The children of chain ``c``, which split its buckets, start at
    ``c * segments + 1``. Chain 0 is the root, a single bucket containing all fingerprints.
    """

    max_distance: int = 2
    segments: int = 16
    max_bucket_rows: int = 2048

    def __post_init__(self):
        if not 0 <= self.max_distance < self.segments <= 64:
            raise ValueError(
                "A ring needs more segments than the distance allows differences, and at most 64."
            )
        if self.max_bucket_rows < 2 ** math.ceil(
            self.segments / self.budgets().count(0)
        ):
            raise ValueError(
                "Buckets this small may have too few free bits to be split."
            )

    def budgets(self) -> list[int]:
        """Return the maximum number of differing bits for each chain length, starting at one segment."""
        return [
            length * self.max_distance // self.segments
            for length in range(1, self.segments + 1)
        ]

    def children(self, chain: int) -> range:
        return range(chain * self.segments + 1, (chain + 1) * self.segments + 1)

    def masks(self, chain: int) -> list[int]:
        """Return the bitmask of the longest chain for each budget from zero up. The first selects the bucket key."""
        if chain == 0:
            return [0]
        parent, start = divmod(chain - 1, self.segments)
        parent_mask = self.masks(parent)[0]
        free_bits = [1 << bit for bit in range(64) if not parent_mask >> bit & 1]
        boundaries = (
            len(free_bits) * i // self.segments for i in range(self.segments + 1)
        )
        segment_masks = [sum(free_bits[low:high]) for low, high in pairwise(boundaries)]
        chain_masks = (
            parent_mask | bits
            for bits in accumulate(segment_masks[start:] + segment_masks[:start])
        )
        return list(dict(zip(self.budgets(), chain_masks, strict=True)).values())


def find_near_duplicate_edges(
    fingerprints: DataFrame, ring: PigeonringConfig
) -> DataFrame:
    """Return ``src``, ``dst`` edges that span the near-duplicate components of distinct ``fingerprint`` values.

    Each bucket emits one edge per linked fingerprint rather than all matching pairs.
    """
    spark = fingerprints.sparkSession
    pending_df, parents, bucketed_dfs = (
        fingerprints.selectExpr("fingerprint", "0L AS chain"),
        [0],
        [],
    )
    while parents:
        key_masks = [
            (chain, _to_signed_int64(ring.masks(chain)[0]))
            for parent in parents
            for chain in ring.children(parent)
        ]
        children_expr = f"explode(sequence(chain * {ring.segments} + 1, (chain + 1) * {ring.segments})) AS chain"
        entries = (
            pending_df.selectExpr("fingerprint", children_expr)
            .join(
                F.broadcast(
                    create_local_dataframe(spark, key_masks, "chain long, mask long")
                ),
                "chain",
            )
            .selectExpr("chain", "fingerprint & mask AS bucket", "fingerprint")
        )
        bucket_sizes = entries.groupBy(
            F.col("chain").alias("key_0"), F.col("bucket").alias("key_1")
        ).count()
        oversized_buckets = materialize_keys(
            bucket_sizes.where(F.col("count") > ring.max_bucket_rows)
        )
        parents = [
            chain
            for (chain,) in collect_metadata(
                oversized_buckets.select("key_0").distinct()
            )
        ]
        if parents:
            flagged_df = join_lookups(
                entries, {"is_crowded": Lookup(["chain", "bucket"], oversized_buckets)}
            )
            pending_df = materialize(flagged_df.where("is_crowded"))
            entries = flagged_df.where("is_crowded IS NULL").drop("is_crowded")
        bucketed_dfs.append(entries)
    buckets = (
        union_all(bucketed_dfs)
        .repartition("chain", "bucket")
        .sortWithinPartitions("chain", "bucket")
    )
    return buckets.mapInArrow(partial(_link_buckets, ring), "src long, dst long")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _link_buckets(
    ring: PigeonringConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield edges from sorted entries. Each batch's last bucket is buffered, since it may continue in the next."""
    for (chain,), slices in groupby(
        slice_by_key(batches, "chain"), lambda item: item[0]
    ):
        masks = np.array(ring.masks(chain), np.uint64)
        buffered = np.empty(0, np.uint64)
        for _, entries in slices:
            values = np.concatenate(
                [buffered, entries["fingerprint"].to_numpy().view(np.uint64)]
            )
            in_last_bucket = (values ^ values[-1]) & masks[0] == 0
            buffered = values[in_last_bucket]
            yield _spanning_edges(values[~in_last_bucket], masks)
        yield _spanning_edges(buffered, masks)


def _spanning_edges(values: np.ndarray, masks: np.ndarray) -> pa.RecordBatch:
    """Build a spanning forest of near duplicates by comparing each bucket's fingerprints at increasing offsets."""
    roots = np.arange(len(values))
    active = np.arange(len(values))
    for offset in count(1):
        active = active[active + offset < len(values)]
        active = active[(values[active] ^ values[active + offset]) & masks[0] == 0]
        if not len(active):
            break
        candidates = active[roots[active] != roots[active + offset]]
        # The last chain is the whole ring, so its budget is the full Hamming distance check.
        for budget, mask in enumerate(masks[1:], 1):
            candidates = candidates[
                np.bitwise_count(
                    (values[candidates] ^ values[candidates + offset]) & mask
                )
                <= budget
            ]
        roots = _union_sets(roots, candidates, candidates + offset)
    is_non_root = roots != np.arange(len(values))
    signed = values.view(np.int64)
    return pa.record_batch(
        [signed[is_non_root], signed[roots[is_non_root]]], ["src", "dst"]
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each (``left``, ``right``) pair and return every element's root."""
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots
