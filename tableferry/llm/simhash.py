"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Texts are read once. Fingerprints are deduplicated before comparison, so a group of exact duplicates costs one entry
regardless of its size. ``pigeonring`` links the distinct fingerprints, and joins find the connected components.
"""

from __future__ import annotations

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.execution import materialize
from tableferry.llm.batches import map_texts
from tableferry.llm.pigeonring import PigeonringConfig, find_near_duplicate_edges
from tableferry.operators.graph import symmetrize_edges, label_connected_components
from tableferry.operators.lookup import Lookup, join_lookups, materialize_keys

SHINGLE_WORDS = 3
HASH_SEED = 42

_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash as a long: the bits set in more than half of the XXH64 shingle hashes, repeats included.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text shorter than a shingle is treated as
    one shingle. A null text, or one with no words, has a fingerprint of zero.
    """
    return map_texts(text, partial(_compute_fingerprints, shingle_words), "long")


def _compute_fingerprints(shingle_words: int, texts: pa.BinaryArray) -> pa.Array:
    fingerprint_bits = np.zeros((len(texts), 64), bool)
    for bits, text in zip(
        fingerprint_bits, texts.to_numpy(zero_copy_only=False), strict=True
    ):
        words = text.lower().split()
        shifted = [
            islice(words, shift, None)
            for shift in range(min(shingle_words, len(words)))
        ]
        hashes = map(
            xxhash.xxh64_intdigest,
            map(b" ".join, zip(*shifted, strict=False)),
            repeat(HASH_SEED),
        )
        votes = np.zeros(64, np.int64)
        while len(
            hash_batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), np.uint64)
        ):
            bit_counts = (
                np.unpackbits(hash_batch.view(np.uint8))
                .reshape(-1, 64)
                .sum(axis=0, dtype=np.uint16)
            )
            votes += 2 * bit_counts.astype(np.int64) - len(hash_batch)
        bits[:] = votes > 0
    return pa.array(np.packbits(fingerprint_bits).view(np.int64))


def find_near_duplicate_groups(
    docs: DataFrame,
    ring: PigeonringConfig = PigeonringConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the smallest id in its connected component.

    Fingerprints are linked if they differ in at most ``ring.max_distance`` bits, including those of null and empty
    texts. Duplicate rows are preserved. Rows with a null id are linked normally, and ``component_id`` is null only
    if every id in the component is null. Other columns are ignored, and an empty input gives an empty result.
    """
    fingerprints = materialize(
        docs.select("doc_id", fingerprint("text", shingle_words).alias("fingerprint"))
    )
    exact_groups = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.expr("min(doc_id) AS doc_id"), F.expr("count(*) AS n")
        )
    )
    labels = label_connected_components(
        materialize(
            symmetrize_edges(find_near_duplicate_edges(exact_groups, ring)).distinct()
        )
    )

    labelled_df = materialize(
        exact_groups.join(labels.toDF("fingerprint", "label"), "fingerprint")
    )
    component_ids = materialize_keys(
        labelled_df.groupBy(F.col("label").alias("key_0")).agg(
            F.expr("min(doc_id) AS first_id")
        )
    )
    near_duplicates = join_lookups(
        labelled_df, {"leader": Lookup(["label"], component_ids, "first_id")}
    ).select("fingerprint", "leader")
    # Most documents have no duplicates and need no lookup entry.
    duplicates = near_duplicates.unionByName(
        exact_groups.where("n > 1").selectExpr("fingerprint", "doc_id AS leader")
    )
    canonical_ids = materialize_keys(
        duplicates.groupBy(F.col("fingerprint").alias("key_0")).agg(
            F.expr("min(leader) AS first_id")
        )
    )
    joined_df = join_lookups(
        fingerprints, {"leader": Lookup(["fingerprint"], canonical_ids, "first_id")}
    )
    return joined_df.selectExpr(
        "doc_id", "fingerprint", "coalesce(leader, doc_id) AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    ring: PigeonringConfig = PigeonringConfig(),
    shingle_words: int = SHINGLE_WORDS,
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Ties on id are broken by the smallest text. Rows with a null id are always kept, since they cannot be matched
    on the join key.
    """
    canonical_ids = (
        find_near_duplicate_groups(docs, ring, shingle_words)
        .where("doc_id = component_id")
        .select("doc_id")
    )
    rows = docs.select("doc_id", F.struct("*").alias("row")).join(
        canonical_ids, "doc_id", "left_semi"
    )
    row_number = F.row_number().over(Window.partitionBy("doc_id").orderBy("row.text"))
    return (
        rows.withColumn("place", row_number)
        .where("place = 1")
        .select("row.*")
        .union(docs.where("doc_id IS NULL"))
    )
