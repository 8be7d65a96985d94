import random
import re
from itertools import combinations

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tableferry.execution import create_local_dataframe
from tableferry.llm.pigeonring import PigeonringConfig, find_near_duplicate_edges
from tableferry.llm.simhash import (
    drop_near_duplicates,
    fingerprint,
    find_near_duplicate_groups,
)
from tests.helpers import to_multiset
from tests.llm.helpers import documents, prose, with_extra_columns, words


def plain_fingerprint(text):
    tokens = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [tokens[i : i + 3] for i in range(max(len(tokens) - 2, 1))] if tokens else []
    )
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def connected_components(nodes, edges):
    """Map each node to the set of nodes in its connected component."""
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def near_duplicate_components(fingerprints, max_distance):
    candidates = np.array(list(fingerprints), np.uint64)
    neighbors = {
        fp: candidates[
            np.bitwise_count(candidates ^ np.uint64(fp)) <= max_distance
        ].tolist()
        for fp in fingerprints
    }
    return connected_components(
        fingerprints,
        ((fp, neighbor) for fp in fingerprints for neighbor in neighbors[fp]),
    )


def test_fingerprint_matches_reference_on_edge_cases(spark):
    long_text = " ".join(words(random.Random(0), 150_000))
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "one TWO",
        "É é\xa0x\x1cy\x0bz w",
        "a b c d",
        "a a a " * 40_000,
        long_text,
    ]
    rows = documents(spark, texts).select("doc_id", fingerprint("text")).collect()
    assert [fp % 2**64 for _, fp in sorted(rows)] == list(map(plain_fingerprint, texts))


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(3, 8),
        PigeonringConfig(2, 5),
        PigeonringConfig(0, 4),
    ],
)
def test_chain_filter_accepts_max_distance_and_rejects_larger(ring):
    chain_masks = [ring.masks(chain) for chain in ring.children(0)]

    def passes_chain_filter(flipped_bits):
        difference = sum(1 << bit for bit in flipped_bits)
        return any(
            all((difference & mask).bit_count() <= n for n, mask in enumerate(masks))
            for masks in chain_masks
        )

    assert all(map(passes_chain_filter, combinations(range(64), ring.max_distance)))
    assert not any(
        passes_chain_filter(
            random.Random(seed).sample(range(64), ring.max_distance + 1)
        )
        for seed in range(300)
    )


@pytest.mark.parametrize(
    "ring",
    [
        PigeonringConfig(),
        PigeonringConfig(3, 8),
        PigeonringConfig(2, 4, max_bucket_rows=32),
    ],
)
def test_components_match_brute_force_including_split_buckets(spark, ring):
    rng = random.Random(4)
    skewed_fingerprints = {rng.getrandbits(18) << 20 for _ in range(250)}
    random_walk = [2**63]
    for _ in range(300):
        random_walk.append(
            random_walk[-1]
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 4)))
        )
    fingerprints = skewed_fingerprints | set(random_walk)
    fingerprints_df = create_local_dataframe(
        spark, [(fp - (fp >> 63 << 64),) for fp in fingerprints], "fingerprint long"
    )
    edges = [
        (src % 2**64, dst % 2**64)
        for src, dst in find_near_duplicate_edges(fingerprints_df, ring).collect()
    ]
    assert connected_components(fingerprints, edges) == near_duplicate_components(
        fingerprints, ring.max_distance
    )


def test_groups_null_and_empty_texts_and_preserves_duplicate_rows(spark):
    rows = [
        (4, None),
        (2, ""),
        (9, " "),
        (7, "a b c"),
        (7, "a b c"),
        (None, "A B C"),
        (None, "all by itself"),
    ]
    groups_df = find_near_duplicate_groups(
        with_extra_columns(
            documents(spark, rows), "fingerprint component_id leader n label"
        )
    )
    expected = [(4, 2), (2, 2), (9, 2), (7, 7), (7, 7), (None, 7), (None, None)]
    assert to_multiset(groups_df.select("doc_id", "component_id")) == to_multiset(
        expected
    )


def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    rng = random.Random(5)
    original = prose(rng, 400)
    unrelated = prose(rng, 5)
    rows = [
        (3, original),
        (3, original),
        (8, original + " more"),
        (5, original.upper()),
        (6, unrelated),
        (None, "no id"),
    ]
    docs_df = with_extra_columns(
        documents(spark, rows), "row place fingerprint component_id"
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert to_multiset(deduplicated_df) == to_multiset(
        docs_df.where("doc_id IN (3, 6) OR doc_id IS NULL").distinct()
    )


def test_handles_skew_from_large_duplicate_group(spark):
    docs_df = spark.range(9000).selectExpr(
        "id AS doc_id", "IF(id % 3 = 1, 'the same text', sha(string(id))) AS text"
    )
    group_sizes_df = find_near_duplicate_groups(docs_df).groupBy("component_id").count()
    assert group_sizes_df.where(F.col("count") > 1).collect() == [(1, 3000)]


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_groups(documents(spark, [])).collect() == []
    assert drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize("arguments", [(4, 4), (2, 65), (-1, 4), (2, 16, 2)])
def test_rejects_invalid_pigeonring_config(arguments):
    with pytest.raises(ValueError):
        PigeonringConfig(*arguments)
