"""Tests comparing the task-local and join-based graph algorithms against a brute-force search."""

import random
from functools import cache
from itertools import pairwise
from pathlib import Path
from urllib.parse import urlparse

import pytest

from tableferry.execution import ScratchTable, create_local_dataframe
from tableferry.operators import graph
from tests.helpers import to_multiset

EDGES_SCHEMA = "piece string, src struct<name: string>, dst struct<name: string>"


def make_random_edges(subgraph, n_nodes, n_edges):
    rng = random.Random(subgraph)
    return [
        (subgraph, rng.randrange(n_nodes), rng.randrange(n_nodes))
        for _ in range(n_edges)
    ]


NUMBERED_EDGES = [
    *make_random_edges("sparse", 60, 70),
    *make_random_edges("dense", 25, 45),
    *make_random_edges("tiny", 4, 5),
    *make_random_edges("many small parts", 200, 60),
    *(("chain", *edge) for edge in pairwise(range(70))),
    ("chain", 40, 35),
    *(("ring", *edge) for edge in pairwise([*range(50), 0])),
    *(("star", leaf, 0) for leaf in range(40)),
]
EDGES = [
    (subgraph, (f"{subgraph}{src:03}",), (f"{subgraph}{dst:03}",))
    for subgraph, src, dst in NUMBERED_EDGES
]
NODES = {node for _, *endpoints in EDGES for node in endpoints}


@cache
def reachable(start, both_ways=False):
    edge_pairs = {(src, dst) for _, src, dst in EDGES}
    edge_pairs |= {(dst, src) for src, dst in edge_pairs if both_ways}
    visited, frontier = set(), {start}
    while frontier:
        frontier = {dst for src, dst in edge_pairs if src in frontier} - visited
        visited |= frontier
    return visited


def cycle_mates(node):
    return {other for other in reachable(node) if node in reachable(other)}


@cache
def level(node):
    return max(
        (level(other) + 1 for other in reachable(node) - cycle_mates(node)), default=0
    )


@pytest.fixture(params=[graph.MAX_EDGES_PER_TASK, 10], ids=["in tasks", "by joins"])
def limit(request):
    return request.param


@pytest.fixture(scope="module")
def edges(spark):
    return create_local_dataframe(spark, EDGES, EDGES_SCHEMA)


def test_connected_components_match_brute_force(edges, limit):
    expected = [
        (node, min(reachable(node, True)), len(reachable(node, True))) for node in NODES
    ]
    assert to_multiset(graph.find_connected_components(edges, limit)) == to_multiset(
        expected
    )


def test_cyclic_components_match_brute_force(edges, limit):
    expected = [
        (node, min(component), len(component))
        for node in NODES
        if (component := cycle_mates(node))
    ]
    assert to_multiset(graph.find_cyclic_components(edges, limit)) == to_multiset(
        expected
    )


def test_levels_match_brute_force(edges, limit):
    expected = [
        (node, level(node), any(map(cycle_mates, reachable(node)))) for node in NODES
    ]
    assert to_multiset(graph.levels(edges, limit)) == to_multiset(expected)


def test_computes_levels_for_deep_chain(spark):
    chain = [("p", (str(src),), (str(dst),)) for src, dst in pairwise(range(20_000))]
    levels_df = graph.levels(create_local_dataframe(spark, chain, EDGES_SCHEMA))
    assert (
        levels_df.where("level <> 19999 - int(node.name)").isEmpty()
        and levels_df.count() == 20_000
    )


def test_empty_graph_has_no_levels(spark):
    assert graph.levels(create_local_dataframe(spark, [], EDGES_SCHEMA)).isEmpty()


def test_scratch_table_retains_only_latest_iteration(spark):
    scratch_table, df = ScratchTable(), spark.range(3)
    files_per_iteration = [
        (df := scratch_table.replace(df.selectExpr("id + 1 AS id"))).inputFiles()
        for _ in range(3)
    ]
    assert [
        Path(urlparse(files[0]).path).exists() for files in files_per_iteration
    ] == [False, False, True]
    assert sorted(df.collect()) == [(3,), (4,), (5,)]
