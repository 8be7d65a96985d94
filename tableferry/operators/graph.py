"""Compute components and topological levels for dependency graphs of any size and depth.

Edges have the columns ``src`` and ``dst``, structs of non-null names, and ``piece``, which identifies an
independent subgraph with no edges to any other, such as a server. A subgraph within the edge limit is processed
in a single task. Larger subgraphs are split into connected components. Components that are still too large are
solved exactly with iterative joins, where the distance covered grows geometrically so that long chains need few
iterations. The transitive closure is never computed.
"""

from __future__ import annotations

from functools import partial
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import ScratchTable, materialize, run_concurrently, union_all
from tableferry.operators import small_graphs

MAX_EDGES_PER_TASK = 200_000

# Most subgraphs are tiny, so they are processed in batches of about this many edges.
_EDGES_PER_BATCH = 5_000

_GROUP_COLUMNS = ["node", "leader", "group_size"]
_LEVEL_COLUMNS = ["node", "level", "reaches_cycle"]

# Pickle the helper module by value so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(small_graphs)


def find_connected_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each node in ``edges`` with the smallest node and size of its weakly connected component."""
    nodes, large_graph = _analyze_small_subgraphs(
        symmetrize_edges(edges), max_edges_per_task
    )
    components = nodes.select(_GROUP_COLUMNS)
    return (
        components
        if large_graph is None
        else components.unionByName(
            _labels_to_components(label_connected_components(large_graph))
        )
    )


def find_cyclic_components(
    edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK
) -> DataFrame:
    """Return each node on a cycle with the smallest node and size of its strongly connected component."""
    nodes, large_graph = _analyze_small_components(edges, max_edges_per_task)
    components = nodes.where("on_cycle").select(_GROUP_COLUMNS)
    return (
        components
        if large_graph is None
        else components.unionByName(_find_cycles_with_joins(large_graph))
    )


def levels(edges: DataFrame, max_edges_per_task: int = MAX_EDGES_PER_TASK) -> DataFrame:
    """Return each node in ``edges`` with its longest path length and whether it reaches or lies on a cycle.

    A strongly connected component counts as one node, so its members share the same ``level``.
    """
    nodes, large_graph = _analyze_small_components(edges, max_edges_per_task)
    node_levels = nodes.select(_LEVEL_COLUMNS)
    return (
        node_levels
        if large_graph is None
        else node_levels.unionByName(_compute_levels_with_joins(large_graph))
    )


def _analyze_small_subgraphs(
    edges: DataFrame, max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Analyze subgraphs that fit in one task. Return their per-node results and the remaining edges, or None."""
    edges = materialize(edges.select("piece", "src", "dst").distinct())
    edge_counts = edges.groupBy("piece").count()
    n_edges, largest_size = edge_counts.selectExpr(
        "coalesce(sum(count), 0)", "coalesce(max(count), 0)"
    ).first()
    small_graph, large_graph = edges, None
    if largest_size > max_edges:
        oversized = materialize(edge_counts.where(F.col("count") > max_edges))
        small_graph = edges.join(oversized, "piece", "left_anti")
        large_graph = materialize(
            edges.join(oversized, "piece", "left_semi").drop("piece")
        )

    node_type = edges.schema["src"].dataType.simpleString()
    schema = f"node {node_type}, leader {node_type}, group_size long, on_cycle boolean, level int, reaches_cycle boolean"
    batch_id = F.pmod(F.xxhash64("piece"), n_edges // _EDGES_PER_BATCH + 1).alias(
        "batch"
    )
    return (
        small_graph.select(batch_id, "src", "dst")
        .groupBy("batch")
        .applyInArrow(small_graphs.describe_nodes, schema),
        large_graph,
    )


def _analyze_small_components(
    edges: DataFrame, max_edges: int
) -> tuple[DataFrame, DataFrame | None]:
    """Like ``_analyze_small_subgraphs``, but split large subgraphs into components (shared servers have many small ones)."""
    nodes, large_graph = _analyze_small_subgraphs(edges, max_edges)
    if large_graph is None:
        return nodes, None
    components = label_connected_components(symmetrize_edges(large_graph)).toDF(
        "src", "piece"
    )
    component_nodes, remaining_edges = _analyze_small_subgraphs(
        large_graph.join(components, "src"), max_edges
    )
    return nodes.unionByName(component_nodes), remaining_edges


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge and its reverse."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(*other_cols, "stack(2, src, dst, dst, src) AS (src, dst)")


def _distinct_nodes(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def _with_labels(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Add ``src_label`` and ``dst_label`` by joining both endpoints to the (``node``, ``label``) rows."""
    for endpoint in ("src", "dst"):
        edges = edges.join(
            labels.selectExpr(f"node AS {endpoint}", f"label AS {endpoint}_label"),
            endpoint,
        )
    return edges


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Merge nodes that share a label, dropping self-loops and duplicate edges."""
    contracted = _with_labels(edges, labels).selectExpr(
        "src_label AS src", "dst_label AS dst"
    )
    return contracted.where("src <> dst").distinct()


def _labels_to_components(labels: DataFrame) -> DataFrame:
    components = labels.groupBy("label").agg(
        F.min("node").alias("leader"), F.count("*").alias("group_size")
    )
    return labels.join(materialize(components), "label").select(_GROUP_COLUMNS)


def label_connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of a symmetric graph with its connected component.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each node merges into its lowest-hash neighbour.
    """
    labels = _distinct_nodes(edges).selectExpr("node", "node AS label")
    mapping_scratch = ScratchTable()
    labels_scratch = ScratchTable()
    edges_scratch = ScratchTable()
    for seed in count():
        if edges.isEmpty():
            return labels
        candidates = edges.selectExpr(
            "src AS node", "explode(array(src, dst)) AS choice"
        )
        min_hash_label = F.expr(
            f"min(struct(xxhash64({seed}, choice), choice)).choice AS label"
        )
        label_mapping = mapping_scratch.replace(
            candidates.groupBy("node").agg(min_hash_label)
        )
        joined = labels.join(label_mapping.toDF("label", "new_label"), "label", "left")
        relabel = partial(
            labels_scratch.replace,
            joined.selectExpr("node", "coalesce(new_label, label) AS label"),
        )
        contract = partial(edges_scratch.replace, _contract_edges(edges, label_mapping))
        labels, edges = run_concurrently(edges.sparkSession, relabel, contract)


def _find_min_reachable(edges: DataFrame) -> DataFrame:
    """Label each node with its lowest-hash reachable node. Hashing avoids slow convergence on sorted names."""
    scratch = ScratchTable()
    labels = scratch.replace(_distinct_nodes(edges).selectExpr("node", "node AS label"))
    while True:
        # Pointer jumping: a node can reach its label, so add that as a shortcut edge.
        augmented_edges = edges.unionByName(labels.toDF("src", "dst"))
        candidates = augmented_edges.join(
            labels.toDF("dst", "label"), "dst"
        ).selectExpr("src AS node", "label")
        updated = scratch.replace(
            candidates.unionByName(
                labels.selectExpr("*", "label AS earlier"), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(
                F.expr("min(struct(xxhash64(label), label)).label AS label"),
                F.expr("max(earlier) AS earlier"),
            )
        )
        labels = updated.drop("earlier")
        if updated.where("label <> earlier").isEmpty():
            return labels


def _find_cycles_with_joins(edges: DataFrame) -> DataFrame:
    """Find cyclic strongly connected components using forward and backward label propagation.

    A node whose two labels are equal belongs to that label's component. All members of a component share both
    labels, so edges between differently labelled nodes are dropped and the search repeats on the remaining graph.
    """
    self_loops = edges.where("src = dst").selectExpr("src AS node")
    resolved = [self_loops.limit(0).selectExpr("node", "node AS label")]
    remaining_edges = edges.where("src <> dst").select("src", "dst")
    while not remaining_edges.isEmpty():
        graphs = (remaining_edges, remaining_edges.toDF("dst", "src"))
        forward, backward = run_concurrently(
            edges.sparkSession,
            *(partial(_find_min_reachable, graph) for graph in graphs),
        )
        joined = forward.toDF("node", "ahead").join(
            backward.toDF("node", "behind"), "node"
        )
        label_pairs = materialize(
            joined.selectExpr("node", "struct(ahead, behind) AS label")
        )
        resolved.append(
            label_pairs.where("label.ahead = label.behind").selectExpr(
                "node", "label.ahead AS label"
            )
        )
        unresolved_edges = _with_labels(
            remaining_edges, label_pairs.where("label.ahead <> label.behind")
        )
        remaining_edges = materialize(
            unresolved_edges.where("src_label = dst_label").select("src", "dst")
        )

    components = materialize(
        _labels_to_components(union_all(resolved)).where("group_size > 1")
    )
    singletons = self_loops.join(components, "node", "left_anti").selectExpr(
        "node", "node AS leader", "1L AS group_size"
    )
    return components.unionByName(singletons)


def _compute_levels_with_joins(edges: DataFrame) -> DataFrame:
    """Compute levels by path doubling: extend each component's longest known path with the path from its endpoint."""
    node_components = _distinct_nodes(edges).join(
        _find_cycles_with_joins(edges), "node", "left"
    )
    labels = materialize(
        node_components.selectExpr(
            "node",
            "coalesce(leader, node) AS label",
            "leader IS NOT NULL AS reaches_cycle",
        )
    )
    dag_edges = materialize(_contract_edges(edges, labels)).withColumn(
        "length", F.lit(1)
    )
    scratch = ScratchTable()
    paths = labels.where("node = label").selectExpr(
        "node", "0 AS level", "node AS tip", "reaches_cycle"
    )
    while True:
        augmented_edges = dag_edges.unionByName(
            paths.selectExpr("node AS src", "tip AS dst", "level AS length")
        )
        candidates = augmented_edges.join(
            paths.withColumnRenamed("node", "dst"), "dst"
        ).selectExpr("src AS node", "length + level AS level", "tip", "reaches_cycle")
        previous_paths = paths.selectExpr(
            "*", "struct(level, reaches_cycle) AS earlier"
        )
        updated = scratch.replace(
            candidates.unionByName(previous_paths, allowMissingColumns=True)
            .groupBy("node")
            .agg(
                F.expr("max(struct(level, tip)) AS longest"),
                F.expr("bool_or(reaches_cycle) AS reaches_cycle"),
                F.expr("max(earlier) AS earlier"),
            )
            .select("node", "longest.*", "reaches_cycle", "earlier")
        )
        paths = updated.drop("earlier")
        if updated.where("struct(level, reaches_cycle) <> earlier").isEmpty():
            component_levels = paths.withColumnRenamed("node", "label")
            return (
                labels.drop("reaches_cycle")
                .join(component_levels, "label")
                .select(_LEVEL_COLUMNS)
            )
