"""Strongly connected components and topological levels for graphs known to fit in a single task."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

Successors = dict[Hashable, list[Hashable]]


class _ComponentInfo(NamedTuple):
    """Properties shared by all nodes in a strongly connected component."""

    leader: int
    group_size: int
    on_cycle: bool
    level: int
    reaches_cycle: bool


def build_adjacency_list(edges: Iterable[tuple[Hashable, Hashable]]) -> Successors:
    """Map every node in ``edges`` to its direct successors."""
    successors = defaultdict(list)
    for source, target in edges:
        successors[source].append(target)
        successors.setdefault(target, [])
    return successors


def strongly_connected_components(successors: Successors) -> Iterator[list[Hashable]]:
    """Yield the strongly connected components in reverse topological order (Tarjan, 1972)."""
    lowlink, assigned, node_stack = {}, set(), []
    for root in successors:
        dfs_stack = [] if root in lowlink else [(root, 0, iter(successors[root]))]
        while dfs_stack:
            node, index, successor_iter = dfs_stack[-1]
            if node not in lowlink:
                lowlink[node] = index
                node_stack.append(node)
            unvisited = next(
                (target for target in successor_iter if target not in lowlink), None
            )
            if unvisited is not None:
                dfs_stack.append(
                    (unvisited, len(node_stack), iter(successors[unvisited]))
                )
                continue
            dfs_stack.pop()
            lowlink[node] = min(
                [
                    index,
                    *(
                        lowlink[target]
                        for target in successors[node]
                        if target not in assigned
                    ),
                ]
            )
            if lowlink[node] == index:
                component = node_stack[index:]
                del node_stack[index:]
                assigned.update(component)
                yield component


def describe_nodes(edges: pa.Table) -> pa.Table:
    """Return each node's component and its level, given edges with struct columns ``src`` and ``dst``."""
    endpoints = pa.concat_arrays(
        [edges[column].combine_chunks() for column in ("src", "dst")]
    )
    # Assign node IDs in sort order, so that the smallest ID also has the smallest name.
    names_pdf = pa.Table.from_struct_array(endpoints).to_pandas()
    node_ids = names_pdf.groupby(list(names_pdf.columns)).ngroup().to_numpy()
    nodes = endpoints.take(np.unique(node_ids, return_index=True)[1])
    successors = build_adjacency_list(node_ids.reshape(2, -1).T.tolist())

    info_by_node: list[_ComponentInfo | None] = [None] * len(nodes)
    for component in strongly_connected_components(successors):
        successor_infos = [
            info_by_node[target] for node in component for target in successors[node]
        ]
        downstream = [info for info in successor_infos if info]
        on_cycle = len(downstream) < len(successor_infos)
        level = max((info.level + 1 for info in downstream), default=0)
        reaches_cycle = on_cycle or any(info.reaches_cycle for info in downstream)
        component_info = _ComponentInfo(
            min(component), len(component), on_cycle, level, reaches_cycle
        )
        for node in component:
            info_by_node[node] = component_info

    columns = dict(
        zip(
            _ComponentInfo._fields,
            map(pa.array, zip(*info_by_node, strict=True)),
            strict=True,
        )
    )
    typed_columns = {
        "leader": nodes.take(columns["leader"]),
        "level": columns["level"].cast(pa.int32()),
    }
    return pa.table({"node": nodes, **columns, **typed_columns})
