"""Transitive foreign key traversal: cascade orphan removal to child rows, or collect all ancestors of a sample.

Tables are visited in topological order, so each is usually processed once, and only sets of distinct keys
are passed between them. A self-referencing table, such as a manager hierarchy, is traversed by pointer
doubling, in a number of passes logarithmic in its depth. Other cycles are traversed one hop at a time
until they reach a fixed point.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import ScratchTable, map_concurrently, materialize
from tableferry.operators.lookup import (
    Lookup,
    select_non_null_keys,
    key_not_null_sql,
    key_columns,
    join_lookups,
    materialize_keys,
)
from tableferry.operators.small_graphs import (
    strongly_connected_components,
    build_adjacency_list,
)
from tableferry.sources import quarantine
from tableferry.sources.store import Store
from tableferry.validation.keys import find_violating_keys, key_types
from tableferry.validation.rules import ForeignKey, Tables, Unique

WAVE_COLUMN = "ferry_wave"

_NEVER_REMOVED = 2**31 - 1

_KeySets = dict[ForeignKey, DataFrame]


def _table_groups(
    foreign_keys: Sequence[ForeignKey],
) -> Iterator[tuple[list[str], list[ForeignKey]]]:
    """Yield each strongly connected component of tables with its internal foreign keys, parents first."""
    for component in strongly_connected_components(
        build_adjacency_list((fk.table, fk.parent) for fk in foreign_keys)
    ):
        yield component, [
            fk
            for fk in foreign_keys
            if fk.table in component and fk.parent in component
        ]


def _store_key_sets(
    foreign_keys: Sequence[ForeignKey],
    compute_keys: Callable[[ForeignKey], DataFrame],
    tables: Tables,
) -> _KeySets:
    if not foreign_keys:
        return {}
    spark = tables[foreign_keys[0].table].sparkSession
    return map_concurrently(
        spark, lambda fk: materialize_keys(compute_keys(fk)), foreign_keys
    )


def _settle(
    foreign_keys: Sequence[ForeignKey],
    compute_keys: Callable[[ForeignKey], DataFrame],
    key_sets: _KeySets,
    tables: Tables,
) -> None:
    """Recompute the interdependent ``key_sets`` in place until they reach a fixed point."""
    changed = True
    while changed:
        new_key_sets = _store_key_sets(foreign_keys, compute_keys, tables)
        changed = any(
            fk not in key_sets or not new_key_sets[fk].subtract(key_sets[fk]).isEmpty()
            for fk in foreign_keys
        )
        key_sets.update(new_key_sets)


def _is_hierarchy(internal_fks: Sequence[ForeignKey], tables: Tables) -> bool:
    """Return whether a component is a single self-referencing table in which every row has at most one parent."""
    if len(internal_fks) != 1:
        return False
    (fk,) = internal_fks
    unique_rule = Unique(fk.parent, fk.name, fk.parent_columns)
    return not find_violating_keys(
        {unique_rule: key_types(unique_rule, tables)}, tables
    )


def _parent_pointers(
    df: DataFrame, fk: ForeignKey, tables: Tables, extra_expr: str
) -> DataFrame:
    """Select each hierarchy row's key as ``node``, its parent's key as ``up``, and ``extra_expr``."""

    def key_struct_sql(key: Sequence[str]) -> str:
        fields = ", ".join(
            f"{expr} AS key_{position}" for position, expr in enumerate(key)
        )
        return f"IF({key_not_null_sql(key)}, struct({fields}), NULL)"

    edge_exprs = (
        f"{key_struct_sql(fk.parent_key(tables))} AS node",
        f"{key_struct_sql(fk.key(tables))} AS up",
    )
    return df.selectExpr(*edge_exprs, extra_expr).where("node IS NOT NULL")


def _with_removal_wave(table: str, removed_keys: _KeySets, tables: Tables) -> DataFrame:
    """Add each row's removal wave, which is one more than the earliest removal wave among its parent keys."""
    outgoing_fks = [fk for fk in removed_keys if fk.table == table]
    lookups = {
        f"ferry_after_{i}": Lookup(fk.key(tables), removed_keys[fk], "gone + 1")
        for i, fk in enumerate(outgoing_fks)
    }
    earliest_wave = F.array_min(F.array(F.expr("int(NULL)"), *lookups))
    return (
        join_lookups(tables[table], lookups)
        .withColumn(WAVE_COLUMN, earliest_wave)
        .drop(*lookups)
    )


def _removed_parent_keys(
    fk: ForeignKey, parent_keys: DataFrame, tables: Tables
) -> DataFrame:
    """Return the keys left without a parent row, with the wave that removes the last one (0 if none existed)."""
    child_keys = select_non_null_keys(tables[fk.table], fk.key(tables), "0 AS gone")
    latest_wave = F.expr(f"max(coalesce(gone, {_NEVER_REMOVED})) AS gone")
    return (
        child_keys.unionByName(parent_keys)
        .groupBy(key_columns(child_keys))
        .agg(latest_wave)
        .where(f"gone < {_NEVER_REMOVED}")
    )


def _with_parent_value(pointers_df: DataFrame, value_expr: str) -> DataFrame:
    """Add ``value_expr``, evaluated on each row's parent, as ``above``. The join key may be heavily skewed."""
    return join_lookups(
        pointers_df,
        {
            "above": Lookup(
                ["up"], pointers_df.withColumnRenamed("node", "key_0"), value_expr
            )
        },
    )


def _propagate_removal_waves(pointers_df: DataFrame) -> DataFrame:
    """Return each hierarchy key with its removal wave as ``gone``. A missing parent counts as removed in wave 0."""
    distance, scratch_table = 1, ScratchTable()
    while True:
        wave_expr = f"least(gone, {distance} + IF(up IS NOT NULL AND above IS NULL, 0, above.gone)) AS gone"
        joined_df = _with_parent_value(pointers_df, "struct(up, gone)")
        updated_df = scratch_table.replace(
            joined_df.selectExpr("node", "above.up", "gone AS earlier", wave_expr)
        )
        pointers_df = updated_df.drop("earlier")
        distance = distance * 2
        if updated_df.where("NOT (gone <=> earlier)").isEmpty():
            return pointers_df.select("node.*", "gone")


def orphan_cascade(
    foreign_keys: Sequence[ForeignKey], tables: Tables
) -> dict[str, DataFrame]:
    """Return each table with a ``WAVE_COLUMN`` that holds each row's removal wave, or null if the row is retained.

    Wave 1 removes rows without a parent, and each later wave removes rows whose last parent row was removed in
    the previous wave. The retained rows contain no orphans; a reference cycle alone does not cause removal.
    """
    removed_keys: _KeySets = {}

    def compute_removed_keys(fk: ForeignKey) -> DataFrame:
        parent_df = _with_removal_wave(fk.parent, removed_keys, tables)
        return _removed_parent_keys(
            fk,
            select_non_null_keys(
                parent_df, fk.parent_key(tables), f"{WAVE_COLUMN} AS gone"
            ),
            tables,
        )

    for component, internal_fks in _table_groups(foreign_keys):
        external_fks = [
            fk
            for fk in foreign_keys
            if fk.table in component and fk not in internal_fks
        ]
        removed_keys.update(_store_key_sets(external_fks, compute_removed_keys, tables))
        if _is_hierarchy(internal_fks, tables):
            pointers_df = _parent_pointers(
                _with_removal_wave(component[0], removed_keys, tables),
                internal_fks[0],
                tables,
                f"{WAVE_COLUMN} AS gone",
            )
            removed_keys[internal_fks[0]] = materialize_keys(
                _removed_parent_keys(
                    internal_fks[0], _propagate_removal_waves(pointers_df), tables
                )
            )
        else:
            _settle(internal_fks, compute_removed_keys, removed_keys, tables)
    return {table: _with_removal_wave(table, removed_keys, tables) for table in tables}


def quarantine_orphans(waves_df: DataFrame, store: Store) -> DataFrame:
    """Write one ``orphan_cascade`` table in a single pass and return its quarantined rows with their removal waves."""
    validated_df = quarantine.reject_rows(
        quarantine.as_validated(waves_df), F.col(WAVE_COLUMN).isNotNull(), "orphan"
    )
    store.replace(quarantine.write_validated(store, validated_df.drop(WAVE_COLUMN)))
    return quarantine.read_quarantine(store).select("original.*")


def _with_chosen_flag(
    table: str,
    seed_filters: Mapping[str, Column],
    referenced_keys: _KeySets,
    tables: Tables,
) -> DataFrame:
    """Add ``ferry_chosen``, which flags rows that match the seed filter or are referenced by a sampled row."""
    incoming_fks = [fk for fk in referenced_keys if fk.parent == table]
    lookups = {
        f"ferry_wanted_{i}": Lookup(fk.parent_key(tables), referenced_keys[fk])
        for i, fk in enumerate(incoming_fks)
    }
    is_sampled = F.coalesce(*lookups, seed_filters.get(table, F.lit(False)))
    return (
        join_lookups(tables[table], lookups)
        .withColumn("ferry_chosen", is_sampled)
        .drop(*lookups)
    )


def _find_ancestor_keys(pointers_df: DataFrame) -> DataFrame:
    """Return the keys of a hierarchy's sampled rows and all their ancestors."""
    visited_df = materialize(pointers_df.where("ferry_chosen").select("node"))
    edges_df = pointers_df.where("up IS NOT NULL").select("node", "up")
    scratch_table = ScratchTable()
    while True:
        ancestors_df = (
            edges_df.join(visited_df, "node", "left_semi")
            .selectExpr("up AS node")
            .distinct()
        )
        new_nodes_df = materialize(ancestors_df.join(visited_df, "node", "left_anti"))
        if new_nodes_df.isEmpty():
            return visited_df.select("node.*")
        visited_df = visited_df.unionByName(new_nodes_df)
        edges_df = scratch_table.replace(
            _with_parent_value(edges_df, "up")
            .where("above IS NOT NULL")
            .selectExpr("node", "above AS up")
        )


def rehearsal_sample(
    seed_filters: Mapping[str, Column],
    foreign_keys: Sequence[ForeignKey],
    tables: Tables,
) -> dict[str, DataFrame]:
    """Return the rows matching their table's filter in ``seed_filters``, plus all rows they transitively reference.

    Child rows are never added, which keeps the sample small. Sampling introduces no new orphans.
    """
    referenced_keys: _KeySets = {}
    materialized_samples: dict[str, DataFrame] = {}

    def get_sample(table: str) -> DataFrame:
        if table in materialized_samples:
            return materialized_samples[table]
        return (
            _with_chosen_flag(table, seed_filters, referenced_keys, tables)
            .where("ferry_chosen")
            .drop("ferry_chosen")
        )

    def compute_referenced_keys(fk: ForeignKey) -> DataFrame:
        return select_non_null_keys(get_sample(fk.table), fk.key(tables)).distinct()

    for component, internal_fks in reversed(list(_table_groups(foreign_keys))):
        if _is_hierarchy(internal_fks, tables):
            flagged_df = _with_chosen_flag(
                component[0], seed_filters, referenced_keys, tables
            )
            referenced_keys[internal_fks[0]] = _find_ancestor_keys(
                _parent_pointers(flagged_df, internal_fks[0], tables, "ferry_chosen")
            )
        else:
            _settle(internal_fks, compute_referenced_keys, referenced_keys, tables)
        # The component's sample is now final. Materialize it to avoid a full table scan per foreign key.
        external_fks = [
            fk
            for fk in foreign_keys
            if fk.table in component and fk not in internal_fks
        ]
        materialized_samples.update(
            {
                table: materialize(get_sample(table))
                for table in {fk.table for fk in external_fks}
            }
        )
        referenced_keys.update(
            _store_key_sets(external_fks, compute_referenced_keys, tables)
        )
    return {table: get_sample(table) for table in tables}
