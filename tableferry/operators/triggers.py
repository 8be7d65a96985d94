"""Writes to stored tables and fires their ported triggers.

A trigger processes all changed rows at once: a BEFORE trigger as a projection, and an AFTER trigger as a join with its
target table. An INSERT only appends files. An UPDATE or DELETE rewrites only the files containing affected rows.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import partial
from itertools import zip_longest
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import collect_metadata, materialize
from tableferry.operators.changes import (
    ROW_POSITION,
    DmlStatement,
    Context,
    NotPortableError,
)
from tableferry.operators.merge import (
    EVENT,
    NEW,
    OLD,
    Key,
    get_key_columns,
    stage_upsert,
)
from tableferry.operators.routines import PortedCode, fire_before, get_table_triggers
from tableferry.partitioning.tables import (
    add_partition_labels,
    get_partition_columns,
    read_layout,
)
from tableferry.sources.relations import Relations
from tableferry.sources.store import ROWS, TableFiles, Store, source_file_column


class _TriggerCascade:
    """Runs one write's statements and the triggers they fire. ``drafts`` holds each changed table's staged files."""

    def __init__(self, stores: Mapping[str, Store], ported: Sequence[PortedCode]):
        self._stores, self._ported = stores, ported
        self.drafts: dict[str, TableFiles] = {}

    def _files(self, table: str) -> TableFiles:
        return self.drafts.get(table) or self._stores[table].files[ROWS]

    def _placed(self, table: str, files: TableFiles | None = None) -> DataFrame:
        store = self._stores[table]
        row_position = F.struct(
            source_file_column().alias("file"), "_metadata.row_index"
        )
        df = store.scan(files or self._files(table)).withColumn(
            ROW_POSITION, row_position
        )
        return df.drop(*get_partition_columns(store)) if read_layout(store) else df

    def apply(
        self,
        statement: DmlStatement,
        context: Context,
        mutating_tables: tuple[str, ...] = (),
    ) -> DataFrame:
        """Run a statement and return its transition rows. ``mutating_tables`` are the targets of enclosing writes."""
        table = statement.table
        store = self._stores[statement.table]
        if table in mutating_tables:
            raise NotPortableError(
                f"a trigger changes table {table}, whose own change has set it off"
            )
        proposed_df = statement.transitions(
            Relations(self._stores, self._placed), context
        )
        transitions = materialize(fire_before(self._ported, table, proposed_df))
        if transitions.isEmpty():
            return transitions

        retained_files = self._files(table)
        output_df = transitions.where(F.col(NEW).isNotNull()).select(f"{NEW}.*")
        if statement.event != "INSERT":
            affected_paths = [
                file
                for (file,) in collect_metadata(
                    transitions.select(f"{ROW_POSITION}.file").distinct()
                )
            ]
            affected_files, retained_files = store.parted(
                retained_files, affected_paths
            )
            output_df = output_df.unionByName(
                self._placed(table, affected_files)
                .join(transitions, ROW_POSITION, "left_anti")
                .drop(ROW_POSITION)
            )
        new_files = store.write(
            add_partition_labels(output_df, store), get_partition_columns(store)
        )
        self.drafts[table] = TableFiles(
            retained_files.schema, retained_files.paths + new_files.paths
        )
        self.fire_after(table, transitions, mutating_tables)
        return transitions

    def fire_after(
        self, table: str, transitions: DataFrame, mutating_tables: tuple[str, ...] = ()
    ) -> None:
        for trigger in get_table_triggers(self._ported, table, "AFTER"):
            for statement in trigger.changes:
                self.apply(
                    statement,
                    transitions.where(F.col(EVENT) == trigger.firing.event),
                    (*mutating_tables, table),
                )


class TriggeredTables:
    """Stored tables by name, with their ported routines and triggers.

    A write stages all its files before committing any. The first table's commit records the pending commits of the
    others, so if the run is interrupted at that point, reopening the tables completes the write.
    """

    def __init__(self, stores: Mapping[str, Store], ported: Iterable[PortedCode]):
        self.stores, self._ported = stores, list(ported)
        for store in stores.values():
            self._settle(store)

    def upsert(
        self,
        table: str,
        batch_df: DataFrame,
        key: Key,
        version_columns: Sequence[str],
        batch_no: int,
    ) -> None:
        """Upsert a batch. Only inserted or updated rows fire the table's triggers, once per row."""
        for trigger in get_table_triggers(self._ported, table, "BEFORE"):
            if {name.lower() for name, _ in trigger.changes[0].assignments} & set(
                map(str.lower, get_key_columns(key))
            ):
                raise NotPortableError(
                    f"trigger {trigger.name} changes the key of the upsert"
                )
        store = self.stores[table]
        staged = stage_upsert(
            batch_df,
            key,
            version_columns,
            batch_no,
            store,
            partial(fire_before, self._ported, table),
        )
        cascade = _TriggerCascade(self.stores, self._ported)
        if ROWS in staged.tables:
            cascade.drafts[table] = staged.tables[ROWS]
            cascade.fire_after(table, staged.transitions)
        if staged.tables:
            self._publish(table, staged.tables, cascade.drafts, **staged.notes)

    def call(self, procedure: PortedCode, *arguments: Any) -> int:
        """Run a procedure and return the number of rows its own statements changed. Omitted arguments are null."""
        cascade = _TriggerCascade(self.stores, self._ported)
        bound_args = dict(zip_longest(procedure.parameters, arguments))
        is_changed = ~F.col(OLD).eqNullSafe(F.col(NEW))
        n_rows = sum(
            cascade.apply(statement, bound_args).where(is_changed).count()
            for statement in procedure.changes
        )
        if cascade.drafts:
            first_table = min(cascade.drafts)
            self._publish(
                first_table, {ROWS: cascade.drafts[first_table]}, cascade.drafts
            )
        return n_rows

    def _publish(
        self,
        first: str,
        tables: Mapping[str, TableFiles],
        staged_files: Mapping[str, TableFiles],
        **notes: Any,
    ) -> None:
        pending_commits = {
            name: (self.stores[name].version, files.paths)
            for name, files in staged_files.items()
            if name != first
        }
        self.stores[first].update(tables, owed=pending_commits, **notes)
        self._settle(self.stores[first])

    def _settle(self, coordinator: Store) -> None:
        for name, (version, paths) in coordinator.notes.get("owed", {}).items():
            if (store := self.stores[name]).version == version:
                store.update({ROWS: TableFiles(store.files[ROWS].schema, tuple(paths))})
