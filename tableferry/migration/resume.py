"""Checkpointed table copies that can be interrupted at any point and resumed."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame

from tableferry.execution import collect_metadata
from tableferry.functions.names import quoted
from tableferry.operators.profile import scan_split_points
from tableferry.sources.scan import key_ranges
from tableferry.sources.slices import build_file_predicates
from tableferry.sources.store import TableFiles, Store


def _build_slice_predicates(
    source_df: DataFrame, key: str | None, n_slices: int
) -> list[str]:
    """Build predicates that split a table into about ``n_slices`` slices, and at least two if it has a key."""
    file_predicates = build_file_predicates(source_df, n_slices)
    if key is None or len(file_predicates) > 1:
        return file_predicates
    bounds = [
        row.split_value
        for row in collect_metadata(scan_split_points(source_df, [key], n_slices))
    ]
    return key_ranges(quoted(key), bounds or [0])


def iter_copy_steps(
    sources: Mapping[str, DataFrame],
    store: Store,
    slice_keys: Mapping[str, str],
    slices: int = 16,
) -> Iterator[str]:
    """Copy tables unchanged, yielding the table name after each slice is committed.

    The caller interrupts the run by stopping iteration, and a crash is equally safe. Tables are copied in groups of
    files, so each file is read once. The groups are saved in the checkpoint, and a restart repeats at most one.
    A table is published only when complete, and later runs skip it; ``get_completed_table_runs`` reports which run
    completed it.

    A table in ``slice_keys`` that has no files to group is copied in ranges of that integer column instead.
    """
    pending_tables = [name for name in sources if name not in store.files]
    if not pending_tables:
        return
    run_number = store.notes.get("runs", 0) + 1
    store.update({}, runs=run_number)

    def save_checkpoint(
        name: str, progress: dict, tables: Mapping[str, TableFiles]
    ) -> None:
        store.update(
            tables, progress={**store.notes.get("progress", {}), name: progress}
        )

    for name in pending_tables:
        source_df = sources[name]
        checkpoint = store.notes.get("progress", {}).get(name)
        pending_predicates = (
            checkpoint["to_do"]
            if checkpoint
            else _build_slice_predicates(source_df, slice_keys.get(name), slices)
        )
        written_paths = tuple(checkpoint["written"]) if checkpoint else ()
        while pending_predicates:
            predicate, *pending_predicates = pending_predicates
            written_paths += store.write(source_df.where(predicate)).paths
            if pending_predicates:
                save_checkpoint(
                    name, {"to_do": pending_predicates, "written": written_paths}, {}
                )
            else:
                save_checkpoint(
                    name,
                    {"finished_in": run_number},
                    {name: TableFiles(source_df.schema, written_paths)},
                )
            yield name


def migrate_resume(
    sources: Mapping[str, DataFrame],
    store: Store,
    slice_keys: Mapping[str, str],
    slices: int = 16,
) -> None:
    """Copy all tables and slices not yet committed to ``store``."""
    for _ in iter_copy_steps(sources, store, slice_keys, slices):
        pass


def get_completed_table_runs(store: Store) -> dict[str, int]:
    """Map each completed table to the number of the run that completed it."""
    return {name: store.notes["progress"][name]["finished_in"] for name in store.files}
