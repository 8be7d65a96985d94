"""Load a planned table: convert, partition and write it in a single pass, then reconcile row counts."""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import asdict, dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import SPARK_ERRORS, collect_metadata, run_concurrently
from tableferry.functions.partition_keys import key_value
from tableferry.functions.values import OVERSIZE, TargetColumn
from tableferry.operators.convert import convert_rows, parse_target_column
from tableferry.operators.identity import get_next_free_values
from tableferry.partitioning.layout import Layout, parse_layout
from tableferry.partitioning.tables import (
    UNCONVERTIBLE,
    UNROUTABLE,
    quarantine_outcome,
    read_layout,
    write_routed,
)
from tableferry.plans.plan import MigrationPlan
from tableferry.sources.quarantine import QUARANTINE, as_quarantine, read_quarantine
from tableferry.sources.scan import CopyMismatchError
from tableferry.sources.slices import SlicedTable
from tableferry.sources.store import ROWS, TableFiles, Store


@dataclass(frozen=True)
class TablePlan:
    """The migration plan for one table. ``omission`` is the reason a partition level was skipped, if any."""

    name: str
    columns: tuple[TargetColumn, ...]
    layout: Layout | None = None
    omission: str | None = None
    switched_off: tuple[str, ...] = ()

    def form(self, source_columns: list[str]) -> str:
        """Fingerprint the settings that determine the output. Defaults count only for columns the source lacks."""
        columns = [
            replace(column, default=None) if column.name in source_columns else column
            for column in self.columns
        ]
        layout = self.layout and replace(
            self.layout, partitions=tuple(sorted(self.layout.partitions, key=repr))
        )
        return hashlib.sha256(
            repr((columns, layout, source_columns)).encode()
        ).hexdigest()

    @property
    def labels(self) -> list[str]:
        """The partition columns of the stored table."""
        return self.layout.labels if self.layout else []


@dataclass(frozen=True)
class RowCounts:
    """Row counts for a load, by outcome."""

    written: int = 0
    unconvertible: int = 0
    unroutable: int = 0
    oversize: int = 0

    @property
    def rejected(self) -> int:
        return self.unconvertible + self.unroutable + self.oversize

    @property
    def read(self) -> int:
        return self.written + self.rejected


def rows_by_table(rows: DataFrame) -> dict[str, list[Row]]:
    """Collect a single schema's rows from one plan table and group them by table name."""
    grouped = defaultdict(list)
    for row in collect_metadata(rows):
        grouped[row.table_name].append(row)
    return grouped


def _can_evaluate(
    spark: SparkSession, columns: tuple[TargetColumn, ...], partition_key: str
) -> bool:
    empty_df = spark.range(0).select(
        *(F.lit(None).cast(column.spark_type).alias(column.name) for column in columns)
    )
    try:
        empty_df.select(key_value(partition_key))
    except SPARK_ERRORS:
        return False
    return True


def build_table_plans(
    plan: MigrationPlan, corrected: bool = False
) -> dict[str, TablePlan]:
    """Build a ``TablePlan`` for each enabled table in a single schema's plan, keyed by table name."""
    spark = plan["tables"].sparkSession
    tables, columns, partitions = run_concurrently(
        spark,
        lambda: rows_by_table(plan.enabled("tables")),
        lambda: rows_by_table(plan["columns"]),
        lambda: rows_by_table(plan.enabled("partitions")),
    )

    def build_table_plan(name: str) -> TablePlan:
        column_rows = sorted(
            columns[name], key=lambda row: (row.position, row.column_name)
        )
        target_cols = tuple(
            parse_target_column(row) for row in column_rows if row.migrate
        )
        layout, skip_reason = parse_layout(
            partitions[name],
            corrected,
            lambda key: _can_evaluate(spark, target_cols, key),
        )
        return TablePlan(
            name,
            target_cols,
            layout,
            skip_reason,
            tuple(row.column_name for row in column_rows if not row.migrate),
        )

    return {name: build_table_plan(name) for name in sorted(tables)}


def _reconcile_row_counts(
    n_source_rows: int, written_files: Mapping[str, TableFiles], store: Store
) -> RowCounts:
    """Count stored rows by outcome and raise ``CopyMismatchError`` if the total differs from the source count."""
    rejected_df = as_quarantine(store.scan(written_files[QUARANTINE])).select(
        quarantine_outcome().alias("outcome")
    )
    outcomes_df = rejected_df.union(
        store.scan(written_files[ROWS]).selectExpr("'written'")
    )
    by_outcome = defaultdict(
        int, collect_metadata(outcomes_df.groupBy("outcome").count())
    )
    counts = RowCounts(
        by_outcome["written"],
        by_outcome[UNCONVERTIBLE],
        by_outcome[UNROUTABLE],
        by_outcome[OVERSIZE],
    )
    if counts.read != n_source_rows:
        raise CopyMismatchError(
            f"The source has {n_source_rows} rows, but {counts.read} were stored."
        )
    return counts


def _write_slices(
    source: SlicedTable, table: TablePlan, checkpoint: dict, store: Store
) -> dict[str, TableFiles]:
    """Write the pending slices, checkpointing after each except the last, and return the files for all slices."""
    run_time = datetime.fromisoformat(checkpoint["run_time"])
    completed = list(checkpoint["written"])
    for name in list(source.slices)[len(completed) :]:
        written_files = write_routed(
            store,
            convert_rows(source.slices[name], table.columns, run_time),
            table.layout,
        )
        completed.append(
            {output: files.paths for output, files in written_files.items()}
        )
        if len(completed) < len(source.slices):
            store.update({}, progress={**checkpoint, "written": completed})
    return {
        output: TableFiles(
            written_files[output].schema,
            tuple(path for paths in completed for path in paths[output]),
        )
        for output in written_files
    }


def load_table(
    source: SlicedTable, table: TablePlan, run_time: datetime, store: Store, run_id: str
) -> RowCounts:
    """Load a table according to its plan, quarantining rejected rows and overwriting any previous load.

    Tables or slices already written by the same run with the same plan fingerprint are not read again.
    """
    load_key = {"run_id": run_id, "form": table.form(source.schema.names)}
    if load_key.items() <= store.notes.items():
        return read_row_counts(store)
    checkpoint_key = {**load_key, "slices": list(source.slices)}
    checkpoint = store.notes.get("progress", {})
    if not checkpoint_key.items() <= checkpoint.items():
        checkpoint = {**checkpoint_key, "run_time": run_time.isoformat(), "written": []}

    written_files, n_rows = run_concurrently(
        store.spark,
        lambda: _write_slices(source, table, checkpoint, store),
        source.count,
    )
    counts = _reconcile_row_counts(n_rows, written_files, store)
    layout = table.layout and table.layout.to_note()
    store.replace(
        written_files,
        layout=layout,
        run_time=checkpoint["run_time"],
        counts=asdict(counts),
        **load_key,
    )
    return counts


def read_row_counts(store: Store) -> RowCounts | None:
    """Return the row counts recorded in ``store``, or None if its table was never loaded."""
    return RowCounts(**store.notes["counts"]) if "counts" in store.notes else None


def retry_rejects(table: TablePlan, store: Store) -> int:
    """Reprocess quarantined rows using a plan with wider types, and return the number of rows recovered.

    The source is not read and existing rows are not rewritten, because Spark widens integers on read.
    Recovered rows move from the quarantine to the table in a single commit.
    """
    rejected_df = read_quarantine(store).select("original.*")
    run_time = datetime.fromisoformat(store.notes["run_time"])
    written_files = write_routed(
        store, convert_rows(rejected_df, table.columns, run_time), read_layout(store)
    )
    counts = _reconcile_row_counts(
        read_row_counts(store).rejected, written_files, store
    )
    totals = replace(counts, written=read_row_counts(store).written + counts.written)
    next_values = get_next_free_values(
        store.notes.get("next_values", {}), store.scan(written_files[ROWS])
    )
    metadata = {
        "counts": asdict(totals),
        "next_values": next_values,
        "form": table.form(rejected_df.columns),
    }
    store.update(
        {**written_files, ROWS: store.extended(ROWS, written_files[ROWS])}, **metadata
    )
    return counts.written
