"""Migrate one schema from its catalog to a target location, continuing after failures.

The target contains ``tables/<name>`` for each table with its quarantined rows and identity metadata, ``violations``,
``log``, and, until the migration is finished, the staging folder.
"""

from __future__ import annotations

from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import (
    SPARK_ERRORS,
    map_concurrently,
    summarize_error,
    create_local_dataframe,
    run_concurrently,
    union_all,
)
from tableferry.migration import log, objects
from tableferry.migration.indexes import migrate_indexes
from tableferry.migration.log import Failure
from tableferry.migration.staging import (
    IDENTITIES,
    Staging,
    migrate_identity,
    stage_server,
)
from tableferry.migration.tables import (
    RowCounts,
    TablePlan,
    load_table,
    retry_rejects,
    rows_by_table,
    read_row_counts,
    build_table_plans,
)
from tableferry.operators.identity import save_identity_metadata
from tableferry.operators.ordering import IndexPart, clustered
from tableferry.operators.routines import PortedCode
from tableferry.operators.triggers import TriggeredTables
from tableferry.operators.views import View
from tableferry.partitioning.tables import (
    UNCONVERTIBLE,
    UNROUTABLE,
    aggregate_by_partition,
)
from tableferry.plans.plan import MigrationPlan
from tableferry.sources.database import Database
from tableferry.sources.folder import escape_folder_name
from tableferry.sources.relations import RawCatalog, Relations
from tableferry.sources.scan import CopyMismatchError
from tableferry.sources.slices import SlicedTable, as_sliced_table
from tableferry.sources.store import ROWS, Store
from tableferry.validation.declared import planned_rules
from tableferry.validation.rules import Check, Rule

Sources = Mapping[str, DataFrame | SlicedTable]


class SchemaMigration:
    """Migration steps for one staged schema. When an object fails, the step logs the failure and continues.

    ``planned`` holds the enabled tables. ``copied`` holds the tables written by this staged run, including those
    written before a restart.
    """

    def __init__(
        self,
        staging: Staging,
        server: str,
        schema: str,
        target: str,
        corrected: bool = False,
    ):
        self.spark = staging.spark
        self.staging = staging
        self.server, self.schema = server, schema
        self.target = target.rstrip("/")
        self.corrected = corrected
        self.planned = build_table_plans(self.plan, corrected)
        stores = ((name, self.store(name)) for name in self.planned)
        self.copied = {
            name: read_row_counts(store)
            for name, store in stores
            if store.notes.get("run_id") == staging.run_id
        }
        self._failed: list[str] = []

    @property
    def plan(self) -> MigrationPlan:
        """The saved plan, filtered to this schema."""
        return self.staging.plan.of_schema(self.server, self.schema)

    def store(self, table: str) -> Store:
        """Return the target store for a table."""
        return Store(self.spark, f"{self.target}/tables/{escape_folder_name(table)}")

    def tables(self) -> Relations:
        """Return the copied tables with exactly their planned columns."""
        return Relations(
            self.copied,
            lambda name: self.store(name).read().drop(*self.planned[name].labels),
        )

    def _log(self, failures: Iterable[Failure]) -> int:
        return self.staging.log.record(self.server, self.schema, failures)

    def copy_tables(self, sources: Sources, run_time: datetime) -> int:
        """Load the planned tables concurrently, skipping any this run already loaded, and return the failure count."""

        def copy_table(name: str) -> RowCounts | Failure:
            try:
                if name not in sources:
                    raise ValueError("the source has no rows for this table")
                table_plan = self.planned[name]
                store = self.store(name)
                return load_table(
                    as_sliced_table(sources[name]),
                    table_plan,
                    run_time,
                    store,
                    self.staging.run_id,
                )
            except (ValueError, CopyMismatchError, *SPARK_ERRORS) as error:
                return Failure(log.COPY_TABLE, name, summarize_error(error))

        outcomes = map_concurrently(self.spark, copy_table, self.planned)
        self.copied = {
            name: counts
            for name, counts in outcomes.items()
            if isinstance(counts, RowCounts)
        }
        self._failed = [name for name in outcomes if name not in self.copied]
        failures = [outcomes[name] for name in self._failed]
        for name, counts in self.copied.items():
            failures += _row_count_failures(self.planned[name], counts)
            if self.corrected:
                failures += _column_mismatch_failures(
                    self.planned[name], sources[name].schema.names
                )
        return self._log(failures)

    def run(self, sources: Sources, run_time: datetime) -> None:
        """Load the tables, then validate their constraints and save their identity metadata."""
        self.copy_tables(sources, run_time)
        run_concurrently(self.spark, self.check_constraints, self.attach_identities)

    def _for_target(self, rule: Rule) -> Rule:
        if not isinstance(rule, Check):
            return rule
        columns = self.planned[rule.table].columns
        return replace(
            rule,
            wide_decimals=frozenset(
                column.name for column in columns if column.is_wide_decimal
            ),
        )

    def check_constraints(
        self, cross_schema_tables: Mapping[str, DataFrame] | None = None
    ) -> DataFrame:
        """Validate the copied tables' constraints. Run this after all loads, because foreign keys can form cycles.

        ``cross_schema_tables`` supplies parent tables from other schemas, keyed by ``schema.table``. Rules for a table
        that wasn't copied are reported as unchecked, but not logged again.
        """
        rules = map(
            self._for_target,
            planned_rules(
                self.plan,
                self.corrected,
                across_schemas=cross_schema_tables is not None,
            ),
        )
        violations_store = Store(self.spark, f"{self.target}/violations")
        report_df, failures = objects.migrate_constraints(
            rules, ChainMap(self.tables(), cross_schema_tables or {}), violations_store
        )
        self._log(failure for failure in failures if failure.object_name in self.copied)
        return report_df

    def cluster_tables(self) -> DataFrame:
        """Rewrite each copied table clustered by its best index, and report the outcome for every index."""

        def cluster_table(table: str, index: Sequence[IndexPart]) -> int:
            store = self.store(table)
            partition_columns = self.planned[table].labels
            store.update(
                {
                    ROWS: store.write(
                        clustered(store.read(), index, partition_columns),
                        partition_columns,
                    )
                }
            )
            return store.read().count()

        report_df, failures = migrate_indexes(self.plan, self.tables(), cluster_table)
        self._log(failures)
        return report_df

    def build_views(self) -> dict[str, View | None]:
        """Build the enabled views over the copied tables."""
        views, failures = objects.migrate_views(
            self.spark, self.plan, self.schema, self.tables()
        )
        self._log(failures)
        return views

    def port_code(self) -> list[PortedCode]:
        """Port the enabled routines and triggers to run against the copied tables."""
        ported, failures = objects.migrate_routines_and_triggers(
            self.spark, self.plan, self.tables()
        )
        self._log(failures)
        return ported

    def with_triggers(self) -> TriggeredTables:
        """Wrap the copied tables so that writes and procedure calls fire their ported triggers."""
        return TriggeredTables(
            {name: self.store(name) for name in self.copied}, self.port_code()
        )

    def attach_identities(self) -> int:
        """Save each table's identity metadata, and return the number of columns that cannot be identity columns."""
        in_schema = (F.col("server_name") == self.server) & (
            F.col("schema_name") == self.schema
        )
        is_eligible = in_schema & ~F.col("table_name").isin(self._failed)
        _, n_failures = migrate_identity(
            self.staging.plan, self.staging, self.corrected, is_eligible
        )
        identities_by_table = rows_by_table(self.plan[IDENTITIES])

        def save_identities(table: str) -> None:
            save_identity_metadata(
                {
                    row.column_name: row.start_value
                    for row in identities_by_table[table]
                },
                self.store(table),
            )

        map_concurrently(
            self.spark, save_identities, identities_by_table.keys() & self.copied.keys()
        )
        return n_failures

    def retry_rejects(self) -> DataFrame:
        """Reprocess the quarantined rows using the latest saved plan, and return a per-table report."""
        self.planned = build_table_plans(self.plan, self.corrected)

        def retry_table(table: str) -> tuple:
            store = self.store(table)
            n_recovered = retry_rejects(self.planned[table], store)
            counts = self.copied[table] = read_row_counts(store)
            return table, n_recovered, counts.rejected, counts.written

        return create_local_dataframe(
            self.spark,
            map_concurrently(self.spark, retry_table, list(self.copied)).values(),
            "table_name string, rows_recovered bigint, rows_rejected bigint, rows_written bigint",
        )

    def deliver(self, database: Database) -> int:
        """Write the copied tables to a target database, overwriting same-named tables, and return the failure count."""
        tables = self.tables()

        def write_table(name: str) -> Failure | None:
            try:
                database.write(
                    tables[name],
                    database.name(self.schema, name),
                    self.copied[name].written,
                )
            except (CopyMismatchError, *SPARK_ERRORS) as error:
                return Failure("deliver table", name, summarize_error(error))
            return None

        return self._log(
            filter(None, map_concurrently(self.spark, write_table, tables).values())
        )

    def outcomes(self) -> Iterator[tuple[TablePlan, str, RowCounts]]:
        """Yield each table's plan, status ('copied' or 'failed') and row counts."""
        for name, table_plan in self.planned.items():
            yield table_plan, (
                "copied" if name in self.copied else "failed"
            ), self.copied.get(name, RowCounts())

    def table_report(self) -> DataFrame:
        """Report each planned table's status, column count, and number of rows read, written and rejected."""
        rows = [
            (
                table_plan.name,
                status,
                len(table_plan.columns),
                counts.read,
                counts.written,
                counts.rejected,
            )
            for table_plan, status, counts in self.outcomes()
        ]
        return create_local_dataframe(
            self.spark,
            rows,
            "table_name string, status string, n_columns int, "
            "rows_read bigint, rows_written bigint, rows_rejected bigint",
        )

    def partition_report(self) -> DataFrame:
        """Report each table's row counts by partition and by quarantine reason, or mark the table as failed."""
        table_outcomes, partition_dfs = [
            (name, "failed", None) for name in self.planned if name not in self.copied
        ], []
        for name, counts in self.copied.items():
            n_unconverted = counts.unconvertible + counts.oversize
            table_outcomes += [
                (name, UNCONVERTIBLE, n_unconverted),
                (name, UNROUTABLE, counts.unroutable),
            ]
            if self.planned[name].layout is None:
                table_outcomes.append((name, "stored", counts.written))
            else:
                totals_df = aggregate_by_partition(self.store(name))
                partition_dfs.append(
                    totals_df.withColumns(
                        {"table_name": F.lit(name), "outcome": F.lit("stored")}
                    )
                )
        report_df = create_local_dataframe(
            self.spark,
            [
                (name, outcome, None, None, n_rows)
                for name, outcome, n_rows in table_outcomes
            ],
            "table_name string, outcome string, partition_name string, subpartition_name string, n_rows bigint",
        )
        return union_all([report_df, *partition_dfs], fill_missing=True)


def _row_count_failures(table_plan: TablePlan, counts: RowCounts) -> Iterator[Failure]:
    if table_plan.omission:
        yield Failure(log.PARTITION_TABLE, table_plan.name, table_plan.omission)
    if counts.rejected:
        counts_by_reason = {
            "don't fit the target's types": counts.unconvertible,
            "hold a value beyond its size limit": counts.oversize,
            "fit no partition": counts.unroutable,
        }
        message = "; ".join(
            f"{n_rows} rows {reason}"
            for reason, n_rows in counts_by_reason.items()
            if n_rows
        )
        yield Failure(
            log.CONVERT_ROWS, table_plan.name, message, n_rows=counts.rejected
        )


def _column_mismatch_failures(
    table_plan: TablePlan, source_columns: Sequence[str]
) -> Iterator[Failure]:
    """Yield a failure for each column that is omitted from the target or missing from the source."""
    planned_columns = [column.name for column in table_plan.columns]
    for name in dict.fromkeys(
        [*planned_columns, *table_plan.switched_off, *source_columns]
    ):
        if name in table_plan.switched_off:
            yield Failure(
                log.OMIT_COLUMN, table_plan.name, "the plan leaves it out", name
            )
        elif name not in planned_columns:
            yield Failure(
                log.OMIT_COLUMN, table_plan.name, "the catalog doesn't list it", name
            )
        elif name not in source_columns:
            yield Failure(
                log.FILL_COLUMN,
                table_plan.name,
                "the source lacks it, so it holds its default",
                name,
            )


def migrate_schema(
    spark: SparkSession,
    catalog: RawCatalog,
    sources: Sources,
    server: str,
    schema: str,
    target: str,
    run_time: datetime,
    corrected: bool = False,
    **choices: Any,
) -> SchemaMigration:
    """Plan a schema, load its tables from ``sources``, validate its constraints and save its identity metadata.

    ``choices`` accepts ``exclude_binary``, ``geometry_type`` and ``scans`` (see ``PlanOptions``); ``edit``, a function
    that transforms the plan; and ``resume``, which continues an interrupted run without rereading completed tables
    and slices.

    Without ``resume``, rerunning on the same target overwrites each table. Use the returned migration to report on the
    run, build views, port routines or retry rejected rows; call ``staging.finish()`` to finalize it.
    """
    staging = stage_server(
        spark, catalog, server, [schema], target, corrected=corrected, **choices
    )
    migration = SchemaMigration(staging, server, schema, target, corrected)
    migration.run(sources, run_time)
    return migration
