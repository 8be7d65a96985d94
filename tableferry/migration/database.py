"""Migrate multiple schemas from a server in one run, such as schemas linked by foreign keys.

The target contains ``schemas/<name>`` for each schema, a shared ``log`` and, until the run is finalized, a staging folder.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from datetime import datetime
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import (
    map_concurrently,
    create_local_dataframe,
    run_concurrently,
    union_all,
)
from tableferry.migration.schema import SchemaMigration, Sources
from tableferry.migration.staging import Staging, stage_server
from tableferry.sources.folder import escape_folder_name
from tableferry.sources.relations import RawCatalog, Relations


class DatabaseMigration:
    """Coordinates the migration of multiple ``schemas`` that share a staged plan and a log."""

    def __init__(
        self,
        staging: Staging,
        server: str,
        schemas: Collection[str],
        target: str,
        corrected: bool = False,
    ):
        def create_schema_migration(name: str) -> SchemaMigration:
            location = f"{target.rstrip('/')}/schemas/{escape_folder_name(name)}"
            return SchemaMigration(staging, server, name, location, corrected)

        self.spark, self.staging = staging.spark, staging
        self.schemas = map_concurrently(self.spark, create_schema_migration, schemas)
        self._rule_reports: dict[str, DataFrame] = {}

    def tables(self) -> Relations:
        """Return all copied tables, keyed by ``schema.table``."""
        table_refs = {
            f"{name}.{table}": (name, table)
            for name, schema in self.schemas.items()
            for table in schema.copied
        }
        return Relations(
            table_refs,
            lambda key: self.schemas[table_refs[key][0]].tables()[table_refs[key][1]],
        )

    def run(self, sources: Mapping[str, Sources], run_time: datetime) -> None:
        """Load all schemas from ``sources`` before validating constraints, since these may span schemas."""
        spark, schemas = self.spark, self.schemas
        map_concurrently(
            spark,
            lambda name: schemas[name].copy_tables(sources.get(name, {}), run_time),
            schemas,
        )
        parent_tables = self.tables()
        self._rule_reports, _ = run_concurrently(
            spark,
            lambda: map_concurrently(
                spark,
                lambda name: schemas[name].check_constraints(parent_tables),
                schemas,
            ),
            lambda: [schema.attach_identities() for schema in schemas.values()],
        )

    def table_report(self) -> DataFrame:
        """Report each planned table's target types, row counts, and counts of orphan rows and unchecked foreign keys."""
        rows = [
            (
                name,
                table.name,
                status,
                [column.target_type for column in table.columns],
                counts.written,
                counts.rejected,
            )
            for name, schema in self.schemas.items()
            for table, status, counts in schema.outcomes()
        ]
        columns_ddl = "status string, target_types array<string>, rows_written bigint, rows_rejected bigint"
        tables = create_local_dataframe(
            self.spark, rows, f"schema_name string, table_name string, {columns_ddl}"
        )
        rules = union_all(
            report.withColumn("schema_name", F.lit(name))
            for name, report in self._rule_reports.items()
        )
        agg_exprs = F.expr("sum(violations) AS n_orphans"), F.expr(
            "int(count_if(status = 'unchecked')) AS n_unchecked"
        )
        foreign_key_stats = (
            rules.where("rule_kind = 'foreign_key'")
            .groupBy("schema_name", "table_name")
            .agg(*agg_exprs)
        )
        return tables.join(
            foreign_key_stats, ["schema_name", "table_name"], "left"
        ).fillna(0)


def migrate_database(
    spark: SparkSession,
    raw_catalog: RawCatalog,
    sources: Mapping[str, Sources],
    server: str,
    schemas: Collection[str],
    target: str,
    run_time: datetime,
    corrected: bool = False,
    **choices: Any,
) -> DatabaseMigration:
    """Migrate multiple schemas as ``migrate_schema`` does, with ``sources`` keyed by schema and then by table."""
    staging = stage_server(
        spark, raw_catalog, server, schemas, target, corrected=corrected, **choices
    )
    migration = DatabaseMigration(staging, server, schemas, target, corrected)
    migration.run(sources, run_time)
    return migration
