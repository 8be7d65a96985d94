"""Apply schema changes from an updated catalog to migrated tables.

Stored values may have lost precision or formatting that a wider type would preserve, so altered tables are reloaded
from the source. Readers see the old version until the new one is published atomically. Other tables are left untouched.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import map_concurrently, create_local_dataframe
from tableferry.functions.names import named
from tableferry.migration.schema import SchemaMigration, Sources
from tableferry.migration.tables import TablePlan, build_table_plans
from tableferry.sources.relations import RawCatalog

_REPORT_SCHEMA = "table_name string, column_name string, alteration string, target_type string, n_rows bigint, n_values bigint"


def _diff_columns(
    old_plan: TablePlan | None, new_plan: TablePlan, target_df: DataFrame
) -> list[tuple]:
    old_types = (
        {column.name: column.target_type for column in old_plan.columns}
        if old_plan
        else {}
    )
    n_rows, *non_null_counts = target_df.select(
        F.count("*"), *(F.count(named(column.name)) for column in new_plan.columns)
    ).first()
    rows = []
    for column, count in zip(new_plan.columns, non_null_counts, strict=True):
        old_type = old_types.pop(column.name, None)
        alteration = (
            "added"
            if old_type is None
            else "kept" if old_type == column.target_type else "retyped"
        )
        rows.append(
            (new_plan.name, column.name, alteration, column.target_type, n_rows, count)
        )
    return [
        *rows,
        *((new_plan.name, name, "dropped", None, n_rows, None) for name in old_types),
    ]


def alter_tables(
    migration: SchemaMigration,
    new_catalog: RawCatalog,
    sources: Sources,
    run_time: datetime,
) -> DataFrame:
    """Refresh a migration's plan and update its tables and quarantined rows to match a fresh migration.

    Constraints and identities are re-evaluated. Returns one row per column of the copied tables, marked 'added',
    'dropped', 'retyped' or 'kept', with the table's row count and the column's non-null count.
    """
    old_plans = migration.planned
    migration.staging.refresh(
        new_catalog.where(F.col("server_name") == migration.server)
    )
    migration.planned = build_table_plans(migration.plan, migration.corrected)
    migration.staging.log.forget(migration.server, migration.schema)
    migration.run(sources, run_time)

    tables = migration.tables()
    reports = map_concurrently(
        migration.spark,
        lambda name: _diff_columns(
            old_plans.get(name), migration.planned[name], tables[name]
        ),
        tables,
    )
    return create_local_dataframe(
        migration.spark,
        [row for rows in reports.values() for row in rows],
        _REPORT_SCHEMA,
    )
