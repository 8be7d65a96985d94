"""The migration plan: one DataFrame per object kind, which the user can edit before any data is copied."""

from __future__ import annotations

from collections.abc import Collection
from functools import partial
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.catalog.code import catalog_triggers, catalog_views
from tableferry.catalog.objects import catalog_schemas
from tableferry.catalog.privileges import carried_grants
from tableferry.execution import union_all
from tableferry.functions.literals import default_literal
from tableferry.functions.names import sequence_name
from tableferry.functions.types import spark_type, target_type, type_with_sign
from tableferry.sources.relations import (
    COLUMN_KEY,
    SCHEMA_KEY,
    TABLE_KEY,
    RawCatalog,
    Relations,
)
from tableferry.sources.scan import ScanOptions

# Object kinds that belong to a table and are disabled along with it.
TABLE_KINDS = (
    "tables",
    "columns",
    "constraints",
    "indexes",
    "partitions",
    "sequences",
    "triggers",
    "grants",
)


class MigrationPlan(Relations):
    """The objects to migrate and their settings. Each row has a ``migrate`` flag, and each edit returns a new plan."""

    def enabled(self, kind: str) -> DataFrame:
        """Return the objects of the given kind that are enabled for migration."""
        return self[kind].where("migrate")

    def _switch(
        self, kinds: str | Collection[str], condition: Column | None, migrate: bool
    ) -> Self:
        flag = (
            F.lit(migrate)
            if condition is None
            else F.when(condition, migrate).otherwise(F.col("migrate"))
        )
        return self.edit(
            [kinds] if isinstance(kinds, str) else kinds,
            lambda df: df.withColumn("migrate", flag),
        )

    def switch_on(
        self, kinds: str | Collection[str], condition: Column | None = None
    ) -> Self:
        """Enable all objects of the given kinds, or only those matching ``condition``."""
        return self._switch(kinds, condition, True)

    def switch_off(
        self, kinds: str | Collection[str], condition: Column | None = None
    ) -> Self:
        """Disable all objects of the given kinds, or only those matching ``condition``. They remain in the plan."""
        return self._switch(kinds, condition, False)

    def switch_off_tables(self, condition: Column) -> Self:
        """Disable the tables whose ``table_name`` matches ``condition``, along with their child objects."""
        return self.switch_off(TABLE_KINDS, condition)

    def exclude_binary_columns(self) -> Self:
        """Disable the columns whose target type is ``bytea`` and flag them as ``excluded``."""
        flagged_plan = self.edit(
            ["columns"],
            lambda df: df.withColumn("excluded", F.col("target_type") == "bytea"),
        )
        return flagged_plan.switch_off("columns", F.col("excluded"))

    def retype_columns(
        self, data_type: Column, condition: Column | None = None
    ) -> Self:
        """Override source types with ``data_type``, an expression over the plan row, and remap target and Spark types.

        Applies to the columns matching ``condition``, or by default to every column whose type would change.
        ``retyped_from`` records the declared source type at the time of the override.
        """
        should_retype = (
            ~F.col("data_type").eqNullSafe(data_type)
            if condition is None
            else condition
        )

        def build_overrides(**values: Column) -> dict[str, Column]:
            return {
                name: F.when(F.col("chosen"), value).otherwise(F.col(name))
                for name, value in values.items()
            }

        def apply_overrides(columns_df: DataFrame) -> DataFrame:
            return (
                columns_df.withColumn("chosen", should_retype)
                .withColumns(
                    build_overrides(
                        data_type=data_type, retyped_from=F.col("column_type")
                    )
                )
                .withColumns(
                    build_overrides(target_type=target_type(), spark_type=spark_type())
                )
                .drop("chosen")
            )

        return self.edit(["columns"], apply_overrides)

    def limit_scan(self, table: str, options: ScanOptions) -> Self:
        """Set the blob size limits for all tables named ``table``. Rows with an oversized value are quarantined."""
        limit = F.lit(options.max_blob_size)
        for column, size in options.by_column.items():
            limit = F.when(F.col("column_name") == column, size).otherwise(limit)
        max_blob_size = F.when(F.col("table_name") == table, limit).otherwise(
            F.col("max_blob_size")
        )
        return self.edit(
            ["columns"], lambda df: df.withColumn("max_blob_size", max_blob_size)
        )

    def widen_unsigned(self) -> Self:
        """Widen the target types of unsigned integers to cover their full range."""
        return self.retype_columns(type_with_sign())

    def add_partitions(
        self, server: str, schema: str, table: str, partitions_df: DataFrame
    ) -> Self:
        """Add partition definitions to a table, e.g. to partition one that is unpartitioned in the source."""
        table_key_values = dict(
            zip(TABLE_KEY, map(F.lit, (server, schema, table)), strict=True)
        )
        added_df = partitions_df.withColumns(
            {**table_key_values, "is_added": F.lit(True), "migrate": F.lit(True)}
        )
        return self.edit(
            ["partitions"],
            lambda df: df.unionByName(added_df, allowMissingColumns=True),
        )

    def objects(self) -> DataFrame:
        """Return the union of tables, sequences, views, routines and triggers, with their ``migrate`` flags."""
        exprs_by_kind = {
            "tables": ("'TABLE'", "table_name"),
            "sequences": ("'SEQUENCE'", "sequence_name"),
            "views": ("'VIEW'", "view_name"),
            "routines": ("object_type", "object_name"),
            "triggers": ("'TRIGGER'", "trigger_name"),
        }
        return union_all(
            self[kind].selectExpr(
                *SCHEMA_KEY,
                f"{label} AS object_kind",
                f"{name} AS object_name",
                "migrate",
            )
            for kind, (label, name) in exprs_by_kind.items()
        )


def build_column_plan(
    columns_df: DataFrame, geometry_type: str = "text", corrected: bool = False
) -> DataFrame:
    """Build plan rows from raw column metadata. ``nullable`` is null if the source flag is not 'YES' or 'NO'.

    Defaults are quoted only here, to avoid quoting them twice.
    """
    typed_df = (
        columns_df.withColumn("data_type", type_with_sign())
        if corrected
        else columns_df
    )
    return typed_df.select(
        *COLUMN_KEY,
        F.col("ordinal_position").alias("position"),
        target_type(geometry_type).alias("target_type"),
        spark_type(geometry_type).alias("spark_type"),
        F.expr(
            "CASE is_nullable WHEN 'YES' THEN true WHEN 'NO' THEN false END AS nullable"
        ),
        default_literal(F.col("column_default"), corrected).alias("default_value"),
        F.expr("coalesce(contains(extra, 'auto_increment'), false) AS auto_increment"),
        "data_type",
        "column_type",
        "character_maximum_length",
        "numeric_precision",
        "numeric_scale",
        "datetime_precision",
        F.expr("bigint(NULL) AS max_blob_size"),
        F.expr("string(NULL) AS retyped_from"),
        F.expr("false AS excluded"),
    )


def _plan_sequences(raw: RawCatalog) -> DataFrame:
    tables_df = raw.base_tables().withColumnRenamed(
        "auto_increment_value", "last_value"
    )
    sequences_df = tables_df.select(
        *TABLE_KEY, sequence_name().alias("sequence_name"), "last_value"
    )
    return sequences_df.where("last_value IS NOT NULL")


def _plan_partitions(raw: RawCatalog) -> DataFrame:
    """Return all named partitions. Methods the target doesn't support are kept so the migration can report them."""
    partitions_df = (
        raw.user("partitions").where("partition_name IS NOT NULL").drop("table_rows")
    )
    return partitions_df.selectExpr(
        "*", "string(NULL) AS lower_bound", "false AS is_default", "false AS is_added"
    )


def _plan_routines(raw: RawCatalog) -> DataFrame:
    routines_df = raw.user("code").where("object_type NOT IN ('VIEW', 'TRIGGER')")
    return routines_df.select(
        *SCHEMA_KEY, "object_type", "object_name", "params", "return_type", "body_text"
    )


def plan_scope(
    raw: RawCatalog,
    schemas: Collection[str] | None = None,
    geometry_type: str = "text",
    corrected: bool = False,
) -> MigrationPlan:
    """Build a plan to migrate every object in ``schemas`` (all schemas if None), across all servers.

    ``corrected`` widens unsigned integers, preserves CURRENT_TIMESTAMP defaults that have a precision, and
    keeps the grants of users whose name merely contains the administrator's name.
    """
    scoped_catalog = (
        raw if schemas is None else raw.where(F.col("schema_name").isin(*schemas))
    )
    builders = {
        "schemas": catalog_schemas,
        "tables": lambda catalog: catalog.base_tables().select(
            *TABLE_KEY, "data_length"
        ),
        "columns": lambda catalog: build_column_plan(
            catalog.base_table_columns(), geometry_type, corrected
        ),
        "constraints": lambda catalog: catalog.user("constraints"),
        "indexes": lambda catalog: catalog.user("statistics"),
        "partitions": _plan_partitions,
        "sequences": _plan_sequences,
        "views": catalog_views,
        "routines": _plan_routines,
        "triggers": catalog_triggers,
        "grants": partial(carried_grants, corrected=corrected),
    }
    return MigrationPlan(
        builders,
        lambda kind: builders[kind](scoped_catalog).selectExpr("*", "true AS migrate"),
    )
