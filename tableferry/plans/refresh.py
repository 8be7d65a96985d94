"""Merge the user's plan edits into a fresh plan built from a later catalog snapshot."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.plans.plan import TABLE_KINDS, MigrationPlan
from tableferry.sources.relations import COLUMN_KEY, OBJECT_KEYS, SCHEMA_KEY, TABLE_KEY

# Columns that identify an object of each kind within its schema.
_NAME_COLUMNS_BY_KIND = {
    **{
        kind: OBJECT_KEYS[kind]
        for kind in ("schemas", "tables", "columns", "constraints", "partitions")
    },
    "indexes": ("table_name", "index_name"),
    "sequences": ("table_name",),
    "views": ("view_name",),
    "routines": OBJECT_KEYS["code"],
    "triggers": ("trigger_name",),
    "grants": ("table_name", "column_name", "grantee", "privilege", "grantable"),
}

_COLUMN_DEFINITION_SQL = "struct(position, target_type, nullable, default_value)"
_TYPE_OVERRIDE_COLUMNS = ("data_type", "target_type", "spark_type", "retyped_from")

_COLUMN_STATE_SQL = f"""CASE WHEN first_planned IS NULL THEN 'new'
                  WHEN retyped_from <> column_type THEN 'conflict'
                  WHEN retyped_from IS NOT NULL THEN 'edited'
                  WHEN first_planned <> {_COLUMN_DEFINITION_SQL} THEN 'changed'
                  ELSE 'same' END"""


def _null_safe_join_key(kind: str) -> Column:
    """Build the join key as a struct so that null fields compare as equal."""
    return F.struct(*SCHEMA_KEY, *_NAME_COLUMNS_BY_KIND[kind]).alias("identity")


def _force_shuffle_join(df: DataFrame) -> DataFrame:
    """Add a sort-merge join hint so that neither side is broadcast.

    Plan tables grow with the fleet, but their files compress so well that Spark estimates millions of rows at a few
    megabytes and would collect them on the driver for a broadcast.
    """
    return df.hint("merge")


def _merge_migrate_flags(
    kind: str, fresh_df: DataFrame, edited_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Preserve the ``migrate`` flags of existing objects, and disable new objects whose table is disabled."""
    if kind in TABLE_KINDS:
        disabled_tables_df = tables_df.where("NOT migrate").selectExpr(
            *TABLE_KEY, "true AS is_off"
        )
        flagged_df = fresh_df.join(
            _force_shuffle_join(disabled_tables_df), TABLE_KEY, "left"
        )
        fresh_df = flagged_df.withColumn(
            "migrate", F.expr("migrate AND is_off IS NULL")
        ).select(fresh_df.columns)
    flags_df = edited_df.groupBy(_null_safe_join_key(kind)).agg(
        F.bool_and("migrate").alias("chosen")
    )
    joined_df = fresh_df.select("*", _null_safe_join_key(kind)).join(
        _force_shuffle_join(flags_df), "identity", "left"
    )
    return joined_df.withColumn("migrate", F.coalesce("chosen", "migrate")).select(
        fresh_df.columns
    )


def _refresh_columns(
    fresh_df: DataFrame, edited_df: DataFrame, tables_df: DataFrame
) -> DataFrame:
    """Merge ``migrate`` flags and type overrides into the fresh columns and compute each column's ``state``.

    A column previously excluded as binary is treated as new. One that has since become binary is excluded.
    """
    existing_df = edited_df.where("migrate OR NOT excluded")
    baseline = (
        "first_planned"
        if "first_planned" in edited_df.columns
        else f"{_COLUMN_DEFINITION_SQL} AS first_planned"
    )
    previous_exprs = (
        f"{name} AS earlier_{name}" for name in ("excluded", *_TYPE_OVERRIDE_COLUMNS)
    )
    previous_df = existing_df.selectExpr(*COLUMN_KEY, baseline, *previous_exprs)
    is_included = "(NOT excluded OR earlier_excluded <=> true)"
    has_override = f"{is_included} AND earlier_retyped_from IS NOT NULL"
    return (
        _merge_migrate_flags("columns", fresh_df, existing_df, tables_df)
        .join(_force_shuffle_join(previous_df), COLUMN_KEY, "left")
        .withColumns(
            {
                name: F.expr(f"IF({has_override}, earlier_{name}, {name})")
                for name in _TYPE_OVERRIDE_COLUMNS
            }
        )
        .withColumn("migrate", F.expr(f"migrate AND {is_included}"))
        .withColumn("first_planned", F.expr(f"IF({is_included}, first_planned, NULL)"))
        .select(
            *fresh_df.columns, "first_planned", F.expr(_COLUMN_STATE_SQL).alias("state")
        )
    )


def plan_refresh(
    edited_plan: MigrationPlan, fresh_plan: MigrationPlan
) -> MigrationPlan:
    """Apply the flags, type overrides and added partitions of ``edited_plan`` to ``fresh_plan``, matching by name.

    Each column gets a ``state``: 'new', 'conflict', 'edited', 'changed' or 'same'. A conflict means the source type
    changed after it was overridden; the override still takes precedence. States are relative to the plan before its
    first refresh, so refreshing is idempotent.
    """

    def refresh_relation(kind: str) -> DataFrame:
        if kind == "columns":
            return _refresh_columns(
                fresh_plan[kind], edited_plan[kind], edited_plan["tables"]
            )
        df = _merge_migrate_flags(
            kind, fresh_plan[kind], edited_plan[kind], edited_plan["tables"]
        )
        if kind == "partitions":
            added_df = edited_plan[kind].where("is_added")
            return df.unionByName(
                added_df.join(
                    _force_shuffle_join(fresh_plan["tables"]), TABLE_KEY, "left_semi"
                )
            )
        return df

    return MigrationPlan(fresh_plan, refresh_relation)
