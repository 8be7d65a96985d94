"""Stores a snapshot of the raw catalog as the 16 flat relations that a source server exposes."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.sources.relations import SCHEMA_KEY, TABLE_KEY, RawCatalog, Relations
from tableferry.sources.store import Store


@dataclass(frozen=True)
class _FlatRelationSpec:
    """Defines how to derive a flat relation from the raw catalog. ``entries`` names an array column to explode."""

    source: str
    columns: str
    condition: str = "true"
    entries: str | None = None


_CONSTRAINT_COLUMNS = "table_name constraint_name"
_GRANT_COLUMNS = "grantee privilege_type is_grantable"

FLAT_RELATIONS = {
    "SCHEMATA": _FlatRelationSpec(
        "schemas", "default_charset default_collation server_version"
    ),
    "TABLES": _FlatRelationSpec(
        "tables",
        "table_name table_type engine_name table_rows data_length index_length auto_increment_value "
        "create_time",
    ),
    "COLUMNS": _FlatRelationSpec(
        "columns",
        "table_name column_name ordinal_position column_default is_nullable data_type "
        "character_maximum_length numeric_precision numeric_scale datetime_precision column_type extra",
    ),
    "TABLE_CONSTRAINTS": _FlatRelationSpec(
        "constraints", f"{_CONSTRAINT_COLUMNS} constraint_type is_enforced"
    ),
    "CHECK_CONSTRAINTS": _FlatRelationSpec(
        "constraints",
        f"{_CONSTRAINT_COLUMNS} check_clause",
        "constraint_type = 'CHECK'",
    ),
    "REFERENTIAL_CONSTRAINTS": _FlatRelationSpec(
        "constraints",
        f"{_CONSTRAINT_COLUMNS} referenced_schema referenced_table update_rule delete_rule",
        "constraint_type = 'FOREIGN KEY'",
    ),
    "KEY_COLUMN_USAGE": _FlatRelationSpec(
        "constraints",
        f"{_CONSTRAINT_COLUMNS} column_name ordinal_position referenced_column",
        entries="key_columns",
    ),
    "STATISTICS": _FlatRelationSpec(
        "statistics",
        "table_name index_name seq_in_index non_unique column_name index_expression index_collation "
        "index_type is_visible",
    ),
    "PARTITIONS": _FlatRelationSpec(
        "partitions",
        "table_name partition_name subpartition_name partition_position subpartition_position "
        "partition_method subpartition_method partition_expression subpartition_expression "
        "partition_description table_rows",
    ),
    "VIEWS": _FlatRelationSpec("code", "object_name body_text", "object_type = 'VIEW'"),
    "ROUTINES": _FlatRelationSpec(
        "code",
        "object_type object_name body_text return_type",
        "object_type IN ('FUNCTION', 'PROCEDURE')",
    ),
    "PARAMETERS": _FlatRelationSpec(
        "code",
        "object_type object_name ordinal_position param_mode param_name param_type",
        entries="params",
    ),
    "TRIGGERS": _FlatRelationSpec(
        "code",
        "object_name body_text event_table action_timing event_manipulation action_orientation",
        "object_type = 'TRIGGER'",
    ),
    "TABLE_PRIVILEGES": _FlatRelationSpec(
        "grants", f"table_name {_GRANT_COLUMNS}", "column_name IS NULL"
    ),
    "COLUMN_PRIVILEGES": _FlatRelationSpec(
        "grants", f"table_name column_name {_GRANT_COLUMNS}", "column_name IS NOT NULL"
    ),
    "innodb_index_stats": _FlatRelationSpec(
        "tables",
        "table_name index_name stat_value stat_description",
        entries="index_stats",
    ),
}


def flatten(raw_catalog: RawCatalog) -> Relations:
    """Flatten the catalog into 16 relations, including system schemas. Unknown index visibility defaults to visible."""

    def build_relation(name: str) -> DataFrame:
        spec = FLAT_RELATIONS[name]
        df = raw_catalog[spec.source].where(spec.condition)
        if spec.entries:
            df = df.select("*", F.inline(spec.entries))
        df = df.selectExpr(*SCHEMA_KEY, *spec.columns.split())
        return df.fillna("YES", "is_visible") if name == "STATISTICS" else df

    return Relations(FLAT_RELATIONS, build_relation)


def catalog_snapshot(raw_catalog: RawCatalog, store: Store) -> Relations:
    """Save the 16 flat relations, replacing any previous snapshot, and return the stored relations."""
    return store.save(flatten(raw_catalog))


def _nest_entries(
    parent_df: DataFrame, child_df: DataFrame, join_keys: list[str], array_column: str
) -> DataFrame:
    """Nest child rows in ``parent_df`` as an array. Each describes one object, so source limits bound its size."""
    entry = F.struct(
        *(column for column in child_df.columns if column not in join_keys)
    )
    return parent_df.join(
        child_df.groupBy(join_keys).agg(F.collect_list(entry).alias(array_column)),
        join_keys,
        "left",
    )


def _nest_constraints(snapshot: Relations) -> DataFrame:
    constraint_key = [*SCHEMA_KEY, "constraint_name"]
    constraints_df = snapshot["TABLE_CONSTRAINTS"]
    # MySQL scopes check constraint names to the schema and reports no table; MariaDB scopes them to the table.
    checks_df = (
        snapshot["CHECK_CONSTRAINTS"]
        .withColumnRenamed("table_name", "checked_table")
        .join(constraints_df.where("constraint_type = 'CHECK'"), constraint_key)
        .where("coalesce(checked_table, table_name) = table_name")
        .drop("checked_table", "is_enforced")
    )
    # A unique key and a foreign key may share a name; only the foreign key has referenced columns.
    join_keys = [*TABLE_KEY, "constraint_name", "refers"]
    key_columns_df = snapshot["KEY_COLUMN_USAGE"].selectExpr(
        "*", "referenced_column IS NOT NULL AS refers"
    )
    enriched_df = (
        constraints_df.join(
            checks_df, [*constraint_key, "table_name", "constraint_type"], "left"
        )
        .selectExpr("*", "constraint_type = 'FOREIGN KEY' AS refers")
        .join(
            snapshot["REFERENTIAL_CONSTRAINTS"].selectExpr("*", "true AS refers"),
            join_keys,
            "left",
        )
    )
    return _nest_entries(enriched_df, key_columns_df, join_keys, "key_columns").drop(
        "refers"
    )


def _nest_code(snapshot: Relations) -> DataFrame:
    join_keys = [*SCHEMA_KEY, "object_type", "object_name"]
    code_df = _nest_entries(
        snapshot["ROUTINES"], snapshot["PARAMETERS"], join_keys, "params"
    )
    for relation, object_type in (("VIEWS", "VIEW"), ("TRIGGERS", "TRIGGER")):
        objects_df = snapshot[relation].withColumn("object_type", F.lit(object_type))
        code_df = code_df.unionByName(objects_df, allowMissingColumns=True)
    return code_df


def restore_raw_catalog(snapshot: Relations) -> RawCatalog:
    """Rebuild the raw catalog from a snapshot, ready for assessment and planning."""
    builders = {
        "schemas": lambda: snapshot["SCHEMATA"],
        "tables": lambda: _nest_entries(
            snapshot["TABLES"], snapshot["innodb_index_stats"], TABLE_KEY, "index_stats"
        ),
        "columns": lambda: snapshot["COLUMNS"],
        "constraints": lambda: _nest_constraints(snapshot),
        "statistics": lambda: snapshot["STATISTICS"],
        "partitions": lambda: snapshot["PARTITIONS"],
        "code": lambda: _nest_code(snapshot),
        "grants": lambda: snapshot["COLUMN_PRIVILEGES"].unionByName(
            snapshot["TABLE_PRIVILEGES"], allowMissingColumns=True
        ),
    }
    return RawCatalog(builders, lambda name: builders[name]())
