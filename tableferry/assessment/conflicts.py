"""Detect definitions that are valid in the source but would be rejected by the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.catalog.constraints import IS_FOREIGN_KEY, IS_KEY
from tableferry.catalog.indexes import get_visible_index_columns
from tableferry.catalog.objects import catalog_sequences
from tableferry.catalog.partitions import PARTITION_METHODS
from tableferry.execution import union_all
from tableferry.functions.names import index_name, target_key_name, target_name
from tableferry.functions.types import target_type
from tableferry.sources.relations import COLUMN_KEY, SCHEMA_KEY, TABLE_KEY, RawCatalog

# Foreign key defects, most severe first. Each condition is evaluated per child/parent column pair.
_DEFECT_CONDITIONS = {
    "missing_table": "parent_exists IS NULL",
    "missing_column": "own_type IS NULL OR parent_type IS NULL",
    "not_unique": "is_unique IS NULL",
    "type_mismatch": "own_type <> parent_type",
}


def name_collisions(raw: RawCatalog) -> DataFrame:
    """Find target names used by multiple objects in a schema. These object kinds share one namespace in the target."""
    partitions = raw.user("partitions").where(
        F.col("partition_method").isin(*PARTITION_METHODS)
    )
    sources_by_kind = {
        "table": (raw.base_tables(), target_name("table_name")),
        "view": (
            raw.user("tables").where("table_type = 'VIEW'"),
            target_name("table_name"),
        ),
        "sequence": (catalog_sequences(raw), F.col("sequence_name")),
        "key": (raw.user("constraints").where(IS_KEY), target_key_name()),
        "index": (
            get_visible_index_columns(raw).select(*TABLE_KEY, "index_name").distinct(),
            index_name(),
        ),
        "partition": (
            partitions.select(*TABLE_KEY, "partition_name").dropna().distinct(),
            target_name("partition_name"),
        ),
    }
    objects = union_all(
        df.select(*SCHEMA_KEY, name_col.alias("target_name"), F.lit(kind).alias("kind"))
        for kind, (df, name_col) in sources_by_kind.items()
    )
    # One flag per kind keeps the aggregation buffer fixed-size, unlike collecting a set per name.
    kinds_sql = ", ".join(
        f"IF(bool_or(kind = '{kind}'), '{kind}', NULL)"
        for kind in sorted(sources_by_kind)
    )
    return (
        objects.groupBy(*SCHEMA_KEY, "target_name")
        .agg(F.count("*").alias("n_objects"), F.expr(f"array({kinds_sql}) AS kinds"))
        .where("n_objects > 1")
        .withColumn("kinds", F.array_compact("kinds"))
    )


def foreign_key_defects(raw: RawCatalog) -> DataFrame:
    """Return foreign keys that the target would reject or that have mismatched types, with their most severe defect.

    Every lookup joins against a plain scan, and the last join is keyed on the child table. Both are required for
    Spark to split skewed partitions when most foreign keys reference the same parent table.
    """
    parent_key = ["server_name", "referenced_schema", "referenced_table"]
    types = raw.user("columns").select(*COLUMN_KEY, target_type())
    parent_tables = (
        raw.base_tables()
        .selectExpr(*TABLE_KEY, "true")
        .toDF(*parent_key, "parent_exists")
    )
    unique_keys = (
        raw.user("constraints")
        .where(IS_KEY)
        .selectExpr(
            *TABLE_KEY, "sort_array(array_distinct(key_columns.column_name))", "true"
        )
        .toDF(*parent_key, "column_set", "is_unique")
    )
    column_pairs = (
        raw.user("constraints")
        .where(IS_FOREIGN_KEY)
        .selectExpr(
            "*",
            "sort_array(array_distinct(key_columns.referenced_column)) AS column_set",
        )
        .select("*", F.inline_outer("key_columns"))
        .join(
            types.toDF(*parent_key, "referenced_column", "parent_type"),
            [*parent_key, "referenced_column"],
            "left",
        )
        .join(unique_keys, [*parent_key, "column_set"], "left")
        .join(parent_tables, parent_key, "left")
        .join(types.toDF(*COLUMN_KEY, "own_type"), COLUMN_KEY, "left")
    )
    cases = " ".join(
        f"WHEN bool_or({condition}) THEN '{defect}'"
        for defect, condition in _DEFECT_CONDITIONS.items()
    )
    defects = column_pairs.groupBy(*TABLE_KEY, "constraint_name", *parent_key[1:]).agg(
        F.expr(f"CASE {cases} END AS defect")
    )
    return defects.where("defect IS NOT NULL")
