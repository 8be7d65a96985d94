"""Report what the standard migration would silently drop, degrade or break."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.catalog.code import build_routine_headers
from tableferry.catalog.constraints import IS_FOREIGN_KEY
from tableferry.catalog.indexes import IS_SECONDARY, IS_VISIBLE
from tableferry.catalog.partitions import PARTITION_METHODS, SUBPARTITION_METHODS
from tableferry.catalog.privileges import IS_ADMINISTRATOR, MENTIONS_ADMINISTRATOR
from tableferry.execution import union_all
from tableferry.functions.types import (
    BINARY_TYPES,
    DECIMAL_TYPES,
    MAX_SPARK_PRECISION,
    TEXT_TYPES,
    has_type,
    target_type,
)
from tableferry.sources.relations import COLUMN_KEY, TABLE_KEY, RawCatalog


def unmigrated_objects(raw: RawCatalog) -> DataFrame:
    """Return the objects omitted from the normalized catalog, with the reason for each."""
    routines = build_routine_headers(raw).withColumn(
        "table_name", F.expr("string(NULL)")
    )
    partitions = raw.user("partitions")
    has_update_action = (
        f"{IS_FOREIGN_KEY} AND update_rule NOT IN ('RESTRICT', 'NO ACTION')"
    )
    exclusion_rules = {
        "no_parameters": (routines, "size(parameters) = 0", "object_name"),
        "partition_method": (
            partitions,
            ~F.col("partition_method").isin(*PARTITION_METHODS),
            "partition_method",
        ),
        "subpartition_method": (
            partitions,
            ~F.col("subpartition_method").isin(*SUBPARTITION_METHODS),
            "subpartition_method",
        ),
        "invisible_index": (
            raw.user("statistics"),
            f"{IS_SECONDARY} AND NOT {IS_VISIBLE}",
            "index_name",
        ),
        "update_rule": (raw.user("constraints"), has_update_action, "constraint_name"),
        "hidden_grantee": (
            raw.user("grants"),
            f"{MENTIONS_ADMINISTRATOR} AND NOT {IS_ADMINISTRATOR}",
            "grantee",
        ),
    }
    return union_all(
        df.where(condition).selectExpr(
            *TABLE_KEY, f"'{reason}' AS reason", f"{item_col} AS item"
        )
        for reason, (df, condition, item_col) in exclusion_rules.items()
    ).distinct()


def type_risks(raw: RawCatalog) -> DataFrame:
    """Return one row per column and risk where the target type may reject values or lose information."""
    risks = {
        # Unsigned tinyint and mediumint are safe because they already map to wider types.
        "unsigned_overflow": has_type("smallint", "int", "bigint")
        & F.col("column_type").contains("unsigned"),
        "wide_decimal": has_type(*DECIMAL_TYPES)
        & (F.col("numeric_precision") > MAX_SPARK_PRECISION),
        # MySQL TIME values can be negative or exceed 24 hours.
        "time_range": has_type("time"),
        "untranslated": (F.col("target_type") == "text")
        & ~has_type(*TEXT_TYPES).eqNullSafe(True),
        "zero_date_default": has_type("date", "datetime", "timestamp")
        & F.col("column_default").startswith("0000-00-00"),
    }
    matched_risks = F.array_compact(
        F.array(*(F.when(condition, risk) for risk, condition in risks.items()))
    )
    return (
        raw.user("columns")
        .withColumn("target_type", target_type())
        .select(
            *COLUMN_KEY,
            F.explode(matched_risks).alias("risk"),
            "column_type",
            "target_type",
        )
        .join(raw.base_tables().select(TABLE_KEY), TABLE_KEY)
    )


def excluded_column_impact(raw: RawCatalog) -> DataFrame:
    """Return the constraints and indexes that would break if binary columns were excluded."""
    used_column_key = ["used_schema", "used_table", "used_column"]
    constraint_refs = (
        raw.user("constraints")
        .select("*", F.inline("key_columns"))
        .selectExpr(
            *TABLE_KEY,
            "constraint_type AS object_kind",
            "constraint_name AS object_name",
            "stack(2, schema_name, table_name, column_name, referenced_schema, referenced_table, "
            f"referenced_column) AS ({', '.join(used_column_key)})",
        )
    )
    indexes = raw.user("statistics").where(IS_SECONDARY)
    index_refs = indexes.selectExpr(
        *TABLE_KEY, "'INDEX'", "index_name", *COLUMN_KEY[1:]
    )
    excluded_columns = (
        raw.user("columns").where(has_type(*BINARY_TYPES)).select(COLUMN_KEY)
    )
    return (
        constraint_refs.union(index_refs)
        .join(
            excluded_columns.toDF("server_name", *used_column_key),
            ["server_name", *used_column_key],
        )
        .groupBy(*TABLE_KEY, "object_kind", "object_name")
        # Counting directly on the join keys would prevent skew-join splitting for heavily referenced columns.
        .agg(F.count_distinct(F.to_json(F.array(*used_column_key))).alias("n_excluded"))
    )
