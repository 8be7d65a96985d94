"""Translate the fleet's column types, defaults and partition keys for the target database."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.catalog.partitions import (
    PARTITION_METHODS,
    SUBPARTITION_METHODS,
    unquote_partition_key,
)
from tableferry.functions.literals import default_literal
from tableferry.functions.partition_keys import target_key
from tableferry.functions.types import spark_type, target_type
from tableferry.sources.relations import COLUMN_KEY, TABLE_KEY, RawCatalog
from tableferry.sources.scan import DEFAULT_MAX_BLOB_SIZE


def type_map(catalog: RawCatalog, geometry_type: str = "text") -> DataFrame:
    """Map each column to its target database type and Spark type."""
    return catalog.user("columns").select(
        *COLUMN_KEY,
        target_type(geometry_type).alias("target_type"),
        spark_type(geometry_type).alias("spark_type"),
    )


def default_normalize(catalog: RawCatalog, corrected: bool = False) -> DataFrame:
    """Normalize each column default to a SQL literal. The source reports defaults unquoted."""
    literal = default_literal(F.col("column_default"), corrected)
    return catalog.user("columns").select(*COLUMN_KEY, literal.alias("default_value"))


def scan_plan(
    catalog: RawCatalog, max_blob_size: int = DEFAULT_MAX_BLOB_SIZE
) -> DataFrame:
    """Collect each base table's column names, target types and nullability into ordered arrays for a scan.

    The arrays are bounded by the source's limit of 4,096 columns per table.
    """
    column_metadata = F.struct(
        "ordinal_position",
        "column_name",
        target_type().alias("target_type"),
        F.expr("is_nullable = 'YES' AS nullable"),
    )
    return (
        catalog.base_table_columns()
        .select(*TABLE_KEY, column_metadata.alias("entry"))
        .groupBy(TABLE_KEY)
        .agg(F.expr("sort_array(collect_list(entry)) AS entries"))
        .selectExpr(
            *TABLE_KEY,
            "entries.column_name AS column_names",
            "entries.target_type AS target_types",
            "entries.nullable AS nullables",
            f"{max_blob_size:d} AS max_blob_size",
        )
    )


def partition_plan(catalog: RawCatalog) -> DataFrame:
    """Return the source key, target key and partition count for each level of each partitioned table."""
    levels = F.expr("""stack(2, 1, partition_method, partition_expression, '',
                    2, subpartition_method, subpartition_expression, subpartition_name)
           AS (key_level, method, expression, inner_name)""")
    method = F.col("method")
    is_supported = F.when(F.col("key_level") == 1, method.isin(*PARTITION_METHODS))
    group_columns = [*TABLE_KEY, "key_level", "method", "source_key"]
    return (
        catalog.user("partitions")
        .where("partition_name IS NOT NULL")
        .select(*TABLE_KEY, "partition_name", levels)
        .where(
            is_supported.otherwise(method.isin(*SUBPARTITION_METHODS))
            & F.col("inner_name").isNotNull()
        )
        .withColumn("source_key", unquote_partition_key(F.col("expression")))
        .groupBy(group_columns)
        .agg(F.expr("count(DISTINCT partition_name, inner_name) AS n_partitions"))
        .select(
            *group_columns,
            target_key(F.col("source_key")).alias("target_key"),
            "n_partitions",
        )
    )
