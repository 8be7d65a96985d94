"""Schemas, tables, columns, sequences and storage sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import sequence_name
from tableferry.functions.types import type_with_sign
from tableferry.sources.relations import COLUMN_KEY, SCHEMA_KEY, TABLE_KEY, RawCatalog

# InnoDB's page size, and the stat_description that identifies an index's page count.
PAGE_BYTES = 16384
PAGE_COUNT_STATISTIC = "Number of pages in the index"


def catalog_schemas(raw: RawCatalog) -> DataFrame:
    """Return the user schemas of every server, including empty schemas."""
    return raw.user("schemas").select(*SCHEMA_KEY)


def catalog_tables(raw: RawCatalog) -> DataFrame:
    """Return the base tables to migrate."""
    return raw.base_tables().select(*TABLE_KEY)


def catalog_columns(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return table and view columns. ``corrected`` preserves the unsigned modifier in integer type names."""
    columns = raw.user("columns")
    if corrected:
        columns = columns.withColumn("data_type", type_with_sign())
    return columns.selectExpr(
        *COLUMN_KEY,
        "ordinal_position AS position",
        "data_type AS type_name",
        "character_maximum_length AS length",
        "coalesce(numeric_precision, datetime_precision) AS precision",
        "numeric_scale AS scale",
        "is_nullable = 'YES' AS nullable",
        "column_default AS default_value",
    )


def catalog_sequences(raw: RawCatalog) -> DataFrame:
    """Return one sequence per table with an auto-increment counter, set to the counter's current value."""
    auto_increment_tables = raw.base_tables().where("auto_increment_value IS NOT NULL")
    return auto_increment_tables.withColumn(
        "sequence_name", sequence_name()
    ).selectExpr(
        *SCHEMA_KEY,
        "sequence_name",
        "1 AS min_value",
        "int(NULL) AS max_value",
        "1 AS increment_by",
        "false AS cyclical",
        "1 AS cache_size",
        "auto_increment_value AS last_value",
    )


def catalog_segments(raw: RawCatalog) -> DataFrame:
    """Return table and index sizes in bytes.

    MyISAM reports one size for all indexes of a table, which is listed under the table's name. InnoDB
    reports pages per index; sizes are summed by schema and index name, and the primary index is
    excluded because it stores the table data itself.
    """
    unpivoted_sizes = F.expr(
        "stack(2, 'TABLE', data_length, 'INDEX', index_length) AS (segment_type, bytes)"
    )
    table_segments = (
        raw.base_tables()
        .select(
            *SCHEMA_KEY,
            F.col("table_name").alias("segment_name"),
            unpivoted_sizes,
            "engine_name",
        )
        .where("segment_type = 'TABLE' OR engine_name = 'MyISAM'")
        .drop("engine_name")
    )
    index_segments = (
        raw.user("tables")
        .select(*SCHEMA_KEY, F.inline("index_stats"))
        .where(
            (F.col("stat_description") == PAGE_COUNT_STATISTIC)
            & (F.col("index_name") != "PRIMARY")
        )
        .groupBy(*SCHEMA_KEY, F.col("index_name").alias("segment_name"))
        .agg(
            F.lit("INDEX").alias("segment_type"),
            (F.sum("stat_value") * PAGE_BYTES).alias("bytes"),
        )
    )
    return table_segments.unionByName(index_segments).distinct()
