"""Built-in jobs that normalize an extract's catalog and estimate migration effort."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.catalog import (
    build,
    code,
    constraints,
    effort,
    indexes,
    objects,
    partitions,
    privileges,
)
from tableferry.sources.extract import read_catalog
from tableferry.sources.relations import SCHEMA_KEY
from tableferry.sources.store import Store


def catalog_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the 18 normalized relations and return their row counts per schema."""
    raw = read_catalog(spark, data_dir)
    return build.build_catalog(raw, Store.scratch(spark, "catalog")).row_counts(
        *SCHEMA_KEY
    )


def catalog_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every server's user schemas."""
    return objects.catalog_schemas(read_catalog(spark, data_dir))


def catalog_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fleet's base tables."""
    return objects.catalog_tables(read_catalog(spark, data_dir))


def catalog_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns of tables and views with their types, sizes and defaults."""
    return objects.catalog_columns(read_catalog(spark, data_dir))


def catalog_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the sequences that replace auto-increment counters."""
    return objects.catalog_sequences(read_catalog(spark, data_dir))


def catalog_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the size of source tables and indexes."""
    return objects.catalog_segments(read_catalog(spark, data_dir))


def catalog_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List declared check constraints and those generated for enum and set types."""
    return constraints.catalog_checks(read_catalog(spark, data_dir))


def catalog_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List primary and unique keys, one row per column."""
    return constraints.catalog_keys(read_catalog(spark, data_dir))


def catalog_foreign_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """List foreign keys, one row per column."""
    return constraints.catalog_foreign_keys(read_catalog(spark, data_dir))


def catalog_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the secondary indexes to create in the target."""
    return indexes.catalog_indexes(read_catalog(spark, data_dir))


def catalog_index_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """List secondary index columns and expressions with their positions and sort directions."""
    return indexes.catalog_index_columns(read_catalog(spark, data_dir))


def catalog_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List partitions with their keys and bounds."""
    return partitions.catalog_partitions(read_catalog(spark, data_dir))


def catalog_subpartitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List subpartitions with their keys and hash remainders."""
    return partitions.catalog_subpartitions(read_catalog(spark, data_dir))


def catalog_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """List views with their SQL definitions."""
    return code.catalog_views(read_catalog(spark, data_dir))


def catalog_functions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List functions and procedures with their reconstructed CREATE statements."""
    return code.catalog_functions(read_catalog(spark, data_dir))


def catalog_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List triggers with their events and actions."""
    return code.catalog_triggers(read_catalog(spark, data_dir))


def catalog_table_privs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the table-level grants to migrate."""
    return privileges.catalog_table_privs(read_catalog(spark, data_dir))


def catalog_column_privs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the column-level grants to migrate."""
    return privileges.catalog_column_privs(read_catalog(spark, data_dir))


def migration_cost_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate migration hours by schema and task type."""
    return effort.migration_cost_estimate(read_catalog(spark, data_dir))


def fleet_effort_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate estimated hours by server, by task type and across the fleet."""
    return effort.fleet_effort_rollup(migration_cost_estimate(spark, data_dir))


def shared_code_effort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the hours for porting each distinct routine or trigger body once."""
    return effort.shared_code_effort(read_catalog(spark, data_dir))
