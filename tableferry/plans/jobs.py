"""Built-in jobs that plan the migration of an extract's catalog."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.plans import identities, plan, translation
from tableferry.settings import SELECTED_SCHEMAS
from tableferry.sources.extract import read_catalog


def plan_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects in the selected schemas, with views and log tables disabled."""
    scoped_plan = plan.plan_scope(read_catalog(spark, data_dir), SELECTED_SCHEMAS)
    return (
        scoped_plan.switch_off("views")
        .switch_off_tables(F.col("table_name").endswith("_log"))
        .objects()
    )


def type_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each column to its target database type and Spark type."""
    return translation.type_map(read_catalog(spark, data_dir))


def default_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize each column default to a SQL literal for the target database."""
    return translation.default_normalize(read_catalog(spark, data_dir))


def scan_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Describe each table's scan: column names, types and nullability in order, and the blob size limit."""
    return translation.scan_plan(read_catalog(spark, data_dir))


def partition_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Translate each partitioned table's keys and count its partitions per level."""
    return translation.partition_plan(read_catalog(spark, data_dir))


def identity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the identity columns of a migration in corrected mode (dry run)."""
    return identities.identity_plan(
        plan.plan_scope(read_catalog(spark, data_dir), corrected=True), corrected=True
    )
