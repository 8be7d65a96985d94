"""Predefined jobs that assess the catalog of an extract."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from tableferry.assessment import (
    changes,
    conflicts,
    dependencies,
    installs,
    losses,
    pilots,
    size_model,
)
from tableferry.sources.extract import read_catalog, read_later_catalog
from tableferry.sources.store import Store

_logger = logging.getLogger(__name__)


def unmigrated_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the objects omitted from the normalized catalog, with the reason for each."""
    return losses.unmigrated_objects(read_catalog(spark, data_dir))


def catalog_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every definition that was added, dropped or altered between planning and cutover."""
    return changes.diff_catalogs(
        read_catalog(spark, data_dir), read_later_catalog(spark, data_dir)
    )


def type_risks(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns at risk of data loss during type conversion."""
    return losses.type_risks(read_catalog(spark, data_dir))


def excluded_column_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the constraints and indexes that depend on binary columns."""
    return losses.excluded_column_impact(read_catalog(spark, data_dir))


def name_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the target names that would be assigned to multiple objects in a schema."""
    return conflicts.name_collisions(read_catalog(spark, data_dir))


def foreign_key_defects(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the foreign keys that cannot be created in the target without changes."""
    return conflicts.foreign_key_defects(read_catalog(spark, data_dir))


def schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the columns where a shard has drifted from the other installs of its schema."""
    return installs.schema_drift(read_catalog(spark, data_dir))


def identical_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the schemas that have identical table definitions and can share a migration plan."""
    return installs.find_identical_schemas(read_catalog(spark, data_dir))


def pilot_schemas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select five pilot schemas for a trial migration and assign each schema to the most similar one."""
    return pilots.select_pilot_schemas(read_catalog(spark, data_dir))


def table_load_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each table a load level so that parent tables load first."""
    return dependencies.compute_table_load_order(read_catalog(spark, data_dir))


def foreign_key_cycles(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the tables whose foreign keys form cycles and must be added after the load."""
    return dependencies.find_foreign_key_cycles(read_catalog(spark, data_dir))


def cutover_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the schemas that must migrate in the same cutover, and estimate each group's copy time."""
    return dependencies.compute_cutover_groups(read_catalog(spark, data_dir))


def view_build_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each view a build level, or null if it cannot be built."""
    return dependencies.compute_view_build_order(read_catalog(spark, data_dir))


def table_size_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model on tables with size statistics and predict table sizes across the fleet."""
    store = Store.scratch(spark, "size-model")
    predictions = size_model.fit_and_predict_table_sizes(
        read_catalog(spark, data_dir), store
    )
    _logger.info(
        "Held-out error: %(model_error)s, against the baseline's %(baseline_error)s.",
        store.notes,
    )
    return predictions
