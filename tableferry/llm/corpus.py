"""Readers for a corpus stored as a directory of named Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.llm.learning import is_held_out


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full corpus table."""
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels table, excluding the held-out split."""
    return read_table(spark, data_dir, "labels").where(~is_held_out())
