"""Partition and subpartition keys and bounds."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.functions.names import is_single_identifier
from tableferry.sources.relations import TABLE_KEY, RawCatalog

# Partitioning methods supported by the target at each level.
PARTITION_METHODS = ("LIST", "RANGE", "HASH")
SUBPARTITION_METHODS = ("HASH",)


def unquote_partition_key(expression: Column, corrected: bool = False) -> Column:
    """Strip outer backticks from a partition key. ``corrected`` strips them only from a single identifier."""
    trimmed = F.btrim(expression, F.lit("`"))
    return (
        F.when(is_single_identifier(expression), trimmed).otherwise(expression)
        if corrected
        else trimmed
    )


def _hash_remainder(position_col: str) -> Column:
    return F.expr(f"array(string(bigint({position_col}) - 1))")


def catalog_partitions(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return list, range and hash partitions.

    ``values`` contains the list values, the lower and upper range bounds, or the hash remainder. The source
    reports only upper bounds, so each lower bound is the previous partition's upper bound. The lag window
    spans one table, which the source limits to 8,192 partitions.
    """
    description = F.col("partition_description")
    sort_keys = (
        "partition_position",
        "partition_name",
        "partition_description",
        "partition_expression",
    )
    window = Window.partitionBy(*TABLE_KEY, "partition_method").orderBy(
        *map(F.asc_nulls_last, sort_keys)
    )
    range_bounds = F.array(
        F.lag(description, default="MINVALUE").over(window), description
    )
    list_values = F.when(description == "", F.array()).otherwise(
        F.split(description, ",")
    )
    method = F.col("partition_method")
    values = F.when(method == "LIST", list_values).when(method == "RANGE", range_bounds)
    return (
        raw.user("partitions")
        .where(method.isin(*PARTITION_METHODS))
        .where("partition_name IS NOT NULL AND coalesce(subpartition_position, 1) = 1")
        .select(
            *TABLE_KEY,
            "partition_name",
            method.alias("type"),
            unquote_partition_key(F.col("partition_expression"), corrected).alias(
                "key"
            ),
            ((method == "LIST") & description.isNull()).alias("is_default"),
            values.otherwise(_hash_remainder("partition_position")).alias("values"),
        )
        .distinct()
    )


def catalog_subpartitions(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return hash subpartitions with their remainders."""
    return (
        raw.user("partitions")
        .where(F.col("subpartition_method").isin(*SUBPARTITION_METHODS))
        .where("partition_name IS NOT NULL AND subpartition_name IS NOT NULL")
        .select(
            *TABLE_KEY,
            "partition_name",
            "subpartition_name",
            F.col("subpartition_method").alias("type"),
            unquote_partition_key(F.col("subpartition_expression"), corrected).alias(
                "key"
            ),
            F.lit(False).alias("is_default"),
            _hash_remainder("subpartition_position").alias("values"),
        )
    )
