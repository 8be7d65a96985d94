"""Secondary indexes. The primary index is migrated as a primary key constraint instead."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import MAX_NAME_LENGTH, index_name, is_single_identifier
from tableferry.sources.relations import TABLE_KEY, RawCatalog

IS_SECONDARY = "index_name <> 'PRIMARY'"
# Older servers don't support invisible indexes and report null visibility.
IS_VISIBLE = "(is_visible IS NULL OR is_visible = 'YES')"


def get_visible_index_columns(raw: RawCatalog) -> DataFrame:
    """Return the raw ``statistics`` rows for visible secondary indexes."""
    return raw.user("statistics").where(f"{IS_SECONDARY} AND {IS_VISIBLE}")


def catalog_indexes(raw: RawCatalog) -> DataFrame:
    """Return visible secondary indexes with their target names. The source has no partial indexes."""
    index_columns = get_visible_index_columns(raw).withColumn(
        "index_name", index_name()
    )
    return index_columns.selectExpr(
        *TABLE_KEY,
        "index_name",
        "index_type",
        "non_unique = 0 AS uniqueness",
        "string(NULL) AS where_clause",
    ).distinct()


def catalog_index_columns(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return the columns and expressions of visible secondary indexes, with their positions.

    A single-identifier expression counts as a plain column if descending; with no sort direction, its
    ``is_expression`` is null. Other descending expressions have backticks replaced with single quotes.
    Every key part is truncated to ``MAX_NAME_LENGTH``. ``corrected`` keeps expressions intact.
    """
    expression = F.col("index_expression")
    is_descending = F.col("index_collation") == "D"
    is_identifier = is_single_identifier(expression)
    if corrected:
        is_expression = expression.isNotNull()
        key_part = F.coalesce(expression, "column_name")
    else:
        is_expression = F.when(is_identifier, ~is_descending).otherwise(
            expression.isNotNull()
        )
        requoted = F.when(
            is_descending & ~is_identifier, F.translate(expression, "`", "'")
        )
        key_part = F.substring(
            F.coalesce(requoted, expression, "column_name"), 1, MAX_NAME_LENGTH
        )
    return get_visible_index_columns(raw).select(
        *TABLE_KEY,
        index_name().alias("index_name"),
        F.col("seq_in_index").alias("position"),
        F.coalesce(is_descending, F.lit(False)).alias("descend"),
        is_expression.alias("is_expression"),
        key_part.alias("column_name"),
    )
