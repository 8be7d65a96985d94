"""Validate a copy against its source, either row by row or with checksums that a database can reproduce."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DecimalType, StructField, TimestampNTZType

from tableferry.execution import materialize, run_concurrently
from tableferry.functions.literals import spark_literal
from tableferry.functions.names import named, quoted
from tableferry.functions.numbers import digest_word
from tableferry.functions.partition_keys import interval_since_epoch
from tableferry.sources.scan import CopyMismatchError
from tableferry.sources.store import ROWS, TableFiles, Store

CHECKSUMS = "checksums"
NULL_TEXT = "<null>"


def copy_reconcile(
    source_df: DataFrame, target_df: DataFrame, join_key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the keys on which two tables differ: 'missing' from the target, 'extra' in it, or 'changed'.

    ``join_key`` must be unique on both sides, which also avoids join skew. ``changed_columns`` lists the
    ``columns`` that differ in a changed row, using null-safe equality.
    """
    columns_sql = ", ".join(map(quoted, columns))
    left_df = source_df.selectExpr(
        quoted(join_key), f"struct({columns_sql}) AS ferry_source"
    )
    right_df = target_df.selectExpr(
        quoted(join_key), f"struct({columns_sql}) AS ferry_target"
    )
    difference_sql = """CASE WHEN ferry_target IS NULL THEN 'missing' WHEN ferry_source IS NULL THEN 'extra'
                         ELSE 'changed' END AS difference"""
    comparisons_sql = ", ".join(
        f"IF(ferry_source.{quoted(name)} <=> ferry_target.{quoted(name)}, NULL, {spark_literal(name)})"
        for name in columns
    )
    changed_sql = f"IF(difference = 'changed', array_compact(array({comparisons_sql})), array()) AS changed_columns"
    diff_df = left_df.join(right_df, join_key, "full").where(
        "NOT (ferry_source <=> ferry_target)"
    )
    return diff_df.selectExpr("*", difference_sql).selectExpr(
        quoted(join_key), "difference", changed_sql
    )


def _to_canonical_string(field: StructField) -> Column:
    """Format a value as a database-independent string, encoding decimals and timestamps as integers."""
    value = named(field.name)
    if isinstance(field.dataType, DecimalType):
        integer_type = "bigint" if field.dataType.precision <= 18 else "decimal(38,0)"
        value = (value * F.expr(str(10**field.dataType.scale))).cast(integer_type)
    elif isinstance(field.dataType, TimestampNTZType):
        value = F.call_function(
            "div", interval_since_epoch(value), F.expr("INTERVAL '0.000001' SECOND")
        )
    elif isinstance(field.dataType, BinaryType):
        value = F.hex(value)
    return F.coalesce(value.cast("string"), F.lit(NULL_TEXT))


def checksums(df: DataFrame, columns: Sequence[str], group_key: Column) -> DataFrame:
    """Compute each group's row count and checksum, the sum of the first 60 bits of each row's MD5.

    A sum is order-independent, so it is pre-aggregated before the shuffle. Unlike with XOR, duplicates don't cancel out.
    """
    row_string = F.concat_ws(
        "|", *(_to_canonical_string(df.schema[name]) for name in columns)
    )
    return df.groupBy(group_key).agg(
        F.count("*").alias("n_rows"),
        F.sum(digest_word(F.md5(row_string))).alias("checksum"),
    )


def copy_checksums(
    source_df: DataFrame, columns: Sequence[str], group_key: Column, store: Store
) -> DataFrame:
    """Copy a table and commit it with its checksums only if every group matches the source."""

    def write_copy() -> tuple[TableFiles, TableFiles]:
        files = store.write(source_df)
        return files, store.write(checksums(store.scan(files), columns, group_key))

    (data_files, checksum_files), expected_df = run_concurrently(
        store.spark,
        write_copy,
        lambda: materialize(checksums(source_df, columns, group_key)),
    )
    combined_df = expected_df.unionByName(store.scan(checksum_files))
    if (
        mismatch := combined_df.groupBy(*map(named, combined_df.columns))
        .count()
        .where("count <> 2")
        .head()
    ):
        raise CopyMismatchError(
            f"Source and copy differ where {combined_df.columns[0]} is {mismatch[0]}."
        )
    store.replace({ROWS: data_files, CHECKSUMS: checksum_files})
    return store.read(CHECKSUMS)
