"""Quarantines invalid rows during a load, along with their original values and validation errors.

A validated DataFrame has the target columns plus two more: the source row as a struct, and an array of
errors that is null for a valid row. It is written in a single pass, with valid and invalid rows in separate
subfolders, so the source is read once and no row can be lost or duplicated between the two outputs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.sources.store import PART, ROWS, TableFiles, Store

QUARANTINE = "quarantine"

ORIGINAL = "ferry_original"
PROBLEMS = "ferry_problems"
NO_PROBLEMS = "CAST(NULL AS array<struct<column_name: string, raw_value: string, reason: string>>)"


def as_validated(df: DataFrame) -> DataFrame:
    """Return rows that need no conversion as a validated DataFrame with no errors."""
    return df.selectExpr(
        "*", f"struct(*) AS {ORIGINAL}", f"{NO_PROBLEMS} AS {PROBLEMS}"
    )


def reject_rows(df: DataFrame, condition: Column, reason: str) -> DataFrame:
    """Add a row-level error to the valid rows that match ``condition``."""
    row_error = F.struct(
        F.expr("string(NULL) AS column_name"),
        F.expr("string(NULL) AS raw_value"),
        F.lit(reason).alias("reason"),
    )
    return df.withColumn(
        PROBLEMS, F.coalesce(PROBLEMS, F.when(condition, F.array(row_error)))
    )


def as_quarantine(df: DataFrame) -> DataFrame:
    """Project invalid rows to ``original`` (the source row) and ``problems`` (its validation errors)."""
    return df.selectExpr(f"{ORIGINAL} AS original", f"{PROBLEMS} AS problems")


def write_validated(
    store: Store,
    df: DataFrame,
    partition_by: Sequence[str] = (),
    rebalance: bool = False,
) -> dict[str, TableFiles]:
    """Write a validated DataFrame and return the main and quarantine table files, ready to publish."""
    is_valid = f"{PROBLEMS} IS NULL"
    routed_df = df.withColumns(
        {
            ORIGINAL: F.expr(f"IF({is_valid}, NULL, {ORIGINAL})"),
            PART: F.expr(f"IF({is_valid}, '{ROWS}', '{QUARANTINE}')"),
            **{
                column: F.expr(f"IF({is_valid}, {column}, NULL)")
                for column in partition_by
            },
        }
    )
    columns_by_table = {
        ROWS: [name for name in df.columns if name not in (ORIGINAL, PROBLEMS)],
        QUARANTINE: [ORIGINAL, PROBLEMS, *partition_by],
    }
    return store.write_parts(routed_df, columns_by_table, partition_by, rebalance)


def read_quarantine(store: Store) -> DataFrame:
    """Read a store's published quarantine table."""
    return as_quarantine(store.read(QUARANTINE))
