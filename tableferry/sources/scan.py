"""Scans selected columns and key ranges of a source table, and copies tables unchanged."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame

from tableferry.functions.names import quoted
from tableferry.sources.slices import SlicedTable, as_sliced_table
from tableferry.sources.store import ROWS, TableFiles, Store

DEFAULT_MAX_BLOB_SIZE = 32767

# Spark types that the size limit applies to.
LARGE_OBJECT_TYPES = ("string", "binary")


class CopyMismatchError(RuntimeError):
    """Raised when a copied table doesn't match its source."""


@dataclass(frozen=True)
class ScanOptions:
    """The size limit in bytes for a table's text and binary values, with per-column overrides."""

    max_blob_size: int = DEFAULT_MAX_BLOB_SIZE
    by_column: Mapping[str, int] = field(default_factory=dict)


def exceeds_size_sql(value_sql: str, max_bytes: int) -> str:
    """Return a SQL predicate for whether a text or binary value exceeds ``max_bytes``. It is false for null."""
    return f"coalesce(octet_length({value_sql}) > {max_bytes:d}, false)"


def table_scan(
    source_df: DataFrame,
    columns: Sequence[str],
    max_blob_size: int = DEFAULT_MAX_BLOB_SIZE,
    renamed: Mapping[str, str] | None = None,
) -> DataFrame:
    """Select ``columns`` in order, plus an ``oversize`` flag for rows with a value over the size limit.

    Values are never truncated; the flag marks the rows that a connector with that limit would corrupt.
    ``renamed`` maps source column names to output names.
    """
    dtypes = dict(source_df.dtypes)
    if unknown_columns := [name for name in columns if name not in dtypes]:
        raise ValueError(
            f"Unknown columns {unknown_columns}; the table has {source_df.columns}."
        )
    size_checks = [
        exceeds_size_sql(quoted(name), max_blob_size)
        for name in columns
        if dtypes[name] in LARGE_OBJECT_TYPES
    ]
    select_exprs = (
        f"{quoted(name)} AS {quoted((renamed or {}).get(name, name))}"
        for name in columns
    )
    return source_df.selectExpr(
        *select_exprs, f"{' OR '.join(size_checks) or 'false'} AS oversize"
    )


def key_ranges(key: str, bounds: Iterable[int]) -> list[str]:
    """Return SQL predicates that split ``key`` at ``bounds``. Every row matches exactly one, even with a null key."""
    split_points = sorted(set(bounds))
    if not split_points:
        return ["1 = 1"]
    inner_ranges = [
        f"{key} >= {low:d} AND {key} < {high:d}" for low, high in pairwise(split_points)
    ]
    return [
        f"{key} < {split_points[0]:d} OR {key} IS NULL",
        *inner_ranges,
        f"{key} >= {split_points[-1]:d}",
    ]


def table_copy(source: DataFrame | SlicedTable, store: Store) -> tuple[int, int]:
    """Copy a table unchanged and return the read and written row counts. Publish it only if they match."""
    table = as_sliced_table(source)
    files = TableFiles(
        table.schema,
        tuple(path for df in table.slices.values() for path in store.write(df).paths),
    )
    rows_read = table.count()
    rows_written = store.scan(files).count()
    if rows_read != rows_written:
        raise CopyMismatchError(
            f"The source has {rows_read} rows, but {rows_written} were written."
        )
    store.replace({ROWS: files})
    return rows_read, rows_written
