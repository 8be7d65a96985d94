"""Appends new and late-arriving rows to a partitioned table without rewriting existing data."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import collect_metadata
from tableferry.functions.names import named, quoted
from tableferry.operators.merge import FIRST_BATCH, LAST_BATCH, Key, select_new_rows
from tableferry.partitioning.layout import PARTITION
from tableferry.partitioning.tables import (
    quarantine_unroutable_rows,
    get_partition_columns,
    read_layout,
)
from tableferry.sources.store import ROWS, Store


def month_partition_label(column: str) -> Column:
    """Return a timestamp's monthly partition label, such as 'm2023_07', or 'm_default' for null."""
    date_sql = f"date({quoted(column)})"
    year = f"lpad(string(year({date_sql})), 4, '0')"
    month = f"lpad(string(month({date_sql})), 2, '0')"
    return F.expr(f"coalesce('m' || {year} || '_' || {month}, 'm_default')")


def late_partition_refresh(
    batch_df: DataFrame, key: Key, label: Column | None, store: Store
) -> list[str]:
    """Append rows whose key isn't stored yet, and return the leaf partitions that the batch maps to.

    Rows are partitioned by ``label`` if given, otherwise by the store's one- or two-level layout. Rows with the same
    key must be exact duplicates. They therefore share a partition, so only the batch's partitions are scanned for
    existing keys or receive new files. The operation is idempotent.
    """
    if label is None and not read_layout(store):
        raise ValueError("The store has no layout, so late rows need a label.")
    partition_columns = get_partition_columns(store) if label is None else [PARTITION]
    routed_df, quarantine_files = (
        quarantine_unroutable_rows(batch_df, store)
        if label is None
        else (batch_df.withColumn(PARTITION, label), {})
    )
    affected_partitions = sorted(
        name
        for (name,) in collect_metadata(
            routed_df.select(partition_columns[-1]).distinct()
        )
    )
    existing_df = (
        store.read().where(F.col(partition_columns[-1]).isin(affected_partitions))
        if ROWS in store.files
        else None
    )
    new_df = select_new_rows(routed_df, existing_df, key).select(
        *map(named, routed_df.columns)
    )
    if existing_df is not None and FIRST_BATCH in existing_df.columns:
        new_df = new_df.withColumns(
            dict.fromkeys((FIRST_BATCH, LAST_BATCH), F.expr("bigint(NULL)"))
        )
    store.update(
        {
            ROWS: store.extended(
                ROWS, store.write(new_df, partition_columns, rebalance=True)
            ),
            **quarantine_files,
        }
    )
    return affected_partitions
