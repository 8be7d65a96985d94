"""Read and write partitioned tables, stored as one directory per named partition."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import create_local_dataframe
from tableferry.functions.literals import spark_literal
from tableferry.functions.names import quoted
from tableferry.functions.partition_keys import parse_partition_key, key_value
from tableferry.functions.values import OVERSIZE
from tableferry.partitioning.bounds import Value, build_range_intervals
from tableferry.partitioning.layout import PARTITION, SUBPARTITION, Layout
from tableferry.partitioning.routing import route_rows
from tableferry.sources import quarantine
from tableferry.sources.store import ROWS, TableFiles, Store

UNROUTABLE = "unroutable"
UNCONVERTIBLE = "unconvertible"

# Up to this many partitions, each scan task still writes reasonably sized files without a shuffle.
MAX_UNSHUFFLED_PARTITIONS = 16


def write_routed(
    store: Store, validated_df: DataFrame, layout: Layout | None
) -> dict[str, TableFiles]:
    """Write a validated DataFrame, partitioned by ``layout`` if given. Rows matching no partition are quarantined."""
    if layout is None:
        return quarantine.write_validated(store, validated_df)
    routed_df = quarantine.reject_rows(
        route_rows(validated_df, layout), F.col(layout.labels[-1]).isNull(), UNROUTABLE
    )
    return quarantine.write_validated(
        store, routed_df, layout.labels, len(layout.leaves) > MAX_UNSHUFFLED_PARTITIONS
    )


def quarantine_outcome() -> Column:
    """Classify a ``read_quarantine`` row as 'oversize', 'unroutable' or 'unconvertible', in order of precedence."""
    cases = (
        f"WHEN array_contains(problems.reason, '{reason}') THEN '{reason}'"
        for reason in (OVERSIZE, UNROUTABLE)
    )
    return F.expr(f"CASE {' '.join(cases)} ELSE '{UNCONVERTIBLE}' END")


def partitioned_write(df: DataFrame, layout: Layout, store: Store) -> None:
    """Overwrite the store's table with the unmodified rows, partitioned by ``layout``, and save the layout."""
    store.replace(
        write_routed(store, quarantine.as_validated(df), layout),
        layout=layout.to_note(),
    )


def read_layout(store: Store) -> Layout | None:
    """Return the partition layout of the store's table, or None if it has none."""
    layout_metadata = store.notes.get("layout")
    return layout_metadata and Layout.from_note(layout_metadata)


def get_partition_columns(store: Store) -> list[str]:
    """Return the partition label columns present in the store's table."""
    stored_columns = store.files[ROWS].schema.names if ROWS in store.files else []
    return [label for label in (PARTITION, SUBPARTITION) if label in stored_columns]


def add_partition_labels(df: DataFrame, store: Store) -> DataFrame:
    """Add partition label columns if the store has a layout. A row that matches no partition fails the job."""
    if not (layout := read_layout(store)):
        return df
    leaf_col = layout.labels[-1]
    return route_rows(df, layout).withColumn(
        leaf_col, F.coalesce(leaf_col, F.raise_error("A row fits no partition."))
    )


def quarantine_unroutable_rows(
    batch_df: DataFrame, store: Store
) -> tuple[DataFrame, dict[str, TableFiles]]:
    """Route an incremental batch and quarantine the rows that match no partition.

    Return the routable rows with their partition labels, and the 'unroutable' table to publish if it has new rows.
    """
    if not (layout := read_layout(store)):
        return batch_df, {}
    df = route_rows(batch_df, layout)
    is_routed = F.col(layout.labels[-1]).isNotNull()
    quarantined_df = store.scan(store.published_as(UNROUTABLE, batch_df.schema))
    files = store.write(
        df.where(~is_routed).drop(*layout.labels).subtract(quarantined_df)
    )
    return df.where(is_routed), (
        {}
        if store.scan(files).isEmpty()
        else {UNROUTABLE: store.extended(UNROUTABLE, files)}
    )


def aggregate_by_group(
    groups_df: DataFrame, df: DataFrame, agg_exprs: Sequence[str]
) -> DataFrame:
    """Evaluate SQL count or sum expressions over ``df`` for each group in ``groups_df``. Empty groups get 0."""
    agg_df = df.groupBy(groups_df.columns).agg(*map(F.expr, agg_exprs))
    zero_filled = {
        name: F.coalesce(name, F.lit(0))
        for name in agg_df.columns
        if name not in groups_df.columns
    }
    return groups_df.join(agg_df, groups_df.columns, "left").withColumns(zero_filled)


def aggregate_by_partition(
    store: Store, agg_exprs: Sequence[str] = ("count(*) AS n_rows",)
) -> DataFrame:
    """Evaluate SQL count or sum expressions for each declared partition of the store's table."""
    return aggregate_by_group(
        read_layout(store).declared(store.spark), store.read(), agg_exprs
    )


def _inclusive_upper_bound(stop: Value) -> Value:
    if isinstance(stop, datetime):
        return stop - timedelta(microseconds=1)
    return stop - timedelta(days=1) if isinstance(stop, date) else stop


def find_matching_partitions(
    store: Store, column: str, start: Value, stop: Value
) -> set[str] | None:
    """Return the partitions that may contain rows with ``start <= column < stop``, or None if pruning doesn't apply.

    Pruning requires RANGE partitioning on a key that is monotonically non-decreasing in ``column``.
    """
    layout = read_layout(store)
    if layout is None or layout.method != "RANGE":
        return None
    key_function, key_column = parse_partition_key(layout.key)
    if (
        key_column != column
        or isinstance(start, str)
        or (key_function == "to_days" and not layout.corrected)
    ):
        return None
    schema = StructType([store.read().schema[column]])
    bounds_df = create_local_dataframe(
        store.spark, [(start,), (_inclusive_upper_bound(stop),)], schema
    )
    keys_df = bounds_df.select(key_value(layout.key, layout.corrected))
    (min_key,), (max_key,) = keys_df.collect()
    return build_range_intervals(layout.leaves, keys_df.schema[0].dataType).between(
        min_key, max_key
    )


def partition_pruned_read(
    store: Store, column: str, start: Value, stop: Value
) -> DataFrame:
    """Read the rows with ``start <= column < stop``. The bounds must have the column's type.

    Spark only prunes directories given a filter on the partition label, so one is derived from the stored bounds.
    """
    key = quoted(column)
    df = store.read().where(
        f"{key} >= {spark_literal(start)} AND {key} < {spark_literal(stop)}"
    )
    partition_names = find_matching_partitions(store, column, start, stop)
    return (
        df
        if partition_names is None
        else df.where(F.col(PARTITION).isin(sorted(partition_names)))
    )
