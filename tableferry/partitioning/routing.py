"""Labels each row with its partition, or null if no partition matches.

The layout is inlined as literals in a single projection and looked up by binary search. Routing therefore
needs no join or shuffle and is unaffected by key skew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StringType

from tableferry.functions.literals import split_literal_list, spark_literal
from tableferry.functions.partition_keys import key_value
from tableferry.partitioning.bounds import (
    Value,
    parse_bound,
    get_default_partition_name,
    is_integer,
    build_range_intervals,
)
from tableferry.partitioning.layout import PARTITION, SUBPARTITION, Layout, Partition

# Maximum number of boundaries compiled into nested comparisons; more would exceed Spark's codegen size limits.
MAX_COMPILED_CUTS = 64

_KEY = "ferry_key"
_SLOT = "ferry_slot"


def partition_key(
    rows: DataFrame, key_expressions: Mapping[str, str], corrected: bool = False
) -> DataFrame:
    """Add one column per entry in ``key_expressions``, which maps column names to catalog key expressions."""
    return rows.withColumns(
        {
            name: key_value(expression, corrected)
            for name, expression in key_expressions.items()
        }
    )


def _binary_search_sql(key: str, boundaries: list[Value]) -> str:
    """Build SQL that counts the sorted ``boundaries`` at or below a non-null key."""

    def build_nested_if(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        return f"IF({key} < {spark_literal(boundaries[mid])}, {build_nested_if(low, mid)}, {build_nested_if(mid + 1, high)})"

    if len(boundaries) <= MAX_COMPILED_CUTS:
        return build_nested_if(0, len(boundaries))
    steps = ", ".join(
        str(2**power) for power in reversed(range(len(boundaries).bit_length()))
    )
    step_sql = f"IF(get({spark_literal(boundaries)}, found + step - 1) <= {key}, found + step, found)"
    return f"aggregate(array({steps}), 0, (found, step) -> {step_sql})"


def _with_partition_key(
    rows: DataFrame, key: str, corrected: bool, numeric: bool
) -> tuple[DataFrame, DataType]:
    """Return ``rows`` with a partition key column, and the key's type. Casts string keys to decimal if ``numeric``."""
    keyed_df = partition_key(rows, {_KEY: key}, corrected)
    if numeric and keyed_df.schema[_KEY].dataType == StringType():
        keyed_df = keyed_df.withColumn(
            _KEY, F.expr(f"try_cast({_KEY} AS decimal(38,6))")
        )
    return keyed_df, keyed_df.schema[_KEY].dataType


def _with_partition_label(
    keyed_df: DataFrame, label_column: str, label_sql: str
) -> DataFrame:
    if label_column in map(str.lower, keyed_df.columns):
        raise ValueError(
            f"The table already has a column {label_column!r}, which routing needs for its label."
        )
    return keyed_df.selectExpr("*", f"string({label_sql}) AS {label_column}").drop(
        _KEY, _SLOT
    )


def route_list(
    rows: DataFrame, key: str, partitions: Sequence[Partition], corrected: bool = False
) -> DataFrame:
    """Route rows to list partitions, where NULL matches a null key. If several match, the first by name is used."""
    list_entries = [
        (part.partition_name, literal)
        for part in partitions
        for literal in split_literal_list(part.partition_description or "")
    ]
    keyed_df, key_type = _with_partition_key(
        rows, key, corrected, any(is_integer(literal) for _, literal in list_entries)
    )
    default_name = min(
        (
            part.partition_name
            for part in partitions
            if part.partition_description is None
        ),
        default=None,
    )
    null_partition = min(
        (name for name, literal in list_entries if literal == "NULL"),
        default=default_name,
    )
    partition_by_value = {
        parse_bound(literal, key_type): name
        for name, literal in sorted(list_entries, reverse=True)
    }
    values = sorted(partition_by_value.keys() - {None})
    label_sql = f"""
        CASE WHEN {_KEY} IS NULL THEN {spark_literal(null_partition)}
             WHEN {_KEY} = get({spark_literal(values)}, {_SLOT})
                 THEN get({spark_literal([partition_by_value[value] for value in values])}, {_SLOT})
             ELSE {spark_literal(default_name)} END"""
    return _with_partition_label(
        keyed_df.selectExpr("*", f"{_binary_search_sql(_KEY, values)} - 1 AS {_SLOT}"),
        PARTITION,
        label_sql,
    )


def route_range(
    rows: DataFrame, key: str, partitions: Sequence[Partition], corrected: bool = False
) -> DataFrame:
    """Route rows to range partitions with inclusive lower and exclusive upper bounds.

    A null key matches no range. If there is no default partition, ``corrected`` routes it to the lowest range.
    """
    numeric = any(is_integer(part.partition_description or "") for part in partitions)
    keyed_df, key_type = _with_partition_key(rows, key, corrected, numeric)
    intervals = build_range_intervals(partitions, key_type)
    null_partition = get_default_partition_name(partitions) or (
        intervals.names[0] if corrected else None
    )
    lookup_sql = f"get({spark_literal(intervals.names)}, {_binary_search_sql(_KEY, intervals.cuts)})"
    return _with_partition_label(
        keyed_df,
        PARTITION,
        f"IF({_KEY} IS NULL, {spark_literal(null_partition)}, {lookup_sql})",
    )


def route_with_default(
    rows: DataFrame, key: str, partitions: Sequence[Partition]
) -> DataFrame:
    """Route by user-defined ranges with a default partition, so every row gets a label. Rejects overlapping ranges."""
    if get_default_partition_name(partitions) is None:
        raise ValueError("The ranges have no default partition.")
    return route_range(rows, key, partitions)


def _names_by_remainder(
    name_positions: Iterable[tuple[str, int | None]],
) -> list[str | None]:
    """Index partition names by hash remainder, given their positions. The modulus is the number of distinct names."""
    sorted_pairs = sorted(name_positions, key=lambda pair: pair[0], reverse=True)
    name_by_position = {position: name for name, position in sorted_pairs}
    modulus = len({name for name, _ in sorted_pairs})
    return [name_by_position.get(remainder + 1) for remainder in range(max(modulus, 1))]


def _hash_partition_sql(names_sql: str) -> str:
    return f"get({names_sql}, coalesce(int(abs({_KEY} % array_size({names_sql}))), 0))"


def route_hash(
    rows: DataFrame, key: str, partitions: Sequence[Partition], corrected: bool = False
) -> DataFrame:
    """Route rows with the source database's hash: ``abs(key)`` modulo the partition count, treating null as 0."""
    names = _names_by_remainder(
        (part.partition_name, part.partition_position) for part in partitions
    )
    keyed_df, _ = _with_partition_key(rows, key, corrected, numeric=True)
    return _with_partition_label(
        keyed_df, PARTITION, _hash_partition_sql(spark_literal(names))
    )


_ROUTERS_BY_METHOD = {"LIST": route_list, "RANGE": route_range, "HASH": route_hash}


def route_subpartition(rows: DataFrame, layout: Layout) -> DataFrame:
    """Route rows to partitions by the layout's method, then to subpartitions by the hash of its subkey."""
    subpartitions = defaultdict(list)
    for leaf in layout.leaves:
        subpartitions[leaf.partition_name].append(
            (leaf.subpartition_name, leaf.subpartition_position)
        )
    parents = sorted(subpartitions)
    names_sql = spark_literal(
        [_names_by_remainder(subpartitions[parent]) for parent in parents] or [[None]]
    )

    routed_df = _ROUTERS_BY_METHOD[layout.method](
        rows, layout.key, layout.leaves, layout.corrected
    )
    keyed_df, _ = _with_partition_key(
        routed_df, layout.subkey, layout.corrected, numeric=True
    )
    parent_index_sql = f"IF({PARTITION} IS NULL, NULL, {_binary_search_sql(PARTITION, parents)} - 1) AS {_SLOT}"
    return _with_partition_label(
        keyed_df.selectExpr("*", parent_index_sql),
        SUBPARTITION,
        _hash_partition_sql(f"get({names_sql}, {_SLOT})"),
    )


def route_rows(rows: DataFrame, layout: Layout) -> DataFrame:
    """Add partition label columns to ``rows`` for any layout."""
    if layout.subkey:
        return route_subpartition(rows, layout)
    return _ROUTERS_BY_METHOD[layout.method](
        rows, layout.key, layout.partitions, layout.corrected
    )


def partition_shift(rows: DataFrame, layout: Layout) -> DataFrame:
    """Count rows by their source partition and the partition assigned by the translated keys."""
    source_columns = {column: f"source_{column}" for column in layout.labels}
    source_routed_df = route_rows(
        rows, replace(layout, corrected=True)
    ).withColumnsRenamed(source_columns)
    grouped = route_rows(source_routed_df, replace(layout, corrected=False)).groupBy(
        *source_columns.values(), *source_columns
    )
    same_partition_sql = " AND ".join(
        f"{column} <=> {source_column}"
        for column, source_column in source_columns.items()
    )
    return grouped.agg(
        F.expr(f"NOT ({same_partition_sql}) AS moved"), F.count("*").alias("n_rows")
    )
