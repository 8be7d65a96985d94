"""Lookup joins for large tables with potentially skewed join keys.

Small lookup tables are broadcast to avoid shuffling the large table. Larger ones use a salted join: rows with a
hot key are distributed across as many tasks as needed, and only the lookup rows for hot keys are replicated.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import materialize, estimate_size_in_bytes

MAX_BROADCAST_BYTES = 16 * 2**20

ROWS_PER_SALT = 500_000

# Hot keys are detected by sampling, and the number of salted keys is capped. Both settings affect only
# load balancing: unsalted keys are still joined normally.
SAMPLE_FRACTION = 0.01
MAX_SALTED_KEYS = 10_000


def select_non_null_keys(
    rows: DataFrame, key: Sequence[str], *extra_exprs: str
) -> DataFrame:
    """Select keys with no null component as ``key_0``, ``key_1``, etc., along with ``extra_exprs``."""
    key_exprs = (f"{expr} AS key_{position}" for position, expr in enumerate(key))
    return rows.where(key_not_null_sql(key)).selectExpr(*key_exprs, *extra_exprs)


def key_not_null_sql(key: Sequence[str]) -> str:
    """Build a SQL predicate that checks that every key component is non-null."""
    return " AND ".join(f"{expr} IS NOT NULL" for expr in key)


def key_columns(keys: DataFrame) -> list[str]:
    """Return the key column names from the output of ``select_non_null_keys``."""
    return [name for name in keys.columns if name.startswith("key_")]


def materialize_keys(keys: DataFrame) -> DataFrame:
    """Materialize lookup keys, rebalancing first to avoid writing many small files."""
    return materialize(keys.hint("rebalance"))


@dataclass(frozen=True)
class Lookup:
    """A lookup join: SQL for the join ``key``, the materialized ``keys`` table, and SQL for the ``value`` to return."""

    key: Sequence[str]
    keys: DataFrame
    value: str = "true"


def _left_join_lookup(
    rows: DataFrame, key: Sequence[str], lookup_df: DataFrame
) -> DataFrame:
    """Left join ``lookup_df`` using its leading columns as the join key, adding only its remaining columns."""
    key_aliases = [f"ferry_probe_{position}" for position in range(len(key))]
    condition = " AND ".join(
        f"{expr} = {alias}" for expr, alias in zip(key, key_aliases, strict=True)
    )
    return rows.join(
        lookup_df.toDF(*key_aliases, *lookup_df.columns[len(key) :]),
        F.expr(condition),
        "left",
    ).drop(*key_aliases)


def _find_hot_keys(table: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return keys with too many rows for one task and their salt counts. Both join sides must use the same result."""
    sample_df = select_non_null_keys(table, key).sample(SAMPLE_FRACTION, seed=0)
    n_salts = (
        F.ceil(F.count("*") / (SAMPLE_FRACTION * ROWS_PER_SALT))
        .cast("int")
        .alias("ferry_salts")
    )
    hot_keys_df = (
        sample_df.groupBy(sample_df.columns).agg(n_salts).where("ferry_salts > 1")
    )
    return F.broadcast(
        materialize(hot_keys_df.orderBy(F.desc("ferry_salts")).limit(MAX_SALTED_KEYS))
    )


def has_hot_key(table: DataFrame, key: Sequence[str]) -> bool:
    """Check whether any key has too many rows for one task. Small tables return False without sampling."""
    return (
        estimate_size_in_bytes(table) > MAX_BROADCAST_BYTES
        and not _find_hot_keys(table, key).isEmpty()
    )


def _salted_left_join_lookup(
    rows: DataFrame, key: Sequence[str], lookup_df: DataFrame, hot_keys_df: DataFrame
) -> DataFrame:
    # Null keys never match, so salt them by input partition to keep them distributed. Unlike a random
    # salt, a row's partition ID is stable across task retries.
    salt_expr = f"IF({key_not_null_sql(key)}, spark_partition_id() % coalesce(ferry_salts, 1), spark_partition_id())"
    salted_df = (
        _left_join_lookup(rows, key, hot_keys_df)
        .withColumn("ferry_salt", F.expr(salt_expr))
        .drop("ferry_salts")
    )
    *key_names, value_name = lookup_df.columns
    all_salts_expr = "explode(sequence(0, coalesce(ferry_salts, 1) - 1))"
    replicated_df = _left_join_lookup(lookup_df, key_names, hot_keys_df).selectExpr(
        *key_names, all_salts_expr, value_name
    )
    return _left_join_lookup(salted_df, [*key, "ferry_salt"], replicated_df).drop(
        "ferry_salt"
    )


def join_lookups(table: DataFrame, lookups: Mapping[str, Lookup]) -> DataFrame:
    """Add one column to ``table`` per named lookup, containing the matched value or null if there is no match."""
    joined_df = table
    for name, lookup in lookups.items():
        lookup_df = lookup.keys.selectExpr(
            *key_columns(lookup.keys), f"{lookup.value} AS {name}"
        )
        if estimate_size_in_bytes(lookup.keys) <= MAX_BROADCAST_BYTES:
            joined_df = _left_join_lookup(joined_df, lookup.key, F.broadcast(lookup_df))
        else:
            joined_df = _salted_left_join_lookup(
                joined_df, lookup.key, lookup_df, _find_hot_keys(table, lookup.key)
            )
    return joined_df
