"""Find the violating keys for any number of key rules with a single shuffle of their keys and bounded task sizes."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import estimate_size_in_bytes, union_all
from tableferry.functions.arithmetic import NARROW_INTEGERS
from tableferry.operators.lookup import (
    MAX_SALTED_KEYS,
    select_non_null_keys,
    key_not_null_sql,
)
from tableferry.sources.store import PART, Store
from tableferry.validation.rules import KeyRule, Tables

# A task holds all of its distinct keys in memory, at about 100 bytes per key.
ENTRIES_PER_TASK = 400_000

# Spark streams shuffle writes for up to this many partitions. Above that, each map task buffers and sorts all its
# entries, which only saves memory once the reduce tasks would otherwise be several times their target size.
MAX_STREAMED_TASKS = 200
MAX_OVERFILL = 8

# The task count and hot keys are estimated from a sample and only affect load balancing. Small tables skip sampling.
SAMPLE_FRACTION = 0.001
MAX_UNSAMPLED_BYTES = 16 * 2**20


def key_types(rule: KeyRule, tables: Tables) -> list[str]:
    """Return the common types used to compare a rule's keys. Spark raises an error if the types are incompatible."""
    keys_df = union_all(
        select_non_null_keys(tables[source.table], source.key)
        for source in rule.sources(tables)
    )
    return [
        "bigint" if dtype in NARROW_INTEGERS else dtype for _, dtype in keys_df.dtypes
    ]


def _build_key_entries(stack_exprs: Mapping[str, str], tables: Tables) -> DataFrame:
    return union_all(
        tables[table].selectExpr(expr) for table, expr in stack_exprs.items()
    ).where("rule_no IS NOT NULL")


def _estimate_task_counts(
    stack_exprs: Mapping[str, str], tables: Tables, key: Sequence[str]
) -> dict[int | None, int]:
    """Estimate the tasks needed per hot key, keyed by its hash. The None entry is the estimate for all keys."""
    if (
        sum(estimate_size_in_bytes(tables[table]) for table in stack_exprs)
        <= MAX_UNSAMPLED_BYTES
    ):
        return {}
    sample_df = _build_key_entries(
        stack_exprs,
        {table: tables[table].sample(SAMPLE_FRACTION, seed=0) for table in stack_exprs},
    )
    n_tasks = F.ceil(F.count("*") / (SAMPLE_FRACTION * ENTRIES_PER_TASK)).alias(
        "n_tasks"
    )
    task_counts_df = (
        sample_df.select(F.xxhash64(*key).alias("hash"))
        .rollup("hash")
        .agg(n_tasks)
        .where("n_tasks > 1")
    )
    return dict(
        task_counts_df.orderBy(F.desc("n_tasks")).limit(MAX_SALTED_KEYS + 1).collect()
    )


def _partition_key_entries(
    stack_exprs: Mapping[str, str], tables: Tables, key: Sequence[str]
) -> DataFrame:
    """Repartition entries by key into as many tasks as needed. Only hot keys get a ``salt``, to mitigate skew."""
    entries_df = _build_key_entries(stack_exprs, tables)
    hot_keys = _estimate_task_counts(stack_exprs, tables, key)
    estimated_tasks = hot_keys.pop(None, 1)
    n_cores = entries_df.sparkSession.sparkContext.defaultParallelism
    n_tasks = max(
        min(estimated_tasks, MAX_STREAMED_TASKS),
        estimated_tasks // MAX_OVERFILL,
        n_cores,
    )
    salt = F.when(F.xxhash64(*key).isin(list(hot_keys)), F.spark_partition_id())
    # Spark drops a constant salt from the grouping but not from the partitioning, which would cause a second shuffle.
    return entries_df.withColumn("salt", salt).repartition(
        n_tasks, *key, *(["salt"] if hot_keys else [])
    )


def find_violating_keys(
    types_by_rule: Mapping[KeyRule, Sequence[str]], tables: Tables
) -> dict[KeyRule, DataFrame]:
    """Given each rule's ``key_types``, materialize and return its violating keys. Rules without any are omitted.

    Each row yields one entry per rule. Rules share entry columns by key position and type to keep the schema narrow.
    Entries are aggregated only after the shuffle: most keys are rare, so a map-side aggregation would have to hold
    its entire input.
    """
    if not types_by_rule:
        return {}
    slots = dict.fromkeys(
        slot for types in types_by_rule.values() for slot in enumerate(types)
    )
    column_by_slot = {slot: f"slot_{i}" for i, slot in enumerate(slots)}
    entries_by_table = defaultdict(list)
    for rule_no, (rule, types) in enumerate(types_by_rule.items()):
        for table, key, is_parent in rule.sources(tables):
            expr_by_slot = dict(zip(enumerate(types), key, strict=True))
            values = [
                f"CAST({expr_by_slot.get(slot, 'NULL')} AS {slot[1]})" for slot in slots
            ]
            entries_by_table[table].append(
                ", ".join(
                    [
                        f"IF({key_not_null_sql(key)}, {rule_no}, NULL)",
                        str(is_parent),
                        *values,
                    ]
                )
            )

    aliases = ", ".join(["rule_no", "is_parent", *column_by_slot.values()])
    stack_exprs = {
        table: f"stack({len(entries)}, {', '.join(entries)}) AS ({aliases})"
        for table, entries in entries_by_table.items()
    }
    group_columns = ["rule_no", *column_by_slot.values()]
    violation_condition = " OR ".join(
        f"rule_no = {rule_no} AND {rule.is_bad}"
        for rule_no, rule in enumerate(types_by_rule)
    )
    violating_keys = (
        _partition_key_entries(stack_exprs, tables, group_columns)
        .groupBy(*group_columns, "salt")
        .agg(
            F.expr("count_if(NOT is_parent) AS n_rows"),
            F.expr("count_if(is_parent) AS n_parents"),
        )
        # A salted key can only be evaluated after its partial counts are summed.
        .where(f"salt IS NOT NULL OR {violation_condition}")
        .groupBy(group_columns)
        .agg(F.expr("sum(n_rows) AS n_rows"), F.expr("sum(n_parents) AS n_parents"))
        .where(violation_condition)
        .withColumn(PART, F.expr("'rule' || rule_no"))
    )
    columns_by_part = {
        f"rule{rule_no}": [column_by_slot[slot] for slot in enumerate(types)]
        for rule_no, types in enumerate(types_by_rule.values())
    }
    store = Store.scratch(violating_keys.sparkSession, "keys")
    written_files = store.write_parts(
        violating_keys, columns_by_part, rebalance=True
    ).values()
    return {
        rule: store.scan(files).toDF(
            *(f"key_{position}" for position in range(len(files.schema)))
        )
        for rule, files in zip(types_by_rule, written_files, strict=True)
        if files.paths
    }
