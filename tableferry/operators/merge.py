"""Merges incremental batches into a stored table on a non-null key.

Applying a batch is idempotent. An upserted table is stored in directories that each cover one key range, with any
partitions nested inside them. A batch reads and rewrites only the ranges that contain its keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from tableferry.execution import collect_metadata
from tableferry.functions.literals import spark_literal
from tableferry.functions.names import named, quoted
from tableferry.operators.lookup import has_hot_key, key_not_null_sql
from tableferry.partitioning.tables import (
    add_partition_labels,
    quarantine_unroutable_rows,
    get_partition_columns,
)
from tableferry.sources.store import PART, ROWS, TableFiles, Store

# Audit columns of an upserted table: the batch that inserted a key and the batch that last updated it.
# Both are null for rows written by an earlier non-upsert load.
FIRST_BATCH = "first_batch"
LAST_BATCH = "last_batch"

# Transition columns: the event ('INSERT', 'UPDATE' or 'DELETE') and the before and after row images as structs.
EVENT, OLD, NEW = "ferry_event", "OLD", "NEW"

_IS_NEW = "ferry_is_new"

# By default, Spark truncates timestamps to milliseconds when serializing to JSON.
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"
_LOSSLESS_JSON_OPTIONS = {
    "timestampNTZFormat": _TIME_FORMAT,
    "timestampFormat": f"{_TIME_FORMAT}XXXXX",
}

Key = str | Sequence[str]


def get_key_columns(key: Key) -> list[str]:
    """Return the column names of a simple or composite key."""
    return [key] if isinstance(key, str) else list(key)


def filter_to_key_range(
    target_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Filter the target to the batch's min/max key range, enabling data skipping via Parquet statistics."""
    column = quoted(key)
    min_key, max_key = batch_df.selectExpr(f"min({column})", f"max({column})").first()
    range_predicate = (
        f"{column} >= {spark_literal(min_key)} AND {column} <= {spark_literal(max_key)}"
    )
    return target_df.where("false" if min_key is None else range_predicate)


def select_new_rows(
    batch_df: DataFrame, target_df: DataFrame | None, key: Key
) -> DataFrame:
    """Deduplicate the batch by key and drop keys already in the target. Rows sharing a key must be identical."""
    key_names = get_key_columns(key)
    deduped_df = batch_df.dropDuplicates(key_names)
    return (
        deduped_df
        if target_df is None
        else deduped_df.join(
            target_df.select(*map(named, key_names)), key_names, "left_anti"
        )
    )


def merge_action(batch_no: int) -> Column:
    """Label each row as 'inserted', 'updated' or 'kept' by the batches from ``batch_no`` onward."""
    action = F.when(F.col(FIRST_BATCH) >= batch_no, "inserted").when(
        F.col(LAST_BATCH) >= batch_no, "updated"
    )
    return action.otherwise("kept").alias("merge_action")


def _struct(columns: Sequence[str]) -> Column:
    return F.struct(*map(named, columns))


def get_latest_records(
    df: DataFrame, key: Key, version_columns: Sequence[str]
) -> DataFrame:
    """Return the latest record per key by ``version_columns``, using partial aggregation before the shuffle."""
    latest_record = F.max_by(_struct(df.columns), _struct(version_columns)).alias(
        "ferry_newest"
    )
    return (
        df.groupBy(*map(named, get_key_columns(key)))
        .agg(latest_record)
        .select("ferry_newest.*")
    )


class _KeyRange(NamedTuple):
    """Directories for keys from ``lowest`` (as JSON) up to the next range. ``n_rows`` is the row count at creation."""

    lowest: str
    n_rows: int
    paths: list[str]


class _KeyRanges:
    """A stored table's sorted key ranges, plus the unassigned (``loose``) files added or left by other writers."""

    def __init__(self, store: Store, table: TableFiles, key: list[str]):
        self._store, self._key = store, key
        published_paths = set(table.paths)
        saved_ranges = (
            store.notes["key_ranges"] if store.notes.get("key") == key else []
        )
        self._ranges = [
            entry
            for entry in map(_KeyRange._make, saved_ranges)
            if published_paths.issuperset(entry.paths)
        ]
        self.loose = tuple(
            sorted(published_paths.difference(*(entry.paths for entry in self._ranges)))
        )

    def number(self, df: DataFrame) -> Column:
        """Build an expression that finds each row's range index by binary search."""
        bounds_json = F.lit(f"[{','.join(entry.lowest for entry in self._ranges[1:])}]")
        bounds = F.from_json(
            bounds_json,
            ArrayType(df.select(*map(named, self._key)).schema),
            _LOSSLESS_JSON_OPTIONS,
        )
        steps = F.array(
            *(
                F.lit(2**power)
                for power in range(len(self._ranges).bit_length(), -1, -1)
            )
        )

        def advance_index(index: Column, step: Column) -> Column:
            return F.when(
                F.get(bounds, index + step - 1) <= _struct(self._key), index + step
            ).otherwise(index)

        return F.aggregate(steps, F.lit(0), advance_index)

    def holding(self, df: DataFrame) -> tuple[str, ...]:
        """Return the directories of the ranges that cover the keys in ``df``."""
        range_indexes = (
            collect_metadata(df.select(self.number(df)).distinct())
            if self._ranges
            else []
        )
        return tuple(
            path
            for (range_index,) in range_indexes
            for path in self._ranges[range_index].paths
        )

    def rewritten(self, staged_files: TableFiles) -> list[_KeyRange]:
        """Return all ranges, with new paths for changed ones. Ranges that more than doubled are split by directory."""
        stats = (
            F.to_json(F.min(_struct(self._key)), _LOSSLESS_JSON_OPTIONS),
            F.count("*"),
            F.count(EVENT),
        )
        paths = {path.rpartition("=")[2]: path for path in staged_files.paths}
        splits_by_range = defaultdict(dict)
        changed_indexes = set()
        for name, min_key, n_rows, n_events in collect_metadata(
            self._store.scan(staged_files).groupBy(PART).agg(*stats)
        ):
            range_index, task_id = map(int, name.split("_")[1:])
            splits_by_range[range_index][task_id] = _KeyRange(
                min_key, n_rows, [paths[name]]
            )
            if n_events or self.loose:
                changed_indexes.add(range_index)

        ranges = []
        for range_index, old_range in enumerate(
            self._ranges or [_KeyRange("{}", 0, [])]
        ):
            splits = [
                split for _, split in sorted(splits_by_range[range_index].items())
            ]
            if range_index not in changed_indexes:
                ranges.append(old_range)
            elif sum(split.n_rows for split in splits) > 2 * old_range.n_rows:
                ranges += splits
            else:
                ranges.append(
                    old_range._replace(paths=[split.paths[0] for split in splits])
                )
        return ranges


@dataclass(frozen=True)
class StagedUpsert:
    """An upsert that has been written but not yet committed. ``tables`` is empty for a no-op."""

    tables: dict[str, TableFiles]
    notes: dict[str, Any]
    transitions: DataFrame


def _compute_transitions(
    df: DataFrame, columns: list[str], key: list[str], version_columns: Sequence[str]
) -> DataFrame:
    """Resolve incoming and stored rows into transitions, range-partitioned by key. Unchanged rows have a null event."""
    version_window = Window.partitionBy(*map(named, key)).orderBy(
        _struct(version_columns).desc(), _IS_NEW
    )
    full_window = version_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    stored_record = F.when(
        ~F.col(_IS_NEW), F.struct(_struct(columns).alias("row"), FIRST_BATCH)
    )
    ranked_df = df.repartitionByRange(*map(named, key)).select(
        _IS_NEW,
        FIRST_BATCH,
        LAST_BATCH,
        _struct(columns).alias(NEW),
        F.row_number().over(version_window).alias("place"),
        F.first(_IS_NEW).over(full_window).alias("batch_wins"),
        F.first(stored_record, ignorenulls=True).over(full_window).alias("stored"),
    )
    return ranked_df.where(f"IF(batch_wins, place = 1, NOT {_IS_NEW})").selectExpr(
        f"CASE WHEN stored IS NULL THEN 'INSERT' WHEN batch_wins THEN 'UPDATE' END AS {EVENT}",
        f"IF(batch_wins, stored.row, NULL) AS {OLD}",
        NEW,
        f"IF(batch_wins AND stored IS NOT NULL, stored.{FIRST_BATCH}, {FIRST_BATCH}) AS {FIRST_BATCH}",
        LAST_BATCH,
    )


def stage_upsert(
    batch_df: DataFrame,
    key: Key,
    version_columns: Sequence[str],
    batch_no: int,
    store: Store,
    transform: Callable[[DataFrame], DataFrame] = lambda transitions_df: transitions_df,
) -> StagedUpsert:
    """Write an upsert without committing it. ``transform`` may modify the transitions' new rows, but not their keys."""
    key = get_key_columns(key)
    partition_columns = get_partition_columns(store)
    audit_columns = dict.fromkeys(
        (FIRST_BATCH, LAST_BATCH), F.lit(batch_no).cast("bigint")
    )
    key_exprs = list(map(quoted, key))
    validated_df = batch_df.where(
        f"IF({key_not_null_sql(key_exprs)}, true, raise_error('A row has a null key.'))"
    )
    routable_df, quarantine_tables = quarantine_unroutable_rows(validated_df, store)
    if has_hot_key(batch_df, key_exprs):
        routable_df = get_latest_records(routable_df, key, version_columns)
    incoming_df = routable_df.withColumns(audit_columns)
    table = store.published_as(ROWS, incoming_df.schema)
    ranges = _KeyRanges(store, table, key)
    affected_paths = ranges.holding(
        incoming_df.unionByName(store.scan(TableFiles(table.schema, ranges.loose)))
    )
    target_df = store.scan(TableFiles(table.schema, ranges.loose + affected_paths))

    combined_df = incoming_df.withColumn(_IS_NEW, F.lit(True)).unionByName(
        target_df.withColumn(_IS_NEW, F.lit(False))
    )
    transitions_df = _compute_transitions(
        combined_df, batch_df.columns, key, version_columns
    ).withColumn("ferry_task", F.spark_partition_id())
    merged_df = add_partition_labels(
        transform(transitions_df).selectExpr(
            f"{NEW}.*", *audit_columns, EVENT, f"{OLD} AS ferry_old", "ferry_task"
        ),
        store,
    )
    output_df = merged_df.withColumn(
        PART, F.format_string("keys_%d_%d", ranges.number(merged_df), "ferry_task")
    ).drop("ferry_task")
    output_dirs = store.write_folders(
        output_df.sortWithinPartitions(PART, *partition_columns, *map(named, key)),
        partition_columns,
    )
    staged_files = TableFiles(output_df.schema, tuple(output_dirs.values()))

    updated_ranges = ranges.rewritten(staged_files)
    updated_files = TableFiles(
        table.schema, tuple(path for entry in updated_ranges for path in entry.paths)
    )
    is_unchanged = ROWS in store.files and updated_files == table
    changes_df = store.scan(staged_files).where(F.col(EVENT).isNotNull())
    return StagedUpsert(
        (
            quarantine_tables
            if is_unchanged
            else {ROWS: updated_files, **quarantine_tables}
        ),
        {"key": key, "key_ranges": updated_ranges},
        changes_df.select(
            EVENT, F.col("ferry_old").alias(OLD), _struct(batch_df.columns).alias(NEW)
        ),
    )


def upsert(
    batch_df: DataFrame,
    key: Key,
    version_columns: Sequence[str],
    batch_no: int,
    store: Store,
) -> None:
    """Insert new keys, and fully replace an existing key's rows only when the batch has a newer version.

    The batch and affected ranges are shuffled once; the batch is deduplicated beforehand only if it has a hot key.
    Rows from a non-upsert load or an append are assigned to ranges by the next upsert. Rows may move between
    partitions, and those matching no partition are quarantined. Readers see the previous table version until the
    result is committed atomically.
    """
    staged = stage_upsert(batch_df, key, version_columns, batch_no, store)
    if staged.tables:
        store.update(staged.tables, **staged.notes)
