"""Streaming writers that incrementally update a stored table. Start one, or pass it to ``process_available_data``."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.names import quoted
from tableferry.functions.values import TargetColumn
from tableferry.operators.convert import convert_rows
from tableferry.operators.identity import identity_assign
from tableferry.operators.merge import Key, filter_to_key_range, select_new_rows, upsert
from tableferry.operators.triggers import TriggeredTables
from tableferry.partitioning.layout import Layout
from tableferry.partitioning.tables import write_routed
from tableferry.sources.quarantine import read_quarantine
from tableferry.sources.store import ROWS, Store


def store_writer(
    stream: DataFrame, store: Store, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Build a ``foreachBatch`` writer that keeps its checkpoint alongside the tables in ``store``."""
    return stream.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{store.folder.path}/_progress"
    )


def stream_upsert(
    stream: DataFrame, key: Key, version: Sequence[str], store: Store
) -> DataStreamWriter:
    """Upsert the latest version of each key, even if versions arrive out of order."""
    return store_writer(
        stream, store, lambda df, batch_id: upsert(df, key, version, batch_id, store)
    )


def stream_with_triggers(
    stream: DataFrame,
    table: str,
    key: Key,
    version: Sequence[str],
    tables: TriggeredTables,
) -> DataStreamWriter:
    """Upsert into a table and fire its ported triggers. A replayed batch changes no rows, so it fires no triggers."""
    return store_writer(
        stream,
        tables.stores[table],
        lambda df, batch_id: tables.upsert(table, df, key, version, batch_id),
    )


def stream_identity_assign(
    stream: DataFrame, key: str, column: str, start: int, store: Store
) -> DataStreamWriter:
    """Append rows deduplicated by key, filling missing IDs with the next identity values, without gaps or reuse."""
    return store_writer(
        stream, store, lambda df, _: identity_assign(df, key, column, start, store)
    )


def stream_partitioned_copy(
    stream: DataFrame,
    key: str,
    columns: Sequence[TargetColumn],
    layout: Layout,
    run_time: datetime,
    store: Store,
) -> DataStreamWriter:
    """Deduplicate rows by key, convert them, and append each to its partition or to the quarantine.

    Duplicates can arrive arbitrarily late, so a watermark cannot bound the deduplication state. Each batch
    is deduplicated against the target instead, reading only the stored keys within the batch's key range.
    """

    def append_batch(batch_df: DataFrame, _: int) -> None:
        existing_keys = None
        if ROWS in store.files:
            quarantined_keys = read_quarantine(store).selectExpr(
                f"original.{quoted(key)}"
            )
            existing_keys = filter_to_key_range(
                store.read().selectExpr(quoted(key)).union(quarantined_keys),
                batch_df,
                key,
            )
        converted_df = convert_rows(
            select_new_rows(batch_df, existing_keys, key), columns, run_time
        )
        store.append(write_routed(store, converted_df, layout), layout=layout.to_note())

    return store_writer(stream, store, append_batch)
