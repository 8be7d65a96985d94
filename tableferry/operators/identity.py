"""Generate missing identity values and audit the auto-increment counters that seed them."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import collect_metadata
from tableferry.functions.names import named, quoted
from tableferry.operators.merge import filter_to_key_range, select_new_rows
from tableferry.operators.ordering import ROW_NO, number_rows
from tableferry.sources.store import ROWS, Store

ASSIGNED = "assigned"


def get_start_values(tables_df: DataFrame) -> dict[str, int]:
    """Return identity start values for one schema's raw tables: the auto-increment counter plus one, or 1."""
    counters_df = tables_df.where("auto_increment_value IS NOT NULL").select(
        "table_name", "auto_increment_value"
    )
    return defaultdict(
        lambda: 1,
        {name: counter + 1 for name, counter in collect_metadata(counters_df)},
    )


def get_next_free_values(
    min_values: Mapping[str, int], df: DataFrame
) -> dict[str, int]:
    """Return each identity column's next value: at least its ``min_values`` entry and above all IDs in ``df``."""
    max_ids = (
        df.select([F.max(named(column)) for column in min_values]).first()
        if min_values
        else ()
    )
    return {
        column: max(min_values[column], int(max_id or 0) + 1)
        for column, max_id in zip(min_values, max_ids, strict=True)
    }


def save_identity_metadata(start_values: Mapping[str, int], store: Store) -> None:
    """Save a loaded table's identity start values, plus the next free values in case a counter was stale."""
    store.update(
        {},
        identity_starts=start_values,
        next_values=get_next_free_values(start_values, store.read()),
    )


def identity_assign(
    batch_df: DataFrame, key_col: str, identity_col: str, start_value: int, store: Store
) -> None:
    """Append a batch to ``store``, filling nulls in ``identity_col`` with consecutive values in key order.

    Supplied IDs are preserved, and the sequence does not skip them; ``assigned`` flags generated IDs. ``start_value``
    applies only until the store has a next free value, which is committed together with the rows. Rows are
    deduplicated by key within and across batches, and duplicates do not consume an ID.
    """
    next_values = store.notes.get("next_values", {})
    first_id = next_values.get(identity_col, start_value)
    existing_df = (
        filter_to_key_range(store.read(), batch_df, key_col)
        if ROWS in store.files
        else None
    )
    is_missing_id = named(identity_col).isNull()

    supplied_df = select_new_rows(
        batch_df.where(~is_missing_id), existing_df, key_col
    ).withColumn(ASSIGNED, F.lit(False))
    numbered_df, n_assigned = number_rows(
        select_new_rows(batch_df.where(is_missing_id), existing_df, key_col),
        named(key_col),
    )
    generated_id = (F.col(ROW_NO) + (first_id - 1)).cast(
        batch_df.schema[identity_col].dataType
    )
    assigned_df = numbered_df.withColumns(
        {identity_col: generated_id, ASSIGNED: F.lit(True)}
    ).drop(ROW_NO)

    output_df = supplied_df.unionByName(assigned_df).selectExpr(
        *map(quoted, batch_df.columns), ASSIGNED
    )
    store.append(
        {ROWS: store.write(output_df)},
        next_values={**next_values, identity_col: first_id + n_assigned},
    )


def identity_counter_audit(
    df: DataFrame, identity_col: str, start_value: int
) -> DataFrame:
    """Return one row with the number of existing IDs that ``start_value`` would reissue, and a safe start value."""
    quoted_col = quoted(identity_col)
    summary_df = df.selectExpr(
        f"bigint({start_value:d}) AS start_value",
        f"bigint(max({quoted_col})) AS max_id",
        f"count(DISTINCT IF({quoted_col} >= {start_value:d}, {quoted_col}, NULL)) AS n_clashes",
    )
    return summary_df.selectExpr(
        "*", "IF(n_clashes > 0, try_add(max_id, 1), start_value) AS safe_start"
    )
