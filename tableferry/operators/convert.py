"""Convert source rows to the target schema. All transformations are projections and require no shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, Row

from tableferry.execution import collect_metadata
from tableferry.functions.literals import spark_literal
from tableferry.functions.names import quoted
from tableferry.functions.values import (
    OVERSIZE,
    TargetColumn,
    build_conversion,
    default_value,
)
from tableferry.sources import quarantine
from tableferry.sources.scan import LARGE_OBJECT_TYPES, exceeds_size_sql
from tableferry.sources.store import Store


def parse_target_column(plan_row: Row) -> TargetColumn:
    """Build a ``TargetColumn`` from a plan row."""
    return TargetColumn(
        plan_row.column_name,
        plan_row.target_type,
        plan_row.spark_type,
        plan_row.default_value,
        fractional=bool(plan_row.datetime_precision),
        max_bytes=plan_row.max_blob_size,
    )


def column_exclude(df: DataFrame, plan_columns_df: DataFrame) -> DataFrame:
    """Drop the columns disabled in the table's plan, so they are pruned from the scan."""
    excluded = {
        name
        for (name,) in collect_metadata(
            plan_columns_df.where("NOT migrate").select("column_name")
        )
    }
    return df.selectExpr(*(quoted(name) for name in df.columns if name not in excluded))


def default_fill(
    batch_df: DataFrame, columns: Sequence[TargetColumn], run_time: datetime
) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    missing = [column for column in columns if column.name not in batch_df.columns]
    return batch_df.selectExpr(
        "*",
        *(
            f"{default_value(column, run_time)} AS {quoted(column.name)}"
            for column in missing
        ),
    )


def convert_rows(
    source_df: DataFrame, columns: Sequence[TargetColumn], run_time: datetime
) -> DataFrame:
    """Convert ``source_df`` to ``columns``, attaching the original row and one error per invalid value.

    Columns missing from the source get their defaults. A value is invalid if conversion turns it into null or if it
    exceeds the column's byte limit.
    """
    source_types = {field.name: field.dataType for field in source_df.schema}
    value_exprs, output_exprs, checks = [], [], {}
    for position, column in enumerate(columns):
        source_col = quoted(column.name)
        value_col = f"ferry_value_{position}"
        output_exprs.append(f"{value_col} AS {source_col}")
        if column.name not in source_types:
            value_exprs.append(f"{default_value(column, run_time)} AS {value_col}")
            continue
        conversion = build_conversion(source_col, source_types[column.name], column)
        value_exprs.append(f"{conversion.value} AS {value_col}")
        if (
            column.max_bytes is not None
            and source_types[column.name].simpleString() in LARGE_OBJECT_TYPES
        ):
            checks[exceeds_size_sql(source_col, column.max_bytes)] = (
                _problem_struct_sql(column, "NULL", f"'{OVERSIZE}'")
            )
        if conversion.reason:
            checks[f"({source_col} IS NOT NULL AND {value_col} IS NULL)"] = (
                _problem_struct_sql(column, source_col, conversion.reason)
            )

    # Use concat because, unlike the array filter function, it supports whole-stage codegen.
    error_arrays_sql = ", ".join(
        f"IF({condition}, array({error}), array())"
        for condition, error in checks.items()
    )
    errors_sql = f"IF({' OR '.join(checks)}, concat({error_arrays_sql}), NULL)"
    return source_df.selectExpr("*", *value_exprs).selectExpr(
        *output_exprs,
        f"struct({', '.join(map(quoted, source_types))}) AS {quarantine.ORIGINAL}",
        f"{errors_sql if checks else quarantine.NO_PROBLEMS} AS {quarantine.PROBLEMS}",
    )


def _problem_struct_sql(column: TargetColumn, value_sql: str, reason_sql: str) -> str:
    return f"struct({spark_literal(column.name)} AS column_name, string({value_sql}) AS raw_value, {reason_sql} AS reason)"


def table_cast(
    source_df: DataFrame,
    columns: Sequence[TargetColumn],
    run_time: datetime,
    store: Store,
) -> tuple[DataFrame, DataFrame]:
    """Convert a table, write it to ``store``, and return the valid and quarantined rows."""
    store.replace(
        quarantine.write_validated(store, convert_rows(source_df, columns, run_time))
    )
    return store.read(), quarantine.read_quarantine(store)


def explode_rejected_values(quarantine_df: DataFrame, key_col: str) -> DataFrame:
    """Explode quarantined rows into one row per error, with the source row's key."""
    return quarantine_df.selectExpr(f"original.{quoted(key_col)}", "inline(problems)")
