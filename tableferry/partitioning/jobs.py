"""Predefined jobs that partition the business tables using archive schema or user-defined layouts."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import union_all
from tableferry.partitioning import refresh, routing, tables
from tableferry.partitioning.layout import (
    PARTITION,
    Layout,
    Partition,
    build_range_plan_rows,
    read_partitions,
)
from tableferry.plans.plan import plan_scope
from tableferry.settings import (
    HIRE_DATE_DEFAULT_PARTITION,
    HIRE_DATE_RANGES,
    YEARLY_PAYMENT_LAYOUT,
    REVENUE_AGGREGATES,
    read_archive_catalog,
)
from tableferry.sources.extract import read_table, split_extract
from tableferry.sources.store import Store


def _read_archive_partitions(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[Partition, ...]:
    plan = plan_scope(read_archive_catalog(spark, data_dir))
    return read_partitions(plan["partitions"].where(F.col("table_name") == table))


def _build_yearly_layout(spark: SparkSession, data_dir: str) -> Layout:
    partitions = _read_archive_partitions(spark, data_dir, "payments_by_year")
    return Layout("RANGE", "year(`paid_at`)", partitions, subkey="to_days(`paid_at`)")


def partition_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate each kind of partition key on every payment."""
    key_expressions = {
        "plain_key": "`store_no`",
        "epoch_key": "unix_timestamp(`paid_at`)",
        "year_key": "YEAR(`paid_at`)",
        "day_key": "to_days(`paid_at`)",
    }
    translated_df = routing.partition_key(
        read_table(spark, data_dir, "payments"), key_expressions
    )
    keyed_df = routing.partition_key(
        translated_df, {"source_day_key": key_expressions["day_key"]}, corrected=True
    )
    return keyed_df.select("receipt_no", *key_expressions, "source_day_key")


def route_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign rentals to regional list partitions by store number."""
    rentals_df = read_table(spark, data_dir, "rentals").select(
        "rental_id", "extracted_at", "store_no"
    )
    return routing.route_list(
        rentals_df,
        "`store_no`",
        _read_archive_partitions(spark, data_dir, "rentals_by_region"),
    )


def route_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign range partitions to rentals by store number and to payments by quarter."""
    layouts = {
        "rentals_by_store": ("rentals", "rental_id", "`store_no`"),
        "payments_by_quarter": ("payments", "receipt_no", "unix_timestamp(`paid_at`)"),
    }

    def route_table(table: str) -> DataFrame:
        source_table, id_column, key = layouts[table]
        keyed_df = routing.partition_key(
            read_table(spark, data_dir, source_table), {"key_value": key}
        )
        return routing.route_range(
            keyed_df, "key_value", _read_archive_partitions(spark, data_dir, table)
        ).selectExpr(
            f"'{table}' AS table_name",
            f"{id_column} AS row_id",
            "CAST(key_value AS decimal(18,6)) AS key_value",
            PARTITION,
        )

    return union_all(map(route_table, layouts))


def route_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payments to hash partitions by store number."""
    payments_df = read_table(spark, data_dir, "payments").select(
        "receipt_no", "store_no"
    )
    return routing.route_hash(
        payments_df,
        "`store_no`",
        _read_archive_partitions(spark, data_dir, "payments_by_store"),
    )


def route_subpartition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payments to range partitions by year and hash subpartitions by day."""
    payments_df = read_table(spark, data_dir, "payments").select(
        "receipt_no", "paid_at"
    )
    return routing.route_subpartition(
        payments_df, _build_yearly_layout(spark, data_dir)
    )


def route_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign employees to user-defined hire date ranges, falling back to the default partition."""
    employees_df = read_table(spark, data_dir, "employees").select(
        "employee_id", "hired"
    )
    plan_df = build_range_plan_rows(
        spark, "`hired`", HIRE_DATE_RANGES, HIRE_DATE_DEFAULT_PARTITION
    )
    return routing.route_with_default(employees_df, "`hired`", read_partitions(plan_df))


def partition_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the payments that change partition when the yearly layout's keys are translated."""
    return routing.partition_shift(
        read_table(spark, data_dir, "payments"), _build_yearly_layout(spark, data_dir)
    )


def partitioned_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments partitioned by year and day hash, and report row count and revenue per subpartition."""
    store = Store.scratch(spark, "payments")
    tables.partitioned_write(
        read_table(spark, data_dir, "payments"),
        _build_yearly_layout(spark, data_dir),
        store,
    )
    return tables.aggregate_by_partition(store, REVENUE_AGGREGATES)


def partition_pruned_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments partitioned by year, then aggregate one winter's revenue per store using partition pruning."""
    store = Store.scratch(spark, "payments")
    tables.partitioned_write(
        read_table(spark, data_dir, "payments"), YEARLY_PAYMENT_LAYOUT, store
    )
    winter_df = tables.partition_pruned_read(
        store, "paid_at", datetime(2021, 10, 1), datetime(2022, 4, 1)
    )
    return winter_df.groupBy(PARTITION, "store_no").agg(
        *map(F.expr, REVENUE_AGGREGATES)
    )


def late_partition_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load payments by month up to mid-2024, append the later extracts, and report the changes per month."""
    initial_df, incremental_df = split_extract(
        read_table(spark, data_dir, "payments"), datetime(2024, 7, 1)
    )
    store = Store.scratch(spark, "payments")
    month_label = refresh.month_partition_label("paid_at")
    refresh.late_partition_refresh(initial_df, "receipt_no", month_label, store)
    before_df = store.read().groupBy(PARTITION).agg(F.count("*").alias("rows_before"))
    affected_partitions = refresh.late_partition_refresh(
        incremental_df, "receipt_no", month_label, store
    )
    after_df = store.read().groupBy(PARTITION).agg(*map(F.expr, REVENUE_AGGREGATES))
    return after_df.join(before_df, PARTITION, "left").select(
        PARTITION,
        F.expr("coalesce(rows_before, 0) AS rows_before"),
        F.col("n_rows").alias("rows_after"),
        "total_amount",
        F.col(PARTITION).isin(affected_partitions).alias("refreshed"),
    )
