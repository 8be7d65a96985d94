"""Predefined jobs that cast, assign IDs to, cluster, upsert, validate and profile the business tables."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import collect_metadata, union_all
from tableferry.functions.values import TIME_TYPE, TargetColumn
from tableferry.operators import compare, convert, identity, merge, ordering, profile
from tableferry.plans.plan import plan_scope, build_column_plan
from tableferry.settings import (
    INITIAL_LOAD_CUTOFF,
    RENTAL_VERSION_COLUMNS,
    RUN_TIME,
    read_shop_catalog,
)
from tableferry.sources.extract import DATA_SCHEMAS, read_table, split_extract
from tableferry.sources.store import Store

# Target schema for the films table. Its extract stores values in the source's text format.
FILM_COLUMNS = (
    TargetColumn("film_id", "bigint", "bigint"),
    TargetColumn("title", "varchar(60)", "string"),
    TargetColumn("synopsis", "text", "string"),
    TargetColumn("release_year", "smallint", "smallint"),
    TargetColumn("lang_code", "char(3)", "string"),
    TargetColumn("rental_days", "smallint", "smallint"),
    TargetColumn("rental_rate", "decimal(4,2)", "decimal(4,2)"),
    TargetColumn("stock_count", "integer", "int"),
    TargetColumn("play_count", "bigint", "bigint"),
    TargetColumn("score", "double precision", "double"),
    TargetColumn("run_time", "time without time zone", TIME_TYPE),
    TargetColumn("rating", "text", "string"),
    TargetColumn("extras", "text", "string"),
    TargetColumn("flag_bits", "bit varying", "string"),
    TargetColumn("released_on", "date", "date"),
    TargetColumn("attrs", "text", "string"),
    TargetColumn("poster", "bytea", "binary"),
    TargetColumn("last_update", "timestamp without time zone", "timestamp_ntz"),
)

# Columns of the target payments table that are missing from its extract.
BOOKING_COLUMNS = (
    TargetColumn("currency", "text", "string"),
    TargetColumn("fee", "decimal(4,2)", "decimal(4,2)"),
    TargetColumn("memo", "text", "string"),
    TargetColumn("booked_at", "timestamp without time zone", "timestamp_ntz"),
)


def _union_table_reports(
    spark: SparkSession,
    data_dir: str,
    table_names: Iterable[str],
    report_fn: Callable[[str, DataFrame], DataFrame],
) -> DataFrame:
    return union_all(
        report_fn(name, read_table(spark, data_dir, name)).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name in table_names
    )


def _cast_films(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    films_df = read_table(spark, data_dir, "films")
    return convert.table_cast(
        films_df, FILM_COLUMNS, RUN_TIME, Store.scratch(spark, "films")
    )


def table_cast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast films to the target schema and return the valid rows, with run times in seconds."""
    valid_df, _ = _cast_films(spark, data_dir)
    return valid_df.withColumn("run_time", F.col("run_time").cast("int"))


def table_cast_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast films to the target schema and return each rejected value with its rejection reason."""
    _, quarantined_df = _cast_films(spark, data_dir)
    return convert.explode_rejected_values(quarantined_df, "film_id")


def column_exclude(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read films and drop the binary columns excluded by the plan."""
    plan = plan_scope(read_shop_catalog(spark, data_dir)).exclude_binary_columns()
    films_df = read_table(spark, data_dir, "films")
    return convert.column_exclude(
        films_df, plan["columns"].where("table_name = 'films'")
    )


def default_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the booking columns missing from the payments extract, using the catalog's default values."""
    column_plan_df = build_column_plan(
        read_shop_catalog(spark, data_dir)["columns"].where("table_name = 'payments'")
    )
    defaults = dict(
        collect_metadata(column_plan_df.select("column_name", "default_value"))
    )
    columns = [
        replace(column, default=defaults.get(column.name)) for column in BOOKING_COLUMNS
    ]
    batch_df = read_table(spark, data_dir, "payments").select(
        "receipt_no", "amount", "pay_method"
    )
    return convert.default_fill(batch_df, columns, RUN_TIME)


def identity_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payment IDs to receipts without one, continuing from the source's auto-increment counter."""
    start_value = identity.get_start_values(
        read_shop_catalog(spark, data_dir)["tables"]
    )["payments"]
    payments_df = read_table(spark, data_dir, "payments").select(
        "receipt_no", "payment_id"
    )
    store = Store.scratch(spark, "payments")
    identity.identity_assign(
        payments_df, "receipt_no", "payment_id", start_value, store
    )
    return store.read()


def identity_counter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each auto-increment counter with the existing IDs and report a safe identity start value."""
    id_columns = {"films": "film_id", "rentals": "rental_id", "payments": "payment_id"}
    start_values = identity.get_start_values(
        read_shop_catalog(spark, data_dir)["tables"]
    )

    def audit_table(name: str, df: DataFrame) -> DataFrame:
        return identity.identity_counter_audit(df, id_columns[name], start_values[name])

    return _union_table_reports(spark, data_dir, id_columns, audit_table)


def index_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write payments clustered by customer, latest first, and return each record's row and file number."""
    index_part = ordering.IndexPart
    index = [
        index_part("customer_id"),
        index_part("paid_at", descend=True),
        index_part("receipt_no"),
    ]
    payments_df = read_table(spark, data_dir, "payments")
    clustered_df = ordering.index_layout(
        payments_df, index, Store.scratch(spark, "payments")
    )
    position_exprs = (f"{ordering.ROW_NO} AS row_no", f"{ordering.FILE_NO} AS file_no")
    return clustered_df.selectExpr(
        *position_exprs, "receipt_no", "customer_id", "paid_at"
    )


def catch_up_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load rentals extracted before 2024, upsert the rest, and return each row with its merge action."""
    store = Store.scratch(spark, "rentals")
    batches = split_extract(read_table(spark, data_dir, "rentals"), INITIAL_LOAD_CUTOFF)
    for batch_no, batch_df in enumerate(batches):
        merge.upsert(batch_df, "rental_id", RENTAL_VERSION_COLUMNS, batch_no, store)
    return (
        store.read()
        .select("*", merge.merge_action(1))
        .drop("extracted_at", merge.FIRST_BATCH, merge.LAST_BATCH)
    )


def copy_checksums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy payments and validate the copy with a row count and checksum per business day."""
    payments_df = read_table(spark, data_dir, "payments")
    columns = [name for name in payments_df.columns if name != "extracted_at"]
    paid_day = F.expr("date(paid_at) AS paid_day")
    return compare.copy_checksums(
        payments_df, columns, paid_day, Store.scratch(spark, "payments")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile null counts, maximum lengths and integer ranges for every business column."""
    return _union_table_reports(
        spark, data_dir, DATA_SCHEMAS, lambda _, df: profile.column_profile(df)
    )


def approx_column_cardinality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every business column."""
    return _union_table_reports(
        spark,
        data_dir,
        DATA_SCHEMAS,
        lambda _, df: profile.approx_column_cardinality(df),
    )


def scan_split_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute bounds that split the two large tables into 16 balanced ranges, per candidate split column."""
    keys = {"payments": ["receipt_no", "customer_id"], "rentals": ["rental_id"]}
    return _union_table_reports(
        spark,
        data_dir,
        keys,
        lambda name, df: profile.scan_split_points(df, keys[name], 16),
    )


def hot_partition_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find values of candidate partition keys that account for at least 1% of a large table's rows."""
    keys = {
        "payments": ["customer_id", "rental_id", "store_no"],
        "rentals": ["customer_id", "film_id"],
    }
    return _union_table_reports(
        spark,
        data_dir,
        keys,
        lambda name, df: profile.hot_partition_keys(df, keys[name]),
    )
