"""Predefined jobs that simulate the streaming pipelines by replaying an extract in arrival order."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.execution import new_scratch_path, create_local_dataframe
from tableferry.functions.values import TargetColumn
from tableferry.operators.identity import ASSIGNED, get_start_values
from tableferry.partitioning.layout import PARTITION
from tableferry.partitioning.tables import (
    UNCONVERTIBLE,
    UNROUTABLE,
    quarantine_outcome,
    aggregate_by_group,
)
from tableferry.settings import (
    YEARLY_PAYMENT_LAYOUT,
    RENTAL_VERSION_COLUMNS,
    RUN_TIME,
    REVENUE_AGGREGATES,
    read_shop_catalog,
)
from tableferry.sources.extract import read_table
from tableferry.sources.quarantine import read_quarantine
from tableferry.sources.store import Store
from tableferry.streaming import monitors, sinks
from tableferry.streaming.feed import replay_extracts
from tableferry.validation.rules import Check, EnumMembers, NotNull

ARRIVAL_COLUMN = "extracted_at"

# Grace period for a rental to arrive after its payment.
GRACE_HOURS = 14 * 24

# Target schema of the payments feed.
PAYMENT_COLUMNS = (
    *(
        TargetColumn(name, "bigint", "bigint")
        for name in ("receipt_no", "payment_id", "customer_id", "staff_id", "rental_id")
    ),
    TargetColumn("store_no", "integer", "int"),
    TargetColumn("till_no", "smallint", "smallint"),
    TargetColumn("amount", "decimal(7,2)", "decimal(7,2)"),
    TargetColumn("pay_method", "text", "string"),
    TargetColumn("paid_at", "timestamp without time zone", "timestamp_ntz"),
    TargetColumn(ARRIVAL_COLUMN, "timestamp without time zone", "timestamp_ntz"),
)

# Validation rules for the payments feed, keyed by the column that counts their violations.
PAYMENT_RULES = {
    "n_null": [
        NotNull("payments", name)
        for name in ("payment_id", "customer_id", "amount", "paid_at")
    ],
    "n_check": [Check("payments", "no_refunds", "`amount` >= 0")],
    "n_enum": [
        EnumMembers(
            "payments", "pay_method", ("card", "cash", "wallet", "voucher", "chèque")
        )
    ],
}


def _replay_into_store(
    extracts: Sequence[DataFrame],
    sink: Callable[..., DataStreamWriter],
    *sink_args: Any,
) -> Store:
    """Replay extracts through a sink into a new store. Each restart reopens it, so only persisted state survives."""
    spark = extracts[0].sparkSession
    path = new_scratch_path(spark, sink.__name__)
    replay_extracts(
        extracts,
        ARRIVAL_COLUMN,
        lambda *streams: sink(*streams, *sink_args, Store(spark, path)),
    )
    return Store(spark, path)


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert rental versions as they arrive, and return the latest version of each rental."""
    rentals_df = read_table(spark, data_dir, "rentals")
    return (
        _replay_into_store(
            [rentals_df], sinks.stream_upsert, "rental_id", RENTAL_VERSION_COLUMNS
        )
        .read()
        .select(rentals_df.columns)
    )


def stream_identity_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign payment IDs to incoming receipts that have none, and return each receipt's supplied and final ID."""
    start_id = get_start_values(read_shop_catalog(spark, data_dir)["tables"])[
        "payments"
    ]
    payments_df = read_table(spark, data_dir, "payments").select(
        "receipt_no", "payment_id", ARRIVAL_COLUMN
    )
    assigned_df = _replay_into_store(
        [payments_df],
        sinks.stream_identity_assign,
        "receipt_no",
        "payment_id",
        start_id,
    ).read()
    supplied_id_expr = f"IF({ASSIGNED}, NULL, payment_id) AS supplied_id"
    return assigned_df.selectExpr(
        "receipt_no", supplied_id_expr, "payment_id AS final_id"
    )


def stream_partitioned_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy incoming payments into yearly partitions, deduplicated by receipt, and return totals per destination."""
    payments_df = read_table(spark, data_dir, "payments")
    store = _replay_into_store(
        [payments_df],
        sinks.stream_partitioned_copy,
        "receipt_no",
        PAYMENT_COLUMNS,
        YEARLY_PAYMENT_LAYOUT,
        RUN_TIME,
    )
    valid_df = store.read().select(F.col(PARTITION).alias("destination"), "amount")
    rejected_df = read_quarantine(store).select(quarantine_outcome(), "original.amount")
    names = [
        *(partition.partition_name for partition in YEARLY_PAYMENT_LAYOUT.partitions),
        UNCONVERTIBLE,
        UNROUTABLE,
    ]
    destinations_df = create_local_dataframe(
        spark, [(name,) for name in names], "destination string"
    )
    return aggregate_by_group(
        destinations_df, valid_df.union(rejected_df), REVENUE_AGGREGATES
    )


def stream_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count incoming payments that violate not-null, check and enum rules, per business day."""
    monitored_columns = (
        "payment_id",
        "customer_id",
        "amount",
        "pay_method",
        "paid_at",
        ARRIVAL_COLUMN,
    )
    payments_df = read_table(spark, data_dir, "payments").select(*monitored_columns)
    paid_day = F.expr("date(paid_at) AS paid_day")
    return _replay_into_store(
        [payments_df], monitors.stream_violation_counts, paid_day, PAYMENT_RULES
    ).read()


def stream_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming payments whose rental is missing or arrives more than two weeks after the payment."""
    payments_df = read_table(spark, data_dir, "payments").select(
        "receipt_no", "rental_id", ARRIVAL_COLUMN
    )
    rentals_df = read_table(spark, data_dir, "rentals").select(
        "rental_id", ARRIVAL_COLUMN
    )
    keys = ("receipt_no", "rental_id")
    return _replay_into_store(
        [payments_df, rentals_df],
        monitors.stream_foreign_key,
        *keys,
        ARRIVAL_COLUMN,
        GRACE_HOURS,
    ).read()
