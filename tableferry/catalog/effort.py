"""Migration effort estimates, in hours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.catalog.code import get_catalog_routines
from tableferry.execution import materialize, union_all
from tableferry.functions.numbers import ceil_div
from tableferry.sources.relations import SCHEMA_KEY, RawCatalog

# Planning assumptions: throughput per hour of work.
TABLES_PER_HOUR = 10
DATA_BYTES_PER_HOUR = 26843545600
CODE_BYTES_PER_HOUR = 512

# Hourly throughput by task unit. Code is measured in UTF-8 bytes, although its unit is labeled "characters".
HOURLY_RATES = {
    "count": TABLES_PER_HOUR,
    "bytes": DATA_BYTES_PER_HOUR,
    "characters": CODE_BYTES_PER_HOUR,
}


def _build_work_items(raw: RawCatalog, corrected: bool) -> DataFrame:
    """Return one row per object and task, with the amount of work required."""
    table_tasks = raw.base_tables().selectExpr(
        *SCHEMA_KEY,
        "stack(2, 'tables', 'count', 1L, 'data_migration', 'bytes', data_length)"
        " AS (task_type, task_unit, amount)",
    )
    routine_tasks = get_catalog_routines(raw, corrected).selectExpr(
        *SCHEMA_KEY,
        "'functions' AS task_type",
        "'characters' AS task_unit",
        "octet_length(header) + coalesce(1L + body_bytes, 0) AS amount",
    )
    views_and_triggers = raw.user("code").where("object_type IN ('VIEW', 'TRIGGER')")
    view_and_trigger_tasks = views_and_triggers.selectExpr(
        *SCHEMA_KEY,
        "IF(object_type = 'VIEW', 'views', 'triggers') AS task_type",
        "'characters' AS task_unit",
        "coalesce(octet_length(body_text), 0L) AS amount",
    )
    return union_all([table_tasks, routine_tasks, view_and_trigger_tasks])


def migration_cost_estimate(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Estimate hours per schema for tables, data, routines, triggers and views, each rounded up.

    Task types with no objects are omitted. Hours are null when the data size is unknown.
    """
    rate_cases = " ".join(
        f"WHEN '{unit}' THEN {rate}" for unit, rate in HOURLY_RATES.items()
    )
    hours = ceil_div(
        F.col("task_content"), F.expr(f"CASE task_unit {rate_cases} END")
    ).cast("int")
    return (
        _build_work_items(raw, corrected)
        .groupBy(*SCHEMA_KEY, "task_type", "task_unit")
        .agg(F.sum("amount").alias("task_content"))
        .select(
            *SCHEMA_KEY,
            "task_type",
            "task_content",
            "task_unit",
            hours.alias("migration_hours"),
        )
    )


def fleet_effort_rollup(estimate: DataFrame) -> DataFrame:
    """Aggregate an estimate by server and task, by server, by task and overall, with each share of total hours."""
    totals = materialize(
        estimate.cube("server_name", "task_type").agg(
            F.expr("count(DISTINCT server_name, schema_name) AS n_schemas"),
            F.expr("coalesce(sum(migration_hours), 0) AS migration_hours"),
        )
    )
    is_grand_total = "server_name IS NULL AND task_type IS NULL"
    # Aggregate again so that the grand total row exists even when the input is empty.
    grand_total = totals.where(is_grand_total).selectExpr(
        "coalesce(sum(n_schemas), 0) AS n_schemas",
        "coalesce(sum(migration_hours), 0) AS migration_hours",
    )
    share = F.try_divide(
        "migration_hours", grand_total.select("migration_hours").scalar()
    )
    subtotals = totals.where(f"NOT ({is_grand_total})")
    return subtotals.unionByName(grand_total, allowMissingColumns=True).withColumn(
        "share", share
    )


def shared_code_effort(raw: RawCatalog) -> DataFrame:
    """Estimate hours to port each distinct routine or trigger body once, deduplicated across schemas.

    Bodies are grouped by SHA-256 to avoid shuffling their text. Counts are pre-aggregated per server
    so that a body shared by most of the fleet does not become a hot key.
    """
    group_keys = ["object_type", "digest", "body_bytes"]
    server_counts = (
        raw.user("code")
        .where(
            "object_type IN ('FUNCTION', 'PROCEDURE', 'TRIGGER') AND body_text IS NOT NULL"
        )
        .selectExpr(
            "*",
            "unhex(sha2(body_text, 256)) AS digest",
            "bigint(octet_length(body_text)) body_bytes",
        )
        .groupBy(*group_keys, "server_name")
        .agg(
            F.expr("min(struct(server_name, schema_name, object_name)) AS copy"),
            F.expr("count(*) AS n"),
        )
    )
    hours = (
        ceil_div(F.col("body_bytes"), CODE_BYTES_PER_HOUR)
        .cast("int")
        .alias("hours_once")
    )
    return (
        server_counts.groupBy(*group_keys)
        .agg(
            F.expr("min(copy) AS first_copy"),
            F.expr("sum(n) AS n_copies"),
            F.expr("count(*) AS n_servers"),
        )
        .select(
            "object_type", "first_copy.*", "n_copies", "n_servers", "body_bytes", hours
        )
    )
