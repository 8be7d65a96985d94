"""Prebuilt jobs that run complete migration steps on an extract."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import (
    collect_metadata,
    map_concurrently,
    new_scratch_path,
    create_local_dataframe,
    run_concurrently,
    union_all,
)
from tableferry.functions import dialect
from tableferry.functions.names import named
from tableferry.migration import (
    alter,
    database,
    indexes,
    objects,
    resume,
    schema,
    staging,
)
from tableferry.migration.log import Failure, MigrationLog
from tableferry.operators import merge, replay
from tableferry.operators.changes import DmlStatement
from tableferry.operators.ordering import IndexPart, clustered
from tableferry.operators.routines import PortedCode
from tableferry.operators.triggers import TriggeredTables
from tableferry.operators.views import View
from tableferry.partitioning.layout import build_range_plan_rows
from tableferry.partitioning.tables import quarantine_outcome
from tableferry.plans.plan import MigrationPlan, plan_scope
from tableferry.settings import (
    ARCHIVE_SCHEMA,
    SELECTED_SCHEMAS,
    FILM_SCAN_OPTIONS,
    INITIAL_LOAD_CUTOFF,
    HIRE_DATE_DEFAULT_PARTITION,
    HIRE_DATE_RANGES,
    HOME_SERVER,
    RENTAL_VERSION_COLUMNS,
    RUN_TIME,
    SHOP_SCHEMA,
    read_archive_catalog,
    read_shop_catalog,
)
from tableferry.sources.extract import (
    read_calls,
    read_catalog,
    read_later_catalog,
    read_tables,
    split_extract,
)
from tableferry.sources.quarantine import read_quarantine
from tableferry.sources.relations import COLUMN_KEY, RawCatalog, Relations
from tableferry.sources.store import ROWS, Store
from tableferry.validation.declared import planned_rules

_logger = logging.getLogger(__name__)

_COLUMN_PLAN_FIELDS = [
    *COLUMN_KEY,
    "position",
    "target_type",
    "nullable",
    "default_value",
]


def _log_shop_failures(spark: SparkSession, failures: list[Failure]) -> None:
    MigrationLog(Store.scratch(spark, "log")).record(HOME_SERVER, SHOP_SCHEMA, failures)


def _migrate_shop(spark: SparkSession, data_dir: str) -> schema.SchemaMigration:
    catalog = read_catalog(spark, data_dir)
    sources = read_tables(spark, data_dir)
    target = new_scratch_path(spark, SHOP_SCHEMA)
    return schema.migrate_schema(
        spark,
        catalog,
        sources,
        HOME_SERVER,
        SHOP_SCHEMA,
        target,
        RUN_TIME,
        exclude_binary=True,
    )


def _prepare_staging(spark: SparkSession, data_dir: str) -> staging.Staging:
    catalog = read_catalog(spark, data_dir)
    location = new_scratch_path(spark, "migration")
    return staging.migrate_prepare(
        spark, catalog, SELECTED_SCHEMAS, location, exclude_binary=True
    )


def migrate_prepare(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the catalog and a plan for the selected schemas, and return the saved column plan."""
    return (
        _prepare_staging(spark, data_dir)
        .plan.enabled("columns")
        .fillna(False, "nullable")
        .select(_COLUMN_PLAN_FIELDS)
    )


def plan_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage a plan, disable log tables and map tinyint(1) to boolean, then refresh it from the later catalog."""
    staging_area = _prepare_staging(spark, data_dir)
    edited_plan = staging_area.plan.switch_off_tables(
        F.col("table_name").endswith("_log")
    )
    staging_area.save_plan(
        edited_plan.retype_columns(
            F.lit("boolean"), F.col("column_type") == "tinyint(1)"
        )
    )
    reopened_staging = staging.Staging.open(spark, staging_area.folder.path)
    reopened_staging.refresh(read_later_catalog(spark, data_dir))
    columns_df = (
        reopened_staging.plan["columns"].where("NOT excluded").fillna(False, "nullable")
    )
    return columns_df.select(*_COLUMN_PLAN_FIELDS, "migrate", "state")


def migrate_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the shop schema end to end and return a per-table report."""
    return _migrate_shop(spark, data_dir).table_report()


def migrate_large_objects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate films and their posters with size limits, and return the large objects of stored and quarantined rows."""

    def restrict_to_films(plan: MigrationPlan) -> MigrationPlan:
        films_plan = plan.switch_off_tables(F.col("table_name") != "films")
        return films_plan.retype_columns(
            F.lit("longblob"), F.col("column_name") == "poster"
        )

    catalog = read_catalog(spark, data_dir)
    sources = read_tables(spark, data_dir)
    target = new_scratch_path(spark, "films")
    options = {"scans": {"films": FILM_SCAN_OPTIONS}, "edit": restrict_to_films}
    migration = schema.migrate_schema(
        spark, catalog, sources, HOME_SERVER, SHOP_SCHEMA, target, RUN_TIME, **options
    )
    store = migration.store("films")
    output_columns = ["film_id", "outcome", "poster", "synopsis"]
    rejected_df = read_quarantine(store).select(
        "original.*", quarantine_outcome().alias("outcome")
    )
    return (
        store.read()
        .withColumn("outcome", F.lit("stored"))
        .select(output_columns)
        .union(rejected_df.select(output_columns))
    )


def migrate_alter_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the shop schema, then apply later source schema changes: added, dropped and retyped columns."""
    later_catalog = read_later_catalog(spark, data_dir)
    sources = read_tables(spark, data_dir)
    return alter.alter_tables(
        _migrate_shop(spark, data_dir), later_catalog, sources, RUN_TIME
    )


def migrate_finish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the shop schema, drop its staging data, and return the full failure log."""
    failures_df = _migrate_shop(spark, data_dir).staging.finish()
    return failures_df.select(
        "log_time",
        "operation",
        "schema_name",
        "object_name",
        "rule_name",
        "n_rows",
        "failed_sql",
        "error_message",
    )


def migration_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the shop schema, including views, routines and triggers, and aggregate failures by operation."""
    migration = _migrate_shop(spark, data_dir)
    migration.staging.save_plan(migration.staging.plan.switch_on("views").only("views"))
    migration.port_code()
    migration.build_views()
    grouped_failures = migration.staging.finish().groupBy("schema_name", "operation")
    return grouped_failures.agg(
        F.count("*").alias("n_failures"), F.sum("n_rows").alias("n_rows")
    )


def migrate_retry_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the shop schema, widen its unsigned integer types, and reprocess the quarantined rows."""
    migration = _migrate_shop(spark, data_dir)
    migration.staging.save_plan(migration.staging.plan.widen_unsigned().only("columns"))
    return migration.retry_rejects()


def _add_hire_date_partitions(plan: MigrationPlan) -> MigrationPlan:
    ranges = build_range_plan_rows(
        plan["tables"].sparkSession,
        "`hired`",
        HIRE_DATE_RANGES,
        HIRE_DATE_DEFAULT_PARTITION,
    )
    return plan.add_partitions(HOME_SERVER, ARCHIVE_SCHEMA, "employees", ranges)


def _read_business_sources(
    spark: SparkSession, data_dir: str, catalog: RawCatalog
) -> dict[str, DataFrame]:
    """Read one schema's source tables. A table such as payments_by_year is read from its base table, payments."""
    tables = read_tables(spark, data_dir)
    base_names = {
        name: name.partition("_by_")[0]
        for (name,) in collect_metadata(catalog["tables"].select("table_name"))
    }
    return {
        name: tables[base_name]
        for name, base_name in base_names.items()
        if base_name in tables
    }


def migrate_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the archive schema into partitioned tables, adding hire date partitions for employees."""
    catalog = read_archive_catalog(spark, data_dir)
    target = new_scratch_path(spark, ARCHIVE_SCHEMA)
    plan = _add_hire_date_partitions(plan_scope(catalog).exclude_binary_columns())
    staging_area = staging.Staging.create(spark, target)
    staging_area.save_plan(plan.only("tables", "columns", "partitions"))

    migration = schema.SchemaMigration(
        staging_area, HOME_SERVER, ARCHIVE_SCHEMA, target
    )
    migration.copy_tables(_read_business_sources(spark, data_dir, catalog), RUN_TIME)
    return migration.partition_report()


def migrate_database(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate shop and archive in one run using the later catalog, including binary and spatial columns."""
    catalog = read_later_catalog(spark, data_dir)
    schema_names = (SHOP_SCHEMA, ARCHIVE_SCHEMA)
    sources = {
        name: _read_business_sources(
            spark, data_dir, catalog.of_schema(HOME_SERVER, name)
        )
        for name in schema_names
    }
    target = new_scratch_path(spark, "database")
    options = {"geometry_type": "geometry", "edit": _add_hire_date_partitions}
    migration = database.migrate_database(
        spark, catalog, sources, HOME_SERVER, schema_names, target, RUN_TIME, **options
    )
    return migration.table_report()


def migrate_identity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate identity columns on all servers, skipping draft tables, and report the outcome for each key column."""
    plan = plan_scope(read_catalog(spark, data_dir)).switch_off_tables(
        F.col("table_name").endswith("_draft")
    )
    staging_area = staging.Staging.create(spark, new_scratch_path(spark, "identities"))
    outcomes_df, n_failures = staging.migrate_identity(plan, staging_area)
    _logger.info("%d key columns could not take an identity.", n_failures)
    return outcomes_df


def migrate_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the extracted rows against every constraint in the shop schema."""
    rules = planned_rules(plan_scope(read_shop_catalog(spark, data_dir)))
    violations_store = Store.scratch(spark, "violations")
    report_df, failures = objects.migrate_constraints(
        rules, read_tables(spark, data_dir), violations_store
    )
    _log_shop_failures(spark, failures)
    return report_df


def migrate_indexes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each business table clustered by its best index, and report the outcome for every index."""
    tables = read_tables(spark, data_dir)

    def cluster_table(table: str, index: Sequence[IndexPart]) -> int:
        return (
            Store.scratch(spark, table)
            .save({ROWS: clustered(tables[table], index)})[ROWS]
            .count()
        )

    report_df, failures = indexes.migrate_indexes(
        plan_scope(read_shop_catalog(spark, data_dir)), tables, cluster_table
    )
    _log_shop_failures(spark, failures)
    return report_df


def _build_shop_views(spark: SparkSession, data_dir: str) -> dict[str, View | None]:
    # Disable v_store_crews because it calls a function that exists only in the source database.
    plan = plan_scope(read_shop_catalog(spark, data_dir)).switch_off(
        "views", F.col("view_name") == "v_store_crews"
    )
    views, failures = objects.migrate_views(
        spark, plan, SHOP_SCHEMA, read_tables(spark, data_dir)
    )
    _log_shop_failures(spark, failures)
    return views


def migrate_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the shop schema's enabled views and return a per-view report."""
    return objects.build_view_report(spark, _build_shop_views(spark, data_dir))


def view_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every row of the shop schema's built views as JSON, for reconciliation with the source."""
    json_dfs = [
        view.rows.select(
            F.lit(name).alias("view_name"), F.expr("to_json(struct(*)) AS row_json")
        )
        for name, view in _build_shop_views(spark, data_dir).items()
        if view and not view.error
    ]
    return union_all(
        [
            create_local_dataframe(spark, [], "view_name string, row_json string"),
            *json_dfs,
        ]
    )


def _copy_to_stores(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> dict[str, Store]:
    stores = {name: Store.scratch(spark, name) for name in tables}
    map_concurrently(
        spark, lambda name: stores[name].save({ROWS: tables[name]}), stores
    )
    return stores


def _smoke_test_ported_code(code: PortedCode, target: TriggeredTables) -> int | None:
    """Run ported code that needs no explicit input, and count the affected rows or non-null function results.

    A function is called with the distinct values of the columns that its parameters are compared to for equality.
    An UPDATE trigger is fired by a no-op update of every row.
    """
    if code.result:
        equality_matches = dialect.find(
            rf"(?P<column>{dialect.IDENTIFIER_PATTERN})\s*=\s*(?P<parameter>\w+)",
            code.result,
        )
        column_by_param = {
            match["parameter"]: dialect.bare_name(match["column"])
            for match in equality_matches
        }
        for df in (store.read() for store in target.stores.values()):
            if all(column_by_param.get(name) in df.columns for name in code.parameters):
                calls_df = df.select(
                    *(
                        named(column_by_param[name]).alias(name)
                        for name in code.parameters
                    )
                ).distinct()
                return (
                    replay.call_function(code, calls_df)
                    .dropna(subset=replay.RESULT)
                    .count()
                )
    if code.firing and code.firing.event == "UPDATE":
        return target.call(
            PortedCode(
                "PROCEDURE", "touch", (DmlStatement("UPDATE", code.firing.table),)
            )
        )
    return (
        target.call(code)
        if code.changes and not code.firing and not code.parameters
        else None
    )


def migrate_routines_and_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Port the shop schema's routines and triggers, and smoke test them against a stored copy of the tables."""
    stores = _copy_to_stores(spark, read_tables(spark, data_dir))
    plan = plan_scope(read_shop_catalog(spark, data_dir))
    tables = Relations(stores, lambda name: stores[name].read())
    ported, failures = objects.migrate_routines_and_triggers(spark, plan, tables)
    _log_shop_failures(spark, failures)
    target = TriggeredTables(stores, ported)
    rows = [
        (
            code.object_type,
            code.name,
            "manual" if code.error else "ported",
            _smoke_test_ported_code(code, target),
            code.error,
        )
        for code in sorted(ported, key=lambda code: (code.object_type, code.name))
    ]
    return create_local_dataframe(
        spark,
        rows,
        "object_type string, object_name string, status string, n_affected bigint, reason string",
    )


def _port_later_catalog_code(
    spark: SparkSession, data_dir: str, object_type: str
) -> tuple[list[PortedCode], list[Failure]]:
    catalog = read_later_catalog(spark, data_dir).of_schema(HOME_SERVER, SHOP_SCHEMA)
    plan = plan_scope(
        catalog.edit(
            ["code"], lambda code_df: code_df.where(F.col("object_type") == object_type)
        )
    )
    return objects.migrate_routines_and_triggers(
        spark, plan, read_tables(spark, data_dir)
    )


def function_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay every recorded call against the shop schema's ported functions, for reconciliation with the source."""
    calls_df = read_calls(spark, data_dir).where("object_type = 'FUNCTION'")
    ported, _ = _port_later_catalog_code(spark, data_dir, "FUNCTION")
    errors = {code.name: code.error for code in ported}
    call_failures = [
        Failure("call function", name, error, n_rows=n_calls)
        for name, n_calls in collect_metadata(calls_df.groupBy("object_name").count())
        if (error := errors.get(name, "the schema has no such function"))
    ]
    _log_shop_failures(spark, call_failures)
    results_df = replay.function_replay(calls_df, ported)
    return results_df.select(
        "call_no", "object_name", "status", "number_result", "text_result"
    )


def write_with_triggers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the rentals extracted since 2024 with the shop triggers enabled, and aggregate payments per rental."""
    tables = read_tables(spark, data_dir)
    rentals_store = Store.scratch(spark, "rentals")
    initial_df, incremental_df = split_extract(tables["rentals"], INITIAL_LOAD_CUTOFF)
    stores, (ported, failures), _ = run_concurrently(
        spark,
        lambda: _copy_to_stores(spark, tables.only("films", "employees", "payments")),
        lambda: _port_later_catalog_code(spark, data_dir, "TRIGGER"),
        lambda: merge.upsert(
            initial_df, "rental_id", RENTAL_VERSION_COLUMNS, 0, rentals_store
        ),
    )
    _log_shop_failures(spark, failures)
    TriggeredTables({**stores, "rentals": rentals_store}, ported).upsert(
        "rentals", incremental_df, "rental_id", RENTAL_VERSION_COLUMNS, 1
    )

    payment_totals_df = (
        stores["payments"]
        .read()
        .groupBy("rental_id")
        .agg(F.expr("count(*) AS n"), F.expr("sum(amount) AS total"))
    )
    merged_df = rentals_store.read().select(
        "rental_id", "store_no", "returned_at", "addons", merge.merge_action(1)
    )
    total_exprs = (
        "coalesce(n, 0) AS n_payments",
        "CAST(coalesce(total, 0) AS decimal(38,2)) AS total_amount",
    )
    return merged_df.join(payment_totals_df, "rental_id", "left").selectExpr(
        *merged_df.columns, *total_exprs
    )


def migrate_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the business tables, interrupting partway through payments and resuming, and return per-table totals."""
    sources = read_tables(spark, data_dir).only(
        "employees", "films", "payments", "rentals"
    )
    target = new_scratch_path(spark, "copy")
    slice_keys = {"payments": "receipt_no"}
    for table in resume.iter_copy_steps(
        sources, Store(spark, target), slice_keys, slices=2
    ):
        if table == "payments":
            break
    store = Store(spark, target)
    resume.migrate_resume(sources, store, slice_keys, slices=2)

    def compute_totals(name: str, run_number: int) -> DataFrame:
        df = store.read(name)
        return df.selectExpr(f"{df.columns[0]} AS id").selectExpr(
            f"'{name}' AS table_name",
            f"{run_number} AS finished_in",
            "count(*) AS n_rows",
            "count(DISTINCT id) AS n_ids",
            "coalesce(sum(CAST(id AS decimal(28,0))), 0) AS id_sum",
        )

    return union_all(
        compute_totals(name, run_number)
        for name, run_number in resume.get_completed_table_runs(store).items()
    )
