"""Tests that physical query plans have the properties needed to scale."""

import re

import pytest
from pyspark.sql import functions as F

from tableferry.assessment import conflicts, installs, losses
from tableferry.cli import jobs
from tableferry.execution import materialize
from tableferry.functions.values import TargetColumn
from tableferry.migration.staging import migrate_prepare
from tableferry.operators import graph
from tableferry.operators.convert import table_cast
from tableferry.plans.refresh import plan_refresh
from tests.helpers import catalog, final_plan, key_columns, settings

PROJECTION_ONLY_JOBS = """
    catalog_schemas catalog_tables catalog_columns catalog_sequences catalog_keys catalog_foreign_keys
    catalog_index_columns catalog_subpartitions catalog_views catalog_triggers catalog_table_privs
    catalog_column_privs plan_scope type_map default_normalize table_scan column_exclude default_fill partition_key
    route_list route_range route_hash route_subpartition route_with_default
""".split()

REPORT_JOBS = """
    catalog_checks catalog_functions catalog_partitions catalog_segments migration_cost_estimate
    fleet_effort_rollup shared_code_effort scan_plan identity_plan unmigrated_objects type_risks name_collisions
    excluded_column_impact foreign_key_defects schema_drift validate_unique validate_foreign_key index_layout
""".split()

# Simulate large tables with small data: disable broadcast joins and lower the skew threshold to a few kilobytes.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.shuffle.partitions": "64",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
}


@pytest.mark.parametrize("name", PROJECTION_ONLY_JOBS)
def test_projection_jobs_avoid_shuffles_and_python_udfs(spark, small_extract, name):
    assert not re.search(
        "Exchange|Python|Arrow", final_plan(jobs()[name](spark, small_extract))
    )


@pytest.mark.parametrize("name", REPORT_JOBS)
def test_report_jobs_use_only_equi_joins_and_avoid_python_udfs(
    spark, small_extract, name
):
    assert not re.search(
        "Cartesian|NestedLoop|Python|Arrow",
        final_plan(jobs()[name](spark, small_extract)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "column_profile",
        "approx_column_cardinality",
        "scan_split_points",
        "hot_partition_keys",
    ],
)
def test_profiling_jobs_avoid_single_partition_shuffles(spark, small_extract, name):
    assert "SinglePartition" not in final_plan(jobs()[name](spark, small_extract))


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_extract):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        tables_plan, enum_plan = (
            final_plan(jobs()[name](spark, small_extract))
            for name in ("catalog_tables", "validate_enum")
        )
    assert (
        "EqualTo(table_type,BASE TABLE)" in tables_plan
        and "index_stats" not in tables_plan
    )
    assert "ReadSchema: struct<film_id:bigint,rating:string>" in enum_plan


def test_cost_estimate_does_not_shuffle_routine_bodies(spark, small_extract):
    plan = final_plan(jobs()["migration_cost_estimate"](spark, small_extract))
    projections = [line for line in plan.splitlines() if "Project" in line]
    assert not any(
        re.search(r"(?<!octet_length\()body_text", line) for line in projections
    )


def replicate_relations(raw_catalog, column, num_copies):
    """Replicate each catalog relation that has ``column``, giving each copy a distinct value in that column."""

    def replicate(df):
        numbered_df = df.withColumn(
            column, F.explode(F.sequence(F.lit(1), F.lit(num_copies)))
        )
        return materialize(
            numbered_df.withColumn(
                column, F.md5(F.col(column).cast("string"))
            ).repartition(8)
        )

    return raw_catalog.edit(
        [name for name in raw_catalog if column in raw_catalog[name].columns], replicate
    )


@pytest.mark.parametrize(
    "report", [conflicts.foreign_key_defects, losses.excluded_column_impact]
)
def test_heavily_referenced_parent_table_uses_skew_join(spark, report):
    reference = {
        "referenced_schema": "app",
        "referenced_table": "t",
        "key_columns": key_columns("a", to="a"),
    }
    column = {"column_name": "a", "data_type": "binary"}
    raw_catalog = catalog(
        spark,
        tables=[{}],
        columns=[column],
        constraints=[{"constraint_type": "FOREIGN KEY", **reference}],
    )
    skewed_catalog = replicate_relations(raw_catalog, "table_name", 20_000).edit(
        ["columns"], raw_catalog["columns"].union
    )
    with settings(spark, LARGE_SCALE_CONF):
        assert "skew=true" in final_plan(report(skewed_catalog))


def test_large_group_of_identical_schemas_uses_skew_join(spark):
    raw_catalog = replicate_relations(
        catalog(spark, tables=[{}], columns=[{"column_name": "a"}]),
        "server_name",
        20_000,
    )
    with settings(
        spark,
        {**LARGE_SCALE_CONF, "spark.sql.adaptive.coalescePartitions.enabled": "false"},
    ):
        assert "skew=true" in final_plan(installs.find_identical_schemas(raw_catalog))


def test_large_connected_component_uses_skew_join(spark):
    endpoint_exprs = (
        "struct(md5(string(id)) AS name) AS src",
        "struct('hub' AS name) AS dst",
    )
    star_edges_df = spark.range(20_000).selectExpr("0 AS piece", *endpoint_exprs)
    multi_task_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, LARGE_SCALE_CONF | multi_task_conf):
        assert "skew=true" in final_plan(
            graph.find_connected_components(star_edges_df, max_edges_per_task=100)
        )


def test_plan_refresh_does_not_broadcast_even_small_plan_tables(spark, tmp_path):
    raw_catalog = catalog(spark, tables=[{}], columns=[{"column_name": "a"}])
    stored_plan = migrate_prepare(spark, raw_catalog, ["app"], str(tmp_path)).plan
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        query_plans = [
            final_plan(df) for df in plan_refresh(stored_plan, stored_plan).values()
        ]
    assert all(
        "SortMergeJoin" in plan and "Broadcast" not in plan for plan in query_plans
    )
    assert "Broadcast" not in final_plan(
        plan_refresh(stored_plan, stored_plan)["columns"]
    )


def test_unpartitioned_load_uses_codegen_without_sort_or_shuffle(
    spark, store, monkeypatch
):
    source_df = materialize(spark.range(10).selectExpr("string(id) AS n"))
    query_plans = []

    def capture_write_plan(df, _, partition_by, __):
        df.limit(0).write.partitionBy(partition_by).saveAsTable("planned")
        query_plans.append(
            df.sparkSession.sql(
                "EXPLAIN INSERT INTO planned SELECT * FROM {rows}", rows=df
            ).first()[0]
        )

    monkeypatch.setattr(store, "_write", capture_write_plan)
    table_cast(source_df, [TargetColumn("n", "integer", "int")], None, store)
    assert re.search(r"\*\(1\) Project .*malformed", query_plans[0]) and not re.search(
        "Sort|Exchange", query_plans[0]
    )
