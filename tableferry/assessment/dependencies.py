"""Determine the migration order of tables, views and schemas from their dependencies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.catalog.constraints import IS_FOREIGN_KEY
from tableferry.catalog.effort import DATA_BYTES_PER_HOUR
from tableferry.execution import materialize
from tableferry.functions.numbers import ceil_div
from tableferry.operators import graph
from tableferry.sources.relations import SCHEMA_KEY, RawCatalog

# Source view definitions reference tables and views by schema-qualified name after FROM or JOIN.
_IDENTIFIER_PATTERN = "`((?:[^`]++|``)*+)`"
_RELATION_REFERENCE_PATTERN = (
    rf"(?:from|join) \(*{_IDENTIFIER_PATTERN}\.{_IDENTIFIER_PATTERN}"
)


def _node_struct_sql(schema_sql: str, name_sql: str) -> str:
    return f"struct(server_name, {schema_sql} AS schema_name, {name_sql} AS name)"


def _table_nodes(raw: RawCatalog, alias: str) -> DataFrame:
    return raw.base_tables().selectExpr(
        f"{_node_struct_sql('schema_name', 'table_name')} AS {alias}"
    )


def _foreign_key_edges(raw: RawCatalog) -> DataFrame:
    """Return a child-to-parent edge for each foreign key between base tables."""
    foreign_keys = raw.user("constraints").where(IS_FOREIGN_KEY)
    edges = foreign_keys.selectExpr(
        "server_name AS piece",
        f"{_node_struct_sql('schema_name', 'table_name')} AS src",
        f"{_node_struct_sql('referenced_schema', 'referenced_table')} AS dst",
    )
    # Parent tables can be hot keys. Spark splits skewed partitions only if no later step reuses their partitioning.
    for endpoint in ("dst", "src"):
        edges = edges.join(_table_nodes(raw, endpoint), endpoint, "left_semi")
    return edges


def compute_table_load_order(raw: RawCatalog) -> DataFrame:
    """Assign each table a higher load level than its parents. Tables in the same cycle share a level."""
    tables = _table_nodes(raw, "node").join(
        graph.levels(_foreign_key_edges(raw)), "node", "left"
    )
    return tables.selectExpr(
        "node.server_name",
        "node.schema_name",
        "node.name AS table_name",
        "coalesce(level, 0) AS load_level",
    )


def find_foreign_key_cycles(raw: RawCatalog) -> DataFrame:
    """Return the tables in foreign key cycles, each with its component's first table and size."""
    return graph.find_cyclic_components(_foreign_key_edges(raw)).selectExpr(
        "node.server_name",
        "node.schema_name",
        "node.name AS table_name",
        "leader.schema_name AS lead_schema",
        "leader.name AS lead_table",
        "group_size",
    )


def compute_cutover_groups(raw: RawCatalog) -> DataFrame:
    """Group schemas connected by foreign keys, returning each schema with its group's size and estimated copy time."""
    schemas = raw.user("schemas").selectExpr(
        *SCHEMA_KEY, "struct(server_name, schema_name) AS node"
    )
    cross_schema_keys = raw.user("constraints").where(
        f"{IS_FOREIGN_KEY} AND referenced_schema <> schema_name"
    )
    edges = cross_schema_keys.selectExpr(
        "server_name AS piece",
        "struct(server_name, schema_name) AS src",
        "struct(server_name, referenced_schema AS schema_name) AS dst",
    )
    for endpoint in ("src", "dst"):
        edges = edges.join(
            schemas.selectExpr(f"node AS {endpoint}"), endpoint, "left_semi"
        )

    schema_sizes = (
        raw.base_tables().groupBy(SCHEMA_KEY).agg(F.sum("data_length").alias("bytes"))
    )
    members = materialize(
        schemas.join(schema_sizes, SCHEMA_KEY, "left")
        .join(graph.find_connected_components(edges), "node", "left")
        .selectExpr(
            *SCHEMA_KEY,
            "coalesce(leader.schema_name, schema_name) AS lead_schema",
            "bytes",
        )
    )
    group_key = ["server_name", "lead_schema"]
    totals = members.groupBy(group_key).agg(
        F.count("*").alias("group_size"),
        F.expr("coalesce(sum(bytes), 0) AS group_bytes"),
    )
    copy_hours = (
        ceil_div(F.col("group_bytes"), DATA_BYTES_PER_HOUR)
        .cast("int")
        .alias("copy_hours")
    )
    members_with_totals = members.join(materialize(totals), group_key)
    return members_with_totals.select(
        *SCHEMA_KEY, "lead_schema", "group_size", "group_bytes", copy_hours
    )


def compute_view_build_order(raw: RawCatalog) -> DataFrame:
    """Return each view's number of referenced relations and its build level (null if it cannot be built).

    A view that has no definition or references a missing relation gets a self-loop, so it blocks
    downstream views in the same way as a real cycle.
    """
    schemas_sql, names_sql = (
        f"regexp_extract_all(body_text, r'{_RELATION_REFERENCE_PATTERN}', {group})"
        for group in (1, 2)
    )
    reference_sql = _node_struct_sql("replace(s, '``', '`')", "replace(n, '``', '`')")
    views = raw.user("code").where("object_type = 'VIEW'")
    views = materialize(
        views.selectExpr(
            f"{_node_struct_sql('schema_name', 'object_name')} AS node",
            "coalesce(body_text, '') <> '' AS has_text",
            f"coalesce(array_distinct(zip_with({schemas_sql}, {names_sql}, (s, n) -> {reference_sql})), array()) AS reads",
        )
    )
    relations = views.selectExpr("node AS target", "true AS is_view").unionByName(
        _table_nodes(raw, "target").withColumn("is_view", F.lit(False))
    )
    edges = (
        views.selectExpr("node", "explode(IF(has_text, reads, array(node))) AS target")
        .join(relations, "target", "left")
        .where("is_view IS NOT FALSE")
        .selectExpr(
            "node.server_name AS piece",
            "node AS src",
            "IF(is_view, target, node) AS dst",
        )
    )
    return views.join(graph.levels(edges), "node", "left").selectExpr(
        "node.server_name",
        "node.schema_name",
        "node.name AS view_name",
        "size(reads) AS n_references",
        "IF(reaches_cycle, NULL, coalesce(level, 0) + 1) AS build_level",
    )
