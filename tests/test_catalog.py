"""Test catalog normalization on small hand-built server catalogs."""

import pytest
from pyspark.sql import functions as F

from tableferry.catalog import (
    code,
    constraints,
    effort,
    indexes,
    objects,
    partitions,
    privileges,
)
from tableferry.catalog.build import build_catalog, normalize_catalog
from tableferry.sources.extract import read_catalog
from tests.helpers import to_multiset, catalog, key_columns, values


def test_system_schemas_are_matched_exactly(spark):
    raw = catalog(
        spark,
        schemas=[{"schema_name": name} for name in ("sys", "SYS", "mysql", "app")],
    )
    assert sorted(values(objects.catalog_schemas(raw), "schema_name")) == ["SYS", "app"]


def test_unsigned_modifier_is_preserved_only_when_corrected(spark):
    columns = [
        {
            "column_name": "n",
            "data_type": "int",
            "column_type": "int unsigned",
            "numeric_precision": 10,
        },
        {
            "column_name": "at",
            "data_type": "timestamp",
            "datetime_precision": 0,
            "column_default": "",
        },
    ]
    raw = catalog(spark, columns=columns)
    output_columns = ["type_name", "precision", "default_value"]
    assert to_multiset(
        objects.catalog_columns(raw).select(output_columns)
    ) == to_multiset([("int", 10, None), ("timestamp", 0, "")])
    assert values(objects.catalog_columns(raw, corrected=True), "type_name") == [
        "int unsigned",
        "timestamp",
    ]


def test_segments_sum_index_sizes_by_name(spark):
    page_stat = objects.PAGE_COUNT_STATISTIC
    tables = [
        {
            "table_name": "a",
            "data_length": 5,
            "index_stats": [("ix", 1, page_stat), ("ix", 1, page_stat), ("ix", 9, "x")],
        },
        {
            "table_name": "b",
            "index_stats": [
                ("ix", 1, page_stat),
                ("PRIMARY", 7, page_stat),
                ("void", None, page_stat),
                None,
            ],
        },
        {
            "table_name": "c",
            "engine_name": "MyISAM",
            "data_length": 1,
            "index_length": 2,
        },
    ]
    segments_df = objects.catalog_segments(catalog(spark, tables=tables)).drop(
        "server_name", "schema_name"
    )
    assert to_multiset(segments_df) == to_multiset(
        [
            ("a", "TABLE", 5),
            ("b", "TABLE", None),
            ("c", "TABLE", 1),
            ("c", "INDEX", 2),
            ("ix", "INDEX", 49152),
            ("void", "INDEX", None),
        ]
    )


@pytest.mark.parametrize(
    ("name", "column_type", "corrected", "condition"),
    [
        ("grade", "enum('a','b,c')", False, "(grade IN ('a','b,c'))"),
        ("order", "enum('a')", False, """("order" IN ('a'))"""),
        ('Size "xl"', "enum('a')", False, '''("Size ""xl""" IN ('a'))'''),
        ("line\n", "enum('a')", False, """("line\n" IN ('a'))"""),
        ("select", "enum('a')", True, """("select" IN ('a'))"""),
        (
            "tags",
            "set('a','$1')",
            False,
            "(string_to_array(tags, ',') <@ ARRAY['a','$1'])",
        ),
        (
            "tags",
            "set('a (b)')",
            False,
            "(string_to_array(tags, ',') <@ ARRAY[set('a (b)')])",
        ),
        (
            "tags",
            "set('a (b)')",
            True,
            "(string_to_array(tags, ',') <@ ARRAY['a (b)'])",
        ),
    ],
)
def test_enum_and_set_types_become_check_constraints(
    spark, name, column_type, corrected, condition
):
    data_type = column_type.partition("(")[0]
    raw = catalog(
        spark,
        tables=[{}],
        columns=[
            {"column_name": name, "data_type": data_type, "column_type": column_type}
        ],
    )
    (check,) = constraints.catalog_checks(raw, corrected).collect()
    assert (check.constraint_name, check.condition) == (
        f"t_{name}_{data_type}_chk",
        condition,
    )


def test_declared_checks_are_matched_by_name_unless_corrected(spark):
    base_check = {"constraint_name": "c", "constraint_type": "CHECK"}
    rows = [
        {**base_check, "table_name": "a", "check_clause": "x"},
        {**base_check, "table_name": "b", "check_clause": "y", "is_enforced": "NO"},
        {**base_check, "table_name": "other_server", "server_name": "db2"},
    ]
    raw = catalog(spark, constraints=rows)
    output_columns = ["table_name", "condition"]
    assert to_multiset(
        constraints.catalog_checks(raw).select(output_columns)
    ) == to_multiset((t, c) for t in "ab" for c in "xy")
    assert to_multiset(
        constraints.catalog_checks(raw, corrected=True).select(output_columns)
    ) == to_multiset([("a", "x")])


def test_truncates_key_names_but_not_sequence_names(spark):
    table = "é" * 62
    primary_key = {
        "constraint_name": "PRIMARY",
        "constraint_type": "PRIMARY KEY",
        "key_columns": key_columns("a", "b"),
    }
    raw = catalog(
        spark,
        tables=[{"table_name": table, "auto_increment_value": 200}],
        constraints=[
            {**primary_key, "table_name": table},
            {"constraint_name": "u", "constraint_type": "UNIQUE"},
        ],
    )
    keys_df = constraints.catalog_keys(raw).select(
        "constraint_name", "column_name", "position", "is_primary"
    )
    assert to_multiset(keys_df) == to_multiset(
        [(f"{table}_p", "a", 1, True), (f"{table}_p", "b", 2, True)]
    )
    assert to_multiset(
        objects.catalog_sequences(raw).select("sequence_name", "last_value")
    ) == to_multiset([(f"{table}_seq", 200)])


@pytest.mark.parametrize(
    ("expression", "collation", "corrected", "expected"),
    [
        (None, None, False, (False, False, "c")),
        ("`a`", "D", False, (True, False, "`a`")),
        ("`a`", "A", False, (False, True, "`a`")),
        ("`a`", None, False, (False, None, "`a`")),
        ("`a` + `b`", "D", False, (True, True, "'a' + 'b'")),
        ("`a` + `b`", None, False, (False, True, "`a` + `b`")),
        ("`a` + " * 20 + "1", "D", True, (True, True, "`a` + " * 20 + "1")),
    ],
)
def test_index_column_sort_order_and_expressions(
    spark, expression, collation, corrected, expected
):
    index_column = {
        "column_name": "c",
        "index_expression": expression,
        "index_collation": collation,
    }
    rows = [
        {**index_column, "index_name": "ix"},
        {"index_name": "PRIMARY"},
        {"index_name": "off", "is_visible": "NO"},
    ]
    index_columns_df = indexes.catalog_index_columns(
        catalog(spark, statistics=rows), corrected
    )
    assert to_multiset(
        index_columns_df.select("index_name", "descend", "is_expression", "column_name")
    ) == to_multiset([("t_ix", *expected)])


def test_partition_values(spark):
    def make_partition(method, name, position, description):
        return {
            "table_name": method,
            "partition_method": method,
            "partition_name": name,
            "partition_position": position,
            "partition_description": description,
            "partition_expression": "`a` + `b`",
        }

    raw = catalog(
        spark,
        partitions=[
            make_partition("RANGE", "top", 10, "MAXVALUE"),
            make_partition("RANGE", "low", 1, "6"),
            make_partition("RANGE", "blank", 9, None),
            make_partition("LIST", "some", 1, "3, 5,NULL"),
            make_partition("LIST", "none", 2, ""),
            make_partition("LIST", "rest", 3, None),
            make_partition("HASH", "h", 4, None),
            make_partition("KEY", "k", 1, None),
        ],
    )
    partitions_df = partitions.catalog_partitions(raw)
    assert {
        row.partition_name: (row.is_default, row["values"])
        for row in partitions_df.collect()
    } == {
        "low": (False, ["MINVALUE", "6"]),
        "blank": (False, ["6", None]),
        "top": (False, [None, "MAXVALUE"]),
        "some": (False, ["3", " 5", "NULL"]),
        "none": (False, []),
        "rest": (True, None),
        "h": (False, ["3"]),
    }
    assert set(values(partitions_df, "key")) == {"a` + `b"}
    assert set(values(partitions.catalog_partitions(raw, corrected=True), "key")) == {
        "`a` + `b`"
    }


def test_generates_routine_ddl(spark):
    base_function = {
        "object_type": "FUNCTION",
        "return_type": "int",
        "body_text": "BEGIN END",
    }
    raw = catalog(
        spark,
        code=[
            {
                **base_function,
                "object_name": "twin",
                "params": [(2, "IN", "b", "text"), (0, None, None, "int")],
            },
            {
                "object_type": "PROCEDURE",
                "object_name": "twin",
                "params": [(1, None, "a", "int")],
            },
            {**base_function, "object_name": "bare"},
        ],
    )
    assert sorted(values(code.catalog_functions(raw), "source")) == [
        "CREATE FUNCTION twin ( a int, IN b text ) RETURNS int BEGIN END",
        "CREATE PROCEDURE twin ( a int, IN b text )",
    ]
    assert sorted(values(code.catalog_functions(raw, corrected=True), "source")) == [
        "CREATE FUNCTION bare (  ) RETURNS int BEGIN END",
        "CREATE FUNCTION twin ( IN b text ) RETURNS int BEGIN END",
        "CREATE PROCEDURE twin ( a int )",
    ]


def test_excludes_grantees_containing_root_unless_corrected_to_exact_match(spark):
    # These are fake test accounts.
    grantees = ["'root'@'%'", "'gROOT'@'%'", "'ann'@'%'", "'ann'@'%'"]
    raw = catalog(spark, grants=[{"grantee": grantee} for grantee in grantees])
    assert values(privileges.catalog_table_privs(raw), "grantee") == grantees[2:]
    assert (
        values(privileges.catalog_table_privs(raw, corrected=True), "grantee")
        == grantees[1:]
    )
    assert privileges.catalog_column_privs(raw).isEmpty()


def test_migration_hours_round_up(spark):
    tables = [
        {"schema_name": f"s{n}", "table_name": f"t{i}"}
        for n in (10, 11)
        for i in range(n)
    ]
    tables[-1]["data_length"] = effort.DATA_BYTES_PER_HOUR * 10**6 + 1
    code_objects = [
        ("s10", "VIEW", "é" * 256),
        ("s11", "VIEW", "é" * 256 + "x"),
        ("s11", "TRIGGER", None),
    ]
    rows = [
        {"schema_name": schema, "object_type": object_type, "body_text": body}
        for schema, object_type, body in code_objects
    ]
    estimate_df = effort.migration_cost_estimate(
        catalog(spark, tables=tables, code=rows)
    )
    assert {
        (row.schema_name, row.task_type): row.migration_hours
        for row in estimate_df.collect()
    } == {
        ("s10", "tables"): 1,
        ("s11", "tables"): 2,
        ("s10", "data_migration"): None,
        ("s11", "data_migration"): 10**6 + 1,
        ("s10", "views"): 1,
        ("s11", "views"): 2,
        ("s11", "triggers"): 0,
    }


def test_empty_fleet_rollup_returns_only_grand_total(spark):
    rollup_df = effort.fleet_effort_rollup(
        effort.migration_cost_estimate(catalog(spark))
    )
    assert to_multiset(rollup_df) == to_multiset([(None, None, 0, 0, None)])


def test_rebuild_overwrites_catalog_and_keeps_empty_relations(spark, store):
    build_catalog(catalog(spark, schemas=[{"schema_name": "old"}]), store)
    rebuilt_catalog = build_catalog(
        catalog(spark, schemas=[{"schema_name": "new"}]), store
    )
    assert len(rebuilt_catalog) == 18
    assert to_multiset(rebuilt_catalog.row_counts("schema_name")) == to_multiset(
        [("new", "schemas", 1)]
    )
    assert rebuilt_catalog["triggers"].columns[-1] == "trigger_body"


def test_server_filter_gives_same_rows_before_and_after_normalization(
    spark, small_extract
):
    raw = read_catalog(spark, small_extract)
    server_filter = F.col("server_name") == "db-home"
    filtered_before = normalize_catalog(raw.where(server_filter))
    filtered_after = normalize_catalog(raw).where(server_filter)
    for name in (
        "checks",
        "functions",
        "partitions",
        "segments",
        "migration_cost_estimate",
    ):
        assert to_multiset(filtered_before[name]) == to_multiset(filtered_after[name])
