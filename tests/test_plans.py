"""Tests for type translation, column defaults, plan edits and identity columns."""

from pyspark.sql import functions as F

from tableferry.execution import create_local_dataframe
from tableferry.functions.literals import unquote
from tableferry.functions.partition_keys import target_key
from tableferry.plans import translation
from tableferry.plans.identities import identity_plan
from tableferry.plans.plan import plan_scope
from tests.helpers import to_multiset, catalog, key_columns, values


def test_type_translation(spark):
    cases = {
        ("smallint unsigned", None, 5, 0): ("integer", "int"),
        ("bigint unsigned", None, 20, 0): ("numeric", "decimal(20,0)"),
        ("dec", None, 8, 3): ("decimal(8,3)", "decimal(8,3)"),
        ("decimal", None, 65, 30): ("decimal(65,30)", "string"),
        ("decimal", None, 7, None): ("decimal(7,)", "string"),
        ("fixed", None, 12, 4): ("numeric", "decimal(12,4)"),
        ("varchar", None, None, None): ("varchar()", "string"),
        ("char", 3, None, None): ("char(3)", "string"),
        ("INT", None, 10, 0): ("text", "string"),
        (None, None, None, None): ("text", "string"),
        ("point", None, None, None): ("text", "string"),
        ("multipolygon", None, None, None): ("gis.geometry", "binary"),
    }
    fields = (
        "data_type",
        "character_maximum_length",
        "numeric_precision",
        "numeric_scale",
    )
    raw_catalog = catalog(
        spark, columns=[dict(zip(fields, case, strict=True)) for case in cases]
    )
    actual_df = translation.type_map(raw_catalog, geometry_type="gis.geometry").select(
        "target_type", "spark_type"
    )
    assert [tuple(row) for row in actual_df.collect()] == list(cases.values())


def test_default_value_quoting_round_trips(spark):
    cases = {
        "-12": "-12",
        "CURRENT_TIMESTAMP": "CURRENT_TIMESTAMP",
        "CURRENT_TIMESTAMP(6)": "'CURRENT_TIMESTAMP(6)'",
        "4.99": "'4.99'",
        "7\n": "'7\n'",
        "٣": "'٣'",
        "": "''",
        "NULL": "'NULL'",
        "it's": "'it''s'",
        "C:\\'x": "E'C:\\\\''x'",
    }
    raw_catalog = catalog(
        spark, columns=[{"column_default": default} for default in [*cases, None]]
    )
    assert values(translation.default_normalize(raw_catalog), "default_value") == [
        *cases.values(),
        None,
    ]
    assert (
        values(
            translation.default_normalize(raw_catalog, corrected=True), "default_value"
        )[2]
        == "CURRENT_TIMESTAMP(6)"
    )
    assert [unquote(literal) for literal in cases.values()] == list(cases)


def test_only_standalone_date_function_calls_are_translated(spark):
    passthrough_exprs = [
        "YEAR(sold)",
        "year(`a`) + 1",
        "month(`a`)",
        "year(`a`)\n",
        None,
    ]
    cases = {
        "UNIX_TIMESTAMP(`Sold At`)": "EXTRACT(epoch FROM Sold At)",
        "year(`a`)": "EXTRACT(year FROM a)",
        "to_days(`a`)": "EXTRACT(day FROM a)",
        **{key: key for key in passthrough_exprs},
    }
    keys_df = create_local_dataframe(spark, [(key,) for key in cases], "key string")
    assert values(keys_df, target_key(F.col("key"))) == list(cases.values())


def test_edits_do_not_mutate_original_plan(spark):
    raw_catalog = catalog(
        spark,
        tables=[
            {"table_name": "a_log", "auto_increment_value": 1},
            {"table_name": "a_LOG"},
            {"schema_name": "x"},
        ],
        code=[
            {"object_type": "TRIGGER", "object_name": "on_log", "event_table": "a_log"},
            {"object_type": "TRIGGER", "object_name": "loose"},
            {"object_type": "PROCEDURE", "object_name": "no_parameters"},
        ],
    )
    plan = plan_scope(raw_catalog, ["app"])
    edited_plan = plan.switch_off_tables(F.col("table_name").endswith("_log"))
    assert dict(edited_plan.objects().select("object_name", "migrate").collect()) == {
        "a_log": False,
        "a_log_seq": False,
        "on_log": False,
        "a_LOG": True,
        "loose": True,
        "no_parameters": True,
    }
    assert set(values(plan.objects(), "migrate")) == {True}


def test_widening_changes_only_unsigned_integers(spark):
    types = [
        ("smallint", "smallint unsigned"),
        ("int", "int"),
        ("float", "float unsigned"),
        ("geometry", "geometry"),
    ]
    columns = [
        {"column_name": data_type, "data_type": data_type, "column_type": column_type}
        for data_type, column_type in types
    ]
    plan = plan_scope(
        catalog(spark, tables=[{}], columns=columns), geometry_type="gis.geometry"
    )
    widened_twice_df = plan.widen_unsigned().widen_unsigned()["columns"]
    assert dict(widened_twice_df.select("column_name", "target_type").collect()) == {
        "smallint": "integer",
        "int": "integer",
        "float": "double precision",
        "geometry": "gis.geometry",
    }


def test_identity_statuses(spark):
    counters = {"fits": 32766, "full": 32767, "huge": 2**63 - 1, "negative": -5}
    primary_key = {
        "constraint_name": "PRIMARY",
        "constraint_type": "PRIMARY KEY",
        "key_columns": key_columns("id", "code"),
    }
    column_rows = [
        {"column_name": "id", "data_type": "tinyint", "extra": "auto_increment"},
        {"column_name": "code", "data_type": "char"},
        {"column_name": "outside_the_key", "data_type": "int"},
    ]
    plan = plan_scope(
        catalog(
            spark,
            tables=[
                {"table_name": name, "auto_increment_value": counter}
                for name, counter in counters.items()
            ],
            columns=[
                {**column, "table_name": name}
                for name in counters
                for column in column_rows
            ],
            constraints=[{**primary_key, "table_name": name} for name in counters],
        )
    )
    assert (
        values(identity_plan(plan).where("column_name <> 'id'"), "status")
        == ["wrong_type"] * 4
    )
    assert to_multiset(
        identity_plan(plan, corrected=True).select(
            "table_name", "start_value", "status"
        )
    ) == to_multiset(
        [
            ("fits", 32767, "attached"),
            ("full", 32768, "out_of_range"),
            ("huge", None, "out_of_range"),
            ("negative", -4, "out_of_range"),
        ]
    )
