"""Tests for views, routines and triggers on migrated tables."""

import json
import random
from decimal import Decimal

import duckdb
import pyarrow as pa
import pytest

from tableferry.execution import create_local_dataframe
from tableferry.migration import jobs
from tableferry.migration.objects import migrate_routines_and_triggers
from tableferry.operators.changes import NotPortableError
from tableferry.operators.replay import RESULT, call_function
from tableferry.operators.triggers import TriggeredTables
from tableferry.operators.views import view_build
from tableferry.plans.plan import plan_scope
from tableferry.sources.store import ROWS, Store
from tests.helpers import to_multiset, catalog, duck, settings, values


@pytest.fixture
def tables(spark):
    return {
        "sales list": create_local_dataframe(
            spark,
            [(1, "A", 5), (2, "b", 0), (3, None, 7)],
            "id int, code string, n int",
        )
    }


def test_view_build_resolves_dependencies_and_isolates_failures(spark, tables):
    valid_views = {
        "Top view": "select `v`.`Id` AS `Id`, '{x} `app`.`gone`' AS `a note` from `app`.`lower.view` `v`;",
        "lower.view": "select `app`.`sales list`.`id` AS `Id` from `app`.`sales list` where (`n` > 0) -- positive",
        "divides by zero": "select 35 / `n` AS `share` from `app`.`sales list` where 1 / `n` > 0 or `id` = 2",
    }
    invalid_views = {
        "hidden": None,
        "invalid": "select from",
        "command": "drop view `lower.view`",
        "dangling": "select 1 from (`app`.`gone`)",
        "above_dangling": "select 1 from `app`.`dangling`",
        "other_schema": "select 1 from `APP`.`sales list`",
        "ping": "select 1 from `app`.`ping`",
    }
    views = view_build(spark, valid_views | invalid_views, "app", tables)
    assert {name for name, view in views.items() if view.error} == set(invalid_views)
    assert (views["Top view"].n_rows, views["Top view"].rows.columns) == (
        2,
        ["Id", "a note"],
    )
    assert to_multiset(spark.table("`Top view`")) == to_multiset(
        [(1, "{x} `app`.`gone`"), (3, "{x} `app`.`gone`")]
    )
    assert to_multiset(spark.table("`divides by zero`")) == to_multiset(
        [(7,), (None,), (5,)]
    )


def test_view_names_do_not_collide_across_schemas(spark):
    for schema in ("east", "west"):
        view_build(spark, {"v": f"select '{schema}' AS `side`"}, schema, {})
    assert [
        values(spark.table(f"`{schema}.v`"), "side") for schema in ("east", "west")
    ] == [["east"], ["west"]]


def test_shop_views_match_duckdb(spark, extract):
    connection = duck(extract).cursor()
    query = "SELECT object_name, body_text FROM src_code WHERE schema_name = 'shop' AND object_type = 'VIEW'"
    definitions = dict(connection.execute(query).fetchall())
    expected = {
        name: ("disabled" if name == "v_store_crews" else "failed", None, None)
        for name in definitions
    }
    for name in ("v_store_takings", "v_best_stores", "v_films_out", "v_reports_to"):
        connection.execute(
            f"CREATE TEMP VIEW {name} AS "
            + definitions[name].replace("`shop`.", "").replace("`", '"')
        )
        view = connection.table(name)
        expected[name] = ("built", len(view), view.columns)
    assert {
        row[0]: row[1:] for row in jobs.migrate_views(spark, extract).collect()
    } == expected

    def parse_non_null_fields(name, row_json):
        return name, [
            (column, value)
            for column, value in json.loads(row_json).items()
            if value is not None
        ]

    built_views = [name for name, (status, *_) in expected.items() if status == "built"]
    query = " UNION ALL ".join(
        f"SELECT '{name}', to_json({name}) FROM {name}" for name in built_views
    )
    actual_rows = jobs.view_build(spark, extract).collect()
    expected_rows = connection.execute(query).fetchall()
    assert to_multiset(
        parse_non_null_fields(*row) for row in actual_rows
    ) == to_multiset(parse_non_null_fields(*row) for row in expected_rows)


def port_code(spark, tables, **code):
    (ported,), failures = migrate_routines_and_triggers(
        spark,
        plan_scope(catalog(spark, code=[{"object_name": "ported code", **code}])),
        tables,
    )
    assert len(failures) == bool(ported.error)
    return ported


TRIGGER = {
    "object_type": "TRIGGER",
    "event_table": "sales list",
    "action_timing": "BEFORE",
    "event_manipulation": "INSERT",
}


def stored(spark, base_dir, tables):
    stores = {
        name: Store(spark, f"{base_dir}/{index}") for index, name in enumerate(tables)
    }
    for name, store in stores.items():
        if ROWS not in store.files:
            store.save({ROWS: tables[name]})
    return stores


def trigger(spark, tables, table_name, timing, event, body):
    trigger_spec = {
        "event_table": table_name,
        "action_timing": timing,
        "event_manipulation": event,
    }
    ported = port_code(spark, tables, **TRIGGER | trigger_spec, body_text=body)
    assert not ported.error
    return ported


def test_before_triggers_modify_only_rows_matching_their_event(spark, tables, tmp_path):
    insert_body = "/* tidy */ BEGIN SET NEW.code = CONCAT(LOWER(NEW.code), ';'), NEW.`n` = LENGTH(NEW.code); END "
    triggers = [
        trigger(spark, tables, "sales list", "BEFORE", "INSERT", insert_body),
        trigger(
            spark,
            tables,
            "sales list",
            "BEFORE",
            "UPDATE",
            "set new.CODE = coalesce(new.code, old.code)",
        ),
    ]
    target = TriggeredTables(stored(spark, tmp_path, tables), triggers)
    batch_df = create_local_dataframe(
        spark,
        [(1, None, 6), (3, "OLDER", 0), (4, "XY", 0)],
        tables["sales list"].schema,
    )
    target.upsert("sales list", batch_df, "id", ["n"], 1)
    actual_df = target.stores["sales list"].read().select(batch_df.columns)
    assert to_multiset(actual_df) == to_multiset(
        [(1, "A", 6), (2, "b", 0), (3, None, 7), (4, "xy;", 3)]
    )


@pytest.fixture
def ledger(spark, tables):
    """Return tables, cascading triggers and a batch: each sale updates a total, and each such update is logged."""
    tables = tables | {
        "totals": create_local_dataframe(
            spark, [("x", 1), ("x", 1), ("y", 2)], "code string, total int"
        ).repartition(3),
        "notes": create_local_dataframe(
            spark, [("y", 0, "old")], "code string, gain int, remark string"
        ),
    }
    trigger_bodies = {
        (
            "sales list",
            "AFTER",
            "INSERT",
        ): "UPDATE `app`.totals SET total = total + NEW.n WHERE code = NEW.code",
        (
            "sales list",
            "AFTER",
            "UPDATE",
        ): "DELETE FROM app.notes WHERE code = NEW.code",
        (
            "totals",
            "AFTER",
            "UPDATE",
        ): "INSERT INTO notes (gain, code) VALUES (NEW.total - OLD.total, NEW.code)",
        ("notes", "BEFORE", "INSERT"): "SET NEW.code = UPPER(NEW.code)",
    }
    batch_df = create_local_dataframe(
        spark, [(2, "y", 1), (4, "x", 10), (5, "x", 20)], tables["sales list"].schema
    )
    return (
        tables,
        [trigger(spark, tables, *spec, body) for spec, body in trigger_bodies.items()],
        batch_df,
    )


def test_after_triggers_apply_exactly_once_on_retry(
    spark, ledger, tmp_path, monkeypatch
):
    tables, triggers, batch_df = ledger
    stores = stored(spark, tmp_path, tables)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(stores["notes"], "update", lambda _: 1 / 0)
        TriggeredTables(stores, triggers).upsert("sales list", batch_df, "id", ["n"], 1)

    stores = stored(spark, tmp_path, tables)
    TriggeredTables(stores, triggers).upsert("sales list", batch_df, "id", ["n"], 1)
    assert to_multiset(stores["totals"].read()) == to_multiset(
        [("x", 31), ("x", 31), ("y", 2)]
    )
    assert to_multiset(stores["notes"].read()) == to_multiset([("X", 30, None)] * 2)


def test_cyclic_or_key_modifying_triggers_raise_without_committing(
    spark, ledger, tmp_path
):
    tables, triggers, batch_df = ledger
    cyclic_trigger = trigger(
        spark,
        tables,
        "notes",
        "AFTER",
        "INSERT",
        "DELETE FROM totals WHERE total = NEW.gain",
    )
    key_modifying_trigger = trigger(
        spark, tables, "sales list", "BEFORE", "INSERT", "SET NEW.id = -NEW.id"
    )
    stores = stored(spark, tmp_path, tables)
    for invalid_trigger in (cyclic_trigger, key_modifying_trigger):
        with pytest.raises(NotPortableError):
            TriggeredTables(stores, [*triggers, invalid_trigger]).upsert(
                "sales list", batch_df, "id", ["n"], 1
            )
    assert {store.version for store in stores.values()} == {1}


def test_procedure_applies_dml_and_rewrites_only_affected_files(
    spark, tables, tmp_path
):
    body = """BEGIN
        DELETE FROM `sales list` WHERE code = 'b';  -- it's obsolete
        UPDATE `sales list` SET n = 0, code = CONCAT('where', n) WHERE n > p_limit;
        INSERT INTO `sales list` (id, n) SELECT -id, GREATEST(n, p_limit) FROM `sales list` WHERE n = 0;
        INSERT INTO `sales list` (id) VALUES (p_limit);
    END"""
    procedure = port_code(
        spark,
        tables,
        object_type="PROCEDURE",
        body_text=body,
        params=[(1, "IN", "p_limit", "int")],
    )
    with settings(spark, {"spark.sql.files.maxRecordsPerFile": "1"}):
        (store,) = stored(spark, tmp_path, tables).values()
    original_files = set(store.read().inputFiles())
    assert TriggeredTables({"sales list": store}, []).call(procedure, 6) == 4
    assert to_multiset(store.read()) == to_multiset(
        [(1, "A", 5), (3, "where0", 0), (-3, None, 6), (6, None, None)]
    )
    assert len(original_files & set(store.read().inputFiles())) == 1


@pytest.mark.parametrize(
    "query",
    [
        "SUM(n) FROM sales WHERE shop = p_shop AND day < p_day",
        "COALESCE(MAX(n), -1) FROM sales WHERE day >= p_day AND n > 2 AND shop = p_shop",
        "COUNT(*) FROM sales WHERE `day` <= p_day",
        "AVG(12 / n) FROM sales WHERE shop = p_shop AND day > p_day",
    ],
)
def test_cumulative_aggregate_function_calls_match_duckdb(spark, query):
    rng = random.Random(5)
    sales, calls = (
        pa.table(
            {
                name: pa.array(rng.choices(choices, k=300), pa.int32())
                for name, choices in columns.items()
            }
        )
        for columns in (
            {
                "shop": [1, 1, 1, 2, 3, None],
                "day": [*range(60), None],
                "n": [*range(9), None],
            },
            {"p_shop": [1, 1, 2, 4, None], "p_day": [*range(-1, 62), None]},
        )
    )
    signature = [(1, "IN", "p_shop", "int"), (2, "IN", "p_day", "int")]
    tables = {"sales": spark.createDataFrame(sales)}
    ported = port_code(
        spark,
        tables,
        object_type="FUNCTION",
        body_text=f"RETURN (SELECT {query})",
        params=signature,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        actual_df = call_function(ported, spark.createDataFrame(calls))
    expected = duckdb.sql(
        f"SELECT *, (SELECT {query.replace('/ n', '/ nullif(n, 0)')}) FROM calls"
    )
    assert actual_df.columns[-1] == RESULT and to_multiset(actual_df) == to_multiset(
        expected.fetchall()
    )


def test_ported_function_is_callable_from_sql(spark, tables):
    body = "BEGIN RETURN (SELECT SUM(n) / 2 FROM `sales list` WHERE id = p_id); END"
    signature = {
        "return_type": "decimal(5,1)",
        "params": [(0, None, None, "decimal(5,1)"), (1, "IN", "p_id", "int")],
    }
    assert not port_code(
        spark,
        tables,
        object_type="FUNCTION",
        object_name="half",
        body_text=body,
        **signature,
    ).error
    actual_df = (
        spark.range(3, 5).selectExpr("id", "half(int(id)) AS result").orderBy("id")
    )
    assert values(actual_df, "result") == [Decimal("3.5"), None]


@pytest.mark.parametrize(
    "code",
    [
        {**TRIGGER, "body_text": "SET NEW.n = OLD.n"},
        {**TRIGGER, "body_text": "SET NEW.gone = 1"},
        {**TRIGGER, "body_text": "SET NEW.n = 1", "action_timing": "AFTER"},
        {
            **TRIGGER,
            "body_text": "DELETE FROM `sales list` WHERE n < NEW.n",
            "action_timing": "AFTER",
        },
        {
            **TRIGGER,
            "body_text": "UPDATE `sales list` SET n = n * 2 WHERE id = NEW.n",
            "action_timing": "AFTER",
        },
        {
            "object_type": "PROCEDURE",
            "body_text": "INSERT INTO `sales list` (id) VALUES (1), (2)",
        },
        {"object_type": "PROCEDURE", "body_text": None},
        {"object_type": "PROCEDURE", "body_text": "DELETE FROM gone"},
        {
            "object_type": "PROCEDURE",
            "body_text": "UPDATE `sales list` SET n = 0 LIMIT 1",
        },
        {
            "object_type": "PROCEDURE",
            "body_text": "DELETE FROM `sales list` WHERE n > 0 LIMIT 1",
        },
        {
            "object_type": "PROCEDURE",
            "body_text": "BEGIN IF 1 > 2 THEN DELETE FROM `sales list`; END IF; END",
        },
        {
            "object_type": "FUNCTION",
            "body_text": "BEGIN DECLARE x INT; RETURN x; END",
            "return_type": "int",
        },
    ],
)
def test_unsupported_code_requires_manual_porting(spark, tables, code):
    assert port_code(spark, tables, **code).error


def test_shop_routines_and_triggers_match_duckdb(spark, extract):
    def fetch_count(sql):
        return duck(extract).execute(sql).fetchone()[0]

    actual_df = jobs.migrate_routines_and_triggers(spark, extract).select(
        "object_name", "status", "n_affected"
    )
    assert to_multiset(actual_df) == to_multiset(
        [
            (
                "till_total",
                "ported",
                fetch_count(
                    "SELECT count(DISTINCT till_no) FROM payments WHERE amount IS NOT NULL"
                ),
            ),
            (
                "films_tidy",
                "ported",
                fetch_count(
                    "SELECT count(*) FROM films WHERE lang_code <> lower(lang_code)"
                ),
            ),
            ("drop_coupons", "manual", None),
        ]
    )
