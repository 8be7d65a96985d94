"""End-to-end migration tests covering reruns, failures, retries, restarts and the migration log."""

from datetime import datetime
from itertools import islice
from pathlib import Path

import pytest

from tableferry.cli import main
from tableferry.execution import SPARK_ERRORS, materialize, create_local_dataframe
from tableferry.migration import jobs, resume
from tableferry.migration.indexes import migrate_indexes
from tableferry.migration.schema import SchemaMigration, migrate_schema
from tableferry.migration.staging import IDENTITIES, Staging, migrate_prepare
from tableferry.operators.ordering import ROW_NO, IndexPart, add_row_positions
from tableferry.plans.plan import plan_scope
from tableferry.sources.extract import DATA_SCHEMAS
from tableferry.sources.quarantine import read_quarantine
from tableferry.sources.store import Store
from tableferry.statements import load_statement
from tests.helpers import to_multiset, catalog, duck, key_columns, unreadable, values

RUN_TIME = datetime(2030, 1, 1)
ITEMS = [
    ("1", "5", "x"),
    ("30", "4294967295", "x"),
    ("2", "7", "x"),
    ("9", "five", "x"),
    ("70", "1", "x"),
]


def migrate(spark, target_dir, corrected=False):
    def make_column(table, position, name, data_type, **attrs):
        return {
            "table_name": table,
            "ordinal_position": position,
            "column_name": name,
            "data_type": data_type,
            **attrs,
        }

    def make_primary_key(table):
        return {
            "table_name": table,
            "constraint_name": "PRIMARY",
            "constraint_type": "PRIMARY KEY",
        }

    range_partition = {
        "partition_method": "RANGE",
        "partition_expression": "`id`",
        "partition_description": "50",
    }
    key_subpartition = {
        "subpartition_name": "007sp0",
        "subpartition_method": "KEY",
        "subpartition_expression": "`id`",
    }
    raw_catalog = catalog(
        spark,
        schemas=[{}, {"schema_name": "not chosen"}],
        tables=[
            {"table_name": "Item list", "auto_increment_value": 1},
            {"table_name": "tags", "auto_increment_value": 1},
            *({"table_name": name} for name in ("absent", "unreadable", "only blobs")),
        ],
        columns=[
            make_column("Item list", 2, "stock", "int", column_type="int unsigned"),
            make_column("Item list", 1, "id", "int", extra="auto_increment"),
            make_column("Item list", 3, "photo", "blob", is_nullable="NO"),
            make_column(
                "Item list",
                4,
                "added",
                "datetime",
                column_default="CURRENT_TIMESTAMP",
                is_nullable="NO",
            ),
            make_column("tags", 1, "id", "varchar"),
            make_column("unreadable", 1, "id", "bigint"),
            make_column("only blobs", 1, "id", "blob"),
        ],
        constraints=[
            {**make_primary_key(table), "key_columns": key_columns("id")}
            for table in ("Item list", "tags")
        ],
        statistics=[
            {
                "table_name": "Item list",
                "index_name": "newest",
                "column_name": "id",
                "index_collation": "D",
            }
        ],
        partitions=[
            {
                "table_name": "Item list",
                "partition_name": "007",
                **range_partition,
                **key_subpartition,
            },
            {
                "table_name": "tags",
                "partition_name": "k",
                "partition_method": "KEY",
                "partition_expression": "`id`",
            },
        ],
    )
    sources = {
        "Item list": create_local_dataframe(
            spark, ITEMS, "id string, stock string, photo string"
        ),
        "tags": spark.range(2),
        "only blobs": spark.range(3),
        "unreadable": spark.range(5).selectExpr(
            "IF(id < 4, id, raise_error('lost connection')) AS id"
        ),
    }
    return migrate_schema(
        spark,
        raw_catalog,
        sources,
        "db1",
        "app",
        str(target_dir),
        RUN_TIME,
        corrected,
        exclude_binary=True,
    )


def test_migration_continues_after_failures_and_is_idempotent(spark, tmp_path):
    migrate(spark, tmp_path).staging.finish()
    migration = migrate(spark, tmp_path)
    assert to_multiset(migration.table_report()) == to_multiset(
        [
            ("Item list", "copied", 3, 5, 2, 3),
            ("tags", "copied", 1, 2, 2, 0),
            ("only blobs", "copied", 0, 3, 3, 0),
            ("absent", "failed", 0, 0, 0, 0),
            ("unreadable", "failed", 1, 0, 0, 0),
        ]
    )
    reopened = Staging.open(spark, migration.staging.folder.path)
    assert sorted(values(reopened.catalog["schemas"], "schema_name")) == [
        "app",
        "not chosen",
    ]
    assert values(reopened.plan[IDENTITIES], "table_name") == ["Item list"]
    assert values(reopened.plan["sequences"], "sequence_name") == ["tags_seq"]
    reopened.finish()
    assert list(tmp_path.glob("staging-*"))

    log_df = migration.staging.finish()
    assert not list(tmp_path.glob("staging-*"))
    assert log_df.where(
        "log_time IS NULL OR coalesce(error_message, '') = ''"
    ).isEmpty()
    assert to_multiset(
        log_df.select("operation", "object_name", "rule_name", "n_rows")
    ) == to_multiset(
        [
            ("copy table", "absent", None, None),
            ("copy table", "unreadable", None, None),
            ("convert rows", "Item list", None, 3),
            ("partition table", "Item list", None, None),
            ("partition table", "tags", None, None),
            ("check not_null", "Item list", "photo", None),
            ("add column identity", "tags", "id", None),
        ]
    )
    assert to_multiset(migration.store("Item list").read()) == to_multiset(
        [(1, 5, RUN_TIME, "007"), (2, 7, RUN_TIME, "007")]
    )
    metadata = migration.store("Item list").notes
    assert (metadata["identity_starts"], metadata["next_values"]) == (
        {"id": 2},
        {"id": 3},
    )


def test_retry_with_widened_types_matches_fresh_migration(spark, tmp_path):
    initial = migrate(spark, tmp_path / "retried")
    fresh = migrate(spark, tmp_path / "fresh", corrected=True)
    assert to_multiset(initial.cluster_tables()) == to_multiset(
        [("Item list", "newest", "clustered", 2)]
    )
    assert values(
        add_row_positions(initial.store("Item list").read())[0].orderBy(ROW_NO), "id"
    ) == [2, 1]

    migration = SchemaMigration(
        Staging.open(spark, initial.staging.folder.path), "db1", "app", initial.target
    )
    initial_files = set(migration.tables()["Item list"].inputFiles())
    migration.staging.save_plan(migration.staging.plan.widen_unsigned().only("columns"))
    for n_recovered in (1, 0):
        report_df = migration.retry_rejects().where("table_name = 'Item list'")
        assert to_multiset(report_df) == to_multiset([("Item list", n_recovered, 2, 3)])
    retried_df = migration.tables()["Item list"]
    expected_df = fresh.tables()["Item list"]
    assert (retried_df.dtypes, to_multiset(retried_df)) == (
        expected_df.dtypes,
        to_multiset(expected_df),
    )
    assert to_multiset(read_quarantine(migration.store("Item list"))) == to_multiset(
        read_quarantine(fresh.store("Item list"))
    )
    assert initial_files < set(retried_df.inputFiles())
    assert migration.store("Item list").notes["next_values"] == {"id": 31}


def test_identities_are_attached_per_schema_in_shared_plan(spark, tmp_path):
    primary_key = {
        "constraint_name": "PRIMARY",
        "constraint_type": "PRIMARY KEY",
        "key_columns": key_columns("id"),
    }
    id_types = {"a": "int", "b": "text", "c": "bigint"}
    raw_catalog = catalog(
        spark,
        tables=[{"schema_name": name, "auto_increment_value": 1} for name in id_types],
        columns=[
            {"schema_name": name, "column_name": "id", "data_type": id_types[name]}
            for name in id_types
        ],
        constraints=[{"schema_name": name, **primary_key} for name in id_types],
    )
    staging = migrate_prepare(spark, raw_catalog, list(id_types), str(tmp_path))
    failure_counts = [
        SchemaMigration(staging, "db1", name, f"{tmp_path}/{name}").attach_identities()
        for name in id_types
    ]
    assert failure_counts == [0, 1, 0] and values(
        staging.log.read(), "schema_name"
    ) == ["b"]
    assert sorted(values(staging.plan[IDENTITIES], "schema_name")) == ["a", "c"]
    assert values(staging.plan["sequences"], "schema_name") == ["b"]


def test_clusters_on_index_that_covers_most_indexes(spark):
    def make_index(name, *parts, **attrs):
        part_specs = (
            {"index_expression" if part and "(" in part else "column_name": part}
            for part in parts
        )
        return [
            {"index_name": name, "seq_in_index": position, **part, **attrs}
            for position, part in enumerate(part_specs)
        ]

    index_rows = [
        *make_index("PRIMARY", "id"),
        *reversed(make_index("long", "lower(`a b`)", "id")),
        *make_index("prefix", "lower(`a b`)"),
        *make_index("other direction", "lower(`a b`)", index_collation="D"),
        *make_index("hidden", "id", "a b", is_visible="NO"),
        *make_index("lost column", "photo"),
        *make_index("blank", None),
        *make_index("words", "a b", index_type="FULLTEXT"),
    ]
    plan = plan_scope(catalog(spark, statistics=index_rows))
    clustering_keys = {}
    tables = {"t": create_local_dataframe(spark, [], "id int, `a b` string")}
    report_df, failures = migrate_indexes(
        plan, tables, lambda table, parts: len(clustering_keys.setdefault(table, parts))
    )
    assert clustering_keys == {
        "t": [IndexPart("lower(`a b`)", is_expression=True), IndexPart("id")]
    }
    assert dict(report_df.select("index_name", "status").collect()) == {
        "long": "clustered",
        "prefix": "covered",
        **dict.fromkeys(["PRIMARY", "other direction"], "skipped"),
        **dict.fromkeys(["lost column", "blank", "words"], "failed"),
    }
    assert len(failures) == 3


def test_each_shop_table_is_clustered_on_one_index(spark, small_extract):
    report_df = jobs.migrate_indexes(spark, small_extract)
    clustered_indexes = {
        "films": "PRIMARY",
        "employees": "uq_post",
        "rentals": "PRIMARY",
        "payments": "PRIMARY",
    }
    expected = [
        (table, name, "clustered", len(duck(small_extract).table(table)))
        for table, name in clustered_indexes.items()
    ]
    expected += [
        ("employees", "PRIMARY", "covered", None),
        ("films", "sx_words", "failed", None),
    ]
    assert to_multiset(report_df.where("status <> 'skipped'")) == to_multiset(expected)
    visible_indexes_sql = """SELECT DISTINCT table_name, index_name FROM src_statistics
                 WHERE schema_name = 'shop' AND is_visible = 'YES' AND table_name <> 'coupons'"""
    assert to_multiset(report_df.select("table_name", "index_name")) == to_multiset(
        duck(small_extract).execute(visible_indexes_sql).fetchall()
    )


def expected_violations(connection):
    """Count violations per shop constraint (None if uncheckable), with one DuckDB query per kind or CHECK clause."""
    shop_filter = "WHERE server_name = 'db-home' AND schema_name = 'shop' AND table_name NOT LIKE 'v\\_%' ESCAPE '\\'"
    constraints = connection.execute(
        f"""SELECT table_name, 'not_null', column_name, NULL FROM src_columns {shop_filter} AND is_nullable = 'NO'
            UNION SELECT table_name, data_type, column_name, NULL FROM src_columns {shop_filter}
                AND data_type IN ('enum', 'set')
            UNION SELECT table_name, lower(constraint_type).replace('primary key', 'unique').replace(' ', '_'),
                         constraint_name, check_clause
                FROM src_constraints {shop_filter}"""
    ).fetchall()
    violation_counts = {
        rule[:3]: 0 if rule[0] in DATA_SCHEMAS else None for rule in constraints
    }
    for kind in ("not_null", "enum", "set", "unique", "foreign_key"):
        for table, name, *_, n_rows in connection.execute(
            load_statement(f"validate_{kind}")
        ).fetchall():
            violation_counts[table, kind, name] += n_rows
    for table, kind, name, clause in constraints:
        if clause and table in DATA_SCHEMAS:
            count_sql = f"SELECT count(*) FROM {table} WHERE NOT " + clause.replace(
                "`", '"'
            )
            (violation_counts[table, kind, name],) = connection.execute(
                count_sql
            ).fetchone()
    return violation_counts


def test_shop_constraints_match_duckdb(spark, extract):
    def get_status(n_violations):
        return (
            "unchecked"
            if n_violations is None
            else "broken" if n_violations else "passed"
        )

    not_extracted = {
        ("payments", "not_null", column): None
        for column in ("currency", "fee", "booked_at")
    }
    violation_counts = expected_violations(duck(extract)) | not_extracted
    expected = [
        (*rule, get_status(n_rows), n_rows) for rule, n_rows in violation_counts.items()
    ]
    assert to_multiset(jobs.migrate_constraints(spark, extract)) == to_multiset(
        expected
    )


@pytest.fixture(scope="module")
def expected_log(extract):
    """Return the expected shop failures, checking constraints only against rows that pass type conversion."""
    connection = duck(extract).cursor()
    valid_row_filters = {
        "films": f"film_id NOT IN (SELECT film_id FROM ({load_statement('table_cast_rejects')}))",
        "employees": "ifnull(greatest(length(first_name), length(last_name), length(email) - 30) <= 30, true) "
        "AND ifnull(job_code, 0) < 32768",
        "payments": "ifnull(till_no, 0) < 32768",
    }
    failures = [("copy table", "coupons", None, None)]
    for table, condition in valid_row_filters.items():
        n_source_rows = len(connection.table(table))
        connection.execute(
            f"CREATE TEMP TABLE {table} AS SELECT * FROM {table} WHERE {condition}"
        )
        failures.append(
            (
                "convert rows",
                table,
                None,
                n_source_rows - len(connection.sql(f"FROM temp.{table}")),
            )
        )
    # This CHECK constraint cannot be evaluated because it references the excluded poster column.
    violation_counts = expected_violations(connection) | {
        ("films", "check", "films_chk_1"): None
    }
    return failures + [
        (f"check {kind}", table, name, n_rows)
        for (table, kind, name), n_rows in violation_counts.items()
        if n_rows != 0 and table in DATA_SCHEMAS
    ]


def test_shop_log_matches_duckdb(spark, extract, expected_log):
    actual_df = jobs.migrate_finish(spark, extract).select(
        "operation", "object_name", "rule_name", "n_rows"
    )
    assert to_multiset(actual_df) == to_multiset(expected_log)


def test_migration_log_includes_failed_views_and_routines(spark, extract, expected_log):
    # Two views depend on the coupons table, one has no definition, and one calls a source-only function.
    expected = to_multiset(operation for operation, *_ in expected_log) + to_multiset(
        ["create view"] * 4 + ["create procedure"]
    )
    assert (
        dict(
            jobs.migration_log(spark, extract)
            .select("operation", "n_failures")
            .collect()
        )
        == expected
    )


@pytest.fixture
def copy_sources(spark):
    keys = [None, 5, 5, *range(40)]
    return {
        "small": spark.range(3),
        "large": create_local_dataframe(spark, [(key,) for key in keys], "id long"),
    }


@pytest.mark.parametrize("steps", [1, 3, 5])
def test_copy_resumes_from_any_step_with_same_result(spark, store, copy_sources, steps):
    list(
        islice(
            resume.iter_copy_steps(copy_sources, store, {"large": "id"}, slices=4),
            steps,
        )
    )
    assert ("large" in store.files) == (steps == 5)

    reopened_store = Store(spark, store.folder.path)
    resume.migrate_resume(copy_sources, reopened_store, {"large": "id"}, slices=7)
    assert all(
        to_multiset(reopened_store.read(name)) == to_multiset(df)
        for name, df in copy_sources.items()
    )
    assert resume.get_completed_table_runs(reopened_store) == {
        "small": 1,
        "large": 1 if steps == 5 else 2,
    }
    assert (
        reopened_store.files["small"] == store.files["small"]
        and not reopened_store.unused_folders()
    )

    version = reopened_store.version
    resume.migrate_resume(copy_sources, reopened_store, {"large": "id"})
    assert reopened_store.version == version


def test_resumed_copy_does_not_reread_copied_files(spark, store):
    sources = {"t": materialize(spark.range(400).repartition(4))}
    next(resume.iter_copy_steps(sources, store, {"t": "id"}, slices=2))
    with unreadable(sorted(sources["t"].inputFiles())[:2]):
        resume.migrate_resume(sources, store, {"t": "id"})
    assert to_multiset(store.read("t")) == to_multiset(sources["t"])


def test_copy_resumes_after_write_failure(spark, store, copy_sources):
    failing_sources = {
        **copy_sources,
        "large": spark.range(40).selectExpr(
            "IF(id < 39, id, raise_error('crash')) AS id"
        ),
    }
    with pytest.raises(SPARK_ERRORS):
        resume.migrate_resume(failing_sources, store, {})
    reopened_store = Store(spark, store.folder.path)
    assert list(reopened_store.files) == ["small"]
    resume.migrate_resume(copy_sources, reopened_store, {})
    assert to_multiset(reopened_store.read("large")) == to_multiset(
        copy_sources["large"]
    )


def test_cli_list_run_and_migrate_commands(spark, small_extract, tmp_path, capsys):
    assert main(["list"]) == 0 and "type_risks" in capsys.readouterr().out
    assert (
        main(
            ["run", "catalog_schemas", small_extract, "--output", f"{tmp_path}/schemas"]
        )
        == 0
    )
    assert "shop" in values(spark.read.parquet(f"{tmp_path}/schemas"), "schema_name")
    assert main(["migrate", small_extract, "db-home", "shop", f"{tmp_path}/shop"]) == 1
    assert "coupons" in capsys.readouterr().out
    assert sorted(path.name for path in Path(tmp_path, "shop").iterdir()) == [
        "log",
        "tables",
        "violations",
    ]
