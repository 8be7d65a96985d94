"""End-to-end migration tests: output, logging, resume, multiple schemas, live sources and schema evolution."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from tableferry.assessment.dependencies import compute_cutover_groups
from tableferry.cli import main
from tableferry.execution import materialize, create_local_dataframe
from tableferry.migration.alter import alter_tables
from tableferry.migration.database import migrate_database
from tableferry.migration.schema import SchemaMigration, migrate_schema
from tableferry.migration.staging import Staging, migrate_identity, migrate_prepare
from tableferry.partitioning.layout import build_range_plan_rows
from tableferry.partitioning.routing import partition_key
from tableferry.plans import jobs as plan_jobs
from tableferry.plans.plan import plan_scope
from tableferry.sources.extract import read_catalog, read_tables
from tableferry.sources.quarantine import read_quarantine
from tableferry.sources.slices import SlicedTable, as_sliced_table
from tableferry.sources.store import Store
from tableferry.streaming.feed import process_available_data, read_feed
from tableferry.streaming.sinks import stream_with_triggers
from tests.helpers import (
    to_multiset,
    catalog,
    key_columns,
    settings,
    unreadable,
    values,
)

RUN_TIME = datetime(2030, 1, 1)
PRIMARY_KEY = {
    "constraint_name": "PRIMARY",
    "constraint_type": "PRIMARY KEY",
    "key_columns": key_columns("id"),
}


def columns(declarations, **common_fields):
    """Build catalog column rows from declarations such as 'id int, body longblob'."""
    pairs = (declaration.split(maxsplit=1) for declaration in declarations.split(", "))
    return [
        {
            "column_name": name,
            "data_type": column_type.split()[0],
            "column_type": column_type,
            "ordinal_position": position,
            **common_fields,
        }
        for position, (name, column_type) in enumerate(pairs, 1)
    ]


def migrate(spark, raw_catalog, sources, target, **options):
    return migrate_schema(
        spark, raw_catalog, sources, "db1", "app", str(target), RUN_TIME, **options
    )


def test_cli_preserves_binary_values(spark, tmp_path):
    column_rows = columns("id binary, body longblob, place geometry")
    rows = [
        (bytes(range(16)), bytes(range(256)) * 200, b"\x00\x01"),
        (bytes(16), b"", None),
    ]
    raw_catalog = catalog(
        spark, schemas=[{}], tables=[{}], columns=column_rows, constraints=[PRIMARY_KEY]
    )
    for name, df in raw_catalog.items():
        df.write.parquet(f"{tmp_path}/src_{name}.parquet")
    create_local_dataframe(
        spark, rows, "id binary, body binary, place binary"
    ).write.parquet(f"{tmp_path}/t.parquet")
    assert (
        main(
            [
                "migrate",
                str(tmp_path),
                "db1",
                "app",
                f"{tmp_path}/out",
                "--geometry-type",
                "geometry",
            ]
        )
        == 0
    )
    assert to_multiset(Store(spark, f"{tmp_path}/out/tables/t").read()) == to_multiset(
        rows
    )


def test_cli_accepts_multiple_schemas_and_size_limits(spark, tmp_path):
    schema_rows = [{"schema_name": name} for name in ("east", "west")]
    raw_catalog = catalog(
        spark,
        schemas=schema_rows,
        tables=schema_rows,
        columns=[columns("note text", **row)[0] for row in schema_rows],
    )
    for name, df in raw_catalog.items():
        df.write.parquet(f"{tmp_path}/src_{name}.parquet")
    for name, note in (("east", "short"), ("west", "too long")):
        create_local_dataframe(spark, [(note,)], "note string").write.parquet(
            f"{tmp_path}/{name}/t.parquet"
        )
    assert (
        main(
            [
                "migrate",
                str(tmp_path),
                "db1",
                "east",
                "west",
                f"{tmp_path}/out",
                "--max-blob-size",
                "t",
                "5",
            ]
        )
        == 1
    )
    stores = [
        Store(spark, f"{tmp_path}/out/schemas/{name}/tables/t")
        for name in ("east", "west")
    ]
    assert [
        (store.read().count(), read_quarantine(store).count()) for store in stores
    ] == [(1, 0), (0, 1)]


def test_corrected_run_logs_omitted_and_filled_columns(spark, tmp_path):
    column_rows = columns(
        "id bigint unsigned, body longblob, added int", extra="auto_increment"
    )
    raw_catalog = catalog(
        spark,
        tables=[{"auto_increment_value": 2**40}],
        columns=column_rows,
        constraints=[PRIMARY_KEY],
    )
    source_df = spark.range(2).selectExpr("id", "X'00' AS body", "1 AS stray")
    migration = migrate(
        spark,
        raw_catalog,
        {"t": source_df},
        tmp_path,
        corrected=True,
        exclude_binary=True,
    )
    log_df = migration.staging.finish().select("operation", "rule_name")
    assert to_multiset(log_df) == to_multiset(
        [("omit column", "body"), ("omit column", "stray"), ("fill column", "added")]
    )
    assert migration.store("t").notes["identity_starts"] == {"id": 2**40 + 1}


def test_identity_plan_matches_corrected_run(spark, extract, tmp_path):
    raw_catalog = read_catalog(spark, extract)
    staging = migrate_prepare(
        spark,
        raw_catalog,
        set(values(raw_catalog["schemas"], "schema_name")),
        str(tmp_path),
        corrected=True,
    )
    outcomes_df, _ = migrate_identity(staging.plan, staging, corrected=True)
    assert to_multiset(plan_jobs.identity_plan(spark, extract)) == to_multiset(
        outcomes_df
    )


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_stores_and_partitions_timestamps_in_utc_and_logs_unsupported_partition_key(
    spark, tmp_path, zone
):
    timestamps = [
        datetime(2021, 11, 7, 5, 30),
        datetime(2021, 11, 7, 6, 30),
        datetime(2022, 1, 1, 1),
    ]
    source_df = create_local_dataframe(
        spark, [(ts.replace(tzinfo=UTC),) for ts in timestamps], "d timestamp"
    )
    partition_exprs = {"by_year": "year(`d`)", "by_second": "to_seconds(`d`)"}
    raw_catalog = catalog(
        spark,
        tables=[{"table_name": name} for name in partition_exprs],
        columns=[
            column
            for name in partition_exprs
            for column in columns("d datetime", table_name=name)
        ],
        partitions=[
            {
                "table_name": name,
                "partition_method": "RANGE",
                "partition_expression": expr,
            }
            | {"partition_name": f"p{bound}", "partition_description": bound}
            for name, expr in partition_exprs.items()
            for bound in ("2022", "MAXVALUE")
        ],
    )
    with settings(spark, {"spark.sql.session.timeZone": zone}):
        migration = migrate(
            spark, raw_catalog, dict.fromkeys(partition_exprs, source_df), tmp_path
        )
        assert values(partition_key(source_df, {"year": "year(`d`)"}), "year") == [
            2021,
            2021,
            2022,
        ]
    assert to_multiset(migration.store("by_year").read()) == to_multiset(
        zip(timestamps, ["p2022", "p2022", "pMAXVALUE"], strict=True)
    )
    assert sorted(values(migration.tables()["by_second"], "d")) == timestamps
    assert to_multiset(
        migration.staging.finish().select("operation", "object_name")
    ) == to_multiset([("partition table", "by_second")])


def test_resume_reads_only_pending_slices_and_does_not_report_stale_tables_as_copied(
    spark, tmp_path
):
    table_names = ("small", "large")
    column_rows = [
        column
        for name in table_names
        for column in columns("id smallint", table_name=name)
    ]
    raw_catalog = catalog(
        spark,
        tables=[{"table_name": name} for name in table_names],
        columns=column_rows,
    )
    migrate(
        spark, raw_catalog, dict.fromkeys(table_names, spark.range(1)), tmp_path
    ).staging.finish()

    small_df = materialize(spark.range(3))
    large_df = materialize(spark.range(32_700, 32_800, numPartitions=4))
    sources = {
        "small": small_df,
        "large": SlicedTable(
            as_sliced_table(large_df, slice_bytes=1).slices, lambda: 100
        ),
    }
    files = sorted(large_df.inputFiles())
    with unreadable(files[3:]):
        interrupted = migrate(spark, raw_catalog, sources, tmp_path, resume=True)
    reopened = SchemaMigration(
        Staging.open(spark, interrupted.staging.folder.path),
        "db1",
        "app",
        str(tmp_path),
    )
    assert list(interrupted.copied) == list(reopened.copied) == ["small"]
    assert (
        values(reopened.store("large").read(), "id") == [0]
        and len(reopened.store("large").unused_folders()) <= 1
    )

    with unreadable([*small_df.inputFiles(), *files[:3]]):
        resumed = migrate(spark, raw_catalog, sources, tmp_path, resume=True)
    assert to_multiset(resumed.table_report()) == to_multiset(
        [("small", "copied", 1, 3, 3, 0), ("large", "copied", 1, 100, 68, 32)]
    )
    assert sorted(values(resumed.tables()["large"], "id")) == list(
        range(32_700, 32_768)
    )
    assert to_multiset(
        resumed.staging.finish().select("operation", "n_rows")
    ) == to_multiset([("convert rows", 32)])
    assert Staging.unfinished(spark, str(tmp_path)) is None


def test_cutover_group_migration_detects_cross_schema_orphan_row(spark, tmp_path):
    def make_fk_constraint(name, referenced_schema):
        reference = {
            "referenced_schema": referenced_schema,
            "referenced_table": "t",
            "key_columns": key_columns("id", to=["id"]),
        }
        return {"constraint_name": name, "constraint_type": "FOREIGN KEY", **reference}

    sources = {"app": {"t": spark.range(3)}, "crm": {"t": spark.range(2)}}
    raw_catalog = catalog(
        spark,
        schemas=[{"schema_name": name} for name in (*sources, "unrelated")],
        tables=[{"schema_name": name} for name in sources],
        columns=[
            column
            for name in sources
            for column in columns("id int, area multipolygon", schema_name=name)
        ],
        constraints=[
            make_fk_constraint("in this run", "crm"),
            make_fk_constraint("left behind", "erp"),
        ],
    )
    cutover_schemas = values(
        compute_cutover_groups(raw_catalog).where("lead_schema = 'app'"), "schema_name"
    )
    migration = migrate_database(
        spark,
        raw_catalog,
        sources,
        "db1",
        cutover_schemas,
        str(tmp_path),
        RUN_TIME,
        geometry_type="shape",
    )
    target_types = ["integer", "shape"]
    expected = [
        ("app", "t", "copied", target_types, 3, 0, 1, 1),
        ("crm", "t", "copied", target_types, 2, 0, 0, 0),
    ]
    assert to_multiset(migration.table_report()) == to_multiset(expected)
    assert len(list(tmp_path.rglob("staging-*"))) == 1
    assert to_multiset(
        migration.staging.finish().select("rule_name", "n_rows")
    ) == to_multiset([("in this run", 1), ("left behind", None)])


def test_plan_refresh_preserves_all_edit_types(spark, tmp_path):
    def make_raw_catalog(declarations, views):
        tables = [{"table_name": name} for name in ("t", "off")]
        column_rows = [
            column for table in tables for column in columns(declarations, **table)
        ]
        view_rows = [{"object_type": "VIEW", "object_name": name} for name in views]
        return catalog(
            spark,
            tables=tables,
            columns=column_rows,
            code=view_rows,
            grants=[{"grantee": "ann"}] * 2,
        )

    def edit_plan(plan):
        toggled_plan = (
            plan.switch_off_tables(F.col("table_name") == "off")
            .switch_on("views")
            .switch_off("grants")
        )
        retyped_plan = toggled_plan.retype_columns(
            F.lit("boolean"), F.col("column_name").isin("a", "b")
        )
        return retyped_plan.add_partitions(
            "db1", "app", "t", build_range_plan_rows(spark, "`a`", [], "rest")
        )

    initial_catalog = make_raw_catalog(
        "a int, b int, c int, d blob, e int, f int", ["old"]
    )
    staging = migrate_prepare(
        spark,
        initial_catalog,
        ["app"],
        str(tmp_path),
        edit=edit_plan,
        exclude_binary=True,
    )
    plan_snapshots = []
    for _ in range(2):
        staging.refresh(
            make_raw_catalog(
                "a int, b text, c text, d text, e blob, f int, g int", ["old", "new"]
            )
        )
        plan_snapshots.append(
            {kind: to_multiset(df) for kind, df in staging.plan.items()}
        )
    assert plan_snapshots[0] == plan_snapshots[1]

    plan = staging.plan
    assert sorted(
        plan.enabled("columns").select("column_name", "target_type", "state").collect()
    ) == [
        ("a", "boolean", "edited"),
        ("b", "boolean", "conflict"),
        ("c", "text", "changed"),
        ("d", "text", "new"),
        ("f", "integer", "same"),
        ("g", "integer", "new"),
    ]
    assert (
        values(plan.enabled("views"), "view_name") == ["old"]
        and values(plan["grants"], "migrate") == [False] * 2
    )
    assert values(plan.enabled("partitions"), "partition_name") == ["rest"]


def test_alter_tables_matches_fresh_migration_and_skips_unaffected_tables(
    spark, tmp_path
):
    def make_raw_catalog(declarations, default):
        unaffected_columns = columns(
            "id int", table_name="steady", column_default=default
        )
        return catalog(
            spark,
            tables=[{}, {"table_name": "steady"}],
            columns=columns(declarations) + unaffected_columns,
        )

    def collect_table_state(migration):
        store = migration.store("t")
        return (
            store.read().dtypes,
            to_multiset(store.read()),
            to_multiset(read_quarantine(store)),
        )

    rows = [("007", "1", "1"), ("x", "2", "bad"), ("3", "40000", "3")]
    sources = {
        "t": create_local_dataframe(spark, rows, "a string, b string, gone string"),
        "steady": spark.range(2),
    }
    updated_catalog = make_raw_catalog("b smallint, added int, a text", default="1")
    migration = migrate(
        spark,
        make_raw_catalog("a int, b int, gone int", default="0"),
        sources,
        tmp_path / "altered",
    )
    alter_tables(migration, updated_catalog, sources, RUN_TIME)
    assert collect_table_state(migration) == collect_table_state(
        migrate(spark, updated_catalog, sources, tmp_path / "new")
    )
    assert to_multiset(migration.tables()["t"]) == to_multiset(
        [(1, None, "007"), (2, None, "x")]
    )

    assert set(
        values(
            alter_tables(migration, updated_catalog, sources, RUN_TIME), "alteration"
        )
    ) == {"kept"}
    assert (migration.store("t").version, migration.store("steady").version) == (2, 1)
    assert values(migration.staging.finish(), "n_rows") == [1]


def test_ported_trigger_lowercases_lang_code_of_streamed_film(
    spark, small_extract, tmp_path
):
    sources = read_tables(spark, small_extract).only("films")
    raw_catalog = read_catalog(spark, small_extract)
    migration = migrate_schema(
        spark, raw_catalog, sources, "db-home", "shop", str(tmp_path), RUN_TIME
    )
    updates = {
        "lang_code": F.lit("FR"),
        "last_update": F.expr("TIMESTAMP_NTZ '2030-01-01'"),
    }
    film_df = (
        migration.tables()["films"].orderBy("film_id").limit(1).withColumns(updates)
    )
    film_df.write.parquet(f"{tmp_path}/landing")
    stream_df = read_feed(spark, f"{tmp_path}/landing", film_df.schema)
    process_available_data(
        stream_with_triggers(
            stream_df, "films", "film_id", ["last_update"], migration.with_triggers()
        )
    )
    assert values(
        migration.store("films").read().where("last_batch IS NOT NULL"), "lang_code"
    ) == ["fr"]
