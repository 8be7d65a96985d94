"""Tests for published tables, snapshots, scans, dump files and JDBC."""

from datetime import date, datetime
from decimal import Decimal
from itertools import product
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.catalog.build import normalize_catalog
from tableferry.execution import (
    SPARK_ERRORS,
    collect_metadata,
    get_shared_folder,
    create_local_dataframe,
)
from tableferry.sources import dump, scan, snapshot
from tableferry.sources.extract import (
    SchemaMismatchError,
    read_catalog,
    read_parquet_with_schema,
)
from tableferry.sources.folder import escape_folder_name
from tableferry.sources.quarantine import read_quarantine
from tableferry.sources.store import ROWS, Store
from tests.helpers import to_multiset, catalog, key_columns, values


def test_failed_write_leaves_published_table_readable(spark, store):
    store.save({ROWS: spark.range(3)}, state="first")
    with pytest.raises(SPARK_ERRORS):
        store.save(
            {
                ROWS: spark.range(100).selectExpr(
                    "IF(id < 99, id, raise_error('stop')) AS id"
                )
            }
        )
    reopened_store = Store(spark, store.folder.path)
    assert (sorted(values(reopened_store.read(), "id")), reopened_store.notes) == (
        [0, 1, 2],
        {"state": "first"},
    )


def test_replaced_folders_are_retained_and_listed_as_unused(spark, store):
    first_version = store.save({ROWS: spark.range(3)})
    store.save({ROWS: spark.range(5)})
    assert (
        first_version[ROWS].count(),
        store.read().count(),
        len(store.unused_folders()),
    ) == (3, 5, 1)


def test_stale_writer_is_rejected(spark, store):
    stale_store = Store(spark, store.folder.path)
    store.replace({})
    with pytest.raises(FileExistsError):
        stale_store.replace({})


@pytest.mark.parametrize(
    "name", ["..", "a/b", "ticket list", "año*[1]", "_hidden", "50%"]
)
def test_escaped_names_are_valid_folder_names(spark, tmp_path, name):
    store = Store(spark, f"{tmp_path}/{escape_folder_name(name)}")
    assert store.save({ROWS: spark.range(2)})[ROWS].count() == 2
    assert len(list(tmp_path.iterdir())) == 1


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=spark_context
    )
    assert get_shared_folder(configured_session) == "hdfs:///shared"


def test_collect_metadata_raises_when_limit_is_exceeded(spark):
    with pytest.raises(ValueError, match="at most 3"):
        collect_metadata(spark.range(4), limit=3)


@pytest.mark.parametrize(
    ("declared", "message"),
    [("id int", "is bigint"), ("id long, n int", "n .* missing")],
)
def test_read_parquet_raises_on_schema_mismatch(spark, tmp_path, declared, message):
    spark.range(1).write.parquet(f"{tmp_path}/t")
    with pytest.raises(SchemaMismatchError, match=message):
        read_parquet_with_schema(spark, f"{tmp_path}/t", declared, verify=True)


def test_snapshot_round_trip_preserves_normalized_catalog(spark, small_extract, store):
    raw_catalog = read_catalog(spark, small_extract)
    snapshot_tables = snapshot.catalog_snapshot(raw_catalog, store)
    assert len(snapshot_tables) == 16
    assert snapshot_tables["STATISTICS"].where("is_visible IS NULL").isEmpty()
    expected = normalize_catalog(raw_catalog)
    restored = normalize_catalog(snapshot.restore_raw_catalog(snapshot_tables))
    for name in expected:
        assert to_multiset(restored[name]) == to_multiset(expected[name]), name


def test_scan_flags_oversize_values_by_byte_length_without_truncating(spark):
    rows = [(1, "éé", b"1234"), (2, "ééa", None), (3, None, b"12345"), (4, None, None)]
    source_df = create_local_dataframe(spark, rows, "id int, `a.b` string, blob binary")
    scanned_df = scan.table_scan(
        source_df, ["blob", "a.b"], max_blob_size=4, renamed={"a.b": "text"}
    )
    assert scanned_df.columns == ["blob", "text", "oversize"]
    assert values(scanned_df, "oversize") == [False, True, True, False]
    assert to_multiset(scanned_df.drop("oversize")) == to_multiset(
        (blob, text) for _, text, blob in rows
    )
    with pytest.raises(ValueError, match="ID"):
        scan.table_scan(source_df, ["ID"])


def test_dump_round_trip_preserves_all_values(spark, tmp_path, store):
    characters = ["\\", "n", "t", "N", "\n", "\t", "\r", "é"]
    texts = [
        None,
        "",
        "NULL",
        ' "quoted" ',
        *("".join(triple) for triple in product(characters, repeat=3)),
        "\\N",
    ]
    non_text_values = [
        (None, None, None),
        (b"", Decimal("-0.50"), datetime.max),
        (b"\x00\xff\n", Decimal(0), datetime.min),
    ]
    rows = [(text, *non_text_values[index % 3]) for index, text in enumerate(texts)]
    source_df = create_local_dataframe(
        spark,
        rows,
        "`a text` string, blob binary, amount decimal(5,2), at timestamp_ntz",
    )
    dump.write_dump(source_df.repartition(3), f"{tmp_path}/export")
    assert to_multiset(
        dump.dump_file_load(f"{tmp_path}/export", source_df.schema, store)
    ) == to_multiset(rows)
    assert read_quarantine(store).isEmpty()


def test_malformed_lines_are_quarantined_verbatim(tmp_path, store):
    # These lines are intentionally malformed.
    reasons_by_line = dict.fromkeys(["1", "", "1\tAB\t"], "wrong_field_count")
    reasons_by_line |= dict.fromkeys(["x\tAB", "1\tABC", "1\tZZ"], "unreadable_field")
    Path(tmp_path, "export.txt").write_text(
        "\n".join([*reasons_by_line, "7\tAB"]) + "\n"
    )
    loaded_df = dump.dump_file_load(
        f"{tmp_path}/export.txt", StructType.fromDDL("id int, blob binary"), store
    )
    assert to_multiset(loaded_df) == to_multiset([(7, b"\xab")])
    assert (
        dict(
            read_quarantine(store)
            .select("original.line", F.expr("problems[0].reason"))
            .collect()
        )
        == reasons_by_line
    )
