"""Tests for identity assignment, clustering, upserts and reconciliation against plain Python reference results."""

import hashlib
import random
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tableferry.execution import SPARK_ERRORS, materialize, create_local_dataframe
from tableferry.functions.values import TargetColumn
from tableferry.operators import compare, identity, jobs, lookup, merge, ordering
from tableferry.operators.convert import table_cast
from tableferry.partitioning.layout import Layout, Partition
from tableferry.partitioning.refresh import late_partition_refresh
from tableferry.partitioning.tables import partitioned_write
from tableferry.sources.extract import read_table
from tableferry.sources.scan import CopyMismatchError
from tableferry.sources.store import ROWS, Store
from tests.helpers import to_multiset, final_plan, settings, unreadable, values

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}


@pytest.mark.parametrize("partitions", [1, 7])
def test_assigned_ids_are_independent_of_input_partitioning(spark, store, partitions):
    receipts = random.Random(partitions).sample(range(-500, 500), 300)
    rows = [
        (receipt, 1000 if receipt % 3 == 0 else None)
        for receipt in receipts + receipts[:1] * 150
    ]
    batch_df = create_local_dataframe(spark, rows, "receipt long, id long").repartition(
        partitions
    )
    with settings(
        spark, {**NO_COALESCE_CONF, "spark.sql.files.maxRecordsPerFile": "11"}
    ):
        identity.identity_assign(batch_df, "receipt", "id", 1000, store)
    receipts_without_id = sorted(receipt for receipt in receipts if receipt % 3)
    expected = [
        (receipt, 1000 + offset, True)
        for offset, receipt in enumerate(receipts_without_id)
    ]
    assert to_multiset(store.read()) == to_multiset(
        expected + [(receipt, 1000, False) for receipt in receipts if receipt % 3 == 0]
    )
    assert store.notes["next_values"] == {"id": 1000 + len(receipts_without_id)}


def test_ids_stay_contiguous_across_new_and_replayed_batches(spark, store):
    for receipts in ([5, 3], [], [5, 3], [4, 5, 1]):
        batch_df = create_local_dataframe(
            spark, [(receipt, None) for receipt in receipts], "row_no long, id int"
        )
        identity.identity_assign(
            batch_df, "row_no", "id", 10, Store(spark, store.folder.path)
        )
    stored_df = Store(spark, store.folder.path).read()
    assert to_multiset(stored_df.select("row_no", "id")) == to_multiset(
        [(3, 10), (5, 11), (1, 12), (4, 13)]
    )


@pytest.mark.parametrize(
    ("ids", "expected"),
    [([None], (5, None, 0, 5)), ([4, 5, 9, 9, None], (5, 9, 2, 10))],
)
def test_counter_audit(spark, ids, expected):
    df = create_local_dataframe(spark, [(value,) for value in ids], "id int")
    assert to_multiset(identity.identity_counter_audit(df, "id", 5)) == to_multiset(
        [expected]
    )


def test_payments_are_stored_in_index_order(spark, extract):
    def sort_key(row):
        paid_at_desc = (0,) if row.paid_at is None else (1, datetime.max - row.paid_at)
        return (
            row.customer_id is None,
            row.customer_id or 0,
            paid_at_desc,
            row.receipt_no,
        )

    with settings(spark, NO_COALESCE_CONF):
        actual = jobs.index_layout(spark, extract).orderBy("row_no").collect()
    payments = (
        read_table(spark, extract, "payments")
        .select("receipt_no", "customer_id", "paid_at")
        .collect()
    )
    assert [row[2:] for row in actual] == [
        tuple(row) for row in sorted(payments, key=sort_key)
    ]
    assert [row.row_no for row in actual] == list(range(1, len(payments) + 1))
    file_numbers = [row.file_no for row in actual]
    assert file_numbers == sorted(file_numbers) and file_numbers[-1] > 1


@pytest.mark.parametrize("from_files", [True, False])
def test_hot_key_spans_multiple_files(spark, store, from_files):
    df = spark.range(0, 9000, numPartitions=1).selectExpr(
        "IF(id % 2 = 0, 4000, id) AS key", "id"
    )
    # File-backed input is distributed across output files even when rows are exact duplicates.
    df = materialize(df.drop("id")) if from_files else df
    with settings(spark, NO_COALESCE_CONF):
        stored_df = ordering.index_layout(df, [ordering.IndexPart("key")], store)
    assert max(values(stored_df.groupBy(ordering.FILE_NO).count(), "count")) < 2500


def test_upsert_keeps_latest_version_regardless_of_arrival_order(spark, store):
    rng = random.Random(3)
    versions = [
        (key, rng.randrange(3), sequence_no, rng.choice([None, "a"]))
        for key in range(40)
        for sequence_no in range(3)
    ]
    shuffled_rows = rng.sample(versions * 2, len(versions) * 2)
    for batch_id, batch in enumerate(
        [[], shuffled_rows[:50], shuffled_rows[50:130], shuffled_rows[130:]]
    ):
        batch_df = create_local_dataframe(
            spark, batch, "`the.key` long, changed int, seen int, note string"
        )
        merge.upsert(batch_df, "the.key", ["changed", "seen"], batch_id, store)
    latest_by_key = {row[0]: row for row in sorted(versions, key=lambda row: row[1:3])}
    assert to_multiset(
        store.read().drop(merge.FIRST_BATCH, merge.LAST_BATCH)
    ) == to_multiset(latest_by_key.values())


def test_upsert_reads_only_matching_key_ranges_and_rewrites_only_changed_ones(
    spark, store
):
    with settings(spark, NO_COALESCE_CONF):
        merge.upsert(
            spark.range(800).selectExpr("id", "1L AS version"),
            "id",
            ["version"],
            0,
            store,
        )
    file_by_id = dict(store.read().select("id", F.input_file_name()).collect())
    files_before = set(store.read().inputFiles())
    batch_df = create_local_dataframe(
        spark, [(0, 2), (400, 0), (799, 1), (900, 1)], "id long, version long"
    )
    with unreadable(files_before - {file_by_id[0], file_by_id[400], file_by_id[799]}):
        merge.upsert(batch_df, "id", ["version"], 1, store)
    assert len(files_before) == 8 and files_before - set(store.read().inputFiles()) == {
        file_by_id[0],
        file_by_id[799],
    }
    assert to_multiset(store.read().where("last_batch = 1")) == to_multiset(
        [(0, 2, 0, 1), (900, 1, 1, 1)]
    )
    assert store.read().count() == 801 and len(store.unused_folders()) == 3

    version = store.version
    merge.upsert(batch_df, "id", ["version"], 2, store)
    assert store.version == version


@pytest.mark.parametrize(
    ("key", "n_shuffles"), [("id % 9000", 1), ("IF(id % 3 = 0, 0, id)", 2)]
)
def test_upsert_shuffles_once_unless_hot_key_needs_preaggregation(
    spark, store, monkeypatch, key, n_shuffles
):
    def assert_shuffle_count(transitions_df):
        assert final_plan(transitions_df).count("Exchange") == n_shuffles
        return transitions_df

    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 1000)
    batch_df = spark.range(18_000).selectExpr(f"{key} AS id", "id AS n")
    staged_upsert = merge.stage_upsert(
        batch_df, "id", ["n"], 0, store, assert_shuffle_count
    )
    assert to_multiset(staged_upsert.transitions.select("NEW.*")) == to_multiset(
        batch_df.groupBy("id").max("n")
    )


def test_composite_key_ranges_split_as_they_grow(spark, store):
    rng, latest_by_key = random.Random(4), {}
    keys = [
        (name, datetime(2020, 1, 1, microsecond=micros))
        for name in ("", "a'\"", "é")
        for micros in range(150)
    ]
    for batch_id, batch_size in enumerate([3, 40, 300, 200]):
        batch = [
            (*key, rng.randrange(9), batch_id) for key in rng.sample(keys, batch_size)
        ]
        with settings(spark, NO_COALESCE_CONF):
            batch_df = create_local_dataframe(
                spark, batch, "name string, at timestamp_ntz, n int, note int"
            )
            merge.upsert(
                batch_df,
                ["name", "at"],
                ["n"],
                batch_id,
                Store(spark, store.folder.path),
            )
        latest_by_key |= {
            row[:2]: row
            for row in batch
            if row[:2] not in latest_by_key or row[2] > latest_by_key[row[:2]][2]
        }
    reopened_store = Store(spark, store.folder.path)
    assert to_multiset(reopened_store.read().select(batch_df.columns)) == to_multiset(
        latest_by_key.values()
    )
    assert len(reopened_store.notes["key_ranges"]) > 8


def test_subpartitioned_table_supports_late_rows_and_upserts(spark, store):
    subpartitions = [
        Partition(
            name,
            bound,
            subpartition_name=f"{name}{index}",
            subpartition_position=index + 1,
        )
        for name, bound in (("low", "10"), ("high", "20"))
        for index in range(2)
    ]
    schema = "shop int, id int, n int, version int"
    key_columns = ["shop", "id"]
    initial_df = create_local_dataframe(spark, [(1, 1, 5, 0), (2, 1, 6, 0)], schema)
    partitioned_write(
        initial_df, Layout("RANGE", "n", tuple(subpartitions), subkey="n"), store
    )
    late_df = create_local_dataframe(
        spark, [(2, 1, 6, 0), (1, 2, 11, 0), (1, 3, 99, 0)], schema
    )
    updates_df = create_local_dataframe(spark, [(1, 1, 12, 1), (2, 1, 50, 1)], schema)
    for batch_id in (1, 2):
        assert late_partition_refresh(late_df, key_columns, None, store) == [
            "high1",
            "low0",
        ]
        merge.upsert(updates_df, key_columns, ["version"], batch_id, store)
    routed_df = store.read().select(
        *key_columns, "n", "partition_name", "subpartition_name"
    )
    assert to_multiset(routed_df) == to_multiset(
        [
            (1, 1, 12, "high", "high0"),
            (2, 1, 6, "low", "low0"),
            (1, 2, 11, "high", "high1"),
        ]
    )
    assert to_multiset(store.read("unroutable")) == to_multiset(
        [(1, 3, 99, 0), (2, 1, 50, 1)]
    )


def test_upsert_preserves_existing_duplicates_and_null_keys_but_rejects_new_null_keys(
    spark, store
):
    schema = "id long, n long"
    store.save(
        {
            ROWS: create_local_dataframe(
                spark, [(None, 1), (None, 2), (1, 1), (1, 1), (2, 1), (2, 2)], schema
            )
        }
    )
    merge.upsert(create_local_dataframe(spark, [(2, 3)], schema), "id", ["n"], 1, store)
    assert to_multiset(store.read().select("id", "n")) == to_multiset(
        [(None, 1), (None, 2), (1, 1), (1, 1), (2, 3)]
    )
    with pytest.raises(SPARK_ERRORS, match="null key"):
        merge.upsert(
            create_local_dataframe(spark, [(None, 9)], schema), "id", ["n"], 2, store
        )


def test_converted_table_supports_identity_assignment_and_upserts(spark, store):
    columns = [TargetColumn(name, "bigint", "bigint") for name in ("key", "id")]
    table_cast(
        create_local_dataframe(
            spark, [("1", "7"), ("2", "8"), ("x", "9")], "key string, id string"
        ),
        columns,
        None,
        store,
    )
    identity.save_identity_metadata({"id": 5}, store)
    identity.identity_assign(
        create_local_dataframe(spark, [(2, None), (3, None)], "key long, id long"),
        "key",
        "id",
        5,
        store,
    )
    merge.upsert(
        create_local_dataframe(
            spark, [(1, 70, False), (2, 1, False)], store.read().schema
        ),
        "key",
        ["id"],
        4,
        store,
    )
    assert to_multiset(store.read()) == to_multiset(
        [(1, 70, False, None, 4), (2, 8, None, None, None), (3, 9, True, None, None)]
    )


@pytest.mark.parametrize(
    "schema", ["key long", "key long, id int", "key long, id string"]
)
def test_upsert_rejects_batch_schema_that_would_lose_data(spark, store, schema):
    store.save({ROWS: create_local_dataframe(spark, [(1, 2**40)], "key long, id long")})
    with pytest.raises(ValueError, match="id is stored as bigint"):
        merge.upsert(
            create_local_dataframe(spark, [], schema), "key", ["key"], 1, store
        )


def test_upsert_preserves_custom_partition_labels(spark, store):
    df = spark.range(2).selectExpr("id", "1 AS version")
    late_partition_refresh(df, "id", F.lit("first"), store)
    updates_df = df.where("id = 1").selectExpr(
        "id", "2 AS version", "'later' AS partition_name"
    )
    merge.upsert(updates_df, "id", ["version"], 1, store)
    partition_dirs = sorted(path.split("/")[-2] for path in store.read().inputFiles())
    assert partition_dirs == ["partition_name=first", "partition_name=later"]


def test_reconcile_uses_null_safe_comparison(spark):
    schema = "id int, a string, b int"
    source_df = create_local_dataframe(
        spark, [(1, None, None), (2, None, 1), (3, None, None), (5, "x", 1)], schema
    )
    target_df = create_local_dataframe(
        spark, [(1, None, None), (2, "", 2), (4, None, None), (5, "X", 1)], schema
    )
    assert to_multiset(
        compare.copy_reconcile(source_df, target_df, "id", ["b", "a"])
    ) == to_multiset(
        [
            (2, "changed", ["b", "a"]),
            (3, "missing", []),
            (4, "extra", []),
            (5, "changed", ["a"]),
        ]
    )


def test_checksum_includes_duplicate_rows(spark):
    row = (1, Decimal("-0.05"), None, datetime(1969, 12, 31, 23, 59, 59, 999999))
    df = create_local_dataframe(
        spark, [row, row], "day int, amount decimal(7,2), note string, at timestamp_ntz"
    )
    row_hash = int(hashlib.md5(b"-5|<null>|-1").hexdigest()[:15], 16)
    assert to_multiset(
        compare.checksums(df, ["amount", "note", "at"], F.col("day"))
    ) == to_multiset([(1, 2, 2 * row_hash)])


def test_copy_with_checksum_mismatch_is_not_committed(spark, tmp_path):
    class LossyStore(Store):
        def write(self, df, *options):
            return super().write(
                df.where("id <> 3") if "id" in df.columns else df, *options
            )

    store = LossyStore(spark, str(tmp_path))
    with pytest.raises(CopyMismatchError, match="day is 1"):
        compare.copy_checksums(spark.range(9), ["id"], F.expr("id % 2 AS day"), store)
    assert not store.files
