"""Tests that streaming results are consistent across late-arriving data, restarts and batch replays."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import create_local_dataframe
from tableferry.functions.values import TargetColumn
from tableferry.partitioning.layout import Layout, Partition
from tableferry.sources.quarantine import read_quarantine
from tableferry.sources.store import Store
from tableferry.streaming import jobs, monitors, sinks
from tableferry.streaming.feed import process_available_data, read_feed, replay_extracts
from tableferry.validation.rules import Check, NotNull
from tests.helpers import to_multiset, duck


class CrashingStore(Store):
    """Store that forces a batch replay by failing after publishing but before Spark commits the batch."""

    def replace(self, tables, **notes):
        super().replace(tables, **notes)
        raise RuntimeError("crash")


@pytest.fixture
def play(spark, tmp_path):
    """Return a function that streams batches, each holding one list of rows per stream, into a sink.

    After each batch is written, the sink runs twice: once with a simulated crash and once without.
    """

    def run_batches(schemas, batches, sink):
        paths = [f"{tmp_path}/feed{index}" for index in range(len(schemas))]
        for path in paths:
            Path(path).mkdir()
        stream_dfs = [
            read_feed(spark, path, StructType.fromDDL(ddl))
            for path, ddl in zip(paths, schemas, strict=True)
        ]
        for batch in batches:
            for path, schema, rows in zip(paths, schemas, batch, strict=True):
                create_local_dataframe(spark, rows, schema).write.mode(
                    "append"
                ).parquet(path)
            with pytest.raises(StreamingQueryException, match="crash"):
                process_available_data(
                    sink(*stream_dfs, CrashingStore(spark, f"{tmp_path}/target"))
                )
            process_available_data(
                sink(*stream_dfs, Store(spark, f"{tmp_path}/target"))
            )
        return Store(spark, f"{tmp_path}/target")

    return run_batches


def test_upsert_ignores_older_versions(play):
    batches = [
        [[(1, 2, "new"), (2, 1, "x")]],
        [[(1, 1, "old"), (2, 2, None), (3, 1, "y"), (3, 1, "y")]],
    ]
    schema = "id long, v int, note string"
    store = play(
        [schema],
        batches,
        lambda df, target: sinks.stream_upsert(df, "id", ["v"], target),
    )
    assert to_multiset(store.read().select("id", "note")) == to_multiset(
        [(1, "new"), (2, None), (3, "y")]
    )


def test_identities_have_no_gaps_or_reuse(play):
    batches = [[[(8, None), (9, 100), (7, None)]], [[(7, None), (1, None), (9, 100)]]]
    schema = "k long, id long"
    store = play(
        [schema],
        batches,
        lambda df, target: sinks.stream_identity_assign(df, "k", "id", 100, target),
    )
    assert to_multiset(store.read().select("k", "id")) == to_multiset(
        [(7, 100), (8, 101), (9, 100), (1, 102)]
    )


def test_each_key_is_copied_or_quarantined_exactly_once(play):
    columns = [
        TargetColumn("id", "bigint", "bigint"),
        TargetColumn("n", "smallint", "smallint"),
    ]
    layout = Layout(
        "RANGE", "n", (Partition("low", "10"), Partition("high", "MAXVALUE"))
    )
    store = play(
        ["id long, n int"],
        [
            [[(2, 40000), (3, None)]],
            [[(1, 5), (1, 5), (2, 40000)]],
            [[(1, 5), (3, None), (4, 10)]],
        ],
        lambda df, target: sinks.stream_partitioned_copy(
            df, "id", columns, layout, datetime.min, target
        ),
    )
    assert to_multiset(store.read()) == to_multiset([(1, 5, "low"), (4, 10, "high")])
    assert to_multiset(read_quarantine(store).select("original.*")) == to_multiset(
        [(2, 40000), (3, None)]
    )


def test_late_rows_are_counted_in_their_event_time_period(play):
    rules = {
        "n_null": [NotNull("t", "day"), NotNull("t", "n")],
        "n_check": [Check("t", "c", "`n` >= 0")],
    }
    store = play(
        ["day int, n int"],
        [[[(1, 1), (9, None), (None, -1)]], [[(1, -1), (1, -1)]]],
        lambda df, target: monitors.stream_violation_counts(
            df, F.col("day"), rules, target
        ),
    )
    assert to_multiset(store.read()) == to_multiset(
        [(1, 3, 0, 2, 2), (9, 1, 1, 0, 1), (None, 1, 1, 1, 1)]
    )


def test_foreign_key_violations_are_updated_when_parents_arrive(play):
    def at_hour(hours):
        return datetime(2021, 3, 14) + timedelta(hours=hours)

    child_rows = [
        (1, 10, at_hour(0)),
        (2, 20, at_hour(0)),
        (3, 30, at_hour(0)),
        (4, 40, at_hour(0)),
        (5, None, at_hour(0)),
    ]
    batches = [
        [child_rows, [(30, at_hour(99)), (60, at_hour(-9000))]],
        [
            child_rows[3:],
            [(10, at_hour(5)), (20, at_hour(6)), (20, at_hour(7)), (60, at_hour(99))],
        ],
        [[(6, 60, at_hour(0)), child_rows[0]], [(30, at_hour(1)), (20, at_hour(8))]],
    ]
    store = play(
        ["id long, parent long, at timestamp_ntz", "parent long, at timestamp_ntz"],
        batches,
        lambda child_df, parent_df, target: monitors.stream_foreign_key(
            child_df, parent_df, "id", "parent", "at", 5, target
        ),
    )
    assert to_multiset(store.read()) == to_multiset(
        [
            (2, 20, at_hour(0), at_hour(6), "parent_late"),
            (4, 40, at_hour(0), None, "parent_missing"),
        ]
    )


@pytest.mark.parametrize(
    "times",
    [[], [datetime.min, None, datetime.max, datetime.max, datetime(2020, 1, 1)]],
)
def test_replay_extracts_delivers_every_row_exactly_once(spark, store, times):
    batches = []

    def build_sink(stream_df):
        return sinks.store_writer(
            stream_df, store, lambda batch_df, _: batches.append(batch_df.collect())
        )

    source_df = create_local_dataframe(
        spark, list(enumerate(times)), "id int, at timestamp_ntz"
    )
    replay_extracts([source_df], "at", build_sink)
    assert len(batches) == 3 and to_multiset(
        row for batch in batches for row in batch
    ) == to_multiset(source_df)


def test_replayed_payments_get_next_consecutive_ids(spark, extract):
    rows = jobs.stream_identity_assign(spark, extract).collect()
    receipts = (
        duck(extract)
        .execute("SELECT DISTINCT receipt_no, payment_id FROM payments")
        .fetchall()
    )
    auto_increment_query = "SELECT auto_increment_value FROM src_tables WHERE schema_name = 'shop' AND table_name = 'payments'"
    start_id = duck(extract).execute(auto_increment_query).fetchone()[0] + 1
    assigned_ids = sorted(row.final_id for row in rows if row.supplied_id is None)
    assert to_multiset(row[:2] for row in rows) == to_multiset(receipts)
    assert all(row.supplied_id in (None, row.final_id) for row in rows)
    assert assigned_ids == list(range(start_id, start_id + len(assigned_ids)))
