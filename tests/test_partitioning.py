"""Tests for partition routing against plain Python reference results, and for partitioned tables."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given, settings, strategies

from tableferry.execution import create_local_dataframe
from tableferry.partitioning import refresh, routing, tables
from tableferry.partitioning.layout import (
    PARTITION,
    Layout,
    Partition,
    build_range_plan_rows,
    read_partitions,
)
from tableferry.settings import YEARLY_PAYMENT_LAYOUT
from tableferry.sources.quarantine import read_quarantine, as_validated
from tests.helpers import to_multiset, final_plan, peak_task_memory, values

KEYS = [None, -(2**31), 2**31 - 1, *range(-205, 205)]
NAMES = strategies.text("abB'$", min_size=1, max_size=3)
NUMBERS = strategies.integers(-200, 200)
HYPOTHESIS_SETTINGS = settings(
    max_examples=15, deadline=None, derandomize=True, database=None
)


@pytest.fixture(scope="module")
def keys(spark):
    return create_local_dataframe(spark, [(key,) for key in KEYS], "`a key` int")


def expected_range_partition(key, partition_bounds):
    candidates = [
        (bound, name)
        for name, bound in partition_bounds
        if None not in (key, bound) and bound > key
    ]
    return min(candidates)[1] if candidates else None


@HYPOTHESIS_SETTINGS
@given(
    strategies.lists(
        strategies.tuples(
            NAMES, NUMBERS | strategies.sampled_from([None, float("inf")])
        )
    )
)
def test_range_routing_selects_smallest_bound_above_key(keys, partition_bounds):
    partitions = [
        Partition(name, str(bound).replace("inf", "MAXVALUE"))
        for name, bound in partition_bounds
    ]
    assert values(routing.route_range(keys, "`a key`", partitions), PARTITION) == [
        expected_range_partition(k, partition_bounds) for k in KEYS
    ]


@pytest.mark.parametrize("count", [routing.MAX_COMPILED_CUTS, 127, 128, 8192])
def test_routing_handles_small_and_large_layouts(keys, count):
    partition_bounds = [(f"p{index}", 3 * index - 150) for index in range(count)]
    partitions = [Partition(name, str(bound)) for name, bound in partition_bounds]
    assert values(routing.route_range(keys, "`a key`", partitions), PARTITION) == [
        expected_range_partition(k, partition_bounds) for k in KEYS
    ]
    partition_by_value = {bound: name for name, bound in partition_bounds}
    assert values(routing.route_list(keys, "`a key`", partitions), PARTITION) == [
        partition_by_value.get(key) for key in KEYS
    ]


@HYPOTHESIS_SETTINGS
@given(
    strategies.dictionaries(
        NAMES, strategies.none() | strategies.lists(strategies.none() | NUMBERS)
    )
)
def test_list_routing_selects_matching_or_default_partition(keys, values_by_partition):
    def format_value_list(items):
        return (
            None
            if items is None
            else ",".join("NULL" if item is None else str(item) for item in items)
        )

    default_partition = min(
        (name for name, items in values_by_partition.items() if items is None),
        default=None,
    )
    expected = [
        min(
            (
                name
                for name, items in values_by_partition.items()
                if key in (items or [])
            ),
            default=default_partition,
        )
        for key in KEYS
    ]
    partitions = [
        Partition(name, format_value_list(items))
        for name, items in values_by_partition.items()
    ]
    assert (
        values(routing.route_list(keys, "`a key`", partitions), PARTITION) == expected
    )


def test_hash_routing_ignores_sign_and_returns_null_for_missing_positions(keys):
    positions = {"h0": 1, "h1": 2, "a1": 2, "lost": None}
    partitions = [
        Partition(name, partition_position=position)
        for name, position in positions.items()
    ]
    expected = [{0: "h0", 1: "a1"}.get(abs(key or 0) % 4) for key in KEYS]
    assert (
        values(routing.route_hash(keys, "`a key`", partitions), PARTITION) == expected
    )


@pytest.mark.parametrize("method", ["LIST", "RANGE", "HASH"])
def test_empty_layout_returns_null_partition_labels(keys, method):
    layout = Layout(method, "`a key`", (), subkey="`a key`")
    assert set(to_multiset(routing.route_rows(keys, layout).select(layout.labels))) == {
        (None, None)
    }


def test_routes_string_keys(spark):
    df = create_local_dataframe(spark, [("11",), ("5",), ("a,b",)], "code string")
    numeric_partitions = [Partition("low", "6"), Partition("high", "MAXVALUE")]
    assert values(routing.route_range(df, "code", numeric_partitions), PARTITION) == [
        "high",
        "low",
        None,
    ]
    assert values(
        routing.route_list(df, "code", [Partition("p", "'a,b','5'")]), PARTITION
    ) == [None, "p", "p"]


def test_partition_keys_ignore_session_time_zone(spark):
    df = create_local_dataframe(
        spark, [(datetime(2021, 3, 14, 2, 30, 0, 1),), (None,)], "at timestamp_ntz"
    )
    partition_exprs = {
        "epoch": "UNIX_TIMESTAMP(`at`)",
        "year": "year(at)",
        "days": "to_days(`at`)",
        "other": "1 + 2",
    }
    assert to_multiset(
        routing.partition_key(df, partition_exprs, corrected=True).select(
            *partition_exprs
        )
    ) == to_multiset(
        [(Decimal("1615689000.000001"), 2021, 738228, 3), (None, None, None, 3)]
    )


@pytest.mark.parametrize(
    ("corrected", "expected"),
    [
        (False, [("old", "old1"), ("new", "new1"), (None, None)]),
        (True, [("old", "old0"), ("new", "new1"), ("old", "old0")]),
    ],
)
def test_routes_rows_to_subpartitions(spark, corrected, expected):
    subpartitions = tuple(
        Partition(
            name,
            bound,
            subpartition_name=f"{name}{remainder}",
            subpartition_position=remainder + 1,
        )
        for name, bound in (("old", "2000"), ("new", "MAXVALUE"))
        for remainder in range(2)
    )
    layout = Layout("RANGE", "year(`day`)", subpartitions, "to_days(`day`)", corrected)
    df = create_local_dataframe(
        spark, [(date(1999, 12, 31),), (date(2000, 1, 1),), (None,)], "day date"
    )
    assert [
        tuple(row)
        for row in routing.route_rows(df, layout).select(layout.labels).collect()
    ] == expected


def route_days(spark, ranges):
    days = [
        date(1999, 12, 31),
        date(2000, 1, 1),
        date(2005, 1, 1),
        date(2010, 1, 1),
        None,
    ]
    partitions = read_partitions(build_range_plan_rows(spark, "day", ranges, "rest"))
    df = create_local_dataframe(spark, [(day,) for day in days], "day date")
    return values(routing.route_with_default(df, "day", partitions), PARTITION)


def test_keys_outside_user_defined_ranges_go_to_default_partition(spark):
    ranges = [
        ("late", "'2005-01-01'", "'2010-01-01'"),
        ("early", "MINVALUE", "'2000-01-01'"),
    ]
    assert route_days(spark, ranges) == ["early", "rest", "late", "rest", "rest"]


@pytest.mark.parametrize(
    "second",
    [
        ("'1999-12-31'", "MAXVALUE"),
        ("MINVALUE", "'2000-01-01'"),
        ("'2003-01-01'", "'2002-01-01'"),
        ("soon", "later"),
    ],
)
def test_rejects_overlapping_and_invalid_ranges(spark, second):
    with pytest.raises(ValueError, match="Partition 'b'"):
        route_days(spark, [("a", "MINVALUE", "'2000-01-01'"), ("b", *second)])


@pytest.fixture
def yearly(spark):
    timestamps = [
        datetime(year, month, 1) for year in range(2018, 2026) for month in (1, 12)
    ]
    return create_local_dataframe(
        spark, list(enumerate([None, *timestamps])), "id long, paid_at timestamp_ntz"
    )


def test_stored_and_quarantined_rows_equal_input(yearly, store):
    for _ in range(2):
        tables.partitioned_write(yearly, YEARLY_PAYMENT_LAYOUT, store)
    assert to_multiset(
        store.read().drop(PARTITION).union(read_quarantine(store).select("original.*"))
    ) == to_multiset(yearly)
    assert values(read_quarantine(store), tables.quarantine_outcome()) == [
        tables.UNROUTABLE
    ]


def test_compaction_reduces_file_count_and_allows_further_appends(yearly, store):
    def append_batch():
        store.append(
            tables.write_routed(store, as_validated(yearly), YEARLY_PAYMENT_LAYOUT)
        )

    append_batch()
    append_batch()
    store.compact(partition_by=YEARLY_PAYMENT_LAYOUT.labels)
    assert len(store.read().inputFiles()) == len(YEARLY_PAYMENT_LAYOUT.partitions)
    append_batch()
    assert to_multiset(store.read().drop(PARTITION)) == to_multiset(
        yearly.dropna().collect() * 3
    )


def test_key_range_read_prunes_partitions(yearly, store):
    tables.partitioned_write(yearly, YEARLY_PAYMENT_LAYOUT, store)
    start = datetime(2020, 1, 1)
    stop = datetime(2022, 1, 1)
    assert tables.find_matching_partitions(store, "paid_at", start, stop) == {
        "before_2022"
    }
    assert tables.find_matching_partitions(store, "id", 0, 5) is None
    pruned_df = tables.partition_pruned_read(store, "paid_at", start, stop)
    assert to_multiset(pruned_df.drop(PARTITION)) == to_multiset(
        row for row in yearly.collect() if row[1] and start <= row[1] < stop
    )
    assert "before_2022" in final_plan(pruned_df).partition("PartitionFilters")[2]


def test_refresh_updates_only_affected_partitions_and_is_idempotent(
    spark, yearly, store
):
    def get_partition_files(partition):
        return {path for path in store.read().inputFiles() if f"={partition}/" in path}

    month_label = refresh.month_partition_label("paid_at")
    refresh.late_partition_refresh(yearly, "id", month_label, store)
    unaffected_files = get_partition_files("m2019_01")
    affected_files = get_partition_files("m2018_01")
    late_rows = [
        (1, datetime(2018, 1, 1)),
        (99, datetime(2018, 1, 31)),
        (99, datetime(2018, 1, 31)),
        (100, None),
    ]
    for _ in range(2):
        refreshed_partitions = refresh.late_partition_refresh(
            create_local_dataframe(spark, late_rows, yearly.schema),
            "id",
            month_label,
            store,
        )
    assert refreshed_partitions == ["m2018_01", "m_default"]
    assert to_multiset(store.read().drop(PARTITION)) == to_multiset(
        yearly
    ) + to_multiset(late_rows[2:])
    assert (
        get_partition_files("m2019_01") == unaffected_files
        and get_partition_files("m2018_01") > affected_files
    )


def test_write_to_few_partitions_does_not_buffer_rows_for_sorting(spark, store):
    paid_at_expr = "make_timestamp_ntz(int(2018 + id % 8), 1, 1, 0, 0, 0) AS paid_at"
    df = spark.range(0, 8000, numPartitions=1).selectExpr("id", paid_at_expr)
    assert (
        peak_task_memory(
            spark, lambda: tables.partitioned_write(df, YEARLY_PAYMENT_LAYOUT, store)
        )
        == 0
    )
    assert values(tables.aggregate_by_partition(store), "n_rows") == [2000] * 4
    assert len(store.read().inputFiles()) == 4
