"""Tests that profiling estimates match exact counts within their documented error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest

from tableferry.execution import create_local_dataframe
from tableferry.operators import jobs, profile
from tests.helpers import to_multiset, duck, values


@pytest.fixture(scope="module")
def large_extract(data_root):
    return str(data_root / "sf0.1")


def column_values(data_dir, table, column):
    return [
        value
        for (value,) in duck(data_dir)
        .execute(f"SELECT {column} FROM {table}")
        .fetchall()
    ]


def by_column(result_df):
    rows_by_column = {}
    for table, column, *metrics in result_df.collect():
        rows_by_column.setdefault((table, column), []).append(metrics)
    return rows_by_column


def test_cardinalities_are_within_five_percent(spark, large_extract):
    estimates = jobs.approx_column_cardinality(spark, large_extract).collect()
    assert len(estimates) == 48
    for table, column, n_values, estimate in estimates:
        count_query = f"SELECT count({column}), count(DISTINCT {column}) FROM {table}"
        exact_count, exact_distinct = (
            duck(large_extract).execute(count_query).fetchone()
        )
        assert n_values == exact_count and abs(estimate - exact_distinct) <= max(
            2, 0.05 * exact_distinct
        ), column


def test_split_points_produce_balanced_ranges(spark, large_extract):
    splits_by_column = by_column(jobs.scan_split_points(spark, large_extract))
    assert len(splits_by_column) == 3
    for (table, column), splits in splits_by_column.items():
        keys = sorted(
            key
            for key in column_values(large_extract, table, column)
            if key is not None
        )
        assert sorted(split_no for split_no, _ in splits) == list(range(1, 16))
        for split_no, value in splits:
            lower_quantile = bisect_left(keys, value) / len(keys)
            upper_quantile = bisect_right(keys, value) / len(keys)
            assert (
                lower_quantile < upper_quantile
                and lower_quantile <= split_no / 16 + 0.005
                and upper_quantile >= split_no / 16 - 0.005
            )


def test_detects_all_hot_keys(spark, large_extract):
    hot_keys_by_column = by_column(jobs.hot_partition_keys(spark, large_extract))
    assert len(hot_keys_by_column) == 5
    for (table, column), hot_keys in hot_keys_by_column.items():
        counts = Counter(column_values(large_extract, table, column))
        tolerance = 0.005 * counts.total()
        assert {key for key, count in counts.items() if count >= 2 * tolerance} <= dict(
            hot_keys
        ).keys()
        assert len(dict(hot_keys)) == len(hot_keys)
        assert all(
            counts[key] >= tolerance and abs(counts[key] - estimate) <= tolerance
            for key, estimate in hot_keys
        )


def test_detects_hot_key_at_frequency_threshold_in_high_cardinality_column(spark):
    df = spark.range(0, 2_000_000, numPartitions=16).selectExpr(
        "IF(id % 100 = 7, -1, id) AS key"
    )
    assert values(profile.hot_partition_keys(df, ["key"]), "key_value") == [-1]


def test_split_points_for_large_integer_keys_are_exact_input_values(spark):
    keys = [2**62 + 2 * index + 1 for index in range(40)]
    splits_df = profile.scan_split_points(
        create_local_dataframe(spark, [(key,) for key in keys], "key long"), ["key"], 4
    )
    assert values(splits_df, "split_value") == [keys[9], keys[19], keys[29]]


@pytest.mark.parametrize("n_rows", [0, 3])
def test_profiles_empty_and_all_null_columns(spark, n_rows):
    df = create_local_dataframe(spark, [(None,)] * n_rows, "`a.b` long")
    assert to_multiset(profile.column_profile(df)) == to_multiset(
        [("a.b", n_rows, n_rows, None, None, None, None)]
    )
    assert to_multiset(profile.approx_column_cardinality(df)) == to_multiset(
        [("a.b", 0, 0)]
    )
    assert profile.scan_split_points(df, ["a.b"], 4).isEmpty()
    assert to_multiset(profile.hot_partition_keys(df, ["a.b"])) == to_multiset(
        [("a.b", None, n_rows)] if n_rows else []
    )


def test_empty_string_is_not_counted_as_null(spark):
    df = create_local_dataframe(
        spark, [("", b""), ("é ", b""), (None, None)], "text string, blob binary"
    )
    assert to_multiset(profile.approx_column_cardinality(df)) == to_multiset(
        [("text", 2, 2), ("blob", 2, 1)]
    )
    assert to_multiset(profile.column_profile(df)) == to_multiset(
        [("text", 3, 1, 2, 3, None, None), ("blob", 3, 1, None, 0, None, None)]
    )
