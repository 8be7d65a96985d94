"""Tests that broadcast and salted lookup joins return the same rows, and that salting reduces skew."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from tableferry.cli import jobs
from tableferry.execution import materialize
from tableferry.operators import lookup
from tableferry.operators.lookup import Lookup, join_lookups
from tableferry.statements import load_statement
from tests.helpers import assert_matches_sql, to_multiset, final_plan, settings


@pytest.fixture
def nothing_fits_a_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookup, "MAX_BROADCAST_BYTES", -1)
    monkeypatch.setattr(lookup, "ROWS_PER_SALT", 20)
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        yield


def skewed_key(row_id):
    return [0, None, row_id][row_id % 3]


def doubled_even_keys(spark):
    """Join a lookup of doubled even keys to a skewed table where a third of the keys are 0 and a third are null."""
    skewed_df = spark.range(0, 30_000, numPartitions=64).selectExpr(
        "id", "array(0, NULL, id)[id % 3] AS k"
    )
    keys_df = materialize(spark.range(0, 30_000, 2).toDF("key_0"))
    return join_lookups(skewed_df, {"doubled": Lookup(["k"], keys_df, "2 * key_0")})


EXPECTED = to_multiset(
    (n, key, None if key is None or key % 2 else 2 * key)
    for n in range(30_000)
    for key in [skewed_key(n)]
)


def test_small_lookup_avoids_shuffle(spark):
    actual_df = doubled_even_keys(spark)
    assert to_multiset(actual_df) == EXPECTED and "hashpartitioning" not in final_plan(
        actual_df
    )


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
def test_salting_distributes_hot_and_null_keys_across_partitions(spark):
    actual_df = doubled_even_keys(spark)
    assert to_multiset(actual_df) == EXPECTED and "SortMergeJoin" in final_plan(
        actual_df
    )
    rows_per_partition = Counter(
        partition_id
        for partition_id, _ in actual_df.select(
            F.spark_partition_id(), "doubled"
        ).collect()
    )
    assert len(rows_per_partition) == 8 and max(rows_per_partition.values()) < 7000


@pytest.mark.usefixtures("nothing_fits_a_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "validate_unique",
        "validate_foreign_key",
        "orphan_cascade",
        "rehearsal_sample",
        "stream_foreign_key",
    ],
)
def test_jobs_match_reference_sql_when_salted(spark, small_extract, name):
    assert_matches_sql(
        jobs()[name](spark, small_extract), load_statement(name), small_extract
    )
