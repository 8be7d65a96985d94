"""Tests that retrying partially completed tasks does not drop or duplicate rows."""

import pytest
from pyspark import TaskContext

from tableferry.operators import identity, merge
from tableferry.partitioning import tables
from tableferry.partitioning.layout import Layout, Partition
from tableferry.sources.quarantine import read_quarantine
from tests.helpers import to_multiset, values

N_ROWS = 50_000


@pytest.fixture
def flaky(spark):
    """Return a DataFrame whose tasks each fail on their first attempt, after yielding one batch."""

    def fail_once(batches):
        for batch in batches:
            yield batch
            if TaskContext.get().attemptNumber() == 0:
                raise RuntimeError("executor lost")

    df = spark.range(0, N_ROWS, numPartitions=2).selectExpr(
        "id", "IF(id % 2 = 0, NULL, -id) AS n"
    )
    return df.mapInArrow(fail_once, df.schema)


def test_partitioned_write_is_retry_safe(flaky, store):
    tables.partitioned_write(
        flaky,
        Layout("RANGE", "n", (Partition("low", "-100"), Partition("high", "0"))),
        store,
    )
    assert sorted(
        values(store.read(), "id") + values(read_quarantine(store), "original.id")
    ) == list(range(N_ROWS))


def test_identity_assign_is_retry_safe(flaky, store):
    identity.identity_assign(flaky, "id", "n", 0, store)
    assert to_multiset(store.read().select("id", "n")) == to_multiset(
        (key, -key if key % 2 else key // 2) for key in range(N_ROWS)
    )


def test_upsert_is_retry_safe(spark, flaky, store):
    merge.upsert(spark.range(100).selectExpr("id", "-50L AS n"), "id", ["n"], 0, store)
    merge.upsert(flaky.dropna(), "id", ["n"], 1, store)
    expected = dict.fromkeys(range(100), -50) | {
        key: -key for key in range(1, N_ROWS, 2) if not 50 < key < 100
    }
    assert to_multiset(store.read().select("id", "n")) == to_multiset(expected.items())
