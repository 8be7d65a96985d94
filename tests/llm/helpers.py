"""Helpers for building small test corpora. All generated text is synthetic."""

import random
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import functions as F

from tableferry.execution import create_local_dataframe
from tests.helpers import to_multiset

DOCUMENTS_SCHEMA = "doc_id long, text string"

_SYLLABLES = "ba ce di fo gu ha ke li mo nu pa re si to vu wa".split()


def words(generator: random.Random, count: int) -> list[str]:
    return [
        "".join(generator.choices(_SYLLABLES, k=generator.randint(1, 4)))
        for _ in range(count)
    ]


def prose(generator: random.Random, n_lines: int = 1) -> str:
    def make_sentence() -> str:
        return " ".join(words(generator, generator.randint(4, 14))).capitalize() + "."

    return "\n".join(
        " ".join(make_sentence() for _ in range(generator.randint(1, 3)))
        for _ in range(n_lines)
    )


def documents(spark, texts, partitions=3):
    """Build a documents DataFrame from ``(doc_id, text)`` pairs or plain texts, which use their index as the ID."""
    rows = [
        text if isinstance(text, tuple) else (index, text)
        for index, text in enumerate(texts)
    ]
    return create_local_dataframe(spark, rows, DOCUMENTS_SCHEMA).repartition(partitions)


def with_extra_columns(df, names: str):
    """Add literal columns to test for name collisions with an operator's internal columns."""
    return df.withColumns({name: F.lit(f"own {name}") for name in names.split()})


def read_parquet_rows(data_dir, table):
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def assert_matches_corpus_sql(result, sql, data_dir):
    connection = duckdb.connect()
    for name in ("documents", "benchmark", "pages", "conversations"):
        connection.register(name, pq.read_table(Path(data_dir, f"{name}.parquet")))
    cursor = connection.execute(sql)
    assert result.columns == [column[0] for column in cursor.description]
    expected = to_multiset(cursor.fetchall())
    actual = to_multiset(result)
    assert (list(actual - expected)[:5], list(expected - actual)[:5]) == ([], [])


def fail_first_attempt(func):
    """Wrap a generator function so that each task's first attempt fails after yielding all of its output."""

    def wrapper(*args):
        yield from func(*args)
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("This task is lost on purpose.")

    return wrapper
