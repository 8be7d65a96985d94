"""Scalable global ordering: clustered file layouts and consecutive row numbers."""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import collect_metadata, materialize, create_local_dataframe
from tableferry.functions.names import named
from tableferry.sources.store import ROWS, Store

ROW_NO = "ferry_row_no"
FILE_NO = "ferry_file_no"

# Cluster even small tables into this many files so that lookups benefit from file skipping.
MIN_RANGES = 8


@dataclass(frozen=True)
class IndexPart:
    """One column or expression of an index. Nulls sort as the largest value, matching the target database."""

    text: str
    descend: bool = False
    is_expression: bool = False

    def order(self) -> Column:
        column = F.expr(self.text) if self.is_expression else named(self.text)
        return column.desc_nulls_first() if self.descend else column.asc_nulls_last()


def _file_sort_key(file_name: str) -> tuple[int, int]:
    """Parse the task ID and per-task file counter from a Spark part file name."""
    task_id, file_counter = re.fullmatch(
        r"part-(\d+)-.*[-.]c(\d+)\..*", file_name
    ).groups()
    return int(task_id), int(file_counter)


def add_row_positions(stored_df: DataFrame) -> tuple[DataFrame, int]:
    """Return the rows of a single Parquet write with 1-based ``ROW_NO`` and ``FILE_NO``, plus the row count.

    A row number is the row's position in its file plus the row count of all preceding files. Only the per-file
    offsets are collected and broadcast, subject to a size limit; the rows are not shuffled.
    """
    indexed_df = stored_df.selectExpr(
        "*", "_metadata.file_name AS ferry_file", "_metadata.row_index AS ferry_index"
    )
    row_counts = dict(collect_metadata(indexed_df.groupBy("ferry_file").count()))
    file_names = sorted(row_counts, key=_file_sort_key)
    offsets = list(accumulate((row_counts[name] for name in file_names), initial=0))
    offsets_df = create_local_dataframe(
        stored_df.sparkSession,
        [
            (name, file_index + 1, offsets[file_index] + 1)
            for file_index, name in enumerate(file_names)
        ],
        f"ferry_file string, {FILE_NO} int, ferry_start bigint",
    )
    joined_df = indexed_df.join(F.broadcast(offsets_df), "ferry_file")
    numbered_df = joined_df.withColumn(ROW_NO, F.expr("ferry_start + ferry_index"))
    return numbered_df.drop("ferry_file", "ferry_index", "ferry_start"), offsets[-1]


def number_rows(df: DataFrame, *sort_columns: Column) -> tuple[DataFrame, int]:
    """Return ``df`` with consecutive ``ROW_NO`` values in the given sort order, plus the row count.

    An unpartitioned window would sort in a single task. This materializes a range-partitioned sort instead,
    which also pins the sampled range bounds and keeps row numbers stable after executor loss.
    """
    numbered_df, n_rows = add_row_positions(materialize(df.orderBy(*sort_columns)))
    return numbered_df.drop(FILE_NO), n_rows


def _tie_breaker(df: DataFrame) -> Column:
    """Return the Parquet row index, falling back to a row hash. Both are stable across task retries."""
    try:
        df.select("_metadata.row_index")
    except AnalysisException:
        return F.xxhash64("*")
    return F.col("_metadata.row_index")


def clustered(
    df: DataFrame, index: Sequence[IndexPart], partition_by: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort ``df`` by ``partition_by``, then ``index``. Ranges overlap only at their bounds.

    The number of ranges follows the number of input splits, so file sizes stay stable as the table grows. An
    extra sort key breaks ties, allowing rows with a hot key to span multiple ranges.
    """
    n_ranges = max(df.rdd.getNumPartitions(), MIN_RANGES)
    sort_columns = [*partition_by, *(part.order() for part in index), "ferry_spread"]
    salted_df = df.withColumn("ferry_spread", _tie_breaker(df))
    return (
        salted_df.repartitionByRange(n_ranges, *sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop("ferry_spread")
    )


def index_layout(df: DataFrame, index: Sequence[IndexPart], store: Store) -> DataFrame:
    """Write a table clustered on an index so that lookups can skip most files using Parquet statistics.

    Returns the stored rows with their row and file numbers.
    """
    store.replace({ROWS: store.write(clustered(df, index))})
    return add_row_positions(store.read())[0]
