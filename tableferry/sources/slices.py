"""Splits source tables into slices that are read sequentially, so a restarted copy repeats at most one slice."""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from itertools import pairwise

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tableferry.execution import estimate_size_in_bytes
from tableferry.functions.literals import spark_literal
from tableferry.sources.relations import Relations

# Enough data to keep a large cluster busy for a few minutes.
SLICE_BYTES = 2**40

_FILE = "_metadata.file_name"


@dataclass(frozen=True)
class SlicedTable:
    """A table split into disjoint ``slices``, whose keys identify the rows they cover. ``count`` fetches no rows."""

    slices: Mapping[str, DataFrame]
    count: Callable[[], int]

    @property
    def schema(self) -> StructType:
        return next(iter(self.slices.values())).schema


def build_file_predicates(df: DataFrame, n_slices: int) -> list[str]:
    """Return up to ``n_slices`` predicates that each select a group of files, letting Spark prune the others."""
    try:
        file_names = sorted(
            {path.rpartition("/")[2] for path in df.select(_FILE).inputFiles()}
        )
    except AnalysisException:
        file_names = []
    n_slices = min(n_slices, len(file_names))
    if n_slices <= 1:
        return ["true"]
    split_points = [
        spark_literal(file_names[len(file_names) * i // n_slices])
        for i in range(1, n_slices)
    ]
    inner_ranges = [
        f"{_FILE} >= {low} AND {_FILE} < {high}" for low, high in pairwise(split_points)
    ]
    return [
        f"{_FILE} < {split_points[0]}",
        *inner_ranges,
        f"{_FILE} >= {split_points[-1]}",
    ]


def as_sliced_table(
    source: DataFrame | SlicedTable, slice_bytes: int = SLICE_BYTES
) -> SlicedTable:
    """Slice a DataFrame by file group, using one slice if it has no files. Return a ``SlicedTable`` unchanged."""
    if isinstance(source, SlicedTable):
        return source
    predicates = build_file_predicates(
        source, math.ceil(estimate_size_in_bytes(source) / slice_bytes)
    )
    return SlicedTable(Relations(predicates, source.where), source.count)
