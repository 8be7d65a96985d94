"""Table partition layouts, read from the plan. A single table's layout is small enough to inline as literals."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterable, Sequence
from dataclasses import asdict, dataclass, fields
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession

from tableferry.catalog.partitions import PARTITION_METHODS, SUBPARTITION_METHODS
from tableferry.execution import collect_metadata, create_local_dataframe

PARTITION = "partition_name"
SUBPARTITION = "subpartition_name"

# Well above the source database's limit of 8,192 partitions per table.
MAX_PARTITIONS = 100_000


@dataclass(frozen=True)
class Partition:
    """A leaf partition, with the fields of its plan row.

    ``partition_description`` holds a list's values or a range's exclusive upper bound. A range without a
    ``lower_bound`` starts where the previous range ends. A list without values is the default partition.
    """

    partition_name: str
    partition_description: str | None = None
    lower_bound: str | None = None
    is_default: bool = False
    partition_position: int | None = None
    subpartition_name: str | None = None
    subpartition_position: int | None = None

    @classmethod
    def from_row(cls, row: Row) -> Partition:
        values = row.asDict()
        return cls(
            **{
                field.name: values[field.name]
                for field in fields(cls)
                if field.name in values
            }
        )


@dataclass(frozen=True)
class Layout:
    """A table's partition layout. If ``subkey`` is set, each partition is hash-subpartitioned on that key.

    ``corrected`` routes rows with the source database's semantics: ``to_days`` counts days, and a null key
    goes to the lowest range.
    """

    method: str
    key: str
    partitions: tuple[Partition, ...]
    subkey: str | None = None
    corrected: bool = False

    @property
    def labels(self) -> list[str]:
        """The partition label columns added by routing."""
        return [PARTITION, SUBPARTITION] if self.subkey else [PARTITION]

    @property
    def leaves(self) -> list[Partition]:
        """The partitions that can hold rows. In a two-level layout, these are the named subpartitions."""
        return [
            part
            for part in self.partitions
            if not self.subkey or part.subpartition_name is not None
        ]

    def declared(self, spark: SparkSession) -> DataFrame:
        """Return one row of partition labels per leaf partition."""
        names = {
            tuple(getattr(leaf, column) for column in self.labels)
            for leaf in self.leaves
        }
        return create_local_dataframe(
            spark,
            sorted(names),
            ", ".join(f"{column} string" for column in self.labels),
        )

    def to_note(self) -> dict[str, Any]:
        return asdict(self)

    @classmethod
    def from_note(cls, metadata: dict[str, Any]) -> Layout:
        return cls(
            **{
                **metadata,
                "partitions": tuple(
                    Partition(**part) for part in metadata["partitions"]
                ),
            }
        )


def read_partitions(plan_df: DataFrame) -> tuple[Partition, ...]:
    """Collect the partitions from a single table's plan rows."""
    return tuple(map(Partition.from_row, collect_metadata(plan_df, MAX_PARTITIONS)))


def _most_common_value(values: Iterable[str | None]) -> str | None:
    """Return the most common non-null value. Plan rows repeat a table's method and key, but some may lack them."""
    counts = Counter(value for value in values if value is not None)
    return min(counts, key=lambda value: (-counts[value], value), default=None)


def parse_layout(
    plan_rows: Sequence[Row],
    corrected: bool = False,
    can_evaluate: Callable[[str], bool] = lambda _: True,
) -> tuple[Layout | None, str | None]:
    """Parse a table's plan rows into a layout, plus a warning if an unsupported method or key drops a level."""
    if not plan_rows:
        return None, None
    method, key, submethod, subkey = (
        _most_common_value(
            row[f"{level}_{suffix}"]
            for row in plan_rows
            if row[f"{level}_name"] is not None
        )
        for level in ("partition", "subpartition")
        for suffix in ("method", "expression")
    )
    if method not in PARTITION_METHODS or key is None or not can_evaluate(key):
        return (
            None,
            f"partitioning by {method} on {key} is not supported; the table is stored in one piece",
        )
    partitions = tuple(map(Partition.from_row, plan_rows))
    if (
        submethod in SUBPARTITION_METHODS
        and subkey is not None
        and can_evaluate(subkey)
    ):
        return Layout(method, key, partitions, subkey, corrected), None
    warning = f"subpartitioning by {submethod} on {subkey} is not supported; only partitions are kept"
    return Layout(method, key, partitions, None, corrected), (
        warning if submethod else None
    )


def build_range_plan_rows(
    spark: SparkSession,
    key: str,
    ranges: Iterable[tuple[str, str, str]],
    default_name: str,
) -> DataFrame:
    """Build plan rows for user-defined ranges and a default partition.

    Each range is a tuple of name, inclusive lower bound and exclusive upper bound. Bounds are SQL literals,
    such as ``'2010-01-01'`` (including the quotes), or MINVALUE and MAXVALUE.
    """
    rows = [("RANGE", key, *range_spec, False) for range_spec in ranges]
    return create_local_dataframe(
        spark,
        [*rows, ("RANGE", key, default_name, None, None, True)],
        "partition_method string, partition_expression string, partition_name string, "
        "lower_bound string, partition_description string, is_default boolean",
    )
