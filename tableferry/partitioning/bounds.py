"""Parses partition bounds into the partition key's type. As strings, '11' would sort before '6'."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql.types import DataType, NumericType

from tableferry.functions.literals import unquote
from tableferry.partitioning.layout import Partition

MINVALUE = "MINVALUE"
MAXVALUE = "MAXVALUE"

Value = int | str | date | datetime

_QUOTED_LITERAL_PARSERS = {
    "string": str,
    "date": date.fromisoformat,
    "timestamp": datetime.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
}


def is_integer(literal: str) -> bool:
    """Return whether a bound is an unquoted integer literal."""
    return re.fullmatch(r"-?[0-9]+", literal) is not None


def parse_bound(literal: str | None, key_type: DataType) -> Value | None:
    """Parse a literal as a value of ``key_type``, or return None if it is invalid."""
    if literal is None:
        return None
    if isinstance(key_type, NumericType):
        return int(literal) if is_integer(literal) else None
    parser = _QUOTED_LITERAL_PARSERS.get(key_type.simpleString())
    unquoted = unquote(literal)
    try:
        return parser(unquoted) if parser and unquoted != literal else None
    except ValueError:
        return None


@dataclass(frozen=True)
class Intervals:
    """The key space split at the ``cuts`` boundaries. A key with ``i`` boundaries at or below it maps to ``names[i]``."""

    cuts: list[Value]
    names: list[str | None]

    def between(self, lower: Value, upper: Value) -> set[str]:
        """Return the partitions that overlap the key range from ``lower`` to ``upper``, inclusive."""
        return set(
            self.names[
                bisect_right(self.cuts, lower) : bisect_right(self.cuts, upper) + 1
            ]
        ) - {None}


# Bounds are compared as (rank, value), so that MINVALUE sorts before every value and MAXVALUE after.
_BOTTOM, _TOP = (-1, None), (1, None)


def _bound_sort_key(
    literal: str | None, key_type: DataType
) -> tuple[int, Value | None] | None:
    if literal in (MINVALUE, MAXVALUE):
        return _BOTTOM if literal == MINVALUE else _TOP
    value = parse_bound(literal, key_type)
    return None if value is None else (0, value)


def get_default_partition_name(partitions: Sequence[Partition]) -> str | None:
    """Return the name of the partition marked as the default, if any."""
    return min(
        (part.partition_name for part in partitions if part.is_default), default=None
    )


def build_range_intervals(
    partitions: Sequence[Partition], key_type: DataType
) -> Intervals:
    """Build the intervals of a range layout. Keys outside all ranges go to the default partition, if any.

    Source ranges without a valid upper bound are skipped. If two share a bound, the first by name is used.
    Ranges with both bounds are user-defined, so invalid or overlapping ones raise ``ValueError``.
    """
    ranges = []
    for part in partitions:
        lower = _bound_sort_key(part.lower_bound, key_type)
        upper = _bound_sort_key(part.partition_description, key_type)
        if part.lower_bound is not None and not (lower and upper and lower < upper):
            raise ValueError(
                f"Partition {part.partition_name!r} has no valid {key_type.simpleString()} range."
            )
        if upper:
            ranges.append((upper, part.partition_name, lower))

    default_name = get_default_partition_name(partitions)
    upper_bounds: list[tuple] = []
    previous_upper = _BOTTOM
    for upper, name, lower in sorted(
        set(ranges), key=lambda range_spec: range_spec[:2]
    ):
        if lower and lower < previous_upper:
            raise ValueError(
                f"Partition {name!r} overlaps partition {upper_bounds[-1][1]!r}."
            )
        if lower and lower > previous_upper:
            upper_bounds.append((lower, default_name))
        if upper > previous_upper:
            upper_bounds.append((upper, name))
            previous_upper = upper
    if previous_upper != _TOP:
        upper_bounds.append((_TOP, default_name))
    return Intervals(
        [value for (_, value), _ in upper_bounds[:-1]],
        [name for _, name in upper_bounds],
    )
