"""Partition key expressions: translation to the target SQL dialect and per-row evaluation."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from tableferry.functions.names import quoted
from tableferry.functions.values import to_utc_sql

# Maps each source date function to the EXTRACT field that replaces it in the target.
EXTRACTED_FIELDS = {"unix_timestamp": "epoch", "year": "year", "to_days": "day"}

# TO_DAYS('1970-01-01') in the source, which counts days from year 0.
DAYS_BEFORE_EPOCH = 719528

_FUNCTION_PATTERN = "|".join(EXTRACTED_FIELDS)


def target_key(source_key: Column) -> Column:
    """Translate a partition key to the target dialect, rewriting only a date function on one backticked column."""
    call_pattern = rf"(?i)\A({_FUNCTION_PATTERN})\(`([^`]*)`\)\z"
    function, argument = (
        F.regexp_extract(source_key, call_pattern, group) for group in (1, 2)
    )
    field_map = F.create_map(
        *(F.lit(item) for pair in EXTRACTED_FIELDS.items() for item in pair)
    )
    extract_expr = F.format_string(
        "EXTRACT(%s FROM %s)", field_map[F.lower(function)], argument
    )
    return F.when(source_key.rlike(call_pattern), extract_expr).otherwise(source_key)


def interval_since_epoch(timestamp: Column) -> Column:
    """Return the exact interval from the Unix epoch to a TIMESTAMP_NTZ, regardless of the session time zone."""
    return timestamp - F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def parse_partition_key(expression: str) -> tuple[str | None, str | None]:
    """Parse a key into ``(date function, column)``: ``(None, column)`` if bare, ``(None, None)`` if unrecognized."""
    identifier_pattern = r"`([^`]+)`|(\w+)"
    if match := re.fullmatch(
        rf"({_FUNCTION_PATTERN})\((?:{identifier_pattern})\)", expression, re.IGNORECASE
    ):
        return match[1].lower(), match[2] or match[3]
    if match := re.fullmatch(identifier_pattern, expression):
        return None, match[1] or match[2]
    return None, None


def key_value(expression: str, corrected: bool = False) -> Column:
    """Evaluate a partition key expression as written in the catalog.

    The target translates ``to_days`` to the day of the month; set ``corrected`` to get the source's day
    count instead. Anything other than a date function or bare column is evaluated as Spark SQL.
    """
    function, column = parse_partition_key(expression)
    if function is None:
        return F.expr(expression if column is None else quoted(column))
    ltz_sql, ntz_sql = (
        f"try_cast({quoted(column)} AS {dtype})"
        for dtype in ("timestamp_ltz", "timestamp_ntz")
    )
    timestamp = F.expr(
        f"IF(typeof({quoted(column)}) = 'timestamp', {to_utc_sql(ltz_sql)}, {ntz_sql})"
    )
    if function == "unix_timestamp":
        return interval_since_epoch(timestamp).cast("decimal(18,6)")
    if function == "year":
        return F.year(timestamp)
    return (
        F.unix_date(timestamp.cast("date")) + DAYS_BEFORE_EPOCH
        if corrected
        else F.dayofmonth(timestamp)
    )
