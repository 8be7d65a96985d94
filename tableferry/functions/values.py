"""Strict conversion of source values to target types.

Spark casts trim whitespace, truncate fractions and accept partial dates, which would silently alter data.
Strings are therefore validated against the type's format before casting. Expressions are built as SQL
strings, which stays cheap for tables with hundreds of columns.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql.types import DataType, NumericType, StringType

from tableferry.functions.literals import (
    CURRENT_TIMESTAMP_WITH_PRECISION,
    spark_literal,
    unquote,
)

MALFORMED = "malformed"
OUT_OF_RANGE = "out_of_range"
TOO_LONG = "too_long"
OVERSIZE = "oversize"

TIME_TYPE = "interval hour to second"

# Source string formats for each type.
_INTEGER_PATTERN = r"-?[0-9]+"
_DECIMAL_PATTERN = rf"{_INTEGER_PATTERN}(?:\.[0-9]+)?"
_FLOAT_PATTERN = rf"{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]+)?"
_DATE_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME_PATTERN = r"[0-9]{2}:[0-9]{2}:[0-9]{2}"
_MICROSECONDS_PATTERN = r"(?:\.[0-9]{1,6})?"
_BOOLEAN_PATTERN = rf"{_INTEGER_PATTERN}|true|false"

_TIME_OF_DAY_PATTERN = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_DATETIME_TYPES = ("date", "timestamp_ntz")


@dataclass(frozen=True)
class TargetColumn:
    """A target column definition. ``default`` is a SQL literal; ``fractional`` allows fractional seconds in times.

    ``max_bytes`` limits the size of text and binary source values.
    """

    name: str
    target_type: str
    spark_type: str
    default: str | None = None
    fractional: bool = False
    max_bytes: int | None = None

    @property
    def sizes(self) -> list[int]:
        """The target type's parameters: a length, or a precision and scale."""
        return [int(size) for size in re.findall(r"[0-9]+", self.target_type)]

    @property
    def is_integer(self) -> bool:
        is_unsigned_bigint = (self.target_type, self.spark_type) == (
            "numeric",
            "decimal(20,0)",
        )
        return is_unsigned_bigint or self.spark_type in ("smallint", "int", "bigint")

    @property
    def is_wide_decimal(self) -> bool:
        """Whether this is a decimal that Spark can only represent as a string."""
        return self.spark_type == "string" and self.target_type.startswith(
            ("decimal", "numeric")
        )


@dataclass(frozen=True)
class Conversion:
    """SQL for the converted value (null on failure) and the failure reason (None if it cannot fail)."""

    value: str
    reason: str | None = None


def to_utc_sql(timestamp_sql: str) -> str:
    """Build SQL converting a zoned timestamp to TIMESTAMP_NTZ in UTC. A plain cast would use the session zone."""
    return f"(TIMESTAMP_NTZ '1970-01-01' + unix_micros({timestamp_sql}) * INTERVAL '0.000001' SECOND)"


def _full_match_sql(text_sql: str, pattern: str) -> str:
    return rf"{text_sql} RLIKE r'\A(?:{pattern})\z'"


def _convert_if_matches(text_sql: str, pattern: str, value_sql: str) -> Conversion:
    is_well_formed = _full_match_sql(text_sql, pattern)
    reason_sql = f"IF({is_well_formed}, '{OUT_OF_RANGE}', '{MALFORMED}')"
    return Conversion(f"IF({is_well_formed}, {value_sql}, NULL)", reason_sql)


def _finite_or_null(value_sql: str) -> str:
    return f"IF(abs({value_sql}) < double('Infinity'), {value_sql}, NULL)"


def _convert_time_from_text(text_sql: str, allow_fractional: bool) -> Conversion:
    fraction_pattern = _MICROSECONDS_PATTERN if allow_fractional else ""
    hours, minutes = (
        f"try_cast(substr({text_sql}, {start}, 2) AS int)" for start in (1, 4)
    )
    seconds = f"try_cast(substr({text_sql}, 7) AS decimal(8,6))"
    time_sql = (
        f"CAST(make_dt_interval(0, {hours}, {minutes}, {seconds}) AS {TIME_TYPE})"
    )
    return _convert_if_matches(
        text_sql,
        _TIME_PATTERN + fraction_pattern,
        f"IF({_full_match_sql(text_sql, _TIME_OF_DAY_PATTERN + fraction_pattern)}, {time_sql}, NULL)",
    )


def _convert_from_text(text_sql: str, column: TargetColumn) -> Conversion:
    cast_sql = f"try_cast({text_sql} AS {column.spark_type})"
    if column.is_integer:
        return _convert_if_matches(text_sql, _INTEGER_PATTERN, cast_sql)
    if column.spark_type.startswith("decimal"):
        return _convert_if_matches(text_sql, _DECIMAL_PATTERN, cast_sql)
    if column.spark_type in ("float", "double"):
        return _convert_if_matches(text_sql, _FLOAT_PATTERN, _finite_or_null(cast_sql))
    if column.spark_type in ("date", "timestamp_ntz"):
        pattern = (
            _DATE_PATTERN
            if column.spark_type == "date"
            else f"{_DATE_PATTERN} {_TIME_PATTERN}{_MICROSECONDS_PATTERN}"
        )
        return _convert_if_matches(
            text_sql, pattern, f"IF(startswith({text_sql}, '0000'), NULL, {cast_sql})"
        )
    if column.spark_type == TIME_TYPE:
        return _convert_time_from_text(text_sql, column.fractional)
    if column.spark_type == "boolean":
        return _convert_if_matches(text_sql, _BOOLEAN_PATTERN, cast_sql)
    raise ValueError(
        f"Column {column.name!r} cannot be converted to {column.spark_type}."
    )


def _convert_wide_decimal(text_sql: str, column: TargetColumn) -> Conversion:
    """Validate a decimal stored as a string. Too many integer digits, even from rounding up, is an overflow."""
    if len(column.sizes) < 2:
        return _convert_if_matches(text_sql, _DECIMAL_PATTERN, text_sql)
    precision, scale = column.sizes
    integer_digits = max(precision - scale, 0)
    overflow_pattern = rf"-?0*(?:[1-9][0-9]{{{integer_digits}}}|9{{{integer_digits}}}\.9{{{scale}}}[5-9]).*"
    return _convert_if_matches(
        text_sql,
        _DECIMAL_PATTERN,
        f"IF({_full_match_sql(text_sql, overflow_pattern)}, NULL, {text_sql})",
    )


def _convert_to_bit_string(source_sql: str, source_type: str) -> Conversion:
    if source_type == "string":
        return _convert_if_matches(source_sql, "[01]*", source_sql)
    if source_type != "binary":
        return Conversion(f"bin(bigint({source_sql}))")
    # Replace hex digits 0 and 1 first, so the bits emitted by later replacements aren't expanded again.
    bits_sql = f"hex({source_sql})"
    for digit in range(16):
        bits_sql = f"replace({bits_sql}, '{digit:X}', '{digit:04b}')"
    return Conversion(bits_sql)


def _convert_to_text(
    source_sql: str, source_type: str, column: TargetColumn
) -> Conversion:
    if column.target_type == "bit varying":
        return _convert_to_bit_string(source_sql, source_type)
    text_sql = (
        f"hex({source_sql})" if source_type == "binary" else f"string({source_sql})"
    )
    if column.is_wide_decimal:
        return _convert_wide_decimal(text_sql, column)
    if column.target_type.startswith(("char", "varchar")) and column.sizes:
        return Conversion(
            f"IF(length({text_sql}) <= {column.sizes[0]}, {text_sql}, NULL)",
            f"'{TOO_LONG}'",
        )
    return Conversion(text_sql)


def build_conversion(
    source_sql: str, source_dtype: DataType, column: TargetColumn
) -> Conversion:
    """Build the conversion of ``source_sql`` from ``source_dtype`` to the type of ``column``.

    Strings are parsed; typed values only need to fit the target type. Binary values converted to text,
    such as geometries, are hex-encoded. Zoned timestamps are normalized to UTC.
    """
    source_type = source_dtype.simpleString()
    spark_type = column.spark_type
    if source_type == "timestamp":
        source_sql = to_utc_sql(source_sql)
        source_type = "timestamp_ntz"
    if spark_type == "string":
        return _convert_to_text(source_sql, source_type, column)
    if source_type == spark_type:
        return Conversion(source_sql)
    if spark_type == "binary":
        return Conversion(f"binary(string({source_sql}))")

    cast_sql = f"try_cast({source_sql} AS {spark_type})"
    lossless_cast = Conversion(
        f"IF({cast_sql} = {source_sql}, {cast_sql}, NULL)", f"'{OUT_OF_RANGE}'"
    )
    if isinstance(source_dtype, NumericType):
        if column.is_integer:
            return lossless_cast
        if spark_type.startswith("decimal"):
            return Conversion(cast_sql, lossless_cast.reason)
        if spark_type in ("float", "double"):
            return Conversion(_finite_or_null(cast_sql), lossless_cast.reason)
    if source_type in _DATETIME_TYPES and spark_type in _DATETIME_TYPES:
        return lossless_cast
    # JDBC returns tinyint(1) as a boolean, and a time as a timestamp on 1970-01-01.
    if source_type == "boolean":
        return _convert_from_text(f"string(int({source_sql}))", column)
    if source_type in _DATETIME_TYPES and spark_type == TIME_TYPE:
        return _convert_from_text(
            f"replace(string({source_sql}), '1970-01-01 ')", column
        )
    return _convert_from_text(f"string({source_sql})", column)


def default_value(column: TargetColumn, run_time: datetime) -> str:
    """Build SQL for a column's default in its Spark type; null if there is no default or conversion fails."""
    if column.default is None:
        return f"CAST(NULL AS {column.spark_type})"
    if re.fullmatch(CURRENT_TIMESTAMP_WITH_PRECISION, column.default):
        default_text = str(run_time.date() if column.spark_type == "date" else run_time)
    else:
        default_text = unquote(column.default)
    return build_conversion(spark_literal(default_text), StringType(), column).value
