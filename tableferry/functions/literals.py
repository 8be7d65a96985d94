"""SQL literals in catalog text: column defaults, partition bounds and enum or set members."""

from __future__ import annotations

import json
import re
from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

CURRENT_TIMESTAMP = "CURRENT_TIMESTAMP"
CURRENT_TIMESTAMP_WITH_PRECISION = r"CURRENT_TIMESTAMP(?:\([0-6]?\))?"

_QUOTED_LITERAL_PATTERN = r"'(?:[^']|'')*'"


def default_literal(default: Column, corrected: bool = False) -> Column:
    """Convert an unquoted column default to a SQL literal for the target.

    Integers and CURRENT_TIMESTAMP are unchanged; everything else is quoted. Text containing a backslash becomes
    an escape string. With ``corrected``, CURRENT_TIMESTAMP may also specify a precision.
    """
    timestamp_pattern = (
        CURRENT_TIMESTAMP_WITH_PRECISION if corrected else CURRENT_TIMESTAMP
    )
    opening_quote = F.when(default.contains("\\"), "E'").otherwise("'")
    literal = F.concat(
        opening_quote, F.regexp_replace(default, r"['\\]", "$0$0"), F.lit("'")
    )
    return F.when(
        default.rlike(rf"\A(?:-?[0-9]+|{timestamp_pattern})\z"), default
    ).otherwise(literal)


def unquote(literal: str) -> str:
    """Unquote and unescape a SQL string literal. Any other input is returned unchanged."""
    if re.fullmatch("E" + _QUOTED_LITERAL_PATTERN, literal):
        return unquote(literal[1:]).replace("\\\\", "\\")
    if re.fullmatch(_QUOTED_LITERAL_PATTERN, literal):
        return literal[1:-1].replace("''", "'")
    return literal


def members(column_type: str) -> tuple[str, ...]:
    """Parse the members of an enum or set type definition."""
    return tuple(
        unquote(item) for item in re.findall(_QUOTED_LITERAL_PATTERN, column_type)
    )


def split_literal_list(text: str) -> list[str]:
    """Split a comma-separated list of literals, ignoring commas inside quotes."""
    return [
        item.strip()
        for item in re.findall(rf"(?:{_QUOTED_LITERAL_PATTERN}|[^,])+", text)
    ]


def _element_type(values: list) -> str:
    sample = next((value for value in values if value is not None), "")
    if isinstance(sample, list):
        return f"array<{_element_type([value for inner in values for value in inner])}>"
    if isinstance(sample, int):
        return (
            "bigint"
            if all(abs(value or 0) < 2**63 for value in values)
            else "decimal(38,0)"
        )
    return {str: "string", date: "date", datetime: "timestamp_ntz"}[type(sample)]


def _array_literal(values: list) -> str:
    """Build an array from JSON, which Spark constant-folds. Thousands of separate literals slow down planning."""
    json_text = json.dumps(
        values, default=lambda value: value.isoformat(), ensure_ascii=False
    )
    return f"from_json({spark_literal(json_text)}, 'array<{_element_type(values)}>')"


def spark_literal(value: str | bytes | int | date | list | None) -> str:
    """Format a Python value as a Spark SQL literal. None becomes a string-typed NULL."""
    if value is None:
        return "string(NULL)"
    if isinstance(value, str):
        # The dollar sign is escaped too, because Spark substitutes ${...} even inside quotes.
        return (
            "'"
            + re.sub(r"['\\$]", lambda match: f"\\u{ord(match[0]):04x}", value)
            + "'"
        )
    if isinstance(value, bytes):
        return f"X'{value.hex()}'"
    if isinstance(value, list):
        return _array_literal(value)
    if isinstance(value, datetime):
        return f"TIMESTAMP_NTZ '{value}'"
    if isinstance(value, date):
        return f"DATE '{value}'"
    return str(value)
