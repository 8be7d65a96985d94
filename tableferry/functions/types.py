"""Mapping of source column types to target and Spark types.

The expressions read the catalog columns ``data_type``, ``character_maximum_length``,
``numeric_precision`` and ``numeric_scale``.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_SPARK_PRECISION = 38

INTEGER_TYPES = ("tinyint", "smallint", "mediumint", "int", "bigint")
DECIMAL_TYPES = ("decimal", "dec", "numeric", "fixed")
TEXT_TYPES = ("tinytext", "text", "mediumtext", "longtext", "enum", "set")
BINARY_TYPES = ("binary", "varbinary", "tinyblob", "blob", "mediumblob", "longblob")
GEOMETRY_TYPES = ("geometry", "multipolygon")

# Entries are (MySQL type names, PostgreSQL type, Spark type). The functions below add the declared
# length, precision and scale. Unlisted types fall back to text.
TYPE_MAPPINGS = (
    (("tinyint", "tinyint unsigned", "smallint", "year"), "smallint", "smallint"),
    (("smallint unsigned", "mediumint", "mediumint unsigned", "int"), "integer", "int"),
    (("int unsigned", "bigint", "unsigned"), "bigint", "bigint"),
    (("bigint unsigned",), "numeric", "decimal(20,0)"),
    (("decimal", "dec"), "decimal", "string"),
    (("numeric", "fixed"), "numeric", "string"),
    (("float", "double", "double precision"), "double precision", "double"),
    (("real",), "real", "float"),
    (("char",), "char", "string"),
    (("varchar",), "varchar", "string"),
    (("datetime", "timestamp"), "timestamp without time zone", "timestamp_ntz"),
    (("time",), "time without time zone", "interval hour to second"),
    (("date",), "date", "date"),
    (BINARY_TYPES, "bytea", "binary"),
    (("bit",), "bit varying", "string"),
    (("boolean", "bool"), "boolean", "boolean"),
)

# Maximum value of each target integer type.
INTEGER_MAXIMUM = {"smallint": 2**15 - 1, "integer": 2**31 - 1, "bigint": 2**63 - 1}

_LENGTH_SQL = "concat_ws('', '(', string(character_maximum_length), ')')"
_PRECISION_SCALE_SQL = (
    "concat_ws('', '(', string(numeric_precision), ',', string(numeric_scale), ')')"
)


def _type_in(names: Iterable[str]) -> str:
    return "data_type IN (" + ", ".join(f"'{name}'" for name in names) + ")"


def has_type(*names: str) -> Column:
    """Check whether the source type exactly matches one of ``names``."""
    return F.expr(_type_in(names))


def target_type(geometry_type: str = "text") -> Column:
    """Return the target database type. Pass ``geometry_type`` if the target has a spatial extension."""
    when_clauses = " ".join(
        f"WHEN {_type_in(names)} THEN '{target}'" for names, target, _ in TYPE_MAPPINGS
    )
    size_suffix_sql = (
        f"CASE WHEN data_type IN ('decimal', 'dec') THEN {_PRECISION_SCALE_SQL} "
        f"WHEN data_type IN ('char', 'varchar') THEN {_LENGTH_SQL} ELSE '' END"
    )
    mapped_type = F.expr(f"CASE {when_clauses} ELSE 'text' END || {size_suffix_sql}")
    return F.when(has_type(*GEOMETRY_TYPES), geometry_type).otherwise(mapped_type)


def spark_type(geometry_type: str = "text") -> Column:
    """Return the Spark type as DDL. Decimals that are unsized or exceed Spark's precision map to string.

    Geometries stay binary if the target has a spatial type.
    """
    geometry_mapping = (
        GEOMETRY_TYPES,
        geometry_type,
        "string" if geometry_type == "text" else "binary",
    )
    when_clauses = " ".join(
        f"WHEN {_type_in(names)} THEN '{dtype}'"
        for names, _, dtype in (*TYPE_MAPPINGS, geometry_mapping)
    )
    fits_decimal_sql = (
        f"numeric_precision <= {MAX_SPARK_PRECISION} AND numeric_scale IS NOT NULL"
    )
    return F.expr(
        f"CASE WHEN {_type_in(DECIMAL_TYPES)} AND {fits_decimal_sql} THEN 'decimal' || {_PRECISION_SCALE_SQL} {when_clauses} ELSE 'string' END"
    )


def type_with_sign() -> Column:
    """Return ``data_type``, appending ``unsigned`` for integers declared unsigned in ``column_type``."""
    is_unsigned = f"{_type_in(INTEGER_TYPES)} AND contains(column_type, 'unsigned')"
    return F.expr(f"IF({is_unsigned}, data_type || ' unsigned', data_type)")


def declared_spark_type(declaration: str) -> str:
    """Return the Spark type for a full declaration, such as a routine's ``decimal(12,2)`` or ``int unsigned``."""
    name = re.match(r"[a-z]*", declaration.lower())[0]
    sizes = [int(size) for size in re.findall(r"[0-9]+", declaration)]
    if name in DECIMAL_TYPES and len(sizes) == 2 and sizes[0] <= MAX_SPARK_PRECISION:
        return f"decimal({sizes[0]},{sizes[1]})"
    if name in INTEGER_TYPES and "unsigned" in declaration:
        name += " unsigned"
    return next((dtype for names, _, dtype in TYPE_MAPPINGS if name in names), "string")
