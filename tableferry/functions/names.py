"""Identifier quoting for Spark expressions, and naming rules for target objects."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_NAME_LENGTH = 64

# Keywords that PostgreSQL 15 doesn't always accept as unquoted identifiers, from its manual's keyword table.
RESERVED_WORDS = tuple("""
    all analyse analyze and any array as asc asymmetric authorization between bigint binary bit boolean both case
    cast char character check coalesce collate collation column concurrently constraint create cross
    current_catalog current_date current_role current_schema current_time current_timestamp current_user dec
    decimal default deferrable desc distinct do else end except exists extract false fetch float for foreign
    freeze from full grant greatest group grouping having ilike in initially inner inout int integer intersect
    interval into is isnull join lateral leading least left like limit localtime localtimestamp national natural
    nchar none normalize not notnull null nullif numeric offset on only or order out outer overlaps overlay
    placing position precision primary real references returning right row select session_user setof similar
    smallint some substring symmetric table tablesample then time timestamp to trailing treat trim true union
    unique user using values varchar variadic verbose when where window with xmlattributes xmlconcat xmlelement
    xmlexists xmlforest xmlnamespaces xmlparse xmlpi xmlroot xmlserialize xmltable
    """.split())

_SINGLE_IDENTIFIER_PATTERN = r"\A`[^`]*`\z"


def quoted(name: str) -> str:
    """Quote ``name`` as a Spark SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Return a column reference that treats ``name`` as a single identifier."""
    return F.expr(quoted(name))


def is_single_identifier(expression: Column) -> Column:
    """Check whether a source expression is a single backtick-quoted identifier."""
    return expression.rlike(_SINGLE_IDENTIFIER_PATTERN)


def target_name(*parts: Column | str) -> Column:
    """Join ``parts`` with underscores and truncate to ``MAX_NAME_LENGTH``."""
    return F.substring(F.concat_ws("_", *parts), 1, MAX_NAME_LENGTH)


def target_key_name() -> Column:
    """Build a key's target name. Source primary keys are all named PRIMARY, so they become ``<table>_pkey``."""
    is_primary = F.expr("constraint_name = 'PRIMARY'")
    return target_name(
        F.when(is_primary, F.expr("table_name || '_pkey'")).otherwise(
            F.col("constraint_name")
        )
    )


def index_name() -> Column:
    """Build an index's target name. Index names are table-scoped in the source but schema-scoped in the target."""
    return target_name("table_name", "index_name")


def sequence_name() -> Column:
    """Build the name of the sequence that replaces a table's auto-increment counter."""
    return F.expr("table_name || '_seq'")


def target_identifier(name: Column) -> Column:
    """Format ``name`` as a target SQL identifier, double-quoting it only when necessary."""
    is_safe_unquoted = name.rlike(
        rf"\A(?!(?:{'|'.join(RESERVED_WORDS)})\z)[a-z_][a-z0-9_]*\z"
    )
    escaped = F.replace(name, F.lit('"'), F.lit('""'))
    return F.when(is_safe_unquoted, name).otherwise(
        F.concat(F.lit('"'), escaped, F.lit('"'))
    )
