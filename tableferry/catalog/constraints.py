"""Check, primary key, unique and foreign key constraints. The source has no deferrable constraints."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.functions.names import target_key_name, target_identifier, target_name
from tableferry.functions.types import has_type
from tableferry.sources.relations import SCHEMA_KEY, TABLE_KEY, RawCatalog

IS_KEY = "constraint_type IN ('PRIMARY KEY', 'UNIQUE')"
IS_FOREIGN_KEY = "constraint_type = 'FOREIGN KEY'"

# CHECK templates that emulate enum and set types in the target, formatted with a column and its allowed values.
ENUM_CONDITION = "(%s IN %s)"
SET_CONDITION = "(string_to_array(%s, ',') <@ ARRAY[%s])"


def _non_deferrable_columns() -> list[Column]:
    return [F.lit(False).alias("deferrable"), F.lit(False).alias("deferred")]


def _declared_checks(raw: RawCatalog, corrected: bool) -> DataFrame:
    constraints = raw.user("constraints").withColumnRenamed("check_clause", "condition")
    check_clauses = constraints.where("condition IS NOT NULL")
    if corrected:
        return check_clauses.where("constraint_type = 'CHECK' AND is_enforced = 'YES'")
    join_keys = [*SCHEMA_KEY, "constraint_name"]
    return constraints.drop("condition").join(
        check_clauses.select(*join_keys, "condition").distinct(), join_keys
    )


def _enum_and_set_checks(raw: RawCatalog, corrected: bool) -> DataFrame:
    column = target_identifier(F.col("column_name"))
    set_pattern = r"(?s)\Aset\((.*)\)\z" if corrected else r"\Aset\(([^)]*)\)\z"
    enum_check = F.format_string(
        ENUM_CONDITION, column, F.substr("column_type", F.lit(len("enum") + 1))
    )
    set_check = F.format_string(
        SET_CONDITION, column, F.regexp_replace("column_type", set_pattern, "$1")
    )
    derived_columns = {
        "constraint_name": target_name(
            "table_name", "column_name", "data_type", F.lit("chk")
        ),
        "condition": F.when(has_type("enum"), enum_check).otherwise(set_check),
    }
    return (
        raw.base_table_columns()
        .where(has_type("enum", "set"))
        .withColumns(derived_columns)
    )


def catalog_checks(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return declared checks and generated checks for enum and set columns, which the target stores as text.

    Source check names are schema-scoped, so a clause applies to every constraint with that name. With
    ``corrected``, it applies only to its own table and only if enforced, and set members may contain parentheses.
    """
    columns = [*TABLE_KEY, "constraint_name", *_non_deferrable_columns(), "condition"]
    declared_checks = _declared_checks(raw, corrected).select(*columns)
    return declared_checks.unionByName(
        _enum_and_set_checks(raw, corrected).select(*columns)
    ).distinct()


def _get_key_columns(raw: RawCatalog, condition: str) -> DataFrame:
    key_columns = (
        raw.user("constraints").where(condition).select("*", F.inline("key_columns"))
    )
    return key_columns.withColumnRenamed("ordinal_position", "position")


def catalog_keys(raw: RawCatalog) -> DataFrame:
    """Return primary and unique key columns with their target constraint names."""
    return _get_key_columns(raw, IS_KEY).select(
        *TABLE_KEY,
        target_key_name().alias("constraint_name"),
        *_non_deferrable_columns(),
        "column_name",
        "position",
        F.expr("constraint_type = 'PRIMARY KEY' AS is_primary"),
    )


def catalog_foreign_keys(raw: RawCatalog) -> DataFrame:
    """Return one row per foreign key column, with its referenced column and delete rule."""
    key_columns = _get_key_columns(raw, IS_FOREIGN_KEY).where(
        "referenced_column IS NOT NULL"
    )
    return key_columns.select(
        *TABLE_KEY,
        "constraint_name",
        *_non_deferrable_columns(),
        "delete_rule",
        "column_name",
        "position",
        *(
            F.col(f"referenced_{suffix}").alias(f"remote_{suffix}")
            for suffix in ("schema", "table", "column")
        ),
    )
