"""Translates set-based routines and triggers into DataFrame operations.

A function with a single RETURN becomes a Spark SQL function. A BEFORE trigger of SET NEW assignments becomes a
projection. INSERT, UPDATE and DELETE statements in procedures and AFTER triggers become filters and joins. Code with
variables, branches or loops is rejected with a reason and must be ported manually.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tableferry.functions import dialect
from tableferry.functions.dialect import IDENTIFIER_PATTERN, bare_name, whole_match
from tableferry.functions.names import quoted
from tableferry.functions.types import declared_spark_type
from tableferry.operators.changes import (
    ROW_POSITION,
    DmlStatement,
    Context,
    NotPortableError,
    resolve_column,
    check_no_shadowed_columns,
    resolve_table,
)
from tableferry.operators.merge import EVENT, NEW, OLD
from tableferry.sources.relations import Relations

_TRIGGER_ROW_EQUALITY_PATTERN = r"(?<![<>!])=\s*(?:NEW|OLD)\.|\b(?:NEW|OLD)\.\S+\s*="


@dataclass(frozen=True)
class TriggerEvent:
    """When a trigger fires: 'BEFORE' or 'AFTER' a row-level 'INSERT', 'UPDATE' or 'DELETE' on ``table``."""

    timing: str
    event: str
    table: str


@dataclass(frozen=True)
class PortedCode:
    """A ported routine or trigger, or an ``error`` explaining why it must be ported manually.

    A function has a ``result`` (a SQL expression over its parameters) instead of ``changes``. It can be called by name
    in any query.
    """

    object_type: str
    name: str
    changes: tuple[DmlStatement, ...] = ()
    parameters: tuple[str, ...] = ()
    firing: TriggerEvent | None = None
    result: str | None = None
    error: str | None = None


def get_table_triggers(
    ported: Iterable[PortedCode], table: str, timing: str
) -> list[PortedCode]:
    """Return a table's triggers with the given timing, sorted by name because the catalog has no firing order."""
    triggers = (
        code
        for code in ported
        if code.firing and (code.firing.table, code.firing.timing) == (table, timing)
    )
    return sorted(triggers, key=lambda trigger: trigger.name)


def fire_before(
    ported: Iterable[PortedCode], table: str, transitions: DataFrame
) -> DataFrame:
    """Apply a table's BEFORE triggers to its transition rows. As in the source, each assignment sees earlier ones."""
    for trigger in get_table_triggers(ported, table, "BEFORE"):
        for name, expression in trigger.changes[0].assignments:
            column = resolve_column(transitions.schema[NEW].dataType, table, name)
            value = F.when(
                F.col(EVENT) == trigger.firing.event,
                F.expr(f"({expression})").cast(column.dataType),
            )
            current_value = F.expr(f"{NEW}.{quoted(column.name)}")
            transitions = transitions.withColumn(
                NEW,
                F.col(NEW).withField(
                    quoted(column.name), value.otherwise(current_value)
                ),
            )
    return transitions


def _unsupported_statement_error(statement: str) -> NotPortableError:
    return NotPortableError(f"no set operation stands for: {statement.splitlines()[0]}")


def _split_statements(body: str | None, schema: str) -> list[str]:
    """Split a routine or trigger body into statements, stripping its own schema qualifier from names."""
    prefix = rf"(?<![\w.])(?-i:{re.escape(quoted(schema))}|{re.escape(schema)})\."
    sql = dialect.replace_outside_quotes(
        prefix, lambda _: "", dialect.to_spark_sql(body or "")
    )
    block = whole_match(r"BEGIN\b(.*)\bEND", sql)
    if statements := [
        statement
        for statement in dialect.split(";", block[1] if block else sql)
        if statement
    ]:
        return statements
    raise NotPortableError("its body is empty or not disclosed")


def _parse_assignments(sql: str, prefix: str = "") -> tuple[tuple[str, str], ...]:
    matches = [
        whole_match(rf"{prefix}({IDENTIFIER_PATTERN})\s*=(.+)", clause)
        for clause in dialect.split(",", sql)
    ]
    if not all(matches):
        raise _unsupported_statement_error(f"SET {sql}")
    return tuple((bare_name(match[1]), match[2].strip()) for match in matches)


def _parse_dml(statement: str) -> DmlStatement:
    action, *conditions = dialect.split(r"\bWHERE\b", statement)
    insert_pattern = rf"INSERT\s+INTO\s+({IDENTIFIER_PATTERN})\s*\(([^()]+)\)\s*(?:VALUES\s*\((.+)\)|SELECT\s+(.+)\s+FROM\s+({IDENTIFIER_PATTERN}))"
    if len(conditions) > 1 or dialect.find(r"\(\s*SELECT\b", statement):
        raise _unsupported_statement_error(statement)
    if delete := whole_match(rf"DELETE\s+FROM\s+({IDENTIFIER_PATTERN})", action):
        return DmlStatement("DELETE", bare_name(delete[1]), (), *conditions)
    if update := whole_match(rf"UPDATE\s+({IDENTIFIER_PATTERN})\s+SET\s+(.+)", action):
        return DmlStatement(
            "UPDATE", bare_name(update[1]), _parse_assignments(update[2]), *conditions
        )
    if insert := whole_match(insert_pattern, action):
        columns = dialect.split(",", insert[2])
        values = dialect.split(",", insert[3] or insert[4])
        if len(columns) == len(values):
            assignments = tuple(zip(map(bare_name, columns), values, strict=True))
            source_table = insert[5] and bare_name(insert[5])
            return DmlStatement(
                "INSERT",
                bare_name(insert[1]),
                assignments,
                *conditions,
                origin=source_table,
            )
    raise _unsupported_statement_error(statement)


def _parse_parameters(routine: Row) -> dict[str, str]:
    """Map a routine's parameter names to Spark types, in order. Skips position 0, a function's return value."""
    params = [
        param
        for param in routine.params or []
        if param and (param.ordinal_position or 0) > 0
    ]
    if not all(param.param_name and param.param_type for param in params):
        raise NotPortableError("a parameter has no name or no type")
    sorted_params = sorted(params, key=lambda param: param.ordinal_position)
    return {
        param.param_name: declared_spark_type(param.param_type)
        for param in sorted_params
    }


def _analyze_statements(
    statements: Iterable[DmlStatement],
    tables: Mapping[str, DataFrame],
    context: Context,
) -> tuple[DmlStatement, ...]:
    relations = Relations(
        tables, lambda name: tables[name].withColumn(ROW_POSITION, F.lit(0))
    )
    statements = tuple(statements)
    for statement in statements:
        statement.transitions(relations, context)
    return statements


def port_trigger(trigger: Row, tables: Mapping[str, DataFrame]) -> PortedCode:
    """Port a trigger from its plan row."""
    trigger_event = TriggerEvent(
        trigger.trigger_type, trigger.triggering_event, trigger.table_name
    )
    if trigger_event.timing not in ("BEFORE", "AFTER") or trigger_event.event not in (
        "INSERT",
        "UPDATE",
        "DELETE",
    ):
        raise NotPortableError("the catalog doesn't tell when it fires")
    row_aliases = {"INSERT": [NEW], "UPDATE": [OLD, NEW], "DELETE": [OLD]}[
        trigger_event.event
    ]
    transitions = resolve_table(tables, trigger_event.table).selectExpr(
        f"'' AS {EVENT}", *(f"struct(*) AS {alias}" for alias in row_aliases)
    )
    statements = _split_statements(trigger.trigger_body, trigger.schema_name)
    if trigger_event.timing == "AFTER":
        dml_statements = _analyze_statements(
            map(_parse_dml, statements), tables, transitions
        )
        for dml in dml_statements:
            if dml.reads_rows and not dialect.find(
                _TRIGGER_ROW_EQUALITY_PATTERN, dml.condition
            ):
                raise NotPortableError(
                    "no equality ties the rows that it changes to the row that fires it"
                )
        return PortedCode(
            "TRIGGER", trigger.trigger_name, dml_statements, firing=trigger_event
        )

    assignments = ()
    for statement in statements:
        set_match = whole_match(r"SET\s+(.+)", statement)
        if (
            not set_match
            or NEW not in row_aliases
            or dialect.find(r"\bSELECT\b", statement)
        ):
            raise _unsupported_statement_error(statement)
        assignments += _parse_assignments(set_match[1], r"NEW\.")
    dml = DmlStatement(trigger_event.event, trigger_event.table, assignments)
    ported_trigger = PortedCode(
        "TRIGGER", trigger.trigger_name, (dml,), firing=trigger_event
    )
    fire_before([ported_trigger], trigger_event.table, transitions)
    return ported_trigger


def port_procedure(procedure: Row, tables: Mapping[str, DataFrame]) -> PortedCode:
    """Port a procedure from its plan row."""
    parameters = tuple(_parse_parameters(procedure))
    statements = _split_statements(procedure.body_text, procedure.schema_name)
    dml_statements = _analyze_statements(
        map(_parse_dml, statements), tables, dict.fromkeys(parameters)
    )
    return PortedCode("PROCEDURE", procedure.object_name, dml_statements, parameters)


def port_function(
    spark: SparkSession, function: Row, tables: Mapping[str, DataFrame]
) -> PortedCode:
    """Register a function as a SQL UDF of the same name. Spark rewrites a subquery in it as one join for all calls."""
    statement, *extra_statements = _split_statements(
        function.body_text, function.schema_name
    )
    return_match = whole_match(r"RETURN\b(.+)", statement)
    parameters = _parse_parameters(function)
    if extra_statements or not return_match:
        raise _unsupported_statement_error(statement)

    def replace_with_temp_view(match: re.Match[str]) -> str:
        table = bare_name(match["table"])
        if table not in tables:
            return match[0]
        check_no_shadowed_columns(parameters, tables[table], table)
        view_name = f"ferry_table_{uuid.uuid4().hex}"
        tables[table].createTempView(view_name)
        return match["lead"] + view_name

    body = dialect.replace_outside_quotes(
        rf"(?P<lead>\b(?:FROM|JOIN)\s+)(?P<table>{IDENTIFIER_PATTERN})",
        replace_with_temp_view,
        return_match[1].strip(),
    )
    signature = ", ".join(
        f"{quoted(name)} {spark_type}" for name, spark_type in parameters.items()
    )
    returns_clause = (
        f"RETURNS {declared_spark_type(function.return_type)}"
        if function.return_type
        else ""
    )
    name = function.object_name
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {quoted(name)}({signature}) {returns_clause} RETURN {body}"
    )
    return PortedCode("FUNCTION", name, parameters=tuple(parameters), result=body)
