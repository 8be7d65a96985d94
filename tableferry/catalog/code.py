"""Catalog relations for views, routines and triggers. Their SQL is kept unchanged in the source dialect."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tableferry.sources.relations import SCHEMA_KEY, RawCatalog

# MySQL triggers always refer to the two row versions as NEW and OLD.
REFERENCING_CLAUSE = "REFERENCING NEW AS NEW OLD AS OLD"

# Ordinal position 0 is a function's return value, not a parameter.
_PARAMETERS_SQL = """
    transform(
        filter(params, p -> p.ordinal_position > 0),
        p -> struct(p.ordinal_position, concat_ws(' ', p.param_mode, p.param_name, p.param_type) AS text))"""

_HEADER_SQL = """
    concat_ws(' ', 'CREATE', object_type, object_name, '(', array_join(parameters, ', '), ')',
              IF(object_type = 'FUNCTION', concat_ws(' ', 'RETURNS', return_type), NULL))"""


def build_routine_headers(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return every function and procedure with its ordered ``parameters``, ``header`` and ``body_bytes``.

    Parameters are looked up by routine name, so a function and a procedure with the same name share them unless
    ``corrected`` is set. Each window partition has at most those two rows. Body sizes are computed before the
    window's shuffle, so bodies are not shuffled when the caller only needs sizes.
    """
    routines = raw.user("code").where("object_type IN ('FUNCTION', 'PROCEDURE')")
    routines = routines.selectExpr(
        "*", "octet_length(body_text) AS body_bytes", f"{_PARAMETERS_SQL} AS own"
    )
    if corrected:
        parameters = F.coalesce("own", F.array())
    else:
        parameters = F.flatten(
            F.collect_list("own").over(Window.partitionBy(*SCHEMA_KEY, "object_name"))
        )
    with_parameters = routines.withColumn(
        "parameters", F.sort_array(parameters).getField("text")
    ).drop("own")
    return with_parameters.withColumn("header", F.expr(_HEADER_SQL))


def get_catalog_routines(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return the rows of ``build_routine_headers`` that have parameters, or all rows if ``corrected`` is set."""
    routines = build_routine_headers(raw, corrected)
    return routines if corrected else routines.where("size(parameters) > 0")


def catalog_functions(raw: RawCatalog, corrected: bool = False) -> DataFrame:
    """Return each routine's full source text, reconstructed from its parameters and body."""
    return get_catalog_routines(raw, corrected).selectExpr(
        *SCHEMA_KEY,
        "object_name AS function_name",
        "object_type = 'PROCEDURE' AS is_procedure",
        "concat_ws(' ', header, body_text) AS source",
    )


def catalog_views(raw: RawCatalog) -> DataFrame:
    """Return each view with its SQL definition."""
    views = raw.user("code").where("object_type = 'VIEW'")
    return views.selectExpr(
        *SCHEMA_KEY, "object_name AS view_name", "body_text AS definition"
    )


def catalog_triggers(raw: RawCatalog) -> DataFrame:
    """Return each trigger with its table, timing, event and body. MySQL has no conditional triggers."""
    triggers = raw.user("code").where("object_type = 'TRIGGER'")
    return triggers.selectExpr(
        *SCHEMA_KEY,
        "event_table AS table_name",
        "object_name AS trigger_name",
        "action_timing AS trigger_type",
        "event_manipulation AS triggering_event",
        "action_orientation = 'ROW' AS for_each_row",
        "string(NULL) AS when_clause",
        f"'{REFERENCING_CLAUSE}' AS referencing_names",
        "body_text AS trigger_body",
    )
