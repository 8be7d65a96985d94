"""Builds a schema's views over its migrated tables. View definitions must be SQL that Spark accepts."""

from __future__ import annotations

import re
from collections import ChainMap
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import SPARK_ERRORS, map_concurrently, summarize_error
from tableferry.functions import dialect
from tableferry.functions.arithmetic import SourceArithmetic
from tableferry.functions.names import quoted
from tableferry.sources.relations import Relations


@dataclass(frozen=True)
class View:
    """A view's DataFrame and row count, or the error that prevented it from being built."""

    rows: DataFrame | None = None
    n_rows: int | None = None
    error: str | None = None


def _qualified_name_pattern(schema: str) -> str:
    return rf"(?<!\.)(?-i:{re.escape(quoted(schema))})\.(?P<name>{dialect.BACKTICKED_PATTERN})"


def _names(pattern: str, sql: str) -> set[str]:
    return {dialect.bare_name(match["name"]) for match in dialect.find(pattern, sql)}


def _build_query(
    spark: SparkSession, query: str, schema: str, relations: Mapping[str, DataFrame]
) -> DataFrame:
    """Build a DataFrame from ``query`` over ``relations``. Wrapping it in a subquery rules out DDL and DML."""
    if not query:
        raise ValueError("the source does not disclose its definition")
    source_names = _names(
        rf"\b(?:from|join)[\s(]+{_qualified_name_pattern(schema)}", query
    )
    if missing := sorted(name for name in source_names if name not in relations):
        raise ValueError(
            f"it reads {', '.join(missing)}, which is missing, switched off or failed"
        )

    def unqualify(match: re.Match[str]) -> str:
        return (
            match["name"] if dialect.bare_name(match["name"]) in relations else match[0]
        )

    def escape_braces(sql: str) -> str:
        return sql.replace("{", "{{").replace("}", "}}")

    referenced = sorted(
        name
        for name in _names(_qualified_name_pattern(schema), query)
        if name in relations
    )
    if not referenced:
        return spark.sql(f"SELECT * FROM ({query})")
    ctes = ", ".join(
        f"{escape_braces(quoted(name))} AS (SELECT * FROM {{t{i}}})"
        for i, name in enumerate(referenced)
    )
    body = escape_braces(
        dialect.replace_outside_quotes(
            _qualified_name_pattern(schema), unqualify, query
        )
    )
    dataframes = {f"t{i}": relations[name] for i, name in enumerate(referenced)}
    return spark.sql(f"WITH {ctes} SELECT * FROM ({body})", **dataframes)


def view_build(
    spark: SparkSession,
    definitions: Mapping[str, str | None],
    schema: str,
    tables: Mapping[str, DataFrame],
) -> dict[str, View]:
    """Build views in dependency order and register each as the temporary view `schema.name`.

    The unqualified name is registered too, and refers to the most recently built view of that name. As in the source,
    division by zero returns null. Counting each view's rows also exercises its joins and filters on real data. A
    failure affects only downstream views.
    """
    pending = {
        name: dialect.to_spark_sql(sql or "") for name, sql in definitions.items()
    }
    arithmetic = SourceArithmetic(spark)
    relations = ChainMap(
        {}, Relations(tables, lambda name: arithmetic.enter(tables[name]))
    )
    views = {}

    def build_view(name: str) -> View:
        try:
            df = arithmetic.leave(
                _build_query(arithmetic.session, pending[name], schema, relations)
            )
            n_rows = df.count()
            for view_name in (f"{schema}.{name}", name):
                df.createOrReplaceTempView(quoted(view_name))
        except (ValueError, *SPARK_ERRORS) as error:
            return View(error=summarize_error(error))
        return View(df, n_rows)

    dependencies = {
        name: _names(_qualified_name_pattern(schema), sql)
        for name, sql in pending.items()
    }
    while ready := [name for name in pending if dependencies[name].isdisjoint(pending)]:
        for name, view in map_concurrently(spark, build_view, ready).items():
            views[name] = view
            del pending[name]
            if view.rows is not None:
                relations[name] = arithmetic.enter(view.rows)
    return views | dict.fromkeys(pending, View(error="it depends on a cycle of views"))
