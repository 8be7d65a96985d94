"""Post-load migration steps for constraints, views, routines and triggers.

Each step takes one schema's plan and tables, and returns its results along with the failures to log.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import (
    SPARK_ERRORS,
    collect_metadata,
    summarize_error,
    create_local_dataframe,
)
from tableferry.migration.log import Failure, collect_rule_failures
from tableferry.operators import routines
from tableferry.operators.views import View, view_build
from tableferry.plans.plan import MigrationPlan
from tableferry.sources.store import Store
from tableferry.validation.rules import Rule, Tables
from tableferry.validation.violations import store_violations


def migrate_constraints(
    rules: Iterable[Rule], tables: Tables, store: Store
) -> tuple[DataFrame, list[Failure]]:
    """Check the rules, store the violating rows, and report each rule as passed, broken or unchecked."""
    validation_result = store_violations(rules, tables, store)
    violation_counts = validation_result.counts()
    outcomes = [
        (rule, "broken" if n_rows else "passed", n_rows)
        for rule, n_rows in violation_counts.items()
    ]
    outcomes += [(rule, "unchecked", None) for rule in validation_result.unchecked]
    report_df = create_local_dataframe(
        store.spark,
        [
            (rule.table, rule.kind, rule.name, status, n_rows)
            for rule, status, n_rows in outcomes
        ],
        "table_name string, rule_kind string, rule_name string, status string, violations bigint",
    )
    return report_df, collect_rule_failures(
        validation_result.unchecked, violation_counts
    )


def migrate_views(
    spark: SparkSession, plan: MigrationPlan, schema: str, tables: Tables
) -> tuple[dict[str, View | None], list[Failure]]:
    """Build the enabled views. Views disabled in the plan map to None."""
    planned_views = collect_metadata(plan["views"])
    definitions = {
        row.view_name: row.definition for row in planned_views if row.migrate
    }
    built_views = view_build(spark, definitions, schema, tables)
    failures = [
        Failure("create view", name, view.error, failed_sql=definitions[name])
        for name, view in built_views.items()
        if view.error
    ]
    return {
        row.view_name: built_views.get(row.view_name) for row in planned_views
    }, failures


def build_view_report(
    spark: SparkSession, views: Mapping[str, View | None]
) -> DataFrame:
    """Report each view as built, failed or disabled, with the row count and column names of built views."""

    def summarize_view(view: View | None) -> tuple:
        if view is None or view.error:
            return "disabled" if view is None else "failed", None, None
        return "built", view.n_rows, view.rows.columns

    rows = [(name, *summarize_view(view)) for name, view in views.items()]
    return create_local_dataframe(
        spark,
        rows,
        "view_name string, status string, n_rows bigint, column_names array<string>",
    )


def migrate_routines_and_triggers(
    spark: SparkSession, plan: MigrationPlan, tables: Tables
) -> tuple[list[routines.PortedCode], list[Failure]]:
    """Port the enabled routines and triggers. Spark analyzes each against the tables without executing it."""
    routine_rows, trigger_rows = (
        collect_metadata(plan.enabled(kind)) for kind in ("routines", "triggers")
    )
    definitions = [
        (row.object_type, row.object_name, row.body_text, row) for row in routine_rows
    ]
    definitions += [
        ("TRIGGER", row.trigger_name, row.trigger_body, row) for row in trigger_rows
    ]
    converters = {
        "FUNCTION": partial(routines.port_function, spark),
        "TRIGGER": routines.port_trigger,
    }
    ported, failures = [], []
    for object_type, name, body, row in definitions:
        try:
            ported.append(
                converters.get(object_type, routines.port_procedure)(row, tables)
            )
        except (routines.NotPortableError, *SPARK_ERRORS) as error:
            ported.append(
                routines.PortedCode(object_type, name, error=summarize_error(error))
            )
            failures.append(
                Failure(
                    f"create {object_type.lower()}",
                    name,
                    summarize_error(error),
                    failed_sql=body,
                )
            )
    return ported, failures
