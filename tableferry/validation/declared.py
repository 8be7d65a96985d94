"""Build validation rules from a schema's migration plan."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame

from tableferry.execution import collect_metadata, run_concurrently
from tableferry.functions.literals import members
from tableferry.plans.plan import MigrationPlan
from tableferry.validation.rules import (
    Check,
    EnumMembers,
    ForeignKey,
    NotNull,
    Rule,
    SetMembers,
    Unique,
)

_MEMBER_RULES = {"enum": EnumMembers, "set": SetMembers}


def column_rules(columns_df: DataFrame) -> list[Rule]:
    """Build the NOT NULL, ENUM and SET rules for the planned columns."""
    rules = []
    metadata_df = columns_df.select(
        "table_name", "column_name", "nullable", "data_type", "column_type"
    )
    for table, column, nullable, data_type, column_type in collect_metadata(
        metadata_df
    ):
        if nullable is False:
            rules.append(NotNull(table, column))
        if data_type in _MEMBER_RULES:
            rules.append(_MEMBER_RULES[data_type](table, column, members(column_type)))
    return rules


def constraint_rules(
    constraints_df: DataFrame, corrected: bool = False, across_schemas: bool = False
) -> list[Rule]:
    """Build CHECK, primary key, unique and foreign key rules. With ``corrected``, skip unenforced CHECK constraints.

    Parent table names are unqualified. With either option, a parent in another schema is named ``schema.table``.
    """
    rules = []
    for row in collect_metadata(constraints_df):
        table, name = row.table_name, row.constraint_name
        entries = row.key_columns or []
        columns = tuple(entry and entry.column_name for entry in entries)
        if row.constraint_type == "CHECK" and not (
            corrected and row.is_enforced == "NO"
        ):
            rules.append(Check(table, name, row.check_clause))
        elif row.constraint_type in ("PRIMARY KEY", "UNIQUE"):
            rules.append(
                Unique(
                    table, name, columns, primary=row.constraint_type == "PRIMARY KEY"
                )
            )
        elif row.constraint_type == "FOREIGN KEY":
            parent_columns = tuple(
                entry and entry.referenced_column for entry in entries
            )
            qualify_parent = (
                corrected or across_schemas
            ) and row.referenced_schema != row.schema_name
            parent = (
                f"{row.referenced_schema}.{row.referenced_table}"
                if qualify_parent
                else row.referenced_table
            )
            rules.append(
                ForeignKey(
                    table, name, columns, parent, parent_columns, row.delete_rule
                )
            )
    return rules


def index_rules(indexes_df: DataFrame) -> list[Rule]:
    """Build a rule for each unique index. An expression key part has no column, so its index is left unchecked."""
    key_parts_df = indexes_df.where("non_unique = 0").select(
        "table_name", "index_name", "seq_in_index", "column_name"
    )
    columns_by_index = defaultdict(list)
    for table, name, _, column in sorted(
        collect_metadata(key_parts_df), key=lambda row: row[:3]
    ):
        columns_by_index[table, name].append(column)
    return [
        Unique(table, name, tuple(columns))
        for (table, name), columns in columns_by_index.items()
    ]


def deduplicate_rules(rules: Iterable[Rule]) -> list[Rule]:
    """Keep the first rule for each table, kind and name. The source also lists every key as an index."""
    unique_rules = {}
    for rule in rules:
        unique_rules.setdefault((rule.table, rule.kind, rule.name), rule)
    return list(unique_rules.values())


def planned_rules(
    plan: MigrationPlan, corrected: bool = False, across_schemas: bool = False
) -> list[Rule]:
    """Return all rules for the plan's enabled tables.

    Rules on excluded columns are included so that they are reported as unchecked rather than silently dropped.
    """
    enabled_tables, *rule_lists = run_concurrently(
        plan["tables"].sparkSession,
        lambda: {
            name
            for (name,) in collect_metadata(plan.enabled("tables").select("table_name"))
        },
        lambda: column_rules(plan["columns"]),
        lambda: constraint_rules(
            plan.enabled("constraints"), corrected, across_schemas
        ),
        lambda: index_rules(plan.enabled("indexes")),
    )
    return deduplicate_rules(
        rule for rules in rule_lists for rule in rules if rule.table in enabled_tables
    )
