"""Find the rows that violate any number of rules in a single pass over each table."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import (
    SPARK_ERRORS,
    collect_metadata,
    map_concurrently,
    summarize_error,
    create_local_dataframe,
    union_all,
)
from tableferry.functions.arithmetic import NARROW_INTEGERS, SourceArithmetic
from tableferry.functions.literals import spark_literal
from tableferry.functions.names import quoted
from tableferry.operators.lookup import Lookup, join_lookups
from tableferry.sources.store import Store
from tableferry.validation.keys import find_violating_keys, key_types
from tableferry.validation.rules import Check, KeyRule, Rule, Tables, UncheckableError

_BY_ROW_ID_SCHEMA = (
    "table_name string, rule_kind string, rule_name string, bad_value string, "
    "unknown_items array<string>, row_id bigint"
)


@dataclass(frozen=True)
class ValidationResult:
    """The result of a validation. ``unchecked`` maps each skipped rule to the reason; these do not count as passed.

    ``violations`` has a DataFrame per checked table, with one row for each violating row and rule:
    ``rule_kind``, ``rule_name``, ``bad_value``, ``unknown_items`` and the whole ``row`` as a struct.
    """

    spark: SparkSession
    checked: Sequence[Rule]
    unchecked: Mapping[Rule, str]
    violations: Mapping[str, DataFrame]

    def _each(self, table: str) -> DataFrame:
        df = self.violations[table]
        id_column = quoted(df.schema["row"].dataType.names[0])
        return df.selectExpr(
            f"{spark_literal(table)} AS table_name", "*", f"row.{id_column} AS row_id"
        ).drop("row")

    def by_row_id(self) -> DataFrame:
        """Count violations by table, rule, invalid value and ``row_id`` (the table's first column)."""
        violations_df = union_all(
            list(map(self._each, self.violations))
            or [create_local_dataframe(self.spark, [], _BY_ROW_ID_SCHEMA)]
        )
        return violations_df.groupBy(violations_df.columns).agg(
            F.count("*").alias("n_rows")
        )

    def counts(self) -> dict[Rule, int]:
        """Return the number of violating rows for each checked rule."""

        def count_violations(table: str) -> dict[tuple[str, str], int]:
            counts_df = self.violations[table].groupBy("rule_kind", "rule_name").count()
            return {
                (kind, name): n_rows
                for kind, name, n_rows in collect_metadata(counts_df)
            }

        counts_by_table = map_concurrently(
            self.spark, count_violations, self.violations
        )
        return {
            rule: counts_by_table[rule.table].get((rule.kind, rule.name), 0)
            for rule in self.checked
        }


def _find_table_violations(
    table: str,
    rules: Sequence[Rule],
    violating_keys: Mapping[Rule, DataFrame],
    tables: Tables,
) -> DataFrame:
    flag_columns = {
        rule: f"ferry_bad_{position}"
        for position, rule in enumerate(rules)
        if rule in violating_keys
    }
    lookups = {
        flag: Lookup(rule.key(tables), violating_keys[rule])
        for rule, flag in flag_columns.items()
    }
    violation_conditions = {
        rule: f"({rule.offends()} OR {flag_columns.get(rule, 'false')})"
        for rule in rules
    }
    violation_exprs = (
        f"IF({violation_conditions[rule]}, struct('{rule.kind}' AS rule_kind, {spark_literal(rule.name)} AS rule_name, "
        f"{rule.bad_value()} AS bad_value, {rule.unknown_items()} AS unknown_items), NULL)"
        for rule in rules
    )
    original_type_exprs = (
        (
            f"CAST({quoted(name)} AS {dtype}) AS {quoted(name)}"
            if dtype in NARROW_INTEGERS
            else quoted(name)
        )
        for name, dtype in tables[table].dtypes
    )
    select_exprs = (
        f"explode(array({', '.join(violation_exprs)})) AS ferry_broken",
        f"struct({', '.join(original_type_exprs)}) AS row",
    )

    def evaluate_rules(df: DataFrame) -> DataFrame:
        violations_df = df.where(" OR ".join(violation_conditions.values())).selectExpr(
            *select_exprs
        )
        return violations_df.where("ferry_broken IS NOT NULL").select(
            "ferry_broken.*", "row"
        )

    flagged_df = join_lookups(tables[table], lookups)
    if not any(isinstance(rule, Check) for rule in rules):
        return evaluate_rules(flagged_df)
    arithmetic = SourceArithmetic(flagged_df.sparkSession)
    return arithmetic.leave(evaluate_rules(arithmetic.enter(flagged_df)))


def find_violations(
    spark: SparkSession, rules: Iterable[Rule], tables: Tables
) -> ValidationResult:
    """Validate tables against rules. Violating keys are computed eagerly, and violating rows lazily.

    There are usually few violating keys, so they are broadcast to avoid shuffling the tables. As in the source
    database, division by zero makes a CHECK condition evaluate to NULL for that row only.
    """
    unchecked, types_by_rule = {}, {}

    def prepare_rule(rule: Rule) -> None:
        try:
            rule.verify(tables)
            if isinstance(rule, KeyRule):
                types_by_rule[rule] = key_types(rule, tables)
        except (UncheckableError, *SPARK_ERRORS) as error:
            unchecked[rule] = summarize_error(error)

    checked = [
        rule
        for rule in map_concurrently(spark, prepare_rule, rules)
        if rule not in unchecked
    ]
    violating_keys = find_violating_keys(types_by_rule, tables)
    rules_by_table = defaultdict(list)
    for rule in checked:
        rules_by_table[rule.table].append(rule)
    violations = map_concurrently(
        spark,
        lambda table: _find_table_violations(
            table, rules_by_table[table], violating_keys, tables
        ),
        rules_by_table,
    )
    return ValidationResult(spark, checked, unchecked, violations)


def _find_check_errors(
    spark: SparkSession, rules: Iterable[Rule], tables: Tables
) -> dict[Rule, str]:
    """Map each CHECK rule that raises a runtime error, such as for an invalid pattern, to its error message."""

    def try_evaluate(check: Rule) -> str | None:
        try:
            tables[check.table].where(check.offends()).count()
        except SPARK_ERRORS as error:
            return summarize_error(error)
        return None

    errors = map_concurrently(
        spark, try_evaluate, [rule for rule in rules if isinstance(rule, Check)]
    )
    return {check: error for check, error in errors.items() if error}


def store_violations(
    rules: Iterable[Rule], tables: Tables, store: Store
) -> ValidationResult:
    """Validate tables against rules and write each table's violating rows, overwriting previous results.

    A CHECK rule that raises a runtime error is reported as unchecked, and the remaining rules are still evaluated.
    """
    result = find_violations(store.spark, rules, tables)
    try:
        return replace(result, violations=store.save(result.violations))
    except SPARK_ERRORS:
        check_errors = _find_check_errors(store.spark, result.checked, tables)
        if not check_errors:
            raise
    retry_result = store_violations(
        [rule for rule in result.checked if rule not in check_errors], tables, store
    )
    return replace(retry_result, unchecked={**result.unchecked, **check_errors})
