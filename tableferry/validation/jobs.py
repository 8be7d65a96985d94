"""Predefined jobs that validate the business tables against the shop schema's constraints."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import (
    map_concurrently,
    create_local_dataframe,
    run_concurrently,
    union_all,
)
from tableferry.migration.log import MigrationLog, collect_rule_failures
from tableferry.plans.plan import build_column_plan
from tableferry.settings import HOME_SERVER, SHOP_SCHEMA, read_shop_catalog
from tableferry.sources.extract import read_tables
from tableferry.sources.store import Store
from tableferry.validation import chains, declared
from tableferry.validation.rules import ForeignKey, Rule, Tables
from tableferry.validation.violations import find_violations, store_violations

# Foreign keys between the business tables that must hold after the migration.
BUSINESS_FOREIGN_KEYS = (
    ForeignKey("employees", "manager", ("manager_id",), "employees", ("employee_id",)),
    ForeignKey("rentals", "film", ("film_id",), "films", ("film_id",)),
    ForeignKey("rentals", "clerk", ("staff_id",), "employees", ("employee_id",)),
    ForeignKey("payments", "rental", ("rental_id",), "rentals", ("rental_id",)),
    ForeignKey("payments", "clerk", ("staff_id",), "employees", ("employee_id",)),
)

_COLUMN_VIOLATION_EXPRS = ("table_name", "rule_name AS column_name", "row_id")
_CONSTRAINT_VIOLATION_EXPRS = ("table_name", "rule_name AS constraint_name", "row_id")


def _filter_by_kind(rules: Iterable[Rule], kind: str) -> list[Rule]:
    return [rule for rule in rules if rule.kind == kind]


def _find_row_violations(
    spark: SparkSession, data_dir: str, rules: Iterable[Rule]
) -> DataFrame:
    return find_violations(spark, rules, read_tables(spark, data_dir)).by_row_id()


def _find_column_violations(spark: SparkSession, data_dir: str, kind: str) -> DataFrame:
    rules = declared.column_rules(
        build_column_plan(read_shop_catalog(spark, data_dir)["columns"])
    )
    return _find_row_violations(spark, data_dir, _filter_by_kind(rules, kind))


def _load_constraint_rules(spark: SparkSession, data_dir: str, kind: str) -> list[Rule]:
    return _filter_by_kind(
        declared.constraint_rules(read_shop_catalog(spark, data_dir)["constraints"]),
        kind,
    )


def _count_by_row_id(tables: Tables, *extra_exprs: str) -> DataFrame:
    row_ids_df = union_all(
        df.selectExpr(
            f"'{name}' AS table_name", f"{df.columns[0]} AS row_id", *extra_exprs
        )
        for name, df in tables.items()
    )
    return row_ids_df.groupBy(row_ids_df.columns).agg(F.count("*").alias("n_rows"))


def validate_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find nulls in NOT NULL columns."""
    return _find_column_violations(spark, data_dir, "not_null").selectExpr(
        *_COLUMN_VIOLATION_EXPRS, "n_rows"
    )


def validate_enum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ENUM values that are not declared members."""
    return _find_column_violations(spark, data_dir, "enum").selectExpr(
        *_COLUMN_VIOLATION_EXPRS, "bad_value", "n_rows"
    )


def validate_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SET values containing items that are not declared members, and list those items."""
    violations_df = _find_column_violations(spark, data_dir, "set")
    return violations_df.selectExpr(
        *_COLUMN_VIOLATION_EXPRS, "bad_value", "unknown_items", "n_rows"
    )


def validate_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a CHECK constraint, and log the constraints that cannot be evaluated."""
    checks = _load_constraint_rules(spark, data_dir, "check")
    result = store_violations(
        checks, read_tables(spark, data_dir), Store.scratch(spark, "violations")
    )
    log = MigrationLog(Store.scratch(spark, "log"))
    log.record(HOME_SERVER, SHOP_SCHEMA, collect_rule_failures(result.unchecked, {}))
    return result.by_row_id().selectExpr(*_CONSTRAINT_VIOLATION_EXPRS, "n_rows")


def validate_unique(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that violate a primary key, unique constraint or unique index."""
    key_rules, index_rules = run_concurrently(
        spark,
        lambda: _load_constraint_rules(spark, data_dir, "unique"),
        lambda: declared.index_rules(read_shop_catalog(spark, data_dir)["statistics"]),
    )
    violations_df = _find_row_violations(
        spark, data_dir, declared.deduplicate_rules(key_rules + index_rules)
    )
    return violations_df.selectExpr(*_CONSTRAINT_VIOLATION_EXPRS, "n_rows")


def validate_foreign_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphan rows, along with the source's ON DELETE rule for each violated foreign key."""
    foreign_keys = _load_constraint_rules(spark, data_dir, "foreign_key")
    delete_rules_df = create_local_dataframe(
        spark,
        [(fk.table, fk.name, fk.delete_rule) for fk in foreign_keys],
        "table_name string, rule_name string, delete_rule string",
    )
    orphans_df = _find_row_violations(spark, data_dir, foreign_keys).join(
        delete_rules_df, ["table_name", "rule_name"]
    )
    return orphans_df.selectExpr(*_CONSTRAINT_VIOLATION_EXPRS, "delete_rule", "n_rows")


def orphan_cascade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the rows that satisfy the foreign keys, quarantine the rest, and report each orphan's removal wave."""
    tables_with_waves = chains.orphan_cascade(
        BUSINESS_FOREIGN_KEYS, read_tables(spark, data_dir)
    )
    orphans = map_concurrently(
        spark,
        lambda name: chains.quarantine_orphans(
            tables_with_waves[name], Store.scratch(spark, name)
        ),
        tables_with_waves,
    )
    return _count_by_row_id(orphans, f"{chains.WAVE_COLUMN} AS round_no")


def rehearsal_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a 1-in-64 sample of payments, selected by receipt number hash, plus all rows they transitively reference."""
    seed_filters = {
        "payments": F.expr(
            "left(md5(string(receipt_no)), 2) IN ('00', '01', '02', '03')"
        )
    }
    sample = chains.rehearsal_sample(
        seed_filters, BUSINESS_FOREIGN_KEYS, read_tables(spark, data_dir)
    )
    return _count_by_row_id(Store.scratch(spark, "sample").save(sample))
