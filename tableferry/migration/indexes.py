"""Migrate indexes by clustering each table's data files.

Files can have only one sort order, but it covers every index whose key parts are a prefix of it. Each table is
therefore clustered on the index that covers the most indexes. Disable indexes in the plan to influence the choice.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Row

from tableferry.catalog.indexes import IS_VISIBLE
from tableferry.execution import (
    SPARK_ERRORS,
    map_concurrently,
    summarize_error,
    create_local_dataframe,
)
from tableferry.migration.log import Failure
from tableferry.migration.tables import rows_by_table
from tableferry.operators.ordering import IndexPart
from tableferry.plans.plan import MigrationPlan
from tableferry.validation.rules import Tables

# Writes a table sorted by an index's key parts and returns the number of rows written.
ClusterFn = Callable[[str, Sequence[IndexPart]], int]


def _parse_index_parts(rows: Sequence[Row], df: DataFrame) -> list[IndexPart]:
    """Parse an index's key parts from its plan rows. Raises an error if the table cannot be sorted by them."""
    if rows[0].index_type != "BTREE":
        raise ValueError(f"a {rows[0].index_type} index gives rows no order")
    parts = [
        IndexPart(
            row.index_expression or row.column_name,
            row.index_collation == "D",
            bool(row.index_expression),
        )
        for row in sorted(rows, key=lambda row: row.seq_in_index)
    ]
    if not all(part.text for part in parts):
        raise ValueError("one of its parts has neither a column nor an expression")
    df.orderBy(*(part.order() for part in parts))
    return parts


def _choose_clustering_index(
    candidates: dict[str, list[IndexPart]],
) -> tuple[str, list[str]]:
    """Return the clustering index and all indexes it covers. Ties favor the primary key, matching the source database."""
    covered_by_index = {
        name: [
            other
            for other, prefix in candidates.items()
            if parts[: len(prefix)] == prefix
        ]
        for name, parts in candidates.items()
    }
    clustering_index = min(
        covered_by_index,
        key=lambda name: (-len(covered_by_index[name]), name != "PRIMARY", name),
    )
    return clustering_index, covered_by_index[clustering_index]


def migrate_indexes(
    plan: MigrationPlan, tables: Tables, cluster_fn: ClusterFn
) -> tuple[DataFrame, list[Failure]]:
    """Cluster each table, and report its visible indexes as clustered, covered, skipped or failed."""
    spark = plan["indexes"].sparkSession
    index_rows_by_table = rows_by_table(plan.enabled("indexes").where(IS_VISIBLE))
    report, failures = [], []

    def migrate_table_indexes(table: str) -> None:
        rows_by_index, candidates = defaultdict(list), {}
        for row in index_rows_by_table[table]:
            rows_by_index[row.index_name].append(row)
        for name, rows in rows_by_index.items():
            try:
                candidates[name] = _parse_index_parts(rows, tables[table])
            except (ValueError, *SPARK_ERRORS) as error:
                report.append((table, name, "failed", None))
                failures.append(
                    Failure(
                        "create index", table, summarize_error(error), rule_name=name
                    )
                )
        if candidates:
            clustering_index, covered_indexes = _choose_clustering_index(candidates)
            report.append(
                (
                    table,
                    clustering_index,
                    "clustered",
                    cluster_fn(table, candidates.pop(clustering_index)),
                )
            )
            report.extend(
                (table, name, "covered" if name in covered_indexes else "skipped", None)
                for name in candidates
            )

    map_concurrently(
        spark,
        migrate_table_indexes,
        [table for table in index_rows_by_table if table in tables],
    )
    return (
        create_local_dataframe(
            spark,
            report,
            "table_name string, index_name string, status string, n_rows bigint",
        ),
        failures,
    )
