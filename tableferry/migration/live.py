"""Read a schema's tables from a live database as migration sources."""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import partial

from pyspark.sql import functions as F

from tableferry.execution import run_concurrently
from tableferry.functions.types import DECIMAL_TYPES, INTEGER_TYPES
from tableferry.migration.tables import rows_by_table
from tableferry.plans.plan import MigrationPlan
from tableferry.sources.database import Database
from tableferry.sources.relations import Relations
from tableferry.sources.slices import SlicedTable

RANGE_BYTES = 2**29

# Source types whose values are sortable and round-trip exactly as range bounds.
_RANGE_TYPES = (
    *INTEGER_TYPES,
    *DECIMAL_TYPES,
    "char",
    "varchar",
    "binary",
    "varbinary",
    "date",
    "datetime",
)


def read_live_tables(
    plan: MigrationPlan,
    database: Database,
    schema: str,
    n_connections: int = 8,
    range_bytes: int = RANGE_BYTES,
) -> Mapping[str, SlicedTable]:
    """Read each planned table in a schema once, in evenly sized ranges over ``n_connections`` concurrent connections.

    Each table has at least ``n_connections`` ranges, and more if its catalog size exceeds ``range_bytes`` per range.
    The split column is the highest-cardinality leading index column. Without one, any sortable column can be used,
    but the server then does a full table scan for each range.
    """
    spark = plan["tables"].sparkSession
    primary_keys_df = plan["constraints"].where("constraint_type = 'PRIMARY KEY'")
    key_columns_df = primary_keys_df.select("table_name", F.inline("key_columns"))
    index_columns_df = (
        plan["indexes"]
        .where("index_type = 'BTREE'")
        .withColumnRenamed("seq_in_index", "ordinal_position")
    )
    leading_columns_df = key_columns_df.unionByName(
        index_columns_df, allowMissingColumns=True
    ).where("ordinal_position = 1")
    sortable_columns_df = plan["columns"].where(
        F.substring_index("data_type", " ", 1).isin(*_RANGE_TYPES)
    )
    collect_tasks = (
        partial(rows_by_table, df)
        for df in (plan.enabled("tables"), sortable_columns_df, leading_columns_df)
    )
    tables, columns, indexes = run_concurrently(spark, *collect_tasks)

    def read_table(name: str) -> SlicedTable:
        table, predicates = database.name(schema, name), ["1 = 1"]
        if candidate_columns := sorted(row.column_name for row in columns[name]):
            indexed_columns = sorted(
                {row.column_name for row in indexes[name]}.intersection(
                    candidate_columns
                )
            )
            split_column = database.most_varied(
                spark, table, indexed_columns or candidate_columns
            )
            n_ranges = max(
                n_connections,
                math.ceil((tables[name][0].data_length or 0) / range_bytes),
            )
            predicates = database.even_ranges(spark, table, split_column, n_ranges)
        batches = (
            predicates[start : start + n_connections]
            for start in range(0, len(predicates), n_connections)
        )
        slices = {
            " OR ".join(batch): database.read(spark, table, batch) for batch in batches
        }
        return SlicedTable(slices, partial(database.count, spark, table))

    return Relations(tables, read_table)
