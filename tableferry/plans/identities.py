"""Map source auto-increment counters to identity columns in the target."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.functions.types import INTEGER_MAXIMUM
from tableferry.plans.plan import MigrationPlan
from tableferry.sources.relations import COLUMN_KEY, TABLE_KEY

ATTACHED = "attached"


def identity_plan(plan: MigrationPlan, corrected: bool = False) -> DataFrame:
    """Return the identity start value and status for each primary key column of the enabled auto-increment tables.

    The identity starts at ``last_value + 1``. ``status`` is 'attached' if the column supports the identity,
    'wrong_type' if its target type is not an integer, and 'out_of_range' if the start value doesn't fit. Every
    column of a composite key is listed by default. ``corrected`` keeps only the source's auto-increment column, and
    also allows a 64-bit identity on an unsigned bigint, whose target type is a decimal.
    """
    primary_keys_df = (
        plan.enabled("constraints")
        .where("constraint_type = 'PRIMARY KEY'")
        .select(*TABLE_KEY, F.explode("key_columns.column_name").alias("column_name"))
    )
    sequences_df = plan.enabled("sequences").join(
        plan.enabled("tables"), TABLE_KEY, "left_semi"
    )
    columns_df = plan.enabled("columns").where(
        "auto_increment" if corrected else "true"
    )

    limit_cases = " ".join(
        f"WHEN target_type = '{name}' THEN {limit}"
        for name, limit in INTEGER_MAXIMUM.items()
    )
    if corrected:
        limit_cases += (
            f" WHEN data_type = 'bigint unsigned' THEN {INTEGER_MAXIMUM['bigint']}"
        )
    status_sql = f"""CASE WHEN maximum IS NULL THEN 'wrong_type'
                      WHEN start_value BETWEEN 1 AND maximum THEN '{ATTACHED}'
                      ELSE 'out_of_range' END"""
    return (
        columns_df.join(primary_keys_df, COLUMN_KEY, "left_semi")
        .join(sequences_df.drop("migrate"), TABLE_KEY)
        .selectExpr(
            "*",
            "try_add(last_value, 1) AS start_value",
            f"CASE {limit_cases} END AS maximum",
        )
        .selectExpr(
            *COLUMN_KEY, "sequence_name", "start_value", f"{status_sql} AS status"
        )
    )
