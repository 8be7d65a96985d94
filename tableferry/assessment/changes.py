"""Diff two snapshots of the fleet's catalogs, such as the planning and cutover snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import union_all
from tableferry.sources.relations import OBJECT_KEYS, SCHEMA_KEY, RawCatalog

# These fields change with every write to a table and are not part of its definition.
STATISTICS = (
    "table_rows",
    "data_length",
    "index_length",
    "auto_increment_value",
    "create_time",
    "index_stats",
)

# Sort arrays because their order is arbitrary, and hash routine bodies to avoid shuffling their full text.
_COMPARED_AS = {
    "key_columns": "sort_array(key_columns)",
    "params": "sort_array(params)",
    "body_text": "sha2(body_text, 256)",
}


def _diff_relation(name: str, earlier_df: DataFrame, later_df: DataFrame) -> DataFrame:
    """Diff two snapshots of a relation in one aggregation, so null keys match and duplicate rows count once."""
    key_cols = [*SCHEMA_KEY, *OBJECT_KEYS[name]]
    fields = sorted(
        field for field in earlier_df.columns if field not in (*key_cols, *STATISTICS)
    )
    values_sql = ", ".join(
        ["true", *(f"{_COMPARED_AS.get(field, field)} AS {field}" for field in fields)]
    )
    sides = {"earlier": earlier_df, "later": later_df}
    combined = union_all(
        (
            df.selectExpr(*key_cols, f"struct({values_sql}) AS {side}")
            for side, df in sides.items()
        ),
        True,
    )
    items = combined.groupBy(key_cols).agg(*(F.max(side).alias(side) for side in sides))

    item_sql = ", ".join(
        [
            "'|'",
            *(
                f"coalesce(string({key_col}), '<null>')"
                for key_col in OBJECT_KEYS[name]
            ),
        ]
    )
    comparisons = (
        f"IF(earlier.{field} <=> later.{field}, NULL, '{field}')" for field in fields
    )
    changed_sql = ", ".join(["string(NULL)", *comparisons])
    return items.where("NOT earlier <=> later").selectExpr(
        *SCHEMA_KEY,
        f"'{name}' AS relation_name",
        f"concat_ws({item_sql}) AS item",
        "CASE WHEN earlier IS NULL THEN 'added' WHEN later IS NULL THEN 'dropped' ELSE 'altered' END AS difference",
        f"IF(earlier IS NULL OR later IS NULL, array(), array_compact(array({changed_sql}))) AS changed_fields",
    )


def diff_catalogs(earlier: RawCatalog, later: RawCatalog) -> DataFrame:
    """Return each added, dropped or altered ``item`` in the user schemas, with the changed fields of altered items.

    Statistics and array order are ignored. A rename is reported as one dropped item and one added item.
    """
    return union_all(
        _diff_relation(name, earlier.user(name), later.user(name)) for name in earlier
    )
