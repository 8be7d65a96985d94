"""Profiles a table before it is copied, to help choose types, blob limits, split points and partition keys.

Each profile runs one scan and shuffles only small partial aggregates, never keys or rows, so skew has no effect.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegralType, StringType, StructField

from tableferry.execution import create_local_dataframe
from tableferry.functions.literals import spark_literal
from tableferry.functions.names import quoted

# A large scan has hundreds of thousands of tasks, producing too many sketches to merge in a single task.
MERGE_GROUPS = 512

# 2^14 HyperLogLog buckets give a standard error of 0.8%.
CARDINALITY_BITS = 14
# A KLL sketch of this size has a rank error of about 0.07%.
QUANTILE_SKETCH_SIZE = 4096
# A frequent-items sketch with this many counters has an error below 0.04% of the row count.
TRACKED_KEYS = 10_000
MIN_HOT_SHARE = 0.002

# Maps a column to its SQL aggregate expressions, keyed by alias.
_SummaryFn = Callable[[StructField], dict[str, str]]


def _compute_partial_summaries(
    df: DataFrame, columns: Sequence[str], summary_fn: _SummaryFn
) -> DataFrame:
    """Return up to ``MERGE_GROUPS`` rows of partial aggregates per column, identified by ``column_name``."""
    struct_exprs = []
    for name in columns:
        fields = ", ".join(
            f"{sql} AS {alias}" for alias, sql in summary_fn(df.schema[name]).items()
        )
        struct_exprs.append(f"struct({spark_literal(name)} AS column_name, {fields})")
    return (
        df.selectExpr(
            f"spark_partition_id() % {MERGE_GROUPS} AS ferry_group",
            *map(quoted, columns),
        )
        .groupBy("ferry_group")
        .agg(F.expr(f"array({', '.join(struct_exprs)}) AS summaries"))
        .selectExpr("inline(summaries)")
    )


def _summarize_columns(
    df: DataFrame, summary_fn: _SummaryFn, *merge_exprs: str
) -> DataFrame:
    """Return one row of merged aggregates per column, even for an empty table."""
    names_df = create_local_dataframe(
        df.sparkSession, [(name,) for name in df.columns], "column_name string"
    )
    partial_df = _compute_partial_summaries(df, df.columns, summary_fn).unionByName(
        names_df, allowMissingColumns=True
    )
    return partial_df.groupBy("column_name").agg(*map(F.expr, merge_exprs))


def column_profile(df: DataFrame) -> DataFrame:
    """Compute each column's row count, null count, maximum character and byte lengths, and integer min/max."""

    def build_aggregates(field: StructField) -> dict[str, str]:
        def build_min_max_sql(
            agg_function: str, value_function: str, *supported_types: type
        ) -> str:
            is_supported = isinstance(field.dataType, supported_types)
            return (
                f"bigint({agg_function}({value_function}({quoted(field.name)})))"
                if is_supported
                else "bigint(NULL)"
            )

        return {
            "n_rows": "count(*)",
            "n_values": f"count({quoted(field.name)})",
            "max_chars": build_min_max_sql("max", "length", StringType),
            "max_bytes": build_min_max_sql(
                "max", "octet_length", StringType, BinaryType
            ),
            "min_value": build_min_max_sql("min", "bigint", IntegralType),
            "max_value": build_min_max_sql("max", "bigint", IntegralType),
        }

    return _summarize_columns(
        df,
        build_aggregates,
        "coalesce(sum(n_rows), 0) AS n_rows",
        "coalesce(sum(n_rows - n_values), 0) AS n_nulls",
        "max(max_chars) AS max_chars",
        "max(max_bytes) AS max_bytes",
        "min(min_value) AS min_value",
        "max(max_value) AS max_value",
    )


def approx_column_cardinality(df: DataFrame) -> DataFrame:
    """Compute each column's exact non-null count and approximate distinct count."""

    def build_aggregates(field: StructField) -> dict[str, str]:
        value_expr = quoted(field.name)
        # Hash the values first because the sketch supports only a few types and ignores empty strings.
        hash_expr = f"IF({value_expr} IS NULL, NULL, xxhash64({value_expr}))"
        return {
            "n_values": f"count({value_expr})",
            "sketch": f"hll_sketch_agg({hash_expr}, {CARDINALITY_BITS})",
        }

    return _summarize_columns(
        df,
        build_aggregates,
        "coalesce(sum(n_values), 0) AS n_values",
        "least(hll_sketch_estimate(hll_union_agg(sketch)), sum(n_values)) AS approx_distinct",
    )


def scan_split_points(
    df: DataFrame, columns: Sequence[str], n_ranges: int
) -> DataFrame:
    """Compute split points that divide each integer column's non-null rows into ``n_ranges`` nearly equal ranges.

    The sketch stores 64-bit integers losslessly, so every split point is an actual column value, however large.
    """
    if n_ranges < 2:
        raise ValueError("Splitting needs at least two ranges.")

    def build_aggregates(field: StructField) -> dict[str, str]:
        value_expr = f"bigint({quoted(field.name)})"
        return {
            "n_values": f"count({value_expr})",
            "sketch": f"kll_sketch_agg_bigint({value_expr}, {QUANTILE_SKETCH_SIZE})",
        }

    ranks = ", ".join(f"{split_no}D / {n_ranges}" for split_no in range(1, n_ranges))
    return (
        _compute_partial_summaries(df, columns, build_aggregates)
        .where("n_values > 0")
        .groupBy("column_name")
        .agg(F.kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .selectExpr(
            "column_name",
            f"posexplode(kll_sketch_get_quantile_bigint(sketch, array({ranks})))",
        )
        .selectExpr("column_name", "pos + 1 AS split_no", "col AS split_value")
    )


def hot_partition_keys(
    df: DataFrame, columns: Sequence[str], min_share: float = 0.01
) -> DataFrame:
    """Find each integer column's values, including null, that account for at least ``min_share`` of the rows.

    Counts are approximate, so the threshold is 75% of ``min_share``. This reports every value above
    ``min_share`` and none below half of it.
    """
    if min_share < MIN_HOT_SHARE:
        raise ValueError(
            f"A share below {MIN_HOT_SHARE} cannot be told from the sketch's error."
        )

    def build_aggregates(field: StructField) -> dict[str, str]:
        value_expr = f"bigint({quoted(field.name)})"
        sketch_expr = f"approx_top_k_accumulate({value_expr}, {TRACKED_KEYS}) FILTER (WHERE {value_expr} IS NOT NULL)"
        return {
            "n_rows": "count(*)",
            "n_values": f"count({value_expr})",
            "sketch": sketch_expr,
        }

    # At most 2 / min_share values can each account for half of min_share.
    top_k_expr = f"approx_top_k_estimate(approx_top_k_combine(sketch, {TRACKED_KEYS}), {math.ceil(2 / min_share)})"
    null_count_expr = (
        "array(struct(bigint(NULL) AS item, sum(n_rows - n_values) AS count))"
    )
    return (
        _compute_partial_summaries(df, columns, build_aggregates)
        .groupBy("column_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.expr(f"{top_k_expr} || {null_count_expr} AS counted"),
        )
        .selectExpr(
            "column_name", "n_rows", "inline(counted) AS (key_value, approx_rows)"
        )
        .where(F.col("approx_rows") >= F.col("n_rows") * (0.75 * min_share))
        .drop("n_rows")
    )
