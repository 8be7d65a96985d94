"""Compare schemas across the fleet, without pairwise comparisons, so that migration plans can be reused."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import materialize
from tableferry.functions.numbers import ceil_div, digest_word
from tableferry.sources.relations import COLUMN_KEY, SCHEMA_KEY, RawCatalog

ABSENT = "absent"

# Approximate number of an application's installs per salt bucket.
INSTALLS_PER_SALT = 1000


def compute_schema_fingerprints(df: DataFrame, item_col: Column) -> DataFrame:
    """Count and fingerprint each schema's ``item_col`` strings, which must be distinct within the schema.

    The fingerprint sums 120 bits of each item's SHA-256. Summing needs no sort or collected list, so it scales
    to any number of items per schema, and the collision probability is negligible.
    """
    digests = df.select(*SCHEMA_KEY, F.sha2(item_col, 256).alias("digest"))
    sums = (
        F.sum(digest_word(F.col("digest"), word_index)).cast("string")
        for word_index in range(2)
    )
    return digests.groupBy(SCHEMA_KEY).agg(
        F.concat_ws("-", *sums).alias("fingerprint"), F.count("*").alias("n_items")
    )


def group_by_fingerprint(fingerprints: DataFrame) -> DataFrame:
    """Return the first schema (as the ``lead`` struct) and the schema count for each fingerprint."""
    return fingerprints.groupBy("fingerprint", "n_items").agg(
        F.min(F.struct(*SCHEMA_KEY)).alias("lead"), F.count("*").alias("group_size")
    )


def find_identical_schemas(raw: RawCatalog) -> DataFrame:
    """Group schemas with identical table definitions, returning each with its group's first schema and size."""
    column_def = F.struct(
        "table_name",
        "column_name",
        "ordinal_position",
        "column_type",
        "is_nullable",
        "column_default",
    )
    fingerprints = materialize(
        compute_schema_fingerprints(raw.base_table_columns(), F.to_json(column_def))
    )
    return fingerprints.join(
        materialize(group_by_fingerprint(fingerprints)), "fingerprint"
    ).selectExpr(
        *SCHEMA_KEY,
        "lead.server_name AS lead_server",
        "lead.schema_name AS lead_schema",
        "group_size",
    )


def _find_inconsistent_columns(
    actual_columns: DataFrame, install_counts: DataFrame, key_cols: list[str]
) -> DataFrame:
    """Return columns that differ across installs, with their most common definition. Absences are only counted."""
    definition_counts = actual_columns.groupBy(*key_cols, "found").count()
    column_stats = definition_counts.groupBy(key_cols).agg(
        F.expr("min(struct(-count AS rank, found)) AS best"),
        F.sum("count").alias("n_present"),
    )
    most_common_sql = f"least(best, struct(n_present - n_installs AS rank, '{ABSENT}' AS found)) AS winner"
    return (
        column_stats.join(install_counts, "schema_name")
        .selectExpr(*key_cols, "n_installs", most_common_sql)
        .selectExpr(
            *key_cols, "n_installs", "winner.found AS usual", "-winner.rank AS n_usual"
        )
        .where("n_usual < n_installs")
    )


def schema_drift(
    raw: RawCatalog, installs_per_salt: int = INSTALLS_PER_SALT
) -> DataFrame:
    """Return each install's columns that differ from the most common definition among schemas of the same name."""
    key_cols = COLUMN_KEY[1:]
    schemas = raw.user("schemas").select(SCHEMA_KEY)
    install_counts = materialize(
        schemas.groupBy("schema_name")
        .agg(F.count("*").alias("n_installs"))
        .where("n_installs > 1")
    )
    installs = schemas.join(install_counts, "schema_name")
    definition_sql = (
        "column_type || IF(is_nullable = 'YES', ' NULL', ' NOT NULL') AS found"
    )
    comparable = schemas.join(install_counts, "schema_name", "left_semi")
    actual_columns = (
        raw.base_table_columns()
        .join(comparable, SCHEMA_KEY, "left_semi")
        .selectExpr(*COLUMN_KEY, definition_sql)
    )
    inconsistent_columns = materialize(
        _find_inconsistent_columns(actual_columns, install_counts, key_cols)
    )

    # A missing column counts as drift only if at least half of the installs have it, so generating the expected
    # rows at most doubles the row count. Salting avoids skew from applications with many installs.
    n_salts = ceil_div(F.col("n_installs"), installs_per_salt)
    salted_installs = installs.select(
        *SCHEMA_KEY, F.pmod(F.xxhash64("server_name"), n_salts).alias("salt")
    )
    expected_columns = (
        inconsistent_columns.where(F.col("usual") != ABSENT)
        .withColumn("salt", F.explode(F.sequence(F.lit(0), n_salts - 1)))
        .join(salted_installs, ["schema_name", "salt"])
    )
    return (
        actual_columns.join(inconsistent_columns, key_cols)
        .unionByName(expected_columns, allowMissingColumns=True)
        .groupBy(*COLUMN_KEY, "usual", "n_usual")
        .agg(F.coalesce(F.max("found"), F.lit(ABSENT)).alias("found"))
        .where("found <> usual")
        .select(*COLUMN_KEY, "found", "usual", "n_usual")
    )
