"""Cluster schemas by table names to select a few representative pilot schemas for a trial migration.

Uses k-medoids with Jaccard similarity. Each distinct set of table names (a signature) is weighted by its schema
count and compared only with the pilots, so the cost is linear in catalog size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.assessment.installs import (
    group_by_fingerprint,
    compute_schema_fingerprints,
)
from tableferry.execution import collect_metadata, materialize, run_concurrently
from tableferry.sources.relations import SCHEMA_KEY, RawCatalog

_SIGNATURE_COLUMNS = ["fingerprint", "n_items", "group_size"]


def _assign_to_nearest_pilot(
    signature_tables: DataFrame, pilots: list[str]
) -> DataFrame:
    """Return each signature with its most similar ``pilot`` and their exact Jaccard ``similarity``."""
    pilot_tables = signature_tables.where(F.col("fingerprint").isin(pilots))
    pilot_lookup = pilot_tables.selectExpr(
        "table_name", "fingerprint AS pilot", "n_items AS pilot_items"
    )
    similarities = (
        signature_tables.join(pilot_lookup, "table_name", "left")
        .groupBy(*_SIGNATURE_COLUMNS, "pilot", "pilot_items")
        .agg(
            F.expr(
                "coalesce(count(pilot) / (n_items + pilot_items - count(pilot)), 0D) AS similarity"
            )
        )
    )
    best_matches = similarities.groupBy(_SIGNATURE_COLUMNS).agg(
        F.expr("max(struct(similarity, pilot)) AS best")
    )
    # A signature that shares no table with any pilot is equidistant from all of them.
    pilot = F.coalesce("best.pilot", F.lit(min(pilots, default=""))).alias("pilot")
    return materialize(
        best_matches.select(*_SIGNATURE_COLUMNS, pilot, "best.similarity")
    )


def _total_similarity(assignments: DataFrame) -> float:
    return assignments.selectExpr("coalesce(sum(similarity * group_size), 0D)").first()[
        0
    ]


def _find_cluster_medoids(
    signature_tables: DataFrame, assignments: DataFrame
) -> list[str]:
    """Return the fingerprint of the member closest to each cluster's average. Every member is a candidate.

    A member's mean overlap with its cluster is the sum of its tables' frequencies there, avoiding pairwise comparisons.
    """
    overlapping = assignments.where("similarity > 0")
    members = signature_tables.join(
        overlapping.select("fingerprint", "pilot"), "fingerprint"
    )
    frequencies = materialize(
        members.groupBy("pilot", "table_name").agg(F.expr("sum(group_size) AS holders"))
    )
    cluster_totals = overlapping.groupBy("pilot").agg(
        F.expr("sum(group_size) AS schemas"),
        F.expr("sum(group_size * n_items) AS tables"),
    )
    scored = (
        members.join(frequencies, ["pilot", "table_name"])
        .groupBy("pilot", "fingerprint", "n_items")
        .agg(F.expr("sum(holders) AS shared"))
        .join(F.broadcast(cluster_totals), "pilot")
        .selectExpr("*", "shared / (n_items * schemas + tables - shared) AS score")
    )
    medoid = F.expr("max(struct(score, fingerprint = pilot, fingerprint)).fingerprint")
    return [
        fingerprint
        for _, fingerprint in collect_metadata(scored.groupBy("pilot").agg(medoid))
    ]


def select_pilot_schemas(raw: RawCatalog, n_pilots: int = 5) -> DataFrame:
    """Return each schema that has tables, with its most similar pilot schema and their similarity.

    Pilots are initialized to the most frequent signatures, then updated to their cluster medoids until
    the exact total similarity stops improving.
    """
    tables = raw.base_tables().select(*SCHEMA_KEY, "table_name")
    schemas = materialize(compute_schema_fingerprints(tables, F.col("table_name")))
    signatures = materialize(group_by_fingerprint(schemas))
    most_frequent = signatures.orderBy(F.desc("group_size"), "lead").limit(n_pilots)
    signature_tables, pilots = run_concurrently(
        tables.sparkSession,
        lambda: materialize(
            tables.join(
                signatures.select("lead.*", *_SIGNATURE_COLUMNS), SCHEMA_KEY
            ).drop(*SCHEMA_KEY)
        ),
        lambda: [row.fingerprint for row in most_frequent.collect()],
    )

    assignments = _assign_to_nearest_pilot(signature_tables, pilots)
    while set(medoids := _find_cluster_medoids(signature_tables, assignments)) != set(
        pilots
    ):
        new_assignments = _assign_to_nearest_pilot(signature_tables, medoids)
        if _total_similarity(new_assignments) <= _total_similarity(assignments) * (
            1 + 1e-9
        ):
            break
        pilots, assignments = medoids, new_assignments

    pilot_schemas = signatures.where(F.col("fingerprint").isin(pilots)).selectExpr(
        "fingerprint AS pilot",
        "lead.server_name AS pilot_server",
        "lead.schema_name AS pilot_schema",
    )
    assigned_schemas = schemas.join(assignments, "fingerprint").join(
        F.broadcast(pilot_schemas), "pilot"
    )
    return assigned_schemas.select(
        *SCHEMA_KEY, "pilot_server", "pilot_schema", "similarity"
    )
