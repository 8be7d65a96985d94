"""Streaming writers that monitor incoming rows for rule violations."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tableferry.functions.arithmetic import SourceArithmetic
from tableferry.functions.names import named, quoted
from tableferry.operators.lookup import Lookup, join_lookups
from tableferry.operators.merge import filter_to_key_range
from tableferry.sources.store import ROWS, Store
from tableferry.streaming.sinks import store_writer
from tableferry.validation.rules import Rule

_PARENTS = "parents"


def stream_violation_counts(
    stream: DataFrame, period: Column, rules: Mapping[str, Sequence[Rule]], store: Store
) -> DataStreamWriter:
    """Maintain per-period counts of all rows, rows with a violation in each rule group, and rows with any violation.

    Each batch is added to the stored counts, so late rows count towards their own period. The batch ID is
    published with the counts, so replayed batches are skipped. Spark's built-in state store is avoided because it
    would spread these few rows over as many partitions as the largest shuffle uses.
    """
    violation_predicates = {
        name: " OR ".join(f"({rule.offends()})" for rule in group)
        for name, group in rules.items()
    }
    conditions = {
        "n_rows": "true",
        **violation_predicates,
        "n_bad": " OR ".join(violation_predicates.values()),
    }
    flags = [F.expr(f"IF({sql}, 1L, 0L) AS {name}") for name, sql in conditions.items()]
    arithmetic = SourceArithmetic(stream.sparkSession)
    flags_df = arithmetic.leave(arithmetic.enter(stream).select(period, *flags))

    def update_counts(batch_df: DataFrame, batch_id: int) -> None:
        if batch_id <= store.notes.get("batch_no", -1):
            return
        counts_df = (
            batch_df.unionByName(store.read()) if ROWS in store.files else batch_df
        )
        totals_df = counts_df.groupBy(named(batch_df.columns[0])).agg(
            *(F.sum(name).alias(name) for name in conditions)
        )
        store.replace({ROWS: store.write(totals_df)}, batch_no=batch_id)

    return store_writer(flags_df, store, update_counts)


def _find_late_children(
    candidates_df: DataFrame, parent_arrivals_df: DataFrame, hours: int
) -> DataFrame:
    """Return candidates whose parent's earliest arrival, stored or new, is missing or more than ``hours`` late."""
    parent_lookup = Lookup(
        ["link"], parent_arrivals_df.selectExpr("link AS key_0", "seen"), "seen"
    )
    return (
        join_lookups(candidates_df, {"seen": parent_lookup})
        .groupBy("child", "link", "arrived")
        .agg(F.expr("min(least(known, seen)) AS known"))
        .where(f"known IS NULL OR known - arrived > INTERVAL {hours:d} HOURS")
    )


def stream_foreign_key(
    children: DataFrame,
    parents: DataFrame,
    row_key: str,
    link: str,
    arrival: str,
    hours: int,
    store: Store,
) -> DataStreamWriter:
    """Track child rows whose parent, joined on ``link``, is missing or arrived more than ``hours`` after them.

    A parent may arrive years early or late, which rules out a watermarked stream-stream join. Instead, the store
    holds each parent's earliest arrival time and the open violations. That time can only move earlier, so a
    valid child is never rechecked, and only new parent rows can change a violation.
    """
    common_exprs = (f"{quoted(link)} AS link", f"{quoted(arrival)} AS arrived")
    arrivals_df = children.selectExpr(
        f"{quoted(row_key)} AS child", *common_exprs
    ).unionByName(parents.selectExpr(*common_exprs), allowMissingColumns=True)

    def update_violations(batch_df: DataFrame, _: int) -> None:
        batch_parents_df = (
            batch_df.where("child IS NULL")
            .groupBy("link")
            .agg(F.min("arrived").alias("seen"))
        )
        candidates_df = batch_df.where("child IS NOT NULL").withColumn(
            "known", F.lit(None)
        )
        stored_parents_df = batch_parents_df.limit(0)
        if ROWS in store.files:
            stored_parents_df = filter_to_key_range(
                store.read(_PARENTS), batch_df, "link"
            )
            candidates_df = candidates_df.union(store.read().drop("status"))

        already_seen = F.expr("link = earlier_link AND seen >= earlier_seen")
        new_parent_files = store.write(
            batch_parents_df.join(
                stored_parents_df.toDF("earlier_link", "earlier_seen"),
                already_seen,
                "left_anti",
            )
        )
        late_df = _find_late_children(
            candidates_df, stored_parents_df.union(store.scan(new_parent_files)), hours
        )
        violations_df = late_df.selectExpr(
            "*", "IF(known IS NULL, 'parent_missing', 'parent_late')"
        )
        violation_files = store.write(
            violations_df.toDF(row_key, link, arrival, "parent_seen_at", "status")
        )
        store.update(
            {
                _PARENTS: store.extended(_PARENTS, new_parent_files),
                ROWS: violation_files,
            }
        )

    return store_writer(arrivals_df.where("link IS NOT NULL"), store, update_violations)
