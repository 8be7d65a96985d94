"""Mix a corpus to target weights by allocating a token budget over a hierarchy such as domain, language, source.

A node's budget is split among its children by weight. A child's shortfall is redistributed to its siblings, and goes
to an ancestor's other branches only when all siblings are exhausted. Each leaf then takes its documents epoch by
epoch, in a seeded order per epoch, until its budget is filled.

There is no global sort. Tokens are summed per range of the ordering hash, and only the range in which a leaf's budget
ends is sorted. This gives one cutoff per leaf. Documents are selected by filtering on it, so no text is shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tableferry.execution import materialize
from tableferry.operators.lookup import Lookup, join_lookups, materialize_keys

ROWS_PER_RANGE = 1_000


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the hierarchy: a column and the relative weights of its values among their siblings.

    Unlisted values, including null, become nodes with the ``default`` weight. A weight of zero excludes the node.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            0 <= weight < math.inf for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("Weights must be finite and not negative.")

    def value(self) -> Column:
        """Return a document's node at this level as a string column."""
        return (
            F.col(self.column) if isinstance(self.column, str) else self.column
        ).cast("string")

    def weight_of(self, value: Column) -> Column:
        """Look up a node's weight, falling back to the default."""
        map_literals = (
            F.lit(x)
            for name, weight in self.weights.items()
            for x in (name, float(weight))
        )
        configured_weight = F.try_element_at(
            F.create_map(*map_literals).cast("map<string, double>"), value
        )
        return F.coalesce(configured_weight, F.lit(float(self.default)))


@dataclass(frozen=True)
class Mixture:
    """The hierarchy levels, root first, and the budget: ``tokens`` if set, otherwise a ``share`` of corpus tokens.

    Each document is used at most ``max_epochs`` times, so a budget that needs more is only partly filled.
    """

    levels: Sequence[MixtureLevel]
    tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.tokens or 0) < 0
        ):
            raise ValueError(
                "A mixture needs a level, at least one epoch, and a budget that isn't negative."
            )

    def path(self) -> Column:
        """Return a document's leaf path as an array with one node per level."""
        return F.array(*(level.value() for level in self.levels)).alias("path")


def count_tokens(docs: DataFrame, mixture: Mixture, n_tokens: Column) -> DataFrame:
    """Materialize ``path``, ``n_tokens`` and ``n_rows`` per ``doc_id``, using its smallest (path, token count)."""
    sizes_df = docs.select(
        "doc_id",
        F.struct(mixture.path(), n_tokens.cast("long").alias("n")).alias("size"),
    )
    per_doc_df = (
        sizes_df.where("doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("size").alias("size"), F.count("*").alias("n"))
    )
    return materialize(
        per_doc_df.selectExpr(
            "doc_id", "size.path", "coalesce(size.n, 0) AS n_tokens", "n AS n_rows"
        )
    )


def compute_leaf_budgets(token_counts_df: DataFrame, mixture: Mixture) -> DataFrame:
    """Aggregate ``count_tokens`` into ``path``, ``n_docs``, token ``supply`` and ``budget`` per weighted leaf."""
    aggregations = F.expr("count(*) AS n_docs"), F.expr("sum(n_tokens) AS supply")
    totals_df = materialize(
        token_counts_df.where("n_tokens > 0").groupBy("path").agg(*aggregations)
    )
    total_budget = mixture.tokens
    if total_budget is None:
        total_budget = round(
            mixture.share * (totals_df.agg(F.sum("supply")).first()[0] or 0)
        )
    weights = [
        level.weight_of(F.col("path")[depth])
        for depth, level in enumerate(mixture.levels)
    ]
    leaves_df = totals_df.where(F.array_min(F.array(*weights)) > 0)

    budgets_df = None
    for depth, weight in enumerate(weights):
        capacity = (F.sum("supply") * mixture.max_epochs).alias("capacity")
        nodes_df = leaves_df.groupBy(F.slice("path", 1, depth + 1).alias("path")).agg(
            capacity
        )
        nodes_df = nodes_df.withColumns(
            {"parent": F.slice("path", 1, depth), "weight": weight}
        )
        if budgets_df is None:
            with_parent_budget_df = nodes_df.withColumn("offer", F.lit(total_budget))
        else:
            with_parent_budget_df = nodes_df.join(
                budgets_df.toDF("parent", "offer"), "parent"
            )
        budgets_df = _allocate_sibling_budgets(with_parent_budget_df)
    return leaves_df.join(budgets_df, "path")


def _allocate_sibling_budgets(nodes_df: DataFrame) -> DataFrame:
    """Split each parent's budget (``offer``) by ``weight`` into a ``budget`` per ``path``, capped at ``capacity``.

    Siblings are exhausted in order of capacity / weight, so running totals identify the capped ones. The others split
    the remainder. Rounding their running totals keeps each budget within one token of its share and the sum exact.
    """
    window_spec = "PARTITION BY parent ORDER BY capacity / weight, path"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    reverse_window = "OVER (PARTITION BY parent ORDER BY capacity / weight DESC, path DESC ROWS UNBOUNDED PRECEDING)"
    parent_window = "OVER (PARTITION BY parent)"
    column_exprs = {
        "runs_out": f"capacity <= (offer - sum(capacity) {running_window} + capacity) * (weight / sum(weight) {reverse_window})",
        "rest": f"offer - sum(IF(runs_out, capacity, 0)) {parent_window}",
        "claimed": f"sum(IF(runs_out, 0, weight)) {running_window}",
        "reach": f"bigint(round(rest * coalesce(try_divide(claimed, max(claimed) {parent_window}), 0)))",
        "budget": f"IF(runs_out, capacity, least(capacity, reach - lag(reach, 1, 0) OVER ({window_spec})))",
    }
    for name, expression in column_exprs.items():
        nodes_df = nodes_df.withColumn(name, F.expr(expression))
    return nodes_df.select("path", "budget")


def plan_mixture(
    docs: DataFrame,
    mixture: Mixture,
    n_tokens: Column,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Return a row per document use: ``doc_id``, leaf ``path``, zero-based ``epoch``, ``n_tokens``, ``tokens_used``.

    A leaf's ``tokens_used`` sum exactly to its budget; only its last document may be partially used. Each epoch is
    ordered by the hash of seed, epoch and id, then by id. Rows with a null id or no tokens are never selected, and
    duplicate rows count once. Other columns are ignored, and an empty input produces an empty plan.
    """
    token_counts_df = count_tokens(docs, mixture, n_tokens).where("n_tokens > 0")
    selected_df = _explode_epochs(
        token_counts_df,
        _compute_cutoffs(token_counts_df, mixture, rows_per_range),
        mixture,
    )
    tokens_used = "IF(epoch = cut.full_epochs AND doc_id = cut.doc_id, cut.wanted, n_tokens) AS tokens_used"
    return selected_df.selectExpr("doc_id", "path", "epoch", "n_tokens", tokens_used)


def _shuffle_key(mixture: Mixture, epoch_column: str) -> Column:
    """Return the seeded, non-negative hash that orders documents within an epoch."""
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(mixture.seed), epoch_column, "doc_id"), 1
    )


def _compute_cutoffs(
    token_counts_df: DataFrame, mixture: Mixture, rows_per_range: int
) -> DataFrame:
    """Materialize a lookup table of each leaf's ``full_epochs`` and the cutoff document of its partial epoch."""
    leaves_df = materialize_keys(
        compute_leaf_budgets(token_counts_df, mixture).selectExpr(
            "path AS key_0",
            "int(budget DIV supply) AS full_epochs",
            "budget % supply AS remainder",
            f"63 - int(ceil(log2(greatest(n_docs / {rows_per_range}, 1)))) AS range_shift",
        )
    )
    bucketed_df = (
        join_lookups(
            token_counts_df,
            {
                "leaf": Lookup(
                    ["path"], leaves_df, "struct(full_epochs, remainder, range_shift)"
                )
            },
        )
        .where("leaf IS NOT NULL")
        .select(*token_counts_df.columns, "leaf.*")
        .withColumn("draw", _shuffle_key(mixture, "full_epochs"))
        .withColumn("range_no", F.expr("shiftright(draw, range_shift)"))
    )
    return materialize_keys(
        leaves_df.join(_find_cutoff_documents(bucketed_df), "key_0", "left")
    )


def _explode_epochs(
    df: DataFrame, cutoffs_df: DataFrame, mixture: Mixture
) -> DataFrame:
    """Explode rows of ``doc_id`` and ``path`` into one row per ``epoch`` that uses them, adding the leaf's ``cut``."""
    joined_df = join_lookups(
        df,
        {
            "cut": Lookup(
                ["path"], cutoffs_df, "struct(full_epochs, draw, doc_id, wanted)"
            )
        },
    )
    n_epochs = "cut.full_epochs + IF(draw < cut.draw OR draw = cut.draw AND doc_id <= cut.doc_id, 1, 0)"
    hashed_df = joined_df.withColumn("draw", _shuffle_key(mixture, "cut.full_epochs"))
    return hashed_df.where(f"{n_epochs} > 0").selectExpr(
        "*", f"explode(sequence(0, {n_epochs} - 1)) AS epoch"
    )


def _find_cutoff_documents(bucketed_df: DataFrame) -> DataFrame:
    """Find the document that exhausts the budget of each leaf whose last epoch is partial."""
    ranges_df = bucketed_df.groupBy("path", "range_no", "remainder").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    cutoff_ranges_df = _find_cutoff_rows(
        ranges_df.withColumnRenamed("remainder", "wanted"), "range_no"
    )
    keys_df = materialize_keys(
        cutoff_ranges_df.selectExpr(
            "path AS key_0", "range_no AS key_1", "wanted AS left_over"
        )
    )
    candidates_df = join_lookups(
        bucketed_df, {"wanted": Lookup(["path", "range_no"], keys_df, "left_over")}
    ).where("wanted IS NOT NULL")
    return _find_cutoff_rows(candidates_df, "draw", "doc_id").selectExpr(
        "path AS key_0", "draw", "doc_id", "wanted"
    )


def _find_cutoff_rows(df: DataFrame, *order_by: str) -> DataFrame:
    """Find each leaf's row where the running total reaches ``wanted``, and set ``wanted`` to the tokens it supplies."""
    window = (
        Window.partitionBy("path")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    remaining_tokens = (
        F.col("wanted") - F.sum("n_tokens").over(window) + F.col("n_tokens")
    )
    return df.withColumn("wanted", remaining_tokens).where(
        "wanted BETWEEN 1 AND n_tokens"
    )


def mix_documents(docs: DataFrame, mixture: Mixture, n_tokens: Column) -> DataFrame:
    """Return the documents selected by ``plan_mixture`` with all their columns, once per epoch that uses them.

    Texts are not truncated, so a leaf may exceed its budget by less than one document. For duplicate ids, the row
    with the smallest path and text is kept.
    """
    token_counts_df = count_tokens(docs, mixture, n_tokens)
    docs_df = docs.select("doc_id", mixture.path(), F.struct("*").alias("row")).where(
        "doc_id IS NOT NULL"
    )
    duplicate_or_empty_df = materialize_keys(
        token_counts_df.where("n_rows > 1 OR n_tokens <= 0").withColumnRenamed(
            "doc_id", "key_0"
        )
    )
    if not duplicate_or_empty_df.isEmpty():
        flagged_df = join_lookups(
            docs_df,
            {"has_tokens": Lookup(["doc_id"], duplicate_or_empty_df, "n_tokens > 0")},
        )
        row_number = F.row_number().over(
            Window.partitionBy("doc_id").orderBy("path", "row.text")
        )
        deduplicated_df = (
            flagged_df.where("has_tokens")
            .withColumn("place", row_number)
            .where("place = 1")
        )
        docs_df = (
            flagged_df.where("has_tokens IS NULL")
            .select(docs_df.columns)
            .union(deduplicated_df.select(docs_df.columns))
        )
    return _explode_epochs(
        docs_df,
        _compute_cutoffs(
            token_counts_df.where("n_tokens > 0"), mixture, ROWS_PER_RANGE
        ),
        mixture,
    ).select("row.*")
