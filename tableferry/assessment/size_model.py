"""Predict table size in bytes from row count, storage engine and columns, for tables without size statistics.

Row width is a sum of column widths, so the model is linear in the number of columns per type category, scaled
by a per-engine factor. Spark aggregates the normal equations, and only that small system is solved on the
driver. Errors are weighted relative to row width, which also limits the influence of stale row counts.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tableferry.execution import materialize
from tableferry.functions.literals import spark_literal
from tableferry.sources.relations import TABLE_KEY, RawCatalog
from tableferry.sources.store import Store

# Below this threshold, table size is dominated by page allocation rather than row count.
LARGE_TABLE_BYTES = 1048576

# Column types grouped by similar width, with the expression to sum: 1 per column, or its declared length.
_TYPE_CATEGORIES = {
    "small_numbers": ("tinyint smallint mediumint int year enum set bool boolean", "1"),
    "fixed_length": ("char binary", "character_maximum_length"),
    "varying_length": ("varchar varbinary", "character_maximum_length"),
    "tiny_objects": ("tinytext tinyblob", "1"),
    "objects": ("text blob", "1"),
    "medium_objects": ("mediumtext mediumblob", "1"),
    "long_objects": ("longtext longblob", "1"),
    "documents": ("json", "1"),
    "shapes": (
        "geometry linestring polygon multilinestring multipolygon geometrycollection",
        "1",
    ),
}
FEATURES = ("overhead", "other_columns", *_TYPE_CATEGORIES)

# Prior weights in bytes per unit. A feature absent from the training data keeps its prior.
_INITIAL_WEIGHTS = {name: 1.0 if name.endswith("length") else 16.0 for name in FEATURES}
_N_ITERATIONS = 3
_RIDGE_PENALTY = 1e-9

_IS_TRAINING = "NOT held_out AND data_length > 0"
_SAMPLE_WEIGHT_SQL = f"pow(least(data_length / {LARGE_TABLE_BYTES}, 1), 2)"


def build_table_features(raw: RawCatalog) -> DataFrame:
    """Build features for non-empty base tables. About a quarter of the schemas are marked ``held_out``."""
    category_cases = " ".join(
        f"WHEN array_contains({spark_literal(types.split())}, type_name) THEN '{category}'"
        for category, (types, _) in _TYPE_CATEGORIES.items()
    )
    feature_exprs = {
        "other_columns": "1",
        **{category: sql for category, (_, sql) in _TYPE_CATEGORIES.items()},
    }
    features = (
        raw.user("columns")
        .selectExpr(
            "*",
            "lower(substring_index(substring_index(column_type, '(', 1), ' ', 1)) AS type_name",
        )
        .selectExpr("*", f"CASE {category_cases} ELSE 'other_columns' END AS kind")
        .groupBy(TABLE_KEY)
        .agg(
            *(
                F.expr(f"sum(IF(kind = '{name}', double({sql}), 0)) AS {name}")
                for name, sql in feature_exprs.items()
            )
        )
    )
    tables = raw.base_tables().where("table_rows > 0")
    table_stats = tables.selectExpr(
        *TABLE_KEY,
        "left(md5(server_name || '/' || schema_name), 1) IN ('0', '1', '2', '3') AS held_out",
        "data_length",
        "table_rows",
        "coalesce(engine_name, '') AS engine",
        "1D AS overhead",
    )
    return table_stats.join(features, TABLE_KEY, "left").fillna(0, list(feature_exprs))


def _row_width_sql(weights: dict[str, float]) -> str:
    return f"greatest({' + '.join(f'{name} * {weight:e}' for name, weight in weights.items())}, 1)"


def _refit_weights(training: DataFrame, weights: dict[str, float]) -> dict[str, float]:
    """Run one weighted least squares iteration on bytes per row, reweighting with the current width estimates."""
    terms = (*FEATURES, "width")
    pairs = list(combinations_with_replacement(range(len(terms)), 2))
    weighted = training.selectExpr("*", "data_length / table_rows AS width").selectExpr(
        *terms,
        f"{_SAMPLE_WEIGHT_SQL} / pow(greatest(width, {_row_width_sql(weights)}), 2) AS weight",
    )
    sums = weighted.selectExpr(
        *(f"sum(weight * {terms[i]} * {terms[j]})" for i, j in pairs)
    ).first()
    gram = np.zeros((len(terms), len(terms)))
    for (i, j), total in zip(pairs, sums, strict=True):
        gram[i, j] = gram[j, i] = total or 0.0
    prior = np.array(list(_INITIAL_WEIGHTS.values()))
    solution = np.linalg.solve(
        gram[:-1, :-1] + _RIDGE_PENALTY * np.eye(len(FEATURES)),
        gram[:-1, -1] + _RIDGE_PENALTY * prior,
    )
    # Round to six significant digits so that reruns give the same model regardless of summation order across tasks.
    return {
        name: float(f"{value:.6g}")
        for name, value in zip(FEATURES, solution, strict=True)
    }


@dataclass(frozen=True)
class SizeModel:
    """Table size model with feature weights in bytes per unit, plus a scale factor and minimum size per engine."""

    weights: dict[str, float]
    engines: DataFrame

    @classmethod
    def fit(cls, features: DataFrame) -> SizeModel:
        """Fit the model on tables that have a positive size and are not held out."""
        training = features.where(_IS_TRAINING)
        weights = _INITIAL_WEIGHTS
        for _ in range(_N_ITERATIONS):
            weights = _refit_weights(training, weights)
        log_error = f"greatest(-2, least(2, ln(data_length / table_rows / {_row_width_sql(weights)})))"
        engines = training.groupBy("engine").agg(
            F.expr(
                f"round(exp(sum({_SAMPLE_WEIGHT_SQL} * {log_error}) / (sum({_SAMPLE_WEIGHT_SQL}) + 1)), 6) AS factor"
            ),
            F.expr(f"least(min(data_length), {LARGE_TABLE_BYTES}) AS smallest"),
        )
        return cls(weights, materialize(engines))

    @classmethod
    def load(cls, store: Store) -> SizeModel:
        return cls(store.notes["weights"], store.read("engines"))

    def save(self, store: Store, **notes: float | None) -> None:
        store.save({"engines": self.engines}, weights=self.weights, **notes)

    def predict(self, features: DataFrame) -> DataFrame:
        """Return ``features`` with a ``predicted_bytes`` column, which is always positive."""
        prediction_sql = f"greatest(table_rows * {_row_width_sql(self.weights)} * coalesce(factor, 1), smallest)"
        return features.join(self.engines, "engine", "left").withColumn(
            "predicted_bytes", F.expr(prediction_sql)
        )


def compute_held_out_errors(predictions: DataFrame) -> dict[str, float | None]:
    """Return the median absolute log error on large held-out tables for the model and a constant-width baseline."""
    large_tables = predictions.where(f"data_length >= {LARGE_TABLE_BYTES}")
    (median_width,) = (
        large_tables.where(_IS_TRAINING)
        .selectExpr("percentile_approx(data_length / table_rows, 0.5)")
        .first()
    )
    estimates = {
        "model_error": F.col("predicted_bytes"),
        "baseline_error": F.col("table_rows") * F.lit(median_width),
    }
    errors = (
        F.percentile_approx(F.abs(F.ln(estimate / F.col("data_length"))), 0.5).alias(
            name
        )
        for name, estimate in estimates.items()
    )
    return large_tables.where("held_out").select(*errors).first().asDict()


def fit_and_predict_table_sizes(raw: RawCatalog, store: Store) -> DataFrame:
    """Fit the model, save it with the model and baseline held-out errors, and predict table sizes in bytes."""
    features = materialize(build_table_features(raw))
    model = SizeModel.fit(features)
    predictions = model.predict(features)
    model.save(store, **compute_held_out_errors(predictions))
    return predictions.select(*TABLE_KEY, "held_out", "data_length", "predicted_bytes")
