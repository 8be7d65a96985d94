"""Test fleet reports on hand-built catalogs, and compare pilot selection and the size model with their baselines."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import pytest
from pyspark.sql import functions as F

from tableferry.assessment import conflicts, dependencies, installs, pilots, size_model
from tableferry.sources.extract import read_catalog
from tableferry.sources.store import Store
from tests.helpers import to_multiset, catalog, key_columns, values


def test_reports_most_severe_defect_per_foreign_key(spark):
    def make_foreign_key(name, columns, referenced_columns, parent_table="p"):
        reference = {
            "referenced_schema": "app",
            "referenced_table": parent_table,
            "key_columns": key_columns(*columns, to=referenced_columns),
        }
        return {"constraint_name": name, "constraint_type": "FOREIGN KEY", **reference}

    types = {"a": "int", "b": "mediumint", "c": "bigint"}
    raw = catalog(
        spark,
        tables=[
            {"table_name": "t"},
            {"table_name": "p"},
            {"table_name": "v", "table_type": "VIEW"},
        ],
        columns=[
            {"table_name": t, "column_name": name, "data_type": types[name]}
            for t in "tpv"
            for name in types
        ],
        constraints=[
            {
                "table_name": "p",
                "constraint_type": "UNIQUE",
                "key_columns": key_columns("b", "a"),
            },
            make_foreign_key("sound", "ba", "ab"),
            make_foreign_key("to a view", "a", "a", parent_table="v"),
            make_foreign_key("to nothing", "a", "a", parent_table=None),
            make_foreign_key("no columns", "", ""),
            make_foreign_key("lost column", "ac", "ax"),
            make_foreign_key("prefix", "c", "b"),
            make_foreign_key("wider", "ac", "ab"),
        ],
    )
    assert dict(
        conflicts.foreign_key_defects(raw).select("constraint_name", "defect").collect()
    ) == {
        "to a view": "missing_table",
        "to nothing": "missing_table",
        "no columns": "missing_column",
        "lost column": "missing_column",
        "prefix": "not_unique",
        "wider": "type_mismatch",
    }


@pytest.mark.parametrize("installs_per_salt", [1, 1000])
def test_schema_drift_reports_missing_and_extra_columns(spark, installs_per_salt):
    servers_by_column = {
        "common": "abc",
        "rare": "a",
        "split": "ab",
        "everywhere": "abcd",
        "unlisted": "x",
    }
    raw = catalog(
        spark,
        schemas=[{"server_name": server} for server in "abcd"],
        tables=[{"server_name": server} for server in "abcdx"],
        columns=[
            {"server_name": server, "column_name": name}
            for name in servers_by_column
            for server in servers_by_column[name]
        ],
    )
    assert to_multiset(
        installs.schema_drift(raw, installs_per_salt).drop("schema_name", "table_name")
    ) == to_multiset(
        [
            ("d", "common", "absent", "int NULL", 3),
            ("a", "rare", "int NULL", "absent", 3),
            ("a", "split", "int NULL", "absent", 2),
            ("b", "split", "int NULL", "absent", 2),
        ]
    )


def test_schema_comparison_distinguishes_null_and_empty_defaults(spark):
    defaults = {"b": None, "a": None, "c": "", "d": "NULL", "e": "null"}
    raw = catalog(
        spark,
        tables=[{"schema_name": name} for name in defaults],
        columns=[
            {"schema_name": name, "column_name": "x", "column_default": defaults[name]}
            for name in defaults
        ],
    )
    lead_schemas_df = installs.find_identical_schemas(raw).select(
        "schema_name", "lead_schema"
    )
    assert dict(lead_schemas_df.collect()) == {
        "a": "a",
        "b": "a",
        "c": "c",
        "d": "d",
        "e": "e",
    }


def test_views_with_unresolvable_dependencies_have_no_build_order(spark):
    view_cases = {
        "base": ("select `app`.`t`.`a` from ((`app`.`t` join `app`.`t`))", 1, 1),
        "top": ("select 1 from `app`.`base` join `app`.`t`", 2, 2),
        "constant": ("select 1 FROM `app`.`upper case is not read`", 0, 1),
        "hidden": (None, 0, None),
        "above_hidden": ("select 1 from `app`.`hidden`", 1, None),
        "dangling": ("select 1 from `mysql`.`t`", 1, None),
        "ping": ("select 1 from `app`.`pong`", 1, None),
        "pong": ("select 1 from `app`.`ping` join `app`.`base`", 2, None),
    }
    views = [
        {"object_type": "VIEW", "object_name": name, "body_text": case[0]}
        for name, case in view_cases.items()
    ]
    build_order_df = dependencies.compute_view_build_order(
        catalog(spark, tables=[{}, {"schema_name": "mysql"}], code=views)
    )
    assert {row.view_name: row[3:] for row in build_order_df.collect()} == {
        name: case[1:] for name, case in view_cases.items()
    }


def jaccard(left, right):
    return len(left & right) / len(left | right)


def assert_valid_pilot_assignment(raw, n_pilots=5):
    """Validate the pilot assignment and return its mean similarity and that of a most-frequent-signatures baseline."""
    signatures = defaultdict(frozenset)
    for server, schema, table in sorted(
        raw.base_tables().select("server_name", "schema_name", "table_name").collect()
    ):
        signatures[server, schema] |= {table}
    rows = pilots.select_pilot_schemas(raw, n_pilots).collect()
    pilot_keys = {row[2:4] for row in rows}
    assert sorted(row[:2] for row in rows) == list(signatures)
    assert (
        len({signatures[pilot] for pilot in pilot_keys})
        == len(pilot_keys)
        == min(n_pilots, len(set(signatures.values())))
    )
    for row in rows:
        signature = signatures[row[:2]]
        assert (
            row.similarity
            == jaccard(signature, signatures[row[2:4]])
            == max(jaccard(signature, signatures[p]) for p in pilot_keys)
        )
        assert row[:2] not in pilot_keys or row[:2] == row[2:4]
    top_signatures = [
        candidate for candidate, _ in Counter(signatures.values()).most_common(n_pilots)
    ]
    baseline = mean(
        max(jaccard(signature, pilot) for pilot in top_signatures)
        for signature in signatures.values()
    )
    return mean(row.similarity for row in rows), baseline


def make_fleet_catalog(spark, signatures):
    tables = [
        {"schema_name": f"s{n}", "table_name": table}
        for n, names in enumerate(signatures)
        for table in names
    ]
    return catalog(spark, tables=tables)


def test_pilot_similarity_is_at_least_frequency_baseline(spark, extract):
    mean_similarity, baseline = assert_valid_pilot_assignment(
        read_catalog(spark, extract)
    )
    assert mean_similarity >= baseline


def test_pilot_selection_prefers_medoid_to_most_frequent_signature(spark):
    mean_similarity, baseline = assert_valid_pilot_assignment(
        make_fleet_catalog(
            spark, ["axy", "axy", "abcd", "abce", "abcf", "abcg", "abc", "z"]
        ),
        1,
    )
    assert mean_similarity > baseline


def test_pilot_selection_handles_few_or_no_signatures(spark):
    assert assert_valid_pilot_assignment(
        make_fleet_catalog(spark, ["ab", "ba", "c"])
    ) == (1, 1)
    assert pilots.select_pilot_schemas(catalog(spark)).isEmpty()


def test_size_model_halves_baseline_error(spark, extract, store):
    predictions = size_model.fit_and_predict_table_sizes(
        read_catalog(spark, extract), store
    ).collect()
    assert all(0 < row.predicted_bytes < math.inf for row in predictions)
    row_counts = {
        row[:3]: row.table_rows
        for row in read_catalog(spark, extract).base_tables().collect()
    }
    assert len(predictions) == sum(1 for count in row_counts.values() if count)

    large_tables = [
        row
        for row in predictions
        if (row.data_length or 0) >= size_model.LARGE_TABLE_BYTES
    ]
    bytes_per_row = median(
        row.data_length / row_counts[row[:3]]
        for row in large_tables
        if not row.held_out
    )
    model_error = median(
        abs(math.log(row.predicted_bytes / row.data_length))
        for row in large_tables
        if row.held_out
    )
    baseline_error = median(
        abs(math.log(bytes_per_row * row_counts[row[:3]] / row.data_length))
        for row in large_tables
        if row.held_out
    )
    assert model_error <= baseline_error / 2
    assert (store.notes["model_error"], store.notes["baseline_error"]) == pytest.approx(
        (model_error, baseline_error), rel=0.05
    )


def test_size_model_ignores_holdout_labels_and_can_be_reloaded(spark, extract, store):
    features_df = size_model.build_table_features(read_catalog(spark, extract))
    masked_df = features_df.withColumn(
        "data_length", F.expr("IF(held_out, 1, data_length)")
    )
    size_model.SizeModel.fit(masked_df).save(store)
    reloaded_model = size_model.SizeModel.load(Store(spark, store.folder.path))
    assert to_multiset(reloaded_model.predict(features_df)) == to_multiset(
        size_model.SizeModel.fit(features_df).predict(features_df)
    )


def test_size_model_predicts_without_training_data(spark, store):
    predictions_df = size_model.fit_and_predict_table_sizes(
        catalog(spark, tables=[{"table_rows": 10}]), store
    )
    assert values(predictions_df, "predicted_bytes")[0] > 0
