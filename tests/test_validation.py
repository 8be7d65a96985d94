"""Tests for validation rules on edge cases, and for foreign key chains against a row-by-row simulation."""

import random

import pytest
from pyspark.sql import functions as F

from tableferry.execution import create_local_dataframe
from tableferry.functions.literals import members
from tableferry.plans.plan import build_column_plan
from tableferry.validation import chains, jobs, keys
from tableferry.validation.declared import column_rules, constraint_rules
from tableferry.validation.rules import (
    Check,
    EnumMembers,
    ForeignKey,
    NotNull,
    SetMembers,
    Unique,
)
from tableferry.validation.violations import find_violations, store_violations
from tests.helpers import (
    to_multiset,
    catalog,
    with_read_counter,
    duck,
    key_columns,
    peak_task_memory,
    values,
)


def make_df_with_ids(spark, rows, schema):
    return create_local_dataframe(
        spark, [(row_id, *row) for row_id, row in enumerate(rows)], f"id long, {schema}"
    )


def get_violating_row_ids(spark, rule, **tables):
    return sorted(values(find_violations(spark, [rule], tables).by_row_id(), "row_id"))


def test_enum_members_compare_byte_for_byte(spark):
    enum_members = members("enum('kid''s','none, (yet)','è','${x}')")
    texts = ["kid's", "none, (yet)", "è", "${x}", None, "", "Kid's", "è ", "e\u0300"]
    df = make_df_with_ids(spark, [(text,) for text in texts], "`a.b` string")
    assert get_violating_row_ids(
        spark, EnumMembers("t", "a.b", enum_members), t=df
    ) == [5, 6, 7, 8]
    assert get_violating_row_ids(spark, EnumMembers("t", "a.b", ()), t=df) == [
        0,
        1,
        2,
        3,
        5,
        6,
        7,
        8,
    ]


def test_set_rule_reports_unknown_items(spark):
    df = make_df_with_ids(
        spark,
        [(text,) for text in [None, "", "b,a,b", "a,", "z,a, b,z,B"]],
        "tags string",
    )
    violations_df = find_violations(
        spark, [SetMembers("t", "tags", ("a", "b"))], {"t": df}
    ).by_row_id()
    assert to_multiset(
        violations_df.select("bad_value", "unknown_items")
    ) == to_multiset([("a,", [""]), ("z,a, b,z,B", [" b", "B", "z"])])
    assert get_violating_row_ids(spark, SetMembers("t", "tags", ()), t=df) == [2, 3, 4]


def test_nulls_violate_primary_keys_but_not_unique_keys(spark):
    df = make_df_with_ids(
        spark,
        [(1, "a"), (1, "a"), (1, "A"), (1, None), (1, None), (2, "a")],
        "a int, count string",
    )
    assert get_violating_row_ids(spark, Unique("t", "k", ("a", "count")), t=df) == [
        0,
        1,
    ]
    assert get_violating_row_ids(
        spark, Unique("t", "k", ("a", "count"), primary=True), t=df
    ) == [0, 1, 3, 4]


def test_composite_foreign_key_columns_must_match_same_parent_row(spark):
    parent_df = create_local_dataframe(
        spark, [("1", 2), ("1", 2), ("3", 4), ("x", None)], "x string, y long"
    )
    child_df = make_df_with_ids(
        spark, [(1, 2), (1, 4), (9, None), (3, 4), (9, 9)], "a int, b short"
    )
    assert get_violating_row_ids(
        spark,
        ForeignKey("t", "k", ("a", "b"), "p", ("x", "y")),
        t=child_df,
        p=parent_df,
    ) == [1, 4]


@pytest.mark.parametrize("literal", ["_utf8mb4'ok'", r"_utf8mb4\'ok\'"])
def test_check_passes_when_clause_evaluates_to_null(spark, literal):
    df = make_df_with_ids(
        spark, [("ok", 1), ("no", 1), (None, 1), ("no", None)], "`a b` string, n int"
    )
    check = Check(
        "t", "c", f"((`a b` = {literal}) or (`n` > 1) or (`a b` = '`quoted`')) -- note"
    )
    assert get_violating_row_ids(spark, check, t=df) == [1]


def test_checks_tolerate_division_by_zero_and_overflow(spark, store):
    df = make_df_with_ids(
        spark, [(1, 1), (-1, 1), (1, 0), (30_000, 30_000)], "a short, n short"
    )
    expected_counts = {
        "`a` / `n` > 0": 1,
        "`a` % `n` = 0": 0,
        "`a` * `n` >= 0": 1,
        "`a` / `n` > 0 AND `n` > 0": 2,
    }
    violations = store_violations(
        [Check("t", clause, clause) for clause in expected_counts], {"t": df}, store
    )
    assert {
        rule.name: n_rows for rule, n_rows in violations.counts().items()
    } == expected_counts
    assert store.read("t").select("row.*").dtypes == df.dtypes
    assert spark.conf.get("spark.sql.ansi.enabled") == "true"


def test_unenforced_checks_are_skipped_in_corrected_mode(spark):
    check = {"constraint_type": "CHECK", "check_clause": "`n` > 0"}
    constraints = [
        {**check, "constraint_name": flag, "is_enforced": flag}
        for flag in ("NO", "YES")
    ]
    raw_catalog = catalog(spark, constraints=constraints)
    assert sorted(
        rule.name for rule in constraint_rules(raw_catalog["constraints"])
    ) == ["NO", "YES"]
    assert [
        rule.name
        for rule in constraint_rules(raw_catalog["constraints"], corrected=True)
    ] == ["YES"]


def test_key_rules_share_a_single_table_scan(spark):
    df, read_counter = with_read_counter(
        spark.range(50).selectExpr(
            "id", "int(id % 7) AS boss", "string(id % 49) AS code"
        )
    )
    rules = [
        Unique("t", "id", ("id",)),
        Unique("t", "code", ("code",)),
        ForeignKey("t", "k", ("id",), "t", ("boss",)),
    ]
    violations = find_violations(spark, rules, {"t": df})
    assert read_counter.value == 50
    assert list(violations.counts().values()) == [0, 2, 43]


@pytest.fixture
def small_tasks(monkeypatch):
    for name, value in {
        "ENTRIES_PER_TASK": 50_000,
        "SAMPLE_FRACTION": 0.01,
        "MAX_UNSAMPLED_BYTES": 0,
    }.items():
        monkeypatch.setattr(keys, name, value, raising=False)


@pytest.mark.usefixtures("small_tasks")
def test_task_memory_does_not_grow_with_key_count(spark):
    def measure_peak_memory(n_rows):
        tables = {"t": spark.range(0, n_rows, numPartitions=1)}
        return peak_task_memory(
            spark,
            lambda: keys.find_violating_keys(
                {Unique("t", "id", ("id",)): ["bigint"]}, tables
            ),
        )

    assert measure_peak_memory(4_000_000) < 1.2 * measure_peak_memory(400_000)


@pytest.mark.usefixtures("small_tasks")
def test_scan_does_not_buffer_keys_when_shuffling_to_hundreds_of_tasks(
    spark, monkeypatch
):
    def measure_peak_memory(n_rows):
        tables = {"t": spark.range(0, n_rows, numPartitions=1)}
        return peak_task_memory(
            spark,
            lambda: keys.find_violating_keys(
                {Unique("t", "id", ("id",)): ["bigint"]}, tables
            ),
        )

    monkeypatch.setattr(keys, "ENTRIES_PER_TASK", 4000)
    assert measure_peak_memory(1_600_000) < 1.2 * measure_peak_memory(40_000)


@pytest.mark.usefixtures("small_tasks")
def test_violation_counts_include_all_rows_of_hot_keys(spark):
    df = spark.range(0, 240_000, numPartitions=6).selectExpr(
        "id", "array(0, -1, id)[id % 3] AS boss"
    )
    rules = [
        Unique("t", "id", ("id",)),
        Unique("t", "boss", ("boss",)),
        ForeignKey("t", "k", ("boss",), "t", ("id",)),
    ]
    assert list(find_violations(spark, rules, {"t": df}).counts().values()) == [
        0,
        160_000,
        80_000,
    ]


def test_invalid_rules_are_reported_as_unchecked(spark, store):
    tables = {
        "t": make_df_with_ids(spark, [(0, [1]), (None, None)], "n int, list array<int>")
    }
    clauses = [
        None,
        "",
        "`n` >",
        "`N` > 0",
        "`n` + 1",
        "max(`n`) > 0",
        "nope(`n`)",
        "'a' RLIKE '(' || `n`",
    ]
    invalid_rules = [
        *(Check("t", f"c{index}", clause) for index, clause in enumerate(clauses)),
        NotNull("gone", "n"),
        NotNull("t", "N"),
        Unique("t", "empty", ()),
        Unique("t", "expression", (None,)),
        ForeignKey("t", "no parent", ("n",), None, ("n",)),
        ForeignKey("t", "incomparable", ("n",), "t", ("list",)),
    ]
    valid_rule_counts = {NotNull("t", "n"): 1, NotNull("t", "id"): 0}
    violations = store_violations([*invalid_rules, *valid_rule_counts], tables, store)
    assert set(violations.unchecked) == set(invalid_rules) and all(
        violations.unchecked.values()
    )
    assert violations.counts() == valid_rule_counts
    assert to_multiset(store.read("t").select("rule_name", "row.*")) == to_multiset(
        [("n", 1, None, None)]
    )


def test_cross_schema_parent_is_resolved_in_corrected_mode(spark):
    reference = {
        "referenced_schema": "crm",
        "referenced_table": "t",
        "key_columns": key_columns("id", to=["id"]),
    }
    raw_catalog = catalog(
        spark,
        constraints=[
            {"constraint_name": "k", "constraint_type": "FOREIGN KEY", **reference}
        ],
    )
    tables = {"t": spark.range(3), "crm.t": spark.range(2)}
    for corrected, expected in ((False, []), (True, [2])):
        (rule,) = constraint_rules(raw_catalog["constraints"], corrected)
        assert get_violating_row_ids(spark, rule, **tables) == expected


@pytest.mark.parametrize("data", ["extract", "ragged_extract"])
def test_shop_check_violations_match_duckdb(spark, request, data):
    data_dir = request.getfixturevalue(data)
    expected = []
    checks_query = """SELECT table_name, constraint_name, replace(check_clause, '`', '"') FROM src_constraints
                  WHERE schema_name = 'shop' AND check_clause IS NOT NULL AND table_name <> 'coupons'"""
    for table, name, clause in duck(data_dir).execute(checks_query).fetchall():
        violations_query = f"SELECT '{table}', '{name}', #1, count(*) FROM {table} WHERE NOT {clause} GROUP BY ALL"
        expected += duck(data_dir).execute(violations_query).fetchall()
    assert expected and to_multiset(
        jobs.validate_check(spark, data_dir)
    ) == to_multiset(expected)


def test_not_null_rule_requires_is_nullable_to_be_uppercase_no(spark):
    raw_catalog = catalog(
        spark,
        columns=[
            {"column_name": flag, "is_nullable": flag}
            for flag in ("YES", "NO", "no", "?")
        ],
    )
    assert column_rules(build_column_plan(raw_catalog["columns"])) == [
        NotNull("t", "NO")
    ]


def test_empty_rule_list_returns_no_violations(spark):
    assert find_violations(spark, [], {}).by_row_id().isEmpty()


def link(table, column, parent):
    return ForeignKey(table, f"{table}.{column}", (column,), parent, ("id",))


# Each layout lists the foreign keys between tables a, b and c, and the tables that have duplicate IDs.
LAYOUTS = {
    "hierarchy": (
        [
            link("a", "x", "a"),
            link("a", "y", "b"),
            link("c", "x", "a"),
            link("c", "y", "b"),
        ],
        "bc",
    ),
    "versioned hierarchy": ([link("a", "x", "a")], "a"),
    "cycle of tables": (
        [link("a", "x", "b"), link("b", "x", "a"), link("c", "y", "a")],
        "b",
    ),
}
COLUMN_INDEX = {"x": 1, "y": 2}


@pytest.fixture(params=LAYOUTS)
def linked(request, spark):
    foreign_keys, versioned_tables = LAYOUTS[request.param]
    rng = random.Random(request.param)

    def pick_parent_id():
        return rng.choice([None, *range(34)])

    rows = {
        table: [
            (key, pick_parent_id(), pick_parent_id())
            for key in [
                *range(30),
                *(range(0, 30, 3) if table in versioned_tables else []),
            ]
        ]
        for table in "abc"
    }
    return (
        foreign_keys,
        rows,
        {
            name: create_local_dataframe(spark, rows[name], "id long, x int, y long")
            for name in rows
        },
    )


def test_cascade_matches_iterative_orphan_removal(linked):
    foreign_keys, rows, tables = linked
    remaining, expected, iteration = (
        {(table, row) for table in rows for row in rows[table]},
        {},
        0,
    )
    while True:
        iteration += 1
        valid_keys = {(table, row[0]) for table, row in remaining} | {
            (table, None) for table in rows
        }
        orphans = {
            (table, row)
            for table, row in remaining
            if any(
                fk.table == table
                and (fk.parent, row[COLUMN_INDEX[fk.columns[0]]]) not in valid_keys
                for fk in foreign_keys
            )
        }
        if not orphans:
            break
        expected |= dict.fromkeys(orphans, iteration)
        remaining -= orphans
    assert iteration > 2
    for table, result_df in chains.orphan_cascade(foreign_keys, tables).items():
        assert to_multiset(result_df) == to_multiset(
            (*row, expected.get((table, row))) for row in rows[table]
        )


def test_sample_matches_transitive_closure_of_parent_rows(linked):
    foreign_keys, rows, tables = linked
    expected, frontier = set(), {
        (table, row) for table in "ac" for row in rows[table] if row[0] in (1, 2)
    }
    while frontier:
        expected |= frontier
        parent_keys = {
            (fk.parent, row[COLUMN_INDEX[fk.columns[0]]])
            for table, row in frontier
            for fk in foreign_keys
            if fk.table == table
        }
        frontier = {
            (table, row)
            for table in rows
            for row in rows[table]
            if (table, row[0]) in parent_keys
        } - expected
    for table, result_df in chains.rehearsal_sample(
        dict.fromkeys("ac", F.col("id").isin(1, 2)), foreign_keys, tables
    ).items():
        assert to_multiset(result_df) == to_multiset(
            row for row in rows[table] if (table, row) in expected
        )


@pytest.fixture
def deep_staff(spark):
    """Build a self-referencing table with a 3,000-row chain under a missing parent, plus a 100-row cycle."""
    return {
        "a": spark.range(1, 3101).selectExpr("id", "IF(id = 3001, 3100, id - 1) AS x")
    }


def test_cascade_traverses_deep_chain_and_preserves_cycle(deep_staff):
    cascade_df = chains.orphan_cascade([link("a", "x", "a")], deep_staff)["a"].select(
        "id", chains.WAVE_COLUMN
    )
    assert dict(cascade_df.collect()) == {
        key: key if key <= 3000 else None for key in range(1, 3101)
    }


def test_sample_traverses_deep_chain_and_cycle(deep_staff):
    sample = chains.rehearsal_sample(
        {"a": F.col("id").isin(2000, 3050)}, [link("a", "x", "a")], deep_staff
    )
    assert sorted(values(sample["a"], "id")) == [*range(1, 2001), *range(3001, 3101)]
