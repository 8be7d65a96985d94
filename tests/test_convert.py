"""Tests for strict type conversion and column defaults. The invalid values are synthetic test data."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tableferry.execution import materialize, create_local_dataframe
from tableferry.functions.values import (
    MALFORMED,
    OUT_OF_RANGE,
    TIME_TYPE,
    TOO_LONG,
    TargetColumn,
)
from tableferry.operators import jobs
from tableferry.operators.convert import (
    convert_rows,
    default_fill,
    explode_rejected_values,
    table_cast,
)
from tableferry.sources.extract import read_table
from tableferry.sources.quarantine import PROBLEMS
from tests.helpers import to_multiset, settings

RUN_TIME = datetime(2030, 1, 2, 3, 4, 5)
TIMESTAMP = ("timestamp without time zone", "timestamp_ntz")

CASES = [
    (
        "string",
        ("smallint", "smallint"),
        {
            "-0": 0,
            "007": 7,
            "32767": 32767,
            "-32768": -32768,
            "32768": OUT_OF_RANGE,
            "9" * 50: OUT_OF_RANGE,
        }
        | dict.fromkeys(["", " 3", "3\n", "+3", "1.7", "٣", "1e1"], MALFORMED),
    ),
    (
        "string",
        ("numeric", "decimal(20,0)"),
        {
            "18446744073709551615": 2**64 - 1,
            "1" + "0" * 20: OUT_OF_RANGE,
            "1.5": MALFORMED,
        },
    ),
    (
        "string",
        ("decimal(4,2)", "decimal(4,2)"),
        {
            "-1.005": Decimal("-1.01"),
            "7": 7,
            "99.994" + "9" * 50: Decimal("99.99"),
            "99.995": OUT_OF_RANGE,
        }
        | dict.fromkeys(["1e1", "3,50", ".5", "5."], MALFORMED),
    ),
    (
        "string",
        ("decimal(42,1)", "string"),
        {"0" + "9" * 41 + ".94": "0" + "9" * 41 + ".94", "x": MALFORMED}
        | dict.fromkeys(["9" * 41 + ".95", "-1" + "0" * 41], OUT_OF_RANGE),
    ),
    ("string", ("decimal(,2)", "string"), {"9" * 70: "9" * 70, "x": MALFORMED}),
    (
        "string",
        ("double precision", "double"),
        {"-2E2": -200.0, "1.5e-3": 0.0015, "1e999": OUT_OF_RANGE}
        | dict.fromkeys(["NaN", "4.5d", "0x1p3"], MALFORMED),
    ),
    ("string", ("real", "float"), {"0.5": 0.5, "1e39": OUT_OF_RANGE}),
    (
        "string",
        ("date", "date"),
        {
            "0001-01-01": date.min,
            "1582-10-10": date(1582, 10, 10),
            "2004-7-4": MALFORMED,
        }
        | dict.fromkeys(["0000-00-00", "0000-01-01", "2011-02-29"], OUT_OF_RANGE),
    ),
    (
        "string",
        ("time without time zone", TIME_TYPE),
        {
            "23:59:59": timedelta(seconds=86399),
            "24:00:00": OUT_OF_RANGE,
            "00:60:00": OUT_OF_RANGE,
        }
        | dict.fromkeys(["838:59:59", "-01:10:00", "01:02:03.5"], MALFORMED),
    ),
    (
        "string",
        ("time without time zone", TIME_TYPE, None, True),
        {"01:02:03.5": timedelta(seconds=3723.5), "25:00:00.1": OUT_OF_RANGE},
    ),
    (
        "string",
        TIMESTAMP,
        {"2021-03-14 02:30:00.5": datetime(2021, 3, 14, 2, 30, 0, 500000)}
        | dict.fromkeys(
            ["2020-06-31 10:00:00", "2020-01-01 23:59:60", "0000-00-00 00:00:00"],
            OUT_OF_RANGE,
        )
        | dict.fromkeys(
            ["2022-05-05", "2022-05-05T01:02:03", "2022-05-05 01:02:03.1234567"],
            MALFORMED,
        ),
    ),
    (
        "string",
        ("char(3)", "string"),
        {"🎬🎬🎬": "🎬🎬🎬", "a": "a", "": "", "abc ": TOO_LONG},
    ),
    ("string", ("varchar()", "string"), {"x" * 999: "x" * 999}),
    (
        "string",
        ("boolean", "boolean"),
        {"1": True, "false": False, "2": OUT_OF_RANGE, "yes": MALFORMED},
    ),
    (
        "binary",
        ("bit varying", "string"),
        {b"": "", b"\x01\xa0": "0000000110100000", b"\xff" * 9: "1" * 72},
    ),
    ("binary", ("text", "string"), {b"\xff\x00": "FF00"}),
    ("int", ("smallint", "smallint"), {32767: 32767, 32768: OUT_OF_RANGE}),
    (
        "decimal(7,2)",
        ("integer", "int"),
        {Decimal("18.00"): 18, Decimal("1.70"): OUT_OF_RANGE},
    ),
    (
        "decimal(7,2)",
        ("decimal(3,1)", "decimal(3,1)"),
        {Decimal("1.25"): Decimal("1.3"), Decimal(100): OUT_OF_RANGE},
    ),
    ("boolean", ("smallint", "smallint"), {True: 1, False: 0}),
    ("date", TIMESTAMP, {date(2020, 1, 2): datetime(2020, 1, 2)}),
    (
        "timestamp_ntz",
        ("date", "date"),
        {datetime(2020, 1, 2): date(2020, 1, 2), RUN_TIME: OUT_OF_RANGE},
    ),
    (
        "timestamp_ntz",
        ("time without time zone", TIME_TYPE),
        {datetime(1970, 1, 1, 0, 1): timedelta(minutes=1)},
    ),
]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize(("source_type", "target", "outcomes"), CASES)
def test_conversion_returns_value_or_rejection_reason(
    spark, ansi, source_type, target, outcomes
):
    source_df = create_local_dataframe(
        spark, [(value,) for value in [*outcomes, None]], f"`net.sum` {source_type}"
    )
    with settings(spark, {"spark.sql.ansi.enabled": ansi}):
        rows = convert_rows(
            source_df, [TargetColumn("net.sum", *target)], RUN_TIME
        ).collect()
    assert [row[PROBLEMS][0].reason if row[PROBLEMS] else row[0] for row in rows] == [
        *outcomes.values(),
        None,
    ]


def test_every_row_is_either_converted_or_quarantined(spark, store):
    rows = [
        (1, "5", "0001-01-01", "x"),
        (2, "x", "2011-02-29", "y"),
        (2, "x", "2011-02-29", "y"),
        (3, None, None, ""),
    ]
    source_df = create_local_dataframe(
        spark, rows, "id long, `Post Code` string, day string, unplanned string"
    )
    columns = [
        TargetColumn("day", "date", "date"),
        TargetColumn("Post Code", "integer", "int", default="9"),
        TargetColumn("added", "text", "string", default="'new'"),
    ]
    for _ in range(2):
        converted_df, quarantined_df = table_cast(source_df, columns, RUN_TIME, store)
    assert converted_df.dtypes == [
        ("day", "date"),
        ("Post Code", "int"),
        ("added", "string"),
    ]
    assert to_multiset(converted_df) == to_multiset(
        [(date.min, 5, "new"), (None, None, "new")]
    )
    assert to_multiset(quarantined_df.select("original.*")) == to_multiset(rows[1:3])
    assert to_multiset(explode_rejected_values(quarantined_df, "id")) == to_multiset(
        [(2, "day", "2011-02-29", OUT_OF_RANGE), (2, "Post Code", "x", MALFORMED)] * 2
    )


def test_table_cast_handles_wide_table(spark, store):
    column_names = [f"c{index}" for index in range(500)]
    source_df = materialize(
        spark.range(2).selectExpr(
            *(f"IF(id = 0, '7', 'x') AS {name}" for name in column_names)
        )
    )
    converted_df, quarantined_df = table_cast(
        source_df,
        [TargetColumn(name, "integer", "int") for name in column_names],
        RUN_TIME,
        store,
    )
    assert (
        to_multiset(converted_df) == to_multiset([[7] * 500])
        and explode_rejected_values(quarantined_df, "c0").count() == 500
    )


def test_table_cast_applies_target_schema_to_empty_table(spark, store):
    source_df = create_local_dataframe(spark, [], "n string")
    converted_df, quarantined_df = table_cast(
        source_df, [TargetColumn("n", "integer", "int")], RUN_TIME, store
    )
    assert (converted_df.dtypes, converted_df.count(), quarantined_df.count()) == (
        [("n", "int")],
        0,
        0,
    )


def test_defaults_fill_only_missing_columns(spark):
    columns = [
        TargetColumn("present", "text", "string", "'unused'"),
        TargetColumn("now", *TIMESTAMP, "CURRENT_TIMESTAMP"),
        TargetColumn("today", "date", "date", "CURRENT_TIMESTAMP(6)"),
        TargetColumn("note", "text", "string", "E'it''s \\\\ ${x}'"),
        TargetColumn("zero", "date", "date", "'0000-00-00'"),
        TargetColumn("nothing", "integer", "int"),
    ]
    filled_df = default_fill(
        create_local_dataframe(spark, [(None,)], "present string"), columns, RUN_TIME
    )
    assert to_multiset(filled_df) == to_multiset(
        [(None, RUN_TIME, RUN_TIME.date(), "it's \\ ${x}", None, None)]
    )


def test_excluded_columns_are_dropped(spark, small_extract):
    expected_df = read_table(spark, small_extract, "films").drop("poster")
    actual_df = jobs.column_exclude(spark, small_extract)
    assert (actual_df.columns, to_multiset(actual_df)) == (
        expected_df.columns,
        to_multiset(expected_df),
    )
