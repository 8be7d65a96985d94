r"""Read and write tab-separated dump files, one line per row.

Nulls are written as ``\N`` and binary values as hex. Backslashes, tabs and line breaks inside values are escaped,
so a line feed always ends a row and the files are splittable.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DataType, StringType, StructType

from tableferry.functions.literals import spark_literal
from tableferry.functions.names import quoted
from tableferry.sources import quarantine
from tableferry.sources.store import Store

NULL_FIELD = "\\N"
ESCAPES = (("\\", "\\\\"), ("\t", "\\t"), ("\n", "\\n"), ("\r", "\\r"))

# Mark each escaped backslash with a line feed first (raw fields never contain one), so that the next character
# isn't parsed as part of another escape sequence.
_UNESCAPES = (
    ("\\\\", "\\\n"),
    *((escape, text) for text, escape in ESCAPES[1:]),
    ("\\\n", "\\"),
)


def _replace_all_sql(expr: str, replacements: tuple[tuple[str, str], ...]) -> str:
    for old, new in replacements:
        expr = f"replace({expr}, {spark_literal(old)}, {spark_literal(new)})"
    return expr


def _serialize_field_sql(expr: str, data_type: DataType) -> str:
    serialized_expr = (
        f"hex({expr})"
        if data_type == BinaryType()
        else _replace_all_sql(f"string({expr})", ESCAPES)
    )
    return f"coalesce({serialized_expr}, {spark_literal(NULL_FIELD)})"


def _parse_field_sql(expr: str, data_type: DataType) -> str:
    if data_type == StringType():
        return _replace_all_sql(expr, _UNESCAPES)
    if data_type == BinaryType():
        return f"IF(length({expr}) % 2 = 0, try_to_binary({expr}, 'hex'), NULL)"
    return f"try_cast({expr} AS {data_type.simpleString()})"


def format_dump_line(schema: StructType) -> Column:
    """Build an expression that serializes a row of ``schema`` to a dump line."""
    fields_sql = ", ".join(
        _serialize_field_sql(quoted(field.name), field.dataType) for field in schema
    )
    return F.expr(rf"concat_ws('\t', {fields_sql})")


def write_dump(df: DataFrame, path: str) -> None:
    """Export rows as UTF-8 text files, one per partition."""
    df.select(format_dump_line(df.schema)).write.text(path)


def read_dump(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Parse dump files into a validated DataFrame, keeping each raw line as the original record.

    A line is malformed if it has the wrong field count or a field that cannot be parsed as its declared type.
    """
    fields = {f"field_{position}": field for position, field in enumerate(schema)}
    null_marker = spark_literal(NULL_FIELD)
    parsed_df = (
        spark.read.text(path, lineSep="\n")
        .selectExpr("value AS line", r"split(value, '\t') AS fields")
        .selectExpr(
            "*",
            *(
                f"nullif(get(fields, {i}), {null_marker}) AS {col}"
                for i, col in enumerate(fields)
            ),
        )
        .selectExpr(
            "*",
            *(
                f"{_parse_field_sql(col, field.dataType)} AS {col}_value"
                for col, field in fields.items()
            ),
        )
        .selectExpr("*", f"struct(line) AS {quarantine.ORIGINAL}")
        .withColumn(quarantine.PROBLEMS, F.expr(quarantine.NO_PROBLEMS))
    )
    parsed_df = quarantine.reject_rows(
        parsed_df, F.size("fields") != len(schema), "wrong_field_count"
    )
    non_string_columns = [
        col for col, field in fields.items() if field.dataType != StringType()
    ]
    if non_string_columns:
        has_parse_error = " OR ".join(
            f"({col} IS NOT NULL AND {col}_value IS NULL)" for col in non_string_columns
        )
        parsed_df = quarantine.reject_rows(
            parsed_df, F.expr(has_parse_error), "unreadable_field"
        )
    value_exprs = (
        f"{col}_value AS {quoted(field.name)}" for col, field in fields.items()
    )
    return parsed_df.selectExpr(*value_exprs, quarantine.ORIGINAL, quarantine.PROBLEMS)


def dump_file_load(path: str, schema: StructType, store: Store) -> DataFrame:
    """Load dump files into ``store``, quarantining malformed lines, and return the loaded table."""
    store.replace(
        quarantine.write_validated(store, read_dump(store.spark, path, schema))
    )
    return store.read()
