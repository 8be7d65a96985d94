"""Evaluate catalog SQL with the source's arithmetic semantics, so that a single bad row cannot fail a query."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import bind_to_session, clone_session
from tableferry.functions.names import named

NARROW_INTEGERS = ("tinyint", "smallint", "int")


class SourceArithmetic:
    """An isolated non-ANSI session where division by zero and invalid casts return null, and integers are 64-bit.

    Spark resolves this behavior at analysis time, so results can be rebound to the shared session afterwards.
    """

    def __init__(self, spark: SparkSession):
        self._shared = spark
        self.session = clone_session(spark, {"spark.sql.ansi.enabled": "false"})

    def enter(self, df: DataFrame) -> DataFrame:
        """Widen integer columns to bigint and bind ``df`` to the non-ANSI session."""
        widened_columns = {
            name: named(name).cast("bigint")
            for name, dtype in df.dtypes
            if dtype in NARROW_INTEGERS
        }
        return bind_to_session(df.withColumns(widened_columns), self.session)

    def leave(self, df: DataFrame) -> DataFrame:
        """Rebind ``df`` to the shared session."""
        return bind_to_session(df, self._shared)
