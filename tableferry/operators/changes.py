"""Evaluate an INSERT, UPDATE or DELETE from a procedure or trigger as a DataFrame of row-level changes."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tableferry.functions import dialect
from tableferry.functions.names import named, quoted
from tableferry.operators.merge import EVENT, NEW, OLD

# Uniquely identifies a stored row, even among exact duplicates.
ROW_POSITION = "ferry_place"

# Bindings for the names in a statement: procedure arguments, or the change records that fire a trigger.
Context = Mapping[str, Any] | DataFrame


class NotPortableError(ValueError):
    """Raised when a routine or trigger has no set-based equivalent."""


def resolve_table(tables: Mapping[str, DataFrame], name: str | None) -> DataFrame:
    """Look up a table referenced by ported code."""
    if name not in tables:
        raise NotPortableError(f"table {name} was not migrated")
    return tables[name]


def resolve_column(schema: StructType, table: str, name: str) -> StructField:
    """Look up a column assigned by ported code. Matching is case-insensitive, as in the source database."""
    for column in schema:
        if column.name.lower() == name.lower():
            return column
    raise NotPortableError(f"table {table} has no column {name}")


def check_no_shadowed_columns(
    parameters: Iterable[str], df: DataFrame, table: str
) -> None:
    """Reject parameters that shadow a column, since the source database and Spark resolve the name differently."""
    if shadowed := set(map(str.lower, parameters)) & set(map(str.lower, df.columns)):
        raise NotPortableError(f"parameter {min(shadowed)} hides a column of {table}")


@dataclass(frozen=True)
class DmlStatement:
    """A DML statement on the rows of ``table`` matching ``condition``. An INSERT selects from ``origin``, if set."""

    event: str
    table: str
    assignments: tuple[tuple[str, str], ...] = ()
    condition: str = "true"
    origin: str | None = None

    @property
    def reads_rows(self) -> bool:
        return self.event != "INSERT" or self.origin is not None

    def transitions(
        self, tables: Mapping[str, DataFrame], context: Context
    ) -> DataFrame:
        """Return one change record per affected row. Input rows and non-INSERT records carry ``ROW_POSITION``."""
        schema = resolve_table(tables, self.table).drop(ROW_POSITION).schema
        assignments = [
            (resolve_column(schema, self.table, name), F.expr(f"({sql})"))
            for name, sql in self.assignments
        ]
        matched_df = self._matching(tables, context)
        event = F.lit(self.event).alias(EVENT)
        null_row = F.lit(None).cast(schema)
        if self.event == "INSERT":
            values = {column.name: value for column, value in assignments}
            new_row = (
                values.get(column.name, F.lit(None))
                .cast(column.dataType)
                .alias(column.name)
                for column in schema
            )
            return matched_df.select(
                event, null_row.alias(OLD), F.struct(*new_row).alias(NEW)
            )

        row_struct = F.struct(*map(named, schema.names))
        matched_df = matched_df.withColumn("ferry_old", row_struct)
        for column, value in assignments:
            matched_df = matched_df.withColumn(column.name, value.cast(column.dataType))
        new_row = row_struct if self.event == "UPDATE" else null_row
        changes_df = matched_df.select(
            ROW_POSITION, event, F.col("ferry_old").alias(OLD), new_row.alias(NEW)
        )
        return (
            self._once_per_row(changes_df, schema)
            if isinstance(context, DataFrame)
            else changes_df
        )

    def _matching(self, tables: Mapping[str, DataFrame], context: Context) -> DataFrame:
        table_name = self.origin or self.table
        condition = F.expr(f"({self.condition})")
        df = resolve_table(tables, table_name)
        if isinstance(context, DataFrame):
            trigger_df = context.drop(ROW_POSITION, EVENT)
            return df.join(trigger_df, condition) if self.reads_rows else trigger_df
        df = df if self.reads_rows else df.sparkSession.range(1).select()
        check_no_shadowed_columns(context, df, table_name)
        return df.withColumns(
            {parameter: F.lit(value) for parameter, value in context.items()}
        ).where(condition)

    def _once_per_row(self, changes_df: DataFrame, schema: StructType) -> DataFrame:
        """Merge trigger firings that change the same row: sum counter deltas, otherwise use the maximum new row."""
        new_row = F.max(NEW)
        for column in (
            resolve_column(schema, self.table, name) for name in self._counters()
        ):
            name = quoted(column.name)
            delta = f"{NEW}.{name} - {OLD}.{name}"
            total = F.expr(
                f"IF(count({delta}) = count(*), max({OLD}.{name}) + sum({delta}), NULL)"
            )
            new_row = new_row.withField(name, total.cast(column.dataType))
        return changes_df.groupBy(ROW_POSITION, EVENT).agg(
            F.first(OLD).alias(OLD), new_row.alias(NEW)
        )

    def _counters(self) -> list[str]:
        """Return incremented or decremented columns. Reject other reads of assigned columns as order-dependent."""
        assigned_cols = {name.lower() for name, _ in self.assignments}
        counters = []
        for name, sql in self.assignments:
            match = dialect.whole_match(
                rf"({dialect.IDENTIFIER_PATTERN})\s*([-+].+)", sql
            )
            is_counter = match and dialect.bare_name(match[1]).lower() == name.lower()
            if (
                dialect.find_unqualified_names(
                    f"{match[2]} {self.condition}" if is_counter else sql
                )
                & assigned_cols
            ):
                raise NotPortableError(
                    f"the value of {name} depends on the order in which rows fire it"
                )
            if is_counter:
                counters.append(name)
        return counters
