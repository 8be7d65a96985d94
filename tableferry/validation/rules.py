"""The six validation rule types. Row rules are predicates; key rules first compute the violating key values."""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import ClassVar, NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StringType

from tableferry.functions import dialect
from tableferry.functions.literals import spark_literal
from tableferry.functions.names import quoted

Tables = Mapping[str, DataFrame]


class UncheckableError(ValueError):
    """Raised when a rule cannot be checked against the given tables."""


def _require_columns(
    tables: Tables, table: str | None, columns: Iterable[str | None]
) -> None:
    if table not in tables:
        raise UncheckableError(f"table {table} does not exist")
    for column in columns:
        if column not in tables[table].columns:
            raise UncheckableError(f"table {table} has no column {column}")


@dataclass(frozen=True)
class Rule(ABC):
    """A validation rule for one table. A column-level rule is named after its column."""

    kind: ClassVar[str]
    table: str
    name: str

    def verify(self, tables: Tables) -> None:
        """Raise an error if the rule cannot be checked against ``tables``."""
        _require_columns(tables, self.table, [self.name])

    @abstractmethod
    def offends(self) -> str:
        """Return a SQL predicate that is true when a row violates the rule, regardless of other rows."""

    @abstractmethod
    def definition(self) -> str:
        """Return the constraint definition for logging."""

    def bad_value(self) -> str:
        """Return a SQL expression for the value to report with a violation."""
        return "string(NULL)"

    def unknown_items(self) -> str:
        """Return a SQL expression for the invalid items within the reported value."""
        return "CAST(NULL AS array<string>)"


@dataclass(frozen=True)
class NotNull(Rule):
    """The column must not contain nulls."""

    kind = "not_null"

    def offends(self) -> str:
        return f"{quoted(self.name)} IS NULL"

    def definition(self) -> str:
        return f"{quoted(self.name)} NOT NULL"


@dataclass(frozen=True)
class EnumMembers(Rule):
    """A non-null value must match one of the declared members, byte for byte."""

    kind = "enum"
    members: tuple[str, ...]

    def offends(self) -> str:
        members_sql = ", ".join(map(spark_literal, self.members))
        return (
            f"{self.bad_value()} NOT IN ({members_sql})"
            if members_sql
            else f"{self.bad_value()} IS NOT NULL"
        )

    def definition(self) -> str:
        members_sql = ",".join(
            "'" + member.replace("'", "''") + "'" for member in self.members
        )
        return f"{quoted(self.name)} {self.kind}({members_sql})"

    def bad_value(self) -> str:
        return f"string({quoted(self.name)})"


@dataclass(frozen=True)
class SetMembers(EnumMembers):
    """Every item in a comma-separated value must be a declared member. An empty string has no items."""

    kind = "set"

    def offends(self) -> str:
        return f"{self.bad_value()} <> '' AND array_size({self.unknown_items()}) > 0"

    def unknown_items(self) -> str:
        return f"sort_array(array_except(split({self.bad_value()}, ','), {spark_literal(list(self.members))}))"


@dataclass(frozen=True)
class Check(Rule):
    """A CHECK condition must not be false; NULL passes. ``wide_decimals``, stored as strings, are cast to double."""

    kind = "check"
    clause: str | None
    wide_decimals: frozenset[str] = frozenset()

    def verify(self, tables: Tables) -> None:
        if self.clause is None:
            raise UncheckableError("the source does not disclose its condition")
        condition = dialect.to_spark_sql(self.clause)
        _require_columns(tables, self.table, sorted(dialect.column_names(condition)))
        # Building a filter makes Spark parse the condition and reject anything that is not a row-level predicate.
        tables[self.table].where(condition)

    def offends(self) -> str:
        def cast_wide_decimal(match: re.Match[str]) -> str:
            return (
                f"double({match[0]})"
                if dialect.bare_name(match[0]) in self.wide_decimals
                else match[0]
            )

        return f"NOT ({dialect.replace_outside_quotes(dialect.BACKTICKED_PATTERN, cast_wide_decimal, dialect.to_spark_sql(self.clause))})"

    def definition(self) -> str:
        return f"CHECK ({self.clause})"


class KeySource(NamedTuple):
    """A table in which a rule counts keys, with a SQL expression for each key column."""

    table: str
    key: list[str]
    is_parent: bool = False


@dataclass(frozen=True)
class KeyRule(Rule):
    """A rule that compares the key values in ``columns`` across rows.

    ``is_bad`` is a SQL predicate that identifies a violating key from its row counts: ``n_rows`` in the rule's
    table and ``n_parents`` in the parent table.
    """

    is_bad: ClassVar[str]
    columns: tuple[str | None, ...]

    def verify(self, tables: Tables) -> None:
        _require_columns(tables, self.table, self.columns)
        if not self.columns:
            raise UncheckableError("it lists no columns")

    def offends(self) -> str:
        return "false"

    def key(self, tables: Tables) -> list[str]:
        """Return a SQL expression for each key column."""
        return [quoted(column) for column in self.columns]

    def sources(self, tables: Tables) -> list[KeySource]:
        """Return the tables in which keys are counted, with their key expressions."""
        return [KeySource(self.table, self.key(tables))]


@dataclass(frozen=True)
class Unique(KeyRule):
    """Keys must be unique. A null key column violates a primary key but exempts the row from other unique keys."""

    kind = "unique"
    is_bad = "n_rows > 1"
    primary: bool = False

    def offends(self) -> str:
        has_null = " OR ".join(f"{quoted(column)} IS NULL" for column in self.columns)
        return has_null if self.primary else "false"

    def definition(self) -> str:
        return f"{'PRIMARY KEY' if self.primary else 'UNIQUE'} ({', '.join(map(str, self.columns))})"


@dataclass(frozen=True)
class ForeignKey(KeyRule):
    """A row with no null key columns must have a matching parent row. The delete rule is reported, not applied."""

    kind = "foreign_key"
    is_bad = "n_parents = 0"
    parent: str | None
    parent_columns: tuple[str | None, ...]
    delete_rule: str | None = None

    def verify(self, tables: Tables) -> None:
        super().verify(tables)
        _require_columns(tables, self.parent, self.parent_columns)

    def definition(self) -> str:
        child_sql, parent_sql = (
            ", ".join(map(str, names)) for names in (self.columns, self.parent_columns)
        )
        return f"FOREIGN KEY ({child_sql}) REFERENCES {self.parent} ({parent_sql})"

    def _comparable(self, tables: Tables, columns: Sequence[str]) -> list[str]:
        """Return key expressions, cast to string where either side is a string, since a numeric cast could fail."""
        child_schema = tables[self.table].schema
        parent_schema = tables[self.parent].schema
        return [
            (
                f"string({quoted(column)})"
                if StringType()
                in (
                    child_schema[child_column].dataType,
                    parent_schema[parent_column].dataType,
                )
                else quoted(column)
            )
            for column, child_column, parent_column in zip(
                columns, self.columns, self.parent_columns, strict=True
            )
        ]

    def key(self, tables: Tables) -> list[str]:
        return self._comparable(tables, self.columns)

    def parent_key(self, tables: Tables) -> list[str]:
        """Return a SQL expression for each parent key column."""
        return self._comparable(tables, self.parent_columns)

    def sources(self, tables: Tables) -> list[KeySource]:
        return [
            *super().sources(tables),
            KeySource(self.parent, self.parent_key(tables), is_parent=True),
        ]
