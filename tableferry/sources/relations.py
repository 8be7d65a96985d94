"""Named collections of lazily built DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Collection, Iterable, Iterator, Mapping
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tableferry.execution import union_all

SYSTEM_SCHEMAS = ("information_schema", "mysql", "performance_schema", "sys")

SCHEMA_KEY = ["server_name", "schema_name"]
TABLE_KEY = [*SCHEMA_KEY, "table_name"]
COLUMN_KEY = [*TABLE_KEY, "column_name"]

# Key columns that identify a row of each raw relation within its schema.
OBJECT_KEYS = {
    "schemas": (),
    "tables": ("table_name",),
    "columns": ("table_name", "column_name"),
    "constraints": ("table_name", "constraint_type", "constraint_name"),
    "statistics": ("table_name", "index_name", "seq_in_index"),
    "partitions": ("table_name", "partition_name", "subpartition_name"),
    "code": ("object_type", "object_name"),
    "grants": (
        "table_name",
        "column_name",
        "grantee",
        "privilege_type",
        "is_grantable",
    ),
}


class Relations(Mapping[str, DataFrame]):
    """An immutable mapping of names to DataFrames. Each is built on first access, so unused ones are never read."""

    def __init__(self, names: Iterable[str], build: Callable[[str], DataFrame]):
        self._names = dict.fromkeys(names)
        self._build = cache(build)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._build(name)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)

    def only(self, *names: str) -> Self:
        """Return a copy with only the named relations."""
        return type(self)(names, self.__getitem__)

    def edit(
        self, names: Collection[str], transform: Callable[[DataFrame], DataFrame]
    ) -> Self:
        """Return a copy with ``transform`` applied to the named relations."""
        return type(self)(
            self, lambda name: transform(self[name]) if name in names else self[name]
        )

    def where(self, condition: Column) -> Self:
        """Return a copy with every relation filtered by ``condition``."""
        return self.edit(self, lambda df: df.where(condition))

    def of_schema(self, server: str, schema: str) -> Self:
        """Filter every relation to the given server and schema."""
        return self.where(
            (F.col("server_name") == server) & (F.col("schema_name") == schema)
        )

    def row_counts(self, *group_by: str) -> DataFrame:
        """Count the rows of each relation, grouped by the ``group_by`` columns."""
        tagged_dfs = (
            df.select(*group_by, F.lit(name).alias("relation_name"))
            for name, df in self.items()
        )
        return (
            union_all(tagged_dfs)
            .groupBy(*group_by, "relation_name")
            .agg(F.count("*").alias("n_rows"))
        )


class RawCatalog(Relations):
    """The catalogs of any number of servers, as the servers report them.

    Its relations are ``schemas``, ``tables``, ``columns``, ``constraints``, ``statistics``,
    ``partitions``, ``code`` and ``grants``. Each starts with ``server_name`` and ``schema_name``.
    """

    def user(self, name: str) -> DataFrame:
        """Return a relation excluding system schemas, which are never migrated."""
        return self[name].where(f"schema_name NOT IN {SYSTEM_SCHEMAS}")

    def base_tables(self) -> DataFrame:
        """Return the base tables in user schemas, excluding views."""
        return self.user("tables").where("table_type = 'BASE TABLE'")

    def base_table_columns(self) -> DataFrame:
        """Return the columns of the base tables."""
        return self.user("columns").join(self.base_tables(), TABLE_KEY, "left_semi")
