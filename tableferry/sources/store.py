"""Parquet tables that are published atomically, so readers never see a partial write.

Spark's overwrite mode deletes a table before writing the new one, so an interrupted job loses both. Here
every write goes to a new folder, and a small versioned JSON manifest then lists the folders of each
table. One manifest can update several tables atomically, such as the data, its quarantine and a counter.
Nothing is deleted; ``Store.unused_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import (
    map_concurrently,
    bind_to_session,
    new_scratch_path,
    clone_session,
)
from tableferry.functions.names import quoted
from tableferry.sources.folder import Folder
from tableferry.sources.relations import Relations

# The name of a store's main table.
ROWS = "rows"

# Ordered from narrowest to widest. Spark can read a Parquet column of one type as any wider type.
SPARK_INTEGER_TYPES = ("smallint", "int", "bigint", "decimal(20,0)")

# Data is stored under ferry_write=<id>/ferry_part=<name>. Hive-style partition names at both levels let Spark
# read many writes in one scan, and let one write populate several tables.
_WRITE_PREFIX = "ferry_write=w"
PART = "ferry_part"
_VERSIONS = "_versions"

# Each open file needs its own buffers, so a task that writes more partitions than this sorts its remaining rows.
MAX_OPEN_PARTITIONS = 16


@dataclass(frozen=True)
class TableFiles:
    """A table's schema and its data folders or files, as paths relative to the store."""

    schema: StructType
    paths: tuple[str, ...] = ()


class Store:
    """A folder of published tables and their metadata (``notes``). Supports only one writer at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.files: dict[str, TableFiles] = {}
        self.notes: dict[str, Any] = {}
        self.version = 0
        manifest_files = [
            name for name in self.folder.names(_VERSIONS) if name.endswith(".json")
        ]
        if manifest_files:
            manifest = json.loads(
                self.folder.read_text(f"{_VERSIONS}/{manifest_files[-1]}")
            )
            self.version = manifest["version"]
            self.notes = manifest["notes"]
            for name, table in manifest["tables"].items():
                self.files[name] = TableFiles(
                    StructType.fromJson(table["schema"]), tuple(table["paths"])
                )

    @classmethod
    def scratch(cls, spark: SparkSession, purpose: str) -> Store:
        """Create an empty store in the session's shared folder."""
        return cls(spark, new_scratch_path(spark, purpose))

    def write(
        self, df: DataFrame, partition_by: Sequence[str] = (), rebalance: bool = False
    ) -> TableFiles:
        """Write a DataFrame to a new folder. It isn't visible to readers until published.

        ``rebalance`` shuffles rows by partition first, to avoid every task writing a file to every
        partition. Unlike a plain repartition, it still spreads a skewed partition over many tasks.
        """
        path = f"{_WRITE_PREFIX}{uuid.uuid4().hex}/{PART}={ROWS}"
        self._write(df, path, partition_by, rebalance)
        return TableFiles(df.schema, (path,))

    def write_parts(
        self,
        df: DataFrame,
        columns_by_table: Mapping[str, Sequence[str]],
        partition_by: Sequence[str] = (),
        rebalance: bool = False,
    ) -> dict[str, TableFiles]:
        """Write the tables in ``columns_by_table`` in one pass, routing each row by its ``PART`` column."""
        # Keeping a file open per table and partition saves a task from buffering and sorting all its rows.
        n_open_files = len(columns_by_table) + (
            MAX_OPEN_PARTITIONS if partition_by else 0
        )
        session = clone_session(
            self.spark,
            {"spark.sql.maxConcurrentOutputFileWriters": str(n_open_files + 1)},
        )
        paths = self.write_folders(
            bind_to_session(df, session), partition_by, rebalance
        )

        def get_table_files(name: str) -> TableFiles:
            schema = StructType(
                [df.schema[column] for column in columns_by_table[name]]
            )
            return TableFiles(schema, (paths[name],) if name in paths else ())

        return {name: get_table_files(name) for name in columns_by_table}

    def write_folders(
        self, df: DataFrame, partition_by: Sequence[str], rebalance: bool = False
    ) -> dict[str, str]:
        """Write one folder per ``PART`` value and return their paths. The values must not need path escaping."""
        folder = f"{_WRITE_PREFIX}{uuid.uuid4().hex}"
        self._write(df, folder, [PART, *partition_by], rebalance)
        entries = (
            entry for entry in self.folder.names(folder) if entry.startswith(f"{PART}=")
        )
        return {entry.partition("=")[2]: f"{folder}/{entry}" for entry in entries}

    def _write(
        self, df: DataFrame, path: str, partition_by: Sequence[str], rebalance: bool
    ) -> None:
        output_df = df.hint("rebalance", *partition_by) if rebalance else df
        output_df.write.partitionBy(*partition_by).parquet(f"{self.folder.path}/{path}")

    def replace(self, tables: Mapping[str, TableFiles], **notes: Any) -> None:
        """Publish exactly these tables and metadata, replacing everything published before."""
        version = self.version + 1
        entries = {
            name: {"schema": files.schema.jsonValue(), "paths": files.paths}
            for name, files in tables.items()
        }
        manifest_json = json.dumps(
            {"version": version, "tables": entries, "notes": notes}
        )
        self.folder.create_text(f"{_VERSIONS}/{version:010d}.json", manifest_json)
        self.version, self.files, self.notes = (
            version,
            dict(tables),
            json.loads(manifest_json)["notes"],
        )

    def update(self, tables: Mapping[str, TableFiles], **notes: Any) -> None:
        """Publish these tables and metadata, leaving other entries unchanged."""
        self.replace({**self.files, **tables}, **{**self.notes, **notes})

    def append(self, tables: Mapping[str, TableFiles], **notes: Any) -> None:
        """Append these files to their tables and publish the result."""
        self.update(
            {name: self.extended(name, files) for name, files in tables.items()},
            **notes,
        )

    def published_as(self, name: str, schema: StructType) -> TableFiles:
        """Return a table's published files, if any, with a schema that may add or widen columns but not drop them."""
        published = self.files.get(name, TableFiles(schema))
        new_types = {field.name: field.dataType.simpleString() for field in schema}
        for field in published.schema:
            stored_type = field.dataType.simpleString()
            compatible_types = (
                SPARK_INTEGER_TYPES[SPARK_INTEGER_TYPES.index(stored_type) :]
                if stored_type in SPARK_INTEGER_TYPES
                else [stored_type]
            )
            if new_types.get(field.name) not in compatible_types:
                raise ValueError(
                    f"Column {field.name} is stored as {stored_type}, not {new_types.get(field.name, 'absent')}."
                )
        return TableFiles(schema, published.paths)

    def extended(self, name: str, new_files: TableFiles) -> TableFiles:
        """Return a table's published files plus ``new_files``, using the schema of ``new_files``."""
        return TableFiles(
            new_files.schema,
            self.published_as(name, new_files.schema).paths + new_files.paths,
        )

    def write_all(self, tables: Mapping[str, DataFrame]) -> dict[str, TableFiles]:
        """Write several tables concurrently."""
        return map_concurrently(
            self.spark, lambda name: self.write(tables[name]), tables
        )

    def save(self, tables: Mapping[str, DataFrame], **notes: Any) -> Relations:
        """Write and publish these tables, replacing all previous ones, and return the stored tables."""
        self.replace(self.write_all(tables), **notes)
        return self.tables()

    def scan(self, files: TableFiles) -> DataFrame:
        """Read the given files, whether or not they are published."""
        if not files.paths:
            null_columns = [
                F.lit(None).cast(field.dataType).alias(field.name)
                for field in files.schema
            ]
            return self.spark.range(0).select(null_columns)
        reader = self.spark.read.schema(files.schema).option(
            "basePath", self.folder.path
        )
        df = reader.parquet(*(f"{self.folder.path}/{path}" for path in files.paths))
        return df.selectExpr(*map(quoted, files.schema.names))

    def read(self, name: str = ROWS) -> DataFrame:
        """Read a published table."""
        if name not in self.files:
            raise KeyError(f"{self.folder.path} has no published table {name!r}")
        return self.scan(self.files[name])

    def tables(self) -> Relations:
        """Return all published tables as of the current version."""
        files = self.files
        return Relations(files, lambda name: self.scan(files[name]))

    def parted(
        self, table: TableFiles, file_uris: Collection[str]
    ) -> tuple[TableFiles, TableFiles]:
        """Split a table into ``file_uris`` (from ``source_file_column``) and the rest. Lists only affected folders."""
        selected_files = set(map(_to_relative_path, file_uris))
        affected_paths = selected_files | {
            "/".join(path.split("/")[:2]) for path in selected_files
        }
        affected_files = TableFiles(
            table.schema, tuple(path for path in table.paths if path in affected_paths)
        )
        sibling_files = sorted(
            set(map(_to_relative_path, self.scan(affected_files).inputFiles()))
            - selected_files
        )
        remaining_paths = (
            *(path for path in table.paths if path not in affected_paths),
            *sibling_files,
        )
        return TableFiles(table.schema, tuple(sorted(selected_files))), TableFiles(
            table.schema, remaining_paths
        )

    def compact(self, name: str = ROWS, partition_by: Sequence[str] = ()) -> None:
        """Compact the small files left by repeated appends into fewer, larger files."""
        self.update({name: self.write(self.read(name), partition_by, rebalance=True)})

    def unused_folders(self) -> list[str]:
        """List folders that no table or ``progress`` metadata references. They can be deleted once no job uses them."""
        references_json = json.dumps(
            [
                self.notes.get("progress"),
                *(files.paths for files in self.files.values()),
            ]
        )
        referenced = set(re.findall(rf"{_WRITE_PREFIX}\w+/{PART}=\w+", references_json))
        unreferenced = []
        for write_folder in (
            name for name in self.folder.names() if name.startswith(_WRITE_PREFIX)
        ):
            subfolders = {
                f"{write_folder}/{name}"
                for name in self.folder.names(write_folder)
                if name.startswith(PART)
            }
            unreferenced += (
                sorted(subfolders - referenced)
                if subfolders & referenced
                else [write_folder]
            )
        return [f"{self.folder.path}/{name}" for name in unreferenced]


def source_file_column() -> Column:
    """Return a column with the path of the file that each row was read from."""
    return F.col("_metadata.file_path")


def _to_relative_path(uri: str) -> str:
    return unquote(uri[uri.rindex(_WRITE_PREFIX) :])
