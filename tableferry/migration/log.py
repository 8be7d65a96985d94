"""Persistent migration log with one row per non-fatal failure."""

from __future__ import annotations

import threading
from collections.abc import Iterable, Mapping
from dataclasses import astuple, dataclass
from datetime import UTC, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import create_local_dataframe
from tableferry.functions.literals import spark_literal
from tableferry.sources.store import ROWS, TableFiles, Store
from tableferry.validation.rules import Rule

COPY_TABLE = "copy table"
CONVERT_ROWS = "convert rows"
PARTITION_TABLE = "partition table"
OMIT_COLUMN = "omit column"
FILL_COLUMN = "fill column"
CHECK = "check"
ADD_IDENTITY = "add column identity"

_ENTRY_SCHEMA = (
    "server_name string, schema_name string, operation string, object_name string, error_message string, "
    "rule_name string, n_rows bigint, failed_sql string"
)
LOG_SCHEMA = f"log_time timestamp_ntz, {_ENTRY_SCHEMA}"


@dataclass(frozen=True)
class Failure:
    """A failed operation on a single database object."""

    operation: str
    object_name: str
    error_message: str
    rule_name: str | None = None
    n_rows: int | None = None
    failed_sql: str | None = None


def collect_rule_failures(
    unchecked: Mapping[Rule, str], violation_counts: Mapping[Rule, int]
) -> list[Failure]:
    """Return a failure for each rule that could not be checked or has violations."""
    outcomes = [
        (rule, f"unchecked: {reason}", None) for rule, reason in unchecked.items()
    ]
    outcomes += [
        (rule, f"broken by {n_rows} rows", n_rows)
        for rule, n_rows in violation_counts.items()
        if n_rows
    ]
    return [
        Failure(
            f"{CHECK} {rule.kind}",
            rule.table,
            message,
            rule.name,
            n_rows,
            rule.definition(),
        )
        for rule, message, n_rows in outcomes
    ]


class MigrationLog:
    """A table of failures that can be shared by concurrent steps."""

    def __init__(self, store: Store):
        self._store = store
        self._schema = StructType.fromDDL(LOG_SCHEMA)
        self._lock = threading.Lock()

    @property
    def run_id(self) -> str | None:
        """The ID of the run this log belongs to."""
        return self._store.notes.get("run_id")

    def start(self, run_id: str) -> None:
        """Initialize an empty log for the given run."""
        self._store.replace({ROWS: TableFiles(self._schema)}, run_id=run_id)

    def forget(self, server: str, schema: str) -> None:
        """Delete one schema's entries before its steps are rerun."""
        remaining_df = self.read().where(
            (F.col("server_name") != server) | (F.col("schema_name") != schema)
        )
        self._store.update({ROWS: self._store.write(remaining_df)})

    def append(self, entries_df: DataFrame) -> None:
        """Append rows that have the log's columns, adding a UTC timestamp. Rows are never collected to the driver."""
        timestamp_sql = spark_literal(datetime.now(UTC).replace(tzinfo=None))
        files = self._store.write(
            entries_df.selectExpr(
                f"{timestamp_sql} AS log_time", *self._schema.names[1:]
            )
        )
        with self._lock:
            self._store.append({ROWS: files})

    def record(self, server: str, schema: str, failures: Iterable[Failure]) -> int:
        """Append one schema's failures and return the number logged."""
        rows = [(server, schema, *astuple(failure)) for failure in failures]
        if rows:
            self.append(
                create_local_dataframe(self._store.spark, rows, _ENTRY_SCHEMA).coalesce(
                    1
                )
            )
        return len(rows)

    def read(self) -> DataFrame:
        """Return all failures logged so far."""
        return self._store.scan(self._store.files.get(ROWS, TableFiles(self._schema)))
