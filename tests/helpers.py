"""Helpers for building small test inputs and comparing results against DuckDB."""

import uuid
from collections import Counter
from contextlib import contextmanager
from functools import cache
from pathlib import Path
from urllib.parse import unquote, urlparse

import duckdb
from pyspark.sql.types import StructType

from tableferry.execution import create_local_dataframe
from tableferry.sources.extract import CATALOG_SCHEMAS
from tableferry.sources.relations import RawCatalog

# Table name -> (key columns, other non-nullable columns).
_NON_NULL_COLUMNS = {
    "src_schemas": (
        "server_name schema_name",
        "default_charset default_collation server_version",
    ),
    "src_tables": ("server_name schema_name table_name", "table_type create_time"),
    "src_columns": (
        "server_name schema_name table_name column_name",
        "column_type is_nullable ordinal_position",
    ),
    "src_constraints": (
        "server_name schema_name table_name constraint_name constraint_type",
        "is_enforced",
    ),
    "src_statistics": (
        "server_name schema_name table_name index_name seq_in_index",
        "index_type non_unique",
    ),
    "src_partitions": (
        "server_name schema_name table_name partition_name subpartition_name",
        "",
    ),
    "src_code": ("server_name schema_name object_type object_name", ""),
    "src_grants": (
        "server_name schema_name table_name grantee privilege_type",
        "is_grantable",
    ),
    "films": ("film_id", ""),
    "employees": ("employee_id", ""),
    "rentals": ("rental_id extracted_at", "last_update"),
    "payments": ("receipt_no", "extracted_at"),
    "later_columns": (
        "server_name schema_name table_name column_name",
        "column_type is_nullable ordinal_position",
    ),
    "later_code": (
        "server_name schema_name object_type object_name",
        "body_text params event_table action_timing event_manipulation",
    ),
    "later_objects": (
        "server_name schema_name relation_name table_name constraint_name constraint_type index_name seq_in_index "
        "partition_name subpartition_name column_name grantee privilege_type is_grantable",
        "table_type create_time partition_method partition_expression",
    ),
    "routine_calls": ("call_no", "object_type object_name"),
}

_DEFAULT_VALUES = {
    "server_name": "db1",
    "schema_name": "app",
    "table_name": "t",
    "table_type": "BASE TABLE",
    "ordinal_position": 1,
    "is_nullable": "YES",
    "column_type": "int",
    "is_enforced": "YES",
    "seq_in_index": 1,
    "non_unique": 1,
    "index_type": "BTREE",
    "privilege_type": "SELECT",
    "is_grantable": "NO",
}


def catalog(spark, **relations):
    """Build a RawCatalog from lists of dicts. Omitted columns get their default value, or null if they have none."""

    def build_relation(name):
        schema = StructType.fromDDL(CATALOG_SCHEMAS[name])
        rows = [
            [{**_DEFAULT_VALUES, **row}.get(column) for column in schema.names]
            for row in relations.get(name, [])
        ]
        return create_local_dataframe(spark, rows, schema)

    return RawCatalog(CATALOG_SCHEMAS, build_relation)


def key_columns(*names, to=()):
    """Build a constraint's column list. For a foreign key, ``to`` names the referenced columns."""
    return [
        (name, index + 1, to[index] if to else None) for index, name in enumerate(names)
    ]


def write_dirty_extract(data_dir, output_dir, one_in, seed=0):
    """Copy an extract, nulling about one in ``one_in`` nullable values and duplicating some rows."""
    connection = duck(data_dir)
    for table, (keys, required) in _NON_NULL_COLUMNS.items():
        nullable = [
            name
            for name in connection.table(table).columns
            if name not in f"{keys} {required}".split()
        ]
        hash_args = f"{seed}, {keys.replace(' ', ', ')}"
        null_exprs = ", ".join(
            f"if(hash(concat({hash_args}, '{c}')) % {one_in} = 0, NULL, {c}) AS {c}"
            for c in nullable
        )
        query = (
            f"SELECT * REPLACE ({null_exprs}) FROM {table}"
            if nullable
            else f"FROM {table}"
        )
        if table in ("src_grants", "rentals", "payments"):
            query = f"{query} UNION ALL {query} WHERE hash(concat({hash_args})) % {one_in} = 0"
        connection.execute(f"COPY ({query}) TO '{output_dir}/{table}.parquet'")


def _to_hashable(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_to_hashable, value))
    if isinstance(value, bytearray):
        return bytes(value)
    return float(f"{value:.12g}") if isinstance(value, float) else value


def to_multiset(rows):
    """Convert a DataFrame or an iterable of rows to a multiset for order-independent comparison."""
    return Counter(
        map(_to_hashable, rows.collect() if hasattr(rows, "collect") else rows)
    )


def values(df, column):
    return [value for (value,) in df.select(column).collect()]


@cache
def duck(data_dir):
    """Return a cached DuckDB connection with the extract's tables registered as views."""
    connection = duckdb.connect()
    for name in _NON_NULL_COLUMNS:
        path = Path(data_dir, f"{name}.parquet")
        connection.execute(
            f"CREATE VIEW {name} AS FROM '{path / '*.parquet' if path.is_dir() else path}'"
        )
    return connection


def assert_matches_sql(result, sql, data_dir):
    cursor = duck(data_dir).cursor().execute(sql)
    assert result.columns == [column[0] for column in cursor.description]
    expected = to_multiset(cursor.fetchall())
    actual = to_multiset(result)
    assert (
        actual == expected
    ), f"extra: {list(actual - expected)[:3]}, missing: {list(expected - actual)[:3]}"


def final_plan(df):
    """Execute ``df`` and return its final physical plan."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def peak_task_memory(spark, action):
    """Run ``action`` and return the highest peak execution memory (sorts, joins, aggregations) of any task, in bytes."""
    sc, tag = spark.sparkContext, uuid.uuid4().hex
    sc.addJobTag(tag)
    try:
        action()
    finally:
        sc.removeJobTag(tag)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    job_ids = sc._jsc.sc().statusTracker().getJobIdsForTag(tag)
    status_store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in job_ids
        for stage_id in sc.statusTracker().getJobInfo(job_id).stageIds
    }
    task_lists = [status_store.taskList(stage_id, 0, 10_000) for stage_id in stage_ids]
    tasks = (
        task_list.apply(i) for task_list in task_lists for i in range(task_list.size())
    )
    return max(task.taskMetrics().get().peakExecutionMemory() for task in tasks)


@contextmanager
def settings(spark, changed):
    """Temporarily override Spark session config, restoring the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in changed}
    for key, value in changed.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)


def with_read_counter(df):
    """Return an instrumented copy of ``df`` and an accumulator that counts the rows read from it."""
    rows_read = df.sparkSession.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    return df.mapInArrow(count_rows, df.schema), rows_read


@contextmanager
def unreadable(files):
    """Temporarily overwrite ``files`` with zeros so that any job that reads them fails."""
    contents = {
        path: path.read_bytes()
        for path in (Path(unquote(urlparse(uri).path)) for uri in files)
    }
    for path, content in contents.items():
        path.write_bytes(bytes(len(content)))
    try:
        yield
    finally:
        for path, content in contents.items():
            path.write_bytes(content)
