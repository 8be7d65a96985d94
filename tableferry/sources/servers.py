"""Takes a catalog snapshot directly from live MySQL or MariaDB servers over JDBC."""

from __future__ import annotations

from collections.abc import Mapping
from itertools import product

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tableferry.execution import SPARK_ERRORS, map_concurrently, create_local_dataframe
from tableferry.sources.database import Database
from tableferry.sources.extract import CATALOG_SCHEMAS
from tableferry.sources.relations import RawCatalog, Relations
from tableferry.sources.snapshot import flatten
from tableferry.sources.store import TableFiles, Store

# Server-side names of snapshot columns. Unlisted columns map to their uppercase name, except
# schema_name, which defaults to TABLE_SCHEMA.
SERVER_COLUMN_NAMES = {
    "SCHEMATA": {
        "schema_name": "SCHEMA_NAME",
        "default_charset": "DEFAULT_CHARACTER_SET_NAME",
        "default_collation": "DEFAULT_COLLATION_NAME",
    },
    "TABLES": {"engine_name": "ENGINE", "auto_increment_value": "AUTO_INCREMENT"},
    "TABLE_CONSTRAINTS": {
        "schema_name": "CONSTRAINT_SCHEMA",
        "is_enforced": "ENFORCED",
    },
    "CHECK_CONSTRAINTS": {"schema_name": "CONSTRAINT_SCHEMA"},
    "REFERENTIAL_CONSTRAINTS": {
        "schema_name": "CONSTRAINT_SCHEMA",
        "referenced_schema": "UNIQUE_CONSTRAINT_SCHEMA",
        "referenced_table": "REFERENCED_TABLE_NAME",
    },
    "KEY_COLUMN_USAGE": {
        "schema_name": "CONSTRAINT_SCHEMA",
        "referenced_column": "REFERENCED_COLUMN_NAME",
    },
    "STATISTICS": {"index_expression": "EXPRESSION", "index_collation": "COLLATION"},
    "PARTITIONS": {
        "partition_position": "PARTITION_ORDINAL_POSITION",
        "subpartition_position": "SUBPARTITION_ORDINAL_POSITION",
    },
    "VIEWS": {"object_name": "TABLE_NAME", "body_text": "VIEW_DEFINITION"},
    "ROUTINES": {
        "schema_name": "ROUTINE_SCHEMA",
        "object_type": "ROUTINE_TYPE",
        "object_name": "ROUTINE_NAME",
        "body_text": "ROUTINE_DEFINITION",
        "return_type": "DTD_IDENTIFIER",
    },
    "PARAMETERS": {
        "schema_name": "SPECIFIC_SCHEMA",
        "object_type": "ROUTINE_TYPE",
        "object_name": "SPECIFIC_NAME",
        "param_mode": "PARAMETER_MODE",
        "param_name": "PARAMETER_NAME",
        "param_type": "DTD_IDENTIFIER",
    },
    "TRIGGERS": {
        "schema_name": "TRIGGER_SCHEMA",
        "object_name": "TRIGGER_NAME",
        "body_text": "ACTION_STATEMENT",
        "event_table": "EVENT_OBJECT_TABLE",
    },
    "innodb_index_stats": {"schema_name": "DATABASE_NAME"},
}

# Default values for columns that are missing on some servers.
OPTIONAL_COLUMNS = {
    ("SCHEMATA", "server_version"): None,
    ("TABLE_CONSTRAINTS", "is_enforced"): "YES",
    ("CHECK_CONSTRAINTS", "table_name"): None,
    ("STATISTICS", "index_expression"): None,
    ("STATISTICS", "is_visible"): "YES",
}


def get_server_relation(relation: str) -> tuple[str, str]:
    """Return the server-side schema and table name of a snapshot relation."""
    return (
        "mysql" if relation == "innodb_index_stats" else "information_schema"
    ), relation


def get_server_column(relation: str, column: str) -> str:
    """Return the server-side name of a snapshot column."""
    default_name = "TABLE_SCHEMA" if column == "schema_name" else column.upper()
    return SERVER_COLUMN_NAMES.get(relation, {}).get(column, default_name)


def _read_relation(
    spark: SparkSession,
    server: str,
    database: Database,
    relation: str,
    schema: StructType,
) -> DataFrame:
    try:
        df = database.read(spark, database.name(*get_server_relation(relation)))
    except SPARK_ERRORS as error:
        # Servers that predate check constraints don't have this table, and name it in the error message.
        if relation == "CHECK_CONSTRAINTS" and relation in str(error).upper():
            return create_local_dataframe(spark, [], schema)
        raise
    available_columns = {name.upper(): name for name in df.columns}
    columns = [F.lit(server).alias("server_name")]
    for field in schema[1:]:
        name = get_server_column(relation, field.name)
        if name in available_columns:
            value = F.col(available_columns[name])
        elif (relation, field.name) in OPTIONAL_COLUMNS:
            value = F.lit(OPTIONAL_COLUMNS[relation, field.name])
        else:
            raise ValueError(f"{relation} on server {server!r} has no column {name}.")
        columns.append(value.cast(field.dataType).alias(field.name))
    return df.select(*columns)


def snapshot_servers(servers: Mapping[str, Database], store: Store) -> Relations:
    """Snapshot the given servers' catalogs, replacing any previous snapshot, and return the stored relations.

    Each (server, relation) pair runs as its own small job, so query plans don't grow with the number of servers.
    """
    spark = store.spark
    empty_snapshot = flatten(
        RawCatalog(
            CATALOG_SCHEMAS,
            lambda name: create_local_dataframe(spark, [], CATALOG_SCHEMAS[name]),
        )
    )
    schemas = {relation: df.schema for relation, df in empty_snapshot.items()}

    def copy_relation(job: tuple[str, str]) -> TableFiles:
        server, relation = job
        return store.write(
            _read_relation(spark, server, servers[server], relation, schemas[relation])
        )

    files = map_concurrently(spark, copy_relation, product(servers, schemas))
    store.replace(
        {
            relation: TableFiles(
                schema,
                tuple(path for name in servers for path in files[name, relation].paths),
            )
            for relation, schema in schemas.items()
        }
    )
    return store.tables()
