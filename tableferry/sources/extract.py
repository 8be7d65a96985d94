"""Read an extract: a directory containing the fleet's raw catalog and the business tables as Parquet."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

from tableferry.functions.literals import spark_literal
from tableferry.sources.folder import Folder
from tableferry.sources.relations import OBJECT_KEYS, SCHEMA_KEY, RawCatalog, Relations

_SCHEMA_KEY_DDL = "server_name string, schema_name string"
_TABLE_KEY_DDL = f"{_SCHEMA_KEY_DDL}, table_name string"

CATALOG_SCHEMAS = {
    "schemas": f"{_SCHEMA_KEY_DDL}, default_charset string, default_collation string, server_version string",
    "tables": f"""
        {_TABLE_KEY_DDL}, table_type string, engine_name string, table_rows bigint, data_length bigint,
        index_length bigint, auto_increment_value bigint, create_time timestamp_ntz,
        index_stats array<struct<index_name: string, stat_value: bigint, stat_description: string>>""",
    "columns": f"""
        {_TABLE_KEY_DDL}, column_name string, ordinal_position int, column_default string, is_nullable string,
        data_type string, character_maximum_length bigint, numeric_precision bigint, numeric_scale bigint,
        datetime_precision int, column_type string, extra string""",
    "constraints": f"""
        {_TABLE_KEY_DDL}, constraint_name string, constraint_type string, is_enforced string, check_clause string,
        referenced_schema string, referenced_table string, update_rule string, delete_rule string,
        key_columns array<struct<column_name: string, ordinal_position: int, referenced_column: string>>""",
    "statistics": f"""
        {_TABLE_KEY_DDL}, index_name string, seq_in_index int, non_unique int, column_name string,
        index_expression string, index_collation string, index_type string, is_visible string""",
    "partitions": f"""
        {_TABLE_KEY_DDL}, partition_name string, subpartition_name string, partition_position int,
        subpartition_position int, partition_method string, subpartition_method string,
        partition_expression string, subpartition_expression string, partition_description string,
        table_rows bigint""",
    "code": f"""
        {_SCHEMA_KEY_DDL}, object_type string, object_name string, body_text string, return_type string,
        params array<struct<ordinal_position: int, param_mode: string, param_name: string,
                            param_type: string>>,
        event_table string, action_timing string, event_manipulation string, action_orientation string""",
    "grants": f"{_TABLE_KEY_DDL}, column_name string, grantee string, privilege_type string, is_grantable string",
}

# Relations that the later snapshot stores in a single table, mapped to their required (non-null) columns.
_LATER_OBJECT_COLUMNS = {
    "schemas": ["default_charset", "default_collation", "server_version"],
    "tables": ["table_name", "table_type", "create_time"],
    "constraints": ["table_name", "constraint_name", "constraint_type", "is_enforced"],
    "statistics": [
        "table_name",
        "index_name",
        "seq_in_index",
        "non_unique",
        "index_type",
    ],
    "partitions": ["table_name"],
    "grants": ["table_name", "grantee", "privilege_type", "is_grantable"],
}

DATA_SCHEMAS = {
    "films": """
        film_id bigint, title string, synopsis string, release_year string, lang_code string,
        rental_days string, rental_rate string, stock_count string, play_count string, score string,
        run_time string, rating string, extras string, flag_bits binary, released_on string, attrs string,
        poster binary, last_update string""",
    "employees": """
        employee_id bigint, first_name string, last_name string, email string, hired date, separated date,
        job_code int, store_no int, manager_id bigint""",
    "rentals": """
        rental_id bigint, rented_at timestamp_ntz, film_id bigint, customer_id bigint, staff_id bigint,
        store_no int, returned_at timestamp_ntz, addons string, last_update timestamp_ntz,
        extracted_at timestamp_ntz""",
    "payments": """
        receipt_no bigint, payment_id bigint, customer_id bigint, staff_id bigint, rental_id bigint,
        store_no int, till_no int, amount decimal(7,2), pay_method string, paid_at timestamp_ntz,
        extracted_at timestamp_ntz""",
}

CALLS_SCHEMA = """
    call_no bigint, object_type string, object_name string, p_customer bigint, p_film bigint, p_staff bigint,
    p_store int, p_new_store int, p_till int, p_amount decimal(7,2), p_method string, p_at timestamp_ntz"""


class SchemaMismatchError(ValueError):
    """Raised when a declared column is missing from the stored data or has a different type."""


def _normalize_type_name(data_type: DataType) -> str:
    # Whether Spark infers a Parquet timestamp as timezone-aware depends on the session, not on the file.
    return data_type.simpleString().replace("timestamp_ntz", "timestamp")


def read_parquet_with_schema(
    spark: SparkSession, path: str, schema: str, verify: bool = False
) -> DataFrame:
    """Read Parquet with an explicit schema.

    Spark reads missing columns as null. ``verify`` checks a file footer first and raises
    ``SchemaMismatchError`` on missing columns or type mismatches.
    """
    if verify:
        actual_types = {
            field.name: _normalize_type_name(field.dataType)
            for field in spark.read.parquet(path).schema
        }
        mismatches = [
            f"{field.name} should be {field.dataType.simpleString()} but is {actual_types.get(field.name, 'missing')}"
            for field in StructType.fromDDL(schema)
            if actual_types.get(field.name) != _normalize_type_name(field.dataType)
        ]
        if mismatches:
            raise SchemaMismatchError(f"{path}: {'; '.join(mismatches)}")
    return spark.read.schema(schema).parquet(path)


def read_catalog(
    spark: SparkSession, data_dir: str, verify: bool = False
) -> RawCatalog:
    """Read the raw catalog from an extract."""
    return RawCatalog(
        CATALOG_SCHEMAS,
        lambda name: read_parquet_with_schema(
            spark, f"{data_dir}/src_{name}.parquet", CATALOG_SCHEMAS[name], verify
        ),
    )


def read_later_catalog(spark: SparkSession, data_dir: str) -> RawCatalog:
    """Read the pre-cutover catalog snapshot from ``later_columns``, ``later_code`` and ``later_objects``.

    ``later_objects`` is split into relations by ``relation_name`` and deduplicated. Its rows are dropped if they
    have a null in a required column or conflict with another row that has the same key.
    """

    def read_relation(name: str) -> DataFrame:
        if name not in _LATER_OBJECT_COLUMNS:
            return read_parquet_with_schema(
                spark, f"{data_dir}/later_{name}.parquet", CATALOG_SCHEMAS[name]
            )
        schema = f"{CATALOG_SCHEMAS[name]}, relation_name string"
        raw_df = read_parquet_with_schema(
            spark, f"{data_dir}/later_objects.parquet", schema
        )
        df = raw_df.where(F.col("relation_name") == name).drop("relation_name")
        keys = [*SCHEMA_KEY, *OBJECT_KEYS[name]]
        non_key_values = F.struct(
            F.lit(True), *(column for column in df.columns if column not in keys)
        )
        min_max_df = df.groupBy(keys).agg(
            F.min(non_key_values).alias("least"),
            F.max(non_key_values).alias("greatest"),
        )
        consistent_df = (
            min_max_df.where("least = greatest")
            .select(*keys, "least.*")
            .select(df.columns)
        )
        return consistent_df.dropna(subset=[*SCHEMA_KEY, *_LATER_OBJECT_COLUMNS[name]])

    return RawCatalog(CATALOG_SCHEMAS, read_relation)


def read_calls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the recorded routine calls, with one column per parameter name."""
    return read_parquet_with_schema(
        spark, f"{data_dir}/routine_calls.parquet", CALLS_SCHEMA
    )


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one business table from an extract."""
    return read_parquet_with_schema(
        spark, f"{data_dir}/{name}.parquet", DATA_SCHEMAS[name]
    )


def read_tables(spark: SparkSession, data_dir: str) -> Relations:
    """Return an extract's business tables, keyed by name."""
    return Relations(DATA_SCHEMAS, lambda name: read_table(spark, data_dir, name))


def discover_parquet_tables(spark: SparkSession, data_dir: str) -> Relations:
    """Return every ``<name>.parquet`` table in a directory, keyed by name, with its schema inferred from the files."""
    entries = Folder(spark, data_dir).names()
    table_names = [
        entry.removesuffix(".parquet")
        for entry in entries
        if entry.endswith(".parquet")
    ]
    return Relations(
        table_names, lambda name: spark.read.parquet(f"{data_dir}/{name}.parquet")
    )


def split_extract(df: DataFrame, cutoff: datetime) -> tuple[DataFrame, DataFrame]:
    """Split rows into those extracted before ``cutoff`` and those extracted at or after it."""
    is_before_cutoff = f"extracted_at < {spark_literal(cutoff)}"
    return df.where(is_before_cutoff), df.where(f"NOT ({is_before_cutoff})")
