"""Built-in jobs that snapshot, scan and copy an extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.execution import map_concurrently, create_local_dataframe
from tableferry.sources import scan, snapshot
from tableferry.sources.extract import read_catalog, read_table, read_tables
from tableferry.sources.store import Store


def catalog_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the raw catalog as 16 flat relations and count their stored rows per server."""
    catalog = read_catalog(spark, data_dir, verify=True)
    return snapshot.catalog_snapshot(
        catalog, Store.scratch(spark, "snapshot")
    ).row_counts("server_name")


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read four columns of the films table, flagging rows with a value over the blob size limit."""
    return scan.table_scan(
        read_table(spark, data_dir, "films"), ["title", "film_id", "poster", "synopsis"]
    )


def table_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the business tables unchanged and report the number of rows read and written."""
    tables = read_tables(spark, data_dir)
    counts = map_concurrently(
        spark,
        lambda name: scan.table_copy(tables[name], Store.scratch(spark, name)),
        tables,
    )
    rows = [(name, *row_counts) for name, row_counts in counts.items()]
    return create_local_dataframe(
        spark, rows, "table_name string, rows_read bigint, rows_written bigint"
    )
