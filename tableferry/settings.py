"""Shared settings for the built-in jobs. The underlying operators take these as arguments."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import SparkSession

from tableferry.partitioning.layout import Layout, Partition
from tableferry.sources.extract import read_catalog
from tableferry.sources.relations import RawCatalog
from tableferry.sources.scan import ScanOptions

# The server the data was extracted from, its live schema, and its partitioned archive schema.
HOME_SERVER = "db-home"
SHOP_SCHEMA = "shop"
ARCHIVE_SCHEMA = "archive"

# Application schemas to migrate first, on every server that hosts them.
SELECTED_SCHEMAS = ("shop", "billing", "logistics")

# Value used for CURRENT_TIMESTAMP defaults. It is fixed so that retries write identical rows.
RUN_TIME = datetime(2025, 3, 1)

# Columns that order the extracted versions of a rental.
RENTAL_VERSION_COLUMNS = ("last_update", "extracted_at")

# Rentals extracted before this cutoff make up the initial load.
INITIAL_LOAD_CUTOFF = datetime(2024, 1, 1)

# The synopsis column gets twice the size limit of the other large film columns.
FILM_SCAN_OPTIONS = ScanOptions(by_column={"synopsis": 65535})

# Range partitions by hire date for the employees table, which is unpartitioned in the source.
HIRE_DATE_RANGES = (
    ("employees_2000", "MINVALUE", "'2000-01-01'"),
    ("employees_2010", "'2000-01-01'", "'2010-01-01'"),
    ("employees_2020", "'2010-01-01'", "'2020-01-01'"),
)
HIRE_DATE_DEFAULT_PARTITION = "employees_default"

# Partition layout for the live payments table: two years per partition.
YEARLY_PAYMENT_LAYOUT = Layout(
    "RANGE",
    "year(`paid_at`)",
    (
        Partition("before_2020", "2020"),
        Partition("before_2022", "2022"),
        Partition("before_2024", "2024"),
        Partition("recent", "MAXVALUE"),
    ),
)

# Aggregates for payment reports: row count and exact total amount.
REVENUE_AGGREGATES = (
    "count(*) AS n_rows",
    "CAST(coalesce(sum(amount), 0) AS decimal(38,2)) AS total_amount",
)


def read_shop_catalog(spark: SparkSession, data_dir: str) -> RawCatalog:
    """Read the shop schema's catalog, which defines the business tables' types, constraints and stored code."""
    return read_catalog(spark, data_dir).of_schema(HOME_SERVER, SHOP_SCHEMA)


def read_archive_catalog(spark: SparkSession, data_dir: str) -> RawCatalog:
    """Read the archive schema's catalog, which defines partition layouts for the same business data."""
    return read_catalog(spark, data_dir).of_schema(HOME_SERVER, ARCHIVE_SCHEMA)
