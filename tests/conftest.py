import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tableferry.sources.store import Store
from tests.helpers import write_dirty_extract


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = (
        # Retry a failed task once to mimic task retries on a cluster.
        SparkSession.builder.master("local[*,2]")
        .config("spark.driver.memory", "6g")
        # The tests run thousands of tiny queries; these settings reduce per-query overhead.
        .config("spark.sql.codegen.cache.maxEntries", "5000")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.hadoop.fs.file.impl", "org.apache.hadoop.fs.RawLocalFileSystem")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.checkpoint.dir", str(tmp_dir / "shared"))
        .config("spark.sql.warehouse.dir", str(tmp_dir / "warehouse"))
        # Use a zone with daylight saving time to expose results that depend on the session time zone.
        .config("spark.sql.session.timeZone", "America/New_York")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    session._jvm.java.lang.System.setProperty(
        "derby.stream.error.file", str(tmp_dir / "derby.log")
    )
    return session


@pytest.fixture(scope="session")
def data_root():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the extracts sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_extract(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def extract(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def ragged_extract(small_extract, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("ragged")
    write_dirty_extract(small_extract, output_dir, one_in=6)
    return str(output_dir)


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "store"))
