"""Helpers for multi-step jobs: scratch tables, concurrent actions and small metadata DataFrames."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import threading
import uuid
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from typing import Any, TypeVar

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark import inheritable_thread_target
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tableferry.sources.folder import OwnedFolder

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_CONCURRENT_JOBS = 8

# Large enough for any schema's plan, and for one row per file of a 250 TB table.
MAX_METADATA_ROWS = 2_000_000

# Exceptions raised by Spark when query analysis or execution fails.
SPARK_ERRORS = (PySparkException, Py4JJavaError)

_folder_lock = threading.Lock()


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as ``spark.checkpoint.dir`` names it.

    A local session without that setting gets a temporary folder, removed when the process ends.
    """
    sc = spark.sparkContext
    with _folder_lock:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="tableferry-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
        return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to the shared directory as Parquet and read them back.

    This truncates the lineage and survives executor loss. It also helps on the smaller side of a join:
    Spark knows its actual size and broadcasts it only below the broadcast threshold. Above that, Spark can
    split the other side's skewed partitions, which it cannot do when an aggregation feeds the join directly.
    """
    return _read_materialized(rows, new_scratch_path(rows.sparkSession, "step"))


def _read_materialized(rows: DataFrame, path: str) -> DataFrame:
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


class ScratchTable:
    """A scratch table that is replaced on each loop iteration to keep storage usage bounded."""

    def __init__(self):
        self._folder: OwnedFolder | None = None

    def replace(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, which may depend on the previous iteration's table, then drop the previous table."""
        folder = OwnedFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession), "pass"
        )
        materialized = _read_materialized(rows, f"{folder.path}/rows")
        if self._folder:
            self._folder.drop()
        self._folder = folder
        return materialized


def clone_session(
    spark: SparkSession, conf_overrides: Mapping[str, str]
) -> SparkSession:
    """Clone a session with config overrides. The original is left unchanged because other threads use it."""
    return SparkSession(
        spark.sparkContext, spark._jsparkSession.cloneSession(), dict(conf_overrides)
    )


def bind_to_session(rows: DataFrame, session: SparkSession) -> DataFrame:
    """Return a DataFrame with the same analyzed plan, bound to ``session``."""
    dataset_class = session._jvm.org.apache.spark.sql.classic.Dataset
    return DataFrame(
        dataset_class.ofRows(
            session._jsparkSession, rows._jdf.queryExecution().analyzed()
        ),
        session,
    )


def estimate_size_in_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate: based on file sizes for stored data, and very large if unknown."""
    return int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> dict[Item, Result]:
    """Run one Spark action per item concurrently, so that small tables don't queue behind large ones."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = {
            item: pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        }
    return {item: future.result() for item, future in futures.items()}


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    return list(map_concurrently(spark, lambda action: action(), actions).values())


def collect_metadata(rows: DataFrame, limit: int = MAX_METADATA_ROWS) -> list[Row]:
    """Collect job metadata, such as a schema's rules, to the driver. Raise instead of truncating above ``limit``."""
    collected = rows.limit(limit + 1).collect()
    if len(collected) > limit:
        raise ValueError(
            f"Expected at most {limit} rows of {', '.join(rows.columns)}; narrow the job."
        )
    return collected


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame from local rows, using Arrow so that its plan needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame], fill_missing: bool = False) -> DataFrame:
    """Union one or more DataFrames by column name."""
    return reduce(lambda left, right: left.unionByName(right, fill_missing), dfs)


def summarize_error(error: Exception) -> str:
    """Return the first line of an error message, omitting query plans and stack traces."""
    message = (
        str(error.java_exception) if isinstance(error, Py4JJavaError) else str(error)
    )
    return message.strip().partition("\n")[0] or type(error).__name__
