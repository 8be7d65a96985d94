"""Direct file I/O from Spark tasks, on storage shared by all executors.

Each task attempt writes uniquely named files and returns their names as rows. Spark commits those rows to the folder's
manifest once per task. Readers use the manifest, so they never see files from failed or duplicate attempts.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tableferry.execution import new_scratch_path
from tableferry.sources.folder import Folder

_BLOCK_BYTES = 2**20


@dataclass(frozen=True)
class SideInput:
    """A dataset that is written once and streamed by every task. Unlike a broadcast, it has no size limit."""

    paths: list[str]

    def blocks(self) -> Iterator[pa.RecordBatch]:
        """Yield all rows in blocks of roughly equal byte size, regardless of file boundaries."""
        buffer, n_bytes = [], 0
        for path in self.paths:
            with open_random_access(path) as file:
                for batch in pq.ParquetFile(file).iter_batches(
                    batch_size=256, use_threads=False
                ):
                    buffer.append(batch)
                    n_bytes += batch.nbytes
                    if n_bytes >= _BLOCK_BYTES:
                        yield pa.concat_batches(buffer)
                        buffer, n_bytes = [], 0
        if buffer:
            yield pa.concat_batches(buffer)


def side_input(rows: DataFrame) -> SideInput:
    """Write a DataFrame to shared storage for all tasks to read."""
    spark = rows.sparkSession
    folder = qualify_path(spark, new_scratch_path(spark, "side-input"))
    rows.hint("rebalance").write.parquet(folder)
    return SideInput(
        [
            f"{folder}/{name}"
            for name in Folder(spark, folder).names()
            if name.endswith(".parquet")
        ]
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Qualify a path with the scheme Spark would use, so that tasks resolve it to the same location."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return (
        hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        .makeQualified(hadoop_path)
        .toString()
    )


def make_folder(spark: SparkSession, path: str) -> str:
    """Create a folder for task output and return its qualified path."""
    Folder(spark, path).make()
    return qualify_path(spark, path)


def commit_manifest(files_df: DataFrame, folder: str) -> None:
    """Run the tasks that write the files in ``file_name`` and commit the manifest. Fail if one already exists."""
    files_df.write.parquet(f"{folder}/manifest")


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder's manifest and add the qualified ``path`` of each file."""
    path = F.concat(F.lit(f"{qualify_path(spark, folder)}/"), "file_name")
    return spark.read.parquet(f"{folder}/manifest").withColumn("path", path)


def new_file_name(suffix: str) -> str:
    """Generate a file name that is unique across all task attempts."""
    return f"{uuid.uuid4().hex}{suffix}"


def open_random_access(path: str) -> pa.NativeFile:
    """Open a file for byte-range reads with ``read_at``."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_input_file(fs_path)


def create(path: str) -> pa.NativeFile:
    """Create a file and open it for sequential writing."""
    filesystem, fs_path = _resolve_filesystem(path)
    return filesystem.open_output_stream(fs_path, compression=None, buffer_size=2**20)


def _resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    if path.startswith(("file:", "/")):
        return fs.LocalFileSystem(), "/" + path.removeprefix("file:").lstrip("/")
    return fs.FileSystem.from_uri(re.sub(r"\As3[an]:", "s3:", path))
