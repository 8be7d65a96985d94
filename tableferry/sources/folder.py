"""File system helpers for any storage Spark is configured for: local, HDFS or an object store."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


def escape_folder_name(name: str) -> str:
    """Percent-encode a source name as a single path segment with no separators, dots or glob characters."""
    return quote(name, safe="").replace(".", "%2E")


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Entry names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path_class(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _child(self, name: str):
        return self._path_class(f"{self.path}/{name}")

    def exists(self, name: str) -> bool:
        return self._files.exists(self._child(name))

    def names(self, subfolder: str = "") -> list[str]:
        """Return the sorted entry names in this directory or ``subfolder``, or an empty list if it doesn't exist."""
        if not self.exists(subfolder):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._files.listStatus(self._child(subfolder))
        )

    def make(self, subfolder: str = "") -> None:
        self._files.mkdirs(self._child(subfolder))

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        stream = self._files.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, name)

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting an existing one."""
        destination = self._child(new_name)
        self._files.mkdirs(destination.getParent())
        if self._files.exists(destination) or not self._files.rename(
            self._child(name), destination
        ):
            raise FileExistsError(f"{self.path}/{new_name}")


class OwnedFolder(Folder):
    """A uniquely named directory that this run creates under ``parent`` and can therefore safely delete."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self.make()

    def drop(self) -> None:
        self._files.delete(self._path_class(self.path), True)
