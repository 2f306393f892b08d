"""File operations not covered by the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import re
import uuid
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark.sql import SparkSession


def resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Folder`` URI to a PyArrow file system and path for use in tasks, as ``Folder`` is driver-only."""
    return FileSystem.from_uri(quote(re.sub("^s3a:", "s3:", uri), safe="/:@"))


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self._new_path = sc._jvm.org.apache.hadoop.fs.Path
        self._system = self._new_path(path).getFileSystem(sc._jsc.hadoopConfiguration())
        self.path = self._system.makeQualified(self._new_path(path)).toString()

    def _child(self, name: str):
        return self._new_path(f"{self.path}/{name}")

    def has(self, name: str) -> bool:
        return self._system.exists(self._child(name))

    def create(self) -> None:
        self._system.mkdirs(self._new_path(self.path))

    def size(self) -> int:
        """Return the total size of the path in bytes, including subdirectories."""
        return self._system.getContentSummary(self._new_path(self.path)).getLength()

    def read(self, name: str) -> str:
        stream = self._system.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write(self, name: str, text: str) -> None:
        """Write a new file atomically. Never overwrites an existing file."""
        temp_name = f"_draft-{uuid.uuid4().hex}"
        stream = self._system.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_name, self, name)

    def move(self, name: str, target: Folder, new_name: str) -> None:
        """Move a file to a directory on the same file system. Never overwrites an existing file."""
        destination = target._child(new_name)
        if self._system.exists(destination):
            raise FileExistsError(f"{target.path}/{new_name}")
        if not self._system.rename(self._child(name), destination):
            raise OSError(
                f"Could not move {self.path}/{name} to {target.path}/{new_name}"
            )
