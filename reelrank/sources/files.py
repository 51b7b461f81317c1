"""Small-file I/O and directory listings on any Hadoop-compatible file system."""

from __future__ import annotations

import uuid

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class HadoopDirectory:
    """A directory on a Hadoop file system. All ``name`` arguments are relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._file_system = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def path(self, name: str) -> str:
        """Return the full path of a file or subdirectory."""
        return f"{self.location}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether the file or subdirectory exists."""
        return self._file_system.exists(self._hadoop_path(name))

    def children(self, name: str) -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            status.getPath().getName()
            for status in self._file_system.listStatus(self._hadoop_path(name))
        ]

    def size(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a subdirectory."""
        return self._file_system.getContentSummary(self._hadoop_path(name)).getLength()

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._file_system.open(self._hadoop_path(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if it already exists."""
        temp_path = self._hadoop_path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        try:
            return not self.exists(name) and self._file_system.rename(
                temp_path, self._hadoop_path(name)
            )
        except Py4JJavaError:
            if not self.exists(name):
                raise
            return False

    def create_temporary(self, prefix: str) -> str:
        """Create a randomly named subdirectory that is deleted on application exit, and return its path."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._file_system.mkdirs(self._hadoop_path(name))
        self._file_system.deleteOnExit(self._hadoop_path(name))
        return self.path(name)

    def remove(self, name: str) -> None:
        """Delete a subdirectory recursively. Use only on directories that the caller created."""
        self._file_system.delete(self._hadoop_path(name), True)

    def _hadoop_path(self, name: str):
        return self._path_class(self.path(name))
