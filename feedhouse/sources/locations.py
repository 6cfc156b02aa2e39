"""Hadoop FileSystem helpers for marker files and folder listings."""

from __future__ import annotations

import uuid
from functools import cached_property

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, uri: str, filesystem: JavaObject | None = None
    ) -> None:
        self.spark = spark
        self.uri = uri.rstrip("/")
        self.name = self.uri.rpartition("/")[2]
        self._files = filesystem or self._path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.uri}/{name}", self._files)

    def qualified_uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._files.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._path)

    def children(self) -> list[Location]:
        """List the folder's contents, or return an empty list if this is not a folder."""
        if not self._files.isDirectory(self._path):
            return []
        return [
            self / status.getPath().getName()
            for status in self._files.listStatus(self._path)
        ]

    def read_text(self) -> str:
        """Read a small file as text."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        """Create a small file atomically by writing a temporary file and renaming it."""
        temp_file = Location(self.spark, f"{self.uri}.{uuid.uuid4().hex}", self._files)
        stream = self._files.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file._rename(self)

    def move_into(self, folder: Location) -> None:
        """Move this file or folder into ``folder``, merging folders without overwriting files."""
        target = folder / self.name
        if target.exists():
            for child in self.children():
                child.move_into(target)
        else:
            self._files.mkdirs(folder._path)
            self._rename(target)

    @cached_property
    def _path(self) -> JavaObject:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    def _rename(self, target: Location) -> None:
        if not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.uri} to {target.uri}")


class TemporaryFolder(Location):
    """A new, uniquely named folder. This is the only kind of location that supports deletion."""

    def __init__(self, parent: Location, prefix: str) -> None:
        super().__init__(
            parent.spark, f"{parent.uri}/{prefix}-{uuid.uuid4().hex}", parent._files
        )
        self._files.mkdirs(self._path)

    def remove_file(self, name: str) -> None:
        """Delete a file from this folder."""
        self._files.delete((self / name)._path, False)

    def remove(self) -> None:
        """Delete this folder recursively."""
        self._files.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark this folder for deletion when the application exits."""
        self._files.deleteOnExit(self._path)
