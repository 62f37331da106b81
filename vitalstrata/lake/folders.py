"""Folder listing and small text file I/O on any file system that Spark is configured to access."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import SparkSession

from vitalstrata.session import new_scratch_path


class Folder:
    """A folder on a Hadoop-compatible file system. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._hadoop_path(self.path)
        self._files = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator[Self]:
        """Create a uniquely named folder shared by all executors, and delete it when the context exits."""
        folder = cls(spark, new_scratch_path(spark, "staging"))
        folder._files.mkdirs(folder._root)
        try:
            yield folder
        finally:
            folder._files.delete(folder._root, True)

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, including the scheme."""
        return self._files.makeQualified(self._root).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self._files.exists(self._root)

    def holds(self, name: str) -> bool:
        """Return whether the folder contains an entry called `name`."""
        return self._files.exists(self._hadoop_path(self._root, name))

    def names(self) -> list[str]:
        """The names of the folder's entries, sorted; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName() for status in self._files.listStatus(self._root)
        )

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._hadoop_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Write a new file atomically via a temp file and rename. Raise FileExistsError if it already exists."""
        temp_path = self._hadoop_path(self._root, f"_draft-{uuid.uuid4().hex}")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._root, name)
        ):
            raise FileExistsError(f"{self.path}/{name} was published by another writer")
