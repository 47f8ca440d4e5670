"""Small-file I/O and directory listings through the Hadoop and Arrow file system APIs."""

import os
import re
import uuid
from collections.abc import Iterator
from urllib.parse import quote

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession


def resolve_arrow_filesystem(location: str) -> tuple[arrow_fs.FileSystem, str]:
    """Return the Arrow file system and path for a location. Python workers cannot access the Hadoop file system."""
    if ":/" not in location:
        return arrow_fs.LocalFileSystem(), os.path.abspath(location)
    return arrow_fs.FileSystem.from_uri(
        quote(re.sub("^s3a:", "s3:", location.rstrip("/")), safe=":/@")
    )


class Location:
    """A path on any Hadoop file system accessible to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._new_path(path)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self.exists() and self._fs.getFileStatus(self._path).isFile()

    def size(self) -> int:
        """Return the total size of the file or directory tree in bytes."""
        return self._fs.getContentSummary(self._path).getLength()

    def last_match(self) -> str | None:
        """Treat the path as a glob and return the name of the last match in sort order, or None if nothing matches."""
        matches = self._fs.globStatus(self._path)
        return matches[-1].getPath().getName() if matches else None

    def children(self) -> list[str]:
        """Return the sorted names of the entries in this directory."""
        return sorted(
            entry.getPath().getName() for entry in self._fs.listStatus(self._path)
        )

    def files(self) -> Iterator[tuple[str, int, int]]:
        """Lazily yield (name, size in bytes, mtime in epoch microseconds) for each file in this directory, unsorted."""
        entries = self._fs.listStatusIterator(self._path)
        while entries.hasNext():
            if (entry := entries.next()).isFile():
                yield entry.getPath().getName(), entry.getLen(), entry.getModificationTime() * 1000

    def read(self) -> bytes:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Create the file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._new_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self.qualified())
