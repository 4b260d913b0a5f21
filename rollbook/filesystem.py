"""Directory listing and small-file I/O on the cluster's file system.

All operations use the session's Hadoop client, so HDFS, object stores and local paths behave
the same way. Table data is only read and written by Spark jobs.
"""

import re
import uuid
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import SparkSession


class FileEntry(NamedTuple):
    """A file or directory returned by a listing."""

    path: str
    is_folder: bool
    size: int

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def in_full(self, path: str) -> str:
        """Return the fully qualified path: absolute and including the scheme."""
        return self._fs.makeQualified(self._path(path)).toString()

    def make_folder(self, path: str) -> str:
        """Create a directory if it does not exist and return its fully qualified path."""
        self._fs.mkdirs(self._path(path))
        return self.in_full(path)

    def glob(self, directory: str, pattern: str) -> list[FileEntry]:
        """Return the entries under ``directory`` that match ``pattern``, sorted by path."""
        return sorted(map(_entry, self._matches(directory, pattern)))

    def last_match(self, directory: str, pattern: str) -> FileEntry | None:
        """Return the last match in path order, without fetching the others from the JVM."""
        matches = self._matches(directory, pattern)
        return _entry(matches[-1]) if matches else None

    def read_bytes(self, path: str, limit: int = 2**31 - 16) -> bytes:
        """Read up to ``limit`` bytes from a file."""
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readNBytes(limit))
        finally:
            stream.close()

    def create(self, path: str, text: str) -> None:
        """Create a file atomically, raising ``FileExistsError`` rather than overwriting one."""
        parent_dir = path.rpartition("/")[0]
        temp_path = self._path(f"{parent_dir}/.{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(path) or not self._fs.rename(temp_path, self._path(path)):
            self._fs.delete(temp_path, False)
            raise FileExistsError(path)

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Allocate a unique directory path made of ``prefix`` and a random suffix."""
        return OwnFolder(self, prefix)

    def _matches(self, directory: str, pattern: str) -> Sequence:
        return (
            self._fs.globStatus(
                self._path(f"{escape_glob(directory.rstrip('/'))}/{pattern}")
            )
            or ()
        )


class OwnFolder:
    """A uniquely named directory owned by this run. The library deletes no other directories."""

    def __init__(self, fs: FileSystem, prefix: str):
        self._files = fs
        self.path = f"{prefix}{uuid.uuid4().hex}"
        self.name = self.path.rpartition("/")[2]

    def remove(self) -> None:
        self._files._fs.delete(self._files._path(self.path), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path, since Spark's readers treat every path as a glob."""
    return re.sub(r"([\\\[\]{}*?])", r"\\\1", path)


def _entry(status) -> FileEntry:
    return FileEntry(status.getPath().toString(), status.isDirectory(), status.getLen())
