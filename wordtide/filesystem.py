"""Read and write small control files on any file system that Spark can access."""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from copy import copy

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._make_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        """Return whether this path is a file. The path must exist."""
        return self._system.getFileStatus(self._path).isFile()

    def is_mounted(self) -> bool:
        """Return whether this path is on a locally mounted file system."""
        return self.uri().startswith("file:")

    def modified(self) -> int:
        """Return the file's modification time in milliseconds since the Unix epoch."""
        return self._system.getFileStatus(self._path).getModificationTime()

    def beside(self, path: str) -> Location:
        """Return another location on the same file system, avoiding a second file system lookup."""
        location = copy(self)
        location._path = self._make_path(path)
        return location

    def qualified(self) -> str:
        """Return the fully qualified path, as accepted by Spark's readers and writers."""
        return self._system.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the absolute, percent-encoded URI, including the scheme."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()

    def arrow_uri(self) -> str:
        """Return the equivalent URI for use with Arrow file systems inside tasks."""
        return re.sub("^s3a:", "s3:", self.uri().rstrip("/"))

    def names(self) -> list[str]:
        """The sorted names inside this folder; none if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def entries(self) -> JavaObject:
        """Return Hadoop's paginated iterator over this directory's entries."""
        return self._system.listStatusIterator(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read the whole file as UTF-8 text."""
        if not self.exists():
            raise FileNotFoundError(self._path.toString())
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")
        finally:
            stream.close()

    @contextmanager
    def create(self) -> Iterator[JavaObject]:
        """Create a new file and yield its Java output stream."""
        stream = self._system.create(self._path, False)
        try:
            yield stream
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Write `text` to a new file as UTF-8; see `create_bytes`."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Write a new file atomically, without overwriting an existing one."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        temp_path = self._make_path(
            self._path.getParent(), f".draft-{uuid.uuid4().hex}"
        )
        with self.beside(temp_path.toString()).create() as stream:
            stream.write(bytearray(content))
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def remove(self) -> None:
        """Delete this directory recursively. Use only on paths created by the current run."""
        self._system.delete(self._path, True)
