"""Path operations on any filesystem that Spark is configured for."""

from __future__ import annotations

import uuid
from urllib.parse import quote

from pyspark.sql import SparkSession


class Location:
    """A file or directory accessed through the Hadoop FileSystem API."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified, percent-encoded URI for use with non-Hadoop libraries."""
        hadoop_uri = self._system.makeQualified(self._path).toUri()
        scheme = "s3" if hadoop_uri.getScheme() == "s3a" else hadoop_uri.getScheme()
        return (
            f"{scheme}://{hadoop_uri.getAuthority() or ''}{quote(hadoop_uri.getPath())}"
        )

    def plain_path(self) -> str:
        """Return the absolute path without the scheme or host."""
        return self._system.makeQualified(self._path).toUri().getPath()

    def parent(self) -> Location:
        """Return the parent directory."""
        return Location(
            self._spark, self._system.makeQualified(self._path).getParent().toString()
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        """Return whether the path is an existing directory."""
        return self._system.isDirectory(self._path)

    def size(self) -> int:
        """Return the total size in bytes, including subdirectories."""
        return self._system.getContentSummary(self._path).getLength()

    def last_match(self) -> Location | None:
        """Expand the path as a glob and return the last match in sort order, or None."""
        matches = self._system.globStatus(self._path)
        return (
            Location(self._spark, matches[-1].getPath().toString()) if matches else None
        )

    def read_text(self) -> str:
        """Read a small file into a string."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._system.exists(self._path) or not self._system.rename(
            temp_path, self._path
        ):
            raise FileExistsError(f"{self.uri()} was written by someone else")
