"""File system helpers for any storage Spark is configured to use (local, HDFS, object stores)."""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in ``path``, since Spark's readers treat every path as a pattern."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``. For metadata only: Spark reads and writes the table data.

    ``location`` is the fully qualified path, including scheme and authority, so it resolves the same way on executors.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(str(path)).getFileSystem(spark._jsc.hadoopConfiguration())
        self.location = self._fs.makeQualified(self._path(str(path))).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match a glob pattern, in sorted order."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or ()
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path in sorted order that matches a glob pattern, or ``None`` if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[len(matches) - 1].getPath().toString() if matches else None

    def count_matches(self, pattern: str) -> int:
        return len(self._fs.globStatus(self._path(pattern)) or ())

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._fs.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``. Raises ``FileExistsError`` if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._fs.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")


class UniqueFolder(FileSystem):
    """A uniquely named folder under ``parent``. Only folders of this type are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def discard(self) -> None:
        self._fs.delete(self._path(self.location), True)
