"""File utilities for any Hadoop-compatible file system."""

from __future__ import annotations

import re
import uuid
from itertools import accumulate

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

# Directories owned by this process. Nothing outside them is ever deleted.
_owned_paths: set[str] = set()


def make_unique_path(prefix: str) -> str:
    """Return a unique path and register it as owned by this process, which allows it to be deleted later."""
    path = prefix + uuid.uuid4().hex[:20]
    _owned_paths.add(path)
    return path


def remove_if_owned(spark: SparkSession, path: str) -> bool:
    """Delete ``path`` if this process owns it or an ancestor (see ``make_unique_path``). Return True if deleted."""
    if _owned_paths.isdisjoint(accumulate(path.split("/"), "{}/{}".format)):
        return False
    parent, _, name = path.rpartition("/")
    folder = Folder(spark, parent)
    return folder._fs.delete(folder._child(name), True)


def escape_glob(path: str) -> str:
    """Escape glob metacharacters in a path."""
    return re.sub(r"[*?\[\]{}\\]", r"\\\g<0>", path)


class Folder:
    """A directory on shared storage. Names passed to its methods are relative to it.

    ``path`` is fully qualified, including the file system scheme.
    """

    def __init__(self, spark: SparkSession, path: str):
        # PySpark has no file system API, so this is the only place that accesses the JVM directly.
        self._jvm = spark._jvm
        self._hadoop_path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        jvm_path = self._hadoop_path(str(path))
        self._fs = jvm_path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self.path = self._fs.makeQualified(jvm_path).toString().rstrip("/")

    def has(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._fs.exists(self._child(name))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths matching a glob pattern, which may span several directory levels."""
        depth = pattern.count("/") + 1
        statuses = self._fs.globStatus(
            self._hadoop_path(f"{escape_glob(self.path)}/{pattern}")
        )
        if not statuses:
            return []
        # Concatenate the paths in the JVM to fetch them all in a single Py4J call.
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        path_iterator = getattr(
            self._jvm, "org.apache.commons.collections4.iterators.ArrayIterator"
        )(paths)
        joined_paths = getattr(self._jvm, "org.apache.commons.lang3.StringUtils").join(
            path_iterator, "\0\0"
        )
        return sorted(
            "/".join(path.split("/")[-depth:]) for path in joined_paths.split("\0\0")
        )

    def make(self, name: str) -> None:
        """Create a directory and its parents if they do not exist."""
        self._fs.mkdirs(self._child(name))

    def move(self, name: str, new_name: str) -> None:
        """Rename a file or directory, raising ``FileExistsError`` if the destination exists."""
        if self.has(new_name) or not self._fs.rename(
            self._child(name), self._child(new_name)
        ):
            error_class = FileExistsError if self.has(new_name) else OSError
            raise error_class(f"could not move {name} to {new_name} in {self.path}")

    def read_text(self, name: str) -> str:
        """Read a small file as UTF-8 text."""
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small text file, raising ``FileExistsError`` if it already exists."""
        temp_name = f".draft-{uuid.uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.move(temp_name, name)

    def _child(self, name: str) -> JavaObject:
        return self._hadoop_path(f"{self.path}/{name}")
