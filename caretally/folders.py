"""Directory access on any Spark-supported file system, via the Hadoop FileSystem API."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


def resolve_hadoop_path(spark: SparkSession, path: str):
    """Return the Hadoop ``Path`` and ``FileSystem`` for a path."""
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path, hadoop_path.getFileSystem(
        spark._jsparkSession.sessionState().newHadoopConf()
    )


class HadoopDirectory:
    """Directory wrapper for listing entries and reading and writing small text files."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self.root = str(root).rstrip("/")
        self._new_path = spark._jvm.org.apache.hadoop.fs.Path
        _, self._files = resolve_hadoop_path(spark, self.path(""))

    def path(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.root}/{name}"

    def exists(self, name: str) -> bool:
        """Return whether a file or directory with this name exists."""
        return self._files.exists(self._entry(name))

    def names(self, name: str) -> list[str]:
        """Return the entry names in a subdirectory, or an empty list if it does not exist."""
        if not self.exists(name):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._entry(name))
        ]

    def read_text(self, name: str) -> str:
        """Read a small file into a string."""
        stream = self._files.open(self._entry(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` if it already exists."""
        temp_path = self._entry(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if not self._claim(temp_path, self._entry(name)):
            raise FileExistsError(f"{self.path(name)} was created by another writer")

    def _claim(self, source, target) -> bool:
        """Move ``source`` to ``target`` unless the target exists. Return whether it was moved."""
        if self._files.getUri().getScheme() != "file":
            return not self._files.exists(target) and self._files.rename(source, target)
        # Unlike on HDFS, a local rename overwrites. Hard-link so only one concurrent writer wins.
        paths = [
            self._files.makeQualified(path).toUri().getPath()
            for path in (source, target)
        ]
        try:
            os.link(*paths)
        except FileExistsError:
            return False
        finally:
            self._files.delete(source, False)
        return True

    def _entry(self, name: str):
        return self._new_path(self.path(name))
