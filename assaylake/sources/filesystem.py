"""Lightweight file operations on any Hadoop-compatible file system, using Spark's credentials."""

from __future__ import annotations

import re
import threading
import uuid

from pyspark.sql import SparkSession

_MARKER_PATH_PATTERN = re.compile(
    r"/(_SUCCESS|_temporary|_spark_metadata|\.[^/]*\.crc|[^/]*\._COPYING_)$"
)

_publish_lock = threading.Lock()


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``. For metadata only; Spark handles data I/O."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._hadoop = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._hadoop.exists(self._path(path))

    def full_path(self, path: str) -> str:
        """Return the fully qualified path, in the form Spark reports for input files."""
        return self._hadoop.makeQualified(self._path(path)).toString()

    def leaves(self, pattern: str) -> list[str]:
        """Recursively list the qualified paths of the files and empty folders under a path or glob.

        An existing path is treated literally, never as a glob. Spark and Hadoop marker files and
        folders are excluded.
        """
        glob, leaf_paths = escape_glob(pattern) if self.exists(pattern) else pattern, []
        current_paths = self._matches(glob)
        while current_paths:
            glob, parents = f"{glob.rstrip('/')}/*", {
                path for path in current_paths if not _MARKER_PATH_PATTERN.search(path)
            }
            current_paths = [
                path
                for path in self._matches(glob)
                if path.rpartition("/")[0] in parents
            ]
            leaf_paths += parents - {path.rpartition("/")[0] for path in current_paths}
        return sorted(leaf_paths)

    def names_in(self, folder: str) -> list[str]:
        if not self.exists(folder):
            return []
        return [
            status.getPath().getName()
            for status in self._hadoop.listStatus(self._path(folder))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files in a folder."""
        return self._hadoop.getContentSummary(self._path(path)).getLength()

    def delete_folder(self, folder: str) -> None:
        self._hadoop.delete(self._path(folder), True)

    def read_text(self, path: str) -> str:
        stream = self._hadoop.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, path: str, text: str) -> bool:
        """Atomically write ``text`` to ``path``. Return False if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        stream = self._hadoop.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        # HDFS rejects a rename onto an existing file; the local file system needs the check and the lock.
        with _publish_lock:
            published = not self.exists(path) and self._hadoop.rename(
                temp_path, self._path(path)
            )
        if not published:
            self._hadoop.delete(temp_path, False)
            if not self.exists(path):
                raise OSError(f"could not write {path}")
        return published

    def _matches(self, glob: str) -> list[str]:
        statuses = self._hadoop.globStatus(self._path(glob))
        if not statuses:
            return []
        # Fetch all paths in one call to avoid a JVM round trip per file.
        paths = self._jvm.org.apache.hadoop.fs.FileUtil.stat2Paths(statuses)
        return self._jvm.scala.Predef.genericWrapArray(paths).mkString("\0").split("\0")


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` is matched literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
