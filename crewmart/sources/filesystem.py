"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

import posixpath
import uuid
from collections.abc import Iterator

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        root = self._hadoop_path(str(path))
        self._files = root.getFileSystem(spark._jsc.hadoopConfiguration())
        self.uri: str = self._files.makeQualified(root).toString()

    def resolve(self, path: str) -> str:
        """Return the fully qualified URI of a path. Paths that already have a scheme are unchanged."""
        return path if ":/" in path else posixpath.join(self.uri, path)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._locate(path))

    def names(self, path: str) -> list[str]:
        """Return the entry names in a subfolder, or an empty list if it does not exist."""
        if not self.exists(path):
            return []
        return [
            status.getPath().getName()
            for status in self._files.listStatus(self._locate(path))
        ]

    def matches(self, pattern: str) -> Iterator[str]:
        """Iterate over the fully qualified URIs that match a glob pattern."""
        return (
            status.getPath().toString()
            for status in self._files.globStatus(self._locate(pattern)) or ()
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a folder."""
        return self._files.getContentSummary(self._locate(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._files.open(self._locate(path))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def claim(self, path: str, text: str) -> bool:
        """Atomically create a file and its parent folder if absent, and return whether the file holds ``text``.

        The file is written to a staging folder that is then renamed. On HDFS and POSIX file systems the rename
        is atomic and never replaces a non-empty folder, so reading the file back shows which writer succeeded.
        """
        target_folder, file_name = posixpath.split(path)
        staging_folder = posixpath.join(
            posixpath.dirname(target_folder), f"_pending-{uuid.uuid4().hex}"
        )
        stream = self._files.create(
            self._locate(f"{staging_folder}/{file_name}"), False
        )
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self._files.rename(self._locate(staging_folder), self._locate(target_folder))
        return self.read_text(path) == text

    def _locate(self, path: str) -> JavaObject:
        return self._hadoop_path(self.resolve(path))


class TemporaryFolder(Folder):
    """A new, uniquely named subfolder. Only folders created by this class are ever deleted."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, posixpath.join(parent, f"{prefix}-{uuid.uuid4().hex}"))
        self._files.mkdirs(self._locate(""))

    def remove(self) -> None:
        self._files.delete(self._locate(""), True)

    def remove_on_exit(self) -> None:
        self._files.deleteOnExit(self._locate(""))
