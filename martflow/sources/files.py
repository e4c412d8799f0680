"""Read and write small metadata files on the file system resolved by Spark's Hadoop config."""

from collections.abc import Sequence
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._to_path(path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path; catalog and file system resolve relative paths differently."""
        root = (
            self._root
            if self._root.isAbsolute()
            else self._fs.makeQualified(self._root)
        )
        return root.toString()

    def uri(self) -> str:
        """Return the fully qualified URI, for code unaware of Hadoop's default file system."""
        return self._fs.makeQualified(self._root).toString()

    def create(self) -> None:
        self._fs.mkdirs(self._root)

    def has(self, name: str) -> bool:
        return self._fs.exists(self._to_path(self._root, name))

    def size(self) -> int:
        """Count the files and subdirectories in this directory, non-recursively."""
        return len(self._entries())

    def names(self) -> list[str]:
        return [entry.getPath().getName() for entry in self._entries()]

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._to_path(self._root, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        target_path = self._to_path(self._root, name)
        temp_path = self._to_path(f"{self.path}.drafts/{uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        self.create()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"another writer has added {self.path}/{name}")

    def _entries(self) -> Sequence[JavaObject]:
        return self._fs.listStatus(self._root) if self._fs.exists(self._root) else []
