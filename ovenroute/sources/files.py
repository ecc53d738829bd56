"""Basic file operations for any file system that Spark can write to."""

from itertools import count
from uuid import uuid4

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper for the Hadoop file system at ``path``: HDFS, an object store or a mounted disk.

    Deletion is restricted to directories whose paths were generated by this instance.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self._mark = uuid4().hex
        self._numbers = count()

    def new_path(self, parent: str) -> str:
        """Return a unique path under ``parent``, tagged with this instance's UUID."""
        return f"{parent}/{self._mark}-{next(self._numbers)}"

    def is_own(self, path: str) -> bool:
        """Return whether ``path`` is at or under a path from this instance's :meth:`new_path`."""
        return f"/{self._mark}-" in path

    def qualified(self, path: str) -> str:
        """Return the fully qualified URI for ``path`` so it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._system.getFileStatus(self._path(path)).isDirectory()

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in ``directory``, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._system.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically, raising ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{path}.{uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists(path) or not self._system.rename(temp_path, self._path(path)):
            raise FileExistsError(path)

    def remove_own(self, directory: str, at_exit: bool = False) -> None:
        """Delete a directory owned by this instance, immediately or on application exit."""
        if not self.is_own(directory):
            raise PermissionError(f"{directory} was not made by this job")
        if at_exit:
            self._system.deleteOnExit(self._path(directory))
        else:
            self._system.delete(self._path(directory), True)
