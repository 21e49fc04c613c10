"""Basic file operations on the cluster's file system, using the Hadoop FileSystem API."""

from __future__ import annotations

from pyspark.sql import SparkSession


class Storage:
    """Wrapper around the Hadoop file system that contains ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(str(root)).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, which is independent of the session and working directory."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._fs.getFileStatus(self._path(path)).isFile()

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a file, raising ``FileExistsError`` if the target exists or the rename fails."""
        self._fs.mkdirs(self._path(target).getParent())
        if self.exists(target) or not self._fs.rename(
            self._path(source), self._path(target)
        ):
            raise FileExistsError(target)

    def remove(self, path: str) -> None:
        """Recursively delete a path. Use only on paths that the caller named and created in the current run."""
        self._fs.delete(self._path(path), True)

    def remove_at_exit(self, directory: str) -> None:
        self._fs.deleteOnExit(self._path(directory))
