"""Lightweight file operations on any Hadoop-compatible file system."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper for the Hadoop file system at ``location``. For marker files, not table data."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """List the entry names in a directory, or return an empty list if it doesn't exist."""
        if not self.exists(directory):
            return []
        return [
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        ]

    def make_folder(self, path: str) -> None:
        self._files.mkdirs(self._path(path))

    def rename(self, source: str, target: str) -> None:
        """Rename a file or directory, failing if the target already exists."""
        if self.exists(target):
            raise FileExistsError(target)
        if not self._files.rename(self._path(source), self._path(target)):
            raise OSError(f"could not rename {source} to {target}")

    def read_text(self, path: str) -> str:
        with closing(self._files.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Create a new file atomically, so readers never see a partial write."""
        temp_path = f"{path}.{uuid.uuid4().hex}.draft"
        with closing(self._files.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.rename(temp_path, path)

    def size(self, path: str) -> int:
        return self._files.getContentSummary(self._path(path)).getLength()

    def stamp(self, path: str) -> str | None:
        """Return a file's size and modification time as a string, or None for a directory."""
        status = self._files.getFileStatus(self._path(path))
        return (
            f"{status.getLen()}:{status.getModificationTime()}"
            if status.isFile()
            else None
        )

    def matching(self, pattern: str) -> list[tuple[str, int]]:
        """Return the path and size of each file that matches a glob pattern."""
        entries = self._files.globStatus(self._path(pattern)) or ()
        return [
            (entry.getPath().toString(), entry.getLen())
            for entry in entries
            if entry.isFile()
        ]

    def uri(self, path: str) -> str:
        """Return the fully qualified URI of a path, including its scheme."""
        return self._files.makeQualified(self._path(path)).toUri().toASCIIString()
