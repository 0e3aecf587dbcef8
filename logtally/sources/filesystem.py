"""Lightweight metadata operations on any file system that Spark can access."""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``, using the session's configuration and credentials."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(location).getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def qualify(self, path: str) -> str:
        """Return the fully qualified ``path``, including its scheme, so it resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or the recursive size of a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries."""
        entry_names = (
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )
        return sorted(name for name in entry_names if not name.startswith(("_", ".")))

    def make_folder(self, directory: str) -> None:
        self._fs.mkdirs(self._path(directory))

    def new_folder(self, parent_dir: str) -> str:
        """Create a uniquely named directory in ``parent_dir`` and return its path."""
        directory = self.qualify(f"{parent_dir}/logtally-{uuid4().hex}")
        self.make_folder(directory)
        return directory

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        """Create a small file; fails if it exists."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def publish(self, temp_path: str, path: str) -> None:
        """Rename a completed file or directory to its final ``path``, which must not exist yet."""
        if self.exists(path):
            raise FileExistsError(f"{path} already exists")
        if not self._fs.rename(self._path(temp_path), self._path(path)):
            raise OSError(f"could not rename {temp_path} to {path}")

    def remove(self, directory: str) -> None:
        """Recursively delete a directory. Only use on one the caller created in this run under a new, unique name."""
        self._fs.delete(self._path(directory), True)

    @contextmanager
    def temporary_folder(self, parent_dir: str) -> Iterator[str]:
        """Yield a new temporary directory in ``parent_dir`` that is deleted on exit."""
        temp_dir = self.new_folder(parent_dir)
        try:
            yield temp_dir
        finally:
            self.remove(temp_dir)
