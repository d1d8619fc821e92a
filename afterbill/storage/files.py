"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from collections.abc import Callable
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path (local, HDFS or an object store)."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_class(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which is unambiguous across machines and libraries."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._path)

    def modified(self) -> int | None:
        """Return the modification time of the path, or None if it does not exist."""
        return (
            self._system.getFileStatus(self._path).getModificationTime()
            if self._system.exists(self._path)
            else None
        )

    def has(self, name: str) -> bool:
        """Return whether the folder contains a file or subfolder with this name."""
        return self._system.exists(self._path_class(self._path, name))

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or an empty list if the folder does not exist."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith("."))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path_class(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 file, overwriting it if it exists."""
        with closing(
            self._system.create(self._path_class(self._path, name), True)
        ) as stream:
            stream.write(text.encode())

    def create_text(self, name: str, text: str) -> None:
        """Atomically create a small UTF-8 file, which must not already exist."""
        temp_name = f".{uuid4().hex}"
        target_path = self._path_class(self._path, name)
        self.write_text(temp_name, text)
        if self.has(name) or not self._system.rename(
            self._path_class(self._path, temp_name), target_path
        ):
            raise FileExistsError(target_path.toString())

    def create_temporary(self) -> Callable[[], None]:
        """Create the folder, which must not already exist, and mark it for deletion on application exit.

        Return a cleanup callback that deletes it immediately.
        """
        if self._system.exists(self._path):
            raise FileExistsError(self._path.toString())
        self._system.mkdirs(self._path)
        self._system.deleteOnExit(self._path)

        def cleanup() -> None:
            self._system.delete(self._path, True)
            self._system.cancelDeleteOnExit(self._path)

        return cleanup
