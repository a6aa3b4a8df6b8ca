"""File system utilities for any Hadoop-compatible path.

PySpark has no API for these operations, so all access to Hadoop's ``FileSystem`` is isolated in
this module. It only handles directory names and marker files, never table data.
"""

from uuid import uuid4

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


class Folder:
    """A directory on a file system shared across the cluster."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._new_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._new_path(self.path)
        self._fs = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    def _child(self, name: str):
        return self._new_path(self._root, name)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob, or ``[]`` if the directory is missing."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return sorted(status.getPath().getName() for status in statuses)

    def last_name(self, pattern: str) -> str | None:
        """Return the last glob match in sort order, without fetching the rest from the JVM."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().getName() if statuses else None

    def has(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def is_file(self) -> bool:
        """Return whether the path is a file rather than a directory."""
        return self._fs.isFile(self._root)

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a text file. The file must not already exist."""
        temp_name = f"_draft-{uuid4().hex}"
        stream = self._fs.create(self._child(temp_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.rename(temp_name, name)

    def rename(self, name: str, new_name: str) -> None:
        """Rename an entry without overwriting an existing one."""
        cause = None
        try:
            if not self.has(new_name) and self._fs.rename(
                self._child(name), self._child(new_name)
            ):
                return
        except Py4JJavaError as error:
            cause = error
        if self.has(new_name):
            raise FileExistsError(f"{self.path}/{new_name}") from cause
        raise OSError(
            f"could not rename {name} to {new_name} in {self.path}"
        ) from cause


class TemporaryFolder(Folder):
    """A new, uniquely named directory that is deleted when the application exits."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/peerlake-scratch-{uuid4().hex}")
        self._handed_out: set[str] = set()
        self._fs.mkdirs(self._root)
        self._fs.deleteOnExit(self._root)

    def new_path(self) -> str:
        """Allocate a unique path inside the directory."""
        path = f"{self.path}/{uuid4().hex}"
        self._handed_out.add(path)
        return path

    def release(self, path: str) -> None:
        """Delete a path allocated by ``new_path`` immediately. Other paths raise ``KeyError``."""
        self._handed_out.remove(path)
        self._fs.delete(self._new_path(path), True)
