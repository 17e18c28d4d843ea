"""Hadoop file system helpers for operations that Spark's readers and writers do not provide."""

from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A folder on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str):
        self._make_path = spark._jvm.org.apache.hadoop.fs.Path
        self._path = self._make_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path = path

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        if not self._system.exists(self._path):
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def size_bytes(self) -> int:
        """Return the total size of all files under the folder, in bytes."""
        return self._system.getContentSummary(self._path).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        with closing(self._system.open(self._make_path(self._path, name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create_text(self, name: str, text: str) -> bool:
        """Create a text file atomically via rename. Return False if it already exists."""
        temp_path = self._make_path(self._path, f"{uuid4().hex}.draft")
        target_path = self._make_path(self._path, name)
        with closing(self._system.create(temp_path, False)) as stream:
            stream.write(text.encode())
        return not self._system.exists(target_path) and self._system.rename(
            temp_path, target_path
        )


class TempFolder(Folder):
    """A folder with a generated unique name. Only these folders support deletion."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        self.name = f"{prefix}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/{self.name}")

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion on application exit. The folder must already exist."""
        self._system.deleteOnExit(self._path)
