"""Hadoop FileSystem helpers for any storage Spark is configured to use: local, HDFS or cloud."""

import uuid

from pyspark.sql import SparkSession


class StoragePath:
    """A file or folder path, accessed with the same connector and credentials as Spark reads."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._files = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._files.makeQualified(path)

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._files.exists(self._path)

    def names(self) -> list[str]:
        """Return the folder's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._files.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        stream = self._files.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def create_with_text(self, text: str, draft_name: str) -> None:
        """Create a new file atomically by renaming a temporary file in the same folder."""
        temp_path = StoragePath(
            self._spark, f"{self._path.getParent().toString()}/{draft_name}"
        )
        temp_path.create(text.encode())
        temp_path.rename_to(self)

    def rename_to(self, target: "StoragePath") -> None:
        """Rename this file or folder, failing if `target` already exists."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise FileExistsError(str(target))


class TemporaryFolder(StoragePath):
    """A newly created temporary folder, deleted by `remove` or on application exit."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str):
        super().__init__(spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")
        if self.exists() or not self._files.mkdirs(self._path):
            raise FileExistsError(str(self))
        self._files.deleteOnExit(self._path)

    def remove(self) -> None:
        """Delete the folder and its contents immediately."""
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)
