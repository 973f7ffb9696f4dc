"""File and directory operations through the Hadoop FileSystem API that Spark uses for its own I/O."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession

# By default, file streams skip files over a week older than the latest file, which can drop moved or restored files.
NO_FILE_AGE_LIMIT_OPTIONS = {"maxFileAge": "3650000d"}


class StoragePath:
    """A path on any file system that the session can access."""

    def __init__(self, spark: SparkSession, path: str):
        sc = spark.sparkContext
        self._path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(path)
        self._storage = self._path.getFileSystem(sc._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._storage.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._storage.exists(self._path)

    def make_folder(self) -> None:
        self._storage.mkdirs(self._path)

    def write_note(self, text: str = "") -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._storage.create(self._path, False)) as file:
            file.write(text.encode())

    def read_note(self) -> str:
        with closing(self._storage.open(self._path)) as file:
            return bytes(file.readAllBytes()).decode()

    def matches(self) -> Iterator[str]:
        """Return the names matching this glob pattern in descending order, fetching each lazily from the JVM."""
        statuses = self._storage.globStatus(self._path) or []
        return (statuses[i].getPath().getName() for i in reversed(range(len(statuses))))

    def size(self) -> int:
        """Return the file size in bytes."""
        return self._storage.getFileStatus(self._path).getLen()
