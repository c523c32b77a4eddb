"""Small-file I/O through the Hadoop FileSystem API, which works with any storage Spark supports."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or a mounted disk."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._client = self._hadoop_path(path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @property
    def uri(self) -> str:
        """The folder's fully qualified URI, as Spark reports it."""
        return (
            self._client.makeQualified(self._hadoop_path(self.path))
            .toString()
            .rstrip("/")
        )

    def last_name(self, pattern: str) -> str | None:
        """Return the name of the last entry, in path order, that matches a glob pattern."""
        entries = self._client.globStatus(self._hadoop_path(self / pattern))
        return entries[-1].getPath().getName() if entries else None

    def names(self, pattern: str) -> list[str]:
        """Return the names of the entries that match a glob pattern."""
        return [
            entry.getPath().getName()
            for entry in self._client.globStatus(self._hadoop_path(self / pattern))
            or ()
        ]

    def read_text(self, name: str) -> str:
        """Return the content of a small UTF-8 file."""
        stream = self._client.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> bool:
        """Create a file atomically. Return False if it already exists."""
        final_path, temp_path = (
            self._hadoop_path(self / filename)
            for filename in (name, f"{name}.{uuid.uuid4().hex}.draft")
        )
        if self._client.exists(final_path):
            return False
        stream = self._client.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self._client.rename(temp_path, final_path)
