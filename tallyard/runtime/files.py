"""File system operations not provided by Spark's readers and writers."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob_path(path: str) -> str:
    """Escape glob metacharacters so that Spark readers match the path literally."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class SharedPath:
    """A path on any Hadoop-compatible file system accessible to the session."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._path = spark._jvm.org.apache.hadoop.fs.Path(location)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def uri(self) -> str:
        """Return the fully qualified URI, for use by non-Spark readers."""
        return self._system.makeQualified(self._path).toUri().toASCIIString()


class FlagFile(SharedPath):
    """A boolean marker file that is true when it exists and is non-empty."""

    def is_raised(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).getLen() > 0

    def set(self, value: bool) -> None:
        stream = self._system.create(self._path, True)
        try:
            stream.writeBytes("1" if value else "")
        finally:
            stream.close()


class TempDirectory(SharedPath):
    """A new directory with a random name. This is the only path type that supports deletion."""

    def __init__(self, spark: SparkSession, parent_dir: str, prefix: str):
        super().__init__(spark, f"{parent_dir.rstrip('/')}/{prefix}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._path)

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        self._system.deleteOnExit(self._path)
