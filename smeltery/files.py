"""Folder and small-file operations on any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Folder:
    """A folder on HDFS, an object store or local disk. Use for metadata only, not table data."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._fs = location.getFileSystem(spark._jsc.hadoopConfiguration())
        self._location = self._fs.makeQualified(location)
        self.path: str = self._location.toString()

    @property
    def uri(self) -> str:
        """The URI-encoded path, in the format Spark uses for `_metadata.file_path`."""
        return self._hadoop_path(self.path).toUri().toString()

    def _child(self, name: str):
        return self._hadoop_path(self._location, name)

    def make(self, name: str) -> str:
        """Create the subfolder `name` if it does not exist and return its path."""
        self._fs.mkdirs(self._child(name))
        return f"{self.path}/{name}"

    def discard(self) -> None:
        """Recursively delete this folder. Use only if the caller created it in the same run."""
        self._fs.delete(self._location, True)

    def discard_at_exit(self) -> None:
        """Delete this folder on application exit. Use only if the caller just created it."""
        self._fs.deleteOnExit(self._location)

    def holds(self, name: str) -> bool:
        return self._fs.exists(self._child(name))

    def matches(self, pattern: str) -> list[str]:
        """Return the paths that match the glob `pattern`."""
        statuses = self._fs.globStatus(self._child(pattern)) or []
        return [status.getPath().toString() for status in statuses]

    def last_match(self, pattern: str) -> str | None:
        """Return the last path, in name order, that matches the glob `pattern`, or None."""
        statuses = self._fs.globStatus(self._child(pattern))
        return statuses[len(statuses) - 1].getPath().toString() if statuses else None

    def read_text(self, name: str) -> str:
        stream = self._fs.open(self._child(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_file(name, text.encode())

    def create_file(self, name: str, content: bytes) -> None:
        """Atomically create the file `name`. Raises `FileExistsError` if it already exists."""
        temp_path = self._child(f".{uuid.uuid4().hex}")
        target_path = self._child(name)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(f"{self.path}/{name} was created by another writer")
