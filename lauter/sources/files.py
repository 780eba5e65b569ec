"""I/O for small metadata files on any Hadoop file system (local, ``hdfs://``, ``s3a://``, etc.)."""

from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from uuid import uuid4

from pyspark.sql import SparkSession

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)


def micros_to_utc_datetime(microseconds: int) -> datetime:
    """Convert epoch microseconds to a UTC datetime, regardless of system or session time zone."""
    return _EPOCH + timedelta(microseconds=microseconds)


@dataclass(frozen=True)
class Location:
    """A file or directory, accessed with the session's Hadoop configuration and credentials."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}") if name else self

    def qualified(self) -> "Location":
        """Return this location with a fully qualified path, including the file system scheme."""
        fs, path = self._resolve()
        return Location(self.spark, fs.makeQualified(path).toString())

    def exists(self) -> bool:
        """Return whether this path exists."""
        fs, path = self._resolve()
        return fs.exists(path)

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        fs, path = self._resolve()
        fs.mkdirs(path)

    def names(self) -> list[str]:
        """Return this directory's sorted, non-hidden entry names, or ``[]`` if it is missing."""
        return sorted(self._entries())

    def files(self) -> dict[str, datetime]:
        """Map the name of each regular file directly in this directory to its modification time."""
        return {
            name: micros_to_utc_datetime(status.getModificationTime() * 1000)
            for name, status in self._entries().items()
            if status.isFile()
        }

    def size(self) -> int:
        """Return the total size in bytes of all files under this path, or 0 if it is missing."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength() if fs.exists(path) else 0

    def read_bytes(self, limit: int | None = None) -> bytes:
        """Read a small file in full, or the first ``limit`` bytes of any file."""
        fs, path = self._resolve()
        stream = fs.open(path)
        try:
            return bytes(
                stream.readAllBytes() if limit is None else stream.readNBytes(limit)
            )
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        """Create a text file atomically. Raise ``FileExistsError`` if it already exists."""
        fs, path = self._resolve()
        temp_path = self.spark._jvm.org.apache.hadoop.fs.Path(
            path.getParent(), f".{uuid4().hex}"
        )
        stream = fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if fs.exists(path) or not fs.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was published by another writer")

    def _entries(self) -> dict:
        fs, path = self._resolve()
        statuses = fs.listStatus(path) if fs.exists(path) else []
        by_name = {status.getPath().getName(): status for status in statuses}
        return {
            name: status
            for name, status in by_name.items()
            if not name.startswith((".", "_"))
        }

    def _resolve(self) -> tuple:
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
