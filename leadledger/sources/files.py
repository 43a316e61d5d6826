"""Access to small control files on the cluster's file system through Spark's Hadoop client."""

import json
import uuid
from datetime import UTC, datetime
from typing import Any

from pyspark.sql import SparkSession


class StorageFolder:
    """A folder on shared storage. Entry names are relative to this folder."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.path = path.rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._fs = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def _at(self, name: str) -> Any:
        return self._hadoop_path(f"{self.path}/{name}")

    def uri(self) -> str:
        """Return the folder's fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._hadoop_path(self.path)).toString()

    def create(self) -> None:
        """Create the folder and its parents if they do not exist."""
        self._fs.mkdirs(self._hadoop_path(self.path))

    def exists(self, name: str = "") -> bool:
        """Return whether the named entry (by default, the folder itself) exists."""
        return self._fs.exists(self._at(name))

    def names(self, name: str = "") -> list[str]:
        """Return the sorted names of non-hidden entries in this folder or a subfolder."""
        statuses = self._fs.listStatus(self._at(name)) if self.exists(name) else []
        entry_names = (status.getPath().getName() for status in statuses)
        return sorted(entry for entry in entry_names if not entry.startswith("."))

    def modified(self, name: str) -> datetime:
        """Return the entry's last modification time in UTC."""
        milliseconds = self._fs.getFileStatus(self._at(name)).getModificationTime()
        return datetime.fromtimestamp(milliseconds / 1000, UTC)

    def read_json(self, name: str) -> Any:
        """Read and parse a JSON file."""
        stream = self._fs.open(self._at(name))
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def create_json(self, name: str, content: Any) -> None:
        """Create a JSON file atomically. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(json.dumps(content, default=str).encode())
        finally:
            stream.close()
        if self.exists(name) or not self._fs.rename(temp_path, self._at(name)):
            raise FileExistsError(f"{self.path}/{name}")
