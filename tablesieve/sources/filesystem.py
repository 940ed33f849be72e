"""File utilities backed by the session's Hadoop FileSystem API, so any URL Spark supports works."""

import json
import uuid
from dataclasses import dataclass
from functools import cached_property
from typing import Any

from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


@dataclass(frozen=True)
class Location:
    """A file or directory path, for listings, marker files and small documents. Use Spark for table data."""

    spark: SparkSession
    url: str

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.url)

    @cached_property
    def _filesystem(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.url.rstrip('/')}/{name}")

    @property
    def uri(self) -> str:
        """The fully qualified URI, which resolves to the same location on every node."""
        return self._filesystem.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def is_file(self) -> bool:
        return self._filesystem.isFile(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._filesystem.getContentSummary(self._path).getLength()

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / SUCCESS_MARKER).exists()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self._filesystem.listStatus(self._path)
        )

    def move_to(self, target: "Location") -> None:
        """Rename this file or directory, failing if the target already exists."""
        if target.exists():
            raise FileExistsError(target.url)
        if not self._filesystem.rename(self._path, target._path):
            raise OSError(f"could not move {self.url} to {target.url}")

    def write_bytes(self, content: bytes) -> None:
        """Write this file atomically, failing if it already exists."""
        if self.exists():
            raise FileExistsError(self.url)
        temp_file = Location(self.spark, f"{self.url}.{uuid.uuid4().hex}.draft")
        stream = self._filesystem.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    def read_bytes(self) -> bytes:
        if not self.exists():
            raise FileNotFoundError(self.url)
        stream = self._filesystem.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, document: Any) -> None:
        self.write_bytes(json.dumps(document, indent=2).encode())

    def read_json(self) -> Any:
        return json.loads(self.read_bytes())

    def new_folder(self, prefix: str) -> "OwnFolder":
        """Create a uniquely named subdirectory."""
        path = (self / f"{prefix}-{uuid.uuid4().hex}")._path
        if not self._filesystem.mkdirs(path):
            raise OSError(f"could not create a folder in {self.url}")
        return OwnFolder(self.spark, self._filesystem.makeQualified(path).toString())


class OwnFolder(Location):
    """A directory created by ``Location.new_folder`` in this run. Only these locations can be deleted."""

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)

    def remove_on_exit(self) -> None:
        self._filesystem.deleteOnExit(self._path)
