"""Small-file and directory operations on any Hadoop file system: HDFS, object store or local."""

from __future__ import annotations

import json
from dataclasses import dataclass, field
from functools import cached_property
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class HadoopPath:
    """A path or URI, resolved through the session's Hadoop configuration."""

    spark: SparkSession = field(compare=False, repr=False)
    uri: str

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self.spark, f"{self.uri.rstrip('/')}/{name}")

    def __str__(self) -> str:
        return self.uri

    @cached_property
    def _path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self) -> Any:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_file(self) -> bool:
        return self._fs.isFile(self._path)

    def names(self) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        entries = self._fs.listStatus(self._path) if self.exists() else ()
        names = (entry.getPath().getName() for entry in entries)
        return sorted(name for name in names if not name.startswith("."))

    def contents(self) -> tuple[int, int]:
        """Return the directory's recursive file count and total size in bytes."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def size_bytes(self) -> int:
        return self.contents()[1]

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def create(self, content: bytes) -> None:
        """Create a file atomically. Raises ``FileExistsError`` instead of overwriting."""
        if self.exists():
            raise FileExistsError(self.uri)
        temp_file = HadoopPath(
            self.spark, f"{self.uri.rpartition('/')[0]}/.{uuid4().hex}"
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_file._path, self._path):
            self._fs.delete(temp_file._path, False)
            raise FileExistsError(self.uri)

    def create_json(self, value: Any) -> None:
        self.create(json.dumps(value, indent=1).encode())

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def fresh_folder(self, prefix: str = "") -> OwnedFolder:
        """Return a uniquely named subdirectory path."""
        return OwnedFolder(self.spark, (self / f"{prefix}{uuid4().hex}").uri)


class OwnedFolder(HadoopPath):
    """A directory this process allocated with ``fresh_folder``. Only these may be deleted."""

    def remove(self, entry: str | None = None) -> None:
        """Recursively delete the directory, or only ``entry`` if given."""
        self._fs.delete((self / entry if entry else self)._path, True)

    def remove_at_exit(self) -> None:
        self._fs.deleteOnExit(self._path)
