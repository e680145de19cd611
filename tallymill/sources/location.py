"""Path operations on the cluster's shared file system: HDFS, an object store or a mounted disk."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or folder, accessed through the same Hadoop file system that Spark uses."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def unique_child(self, prefix: str) -> "Location":
        """Return a unique path in this folder whose name starts with ``prefix``."""
        return self / f"{prefix}-{uuid.uuid4().hex[:16]}"

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["Location"]:
        """Create a temporary subfolder that is deleted when the ``with`` block exits."""
        temp_dir = self.unique_child(prefix)
        self._file_system.mkdirs(temp_dir._hadoop_path)
        try:
            yield temp_dir
        finally:
            self._file_system.delete(temp_dir._hadoop_path, True)

    def session_child(self, prefix: str) -> "Location":
        """Create a temporary subfolder that is deleted when Spark's JVM exits."""
        temp_dir = self.unique_child(prefix)
        self._file_system.mkdirs(temp_dir._hadoop_path)
        self._file_system.deleteOnExit(temp_dir._hadoop_path)
        return temp_dir

    def exists(self) -> bool:
        """Check whether a file or folder exists at this path."""
        return self._file_system.exists(self._hadoop_path)

    def children(self) -> list[str]:
        """Return the sorted entry names in this folder, or an empty list if it doesn't exist."""
        if not self.exists():
            return []
        entries = self._file_system.listStatus(self._hadoop_path)
        return sorted(entry.getPath().getName() for entry in entries)

    def stamp(self) -> str:
        """Return a signature that changes when a file here is added, removed or rewritten."""
        if not self.exists():
            return "absent"
        summary = self._file_system.getContentSummary(self._hadoop_path)
        mtime = self._file_system.getFileStatus(self._hadoop_path).getModificationTime()
        return f"{summary.getFileCount()} files, {summary.getLength()} bytes, changed {mtime}"

    def move_to(self, target: "Location") -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self._file_system.mkdirs(target._hadoop_path.getParent())
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise FileExistsError(target.path)

    def read_text(self) -> str:
        """Read a small metadata file as text."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small metadata file, failing if it already exists."""
        self.create_bytes(text.encode())

    def create_bytes(self, content: bytes) -> None:
        """Create a small binary file, with the same guarantees as ``create_text``."""
        temp_file = Location(self.spark, f"{self.path}.{uuid.uuid4().hex}.draft")
        stream = self._file_system.create(temp_file._hadoop_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        temp_file.move_to(self)

    @cached_property
    def _hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self):
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())
