"""Folder operations on any file system that Spark supports (HDFS, object stores, local disk)."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Folder:
    """A folder for small metadata files. Row data is read and written by Spark, never through this class."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    @cached_property
    def absolute_path(self) -> str:
        """The fully qualified URI, for use by other applications."""
        return self._file_system.makeQualified(self._hadoop_path(self.path)).toString()

    @cached_property
    def scheme(self) -> str:
        """The file system's URI scheme, such as ``hdfs`` or ``s3a``."""
        return self._file_system.getUri().getScheme()

    def contains(self, name: str) -> bool:
        """Return whether the named file or subfolder exists."""
        return self._file_system.exists(self._hadoop_path(self / name))

    def names(self, subfolder: str = ".") -> list[str]:
        """Return the sorted entry names of this folder or a subfolder, or an empty list if it does not exist."""
        if not self.contains(subfolder):
            return []
        statuses = self._file_system.listStatus(self._hadoop_path(self / subfolder))
        paths = self._java_class("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return sorted(path.getName() for path in paths)

    def size(self, name: str) -> int:
        """Return the total size of a subfolder in bytes."""
        return self._file_system.getContentSummary(
            self._hadoop_path(self / name)
        ).getLength()

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file."""
        stream = self._file_system.open(self._hadoop_path(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Atomically create a small text file. Never overwrites an existing file."""
        staged_name = staging_name()
        stream = self._file_system.create(self._hadoop_path(self / staged_name), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.publish(staged_name, name)

    def publish(self, staged_name: str, name: str) -> None:
        """Rename a staged file or folder to its final name, which must not already exist."""
        source = self._hadoop_path(self / staged_name)
        target = self._hadoop_path(self / name)
        if self._file_system.exists(target) or not self._file_system.rename(
            source, target
        ):
            raise (
                FileExistsError(self / name)
                if self.contains(name)
                else OSError(f"could not publish {self / name}")
            )

    def create_temporary(self, prefix: str) -> Folder:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        temp_folder = Folder(self.spark, self / f"{prefix}-{uuid.uuid4().hex}")
        path = self._hadoop_path(temp_folder.path)
        self._file_system.mkdirs(path)
        self._file_system.deleteOnExit(path)
        return temp_folder

    def remove(self, name: str) -> None:
        """Recursively delete a subfolder. Callers must only pass names that they created in the current run."""
        self._file_system.delete(self._hadoop_path(self / name), True)

    def _java_class(self, name: str):
        return getattr(self.spark._jvm, name)

    @cached_property
    def _hadoop_path(self):
        return self._java_class("org.apache.hadoop.fs.Path")

    @cached_property
    def _file_system(self):
        return self._hadoop_path(self.path).getFileSystem(
            self.spark._jsc.hadoopConfiguration()
        )


def staging_name() -> str:
    """Return a unique staging name that Spark's file readers ignore."""
    return f"_staged-{uuid.uuid4().hex}"
