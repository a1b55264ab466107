"""Hadoop file system operations that Spark's readers and writers do not provide."""

import uuid
from dataclasses import dataclass
from typing import Self

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A folder on any file system the session can access, such as HDFS or an object store."""

    spark: SparkSession
    path: str

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rstrip("/").rpartition("/")[2]

    def child(self, name: str) -> Self:
        """Return the named subfolder without creating it."""
        return type(self)(self.spark, f"{self.path.rstrip('/')}/{name}")

    def qualified(self) -> Self:
        """Return this folder with a fully qualified path."""
        file_system, path = self._resolve()
        return type(self)(self.spark, file_system.makeQualified(path).toString())

    def new_child(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder without creating it."""
        return OwnFolder(self.spark, self.child(f"{prefix}-{uuid.uuid4().hex}").path)

    def children(self) -> list[Self]:
        """List the subfolders, or return an empty list if this folder does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        entries = file_system.listStatus(path)
        return [
            self.child(entry.getPath().getName())
            for entry in entries
            if entry.isDirectory()
        ]

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or subfolder with the given name."""
        file_system, path = self.child(name)._resolve()
        return file_system.exists(path)

    def _resolve(self):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


class OwnFolder(Folder):
    """A folder named and owned by the current run. Only owned folders can be moved or deleted."""

    def create(self, *, temporary: bool = False) -> Self:
        """Create the folder. If ``temporary``, it is deleted when the application exits."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)
        if temporary:
            file_system.deleteOnExit(path)
        return self

    def move_to(self, target: "OwnFolder") -> None:
        """Rename the folder within its file system."""
        file_system, path = self._resolve()
        if not file_system.rename(path, target._resolve()[1]):
            raise OSError(f"could not move {self.path} to {target.path}")

    def remove(self) -> None:
        """Delete the folder recursively."""
        file_system, path = self._resolve()
        file_system.delete(path, True)
