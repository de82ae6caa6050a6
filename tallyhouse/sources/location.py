"""Path operations on any Spark-supported file system (local, HDFS, object stores) via the Hadoop FileSystem API."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or folder. `str()` returns its fully qualified path."""

    def __init__(self, spark: SparkSession, path: Location | os.PathLike | str):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self}/{name}")

    @property
    def name(self) -> str:
        return self._text.rpartition("/")[2]

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at the relative path `name`."""
        return self._system.exists(self._path.suffix(f"/{name}"))

    def make_folder(self) -> Location:
        self._system.mkdirs(self._path)
        return self

    def matches(self, pattern: str) -> list[str]:
        """List the paths under this folder that match a glob pattern, sorted by name."""
        return [status.getPath().toString() for status in self._glob(pattern)]

    def sizes(self, pattern: str) -> dict[str, int]:
        """Map each path matching a glob pattern to its size in bytes. Folders are summed recursively."""
        paths = (status.getPath() for status in self._glob(pattern))
        return {
            path.toString(): self._system.getContentSummary(path).getLength()
            for path in paths
        }

    def count_matches(self, pattern: str) -> int:
        return len(self._glob(pattern))

    def _glob(self, pattern: str):
        return self._system.globStatus((self / pattern)._path) or []

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create this file containing `text`. Raises `FileExistsError` if it already exists."""
        temp_file = Location(self.spark, f"{self}.{uuid.uuid4().hex}.pending")
        stream = self._system.create(temp_file._path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(str(target))
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not move {self} to {target}")

    def fresh_folder(self, prefix: str) -> OwnedFolder:
        return OwnedFolder(self, prefix)


class OwnedFolder(Location):
    """A uniquely named folder owned by this run, and therefore the only kind of path the run may delete.

    When used as a context manager, the folder is deleted on exit.
    """

    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent.spark, f"{parent}/{prefix}-{uuid.uuid4().hex}")

    def __enter__(self) -> OwnedFolder:
        return self

    def __exit__(self, *exc_info) -> None:
        self.remove()

    def remove(self) -> None:
        self._system.delete(self._path, True)

    def remove_at_exit(self) -> None:
        """Mark the folder for deletion when the application exits. The folder must already exist."""
        self._system.deleteOnExit(self._path)
