"""Directory operations using the Hadoop FileSystem API, so paths can be on any file system Spark can read."""

from typing import Self
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A file or directory path, which may not exist yet."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._file_system = self._hadoop_path.getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}")

    def name(self) -> str:
        """Return the final path component."""
        return self._hadoop_path.getName()

    def parent(self) -> "Location":
        """Return the parent directory."""
        return Location(
            self.spark,
            self._file_system.makeQualified(self._hadoop_path).getParent().toString(),
        )

    def exists(self) -> bool:
        """Return whether the path exists."""
        return self._file_system.exists(self._hadoop_path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted entry names matching a glob pattern, or an empty list if this is not a directory."""
        entries = self._file_system.globStatus((self / pattern)._hadoop_path) or []
        return sorted(entry.getPath().getName() for entry in entries)

    def touch(self) -> None:
        """Create an empty marker file and any missing parent directories."""
        self._file_system.createNewFile(self._hadoop_path)

    def move_to(self, target: "Location") -> None:
        """Rename to ``target``, which must not exist, creating any missing parent directories."""
        self._file_system.mkdirs(target.parent()._hadoop_path)
        if target.exists() or not self._file_system.rename(
            self._hadoop_path, target._hadoop_path
        ):
            raise OSError(f"could not move {self.path} to {target.path}")


class ManagedFolder(Location):
    """A new directory created and owned by this object. The library deletes no other kind of directory."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path)
        if self.exists():
            raise FileExistsError(path)
        self._file_system.mkdirs(self._hadoop_path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._file_system.delete(self._hadoop_path, True)


class TempFolder(ManagedFolder):
    """A randomly named directory under ``parent``, deleted when its ``with`` block ends or the application exits."""

    def __init__(self, spark: SparkSession, parent: str, prefix: str) -> None:
        super().__init__(spark, f"{parent}/{prefix}-{uuid4().hex}")
        self._file_system.deleteOnExit(self._hadoop_path)

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.remove()
        self._file_system.cancelDeleteOnExit(self._hadoop_path)
