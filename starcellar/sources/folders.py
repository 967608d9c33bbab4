"""Folder operations on any file system available through the session's Hadoop configuration."""

import re
from collections.abc import Iterator
from contextlib import closing
from uuid import uuid4

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape a path so that Spark's readers don't interpret a name such as ``sales[1].csv`` as a glob pattern."""
    return re.sub(r"([*?\[\]{}\\])", r"\\\1", path)


class Folder:
    """Hadoop FileSystem operations that DataFrame readers and writers don't offer. Names are relative to the folder."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = spark._jvm
        self._hadoop_path = getattr(self._java, "org.apache.hadoop.fs.Path")
        root_path = self._hadoop_path(str(path))
        self._file_system = root_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = (
            self._file_system.makeQualified(root_path).toString().rstrip("/")
        )

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self, name: str = "") -> bool:
        return self._file_system.exists(self._hadoop_path(self / name))

    def uri(self, name: str) -> str:
        """Return a file's URI, with special characters percent-encoded."""
        return self._hadoop_path(self / name).toUri().toString()

    def modified(self, name: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._file_system.getFileStatus(
            self._hadoop_path(self / name)
        ).getModificationTime()

    def names_in(self, subfolder: str) -> list[str]:
        """List the names directly in a subfolder, or return an empty list if it doesn't exist.

        The names are fetched from the JVM as a single string, regardless of how many there are.
        """
        if not self.exists(subfolder):
            return []
        statuses = self._file_system.listStatus(self._hadoop_path(self / subfolder))
        paths = getattr(self._java, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            statuses
        )
        joined_paths = (
            getattr(self._java, "scala.Predef").genericWrapArray(paths).mkString("\0")
        )
        return [path.rpartition("/")[2] for path in joined_paths.split("\0") if path]

    def files(self, prefix: str = "") -> Iterator[tuple[str, int]]:
        """Recursively yield each file's name and modification time, including files that Spark treats as hidden."""
        for status in self._file_system.listStatus(self._hadoop_path(self / prefix)):
            name = prefix + status.getPath().getName()
            if status.isDirectory():
                yield from self.files(f"{name}/")
            else:
                yield name, status.getModificationTime()

    def make(self) -> None:
        """Create the folder itself."""
        self._file_system.mkdirs(self._hadoop_path(self.path))

    def create(self, name: str, text: str = "") -> None:
        """Create a small file and any missing parent folders."""
        with closing(
            self._system_for(name).create(self._hadoop_path(self / name), False)
        ) as file:
            file.write(text.encode())

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(
            self._system_for(name).open(self._hadoop_path(self / name))
        ) as file:
            return file.readAllBytes().decode()

    def head(self, name: str, max_bytes: int) -> bytes:
        """Read up to ``max_bytes`` from the start of a file."""
        with closing(
            self._system_for(name).open(self._hadoop_path(self / name))
        ) as file:
            return bytes(file.readNBytes(max_bytes))

    def move(self, name: str, destination: str) -> None:
        """Move a file or folder within the same file system. Raise ``FileExistsError`` if the destination exists."""
        target = self._hadoop_path(destination)
        if self._file_system.exists(target):
            raise FileExistsError(destination)
        self._file_system.mkdirs(target.getParent())
        if not self._system_for(name + target.getName()).rename(
            self._hadoop_path(self / name), target
        ):
            raise OSError(f"Could not move {self / name} to {destination}")

    def _system_for(self, name: str):
        """Return the file system to use for ``name``.

        The local file system can't build a checksum path for a name with a colon, so those use the raw file system.
        """
        skip_checksum = ":" in name and self.path.startswith("file:")
        return (
            self._file_system.getRawFileSystem() if skip_checksum else self._file_system
        )


class TemporaryFolder(Folder):
    """A uniquely named temporary folder. This is the only kind of folder that the library ever deletes."""

    def __init__(self, spark: SparkSession, parent: str):
        super().__init__(spark, f"{parent}/temporary-{uuid4().hex}")

    def remove(self) -> None:
        self._file_system.delete(self._hadoop_path(self.path), True)
