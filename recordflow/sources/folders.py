"""Path utilities for any file system Spark supports (HDFS, object stores, local disk)."""

from collections.abc import Iterator
from contextlib import closing
from functools import cached_property
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession


class Folder:
    """A Hadoop path wrapper with the file system operations needed to commit writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    @cached_property
    def _path(self) -> JavaObject:
        return self.spark._jvm.org.apache.hadoop.fs.Path(self.path)

    @cached_property
    def _files(self) -> JavaObject:
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_file(self) -> bool:
        return self._files.isFile(self._path)

    def size_in_bytes(self) -> int:
        return self._files.getContentSummary(self._path).getLength()

    def holds_at_least(self, min_bytes: float) -> bool:
        """Return whether the total file size reaches `min_bytes`. Stop listing once it does."""
        stack = [self._files.listStatusIterator(self._path)]
        remaining_bytes = min_bytes
        while stack and remaining_bytes > 0:
            if not stack[-1].hasNext():
                stack.pop()
            elif (entry := stack[-1].next()).isDirectory():
                stack.append(self._files.listStatusIterator(entry.getPath()))
            else:
                remaining_bytes -= entry.getLen()
        return remaining_bytes <= 0

    def names(self, pattern: str = "*") -> Iterator[str]:
        """Return entry names matching a glob in descending order; none if the folder is missing."""
        matches = self._files.globStatus((self / pattern)._path) or []
        return (match.getPath().getName() for match in reversed(matches))

    def subfolders(self) -> list["Folder"]:
        entries = self._files.listStatus(self._path)
        return [
            self / entry.getPath().getName() for entry in entries if entry.isDirectory()
        ]

    def create(self) -> None:
        self._files.mkdirs(self._path)

    def create_empty_file(self, name: str) -> None:
        self._files.create((self / name)._path, False).close()

    def write_text(self, text: str) -> None:
        """Write a small text file at this path, overwriting any existing file."""
        with closing(self._files.create(self._path, True)) as stream:
            stream.write(text.encode())

    def read_text(self) -> str:
        with closing(self._files.open(self._path)) as stream:
            return stream.readAllBytes().decode()

    def move_to(self, target: "Folder") -> None:
        self._files.mkdirs(target._path.getParent())
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self.path} to {target.path}")

    def new_child(self) -> "OwnFolder":
        return OwnFolder(self)


class OwnFolder(Folder):
    """A folder with a unique random name. This is the only folder type that supports deletion."""

    def __init__(self, parent: Folder):
        self.name = uuid4().hex
        super().__init__(parent.spark, f"{parent.path}/{self.name}")

    def discard(self) -> None:
        self._files.delete(self._path, True)
