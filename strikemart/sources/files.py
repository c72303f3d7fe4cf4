"""File utilities for any Hadoop-compatible file system."""

import json
from collections.abc import Iterator
from typing import Any

from pyspark.sql import SparkSession


def is_hidden(name: str) -> bool:
    """Return whether Spark's readers skip a file or folder with this name."""
    return name.startswith(("_", "."))


class Location:
    """A file or folder on local disk, HDFS or an object store."""

    def __init__(
        self, spark: SparkSession, path: str, same_fs_as: "Location | None" = None
    ):
        self.spark = spark
        self.path = str(path).rstrip("/")
        self._path = self._java("org.apache.hadoop.fs.Path")(self.path)
        if same_fs_as:
            self._fs = same_fs_as._fs
        else:
            self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path}/{name}", self)

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def is_folder(self) -> bool:
        return self._fs.isDirectory(self._path)

    def local_path(self) -> str | None:
        """Return the local file system path, or None on HDFS or an object store."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted paths matching `pattern`, relative to this folder."""
        statuses = self._fs.globStatus((self / pattern)._path)
        if not statuses:
            return []
        # Fetch all paths from the JVM as one string to avoid several Py4J calls per path.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        lines = (
            self._java("scala.Predef")
            .genericWrapArray(paths)
            .mkString("\n")
            .split("\n")
        )
        return sorted(
            "/".join(line.split("/")[-pattern.count("/") - 1 :]) for line in lines
        )

    def data_names(self) -> list[str]:
        """List the names of the non-hidden entries in this folder."""
        return [name for name in self.glob("*") if not is_hidden(name)]

    def size(self) -> tuple[int, int]:
        """Return the file count and total bytes from this folder's content summary."""
        summary = self._fs.getContentSummary(self._path)
        return summary.getFileCount(), summary.getLength()

    def modified_at(self) -> float:
        """Return the modification time in epoch seconds."""
        return self._fs.getFileStatus(self._path).getModificationTime() / 1000

    def file_stamps(self) -> Iterator[tuple[str, int, int]]:
        """Yield the name, size and mtime of this file or each non-hidden file under this folder."""
        for status in self._fs.listStatus(self._path):
            if is_hidden(name := status.getPath().getName()):
                continue
            if status.isDirectory():
                yield from (self / name).file_stamps()
            else:
                yield name, status.getLen(), status.getModificationTime()

    def move_to(self, target: "Location") -> None:
        """Rename without overwriting, resuming a copy-based rename if one was interrupted."""
        if not target.exists():
            self._fs.mkdirs(target._path.getParent())
            if not self._fs.rename(self._path, target._path):
                raise OSError(f"could not move {self.path} to {target.path}")
        elif self.is_folder():
            for name in self.data_names():
                (self / name).move_to(target / name)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return self._java("org.apache.commons.io.IOUtils").toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        self.write_bytes(text.encode())

    def write_bytes(self, data: bytes) -> None:
        stream = self._fs.create(self._path, True)
        try:
            stream.write(data)
        finally:
            stream.close()

    def read_json(self) -> Any:
        """Parse the file as JSON. Return None if it is missing or empty (an incomplete write)."""
        return json.loads(self.read_text() or "null") if self.exists() else None

    def write_json(self, value: Any) -> None:
        self.write_text(json.dumps(value))

    def _java(self, name: str) -> Any:
        return getattr(self.spark._jvm, name)
