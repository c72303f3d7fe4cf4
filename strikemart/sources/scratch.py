"""Scratch space on shared storage for reusable intermediate results."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from strikemart.sources.files import Location

# Scratch folders to delete when this thread's innermost `scratch_scope` exits.
_scoped_folders: ContextVar[list["WorkFolder"]] = ContextVar("scoped")


class _ManagedPath(Location):
    """A new, uniquely named path. These are the only paths the library ever deletes."""

    def __init__(self, parent: Location, prefix: str, suffix: str = ""):
        self.name = f"{prefix}-{uuid.uuid4().hex}{suffix}"
        super().__init__(parent.spark, f"{parent.path}/{self.name}", parent)

    def discard(self) -> None:
        self._fs.delete(self._path, True)


class WorkFolder(_ManagedPath):
    def __init__(self, parent: Location, prefix: str):
        super().__init__(parent, prefix)
        self.make_folder()

    def discard_on_exit(self) -> None:
        self._fs.deleteOnExit(self._path)

    def discard(self) -> None:
        super().discard()
        self._fs.cancelDeleteOnExit(self._path)


class WorkFile(_ManagedPath):
    """A file written under a hidden name and then renamed, so readers never see a partial write."""

    def __init__(self, parent: Location, prefix: str, suffix: str, data: bytes):
        super().__init__(parent, prefix, suffix)
        temp_file = parent / f".{self.name}"
        temp_file.write_bytes(data)
        temp_file.move_to(self)


def shared_root(spark: SparkSession) -> Location:
    """The folder that all executors can reach: `spark.checkpoint.dir`.

    Only a local session may leave it unset, since there the temporary folder is shared too.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        root = Path(tempfile.gettempdir()).as_uri()
    return Location(spark, root)


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty shared folder that is deleted when the application or current scope exits."""
    folder = WorkFolder(shared_root(spark), f"strikemart-{label}")
    folder.discard_on_exit()
    _scoped_folders.get([]).append(folder)
    return folder.path


@contextmanager
def scratch_scope(keep_last: bool = False) -> Iterator[None]:
    """Delete the block's scratch folders on exit. `keep_last` retains the last one, its result."""
    token = _scoped_folders.set(created_folders := [])
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        if keep_last and created_folders:
            _scoped_folders.get([]).append(created_folders.pop())
        for folder in created_folders:
            folder.discard()


def materialize(rows: DataFrame) -> DataFrame:
    """Compute `rows` once by writing it to Parquet on shared storage and reading it back.

    The copy survives executor loss and supports column pruning for each downstream read.
    """
    spark = rows.sparkSession
    path = scratch_folder(spark, "rows")
    rows.write.mode("append").parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a batch until the context exits. Lineage is kept, so lost blocks are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
