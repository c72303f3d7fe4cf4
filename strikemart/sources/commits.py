"""Rename-based and marker-based protocols for committing Spark output files to a table.

Both write each row once and lose no data if interrupted. Nothing is deleted: superseded files are
moved under `_replaced`, where they can be left to expire.
"""

import re
import time
import uuid
from collections import defaultdict
from collections.abc import Callable, Collection
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

from strikemart.sources.files import Location
from strikemart.sources.scratch import WorkFolder

# Writes rows under a folder and returns the names of the partitions written.
SaveFunction = Callable[[Location], Collection[str]]

REPLACED = "_replaced"
WRITE = "write"
_MAX_CONCURRENT_MOVES = 8


class StoredPartition(NamedTuple):
    """A partition's folders, oldest first, and whether keys may be duplicated across them."""

    folders: list[str]
    overlapping: bool = False


class RenameCommitter:
    """Stores each partition as one folder, staging replacements and renaming them into place."""

    def __init__(self, root: Location, name: str, pending_file: Location):
        self._root = root
        self._name = name
        self._pending = pending_file
        self._folder = root / name

    def is_empty(self) -> bool:
        return not self._folder.data_names()

    def find(self, pattern: str) -> dict[str, StoredPartition]:
        return {name: StoredPartition([name]) for name in self._folder.glob(pattern)}

    def add(self, save_fn: SaveFunction) -> None:
        save_fn(self._folder)

    def replace(
        self, save_fn: SaveFunction, partitions: Collection[str] | None
    ) -> None:
        """Overwrite `partitions`, or the whole table if None. Moves are journaled first."""
        staging_folder = WorkFolder(self._root / "_staging", self._name)
        try:
            save_fn(staging_folder / "rows")
        except Exception:
            staging_folder.discard()
            raise
        names = [""] if partitions is None else sorted(partitions)
        outgoing = names if self._folder.exists() else []
        self._pending.write_json(
            {"staged": staging_folder.name, "leaving": outgoing, "arriving": names}
        )
        self.recover()
        staging_folder.discard()

    def recover(self) -> None:
        """Complete any pending moves recorded in the journal."""
        pending = self._pending.read_json()
        if pending is None:
            return
        if pending["leaving"]:
            _move(
                pending["leaving"],
                self._folder,
                _new_backup_location(self._root, self._name),
            )
            self._pending.write_json({**pending, "leaving": []})
        _move(
            pending["arriving"],
            self._root / f"_staging/{pending['staged']}/rows",
            self._folder,
        )
        self._pending.write_json(None)


class MarkerCommitter:
    """Stores each write in an immutable, numbered folder that is committed by a marker file.

    The marker is a single empty file, so a commit is atomic across partitions and in-flight reads
    keep all their files. The marker's name records the write mode: append (new keys only), upsert
    by key, or partition overwrite.
    """

    _MARKERS = _ADDED, _UPSERTED, _WHOLE = "_ADDED", "_UPSERTED", "_WHOLE"

    def __init__(self, root: Location, name: str, pattern: str):
        self._root = root
        self._name = name
        self._pattern = pattern
        self._folder = root / name

    def is_empty(self) -> bool:
        return not self._markers()

    def find(self, pattern: str) -> dict[str, StoredPartition]:
        return self._current(pattern, self._markers())

    def add(self, save_fn: SaveFunction) -> None:
        self._commit(save_fn, self._ADDED)

    def upsert(self, save_fn: SaveFunction) -> None:
        self._commit(save_fn, self._UPSERTED)

    def replace(
        self, save_fn: SaveFunction, partitions: Collection[str] | None
    ) -> None:
        stored = self.find(self._pattern).keys()
        self._commit(
            save_fn, self._WHOLE, stored if partitions is None else stored & partitions
        )

    def recover(self) -> None:
        """Do nothing: an interrupted write was never committed, so it needs no recovery."""

    def retire(self, grace_seconds: float) -> None:
        """Archive superseded files once the grace period for in-flight reads has elapsed."""
        markers = self._markers()
        cutoff = time.time() - grace_seconds
        aged_markers = {
            write: marker
            for write, marker in markers.items()
            if (self._folder / f"{write}/{marker}").modified_at() <= cutoff
        }
        partitions = self._current(self._pattern, aged_markers).values()
        referenced = {
            folder for partition in partitions for folder in partition.folders
        }
        latest = max(aged_markers, default="")
        backup = _new_backup_location(self._root, self._name)
        paths = self._folder.glob(f"{WRITE}=*/{self._pattern}")
        obsolete = [
            path for path in paths if write_of(path) < latest and path not in referenced
        ]
        _move(obsolete, self._folder, backup)
        writes = set(self._folder.glob(f"{WRITE}=*")) - set(map(write_of, referenced))
        _move(
            [write for write in writes if write < latest],
            self._folder,
            backup / "markers",
        )

    def _markers(self) -> dict[str, str]:
        marker_paths = self._folder.glob(f"{WRITE}=*/{{{','.join(self._MARKERS)}}}")
        return dict(path.split("/") for path in marker_paths)

    def _current(
        self, pattern: str, markers: dict[str, str]
    ) -> dict[str, StoredPartition]:
        partitions = defaultdict(lambda: StoredPartition([]))
        for path in self._folder.glob(f"{WRITE}=*/{pattern}"):
            write, partition = path.split("/", 1)
            if markers.get(write) == self._WHOLE:
                partitions[partition] = StoredPartition([path])
            elif write in markers:
                folders, overlapping = partitions[partition]
                overlapping |= bool(folders) and markers[write] == self._UPSERTED
                partitions[partition] = StoredPartition([*folders, path], overlapping)
        return dict(partitions)

    def _commit(
        self, save_fn: SaveFunction, marker: str, replaced: Collection[str] = ()
    ) -> None:
        versions = [
            int(re.split("[=-]", name)[1]) for name in self._folder.glob(f"{WRITE}=*")
        ]
        folder = WorkFolder(self._folder, f"{WRITE}={max(versions, default=0) + 1:09d}")
        if not save_fn(folder) and not replaced:
            folder.discard()
            return
        for partition in replaced:
            (folder / partition).make_folder()
        self._mark(folder / marker)

    def _mark(self, marker: Location) -> None:
        marker.write_text("")


def write_of(path: str) -> str:
    """Return the write ID of a path in an atomic table. IDs sort in write order."""
    return path.partition("/")[0]


def _new_backup_location(root: Location, table_name: str) -> Location:
    return root / f"{REPLACED}/{table_name}-{uuid.uuid4().hex}"


def _move(names: Collection[str], source: Location, target: Location) -> None:
    def move_if_exists(name: str) -> None:
        if (source_path := source / name).exists():
            source_path.move_to(target / name)

    with ThreadPoolExecutor(_MAX_CONCURRENT_MOVES) as pool:
        list(
            (pool.map if len(names) > _MAX_CONCURRENT_MOVES else map)(
                move_if_exists, names
            )
        )
