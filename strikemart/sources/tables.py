"""Parquet tables with a declared schema, key and partitioning.

Each table expects one writer at a time.
"""

import copy
import secrets
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, replace
from datetime import date
from functools import cached_property
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_distinct,
    desc,
    spark_partition_id,
    trunc,
)
from pyspark.sql.types import StructType

from strikemart.operators.conform import create_empty_df, conform_to_schema
from strikemart.operators.dealing import NUM_TICKER_BUCKETS, ticker_hash_bucket
from strikemart.operators.merge import (
    find_missing_rows,
    find_new_or_updated_rows,
    replace_rows,
)
from strikemart.operators.ranking import first_per_key
from strikemart.operators.repeats import (
    hash_keys,
    deduplicate_by_hashes,
    split_by_bloom_filter,
)
from strikemart.operators.skew import can_broadcast
from strikemart.session import default_setting
from strikemart.sources.commits import (
    WRITE,
    MarkerCommitter,
    SaveFunction,
    StoredPartition,
    RenameCommitter,
)
from strikemart.sources.files import Location

BUCKET = "ticker_bucket"
# Config key prefix. Append a table name to override that table's bucket count at creation.
BUCKETS_SETTING = "spark.strikemart.buckets."
# An upsert triggers compaction of any partition with more delta directories than this.
MAX_DELTAS = 16

# A collection of dates, or a mapping from each date to the ticker hash buckets in scope.
PartitionScope = Collection[date] | Mapping[date, Collection[int]]

_ATTEMPT_ID_SETTING = "mapreduce.job.application.attempt.id"
_LISTING_PARALLELISM_SETTING = (
    "spark.sql.sources.parallelPartitionDiscovery.parallelism"
)
_MIN_PARTITION_SIZE_SETTING = "spark.sql.adaptive.coalescePartitions.minPartitionSize"
_MAX_PARTITION_BYTES_SETTING = "spark.sql.files.maxPartitionBytes"
_FILE_OPEN_COST_SETTING = "spark.sql.files.openCostInBytes"
_CODEC_SETTING = "spark.sql.parquet.compression.codec"
# Rows count as clustered by date if writing them yields at most _MAX_SCATTER times as many files
# as sorted input would, or files averaging at least ROWS_OF_A_FULL_FILE rows.
_MAX_SCATTER = 4
ROWS_OF_A_FULL_FILE = 10_000
# Maximum number of monthly files a task holding full ticker histories may write.
_MAX_MONTHS_PER_TASK = 60


def collect_partition_scope(
    rows: DataFrame, date_column: str = "pull_date"
) -> dict[date, Collection[int]]:
    """Collect the ticker hash buckets for each date in `rows`. The date range bounds the size."""
    if "ticker" not in rows.columns:
        days = rows.select(date_column).distinct().collect()
        return {day: range(NUM_TICKER_BUCKETS) for (day,) in days}
    buckets_by_day = {}
    for day, hash_bucket in (
        rows.select(date_column, ticker_hash_bucket()).distinct().collect()
    ):
        buckets_by_day.setdefault(day, []).append(hash_bucket)
    return buckets_by_day


@dataclass(frozen=True)
class Partitioning:
    """Daily or monthly partitioning on a date column, optionally subdivided by ticker bucket."""

    date_column: str
    monthly: bool = False
    buckets: int = 1

    @property
    def column(self) -> str:
        return f"{self.date_column}_month" if self.monthly else self.date_column

    def values(self) -> dict[str, Column]:
        period = (
            trunc(self.date_column, "month") if self.monthly else col(self.date_column)
        )
        bucket = (
            {BUCKET: ticker_hash_bucket() % self.buckets} if self.buckets > 1 else {}
        )
        return {self.column: period, **bucket}

    def folder(self, day: date, bucket: int = 0) -> str:
        period = f"{self.column}={day.replace(day=1) if self.monthly else day}"
        return f"{period}/{BUCKET}={bucket}" if self.buckets > 1 else period

    def folders(self, days: PartitionScope) -> set[str]:
        buckets_by_day = (
            days
            if isinstance(days, Mapping)
            else dict.fromkeys(days, range(self.buckets))
        )
        partition_keys = {
            (day, hash_bucket % self.buckets)
            for day in days
            for hash_bucket in buckets_by_day[day]
        }
        return {self.folder(*partition_key) for partition_key in partition_keys}

    def pattern(self, folders: Collection[str] = ()) -> str:
        """Return a glob matching at least `folders`, or all partitions if none are given."""
        periods = (
            ",".join({folder.partition("/")[0] for folder in folders})
            or f"{self.column}=*"
        )
        return f"{{{periods}}}/{BUCKET}=*" if self.buckets > 1 else f"{{{periods}}}"


@dataclass(frozen=True)
class TableSpec:
    """A table definition. Writes reject nulls in the `required` columns.

    Any Parquet reader can read a non-atomic table, but may see a partial write. An `atomic` table
    commits each write atomically. It must be partitioned and must be read through `Table`.
    """

    name: str
    schema: StructType
    key: Sequence[str] = ()
    partitioning: Partitioning | None = None
    required: Sequence[str] = ()
    atomic: bool = False


class Table:
    """The table defined by `spec`, stored under `root`. Writers should use `Table.open`."""

    def __init__(self, spark: SparkSession, root: str, spec: TableSpec):
        self.spark = spark
        self.spec = spec
        self._root = Location(spark, root)
        self.folder = self._root / spec.name
        self._grouped = False

    @classmethod
    def open(cls, spark: SparkSession, root: str, spec: TableSpec) -> "Table":
        """Create the table if it does not exist, and recover any interrupted write."""
        table = cls(spark, root, spec)
        table._create()
        table._commits.recover()
        return table

    @cached_property
    def partitioning(self) -> Partitioning | None:
        """The spec's partitioning, with the bucket count the table was created with."""
        declared = self.spec.partitioning
        layout = declared and self.read_note("layout")
        return replace(declared, buckets=layout["buckets"]) if layout else declared

    # Reading

    def is_empty(self) -> bool:
        """Return whether the table has no active data files."""
        return self._commits.is_empty()

    def read(self) -> DataFrame:
        """Read all rows, or return an empty DataFrame if the table does not exist."""
        if self.spec.atomic:
            return self._read(self._find())
        return self._read({"": StoredPartition([""])} if self.folder.exists() else {})

    def read_days(self, days: PartitionScope) -> DataFrame:
        """Read the partitions containing `days`, without listing any other partition."""
        return self._read(self._find(self.partitioning.folders(days)))

    def read_since(self, day: date) -> DataFrame:
        """Read the daily or monthly partition containing `day` and all later partitions."""
        return self._read(self._find_since(day))

    def read_around(self, rows: DataFrame) -> DataFrame:
        """Read the partitions that `rows` map to, filtered to the date range of `rows`."""
        days = self.days_of(rows)
        if not days:
            return create_empty_df(self.spark, self.spec.schema)
        in_date_range = col(self.partitioning.date_column).between(min(days), max(days))
        return self.read_days(days).filter(in_date_range)

    def read_matching(self, scope: DataFrame) -> DataFrame:
        """Read the rows matching `scope` on all its columns, which must include the date column."""
        matching = self.read_around(scope).join(scope, scope.columns, "left_semi")
        return matching.select(*self.spec.schema.names)

    def days_of(self, rows: DataFrame) -> PartitionScope:
        """Return the dates and ticker buckets that identify the partitions of `rows`."""
        scope_rows = rows if self.partitioning.buckets > 1 else rows.drop("ticker")
        return collect_partition_scope(scope_rows, self.partitioning.date_column)

    def row_count(self, all_rows: DataFrame | None = None) -> int:
        """Count rows, reusing cached counts for partitions unchanged since the last call.

        A caller that has just rebuilt and read the table can pass `all_rows` to count that instead.
        """
        if self.partitioning is None:
            return self.read().count()
        state, partitions = self._state(), self._find()
        counts = state["rows"]
        if changed := {
            name: partition
            for name, partition in partitions.items()
            if name not in counts
        }:
            rows = self._read(changed) if all_rows is None else all_rows
            new_counts = rows.groupBy(*self.partitioning.values().values()).count()
            counts |= dict.fromkeys(changed, 0)
            counts |= {
                self.partitioning.folder(*partition_key): n
                for *partition_key, n in new_counts.collect()
            }
            self.write_note("state", state)
        return sum(counts[name] for name in partitions)

    # Writing

    def in_place(self, grouped: bool = True) -> "Table":
        """Return a table handle that skips the write shuffle if rows are already `grouped` by date.

        Each task writes one file per table partition it has rows for. Unclustered input is
        still written correctly, but produces many small files.
        """
        table = copy.copy(self)
        table._grouped = grouped
        return table

    def is_grouped(self, stored_rows: DataFrame) -> bool:
        """Return whether `stored_rows` are clustered enough for `in_place`. Reads only dates."""
        period = self.partitioning.values()[self.partitioning.column].alias("period")
        task_periods = stored_rows.select(spark_partition_id().alias("task"), period)
        rows_per_file = task_periods.groupBy("task", "period").count()
        has_few_files = F.count("*") <= _MAX_SCATTER * (
            count_distinct("task") + count_distinct("period")
        )
        with self._short_scans(stored_rows):
            return rows_per_file.agg(
                has_few_files | (avg("count") >= ROWS_OF_A_FULL_FILE)
            ).first()[0]

    def has_few_months(self) -> bool:
        """Return whether a monthly table derived per ticker has few enough months for `in_place`."""
        months = {name.partition("=")[2][: len("yyyy-mm")] for name in self._find()}
        return len(months) <= _MAX_MONTHS_PER_TASK

    def append(self, rows: DataFrame) -> None:
        self._commits.add(self._adding(rows))

    def publish(self, rows: DataFrame, since: date | None = None) -> None:
        """Overwrite the whole table, or only the partition containing `since` and all later ones.

        Existing rows are kept until all new rows have been written.
        """
        if since is None:
            self._replace(rows, None)
        else:
            incoming_partitions = self.partitioning.folders(self.days_of(rows))
            self._replace(rows, incoming_partitions.union(self._find_since(since)))

    def insert_missing(self, rows: DataFrame) -> None:
        """Append the rows whose key is not in the table yet. `rows` must be unique by key."""
        if not self.is_empty():
            rows = find_missing_rows(rows, self.read_around(rows), self.spec.key)
        self.append(rows)

    def initialize(self, load_fn: Callable[[], object]) -> None:
        """Run the initial load with `load_fn`, unless an earlier call completed."""
        if not self.read_note("initialized"):
            load_fn()
            self.write_note("initialized", True)

    def upsert(self, rows: DataFrame) -> None:
        """Insert `rows`, replacing existing rows with the same key. `rows` must be unique by key.

        Atomic tables use merge-on-read: only `rows` are written, and readers skip older versions.
        """
        if self.spec.atomic:
            self._commits.upsert(self._adding(rows))
            self.compact(MAX_DELTAS)
        else:
            self.replace(rows, rows.select(*self.spec.key))

    def upsert_newer(self, rows: DataFrame, version_columns: Sequence[str]) -> None:
        """Upsert the rows that are new or have later `version_columns`. A replay writes nothing."""
        if not self.is_empty():
            key = self.spec.key
            existing = self.read_around(rows)
            if not can_broadcast(existing):
                existing, _ = split_by_bloom_filter(
                    existing, key, hash_keys(self._conform(rows), key)
                )
            rows = find_new_or_updated_rows(rows, existing, key, version_columns)
        self.upsert(rows)

    def replace(self, rows: DataFrame, scope: DataFrame) -> None:
        """Replace the existing rows matching `scope` with `rows`, which must all match it too.

        `scope` has a subset of the table's columns, including the partition date column.
        Matching rows with no replacement in `rows` are deleted.
        """
        days = self.days_of(scope) if self.partitioning else None
        self.rewrite(
            days, lambda existing: replace_rows(existing, self._conform(rows), scope)
        )

    def merge(
        self, rows: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        """Overwrite the partitions that `rows` map to with `merge_fn(existing, rows)`."""
        self.rewrite(self.days_of(rows), lambda existing: merge_fn(existing, rows))

    def rewrite(
        self,
        days: PartitionScope | None,
        transform_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite the partitions containing `days` (the whole table if None) with `transform_fn`."""
        if days is None or (days and self.is_empty()):
            self._replace(transform_fn(self.read()), None)
        elif days:
            self._replace(
                transform_fn(self.read_days(days)), self.partitioning.folders(days)
            )

    def compact(self, max_folders: int = 1) -> None:
        """Compact partitions with more than `max_folders` directories. Only affects atomic tables."""
        to_compact = {
            name: partition
            for name, partition in self._find().items()
            if len(partition.folders) > max_folders
        }
        if to_compact:
            self._replace(self._read(to_compact), set(to_compact))

    def retire(self, grace_seconds: float) -> None:
        """Move aside an atomic table's files that were superseded at least `grace_seconds` ago."""
        self._commits.retire(grace_seconds)

    # Metadata

    def version(self) -> str | None:
        """Return a version token that changes with every write."""
        return self._state().get("version")

    def built_from(self) -> str | None:
        """Return the last recorded input fingerprint, or None if the table was written to since."""
        return self._state().get("built_from")

    def note_built_from(self, fingerprint: str | None) -> None:
        self.write_note("state", {**self._state(), "built_from": fingerprint})

    def read_note(self, kind: str) -> Any:
        """Read a JSON metadata sidecar file. Return None if it is missing or incomplete."""
        return self._note(kind).read_json()

    def write_note(self, kind: str, value: Any) -> None:
        self._note(kind).write_json(value)

    def _note(self, kind: str) -> Location:
        return self._root / f"_tables/{self.spec.name}.{kind}.json"

    def _state(self) -> dict:
        return self.read_note("state") or {"rows": {}}

    # File I/O

    @cached_property
    def _commits(self) -> MarkerCommitter | RenameCommitter:
        if self.spec.atomic:
            return MarkerCommitter(
                self._root, self.spec.name, self.partitioning.pattern()
            )
        return RenameCommitter(self._root, self.spec.name, self._note("pending"))

    def _create(self) -> None:
        if self.read_note("layout") is None:
            if self.folder.data_names():
                raise FileExistsError(
                    f"{self.folder.path} holds files that are not a mart table"
                )
            default_buckets = (
                self.spec.partitioning.buckets if self.spec.partitioning else 1
            )
            buckets = int(
                self.spark.conf.get(
                    BUCKETS_SETTING + self.spec.name, str(default_buckets)
                )
            )
            self.write_note(
                "layout", {"schema": self.spec.schema.jsonValue(), "buckets": buckets}
            )

    def _conform(self, rows: DataFrame) -> DataFrame:
        return conform_to_schema(rows, self.spec.schema, required=self.spec.required)

    def _find(self, names: Collection[str] | None = None) -> dict[str, StoredPartition]:
        """Return the existing partitions among `names`, or all partitions if `names` is None."""
        if names is None:
            return self._commits.find(self.partitioning.pattern())
        candidates = (
            self._commits.find(self.partitioning.pattern(names)) if names else {}
        )
        return {
            name: partition for name, partition in candidates.items() if name in names
        }

    def _find_since(self, day: date) -> dict[str, StoredPartition]:
        start_name = self.partitioning.folder(day)
        return {
            name: partition
            for name, partition in self._find().items()
            if name >= start_name
        }

    def _read(self, partitions: Mapping[str, StoredPartition]) -> DataFrame:
        """Read `partitions`. Only those with uncompacted upserts need a shuffle to deduplicate."""
        disjoint_folders = [
            name for p in partitions.values() if not p.overlapping for name in p.folders
        ]
        dfs = [self._scan(disjoint_folders)] if disjoint_folders else []
        if overlapping := [p for p in partitions.values() if p.overlapping]:
            dfs.append(self._newest(overlapping))
        if not dfs:
            return create_empty_df(self.spark, self.spec.schema)
        first, *rest = (df.select(*self.spec.schema.names) for df in dfs)
        return first.union(*rest) if rest else first

    def _newest(self, partitions: Sequence[StoredPartition]) -> DataFrame:
        """Return the last written row per key. Large partitions shuffle only the upserted keys."""
        key, order_by = self.spec.key, [desc(WRITE)]
        rows = self._scan([name for p in partitions for name in p.folders])
        if can_broadcast(rows):
            return first_per_key(
                rows.repartition(self.partitioning.date_column), key, order_by
            )
        delta_rows = self._scan([name for p in partitions for name in p.folders[1:]])
        return deduplicate_by_hashes(rows, key, order_by, hash_keys(delta_rows, key))

    def _scan(self, folders: Sequence[str]) -> DataFrame:
        reader = self.spark.read.schema(self.spec.schema).option(
            "basePath", self.folder.path
        )
        # By default, Spark starts one listing task per partition directory.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        with default_setting(self.spark, _LISTING_PARALLELISM_SETTING, parallelism):
            return reader.parquet(*[f"{self.folder.path}/{name}" for name in folders])

    def _replace(self, rows: DataFrame, partitions: set[str] | None) -> None:
        def save(folder: Location) -> list[str]:
            written_partitions = self._save(rows, folder)
            if partitions is not None and not partitions.issuperset(written_partitions):
                raise ValueError(
                    f"rows for {self.spec.name} lie outside the partitions to replace"
                )
            self._note_change(partitions)
            return written_partitions

        self._commits.replace(save, partitions)

    def _adding(self, rows: DataFrame) -> SaveFunction:
        def save(folder: Location) -> list[str]:
            if written_partitions := self._save(rows, folder):
                self._note_change(set(written_partitions))
            return written_partitions

        return save

    def _note_change(self, partitions: set[str] | None) -> None:
        """Record a new version and invalidate the cached row counts of `partitions` (all if None)."""
        counts = {} if partitions is None else self._state()["rows"]
        valid_counts = {
            name: count for name, count in counts.items() if name not in partitions
        }
        self.write_note("state", {"version": uuid.uuid4().hex, "rows": valid_counts})

    def _save(self, rows: DataFrame, folder: Location) -> list[str]:
        self._write(rows, folder.path)
        return folder.glob(self.partitioning.pattern()) if self.partitioning else [""]

    def _write(self, rows: DataFrame, path: str) -> None:
        rows = self._conform(rows)
        # Use a random attempt ID so the commit does not pick up task output from a killed job.
        options = {_ATTEMPT_ID_SETTING: secrets.randbits(31)}
        if self.partitioning is None:
            rows.write.options(**options).parquet(path, "append")
            return
        partition_columns = self.partitioning.values()
        output_rows = rows.withColumns(partition_columns)
        if not self._grouped:
            # Rebalancing coalesces a small partition into one file and splits a large one across tasks.
            output_rows = output_rows.hint("rebalance", *partition_columns)
        writer = output_rows.sortWithinPartitions(
            *partition_columns, *self.spec.key
        ).write.partitionBy(*partition_columns)
        # File open overhead dominates small writes, so keep even small tasks parallel.
        with (
            default_setting(rows.sparkSession, _MIN_PARTITION_SIZE_SETTING, "1k"),
            default_setting(rows.sparkSession, _CODEC_SETTING, "zstd"),
            self._short_scans(rows),
        ):
            writer.options(**options).parquet(path, "append")

    @staticmethod
    @contextmanager
    def _short_scans(rows: DataFrame) -> Iterator[None]:
        """Limit split size, as a write task may sort its whole input at about 10x its Parquet size."""
        with (
            default_setting(rows.sparkSession, _MAX_PARTITION_BYTES_SETTING, "32m"),
            default_setting(rows.sparkSession, _FILE_OPEN_COST_SETTING, "1m"),
        ):
            yield
