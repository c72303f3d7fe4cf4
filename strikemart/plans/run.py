"""Manage a single job run: its inputs, output tables and load log records."""

import hashlib
import json
import logging
import threading
import uuid
from collections.abc import Callable, Collection, Iterator
from contextlib import AbstractContextManager, contextmanager
from dataclasses import asdict, dataclass
from datetime import date, datetime, timezone
from typing import TypeVar

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from strikemart import __version__, schemas
from strikemart.session import estimated_bytes, force_skew_join_optimization
from strikemart.sources import catalog, lineage
from strikemart.sources.inputs import INPUT_SCHEMAS, Inputs
from strikemart.sources.scratch import WorkFile, materialize
from strikemart.sources.tables import Table, TableSpec

# A folder of input tables, or an `Inputs` reader with table name overrides.
Source = str | Inputs
# Updates a table. Load steps return the number of rows ingested.
StepFunction = Callable[[Table], int | None]

TRIGGER_SETTING = "spark.strikemart.triggeredBy"
# Up to this many bytes per core, opening a table's daily files costs more than reading them.
_COPIED_BYTES_PER_CORE = 16 * 2**20

log = logging.getLogger(__name__)


def utc_now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class StepRecord:
    """A row in the load log."""

    job_id: str
    source_name: str
    target_table: str
    run_date: date
    started_at: datetime
    config_json: str
    triggered_by: str
    run_status: str = "RUNNING"
    completed_at: datetime | None = None
    rows_ingested: int = 0
    run_duration_sec: int | None = None
    error_message: str | None = None

    def complete(self, status: str) -> None:
        self.run_status, self.completed_at = status, utc_now()
        seconds = (self.completed_at - self.started_at).total_seconds()
        self.run_duration_sec = round(seconds)
        log.info(
            "%s: %s %s in %.1f s", self.source_name, self.target_table, status, seconds
        )

    def store(self, table: Table) -> WorkFile:
        """Append the record to the log as a separate Parquet file, without running a Spark job."""
        arrow_table = pa.Table.from_pylist(
            [asdict(self)], to_arrow_schema(schemas.LOAD_LOG)
        )
        pq.write_table(arrow_table, buffer := pa.BufferOutputStream())
        folder = table.folder / table.partitioning.folder(self.run_date)
        return WorkFile(folder, "step", ".parquet", buffer.getvalue().to_pybytes())


StepCallback = Callable[[StepRecord], object]


class Run:
    """A single job run. Create it with `start_run`, which also logs a job-level record."""

    def __init__(self, spark: SparkSession, job: str, source: Source, target: str):
        self.spark = spark
        self.job = job
        self.id = uuid.uuid4().hex
        self.inputs = source if isinstance(source, Inputs) else Inputs(spark, source)
        self.target = str(target)
        self.triggered_by = spark.conf.get(TRIGGER_SETTING, "manual")
        self.rows_loaded = 0
        self._first_error: BaseException | None = None
        self._tables: dict[str, Table] = {}
        self._lock = threading.Lock()

    def table(self, spec: TableSpec) -> Table:
        """Return a table in the target folder, creating it if it does not exist."""
        with self._lock:
            if spec.name not in self._tables:
                self._tables[spec.name] = Table.open(self.spark, self.target, spec)
            return self._tables[spec.name]

    @contextmanager
    def step(self, target_table: str, **parameters: object) -> Iterator[StepRecord]:
        """Log the step as 'RUNNING' on entry and log its final status on exit.

        A killed or interrupted step stays 'RUNNING'. No new steps start after an error.
        """
        if self._first_error:
            raise self._first_error
        record = self._record(target_table, parameters)
        running_log_file = record.store(self.table(catalog.LOAD_LOG))
        try:
            yield record
            if not record.completed_at:
                record.complete("SUCCESS")
        except BaseException as error:
            self._first_error = self._first_error or error
            if isinstance(error, Exception):
                record.rows_ingested, record.error_message = (
                    0,
                    f"{type(error).__name__}: {error}",
                )
                record.complete("FAILED")
            raise
        finally:
            if record.completed_at:
                record.store(self.table(catalog.LOAD_LOG))
                running_log_file.discard()

    def update(
        self, spec: TableSpec, step_fn: StepFunction, **parameters: object
    ) -> Table:
        """Run `step_fn` as a step, logging its loaded row count, or the table's count if None."""
        with self.step(spec.name, **parameters) as record:
            table = self.table(spec)
            if rows_loaded := step_fn(table):
                self.rows_loaded += rows_loaded
            record.rows_ingested = (
                table.row_count() if rows_loaded is None else rows_loaded
            )
        return table

    def publish(
        self,
        spec: TableSpec,
        df: DataFrame,
        grouped: bool = False,
        **parameters: object,
    ) -> DataFrame:
        """Run `Table.publish` as a separate step, then read back and return the full table.

        Set `grouped` if `df` is clustered by date to write without a shuffle; see `Table.in_place`.
        """
        read_back = []

        def rebuild(table: Table) -> None:
            table.in_place(grouped).publish(df)
            if table.partitioning:
                read_back.append(self._read_back(table))
                table.row_count(*read_back)

        table = self.update(spec, rebuild, **parameters)
        return read_back[0] if read_back else table.read()

    def _read_back(self, table: Table) -> DataFrame:
        """Read a table for downstream layers, using a coalesced copy of small daily tables."""
        df = table.read()
        cores = self.spark.sparkContext.defaultParallelism
        if (
            table.partitioning.monthly
            or estimated_bytes(df) > cores * _COPIED_BYTES_PER_CORE
        ):
            return df
        return materialize(df.coalesce(cores))

    def _record(self, target_table: str, parameters: dict) -> StepRecord:
        config = {
            "run": self.id,
            "source": self.inputs.folder.path,
            "target": self.target,
        }
        started_at = utc_now()
        return StepRecord(
            job_id=f"{self.id}-{uuid.uuid4().hex[:8]}",
            source_name=self.job,
            target_table=target_table,
            run_date=started_at.date(),
            started_at=started_at,
            config_json=json.dumps(config | parameters, default=str),
            triggered_by=self.triggered_by,
        )


class DailyRun(Run):
    """A run of an entire mart that resumes where the previous run stopped.

    Each completed step stores a fingerprint of its dependencies: the `inputs` files, upstream table
    versions and its parameters. The step is 'SKIPPED' if the fingerprint still matches and nothing
    else has written to its table. Otherwise it runs and logs the table's total row count.
    """

    def __init__(
        self,
        spark: SparkSession,
        job: str,
        source: Source,
        target: str,
        inputs: Collection[str],
        on_step: StepCallback | None = None,
    ):
        super().__init__(spark, job, source, target)
        # Captured before reading any input, so a file that arrives mid-run counts as a change.
        self._stamps = {name: self.inputs.stamp(name) for name in inputs}
        self._on_step = on_step

    def forget_finished_steps(self) -> None:
        """Clear all fingerprints so every step reruns, in this run or the next if it stops."""
        for name in lineage.UPSTREAM_TABLES:
            if (
                table := Table(self.spark, self.target, catalog.get_table_spec(name))
            ).built_from():
                table.note_built_from(None)

    def update(
        self, spec: TableSpec, step_fn: StepFunction, **parameters: object
    ) -> Table:
        with self.step(
            spec.name, step=lineage.STEP_NAMES.get(spec.name), **parameters
        ) as record:
            table = self.table(spec)
            fingerprint = self._fingerprint(spec, parameters)
            if table.built_from() == fingerprint:
                record.complete("SKIPPED")
                return table
            if self._on_step:
                self._on_step(record)
            if rows_loaded := step_fn(table):
                self.rows_loaded += rows_loaded
            record.rows_ingested = table.row_count()
        table.note_built_from(fingerprint)
        return table

    def _fingerprint(self, spec: TableSpec, parameters: dict) -> str:
        def get_version(name: str) -> str | None:
            if name in INPUT_SCHEMAS:
                return self._stamps[name]
            return self.table(catalog.get_table_spec(name)).version()

        versions = [get_version(name) for name in lineage.UPSTREAM_TABLES[spec.name]]
        return hashlib.sha256(
            repr([__version__, parameters, versions]).encode()
        ).hexdigest()


AnyRun = TypeVar("AnyRun", bound=Run)


@contextmanager
def logged(run: AnyRun) -> Iterator[AnyRun]:
    """Run the block as a job, logging a job-level record with the total rows loaded."""
    with run.step(run.job) as job_record, force_skew_join_optimization(run.spark):
        yield run
        job_record.rows_ingested = run.rows_loaded


def start_run(
    spark: SparkSession, job: str, source: Source, target: str
) -> AbstractContextManager[Run]:
    """Start a `logged` run that always executes every step."""
    return logged(Run(spark, job, source, target))
