"""Base class for streaming jobs.

These streams accept arbitrarily late data, since a re-pull may correct any past date. A watermark
could therefore never evict state, so state is kept in date-partitioned tables instead of the
state store. Each micro-batch reads only the affected partitions, appends the latest quotes and
rewrites only aggregates. Batch processing is idempotent, which makes restarts from the
checkpoint safe.
"""

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strikemart.session import force_skew_join_optimization
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import scratch_scope
from strikemart.sources.tables import Table, TableSpec


class TableStream(ABC):
    """Incrementally update the `output` table in `<target>/<name>` from new files in `source`."""

    name: ClassVar[str]
    output: ClassVar[TableSpec]
    # Atomic tables owned by this stream. Each batch adds a delta directory until compaction.
    deltas: ClassVar[tuple[TableSpec, ...]] = ()

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        target: str,
        files_per_batch: int | None = None,
    ):
        self.spark = spark
        self.inputs = Inputs(spark, source)
        self.target = str(target)
        self.files_per_batch = files_per_batch

    @abstractmethod
    def rows(self) -> DataFrame:
        """Return the streaming DataFrame, projected to the columns that `apply` needs."""

    @abstractmethod
    def apply(self, batch: DataFrame) -> None:
        """Update the tables with one micro-batch of `rows`."""

    def landing(self, name: str, required: bool = True) -> DataFrame:
        return self.inputs.stream(name, self.files_per_batch, required)

    def table(self, spec: TableSpec) -> Table:
        return Table.open(self.spark, f"{self.target}/{self.name}", spec)

    def result(self) -> DataFrame:
        """Read the current contents of the output table."""
        return self.table(self.output).read()

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start the query with a trigger interval such as "5 minutes", or `availableNow` if None."""
        trigger = {"processingTime": every} if every else {"availableNow": True}
        return (
            self.rows()
            .writeStream.foreachBatch(self._on_batch)
            .option("checkpointLocation", f"{self.target}/_checkpoints/{self.name}")
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> DataFrame:
        """Process all files that arrived since the last run, and return the output table."""
        self.start().awaitTermination()
        return self.result()

    def _on_batch(self, batch: DataFrame, _batch_id: int) -> None:
        with force_skew_join_optimization(self.spark), scratch_scope():
            self.apply(batch)
