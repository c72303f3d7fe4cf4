"""The option chain table, with change tracking for downstream jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit

from strikemart.operators.ranking import latest_days
from strikemart.schemas import TICKER_DAY
from strikemart.sources import catalog
from strikemart.sources.commits import write_of
from strikemart.sources.tables import Table

# Downstream jobs that read the chain: the daily run and the facts/snapshot refresh.
DAILY_RUN, REFRESH = "daily_run", "refresh"


class ChainTable(Table):
    """A table that marks ticker-days as stale before a load, backfill or stream modifies them.

    Stale days are tracked per reader until that reader has processed them, so writers and readers
    can run in any order and be interrupted at any point.
    """

    def high_water_marks(self) -> DataFrame:
        """Return each ticker's latest stored `pull_date` from the high-water mark table.

        The marks are first updated with unprocessed writes from any writer. They never decrease,
        so reprocessing a write after an interruption is idempotent.
        """
        marks_table = Table.open(self.spark, self._root.path, catalog.HIGH_WATER_MARKS)
        last_write = marks_table.read_note("last_write") or ""
        folders = [
            folder
            for partition in self._find().values()
            for folder in partition.folders
        ]
        if new_folders := [
            folder for folder in folders if write_of(folder) > last_write
        ]:
            days_df = self._scan(new_folders).select(*TICKER_DAY)
            marks_table.rewrite(
                None, lambda marks_df: latest_days(marks_df.unionByName(days_df))
            )
            marks_table.write_note("last_write", write_of(max(new_folders)))
        return marks_table.read()

    def readers(self) -> list[str]:
        """Return jobs that are current except for `stale_days`. Others need a full rebuild."""
        return self.read_note("readers") or []

    def stale_days(self, reader: str) -> DataFrame:
        """Return the ticker-days to restate. A null date means the ticker's positions changed."""
        return (
            self._stale()
            .read()
            .filter(col("reader") == reader)
            .drop("reader")
            .distinct()
        )

    def mark_stale(self, df: DataFrame) -> None:
        if readers := self.readers():
            days_df = df.select(*TICKER_DAY).distinct()
            self._stale().append(days_df.withColumn("reader", explode(lit(readers))))

    def mark_current(self, *readers: str) -> None:
        if not (stale_table := self._stale()).is_empty():
            stale_table.rewrite(
                None, lambda df: df.filter(~col("reader").isin(*readers))
            )
        self.write_note("readers", sorted({*self.readers(), *readers}))

    def forget_readers(self) -> None:
        self.write_note("readers", [])

    def append(self, df: DataFrame) -> None:
        self.forget_readers()
        super().append(df)

    def upsert(self, df: DataFrame) -> None:
        self.mark_stale(df)
        super().upsert(df)

    def replace(self, df: DataFrame, scope_df: DataFrame) -> None:
        self.mark_stale(scope_df)
        super().replace(df, scope_df)

    def merge(
        self, df: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> None:
        self.mark_stale(df)
        super().merge(df, merge_fn)

    def _stale(self) -> Table:
        return Table.open(self.spark, self._root.path, catalog.STALE_DAYS)
