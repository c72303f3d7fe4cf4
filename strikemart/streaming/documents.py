"""Streaming jobs for incoming option chain documents."""

from pyspark.sql import DataFrame

from strikemart import schemas
from strikemart.functions.dates import utc_date
from strikemart.operators.documents import (
    count_document_entries,
    summarise_hourly_ingestion,
    with_pull_hour,
)
from strikemart.plans.chain_load import merge_entries, open_chain, receiving
from strikemart.sources import catalog
from strikemart.sources.scratch import cached
from strikemart.sources.tables import Partitioning, TableSpec
from strikemart.streaming.base import TableStream

_HOURLY_KEY = ["provider", "window_start"]
_BY_MONTH = Partitioning("window_date", monthly=True)

SEEN_DOCUMENTS = TableSpec(
    "seen_documents",
    schemas.parse_schema("""
        doc_id bigint, ticker string, provider string, pull_ts_utc timestamp, landed_at timestamp,
        entries bigint, window_start timestamp, window_date date
    """),
    ["doc_id"],
    _BY_MONTH,
)
HOURLY_LANDINGS = TableSpec(
    "hourly_landings",
    schemas.parse_schema("""
        provider string, window_start timestamp, documents bigint, tickers bigint,
        unreadable bigint, entries bigint, late_documents bigint, last_landed_at timestamp,
        window_date date
    """),
    _HOURLY_KEY,
    _BY_MONTH,
)


class ChainStream(TableStream):
    """Update the mart's option chain table, keeping the latest pull per contract and day."""

    name = "chain"
    output = catalog.CHAIN

    def result(self) -> DataFrame:
        return open_chain(self.inputs, self.target).read()

    def rows(self) -> DataFrame:
        return self.landing("chain_documents")

    def apply(self, batch: DataFrame) -> None:
        with receiving(batch, self.inputs, self.target) as (chain_table, entries):
            merge_entries(chain_table, entries)


class LandingMonitor(TableStream):
    """Count documents, contracts, unparseable responses and late arrivals per pull hour."""

    name = "landing_monitor"
    output = HOURLY_LANDINGS

    def result(self) -> DataFrame:
        return super().result().drop("window_date")

    def rows(self) -> DataFrame:
        return _with_window_date(
            with_pull_hour(count_document_entries(self.landing("chain_documents")))
        )

    def apply(self, batch: DataFrame) -> None:
        with cached(batch):
            documents_table = self.table(SEEN_DOCUMENTS)
            documents_table.insert_missing(batch)
            batch_keys = batch.select(*_HOURLY_KEY, "window_date").distinct()
            hourly_stats = _with_window_date(
                summarise_hourly_ingestion(documents_table.read_matching(batch_keys))
            )
            self.table(self.output).replace(hourly_stats, batch_keys)


def _with_window_date(df: DataFrame) -> DataFrame:
    return df.withColumn("window_date", utc_date("window_start"))
