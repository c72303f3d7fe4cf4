"""Streaming jobs for incoming vendor bars."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, coalesce, col, count, count_if, desc

from strikemart import schemas
from strikemart.operators.bars import normalize_bars, deduplicate_bars
from strikemart.operators.indicators import PERIOD, bar_facts
from strikemart.operators.ranking import top_k
from strikemart.operators.reconciliation import (
    CLOSE_METRIC,
    OBSERVATION_DAY,
    reconcile_closes,
)
from strikemart.schemas import BAR_DAY
from strikemart.sources import catalog
from strikemart.sources.scratch import cached
from strikemart.sources.tables import Partitioning, Table, TableSpec
from strikemart.streaming.base import TableStream

_METRIC_MONTH = Partitioning("metric_date", monthly=True)

FIRST_DELIVERIES = TableSpec(
    "bars", schemas.BAR_DELIVERIES, BAR_DAY, catalog.TRADE_MONTH
)
# Dates retained per ticker: enough to cover the warm-up window of any bar in the latest period.
RECENT_BARS = 2 * PERIOD
RECENT_DAYS = TableSpec(
    "recent_days", schemas.select_fields(schemas.BARS, "ticker trade_date"), BAR_DAY
)
SEEN_CLOSES = TableSpec(
    "seen_closes", schemas.EXTERNAL_METRICS, ["observation_id"], _METRIC_MONTH
)
GRADED_CLOSES = TableSpec(
    "graded_closes",
    schemas.parse_schema("""
        observation_id bigint, ticker string, metric_date date, source_name string,
        outside_value double, close double, status string
    """),
    ["observation_id"],
    _METRIC_MONTH,
)


def _merge_deliveries(bars_table: Table, deliveries: DataFrame) -> None:
    """Merge `deliveries`, keeping the earliest pull of each bar regardless of arrival order."""
    bars_table.merge(
        deliveries, lambda existing, new: deduplicate_bars(existing.unionByName(new))
    )


class BarFactStream(TableStream):
    """Incrementally update bars with their true range and average true range (ATR)."""

    name = "bar_indicators"
    output = catalog.BAR_FACTS

    def rows(self) -> DataFrame:
        return normalize_bars(self.landing("vendor_bars"))

    def apply(self, batch: DataFrame) -> None:
        bars_table = self.table(FIRST_DELIVERIES)
        _merge_deliveries(bars_table, batch)

        # Recompute each ticker from its earliest bar in the batch, with one period of warm-up.
        start_dates = batch.groupBy("ticker").agg(F.min("trade_date").alias("start"))
        history = bars_table.read_since(
            self._first_day_needed(batch, start_dates)
        ).join(start_dates, "ticker")
        is_affected = col("trade_date") >= col("start")
        warm_up = top_k(
            history.filter(~is_affected),
            ["ticker"],
            [desc("trade_date")],
            PERIOD,
            "age",
        )
        facts = bar_facts(history.filter(is_affected).unionByName(warm_up.drop("age")))
        with cached(
            facts.join(start_dates, "ticker").filter(is_affected)
        ) as recomputed:
            self.table(self.output).replace(recomputed, recomputed.select(*BAR_DAY))

    def _first_day_needed(self, batch: DataFrame, start_dates: DataFrame) -> date:
        """Update the recent dates table and return the date to read history from.

        Only a bar that arrives more than one period late forces a full history scan.
        """

        def merge_batch_dates(existing: DataFrame) -> DataFrame:
            days = existing.unionByName(batch.select(*BAR_DAY)).distinct()
            return top_k(days, ["ticker"], [desc("trade_date")], RECENT_BARS, "age")

        recent_days_table = self.table(RECENT_DAYS)
        recent_days_table.rewrite(None, merge_batch_dates)
        has_warm_up = count_if(col("trade_date") < col("start")) >= PERIOD
        ticker_coverage = (
            recent_days_table.read()
            .join(start_dates, "ticker")
            .groupBy("ticker")
            .agg(
                F.min("trade_date").alias("first"),
                (has_warm_up | (count("*") < RECENT_BARS)).alias("known"),
            )
        )
        earliest_date, all_covered = ticker_coverage.agg(
            F.min("first"), bool_and("known")
        ).first()
        return earliest_date if all_covered else date.min


class CloseReconciliationStream(TableStream):
    """Reconcile vendor bars with external closes, in either arrival order, and flag mismatches.

    Both inputs feed one query, so that the output has a single writer and a single checkpoint.
    """

    name = "close_reconciliation"
    output = GRADED_CLOSES

    def rows(self) -> DataFrame:
        metrics = self.landing("outside_metrics", required=False)
        closes = metrics.filter(col("metric") == CLOSE_METRIC)
        deliveries = normalize_bars(self.landing("vendor_bars", required=False))
        return deliveries.unionByName(closes, allowMissingColumns=True)

    def apply(self, batch: DataFrame) -> None:
        is_bar = col("trade_date").isNotNull()
        bars_table = self.table(FIRST_DELIVERIES)
        closes_table = self.table(SEEN_CLOSES)
        _merge_deliveries(
            bars_table, batch.filter(is_bar).select(*FIRST_DELIVERIES.schema.names)
        )
        closes_table.insert_missing(batch.filter(~is_bar))

        ticker_days = batch.select("ticker", coalesce("trade_date", "metric_date"))
        with cached(ticker_days.toDF(*OBSERVATION_DAY).distinct()) as batch_keys:
            external_closes = closes_table.read_matching(batch_keys)
            vendor_bars = bars_table.read_around(batch_keys.toDF(*BAR_DAY))
            self.table(self.output).replace(
                reconcile_closes(external_closes, vendor_bars), batch_keys
            )
