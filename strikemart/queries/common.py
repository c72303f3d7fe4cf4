"""Shared readers and layer builders for the queries."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from strikemart.functions.symbols import strike_bucket
from strikemart.operators import calendar
from strikemart.operators.bars import build_daily_bars
from strikemart.operators.chain import (
    filter_call_quotes,
    build_daily_chain,
    strike_bucket_keys,
)
from strikemart.operators.contracts import contract_facts, filter_recent_quotes
from strikemart.operators.skew import Order
from strikemart.plans.layers import LAZY_MATERIALIZER, Materializer, OptionLayers
from strikemart.schemas import CONTRACT_DAY, TICKER_DAY
from strikemart.session import estimated_bytes
from strikemart.sources import catalog
from strikemart.sources.inputs import Inputs

# For reproducibility, queries never read the system clock. Time-dependent queries take an `as_of`
# argument with these defaults: a trading day, and noon on the following day.
REPORT_DAY = date(2026, 4, 23)
CHECK_TIME = datetime(2026, 4, 24, 12, tzinfo=timezone.utc)

# Target bytes of Parquet quote data for each task to sort and aggregate.
QUOTE_BYTES_PER_TASK = 8 * 2**20


def _clustered_chain(quotes: DataFrame, cluster: Order) -> DataFrame:
    """Build the daily chain, scaling the partition count with input size to bound task size.

    Spark sizes tasks by compressed bytes, but sorts and hash tables need many times more memory.
    """
    num_partitions = estimated_bytes(quotes) // QUOTE_BYTES_PER_TASK + 1
    cores = quotes.sparkSession.sparkContext.defaultParallelism
    return build_daily_chain(
        quotes, cluster, num_partitions if num_partitions > cores else None
    )


def read_unfiltered_chain(spark: SparkSession, folder: str) -> DataFrame:
    """Read the daily chain for reports that keep invalid symbols, which skew strike buckets."""
    return build_daily_chain(Inputs(spark, folder).quotes, CONTRACT_DAY)


def build_market_layers(
    spark: SparkSession, folder: str, cluster: Order | None = None
) -> OptionLayers:
    """Build the options mart layers without positions, for metrics that do not depend on them.

    Quotes are shuffled once: by `cluster` if given, otherwise by each day's strike buckets.
    """
    return OptionLayers(
        _clustered_chain(Inputs(spark, folder).quotes, cluster or strike_bucket_keys())
    )


def build_position_layers(
    spark: SparkSession,
    folder: str,
    keep: Materializer = LAZY_MATERIALIZER,
    cluster: Order | None = None,
) -> OptionLayers:
    """Build the options mart layers, including held positions."""
    chain = keep(catalog.CHAIN, build_market_layers(spark, folder, cluster).chain)
    return OptionLayers(chain, Inputs(spark, folder).positions, keep)


def build_call_layers(spark: SparkSession, folder: str) -> OptionLayers:
    """Build the options mart layers from calls only, which is all the volatility layers need."""
    inputs = Inputs(spark, folder)
    return OptionLayers(
        build_daily_chain(filter_call_quotes(inputs.quotes), strike_bucket_keys()),
        inputs.positions,
    )


def build_facts_by_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Build facts clustered by ticker-day, expiry and strike bucket, as needed for max pain."""
    return build_market_layers(
        spark, folder, [*TICKER_DAY, col("expiry"), strike_bucket()]
    ).facts


def build_recent_facts(
    spark: SparkSession, folder: str, lookback_days: int = 0
) -> DataFrame:
    """Build facts covering each ticker's latest day and the preceding `lookback_days`."""
    return contract_facts(
        build_daily_chain(
            filter_recent_quotes(Inputs(spark, folder).quotes, lookback_days)
        )
    )


def read_deduplicated_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return one bar per ticker and day, matching what the bar load would store."""
    return build_daily_bars(Inputs(spark, folder).vendor_bars)


def trading_days(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trading calendar without event flags."""
    return calendar.with_trading_days(
        calendar.build_date_spine(spark), Inputs(spark, folder).holidays
    )


def event_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """Build the trading calendar with event flags."""
    inputs = Inputs(spark, folder)
    return calendar.build_trading_calendar(
        calendar.build_date_spine(spark), inputs.holidays, inputs.events
    )
