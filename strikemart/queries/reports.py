"""Queries for top-N rankings, control totals and load status."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strikemart.operators import calendar, load_log, market, ranking, reports, trend
from strikemart.operators.chain import build_daily_chain
from strikemart.operators.contracts import build_latest_chain, contract_facts
from strikemart.operators.exposure import aggregate_by_strike
from strikemart.operators.flow import flow_pressure
from strikemart.queries.common import (
    REPORT_DAY,
    build_position_layers,
    build_market_layers,
    build_recent_facts,
    trading_days,
    read_unfiltered_chain,
)
from strikemart.schemas import CONTRACT
from strikemart.sources.inputs import Inputs


def latest_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the option chain for each ticker's latest date."""
    return build_daily_chain(ranking.latest_rows(Inputs(spark, folder).quotes))


def top_gex_strikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top five strike/expiry pairs by gamma exposure on each ticker's latest date."""
    return reports.top_gex_strikes(
        aggregate_by_strike(build_recent_facts(spark, folder))
    )


def top_flow_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five largest flow alerts on each ticker's latest date."""
    recent_facts = contract_facts(build_latest_chain(Inputs(spark, folder).quotes, 2))
    return reports.top_flow_alerts(flow_pressure(recent_facts))


def oi_leaders(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top ten strikes by open interest on each ticker's latest date."""
    return reports.oi_leaders(build_recent_facts(spark, folder))


def latest_gex_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's latest gamma regime and rolling metrics."""
    return trend.latest_gex_trend(build_market_layers(spark, folder).trend)


def upcoming_events(
    spark: SparkSession, folder: str, as_of: date = REPORT_DAY
) -> DataFrame:
    """Return the market events in the next fourteen days from `as_of`."""
    return calendar.upcoming_events(Inputs(spark, folder).events, as_of)


def series_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count fact rows by ticker and series type."""
    return reports.series_counts(build_position_layers(spark, folder).facts)


def oi_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Sum put and call open interest over each ticker's full history."""
    return reports.oi_totals(build_market_layers(spark, folder).facts)


def symbol_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Count all quotes and those with unparseable symbols, by ticker and symbol length."""
    return reports.symbol_profile(read_unfiltered_chain(spark, folder))


def unparsed_symbols(spark: SparkSession, folder: str) -> DataFrame:
    """Return each ticker's top twenty quotes with unparseable symbols, by open interest."""
    return reports.unparsed_symbols(Inputs(spark, folder).quotes)


def activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Roll up each ticker's trading-day activity by month, quarter and year."""
    facts = build_market_layers(spark, folder, CONTRACT).facts
    return reports.activity_rollup(facts, trading_days(spark, folder))


def approx_iv_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate market-wide implied volatility quantiles per day and month."""
    return market.estimate_iv_quantiles(build_market_layers(spark, folder).facts)


def approx_distinct_contracts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the number of distinct contracts listed and traded per month."""
    return market.estimate_distinct_contracts(Inputs(spark, folder).quotes)


def approx_heavy_strikes(spark: SparkSession, folder: str) -> DataFrame:
    """Find heavy-hitter strikes that account for at least 0.5% of monthly market volume."""
    return market.find_heavy_hitter_strikes(build_market_layers(spark, folder).facts)


def load_retry_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Return the incomplete loads that must be retried."""
    return load_log.load_retry_plan(Inputs(spark, folder).load_log)


def load_health(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise load outcomes, row counts, durations and timeouts per day and source."""
    return load_log.load_health(Inputs(spark, folder).load_log)
