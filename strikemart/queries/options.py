"""Queries for the options mart layers, from the daily chain through volatility and flow."""

from pyspark.sql import DataFrame, SparkSession

from strikemart.operators import calendar, chain, contracts, exposure, max_pain
from strikemart.queries.common import (
    build_call_layers,
    event_calendar,
    build_facts_by_expiry,
    build_position_layers,
    build_market_layers,
    read_unfiltered_chain,
)
from strikemart.schemas import CONTRACT, CONTRACT_DAY
from strikemart.sources.inputs import Inputs


def occ_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Return the daily chain: the latest quote per contract-day, with its OCC symbol decoded."""
    return read_unfiltered_chain(spark, folder)


def repull_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find changes in open interest, volume or spot between same-day pulls."""
    return chain.repull_changes(Inputs(spark, folder).quotes)


def contract_lifecycle(spark: SparkSession, folder: str) -> DataFrame:
    """Return first and last seen dates, first trade, peak open interest and volume per contract."""
    return chain.contract_lifecycle(build_market_layers(spark, folder, CONTRACT).chain)


def contract_filter(spark: SparkSession, folder: str) -> DataFrame:
    """Return the quotes eligible for the fact table, with the columns used to filter them."""
    eligible_quotes = contracts.filter_contracts(
        build_market_layers(spark, folder).chain
    )
    return eligible_quotes.select(
        *CONTRACT_DAY, "expiry", "strike", "spot", "open_interest", "dte"
    )


def gex_contribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's signed dollar gamma and the columns it is computed from."""
    input_cols = ["option_type", "gamma", "open_interest", "spot"]
    return build_market_layers(spark, folder).facts.select(
        *CONTRACT_DAY, *input_cols, "gex_contribution"
    )


def series_classify(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each fact row's series as a held warrant expiry, long-dated or monthly."""
    return build_position_layers(spark, folder).facts.select(
        *CONTRACT_DAY, "expiry", "dte", "series_type"
    )


def contract_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the fact table with mid price, days to expiry, gamma exposure and series type."""
    return build_position_layers(spark, folder).facts


def date_spine(spark: SparkSession, folder: str) -> DataFrame:
    """Build a calendar date spine over each ticker's history so charts can show gaps."""
    return calendar.build_ticker_spine(Inputs(spark, folder).quotes)


def calendar_roles(spark: SparkSession, folder: str) -> DataFrame:
    """Return each fact row's trade-date and expiry calendar flags, and trading days to expiry."""
    facts = build_market_layers(spark, folder).facts
    return calendar.calendar_roles(facts, event_calendar(spark, folder))


def strike_gex(spark: SparkSession, folder: str) -> DataFrame:
    """Compute gamma exposure per strike and expiry, ranked within each ticker-day."""
    return build_position_layers(spark, folder).strike_gex


def daily_spot(spark: SparkSession, folder: str) -> DataFrame:
    """Return one spot price per ticker-day and the count of distinct spots after re-pulls."""
    return exposure.daily_spot(build_market_layers(spark, folder).facts)


def daily_net_gex(spark: SparkSession, folder: str) -> DataFrame:
    """Compute net gamma exposure and the strike with the largest exposure per ticker-day."""
    return exposure.daily_net_gex(
        exposure.aggregate_by_strike(build_market_layers(spark, folder).facts)
    )


def put_call_ratio(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the put/call open interest ratio per ticker-day."""
    return exposure.put_call_ratio(build_market_layers(spark, folder).facts)


def top_oi_strikes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top three strikes by open interest per ticker-day."""
    return exposure.top_oi_strikes(build_market_layers(spark, folder).facts)


def max_pain_by_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Find the strike that minimises the payout to option holders, per ticker-day and expiry."""
    return max_pain.max_pain_by_expiry(build_facts_by_expiry(spark, folder))


def max_pain_nearest(spark: SparkSession, folder: str) -> DataFrame:
    """Compute max pain for each ticker-day's front expiry."""
    return max_pain.max_pain_nearest(build_market_layers(spark, folder).facts)


def daily_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return spot, max pain, GEX, put/call ratio and top open interest strikes per ticker-day."""
    return build_market_layers(spark, folder).snapshot


def gex_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Compute moving averages, daily changes and the gamma regime per ticker-day."""
    return build_market_layers(spark, folder).trend


def gex_flip_alert(spark: SparkSession, folder: str) -> DataFrame:
    """Flag whether gamma exposure flipped sign, worsened or changed regime on each ticker-day."""
    return build_market_layers(spark, folder).alerts


def atm_iv(spark: SparkSession, folder: str) -> DataFrame:
    """Return the at-the-money call and its implied volatility per ticker-day and tenor."""
    return build_call_layers(spark, folder).atm_iv


def iv_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the trailing one-year percentile of at-the-money implied volatility."""
    return build_call_layers(spark, folder).iv_percentile


def flow_pressure(spark: SparkSession, folder: str) -> DataFrame:
    """Label each contract-day as unusual flow, position build, churn or normal."""
    return build_position_layers(spark, folder, cluster=CONTRACT).flow


def flow_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return flow totals and the activity level per ticker-day."""
    return build_market_layers(spark, folder, CONTRACT).flow_summary
