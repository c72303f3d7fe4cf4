"""Queries for the bar mart layers."""

from collections.abc import Iterable
from itertools import product

from pyspark.sql import DataFrame, SparkSession

from strikemart.operators import bars, indicators
from strikemart.operators.indicators import RegimeSettings
from strikemart.queries.common import read_deduplicated_bars
from strikemart.schemas import BAR_DAY
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import materialize

TRAILING_RANK_BARS = 60
# Each period at 0.5x, 1x and 2x its default, with thresholds on either side of the defaults.
SWEEP_GRID = tuple(
    RegimeSettings(*trend_params, *rank_thresholds)
    for *trend_params, rank_thresholds in product(
        (7, 14, 28), (7, 14, 28), (20, 25, 30), ((25, 75), (10, 90))
    )
)


def bar_normalize(spark: SparkSession, folder: str) -> DataFrame:
    """Return every valid vendor bar record, normalized to the mart's column names."""
    return bars.normalize_bars(Inputs(spark, folder).vendor_bars)


def bar_revisions(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored bars that the vendor has since revised."""
    return bars.bar_revisions(bar_normalize(spark, folder))


def true_range(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's unrounded true range."""
    true_ranges = indicators.with_true_range(read_deduplicated_bars(spark, folder))
    return true_ranges.select(*BAR_DAY, "high", "low", "close", "tr")


def atr(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's unrounded average true range (ATR)."""
    return indicators.with_atr(read_deduplicated_bars(spark, folder)).select(
        *BAR_DAY, "atr14"
    )


def bar_facts(spark: SparkSession, folder: str) -> DataFrame:
    """Build the bar fact table, including true range and ATR."""
    return indicators.bar_facts(read_deduplicated_bars(spark, folder))


def directional_index(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each bar's directional movement (+DM/-DM), indicators (+DI/-DI), DX and ADX."""
    indicator_cols = ["plus_dm", "minus_dm", "plus_di", "minus_di", "dx", "adx14"]
    return indicators.with_adx(bar_facts(spark, folder)).select(
        *BAR_DAY, *indicator_cols
    )


def adx(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's close and average directional index (ADX)."""
    return indicators.with_adx(bar_facts(spark, folder)).select(
        *BAR_DAY, "close", "adx14"
    )


def atr_percentile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each bar's ATR and its percentile rank over the ticker's full history."""
    ranked = indicators.with_atr_percentile(bar_facts(spark, folder))
    return ranked.select(*BAR_DAY, "atr14", "atr_percentile_60d")


def bar_regime(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each bar's regime as trend or range, as published in the bar mart."""
    return indicators.bar_regime(bar_facts(spark, folder))


def bar_regime_trailing(spark: SparkSession, folder: str) -> DataFrame:
    """Classify regimes using a trailing volatility rank, so later bars never restate a label."""
    return indicators.bar_regime(bar_facts(spark, folder), TRAILING_RANK_BARS)


def bar_regime_sweep(
    spark: SparkSession, folder: str, grid: Iterable[RegimeSettings] = SWEEP_GRID
) -> DataFrame:
    """Measure the sensitivity of each ticker's regime labels to the five regime settings."""
    return indicators.sweep_regime_settings(
        materialize(read_deduplicated_bars(spark, folder)), grid
    )


def wilder_indicators(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ATR and ADX using Wilder's recursive smoothing."""
    return indicators.wilder_indicators(read_deduplicated_bars(spark, folder))
