"""Queries for signal studies, pricing models and machine learning models."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from strikemart.models.flip_forecast import forecast_flips
from strikemart.models.gamma_imputation import impute_gamma
from strikemart.models.pull_anomalies import score_pulls
from strikemart.models.regime_clusters import cluster_regimes
from strikemart.operators import indicators, pricing, studies, trend, zero_gamma
from strikemart.operators.exposure import compute_daily_totals
from strikemart.queries.bars import TRAILING_RANK_BARS, bar_regime
from strikemart.queries.common import (
    build_call_layers,
    event_calendar,
    read_deduplicated_bars,
    build_market_layers,
    read_unfiltered_chain,
)
from strikemart.sources.inputs import Inputs
from strikemart.sources.scratch import materialize, scratch_folder

# Train/test split: models are trained on earlier dates and evaluated from this date onward.
HOLDOUT_START = date(2026, 3, 1)


def market_breadth(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate dealer gamma and put/call ratios across tickers, per day and asset class."""
    daily_totals = compute_daily_totals(build_market_layers(spark, folder).facts)
    return studies.market_breadth(daily_totals, Inputs(spark, folder).instruments)


def gex_regime_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Split each ticker's history into streaks of consecutive days in the same gamma regime."""
    daily_totals = compute_daily_totals(build_market_layers(spark, folder).facts)
    return trend.gex_regime_spells(trend.with_gex_regime(daily_totals))


def alert_outcomes(spark: SparkSession, folder: str) -> DataFrame:
    """Measure spot moves 1, 5 and 20 days after each type of gamma alert."""
    return studies.alert_outcomes(
        compute_daily_totals(build_market_layers(spark, folder).facts)
    )


def max_pain_at_expiry(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate whether spot converged to the max pain strike of each past expiry."""
    return studies.max_pain_at_expiry(build_market_layers(spark, folder).facts)


def event_iv_study(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each ticker's near-term implied volatility before and after each event type."""
    return studies.event_iv_study(
        build_call_layers(spark, folder).atm_iv, event_calendar(spark, folder)
    )


def implied_vs_realized(spark: SparkSession, folder: str) -> DataFrame:
    """Compare implied and realised volatility, alongside the bar regime."""
    bars = materialize(read_deduplicated_bars(spark, folder))
    return studies.implied_vs_realized(
        build_call_layers(spark, folder).atm_iv,
        indicators.compute_realized_volatility(bars),
        indicators.bar_regime(indicators.bar_facts(bars), TRAILING_RANK_BARS),
    )


def implied_vol_solve(spark: SparkSession, folder: str) -> DataFrame:
    """Solve for each fact row's implied volatility from its mid price."""
    return pricing.build_solved_iv_report(build_market_layers(spark, folder).facts)


def iv_smile_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the level, slope and curvature of the volatility smile per ticker-day and expiry."""
    return pricing.iv_smile_fit(build_market_layers(spark, folder).facts)


def zero_gamma_level(spark: SparkSession, folder: str) -> DataFrame:
    """Find the price near spot at which each ticker-day's net gamma exposure would change sign."""
    return zero_gamma.compute_zero_gamma_level(build_market_layers(spark, folder).facts)


def gex_flip_forecast(
    spark: SparkSession, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Predict the probability that each ticker's gamma exposure flips sign on its next day."""
    model_path = f"{scratch_folder(spark, 'model')}/flip_forecast"
    return forecast_flips(build_market_layers(spark, folder).facts, start, model_path)


def gamma_imputation(
    spark: SparkSession, folder: str, start: date = HOLDOUT_START
) -> DataFrame:
    """Predict gamma for fact rows where it is missing, and for holdout rows where it is known."""
    model_path = f"{scratch_folder(spark, 'model')}/gamma"
    return impute_gamma(build_market_layers(spark, folder).facts, start, model_path)


def bar_regime_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster bars into four market regimes for comparison with the four rule-based regimes."""
    return cluster_regimes(bar_regime(spark, folder))


def pull_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score each daily pull against the ticker's recent pulls and identify anomalous metrics."""
    return score_pulls(read_unfiltered_chain(spark, folder))
