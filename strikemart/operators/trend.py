"""Day-over-day gamma exposure (GEX) trends per ticker: regimes, alerts and streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lag,
    lead,
    max_by,
    min_by,
    struct,
    when,
)

from strikemart import schemas
from strikemart.functions.dates import daily_window
from strikemart.functions.labels import first_match
from strikemart.functions.numeric import gex_sign
from strikemart.operators.skew import spread
from strikemart.operators.snapshot import max_pain_distance

TREND_DAYS = 5


def with_gex_regime(daily: DataFrame, lookback_days: int = TREND_DAYS) -> DataFrame:
    """Add trailing averages, deltas and `gex_regime` to rows with spot, GEX and put/call ratio.

    Averages cover the current date and the preceding `lookback_days`, however few of those dates
    have data. Deltas are relative to the previous row, regardless of its age.
    """
    ticker_window = daily_window("ticker")
    trailing_window = ticker_window.rangeBetween(-lookback_days, 0)
    averages = {
        f"{c}_avg_5d": avg(c).over(trailing_window)
        for c in ("net_gex", "spot", "pc_ratio")
    }
    deltas = {
        f"{c}_delta_1d": col(c) - lag(c).over(ticker_window)
        for c in ("net_gex", "spot")
    }
    metrics = daily.withColumns(
        {**averages, **deltas, "trailing_days": count("*").over(trailing_window)}
    )

    sign = gex_sign(col("net_gex"))
    is_expanding = gex_sign(col("net_gex") - col("net_gex_avg_5d")) == sign
    rules = {
        "POSITIVE_EXPANDING": (sign > 0) & is_expanding,
        "POSITIVE_STABLE": sign > 0,
        "NEGATIVE_EXPANDING": (sign < 0) & is_expanding,
        "NEGATIVE_STABLE": sign < 0,
    }
    return metrics.withColumn("gex_regime", first_match(rules, "NEUTRAL"))


def gex_trend(snapshot: DataFrame, lookback_days: int = TREND_DAYS) -> DataFrame:
    """Build the trend table: apply `with_gex_regime` to the snapshot and add max pain distance."""
    partitioned = spread(snapshot, "ticker")
    trend = with_gex_regime(partitioned, lookback_days).withColumn(
        "max_pain_distance_pct", max_pain_distance()
    )
    return trend.select(*schemas.GEX_TREND.names)


def with_gex_alert(trend: DataFrame, min_days: int = 2) -> DataFrame:
    """Add `alert_type`, and keep the days whose trailing window has at least `min_days` rows.

    Lagged values are computed before filtering, so a dropped day still counts as a previous day.
    """
    ticker_window = daily_window("ticker")
    lagged = trend.withColumns(
        {
            f"prev_{name}": lag(name).over(ticker_window)
            for name in ("net_gex", "gex_regime")
        }
    )
    prev_sign = gex_sign(col("prev_net_gex"))
    sign = gex_sign(col("net_gex"))
    rules = {
        "GEX_FLIP_POSITIVE": (prev_sign < 0) & (sign > 0),
        "GEX_FLIP_NEGATIVE": (prev_sign > 0) & (sign < 0),
        "NEGATIVE_GEX_WORSENING": (sign < 0) & (gex_sign(col("net_gex_delta_1d")) < 0),
        "REGIME_CHANGE": col("gex_regime") != col("prev_gex_regime"),
    }
    eligible_days = lagged.filter(col("trailing_days") >= min_days)
    return eligible_days.withColumn("alert_type", first_match(rules, "NO_ALERT"))


def gex_flip_alert(trend: DataFrame, min_days: int = 2) -> DataFrame:
    """Build the alert table: sign flips, worsening negative exposure and regime changes."""
    return with_gex_alert(trend, min_days).select(*schemas.GEX_FLIP_ALERT.names)


def latest_gex_trend(trend: DataFrame) -> DataFrame:
    """Return the latest trend row for each ticker, with the row count of its history."""
    metrics = struct(
        "pull_date",
        "gex_regime",
        "net_gex",
        "net_gex_avg_5d",
        "spot",
        "spot_avg_5d",
        "max_pain_distance_pct",
    )
    # A window would sort and buffer each ticker's history again; an aggregate keeps only one row.
    latest = trend.groupBy("ticker").agg(
        max_by(metrics, "pull_date").alias("last"), count("*").alias("history_rows")
    )
    return latest.select("ticker", "last.*", "history_rows")


def gex_regime_spells(trend: DataFrame) -> DataFrame:
    """Return one row per streak of the same regime. Missing days do not break a streak."""
    ticker_window = daily_window("ticker")
    is_streak_start = ~col("gex_regime").eqNullSafe(
        lag("gex_regime").over(ticker_window)
    )
    running_window = ticker_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    streaks = (
        trend.withColumn("start_date", when(is_streak_start, col("pull_date")))
        .withColumn("start_date", F.max("start_date").over(running_window))
        .groupBy("ticker", "start_date")
        .agg(
            F.max("pull_date").alias("end_date"),
            F.max("gex_regime").alias("gex_regime"),
            count("*").alias("observations"),
            min_by("spot", "pull_date").alias("start_spot"),
            max_by("spot", "pull_date").alias("end_spot"),
            avg("net_gex").alias("mean_net_gex"),
        )
    )
    next_regime = lead("gex_regime").over(daily_window("ticker", date="start_date"))
    return streaks.withColumn("next_regime", next_regime)
