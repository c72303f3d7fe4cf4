"""Reconcile mart metrics against values published by external sources."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, max_by, struct, when

from strikemart.functions.labels import first_match
from strikemart.functions.numeric import PRICE_EPSILON
from strikemart.operators.skew import can_broadcast, join_lookup, spread

CLOSE_METRIC = "daily_close"
OBSERVATION_DAY = ["ticker", "metric_date"]

_OBSERVATION_KEY = [*OBSERVATION_DAY, "metric", "source_name"]


def _reconciliation_status(
    value: Column, tolerance: Column, is_error: Column
) -> Column:
    matches = F.abs(value - col("outside_value")) <= tolerance + PRICE_EPSILON
    return first_match(
        {"unavailable": matches.isNull(), "pass": matches, "error": is_error}, "warn"
    )


def _select_closes(bars: DataFrame) -> DataFrame:
    return bars.select("ticker", col("trade_date").alias("metric_date"), "close")


def build_mart_metrics(snapshot: DataFrame, bars: DataFrame) -> DataFrame:
    """Combine both marts' daily metrics in long format: one row per ticker, day and metric."""
    option_metrics = snapshot.withColumnsRenamed(
        {"pull_date": "metric_date", "max_pain_strike": "max_pain"}
    ).unpivot(
        OBSERVATION_DAY, ["max_pain", "pc_ratio", "net_gex"], "metric", "mart_value"
    )
    closes = _select_closes(bars).withColumnRenamed("close", "mart_value")
    return option_metrics.unionByName(closes.withColumn("metric", lit(CLOSE_METRIC)))


def reconcile(
    metrics: DataFrame, observations: DataFrame, rules: DataFrame
) -> DataFrame:
    """Compare each mart value with the source's latest value, under every rule for its metric.

    The status is 'unavailable' if either value is missing or the tolerance is waived (null).
    Every metric is a hot key, so the rules are joined as a lookup.
    """
    latest_value = max_by("outside_value", struct("received_at", "observation_id"))
    external = (
        observations.filter(col("outside_value").isNotNull())
        .groupBy(*_OBSERVATION_KEY)
        .agg(latest_value.alias("outside_value"))
    )
    scale = when(col("kind") == "relative", F.abs("outside_value")).otherwise(1.0)
    is_error = col("severity") == "error"
    status = _reconciliation_status(
        col("mart_value"), col("tolerance") * scale, is_error
    )
    checks = join_lookup(metrics, rules, ["metric"], "inner")
    if not can_broadcast(external):
        checks, external = (
            spread(df, *_OBSERVATION_KEY, like=metrics) for df in (checks, external)
        )
    return checks.join(external, _OBSERVATION_KEY, "left").select(
        "rule_id",
        *_OBSERVATION_KEY,
        "mart_value",
        "outside_value",
        status.alias("status"),
    )


def reconcile_closes(
    observations: DataFrame, bars: DataFrame, tolerance: float = 0.001
) -> DataFrame:
    """Reconcile every published close with a matching bar, including duplicates and corrections."""
    status = _reconciliation_status(
        col("close"), F.abs("outside_value") * tolerance, lit(False)
    )
    return (
        observations.filter(col("metric") == CLOSE_METRIC)
        .join(_select_closes(bars), OBSERVATION_DAY)
        .select(
            "observation_id",
            *OBSERVATION_DAY,
            "source_name",
            "outside_value",
            "close",
            status.alias("status"),
        )
    )
