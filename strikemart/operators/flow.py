"""Classify option flow per contract and day from volume and changes in open interest."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, try_divide, when

from strikemart import schemas
from strikemart.functions.aggregates import first_by, sum_by_option_type, sum_where
from strikemart.functions.dates import daily_window
from strikemart.functions.labels import first_match
from strikemart.functions.numeric import round_half_away
from strikemart.operators.dealing import Partitioner, undealt
from strikemart.operators.skew import get_local_group_keys
from strikemart.schemas import CONTRACT, TICKER_DAY

ALERT_LABELS = ["UNUSUAL_FLOW", "POSITION_BUILD"]


def with_flow_label(
    facts: DataFrame,
    min_volume: int = 500,
    oi_ratio: float = 0.5,
    min_oi_increase: int = 100,
) -> DataFrame:
    """Add `previous_date`, `oi_delta_1d` and the label. All are null on a contract's first fact."""
    contract_window = daily_window(*get_local_group_keys(facts, CONTRACT))
    volume = col("volume")
    open_interest = col("open_interest")
    oi_delta = col("oi_delta_1d")
    with_deltas = facts.withColumns(
        {
            "previous_date": lag("pull_date").over(contract_window),
            "oi_delta_1d": open_interest.cast("bigint")
            - lag(open_interest).over(contract_window),
        }
    )
    rules = {
        "UNUSUAL_FLOW": (volume >= min_volume) & (volume >= open_interest * oi_ratio),
        "POSITION_BUILD": oi_delta >= min_oi_increase,
        "TRADING_CHURN": (volume > 0) & (oi_delta <= 0),
    }
    label = when(oi_delta.isNotNull(), first_match(rules, "NORMAL"))
    return with_deltas.withColumn("flow_pressure_label", label)


def flow_pressure(
    facts: DataFrame,
    min_volume: int = 500,
    oi_ratio: float = 0.5,
    min_oi_increase: int = 100,
    deal: Partitioner = undealt,
) -> DataFrame:
    """Label every fact after a contract's first, and add delta- and gamma-weighted volume."""
    weighted = {
        f"{greek}_weighted_volume": col("volume") * F.abs(coalesce(greek, lit(0.0)))
        for greek in ("delta", "gamma")
    }
    return (
        with_flow_label(
            deal(facts.withColumns(weighted), CONTRACT),
            min_volume,
            oi_ratio,
            min_oi_increase,
        )
        .filter(col("oi_delta_1d").isNotNull())
        .select(*schemas.FLOW_PRESSURE.names)
    )


def flow_summary(flow: DataFrame, high: int = 5, moderate: int = 2) -> DataFrame:
    """Aggregate flow per ticker-day and classify it by the count of unusual-flow contracts."""
    is_unusual = col("flow_pressure_label") == "UNUSUAL_FLOW"
    is_position_build = col("flow_pressure_label") == "POSITION_BUILD"
    top_build_strike = first_by(
        "strike", -col("oi_delta_1d"), "strike", where=is_position_build
    )
    daily_totals = flow.groupBy(*TICKER_DAY).agg(
        F.count("*").alias("total_contracts"),
        F.sum("volume").alias("total_volume"),
        sum_by_option_type("call", "volume").alias("call_volume"),
        sum_by_option_type("put", "volume").alias("put_volume"),
        count_if(is_unusual).alias("unusual_flow_count"),
        sum_where(is_unusual, "volume").alias("unusual_flow_volume"),
        sum_where(is_unusual, "delta_weighted_volume").alias("unusual_delta_volume"),
        count_if(is_position_build).alias("position_build_count"),
        sum_where(is_position_build, "oi_delta_1d").alias("position_build_oi_delta"),
        top_build_strike.alias("top_build_strike"),
    )
    count = col("unusual_flow_count")
    signal_rules = {
        "HIGH_ACTIVITY": count >= high,
        "MODERATE_ACTIVITY": count >= moderate,
    }
    return daily_totals.withColumns(
        {
            "volume_call_put_ratio": round_half_away(
                try_divide("call_volume", "put_volume"), 2
            ),
            "flow_signal": first_match(signal_rules, "NORMAL"),
        }
    ).select(*schemas.FLOW_SUMMARY.names)
