"""At-the-money (ATM) implied volatility (IV) and its percentile rank over the trailing year."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, when

from strikemart import schemas
from strikemart.functions.aggregates import count_below, first_by
from strikemart.functions.dates import daily_window
from strikemart.functions.labels import first_match
from strikemart.functions.numeric import percent, round_half_away
from strikemart.operators.exposure import latest_quote_agg
from strikemart.operators.ranking import first_per_key
from strikemart.schemas import TICKER_DAY

NEAR_DAYS, MID_DAYS = 45, 90
TRAILING_DAYS, MIN_OBSERVATIONS = 365, 252


def _is_benchmark() -> Column:
    is_monthly_call = (col("option_type") == "call") & (col("series_type") == "MONTHLY")
    return is_monthly_call & (col("implied_vol") > 0)


def _atm_order(strike_col: str) -> list[str | Column]:
    return [F.abs(col(strike_col) - col("spot")), "dte", strike_col, "option_symbol"]


def atm_iv(
    facts: DataFrame, near_days: int = NEAR_DAYS, mid_days: int = MID_DAYS
) -> DataFrame:
    """Select the monthly call nearest the money per ticker-day and tenor ('NEAR', 'MID', 'FAR')."""
    tenor = first_match(
        {"NEAR": col("dte") <= near_days, "MID": col("dte") <= mid_days}, "FAR"
    )
    candidates = facts.filter(_is_benchmark()).select(
        *TICKER_DAY,
        tenor.alias("expiry_bucket"),
        "option_symbol",
        "dte",
        "spot",
        col("implied_vol").alias("iv_atm"),
        col("strike").alias("atm_strike"),
    )
    order_by = _atm_order("atm_strike")
    return first_per_key(candidates, [*TICKER_DAY, "expiry_bucket"], order_by)


def _with_trailing_rank(
    df: DataFrame, window: WindowSpec, lookback_days: int, min_obs: int
) -> DataFrame:
    """Add trailing IV statistics, percentile rank and regime.

    Rows with a null `iv_atm` do not count as observations, and get a null history, rank and regime.
    """
    trailing_window = window.rangeBetween(-lookback_days, 0)
    has_iv = col("iv_atm").isNotNull()
    metrics = df.withColumns(
        {
            "history_days": when(has_iv, count("iv_atm").over(trailing_window)),
            "lower_days": count_below("iv_atm", trailing_window),
            "iv_avg_trailing": avg("iv_atm").over(trailing_window),
            "iv_min_trailing": F.min("iv_atm").over(trailing_window),
            "iv_max_trailing": F.max("iv_atm").over(trailing_window),
        }
    )
    insufficient_history = col("history_days") < min_obs
    rank = percent(col("lower_days"), col("history_days") - 1)
    rules = {
        "INSUFFICIENT_DATA": insufficient_history,
        "IV_LOW": rank < 25,
        "IV_HIGH": rank > 75,
    }
    return metrics.withColumns(
        {
            "iv_percentile_252d": when(~insufficient_history, round_half_away(rank, 2)),
            "iv_avg_trailing": round_half_away(col("iv_avg_trailing"), 6),
            "iv_regime": when(has_iv, first_match(rules, "IV_NORMAL")),
        }
    )


def iv_percentile(
    atm: DataFrame, lookback_days: int = TRAILING_DAYS, min_obs: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Compute the IV percentile and regime per ticker and tenor over the last `lookback_days`.

    The percentile is null with fewer than `min_obs` observations. Later days never change a row.
    """
    tenor_window = daily_window("ticker", "expiry_bucket")
    return _with_trailing_rank(atm, tenor_window, lookback_days, min_obs).select(
        *schemas.IV_PERCENTILE.names
    )


def compute_spot_and_volatility(facts: DataFrame) -> DataFrame:
    """Compute spot and the `get_volatility_context` columns per ticker-day in one aggregation."""
    is_near_benchmark = _is_benchmark() & (col("dte") <= NEAR_DAYS)
    daily = facts.groupBy(*TICKER_DAY).agg(
        latest_quote_agg()["spot"].alias("spot"),
        first_by("implied_vol", *_atm_order("strike"), where=is_near_benchmark).alias(
            "iv_atm"
        ),
    )
    ranked = _with_trailing_rank(
        daily, daily_window("ticker"), TRAILING_DAYS, MIN_OBSERVATIONS
    )
    return ranked.select(*TICKER_DAY, "spot", *_volatility_context_columns())


def _volatility_context_columns() -> list[str | Column]:
    history_days = col("history_days").alias("iv_history_days")
    return ["iv_atm", "iv_percentile_252d", "iv_regime", history_days]


def filter_near_term(volatility: DataFrame) -> DataFrame:
    """Keep only the 'NEAR' tenor, which has at most one row per ticker-day."""
    return volatility.filter(col("expiry_bucket") == "NEAR")


def get_volatility_context(percentiles: DataFrame) -> DataFrame:
    """Return the near-term IV metrics shown by the position monitor and the dashboard."""
    return filter_near_term(percentiles).select(
        *TICKER_DAY, *_volatility_context_columns()
    )
