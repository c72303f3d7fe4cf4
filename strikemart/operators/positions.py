"""Warrant and share position valuation: intrinsic value, mark-to-market and lifecycle metrics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    datediff,
    expr,
    get,
    lag,
    lead,
    lit,
    struct,
    when,
)

from strikemart import schemas
from strikemart.functions.aggregates import first_by
from strikemart.functions.dates import daily_window
from strikemart.functions.labels import first_match
from strikemart.functions.numeric import percent, meets_price_threshold
from strikemart.operators.skew import fan_out_join, join_lookup, get_local_group_keys
from strikemart.schemas import POSITION_DAY, TICKER_DAY

# Spot thresholds, as multiples of the strike, for near the money and safely in the money.
NEAR_MONEY = 0.9
IN_THE_MONEY_MILESTONE = 1.05

_HELD_CONTRACT_KEY = ["ticker", "warrant_expiry", "warrant_strike"]
_HELD_CONTRACT_DAY = [*_HELD_CONTRACT_KEY, "pull_date"]
_GREEKS = ("delta", "theta", "vega")


def compute_position_values(
    daily: DataFrame, positions: DataFrame, how: str = "inner"
) -> DataFrame:
    """Value each position on every day its ticker has a `spot`, including days after expiry.

    Preserves all columns of `daily`. With `how="left"`, also keeps tickers without positions.
    """
    spot = col("spot")
    strike = col("warrant_strike")
    is_held = col("position_id").isNotNull()
    dte = datediff("warrant_expiry", "pull_date")
    intrinsic_value = when(spot < strike, 0.0).otherwise(spot - strike) * col(
        "warrant_qty"
    )
    share_value = spot * col("share_qty")
    moneyness = {
        "ITM": spot >= strike,
        "NEAR_MONEY": meets_price_threshold(spot, NEAR_MONEY, strike),
    }
    return fan_out_join(daily, positions, ["ticker"], how).withColumns(
        {
            "dte": dte,
            "intrinsic_total": intrinsic_value,
            "moneyness_pct": percent(spot - strike, strike, 2),
            "distance_to_strike_pct": percent(strike - spot, spot, 2),
            "moneyness": first_match({**moneyness, "OTM": is_held}),
            "theta_regime": first_match(
                {"LOW": dte > 120, "MEDIUM": dte > 60, "HIGH": is_held}
            ),
            "share_position_value": share_value,
            "total_position_value": intrinsic_value + share_value,
        }
    )


def position_monitor(daily: DataFrame, positions: DataFrame) -> DataFrame:
    """Build the monitor table from ticker-days with a spot and `get_volatility_context` columns."""
    return compute_position_values(daily, positions).select(
        *schemas.POSITION_MONITOR.names
    )


def filter_held_calls(df: DataFrame, positions: DataFrame) -> DataFrame:
    """Filter decoded quotes or facts to calls matching a position's ticker, expiry and strike."""
    join_keys = ["ticker", "expiry", "strike"]
    held_contracts = positions.select(*_HELD_CONTRACT_KEY).toDF(*join_keys).distinct()
    calls = df.filter(col("option_type") == "call")
    flagged = join_lookup(
        calls, held_contracts.withColumn("_held", lit(True)), join_keys
    )
    return flagged.filter("_held").select(*df.columns)


def compute_contract_marks(facts: DataFrame, positions: DataFrame) -> DataFrame:
    """Compute the daily `warrant_mark` and `prior_mark` for each distinct held contract."""
    renames = {"expiry": "warrant_expiry", "strike": "warrant_strike"}
    calls = filter_held_calls(facts, positions).withColumnsRenamed(renames)
    mark = coalesce("mid_price", "theo", "last_trade_price").alias("warrant_mark")
    # Deduplicate to the first symbol per day. Both windows partition by contract to share a shuffle.
    dedup_window = Window.partitionBy(*_HELD_CONTRACT_KEY).orderBy(
        "pull_date", "option_symbol"
    )
    day = struct("pull_date")
    return (
        calls.withColumn("_again", day.eqNullSafe(lag(day).over(dedup_window)))
        .filter(~col("_again"))
        .select(*_HELD_CONTRACT_DAY, "spot", "dte", "implied_vol", *_GREEKS, mark)
        .withColumn(
            "prior_mark", lag("warrant_mark").over(daily_window(*_HELD_CONTRACT_KEY))
        )
    )


def _mtm_columns() -> dict[str, Column]:
    quantity = col("warrant_qty")
    market_value = col("warrant_mark") * quantity
    prior_value = col("prior_mark") * quantity
    return {
        "warrant_market_value": market_value,
        "prior_market_value": prior_value,
        "daily_unrealized_pnl": market_value - coalesce(prior_value, lit(0.0)),
        **{f"position_{greek}": col(greek) * quantity for greek in _GREEKS},
    }


def position_mtm(marks: DataFrame, positions: DataFrame) -> DataFrame:
    """Mark each position to market using the listed call with the same strike and expiry.

    `marks` comes from `compute_contract_marks`. A warrant covers one share, so no contract
    multiplier applies. Without a prior value (e.g. on the first day), daily P&L equals the full
    market value.
    """
    mtm = fan_out_join(marks, positions, _HELD_CONTRACT_KEY).withColumns(_mtm_columns())
    return mtm.select(*schemas.POSITION_MTM.names)


def with_marks(df: DataFrame, marks: DataFrame) -> DataFrame:
    """Add the `position_mtm` metrics to daily position rows where a mark exists."""
    warrant_marks = marks.drop("spot", "dte").withColumnRenamed(
        "implied_vol", "warrant_iv"
    )
    return df.join(
        warrant_marks, get_local_group_keys(warrant_marks, _HELD_CONTRACT_DAY), "left"
    ).withColumns(_mtm_columns())


def compute_pnl_attribution(marks: DataFrame, positions: DataFrame) -> DataFrame:
    """Attribute each change in a position's market value to delta, theta, vega and a residual.

    Uses the Greeks of the previous mark, regardless of its age. Vega is per percentage point of
    volatility. A position's first mark produces no row, and missing inputs give null components.
    """
    state = struct("pull_date", "spot", "implied_vol", *_GREEKS)
    lagged = marks.withColumn(
        "before", lag(state).over(daily_window(*_HELD_CONTRACT_KEY))
    )
    prior, mtm_cols = col("before"), _mtm_columns()
    elapsed_days = datediff("pull_date", prior["pull_date"])
    delta, theta, vega = (prior[greek] * col("warrant_qty") for greek in _GREEKS)
    pnl_df = fan_out_join(
        lagged.filter(prior.isNotNull()), positions, _HELD_CONTRACT_KEY
    ).select(
        *POSITION_DAY,
        "ticker",
        elapsed_days.alias("days"),
        (mtm_cols["warrant_market_value"] - mtm_cols["prior_market_value"]).alias(
            "pnl"
        ),
        (delta * (col("spot") - prior["spot"])).alias("delta_pnl"),
        (theta * elapsed_days).alias("theta_pnl"),
        (vega * 100 * (col("implied_vol") - prior["implied_vol"])).alias("vega_pnl"),
    )
    return pnl_df.withColumn(
        "unexplained_pnl", expr("pnl - delta_pnl - theta_pnl - vega_pnl")
    )


def _spot_milestone_aggs() -> dict[str, Column]:
    day, spot = col("pull_date"), col("spot")
    return {
        "first_observed_date": F.min(day),
        "peak_spot_date": first_by(day, -spot, day),
        "peak_spot": F.max(spot),
        "trough_spot_date": first_by(day, spot, day),
        "trough_spot": F.min(spot),
        "total_observations": count("*"),
    }


def _cumulative_window() -> WindowSpec:
    return daily_window("ticker").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def with_spot_history(daily: DataFrame) -> DataFrame:
    """Add each ticker's cumulative spot milestones, `is_latest` flag and array of new `highs`.

    A strike is always first reached on a new high, so positions need only those days of the
    ticker's history. The array size is bounded by the number of calendar days.
    """
    milestones = {
        name: agg.over(_cumulative_window())
        for name, agg in _spot_milestone_aggs().items()
    }
    is_latest = lead("pull_date").over(daily_window("ticker")).isNull()
    new_high = when(
        col("peak_spot_date") == col("pull_date"), struct("pull_date", "spot")
    )
    history = daily.withColumns({**milestones, "is_latest": is_latest})
    return history.withColumn(
        "highs", collect_list(new_high).over(_cumulative_window())
    )


def with_position_milestones(df: DataFrame) -> DataFrame:
    """Add position-level milestones to daily position rows with `with_spot_history` columns."""
    spot = col("spot")
    peak = col("peak_spot")
    trough = col("trough_spot")
    strike = col("warrant_strike")
    initial_dte = datediff("warrant_expiry", "first_observed_date")

    def first_date_where(predicate: Callable[[Column], Column]) -> Column:
        return get(F.filter("highs", lambda high: predicate(high["spot"])), 0)[
            "pull_date"
        ]

    return df.withColumns(
        {
            "first_atm_date": first_date_where(lambda high: high >= strike),
            "first_itm_date": first_date_where(
                lambda high: meets_price_threshold(high, IN_THE_MONEY_MILESTONE, strike)
            ),
            "recovery_from_trough": spot - trough,
            "drawdown_from_peak": peak - spot,
            "range_position_pct": percent(spot - trough, peak - trough, 1),
            "time_remaining_pct": percent(col("dte"), initial_dte, 1),
        }
    )


def position_lifecycle(
    spots: DataFrame, positions: DataFrame, every_day: bool = False
) -> DataFrame:
    """Build each position's milestones as of its latest day, or of each day if `every_day` is set.

    Spot history is computed once per ticker, before the join to positions fans out the rows.
    """
    history = with_spot_history(spots.select(*TICKER_DAY, "spot"))
    valuations = compute_position_values(
        history if every_day else history.filter("is_latest"), positions
    )
    return with_position_milestones(valuations).select(
        *schemas.POSITION_LIFECYCLE.names
    )


def book_exposure(holdings: DataFrame) -> DataFrame:
    """Aggregate marked positions (e.g. dashboard rows) by day, at ticker and book level."""

    def sum_column(name: str) -> Column:
        return F.sum(name).alias(name)

    totals = (
        holdings.filter(col("position_id").isNotNull())
        .groupingSets([TICKER_DAY, ["pull_date"]], *TICKER_DAY)
        .agg(
            count("*").alias("positions"),
            count("warrant_market_value").alias("marked_positions"),
            count_if(col("moneyness") == "ITM").alias("itm_positions"),
            sum_column("total_position_value"),
            sum_column("warrant_market_value"),
            sum_column("daily_unrealized_pnl"),
            F.sum(col("position_delta") * col("spot")).alias("dollar_delta"),
            sum_column("position_theta"),
            sum_column("position_vega"),
        )
    )
    scope = first_match({"book": col("ticker").isNull()}, "ticker")
    return totals.select("pull_date", scope.alias("scope"), *totals.columns[1:])
