"""Studies that evaluate the signals across tickers, over time and across the two marts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    broadcast,
    col,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lead,
    least,
    lit,
    sequence,
    struct,
    unix_date,
    when,
)

from strikemart.functions.aggregates import first_by
from strikemart.functions.dates import daily_window
from strikemart.functions.fence import share_exchange
from strikemart.functions.numeric import PRICE_EPSILON, gex_sign
from strikemart.functions.symbols import strike_bucket
from strikemart.operators.calendar import EVENT_FLAGS, with_trading_day_no
from strikemart.operators.exposure import (
    latest_spot_aggs,
    aggregate_by_strike,
    with_quote_order,
)
from strikemart.operators.indicators import bar_window
from strikemart.operators.max_pain import EXPIRY_DAY, with_payout
from strikemart.operators.skew import (
    BUCKET_COLUMN,
    aggregate_with_medians,
    aggregate_in_two_stages,
    spread,
)
from strikemart.operators.trend import with_gex_alert, with_gex_regime
from strikemart.operators.volatility import filter_near_term
from strikemart.schemas import BAR_DAY, TICKER_DAY
from strikemart.sources.scratch import materialize


def market_breadth(daily: DataFrame, instruments: DataFrame) -> DataFrame:
    """Compute dealer gamma and median put/call ratio across tickers, per day and asset class."""
    classified = materialize(
        daily.select(*TICKER_DAY, "net_gex", "pc_ratio")
        .join(instruments.select("ticker", "asset_class"), "ticker", "left")
        .fillna({"asset_class": "unknown"})
    )
    sign = gex_sign(col("net_gex"))
    breadth = aggregate_with_medians(
        classified,
        ["pull_date", "asset_class"],
        {"median_pc_ratio": "pc_ratio"},
        count("*").alias("tickers"),
        count_if(sign > 0).alias("long_gamma"),
        count_if(sign < 0).alias("short_gamma"),
        F.sum("net_gex").alias("net_gex"),
        first_by("ticker", "net_gex", "ticker", where=sign < 0).alias(
            "most_short_ticker"
        ),
    )
    return breadth.select(
        *breadth.drop("most_short_ticker").columns, "most_short_ticker"
    )


def alert_outcomes(daily: DataFrame, horizons: Sequence[int] = (1, 5, 20)) -> DataFrame:
    """Compute forward spot moves by alert type and horizon (in rows). 'NO_ALERT' is the control."""
    ticker_window = daily_window("ticker")
    future_spots = [
        struct(
            lit(n).alias("horizon"),
            lead("spot", n).over(ticker_window).alias("later_spot"),
        )
        for n in horizons
    ]
    alerts = with_gex_alert(
        with_gex_regime(daily).withColumn("later", array(*future_spots))
    )
    spot = col("spot")
    later_spot = col("later_spot")
    spot_pairs = materialize(
        alerts.select("alert_type", "spot", inline("later")).filter(
            (spot > 0) & (later_spot > 0)
        )
    )
    return aggregate_with_medians(
        spot_pairs.withColumns(
            {"ratio": later_spot / spot, "move": F.abs(later_spot / spot - 1)}
        ),
        ["alert_type", "horizon"],
        {"median_ratio": "ratio", "median_abs_move": "move"},
        count("*").alias("pairs"),
        count_if(later_spot < spot).alias("falls"),
    )


def max_pain_at_expiry(facts: DataFrame) -> DataFrame:
    """Check whether spot converged toward each expiry's last known max pain by expiration."""
    strike_cols = [
        *EXPIRY_DAY,
        BUCKET_COLUMN,
        "strike",
        "contracts",
        "call_oi",
        "put_oi",
    ]
    bucketed = with_quote_order(facts).withColumn(BUCKET_COLUMN, strike_bucket())
    daily = aggregate_in_two_stages(
        bucketed, [*TICKER_DAY, BUCKET_COLUMN], TICKER_DAY, latest_spot_aggs()
    )
    spots = share_exchange(daily.select("ticker", "pull_date", "spot"))

    def with_spot(df: DataFrame, date_col: str, output_col: str) -> DataFrame:
        join_keys = ["ticker", date_col]
        return spread(df, *join_keys).join(
            spread(spots.toDF(*join_keys, output_col), *join_keys), join_keys
        )

    max_pain_order = struct(
        -unix_date("pull_date"), "weighted_payout", "strike", "pull_date"
    )
    payouts = with_payout(
        share_exchange(aggregate_by_strike(facts).select(*strike_cols))
    ).withColumn("pain", max_pain_order)
    expiries = aggregate_in_two_stages(
        payouts,
        [*EXPIRY_DAY, BUCKET_COLUMN],
        ["ticker", "expiry"],
        [F.min("pain").alias("pain")],
    )
    latest_max_pain = expiries.selectExpr(
        "ticker",
        "expiry",
        "pain.pull_date AS last_pull_date",
        "pain.strike AS max_pain_strike",
    )
    distance_before = F.abs(col("spot_before") - col("max_pain_strike"))
    distance_at_expiry = F.abs(col("spot_at_expiry") - col("max_pain_strike"))
    return (
        latest_max_pain.transform(with_spot, "expiry", "spot_at_expiry")
        .transform(with_spot, "last_pull_date", "spot_before")
        .select(
            *latest_max_pain.columns,
            "spot_before",
            "spot_at_expiry",
            (distance_before - distance_at_expiry > PRICE_EPSILON).alias("converged"),
        )
    )


def event_iv_study(atm: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compare near-term IV on the trading days just before and after each type of event."""
    trading_days = with_trading_day_no(calendar).filter("is_trading_day")
    day_numbers = trading_days.select(
        col("date_key").alias("pull_date"), "trading_day_no"
    )
    event_types = array(
        *[when(col(flag), event_type) for event_type, flag in EVENT_FLAGS.items()]
    )
    pre_event_days = trading_days.select(
        (col("trading_day_no") - 1).alias("trading_day_no"),
        explode(array_compact(event_types)).alias("event_type"),
    )
    post_event_window = (
        daily_window("ticker").orderBy("trading_day_no").rangeBetween(2, 2)
    )
    return (
        filter_near_term(atm)
        .join(broadcast(day_numbers), "pull_date")
        .withColumn("iv_after", F.max("iv_atm").over(post_event_window))
        .filter(col("iv_after").isNotNull())
        .join(broadcast(pre_event_days), "trading_day_no")
        .groupBy("ticker", "event_type")
        .agg(
            count("*").alias("event_days"),
            avg("iv_atm").alias("mean_iv_before"),
            avg("iv_after").alias("mean_iv_after"),
            count_if(col("iv_after") < col("iv_atm")).alias("iv_falls"),
        )
    )


def implied_vs_realized(
    atm: DataFrame, realized: DataFrame, regimes: DataFrame, max_age_days: int = 5
) -> DataFrame:
    """Join near-term IV to the realized volatility and regime of the latest earlier bar.

    The as-of join is implemented as an equi-join: each bar is exploded over the dates it is valid
    for, until the next bar is complete or it is `max_age_days` old.
    """
    next_bar_date = lead("trade_date").over(bar_window())
    valid_dates = sequence(date_add("trade_date", 1), "serves_until")
    bars = (
        realized.withColumn(
            "serves_until", least(next_bar_date, date_add("trade_date", max_age_days))
        )
        .join(regimes.select(*BAR_DAY, "regime"), BAR_DAY, "left")
        .withColumn("pull_date", explode(valid_dates))
    )
    return (
        filter_near_term(atm)
        .join(bars, TICKER_DAY, "left")
        .select(
            *TICKER_DAY,
            "iv_atm",
            col("trade_date").alias("bar_date"),
            "realized_vol",
            (col("iv_atm") - col("realized_vol")).alias("vol_premium"),
            "regime",
        )
    )
