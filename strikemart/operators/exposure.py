"""Gamma exposure (GEX), open interest and spot aggregations per strike and per ticker-day."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    max_by,
    row_number,
    sort_array,
    struct,
    try_divide,
    unix_micros,
    when,
)

from strikemart import schemas
from strikemart.functions.aggregates import (
    first_by,
    sum_by_option_type,
    stable_sum,
    sum_where,
)
from strikemart.functions.numeric import gex_magnitude, signed_log
from strikemart.functions.symbols import strike_bucket
from strikemart.operators.ranking import top_k
from strikemart.operators.skew import BUCKET_COLUMN, Order, with_rank
from strikemart.schemas import TICKER_DAY


def exposure_order() -> Order:
    """Return the strike row sort order: absolute GEX descending, then strike, then expiry."""
    return [-gex_magnitude(col("net_gex")), "strike", "expiry"]


def open_interest_order() -> Order:
    """Return the strike sort order: open interest descending, then strike ascending."""
    return [desc("total_oi"), "strike"]


def latest_quote_agg() -> Column:
    """Aggregate to the latest fact's pull time and spot, breaking ties by highest spot."""
    return F.max(struct("pull_ts_utc", "spot"))


def with_quote_order(facts: DataFrame) -> DataFrame:
    """Add `quote_order`, a numeric sort key that orders by pull time, then spot.

    Spots can tie only if they match to 14 digits.
    """
    time_key = unix_micros("pull_ts_utc").cast("decimal(18,0)") * lit(Decimal(10**20))
    return facts.withColumn(
        "quote_order", time_key + (signed_log(col("spot")) * 1e16).cast("long")
    )


def latest_spot_aggs() -> list[Column]:
    """Aggregate `spot` and `quote_order`: a fixed-width `latest_quote_agg` that avoids a sort."""
    sort_key = "quote_order"
    return [max_by("spot", sort_key).alias("spot"), F.max(sort_key).alias(sort_key)]


def open_interest_aggs() -> list[Column]:
    """Aggregate `total_oi`, `call_oi` and `put_oi`. Unknown types count only in the total."""
    return [
        F.sum("open_interest").alias("total_oi"),
        sum_by_option_type("call", "open_interest").alias("call_oi"),
        sum_by_option_type("put", "open_interest").alias("put_oi"),
    ]


def top_strike_aggs(k: int) -> list[Column]:
    """Return aggregates that pivot the top `k` strikes by open interest into columns.

    Only rows with `oi_rank` <= `k` are collected. The rank may be local to a subset of the group.
    """
    candidate = when(col("oi_rank") <= k, struct(-col("total_oi"), "strike"))
    strikes = sort_array(collect_list(candidate))["strike"]
    return [
        get(strikes, index).alias(f"top_oi_strike_{index + 1}") for index in range(k)
    ]


def aggregate_by_strike(facts: DataFrame, *extra_keys: str) -> DataFrame:
    """Aggregate facts by ticker-day, expiry and strike, adding the strike's `BUCKET_COLUMN`.

    This is the base of every strike-level summary; Catalyst prunes unused measures.
    `extra_keys` are constant within an expiry. Grouping by them preserves hash aggregation.
    """
    calls, puts = (
        sum_by_option_type(side, "gex_contribution") for side in ("call", "put")
    )
    # Add the sides in a fixed order so that float rounding, and thus rank, ignores row order.
    net = calls + puts + sum_where(col("option_type").isNull(), "gex_contribution")
    keys = [
        *TICKER_DAY,
        strike_bucket().alias(BUCKET_COLUMN),
        "strike",
        "expiry",
        *extra_keys,
    ]
    return (
        with_quote_order(facts)
        .groupBy(*keys)
        .agg(
            count("*").alias("contracts"),
            F.max("dte").alias("dte"),
            calls.alias("call_gex"),
            puts.alias("put_gex"),
            net.alias("net_gex"),
            *open_interest_aggs(),
            avg("implied_vol").alias("avg_iv"),
            *latest_spot_aggs(),
        )
    )


def strike_gex(facts: DataFrame, whole_days: bool = False) -> DataFrame:
    """Compute call, put and net GEX per strike and expiry, ranked within each ticker-day.

    Large days are ranked in buckets split at their own quantiles, even if values are clustered.
    Set `whole_days` if each ticker-day is in a single partition, to aggregate and rank locally.
    """
    columns = [name for name in schemas.STRIKE_GEX.names if name != "gex_rank"]
    strikes = aggregate_by_strike(facts, "series_type").select(*columns)
    if whole_days:
        rank_window = Window.partitionBy(*TICKER_DAY).orderBy(*exposure_order())
        return strikes.withColumn("gex_rank", row_number().over(rank_window))
    return with_rank(strikes, TICKER_DAY, exposure_order(), "gex_rank")


def daily_spot(facts: DataFrame) -> DataFrame:
    """Return the latest spot per ticker-day and the range of spots left by a partial re-pull."""
    spots = facts.groupBy(*TICKER_DAY, "spot").agg(
        F.max("pull_ts_utc").alias("pull_ts_utc")
    )
    return spots.groupBy(*TICKER_DAY).agg(
        latest_quote_agg()["spot"].alias("spot"),
        count("*").alias("spot_count"),
        F.min("spot").alias("min_spot"),
        F.max("spot").alias("max_spot"),
    )


def compute_daily_totals(facts: DataFrame) -> DataFrame:
    """Compute spot, net GEX, open interest and put/call ratio per ticker-day."""
    totals = (
        with_quote_order(facts)
        .groupBy(*TICKER_DAY)
        .agg(
            count("*").alias("contracts"),
            *latest_spot_aggs(),
            stable_sum("gex_contribution").alias("net_gex"),
            *open_interest_aggs(),
        )
    )
    with_ratio = totals.withColumn("pc_ratio", try_divide("put_oi", "call_oi"))
    return with_ratio.select(*schemas.DAILY_TOTALS.names)


def put_call_ratio(facts: DataFrame) -> DataFrame:
    """Compute the put/call OI ratio per ticker-day: null if no calls, otherwise 0 if no puts."""
    return compute_daily_totals(facts).select(
        *TICKER_DAY, "put_oi", "call_oi", "pc_ratio"
    )


def daily_net_gex(strikes: DataFrame) -> DataFrame:
    """Compute net GEX per ticker-day and the strike of the row with the largest absolute GEX."""
    return strikes.groupBy(*TICKER_DAY).agg(
        F.sum("net_gex").alias("net_gex"),
        first_by("strike", *exposure_order()).alias("top_gex_strike"),
    )


def top_oi_strikes(facts: DataFrame, k: int = 3) -> DataFrame:
    """Return each ticker-day's top `k` strikes by open interest across expiries, as columns."""
    strikes = facts.groupBy(*TICKER_DAY, "strike").agg(*open_interest_aggs())
    top_strikes = top_k(strikes, TICKER_DAY, open_interest_order(), k, "oi_rank")
    return top_strikes.groupBy(*TICKER_DAY).agg(*top_strike_aggs(k))
