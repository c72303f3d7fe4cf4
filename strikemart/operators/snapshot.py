"""Daily snapshot: the option chain aggregated to one row per ticker-day."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    flatten,
    get,
    row_number,
    sort_array,
    struct,
    try_divide,
    when,
)

from strikemart import schemas
from strikemart.functions.aggregates import (
    combine_stable_parts,
    split_stable_parts,
    stable_sum,
)
from strikemart.functions.numeric import gex_magnitude, percent
from strikemart.operators.exposure import (
    open_interest_order,
    latest_spot_aggs,
    aggregate_by_strike,
)
from strikemart.operators.max_pain import (
    EXPIRY_DAY,
    get_front_expiry_strikes,
    with_payout,
)
from strikemart.operators.skew import BUCKET_COLUMN, aggregate_in_two_stages
from strikemart.schemas import TICKER_DAY

_NUM_TOP_STRIKES = 3
_GEX_PARTS = ["gex_whole", "gex_fine", "gex_finest"]


def max_pain_distance(places: int | None = None) -> Column:
    """Return the distance from spot to the max pain strike, as a percentage of spot."""
    return percent(F.abs(col("spot") - col("max_pain_strike")), col("spot"), places)


def daily_snapshot(facts: DataFrame, whole_days: bool = False) -> DataFrame:
    """Compute spot, front-expiry max pain, net GEX, put/call ratio and the top three OI strikes.

    All measures are aggregated together. The facts are scanned once and hash-aggregated to one
    fixed-width row per strike, with no shuffle if they are clustered by `chain.strike_bucket_keys`.
    With `whole_days`, each ticker-day is already in one partition and nothing is shuffled at all.
    """
    strikes = get_front_expiry_strikes(
        aggregate_by_strike(facts),
        stable_sum("net_gex").alias("net_gex"),
        F.max(gex_magnitude(col("net_gex"))).alias("top_size"),
        F.sum("total_oi").alias("total_oi"),
        F.sum("call_oi").alias("all_calls"),
        F.sum("put_oi").alias("all_puts"),
        *latest_spot_aggs(),
    )
    summaries = _build_strike_summaries(with_payout(strikes, whole_days))
    if whole_days:
        daily = summaries.groupBy(*TICKER_DAY).agg(*_summary_merge_aggs())
    else:
        daily = aggregate_in_two_stages(
            summaries, [*EXPIRY_DAY, BUCKET_COLUMN], TICKER_DAY, _summary_merge_aggs()
        )
    measures = {
        "max_pain_strike": col("least_pain.strike"),
        "net_gex": combine_stable_parts(*map(col, _GEX_PARTS)),
        "top_gex_strike": col("most_exposed.strike"),
        "pc_ratio": try_divide("all_puts", "all_calls"),
        **{
            f"top_oi_strike_{i + 1}": get("leaders.strike", i)
            for i in range(_NUM_TOP_STRIKES)
        },
    }
    return (
        daily.withColumns(measures)
        .withColumn("max_pain_convergence_pct", max_pain_distance(places=2))
        .select(*schemas.DAILY_SNAPSHOT.names)
    )


def _build_strike_summaries(payouts: DataFrame) -> DataFrame:
    """Add the per-strike columns that `_summary_merge_aggs` reads."""
    bucket_window = Window.partitionBy(*EXPIRY_DAY, BUCKET_COLUMN).orderBy(
        *open_interest_order()
    )
    is_top_strike = row_number().over(bucket_window) <= _NUM_TOP_STRIKES
    return payouts.withColumns(
        {
            "least_pain": struct("expiry", "weighted_payout", "strike"),
            "most_exposed": struct(-col("top_size"), "strike"),
            "leaders": when(is_top_strike, array(struct(-col("total_oi"), "strike"))),
            **dict(zip(_GEX_PARTS, split_stable_parts("net_gex"))),
        }
    )


def _summary_merge_aggs() -> list[Column]:
    """Return aggregates that merge a day's partial strike summaries, preserving column names."""
    top_strikes = sort_array(flatten(collect_list("leaders")))
    return [
        *latest_spot_aggs(),
        *[F.min(name).alias(name) for name in ("least_pain", "most_exposed")],
        *[F.sum(name).alias(name) for name in (*_GEX_PARTS, "all_puts", "all_calls")],
        F.slice(top_strikes, 1, _NUM_TOP_STRIKES).alias("leaders"),
    ]
