"""Max pain: the listed strike that minimises the total payout to an expiry's option holders."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, floor, lit, min_by, rint

from strikemart.functions.symbols import STRIKE_SCALE
from strikemart.operators.contracts import SHARES_PER_CONTRACT
from strikemart.operators.exposure import aggregate_by_strike
from strikemart.operators.skew import BUCKET_COLUMN, with_running_sums
from strikemart.schemas import TICKER_DAY

EXPIRY_DAY = [*TICKER_DAY, "expiry"]

# Strike bucket width in dollars for payout sums. Regardless of chain density, a task gets at most
# 100,000 strikes of one expiry, and at most 1,000 buckets exchange their totals.
_RANGE = 100
# An option symbol encodes its strike in eight digits.
_STRIKE_ENCODING_BASE = 10**8
_LISTING_COLUMNS = ["contracts", "call_oi", "put_oi"]


def _scaled_strike() -> Column:
    return rint(col("strike") * STRIKE_SCALE).cast("bigint").cast("decimal(12,0)")


def with_payout(strikes: DataFrame, whole_days: bool = False) -> DataFrame:
    """Add the payout to holders if the expiry settles at each strike, in thousandths per share.

    A self-join of strikes would be quadratic. But a put pays (s - K) + max(K - s, 0),
    so with call and put open interest c and p at strike s,

        payout(K) = sum over s <= K of (c + p)(K - s)  +  sum over all s of p (s - K),

    which running sums compute with a single sort. The sums are integers, so ties are exact.
    `weighted_payout` is the payout multiplied by the number of contracts listed at the strike.

    The plan branches at a shuffle of `strikes`, so upstream stages run only once. Set `whole_days`
    to skip the shuffle if each ticker-day is already in a single partition.
    """
    strike, put_oi = _scaled_strike(), col("put_oi")
    total_oi = col("call_oi") + put_oi
    terms = {
        "oi": total_oi,
        "value": total_oi * strike,
        "puts": put_oi,
        "put_value": put_oi * strike,
    }
    bucketed = strikes.withColumn(
        BUCKET_COLUMN, coalesce(floor(col("strike") / _RANGE), lit(0))
    )
    summed = with_running_sums(bucketed, EXPIRY_DAY, ["strike"], terms, whole_days)
    partial_payout = strike * (col("oi_running") - col("puts_total")) - col(
        "value_running"
    )
    payouts = summed.select(
        *strikes.columns, (partial_payout + col("put_value_total")).alias("payout")
    )
    return payouts.withColumn("weighted_payout", col("payout") * col("contracts"))


def _max_pain_sort_key(payout_col: str) -> Column:
    """Pack the payout and eight-digit strike into one sort key, breaking ties by lower strike.

    Unlike a struct, a numeric key is fixed-width, so Spark uses hash aggregation and avoids a sort.
    """
    return col(payout_col) * _STRIKE_ENCODING_BASE + _scaled_strike()


def _min_payout_dollars(payout_col: str) -> Column:
    return F.min(payout_col).cast("double") / (STRIKE_SCALE / SHARES_PER_CONTRACT)


def get_front_expiry_strikes(strikes: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per ticker-day and strike, with values from that strike's earliest `expiry`.

    The day's front expiry is also the earliest for each of its strikes, so these rows suffice to
    compute its payouts. `extra_aggs` are evaluated over all expiries of a strike.
    """
    front_aggs = [min_by(name, "expiry").alias(name) for name in _LISTING_COLUMNS]
    grouped = strikes.groupBy(*TICKER_DAY, BUCKET_COLUMN, "strike")
    return grouped.agg(F.min("expiry").alias("expiry"), *front_aggs, *extra_aggs)


def max_pain_by_expiry(facts: DataFrame) -> DataFrame:
    """Compute weighted and unweighted max pain per expiry and day; ties go to the lower strike.

    `max_pain_strike`, which the mart publishes, minimises the payout weighted by the number of
    contracts at the strike. `plain_strike` uses the textbook definition: the unweighted payout.
    """
    payouts = with_payout(
        aggregate_by_strike(facts).select(*EXPIRY_DAY, "strike", *_LISTING_COLUMNS)
    )
    return payouts.groupBy(*EXPIRY_DAY).agg(
        count("*").alias("strike_count"),
        min_by("strike", _max_pain_sort_key("weighted_payout")).alias(
            "max_pain_strike"
        ),
        _min_payout_dollars("weighted_payout").alias("total_pain"),
        min_by("strike", _max_pain_sort_key("payout")).alias("plain_strike"),
        _min_payout_dollars("payout").alias("plain_pain"),
    )


def max_pain_nearest(facts: DataFrame) -> DataFrame:
    """Compute max pain for each ticker-day's earliest expiry, evaluating each strike only once."""
    payouts = with_payout(get_front_expiry_strikes(aggregate_by_strike(facts)))
    keyed = payouts.withColumn("pain", _max_pain_sort_key("weighted_payout"))
    min_aggs = [min_by("strike", "pain").alias("strike"), F.min("pain").alias("pain")]
    bucket_minima = keyed.groupBy(*EXPIRY_DAY, BUCKET_COLUMN).agg(*min_aggs)
    expiry_minima = (
        bucket_minima.repartition(*TICKER_DAY).groupBy(*EXPIRY_DAY).agg(*min_aggs)
    )
    return expiry_minima.groupBy(*TICKER_DAY).agg(
        F.min("expiry").alias("expiry"),
        min_by("strike", "expiry").alias("max_pain_strike"),
    )
