"""Historical-simulation value at risk: revalue current holdings under the past year's spot returns.

Positions are never joined to scenarios. At spot S, a ticker's holdings are worth

    value(S) = S * (all shares + warrants with K <= S) - (sum of K * quantity over K <= S),

so its strikes and scenario prices are sorted together, and each price is valued with running sums.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    element_at,
    floor,
    inline,
    lag,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from strikemart.functions.dates import daily_window
from strikemart.functions.numeric import signed_log
from strikemart.operators.skew import BUCKET_COLUMN, with_running_sums
from strikemart.schemas import TICKER_DAY
from strikemart.sources.scratch import materialize

# Bucket prices into ranges about 3% wide to spread a ticker with many positions across tasks.
_BUCKETS_PER_UNIT = 32


def compute_value_at_risk(
    spots: DataFrame, positions: DataFrame, days: int = 365, tail_percent: int = 5
) -> DataFrame:
    """Compute daily value at risk (VaR) and expected shortfall at ticker and book level.

    A scenario is a ticker's return between two consecutive positive spots, dated within the last
    `days` days. Losses are summed by scenario date. With k equal to `tail_percent` percent of the
    scenario count, rounded up, VaR is the k-th largest loss and expected shortfall is the mean of
    the k largest. Warrants are valued at intrinsic value. Positions with a missing strike or
    quantity are excluded.
    """
    ladder = _build_strike_ladder(positions)
    position_counts = ladder.groupBy("ticker").agg(
        F.sum("positions").alias("positions")
    )
    prices = _build_scenario_prices(spots.join(position_counts, "ticker"), days)
    ticker_losses = materialize(_compute_daily_losses(_with_value(prices, ladder)))

    by_scenario = ticker_losses.select("pull_date", inline("losses")).groupBy(
        "pull_date", "scenario"
    )
    book_losses = by_scenario.agg(F.sum("loss").alias("loss")).groupBy("pull_date")
    book_counts = ticker_losses.groupBy("pull_date").agg(
        F.sum("positions").alias("positions")
    )
    book_df = book_losses.agg(collect_list("loss").alias("losses")).join(
        book_counts, "pull_date"
    )
    ticker_df = ticker_losses.withColumns(
        {"scope": lit("ticker"), "losses": col("losses.loss")}
    )
    combined = ticker_df.unionByName(
        book_df.withColumn("scope", lit("book")), allowMissingColumns=True
    )

    scenario_count = size("losses").cast("bigint")
    k = ceil(scenario_count * tail_percent / 100).cast("int")
    return combined.withColumn(
        "worst", F.slice(sort_array("losses", asc=False), 1, k)
    ).select(
        *"pull_date scope ticker positions".split(),
        scenario_count.alias("scenarios"),
        element_at("worst", -1).alias("value_at_risk"),
        (aggregate("worst", lit(0.0), lambda acc, x: acc + x) / k).alias(
            "expected_shortfall"
        ),
    )


def _build_strike_ladder(positions: DataFrame) -> DataFrame:
    valid_positions = positions.dropna(
        subset=["warrant_strike", "warrant_qty", "share_qty"]
    )
    return valid_positions.groupBy("ticker", col("warrant_strike").alias("price")).agg(
        count("*").alias("positions"),
        F.sum("warrant_qty").alias("warrants"),
        F.sum("share_qty").alias("shares"),
    )


def _build_scenario_prices(spots: DataFrame, days: int) -> DataFrame:
    """Build each ticker-day's `price` per `scenario`, plus a base case with a null `scenario`."""
    ticker_window = daily_window("ticker")
    spot = col("spot")
    prior_spot = lag(spot).over(ticker_window)

    def build_scenario(scenario_date: Column, ratio: Column) -> Column:
        return struct(scenario_date.alias("scenario"), ratio.alias("ratio"))

    move = when(
        (spot > 0) & (prior_spot > 0),
        build_scenario(col("pull_date"), spot / prior_spot),
    )
    base_case = build_scenario(lit(None).cast("date"), lit(1.0))
    return (
        spots.withColumn("move", move)
        .withColumn(
            "moves", collect_list("move").over(ticker_window.rangeBetween(-days, 0))
        )
        .filter(size("moves") > 0)
        .select(
            *TICKER_DAY, "positions", spot, inline(array_append("moves", base_case))
        )
        .select(
            *TICKER_DAY, "positions", "scenario", (spot * col("ratio")).alias("price")
        )
    )


def _with_value(prices: DataFrame, ladder: DataFrame) -> DataFrame:
    price = col("price")
    warrants, shares = (coalesce(name, lit(0)) for name in ("warrants", "shares"))
    combined = prices.unionByName(ladder, allowMissingColumns=True)
    bucket = coalesce(floor(signed_log(price) * _BUCKETS_PER_UNIT), lit(0))
    terms = {"warrants": warrants, "cost": warrants * price, "shares": shares}
    units = col("warrants_running") + col("shares_total")
    return (
        with_running_sums(
            combined.withColumn(BUCKET_COLUMN, bucket), ["ticker"], ["price"], terms
        )
        .filter(col("pull_date").isNotNull())
        .select(*prices.columns, (price * units - col("cost_running")).alias("value"))
    )


def _compute_daily_losses(valuations: DataFrame) -> DataFrame:
    """Return one row per ticker-day, with at most one `losses` entry per lookback date."""
    is_scenario = col("scenario").isNotNull()
    daily = valuations.groupBy(*TICKER_DAY, "positions").agg(
        F.max(when(~is_scenario, col("value"))).alias("today"),
        collect_list(when(is_scenario, struct("scenario", "value"))).alias("values"),
    )

    def to_loss(outcome: Column) -> Column:
        loss = col("today") - outcome["value"]
        return struct(outcome["scenario"].alias("scenario"), loss.alias("loss"))

    return daily.select(
        *TICKER_DAY, "positions", transform("values", to_loss).alias("losses")
    )
