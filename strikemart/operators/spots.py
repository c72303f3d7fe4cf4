"""Fill spot prices missing from the chain feed with the bar feed's closing price."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, count, when

from strikemart.operators.skew import join_lookup
from strikemart.schemas import TICKER_DAY


def is_spot_missing() -> Column:
    """Check whether a quote's spot is null or non-positive. Positive outliers count as present."""
    return col("underlying_close").isNull() | (col("underlying_close") <= 0)


def find_spot_gaps(chain: DataFrame) -> DataFrame:
    """Count `quotes_without_spot` per affected ticker-day, including undecodable quotes."""
    gaps = chain.filter(is_spot_missing()).groupBy(*TICKER_DAY)
    return gaps.agg(count("*").alias("quotes_without_spot"))


def with_bar_close(gaps: DataFrame, bars: DataFrame) -> DataFrame:
    """Add the same-day bar's close, if positive, as `fallback_spot`, along with its `provider`."""
    closes = bars.filter(col("close") > 0).select(
        "trade_date", "ticker", "close", "provider"
    )
    return gaps.join(
        closes.toDF(*TICKER_DAY, "fallback_spot", "provider"), TICKER_DAY, "left"
    )


def with_fallback_spots(chain: DataFrame, fallbacks: DataFrame) -> DataFrame:
    """Fill missing spot prices with the ticker-day's `fallback_spot`, where available."""
    joined = join_lookup(
        chain, fallbacks.select(*TICKER_DAY, "fallback_spot"), TICKER_DAY
    )
    spot = coalesce(when(is_spot_missing(), col("fallback_spot")), "underlying_close")
    return joined.withColumn("underlying_close", spot).select(*chain.columns)
