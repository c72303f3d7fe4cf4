"""Daily and monthly market-wide metrics, computed with map-side partial aggregation."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    create_map,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    percentile_approx,
    trunc,
    when,
    xxhash64,
)

from strikemart.functions.labels import first_match

QUANTILES = {"p05": 0.05, "p25": 0.25, "p50": 0.5, "p75": 0.75, "p95": 0.95}


def _month_start() -> Column:
    return trunc("pull_date", "month")


def estimate_iv_quantiles(facts: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Estimate implied volatility quantiles with a relative rank error of at most `rank_error`."""
    periods = create_map(lit("day"), "pull_date", lit("month"), _month_start())
    estimates = percentile_approx(
        "implied_vol", list(QUANTILES.values()), round(1 / rank_error)
    )
    return (
        facts.filter(col("implied_vol") > 0)
        .select("implied_vol", explode(periods).alias("grain", "period_start"))
        .groupBy("grain", "period_start")
        .agg(
            count("*").alias("n"),
            *[estimates[index].alias(name) for index, name in enumerate(QUANTILES)],
        )
    )


def estimate_distinct_contracts(quotes: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate distinct contracts listed and traded per month, by ticker and market-wide.

    HyperLogLog ignores duplicates, so the raw pulls need no deduplication. With 14 bits its
    standard error is under 1%. No two tickers share a contract, so their estimates are additive.
    """
    contract_hash = xxhash64("option_symbol")

    def estimate_distinct(value: Column) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(value, sketch_bits))

    measures = {
        "quote_rows": count("*"),
        "listed": estimate_distinct(contract_hash),
        "traded": estimate_distinct(when(col("volume") > 0, contract_hash)),
    }
    scope = first_match({"market": col("ticker").isNull()}, "ticker")
    return (
        quotes.groupBy(_month_start().alias("month_start"), "ticker")
        .agg(*[measure.alias(name) for name, measure in measures.items()])
        .groupingSets(
            [["month_start", "ticker"], ["month_start"]], "month_start", "ticker"
        )
        .agg(*[F.sum(name).alias(name) for name in measures])
        .select("month_start", scope.alias("scope"), "ticker", *measures)
    )


def find_heavy_hitter_strikes(facts: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the strikes that account for at least `min_share` of monthly market volume.

    Aggregating by strike and month already collapses days, expiries and option types, so no sketch
    is needed and the volumes are exact. The totals, one row per month, reuse that shuffle.
    """
    strikes = (
        facts.filter((col("volume") > 0) & _month_start().isNotNull())
        .groupBy(_month_start().alias("month_start"), "ticker", "strike")
        .agg(F.sum("volume").alias("estimated_volume"))
    )
    monthly_totals = strikes.groupBy("month_start").agg(
        F.sum("estimated_volume").alias("month_volume")
    )
    is_heavy_hitter = col("estimated_volume") / col("month_volume") >= min_share
    return strikes.join(broadcast(monthly_totals), "month_start").filter(
        is_heavy_hitter
    )
