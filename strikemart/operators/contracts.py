"""Contract facts: quotes eligible for analysis, with gamma exposure and series type."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_sub,
    datediff,
    dense_rank,
    desc,
    lit,
    max_by,
    struct,
    trunc,
    when,
)

from strikemart import schemas
from strikemart.functions.labels import first_match
from strikemart.operators.chain import build_daily_chain, get_latest_quotes, occ_decode
from strikemart.operators.dealing import Partitioner
from strikemart.operators.repeats import hash_keys, split_by_bloom_filter
from strikemart.operators.skew import join_lookup, get_local_group_keys
from strikemart.schemas import CONTRACT, CONTRACT_DAY, TICKER_DAY

SHARES_PER_CONTRACT = 100
SPOT_MOVE = 0.01
# Gamma spikes in a contract's last week and would dominate every other expiry.
MIN_DTE = 8


def is_fact(min_dte: int = MIN_DTE) -> Column:
    """Return a predicate for daily chain rows that qualify for the fact table."""
    return (
        col("strike").isNotNull()
        & col("underlying_close").isNotNull()
        & (col("open_interest") > 0)
        & (datediff("expiry", "pull_date") >= min_dte)
    )


def filter_contracts(chain: DataFrame, min_dte: int = MIN_DTE) -> DataFrame:
    """Keep decoded quotes with a spot, open interest and at least `min_dte` days to expiry.

    Adds `dte`, and renames `underlying_close` to `spot` and `iv` to `implied_vol`.
    """
    return (
        chain.filter(is_fact(min_dte))
        .withColumn("dte", datediff("expiry", "pull_date"))
        .withColumnsRenamed({"underlying_close": "spot", "iv": "implied_vol"})
    )


def dealer_sign() -> Column:
    """Return +1 for calls and -1 otherwise, assuming dealers are long calls and short puts."""
    return when(col("option_type") == "call", 1.0).otherwise(-1.0)


def gex_contribution(contracts: DataFrame) -> DataFrame:
    """Add each contract's signed dollar gamma per 1% move of the spot. Null gamma counts as 0."""
    gamma = coalesce("gamma", lit(0.0))
    spot = col("spot")
    dollar_gamma = (
        gamma * col("open_interest") * SHARES_PER_CONTRACT * (spot * spot) * SPOT_MOVE
    )
    return contracts.withColumn("gex_contribution", dollar_gamma * dealer_sign() + 0.0)


def get_held_expiries(positions: DataFrame) -> DataFrame:
    """Return the distinct ticker and `expiry` pairs of the warrant positions."""
    return positions.select("ticker", col("warrant_expiry").alias("expiry")).distinct()


def classify_series(
    contracts: DataFrame, positions: DataFrame | None = None, leap_days: int = 365
) -> DataFrame:
    """Add `series_type`: 'WARRANT' for held expiries, otherwise 'LEAP' or 'MONTHLY'."""
    if positions is None:
        flagged = contracts.withColumn("_held", lit(False))
    else:
        held_expiries = get_held_expiries(positions).withColumn("_held", lit(True))
        flagged = join_lookup(contracts, held_expiries, ["ticker", "expiry"])
    rules = {"WARRANT": col("_held"), "LEAP": col("dte") > leap_days}
    return flagged.withColumn("series_type", first_match(rules, "MONTHLY")).drop(
        "_held"
    )


def contract_facts(chain: DataFrame, positions: DataFrame | None = None) -> DataFrame:
    """Build one fact per qualifying contract and day. `positions` only affects `series_type`."""
    bid, ask = col("bid"), col("ask")
    mid_price = when((bid > 0) & (ask > 0), (bid + ask) / 2).otherwise(
        col("last_trade_price")
    )
    return (
        classify_series(gex_contribution(filter_contracts(chain)), positions)
        .withColumns({"mid_price": mid_price, "volume": coalesce("volume", lit(0))})
        .select(*schemas.CONTRACT_FACTS.names)
    )


def month_end_facts(facts: DataFrame) -> DataFrame:
    """Return the last fact per contract and month, which is the only state later months need."""
    value_columns = [
        name for name in schemas.MONTH_END_FACTS.names if name not in CONTRACT
    ]
    by_month = facts.groupBy(*CONTRACT, trunc("pull_date", "month"))
    latest = by_month.agg(max_by(struct(*value_columns), "pull_date").alias("last"))
    return latest.select(*CONTRACT, "last.*")


def get_month_end_facts_from_stored(
    facts: DataFrame, partitioner: Partitioner
) -> DataFrame:
    """Get month-end facts from a stored table, shuffling only keys and candidate rows.

    On a large table, each task scans too few days for map-side aggregation to drop many rows.
    """
    keys = partitioner(facts.select(*CONTRACT_DAY), CONTRACT)
    by_month = keys.groupBy(
        *get_local_group_keys(keys, CONTRACT), trunc("pull_date", "month")
    )
    month_end_keys = by_month.agg(F.max("pull_date").alias("pull_date"))
    candidates, _ = split_by_bloom_filter(
        facts, CONTRACT_DAY, hash_keys(month_end_keys, CONTRACT_DAY)
    )
    return month_end_facts(candidates)


def get_latest_facts(facts: DataFrame, num_days: int) -> DataFrame:
    """Keep each contract's latest `num_days` pull dates. The limit is also applied map-side."""
    day_rank = dense_rank().over(
        Window.partitionBy(*CONTRACT).orderBy(desc("pull_date"))
    )
    return (
        facts.withColumn("_age", day_rank).filter(col("_age") <= num_days).drop("_age")
    )


def build_latest_chain(quotes: DataFrame, num_days: int) -> DataFrame:
    """Build the daily chain rows for each contract's latest `num_days` facts from raw pulls.

    On a single-pull day, a qualifying quote cannot be superseded. Only quotes from re-pulled days
    are therefore shuffled to find the latest, and the remaining history is pruned map-side.
    """
    is_repulled = (F.min("pull_ts_utc") < F.max("pull_ts_utc")).alias("_repulled")
    repulled_days = quotes.groupBy(*TICKER_DAY).agg(is_repulled).filter("_repulled")
    flagged = join_lookup(quotes, repulled_days, TICKER_DAY)
    single_pull = occ_decode(flagged.filter(col("_repulled").isNull()))
    chain = single_pull.unionByName(
        build_daily_chain(flagged.filter("_repulled"))
    ).drop("_repulled")
    # Deduplicate again, because a single pull can still contain duplicate rows.
    return get_latest_quotes(
        get_latest_facts(chain.filter(is_fact()), num_days), [*CONTRACT, "pull_date"]
    )


def filter_recent_quotes(quotes: DataFrame, lookback_days: int = 0) -> DataFrame:
    """Prune quote history for reports on each ticker's latest day with facts.

    A day is guaranteed to have a fact if a quote in its last pull qualifies, since that quote
    cannot be superseded. An aggregation finds the latest such day, and all quotes from
    `lookback_days` before it onward are kept. Older history is scanned but never shuffled.
    """
    pull_ts = col("pull_ts_utc")
    has_fact = F.max(when(is_fact(), pull_ts)) == F.max(pull_ts)
    fact_days = (
        occ_decode(quotes)
        .groupBy(*TICKER_DAY)
        .agg(has_fact.alias("has_fact"))
        .filter("has_fact")
    )
    cutoff_date = date_sub(F.max("pull_date"), lookback_days)
    cutoffs = fact_days.groupBy("ticker").agg(cutoff_date.alias("_from"))
    in_range = col("_from").isNull() | (col("pull_date") >= col("_from"))
    joined = join_lookup(quotes, cutoffs, ["ticker"])
    return joined.filter(in_range).select(*quotes.columns)
