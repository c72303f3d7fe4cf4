"""Top-k reports, control totals and rollups for maintainers of the options mart."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    count_if,
    desc,
    desc_nulls_last,
    explode,
    expr,
    lag,
    length,
    lit,
    row_number,
    trunc,
)

from strikemart.functions.aggregates import sum_by_option_type
from strikemart.operators.calendar import filter_trading_days
from strikemart.operators.chain import build_daily_chain, occ_decode
from strikemart.operators.contracts import SHARES_PER_CONTRACT
from strikemart.operators.exposure import (
    exposure_order,
    open_interest_order,
    open_interest_aggs,
)
from strikemart.operators.flow import ALERT_LABELS
from strikemart.operators.ranking import top_k, top_k_of_latest_day
from strikemart.schemas import CONTRACT, TICKER_DAY

GRAINS = ["month", "quarter", "year"]


def top_gex_strikes(strikes: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` (strike, expiry) rows by gamma exposure on each ticker's latest day."""
    return top_k_of_latest_day(strikes, exposure_order(), k, "gex_rank").select(
        "ticker", "pull_date", "gex_rank", "strike", "expiry", "net_gex", "total_oi"
    )


def top_flow_alerts(flow: DataFrame, k: int = 5) -> DataFrame:
    """Return the top `k` alerts by absolute open interest change on each ticker's latest day.

    Non-alert rows are ranked last and filtered out afterwards, so they still determine the latest
    day. This avoids returning stale alerts when the latest day has none.
    """
    is_alert = col("flow_pressure_label").isin(ALERT_LABELS)
    abs_oi_change = F.abs("oi_delta_1d")
    tiebreakers = ["strike", "expiry", asc_nulls_last("option_type"), "option_symbol"]
    ranked = top_k_of_latest_day(
        flow, [is_alert.desc(), abs_oi_change.desc(), *tiebreakers], k, "flow_rank"
    )
    return ranked.filter(is_alert).select(
        "ticker",
        "pull_date",
        "flow_rank",
        "option_symbol",
        "strike",
        "expiry",
        "option_type",
        "volume",
        "oi_delta_1d",
        "flow_pressure_label",
    )


def oi_leaders(facts: DataFrame, k: int = 10) -> DataFrame:
    """Return the top `k` strikes by open interest on each ticker's latest day."""
    strikes = facts.groupBy(*TICKER_DAY, "strike").agg(*open_interest_aggs())
    return top_k_of_latest_day(strikes, open_interest_order(), k, "oi_rank").select(
        "ticker", "pull_date", "oi_rank", "strike", "total_oi", "call_oi", "put_oi"
    )


def series_counts(facts: DataFrame) -> DataFrame:
    """Count fact rows per ticker and series type, ranked by descending count within each ticker."""
    counts = facts.groupBy("ticker", "series_type").agg(count("*").alias("row_count"))
    rank_window = Window.partitionBy("ticker").orderBy(desc("row_count"), "series_type")
    return counts.withColumn("series_rank", row_number().over(rank_window))


def oi_totals(facts: DataFrame) -> DataFrame:
    """Sum each ticker's put and call open interest over all days, as a control total."""
    return (
        facts.groupBy("ticker")
        .agg(*open_interest_aggs())
        .select("ticker", "put_oi", "call_oi")
    )


def symbol_profile(chain: DataFrame) -> DataFrame:
    """Count total and undecoded (null expiry) quotes per ticker and symbol length.

    Rows with a null `symbol_length` hold the ticker subtotals.
    """
    return (
        chain.withColumn("symbol_length", length("option_symbol"))
        .groupingSets(
            [["ticker", "symbol_length"], ["ticker"]], "ticker", "symbol_length"
        )
        .agg(
            count("*").alias("row_count"),
            count_if(col("expiry").isNull()).alias("undecoded_count"),
        )
    )


def unparsed_symbols(quotes: DataFrame, k: int = 20) -> DataFrame:
    """Return each ticker's top `k` undecoded (null expiry) daily quotes by open interest.

    A symbol decodes the same way in every pull, so valid symbols are dropped before any shuffle.
    """
    undecoded = build_daily_chain(occ_decode(quotes).filter(col("expiry").isNull()))
    order_by = [desc_nulls_last("open_interest"), "pull_date", "option_symbol"]
    return top_k(undecoded, ["ticker"], order_by, k, "symbol_rank").select(
        "ticker",
        "symbol_rank",
        "pull_date",
        "option_symbol",
        length("option_symbol").alias("symbol_length"),
        "bid",
        "ask",
        "open_interest",
        "gamma",
    )


def activity_rollup(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Roll up trading-day activity per ticker by month, quarter and year.

    Facts are pre-aggregated to one row per contract and month. Observed days are stored as a
    bitmask, and a contract is counted only in its first active month of each period, so the exact
    distinct counts of days and contracts both reduce to sums.
    """
    premium = col("volume") * col("mid_price") * SHARES_PER_CONTRACT
    measures = {
        "total_volume": F.sum("volume"),
        "call_volume": sum_by_option_type("call", "volume"),
        "put_volume": sum_by_option_type("put", "volume"),
        "premium": coalesce(F.sum(premium), lit(0.0)),
    }
    sum_aggs = [F.sum(name).alias(name) for name in measures]
    contract_months = (
        filter_trading_days(facts, calendar, "pull_date")
        .groupBy(*CONTRACT, trunc("pull_date", "month").alias("month"))
        .agg(
            bit_or(expr("shiftleft(1L, day(pull_date))")).alias("days"),
            *[measure.alias(name) for name, measure in measures.items()],
        )
        .withColumn(
            "previous",
            lag("month").over(Window.partitionBy(*CONTRACT).orderBy("month")),
        )
    )
    period = expr("trunc(month, grain)")
    is_first_month = ~period.eqNullSafe(expr("trunc(previous, grain)"))
    monthly = (
        contract_months.withColumn("grain", explode(lit(GRAINS)))
        .groupBy("ticker", "grain", "month")
        .agg(
            bit_or("days").alias("days"),
            count_if(is_first_month).alias("contracts"),
            *sum_aggs,
        )
    )
    return monthly.groupBy("ticker", "grain", period.alias("period_start")).agg(
        F.sum(bit_count("days")).alias("days_observed"),
        F.sum("contracts").alias("contracts"),
        *sum_aggs,
    )
