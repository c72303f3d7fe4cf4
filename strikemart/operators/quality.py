"""Data-quality checks. Each returns all its violations, so an empty result is a pass."""

from collections.abc import Collection, Mapping, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    count,
    count_if,
    inline,
    lead,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from strikemart.functions.dates import daily_window, hours_between
from strikemart.functions.labels import all_matches, first_match
from strikemart.operators.calendar import build_ticker_spine, with_trading_day_no
from strikemart.schemas import TICKER_DAY

# Default bounds on daily contract count, spot and bar close for tickers without instrument limits.
ROW_LIMITS = (500, 3000)
SPOT_LIMITS = (5.0, 500.0)
BAR_CLOSE_LIMITS = (500.0, 10000.0)

# Accepted values for code columns in the input and fact tables.
ACCEPTED_CODES = {
    "event_type": ["FOMC", "NFP", "CPI", "EARNINGS", "GEOPOLITICAL", "BROKER"],
    "run_status": ["SUCCESS", "FAILED", "RUNNING", "SKIPPED"],
    "option_type": ["call", "put"],
    "series_type": ["MONTHLY", "LEAP", "WARRANT"],
}

# Accepted values for label columns exposed to mart consumers.
ACCEPTED_LABELS = {
    **ACCEPTED_CODES,
    "gex_regime": [
        "POSITIVE_EXPANDING",
        "POSITIVE_STABLE",
        "NEGATIVE_EXPANDING",
        "NEGATIVE_STABLE",
        "NEUTRAL",
    ],
    "alert_type": [
        "GEX_FLIP_POSITIVE",
        "GEX_FLIP_NEGATIVE",
        "NEGATIVE_GEX_WORSENING",
        "REGIME_CHANGE",
        "NO_ALERT",
    ],
    "expiry_bucket": ["NEAR", "MID", "FAR"],
    "iv_regime": ["INSUFFICIENT_DATA", "IV_LOW", "IV_NORMAL", "IV_HIGH"],
    "flow_pressure_label": [
        "UNUSUAL_FLOW",
        "POSITION_BUILD",
        "TRADING_CHURN",
        "NORMAL",
    ],
    "flow_signal": ["HIGH_ACTIVITY", "MODERATE_ACTIVITY", "NORMAL"],
    "moneyness": ["ITM", "NEAR_MONEY", "OTM"],
    "theta_regime": ["LOW", "MEDIUM", "HIGH"],
    "regime": ["STRONG_TREND", "TRENDING", "LOW_VOL_RANGE", "RANGING"],
}

FACT_GRAIN = [*TICKER_DAY, "expiry", "strike", "option_type"]
GREEK_NULL_COUNTS = {
    "null_gamma": "gamma",
    "null_delta": "delta",
    "null_iv": "implied_vol",
}
NULL_RATE_LIMIT = 0.05
BASELINE_DAYS = 5


def has_any_null(columns: Sequence[str]) -> Column:
    """Return whether any of the columns is null."""
    return reduce(or_, [col(name).isNull() for name in columns])


def has_unknown_label(*columns: str) -> Column:
    """Return whether any column has a value outside its accepted labels. Nulls pass."""
    return reduce(or_, [~col(name).isin(ACCEPTED_LABELS[name]) for name in columns])


def check_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return rows with a null in any of `columns`, listing those columns in `null_columns`."""
    null_columns = all_matches({name: col(name).isNull() for name in columns})
    return rows.filter(has_any_null(columns)).withColumn("null_columns", null_columns)


def check_unique(
    rows: DataFrame, key_cols: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return duplicate keys with their `row_count` and any extra aggregates."""
    counts = rows.groupBy(*key_cols).agg(count("*").alias("row_count"), *extra_aggs)
    return counts.filter(col("row_count") > 1)


def check_accepted_values(
    rows: DataFrame,
    *columns: str,
    accepted: Mapping[str, Collection[str]] = ACCEPTED_CODES,
) -> DataFrame:
    """Count values outside each column's accepted values, in one pass over `rows`. Nulls pass."""
    findings = [
        struct(
            lit(name).alias("column_name"),
            when(~col(name).isin(*accepted[name]), col(name)).alias("bad_value"),
        )
        for name in columns
    ]
    return (
        rows.select(inline(array(*findings)))
        .filter(col("bad_value").isNotNull())
        .groupBy("column_name", "bad_value")
        .agg(count("*").alias("row_count"))
    )


def check_relationship(
    child: DataFrame, column: str, parent: DataFrame, key: str
) -> DataFrame:
    """Return orphaned child rows, whose non-null `column` matches no `key` in the parent."""
    parent_keys = parent.select(col(key).alias(column))
    return child.filter(col(column).isNotNull()).join(parent_keys, column, "left_anti")


def check_calendar_dates(
    rows: DataFrame, relations: Mapping[str, str], spine: DataFrame
) -> DataFrame:
    """Count dates missing from the calendar, per ticker, for each {relation: column} entry."""
    date_refs = [
        struct(
            lit(relation).alias("relation"), "ticker", col(column).alias("missing_date")
        )
        for relation, column in relations.items()
    ]
    dates = rows.select(inline(array(*date_refs)))
    return (
        check_relationship(dates, "missing_date", broadcast(spine), "date_key")
        .groupBy("relation", "ticker", "missing_date")
        .agg(count("*").alias("row_count"))
    )


def check_freshness(
    rows: DataFrame, as_of: datetime, warn_hours: float = 26, error_hours: float = 48
) -> DataFrame:
    """Classify the age of each ticker's latest pull as 'pass', 'warn' or 'error'."""
    age = col("age_hours")
    status_rules = {"error": age > error_hours, "warn": age > warn_hours}
    return (
        rows.groupBy("ticker")
        .agg(F.max("pull_ts_utc").alias("last_pull_ts_utc"))
        .withColumn("age_hours", hours_between("last_pull_ts_utc", lit(as_of)))
        .withColumn("status", first_match(status_rules, "pass"))
    )


def check_range(
    rows: DataFrame, column: str, low: float | Column, high: float | Column
) -> DataFrame:
    """Return rows whose `column` is outside the inclusive range [low, high]. Nulls pass."""
    return rows.filter((col(column) < low) | (col(column) > high))


def _check_instrument_limits(
    rows: DataFrame, column: str, instruments: DataFrame, defaults: Mapping[str, float]
) -> DataFrame:
    """Run `check_range` with per-instrument limits.

    `defaults` maps the lower and upper limit columns, in that order, to their fallback values.
    """
    with_limits = rows.join(instruments.select("ticker", *defaults), "ticker", "left")
    low, high = map(col, defaults)
    return check_range(with_limits.fillna(dict(defaults)), column, low, high)


def check_price_range(
    rows: DataFrame,
    date: str,
    price: str,
    instruments: DataFrame,
    limits: tuple[float, float],
) -> DataFrame:
    """Count prices outside the instrument's expected range, per ticker and day."""
    prices = rows.groupBy(
        "ticker", col(date).alias("row_date"), col(price).alias("price")
    )
    return check_price_range_from_counts(
        prices.agg(count("*").alias("row_count")), instruments, limits
    )


def check_price_range_from_counts(
    counts: DataFrame, instruments: DataFrame, limits: tuple[float, float]
) -> DataFrame:
    """Like `check_price_range`, given a `row_count` per ticker, `row_date` and `price`."""
    defaults = dict(zip(["min_price", "max_price"], limits))
    violations = _check_instrument_limits(counts, "price", instruments, defaults)
    return violations.select("ticker", "row_date", "price", *defaults, "row_count")


def check_row_count(
    chain: DataFrame, instruments: DataFrame, limits: tuple[int, int] = ROW_LIMITS
) -> DataFrame:
    """Return ticker-days with too few or too many contracts.

    See `find_pull_gaps` for days with no rows.
    """
    counts = chain.groupBy(*TICKER_DAY).agg(count("*").alias("row_count"))
    return check_row_count_from_counts(counts, instruments, limits)


def check_row_count_from_counts(
    counts: DataFrame, instruments: DataFrame, limits: tuple[int, int] = ROW_LIMITS
) -> DataFrame:
    """Like `check_row_count`, given a `row_count` per ticker-day."""
    defaults = dict(zip(["min_rows", "max_rows"], limits))
    violations = _check_instrument_limits(counts, "row_count", instruments, defaults)
    return violations.select(*TICKER_DAY, "row_count", *defaults)


def exceeds_null_rate(
    count_cols: Collection[str], threshold: float = NULL_RATE_LIMIT
) -> Column:
    """Return whether any null count, as a fraction of the group's `total`, exceeds `threshold`."""
    return reduce(or_, [col(name) / col("total") > threshold for name in count_cols])


def check_null_rate(
    rows: DataFrame,
    count_cols: Mapping[str, str] = GREEK_NULL_COUNTS,
    group_cols: Sequence[str] = TICKER_DAY,
    threshold: float = NULL_RATE_LIMIT,
) -> DataFrame:
    """Return groups in which any checked column's null rate exceeds `threshold`.

    `count_cols` maps each output null-count column to the column it checks.
    """
    null_counts = rows.groupBy(*group_cols).agg(
        count("*").alias("total"),
        *[
            count_if(col(column).isNull()).alias(name)
            for name, column in count_cols.items()
        ],
    )
    return null_counts.filter(exceeds_null_rate(count_cols, threshold))


def check_zscore(
    daily: DataFrame,
    column: str = "net_gex",
    lookback_days: int = BASELINE_DAYS,
    min_obs: int = 3,
    threshold: float = 3.0,
    latest_only: bool = True,
) -> DataFrame:
    """Return days on which the absolute z-score of `column` exceeds `threshold`.

    The baseline covers the preceding `lookback_days`. Days with a zero-variance baseline pass.
    """
    ticker_window = daily_window("ticker")
    baseline_window = ticker_window.rangeBetween(-lookback_days, -1)
    stats = daily.select(
        "ticker",
        "pull_date",
        col(column).alias(f"total_{column}"),
        avg(column).over(baseline_window).alias("mean_5d"),
        stddev_samp(column).over(baseline_window).alias("stddev_5d"),
        count("*").over(baseline_window).alias("trailing_days"),
        lead("pull_date").over(ticker_window).isNull().alias("is_last"),
    )
    abs_deviation = F.abs(col(f"total_{column}") - col("mean_5d"))
    return (
        stats.filter(col("is_last") | lit(not latest_only))
        .drop("is_last")
        .withColumn("z_score", try_divide(abs_deviation, "stddev_5d"))
        .filter((col("trailing_days") >= min_obs) & (col("z_score") > threshold))
    )


def find_pull_gaps(quotes: DataFrame, calendar: DataFrame) -> DataFrame:
    """Find runs of consecutive trading days with no chain pull within each ticker's history."""
    pull_dates = quotes.select("ticker", col("pull_date").alias("date_key")).distinct()
    trading_days = with_trading_day_no(calendar).filter("is_trading_day")
    missing_days = (
        build_ticker_spine(pull_dates, "date_key")
        .join(broadcast(trading_days.select("date_key", "trading_day_no")), "date_key")
        .join(pull_dates, ["ticker", "date_key"], "left_anti")
    )
    # Gaps and islands: trading day number minus row number is constant within a consecutive run.
    gap_id = col("trading_day_no") - row_number().over(
        daily_window("ticker", date="date_key")
    )
    return (
        missing_days.withColumn("run", gap_id)
        .groupBy("ticker", "run")
        .agg(
            F.min("date_key").alias("gap_start"),
            F.max("date_key").alias("gap_end"),
            count("*").alias("missing_days"),
        )
        .drop("run")
    )


def union_findings(label_col: str, findings: Mapping[str, DataFrame]) -> DataFrame:
    """Union results with the same schema, prepending a `label_col` that names each row's source."""
    labeled_dfs = [
        df.select(lit(name).alias(label_col), "*") for name, df in findings.items()
    ]
    return reduce(DataFrame.unionByName, labeled_dfs)
