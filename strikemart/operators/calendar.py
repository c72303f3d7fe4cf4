"""Trading calendar dimension shared by both marts.

The calendar has one row per day, only a few hundred per year, so it is safe to broadcast and to
number with an unpartitioned window.
"""

from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    broadcast,
    coalesce,
    col,
    count_if,
    date_add,
    explode,
    lit,
    month,
    quarter,
    row_number,
    sequence,
    weekday,
    weekofyear,
    year,
)

from strikemart.schemas import CONTRACT_DAY

FIRST_DAY = date(2025, 1, 1)
LAST_DAY = date(2027, 12, 31)
# Maps event types to their calendar flag columns.
EVENT_FLAGS = {
    "FOMC": "has_fomc",
    "NFP": "has_nfp",
    "CPI": "has_cpi",
    "EARNINGS": "has_earnings",
}

_PERIOD_COLUMNS = ["week_of_year", "month", "quarter", "year"]
_SATURDAY = 5


def with_date_parts(df: DataFrame) -> DataFrame:
    """Add the weekday (Monday is 0), ISO week, month, quarter and year of `date_key`."""
    return df.withColumns(
        {
            "dow": weekday("date_key"),
            "week_of_year": weekofyear("date_key"),
            "month": month("date_key"),
            "quarter": quarter("date_key"),
            "year": year("date_key"),
        }
    )


def build_date_spine(
    spark: SparkSession, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Generate one row per day from `start` to `end`, inclusive."""
    day = date_add(lit(start), col("id").cast("int"))
    offsets = spark.range((end - start).days + 1, numPartitions=1)
    return with_date_parts(offsets.select(day.alias("date_key")))


def build_ticker_spine(df: DataFrame, date_column: str = "pull_date") -> DataFrame:
    """Generate one row per ticker and day, from the ticker's first date in `df` to its last."""
    date_range = sequence(F.min(date_column), F.max(date_column))
    ticker_ranges = df.groupBy("ticker").agg(date_range.alias("days"))
    return with_date_parts(
        ticker_ranges.select("ticker", explode("days").alias("date_key"))
    )


def with_trading_days(spine: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add the holiday and trading-day flags. An early close counts as both."""
    joined = spine.join(holidays, col("date_key") == col("holiday_date"), "left")
    is_holiday = col("holiday_date").isNotNull()
    is_early_close = coalesce("early_close", lit(False))
    return joined.select(
        "date_key",
        "dow",
        ((col("dow") < _SATURDAY) & (~is_holiday | is_early_close)).alias(
            "is_trading_day"
        ),
        is_holiday.alias("is_holiday"),
        is_early_close.alias("is_early_close"),
        "holiday_name",
        *_PERIOD_COLUMNS,
    )


def build_trading_calendar(
    spine: DataFrame,
    holidays: DataFrame,
    events: DataFrame,
    event_flags: Mapping[str, str] = EVENT_FLAGS,
) -> DataFrame:
    """Build the calendar with one row per day in `spine` and non-null flags."""
    flags = events.groupBy(col("event_date").alias("date_key")).agg(
        *[
            bool_or(col("event_type") == kind).alias(flag)
            for kind, flag in event_flags.items()
        ]
    )
    calendar = with_trading_days(spine, holidays)
    return calendar.join(flags, "date_key", "left").select(
        *[name for name in calendar.columns if name not in _PERIOD_COLUMNS],
        *[coalesce(flag, lit(False)).alias(flag) for flag in event_flags.values()],
        *_PERIOD_COLUMNS,
    )


def with_trading_day_no(calendar: DataFrame) -> DataFrame:
    """Add `trading_day_no`, the running count of trading days up to and including each day."""
    window = Window.orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return calendar.withColumn(
        "trading_day_no", count_if("is_trading_day").over(window)
    )


def filter_trading_days(
    df: DataFrame, calendar: DataFrame, date_column: str
) -> DataFrame:
    """Keep rows whose `date_column` is a trading day in the calendar."""
    trading_days = calendar.filter("is_trading_day").select(
        col("date_key").alias(date_column)
    )
    return df.join(broadcast(trading_days), date_column, "left_semi")


def with_calendar_roles(
    df: DataFrame, calendar: DataFrame, roles: Mapping[str, str]
) -> DataFrame:
    """Join the calendar as a role-playing dimension, once per {prefix: date column} entry.

    Dates outside the calendar get nulls.
    """
    for prefix, date_column in roles.items():
        role_dim = calendar.toDF(*[f"{prefix}_{name}" for name in calendar.columns])
        join_condition = col(date_column) == col(f"{prefix}_date_key")
        df = df.join(broadcast(role_dim), join_condition, "left").drop(
            f"{prefix}_date_key"
        )
    return df


def calendar_roles(facts: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each fact's trade-date and expiry-date flags and its trading days to expiry."""
    roles = {"trade": "pull_date", "expiry": "expiry"}
    flags = ["is_trading_day", "is_early_close", *EVENT_FLAGS.values()]
    days_to_expiry = col("expiry_trading_day_no") - col("trade_trading_day_no")
    return with_calendar_roles(facts, with_trading_day_no(calendar), roles).select(
        *CONTRACT_DAY,
        "expiry",
        *[f"{prefix}_{flag}" for prefix in roles for flag in flags],
        days_to_expiry.cast("int").alias("trading_days_left"),
    )


def upcoming_events(
    events: DataFrame, as_of: date, horizon_days: int = 14
) -> DataFrame:
    """Return events from `as_of` through `horizon_days` days later, numbered in date order."""
    columns = ["event_date", "event_type", "event_name", "impact"]
    event_no = row_number().over(Window.orderBy(*map(asc_nulls_last, columns)))
    upcoming = events.filter(
        col("event_date").between(as_of, as_of + timedelta(horizon_days))
    )
    return upcoming.select(event_no.alias("event_no"), *columns)
