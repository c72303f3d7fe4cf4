"""Build deduplicated daily bars from overlapping vendor pulls."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, struct

from strikemart import schemas
from strikemart.functions.dates import utc_date
from strikemart.functions.labels import all_matches
from strikemart.operators.ranking import first_per_key
from strikemart.schemas import BAR_DAY

LOOKBACK_DAYS = 5
PRICE_COLUMNS = ["open", "high", "low", "close"]
BAR_FIELDS = [*PRICE_COLUMNS, "volume"]
DELIVERY_ORDER = ["pull_ts_utc", "bar_ts"]


def normalize_bars(
    vendor_bars: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Return valid bar deliveries with the mart's column names and a UTC `trade_date`.

    Drops bars dated on the pull day, which are incomplete, and bars outside the pull's lookback
    window. `lookback_days` is the default for pulls that do not specify one.
    """
    dated = vendor_bars.withColumn("trade_date", utc_date("bar_ts"))
    age_days = datediff(utc_date("pull_ts_utc"), "trade_date")
    return (
        dated.filter(age_days.between(1, coalesce("lookback_days", lit(lookback_days))))
        .withColumnsRenamed({f"bar_{name}": name for name in BAR_FIELDS})
        .select(*schemas.BAR_DELIVERIES.names)
    )


def deduplicate_bars(deliveries: DataFrame) -> DataFrame:
    """Keep the first delivery of each bar, ignoring later revisions."""
    return first_per_key(deliveries, BAR_DAY, DELIVERY_ORDER)


def build_daily_bars(
    vendor_bars: DataFrame, lookback_days: int = LOOKBACK_DAYS
) -> DataFrame:
    """Normalize and deduplicate vendor bars to one row per ticker and day."""
    return deduplicate_bars(normalize_bars(vendor_bars, lookback_days)).drop("bar_ts")


def bar_revisions(deliveries: DataFrame) -> DataFrame:
    """Return bars whose latest delivery differs from the first (stored) one."""
    version = struct(*DELIVERY_ORDER, *BAR_FIELDS)
    bars = (
        deliveries.select(*BAR_DAY, *DELIVERY_ORDER, *BAR_FIELDS)
        .distinct()
        .groupBy(*BAR_DAY)
        .agg(
            count("*").alias("deliveries"),
            F.min(version).alias("stored"),
            F.max(version).alias("latest"),
        )
    )
    stored, latest = col("stored"), col("latest")
    changed = all_matches(
        {name: ~stored[name].eqNullSafe(latest[name]) for name in BAR_FIELDS}
    )
    return bars.select(
        *BAR_DAY,
        "deliveries",
        changed.alias("changed_fields"),
        stored["close"].alias("stored_close"),
        latest["close"].alias("latest_close"),
        stored["volume"].alias("stored_volume"),
        latest["volume"].alias("latest_volume"),
        latest["pull_ts_utc"].alias("latest_pull_ts_utc"),
    ).filter(col("changed_fields") != "")
