"""Build the daily option chain by deduplicating pulls to one decoded quote per contract and day."""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    desc_nulls_last,
    lag,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from strikemart.functions.aggregates import first_by
from strikemart.functions.fence import expand_struct_once, evaluate_once
from strikemart.functions.labels import first_match
from strikemart.functions.symbols import (
    expiry_date,
    may_be_call,
    strike_bucket,
    parse_suffix,
    symbol_suffix,
)
from strikemart.operators.ranking import first_per_key
from strikemart.operators.repeats import find_duplicate_hashes, deduplicate_by_hashes
from strikemart.operators.skew import Order
from strikemart.schemas import CONTRACT, CONTRACT_DAY, TICKER_DAY

DECODED_COLUMNS = ["expiry", "option_type", "strike"]


def occ_decode(quotes: DataFrame) -> DataFrame:
    """Add `expiry`, `option_type` and `strike`. Rows with invalid symbols are kept, with nulls."""
    suffix = symbol_suffix(col("option_symbol"), col("ticker"))
    decoded = struct(expiry_date("yymmdd").alias("expiry"), "option_type", "strike")
    passthrough_columns = [
        name for name in quotes.columns if name not in DECODED_COLUMNS
    ]
    return (
        quotes.withColumn("suffix", suffix)
        .withColumns(parse_suffix(col("suffix")))
        .withColumn("yymmdd", evaluate_once(col("yymmdd")))
        .select(*passthrough_columns, expand_struct_once(decoded))
    )


def strike_bucket_keys() -> Order:
    """Return partition keys shared by all daily strike aggregations that also split skewed days."""
    return [*TICKER_DAY, strike_bucket()]


def get_latest_quotes(quotes: DataFrame, key: Order = CONTRACT_DAY) -> DataFrame:
    """Return the latest quote for each contract and day."""
    return first_per_key(quotes, key, [desc("pull_ts_utc")])


def build_daily_chain(
    quotes: DataFrame, partition_by: Order = (), num_partitions: int | None = None
) -> DataFrame:
    """Return the latest quote for each contract and day, with its symbol decoded.

    `partition_by` keys must be derivable from contract and day. If given, the single shuffle uses
    them, so a downstream step that groups by them needs no further shuffle. Filters on decoded
    columns are then pushed below that shuffle, so building facts never shuffles invalid symbols or
    contracts in their last week. `num_partitions` sizes that shuffle; by default Spark chooses.
    """
    decoded = occ_decode(quotes)
    key = [*CONTRACT, "pull_date"]
    if not partition_by:
        return get_latest_quotes(decoded, key)
    derived_keys = [column for column in partition_by if not isinstance(column, str)]
    if any(column == "pull_date" for column in partition_by if isinstance(column, str)):
        # No per-contract window can reuse this sort, so sort by a hash first instead of strings.
        derived_keys.insert(0, xxhash64(*key))
    partitioned = (
        decoded.repartition(num_partitions, *partition_by)
        if num_partitions
        else decoded.repartition(*partition_by)
    )
    return get_latest_quotes(partitioned, [*derived_keys, *key, *DECODED_COLUMNS])


def build_daily_chain_from_stored(quotes: DataFrame) -> DataFrame:
    """Build the daily chain from stored quotes, shuffling only duplicated contract-days."""
    duplicate_hashes = find_duplicate_hashes(quotes, CONTRACT_DAY)
    return occ_decode(
        deduplicate_by_hashes(
            quotes, CONTRACT_DAY, [desc("pull_ts_utc")], duplicate_hashes
        )
    )


def filter_call_quotes(quotes: DataFrame) -> DataFrame:
    """Drop puts before any shuffle. All pulls of a symbol are kept or dropped together."""
    return quotes.filter(may_be_call(col("option_symbol")))


def get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry per contract and day, by pull time, then `doc_id`, then `entry_no`.

    Rows with a null `doc_id` rank last on ties.
    """
    order_by = [
        desc("pull_ts_utc"),
        desc_nulls_last("doc_id"),
        desc_nulls_last("entry_no"),
    ]
    return first_per_key(entries, CONTRACT_DAY, order_by).drop("entry_no")


def with_backfill_outcome(candidates: DataFrame, stored: DataFrame) -> DataFrame:
    """Add each late quote's upsert `outcome`: 'inserted', 'replaced' or 'kept' (no change)."""
    existing = stored.select(
        *CONTRACT_DAY,
        col("pull_ts_utc").alias("old_pull_ts_utc"),
        col("open_interest").alias("old_open_interest"),
    )
    rules = {
        "inserted": col("old_pull_ts_utc").isNull(),
        "replaced": col("pull_ts_utc") >= col("old_pull_ts_utc"),
    }
    joined = candidates.join(existing, CONTRACT_DAY, "left")
    return joined.withColumn("outcome", first_match(rules, "kept"))


def build_backfill_report(outcomes: DataFrame) -> DataFrame:
    """Report each late quote's stored pull time and open interest before and after the merge."""
    is_kept = col("outcome") == "kept"
    tracked_columns = ["pull_ts_utc", "open_interest"]
    new_columns = [
        when(is_kept, col(f"old_{n}")).otherwise(col(n)).alias(n)
        for n in tracked_columns
    ]
    old_columns = [f"old_{name}" for name in tracked_columns]
    return outcomes.select(
        *CONTRACT_DAY, "doc_id", "outcome", *old_columns, *new_columns
    )


def repull_changes(quotes: DataFrame) -> DataFrame:
    """Return same-day re-pulls that changed a contract's open interest, volume or spot."""
    value_columns = ["open_interest", "volume", "underlying_close"]
    tracked_columns = ["pull_ts_utc", *value_columns]
    window = Window.partitionBy(*CONTRACT_DAY).orderBy("pull_ts_utc")
    lag_pairs = [
        c
        for name in tracked_columns
        for c in (name, lag(name).over(window).alias(f"old_{name}"))
    ]
    # Duplicates are removed map-side first, so each window holds only one day's distinct pulls.
    lagged = (
        quotes.select(*CONTRACT_DAY, *tracked_columns)
        .distinct()
        .select(*CONTRACT_DAY, *lag_pairs)
    )
    has_changed = reduce(
        or_, [~col(name).eqNullSafe(col(f"old_{name}")) for name in value_columns]
    )
    return lagged.filter(col("old_pull_ts_utc").isNotNull() & has_changed)


def contract_lifecycle(chain: DataFrame) -> DataFrame:
    """Aggregate to one row per contract: dates seen, first trade, volume and open interest."""
    day = col("pull_date")
    oi = col("open_interest")
    return chain.groupBy(*CONTRACT, "expiry", "option_type", "strike").agg(
        F.min(day).alias("first_seen_date"),
        F.max(day).alias("last_seen_date"),
        count("*").alias("days_seen"),
        F.min(when(col("volume") > 0, day)).alias("first_traded_date"),
        F.sum(coalesce("volume", lit(0))).alias("total_volume"),
        F.max(oi).alias("peak_oi"),
        first_by(day, -oi.cast("bigint"), day, where=oi.isNotNull()).alias(
            "peak_oi_date"
        ),
        max_by(oi, day).alias("last_oi"),
    )
