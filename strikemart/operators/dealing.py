"""Repartition a stored table into evenly sized partitions with a single shuffle.

Rows are counted first, so a larger table gets more partitions rather than larger ones. The output
has a `PARTITION_COLUMN`, and windows, aggregations and joins on `get_local_group_keys` need no
further shuffle. The counts only affect balance: results are also correct for uncounted rows.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    expr,
    floor,
    get,
    getbit,
    greatest,
    lit,
    pmod,
    struct,
    when,
    xxhash64,
    year,
)

from strikemart.operators.skew import PARTITION_COLUMN, estimate_num_partitions
from strikemart.schemas import TICKER_DAY

# Partitions a DataFrame ahead of grouping by a key, which must include the ticker.
Partitioner = Callable[[DataFrame, Sequence[str]], DataFrame]

# Each ticker maps to one of these hash buckets, which a table then maps to its storage buckets.
_TICKER_BUCKET_BITS = 8
NUM_TICKER_BUCKETS = 2**_TICKER_BUCKET_BITS
# Tickers with more rows than this are salted into splits of about this size.
ROWS_PER_SHARE = 50_000


def ticker_hash_bucket() -> Column:
    return pmod(xxhash64("ticker"), lit(NUM_TICKER_BUCKETS))


def undealt(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """No-op `Partitioner` for inputs that are expensive to count. Leaves the shuffle to Spark."""
    return rows


class _PartitionRanges:
    """Orders rows by a small integer, `part`, and assigns each partition a contiguous range."""

    def __init__(self, spark: SparkSession, part: Column, sizes: Mapping[int, int]):
        part_ids = range(min(sizes, default=0), max(sizes, default=0) + 1)
        offsets = list(
            accumulate((sizes.get(part_id, 0) for part_id in part_ids), initial=0)
        )
        self._part = part - part_ids.start
        self._limits = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")
        self._tasks = estimate_num_partitions(spark, offsets[-1])
        self._length = offsets[-1] // self._tasks + 1

    def deal(self, rows: DataFrame, *hash_columns: str | Column) -> DataFrame:
        """Repartition by hashing `hash_columns` within each part's range, colocating equal keys."""
        start, end = (get(self._limits, col("_part") + step) for step in (0, 1))
        offset = start + pmod(xxhash64(*hash_columns), greatest(end - start, lit(1)))
        partition_id = coalesce(floor(offset / self._length), lit(0)).cast("int")
        assigned = (
            rows.withColumn("_part", self._part)
            .withColumn(PARTITION_COLUMN, partition_id)
            .drop("_part")
        )
        return assigned.repartitionById(self._tasks, col(PARTITION_COLUMN))


def make_ticker_partitioner(stored: DataFrame) -> Partitioner:
    """Create a `Partitioner` for `stored` and data derived from it, salting only large tickers.

    Adjacent rows of a ticker differ by a few bytes, so they compress far better colocated than
    hash-partitioned by key. Each partition also holds few ticker buckets, so it writes few files.
    """
    spark = stored.sparkSession
    ticker_hash = xxhash64("ticker")
    # Bit reversal keeps a storage bucket's hash buckets contiguous for power-of-two bucket counts.
    bits = [
        getbit(ticker_hash_bucket(), lit(i)).cast("int")
        for i in range(_TICKER_BUCKET_BITS)
    ]
    part = sum(bit * 2**i for i, bit in enumerate(reversed(bits)))
    num_salts = ceil(col("count") / ROWS_PER_SHARE)
    skewed_tickers = collect_list(when(num_salts > 1, struct(ticker_hash, num_salts)))
    bucket_stats = (
        stored.groupBy("ticker")
        .count()
        .groupBy(part)
        .agg(F.sum("count"), skewed_tickers)
        .collect()
    )
    ranges = _PartitionRanges(
        spark, part, {bucket: size for bucket, size, _ in bucket_stats}
    )
    salt_counts = dict(entry for *_, tickers in bucket_stats for entry in tickers)

    def repartition(rows: DataFrame, key: Sequence[str]) -> DataFrame:
        if not salt_counts:
            return ranges.deal(rows, "ticker")
        salt_table = pa.table(
            {"_ticker": list(salt_counts), "_shares": list(salt_counts.values())}
        )
        salt_lookup = spark.createDataFrame(salt_table)
        joined = rows.join(
            broadcast(salt_lookup), ticker_hash == col("_ticker"), "left"
        )
        salt = pmod(xxhash64(*key), col("_shares"))
        return ranges.deal(joined, "ticker", salt).drop(*salt_lookup.columns)

    return repartition


def make_month_partitioner(
    days: DataFrame, positions: DataFrame
) -> Callable[[DataFrame], DataFrame]:
    """Create a partitioner for the stored ticker-days in `days`, to apply before `fan_out_join`.

    Partitions are sized by the row count after joining `positions` and span few months, so the
    join output needs no shuffle. `positions` must be small enough to broadcast.
    """
    month = year("pull_date") * 12 + F.month("pull_date")
    joined = days.join(broadcast(positions.groupBy("ticker").count()), "ticker", "left")
    sizes = joined.groupBy(month.alias("month")).agg(F.sum(coalesce("count", lit(1))))
    ranges = _PartitionRanges(
        days.sparkSession, month, dict(sizes.dropna(subset="month").collect())
    )
    return lambda rows: ranges.deal(rows, *TICKER_DAY)
