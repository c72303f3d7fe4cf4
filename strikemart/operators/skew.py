"""Exact, skew-tolerant operators for groups and join keys that are too large for one task.

A group is split into buckets, by strike range or by quantiles of its own rows. Each bucket is
processed independently, and the buckets of a group exchange one row of totals each. The plan is
the same at every data size and needs no preliminary job. Materialized data can be counted first
instead, so that only skewed groups pay the cost of bucketing; see `split_skewed_groups`.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    explode,
    lit,
    median,
    percentile_approx,
    pmod,
    row_number,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from strikemart.functions.fence import evaluate_once, share_exchange
from strikemart.session import broadcast_threshold, estimated_bytes, source_bytes
from strikemart.sources.scratch import materialize

Order = Sequence[str | Column]

BUCKET_COLUMN = "band"
# The partition a row was assigned to; see the `dealing` module.
PARTITION_COLUMN = "_task"
HOLDERS_PER_TASK = 1000
# Target row count per task. Larger groups are treated as skewed and split.
ROWS_PER_TASK = 400_000
_MIN_ROWS_PER_TASK = 10_000
# Maximum source table bytes whose aggregated rows are sorted by one task.
SOURCE_BYTES_PER_TASK = 16 * 2**20

# Sample one row in N as a bucket boundary. Groups with too few samples are not split.
_ROWS_PER_LIMIT, _FEWEST_LIMITS = 32, 16
# Number of salt values a group is spread over while its bucket boundaries are computed.
_SHARES = 16

# Quantiles three rank errors either side of the median, so the bounds contain both middle values.
_PERCENTILE_ACCURACY = 10_000
_MEDIAN_BRACKET = [0.5 - 3 / _PERCENTILE_ACCURACY, 0.5 + 3 / _PERCENTILE_ACCURACY]


def estimate_num_partitions(spark: SparkSession, rows: int) -> int:
    """Return a partition count that keeps the cores busy, with up to `ROWS_PER_TASK` rows each."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(rows // ROWS_PER_TASK + 1, parallelism)


def get_local_group_keys(rows: DataFrame, key: Sequence[str]) -> list[str]:
    """Return `key`, plus `PARTITION_COLUMN` if present, to group data pre-partitioned by `key`."""
    return [*key, PARTITION_COLUMN] if PARTITION_COLUMN in rows.columns else list(key)


def split_skewed_groups(
    rows: DataFrame, group_cols: Sequence[str]
) -> tuple[DataFrame, DataFrame | None]:
    """Split `rows` into groups that fit in one task and skewed groups (None if there are none).

    The first result is range-partitioned by `group_cols`, so it can be aggregated, ranked and
    written by group without another shuffle. Groups are counted eagerly, so `rows` should be
    materialized.
    """
    group_sizes = rows.groupBy(*group_cols).agg(count("*").alias("_size"))
    total_rows, max_size = (
        n or 0 for n in group_sizes.agg(F.sum("_size"), F.max("_size")).first()
    )
    num_partitions = estimate_num_partitions(rows.sparkSession, total_rows)
    if max_size <= ROWS_PER_TASK:
        return rows.repartitionByRange(num_partitions, *group_cols), None
    flagged = join_lookup(
        rows, group_sizes.filter(col("_size") > ROWS_PER_TASK), group_cols
    )
    unskewed = (
        flagged.filter("_size IS NULL")
        .drop("_size")
        .repartitionByRange(num_partitions, *group_cols)
    )
    return unskewed, flagged.filter("_size IS NOT NULL").drop("_size")


def _estimate_sort_partitions(rows: DataFrame) -> int:
    shuffle_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, source_bytes(rows) // SOURCE_BYTES_PER_TASK + 1)


def _has_small_source(rows: DataFrame) -> bool:
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return source_bytes(rows) < cores * SOURCE_BYTES_PER_TASK


def spread(rows: DataFrame, *keys: str, like: DataFrame | None = None) -> DataFrame:
    """Repartition `rows` by `keys` before a sort, scaling the partition count with source size.

    By default, Spark caps the count at its shuffle partitions and coalesces by compressed size.
    Sources that are small for the available cores keep that default. A join preserves this
    partitioning only if its smaller side is also spread, with `like` set to the larger side.
    """
    reference_df = rows if like is None else like
    if _has_small_source(reference_df):
        return rows
    return rows.repartition(_estimate_sort_partitions(reference_df), *keys)


def aggregate_in_two_stages(
    rows: DataFrame,
    subgroup_cols: Sequence[str],
    group_cols: Sequence[str],
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by `group_cols`, given rows clustered by the finer-grained `subgroup_cols`.

    For large sources, each subgroup is pre-aggregated locally before `spread` repartitions it, so
    a hot group shuffles little data. The same `aggregates` then merge the partial results, so each
    must be aliased to the name of its input column.
    """
    if not _has_small_source(rows):
        rows = spread(rows.groupBy(*subgroup_cols).agg(*aggregates), *group_cols)
    return rows.groupBy(*group_cols).agg(*aggregates)


def repartition_by_bucket(rows: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Repartition by group and `BUCKET_COLUMN`, with one exchange reused by all consumers."""
    return share_exchange(
        rows.repartition(*group_cols, BUCKET_COLUMN), *group_cols, BUCKET_COLUMN
    )


def with_running_sums(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    terms: Mapping[str, Column],
    groups_colocated: bool = False,
) -> DataFrame:
    """Add the cumulative sum `<term>_running` and the group total `<term>_total` for each term.

    `BUCKET_COLUMN` must be non-decreasing along `order_by`. Group keys, buckets and terms must not
    be null. With `groups_colocated`, each group is already in one partition and is summed locally.
    """
    if groups_colocated:
        group_window, frame_start = (
            Window.partitionBy(*group_cols).orderBy(*order_by),
            Window.unboundedPreceding,
        )
        frame_ends = {"running": Window.currentRow, "total": Window.unboundedFollowing}
        sums = {
            f"{name}_{suffix}": F.sum(term).over(
                group_window.rowsBetween(frame_start, frame_end)
            )
            for name, term in terms.items()
            for suffix, frame_end in frame_ends.items()
        }
        return rows.dropna(subset=list(group_cols)).withColumns(sums)
    # These sums cost more than their byte size suggests, so stop Spark coalescing the partitions.
    bucketed = share_exchange(
        rows.repartition(_estimate_sort_partitions(rows), *group_cols, BUCKET_COLUMN),
        *group_cols,
        BUCKET_COLUMN,
    )
    frame_start = Window.unboundedPreceding
    bucket_window = Window.partitionBy(*group_cols).orderBy(BUCKET_COLUMN)
    frames = {
        "before": bucket_window.rowsBetween(frame_start, -1),
        "total": bucket_window.rowsBetween(frame_start, Window.unboundedFollowing),
    }
    sums = bucketed.groupBy(*group_cols, BUCKET_COLUMN).agg(
        *[F.sum(terms[name]).alias(name) for name in terms]
    )
    offsets = spread(sums, *group_cols).select(
        *group_cols,
        BUCKET_COLUMN,
        *[
            F.sum(name).over(frames[suffix]).alias(f"{name}_{suffix}")
            for name in terms
            for suffix in frames
        ],
    )
    running_window = (
        Window.partitionBy(*group_cols, BUCKET_COLUMN)
        .orderBy(*order_by)
        .rowsBetween(frame_start, Window.currentRow)
    )
    running_sums = {
        f"{name}_running": F.sum(term).over(running_window)
        + coalesce(f"{name}_before", lit(0))
        for name, term in terms.items()
    }
    return bucketed.join(offsets, [*group_cols, BUCKET_COLUMN]).withColumns(
        running_sums
    )


def with_rank(
    rows: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    name: str,
    bucket_bits: int = 9,
) -> DataFrame:
    """Add a 1-based row number within each group. All `order_by` keys must be ascending.

    A large group is split into up to 2^`bucket_bits` buckets of similar size. The boundaries are
    the sort keys with the smallest hashes: a quantile sketch that is merged map-side and is
    deterministic across task retries. Full sort keys are compared, so a group is split even if its
    leading values all tie.
    """
    # A struct is never null, so no join adds a null filter to only one consumer of the shared shuffle.
    bucket_keys = ["_group", BUCKET_COLUMN]
    sample_hash = xxhash64(*group_cols, *order_by)
    salt_cols = {
        "_group": struct(*group_cols),
        "_draw": sample_hash,
        BUCKET_COLUMN: sample_hash.bitwiseAND(_SHARES - 1),
    }
    keyed = repartition_by_bucket(rows.withColumns(salt_cols), ["_group"]).withColumn(
        "_key", struct(*order_by)
    )
    sample_window = Window.partitionBy("_group").orderBy("_draw")
    boundaries = (
        keyed.filter(col("_draw").between(0, 2**64 // _ROWS_PER_LIMIT))
        .select("_group", "_key", row_number().over(sample_window).alias("_place"))
        .filter(col("_place") < 2**bucket_bits)
        .groupBy("_group")
        .agg(sort_array(collect_list("_key")).alias("_limits"))
        .filter(size("_limits") >= _FEWEST_LIMITS)
        .withColumn(BUCKET_COLUMN, F.expr(f"explode(sequence(0L, {_SHARES - 1}L))"))
    )
    bucketed = keyed.join(boundaries, bucket_keys, "left").withColumn(
        BUCKET_COLUMN, lit(0)
    )
    # Binary search, unrolled so that it stays in generated code and never copies the boundaries.
    for step in (2**bit for bit in reversed(range(bucket_bits))):
        reaches_boundary = f"get(_limits, {BUCKET_COLUMN} + {step - 1}) <= _key"
        bucketed = bucketed.withColumn(
            BUCKET_COLUMN,
            F.expr(
                f"if({reaches_boundary}, {BUCKET_COLUMN} + {step}, {BUCKET_COLUMN})"
            ),
        )

    preceding_window = (
        Window.partitionBy("_group")
        .orderBy(BUCKET_COLUMN)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    counts = bucketed.filter("_limits IS NOT NULL").groupBy(*bucket_keys).count()
    offsets = counts.select(
        *bucket_keys, F.sum("count").over(preceding_window).alias("_before")
    )
    local_rank = row_number().over(Window.partitionBy(*bucket_keys).orderBy(*order_by))
    ranked = bucketed.select(*rows.columns, *bucket_keys, local_rank.alias("_place"))
    rank = (col("_place") + coalesce("_before", lit(0))).cast("int").alias(name)
    return ranked.join(offsets, bucket_keys, "left").select(*rows.columns, rank)


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """Add group-level aggregates to each row, keeping the rows partitioned by bucket."""
    bucketed = repartition_by_bucket(rows, group_cols)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    return join_by_bucket(
        bucketed,
        bucketed.groupBy(*group_cols).agg(collect_buckets(), *agg_exprs),
        group_cols,
    )


def collect_buckets() -> Column:
    """Return an aggregate that collects a group's distinct buckets as `bands`."""
    return collect_set(BUCKET_COLUMN).alias("bands")


def join_by_bucket(
    rows: DataFrame, groups: DataFrame, group_cols: Sequence[str]
) -> DataFrame:
    """Join one row per group to `rows`, replicating it to each bucket from `collect_buckets`."""
    return rows.join(
        groups.withColumn(BUCKET_COLUMN, explode("bands")).drop("bands"),
        [*group_cols, BUCKET_COLUMN],
    )


def can_broadcast(rows: DataFrame) -> bool:
    """Return whether the estimated size of `rows` is within the broadcast threshold."""
    return estimated_bytes(rows) <= broadcast_threshold(rows.sparkSession)


def fan_out_join(
    daily: DataFrame, holders: DataFrame, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each holder to every daily row for its key, spreading hot keys over many tasks.

    The output is far larger than either input, which Spark's skew handling cannot anticipate.
    Holders within the broadcast threshold are broadcast to evenly repartitioned daily rows. Above
    it, holders are salted into groups of about `HOLDERS_PER_TASK`, and daily rows are replicated
    only for keys with multiple salts. Daily rows already partitioned by
    `dealing.make_month_partitioner` are not shuffled.
    """
    if PARTITION_COLUMN in daily.columns:
        return daily.join(broadcast(holders), list(on), how)
    if can_broadcast(holders):
        num_partitions = int(
            daily.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        return daily.repartition(num_partitions, *on, "pull_date").join(
            broadcast(holders), list(on), how
        )
    salt_counts = holders.groupBy(*on).agg(
        ceil(count("*") / HOLDERS_PER_TASK).alias("_shares")
    )
    hot_keys = materialize(salt_counts.filter("_shares > 1"))
    num_salts = coalesce("_shares", lit(1))

    def with_salt(rows: DataFrame, salt: Column) -> DataFrame:
        return (
            join_lookup(rows, hot_keys, on).withColumn("_share", salt).drop("_shares")
        )

    replicated_daily = with_salt(daily, explode(sequence(lit(0), num_salts - 1)))
    salted_holders = with_salt(holders, pmod(xxhash64(*holders.columns), num_salts))
    return replicated_daily.join(
        salted_holders.hint("merge"), [*on, "_share"], how
    ).drop("_share")


def join_lookup(
    rows: DataFrame, lookup: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join a lookup table with one or a few rows per key to `rows`, which may have hot keys.

    The lookup is broadcast if it is within the session's threshold. If its estimate is too large,
    it is materialized and measured first. Above the threshold, Spark's skew join splits only the
    hot keys. This requires that the lookup is not an aggregate and that no later step relies on the
    join's partitioning. Materializing the lookup ensures the first, and an optimization fence on a
    key column ensures the second.
    """
    if not can_broadcast(lookup):
        lookup = materialize(lookup)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), list(on), how)
    return rows.join(lookup, list(on), how).withColumn(on[0], evaluate_once(col(on[0])))


def aggregate_with_medians(
    rows: DataFrame,
    group_cols: Sequence[str],
    medians: Mapping[str, str],
    *other_aggs: Column,
) -> DataFrame:
    """Aggregate by `group_cols`, adding exact medians given as {output name: input column}.

    Spark's `median` holds every distinct value of a group in one task. A first pass bounds the
    median with approximate percentiles. Clamping values to those bounds preserves the median and
    leaves fewer than 0.1% of them distinct. `rows` is read twice.
    """
    keyed = rows.withColumn("_group", struct(*group_cols))
    bounds = keyed.groupBy("_group").agg(
        *[
            percentile_approx(column, _MEDIAN_BRACKET, _PERCENTILE_ACCURACY).alias(
                f"_{name}"
            )
            for name, column in medians.items()
        ]
    )

    def median_agg(name: str, value: Column) -> Column:
        low = col(f"_{name}")[0]
        high = col(f"_{name}")[1]
        clamped = when(value < low, low).when(value > high, high).otherwise(value)
        return median(clamped).alias(name)

    exact_medians = [median_agg(name, col(column)) for name, column in medians.items()]
    with_bounds = join_lookup(keyed, bounds, ["_group"])
    return with_bounds.groupBy(*group_cols).agg(*other_aggs, *exact_medians)
