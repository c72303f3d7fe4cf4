"""Merge strategies for loading a batch into a target table."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    lit,
    shiftright,
    struct,
    xxhash64,
)

from strikemart.operators.skew import join_lookup


def with_high_water_mark(
    batch: DataFrame, target: DataFrame, date_col: str
) -> DataFrame:
    """Add `high_water_mark`, the latest date in `target` for the row's ticker."""
    high_water_marks = target.groupBy("ticker").agg(
        F.max(date_col).alias("high_water_mark")
    )
    return join_lookup(batch, high_water_marks, ["ticker"])


def is_late(date_col: str) -> Column:
    """Check whether a row is dated before its high-water mark. A new ticker has no late rows."""
    return coalesce(col(date_col) < col("high_water_mark"), lit(False))


def filter_on_time_rows(
    batch: DataFrame, target: DataFrame, date_col: str
) -> DataFrame:
    """Return batch rows dated on or after their ticker's latest date in `target`."""
    return (
        with_high_water_mark(batch, target, date_col)
        .filter(~is_late(date_col))
        .select(*batch.columns)
    )


def filter_late_rows(batch: DataFrame, target: DataFrame, date_col: str) -> DataFrame:
    """Return batch rows dated before their ticker's latest date in `target`."""
    return (
        with_high_water_mark(batch, target, date_col)
        .filter(is_late(date_col))
        .select(*batch.columns)
    )


def replace_rows(
    target: DataFrame, batch: DataFrame, delete_keys: DataFrame
) -> DataFrame:
    """Delete target rows that match `delete_keys` on all its columns, then append `batch`."""
    unmatched = target.join(delete_keys, delete_keys.columns, "left_anti")
    return unmatched.select(*target.columns).unionByName(batch)


def incremental_merge(
    target: DataFrame,
    batch: DataFrame,
    key_cols: Sequence[str],
    date_col: str,
    backfill: bool = False,
) -> DataFrame:
    """Upsert a batch that has one row per key. Late rows are dropped unless `backfill` is set."""
    accepted = batch if backfill else filter_on_time_rows(batch, target, date_col)
    return replace_rows(target, accepted, accepted.select(*key_cols))


def find_missing_rows(
    batch: DataFrame, target: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return batch rows whose key is not in `target`."""
    return batch.join(target.select(*key_cols), list(key_cols), "left_anti").select(
        *batch.columns
    )


def find_new_or_updated_rows(
    batch: DataFrame,
    target: DataFrame,
    key_cols: Sequence[str],
    version_cols: Sequence[str],
) -> DataFrame:
    """Return batch rows with a new key or newer `version_cols` than `target`. Nulls sort first."""
    existing = target.select(*key_cols, struct(*version_cols).alias("_stored"))
    is_newer = col("_stored").isNull() | (col("_stored") < struct(*version_cols))
    return (
        batch.join(existing, list(key_cols), "left")
        .filter(is_newer)
        .select(*batch.columns)
    )


def insert_missing(
    target: DataFrame, batch: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Insert batch rows with a new key, leaving existing rows unchanged (first write wins)."""
    return target.unionByName(find_missing_rows(batch, target, key_cols))


def symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows present in exactly one of the two tables."""
    return left.subtract(right).unionByName(right.subtract(left))


def find_mismatched_groups(
    left: DataFrame, right: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    """Return the groups whose rows differ between two tables with the same schema.

    Each group is reduced map-side to a sum of 128-bit row hashes, so no input rows are shuffled.
    """
    # The hash function skips nulls, so include a null flag for each column.
    hash_inputs = [
        expr for name in left.columns for expr in (col(name).isNull(), col(name))
    ]
    hashes = {f"_hash{seed}": xxhash64(lit(seed), *hash_inputs) for seed in range(2)}
    halves = [
        shiftright(name, shift).bitwiseAND(2**32 - 1)
        for name in hashes
        for shift in (0, 32)
    ]
    unioned = left.withColumn("_sign", lit(1)).unionByName(
        right.withColumn("_sign", lit(-1))
    )
    checksum_diff = greatest(
        *[F.abs(F.sum(col("_sign") * half)) for half in halves]
    ).alias("_rest")
    return (
        unioned.withColumns(hashes)
        .groupBy(*group_keys)
        .agg(checksum_diff)
        .filter("_rest > 0")
        .select(*group_keys)
    )
