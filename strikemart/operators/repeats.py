"""Deduplicate a large table with few duplicate keys, shuffling only the candidate duplicates.

Key hashes are used only to identify candidates. Rows are always compared on their actual keys,
so a hash collision adds a little work but does not affect the result.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    coalesce,
    col,
    expr,
    lit,
    shiftrightunsigned,
    xxhash64,
)

from strikemart.operators.ranking import first_per_key
from strikemart.operators.skew import Order

# The Bloom filter has 2^20 words of 64 bits, and a key sets three bits of one word.
_WORD_BITS = 20


def hash_keys(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the hash of each row's key columns."""
    return df.select(xxhash64(*key_cols).alias("_hash"))


def find_duplicate_hashes(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return the key hashes that occur in more than one row."""
    return (
        hash_keys(df, key_cols)
        .groupBy("_hash")
        .count()
        .filter("count > 1")
        .drop("count")
    )


def split_by_bloom_filter(
    df: DataFrame, key_cols: Sequence[str], hashes: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into possible matches and definite non-matches of `hashes` (see `hash_keys`).

    Uses a fixed-size Bloom filter to avoid shuffling `df`. The filter saturates beyond tens of
    millions of hashes, which increases the false positives in the first result.
    """

    def bit_mask(offset: int) -> Column:
        return expr(f"shiftleft(1L, int(shiftright(_hash, {offset}) & 63))")

    word_index = shiftrightunsigned("_hash", 64 - _WORD_BITS)
    mask = bit_mask(0).bitwiseOR(bit_mask(6)).bitwiseOR(bit_mask(12))
    bloom_filter = hashes.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    hashed = df.withColumn("_hash", xxhash64(*key_cols))
    joined = hashed.join(broadcast(bloom_filter), word_index == col("_word"), "left")
    may_match = coalesce("_bits", lit(0)).bitwiseAND(mask) == mask
    return joined.filter(may_match).select(*df.columns), joined.filter(
        ~may_match
    ).select(*df.columns)


def deduplicate_by_hashes(
    df: DataFrame, key_cols: Sequence[str], order_by: Order, hashes: DataFrame
) -> DataFrame:
    """Deduplicate like `first_per_key`. `hashes` must cover every duplicate key.

    Only candidate duplicates are shuffled. They are range-partitioned by key, so when the key
    starts with a date, each date spans few tasks. `df` is scanned three times and should be a
    materialized table.
    """
    candidates, unique = split_by_bloom_filter(df, key_cols, hashes)
    return unique.unionByName(
        first_per_key(candidates.repartitionByRange(*key_cols), key_cols, order_by)
    )
