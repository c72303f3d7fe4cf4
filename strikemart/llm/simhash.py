"""Near-duplicate detection using SimHash and a meet-in-the-middle Hamming neighbour search.

Any two fingerprints within Hamming distance r share a variant within ceil(r / 2) bits of both.
Each distinct fingerprint is therefore exploded into its Hamming ball of that radius, and only
fingerprints that share a variant are compared. Group size is bounded by the size of the ball
(65 for r = 2), so heavily duplicated texts do not cause data skew.
"""

from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    explode,
    first,
    greatest,
    least,
    lit,
    min_by,
    struct,
    xxhash64,
)

from strikemart.llm.arrays import flat_bytes, owners, concat_ranges
from strikemart.llm.components import connected_components
from strikemart.llm.frames import (
    temp_column_name,
    row_key,
    split_by_ids,
    stage,
    stage_and_cleanup,
)
from strikemart.llm.texts import Words, make_text_udf

BITS = 64
SEED = 42
# The Hamming ball has 2,081 variants at distance 4, but 43,745 at distance 5.
MAX_DISTANCE = 4


def fingerprint(text: Column | str = "text", shingle_words: int = 3) -> Column:
    """Compute the 64-bit SimHash of a text as a long.

    A bit is set if it is set in more than half of the shingles' XXH64 hashes. ASCII letters are
    lowercased, and every occurrence of a shingle counts. A text shorter than `shingle_words` forms
    a single shingle. Null texts and texts without words have fingerprint 0.
    """

    def fingerprints(texts: pa.Array) -> pa.Array:
        hashes, counts = _shingle_hashes(Words(pc.ascii_lower(texts)), shingle_words)
        return pa.array(_majority_bits(hashes, counts))

    return make_text_udf(fingerprints, "long")(text)


def find_hamming_edges(fingerprints: DataFrame, max_distance: int = 2) -> DataFrame:
    """Return distinct edges that transitively connect all fingerprints within `max_distance`.

    Each fingerprint is paired only with the one nearest to the variant, rather than with the whole
    group. This preserves connectivity: any two fingerprints within `max_distance` share a midpoint
    variant, and the fingerprint nearest to it is within `max_distance` of both.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"max_distance must be from 0 to {MAX_DISTANCE}")
    flip_masks = explode(lit(_hamming_ball_masks((max_distance + 1) // 2))).alias(
        "flips"
    )
    # Set the partition count explicitly, or Spark would base it on the size before the explode.
    num_partitions = int(
        fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    variants = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(num_partitions, xxhash64("fingerprint"))
        .select("fingerprint", flip_masks)
        .select(col("fingerprint").bitwiseXOR(col("flips")).alias("variant"), "flips")
    )
    original = col("variant").bitwiseXOR(col("flips"))
    nearest = first(original).over(
        Window.partitionBy("variant").orderBy(bit_count("flips"), original)
    )
    pairs = variants.select(original.alias("own"), nearest.alias("nearest"))
    distance = bit_count(col("own").bitwiseXOR(col("nearest")))
    endpoints = [
        least("own", "nearest").alias("low"),
        greatest("own", "nearest").alias("high"),
    ]
    return pairs.filter(distance.between(1, max_distance)).select(*endpoints).distinct()


def cluster_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return one row per document with its `doc_id`, `fingerprint` and `component_id`.

    `component_id` is the smallest id reachable through edges of at most `max_distance` bits, and
    is null only if all ids in the component are null. Texts without words are clustered like any
    other, and rows that share an id are fingerprinted independently. Memory use per text is
    proportional to its word count. Empty input returns no rows, and other columns are not read.
    """
    members = _assign_clusters(documents, shingle_words, max_distance)
    return members.join(stage(_select_representatives(members)), "root").select(
        "row_key.doc_id", "fingerprint", col("first.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Keep exactly one row per `cluster_near_duplicates` cluster, choosing the smallest id.

    Duplicates are identified from fingerprints. Only documents whose id may match a duplicate
    have their text shuffled.
    """
    duplicate_keys = stage_and_cleanup(
        lambda: _find_duplicate_keys(
            _assign_clusters(documents, shingle_words, max_distance)
        )
    )
    candidates, unaffected = split_by_ids(
        documents, duplicate_keys.select("row_key.doc_id")
    )
    join_key = temp_column_name()
    keys_to_drop = duplicate_keys.filter("beaten").select("row_key").toDF(join_key)
    # Match the staged key's type exactly so that dropDuplicates can reuse the join's shuffle.
    keyed = candidates.withColumn(
        join_key, row_key().cast(keys_to_drop.schema[join_key].dataType)
    )
    return unaffected.union(
        keyed.join(keys_to_drop, join_key, "left_anti")
        .dropDuplicates([join_key])
        .drop(join_key)
    )


def _find_duplicate_keys(members: DataFrame) -> DataFrame:
    """Return each `row_key` that is not its cluster's representative (`beaten`) or is repeated."""
    key_counts = stage(members.groupBy("row_key", "root").count())
    is_superseded = (col("row_key") != col("first")).alias("beaten")
    flagged = key_counts.join(
        stage(_select_representatives(key_counts)), "root"
    ).select("row_key", is_superseded, "count")
    return flagged.filter("beaten OR count > 1").drop("count")


def _assign_clusters(
    documents: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprint_col = fingerprint("text", shingle_words).alias("fingerprint")
    fingerprints = stage(documents.select(row_key(), fingerprint_col))
    roots = connected_components(find_hamming_edges(fingerprints, max_distance)).toDF(
        "fingerprint", "root"
    )
    members = fingerprints.join(roots, "fingerprint", "left")
    return members.withColumn("root", coalesce("root", "fingerprint"))


def _select_representatives(members: DataFrame) -> DataFrame:
    nulls_last = struct(col("row_key.doc_id").isNull(), "row_key")
    return members.groupBy("root").agg(min_by("row_key", nulls_last).alias("first"))


def _hamming_ball_masks(radius: int) -> np.ndarray:
    """Return all bitmasks with at most `radius` bits set."""
    bit_combinations = (
        bits for size in range(radius + 1) for bits in combinations(range(BITS), size)
    )
    return np.array(
        [sum(1 << bit for bit in bits) for bits in bit_combinations], np.uint64
    ).view(np.int64)


def _shingle_hashes(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of all shingles and the shingle count per text."""
    counts = np.maximum(words.counts - size + 1, np.minimum(words.counts, 1))
    starts = concat_ranges(words.offsets[:-1], counts)
    ends = np.minimum(starts + size, np.repeat(words.offsets[1:], counts))
    data, offsets = flat_bytes(pc.binary_join_element_wise(words.values, "", " "))
    buffer = data.tobytes()
    digest = xxhash.xxh64_intdigest
    bounds = zip(offsets[starts].tolist(), (offsets[ends] - 1).tolist())
    return (
        np.array([digest(buffer[start:end], SEED) for start, end in bounds], "<u8"),
        counts,
    )


def _majority_bits(hashes: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Compute the bitwise majority of each text's hashes, using one histogram per byte position."""
    bit_lookup = (np.arange(256)[:, None] >> np.arange(8)) & 1
    bin_offsets = owners(counts) * 256
    majority = np.empty((len(counts), 8), np.uint8)
    for byte_index, byte in enumerate(hashes.view(np.uint8).reshape(-1, 8).T):
        histogram = np.bincount(
            bin_offsets + byte, minlength=len(counts) * 256
        ).reshape(-1, 256)
        is_set = 2 * (histogram @ bit_lookup) > counts[:, None]
        majority[:, byte_index] = np.packbits(is_set, axis=1, bitorder="little")[:, 0]
    return majority.view("<i8").ravel()
