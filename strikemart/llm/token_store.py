"""Store a corpus as a single stream of Huffman-encoded token ids, sorted by ascending `doc_id`.

A store is a directory of three Parquet tables:

- `code`: each observed `token_id` with its `count` and code length `bits`, which is enough to
  rebuild the canonical code, plus the number of ids per block, `block_ids`.
- `documents`: one file per shard, with each document's `n_tokens`, its `offset` in the shard, its
  encoded `payload`, and the bit offsets of its blocks, `checkpoints`.
- `shards`: the starting token offset of each shard. Written last, it acts as the commit marker.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    crc32,
    lit,
    monotonically_increasing_id,
)

from strikemart.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    lengths_to_offsets,
    split_text_batches,
)
from strikemart.llm.frames import (
    doc_id,
    cache_per_worker,
    compute_shard_offsets,
    sort_into_shards,
    stage,
)
from strikemart.llm.huffman import HuffmanCode, limited_code_lengths

_ENCODED_SCHEMA = (
    "doc_id long, row long, n_tokens long, checkpoints array<long>, payload binary"
)
_CHUNK_BYTES = 1 << 19


def write_token_store(
    tokens_df: DataFrame,
    path: str,
    id_bytes: int = 4,
    max_bits: int = 20,
    block_ids: int = 256,
) -> None:
    """Write rows of `doc_id` and `token_ids` (little-endian integers of `id_bytes` bytes each).

    The Huffman code is built from corpus-wide token frequencies, and only encoded bytes are
    shuffled. Null `token_ids` are stored as empty. Null doc ids sort last, and rows with duplicate
    doc ids are all kept, ordered by payload checksum. If a store already exists at `path`, the
    write fails without modifying it. Long documents are encoded in multiple blocks, empty input
    produces an empty store, and other columns are ignored.
    """
    spark = tokens_df.sparkSession
    id_dtype = np.dtype(f"<u{id_bytes}")
    ids = coalesce("token_ids", lit(b"")).alias("ids")
    staged_df = stage(
        tokens_df.select(doc_id(), monotonically_increasing_id().alias("row"), ids)
    )

    token_counts = _count_token_frequencies(staged_df, id_dtype)
    code_lengths = limited_code_lengths(token_counts["count"].to_numpy(), max_bits)
    code_df = spark.createDataFrame(
        token_counts.append_column("bits", pa.array(code_lengths))
    )
    code_df.withColumn("block_ids", lit(block_ids)).coalesce(1).write.parquet(
        f"{path}/code"
    )
    get_codec = _load_huffman_code(spark, path)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "ids", _CHUNK_BYTES):
            data, offsets = flat_bytes(batch["ids"])
            n_tokens = np.diff(offsets) // id_bytes
            payload, byte_offsets, checkpoints = get_codec().encode(
                data.view(id_dtype), n_tokens
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row": batch["row"],
                    "n_tokens": n_tokens,
                    "checkpoints": list_array(
                        checkpoints, get_codec().block_counts(n_tokens)
                    ),
                    "payload": binary_array(payload, byte_offsets),
                }
            )

    # The row id is a tiebreaker, so even identical rows can be spread across shards.
    sort_keys = [col("doc_id").asc_nulls_last(), crc32("payload"), "row"]
    sorted_df = sort_into_shards(
        staged_df.mapInArrow(encode, _ENCODED_SCHEMA), sort_keys, "n_tokens"
    )
    sorted_df.drop("row").write.parquet(f"{path}/documents")
    shard_offsets_df = compute_shard_offsets(
        spark.read.parquet(f"{path}/documents"), "n_tokens"
    )
    shard_offsets_df.coalesce(1).write.parquet(f"{path}/shards")


def read_token_store(
    spark: SparkSession, path: str, doc_ids: tuple[int, int] | None = None
) -> DataFrame:
    """Read each document's `doc_id`, `start` offset in the stream, `n_tokens` and `token_ids`.

    Token ids are returned as little-endian unsigned 32-bit integers. If `doc_ids` is given, only
    documents in that inclusive range are read and decoded.
    """
    get_codec = _load_huffman_code(spark, path)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches, "payload", _CHUNK_BYTES):
            n_tokens = batch["n_tokens"].to_numpy()
            checkpoints = batch["checkpoints"].flatten()
            ids = get_codec().decode(
                *flat_bytes(batch["payload"]), checkpoints.to_numpy(), n_tokens
            )
            metadata = batch.select(["doc_id", "start", "n_tokens"])
            yield metadata.append_column(
                "token_ids", binary_array(ids, lengths_to_offsets(n_tokens))
            )

    documents_df = spark.read.parquet(f"{path}/documents")
    if doc_ids:
        documents_df = documents_df.filter(col("doc_id").between(*doc_ids))
    start = (col("shard_start") + col("offset")).alias("start")
    return (
        documents_df.join(broadcast(spark.read.parquet(f"{path}/shards")), "shard")
        .select("doc_id", start, "n_tokens", "checkpoints", "payload")
        .mapInArrow(decode, "doc_id long, start long, n_tokens long, token_ids binary")
    )


def _count_token_frequencies(staged_df: DataFrame, id_dtype: np.dtype) -> pa.Table:
    """Count token ids, pre-aggregating per task so vocabulary size bounds the shuffle and result."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(0, np.int64)
        for batch in split_text_batches(batches, "ids"):
            counts = np.bincount(
                flat_bytes(batch["ids"])[0].view(id_dtype), minlength=len(totals)
            )
            counts[: len(totals)] += totals
            totals = counts
        yield pa.record_batch(
            {"token_id": np.flatnonzero(totals), "count": totals[totals > 0]}
        )

    partials_df = staged_df.select("ids").mapInArrow(
        count_partition, "token_id long, count long"
    )
    totals_df = partials_df.groupBy("token_id").agg(F.sum("count").alias("count"))
    return totals_df.toArrow().sort_by("token_id")


def _load_huffman_code(spark: SparkSession, path: str) -> Callable[[], HuffmanCode]:
    table = spark.read.parquet(f"{path}/code").toArrow()
    ids, bits, block_ids = (
        table[name].to_numpy() for name in ("token_id", "bits", "block_ids")
    )
    return cache_per_worker(
        spark, partial(HuffmanCode, ids, bits, int(block_ids.max(initial=1)))
    )
