"""Fixed-block anchors for finding candidate word windows shared between documents.

If texts are split into blocks of half the window length, any `window` consecutive words contain a
complete block. It is therefore enough to index the blocks and probe the index with every
block-length n-gram. Each task resolves duplicates within a batch locally and shuffles each value
only once, so very common passages do not create hot keys.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import collect_set

from strikemart.llm.arrays import (
    RangeHasher,
    binary_array,
    flat_bytes,
    iter_sorted_groups,
    split_text_batches,
)
from strikemart.llm.texts import Words

# Roles of shuffled anchors, in the order each bucket must process them.
_BLOCK, _PROBE, _SETTLED = range(3)
_CELL_SCHEMA = "bucket int, role int, anchors binary, doc_ids binary, counts binary"


def find_shared_anchors(
    texts_df: DataFrame, window: int, num_partitions: int, num_buckets: int
) -> DataFrame:
    """Return the `anchors` of each `doc_id`: 32-bit hashes of its matched probes and blocks.

    There is one probe per word in the corpus, so probes are packed into one cell per batch and
    bucket for the shuffle, then streamed against the bucket's block index.
    """

    def bucket_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            yield from _build_anchor_cells(HashedTexts(batch, window), num_buckets)

    def probe_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cells in iter_sorted_groups(batches, "bucket"):
            for anchors, doc_ids in _iter_anchor_hits(cells):
                yield pa.record_batch({"doc_id": doc_ids, "anchor": anchors})

    return (
        texts_df.select("doc_id", "text")
        .mapInArrow(bucket_anchors, _CELL_SCHEMA)
        .repartitionById(num_partitions, "bucket")
        .sortWithinPartitions("bucket", "role")
        .mapInArrow(probe_blocks, "doc_id long, anchor int")
        .groupBy("doc_id")
        .agg(collect_set("anchor").alias("anchors"))
    )


class HashedTexts:
    """A batch sorted by `doc_id`, with probe hashes for texts of at least `window` words."""

    def __init__(self, batch: pa.RecordBatch, window: int):
        self.window = window
        self.block = (window + 1) // 2
        self.batch = batch.sort_by("doc_id")
        self.doc_ids = self.batch["doc_id"].to_numpy()
        self.words = Words(self.batch["text"])

        encoded_words = self.words.values.cast(pa.binary()).dictionary_encode()
        digests = b"".join(
            map(xxhash.xxh3_64_digest, encoded_words.dictionary.to_pylist())
        )
        self.word_hashes = np.frombuffer(digests, "<u8")[
            encoded_words.indices.to_numpy()
        ]

        starts = self.words.window_starts(self.block)
        self.probe_starts = starts[self.words.counts[self.words.row[starts]] >= window]
        self.probe_rows = self.words.row[self.probe_starts]
        hasher = RangeHasher(self.word_hashes)
        self.probe_hashes = hasher(self.probe_starts, self.probe_starts + self.block)


def pack_cells(
    bucket: np.ndarray,
    row: np.ndarray,
    values: dict[str, np.ndarray],
    **of_rows: np.ndarray
) -> dict[str, pa.Array]:
    """Pack `values` into one cell (a row of binary columns) per `bucket`.

    The per-row columns in `of_rows` are run-length encoded, with run lengths stored in `counts`.
    """
    order = np.argsort(
        bucket.astype(np.min_scalar_type(bucket.max(initial=0))), kind="stable"
    )
    bucket, row = bucket[order].astype(np.int64), row[order]
    is_cell_start = np.diff(bucket, prepend=-1) != 0
    run_starts = np.flatnonzero(is_cell_start | (np.diff(row, prepend=-1) != 0))
    offsets = np.append(np.flatnonzero(is_cell_start), len(order))
    run_cols = {name: column[row[run_starts]] for name, column in of_rows.items()}
    run_cols["counts"] = np.diff(run_starts, append=len(order)).astype(np.int32)
    return {
        "bucket": pa.array(bucket[is_cell_start].astype(np.int32)),
        **{
            name: binary_array(column[order], offsets)
            for name, column in values.items()
        },
        **{
            name: binary_array(column, np.searchsorted(run_starts, offsets))
            for name, column in run_cols.items()
        },
    }


def unpack_column(
    cells: pa.RecordBatch, col_name: str, dtype: type, of_rows: bool = False
) -> np.ndarray:
    """Unpack one column of `pack_cells` output, run-length decoding it if `of_rows` is true."""
    column = flat_bytes(cells[col_name])[0].view(dtype)
    return (
        column.repeat(unpack_column(cells, "counts", np.int32)) if of_rows else column
    )


def _build_anchor_cells(
    texts: HashedTexts, num_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Emit each anchor's first block and last probe for matching, and duplicates as known hits."""
    hashes, row = texts.probe_hashes, texts.probe_rows
    anchor_buckets = (hashes >> np.uint64(32)) % np.uint64(num_buckets)

    def build_cells(
        role: int, indices: np.ndarray, bucket: np.ndarray
    ) -> pa.RecordBatch:
        anchors = {"anchors": hashes[indices].astype(np.int32)}
        packed = pa.record_batch(
            pack_cells(bucket, row[indices], anchors, doc_ids=texts.doc_ids)
        )
        return packed.add_column(
            1, "role", pa.array(np.full(len(packed), role, np.int32))
        )

    block_idx = np.flatnonzero(
        (texts.probe_starts - texts.words.offsets[row]) % texts.block == 0
    )
    is_duplicate_block = pd.Index(hashes[block_idx]).duplicated("first")
    is_duplicate_probe = pd.Index(hashes).duplicated("last")
    unique_blocks = block_idx[~is_duplicate_block]
    unique_probes = np.flatnonzero(~is_duplicate_probe)
    local_hits = np.union1d(
        block_idx[is_duplicate_block], np.flatnonzero(is_duplicate_probe)
    )
    yield build_cells(_BLOCK, unique_blocks, anchor_buckets[unique_blocks])
    yield build_cells(_PROBE, unique_probes, anchor_buckets[unique_probes])
    yield build_cells(
        _SETTLED, local_hits, texts.doc_ids[row[local_hits]] % num_buckets
    )


def _unpack_anchors(cells: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    return unpack_column(cells, "anchors", np.int32), unpack_column(
        cells, "doc_ids", np.int64, of_rows=True
    )


class _BlockIndex:
    """Index of one bucket's blocks that tracks the highest `doc_id` to probe each anchor."""

    def __init__(self, anchors: np.ndarray, doc_ids: np.ndarray):
        self._anchors, self._doc_ids = anchors, doc_ids
        min_doc_ids = pd.Series(doc_ids).groupby(anchors).min()
        self._slots = min_doc_ids.index
        self._earliest = min_doc_ids.to_numpy()
        self._latest = self._earliest.copy()

    def probe(
        self, anchors: np.ndarray, doc_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Record and return the probes that match a block with a lower `doc_id`."""
        slots = self._slots.get_indexer(anchors)
        hits = np.flatnonzero(slots >= 0)
        hits = hits[doc_ids[hits] > self._earliest[slots[hits]]]
        np.maximum.at(self._latest, slots[hits], doc_ids[hits])
        return anchors[hits], doc_ids[hits]

    def met_blocks(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the blocks matched by a probe with a higher `doc_id`."""
        is_matched = (
            self._doc_ids < self._latest[self._slots.get_indexer(self._anchors)]
        )
        return self._anchors[is_matched], self._doc_ids[is_matched]


def _iter_anchor_hits(
    bucket: Iterator[pa.RecordBatch],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    index = _BlockIndex(np.zeros(0, np.int32), np.zeros(0, np.int64))
    for role, cells in iter_sorted_groups(bucket, "role"):
        anchor_batches = map(_unpack_anchors, cells)
        if role == _BLOCK:
            index = _BlockIndex(*map(np.concatenate, zip(*anchor_batches)))
        elif role == _PROBE:
            yield from (index.probe(*probes) for probes in anchor_batches)
        else:
            yield from anchor_batches
    yield index.met_blocks()
