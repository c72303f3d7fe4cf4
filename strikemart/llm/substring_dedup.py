"""Exact substring deduplication across documents, using fixed-block anchors.

1. A rolling-hash probe that matches a block of an earlier document marks an anchor in both.
2. A block can occur in many documents with different context, and comparing all pairs would be
   quadratic in the number of copies. Each window around an anchor is therefore matched to one
   source: the earliest occurrence of its hash. Hits between a document and a source that share a
   diagonal (the same word offset) are merged into one candidate span.
3. The span is read from the source and compared word by word to extend the hits to maximal exact
   repeats. Only verified repeats are removed, so a hash collision can never delete a word.
"""

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    octet_length,
    struct,
    when,
)

from strikemart.llm.arrays import (
    binary_array,
    interval_mask,
    flat_bytes,
    list_array,
    list_lengths,
    find_marked_runs,
    owners,
    chunk_slices,
    concat_ranges,
    iter_sorted_groups,
    struct_array,
    split_text_batches,
)
from strikemart.llm.block_anchors import (
    HashedTexts,
    pack_cells,
    find_shared_anchors,
    unpack_column,
)
from strikemart.llm.frames import row_key, split_by_ids, stage, join_findings
from strikemart.llm.texts import (
    SPACE_BYTES,
    Words,
    byte_mask,
    make_text_udf,
    text_or_empty,
)

# Maximum bytes of text per bucket. A task keeps one bucket's blocks in memory at a time.
BUCKET_TEXT_BYTES = 128 << 20
# Bucket count multiplier for windows, which can start at every word.
_WINDOW_BUCKETS = 8

_CELL_SCHEMA = "bucket int, hashes binary, starts binary, doc_ids binary, contents binary, counts binary"
_DIAGONAL_KEYS = ["doc_id", "content", "source_id", "source_content", "shift"]
_HIT_DTYPES = {
    **dict.fromkeys(_DIAGONAL_KEYS[:-1], np.int64),
    **dict.fromkeys(["shift", "first", "last"], np.int32),
}
_SOURCE_SPAN_KEYS = ["source_id", "source_content", "first", "last"]
_DEDUP_RESULT_SCHEMA = "text string, n_words long, n_removed long, repeats array<struct<start: long, end: long>>"


def remove_repeated_passages(documents: DataFrame, window: int = 50) -> DataFrame:
    """Remove from `text` each run of `window` words that occurs in a document with a smaller id.

    Matching is exact and uses the original input. Words are removed with their trailing
    whitespace. Adds `n_words`, `n_removed` and `repeats` (the maximal removed spans, as word
    indices [`start`, `end`)), overwriting columns with those names and preserving all others.

    Repeats within a document, or between rows that share an id, are kept. Rows with a null id are
    excluded from matching, null texts stay null, and empty input returns no rows. Memory use per
    text is proportional to its word count.
    """
    if window < 1:
        raise ValueError("window must be at least one word")
    keyed = documents.select(row_key(), text_or_empty().alias("text")).select(
        "row_key.*", "text"
    )
    texts = keyed.where(col("doc_id").isNotNull())
    tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0

    def get_bucket_count(multiplier: int) -> int:
        return tasks * (1 + multiplier * text_bytes // (tasks * BUCKET_TEXT_BYTES))

    anchors = stage(find_shared_anchors(texts, window, tasks, get_bucket_count(1)))
    anchored = split_by_ids(texts, anchors)[0].join(anchors, "doc_id")
    hits = stage(
        _find_candidate_spans(
            anchored, window, tasks, get_bucket_count(_WINDOW_BUCKETS)
        )
    )
    candidates = (
        hits.join(stage(_extract_span_words(texts, hits, window)), _SOURCE_SPAN_KEYS)
        .groupBy("doc_id", "content")
        .agg(collect_list(struct("words", "starts")).alias("offers"))
        .select(struct("doc_id", "content").alias("row_key"), "offers")
    )

    def remove_repeats(texts: pa.Array, candidates: pa.Array) -> pa.Array:
        return _remove_spans(texts, *_find_exact_repeats(texts, candidates, window))

    def build_output_columns(candidates_col: Column) -> dict[str, Column]:
        result = make_text_udf(remove_repeats, _DEDUP_RESULT_SCHEMA)(
            "text", candidates_col
        )
        metrics = {name: result[name] for name in ("n_words", "n_removed", "repeats")}
        return {"text": when(col("text").isNotNull(), result["text"]), **metrics}

    affected, unaffected = split_by_ids(documents, hits)
    null_candidates = lit(None).cast(candidates.schema["offers"].dataType)
    deduplicated = join_findings(
        affected,
        row_key(),
        candidates,
        lambda match: build_output_columns(match["offers"]),
    )
    return deduplicated.union(
        unaffected.withColumns(build_output_columns(null_candidates))
    )


def _find_candidate_spans(
    anchored: DataFrame, window: int, tasks: int, buckets: int
) -> DataFrame:
    """Return one row per document and source span, with the `starts` at which they align.

    A span covers the `first` to the `last` matching window on a diagonal. Its hits are spread
    across buckets, so they are packed, repartitioned by document and then merged.
    """

    def bucket_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            _build_window_cells(HashedTexts(batch, window), buckets)
            for batch in split_text_batches(batches)
        )

    def find_sources(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, cells in iter_sorted_groups(batches, "bucket"):
            for hits in _iter_diagonal_hits(cells, BUCKET_TEXT_BYTES // 128):
                partition_key = hits["content"].to_numpy() ^ hits["doc_id"].to_numpy()
                values = {
                    name: hits[name].to_numpy().astype(dtype)
                    for name, dtype in _HIT_DTYPES.items()
                }
                yield pa.record_batch(
                    pack_cells(
                        partition_key % tasks, np.zeros_like(partition_key), values
                    )
                )

    def merge_diagonals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cells in batches:
            hits = [
                unpack_column(cells, name, dtype).astype(np.int64)
                for name, dtype in _HIT_DTYPES.items()
            ]
            yield from _merge_by_diagonal(hits).to_batches()

    packed_schema = ", ".join(
        ["bucket int", *(f"{name} binary" for name in [*_HIT_DTYPES, "counts"])]
    )
    return (
        anchored.mapInArrow(bucket_windows, _CELL_SCHEMA)
        .repartitionById(tasks, "bucket")
        .sortWithinPartitions("bucket", "doc_ids", "contents")
        .mapInArrow(find_sources, packed_schema)
        .repartitionById(tasks, "bucket")
        .mapInArrow(merge_diagonals, ", ".join(f"{name} long" for name in _HIT_DTYPES))
        .groupBy(*_DIAGONAL_KEYS)
        .agg(F.min("first").alias("first"), F.max("last").alias("last"))
        .groupBy("doc_id", "content", *_SOURCE_SPAN_KEYS)
        .agg(collect_list(col("first") + col("shift")).alias("starts"))
    )


def _build_window_cells(texts: HashedTexts, buckets: int) -> pa.RecordBatch:
    """Bucket the windows around each anchor by hash.

    To avoid skew, only a batch's earliest copy of a window goes to its hash bucket. Later copies
    are matched with that copy in a bucket salted with its document id.
    """
    words = texts.words
    window = texts.window
    anchors = texts.batch["anchors"]
    anchor_keys = owners(
        list_lengths(anchors)
    ) << 32 | anchors.flatten().to_numpy().view(np.uint32)
    is_anchor = pd.Index(
        texts.probe_rows << 32 | texts.probe_hashes.astype(np.uint32)
    ).isin(anchor_keys)
    anchor_starts = texts.probe_starts[is_anchor]
    row = texts.probe_rows[is_anchor]
    leftmost = np.maximum(anchor_starts + texts.block - window, words.offsets[row])
    rightmost = np.minimum(anchor_starts, words.offsets[row + 1] - window)
    starts = np.flatnonzero(interval_mask(leftmost, rightmost + 1, len(words.row)))

    hashes = _hash_windows(texts.word_hashes, window)[starts]
    doc_ids = texts.doc_ids[words.row[starts]]
    hash_ids = pd.factorize(hashes)[0]
    earliest = np.flatnonzero(~pd.Index(hash_ids).duplicated())[hash_ids]
    is_duplicate = doc_ids > doc_ids[earliest]
    local_matches = np.union1d(np.flatnonzero(is_duplicate), earliest[is_duplicate])
    emitted_starts = starts[
        np.concatenate([np.flatnonzero(~is_duplicate), local_matches])
    ]
    salted = _mix_hashes(
        hashes[local_matches], doc_ids[earliest[local_matches]].view(np.uint64)
    )
    keys = np.concatenate([hashes[~is_duplicate], salted])
    row = words.row[emitted_starts]
    values = {
        "hashes": keys,
        "starts": (emitted_starts - words.offsets[row]).astype(np.int32),
    }
    row_values = {
        "doc_ids": texts.doc_ids,
        "contents": texts.batch["content"].to_numpy(),
    }
    return pa.record_batch(
        pack_cells(keys % np.uint64(buckets), row, values, **row_values)
    )


def _hash_windows(hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash the window at each word, avoiding a polynomial hash's collisions on patterned text."""
    length = 1
    while length < window:
        step = min(length, window - length)
        hashes = _mix_hashes(hashes[:-step], hashes[step:])
        length = length + step
    return hashes


def _mix_hashes(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    # The odd multipliers of SplitMix64.
    mixed = (left * np.uint64(0xBF58476D1CE4E5B9) + right) * np.uint64(
        0x94D049BB133111EB
    )
    return mixed ^ (mixed >> np.uint64(29))


def _iter_diagonal_hits(
    bucket: Iterator[pa.RecordBatch], buffer_size: int
) -> Iterator[pa.Table]:
    """Stream a bucket's hits, retaining only unmatched windows between flushes."""
    buffer = []
    for cells in bucket:
        row_keys = [
            unpack_column(cells, name, np.int64, of_rows=True)
            for name in ("doc_ids", "contents")
        ]
        windows = [
            unpack_column(cells, "starts", np.int32),
            unpack_column(cells, "hashes", np.int64),
        ]
        buffer.append(np.stack([*row_keys, *windows]))
        if sum(chunk.shape[1] for chunk in buffer[1:]) > max(
            buffer[0].shape[1], buffer_size
        ):
            hits, *buffer = _match_earliest_windows(np.hstack(buffer))
            yield hits
    yield _match_earliest_windows(np.hstack(buffer))[0]


def _match_earliest_windows(windows: np.ndarray) -> tuple[pa.Table, np.ndarray]:
    """Match each window to the earliest window with the same hash.

    Returns the hits, merged by diagonal, and the unmatched windows.
    """
    windows = windows[:, np.lexsort(windows[2::-1])]
    hash_ids = pd.factorize(windows[3])[0]
    earliest = np.flatnonzero(~pd.Index(hash_ids).duplicated())[hash_ids]
    is_duplicate = windows[0] > windows[0, earliest]
    target = windows[:, is_duplicate]
    source = windows[:, earliest[is_duplicate]]
    hits = [*target[:2], *source[:2], target[2] - source[2], source[2], source[2]]
    return _merge_by_diagonal(hits), windows[:, ~is_duplicate]


def _merge_by_diagonal(hits: list[np.ndarray]) -> pa.Table:
    diagonals = pa.table(hits, list(_HIT_DTYPES)).group_by(
        _DIAGONAL_KEYS, use_threads=False
    )
    return diagonals.aggregate([("first", "min"), ("last", "max")]).rename_columns(
        list(_HIT_DTYPES)
    )


def _extract_span_words(texts: DataFrame, hits: DataFrame, window: int) -> DataFrame:
    """Extract the `words` of each source span once, regardless of how many documents match it."""

    def read_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            words = Words(batch["text"])
            row = owners(list_lengths(batch["asked"]))
            first, last = (
                field.to_numpy() for field in batch["asked"].flatten().flatten()
            )
            starts = words.offsets[row] + first
            lengths = last + window - first
            for chunk in chunk_slices(lengths):
                flat_words = words.values.take(
                    concat_ranges(starts[chunk], lengths[chunk])
                )
                span_words = list_array(flat_words, lengths[chunk])
                source_keys = (
                    batch.select(["doc_id", "content"]).take(row[chunk]).columns
                )
                columns = [
                    *source_keys,
                    first[chunk],
                    last[chunk],
                    pc.binary_join(span_words, " "),
                ]
                yield pa.record_batch(columns, [*_SOURCE_SPAN_KEYS, "words"])

    spans = hits.select(*_SOURCE_SPAN_KEYS).toDF("doc_id", "content", "first", "last")
    distinct_spans = collect_set(struct("first", "last")).alias("asked")
    spans_by_source = spans.groupBy("doc_id", "content").agg(distinct_spans)
    sources = split_by_ids(texts, spans_by_source)[0].join(
        spans_by_source, ["doc_id", "content"]
    )
    schema = ", ".join(
        [*(f"{name} long" for name in _SOURCE_SPAN_KEYS), "words string"]
    )
    return sources.dropDuplicates(["doc_id", "content"]).mapInArrow(read_spans, schema)


def _find_exact_repeats(
    texts: pa.Array, candidates: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the batch-level start and end indices of maximal matches of `window` or more words."""
    starts = [np.empty(0, np.int64)]
    ends = [np.empty(0, np.int64)]
    spans = candidates.flatten()
    if len(spans):
        target_words = Words(texts)
        source_words = Words(spans.field("words"))
        span_indices = owners(list_lengths(spans.field("starts")))
        row = owners(list_lengths(candidates))[span_indices]
        lengths = source_words.counts[span_indices]
        target_starts = (
            target_words.offsets[row] + spans.field("starts").flatten().to_numpy()
        )
        for chunk in chunk_slices(lengths):
            target_indices = concat_ranges(target_starts[chunk], lengths[chunk])
            source_indices = concat_ranges(
                source_words.offsets[span_indices[chunk]], lengths[chunk]
            )
            is_match = np.asarray(
                pc.equal(
                    target_words.values.take(target_indices),
                    source_words.values.take(source_indices),
                )
            )
            first, last = find_marked_runs(is_match, owners(lengths[chunk]))
            meets_min_length = last - first + 1 >= window
            starts.append(target_indices[first[meets_min_length]])
            ends.append(target_indices[last[meets_min_length]] + 1)
    return np.concatenate(starts), np.concatenate(ends)


def _remove_spans(texts: pa.Array, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    data, offsets = flat_bytes(texts)
    is_space = byte_mask(data, SPACE_BYTES)
    can_start_word = np.concatenate([[True], is_space])
    can_start_word[offsets] = True
    word_byte_offsets = np.flatnonzero(can_start_word[:-1] & ~is_space)
    first_words = np.searchsorted(word_byte_offsets, offsets)
    n_words = np.diff(first_words)

    word_rows = owners(n_words)
    first, last = find_marked_runs(
        interval_mask(starts, ends, len(word_rows)), word_rows
    )
    row = word_rows[first]
    span_ends = np.minimum(
        np.append(word_byte_offsets, len(data))[last + 1], offsets[row + 1]
    )
    removed_indices = concat_ranges(
        word_byte_offsets[first], span_ends - word_byte_offsets[first]
    )

    cleaned_texts = binary_array(
        np.delete(data, removed_indices),
        offsets - np.searchsorted(removed_indices, offsets),
    )
    spans = struct_array(
        start=first - first_words[row], end=last + 1 - first_words[row]
    )
    return struct_array(
        text=cleaned_texts.view(pa.string()),
        n_words=n_words,
        n_removed=np.bincount(row, last + 1 - first, len(texts)).astype(np.int64),
        repeats=list_array(spans, np.bincount(row, minlength=len(texts))),
    )
