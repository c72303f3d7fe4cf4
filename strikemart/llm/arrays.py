"""Executor-side helpers for ragged arrays in Arrow layout: flat values plus offsets."""

from collections.abc import Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Tasks process their input in chunks of about this size to bound memory usage.
CHUNK_BYTES = 2 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def owners(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each flattened value, given the segment lengths."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def interval_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length `size` marking positions covered by any interval [start, end)."""
    deltas = np.bincount(starts, minlength=size + 1) - np.bincount(
        ends, minlength=size + 1
    )
    return np.cumsum(deltas[:size]) > 0


def find_marked_runs(
    mask: np.ndarray, row_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last index of each maximal run of true values within a row."""
    continues_run = mask[1:] & mask[:-1] & (row_idx[1:] == row_idx[:-1])
    is_first, is_last = mask.copy(), mask.copy()
    is_first[1:] &= ~continues_run
    is_last[:-1] &= ~continues_run
    return np.flatnonzero(is_first), np.flatnonzero(is_last)


def flat_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the bytes and offsets of a string or binary array with no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each segment of `values` into a binary value. Offsets count elements, not bytes."""
    byte_offsets = offsets.astype(np.int64) * values.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def concat_binary_runs(values: pa.Array, offsets: np.ndarray) -> pa.Array:
    """Concatenate each segment of binary values into a single value."""
    data, value_offsets = flat_bytes(values)
    return binary_array(data, value_offsets[offsets])


def list_array(values: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(
        pa.array(lengths_to_offsets(lengths), pa.int32()), values
    )


def list_lengths(lists: pa.Array) -> np.ndarray:
    return pc.list_value_length(lists).fill_null(0).to_numpy().astype(np.int64)


def struct_array(**fields: np.ndarray | pa.Array) -> pa.Array:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def chunk_slices(
    sizes: np.ndarray | pa.Array, chunk_size: int = CHUNK_BYTES
) -> Iterator[slice]:
    """Split rows into consecutive slices whose size exceeds `chunk_size` by at most one row."""
    chunk_ids = lengths_to_offsets(np.asarray(sizes))[:-1] // chunk_size
    boundaries = [
        *np.flatnonzero(np.diff(chunk_ids, prepend=-1)).tolist(),
        len(chunk_ids),
    ]
    return (slice(start, stop) for start, stop in pairwise(boundaries))


def split_text_batches(
    batches: Iterable[pa.RecordBatch],
    text_col: str = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Iterator[pa.RecordBatch]:
    """Split batches to hold about `chunk_bytes` of `text_col`, which must not contain nulls."""
    for batch in batches:
        for chunk in chunk_slices(pc.binary_length(batch[text_col]), chunk_bytes):
            yield batch[chunk]


def iter_sorted_groups(
    batches: Iterable[pa.RecordBatch], key_col: str
) -> Iterator[tuple[int, Iterator[pa.RecordBatch]]]:
    """Stream groups from batches sorted by an integer key, without materializing any group."""

    def split_by_key() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys, starts = np.unique(batch[key_col].to_numpy(), return_index=True)
            for key, (start, stop) in zip(
                keys, pairwise([*starts.tolist(), len(batch)])
            ):
                yield key, batch[start:stop]

    for key, group in groupby(split_by_key(), lambda item: item[0]):
        yield key, (batch for _, batch in group)


class RangeHasher:
    """Computes a 64-bit polynomial hash of any range of a sequence in constant time per range."""

    BASE = 0x9E3779B97F4A7C15

    def __init__(self, values: np.ndarray):
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(self._powers(self.BASE, len(values)) * values, out=self._sums[1:])
        self._inverse_powers = self._powers(pow(self.BASE, -1, 1 << 64), len(values))

    @staticmethod
    def _powers(base: int, count: int) -> np.ndarray:
        powers = np.full(count, base, np.uint64)
        return np.cumprod(powers, out=powers)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
