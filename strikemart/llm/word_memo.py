"""A memory-bounded, per-worker cache of values computed for each word."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strikemart.llm.arrays import CHUNK_BYTES, chunk_slices


class WordCache:
    """Memoize `compute`, which returns one value of Arrow type `kind` per word.

    Cache misses are computed in chunks of about `chunk_bytes`. The whole cache is cleared once
    its words and values exceed `max_cache_bytes`.
    """

    def __init__(
        self,
        compute: Callable[[pa.Array], pa.Array],
        kind: pa.DataType,
        max_cache_bytes: int,
        chunk_bytes: int = CHUNK_BYTES,
    ):
        self._compute, self._kind = compute, kind
        self._memo_bytes = max_cache_bytes
        self._call_bytes = chunk_bytes
        self._forget()

    def _forget(self) -> None:
        self._words, self._values = pa.array([], pa.string()), pa.array([], self._kind)

    def __call__(self, distinct_words: pa.Array) -> pa.Array:
        if self._words.nbytes + self._values.nbytes > self._memo_bytes:
            self._forget()
        # Build the hash table from the batch, which is smaller, and probe it with the cached words.
        batch_idx = pc.index_in(self._words, distinct_words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(distinct_words), -1)
        cache_idx[batch_idx[batch_idx >= 0]] = np.flatnonzero(batch_idx >= 0)

        misses = distinct_words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self._words) + np.arange(len(misses))
        chunks = chunk_slices(pc.binary_length(misses), self._call_bytes)
        computed = [self._compute(misses[chunk]) for chunk in chunks]
        self._values = pa.concat_arrays([self._values, *computed])
        self._words = pa.concat_arrays([self._words, misses])
        return self._values.take(cache_idx)
