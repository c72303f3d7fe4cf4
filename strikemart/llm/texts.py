"""Texts and their words, on the JVM and inside tasks. Only ASCII white space separates words."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    lit,
    make_valid_utf8,
    regexp_count,
    regexp_replace,
    trim,
)

from strikemart.llm.arrays import CHUNK_BYTES, lengths_to_offsets, chunk_slices

SPACE_BYTES = b" \t\n\v\f\r"


def text_or_empty(text: Column | str = "text") -> Column:
    """The text as tasks expect it: null is empty, and broken UTF-8 is replaced."""
    return coalesce(make_valid_utf8(text), lit(""))


def word_count(text: Column | str = "text") -> Column:
    return coalesce(regexp_count(text, lit(r"\S+")), lit(0)).cast("long")


def normalize_whitespace(text: Column | str) -> Column:
    """The words of a text, joined by one space."""
    return trim(regexp_replace(text, r"\s{2,}|[\t-\r]", " "))


def make_text_udf(
    kernel: Callable[..., pa.Array], returns: str, limit: int = CHUNK_BYTES
) -> Callable[..., Column]:
    """Make a column function of a kernel over Arrow arrays, the first of which holds texts.

    The kernel never sees a null text, and gets about `limit` bytes of text at a time.
    """

    def in_pieces(*columns: pa.Array) -> pa.Array:
        cuts = chunk_slices(pc.binary_length(columns[0]), limit)
        return pa.concat_arrays(
            [kernel(*[column[cut] for column in columns]) for cut in cuts]
        )

    in_pieces.__name__ = kernel.__name__.lstrip("_")
    function = arrow_udf(in_pieces, returns)
    return lambda text, *others: function(text_or_empty(text), *others)


def byte_mask(data: np.ndarray, wanted: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(wanted)] = True
    return table[data]


class Words:
    """The words of a batch of texts, in order: `values[i]` stands in the text `row[i]`."""

    def __init__(self, texts: pa.Array):
        parts = pc.ascii_split_whitespace(texts)
        flat = parts.flatten()
        filled = pc.not_equal(flat, "")
        self.values = flat.filter(filled)
        self.row = pc.list_parent_indices(parts).filter(filled).to_numpy()
        self.counts = np.bincount(self.row, minlength=len(texts))
        self.offsets = lengths_to_offsets(self.counts)

    def window_starts(self, size: int) -> np.ndarray:
        """The indices at which `size` consecutive words of one text start."""
        index = np.arange(len(self.row))
        return index[index + size <= self.offsets[1:][self.row]]
