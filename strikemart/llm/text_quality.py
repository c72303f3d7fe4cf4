"""Per-document text quality metrics."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from strikemart.llm.arrays import interval_mask, flat_bytes, struct_array
from strikemart.llm.frames import with_struct_fields
from strikemart.llm.texts import Words, byte_mask, make_text_udf

SYMBOLS = b"#*$%&|<>"
REPEAT_WORDS = 3
METRIC_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def with_text_quality(
    documents: DataFrame, min_words: int = 50, max_repeat_percent: int = 50
) -> DataFrame:
    """Add quality metrics for each full text, without a shuffle. Null text is treated as empty.

    - `n_words`, `word_chars`: number of words and their total length in code points.
    - `n_symbols`: number of characters that are in `SYMBOLS`.
    - `n_dup_lines`: number of non-blank lines that duplicate an earlier line.
    - `n_repeat_words`: number of words covered by a trigram that is repeated in the text.
    - `base_failed`: whether the text has too few words or too many repeated words.
    """
    metrics_udf = make_text_udf(
        _text_figures, ", ".join(f"{name} long" for name in METRIC_COLUMNS)
    )
    n_words = col("n_words")
    n_repeat_words = col("n_repeat_words")
    failed = (n_words < min_words) | (
        100 * n_repeat_words > max_repeat_percent * n_words
    )
    return with_struct_fields(
        documents, metrics_udf("text"), METRIC_COLUMNS
    ).withColumn("base_failed", failed)


def _text_figures(texts: pa.Array) -> pa.Array:
    words = Words(texts)
    data, offsets = flat_bytes(texts)
    word_chars = np.bincount(
        words.row, pc.utf8_length(words.values).to_numpy(), len(texts)
    )
    return struct_array(
        n_words=words.counts,
        word_chars=word_chars.astype(np.int64),
        n_symbols=np.diff(
            np.searchsorted(np.flatnonzero(byte_mask(data, SYMBOLS)), offsets)
        ),
        n_dup_lines=np.bincount(_find_duplicate_line_rows(texts), minlength=len(texts)),
        n_repeat_words=np.bincount(
            words.row[_count_repeated_words(words)], minlength=len(texts)
        ),
    )


def _find_duplicate_line_rows(texts: pa.Array) -> np.ndarray:
    lines_by_text = pc.split_pattern(texts, "\n")
    lines = lines_by_text.flatten()
    is_nonblank = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    row = pc.list_parent_indices(lines_by_text).filter(is_nonblank).to_numpy()
    line_ids = lines.filter(is_nonblank).dictionary_encode().indices.to_numpy()
    return row[pd.Index(row * len(line_ids) + line_ids).duplicated()]


def _count_repeated_words(words: Words) -> np.ndarray:
    """Return a mask of the words covered by an n-gram that is repeated within its text.

    N-gram ids are built by factorizing one word at a time, so they cannot collide.
    """
    word_ids = words.values.dictionary_encode().indices.to_numpy()
    starts = words.window_starts(REPEAT_WORDS)
    ngram_ids = words.row[starts]
    for step in range(REPEAT_WORDS):
        ngram_ids = pd.factorize(ngram_ids * len(word_ids) + word_ids[starts + step])[0]
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        ngram_ids = ngram_ids[is_repeated]
    return interval_mask(starts, starts + REPEAT_WORDS, len(word_ids))
