"""Encode text as packed token ids using a `tokenizers` file, caching the ids of each word."""

from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import concat, lit
from tokenizers import Tokenizer

from strikemart.llm.arrays import binary_array, concat_binary_runs, lengths_to_offsets
from strikemart.llm.frames import cache_per_worker
from strikemart.llm.texts import Words, make_text_udf
from strikemart.llm.word_memo import WordCache

# Each worker clears its cache once the cached words and token ids exceed this size.
MEMO_BYTES = 64 << 20
_BATCH_BYTES = 8 << 20
_CALL_BYTES = 8 << 10
_SPACING_PROBE = " It's  2 words,\tthen\vmore\r\n\n(été)\f. "


class WordTokenizer:
    """Wrap a tokenizer that discards whitespace, so text can be encoded word by word."""

    def __init__(self, spark: SparkSession, path: str | Path):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        tokenizer = _load_tokenizer(tokenizer_json)
        probes = [_SPACING_PROBE, *_SPACING_PROBE.split()]
        text_ids, *ids_per_word = (
            tokenizer.encode(probe, add_special_tokens=False).ids for probe in probes
        )
        if text_ids != list(chain.from_iterable(ids_per_word)):
            raise ValueError(f"the ids of {path} depend on white space")
        self.id_bytes = 2 if max(tokenizer.get_vocab().values()) < 1 << 16 else 4
        self._memo = cache_per_worker(
            spark, partial(_TokenIdCache, tokenizer_json, self.id_bytes)
        )

    def encode(self, text: Column | str = "text", end_id: int | None = None) -> Column:
        """Encode the full text as little-endian token ids of `id_bytes` bytes each.

        Appends `end_id` if given, but adds no other special tokens. Null text is treated as empty.
        """
        get_cache = self._memo

        def encode_words(texts: pa.Array) -> pa.Array:
            words = Words(texts)
            dict_encoded = words.values.dictionary_encode()
            ids_per_word = (
                get_cache().ids(dict_encoded.dictionary).take(dict_encoded.indices)
            )
            return concat_binary_runs(ids_per_word, words.offsets)

        suffix = b"" if end_id is None else end_id.to_bytes(self.id_bytes, "little")
        return concat(
            make_text_udf(encode_words, "binary", _BATCH_BYTES)(text), lit(suffix)
        )


def _load_tokenizer(tokenizer_json: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _TokenIdCache:
    """A per-worker cache mapping words to their packed token ids."""

    def __init__(self, tokenizer_json: str, id_bytes: int):
        self._tokenizer = _load_tokenizer(tokenizer_json)
        self._id_type = f"<u{id_bytes}"
        self.ids = WordCache(self._encode, pa.binary(), MEMO_BYTES, _CALL_BYTES)

    def _encode(self, words: pa.Array) -> pa.Array:
        encoding = self._tokenizer.encode(
            words.to_pylist(), is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return binary_array(
            np.array(encoding.ids, self._id_type), lengths_to_offsets(token_counts)
        )
