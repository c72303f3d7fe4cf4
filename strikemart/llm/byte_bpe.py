"""Byte-level BPE encoding and decoding of text columns, without a shuffle."""

import base64
from collections.abc import Callable, Mapping
from functools import partial
from itertools import chain
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from strikemart.functions.fence import evaluate_once
from strikemart.llm.arrays import (
    binary_array,
    flat_bytes,
    list_array,
    list_lengths,
    lengths_to_offsets,
    chunk_slices,
    struct_array,
)
from strikemart.llm.frames import cache_per_worker, with_struct_fields
from strikemart.llm.merge_tree import NO_TOKEN, merge_piece, merge_pieces
from strikemart.llm.splitting import Splitter, join_words, split_before_spaces
from strikemart.llm.texts import make_text_udf
from strikemart.llm.word_memo import WordCache

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Pieces shorter than the largest width are bucketed by width and merged in vectorized batches,
# sized by the number of merge tree leaves.
_TREE_WIDTHS = (8, 16, 32, 64)
_LEAVES_PER_BATCH = 1 << 17
_TOKEN_IDS_TYPE = pa.list_(pa.int32())
# A worker clears its word cache once the words and their token ids reach this size.
MEMO_BYTES = 32 << 20
_COUNT_BATCH_BYTES = 4 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one base64-encoded token and its rank per line."""
    lines = map(bytes.split, Path(path).read_bytes().splitlines())
    return {base64.b64decode(token): int(rank) for token, rank in filter(None, lines)}


class BytePairCodec:
    """Encodes and decodes columns using BPE merge ranks, which also serve as token ids."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("every single byte needs a rank")
        if max(ranks.values()) >= NO_TOKEN:
            raise ValueError(f"ranks must be below {NO_TOKEN}")
        self._encoder = cache_per_worker(spark, partial(_Encoder, dict(ranks), pattern))
        self._token_bytes = cache_per_worker(
            spark, partial(_tokens_by_rank, dict(ranks))
        )

    def encode(self, documents: DataFrame) -> DataFrame:
        """Add `token_ids` for the full text. Null or empty text produces no tokens.

        Each pattern match is encoded independently, with no special tokens. A match of n bytes
        takes O(n log n) time and about 40n bytes of memory. Rows are not deduplicated, and an empty
        input returns no rows. An existing `token_ids` column is replaced; others are preserved.
        """
        encoder = self._encoder

        def encode_texts(texts: pa.Array) -> pa.Array:
            return encoder().encode(texts)

        ids = make_text_udf(encode_texts, "array<int>")("text")
        return documents.withColumn("token_ids", evaluate_once(ids))

    def token_count(self, text: Column | str = "text") -> Column:
        """Return the number of tokens that `encode` produces for a text."""
        encoder = self._encoder

        def count_tokens(texts: pa.Array) -> pa.Array:
            return pa.array(list_lengths(encoder().encode(texts)))

        return make_text_udf(count_tokens, "long", _COUNT_BATCH_BYTES)(text)

    def encode_verified(self, documents: DataFrame) -> DataFrame:
        """Like `encode`, but also add `round_trips`: whether the ids decode to the input text."""
        encoder = self._encoder
        token_bytes = self._token_bytes

        def encode_and_verify(texts: pa.Array) -> pa.Array:
            ids = encoder().encode(texts)
            matches = pc.equal(_decode_ids(ids, token_bytes()), texts.cast(pa.binary()))
            return struct_array(token_ids=ids, round_trips=matches)

        udf = make_text_udf(
            encode_and_verify, "token_ids array<int>, round_trips boolean"
        )
        return with_struct_fields(documents, udf("text"), ["token_ids", "round_trips"])

    def round_trip(self, documents: DataFrame) -> DataFrame:
        """Add `packed_ids` and their `decoded` bytes; both are empty for null text.

        Fuses `encode`, `packed_ids` and `decode` into one UDF, so each task needs only one worker.
        """
        encoder = self._encoder
        token_bytes = self._token_bytes

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = encoder().encode(texts)
            return struct_array(
                packed_ids=_pack_ids(ids), decoded=_decode_ids(ids, token_bytes())
            )

        udf = make_text_udf(encode_and_decode, "packed_ids binary, decoded binary")
        return with_struct_fields(documents, udf("text"), ["packed_ids", "decoded"])

    def decode(self, ids: Column | str = "token_ids") -> Column:
        """Decode ids to bytes. Return null if the array is null or has a null or unknown id."""
        token_bytes = self._token_bytes

        @arrow_udf("binary")
        def decode_ids(lists: pa.Array) -> pa.Array:
            return _decode_ids(lists, token_bytes())

        return decode_ids(ids)


def packed_ids(ids: Column | str = "token_ids") -> Column:
    """Pack an array of ids as little-endian uint32 values; a null array yields empty bytes."""
    return arrow_udf(_pack_ids, "binary")(ids)


def _pack_ids(lists: pa.Array) -> pa.Array:
    values = lists.flatten().to_numpy().astype("<u4")
    return binary_array(values, lengths_to_offsets(list_lengths(lists)))


def _tokens_by_rank(ranks: Mapping[bytes, int]) -> pa.Array:
    tokens = {rank: token for token, rank in ranks.items()}
    return pa.array([tokens.get(rank) for rank in range(max(tokens) + 1)], pa.binary())


def _decode_ids(lists: pa.Array, tokens_by_rank: pa.Array) -> pa.Array:
    ids = lists.flatten()
    in_range = pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens_by_rank)))
    tokens = list_array(
        tokens_by_rank.take(pc.if_else(in_range, ids, None)), list_lengths(lists)
    )
    return pc.if_else(lists.is_valid(), pc.binary_join(tokens, b""), None)


def _pair_key(left: np.ndarray | int, right: np.ndarray | int) -> np.ndarray | int:
    return left * (NO_TOKEN + 2) + right


def _encode_and_concat(
    parts: pa.Array, offsets: np.ndarray, encode: Callable[[pa.Array], pa.Array]
) -> pa.Array:
    """Encode each distinct part once and concatenate the ids within each `offsets` range."""
    dict_array = parts.dictionary_encode()
    ids_by_part = encode(dict_array.dictionary).take(dict_array.indices)
    return pa.ListArray.from_arrays(
        ids_by_part.offsets.take(offsets), ids_by_part.values
    )


class _Encoder:
    """Pre-tokenizes a batch of texts and applies BPE merges once per distinct piece.

    `SPLIT_PATTERN` yields the same pieces with or without `split_before_spaces`, so with that
    pattern only words missing from the worker's cache are split and merged.
    """

    def __init__(self, ranks: Mapping[bytes, int], pattern: str):
        self._split = Splitter(pattern)
        self._tokens = _tokens_by_rank(ranks)
        self._byte_ranks = np.array([ranks[bytes([byte])] for byte in range(256)])
        self._pairs = {
            _pair_key(ranks[token[:split_at]], ranks[token[split_at:]]): rank
            for token, rank in ranks.items()
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        }
        self._pair_index = pd.Index(list(self._pairs), dtype=np.int64)
        self._ranks_by_pair = np.array([*self._pairs.values(), NO_TOKEN])
        self._splits_at_words = pattern == SPLIT_PATTERN
        self._memo = WordCache(self._encode_words, _TOKEN_IDS_TYPE, MEMO_BYTES)

    def encode(self, texts: pa.Array) -> pa.Array:
        if self._splits_at_words:
            return _encode_and_concat(*split_before_spaces(texts), self._memo)
        return _encode_and_concat(*self._pieces(texts), self._encode_pieces)

    def _pieces(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        pieces_by_text = list(self._split(texts))
        pieces = pa.array(list(chain.from_iterable(pieces_by_text)), pa.binary())
        return pieces, lengths_to_offsets(
            [len(text_pieces) for text_pieces in pieces_by_text]
        )

    def _encode_words(self, words: pa.Array) -> pa.Array:
        # Split many words in one regex pass. No byte is skipped, so offsets map pieces to words.
        pieces, _ = self._pieces(join_words(words))
        offsets = np.searchsorted(flat_bytes(pieces)[1], flat_bytes(words)[1])
        return _encode_and_concat(pieces, offsets, self._encode_pieces)

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        # A piece in the vocabulary becomes one token, even if no merge sequence would produce it.
        vocab_ids = pc.index_in(pieces, self._tokens).fill_null(-1).to_numpy()
        order = [np.flatnonzero(vocab_ids >= 0)]
        encoded = [list_array(vocab_ids[order[0]], np.ones_like(order[0]))]

        lengths = pc.binary_length(pieces).to_numpy()
        buckets = np.where(
            vocab_ids < 0, np.searchsorted(_TREE_WIDTHS, lengths, "right"), -1
        )
        for bucket, width in enumerate(_TREE_WIDTHS):
            order.append(indices := np.flatnonzero(buckets == bucket))
            for chunk in chunk_slices(np.full(len(indices), width), _LEAVES_PER_BATCH):
                encoded.append(self._merge_short(pieces.take(indices[chunk]), width))
        order.append(long_indices := np.flatnonzero(buckets == len(_TREE_WIDTHS)))
        encoded.append(
            pa.array(
                map(self._merge_long, pieces.take(long_indices).to_pylist()),
                _TOKEN_IDS_TYPE,
            )
        )
        return pa.concat_arrays(encoded).take(
            np.argsort(np.concatenate(order), kind="stable")
        )

    def _merge_short(self, pieces: pa.Array, width: int) -> pa.Array:
        def lookup_pair_ranks(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            return self._ranks_by_pair[
                self._pair_index.get_indexer(_pair_key(left, right))
            ]

        data, offsets = flat_bytes(pieces)
        tokens = np.full((len(pieces), width), NO_TOKEN)
        tokens[np.arange(width) < np.diff(offsets)[:, None]] = self._byte_ranks[data]
        merged = merge_pieces(tokens, lookup_pair_ranks)
        is_token = merged != NO_TOKEN
        return list_array(merged[is_token].astype(np.int32), is_token.sum(axis=1))

    def _merge_long(self, piece: bytes) -> list[int]:
        tokens = self._byte_ranks[np.frombuffer(piece, np.uint8)].tolist()
        return merge_piece(
            tokens, lambda *pair: self._pairs.get(_pair_key(*pair), NO_TOKEN)
        )
