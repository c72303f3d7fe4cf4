import random
from collections import Counter
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest
import tiktoken

from strikemart.llm import byte_bpe
from strikemart.llm.byte_bpe import SPLIT_PATTERN, BytePairCodec, packed_ids, read_ranks
from strikemart.llm.merge_tree import NO_TOKEN, merge_piece, merge_pieces
from strikemart.llm.recipe import RANK_FILE
from strikemart.llm.splitting import Splitter, split_before_spaces
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    still_mine,
    with_conflicting_columns,
)

BYTES = {bytes([byte]): byte for byte in range(256)}


def merge_by_scanning(tokens: list[int], pair_ranks: dict) -> list[int]:
    while candidates := [
        (pair_ranks[pair], pos)
        for pos, pair in enumerate(pairwise(tokens))
        if pair in pair_ranks
    ]:
        rank, pos = min(candidates)
        tokens = [*tokens[:pos], rank, *tokens[pos + 2 :]]
    return tokens


@pytest.mark.parametrize("seed", range(5))
def test_scalar_and_batch_merges_pick_leftmost_lowest_rank_pair_first(seed):
    rng = random.Random(seed)
    pair_ranks = {
        (rng.randrange(8), rng.randrange(8)): rng.randrange(8) for _ in range(25)
    }
    pieces = [rng.choices(range(4), k=rng.randrange(32)) for _ in range(200)]
    expected = [merge_by_scanning(piece, pair_ranks) for piece in pieces]

    def get_rank(left: int, right: int) -> int:
        return pair_ranks.get((left, right), NO_TOKEN)

    assert [merge_piece(piece, get_rank) for piece in pieces] == expected
    padded = np.array([piece + [NO_TOKEN] * (32 - len(piece)) for piece in pieces])
    merged_batch = merge_pieces(padded, np.vectorize(get_rank))
    assert [row[row != NO_TOKEN].tolist() for row in merged_batch] == expected


@pytest.mark.parametrize("pattern", [r"\p{L}", r"\p{N}", r"\s"])
def test_character_classes_match_tiktoken_for_all_code_points(pattern):
    text = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    oracle = tiktoken.Encoding(
        "t", pat_str=pattern, mergeable_ranks=BYTES, special_tokens={}
    )
    (matches,) = Splitter(pattern)(pa.array([text]))
    assert set(matches) ^ set(bytes(oracle.encode_ordinary(text)).decode()) == set()


def test_token_ids_match_tiktoken_and_decode_to_original_text(spark, tokenizer_dir):
    ranks = read_ranks(tokenizer_dir / RANK_FILE)
    oracle = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    rng = random.Random(2)
    texts = [
        *EDGE_CASE_TEXTS,
        *("th" * n + "é" for n in range(40)),
        *(
            "".join(rng.choices("aeist' \n\t\x85\u2028ß9٣²中😀.=", k=80))
            for _ in range(200)
        ),
        "\u088f's \U000323b0're 7\U00011de0'll the\ua7ce.",
        "a" * 20_000 + " " * 5_000 + prose(1, 3_000).replace(" ", ""),
        prose(2, 450_000),
    ]
    codec = BytePairCodec(spark, ranks)
    encoded_df = codec.encode(documents(spark, enumerate(texts)))
    rows = encoded_df.select(
        "doc_id", "token_ids", packed_ids(), codec.decode()
    ).collect()
    assert len(rows) == len(texts)
    for doc_id, ids, packed, decoded in rows:
        assert ids == oracle.encode_ordinary(texts[doc_id] or "")
        assert packed == np.array(ids, "<u4").tobytes()
        assert decoded == (texts[doc_id] or "").encode()


def test_repeated_words_are_split_only_once(monkeypatch):
    split_inputs = []
    original_split = Splitter.__call__

    def spy_split(splitter: Splitter, texts: pa.Array):
        split_inputs.extend(texts.to_pylist())
        return original_split(splitter, texts)

    monkeypatch.setattr(Splitter, "__call__", spy_split)
    encoder = byte_bpe._Encoder(BYTES, SPLIT_PATTERN)
    for text in (" one two," * 500, " two, three one" * 500):
        assert encoder.encode(pa.array([text])).to_pylist() == [list(text.encode())]
    assert "".join(split_inputs) == " one two, three"


def test_whitespace_runs_are_split_only_at_last_space():
    all_chars = "".join(map(chr, [*range(0xD800), *range(0xE000, 0x110000)]))
    (spaces,) = Splitter(r"\s")(pa.array([all_chars]))
    words, offsets = split_before_spaces(pa.array([f"a {space} b" for space in spaces]))
    assert words.to_pylist() == [
        word for space in spaces for word in (f"a {space}", " b")
    ]
    assert offsets.tolist() == list(range(0, len(words) + 1, 2))


@pytest.mark.parametrize("memo_bytes", [0, byte_bpe.MEMO_BYTES])
@pytest.mark.parametrize(
    "pattern", [SPLIT_PATTERN, r"\S+ ?|\s"], ids=["usual", "other"]
)
def test_per_word_encoding_matches_full_text_encoding(monkeypatch, pattern, memo_bytes):
    monkeypatch.setattr(byte_bpe, "MEMO_BYTES", memo_bytes)
    texts = [
        "".join(chars)
        for n in range(6)
        for chars in product(" \n\xa0's1\u088f", repeat=n)
    ]
    # Make every possible piece a token so that the ids reveal each split boundary.
    multibyte_tokens = [text.encode() for text in texts if len(text.encode()) > 1]
    ranks = BYTES | {token: rank for rank, token in enumerate(multibyte_tokens, 256)}
    oracle = tiktoken.Encoding(
        "t", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
    )
    random.Random(4).shuffle(texts)
    encoder = byte_bpe._Encoder(ranks, pattern)
    for batch in [[""], [" "], ["", " s", ""], *(texts[n::20] for n in range(20))]:
        ids = encoder.encode(pa.array(["skipped", *batch])[1:])
        assert ids.to_pylist() == [oracle.encode_ordinary(text) for text in batch]


def test_encodes_edge_case_rows_and_tokens_unreachable_by_merges(spark):
    codec = BytePairCodec(spark, {**BYTES, b"aa": 256, b"xyz": 300})
    rows = [(None, "aaa"), (1, "xyz"), (1, "xyz"), (1, "xyzz"), (2, None)]
    result = codec.encode(
        with_conflicting_columns(documents(spark, rows), "token_ids")
    ).collect()
    assert Counter((row.doc_id, *row.token_ids) for row in result) == Counter(
        [(None, 256, 97), (1, 300), (1, 300), (1, *b"xyzz"), (2,)]
    )
    assert all(map(still_mine, result))
    assert codec.encode(documents(spark, [])).collect() == []


def test_unknown_ids_decode_to_null(spark):
    codec = BytePairCodec(spark, {**BYTES, b"xyz": 300})
    id_lists = [[300, 33], [], None, [97, None], [299], [301], [-1]]
    df = spark.createDataFrame(
        [(ids,) for ids in id_lists], "token_ids array<int>"
    ).coalesce(1)
    assert [row[0] for row in df.select(codec.decode()).collect()] == [
        b"xyz!",
        b"",
        *[None] * 5,
    ]


def test_text_is_encoded_once_when_token_ids_are_reused(spark):
    codec = BytePairCodec(spark, BYTES)
    result_df = codec.encode(documents(spark, [(1, "a")])).select(
        packed_ids(), codec.decode()
    )
    assert (
        result_df._jdf.queryExecution().executedPlan().toString().count("encode_texts")
        == 1
    )


def test_round_trip_matches_encode_then_decode_in_one_udf(spark):
    codec = BytePairCodec(spark, {**BYTES, b"on": 256})
    docs_df = documents(spark, enumerate(EDGE_CASE_TEXTS), tasks=1)
    round_trip_df = codec.round_trip(
        with_conflicting_columns(docs_df, "decoded")
    ).select("packed_ids", "decoded")
    assert (
        round_trip_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .count("there_and_back")
        == 1
    )
    assert (
        round_trip_df.collect()
        == codec.encode(docs_df).select(packed_ids(), codec.decode()).collect()
    )


def test_ranks_must_cover_every_byte(spark):
    with pytest.raises(ValueError, match="single byte"):
        BytePairCodec(spark, {b"a": 0})
