import random
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from tokenizers import Tokenizer

from strikemart.llm import word_tokenizer
from strikemart.llm.huffman import HuffmanCode, limited_code_lengths
from strikemart.llm.recipe import WORD_TOKENIZER_FILE
from strikemart.llm.token_store import read_token_store, write_token_store
from strikemart.llm.word_tokenizer import WordTokenizer
from strikemart.session import default_setting
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns


def token_table(spark, rows: list[tuple]):
    packed_ids = [
        None if ids is None else np.array(ids, "<u4").tobytes() for _, ids in rows
    ]
    columns = [
        pa.array([row[0] for row in rows], pa.int64()),
        pa.array(packed_ids, pa.binary()),
    ]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "token_ids"]))


def unpack_token_ids(data: bytes, dtype: str = "<u4") -> list[int]:
    return np.frombuffer(data, dtype).tolist()


@pytest.mark.parametrize("max_bits", [3, 4, 5])
@pytest.mark.parametrize(
    "counts", [[1, 1, 2, 4, 8, 16], [5, 5, 5, 5, 5], [90, 1, 7, 7, 1, 30]]
)
def test_length_limited_codes_are_optimal(counts, max_bits):
    candidates = product(range(1, max_bits + 1), repeat=len(counts))
    valid_lengths = [bits for bits in candidates if sum(2.0**-n for n in bits) <= 1]
    lengths = limited_code_lengths(np.array(counts), max_bits)
    assert tuple(lengths) in valid_lengths
    assert lengths @ counts == min(np.dot(bits, counts) for bits in valid_lengths)


def test_rejects_too_many_symbols_for_max_bits():
    with pytest.raises(ValueError, match="at most 2 bits"):
        limited_code_lengths(np.ones(5), 2)


def test_codes_are_canonical_and_blocks_decode_independently():
    code = HuffmanCode(np.array([9, 3, 7, 5]), np.array([3, 2, 1, 3]), block_ids=2)
    data, offsets, checkpoints = code.encode(
        np.array([7, 3, 5, 9, 7, 3]), np.array([5, 0, 1])
    )
    assert data.tolist() == [0b0_10_110_11, 0b1_0_000000, 0b10_000000]
    assert (offsets.tolist(), checkpoints.tolist()) == ([0, 2, 2, 3], [0, 3, 9, 0])
    assert code.decode(data, offsets[:2], checkpoints[1:2], np.array([2])).tolist() == [
        5,
        9,
    ]


@pytest.mark.parametrize("max_bits", [6, 13, 24])
def test_round_trip_with_highly_skewed_frequencies(max_bits):
    lengths = limited_code_lengths(2 ** np.arange(40), max_bits)
    assert lengths.max() == max_bits
    code = HuffmanCode(np.arange(40), lengths, block_ids=16)
    counts = np.array([0, 1, 15, 16, 17, 0, 1000, 0])
    ids = np.random.default_rng(0).integers(0, 40, counts.sum())
    assert code.decode(*code.encode(ids, counts), counts).tolist() == ids.tolist()


def test_store_preserves_all_rows_in_doc_id_order(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (n - 9, rng.choices([1, 1, 1, 2, 70_000, n], k=1 + n % 60)) for n in range(300)
    ]
    rows += [(400, [5, 6])] * 150 + [
        (400, [7]),
        (401, []),
        (402, None),
        (403, [3, 4] * 200_000),
    ]
    rows += [(None, [8, 9])]
    df = with_conflicting_columns(
        token_table(spark, rng.sample(rows, len(rows))), "shard", "row", "ids"
    )
    with default_setting(
        spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"
    ):
        write_token_store(df, str(tmp_path), max_bits=10, block_ids=8)

    stored_rows = read_token_store(spark, str(tmp_path)).collect()
    stored_rows.sort(key=lambda row: (row.start, row.n_tokens, row.doc_id))
    assert [row.doc_id for row in stored_rows] == [doc_id for doc_id, _ in rows]
    assert [row.start for row in stored_rows[1:]] == [
        row.start + row.n_tokens for row in stored_rows[:-1]
    ]
    actual = sorted(
        ((row.doc_id, unpack_token_ids(row.token_ids)) for row in stored_rows), key=str
    )
    assert stored_rows[0].start == 0 and actual == sorted(
        ((n, ids or []) for n, ids in rows), key=str
    )

    shards = [
        pq.read_table(file) for file in sorted(tmp_path.glob("documents/*.parquet"))
    ]
    assert sum(400 in shard["doc_id"].to_pylist() for shard in shards) > 1
    assert pa.concat_tables(shards)["doc_id"].to_pylist() == [
        doc_id for doc_id, _ in rows
    ]
    filtered_rows = read_token_store(spark, str(tmp_path), doc_ids=(3, 4)).collect()
    assert sorted(filtered_rows) == stored_rows[12:14]
    with pytest.raises(AnalysisException, match="already exists"):
        write_token_store(df, str(tmp_path))


@pytest.mark.parametrize("rows", [[], [(1, [])], [(1, [4, 4, 4])]])
def test_store_round_trips_with_zero_or_one_distinct_symbol(spark, tmp_path, rows):
    write_token_store(token_table(spark, rows), str(tmp_path))
    stored_rows = read_token_store(spark, str(tmp_path)).collect()
    assert [
        (row.doc_id, unpack_token_ids(row.token_ids)) for row in stored_rows
    ] == rows


@pytest.mark.parametrize("memo_bytes", [0, word_tokenizer.MEMO_BYTES])
def test_per_word_tokenization_matches_full_text_tokenization(
    spark, tokenizer_dir, monkeypatch, memo_bytes
):
    monkeypatch.setattr(word_tokenizer, "MEMO_BYTES", memo_bytes)
    path = tokenizer_dir / WORD_TOKENIZER_FILE
    rng = random.Random(3)
    alphabet = [
        *"aAeEtTsS' \n\x85\u00a0\u0301Σßİ9²中😀.,",
        "<|endoftext|>",
        "<|ENDOFTEXT|>",
    ]
    texts = [*EDGE_CASE_TEXTS, prose(1, 30_000)]
    texts += ["".join(rng.choices(alphabet, k=60)) for _ in range(400)]
    tokenizer = WordTokenizer(spark, path)
    reference_tokenizer = Tokenizer.from_file(str(path))
    with default_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"):
        encoded_df = documents(spark, enumerate(texts)).select(
            "doc_id", tokenizer.encode(end_id=1)
        )
        actual = {
            doc_id: unpack_token_ids(ids, "<u2") for doc_id, ids in encoded_df.collect()
        }
    assert actual == {
        doc_id: [
            *reference_tokenizer.encode(text or "", add_special_tokens=False).ids,
            1,
        ]
        for doc_id, text in enumerate(texts)
    }


def test_rejects_whitespace_preserving_tokenizer(spark, tokenizer_dir):
    with pytest.raises(ValueError, match="white space"):
        WordTokenizer(spark, tokenizer_dir / "byte_bpe_50k.json")
