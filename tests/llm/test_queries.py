"""Check each query's output on the sample tables against reference implementations."""

import hashlib
import zlib
from itertools import accumulate

import numpy as np
import pyarrow.parquet as pq
import pytest
import tiktoken
from tokenizers import Tokenizer

from strikemart.llm import queries, recipe
from strikemart.llm.byte_bpe import SPLIT_PATTERN, read_ranks
from tests.llm.test_line_frequency import reference_text_stats
from tests.llm.test_secret_scan import BASE_KINDS, reference_spans
from tests.llm.test_simhash import (
    pairs_within_hamming_distance,
    reference_fingerprint,
    reference_connected_components,
)
from tests.llm.test_substring_dedup import reference_dedup


@pytest.fixture(scope="module")
def folder(data_root):
    return str(data_root / "sf0.001")


@pytest.fixture(scope="module")
def texts(folder) -> dict[int, str]:
    table = pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id")
    return dict(
        zip(table["doc_id"].to_pylist(), table["text"].fill_null("").to_pylist())
    )


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def pack_token_ids(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def first_columns(df, num_columns: int) -> list[tuple]:
    return sorted(row[:num_columns] for row in df.collect())


def test_line_quality(spark, folder, texts):
    result = first_columns(queries.line_quality(spark, folder), 12)
    for doc_id, *_, removed_lines, _, char_count, digest in result:
        cleaned_text = "\n".join(
            line
            for n, line in enumerate(texts[doc_id].split("\n"))
            if n not in removed_lines
        )
        assert (char_count, digest) == (len(cleaned_text), sha256(cleaned_text))
    quality_rows = [row[:8] for row in result]
    assert [row[:7] for row in quality_rows] == [
        (n, *reference_text_stats(text)) for n, text in texts.items()
    ]
    assert not any(is_kept for *_, failed, is_kept in quality_rows if failed)
    assert (
        np.mean([is_kept for *_, failed, is_kept in quality_rows if not failed]) > 0.95
    )


def test_secret_spans(spark, folder, texts):
    def summarise_spans(spans):
        counts = [sum(span[0] == kind for span in spans) for kind in BASE_KINDS]
        return *counts, sha256(",".join(":".join(map(str, span)) for span in spans))

    result = first_columns(queries.secret_spans(spark, folder), 5)
    assert result == [
        (n, *summarise_spans(reference_spans(texts[n], whole_match=True)))
        for n in texts
    ]


def test_byte_tokens(spark, folder, texts, tokenizer_dir):
    ranks = read_ranks(tokenizer_dir / recipe.RANK_FILE)
    oracle = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_ids = {n: oracle.encode_ordinary(text) for n, text in texts.items()}
    expected = [
        (n, len(token_ids[n]), sha256(pack_token_ids(token_ids[n])), sha256(texts[n]))
        for n in texts
    ]
    assert first_columns(queries.byte_tokens(spark, folder), 4) == expected


def test_simhash_classes(spark, folder, texts):
    fingerprints = {n: reference_fingerprint(text) for n, text in texts.items()}
    component_ids = reference_connected_components(
        pairs_within_hamming_distance(fingerprints, 2)
    )
    expected = [
        (n, f"{fingerprint:016x}", component_ids.get(n, n))
        for n, fingerprint in fingerprints.items()
    ]
    assert first_columns(queries.simhash_classes(spark, folder), 3) == expected


def test_stored_tokens(spark, folder, texts, tokenizer_dir):
    oracle = Tokenizer.from_file(str(tokenizer_dir / recipe.WORD_TOKENIZER_FILE))
    token_ids = [
        [*oracle.encode(text, add_special_tokens=False).ids, 1]
        for text in texts.values()
    ]
    offsets = accumulate(map(len, token_ids), initial=0)
    expected = list(
        zip(
            texts,
            offsets,
            map(len, token_ids),
            (zlib.crc32(pack_token_ids(ids)) for ids in token_ids),
        )
    )
    assert first_columns(queries.stored_tokens(spark, folder), 4) == expected


def test_training_mixture(spark, folder, texts, tokenizer_dir):
    ranks = read_ranks(tokenizer_dir / recipe.RANK_FILE)
    oracle = tiktoken.Encoding(
        "t", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    token_counts = {n: len(oracle.encode_ordinary(text)) for n, text in texts.items()}
    sampled_rows = (
        queries.training_mixture(spark, folder).orderBy("epoch", "draw").collect()
    )
    assert all(row.n_tokens == token_counts[row.doc_id] for row in sampled_rows)
    last_doc_tokens_by_leaf = {
        (row.lang, row.source): row.n_tokens for row in sampled_rows
    }
    total_tokens = sum(row.n_tokens for row in sampled_rows)
    budget = recipe.MIXTURE_SHARE * sum(token_counts.values())
    assert (
        total_tokens - sum(last_doc_tokens_by_leaf.values())
        < round(budget)
        <= total_tokens
    )


def test_embedding_neighbours(spark, folder):
    table = pq.read_table(f"{folder}/embeddings.parquet")
    ids = table["vec_id"].to_numpy()
    vectors = np.array(table["embedding"].to_pylist())
    scores = vectors @ vectors.T - np.diag(np.full(len(ids), np.inf))
    exact_pairs = {
        (query_id, vec_id)
        for query_id, row in zip(ids, scores)
        if query_id % 20 == 0
        for vec_id in ids[row.argsort()[-20:]]
    }
    result = (
        queries.embedding_neighbours(spark, folder)
        .select("query_id", "vec_id")
        .collect()
    )
    assert len(result) == len(exact_pairs) and len(
        exact_pairs.intersection(result)
    ) >= 0.9 * len(exact_pairs)


def test_repeated_passages(spark, folder, texts):
    deduplicated = sorted(reference_dedup(list(texts.items()), 50))
    expected = [(*fields, sha256(text)) for *fields, text in deduplicated]
    assert first_columns(queries.repeated_passages(spark, folder), 4) == expected


def test_toxicity_on_held_out_labels(spark, data_root):
    scores_df = queries.toxicity_scores(spark, str(data_root / "sf0.1"))
    labels_df = spark.read.parquet(str(data_root / "sf0.1/labels.parquet"))
    held_out_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    assert all(zlib.crc32(str(row.doc_id).encode()) % 5 == 0 for row in held_out_rows)
    assert np.mean([row.predicted for row in held_out_rows if row.toxic]) > 0.9
    assert np.mean([row.predicted for row in held_out_rows if not row.toxic]) < 0.01
