import random
from collections import Counter

import pyarrow as pa
import pytest

from strikemart.llm import substring_dedup
from strikemart.llm.substring_dedup import remove_repeated_passages
from strikemart.session import default_setting
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    still_mine,
    with_conflicting_columns,
    split_words,
)


def reference_dedup(rows: list[tuple], window: int) -> Counter:
    """Compute (doc_id, n_words, n_removed, remaining text) per row by indexing every n-gram."""

    def get_ngrams(words: list[str]) -> list[tuple]:
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    min_doc_ids, result = {}, Counter()
    for doc_id, text in rows:
        for ngram in get_ngrams(split_words(text)) if doc_id is not None else ():
            min_doc_ids[ngram] = min(doc_id, min_doc_ids.get(ngram, doc_id))
    for doc_id, text in rows:
        words, removed_positions = split_words(text), set()
        for i, ngram in enumerate(get_ngrams(words)):
            if doc_id is not None and min_doc_ids[ngram] < doc_id:
                removed_positions.update(range(i, i + window))
        remaining_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        result[doc_id, len(words), len(removed_positions), remaining_text] += 1
    return result


def summary(result: list) -> Counter:
    return Counter(
        (r.doc_id, r.n_words, r.n_removed, " ".join(split_words(r.text)))
        for r in result
    )


@pytest.mark.parametrize(("window", "batch_rows"), [(1, 5), (7, 1), (8, 1), (8, 1000)])
def test_dense_repeats_match_brute_force_reference(
    spark, monkeypatch, window, batch_rows
):
    monkeypatch.setattr(substring_dedup, "BUCKET_TEXT_BYTES", 500)
    rng = random.Random(window)
    vocab_size = 900 if window == 1 else 3
    texts = [prose(n, rng.randrange(50), vocab_size) for n in range(120)]
    rows = [(rng.randrange(-50, 200), text) for text in texts]
    with default_setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows)
    ):
        result = remove_repeated_passages(documents(spark, rows), window).collect()
    assert summary(result) == reference_dedup(rows, window)
    assert any(0 < row.n_removed < row.n_words for row in result)


def test_removes_50_word_but_not_49_word_repeats_at_every_offset(spark):
    rows = []
    for offset in range(26):
        source_words = prose(("source", offset), 130).split()
        rows.append((offset, " ".join(source_words)))
        for length in (49, 50):
            passage = " ".join(source_words[offset : offset + length])
            rows.append(
                (
                    100 * length + offset,
                    f"{prose(offset, offset % 7)} x{length} {passage} y",
                )
            )
    df = documents(spark, sorted(rows), tasks=8)
    removed_counts = {
        row.doc_id: row.n_removed for row in remove_repeated_passages(df).collect()
    }
    assert removed_counts == {doc_id: 50 * (doc_id >= 5000) for doc_id, _ in rows}


def test_removes_maximal_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c d"), (2, "c d é f"), (3, "x\ta  b\nc d é f y\n\nz a b c")]
    result = {
        r.doc_id: r
        for r in remove_repeated_passages(documents(spark, rows), 3).collect()
    }
    assert (result[3].text, result[3].repeats) == ("x\ty\n\nz ", [(1, 7), (9, 12)])
    assert (result[2].text, result[2].repeats) == ("c d é f", [])


def test_polynomial_hash_collisions_are_not_treated_as_duplicates(spark):
    def make_thue_morse_text(*words):
        return " ".join(words[i.bit_count() % 2] for i in range(2048))

    rows = [
        (1, make_thue_morse_text("yes", "no")),
        *[(n, make_thue_morse_text("no", "yes")) for n in (2, 3)],
    ]
    result = remove_repeated_passages(documents(spark, rows), 2048).collect()
    assert {row.doc_id: row.n_removed for row in result} == {1: 0, 2: 0, 3: 2048}


def test_false_positive_candidate_yields_only_exactly_matching_spans():
    candidates = pa.array([None, [{"words": "a b c X e f X h i j", "starts": [1]}]])
    texts = pa.array(["one two", "z a b c d e f g h i j"])
    starts, ends = substring_dedup._find_exact_repeats(texts, candidates, 3)
    assert list(zip(starts - 2, ends - 2)) == [(1, 4), (8, 11)]


def test_handles_edge_case_rows(spark):
    shared_text = prose(1, 60)
    long_text = prose(2, 60_000)
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, shared_text),
        (20, shared_text),
        (20, shared_text),
        (21, shared_text),
    ]
    rows += [
        (21, prose(3, 60)),
        (30, long_text),
        (31, f"new {long_text}"),
        (32, "la " * 500),
    ]
    passthrough_cols = ("anchors", "content", "starts")
    df = with_conflicting_columns(documents(spark, rows), "n_words", *passthrough_cols)
    result = remove_repeated_passages(df).collect()
    assert summary(result) == reference_dedup(rows, 50)
    assert [row.text for row in result if row.doc_id == 0] == [None]
    assert all(still_mine(row, *passthrough_cols) for row in result)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []
