"""The insults in this file are nonsense words, made up for the tests."""

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from strikemart.llm import token_labels
from strikemart.llm.chain_crf import ChainCrf, Tokens, forward_backward
from strikemart.llm.toxicity import (
    ToxicityModel,
    drop_toxic,
    fit_to_labels,
    fit_to_spans,
    score_toxicity,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    prose,
    still_mine,
    with_conflicting_columns,
)

INSULTS = [
    "grubnik",
    "Snarfle",
    "zörp",
    *(f"wug{'le' * 2}{suffix}" for suffix in "aeiouy"),
]


def label_table(spark, rows: list[tuple]):
    columns = [pa.array([row[n] for row in rows], pa.int64()) for n in (0, 1)]
    return spark.createDataFrame(pa.table(columns, ["doc_id", "toxic"]))


def text_of(number: int) -> str:
    """Generate a deterministic text that contains insults if `number` is a multiple of four."""
    rng = random.Random(number)
    words = prose(number, 60).split()
    for _ in range(3 * (number % 4 == 0)):
        words.insert(rng.randrange(60), rng.choice(INSULTS))
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [(n, text_of(n)) for n in range(300)] + [
        (0, text_of(0)),
        (None, "grubnik"),
        (300, None),
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(302)] + [(0, 0), (1, None), (None, 1)]
    return fit_to_labels(
        with_conflicting_columns(documents(spark, rows), "toxic"),
        label_table(spark, labels),
    )


@pytest.mark.parametrize("coupling", [-2.0, 0.0, 3.0])
def test_marginals_match_brute_force_enumeration(coupling):
    lengths = [1, 7, 2, 9, 4]
    scores = np.random.default_rng(0).normal(0, 3, sum(lengths))
    expected_marginals, expected_pairs = [], 0.0
    for sequence_scores in np.split(scores, np.cumsum(lengths)[:-1]):
        tags = np.array(list(product([0, 1], repeat=len(sequence_scores))))
        pairs = (tags[:, 1:] * tags[:, :-1]).sum(axis=1)
        weights = np.exp(tags @ sequence_scores + coupling * pairs)
        expected_marginals.extend(weights @ tags / weights.sum())
        expected_pairs += weights @ pairs / weights.sum()
    marginals, pairs = forward_backward(scores, np.repeat(range(5), lengths), coupling)
    assert marginals == pytest.approx(expected_marginals) and pairs == pytest.approx(
        expected_pairs
    )


def test_forward_backward_is_stable_on_long_chain_with_extreme_scores():
    scores = np.tile([80.0, 80.0, -80.0], 100_000)
    marginals, _ = forward_backward(scores, np.zeros(len(scores)), 5.0)
    assert np.allclose(marginals, scores > 0)


def test_token_offsets_use_code_points():
    texts = ["İ😀 “Été”, x2", "", "été"]
    tokens = Tokens(pa.array(texts))
    actual = [
        texts[row][start:end]
        for row, start, end in zip(tokens.row, tokens.start, tokens.end)
    ]
    assert actual == ["İ", "Été", "x2", "été"] and tokens.word[1] == tokens.word[3]


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    scored_df = score_toxicity(
        documents(spark, [(n, text_of(n)) for n in range(400, 600)]), model
    )
    for row in scored_df.collect():
        assert (row.score >= 0.5) == (row.doc_id % 4 == 0)
        tagged_text = " ".join(
            row.text[span.start : span.end] for span in row.toxic_spans
        )
        assert tagged_text.split() == [
            word for word in row.text.split() if word in INSULTS
        ]


def test_handles_edge_case_rows_and_toxicity_at_end_of_long_text(spark, model):
    long_text = prose(1, 300_000)
    rows = [(None, text) for text in [*EDGE_CASE_TEXTS, long_text]] + [
        (1, f"{long_text} GRUBNIK, zörp!")
    ] * 2
    df = with_conflicting_columns(documents(spark, rows), "score", "peaks")
    result = score_toxicity(df, model).drop("text").collect()
    assert len(result) == len(rows) and all(still_mine(row, "peaks") for row in result)
    assert all(
        0.5 <= row.score <= 1 if row.doc_id else 0 <= row.score < 0.5 for row in result
    )
    filtered_df = drop_toxic(df, model)
    assert filtered_df.columns == df.columns
    assert filtered_df.select("doc_id", "score").collect() == [(None, "mine")] * (
        len(rows) - 2
    )


def test_benign_word_repeated_in_one_toxic_document_is_not_tagged(spark):
    rows = [(n, text_of(n) + " parsley" * (n % 5 == 0)) for n in range(1, 120)]
    df = documents(spark, [(0, text_of(0) + " parsley" * 2000), *rows])
    model = fit_to_labels(
        df, label_table(spark, [(n, int(n % 4 == 0)) for n in range(120)])
    )
    assert (
        score_toxicity(documents(spark, [(1, "some parsley")]), model)
        .first()
        .toxic_spans
        == []
    )


def test_learns_toxic_words_that_are_rare_or_adjacent_to_long_tokens(
    spark, monkeypatch
):
    monkeypatch.setattr(token_labels, "CANDIDATES_AT_ONCE", 5)
    insults = ["grubnik"] * 30 + ["snarfle"] * 12 + [""] * 60
    rows = [(n, f"{prose(n, 9)} {'x' * 3000} {word}") for n, word in enumerate(insults)]
    labels_df = label_table(
        spark, [(n, int(word != "")) for n, word in enumerate(insults)]
    )
    model = fit_to_labels(documents(spark, rows), labels_df)
    scored_df = score_toxicity(
        documents(spark, [(1, "grubnik abc abd snarfle")]), model
    )
    assert scored_df.first().toxic_spans == [(0, 7), (16, 23)]


def test_crf_tags_context_word_only_when_adjacent_to_insult(spark):
    rows = []
    for n in range(300):
        prefix, spans = prose(n, 4) + " ", []
        phrase = ["big grubnik", "grubnik big", "big", "big", "big"][n % 5]
        if "grubnik" in phrase:
            spans = [(len(prefix), len(prefix) + len(phrase))]
        rows.append((f"{prefix}{phrase} {prose(-n, 4)}", spans))
    schema = "text string, spans array<struct<start: int, end: int>>"
    model = fit_to_spans(
        spark.createDataFrame([*rows, (None, None), ("x", [None])], schema)
    )
    texts = [(1, "abc big grubnik acd"), (2, "abc big acd")]
    result = score_toxicity(documents(spark, texts), model).collect()
    assert {row.doc_id: row.toxic_spans for row in result} == {1: [(4, 15)], 2: []}


@pytest.mark.parametrize("labels", [[], [(0, 1), (4, 1)], [(1, 0)]])
def test_model_flags_nothing_when_a_label_class_is_missing(spark, labels):
    df = documents(spark, [(n, text_of(n)) for n in range(5)])
    model = fit_to_labels(df, label_table(spark, labels))
    assert drop_toxic(df, model).count() == 5
    assert score_toxicity(documents(spark, []), model).collect() == []


def test_model_save_and_load_preserves_scores(spark, model, tmp_path):
    untrained_model = ToxicityModel(
        ChainCrf.fit(Tokens(pa.array(["word"])), np.zeros(1, bool))
    )
    df = documents(
        spark, enumerate([*EDGE_CASE_TEXTS, *map(text_of, range(400, 408))]), tasks=1
    )
    for name, original_model in {
        "trained": model,
        "untrained": untrained_model,
    }.items():
        original_model.save(spark, str(tmp_path / name))
        loaded_model = ToxicityModel.load(spark, str(tmp_path / name))
        assert (
            score_toxicity(df, loaded_model).collect()
            == score_toxicity(df, original_model).collect()
        )
