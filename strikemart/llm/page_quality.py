"""Predict page quality for an unlabelled crawl with a classifier trained on labelled documents.

The model is a logistic regression over symbol frequencies, character class frequencies and text
repetition. It uses no vocabulary, so it transfers across languages and sites.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, broadcast, col, isnotnull, when, xxhash64

from strikemart.llm.arrays import flat_bytes, list_array, owners
from strikemart.llm.chain_crf import minimize
from strikemart.llm.frames import doc_id
from strikemart.llm.html_blocks import parse_page
from strikemart.llm.texts import Words, make_text_udf

_REGULARIZATION = 0.01


@dataclass(frozen=True)
class QualityModel:
    """Logistic regression model whose `weights` give the log odds that a text is low quality."""

    weights: np.ndarray

    def is_bad_page(self, html: Column | str) -> Column:
        """Classify a page by all its non-menu text. Pages with none are bad; null returns null."""
        weights = self.weights

        def classify_pages(htmls: pa.Array) -> pa.Array:
            texts = ["\n".join(parse_page(page).texts) for page in htmls.to_pylist()]
            is_empty = np.array([not text for text in texts])
            return pa.array(
                is_empty
                | (_extract_features(pa.array(texts, pa.string())) @ weights > 0)
            )

        return when(isnotnull(html), make_text_udf(classify_pages, "boolean")(html))


def fit_quality(
    documents: DataFrame, labels: DataFrame, max_documents: int = 10_000
) -> QualityModel:
    """Train on up to `max_documents`, sampled by hash. `quality` is 0 for bad and 1 otherwise.

    Null ids and labels are ignored, and a document with conflicting labels counts as bad. With no
    labelled documents, the model classifies no text as bad.
    """

    def featurize_texts(texts: pa.Array) -> pa.Array:
        features = _extract_features(texts)
        return list_array(features.ravel(), np.full(len(texts), features.shape[1]))

    labels_by_doc = labels.dropna(subset=["doc_id", "quality"]).groupBy(doc_id())
    doc_labels = labels_by_doc.agg(
        bool_or(col("quality").cast("int") == 0).alias("bad")
    )
    sampled_labels = doc_labels.orderBy(xxhash64("doc_id")).limit(max_documents)
    sample = (
        documents.select(doc_id(), "text")
        .join(broadcast(sampled_labels), "doc_id")
        .withColumn("features", make_text_udf(featurize_texts, "array<double>")("text"))
        .groupBy("doc_id", "bad")
        .agg(F.max("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    initial_weights = np.zeros(_extract_features(pa.array([""])).shape[1])
    inputs = (
        sample["features"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, len(initial_weights))
    )
    targets = sample["bad"].to_numpy()

    def gradient(weights: np.ndarray) -> np.ndarray:
        return (
            (1 + np.tanh(inputs @ weights / 2)) / 2 - targets
        ) @ inputs + _REGULARIZATION * weights

    return QualityModel(minimize(gradient, initial_weights, 300))


def _build_byte_classes() -> np.ndarray:
    """Map bytes to classes: whitespace (0), one per ASCII symbol, digits, uppercase and other."""

    def classify_char(char: str) -> str:
        if char.islower() or not char.isascii():
            return "a"
        return (
            " "
            if char <= " "
            else "0" if char.isdigit() else "A" if char.isupper() else char
        )

    return np.unique(
        [classify_char(chr(byte)) for byte in range(256)], return_inverse=True
    )[1]


def _extract_features(texts: pa.Array) -> np.ndarray:
    (data, offsets), byte_classes, words = (
        flat_bytes(texts),
        _build_byte_classes(),
        Words(texts),
    )
    n_classes = byte_classes.max() + 1
    bins = owners(np.diff(offsets)) * n_classes + byte_classes[data]
    counts = np.bincount(bins, minlength=len(texts) * n_classes).reshape(-1, n_classes)[
        :, 1:
    ]
    frequencies = counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)

    word_ids = words.values.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts = words.window_starts(2)
    bigram_ids = pd.factorize(word_ids[starts] << 32 | word_ids[starts + 1])[0]
    repeat_rows = words.row[starts][
        pd.Index(words.row[starts] << 32 | bigram_ids).duplicated()
    ]
    repeat_ratio = np.bincount(repeat_rows, minlength=len(texts)) / np.maximum(
        words.counts, 1
    )
    return np.column_stack(
        [
            np.ones(len(texts)),
            np.log1p(words.counts),
            repeat_ratio,
            np.sqrt(frequencies),
        ]
    )
