"""Tag toxic spans with a conditional random field (CRF) and score documents from its marginals."""

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_compact, avg, bool_or, broadcast, col, xxhash64

from strikemart.llm.arrays import (
    interval_mask,
    list_array,
    list_lengths,
    find_marked_runs,
    owners,
    struct_array,
)
from strikemart.llm.chain_crf import ChainCrf, Tokens, minimize
from strikemart.llm.frames import doc_id, stage, with_struct_fields
from strikemart.llm.texts import make_text_udf, text_or_empty
from strikemart.llm.token_labels import build_labelled_passages

THRESHOLD = 0.5
# Before calibration, a document is classified as toxic if its highest-probability token is.
DEFAULT_PEAK_WEIGHTS = (-4.0, 8.0, 0.0, 0.0)
_TOXICITY_SCHEMA = "score double, peaks array<double>, toxic_spans array<struct<start: long, end: long>>"


@dataclass(frozen=True)
class ToxicityModel:
    """A CRF tagger and logistic regression weights (bias first) for a text's top token marginals."""

    tagger: ChainCrf
    peak_weights: tuple[float, ...] = DEFAULT_PEAK_WEIGHTS

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model as a single Parquet row. `path` must not already exist."""
        fields = {**vars(self.tagger), "peak_weights": self.peak_weights}
        row = pa.table({name: [value] for name, value in fields.items()})
        spark.createDataFrame(row).coalesce(1).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ToxicityModel":
        """Load a model written by `save`, so later crawls can be scored without retraining."""
        (row,) = spark.read.parquet(path).collect()
        features = np.array(row.features, np.int64)
        weights = np.array(row.weights, float)
        return cls(
            ChainCrf(features, weights, row.bias, row.coupling), tuple(row.peak_weights)
        )


def fit_to_spans(passages_df: DataFrame, max_passages: int = 40_000) -> ToxicityModel:
    """Train on short annotated passages with `text` and `spans` (`start`, `end` in code points).

    Tokens that start inside a span are labelled toxic. Up to `max_passages` are sampled by hash.
    """
    input_df = passages_df.select(
        text_or_empty().alias("text"), array_compact("spans").alias("spans")
    )
    sample = input_df.orderBy(xxhash64("text", "spans")).limit(max_passages).toArrow()
    tokens = Tokens(sample["text"].combine_chunks())
    spans = sample["spans"].combine_chunks()
    token_keys = tokens.row << 32 | tokens.start
    span_rows = owners(list_lengths(spans))
    start_idx, end_idx = (
        np.searchsorted(
            token_keys, span_rows << 32 | spans.flatten().field(bound).to_numpy()
        )
        for bound in ("start", "end")
    )
    return ToxicityModel(
        ChainCrf.fit(tokens, interval_mask(start_idx, end_idx, len(token_keys)))
    )


def fit_to_labels(
    documents_df: DataFrame,
    labels_df: DataFrame,
    max_documents: int = 8000,
    max_passages: int = 40_000,
) -> ToxicityModel:
    """Train on document-level labels, given in `labels_df` as `doc_id` and `toxic` (0 or 1).

    Samples up to `max_documents` by hash, half from each class, and uses up to `max_passages`
    passages from them. Null labels and ids are ignored, conflicting labels resolve to toxic, and
    identical texts are deduplicated. If either class is missing, the model tags nothing.
    """
    valid_labels_df = labels_df.filter(
        col("doc_id").isNotNull() & col("toxic").isNotNull()
    )
    labelled_df = stage(
        valid_labels_df.groupBy(doc_id())
        .agg(bool_or(col("toxic").cast("boolean")).alias("toxic"))
        .join(documents_df.select(doc_id()).distinct(), "doc_id", "left_semi")
    )
    sample_df = stage(_sample_balanced(documents_df, labelled_df, max_documents))
    model = fit_to_spans(build_labelled_passages(sample_df, max_passages), max_passages)
    toxic_rate = labelled_df.agg(avg(col("toxic").cast("int"))).first()[0]
    return (
        _calibrate(model, sample_df, toxic_rate)
        if len(model.tagger.features)
        else model
    )


def score_toxicity(documents_df: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add `score` (0 to 1) and `toxic_spans` (code point offsets), computed over the full text.

    Reads only the text column and needs no shuffle. Null or empty text has no spans and is scored
    as if all token marginals were zero.
    """
    return with_struct_fields(
        documents_df, _predict_toxicity(model), ["score", "toxic_spans"]
    )


def drop_toxic(
    documents_df: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows whose `score_toxicity` score is below `threshold`, without adding columns."""
    return documents_df.filter(_predict_toxicity(model)["score"] < threshold)


def _sample_balanced(
    documents_df: DataFrame, labelled_df: DataFrame, max_documents: int
) -> DataFrame:
    hash_ordered_df = labelled_df.orderBy(xxhash64("doc_id"))
    per_class = max_documents // 2
    toxic_df, clean_df = (
        hash_ordered_df.filter(cond).limit(per_class) for cond in ("toxic", "not toxic")
    )
    texts_df = documents_df.select(doc_id(), text_or_empty().alias("text"))
    return (
        texts_df.join(broadcast(toxic_df.union(clean_df)), "doc_id")
        .groupBy("doc_id", "toxic")
        .agg(F.max("text").alias("text"))
        .groupBy("text")
        .agg(bool_or("toxic").alias("toxic"))
    )


def _calibrate(
    model: ToxicityModel, sample_df: DataFrame, toxic_rate: float
) -> ToxicityModel:
    """Fit `peak_weights`, reweighting the sample to the class distribution of the full label set."""
    scored = sample_df.select(
        "toxic", _predict_toxicity(model)["peaks"].alias("peaks")
    ).toArrow()
    is_toxic = scored["toxic"].to_numpy()
    peaks = (
        scored["peaks"].combine_chunks().flatten().to_numpy().reshape(len(is_toxic), -1)
    )
    design_matrix = np.column_stack([np.ones(len(is_toxic)), peaks])
    sample_class_rate = np.where(is_toxic, is_toxic.mean(), 1 - is_toxic.mean())
    sample_weights = np.where(is_toxic, toxic_rate, 1 - toxic_rate) / sample_class_rate

    def compute_gradient(weights: np.ndarray) -> np.ndarray:
        errors = sample_weights * (_logistic(design_matrix @ weights) - is_toxic)
        return errors @ design_matrix + 0.1 * (weights - DEFAULT_PEAK_WEIGHTS)

    return replace(
        model,
        peak_weights=tuple(
            minimize(compute_gradient, np.array(DEFAULT_PEAK_WEIGHTS), 200)
        ),
    )


def _logistic(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _predict_toxicity(model: ToxicityModel) -> Column:
    bias, *weights = model.peak_weights

    def tag_toxic_spans(texts: pa.Array) -> pa.Array:
        tokens = Tokens(texts)
        marginals = model.tagger.marginals(tokens)
        peaks = _top_marginals(marginals, tokens.row, len(texts), len(weights))
        first_idx, last_idx = find_marked_runs(marginals >= THRESHOLD, tokens.row)
        spans = struct_array(start=tokens.start[first_idx], end=tokens.end[last_idx])
        return struct_array(
            score=_logistic(bias + peaks @ weights),
            peaks=list_array(peaks.ravel(), np.full(len(texts), len(weights))),
            toxic_spans=list_array(
                spans, np.bincount(tokens.row[first_idx], minlength=len(texts))
            ),
        )

    return make_text_udf(tag_toxic_spans, _TOXICITY_SCHEMA, 1 << 20)("text")


def _top_marginals(
    marginals: np.ndarray, row_ids: np.ndarray, n_texts: int, k: int
) -> np.ndarray:
    """Return the top `k` marginals per text. Unlike a sum, they do not grow with non-toxic text."""
    peaks = np.zeros((k, n_texts))
    remaining = marginals.copy()
    for peak in peaks:
        np.maximum.at(peak, row_ids, remaining)
        max_idx = np.flatnonzero(remaining == peak[row_ids])
        remaining[max_idx[np.unique(row_ids[max_idx], return_index=True)[1]]] = 0
    return peaks.T
