"""Weak supervision: derive token-level toxicity labels from document-level labels.

A clean document has no toxic tokens, and a toxic document has at least one. Cues are word features
that are far more frequent in toxic documents and that together cover those documents. A token is
labelled toxic if it has a cue and occurs in a toxic document.
"""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, xxhash64

from strikemart.llm.arrays import list_array, struct_array, split_text_batches
from strikemart.llm.chain_crf import Tokens
from strikemart.llm.frames import stage

# A passage ends at the token limit, or with the token that reaches the character limit.
PASSAGE_TOKENS, PASSAGE_CHARS = 16, 1000
# Minimum ratio of a candidate's frequency in toxic text to its frequency in clean text.
MIN_LIFT = 8.0
# Page size for collecting occurrences. All candidates are evaluated, most frequent first.
CANDIDATES_AT_ONCE = 2000
# Minimum coverage gain for a cue: a constant plus a fraction of the toxic document count.
MIN_GAIN, MIN_GAIN_SHARE = 1.0, 0.002


def build_labelled_passages(sample: DataFrame, max_passages: int) -> DataFrame:
    """Build short passages (`text`) labelled with their toxic `spans`.

    `sample` should be materialized and have `text` and `toxic` columns. At most half of
    `max_passages` contain a cue, and these can come from toxic or clean documents. The rest come
    from clean documents.
    """
    cues = _select_covering_cues(sample.where("toxic"), _find_candidate_cues(sample))

    def split_into_passages(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (_extract_passages(batch, cues) for batch in split_text_batches(batches))

    schema = "text string, spans array<struct<start: long, end: long>>, cued boolean"
    shuffled = stage(sample.mapInArrow(split_into_passages, schema)).orderBy(
        xxhash64("text", "spans")
    )
    with_cue, without_cue = (
        shuffled.where(condition).limit(max_passages // 2)
        for condition in ("cued", "not cued")
    )
    return with_cue.union(without_cue).drop("cued")


def _find_candidate_cues(sample: DataFrame) -> DataFrame:
    """Return the features with a lift of at least `MIN_LIFT`, with their counts and precision.

    Each word counts once per document, so repetition in a single text cannot make it a cue.
    """

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = Tokens(batch["text"])
            is_toxic = np.asarray(batch["toxic"])[tokens.row]
            feature_ids, features = pd.factorize(tokens.features.ravel())
            is_first = ~pd.Index(tokens.row << 32 | tokens.word).duplicated()
            doc_freqs = (
                np.bincount(tokens.word, is_first & label_mask)
                for label_mask in (is_toxic, ~is_toxic)
            )
            counts = [
                np.bincount(feature_ids, freq.repeat(tokens.features.shape[1]))
                for freq in doc_freqs
            ]
            yield pa.record_batch(
                [features, *map(np.int64, counts)], ["feature", "toxic", "clean"]
            )

    partial_counts = sample.mapInArrow(
        count_features, "feature long, toxic long, clean long"
    )
    sums = [F.sum(label).alias(label) for label in ("toxic", "clean")]
    counts = stage(partial_counts.groupBy("feature").agg(*sums))
    toxic_total, clean_total = (
        float(total or 0) for total in counts.agg(*sums).first()
    )
    meets_min_lift = (
        col("toxic") * clean_total >= MIN_LIFT * (col("clean") + 1) * toxic_total
    )
    precision = col("toxic") / (col("toxic") + col("clean") + 1)
    return counts.where(meets_min_lift).withColumn("precision", precision)


def _select_covering_cues(toxic_docs: DataFrame, candidates: DataFrame) -> np.ndarray:
    """Greedily select cues by marginal document coverage, weighted by precision.

    A document's weight is halved for each selected cue that covers it. This excludes rare words
    that occur by chance in toxic documents or in duplicates of a single document.
    """
    min_gain = MIN_GAIN + MIN_GAIN_SHARE * toxic_docs.count()
    # Prune on an upper bound: a candidate's gain cannot exceed its precision times its toxic count.
    eligible = candidates.where(col("precision") * col("toxic") >= min_gain)
    ordered = eligible.orderBy(desc("toxic"), "clean", "feature")
    coverage = _CueCoverage(min_gain)
    for start in count(0, CANDIDATES_AT_ONCE):
        page = ordered.offset(start).limit(CANDIDATES_AT_ONCE).toArrow()
        features = page["feature"].to_numpy()
        coverage.choose(
            features,
            page["precision"].to_numpy(),
            _find_first_occurrences(toxic_docs, features),
        )
        if len(page) < CANDIDATES_AT_ONCE:
            return np.array(coverage.cues, np.int64)


class _CueCoverage:
    """Tracks the selected cues and the documents and tokens that each one covers."""

    def __init__(self, min_gain: float):
        self.cues = []
        self._shown = []
        self._needed = min_gain

    def choose(
        self, features: np.ndarray, precision: np.ndarray, occurrences: pa.Table
    ) -> None:
        cue, document, start = (
            occurrences[name].to_numpy() for name in ("cue", "document", "start")
        )
        token = document + start
        weights = np.ones(len(occurrences))

        def downweight(documents: np.ndarray, tokens: np.ndarray) -> None:
            weights[pd.Index(document).isin(documents)] /= 2
            weights[pd.Index(token).isin(tokens)] = 0

        for covered in self._shown:
            downweight(*covered)
        while True:
            gains = precision * np.bincount(cue, weights, len(features))
            if gains.max(initial=0) < self._needed:
                return
            newly_covered = (cue == gains.argmax()) & (weights > 0)
            self.cues.append(features[gains.argmax()])
            self._shown.append((document[newly_covered], token[newly_covered]))
            downweight(*self._shown[-1])


def _find_first_occurrences(toxic_docs: DataFrame, features: np.ndarray) -> pa.Table:
    """Return the `start` offset of each cue's first occurrence in each document.

    `document` is a hash of the text, and `cue` is an index into `features`.
    """

    def find_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_text_batches(batches):
            tokens = Tokens(batch["text"])
            cue_indices = pd.Index(features).get_indexer(tokens.features.ravel())
            cues_by_token = cue_indices.reshape(tokens.features.shape)[tokens.word]
            token, template = np.nonzero(cues_by_token >= 0)
            occurrences = {
                "document": batch["document"].to_numpy()[tokens.row[token]],
                "cue": cues_by_token[token, template],
                "start": tokens.start[token],
            }
            first_occurrences = pd.DataFrame(occurrences).drop_duplicates(
                ["document", "cue"]
            )
            yield pa.RecordBatch.from_pandas(first_occurrences, preserve_index=False)

    texts = toxic_docs.select("text", xxhash64("text").alias("document"))
    return texts.mapInArrow(
        find_in_partition, "document long, cue long, start long"
    ).toArrow()


def _extract_passages(batch: pa.RecordBatch, cues: np.ndarray) -> pa.RecordBatch:
    tokens = Tokens(batch["text"])
    in_toxic_doc = np.asarray(batch["toxic"])[tokens.row]
    has_cue = np.isin(tokens.features, cues).any(axis=1)[tokens.word]
    is_passage_start = (
        np.arange(len(has_cue)) - tokens.offsets[tokens.row]
    ) % PASSAGE_TOKENS == 0
    chunk_starts = tokens.start[is_passage_start][np.cumsum(is_passage_start) - 1]
    is_passage_start |= (
        np.diff((tokens.start - chunk_starts) // PASSAGE_CHARS, prepend=0) > 0
    )
    passage_ids = np.cumsum(is_passage_start) - 1
    first_tokens = np.flatnonzero(is_passage_start)
    starts = tokens.start[first_tokens]
    ends = tokens.end[np.roll(is_passage_start, -1)]

    texts = batch["text"].to_pylist()
    snippets = [
        texts[row][start:end]
        for row, start, end in zip(tokens.row[first_tokens], starts, ends)
    ]
    toxic_tokens = np.flatnonzero(has_cue & in_toxic_doc)
    base_offsets = starts[passage_ids[toxic_tokens]]
    spans = struct_array(
        start=tokens.start[toxic_tokens] - base_offsets,
        end=tokens.end[toxic_tokens] - base_offsets,
    )
    passage_has_cue = np.bincount(passage_ids[has_cue], minlength=len(first_tokens)) > 0
    passages = {
        "text": pa.array(snippets, pa.string()),
        "spans": list_array(
            spans, np.bincount(passage_ids[toxic_tokens], minlength=len(first_tokens))
        ),
        "cued": passage_has_cue,
    }
    return pa.record_batch(passages).filter(
        passage_has_cue | ~in_toxic_doc[first_tokens]
    )
