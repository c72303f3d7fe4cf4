"""A binary linear-chain conditional random field (CRF), vectorized over a batch of tokens.

A label sequence's score is the sum of its positive tokens' feature weights, plus `coupling` for
each adjacent positive pair. With two labels, this one weight can represent any transition matrix.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc

from strikemart.llm.arrays import RangeHasher, flat_bytes, lengths_to_offsets, owners

PREFIX_LENGTHS = (3, 4, 5, 6, 7)
SUFFIX_LENGTHS = (5,)
_MAX_SCORE = 30.0


class Tokens:
    """Lowercased alphanumeric tokens for a batch of texts.

    Token i spans code points `start[i]` to `end[i]` (exclusive) of text `row[i]`. Its hashed
    whole-word, prefix and suffix features are in `features[word[i]]`.
    """

    def __init__(self, texts: pa.Array):
        padded = pc.binary_join_element_wise(
            pc.utf8_lower(texts).cast(pa.string()), "", " "
        )
        code_points = np.frombuffer(
            str(flat_bytes(padded)[0], "utf-8").encode("utf-32-le"), "<u4"
        )
        alphabet = np.arange(code_points.max(initial=0) + 1, dtype="<u4").view("<U1")
        boundaries = np.flatnonzero(
            np.diff(np.char.isalnum(alphabet)[code_points], prepend=False)
        )
        start, end = boundaries[0::2], boundaries[1::2]

        text_starts = lengths_to_offsets(pc.utf8_length(padded).to_numpy())
        self.offsets = np.searchsorted(start, text_starts)
        self.row = owners(np.diff(self.offsets))
        self.start, self.end = (
            start - text_starts[self.row],
            end - text_starts[self.row],
        )

        hasher = RangeHasher(code_points)
        self.word, word_hashes = pd.factorize(hasher(start, end))
        token_by_word = np.empty(len(word_hashes), np.int64)
        token_by_word[self.word] = np.arange(len(start))
        start, end = start[token_by_word], end[token_by_word]
        hashes = [
            word_hashes,
            *(
                hasher(start, start + size * (end - start >= size))
                for size in PREFIX_LENGTHS
            ),
            *(
                hasher(end - size * (end - start >= size), end)
                for size in SUFFIX_LENGTHS
            ),
        ]
        template_ids = np.arange(len(hashes), dtype=np.uint64)
        self.features = (
            np.column_stack(hashes) * np.uint64(hasher.BASE) + template_ids
        ).view(np.int64)


@dataclass(frozen=True)
class ChainCrf:
    """A CRF with `weights` for its hashed `features`; unknown features have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float

    def marginals(self, tokens: Tokens) -> np.ndarray:
        """Return each token's probability of a positive label, given its full text."""
        indices = _slots(self.features, tokens)
        scores = self.bias + np.append(self.weights, 0.0)[indices].sum(axis=1)
        return forward_backward(scores[tokens.word], tokens.row, self.coupling)[0]

    @classmethod
    def fit(
        cls, tokens: Tokens, labels: np.ndarray, penalty: float = 0.05
    ) -> "ChainCrf":
        """Fit the model by maximum likelihood with L2 regularization.

        The log-likelihood gradient is the observed counts minus the expected counts from
        forward-backward. Features that occur only once, on a negative token, are dropped.
        """
        if not labels.any():
            return cls(np.zeros(0, np.int64), np.zeros(0), -_MAX_SCORE, 0.0)
        n_templates = tokens.features.shape[1]
        codes, features = pd.factorize(tokens.features.ravel())
        support = np.bincount(
            codes, np.repeat(np.bincount(tokens.word, 1 + labels), n_templates)
        )
        features = features[support > 1]
        indices = _slots(features, tokens)
        observed_pairs = np.sum(labels[1:] & labels[:-1] & (np.diff(tokens.row) == 0))

        def compute_gradient(params: np.ndarray) -> np.ndarray:
            bias = params[0]
            coupling = params[1]
            weights = np.append(params[2:], 0.0)
            scores = bias + weights[indices].sum(axis=1)
            expected, expected_pairs = forward_backward(
                scores[tokens.word], tokens.row, coupling
            )
            word_grad = np.bincount(tokens.word, expected - labels)
            weight_grad = np.bincount(
                indices.ravel() + 1, np.repeat(word_grad, n_templates), len(weights)
            )
            grad = np.concatenate(
                [[word_grad.sum(), expected_pairs - observed_pairs], weight_grad[1:]]
            )
            return grad + penalty * params

        initial = np.zeros(2 + len(features))
        initial[0] = np.log(labels.mean())
        fitted = minimize(compute_gradient, initial)
        return cls(features, fitted[2:], fitted[0], fitted[1])


def forward_backward(
    scores: np.ndarray, row_ids: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    """Compute exact token marginals and the expected number of adjacent positive pairs.

    All texts are concatenated into one chain, with zero coupling across text boundaries.
    """
    if not len(scores):
        return np.zeros(0), 0.0
    odds = np.exp(np.clip(scores, -_MAX_SCORE, _MAX_SCORE))
    same_text = np.diff(row_ids) == 0
    transition = np.where(same_text, np.exp(coupling), 1.0)
    ones = np.ones_like(transition)
    forward = odds * _compute_messages(transition * odds[:-1], ones, odds[:-1])
    backward = _compute_messages((transition * odds[1:])[::-1], ones, odds[:0:-1])[::-1]
    left, right = forward[:-1], (odds * backward)[1:]
    joint = transition * left * right
    posterior = forward * backward
    return posterior / (1 + posterior), np.sum(
        joint / (1 + left + right + joint), where=same_text
    )


def minimize(
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    initial: np.ndarray,
    iterations: int = 60,
) -> np.ndarray:
    """Minimize with Rprop: each parameter's step size grows until its gradient changes sign."""
    params = initial.astype(float)
    step = np.full(len(initial), 0.1)
    previous = np.zeros(len(initial))
    for _ in range(iterations):
        direction = np.sign(gradient_fn(params))
        flipped = direction * previous < 0
        step = np.minimum(
            step * np.select([flipped, direction == previous], [0.5, 1.2], 1.0), 1.0
        )
        previous = np.where(flipped, 0.0, direction)
        params -= previous * step
    return params


def _slots(features: np.ndarray, tokens: Tokens) -> np.ndarray:
    """Return the indices of each word's features in `features`, or -1 where missing."""
    return (
        pd.Index(features)
        .get_indexer(tokens.features.ravel())
        .reshape(tokens.features.shape)
    )


def _compute_messages(a: np.ndarray, b: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Evaluate the recurrence m[0] = 1, m[i + 1] = (a[i] m[i] + b[i]) / (c[i] m[i] + 1).

    Two consecutive steps compose into one of the same form, so the chain is halved recursively.
    """
    messages = np.ones(len(a) + 1)
    if len(a) > 1:
        (a1, a2), (b1, b2), (c1, c2) = ((x[:-1:2], x[1::2]) for x in (a, b, c))
        scale = 1 / (c2 * b1 + 1)
        composed = (a2 * a1 + b2 * c1, a2 * b1 + b2, c2 * a1 + c1)
        messages[::2] = _compute_messages(*[coef * scale for coef in composed])
    even = messages[:-1:2]
    messages[1::2] = (a[::2] * even + b[::2]) / (c[::2] * even + 1)
    return messages
