"""Byte-pair encoding (BPE) merges using a segment tree, in O(n log n) for a piece of n bytes.

Leaf i stores `rank * width + i` for the pair starting at byte i, and each internal node stores
the minimum of its children, so the root identifies the leftmost lowest-ranked pair. Active tokens
form a circular doubly linked list with a trailing sentinel that never merges. Each merge updates
three leaves: the removed token, the merged token and the preceding active token.
"""

from array import array
from collections.abc import Callable, Iterable
from itertools import chain, repeat

import numpy as np

NO_TOKEN = (1 << 24) - 1


def tree_width(length: int) -> int:
    """Return the smallest power of two strictly greater than `length`."""
    return 1 << length.bit_length()


def merge_piece(
    tokens: Iterable[int], pair_rank: Callable[[int, int], int]
) -> list[int]:
    """Apply BPE merges to one piece; `pair_rank` must return `NO_TOKEN` for unmergeable pairs.

    The tree and linked list are typed arrays, using 28 bytes per input byte.
    """
    tokens = array("i", chain(tokens, [NO_TOKEN]))
    width = len(tokens)
    next_idx = array("i", chain(range(1, width), [0]))
    prev_idx = array("i", chain([width - 1], range(width - 1)))

    def compute_leaf_key(idx: int) -> int:
        return pair_rank(tokens[idx], tokens[next_idx[idx]]) * width + idx

    tree = array("q", chain(repeat(0, width), map(compute_leaf_key, range(width))))
    for node in range(width - 1, 0, -1):
        tree[node] = min(tree[2 * node], tree[2 * node + 1])

    while tree[1] < NO_TOKEN * width:
        rank, left = divmod(tree[1], width)
        right = next_idx[left]
        tokens[left], tokens[right] = rank, NO_TOKEN
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[right]] = left
        for idx in (right, left, prev_idx[left]):
            node, min_key = width + idx, compute_leaf_key(idx)
            while node and tree[node] != min_key:
                tree[node] = min_key
                min_key = min(min_key, tree[node ^ 1])
                node >>= 1
    return [token for token in tokens if token != NO_TOKEN]


def merge_pieces(
    tokens: np.ndarray, pair_ranks: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Apply BPE merges to a batch of short pieces; the vectorized version of `merge_piece`.

    `tokens` has one row per piece, padded with `NO_TOKEN` to a common `tree_width` of at most
    128. The result has the same shape, with `NO_TOKEN` in place of tokens removed by merges.
    """
    num_pieces, width = tokens.shape
    indices = np.arange(num_pieces * width).reshape(num_pieces, width)
    next_idx = np.roll(indices, -1, axis=1).ravel()
    prev_idx = np.roll(indices, 1, axis=1).ravel()
    tokens = tokens.flatten()

    def compute_leaf_keys(idx: np.ndarray) -> np.ndarray:
        ranks = pair_ranks(tokens[idx], tokens[next_idx[idx]])
        return (ranks * width + (idx & (width - 1))).astype(np.int32)

    # Each array concatenates one level of all trees; the top level holds one root per piece.
    levels = [compute_leaf_keys(indices.ravel())]
    while len(levels[-1]) > num_pieces:
        levels.append(np.minimum(levels[-1][0::2], levels[-1][1::2]))

    roots = levels[-1]
    while len(active_pieces := np.flatnonzero(roots < NO_TOKEN * width)):
        rank, position = np.divmod(roots[active_pieces], width)
        left = active_pieces * width + position
        right = next_idx[left]
        tokens[left], tokens[right] = rank, NO_TOKEN
        next_idx[left] = next_idx[right]
        prev_idx[next_idx[right]] = left
        for node in (right, left, prev_idx[left]):
            min_keys = compute_leaf_keys(node)
            for level in levels[:-1]:
                level[node] = min_keys
                min_keys = np.minimum(min_keys, level[node ^ 1])
                node = node >> 1
            roots[node] = min_keys
    return tokens.reshape(num_pieces, width)
