"""An aligned Merkle subtree stored as an array in van Emde Boas layout.

The tree is split at half its height. The upper half is stored first, followed by each lower
subtree, and each part is laid out recursively. A leaf-to-root path therefore touches only a few
short contiguous ranges of the array, regardless of cache line or page size.
"""

from hashlib import sha256

import numpy as np

DIGEST_BYTES = 32
_DIGEST_HEX_LENGTH = 2 * DIGEST_BYTES


def node_count(arity: int, num_levels: int) -> int:
    return (arity**num_levels - 1) // (arity - 1)


def node_offset(
    arity: int, num_levels: int, depth: int, index: np.ndarray
) -> np.ndarray:
    """Map node indices at `depth` to array offsets in a tree with `num_levels` levels."""
    if num_levels == 1:
        return np.zeros_like(index)
    upper_levels = num_levels // 2
    if depth < upper_levels:
        return node_offset(arity, upper_levels, depth, index)
    subtree, local_index = np.divmod(index, arity ** (depth - upper_levels))
    start = node_count(arity, upper_levels) + subtree * node_count(
        arity, num_levels - upper_levels
    )
    return start + node_offset(
        arity, num_levels - upper_levels, depth - upper_levels, local_index
    )


class Block:
    """A subtree with `count` leaves and `height` levels above them. Unused slots are zero-filled."""

    def __init__(self, arity: int, height: int, count: int, nodes: bytes | bytearray):
        self.arity = arity
        self.height = height
        self.count = count
        self.nodes = np.frombuffer(nodes, np.uint8).reshape(-1, DIGEST_BYTES)

    @classmethod
    def build(cls, arity: int, height: int, leaves: bytes) -> "Block":
        """Build a block by hashing the concatenated hex digests of each group of `arity` siblings.

        The last group of a level is hashed even if it is incomplete.
        """
        buffer = bytearray(node_count(arity, height + 1) * DIGEST_BYTES)
        block = cls(arity, height, len(leaves) // DIGEST_BYTES, buffer)
        block._store(0, leaves)
        for level in range(height):
            sibling_groups = block._runs(level, np.arange(block._width(level + 1)))
            block._store(
                level + 1,
                b"".join(sha256(group.encode()).digest() for group in sibling_groups),
            )
        return block

    @property
    def root(self) -> str:
        return self.nodes[0].tobytes().hex()

    def siblings(self, leaf_indices: np.ndarray) -> list[list[tuple[str, str]]]:
        """Return the left and right sibling digests at each level of each leaf's path to the root."""
        paths = [[] for _ in leaf_indices]
        for level in range(self.height):
            parents, positions = np.divmod(
                leaf_indices // self.arity**level, self.arity
            )
            unique_parents, group_indices = np.unique(parents, return_inverse=True)
            sibling_groups = self._runs(level, unique_parents)
            for path, idx, offset in zip(
                paths, group_indices.tolist(), (positions * _DIGEST_HEX_LENGTH).tolist()
            ):
                path.append(
                    (
                        sibling_groups[idx][:offset],
                        sibling_groups[idx][offset + _DIGEST_HEX_LENGTH :],
                    )
                )
        return paths

    def _width(self, level: int) -> int:
        return -(-self.count // self.arity**level)

    def _address(self, level: int, index: np.ndarray) -> np.ndarray:
        return node_offset(self.arity, self.height + 1, self.height - level, index)

    def _store(self, level: int, digests: bytes) -> None:
        offsets = self._address(level, np.arange(self._width(level)))
        self.nodes[offsets] = np.frombuffer(digests, np.uint8).reshape(-1, DIGEST_BYTES)

    def _runs(self, level: int, parents: np.ndarray) -> list[str]:
        """Return each parent's concatenated child digests as hex; `parents` must be ascending."""
        children = (parents[:, None] * self.arity + np.arange(self.arity)).ravel()
        valid_children = children[children < self._width(level)]
        hex_digests = self.nodes[self._address(level, valid_children)].tobytes().hex()
        group_length = self.arity * _DIGEST_HEX_LENGTH
        return [
            hex_digests[start : start + group_length]
            for start in range(0, len(hex_digests), group_length)
        ]
