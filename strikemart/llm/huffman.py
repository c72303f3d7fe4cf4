"""Canonical, length-limited Huffman coding of token ids, vectorized over batches of sequences."""

import numpy as np

from strikemart.llm.arrays import lengths_to_offsets, owners, concat_ranges

# A code plus its bit offset within a byte must fit in the decoder's 32-bit window.
MAX_CODE_BITS = 24


def limited_code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most `max_bits` for positive counts using package-merge.

    When two symbols have the same count, the earlier one never gets the shorter code.
    """
    if not 1 <= max_bits <= MAX_CODE_BITS or len(counts) > 1 << max_bits:
        raise ValueError(
            f"{len(counts)} symbols cannot have codes of at most {max_bits} bits"
        )
    if len(counts) < 2:
        return np.ones(len(counts), np.int64)
    order = np.argsort(counts, kind="stable")
    leaves = np.asarray(counts, np.int64)[order]

    # At each level, package the previous level's items in pairs and merge them with the symbols.
    items, leaf_masks = leaves[:0], []
    for _ in range(max_bits):
        merged = np.concatenate([leaves, items[:-1:2] + items[1::2]])
        weight_order = np.argsort(merged, kind="stable")
        items = merged[weight_order]
        leaf_masks.append(weight_order < len(leaves))

    # A symbol's code grows by one bit per level where it is among the selected lowest-weight items.
    lengths = np.zeros(len(leaves), np.int64)
    num_items = 2 * len(leaves) - 2
    for is_leaf in reversed(leaf_masks):
        num_leaves = int(is_leaf[:num_items].sum())
        lengths[order[:num_leaves]] += 1
        num_items = 2 * (num_items - num_leaves)
    return lengths


class HuffmanCode:
    """Canonical Huffman code for a set of token ids, with codes ordered by length, then by id.

    Each sequence is encoded most significant bit first and zero-padded to a byte boundary.
    Checkpoints store the bit offset of every `block_ids`-th id, so blocks decode independently.
    """

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, block_ids: int):
        order = np.lexsort((ids, lengths))
        ids = ids[order].astype(np.int64)
        lengths = lengths[order].astype(np.int64)
        self._block_ids = block_ids
        self._longest = int(lengths.max(initial=1))
        slot_counts = 1 << (self._longest - lengths)

        # Encoding tables, indexed by id: code length, and the code left-aligned in a 64-bit word.
        self._lengths = np.zeros(ids.max(initial=0) + 1, np.uint8)
        self._codes = np.zeros(len(self._lengths), np.uint64)
        self._lengths[ids] = lengths
        self._codes[ids] = lengths_to_offsets(slot_counts)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self._longest)

        # Decoding tables, indexed by the next `_longest` bits: the first id and its code length.
        self._table_ids = np.resize(
            np.repeat(ids.astype("<u4"), slot_counts), 1 << self._longest
        )
        self._table_lengths = self._lengths[self._table_ids]

    def block_counts(self, counts: np.ndarray) -> np.ndarray:
        return -(-counts // self._block_ids)

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
        """Encode concatenated sequences of `counts` ids into (bytes, byte offsets, checkpoints)."""
        ids = ids.astype(np.intp)
        seq_offsets = lengths_to_offsets(counts)
        unpadded_offsets = lengths_to_offsets(self._lengths[ids])
        byte_offsets = lengths_to_offsets(
            -(-np.diff(unpadded_offsets[seq_offsets]) // 8)
        )
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            8 * byte_offsets[:-1] - unpadded_offsets[seq_offsets[:-1]], counts
        )

        # Group codes by the 32-bit word they start in; a code may overflow into the next word.
        word_idx = bit_offsets >> 5
        shifted_codes = self._codes[ids] >> (bit_offsets & 31).view(np.uint64)
        word_pairs = np.zeros(byte_offsets[-1] // 4 + 2, np.uint64)
        np.add.at(word_pairs, word_idx, shifted_codes)
        words = (word_pairs >> np.uint64(32)).astype(np.uint32)
        words[1:] |= word_pairs[:-1].astype(np.uint32)

        seq_idx, block_starts = self._blocks(counts)
        checkpoints = (
            bit_offsets[seq_offsets[seq_idx] + block_starts] - 8 * byte_offsets[seq_idx]
        )
        return (
            words.astype(">u4").view(np.uint8)[: byte_offsets[-1]],
            byte_offsets,
            checkpoints,
        )

    def decode(
        self,
        data: np.ndarray,
        offsets: np.ndarray,
        checkpoints: np.ndarray,
        counts: np.ndarray,
    ) -> np.ndarray:
        """Decode the output of `encode`, all blocks in lockstep, with one table lookup per id."""
        seq_idx, block_starts = self._blocks(counts)
        block_sizes = np.minimum(counts[seq_idx] - block_starts, self._block_ids)
        padded = np.concatenate([data, np.zeros(4, np.uint8)])
        windows = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(np.uint32)

        bit_offsets = 8 * offsets[seq_idx] + checkpoints
        decoded = np.empty((block_sizes.max(initial=0), len(bit_offsets)), "<u4")
        for step_ids in decoded:
            window = windows.take(bit_offsets >> 3, mode="clip")
            slot = (window >> (32 - self._longest - (bit_offsets & 7))) & (
                (1 << self._longest) - 1
            )
            step_ids[:] = self._table_ids[slot]
            bit_offsets += self._table_lengths[slot]
        return decoded.T[np.arange(len(decoded)) < block_sizes[:, None]]

    def _blocks(self, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each block's sequence index and its start position within that sequence."""
        blocks_per_seq = self.block_counts(counts)
        return (
            owners(blocks_per_seq),
            concat_ranges(np.zeros_like(blocks_per_seq), blocks_per_seq)
            * self._block_ids,
        )
