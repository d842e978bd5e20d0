"""Canonical, length-limited Huffman coding of rows of token ids.

Rows are byte-aligned, and codes are packed most significant bit first. A checkpoint is the bit offset
of a block of ``block_tokens`` ids within its row, so every block can be decoded independently and
decoding table lookups are vectorized across all blocks in a batch.
"""

from __future__ import annotations

import numpy as np

from stockframe.llm.ragged import lengths_to_offsets, row_indices

# A code must fit in a 32-bit read that starts with up to seven bits of earlier codes.
MAX_CODE_BITS = 25


def code_lengths(counts: np.ndarray, max_bits: int) -> np.ndarray:
    """Compute optimal code lengths of at most ``max_bits`` using package-merge. Unused ids get length 0."""
    used_ids = np.flatnonzero(counts)
    if not 0 < max_bits <= MAX_CODE_BITS or len(used_ids) > 1 << max_bits:
        raise ValueError(
            f"{len(used_ids)} ids cannot be coded in {max_bits} bits; at most {MAX_CODE_BITS} are allowed."
        )
    ids_by_frequency = used_ids[np.argsort(counts[used_ids], kind="stable")]
    leaves = counts[ids_by_frequency]
    levels, packages = [], leaves[:0]
    for _ in range(max_bits):
        weights = np.concatenate([leaves, packages])
        order = np.argsort(weights, kind="stable")
        levels.append(order < len(leaves))
        packages = weights[order][: len(weights) // 2 * 2].reshape(-1, 2).sum(axis=1)

    lengths = np.zeros(len(counts), np.int64)
    num_selected = max(1, 2 * len(leaves) - 2)
    for is_leaf in reversed(levels):
        num_selected_leaves = int(is_leaf[:num_selected].sum())
        lengths[ids_by_frequency[:num_selected_leaves]] += 1
        num_selected = 2 * (num_selected - num_selected_leaves)
    return lengths


class HuffmanCode:
    """The canonical Huffman code for the given lengths. Codes are assigned in order of length, then id."""

    def __init__(self, lengths: np.ndarray, block_tokens: int):
        self.lengths = np.asarray(lengths, np.int64)
        self.block_tokens = block_tokens
        self.bits = int(self.lengths.max(initial=1))
        used_ids = np.flatnonzero(self.lengths)
        sorted_ids = used_ids[np.argsort(self.lengths[used_ids], kind="stable")]
        # The decoding table is indexed by the next ``bits`` bits, so a short code spans multiple entries.
        entries_per_code = 1 << (self.bits - self.lengths[sorted_ids])
        self.table_ids = np.repeat(sorted_ids, entries_per_code).astype(np.uint32)
        self.table_lengths = np.repeat(
            self.lengths[sorted_ids], entries_per_code
        ).astype(np.uint8)
        self.top_aligned = np.zeros(len(self.lengths), np.uint64)
        self.top_aligned[sorted_ids] = lengths_to_offsets(entries_per_code)[:-1].astype(
            np.uint64
        ) << np.uint64(64 - self.bits)

    def encode(self, ids: np.ndarray, offsets: np.ndarray) -> tuple[tuple, tuple]:
        """Encode the rows and return their bytes and checkpoints, each as a ``(values, offsets)`` pair."""
        ids = ids.astype(np.intp)
        unpadded_offsets = lengths_to_offsets(self.lengths[ids])
        row_bit_offsets = unpadded_offsets[offsets]
        byte_offsets = lengths_to_offsets((np.diff(row_bit_offsets) + 7) >> 3)
        bit_offsets = unpadded_offsets[:-1] + np.repeat(
            (8 * byte_offsets - row_bit_offsets)[:-1], np.diff(offsets)
        )

        # Pack codes that start in the same 32-bit word into 64 bits; the lower half carries over to the next word.
        word_idx = bit_offsets >> 5
        word_starts = np.flatnonzero(np.diff(word_idx, prepend=-1) != 0)
        packed = np.bitwise_or.reduceat(
            self.top_aligned[ids] >> (bit_offsets & 31).view(np.uint64), word_starts
        )
        words = np.zeros(byte_offsets[-1] // 4 + 2, np.uint32)
        words[word_idx[word_starts]] = packed >> np.uint64(32)
        words[word_idx[word_starts] + 1] |= packed.astype(np.uint32)

        block_offsets, rows, token_offsets = self._blocks(np.diff(offsets))
        checkpoints = (
            unpadded_offsets[offsets[rows] + token_offsets] - row_bit_offsets[rows]
        )
        return (words.astype(">u4").view(np.uint8), byte_offsets), (
            checkpoints,
            block_offsets,
        )

    def decode(
        self,
        data: np.ndarray,
        byte_offsets: np.ndarray,
        checkpoints: np.ndarray,
        row_lengths: np.ndarray,
    ) -> np.ndarray:
        """Decode all rows into a flat array of ids. ``row_lengths`` is the number of ids in each row."""
        _, rows, token_offsets = self._blocks(row_lengths)
        counts = np.minimum(row_lengths[rows] - token_offsets, self.block_tokens)
        return self.decode_blocks(data, 8 * byte_offsets[rows] + checkpoints, counts)

    def decode_blocks(
        self, data: np.ndarray, start_bits: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Decode ``counts[i]`` ids from bit offset ``start_bits[i]`` for each block, and concatenate the results."""
        padded = np.append(data, np.zeros(4, np.uint8))
        sliding_words = np.ndarray(len(data) + 1, ">u4", padded, strides=1).astype(
            np.uint32
        )
        bit_offsets = start_bits.astype(np.int64)
        ids = np.empty((counts.max(initial=0), len(bit_offsets)), np.uint32)
        for step_ids in ids:
            window = sliding_words.take(bit_offsets >> 3, mode="clip")
            table_idx = (window >> (32 - self.bits - (bit_offsets & 7))) & (
                (1 << self.bits) - 1
            )
            self.table_ids.take(table_idx, out=step_ids, mode="clip")
            bit_offsets += self.table_lengths.take(table_idx, mode="clip")
        return ids.T[np.arange(len(ids)) < counts[:, None]]

    def _blocks(
        self, row_lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the per-row block offsets, and each block's row index and token offset within that row."""
        block_offsets = lengths_to_offsets(-(-row_lengths // self.block_tokens))
        rows = row_indices(block_offsets)
        return (
            block_offsets,
            rows,
            (np.arange(len(rows)) - block_offsets[rows]) * self.block_tokens,
        )
