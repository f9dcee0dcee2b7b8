"""Wavelet trees, stored level by level as wavelet matrices (Claude et al., 2015)."""

import numpy as np

from skyledger.llm.text import sizes_to_offsets


class HuffmanWaveletTree:
    """A Huffman-shaped wavelet tree, within one bit per symbol of the entropy, plus rank counters and the code table.

    Each symbol occupies one level per bit of its Huffman code, so rank queries are fastest for
    the most frequent symbols.
    """

    def __init__(self, symbols: np.ndarray):
        self._lengths = huffman_lengths(np.bincount(symbols))
        self._codes = _matrix_codes(self._lengths)
        self._levels = []
        for depth in range(self._lengths.max()):
            symbols = symbols[self._lengths[symbols] > depth]
            bits = (self._codes[symbols] >> depth) & 1 == 1
            self._levels.append(_RankBitVector(bits))
            symbols = np.concatenate([symbols[~bits], symbols[bits]])

    @property
    def coded_bits(self) -> int:
        return sum(level.size for level in self._levels)

    def descend(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Return each symbol's rank (occurrences before each of its positions) plus a constant per-symbol offset."""
        length_order = np.argsort(self._lengths[symbols], kind="stable")
        symbols = symbols[length_order]
        cursors = positions.take(length_order, axis=-1)
        codes = self._codes[symbols]
        for depth, first_active in enumerate(
            np.cumsum(np.bincount(self._lengths[symbols]))[:-1]
        ):
            left, right = self._levels[depth].children(cursors[..., first_active:])
            cursors[..., first_active:] = np.where(
                (codes[first_active:] >> depth) & 1 == 1, right, left
            )
        leaf_positions = np.empty_like(cursors)
        leaf_positions[..., length_order] = cursors
        return leaf_positions


class BalancedWaveletTree:
    """A wavelet tree over small integers with ordered leaves, as required for range minimum queries."""

    def __init__(self, values: np.ndarray):
        self._levels = []
        for shift in reversed(range(int(values.max(initial=0)).bit_length())):
            bits = (values >> shift) & 1 == 1
            self._levels.append(_RankBitVector(bits))
            values = np.concatenate([values[~bits], values[bits]])

    def minimum(self, intervals: np.ndarray) -> np.ndarray:
        """Return the minimum of each non-empty interval, given starts in the first row and ends in the second."""
        minima = np.zeros(intervals.shape[1], np.int64)
        for level in self._levels:
            left, right = level.children(intervals)
            is_left_empty = left[0] == left[1]
            intervals = np.where(is_left_empty, right, left)
            minima = 2 * minima + is_left_empty
        return minima


def huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Return the Huffman code length of each symbol, in bits.

    Subtrees that weigh no more than the two lightest combined are merged before any newly created
    subtree, so they can all be paired in one vectorised step.
    """
    weights = counts
    subtree_ids = np.arange(len(counts))
    lengths = np.zeros(len(counts), np.uint8)
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        subtree_ids = np.argsort(order)[subtree_ids]
        num_pairs = np.searchsorted(weights, weights[0] + weights[1], "right") // 2
        is_merged = subtree_ids < 2 * num_pairs
        lengths += is_merged
        subtree_ids = np.where(is_merged, subtree_ids // 2, subtree_ids - num_pairs)
        weights = np.concatenate(
            [
                weights[: 2 * num_pairs].reshape(-1, 2).sum(axis=1),
                weights[2 * num_pairs :],
            ]
        )
    return lengths


def _matrix_codes(lengths: np.ndarray) -> np.ndarray:
    """Assign prefix codes, least significant bit first, placing leaves last on each level to avoid gaps."""
    codes = np.zeros(len(lengths), np.int64)
    internal_nodes = np.zeros(1, np.int64)
    for depth in range(lengths.max()):
        nodes = np.concatenate([internal_nodes, internal_nodes | 1 << depth])
        leaf_symbols = np.flatnonzero(lengths == depth + 1)
        internal_nodes, codes[leaf_symbols] = np.split(
            nodes, [len(nodes) - len(leaf_symbols)]
        )
    return codes


class _RankBitVector:
    """A packed bit vector with a rank counter for every 64 bits."""

    def __init__(self, bits: np.ndarray):
        self.size = len(bits)
        self._words = np.packbits(
            np.pad(bits, (0, 64 - len(bits) % 64)), bitorder="little"
        ).view("<u8")
        self._ones_before = sizes_to_offsets(np.bitwise_count(self._words)).astype(
            np.int32
        )
        self._zeros = len(bits) - int(self._ones_before[-1])

    def children(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map positions to the left (0-bit) and right (1-bit) children on the next level, where zeros precede ones."""
        word_idx = positions >> 6
        low_bits_mask = (np.uint64(1) << (positions & 63).view(np.uint64)) - np.uint64(
            1
        )
        ones = self._ones_before.take(word_idx) + np.bitwise_count(
            self._words.take(word_idx) & low_bits_mask
        )
        return positions - ones, self._zeros + ones
