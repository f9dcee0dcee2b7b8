"""Compressed FM-index (Ferragina and Manzini, 2000) over one shard's passages, with vectorized batch search."""

import numpy as np

from skyledger.llm.text import sizes_to_offsets
from skyledger.llm.wavelets import BalancedWaveletTree, HuffmanWaveletTree


class FMIndex:
    """Searchable index of passages and their owner ids that stores neither the text nor the suffix array.

    Symbols start at 1, and passage ``p`` is ``symbols[bounds[p]:bounds[p + 1]]``. The index stores a Huffman-shaped
    wavelet tree of the Burrows-Wheeler transform and a balanced wavelet tree of each sorted suffix's owner.
    """

    def __init__(self, symbols: np.ndarray, bounds: np.ndarray, owners: np.ndarray):
        text = np.insert(symbols, bounds[1:], 0).astype(np.int32)
        suffix_array = _build_suffix_array(text)
        self._size = len(text)
        self._transform = HuffmanWaveletTree(text[suffix_array - 1])
        alphabet = np.arange(text.max() + 1)
        self._leaf_to_row = sizes_to_offsets(np.bincount(text))[
            :-1
        ] - self._transform.descend(alphabet, 0 * alphabet)
        self._owners, owner_ranks = np.unique(owners, return_inverse=True)
        owner_by_position = np.repeat(owner_ranks.astype(np.int32), np.diff(bounds) + 1)
        self._suffix_owners = BalancedWaveletTree(owner_by_position[suffix_array])

    def matching_statistics(
        self, symbols: np.ndarray, bounds: np.ndarray, query_owners: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match ending at each query position.

        Queries must be non-empty and use the same layout and alphabet as the passages. A match counts
        only in a passage whose owner id is smaller than the query's. The start of the longest match
        is non-decreasing in its end position, so if two ends share a start, so do all ends between
        them. End positions are therefore searched by bisection, and a query that matches in full
        takes one search.
        """
        sizes = np.diff(bounds)
        min_starts = np.repeat(bounds[:-1], sizes)
        owner_limits = np.repeat(np.searchsorted(self._owners, query_owners), sizes)
        starts = np.zeros(len(symbols), np.int64)
        low, high = bounds[:-1], bounds[1:] - 1
        ends = np.concatenate([low, high])
        while len(ends):
            starts[ends] = self._search_backward(
                symbols, ends, min_starts[ends], owner_limits[ends]
            )
            unresolved = (high - low > 1) & (starts[low] < starts[high])
            low, high = low[unresolved], high[unresolved]
            ends = (low + high) // 2
            low = np.concatenate([low, ends])
            high = np.concatenate([ends, high])
        return np.arange(1, len(symbols) + 1) - np.maximum.accumulate(starts)

    def _search_backward(
        self,
        symbols: np.ndarray,
        ends: np.ndarray,
        min_starts: np.ndarray,
        owner_limits: np.ndarray,
    ) -> np.ndarray:
        """Extend each match leftward while it occurs under an owner below its limit; return the start positions."""
        starts, active = ends + 1, np.arange(len(ends))
        intervals = np.repeat([[0], [self._size]], len(ends), axis=1)
        while len(active):
            symbol = symbols[starts[active] - 1]
            narrowed = (
                self._transform.descend(symbol, intervals) + self._leaf_to_row[symbol]
            )
            matches = (narrowed[0] < narrowed[1]) & (
                starts[active] > min_starts[active]
            )
            # Recheck only the intervals that shrank; the others still have the same owners.
            changed = np.flatnonzero(
                matches & (narrowed[1] - narrowed[0] < intervals[1] - intervals[0])
            )
            matches[changed] = (
                self._suffix_owners.minimum(narrowed[:, changed])
                < owner_limits[active[changed]]
            )
            active = active[matches]
            intervals = narrowed.compress(matches, axis=1)
            starts[active] -= 1
        return starts


def _build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling. Each 0 terminator has a unique rank, so the longest passage bounds the passes."""
    is_terminator = text == 0
    keys = np.where(is_terminator, np.cumsum(is_terminator), text + is_terminator.sum())
    prefix_length = 1
    while True:
        keys = keys * (keys.max() + 1) + np.roll(keys, -prefix_length)
        order = np.argsort(keys)
        keys[order] = np.cumsum(np.diff(keys[order], prepend=-1) != 0)
        if keys[order[-1]] == len(text):
            return order
        prefix_length *= 2
