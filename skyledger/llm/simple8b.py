"""Simple-8b integer compression (Anh and Moffat, 2010): each word has a 4-bit selector above a 60-bit payload.

Values are grouped into blocks, and each block starts on a word boundary. Any range of blocks can therefore
be decoded independently, and encoding is vectorised across all blocks.
"""

from typing import NamedTuple

import numpy as np

from skyledger.llm.text import sizes_to_offsets

# Values per word for each selector. The 60 payload bits are split evenly; the first two selectors encode runs of zeros.
COUNTS = np.array([240, 120, 60, 30, 20, 15, 12, 10, 8, 7, 6, 5, 4, 3, 2, 1])
WIDTHS = 60 // COUNTS

#: Ids at or above this value are escaped, so a rare large id never prevents packing four ids into a word.
ESCAPE_THRESHOLD = 2**15 - 1


class Stream(NamedTuple):
    """Packed words and the block offsets into them."""

    words: np.ndarray
    offsets: np.ndarray


def encode_ids(ids: np.ndarray, block_offsets: np.ndarray) -> tuple[Stream, Stream]:
    """Pack unsigned 32-bit ids, split at ``block_offsets``, into a main stream and an escape stream.

    The main stream stores ``id + 1``, or 0 for an escaped id. Escaped ids are stored in order in the
    corresponding block of the escape stream, as ``id - ESCAPE_THRESHOLD``.
    """
    escaped = np.flatnonzero(ids >= ESCAPE_THRESHOLD)
    codes = ids + np.uint32(1)
    codes[escaped] = 0
    return pack(codes, block_offsets), pack(
        ids[escaped] - np.uint32(ESCAPE_THRESHOLD),
        np.searchsorted(escaped, block_offsets),
    )


def decode_ids(words: np.ndarray, escape_words: np.ndarray) -> np.ndarray:
    """Decode the ids of a range of complete blocks from its words in the main and escape streams."""
    codes = unpack(words)
    ids = codes - np.uint32(1)
    ids[codes == 0] = unpack(escape_words) + np.uint32(ESCAPE_THRESHOLD)
    return ids


def pack(values: np.ndarray, block_offsets: np.ndarray) -> Stream:
    """Greedily pack unsigned 32-bit integers, using for each word the densest selector it can fill."""
    selectors = _densest_selectors(values)
    selector_by_count = np.searchsorted(-COUNTS, -np.arange(COUNTS[0] + 1)).astype(
        np.uint8
    )
    is_word_start = np.zeros(len(values), bool)
    cursors = block_offsets[:-1]
    ends = block_offsets[1:]
    while (is_active := cursors < ends).any():
        cursors = cursors[is_active]
        ends = ends[is_active]
        selectors[cursors] = chosen = np.maximum(
            selectors[cursors], selector_by_count.take(ends - cursors, mode="clip")
        )
        is_word_start[cursors] = True
        cursors = cursors + COUNTS[chosen]

    starts = np.flatnonzero(is_word_start)
    selectors = selectors[starts]
    words = np.empty(len(starts), np.uint64)
    for selector, word_indices, shifts in _group_by_selector(selectors):
        packed = np.full(len(word_indices), selector << 60, np.uint64)
        value_offsets = starts[word_indices]
        for slot, shift in enumerate(shifts):
            packed |= values.take(value_offsets + slot).astype(np.uint64) << shift
        words[word_indices] = packed
    return Stream(words, np.searchsorted(starts, block_offsets))


def unpack(words: np.ndarray) -> np.ndarray:
    selectors = (words >> 60).astype(np.uint8)
    starts = sizes_to_offsets(COUNTS[selectors])
    values = np.zeros(starts[-1], np.uint32)
    for selector, word_indices, shifts in _group_by_selector(selectors):
        packed = words[word_indices]
        value_offsets = starts[word_indices]
        mask = (1 << int(WIDTHS[selector])) - 1
        for slot, shift in enumerate(shifts):
            values[value_offsets + slot] = (packed >> shift) & mask
    return values


def _group_by_selector(
    selectors: np.ndarray,
) -> list[tuple[int, np.ndarray, list[int]]]:
    """Return each selector in use with the indices of its words and the bit offsets of their packed values."""
    groups = []
    for selector in np.flatnonzero(np.bincount(selectors)).tolist():
        shifts = (
            (WIDTHS[selector] * np.arange(COUNTS[selector])).tolist()
            if WIDTHS[selector]
            else []
        )
        groups.append((selector, np.flatnonzero(selectors == selector), shifts))
    return groups


def _densest_selectors(values: np.ndarray) -> np.ndarray:
    """Return, for a word starting at each position, the densest selector whose bit width fits all its values."""
    max_widths = np.frexp(values)[1].astype(np.uint8)
    window_size = 1
    selectors = np.full(len(values), len(COUNTS) - 1, np.uint8)
    for count, width in zip(COUNTS[-2::-1].tolist(), WIDTHS[-2::-1].tolist()):
        # Each count is at most twice the previous one, so two overlapping windows cover it.
        max_widths = np.maximum(
            max_widths[: window_size - count], max_widths[count - window_size :]
        )
        window_size = count
        selectors[: len(max_widths)] -= max_widths <= width
    return selectors
