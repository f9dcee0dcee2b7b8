"""Find string pairs at edit distance 1 using dynamic programming over a sorted list.

Each query scans the list and computes a banded Levenshtein matrix against each string: one row per character,
limited to the three diagonals reachable with one edit. Rows for the prefix shared with the previous string
are reused. Once every cell in a row exceeds 1, all strings with that prefix are pruned.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skyledger.llm.text import sizes_to_offsets, concat_ranges, utf8_bytes

_FIRST_ROW = [[2], [0], [1]]
_NO_CHARACTER = -1


class NearPairs(NamedTuple):
    """Row index pairs at edit distance 1. ``appends`` is true if ``match`` is ``query`` plus a trailing character."""

    query: np.ndarray
    match: np.ndarray
    appends: np.ndarray
    rows_filled: int


class SortedList:
    """Non-empty strings in consecutive blocks, each sorted by code point; ``is_block_start`` marks their first rows."""

    def __init__(self, strings: pa.Array, is_block_start: np.ndarray):
        self._characters = np.frombuffer(
            utf8_bytes(strings)[0].tobytes().decode().encode("utf-32-le"), "<i4"
        )
        self._lengths = pc.utf8_length(strings).to_numpy()
        self._starts = sizes_to_offsets(self._lengths)
        self._block = np.cumsum(is_block_start) - 1
        self._bounds = np.append(np.flatnonzero(is_block_start), len(strings))
        self._shared, self._past = self._prefix_ranges(is_block_start)

    def _prefix_ranges(
        self, is_block_start: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the longest common prefix (LCP) array and, per character, the next row without that prefix."""
        lcp = np.zeros(len(self._lengths) + 1, np.int64)
        skip_pointers = np.empty(len(self._characters), np.int64)
        rows = np.arange(len(self._lengths))
        for depth in range(self._lengths.max(initial=0)):
            rows = rows[self._lengths[rows] > depth]
            candidates = rows[
                (lcp[rows] == depth)
                & ~is_block_start[rows]
                & (self._lengths[rows - 1] > depth)
            ]
            chars, prev_chars = (
                self._characters[self._starts[candidates - lag] + depth]
                for lag in (0, 1)
            )
            lcp[candidates[chars == prev_chars]] += 1
            run_ends = rows[lcp[rows + 1] <= depth]
            skip_pointers[self._starts[rows] + depth] = (
                run_ends[np.searchsorted(run_ends, rows)] + 1
            )
        return lcp, skip_pointers

    def near(self, queries: np.ndarray) -> NearPairs:
        """Find matches within the block of each row in ``queries``, in a vectorised scan with one cursor per query."""
        sizes = self._lengths[queries]
        # Each query has one slot per matrix row. Its characters use the same slots, offset by one.
        offsets = sizes_to_offsets(sizes + 4)
        query_chars = np.full(offsets[-1], _NO_CHARACTER, np.int32)
        matrix = np.empty((3, offsets[-1]), np.int8)
        query_chars[concat_ranges(offsets[:-1] + 1, sizes)] = self._characters[
            concat_ranges(self._starts[queries], sizes)
        ]
        matrix[:, offsets[:-1]] = _FIRST_ROW

        cursor, stop = (self._bounds[self._block[queries] + side] for side in (0, 1))
        base_slot, depth, results, rows_filled = (
            offsets[:-1],
            np.zeros_like(cursor),
            [np.empty((3, 0), np.int64)],
            0,
        )
        while len(queries):
            slot = base_slot + depth
            char_pos = self._starts.take(cursor) + depth
            char = self._characters.take(char_pos)
            prev_row = matrix.take(slot, axis=1)
            lower = np.minimum(
                prev_row[0] + (char != query_chars.take(slot)), prev_row[1] + 1
            )
            middle = np.minimum(
                prev_row[1] + (char != query_chars.take(slot + 1)),
                np.minimum(prev_row[2], lower) + 1,
            )
            upper = np.minimum(
                prev_row[2] + (char != query_chars.take(slot + 2)), middle + 1
            )
            matrix[0, slot + 1], matrix[1, slot + 1], matrix[2, slot + 1] = (
                lower,
                middle,
                upper,
            )
            depth, rows_filled = depth + 1, rows_filled + len(queries)

            should_prune = np.minimum(np.minimum(lower, middle), upper) > 1
            completed = np.flatnonzero(
                ~should_prune & (depth == self._lengths.take(cursor))
            )
            diagonal = self._lengths[queries[completed]] - depth[completed] + 1
            hits = completed[
                (abs(diagonal - 1) <= 1)
                & (matrix[diagonal.clip(0, 2), slot[completed] + 1] == 1)
            ]
            appends = (prev_row[1, hits] == 0) & (
                depth[hits] > self._lengths[queries[hits]]
            )
            results.append(np.stack([queries[hits], cursor[hits], appends]))

            pruned = np.flatnonzero(should_prune)
            cursor[completed] += 1
            cursor[pruned] = self._past.take(char_pos[pruned])
            advanced = np.concatenate([completed, pruned])
            depth[advanced] = self._shared.take(cursor[advanced])
            if not (is_active := cursor < stop).all():
                queries, cursor, stop, base_slot, depth = (
                    state[is_active]
                    for state in (queries, cursor, stop, base_slot, depth)
                )
        query, match, appends = np.hstack(results)
        return NearPairs(query, match, appends.astype(bool), rows_filled)
