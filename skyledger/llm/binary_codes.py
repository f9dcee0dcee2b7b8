"""Binary quantisation of vectors and multi-index hash tables for Hamming radius search."""

import math
from typing import NamedTuple

import numpy as np

from skyledger.llm.text import sizes_to_offsets, concat_ranges
from skyledger.operators.splits import SEED

_ROTATION_ITERATIONS = 20
_MIN_SUBSTRING_BITS = 4


class Rotation(NamedTuple):
    """Binary encoder with one bit per column of ``axes``: the sign of the projection after subtracting ``center``."""

    center: np.ndarray
    axes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, bits: int) -> "Rotation":
        """Fit axes that minimise quantisation error, using iterative quantisation (Gong and Lazebnik, 2011).

        The axes are initialised randomly and stay random if the sample is empty. Vectors are centered
        on the median and normalised, so outliers carry no extra weight.
        """
        center = np.median(sample, axis=0) if len(sample) else np.zeros(sample.shape[1])
        directions = sample - center
        directions /= np.maximum(
            np.linalg.norm(directions, axis=1, keepdims=True), np.finfo(float).tiny
        )
        axes = _orthonormalize(
            np.random.default_rng(SEED).standard_normal((len(center), bits))
        )
        for _ in range(_ROTATION_ITERATIONS):
            axes = _orthonormalize(directions.T @ np.sign(directions @ axes) + axes)
        return cls(center, axes)

    def encode(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each vector's binary code and its distance from the center."""
        centered = vectors - self.center
        return centered @ self.axes > 0, np.linalg.norm(centered, axis=1)


def _orthonormalize(matrix: np.ndarray) -> np.ndarray:
    left, _, right = np.linalg.svd(matrix, full_matrices=False)
    return left @ right


class QueryCodes(NamedTuple):
    """Query codes, one per column, packed into 64-bit ``words`` and split into ``substrings``.

    ``unmet`` is a mask of unvisited (query, row) pairs, which probing updates in place.
    """

    words: np.ndarray
    substrings: np.ndarray
    unmet: np.ndarray


class SubstringTables:
    """Multi-index hashing (Norouzi, Punjani and Fleet, 2012) with one hash table for each of m code substrings.

    Step ``s`` probes table ``s % m`` for substrings that differ in exactly ``s // m`` bits. A code
    missed by all steps up to ``r`` differs in at least one bit per step, so those steps visit every
    code within distance ``r``. The substring length is chosen to give about one code per bucket.
    """

    def __init__(self, bits: np.ndarray):
        width = max(len(bits).bit_length() - 1, _MIN_SUBSTRING_BITS)
        self._places = np.array_split(
            np.arange(bits.shape[1]), math.ceil(bits.shape[1] / width)
        )
        self._words, substrings = self._split(bits)
        self._rows = np.argsort(substrings, axis=1)
        self._ones = [
            np.bitwise_count(np.arange(2 ** len(positions)))
            for positions in self._places
        ]
        tables = zip(substrings, self._ones)
        self._first = [
            sizes_to_offsets(np.bincount(values, minlength=len(popcounts)))
            for values, popcounts in tables
        ]

    def codes(self, bits: np.ndarray) -> QueryCodes:
        """Build the initial probe state for the queries, using one byte per (query, row) pair."""
        return QueryCodes(
            *self._split(bits), np.ones(len(bits) * self._rows.shape[1], bool)
        )

    def _split(self, bits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        words = np.packbits(
            np.pad(bits, [(0, 0), (0, -bits.shape[1] % 64)]), axis=1
        ).view(np.uint64)
        substrings = [
            bits[:, positions] @ 2 ** np.arange(len(positions), dtype=np.int32)
            for positions in self._places
        ]
        return np.ascontiguousarray(words.T), np.stack(substrings)

    def probe(
        self, queries: QueryCodes, radii: np.ndarray, step: int, inner_radius: int = -1
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, row) pairs first visited in this step that are within the query's radius.

        Codes at a Hamming distance of ``inner_radius`` or less are excluded.
        """
        n_tables = len(self._places)
        n_flips, table = divmod(step, n_tables)
        active_queries = np.flatnonzero(radii >= step)
        masks = np.flatnonzero(self._ones[table] == n_flips)
        buckets = queries.substrings[table, active_queries, None] ^ masks
        starts = self._first[table].take(buckets)
        sizes = self._first[table].take(buckets + 1) - starts
        query_idx = np.repeat(active_queries, sizes.sum(axis=1))
        row_idx = self._rows[table].take(concat_ranges(starts.ravel(), sizes.ravel()))
        pairs = query_idx * self._rows.shape[1] + row_idx
        unvisited = np.flatnonzero(queries.unmet.take(pairs))
        queries.unmet[pairs.take(unvisited)] = False
        query_idx = query_idx.take(unvisited)
        row_idx = row_idx.take(unvisited)

        distances = np.zeros(len(row_idx), np.int32)
        for query_words, row_words in zip(queries.words, self._words):
            distances += np.bitwise_count(
                query_words.take(query_idx) ^ row_words.take(row_idx)
            )
        in_range = np.flatnonzero(
            (distances <= radii.take(query_idx)) & (distances > inner_radius)
        )
        return query_idx.take(in_range), row_idx.take(in_range)
