"""Exact string similarity joins on names that avoid an all-pairs comparison.

Scores use the Ratcliff-Obershelp similarity, ``2M / T``: ``T`` is the combined length of both strings
and ``M`` is the number of characters matched by finding the longest common substring and recursing
on both sides of it. The measure is not symmetric.

The matched characters form a common subsequence. If it has ``m`` characters, its ``q`` rarest are
among the ``length - m + q`` rarest of either string, and appear in the same order in both. Each
string therefore emits those subsequences as signatures, for every candidate length and the ``m``
it requires, and only strings that share a signature are compared. With ``q = 1`` this is the prefix
filter of Chaudhuri, Ganti and Kaushik (2006); longer signatures are far more selective.
Below ``MIN_SIGNATURE_THRESHOLD`` signatures would outnumber pairs, so the join falls back to ``name_tiles``.
"""

import math
from collections import Counter
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import reduce
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.functions.columns import EPSILON
from skyledger.operators.dedupe import top_per_group
from skyledger.operators.joins import ROWS_PER_TILE, tiled_join
from skyledger.operators.name_tiles import code_points, ratio, find_tiled_matches
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import spread

MIN_SIGNATURE_THRESHOLD = 0.75

# Maximum signatures per string and candidate length; signatures are as long as this limit allows.
_SIGNATURES_PER_LENGTH = 210
_HASH_BASE = np.int64(0x5851F42D4C957F2D)

# Signature shape: (reference string length, matched character count, signature length).
_Shape = tuple[int, int, int]


def similarity(a: str, b: str, min_score: float = 0.0) -> float:
    """Return the similarity of two strings, short-circuiting to 0 if its upper bound is below ``min_score``."""
    if 2 * _lcs_length(a, b) < min_score * (len(a) + len(b)) - EPSILON:
        return 0.0
    return ratio(a, b)


def _lcs_length(a: str, b: str) -> int:
    """Return the longest common subsequence length, an upper bound on M (bit-parallel; Hyyro, 2004)."""
    char_masks: dict[str, int] = {}
    for position, char in enumerate(a):
        char_masks[char] = char_masks.get(char, 0) | 1 << position
    unmatched = full_mask = (1 << len(a)) - 1
    for char in b:
        matches = unmatched & char_masks.get(char, 0)
        unmatched = ((unmatched + matches) | (unmatched - matches)) & full_mask
    return len(a) - unmatched.bit_count()


def find_similar_pairs(
    left: DataFrame,
    right: DataFrame | None,
    threshold: float,
    names_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return the ``name``, ``match`` and ``score`` of every pair scoring at least ``threshold``.

    Each input needs a unique ``name`` and the ``text`` to compare. If ``right`` is None,
    ``left`` is self-joined and only pairs with ``name < match`` are kept.
    """
    pairs = _find_matches(left, right or left, threshold, None, names_per_tile)
    return pairs if right else pairs.where("name < match")


def find_best_matches(
    names: DataFrame,
    reference: DataFrame,
    threshold: float,
    k: int,
    names_per_tile: int = ROWS_PER_TILE,
) -> DataFrame:
    """Return each name's top ``k`` matches scoring at least ``threshold``, ranked in ``match_rank``.

    A name whose text is in ``reference`` gets a single match flagged ``is_exact`` and skips fuzzy matching.
    Ties are broken by ``match`` in code-point order.
    """
    exact_lookup = reference.groupBy("text").agg(F.min("name").alias("match"))
    joined = materialize(
        names.select("name", "text").join(exact_lookup, "text", "left")
    )
    exact = joined.where("match IS NOT NULL").selectExpr(
        "name", "match", "1D AS score", "1 AS match_rank"
    )
    pairs = _find_matches(
        joined.where("match IS NULL").select("name", "text"),
        reference,
        threshold,
        k,
        names_per_tile,
    )
    fuzzy = top_per_group(pairs, ["name"], [F.desc("score"), "match"], k, "match_rank")
    return exact.withColumn("is_exact", F.lit(True)).unionByName(
        fuzzy.withColumn("is_exact", F.lit(False))
    )


def _find_matches(
    probes: DataFrame,
    reference: DataFrame,
    threshold: float,
    k: int | None,
    names_per_tile: int,
) -> DataFrame:
    if threshold < MIN_SIGNATURE_THRESHOLD:
        return find_tiled_matches(probes, reference, threshold, k, names_per_tile)
    index = NameIndex(reference, probes, threshold)
    return _score_candidates(
        index.meetings(probes.withColumn("floor", F.lit(threshold)), names_per_tile),
        threshold,
    )


class NameIndex:
    """A materialized signature index of the reference names in ``listed``.

    Supports lookups by ``probes`` with a minimum score of ``threshold`` or higher.
    """

    def __init__(self, listed: DataFrame, probes: DataFrame, threshold: float):
        self._signer = _Signer.between(listed, probes)
        entries = self._signer.signed(
            listed.withColumn("floor", F.lit(threshold)), self._signer.entry_shapes
        )
        self._entries = materialize(entries.toDF("match", "match_text", "signature"))

    def meetings(
        self, probes: DataFrame, names_per_tile: int = ROWS_PER_TILE
    ) -> DataFrame:
        """Return candidate pairs, with one row per signature shared by a probe and a ``match``.

        Every match that reaches the probe's minimum score (``floor``) is included.
        """
        probe_signatures = self._signer.signed(probes, self._signer.probe_shapes)
        return tiled_join(
            probe_signatures,
            self._entries,
            ["signature"],
            ("name", "match"),
            names_per_tile,
        )


def _score_candidates(candidates: DataFrame, threshold: float) -> DataFrame:
    @F.pandas_udf("double")
    def score(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series(
            [similarity(x, y, threshold) for x, y in zip(a, b)], dtype="float64"
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into the filter and evaluate it twice.
    scores = score.asNondeterministic()("text", "match_text").alias("score")
    return (
        candidates.drop("signature")
        .distinct()
        .select("name", "match", scores)
        .where(F.col("score") >= threshold)
    )


@dataclass(frozen=True)
class _Signer:
    """A signature generator based on character frequencies and distinct string lengths.

    The size of this state does not grow with the number of names.
    """

    frequency: Counter[str]
    listed_lengths: list[int]
    probe_lengths: list[int]

    @classmethod
    def between(cls, listed: DataFrame, probes: DataFrame) -> "_Signer":
        characters = listed.selectExpr(
            "'character' AS kind", "explode(split(text, '')) AS value"
        )
        sides = {"listed": listed, "probe": probes}
        lengths = [
            side.selectExpr(f"'{kind}'", "string(length(text))")
            for kind, side in sides.items()
        ]
        counts = (
            reduce(DataFrame.union, lengths, characters)
            .groupBy("kind", "value")
            .count()
            .collect()
        )
        frequency = Counter(
            {value: count for kind, value, count in counts if kind == "character"}
        )
        return cls(
            frequency,
            *(
                [int(value) for kind, value, _ in counts if kind == side]
                for side in sides
            ),
        )

    def probe_shapes(self, length: int, min_score: float) -> set[_Shape]:
        return {
            (
                reference_length,
                match_count,
                _signature_length(length, reference_length, match_count),
            )
            for reference_length in self.listed_lengths
            for match_count in _feasible_match_counts(
                length, reference_length, min_score
            )[:1]
        }

    def entry_shapes(self, length: int, min_score: float) -> set[_Shape]:
        """Return the shapes an index entry needs to support probes at any threshold of at least ``min_score``."""
        return {
            (length, match_count, _signature_length(length, probe_length, match_count))
            for probe_length in self.probe_lengths
            for match_count in _feasible_match_counts(length, probe_length, min_score)
        }

    def signed(
        self, names: DataFrame, get_shapes: Callable[[int, float], set[_Shape]]
    ) -> DataFrame:
        """Return one row per name and ``signature``. Strings are hashed in batches by length and minimum score."""

        @F.pandas_udf("array<bigint>")
        def compute_signatures(texts: pd.Series, min_scores: pd.Series) -> pd.Series:
            hashes_by_row = {}
            for (length, min_score), group in texts.groupby(
                [texts.str.len(), min_scores]
            ):
                characters = code_points("".join(group)).reshape(len(group), length)
                hashes_by_row.update(
                    zip(
                        group.index,
                        self._hashes(characters, get_shapes(length, min_score)),
                    )
                )
            return pd.Series([hashes_by_row[row] for row in texts.index], dtype=object)

        signature = F.explode(F.array_distinct(compute_signatures("text", "floor")))
        return spread(names, "name").select(
            "name", "text", signature.alias("signature")
        )

    def _hashes(self, characters: np.ndarray, shapes: Iterable[_Shape]) -> np.ndarray:
        alphabet = np.unique(characters)
        counts = np.array(
            [self.frequency[chr(code)] for code in alphabet.tolist()], int
        )
        frequency_order = np.lexsort(
            [characters, counts[alphabet.searchsorted(characters)]]
        )
        hashes = []
        for length, match_count, size in shapes:
            positions = np.sort(
                frequency_order[:, : characters.shape[1] - match_count + size]
            )
            subsets = np.array(list(combinations(range(positions.shape[1]), size)), int)
            parts = [
                match_count,
                *np.moveaxis(
                    np.take_along_axis(characters, positions, 1)[:, subsets], 2, 0
                ),
            ]
            initial_hash = np.full((len(characters), len(subsets)), length, np.int64)
            hashes.append(
                reduce(lambda acc, part: acc * _HASH_BASE + part, parts, initial_hash)
            )
        return np.hstack([np.empty((len(characters), 0), np.int64), *hashes])


def _feasible_match_counts(length: int, other_length: int, min_score: float) -> range:
    """Return the matched character counts at which strings of these lengths score at least ``min_score``."""
    return range(
        math.ceil(min_score * (length + other_length) / 2 - EPSILON),
        min(length, other_length) + 1,
    )


def _signature_length(length: int, other_length: int, match_count: int) -> int:
    unmatched_count = max(length, other_length) - match_count
    size = min(match_count, 1)
    while (
        size < match_count
        and math.comb(unmatched_count + size + 1, unmatched_count)
        <= _SIGNATURES_PER_LENGTH
    ):
        size += 1
    return size
