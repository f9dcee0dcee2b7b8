"""Fuzzy name matching at low similarity thresholds, where an index cannot prune unrelated names.

Names are partitioned into tiles by length, and only tiles with compatible lengths are compared. For each
tile pair, a bit-parallel algorithm computes all longest common subsequence (LCS) lengths. These give an upper
bound on similarity, so only the few pairs that could be among a name's top matches are scored or emitted.
"""

import bisect
import math
from difflib import SequenceMatcher
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.sources.sizing import spread

# Approximate ratio of the longest to the shortest name length within a band.
_BAND_RATIO = 1.5
_BANDS = math.ceil(math.log(2**31, _BAND_RATIO))
_WORD_BITS = 64


def ratio(a: str, b: str) -> float:
    return SequenceMatcher(None, a, b, autojunk=False).ratio()


def find_tiled_matches(
    probes_df: DataFrame,
    targets_df: DataFrame,
    threshold: float,
    k: int | None,
    names_per_tile: int,
) -> DataFrame:
    """Return ``name``, ``match`` and ``score`` at or above ``threshold``: all, or a superset of each name's top ``k``."""

    def match_tile_pair(tiles: pa.Table) -> pa.Table:
        probes, targets = (
            tiles.filter(tiles["is_probe"].to_numpy() == side).sort_by("name")
            for side in (True, False)
        )
        matches = top_matches_in_tiles(
            probes["text"].to_pylist(), targets["text"].to_pylist(), threshold, k
        )
        probe_idx, target_idx, scores = np.reshape(matches, (-1, 3)).T
        names = probes["name"].take(probe_idx.astype(int)), targets["name"].take(
            target_idx.astype(int)
        )
        return pa.table([*names, scores], ["name", "match", "score"])

    schema = probes_df.selectExpr(
        "name", "name AS match", "double(NULL) AS score"
    ).schema.toNullable()
    tiled_df = spread(
        assign_candidate_tiles(probes_df, targets_df, threshold, names_per_tile),
        "probe_tile",
        "listed_tile",
    )
    return tiled_df.groupBy("probe_tile", "listed_tile").applyInArrow(
        match_tile_pair, schema
    )


def assign_candidate_tiles(
    probes_df: DataFrame, targets_df: DataFrame, threshold: float, names_per_tile: int
) -> DataFrame:
    """Replicate each name for every tile on the other side whose name lengths could meet ``threshold``."""
    band_expr = f"int(ln(length(text) + 1) / {math.log(_BAND_RATIO)}D) AS band"
    probes_df, targets_df = (
        df.selectExpr("name", "text", band_expr) for df in (probes_df, targets_df)
    )
    combined_df = probes_df.withColumn("is_probe", F.lit(True)).union(
        targets_df.withColumn("is_probe", F.lit(False))
    )
    band_sizes = {
        (side, band): count
        for side, band, count in combined_df.groupBy("is_probe", "band")
        .count()
        .collect()
    }
    radius = (
        math.ceil(math.log(2 / threshold - 1, _BAND_RATIO)) if threshold > 0 else _BANDS
    )

    def get_tile_offset(is_probe: bool, band: str) -> str:
        """Return SQL for a band's first tile index. Each side's tiles are numbered consecutively across bands."""
        tile_counts = (
            math.ceil(band_sizes.get((is_probe, i), 0) / names_per_tile)
            for i in range(_BANDS)
        )
        return f"array{tuple(accumulate(tile_counts, initial=0))}[greatest(least({band}, {_BANDS}), 0)]"

    def assign_tiles(
        df: DataFrame, is_probe: bool, tile_col: str, other_tile_col: str
    ) -> DataFrame:
        start = get_tile_offset(is_probe, "band")
        stop = get_tile_offset(is_probe, "band + 1")
        lower = get_tile_offset(not is_probe, f"band - {radius}")
        upper = get_tile_offset(not is_probe, f"band + {radius + 1}")
        tile_exprs = (
            f"{start} + pmod(hash(name), {stop} - {start})",
            f"explode(sequence({lower}, {upper} - 1))",
        )
        tiled_df = df.filter(f"{lower} < {upper}").selectExpr(
            "name", "text", str(is_probe), *tile_exprs
        )
        return tiled_df.toDF("name", "text", "is_probe", tile_col, other_tile_col)

    tiled_probes_df = assign_tiles(probes_df, True, "probe_tile", "listed_tile")
    return tiled_probes_df.unionByName(
        assign_tiles(targets_df, False, "listed_tile", "probe_tile")
    )


def top_matches_in_tiles(
    probes: list[str], targets: list[str], threshold: float, k: int | None
) -> list[tuple]:
    """Return (probe index, target index, score) for each probe's top ``k`` matches at or above ``threshold``.

    Ties are broken by the lowest target index.
    """
    matches = []
    for probe_idx, (text, bounds) in enumerate(
        zip(probes, similarity_upper_bounds(probes, targets))
    ):
        candidates, top_k = np.flatnonzero(bounds >= threshold), []
        for target_idx in candidates[
            np.argsort(-bounds[candidates], kind="stable")
        ].tolist():
            if len(top_k) == k and (-bounds[target_idx], target_idx) > top_k[-1]:
                break
            if (score := ratio(text, targets[target_idx])) >= threshold:
                bisect.insort(top_k, (-score, target_idx))
                top_k = top_k[:k]
        matches += [(probe_idx, target_idx, -score) for score, target_idx in top_k]
    return matches


def similarity_upper_bounds(probes: list[str], targets: list[str]) -> np.ndarray:
    """Return a ``probes x targets`` matrix of similarity upper bounds using bit-parallel LCS (Hyyrö, 2004).

    Probes longer than a machine word are split into chunks, whose LCS lengths sum to at least the full LCS length.
    """
    (probe_chars, probe_lens), (target_chars, target_lens) = _characters(
        probes, -1
    ), _characters(targets, -2)
    alphabet = np.union1d(probe_chars, target_chars)
    lcs_lens = np.zeros((len(targets), len(probes)), np.int32)
    for start in range(0, len(probe_chars), _WORD_BITS):
        chunk = alphabet.searchsorted(probe_chars[start : start + _WORD_BITS])
        char_masks = np.zeros(
            (len(alphabet), len(probes)), np.min_scalar_type(2 ** len(chunk) - 1)
        )
        for position, char_ids in enumerate(chunk):
            char_masks[char_ids, np.arange(len(probes))] |= 1 << position
        unmatched = ~np.zeros(lcs_lens.shape, char_masks.dtype)
        for char_ids in alphabet.searchsorted(target_chars):
            matches = unmatched & char_masks[char_ids]
            unmatched = (unmatched + matches) | (unmatched - matches)
        lcs_lens += np.bitwise_count(~unmatched)
    lengths = np.add.outer(probe_lens, target_lens)
    return np.divide(
        2.0 * np.minimum(lcs_lens.T, target_lens),
        lengths,
        out=np.ones(lengths.shape),
        where=lengths > 0,
    )


def _characters(texts: list[str], pad_value: int) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded ``positions x texts`` matrix of code points and the length of each text."""
    lengths = np.array([len(text) for text in texts], int)
    matrix = np.full((len(texts), lengths.max(initial=0)), pad_value, np.int32)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = code_points("".join(texts))
    return matrix.T, lengths


def code_points(text: str) -> np.ndarray:
    return np.frombuffer(text.encode("utf-32-le"), "<i4")
