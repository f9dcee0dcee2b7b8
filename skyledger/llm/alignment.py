"""Batched Smith-Waterman local alignment, computed row by row and vectorized across sequence pairs."""

from collections import defaultdict
from collections.abc import Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np

MATCH, MISMATCH, GAP = 2, -1, -1

# Each cell stores score * _SCORE_SCALE + the alignment's start column, so no traceback is needed.
_SCORE_SCALE = 2**32
_CELLS_PER_BATCH = 2**15
_ITEM_PADDING, _PASSAGE_PADDING = -1, -2


class Alignment(NamedTuple):
    """The score of the best local alignment and its span in the passage."""

    score: int
    start: int
    end: int


def align(
    item: np.ndarray, passage: np.ndarray, min_score: float = 1
) -> Alignment | None:
    """Return the best local alignment of ``item`` in ``passage``, or ``None`` if it scores below ``min_score``."""
    return align_each([item], [passage], [min_score])[0]


def align_each(
    items: Sequence[np.ndarray],
    passages: Sequence[np.ndarray],
    min_scores: Sequence[float],
) -> list[Alignment | None]:
    """Align each item with its passage, as in ``align``. Ties are broken by earliest end, then shortest span."""
    length_buckets = defaultdict(list)
    alignments = [None] * len(items)
    for index, (item, passage) in enumerate(zip(items, passages)):
        length_buckets[len(item).bit_length(), len(passage).bit_length()].append(index)
    for (_, width_bits), indices in length_buckets.items():
        for batch in batched(indices, 1 + (_CELLS_PER_BATCH >> width_bits)):
            padded_items = _pad_sequences(
                [items[index] for index in batch], _ITEM_PADDING
            )
            padded_passages = _pad_sequences(
                [passages[index] for index in batch], _PASSAGE_PADDING
            )
            for index, best in zip(
                batch, _find_best_cells(padded_items, padded_passages).tolist()
            ):
                alignments[index] = (
                    Alignment(*best) if best[0] >= min_scores[index] else None
                )
    return alignments


def _pad_sequences(sequences: Sequence[np.ndarray], pad_value: int) -> np.ndarray:
    lengths = np.array([len(sequence) for sequence in sequences])
    padded = np.full((len(sequences), lengths.max()), pad_value)
    padded[np.arange(padded.shape[1]) < lengths[:, None]] = np.concatenate(sequences)
    return padded


def _find_best_cells(items: np.ndarray, passages: np.ndarray) -> np.ndarray:
    initial_cells = np.arange(passages.shape[1] + 1)
    (cells, best), gap_penalties = (
        np.tile(initial_cells, (2, len(items), 1)),
        GAP * _SCORE_SCALE * initial_cells,
    )
    for symbols in items.T:
        diagonal = cells[:, :-1] + np.where(
            passages == symbols[:, None], MATCH * _SCORE_SCALE, MISMATCH * _SCORE_SCALE
        )
        cells[:, 1:] = np.maximum(
            np.maximum(diagonal, cells[:, 1:] + GAP * _SCORE_SCALE), initial_cells[1:]
        )
        # The gap penalty is linear, so horizontal gaps reduce to a cumulative maximum.
        cells = np.maximum.accumulate(cells - gap_penalties, axis=1) + gap_penalties
        np.maximum(best, cells, out=best)
    ends = (best // _SCORE_SCALE).argmax(axis=1)
    return np.column_stack(
        [*np.divmod(best[np.arange(len(best)), ends], _SCORE_SCALE), ends]
    )
