"""Tokenisation with a pre-token cache.

A BPE tokenizer encodes each pre-token independently, and most pre-tokens recur. Texts are therefore split
at pre-token boundaries, the pieces are looked up in bulk, and only cache misses are sent to the tokenizer.
"""

import os
from functools import cached_property
from itertools import batched, chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.text import read_uint64_le, mix64

_KEY_WORDS = 3
_KEY_BYTES = 8 * _KEY_WORDS - 1
_PIECES_PER_CALL = 256


def read_tokenizer(file_name: str, directory: str | None = None) -> str:
    """Read a tokenizer's JSON definition from ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], file_name).read_text(
        encoding="utf-8"
    )


class PieceEncoder:
    """Batch encoder for short strings, with truncation and padding disabled."""

    def __init__(self, tokenizer_json: str):
        # Spark already runs one worker per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        added_tokens = self.tokenizer.get_added_tokens_decoder()
        self.special_ids = {
            token.content: token_id for token_id, token in sorted(added_tokens.items())
        }

    def encode(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all pieces and the token count of each piece.

        To avoid one tokenizer call per piece, pieces are joined with a special token, which BPE never merges
        across. Falls back to encoding them individually if there is no special token or a piece contains it.
        """
        if self.special_ids:
            separator, separator_id = next(iter(self.special_ids.items()))
            ids, _ = self._encode(
                [
                    separator.join((*batch, ""))
                    for batch in batched(pieces, _PIECES_PER_CALL)
                ]
            )
            ends = np.flatnonzero(ids == separator_id)
            if len(ends) == len(pieces):
                return np.delete(ids, ends), np.diff(ends, prepend=-1) - 1
        return self._encode(pieces)

    def _encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        encoded = [
            self.tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in texts
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )


class Pieces:
    """The bytes of a batch of texts, split at the text ``offsets`` and before each byte set in ``split_mask``.

    Text ``t`` spans pieces ``first[t]`` to ``first[t + 1]``, exclusive. A piece's key stores its raw
    bytes and its length, so keys only collide for pieces that are too long to fit.
    """

    def __init__(self, data: np.ndarray, offsets: np.ndarray, split_mask: np.ndarray):
        is_boundary = np.append(split_mask, True)
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        self._data = data
        self._starts = bounds[:-1]
        self._sizes = np.diff(bounds)
        self._strings = pa.LargeStringArray.from_buffers(
            len(self._sizes), pa.py_buffer(bounds), pa.py_buffer(data)
        )
        self.first = np.searchsorted(bounds, offsets)

    @cached_property
    def keys(self) -> np.ndarray:
        words = [
            read_uint64_le(self._data, self._starts + pos, self._sizes - pos)
            for pos in range(0, _KEY_BYTES, 8)
        ]
        keys = np.column_stack(words)
        keys.view(np.uint8)[:, -1] = np.minimum(self._sizes, _KEY_BYTES + 1)
        return keys

    def distinct(self, indices: np.ndarray) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Deduplicate the pieces at ``indices``, returning the distinct strings, their keys and the inverse index."""
        encoded = self._strings.take(indices).dictionary_encode()
        inverse = encoded.indices.to_numpy()
        representatives = np.empty(len(encoded.dictionary), np.int64)
        representatives[inverse] = indices
        return encoded.dictionary.to_pylist(), self.keys[representatives], inverse


class PieceTable:
    """Fixed-size hash table that maps piece keys to numeric values, backed by two flat arrays.

    Each key has two candidate slots. If both are occupied, the entry in the second is evicted. Pieces
    too long for a key are never stored, so a lookup may miss but never produces a false hit.
    """

    def __init__(self, keys: np.ndarray, values: np.ndarray):
        self.keys, self.values = keys, values

    @classmethod
    def empty(cls, slot_bits: int, value_type: type) -> "PieceTable":
        return cls(
            np.zeros((2**slot_bits, _KEY_WORDS), np.uint64),
            np.zeros(2**slot_bits, value_type),
        )

    def get(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return a value for each key and the indices of the misses, whose values are undefined."""
        slots = self._slots(keys, 0)
        first_misses = self._differing(slots, keys)
        keys = keys.take(first_misses, axis=0)
        slots[first_misses] = second_slots = self._slots(keys, 1)
        return (
            self.values.take(slots),
            first_misses[self._differing(second_slots, keys)],
        )

    def put(self, keys: np.ndarray, values: np.ndarray) -> None:
        """Insert distinct keys that are not yet in the table. On a slot collision, the earlier key takes priority."""
        pending = np.flatnonzero(keys.view(np.uint8)[:, -1] <= _KEY_BYTES)
        for probe in (0, 1):
            slots, selected = np.unique(
                self._slots(keys[pending], probe), return_index=True
            )
            if probe == 0:
                is_free = self.keys[slots, -1] == 0
                slots = slots[is_free]
                selected = selected[is_free]
            self.keys[slots], self.values[slots] = (
                keys[pending[selected]],
                values[pending[selected]],
            )
            pending = np.delete(pending, selected)

    def _slots(self, keys: np.ndarray, probe: int) -> np.ndarray:
        multipliers = (
            mix64(np.arange(1, _KEY_WORDS + 1, dtype=np.uint64) + _KEY_WORDS * probe)
            | 1
        )
        return (mix64(keys @ multipliers) & (len(self.values) - 1)).view(np.int64)

    def _differing(self, slots: np.ndarray, keys: np.ndarray) -> np.ndarray:
        diff, *other_diffs = (self.keys.take(slots, axis=0) ^ keys).T
        for other_diff in other_diffs:
            diff = diff | other_diff
        return np.flatnonzero(diff)
