"""Cached encoding of full texts to token ids, for tokenizers that split on whitespace and discard it."""

import json
from itertools import chain

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.pretokens import PieceEncoder, Pieces, PieceTable
from skyledger.llm.text import (
    is_whitespace,
    sizes_to_offsets,
    concat_ranges,
    utf8_bytes,
)

#: Each Python worker's cache has ``2**CACHE_BITS`` slots of about 50 bytes each.
CACHE_BITS = 21

# Split pattern used by word-level BPE tokenizers, which keep the matches and discard everything else.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLIT = {
    "type": "Split",
    "pattern": {"Regex": _WORD_PATTERN},
    "behavior": "Removed",
    "invert": True,
}
_LOCAL_NORMALIZERS = [
    {"type": "NFC"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
    {"type": "Lowercase"},
]
_COUNT_BITS = 32
_WHITESPACE = " \t\n\v\f\r"
# Latin, Greek and Cyrillic letters, which these normalizers transform independently of adjacent letters.
_LETTERS = "".join(filter(str.isalpha, map(chr, range(0x530))))


class CachedTokenizer:
    """Wraps a tokenizer with a bounded cache, producing identical ids while encoding words only on a cache miss.

    Falls back to passing each text unsplit if the tokenizer is not known to encode words independently.
    """

    def __init__(self, tokenizer_json: str, cache_bits: int = CACHE_BITS):
        self._encoder = PieceEncoder(tokenizer_json)
        self._by_word = _splits_into_words(json.loads(tokenizer_json))
        self._forms = _letter_forms(self._encoder.tokenizer) if self._by_word else {}
        self._cache_bits = cache_bits
        self._clear()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        if self._stored > 4 << self._cache_bits:
            self._clear()
        pieces = self._split(texts)
        entries, cache_misses = self._cache.get(pieces.keys)
        strings, keys, inverse_indices = pieces.distinct(cache_misses)
        entries[cache_misses] = self._store(keys, *self._encode_new(strings))[
            inverse_indices
        ]
        counts = entries & (2**_COUNT_BITS - 1)
        return (
            self._ids.take(concat_ranges(entries >> _COUNT_BITS, counts)),
            sizes_to_offsets(counts)[pieces.first],
        )

    def _encode_new(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode uncached pieces and return their token ids and counts.

        Words made only of known letters go directly to the model, since normalizing and
        pre-tokenizing them would double the cost.
        """
        is_plain_word = set(self._forms).issuperset
        translation_table = str.maketrans(self._forms)
        words = (
            [piece.lstrip(_WHITESPACE) for piece in pieces] if self._by_word else pieces
        )
        ids, counts = self._encoder.encode(
            [word for word in words if not is_plain_word(word)]
        )
        fallback_ids = iter(np.split(ids, np.cumsum(counts)))
        tokenize = self._encoder.tokenizer.model.tokenize
        encoded = [
            (
                [token.id for token in tokenize(word.translate(translation_table))]
                if is_plain_word(word)
                else next(fallback_ids)
            )
            for word in words
        ]
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _clear(self) -> None:
        self._cache = PieceTable.empty(self._cache_bits, np.int64)
        self._ids, self._stored = np.empty(5 << self._cache_bits, np.uint32), 0

    def _store(
        self, keys: np.ndarray, ids: np.ndarray, counts: np.ndarray
    ) -> np.ndarray:
        """Cache the ids of new pieces and return their packed entries (offset in the high bits, count in the low bits)."""
        start, self._stored = self._stored, self._stored + len(ids)
        if self._stored > len(self._ids):
            self._ids = np.resize(self._ids, self._stored)
        self._ids[start : self._stored] = ids
        entries = (start + sizes_to_offsets(counts)[:-1]) << _COUNT_BITS | counts
        self._cache.put(keys, entries)
        return entries

    def _split(self, texts: pa.Array) -> Pieces:
        """Split before whitespace, and between a lowercase ASCII letter and a following period or comma."""
        data, offsets = utf8_bytes(texts)
        if not self._by_word:
            return Pieces(data, offsets, np.zeros(len(data), bool))
        prev_bytes = np.roll(data, 1)
        is_trailing_punctuation = (
            ((data == ord(".")) | (data == ord(",")))
            & (prev_bytes >= ord("a"))
            & (prev_bytes <= ord("z"))
        )
        return Pieces(data, offsets, is_whitespace(data) | is_trailing_punctuation)


def _splits_into_words(config: dict) -> bool:
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    added_tokens = config["added_tokens"]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step == _WORD_SPLIT
        and all(
            step["type"] == "ByteLevel" and not step["use_regex"]
            for step in remaining_steps
        )
        and all(
            set(token["content"]).isdisjoint(f".,{_WHITESPACE}")
            for token in added_tokens
        )
        and not any(
            token["single_word"] or token["content"].isalpha() for token in added_tokens
        )
    )


def _letter_forms(tokenizer: Tokenizer) -> dict[str, str]:
    """Map each letter to its normalized, pre-tokenized form, for letters the tokenizer keeps together in a word."""

    def pre_tokenize(text: str) -> list[str]:
        normalized = (
            text
            if tokenizer.normalizer is None
            else tokenizer.normalizer.normalize_str(text)
        )
        return [
            piece for piece, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalized)
        ]

    forms = {letter: "".join(pre_tokenize(letter)) for letter in _LETTERS}
    return {
        letter: form
        for letter, form in forms.items()
        if pre_tokenize(2 * letter) == [2 * form]
    }
