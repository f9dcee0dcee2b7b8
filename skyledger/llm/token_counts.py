"""Exact token counts for byte-level BPE, using a two-tier map-side lookup."""

import json
import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.pretokens import PieceEncoder, Pieces, PieceTable
from skyledger.llm.text import (
    SPACE,
    CharacterClasses,
    iter_bounded_chunks,
    sizes_to_offsets,
    make_text_udf,
    utf8_bytes,
)
from skyledger.operators.batches import cache_per_worker

_LETTER, _NUMBER, _OTHER, _WHITESPACE = range(4)
# A space or newline always starts a pre-token when followed by an ASCII letter or by UTF-8 lead bytes
# that cannot begin a whitespace character.
_PIECE_START = re.compile(rb"[ \n](?:[A-Za-z\xC3-\xE0\xE4-\xF4]|\xE3[\x81-\xBF])")


def count_tokens(
    docs: DataFrame, tokenizer_json: str, *, table_bits: int = 17, cache_bits: int = 21
) -> DataFrame:
    """Add an ``n_tokens`` column with the token count of each full ``text``, using ``tokenizer_json``.

    No special tokens are added, and a special token in the text counts as one token. Each pre-token
    is looked up in a broadcast table of frequent pre-tokens, then in a per-worker cache, and is encoded
    only if both miss. No shuffle is needed. The table and cache have ``2**table_bits`` and
    ``2**cache_bits`` slots of 25 bytes each. Their contents affect performance but never the counts.

    Null or empty text has 0 tokens. Long texts are processed about a megabyte at a time, split at
    pre-token boundaries. Every row is returned regardless of its id, including duplicates, and an empty
    input yields no rows. Other columns pass through, but an existing ``n_tokens`` column is replaced.
    """
    _require_byte_level(tokenizer_json)
    frequent_table = _build_frequent_piece_table(tokenizer_json, table_bits)
    get_counter = cache_per_worker(
        docs.sparkSession,
        _TokenCounter,
        tokenizer_json,
        frequent_table.keys,
        frequent_table.values,
        cache_bits,
    )
    return docs.withColumn(
        "n_tokens",
        make_text_udf(lambda texts: get_counter().count(texts), "bigint")("text"),
    )


def _require_byte_level(tokenizer_json: str) -> None:
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    settings = [
        pre_tokenizer.get(name) for name in ("type", "use_regex", "add_prefix_space")
    ]
    has_context_sensitive_tokens = any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in config["added_tokens"]
    )
    if (
        settings != ["ByteLevel", True, False]
        or config["normalizer"]
        or has_context_sensitive_tokens
    ):
        raise ValueError(
            "expected a byte-level tokenizer without normalizer, prefix space or stripping tokens"
        )


def _build_frequent_piece_table(tokenizer_json: str, table_bits: int) -> PieceTable:
    """Build a lookup table of token counts for the first entries in the tokenizer's vocabulary.

    BPE merges the most frequent strings first, so the vocabulary already lists frequent pre-tokens
    in order and no corpus scan is needed.
    """
    encoder = PieceEncoder(tokenizer_json)
    token_ids = range(min(encoder.tokenizer.get_vocab_size(), 2**table_bits // 2))
    strings = list(
        dict.fromkeys(
            filter(
                None,
                encoder.tokenizer.decode_batch([[token_id] for token_id in token_ids]),
            )
        )
    )
    (data, offsets), table = utf8_bytes(
        pa.array(strings, pa.string())
    ), PieceTable.empty(table_bits, np.uint8)
    table.put(
        Pieces(data, offsets, np.zeros(len(data), bool)).keys,
        encoder.encode(strings)[1],
    )
    return table


class _ByteLevelSplitter:
    """Splits texts like the byte-level pre-tokenizer, but keeps contractions attached to any following letters."""

    def __init__(self, tokenizer_json: str):
        self.encoder = PieceEncoder(tokenizer_json)
        self._classes = CharacterClasses(self._classify)

    def _classify(self, character: str) -> int:
        """Classify a character by probing the tokenizer, so its Unicode version applies rather than Python's."""
        pre_tokenize = self.encoder.tokenizer.pre_tokenizer.pre_tokenize_str
        examples = {_LETTER: "a", _NUMBER: "1", _OTHER: "!"}
        return next(
            (
                char_class
                for char_class, example in examples.items()
                if len(pre_tokenize(example + character)) == 1
            ),
            _WHITESPACE,
        )

    def split(self, texts: pa.Array) -> Pieces:
        data, offsets = utf8_bytes(texts)
        classes = self._classes.of(data)
        whitespace_mask = classes == _WHITESPACE
        prev_bytes = np.roll(data, 1)
        after_whitespace = np.roll(whitespace_mask, 1)
        # A space attaches to the next word. Multibyte whitespace is left for the tokenizer to split.
        joins_whitespace = after_whitespace & (
            (prev_bytes == SPACE) | (prev_bytes >= 0x80)
        )
        joins_apostrophe = (prev_bytes == ord("'")) & (classes == _LETTER)
        ends_whitespace_run = (
            whitespace_mask & ~np.roll(whitespace_mask, -1) & (data < 0x80)
        )
        ends_whitespace_run[offsets[offsets > 0] - 1] = False
        return Pieces(
            data,
            offsets,
            ends_whitespace_run
            | (
                (classes != np.roll(classes, 1)) & ~joins_whitespace & ~joins_apostrophe
            ),
        )


class _TokenCounter:
    def __init__(
        self,
        tokenizer_json: str,
        frequent_keys: np.ndarray,
        frequent_lengths: np.ndarray,
        cache_bits: int,
    ):
        self._splitter = _ByteLevelSplitter(tokenizer_json)
        self._frequent = PieceTable(frequent_keys, frequent_lengths)
        self._cache = PieceTable.empty(cache_bits, np.uint8)
        self._special = "|".join(
            map(
                re.escape,
                sorted(self._splitter.encoder.special_ids, key=len, reverse=True),
            )
        )

    def count(self, texts: pa.Array) -> pa.Array:
        segment_offsets = np.arange(len(texts) + 1)
        if self._special:
            segments = pc.split_pattern_regex(texts, self._special)
            texts = segments.flatten()
            segment_offsets = segments.offsets.to_numpy()
        tokens_per_segment = np.zeros(len(texts), np.int64)
        for chunk, rows in iter_bounded_chunks(texts, _PIECE_START):
            pieces = self._splitter.split(chunk)
            np.add.at(
                tokens_per_segment,
                rows,
                np.diff(sizes_to_offsets(self._lengths(pieces))[pieces.first]),
            )
        return pa.array(
            np.diff(sizes_to_offsets(tokens_per_segment)[segment_offsets])
            + np.diff(segment_offsets)
            - 1
        )

    def _lengths(self, pieces: Pieces) -> np.ndarray:
        lengths, table_misses = self._frequent.get(pieces.keys)
        lengths = lengths.astype(np.int64)
        lengths[table_misses], cache_misses = self._cache.get(pieces.keys[table_misses])
        strings, keys, inverse_indices = pieces.distinct(table_misses[cache_misses])
        _, encoded_lengths = self._splitter.encoder.encode(strings)
        self._cache.put(keys, encoded_lengths)
        lengths[table_misses[cache_misses]] = encoded_lengths[inverse_indices]
        return lengths
