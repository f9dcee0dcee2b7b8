"""Executor-side helpers that process text in bounded chunks as NumPy arrays of bytes, words and hashes."""

import re
import unicodedata
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

CHUNK_BYTES = 2**20
SPACE = 0x20
WORD_BREAK = re.compile(rb"[\x20\x09-\x0D]")

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN, _MIX_1, _MIX_2 = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def make_text_udf(
    func: Callable[..., pa.Array], result_type: str
) -> Callable[..., Column]:
    """Wrap ``func`` in an Arrow UDF whose first argument is a text column.

    ``func`` receives Arrow arrays covering about ``CHUNK_BYTES`` of unsplit texts, with null texts replaced
    by empty strings. Its memory usage therefore depends on the longest text, not on Spark's batch size.
    """
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        columns = (columns[0].fill_null(""), *columns[1:])
        results = [
            func(*(column[row_slice] for column in columns)).cast(arrow_type)
            for row_slice in chunk_slices(columns[0])
        ]
        return pa.chunked_array(results, arrow_type).combine_chunks()

    return F.arrow_udf(apply, result_type)


def chunk_slices(texts: pa.Array) -> list[slice]:
    return slices_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def iter_bounded_chunks(
    texts: pa.Array, split_pattern: re.Pattern[bytes]
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Iterate over zero-copy chunks of texts, each paired with its source row indices.

    A text longer than ``CHUNK_BYTES`` is split into segments at matches of ``split_pattern``.
    """
    (data, offsets), splits = utf8_bytes(texts), []
    for row in np.flatnonzero(np.diff(offsets) > CHUNK_BYTES):
        position = offsets[row]
        while match := split_pattern.search(
            data, position + CHUNK_BYTES, offsets[row + 1]
        ):
            splits.append((row, position := match.start()))
    split_rows, split_offsets = np.array(splits, np.int64).reshape(-1, 2).T
    rows = np.insert(np.arange(len(texts)), split_rows, split_rows)
    segment_offsets = np.insert(offsets, split_rows + 1, split_offsets)
    segments = pa.LargeStringArray.from_buffers(
        len(rows), pa.py_buffer(segment_offsets), pa.py_buffer(data)
    )
    return (
        (segments[chunk_slice], rows[chunk_slice])
        for chunk_slice in chunk_slices(segments)
    )


def slices_by_size(sizes: np.ndarray, limit: int) -> list[slice]:
    """Return consecutive slices whose total size, excluding each slice's first item, is within ``limit``."""
    starts = np.flatnonzero(np.diff(np.cumsum(sizes) // limit, prepend=-1))
    return [
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(sizes)])
    ]


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + size)`` for each start and size."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the byte offsets that delimit them."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_strings(
    data: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Iterator[bytes]:
    raw = data.tobytes()
    return (raw[start:stop] for start, stop in zip(starts.tolist(), stops.tolist()))


def is_whitespace(data: np.ndarray) -> np.ndarray:
    return (data == SPACE) | ((data >= 0x09) & (data <= 0x0D))


def read_uint64_le(
    data: np.ndarray, starts: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Read up to eight bytes from each start offset as a little-endian unsigned integer."""
    sliding_view = np.ndarray(len(data) + 1, "<u8", np.pad(data, (0, 8)), strides=1)
    return sliding_view[np.minimum(starts, len(data))] & _LOW_BYTE_MASKS.take(
        sizes, mode="clip"
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_1
    values = (values ^ (values >> 27)) * _MIX_2
    return values ^ (values >> 31)


def ngram_hashes(word_hashes: np.ndarray, n: int) -> np.ndarray:
    """Hash every complete window of ``n`` consecutive words."""
    hashes = np.zeros(max(len(word_hashes) - n + 1, 0), np.uint64)
    for shift in range(n):
        hashes += word_hashes[shift : shift + len(hashes)]
        hashes *= _GOLDEN
    return hashes


class CharacterClasses:
    """Maps each UTF-8 byte to its character's class, caching the result of ``classify`` per code point."""

    _UNSEEN = 255

    def __init__(self, classify: Callable[[str], int]):
        self._classify = classify
        self._known = np.full(0x110000, self._UNSEEN, np.uint8)
        self._known[:0x80] = [classify(chr(code_point)) for code_point in range(0x80)]

    def of(self, data: np.ndarray) -> np.ndarray:
        classes = self._known.take(data)
        non_ascii_indices = np.flatnonzero(data >= 0x80)
        non_ascii_bytes = data[non_ascii_indices]
        code_points = np.frombuffer(
            non_ascii_bytes.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        for code_point in np.unique(
            code_points[self._known[code_points] == self._UNSEEN]
        ).tolist():
            self._known[code_point] = self._classify(chr(code_point))
        classes[non_ascii_indices] = self._known[code_points][
            np.cumsum(non_ascii_bytes >= 0xC0) - 1
        ]
        return classes


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, indexed consecutively across the batch.

    ``data`` stores each word followed by a single space, with word ``i`` starting at byte ``bounds[i]``.
    Text ``t`` contains words ``first[t]`` (inclusive) to ``first[t + 1]`` (exclusive).
    """

    data: np.ndarray
    bounds: np.ndarray
    first: np.ndarray

    @classmethod
    def of(
        cls,
        texts: pa.Array,
        is_separator: Callable[[np.ndarray], np.ndarray] = is_whitespace,
    ) -> "Words":
        join_args = (pa.scalar(value, texts.type) for value in ("", " "))
        data, offsets = utf8_bytes(pc.binary_join_element_wise(texts, *join_args))
        separator_mask = is_separator(data)
        after_word = separator_mask & ~np.roll(separator_mask, 1)
        word_ends = np.flatnonzero(after_word)
        normalized = data.copy()
        normalized[word_ends] = SPACE
        normalized = normalized[after_word | ~separator_mask]
        return cls(
            normalized,
            np.concatenate([[0], np.flatnonzero(normalized == SPACE) + 1]),
            np.searchsorted(word_ends, offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        return np.searchsorted(self.first, word_indices, "right") - 1

    def ngram_starts(self, n: int) -> np.ndarray:
        """Return the starting word index of every n-gram that fits within a single text."""
        return concat_ranges(self.first[:-1], np.maximum(self.counts - n + 1, 0))

    def joined(self, starts: np.ndarray, stops: np.ndarray) -> Iterator[bytes]:
        """Join the words in each range with single spaces. Ranges must be non-empty."""
        return byte_strings(self.data, self.bounds[starts], self.bounds[stops] - 1)

    def strings(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        buffers = map(
            pa.py_buffer,
            (self.bounds - np.arange(len(self.bounds)), self.data[self.data != SPACE]),
        )
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.bounds) - 1, [None, *buffers]
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        starts = self.bounds[:-1]
        sizes = np.diff(self.bounds)
        hashes = mix64(read_uint64_le(self.data, starts, sizes))
        long_words = np.flatnonzero(sizes > 8)
        extra_block_counts = (sizes[long_words] - 1) // 8
        word_indices = np.repeat(long_words, extra_block_counts)
        block_offsets = 8 * concat_ranges(1, extra_block_counts)
        blocks = read_uint64_le(
            self.data,
            starts[word_indices] + block_offsets,
            sizes[word_indices] - block_offsets,
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(blocks + block_offsets.view(np.uint64) * _GOLDEN),
        )
        return hashes


def word_folder(categories: str) -> Callable[[pa.Array], Words]:
    """Build a splitter that extracts lowercase runs of characters in the given major Unicode categories, e.g. ``"LMN"``."""
    classes = CharacterClasses(
        lambda character: unicodedata.category(character)[0] in categories
    )
    return lambda texts: Words.of(
        pc.utf8_lower(texts), lambda data: classes.of(data) == 0
    )
