"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import unpack_row, pack_row
from skyledger.llm.text import byte_strings, concat_ranges, make_text_udf, word_folder
from skyledger.operators.batches import cache_per_worker
from skyledger.operators.dedupe import top_per_group
from skyledger.sources.tables import local_table

UNDETERMINED = "und"
MAX_LANGUAGES = 1_000

_COMPRESSION_LEVEL = 6
_BLOCK_BYTES = 2048
# Zstandard stores a block raw unless it saves enough bytes, so short texts would tie. Padding forces compression.
_PADDING = b" " * 64
_WORD_CATEGORIES = "LM"
_LETTER = r"\p{L}"
_PREDICTION_TYPE = "struct<lang_pred: string, score: double, rejected: boolean>"


@dataclass(frozen=True)
class LanguageModel:
    """Language classifier with one raw-content Zstandard dictionary per language.

    Only a text's lowercased words are compressed, since digits, markup and capitalisation carry no
    language signal. ``score`` is the fraction of bytes that the best dictionary saves over the
    runner-up. A no-dictionary baseline can also be the runner-up, so a text that no dictionary
    helps scores near 0. A text is rejected if its score is below ``min_margin``.
    """

    dictionaries: Mapping[str, bytes]
    min_margin: float = 0.01

    @classmethod
    def fit(cls, labelled: DataFrame, *, sample_rows: int = 500) -> "LanguageModel":
        """Fit on ``text`` and ``lang``, using a hash-based sample of at most ``sample_rows`` rows per language.

        Each dictionary holds the distinct words of its sample. Words with the highest document frequency come
        last, where back-references are cheapest. Rows with a null ``lang`` or no letters are ignored, empty
        input gives a model with no languages, and more than ``MAX_LANGUAGES`` languages raise ``ValueError``.
        """
        valid_docs = labelled.filter(
            F.col("lang").isNotNull() & F.col("text").rlike(_LETTER)
        )
        lang_counts = (
            valid_docs.groupBy("lang").count().limit(MAX_LANGUAGES + 1).collect()
        )
        if len(lang_counts) > MAX_LANGUAGES:
            raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")

        # Pre-filter on the sample key so each language shuffles only a few times the sample size, however large it is.
        sample_key = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**53)) / 2**53
        keyed = valid_docs.select("lang", "text", sample_key.alias("draw"))
        with_counts = keyed.join(
            F.broadcast(
                local_table(
                    labelled.sparkSession, lang_counts, "lang string, size bigint"
                )
            ),
            "lang",
        )
        candidates = with_counts.filter(
            F.col("draw") * F.col("size") < 2 * sample_rows + 64
        )
        sample = top_per_group(candidates, ["lang"], ["draw"], sample_rows, "place")

        get_normalizer = cache_per_worker(
            labelled.sparkSession, word_folder, _WORD_CATEGORIES
        )

        def split_words(texts: pa.Array) -> pa.Array:
            words = get_normalizer()(texts)
            return pa.ListArray.from_arrays(words.first, words.strings())

        word_column = F.explode(
            F.array_distinct(make_text_udf(split_words, "array<string>")("text"))
        ).alias("word")
        doc_freqs = (
            sample.select("lang", "text")
            .distinct()
            .select("lang", word_column)
            .groupBy("lang", "word")
            .count()
        )
        sorted_words = F.expr(
            "sort_array(collect_list(struct(count, -octet_length(word), word))).word"
        )
        return cls(
            dict(
                doc_freqs.groupBy("lang")
                .agg(F.array_join(sorted_words, " ").cast("binary"))
                .collect()
            )
        )

    def identify(self, docs: DataFrame) -> DataFrame:
        """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected``, based only on the full ``text``.

        A rejected text still gets its most likely language, with ties broken by sort order.
        A text that is null or has no letters is labelled ``und``, scores 0 and is rejected, as is every
        text if the model has no languages. Every row is returned regardless of its id, including duplicates,
        and empty input gives empty output. Each text is loaded in full and needs about 10 times its size
        in memory. Other columns pass through; existing columns with the three output names are replaced.
        """
        predicted = docs.select(pack_row(), self._prediction(docs).alias("prediction"))
        return unpack_row(
            predicted,
            **{
                name: F.col("prediction")[name]
                for name in ("lang_pred", "score", "rejected")
            },
        )

    def keep_identified(self, docs: DataFrame) -> DataFrame:
        """Return the rows that ``identify`` does not reject, with their columns unchanged."""
        return docs.filter(~self._prediction(docs)["rejected"])

    def _prediction(self, docs: DataFrame) -> Column:
        get_classifier = cache_per_worker(
            docs.sparkSession,
            _CompressionClassifier,
            dict(self.dictionaries),
            self.min_margin,
        )
        return make_text_udf(
            lambda texts: get_classifier().predict(texts), _PREDICTION_TYPE
        )("text")


class _CompressionClassifier:
    def __init__(self, dictionaries: dict[str, bytes], min_margin: float):
        self._languages = sorted(dictionaries) or [UNDETERMINED]
        self._compressors = [
            _build_compressor(dictionaries.get(language))
            for language in (*self._languages, None)
        ]
        self._min_margin = min_margin
        self._fold = word_folder(_WORD_CATEGORIES)

    def predict(self, texts: pa.Array) -> pa.Array:
        sizes = self._compressed_sizes(texts)
        row_idx = np.arange(len(texts))
        best_idx = sizes[:, :-1].argmin(axis=1)
        best_sizes = sizes[row_idx, best_idx]
        sizes[row_idx, best_idx] = np.inf
        has_letter = pc.match_substring_regex(texts, _LETTER).to_numpy(
            zero_copy_only=False
        )
        scores = np.where(
            has_letter,
            np.clip(1 - best_sizes / np.maximum(sizes.min(axis=1), 1), 0, 1),
            0.0,
        )
        languages = np.where(
            has_letter, np.array(self._languages, object)[best_idx], UNDETERMINED
        )
        rejected = ~has_letter | (scores < self._min_margin)
        return pa.StructArray.from_arrays(
            [languages, scores, rejected], ["lang_pred", "score", "rejected"]
        )

    def _compressed_sizes(self, texts: pa.Array) -> np.ndarray:
        """Return bytes per text and compressor, compressing in blocks so a long text cannot act as its own dictionary."""
        words = self._fold(texts)
        data = words.data
        offsets = words.bounds[words.first]
        block_counts = -(-np.diff(offsets) // _BLOCK_BYTES)
        text_idx = np.repeat(np.arange(len(texts)), block_counts)
        starts = offsets[text_idx] + _BLOCK_BYTES * concat_ranges(0, block_counts)
        blocks = list(
            byte_strings(
                data, starts, np.minimum(starts + _BLOCK_BYTES, offsets[text_idx + 1])
            )
        )
        sizes = [
            [len(compressor.compress(block + _PADDING)) for block in blocks]
            for compressor in self._compressors
        ]
        return np.column_stack(
            [np.bincount(text_idx, block_sizes, len(texts)) for block_sizes in sizes]
        ).astype(float)


def _build_compressor(content: bytes | None) -> zstandard.ZstdCompressor:
    if not content:
        return zstandard.ZstdCompressor(_COMPRESSION_LEVEL)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(level=_COMPRESSION_LEVEL)
    return zstandard.ZstdCompressor(_COMPRESSION_LEVEL, dictionary)
