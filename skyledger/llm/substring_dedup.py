"""Exact substring deduplication across documents, using one FM-index per shard.

Data is sharded by content, because sharding by document would require querying every shard for
every document. Each sliding window of words has an anchor, its minimum n-gram hash (minimizer), so
identical windows have identical anchors. Consecutive windows with the same anchor form a passage.
Partitioning by anchor colocates all passages that could share a window. A passage is sent to a
shard only if its anchor occurs in multiple documents, and each distinct passage is sent once.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import KEY_COLUMNS, rank_to_id, key_columns
from skyledger.llm.fm_index import FMIndex
from skyledger.llm.text import (
    Words,
    is_whitespace,
    mix64,
    ngram_hashes,
    sizes_to_offsets,
    concat_ranges,
    make_text_udf,
    utf8_bytes,
)
from skyledger.operators.batches import cache_per_worker
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import materialize

WINDOW_WORDS = 50
SHARD_WORDS = 400_000

_PASSAGE_KEY = ["anchor", "digest"]
_LOCATIONS_TYPE = (
    "array<struct<start: int, length: int, anchor: bigint, digest: bigint>>"
)
_REMOVAL_TYPE = "struct<n_words: bigint, n_removed: bigint, spans: array<struct<start: int, end: int>>, text: string>"
_INTERVALS_SCHEMA = "anchor bigint, digest bigint, first bigint, for_first boolean, begin bigint, end bigint"
_ANCHOR_CLASSES = 2**22


def remove_repeated_passages(
    docs: DataFrame, *, window_words: int = WINDOW_WORDS, shard_words: int = SHARD_WORDS
) -> DataFrame:
    """Remove every run of ``window_words`` consecutive words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared without normalization. Windows are matched against
    the original input, and repeats within a single document are kept. Returns ``doc_id``, ``n_words``,
    ``n_removed``, the removed word ``spans`` and the remaining ``text``, in which each word keeps its
    trailing whitespace.

    Null text is treated as empty. Every row is returned, and an empty input yields no rows. Rows with
    the same id are not deduplicated against each other, and null ids sort last. Each text is loaded in
    full and needs about 10 times its size in memory. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    texts = docs.select(*key_columns(), "text")
    locations, passages = _find_shared_passages(texts, window_words, shard_words)
    intervals = _search_shards(texts, passages, window_words, shard_words)

    duplicates = lookup_join(
        locations, intervals, _PASSAGE_KEY, "doc_rank", "inner"
    ).filter("(doc_rank = first) = for_first")
    span = F.expr("struct(start + begin AS start, start + end AS end)")
    spans = duplicates.groupBy(*KEY_COLUMNS).agg(F.collect_set(span).alias("spans"))
    removal = make_text_udf(_remove_words, _REMOVAL_TYPE)("text", "spans")
    cleaned = texts.join(spans, KEY_COLUMNS, "left").select(
        "doc_rank", removal.alias("removal")
    )
    return cleaned.select(rank_to_id("doc_rank").alias("doc_id"), "removal.*")


def _find_shared_passages(
    texts: DataFrame, window_words: int, shard_words: int
) -> tuple[DataFrame, DataFrame]:
    """Return the locations of candidate duplicate passages, along with the distinct passages.

    A common phrase that appears in many contexts can give one anchor more distinct passages than fit
    in a shard. Such skewed anchors are split into individual windows, each anchored by its own hash.
    """
    locations = _find_shared_locations(
        texts,
        make_text_udf(lambda chunk: _passages(chunk, window_words), _LOCATIONS_TYPE)(
            "text"
        ),
    )
    passages = _deduplicate_passages(locations)

    # Track skewed anchors by hash bucket to bound the amount of data collected and broadcast.
    skewed_anchors = (
        passages.groupBy("anchor")
        .agg(F.sum("length").alias("words"))
        .filter(F.col("words") > shard_words)
    )
    anchor_bucket = F.pmod("anchor", F.lit(_ANCHOR_CLASSES))
    skewed_buckets = materialize(
        skewed_anchors.select(anchor_bucket.alias("crowded")).distinct()
    )
    bucket_ids = skewed_buckets.toArrow()["crowded"].to_numpy()
    if not len(bucket_ids):
        return locations, passages
    get_skew_mask = cache_per_worker(
        texts.sparkSession,
        lambda ids: np.bincount(ids, minlength=_ANCHOR_CLASSES) > 0,
        bucket_ids,
    )
    locate_windows = make_text_udf(
        lambda chunk: _locate_single_windows(chunk, window_words, get_skew_mask()),
        _LOCATIONS_TYPE,
    )
    window_locations = _find_shared_locations(texts, locate_windows("text"))
    locations = materialize(
        locations.join(
            skewed_buckets, anchor_bucket == F.col("crowded"), "left_anti"
        ).unionByName(window_locations)
    )
    return locations, _deduplicate_passages(locations)


def _find_shared_locations(texts: DataFrame, locations_col: Column) -> DataFrame:
    locations = materialize(texts.select(*KEY_COLUMNS, F.inline(locations_col)))
    rank_ranges = locations.groupBy("anchor").agg(
        F.min("doc_rank").alias("first"), F.max("doc_rank").alias("last")
    )
    shared_anchors = materialize(rank_ranges.filter("first < last").select("anchor"))
    return materialize(
        lookup_join(
            locations, shared_anchors, ["anchor"], "doc_rank, start", "left_semi"
        )
    )


def _deduplicate_passages(locations: DataFrame) -> DataFrame:
    """Return the first occurrence of each passage, with the rank of the ``last`` document containing it."""
    first_location = F.min(F.struct(*KEY_COLUMNS, "start", "length")).alias("place")
    passages = locations.groupBy(*_PASSAGE_KEY).agg(
        first_location, F.max("doc_rank").alias("last")
    )
    return materialize(passages.select(*_PASSAGE_KEY, "place.*", "last"))


def _search_shards(
    texts: DataFrame, passages: DataFrame, window_words: int, shard_words: int
) -> DataFrame:
    """Extract the passage texts, shard them by anchor and find the repeated intervals in each passage."""
    (total_words,) = passages.agg(F.sum("length")).first()
    num_shards = max(1, math.ceil((total_words or 0) / shard_words))
    passages_by_doc = passages.groupBy(*KEY_COLUMNS).agg(
        F.collect_list(F.struct(*_PASSAGE_KEY, "last", "start", "length")).alias(
            "wanted"
        )
    )
    extract_udf = make_text_udf(
        _extract_passages,
        "array<struct<anchor: bigint, digest: bigint, last: bigint, words: binary>>",
    )
    extracted = texts.join(passages_by_doc, KEY_COLUMNS).select(
        F.col("doc_rank").alias("first"), F.inline(extract_udf("text", "wanted"))
    )

    def search_shard(shard: pa.Table) -> pa.Table:
        return _find_repeated_intervals(shard, window_words)

    sharded = extracted.withColumn(
        "shard", F.pmod(F.xxhash64("anchor"), F.lit(num_shards))
    )
    return sharded.groupBy("shard").applyInArrow(search_shard, _INTERVALS_SCHEMA)


def _find_repeated_intervals(shard: pa.Table, window_words: int) -> pa.Table:
    """Index a shard and query it with its own passages for maximal matches of at least ``window_words`` words.

    A passage is queried once for its first document and once for all later documents, which share
    the same matches, so the cost does not grow with the number of copies.
    """
    word_lists = pc.split_pattern(shard["words"].combine_chunks(), " ")
    symbols = word_lists.flatten().dictionary_encode().indices.to_numpy() + 1
    offsets = word_lists.offsets.to_numpy().astype(np.int64)
    anchors, first_ranks, last_ranks = (
        shard[name].to_numpy() for name in ("anchor", "first", "last")
    )
    index = FMIndex(symbols, offsets, first_ranks)

    # Skip the first-document query for each anchor's earliest passage, which has nothing earlier to match.
    order = np.lexsort((first_ranks, anchors))
    later_rows = order[1:][anchors[order[1:]] == anchors[order[:-1]]]
    duplicated_rows = np.flatnonzero(first_ranks < last_ranks)
    query_rows = np.concatenate([later_rows, duplicated_rows])
    query_ranks = np.concatenate([first_ranks[later_rows], last_ranks[duplicated_rows]])
    query_sizes = np.diff(offsets)[query_rows]
    query_offsets = sizes_to_offsets(query_sizes)
    match_lengths = index.matching_statistics(
        symbols[concat_ranges(offsets[query_rows], query_sizes)],
        query_offsets,
        query_ranks,
    )

    peaks = np.flatnonzero(
        (match_lengths >= window_words) & (np.diff(match_lengths, append=0) <= 0)
    )
    query_indices = np.searchsorted(query_offsets, peaks, "right") - 1
    ends = peaks + 1 - query_offsets[query_indices]
    passages = {
        name: shard[name].take(query_rows[query_indices])
        for name in (*_PASSAGE_KEY, "first")
    }
    return pa.table(
        {
            **passages,
            "for_first": query_indices < len(later_rows),
            "begin": ends - match_lengths[peaks],
            "end": ends,
        }
    )


def _compute_anchors(word_hashes: np.ndarray, window_words: int) -> np.ndarray:
    """Return the minimum n-gram hash of each sliding window, where n is a third of the window size."""
    ngram_size = max(1, window_words // 3)
    min_hashes = mix64(ngram_hashes(word_hashes, ngram_size))
    covered = ngram_size
    while covered < window_words:
        step = min(covered - ngram_size + 1, window_words - covered)
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        covered = covered + step
    return min_hashes.view(np.int64)


def _passages(texts: pa.Array, window_words: int) -> pa.Array:
    words = Words.of(texts)
    window_starts = words.ngram_starts(window_words)
    anchors = _compute_anchors(words.hashes(), window_words)[window_starts]
    is_run_start = np.diff(anchors, prepend=0) != 0
    is_run_start[
        np.searchsorted(window_starts, words.first[:-1][words.counts >= window_words])
    ] = True
    # Periodic text can keep the same anchor indefinitely, so split long runs as well.
    run_starts = np.flatnonzero(is_run_start)
    passages_per_run = -(
        -np.diff(run_starts, append=len(window_starts)) // window_words
    )
    first_windows = np.repeat(
        run_starts, passages_per_run
    ) + window_words * concat_ranges(0, passages_per_run)
    return _places(
        words,
        window_starts[first_windows],
        np.diff(first_windows, append=len(window_starts)) + window_words - 1,
        anchors[first_windows],
    )


def _locate_single_windows(
    texts: pa.Array, window_words: int, skew_mask: np.ndarray
) -> pa.Array:
    words = Words.of(texts)
    starts = words.ngram_starts(window_words)
    hashes = words.hashes()
    starts = starts[
        skew_mask[_compute_anchors(hashes, window_words)[starts] % _ANCHOR_CLASSES]
    ]
    return _places(
        words,
        starts,
        np.full(len(starts), window_words),
        ngram_hashes(hashes, window_words).view(np.int64)[starts],
    )


def _places(
    words: Words, starts: np.ndarray, lengths: np.ndarray, anchors: np.ndarray
) -> pa.Array:
    """Build a list of passage locations for each text. Digests only need to be unique within an anchor."""
    digests = np.fromiter(
        map(xxhash.xxh3_64_intdigest, words.joined(starts, starts + lengths)), np.uint64
    )
    fields = [
        starts - words.first[words.text_of(starts)],
        lengths,
        anchors,
        digests.view(np.int64),
    ]
    locations = pa.StructArray.from_arrays(fields, ["start", "length", *_PASSAGE_KEY])
    return pa.ListArray.from_arrays(np.searchsorted(starts, words.first), locations)


def _extract_passages(texts: pa.Array, wanted: pa.Array) -> pa.Array:
    words = Words.of(texts)
    passages = wanted.flatten()
    counts = wanted.value_lengths().to_numpy()
    starts = np.repeat(words.first[:-1], counts) + passages.field("start").to_numpy()
    passage_texts = pa.array(
        words.joined(starts, starts + passages.field("length").to_numpy()), pa.binary()
    )
    field_names = [*_PASSAGE_KEY, "last"]
    extracted = pa.StructArray.from_arrays(
        [*map(passages.field, field_names), passage_texts], [*field_names, "words"]
    )
    return pa.ListArray.from_arrays(sizes_to_offsets(counts), extracted)


def _remove_words(texts: pa.Array, spans: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    whitespace_mask = is_whitespace(data)
    after_separator = np.insert(whitespace_mask, 0, True)
    after_separator[offsets] = True
    word_starts = np.flatnonzero(after_separator[:-1] & ~whitespace_mask)
    first_words = np.searchsorted(word_starts, offsets)

    results = []
    for row, row_spans in enumerate(spans.to_pylist()):
        merged = _merge_spans(row_spans or [])
        word_offsets = np.append(
            word_starts[first_words[row] : first_words[row + 1]], offsets[row + 1]
        )
        boundaries = [
            offsets[row],
            *(
                word_offsets[word_index]
                for span in merged
                for word_index in span.values()
            ),
            offsets[row + 1],
        ]
        cleaned_text = b"".join(
            data[start:stop] for start, stop in zip(boundaries[::2], boundaries[1::2])
        )
        num_removed = sum(span["end"] - span["start"] for span in merged)
        results.append(
            {
                "n_words": len(word_offsets) - 1,
                "n_removed": num_removed,
                "spans": merged,
                "text": cleaned_text,
            }
        )
    return pa.array(results)


def _merge_spans(spans: list[dict[str, int]]) -> list[dict[str, int]]:
    merged: list[dict[str, int]] = []
    for span in sorted(spans, key=lambda span: span["start"]):
        if merged and span["start"] <= merged[-1]["end"]:
            merged[-1]["end"] = max(merged[-1]["end"], span["end"])
        else:
            merged.append(span)
    return merged
