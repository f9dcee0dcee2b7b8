"""Spelling variant detection: map each rare word to a much more frequent word at edit distance 1.

Two words one edit apart share the prefix before the edit and the suffix after it. The vocabulary is therefore
blocked on a length, a position range and the characters outside that range. Each block handles the pairs
whose first difference falls within its range. Spark sorts the blocks, and ``SortedList`` scans them.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import ascii_lower
from skyledger.llm.sorted_scan import SortedList
from skyledger.llm.text import CHUNK_BYTES
from skyledger.operators.joins import lookup_join
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import spread

MIN_LENGTH = 6
BLOCK_WORDS = 4_096

_LETTER = r"[A-Za-zÀ-ÿ]"
_WORDS_PER_SCAN = 2**16
_NEAR_SCHEMA = (
    "word string, n bigint, n_near bigint, commonest string, commonest_n bigint"
)


def extract_words(docs: DataFrame, min_length: int = MIN_LENGTH) -> DataFrame:
    """Return ``doc_id`` and ``word`` for each maximal run of at least ``min_length`` Latin-1 letters.

    Only ASCII letters are lowercased. Null and empty texts yield no words, duplicate rows each count, and
    other columns are ignored. Texts over a megabyte are first chunked at word boundaries to avoid building
    a single array of all their words.
    """
    # Use a possessive quantifier: otherwise Java's counted repetition takes a stack frame per surrogate pair.
    chunks = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{CHUNK_BYTES}}}+{_LETTER}*"), 0
    )
    parts = F.explode(
        F.when(F.octet_length("text") > CHUNK_BYTES, chunks).otherwise(F.array("text"))
    )
    runs = F.explode(
        F.regexp_extract_all("part", F.lit(f"{_LETTER}{{{max(min_length, 1)},}}"), 0)
    )
    matches = docs.select("doc_id", parts.alias("part")).select(
        "doc_id", runs.alias("run")
    )
    return matches.select("doc_id", ascii_lower("run").alias("word"))


def group_variants(
    occurrences: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    min_count: int = 5,
    dominance: int = 5,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Aggregate ``word`` occurrences into ``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n``.

    The vocabulary contains words of at least ``min_length`` code points that occur ``n >= min_count``
    times. Two words are neighbours if they differ by exactly one inserted, deleted or substituted code
    point, and ``n_near`` is a word's neighbour count. ``form`` is its most frequent neighbour, with ties
    broken by code-point order, provided that neighbour's count ``form_n`` is at least ``dominance * n``;
    otherwise both are null. ``root`` is the end of the chain of forms, or the word itself if it has no form.

    Null and empty words are dropped, there is no maximum word length, and other columns are ignored.
    Empty input returns no rows. ``block_words`` limits the work per task and does not affect the result.
    """
    if dominance <= 1:
        raise ValueError(
            "a form must be commoner than its variants, so dominance must exceed 1"
        )
    words = occurrences.select("word").filter(F.length("word") >= max(min_length, 1))
    vocabulary = materialize(
        words.groupBy("word")
        .agg(F.count("*").alias("n"))
        .filter(F.col("n") >= min_count)
    )
    is_dominant = F.col("commonest_n") >= dominance * F.col("n")
    form_columns = {
        "form": F.when(is_dominant, F.col("commonest")),
        "form_n": F.when(is_dominant, F.col("commonest_n")),
    }
    variants = materialize(
        find_near_words(vocabulary, block_words)
        .withColumns(form_columns)
        .drop("commonest", "commonest_n")
    )
    with_roots = lookup_join(variants, _resolve_roots(variants), ["form"], "word")
    return with_roots.select(
        "word",
        "form",
        F.coalesce("root", "form", "word").alias("root"),
        "n",
        "n_near",
        "form_n",
    )


def find_near_words(vocabulary: DataFrame, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Add each distinct word's neighbour count ``n_near`` and most frequent neighbour (``commonest``, ``commonest_n``).

    Pairs are aggregated in the task that finds them, so they are never shuffled.
    """
    blocks = build_vocabulary_blocks(vocabulary, block_words)
    partial_stats = (
        spread(blocks, "block")
        .sortWithinPartitions("block", "core")
        .mapInArrow(_scan_blocks, _NEAR_SCHEMA)
    )
    all_words = partial_stats.unionByName(
        vocabulary.withColumn("n_near", F.lit(0)), allowMissingColumns=True
    )
    most_frequent = F.expr(
        "min_by(commonest, struct(-coalesce(commonest_n, 0), commonest)) AS commonest"
    )
    aggregations = (
        F.sum("n_near").alias("n_near"),
        most_frequent,
        F.max("commonest_n").alias("commonest_n"),
    )
    return all_words.groupBy("word", "n").agg(*aggregations)


def build_vocabulary_blocks(vocabulary: DataFrame, block_words: int) -> DataFrame:
    """Assign each word to its blocks, with ``core`` holding the substring in the block's position range.

    A word is blocked at its own length, as a query (``asks``), and as a candidate for words one character
    shorter. Ranges are halved until no block exceeds ``block_words`` words. A single-position range cannot
    be split, but its block is bounded by the alphabet size.
    """
    with_sizes = vocabulary.selectExpr(
        "word", "n", "explode(array(length(word), length(word) - 1)) AS size"
    )
    to_split = with_sizes.selectExpr("*", "0 AS start", "size AS stop")
    completed = []
    while True:
        entries = _split_into_halves(to_split)
        block_sizes = entries.filter("stop - start > 1").groupBy("block").count()
        oversized_blocks = materialize(
            block_sizes.filter(F.col("count") > block_words).select("block")
        )
        if oversized_blocks.isEmpty():
            break
        completed.append(
            lookup_join(entries, oversized_blocks, ["block"], "word", "left_anti")
        )
        to_split = materialize(
            lookup_join(entries, oversized_blocks, ["block"], "word", "left_semi")
        )
    core = "substr(word, start + 1, stop - start + length(word) - size) AS core"
    columns = [
        "block",
        core,
        "word",
        "n",
        "length(word) = size AS asks",
        "stop = size AS reaches_end",
    ]
    return reduce(DataFrame.unionByName, completed, entries).selectExpr(*columns)


def _split_into_halves(entries: DataFrame) -> DataFrame:
    midpoint = "shiftright(start + stop, 1)"
    halves = f"inline(array(struct(start, {midpoint} AS stop), struct({midpoint} AS start, stop)))"
    block_key = "concat_ws(' ', size, start, stop, left(word, start) || right(word, size - stop)) AS block"
    return (
        entries.selectExpr("word", "n", "size", halves)
        .filter("start < stop")
        .selectExpr("*", block_key)
    )


def _scan_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Scan sorted blocks in bulk, buffering the last block because it may continue in the next batch."""
    buffer: list[pa.RecordBatch] = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= _WORDS_PER_SCAN:
            entries = pa.concat_batches(buffer)
            last_block_start = pc.index(entries["block"], entries["block"][-1]).as_py()
            yield _scan(entries[:last_block_start])
            buffer = [entries[last_block_start:]]
    if buffer:
        yield _scan(pa.concat_batches(buffer))


def _scan(entries: pa.RecordBatch) -> pa.RecordBatch:
    block_ids = entries["block"].dictionary_encode().indices.to_numpy()
    has_candidates = np.bincount(block_ids)[block_ids] > 1
    entries, is_block_start = (
        entries.filter(has_candidates),
        np.diff(block_ids[has_candidates], prepend=-1) != 0,
    )
    is_query, reaches_end = (
        entries[name].to_numpy(zero_copy_only=False) for name in ("asks", "reaches_end")
    )
    pairs = SortedList(entries["core"], is_block_start).near(np.flatnonzero(is_query))
    # Cores that differ only by an appended character first differ beyond the range, so another block handles them.
    in_range = ~pairs.appends | reaches_end[pairs.query]
    query = pairs.query[in_range]
    match = pairs.match[in_range]
    word_rows = np.append(query, match[~is_query[match]])
    neighbour_rows = np.append(match, query[~is_query[match]])

    frequency_order = pc.sort_indices(
        entries, [("n", "descending"), ("word", "ascending")]
    ).to_numpy()
    best_rank = np.full(len(entries), len(entries))
    counts = np.bincount(word_rows, minlength=len(entries))
    np.minimum.at(best_rank, word_rows, np.argsort(frequency_order)[neighbour_rows])
    rows = np.flatnonzero(counts)
    vocabulary = entries.select(["word", "n"])
    columns = [
        *vocabulary.take(rows).columns,
        counts[rows],
        *vocabulary.take(frequency_order[best_rank[rows]]).columns,
    ]
    return pa.record_batch(columns, ["word", "n", "n_near", "commonest", "commonest_n"])


def _resolve_roots(variants: DataFrame) -> DataFrame:
    """Resolve the ``root`` of each ``form`` that itself has a form. Pointer jumping doubles the hops each iteration."""
    edges = variants.filter("form IS NOT NULL").selectExpr(
        "word AS form", "form AS root"
    )
    edges = materialize(
        edges.join(edges.selectExpr("root AS form").distinct(), "form", "left_semi")
    )
    while True:
        next_hops = materialize(
            lookup_join(
                edges,
                edges.selectExpr("form AS root", "root AS further"),
                ["root"],
                "form",
            )
        )
        if next_hops.filter("further IS NOT NULL").isEmpty():
            return edges
        edges = next_hops.selectExpr("form", "coalesce(further, root) AS root")
