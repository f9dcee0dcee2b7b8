"""Seed-and-extend benchmark decontamination: find candidates by rare word pairs, then score them by alignment."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.alignment import MATCH
from skyledger.llm.benchmark_index import BenchmarkIndex, build_hash_filter
from skyledger.llm.documents import KEY_COLUMNS, key_columns, unpack_row, pack_row
from skyledger.llm.seeds import (
    HITS_TYPE,
    SeedTable,
    Sensitivity,
    hash_word_pairs,
    word_splitter,
)
from skyledger.llm.text import sizes_to_offsets, slices_by_size, make_text_udf
from skyledger.operators.batches import cache_per_worker
from skyledger.operators.joins import lookup_join, tiled_join
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import spread

BLOCK_BYTES = 4 * 2**20

_WORDS_PER_PART = 2**15
_ROW_KEY_SQL = "doc_rank ^ text_hash"
_MATCH_SQL = (
    f"struct(item_id, score, score / ({MATCH} * n_words) AS similarity, start, end)"
)


def find_contamination(
    docs: DataFrame,
    index: BenchmarkIndex,
    *,
    list_members: bool = False,
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Search each full ``text`` and add ``matches`` (benchmark items) and ``shared`` (passages common to many items).

    Words are lowercased runs of letters and digits, so matching ignores case, punctuation and spacing.
    In scripts without spaces, such as Chinese, Japanese and Thai, each character with its marks is one word.
    A match contains the item id, the best alignment score, its ``similarity`` (1 for a verbatim copy of the
    whole item) and its word range in the document. Ties go to the first alignment.

    A shared passage contains its ``entry`` in ``index.members``, the number of items containing it (``n_items``),
    its score and its range. It is aligned and reported once for all those items. With ``list_members``,
    each item whose score threshold is met is also included in ``matches``. Both arrays are sorted.

    A benchmark with up to ``block_bytes`` of text is broadcast and matched map-side. A larger one
    stays distributed and is joined to the corpus on seed. Both strategies give the same result.

    Null and empty texts never match, nor do single-word items or items too short and common to rule out chance.
    Duplicate items count once, and item ids may be null. Every row of ``docs`` is returned regardless of its id,
    and empty input gives empty output. Each text is loaded in full and needs about 20 times its size in memory.
    Other columns pass through; existing ``matches`` and ``shared`` columns are replaced.
    """
    hits = _hits(docs, index, block_bytes)
    members = index.members if list_members else index.members.filter("NOT is_shared")
    item_hits = tiled_join(hits, members, ["entry"], (_ROW_KEY_SQL, "item_id"))
    best_match = F.expr(
        f"min_by({_MATCH_SQL}, struct(-score, end, -start, n_words)) AS match"
    )
    matches = (
        item_hits.filter("score >= IF(is_rare, min_score, plain_score)")
        .groupBy(*KEY_COLUMNS, "item_id")
        .agg(best_match)
    )
    item_counts = materialize(
        index.members.filter("is_shared")
        .groupBy("entry")
        .agg(F.count("*").alias("n_items"))
    )
    passage = F.struct("entry", "n_items", "score", "start", "end").alias("passage")
    shared = lookup_join(hits, item_counts, ["entry"], _ROW_KEY_SQL, "inner").select(
        *KEY_COLUMNS, passage
    )

    array_columns = {"matches": "match", "shared": "passage"}
    grouped = matches.unionByName(shared, allowMissingColumns=True).groupBy(
        *KEY_COLUMNS
    )
    per_row = materialize(
        grouped.agg(
            *[
                F.sort_array(F.collect_list(element)).alias(name)
                for name, element in array_columns.items()
            ]
        )
    )
    joined = docs.select(pack_row(), *key_columns()).join(per_row, KEY_COLUMNS, "left")
    return unpack_row(
        joined, **{name: F.coalesce(name, F.array()) for name in array_columns}
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    sensitivity: Sensitivity = Sensitivity(),
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Return the rows in which ``find_contamination`` finds nothing, with their columns unchanged.

    When the benchmark is broadcast, this is a plain filter and no text is shuffled.
    """
    index = BenchmarkIndex.build(benchmark, docs, sensitivity)
    if index.text_bytes <= block_bytes:
        return docs.filter(F.size(_search_by_broadcast(index.entries)) == 0)
    return unpack_row(
        docs.select(pack_row(), *key_columns()).join(
            _hits(docs, index, block_bytes), KEY_COLUMNS, "left_anti"
        )
    )


def _hits(docs: DataFrame, index: BenchmarkIndex, block_bytes: int) -> DataFrame:
    """Return the row key and alignment for each matching (row, entry) pair, possibly more than once."""
    texts = docs.select(*key_columns(), "text")
    if index.text_bytes <= block_bytes:
        return materialize(
            texts.select(*KEY_COLUMNS, F.inline(_search_by_broadcast(index.entries)))
        )
    passages = index.entries.filter("is_shared")
    items = index.entries.filter("NOT is_shared")
    if passages.isEmpty():
        return materialize(_search_by_join(texts, items))
    shared_hits = materialize(_search_by_join(texts, passages))
    with_thresholds = lookup_join(
        shared_hits,
        passages.select("entry", "all_min_score", "all_plain_score"),
        ["entry"],
        _ROW_KEY_SQL,
        "inner",
    )
    qualifying_hits = with_thresholds.filter(
        "score >= IF(is_rare, all_min_score, all_plain_score)"
    )
    resolved = materialize(
        qualifying_hits.groupBy(*KEY_COLUMNS).agg(
            F.collect_set("entry").alias("settled")
        )
    )
    return materialize(shared_hits.unionByName(_search_by_join(texts, items, resolved)))


def _search_by_broadcast(entries: DataFrame) -> Column:
    get_splitter = cache_per_worker(entries.sparkSession, word_splitter)
    get_table = cache_per_worker(entries.sparkSession, SeedTable, entries.toArrow())
    return make_text_udf(
        lambda texts: pa.array(get_table().search(get_splitter()(texts))), HITS_TYPE
    )("text")


def _search_by_join(
    docs: DataFrame, entries: DataFrame, resolved: DataFrame | None = None
) -> DataFrame:
    """Join each document to the entries it shares enough seeds with, and search for them in bounded chunks.

    ``resolved`` maps row keys to the shared passages whose score in that row already matches all their items.
    """
    get_splitter = cache_per_worker(docs.sparkSession, word_splitter)

    def search(
        texts: pa.Array, candidates: pa.Array, sizes: pa.Array, passages: pa.Array
    ) -> pa.Array:
        hits = []
        for rows in slices_by_size(sizes.to_numpy(), _WORDS_PER_PART):
            chunk_entries = pa.Table.from_struct_array(candidates[rows].flatten())
            _, unique_idx = np.unique(
                chunk_entries["entry"].to_numpy(), return_index=True
            )
            hits += SeedTable(chunk_entries.take(unique_idx)).search(
                get_splitter()(texts[rows]), passages[rows].to_pylist()
            )
        return pa.array(hits)

    pairs = lookup_join(
        _find_candidate_pairs(docs, entries, resolved),
        entries,
        ["entry"],
        _ROW_KEY_SQL,
        "inner",
    )
    n_words = F.sum(F.size("words"))
    chunks = pairs.withColumn(
        "part",
        F.floor(
            n_words.over(Window.partitionBy(KEY_COLUMNS).orderBy("entry"))
            / _WORDS_PER_PART
        ),
    )
    aggs = F.collect_list(F.struct(*entries.columns)).alias("held"), n_words.alias(
        "size"
    )
    search_input = spread(
        docs.join(
            _with_resolved_passages(
                chunks.groupBy(*KEY_COLUMNS, "part").agg(*aggs), resolved
            ),
            KEY_COLUMNS,
        ),
        *KEY_COLUMNS,
        "part",
    )
    return search_input.select(
        *KEY_COLUMNS,
        F.inline(make_text_udf(search, HITS_TYPE)("text", "held", "size", "settled")),
    )


def _with_resolved_passages(df: DataFrame, resolved: DataFrame | None) -> DataFrame:
    df = (
        df.join(resolved, KEY_COLUMNS, "left")
        if resolved
        else df.withColumn("settled", F.lit(None))
    )
    return df.withColumn(
        "settled", F.coalesce("settled", F.array().cast("array<bigint>"))
    )


def _find_candidate_pairs(
    docs: DataFrame, entries: DataFrame, resolved: DataFrame | None
) -> DataFrame:
    """Return the (row key, ``entry``) pairs whose common seeds reach the entry's weight threshold."""
    explode_seeds_sql = (
        "inline(arrays_zip(seeds, weights, covers)) AS (seed, weight, cover)"
    )
    entry_seeds = materialize(entries.selectExpr("entry", "needed", explode_seeds_sql))
    get_splitter = cache_per_worker(docs.sparkSession, word_splitter)
    might_contain = build_hash_filter(entry_seeds.select("seed"))

    def extract_seeds(texts: pa.Array) -> pa.Array:
        words = get_splitter()(texts)
        positions, _, seeds = hash_word_pairs(
            words.hashes().view(np.int64), words.first
        )
        candidate_idx = np.flatnonzero(might_contain(seeds))
        offsets = sizes_to_offsets(
            np.bincount(words.text_of(positions[candidate_idx]), minlength=len(texts))
        )
        return pa.ListArray.from_arrays(
            offsets, seeds[candidate_idx[np.argsort(positions[candidate_idx])]]
        )

    seeds = F.explode(
        F.array_distinct(make_text_udf(extract_seeds, "array<bigint>")("text"))
    )
    doc_seeds = docs.select(*KEY_COLUMNS, seeds.alias("seed"))
    join_keys = ["seed", "cover"] if resolved else ["seed"]
    if resolved:
        with_covers = lookup_join(
            doc_seeds,
            materialize(entry_seeds.select(*join_keys).distinct()),
            ["seed"],
            _ROW_KEY_SQL,
            "inner",
        )
        doc_seeds = (
            _with_resolved_passages(with_covers, resolved)
            .filter("NOT array_contains(settled, cover)")
            .drop("settled")
        )
    seed_matches = tiled_join(
        doc_seeds, entry_seeds, join_keys, (_ROW_KEY_SQL, "entry")
    )
    pairs = seed_matches.groupBy(*KEY_COLUMNS, "entry").agg(
        F.expr("sum(weight) >= max(needed) AS is_enough")
    )
    return materialize(pairs.filter("is_enough").drop("is_enough"))
