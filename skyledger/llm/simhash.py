"""SimHash near-duplicate detection that finds similar fingerprints by intersecting their Hamming balls."""

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skyledger.llm.components import connected_components
from skyledger.llm.documents import (
    KEY_COLUMNS,
    rank_to_id,
    key_columns,
    unpack_row,
    pack_row,
)
from skyledger.llm.text import Words, sizes_to_offsets, concat_ranges, make_text_udf
from skyledger.operators.joins import lookup_join, split_by_keys
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import spread

SHINGLE_WORDS = 3
MAX_DISTANCE = 2

_SEED = 42


def near_duplicate_groups(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for every row.

    Rows are connected if their fingerprints differ in at most ``max_distance`` bits, and ``component_id``
    is the smallest id in the connected component. Null and empty texts have fingerprint 0 and are matched
    like any other. Duplicate rows are all returned. Null ids sort last, so ``component_id`` is null only
    if the component has no other id. Empty input returns no rows. Each text is processed in memory, using
    about 25 times its size. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return _with_representatives(docs, shingle_words, max_distance).select(
        rank_to_id("doc_rank").alias("doc_id"),
        "fingerprint",
        rank_to_id("leader.doc_rank").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Keep exactly one row from each of the ``near_duplicate_groups``, with all columns unchanged.

    The row with the smallest id is kept. Ties are broken by text hash, then arbitrarily among rows with
    the same id and text. The texts of retained rows with a unique key are not shuffled.
    """
    members = _with_representatives(docs, shingle_words, max_distance).withColumn(
        "leads", F.struct(*KEY_COLUMNS) == F.col("leader")
    )
    duplicate_keys = materialize(
        members.groupBy(*KEY_COLUMNS, "leads").count().filter("count > 1 OR NOT leads")
    )
    candidates, unique_docs = split_by_keys(
        docs.select(pack_row(), *key_columns()), duplicate_keys, KEY_COLUMNS
    )
    deduplicated = candidates.join(
        duplicate_keys.filter("NOT leads"), KEY_COLUMNS, "left_anti"
    ).dropDuplicates(KEY_COLUMNS)
    return unpack_row(deduplicated.unionByName(unique_docs))


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: a bit is set if it is set in the XXH64 of more than half of the text's shingles.

    ASCII letters are lowercased first. A text with fewer than ``shingle_words`` words forms a single shingle.
    """
    return make_text_udf(
        lambda texts: _compute_fingerprints(texts, shingle_words), "bigint"
    )(text)


def find_near_duplicate_pairs(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Return (``fingerprint``, ``hub``) edges that connect all distinct fingerprints within ``max_distance``.

    Two fingerprints are within distance d if and only if some variant is within ceil(d / 2) of one and
    floor(d / 2) of the other. Each fingerprint is therefore exploded into its Hamming ball of variants.
    For each variant, the smallest fingerprint within the inner radius is the hub, and the others pair with
    it. This gives the same connected components as all pairs would. The number of rows per variant is
    bounded by the size of a ball.
    """
    inner_radius = max_distance // 2
    outer_radius = (max_distance + 1) // 2
    masks = [
        sum(1 << bit for bit in bits)
        for count in range(outer_radius + 1)
        for bits in combinations(range(64), count)
    ]
    flips = F.explode(F.lit(np.array(masks, np.uint64).view(np.int64)))
    variants = spread(fingerprints, "fingerprint").select(
        "fingerprint", flips.alias("flips")
    )
    variants = variants.selectExpr("fingerprint ^ flips AS variant", "flips")
    fingerprint = F.expr("variant ^ flips")
    hub = F.min(F.when(F.bit_count("flips") <= inner_radius, fingerprint)).over(
        Window.partitionBy("variant")
    )
    pairs = (
        variants.select(fingerprint.alias("fingerprint"), hub.alias("hub"))
        .filter("fingerprint != hub")
        .distinct()
    )
    return pairs.filter(F.bit_count(F.expr("fingerprint ^ hub")) <= max_distance)


def _with_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    """Return each row's key, fingerprint and ``leader``, the smallest key in its connected component."""
    fingerprinted = materialize(
        docs.select(*key_columns(), simhash("text", shingle_words).alias("fingerprint"))
    )
    # Deduplicate first, so the pair search and connected components only process distinct fingerprints.
    distinct = materialize(
        fingerprinted.groupBy("fingerprint").agg(
            F.min(F.struct(*KEY_COLUMNS)).alias("first")
        )
    )
    components = connected_components(
        find_near_duplicate_pairs(distinct.select("fingerprint"), max_distance)
    )
    with_roots = distinct.join(
        components.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
    )
    with_roots = materialize(
        with_roots.withColumn("root", F.coalesce("root", "fingerprint"))
    )
    representatives = with_roots.groupBy("root").agg(F.min("first").alias("leader"))
    representative_lookup = lookup_join(
        with_roots, representatives, ["root"], "fingerprint"
    ).select("fingerprint", "leader")
    return lookup_join(
        fingerprinted, representative_lookup, ["fingerprint"], "doc_rank"
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words = Words.of(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, shingle_words)
    counts = np.where(widths > 0, words.counts - widths + 1, 0)
    starts = concat_ranges(words.first[:-1], counts)
    shingles = words.joined(starts, starts + np.repeat(widths, counts))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), np.uint64, len(starts)
    )

    non_empty = np.flatnonzero(counts)
    shingle_offsets = sizes_to_offsets(counts)[non_empty]
    fingerprints = np.zeros(len(texts), np.uint64)
    for bit in range(64):
        votes = np.add.reduceat((hashes >> bit) & 1, shingle_offsets)
        fingerprints[non_empty] |= (2 * votes > counts[non_empty]).astype(
            np.uint64
        ) << bit
    return pa.array(fingerprints.view(np.int64))
