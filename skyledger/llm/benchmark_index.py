"""Benchmark index for decontamination: each item's words, their rarity in the corpus, and alignment seeds.

Items often share a template or reading passage. To avoid aligning a document that contains it against
each of those items, text shared by many items is indexed as a separate entry that represents them all.
This applies only if the passage match meets every item's threshold; otherwise each item is searched for in full.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from skyledger.functions.columns import ordered_list
from skyledger.llm.alignment import MATCH, MISMATCH
from skyledger.llm.seeds import (
    MASKED,
    UNCOVERED,
    Sensitivity,
    whole_words,
    hash_word_pairs,
    word_splitter,
)
from skyledger.llm.text import (
    WORD_BREAK,
    iter_bounded_chunks,
    sizes_to_offsets,
    make_text_udf,
)
from skyledger.operators.batches import cache_per_worker
from skyledger.operators.dedupe import top_per_group
from skyledger.operators.joins import lookup_join, tiled_join
from skyledger.sources.scratch import materialize

#: Seeds that occur in more entries than this are moved to those entries' shared passages.
MAX_ENTRIES_PER_SEED = 16

# Smoothing term added to the corpus word count, since a small corpus cannot show that a word is common.
_UNSEEN_WORDS = 2**16
# Maximum covering passages per seed. For items of any other passage, the seed is searched in every document.
_MAX_COVERS = 64
_SLOT_BITS = 26
_THRESHOLD_COLUMNS = ["min_score", "plain_score", "rare_bits"]
_SEED_FIELDS = "seeds: array<bigint>, weights: array<int>"


@dataclass(frozen=True)
class BenchmarkIndex:
    """The ``entries`` to search for, and the ``members`` table that maps them to benchmark items.

    An entry is an item or a shared passage. ``members`` has one row per ``entry`` and item, with the
    ``item_id``, the entry's ``is_shared`` flag, the item's ``n_words``, and two alignment score thresholds:
    ``min_score`` for matches on rare text and ``plain_score`` for all other matches.
    """

    entries: DataFrame
    members: DataFrame
    text_bytes: int

    @classmethod
    def build(
        cls,
        benchmark: DataFrame,
        docs: DataFrame,
        sensitivity: Sensitivity = Sensitivity(),
    ) -> "BenchmarkIndex":
        """Index the distinct (``item_id``, ``text``) rows, using word frequencies from all of ``docs``."""
        items = materialize(_split(benchmark))
        scored_items = materialize(
            _with_thresholds(items, _word_counts(docs, items), sensitivity)
        )
        members = scored_items.selectExpr(
            "entry", "item_id", "size(words) AS n_words", "min_score", "plain_score"
        )
        seeded = _with_seeds(scored_items, sensitivity)
        members = members.withColumns(
            {"is_shared": F.lit(False), "item": F.col("entry")}
        )
        levels = [(seeded, members, seeded)]
        if not sensitivity.exact:
            levels = _build_passage_levels(seeded, members, sensitivity)
        entries, members, seeded = (
            reduce(DataFrame.unionByName, dfs) for dfs in zip(*levels)
        )
        entries = (
            _with_covered_seeds(entries, members, seeded)
            if len(levels) > 1
            else _with_default_covers(entries)
        )
        return cls(
            entries,
            members.drop("item"),
            items.agg(F.sum("text_bytes")).first()[0] or 0,
        )


def build_hash_filter(hashes: DataFrame) -> Callable[[np.ndarray], np.ndarray]:
    """Build a fixed-size bitmap membership filter from a single column of hashes.

    Like a Bloom filter, it has no false negatives and rejects most other values, so they need not be shuffled.
    """
    slots = hashes.select(
        F.shiftrightunsigned(hashes[0], 64 - _SLOT_BITS).cast("int").alias("slot")
    )
    cells = slots.groupBy(F.expr("slot div 64 AS cell")).agg(
        F.expr("bit_or(shiftleft(1L, slot % 64)) AS bits")
    )

    def build_bitmap(nonzero_cells: pa.Table) -> np.ndarray:
        bits = np.zeros(2**_SLOT_BITS // 64, np.int64)
        bits[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
        return bits

    get_bitmap = cache_per_worker(hashes.sparkSession, build_bitmap, cells.toArrow())

    def might_contain(values: np.ndarray) -> np.ndarray:
        slot = (values.view(np.uint64) >> (64 - _SLOT_BITS)).view(np.int64)
        return ((get_bitmap()[slot >> 6] >> (slot & 63)) & 1).astype(bool)

    return might_contain


def _make_row_udf(
    row_func: Callable[..., object], result_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that applies ``row_func`` to each row, passing array values as NumPy arrays."""
    arrow_type = to_arrow_type(DataType.fromDDL(result_type))

    def apply(*columns: pa.Array) -> pa.Array:
        return pa.array(
            map(
                row_func, *(column.to_numpy(zero_copy_only=False) for column in columns)
            ),
            arrow_type,
        )

    # Mark the UDF nondeterministic so the optimizer does not inline it into a filter and evaluate it twice.
    return F.arrow_udf(apply, result_type).asNondeterministic()


def _split(benchmark: DataFrame) -> DataFrame:
    get_splitter = cache_per_worker(benchmark.sparkSession, word_splitter)

    def tokenize(texts: pa.Array) -> pa.Array:
        words = get_splitter()(texts)
        hashes = pa.ListArray.from_arrays(words.first, words.hashes().view(np.int64))
        return pa.StructArray.from_arrays(
            [hashes, whole_words(texts, words)], ["words", "whole_words"]
        )

    tokenized = make_text_udf(
        tokenize, "struct<words: array<bigint>, whole_words: double>"
    )("text")
    items = (
        benchmark.select(F.col("item_id").cast("bigint"), "text")
        .distinct()
        .withColumn("described", tokenized)
    )
    keyed = items.withColumns(
        {"entry": F.xxhash64("item_id", "text"), "text_bytes": F.octet_length("text")}
    )
    return keyed.select("entry", "item_id", "text_bytes", "described.*")


def _word_counts(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Count corpus occurrences (``uses``) of each benchmark ``word``. The ``MASKED`` row holds the corpus total."""
    get_splitter = cache_per_worker(docs.sparkSession, word_splitter)
    vocab_filter = build_hash_filter(items.select(F.explode("words")))

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts, _ in (
            chunk
            for batch in batches
            for chunk in iter_bounded_chunks(batch["text"], WORD_BREAK)
        ):
            words, counts = map(
                np.asarray,
                pc.value_counts(
                    get_splitter()(texts).hashes().view(np.int64)
                ).flatten(),
            )
            mask, total = vocab_filter(words), counts.sum()
            yield pa.record_batch(
                {
                    "word": np.append(words[mask], MASKED),
                    "uses": np.append(counts[mask], total),
                }
            )

    partial_counts = (
        docs.select("text").dropna().mapInArrow(count_words, "word bigint, uses bigint")
    )
    return materialize(partial_counts.groupBy("word").agg(F.sum("uses").alias("uses")))


def _with_thresholds(
    items: DataFrame, counts: DataFrame, sensitivity: Sensitivity
) -> DataFrame:
    """Add per-word surprisal (``bits``) and ``_THRESHOLD_COLUMNS``, dropping items that cannot reach ``min_score``."""
    total = _UNSEEN_WORDS + (counts.agg(F.max("uses")).first()[0] or 0)
    words = lookup_join(
        items.select("entry", F.posexplode("words").alias("place", "word")),
        counts,
        ["word"],
        "entry",
    )
    bits = ordered_list(
        F.expr(f"int(rint(log2({total} / (1 + coalesce(uses, 0)))))"), "place"
    )
    scored_items = items.join(words.groupBy("entry").agg(bits.alias("bits")), "entry")
    thresholds = _make_row_udf(
        sensitivity.least_scores, "struct<min_score: int, plain_score: int>"
    )("bits", "whole_words")
    rare_bits = f"{sensitivity.sure_bits} * size(words) / whole_words AS rare_bits"
    result = scored_items.withColumn("least", thresholds).selectExpr(
        "entry", "item_id", "words", "bits", "least.*", rare_bits
    )
    return result.where(f"min_score <= {MATCH} * size(words)")


def _with_seeds(entries: DataFrame, sensitivity: Sensitivity) -> DataFrame:
    seeds_udf = _make_row_udf(sensitivity.seeds, f"struct<{_SEED_FIELDS}, needed: int>")
    seeded = entries.withColumn("seeding", seeds_udf("words", "bits", "min_score"))
    return materialize(
        seeded.select("entry", "words", "bits", *_THRESHOLD_COLUMNS, "seeding.*")
    )


def _build_passage_levels(
    entries: DataFrame, members: DataFrame, sensitivity: Sensitivity
) -> list[tuple[DataFrame, DataFrame, DataFrame]]:
    """Build the entry hierarchy: items, passages shared by many items, text shared by many passages, and so on.

    Each level is a tuple of (entries with their retained seeds, members, entries with all seeds and ``level``).
    """
    levels, hot_count = [], float("inf")
    while True:
        seeded = entries.withColumn("level", F.lit(len(levels)))
        entry_seeds = entries.select("entry", F.explode("seeds").alias("seed"))
        hot_seeds = materialize(
            entry_seeds.groupBy("seed")
            .count()
            .where(F.col("count") > MAX_ENTRIES_PER_SEED)
        )
        prev_hot_count = hot_count
        hot_count = hot_seeds.agg(F.sum("count")).first()[0]
        if not hot_count or 2 * hot_count > prev_hot_count:
            return [*levels, (entries, members, seeded)]

        shared = lookup_join(
            entry_seeds, hot_seeds, ["seed"], "entry", "left_semi"
        ).groupBy("entry")
        with_shared = entries.join(
            shared.agg(F.collect_list("seed").alias("shared")), "entry", "left"
        )
        split_udf = _make_row_udf(
            _split_entry,
            f"struct<{_SEED_FIELDS}, passages: array<struct<words: array<bigint>, bits: array<int>>>>",
        )
        split_col = split_udf(
            "words",
            "bits",
            "seeds",
            "weights",
            "needed",
            "min_score",
            F.coalesce("shared", F.array()),
        )
        split_entries = materialize(
            with_shared.withColumn("own", split_col).selectExpr(
                "* EXCEPT (seeds, weights, own)", "own.*"
            )
        )
        levels.append((split_entries.select(*entries.columns), members, seeded))

        passages = split_entries.select(
            "entry", F.inline("passages"), *_THRESHOLD_COLUMNS
        ).withColumn("passage", F.xxhash64("words"))
        passages = materialize(passages.dropDuplicates(["entry", "passage"]))
        passage_members = lookup_join(
            members, passages.select("entry", "passage"), ["entry"], "item_id", "inner"
        )
        members = materialize(
            passage_members.withColumns(
                {"entry": F.col("passage"), "is_shared": F.lit(True)}
            ).drop("passage")
        )
        min_aggs = [
            F.min(name).alias(name) for name in ("words", "bits", *_THRESHOLD_COLUMNS)
        ]
        entries = _with_seeds(
            passages.groupBy(F.col("passage").alias("entry")).agg(*min_aggs),
            sensitivity,
        )


def _with_default_covers(items: DataFrame) -> DataFrame:
    default_exprs = [
        "false AS is_shared",
        "min_score AS all_min_score",
        "plain_score AS all_plain_score",
    ]
    return items.selectExpr(
        "*", *default_exprs, f"array_repeat({UNCOVERED}L, size(seeds)) AS covers"
    )


def _with_covered_seeds(
    entries: DataFrame, members: DataFrame, seeded: DataFrame
) -> DataFrame:
    """Restore item seeds that were moved to passages, since a passage alone may not meet an item's threshold.

    ``covers`` maps each restored seed to one of the item's passages. The search skips the seed in documents where
    that passage reaches its ``all_min_score`` or ``all_plain_score``, since the item is then already matched.
    """
    max_aggs = [
        F.max(name).alias(f"all_{name}") for name in ("min_score", "plain_score")
    ]
    thresholds = materialize(
        members.groupBy("entry", "is_shared").agg(
            *max_aggs, F.count("*").alias("n_items")
        )
    )
    explode_expr = "inline(arrays_zip(seeds, weights)) AS (seed, weight)"
    item_seeds, retained_seeds = (
        df.selectExpr("entry", explode_expr)
        for df in (seeded.where("level = 0"), entries)
    )
    passage_seeds = (
        seeded.where("level > 0")
        .selectExpr("entry", "level", explode_expr)
        .join(thresholds, "entry")
    )
    top_passages = top_per_group(
        passage_seeds,
        ["seed"],
        [F.desc("level"), F.desc("n_items"), "entry"],
        _MAX_COVERS,
        "place",
    )
    top_passages = materialize(top_passages.select("entry", "seed", "place"))
    candidates = tiled_join(
        members.where("is_shared").select("entry", "item"),
        top_passages,
        ["entry"],
        ("item", "seed"),
    )
    covers = (
        candidates.groupBy("item", "seed")
        .agg(F.min_by("entry", "place"))
        .toDF("entry", "seed", "cover")
    )
    moved_seeds = item_seeds.join(retained_seeds, ["entry", "seed"], "left_anti").join(
        covers, ["entry", "seed"], "left"
    )
    moved_agg = F.expr(
        f"sort_array(collect_list(struct(seed, weight, coalesce(cover, {UNCOVERED}) AS cover))) AS moved"
    )
    base_exprs = {
        "seed": "seeds",
        "weight": "weights",
        "cover": f"array_repeat({UNCOVERED}L, size(seeds))",
    }
    merged_cols = {
        f"{name}s": F.expr(f"concat({expr}, coalesce(moved.{name}, array()))")
        for name, expr in base_exprs.items()
    }
    joined = entries.join(thresholds, "entry").join(
        moved_seeds.groupBy("entry").agg(moved_agg), "entry", "left"
    )
    return materialize(joined.withColumns(merged_cols).drop("moved", "n_items"))


def _split_entry(
    words: np.ndarray,
    bits: np.ndarray,
    seeds: np.ndarray,
    weights: np.ndarray,
    needed: int,
    min_score: int,
    shared: np.ndarray,
) -> dict:
    """Split an entry into its retained ``seeds`` and ``weights`` and the ``passages`` its ``shared`` seeds cover.

    Uncovered words within a passage are masked. A seed that pairs a covered word with an uncovered one gains
    the weight of nearby shared seeds, so partially shared matches are still aligned. The entry retains all
    its seeds if splitting would make even an exact match undetectable.
    """
    left_pos, right_pos, pair_hashes = hash_word_pairs(words, np.array([0, len(words)]))
    is_shared = np.isin(pair_hashes, shared)
    is_retained = ~np.isin(seeds, shared)
    is_covered = np.isin(
        np.arange(len(words)), [left_pos[is_shared], right_pos[is_shared]]
    )
    words, bits = np.where(is_covered, words, MASKED), bits * is_covered
    passages = [
        {"words": words[span], "bits": bits[span]}
        for span in _find_covered_spans(is_covered, min_score)
    ]

    seed_indices = seeds.searchsorted(pair_hashes)
    boosted_weights = weights.copy()
    prefix_sums = sizes_to_offsets(
        np.bincount(
            left_pos[is_shared], weights[seed_indices[is_shared]], len(words)
        ).astype(int)
    )
    nearby_weights = prefix_sums.take(
        left_pos + min_score, mode="clip"
    ) - prefix_sums.take(left_pos - min_score, mode="clip")
    is_boundary = np.isin(pair_hashes, seeds) & (
        is_covered[left_pos] != is_covered[right_pos]
    )
    boosted_weights[seed_indices[is_boundary]] += nearby_weights[is_boundary]
    if not passages and boosted_weights[is_retained].sum() < needed:
        return {"seeds": seeds, "weights": weights, "passages": []}
    return {
        "seeds": seeds[is_retained],
        "weights": boosted_weights[is_retained],
        "passages": passages,
    }


def _find_covered_spans(is_covered: np.ndarray, min_score: int) -> list[slice]:
    """Return spans of covered words that could reach ``min_score``, merged across gaps an alignment would bridge.

    A gap is not bridged if its penalty outweighs the score gained on either side or reaches ``min_score``.
    """
    score = sizes_to_offsets(np.where(is_covered, MATCH, MISMATCH))
    left_gain = score - np.minimum.accumulate(score)
    right_gain = np.maximum.accumulate(score[::-1])[::-1] - score
    positions = np.flatnonzero(is_covered)
    is_bridged = (
        (left_gain[positions[1:]] > 0)
        & (right_gain[positions[:-1] + 1] > 0)
        & (np.diff(positions) <= min_score)
    )
    runs = np.split(positions, 1 + np.flatnonzero(~is_bridged))
    return [slice(run[0], run[-1] + 1) for run in runs if MATCH * len(run) >= min_score]
