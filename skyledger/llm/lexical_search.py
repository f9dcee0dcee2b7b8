"""Ranked search by an integer BM25, over an inverted index that is sharded by document.

Each task indexes the texts where they lie, so no text is shuffled and no list outgrows a shard,
however common its term. Queries go in blocks: a join brings each block the lists of its terms and
of their pairs, ``maxscore`` ranks each shard, and the shards' best rows are ranked together.
"""

import math
import re
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyledger.llm.documents import ascii_lower, rank_to_id, key_columns
from skyledger.llm.maxscore import Intersection, Postings, find_top_k_candidates
from skyledger.llm.text import (
    Words,
    iter_bounded_chunks,
    sizes_to_offsets,
    slices_by_size,
    utf8_bytes,
)
from skyledger.operators.dedupe import top_per_group
from skyledger.operators.joins import lookup_join, tiled_join
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import spread
from skyledger.sources.store import Version
from skyledger.sources.tables import local_table

SHARD_BYTES = 16 * 2**20
BLOCK_TERMS = 2**17

_SEPARATORS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_SEPARATOR = re.compile(f"[{_SEPARATORS}]".encode())
_IS_SEPARATOR = np.array([bool(_SEPARATOR.match(bytes([byte]))) for byte in range(256)])
# The list under this term describes a shard: all its documents, with their lengths as counts and their ``doc_ranks``.
_METADATA_TERM = ""
_DOC = np.dtype("<u2")
_COUNT = np.dtype("<u4")
_RANK = np.dtype("<i8")
_MAX_SHARD_DOCS = 2**15
_POSTINGS_SCHEMA = "shard bigint, term string, holders bigint, uses bigint, docs binary, counts binary, doc_ranks binary"
_PAIRS_SCHEMA = "shard bigint, term string, other string, docs binary, joint bigint"
_RESULT_SCHEMA = "query bigint, item_id bigint, doc_rank bigint, score bigint"


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 in whole numbers for a corpus of so many ``documents`` and ``terms``.

    ``saturation`` is the usual k1 in tenths, and ``length_percent`` the usual b.
    """

    documents: int
    terms: int
    saturation: int
    length_percent: int

    def weight(self, holders: str) -> str:
        """The SQL for the weight of a term that so many documents hold."""
        return f"floor(1000 * ln({2 * self.documents + 2}D / (2 * {holders} + 1)))"

    def damping(self, lengths: np.ndarray) -> np.ndarray:
        """What documents of these lengths add to the divisor of an impact. The product may not fit 64 bits."""
        relative = (
            lengths.astype(object)
            * (self.length_percent * self.documents)
            // max(self.terms, 1)
        )
        return self.saturation * (100 - self.length_percent + relative.astype(np.int64))


@dataclass(frozen=True)
class SearchIndex:
    """Per ``shard`` the ``postings`` of each term, and the intersection lists of some ``pairs`` of terms.

    A term is a maximal run of ASCII letters, digits and any characters beyond ASCII, with A to Z in lower case.
    An index that was built only for some queries has their terms as its ``vocabulary``.
    """

    postings: DataFrame
    pairs: DataFrame
    scoring: BM25Scorer
    shards: int
    vocabulary: DataFrame | None = None

    @classmethod
    def build(
        cls,
        docs: DataFrame,
        only_for: DataFrame | None = None,
        *,
        saturation: int = 8,
        length_percent: int = 90,
        shard_bytes: int = SHARD_BYTES,
    ) -> "SearchIndex":
        """Index every whole ``text`` under its ``doc_id``; with ``only_for``, keep just the terms of those queries.

        A text that is null or has no term is not counted and never found. Every other row is a
        document, a repeated one each time and one with a null id too. A long text is read a megabyte at
        a time. Other columns are ignored, and an empty table gives an index that finds nothing.
        """
        vocabulary = only_for and materialize(
            _explode_terms(_parse_queries(only_for)).select("term").distinct()
        )
        return cls._of(
            _build_postings(docs, vocabulary, 0, shard_bytes),
            vocabulary,
            saturation,
            length_percent,
        )

    def add(self, docs: DataFrame, shard_bytes: int = SHARD_BYTES) -> "SearchIndex":
        """The index with further documents, which ranks as if it had been built from all at once.

        They are taken as in ``build`` and get shards of their own, so no earlier text is read again. Lists
        hold counts and stay valid. Joint maxima rest on the old weights, so call ``with_pairs`` anew.
        """
        first_shard = (
            _get_shard_metadata(self.postings)
            .selectExpr("coalesce(max(shard) + 1, 0)")
            .first()[0]
        )
        postings = self.postings.unionByName(
            _build_postings(docs, self.vocabulary, first_shard, shard_bytes)
        )
        return self._of(
            postings,
            self.vocabulary,
            self.scoring.saturation,
            self.scoring.length_percent,
        )

    def with_pairs(
        self, log: DataFrame, block_terms: int = BLOCK_TERMS
    ) -> "SearchIndex":
        """Precompute intersections and joint maxima for the terms that are next in rarity in a query of the ``log``.

        Any later query that holds both terms of a pair skips more for it. No result changes.
        """
        scoring = self.scoring
        queries = _assign_query_blocks(log, block_terms)
        pairs = _apply_per_tile(
            self._lists_for(queries),
            queries,
            lambda tile: _intersect_postings(tile, scoring),
            _PAIRS_SCHEMA,
        )
        return replace(self, pairs=materialize(pairs))

    def search(
        self, queries: DataFrame, k: int = 10, block_terms: int = BLOCK_TERMS
    ) -> DataFrame:
        """The ``k`` best documents for the ``text`` of each query: its ``item_id``, ``rank``, ``doc_id``, ``score``.

        A term counts once in a query, and only scores above 0 are returned. Equal scores rank by id,
        null last. Repeated queries are answered once, different texts under one id each on their own,
        and one without a term not at all. The id may be null, and other columns are ignored.

        The result is exact. About the square root of the shards are searched first, and a query's
        k-th score among them is the floor that documents of all other shards must reach. A term beyond
        the ``vocabulary`` is an error, since its lists were not kept and scores would lack their share.
        """
        scoring = self.scoring
        queries = _assign_query_blocks(queries, block_terms)
        if self.vocabulary and (
            beyond := _explode_terms(queries)
            .select("term")
            .subtract(self.vocabulary)
            .first()
        ):
            raise ValueError(
                f"the index was built only for other queries and cannot score {beyond.term!r}"
            )
        rows = self._lists_for(queries).unionByName(
            self._pairs_for(queries), allowMissingColumns=True
        )
        goes_first = (
            F.pmod(F.xxhash64("shard"), F.lit(max(math.isqrt(self.shards), 1))) == 0
        )

        def found_in(shards: DataFrame, floored: DataFrame) -> DataFrame:
            return _apply_per_tile(
                shards,
                floored,
                lambda tile: _rank_tile(tile, scoring, k),
                _RESULT_SCHEMA,
            )

        def best(found: DataFrame) -> DataFrame:
            return top_per_group(
                found, ["query"], [F.desc("score"), "doc_rank"], k, "rank"
            )

        first = materialize(
            best(
                found_in(rows.filter(goes_first), queries.withColumn("floor", F.lit(1)))
            )
        )
        floors = first.filter(F.col("rank") == k).selectExpr("query", "score AS floor")
        others = found_in(
            rows.filter(~goes_first),
            queries.join(floors, "query", "left").fillna({"floor": 1}),
        )
        ranked = best(others.unionByName(first.drop("rank")))
        return ranked.select(
            "item_id", "rank", rank_to_id("doc_rank").alias("doc_id"), "score"
        )

    def save(self, version: Version) -> None:
        version.write_table(self.postings, "postings")
        version.write_table(self.pairs, "pairs")
        if self.vocabulary:
            version.write_table(self.vocabulary, "vocabulary")
        version.write_document(
            "index", {"scoring": vars(self.scoring), "shards": self.shards}
        )

    @classmethod
    def load(cls, version: Version) -> "SearchIndex":
        index = version.document("index")
        lists = map(version.table, ["postings", "pairs"])
        vocabulary = (
            version.table("vocabulary") if "vocabulary" in version.schemas else None
        )
        return cls(*lists, BM25Scorer(**index["scoring"]), index["shards"], vocabulary)

    @classmethod
    def _of(
        cls, postings: DataFrame, vocabulary: DataFrame | None, *settings: int
    ) -> "SearchIndex":
        totals = ["count(*)", "coalesce(sum(holders), 0)", "coalesce(sum(uses), 0)"]
        shards, *sizes = _get_shard_metadata(postings).selectExpr(*totals).first()
        no_pairs = local_table(postings.sparkSession, [], _PAIRS_SCHEMA)
        return cls(
            postings, no_pairs, BM25Scorer(*sizes, *settings), shards, vocabulary
        )

    def _lists_for(self, queries: DataFrame) -> DataFrame:
        """For each ``block`` the postings of its terms, with their ``weight`` over all shards."""
        asked = _explode_terms(queries).select("block", "term").distinct()
        held = lookup_join(
            self.postings,
            materialize(asked.select("term").distinct()),
            ["term"],
            "shard",
            "left_semi",
        )
        weights = held.groupBy("term").agg(
            F.expr(self.scoring.weight("sum(holders)")).alias("weight")
        )
        weighted = materialize(
            asked.join(weights, "term").filter(
                f"weight > 0 OR term = '{_METADATA_TERM}'"
            )
        )
        return tiled_join(
            self.postings.drop("holders", "uses"),
            weighted,
            ["term"],
            ("shard", "block"),
        )

    def _pairs_for(self, queries: DataFrame) -> DataFrame:
        """For each ``block`` the intersections of the pairs that one of its queries holds."""
        known = materialize(self.pairs.select("term", "other").distinct())
        terms = _explode_terms(queries).select("query", "block", "term")
        begun = tiled_join(terms, known, ["term"], ("query", "other"))
        held = begun.join(
            terms.selectExpr("query", "term AS other"), ["query", "other"], "left_semi"
        )
        asked = materialize(held.select("block", "term", "other").distinct())
        return tiled_join(self.pairs, asked, ["term", "other"], ("shard", "block"))


def _build_postings(
    docs: DataFrame, vocabulary: DataFrame | None, first_shard: int, shard_bytes: int
) -> DataFrame:
    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for number, shard in enumerate(
            _split_into_shards(batches, shard_bytes),
            TaskContext.get().partitionId() << 32,
        ):
            yield _build_inverted_index(shard, first_shard + number)

    texts = (
        docs.select(*key_columns(), "text")
        .filter(F.col("text") != "")
        .select("doc_rank", "text")
    )
    postings = texts.mapInArrow(index, _POSTINGS_SCHEMA)
    return materialize(
        lookup_join(postings, vocabulary, ["term"], "shard", "left_semi")
        if vocabulary
        else postings
    )


def _get_shard_metadata(postings: DataFrame) -> DataFrame:
    return postings.filter(F.col("term") == _METADATA_TERM)


def _parse_queries(queries: DataFrame) -> DataFrame:
    terms = F.array_distinct(
        F.regexp_extract_all(ascii_lower("text"), F.lit(f"[^{_SEPARATORS}]+"), 0)
    )
    return (
        queries.select(F.col("item_id").cast("bigint"), "text")
        .distinct()
        .select("item_id", terms.alias("terms"))
    )


def _explode_terms(queries: DataFrame) -> DataFrame:
    return queries.withColumn(
        "term", F.explode(F.array_append("terms", _METADATA_TERM))
    )


def _assign_query_blocks(queries: DataFrame, block_terms: int) -> DataFrame:
    """The distinct queries with their ``terms``, a ``query`` number, and a ``block`` of about so many terms."""
    parsed = _parse_queries(queries).filter("size(terms) > 0")
    numbered = materialize(parsed.withColumn("query", F.monotonically_increasing_id()))
    terms = numbered.agg(F.sum(F.size("terms"))).first()[0] or 1
    return numbered.withColumn(
        "block", F.pmod(F.xxhash64("query"), F.lit(math.ceil(terms / block_terms)))
    )


def _apply_per_tile(
    lists: DataFrame,
    queries: DataFrame,
    work: Callable[[pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Apply ``work`` to the lists of each block and shard. The row that describes the shard brings the ``queries``."""
    compact = queries.withColumn("terms", F.array_join("terms", " "))
    blocks = compact.groupBy("block").agg(
        F.collect_list(F.struct(*compact.drop("block").columns)).alias("queries")
    )
    tiles = lookup_join(
        lists,
        materialize(blocks.withColumn("term", F.lit(_METADATA_TERM))),
        ["block", "term"],
        "shard",
    )
    return (
        spread(tiles, "block", "shard")
        .groupBy("block", "shard")
        .applyInArrow(work, schema)
    )


def _split_into_shards(
    batches: Iterator[pa.RecordBatch], shard_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Runs of about ``shard_bytes``. Short texts count for more, so that a document's number fits 16 bits."""
    held, size = [], 0
    for batch in batches:
        sizes = np.maximum(
            pc.binary_length(batch["text"]).to_numpy(),
            math.ceil(shard_bytes / _MAX_SHARD_DOCS),
        )
        for rows in slices_by_size(sizes, math.ceil(shard_bytes / 16)):
            held.append(batch[rows])
            if (size := size + sizes[rows].sum()) >= shard_bytes:
                yield pa.concat_batches(held)
                held, size = [], 0
    if held:
        yield pa.concat_batches(held)


def _build_inverted_index(shard: pa.RecordBatch, number: int) -> pa.RecordBatch:
    """The postings of a shard. Each chunk is counted under its own vocabulary, and then these are merged."""
    everything = np.arange(len(shard))
    lengths = np.zeros(len(shard), np.int64)
    vocabularies = [pa.array([_METADATA_TERM], pa.large_binary())]
    keys = [everything]
    counts = [lengths]
    for texts, docs in iter_bounded_chunks(shard["text"], _SEPARATOR):
        words = Words.of(pc.ascii_lower(texts), _IS_SEPARATOR.take)
        coded = words.strings().dictionary_encode()
        known = sum(map(len, vocabularies))
        uses = (coded.indices.to_numpy().astype(np.int64) + known) * len(
            shard
        ) + np.repeat(docs, words.counts)
        for parts, part in zip((keys, counts), np.unique(uses, return_counts=True)):
            parts.append(part)
        vocabularies.append(coded.dictionary)
        np.add.at(lengths, docs, words.counts)

    merged = pa.concat_arrays(vocabularies).dictionary_encode()
    local_terms, docs = np.divmod(np.concatenate(keys), len(shard))
    uses, which = np.unique(
        merged.indices.to_numpy()[local_terms] * np.int64(len(shard)) + docs,
        return_inverse=True,
    )
    (terms, docs), counts = np.divmod(uses, len(shard)), np.bincount(
        which, np.concatenate(counts)
    ).astype(np.int64)
    bounds = sizes_to_offsets(np.bincount(terms))
    ranks = shard["doc_rank"].to_numpy()
    columns = {
        "shard": np.full(len(merged.dictionary), number),
        "term": merged.dictionary.cast(pa.binary()).view(pa.string()),
        "holders": np.add.reduceat(np.sign(counts), bounds[:-1]),
        "uses": np.add.reduceat(counts, bounds[:-1]),
        "docs": _pack(docs, bounds, _DOC),
        "counts": _pack(counts, bounds, _COUNT),
        "doc_ranks": _pack(ranks, bounds.clip(max=len(ranks)), _RANK),
    }
    return pa.record_batch(columns)


def _pack(values: np.ndarray, bounds: np.ndarray, kind: np.dtype) -> pa.Array:
    buffers = [
        None,
        pa.py_buffer(bounds * kind.itemsize),
        pa.py_buffer(values.astype(kind)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).cast(
        pa.binary()
    )


def _unpack(column: pa.ChunkedArray, kind: np.dtype) -> tuple[np.ndarray, list[slice]]:
    """The numbers of all rows, and where each row's are."""
    data, offsets = utf8_bytes(column.combine_chunks())
    return data.view(kind).astype(np.int64), [
        slice(*run) for run in pairwise((offsets // kind.itemsize).tolist())
    ]


class _Tile:
    """What one block of queries needs of one shard."""

    def __init__(self, rows: pa.Table, scoring: BM25Scorer):
        whole = rows.filter(pc.field("term") == _METADATA_TERM)
        self.shard = whole["shard"][0]
        self.queries = whole["queries"][0].values
        self.doc_ranks = _unpack(whole["doc_ranks"], _RANK)[0]
        lengths = _unpack(whole["counts"], _COUNT)[0]

        rows = rows.filter(
            (pc.field("term") != _METADATA_TERM) & pc.field("weight").is_valid()
        )
        (docs, runs), (counts, _) = _unpack(rows["docs"], _DOC), _unpack(
            rows["counts"], _COUNT
        )
        weights = np.repeat(
            rows["weight"].to_numpy(), [run.stop - run.start for run in runs]
        )
        impacts = weights * (
            10**9 * counts // (1000 * counts + scoring.damping(lengths)[docs])
        )
        tops = np.maximum.reduceat(
            impacts, np.array([run.start for run in runs], np.int64)
        ).tolist()
        lists = (Postings(docs[run], impacts[run], top) for run, top in zip(runs, tops))
        self._lists = dict(zip(rows["term"].to_pylist(), lists))
        self.weights = dict(zip(self._lists, rows["weight"].to_pylist()))

    def lists_by_query(self) -> Iterator[dict[str, Postings]]:
        for terms in self.queries.field("terms").to_pylist():
            yield {
                term: self._lists[term]
                for term in terms.split(" ")
                if term in self._lists
            }


def _intersect_postings(rows: pa.Table, scoring: BM25Scorer) -> pa.Table:
    tile, pairs = _Tile(rows, scoring), {}
    for lists in tile.lists_by_query():
        for term, other in pairwise(
            sorted(lists, key=lambda term: (-tile.weights[term], term))
        ):
            if (term, other) not in pairs:
                pairs[term, other] = Intersection.of(lists[term], lists[other])
    docs = [both.docs for both in pairs.values()]
    columns = {
        "shard": pa.repeat(tile.shard, len(pairs)),
        "term": pa.array([term for term, _ in pairs], pa.string()),
        "other": pa.array([other for _, other in pairs], pa.string()),
        "docs": _pack(
            np.concatenate([np.empty(0, _DOC), *docs]),
            sizes_to_offsets(list(map(len, docs))),
            _DOC,
        ),
        "joint": pa.array([both.joint for both in pairs.values()], pa.int64()),
    }
    return pa.table(columns)


def _rank_tile(rows: pa.Table, scoring: BM25Scorer, k: int) -> pa.Table:
    tile = _Tile(rows, scoring)
    stored = rows.filter(pc.field("other").is_valid())
    partners = defaultdict(dict)
    docs, runs = _unpack(stored["docs"], _DOC)
    for term, other, joint, run in zip(
        *stored.select(["term", "other", "joint"]).to_pydict().values(), runs
    ):
        partners[term][other] = Intersection(docs[run], joint)

    doc_ranks, scores = [], []
    for lists, floor in zip(
        tile.lists_by_query(), tile.queries.field("floor").to_pylist()
    ):
        pairs = [
            (term, other, partners[term][other])
            for term in lists
            for other in lists.keys() & partners[term]
        ]
        found = find_top_k_candidates(lists, pairs, len(tile.doc_ranks), k, floor)
        best = np.lexsort([tile.doc_ranks[found.docs], -found.scores])[:k]
        doc_ranks.append(tile.doc_ranks[found.docs[best]])
        scores.append(found.scores[best])
    asking = np.repeat(np.arange(len(scores)), list(map(len, scores)))
    keys = {
        name: tile.queries.field(name).take(asking) for name in ("query", "item_id")
    }
    return pa.table(
        {**keys, "doc_rank": np.concatenate(doc_ranks), "score": np.concatenate(scores)}
    )
