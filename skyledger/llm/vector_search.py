"""Approximate nearest neighbour search: multi-index hashing selects candidates, exact distances rerank them.

Vectors are hash-partitioned into shards and queries into blocks. Each (shard, block) pair is a tile,
a bounded unit of work, and the per-shard results are merged into a global top k.

A query's neighbours are spread across shards, so no single shard knows the global k-th distance. The
search therefore runs in two passes. The first probes a small radius in every shard. The second handles
only the unresolved queries, with a radius bounded by the global k-th distance from the first pass.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from statistics import NormalDist
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.binary_codes import Rotation, SubstringTables
from skyledger.llm.text import utf8_bytes
from skyledger.operators.batches import to_tensor
from skyledger.operators.dedupe import top_per_group
from skyledger.operators.splits import seeded_hash
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import shuffle_partitions
from skyledger.sources.store import Version
from skyledger.sources.tables import local_table

#: Upper bound on the average number of vector components per shard or block.
TILE_COMPONENTS = 2**23
CODE_BITS = 128
SAMPLE_ROWS = 5_000

_ROWS_PER_SHARD_SQUARED = 256
_PAIRS_PER_BATCH = 2**21
_COMPONENTS_PER_BATCH = 2**15
_QUERY_KEY = ["vec_id", "vector_hash"]
_RESULT_SCHEMA = "query_id bigint, vector_hash bigint, vec_id bigint, score double"
_ROTATION_SCHEMA = "center array<double>, axes array<double>"


class _HammingRing(NamedTuple):
    """The Hamming distance range (``inner``, ``outer``] to probe; a ``recall`` below 1 allows stopping earlier."""

    inner: int
    outer: int
    recall: float

    @property
    def deviations(self) -> float:
        return NormalDist().inv_cdf(self.recall) if self.recall < 1 else math.inf


@dataclass(frozen=True)
class VectorIndex:
    """An index of vectors and their binary ``code`` in ``rows``, with the encoding ``rotations`` keyed by dimension.

    Vector and query DataFrames need ``vec_id`` and ``embedding``; other columns are ignored. Rows with
    the same id and vector are deduplicated. Rows with a null id are dropped, as are vectors that
    are null, empty or zero or have a null or non-finite component.
    """

    rows: DataFrame
    rotations: dict[int, tuple]
    code_bits: int
    count: int
    components: int

    @classmethod
    def build(
        cls,
        vectors: DataFrame,
        *,
        code_bits: int = CODE_BITS,
        sample_rows: int = SAMPLE_ROWS,
    ) -> "VectorIndex":
        """Fit rotations on up to ``sample_rows`` vectors and index every vector. An empty index returns no matches."""
        vectors = _filter_valid_vectors(vectors)
        count, components = _size(vectors)
        rotations = _fit_rotations(vectors, count, sample_rows, code_bits)
        return cls(
            _encode_vectors(vectors, rotations, code_bits),
            rotations,
            code_bits,
            count,
            components,
        )

    def add(self, vectors: DataFrame) -> "VectorIndex":
        """Return a new index with ``vectors`` appended. Rotations are not refitted, so existing codes stay valid."""
        vectors = _filter_valid_vectors(vectors)
        count, components = _size(vectors)
        rows = self.rows.unionByName(
            _encode_vectors(vectors, self.rotations, self.code_bits)
        )
        return replace(
            self,
            rows=rows,
            count=self.count + count,
            components=self.components + components,
        )

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        *,
        recall: float = 0.98,
        first_radius: int | None = None,
        tile_components: int = TILE_COMPONENTS,
    ) -> DataFrame:
        """Return each query's ``k`` nearest vectors: ``query_id``, 1-based ``rank``, ``vec_id`` and distance ``score``.

        Each query probes up to the Hamming radius that contains, with probability ``recall``, a vector as
        close as its current k-th neighbour. All candidates within that radius are reranked by Euclidean
        distance in double precision, so ``recall=1`` is exact. Shard results are first merged at
        ``first_radius``, which defaults to a sixth of the code bits. Closer neighbours make the search
        cheaper; on unstructured vectors it approaches a full scan.

        Ties are broken by the smaller id, and rows with the query's own id are excluded. Distinct queries
        that share an id are searched separately. Only vectors of the same dimension are compared. Empty
        ``queries`` give an empty result.
        """
        if k < 1 or not 0 < recall <= 1:
            raise ValueError("k must be positive, and recall above 0 and at most 1")

        def select_top_k(candidates: DataFrame) -> DataFrame:
            return top_per_group(
                candidates, ["query_id", "vector_hash"], ["score", "vec_id"], k, "rank"
            )

        first_ring = _HammingRing(
            -1, self.code_bits // 6 if first_radius is None else first_radius, recall
        )
        queries = materialize(
            _encode_vectors(
                _filter_valid_vectors(queries).dropDuplicates(_QUERY_KEY),
                self.rotations,
                self.code_bits,
            )
        )
        first_pass = materialize(
            select_top_k(
                self._probe(
                    queries.withColumn("reach", F.lit(math.inf)),
                    k,
                    first_ring,
                    tile_components,
                )
            )
        )

        kth_distances = first_pass.where(F.col("rank") == k).selectExpr(
            "query_id AS vec_id", "vector_hash", "score AS reach"
        )
        bounded = queries.join(kth_distances, _QUERY_KEY, "left").withColumn(
            "reach", F.coalesce("reach", F.lit(math.inf))
        )
        unresolved = materialize(
            bounded.where(
                _max_search_radius(self.code_bits, first_ring.deviations)
                > first_ring.outer
            )
        )
        second_pass = self._probe(
            unresolved,
            k,
            _HammingRing(first_ring.outer, self.code_bits, recall),
            tile_components,
        )
        return select_top_k(second_pass.unionByName(first_pass.drop("rank"))).select(
            "query_id", "rank", "vec_id", "score"
        )

    def save(self, version: Version) -> None:
        rotations = [(center, axes.ravel()) for center, axes in self.rotations.values()]
        version.write_table(self.rows, "vectors")
        version.write_table(
            local_table(version.spark, rotations, _ROTATION_SCHEMA), "rotations"
        )
        version.write_document(
            "index",
            {
                name: getattr(self, name)
                for name in ("code_bits", "count", "components")
            },
        )

    @classmethod
    def load(cls, version: Version) -> "VectorIndex":
        metadata = version.document("index")
        return cls(
            version.table("vectors"),
            _collect_rotations(version.table("rotations"), metadata["code_bits"]),
            **metadata,
        )

    def _probe(
        self, queries: DataFrame, k: int, ring: _HammingRing, tile_components: int
    ) -> DataFrame:
        """Return the ``k`` nearest vectors in ``ring`` per query and shard, within the distance bound ``reach``."""
        blocks = math.ceil(_size(queries)[1] / tile_components)
        bits = self.code_bits
        if not blocks:
            return local_table(queries.sparkSession, [], _RESULT_SCHEMA)
        # Each extra shard adds parallelism but also replicates the queries; the square root balances the two.
        shards = max(
            1,
            math.isqrt(self.count // _ROWS_PER_SHARD_SQUARED),
            math.ceil(self.components / tile_components),
        )

        def search_tile(tile: pa.Table) -> pa.Table:
            dimensions = tile["dimensions"][0].as_py()
            is_query = pc.field("reach").is_valid()
            # Among duplicate vectors, only the k + 1 smallest ids can appear in any query's top k.
            block = tile.filter(is_query)
            shard_rows = _deduplicate_vectors(tile.filter(~is_query), dimensions, k + 1)
            query_idx, neighbour_ids, scores = _Shard(
                shard_rows, dimensions, bits, ring
            ).search(block, k)
            query_keys = block.select(_QUERY_KEY).take(query_idx)
            return pa.table(
                [*query_keys.columns, neighbour_ids, scores],
                ["query_id", "vector_hash", "vec_id", "score"],
            )

        tiles = _tiles(self.rows, queries, shards, blocks)
        return tiles.groupBy("task", "tile", "dimensions").applyInArrow(
            search_tile, _RESULT_SCHEMA
        )


def find_nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    *,
    code_bits: int = CODE_BITS,
    sample_rows: int = SAMPLE_ROWS,
    **options: float,
) -> DataFrame:
    """Index ``vectors`` and run a single search. See ``VectorIndex.search`` for the result and ``options``."""
    return VectorIndex.build(
        vectors, code_bits=code_bits, sample_rows=sample_rows
    ).search(queries, k, **options)


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    # NaN sorts above infinity, and array_contains returns null if the value is absent and a component is null.
    is_finite = (
        "array_min(embedding) > float('-inf') AND array_max(embedding) < float('inf')"
    )
    has_no_nulls = "NOT array_contains(embedding, float('inf'))"
    is_zero = "array_min(embedding) = 0 AND array_max(embedding) = 0"
    valid_rows = rows.where(
        f"vec_id IS NOT NULL AND {is_finite} AND {has_no_nulls} AND NOT ({is_zero})"
    )
    return valid_rows.selectExpr(
        "bigint(vec_id) AS vec_id",
        "embedding",
        "xxhash64(embedding) AS vector_hash",
        "size(embedding) AS dimensions",
    )


def _size(vectors: DataFrame) -> tuple[int, int]:
    """Return the vector count and the total number of components."""
    return tuple(vectors.selectExpr("count(*)", "coalesce(sum(dimensions), 0)").first())


def _fit_rotations(
    vectors: DataFrame, rows: int, sample_rows: int, bits: int
) -> dict[int, tuple]:
    """Fit a rotation (center and axes) for each vector dimension in a deterministic hash-based sample."""

    def fit_rotation(sample: pa.Table) -> pa.Table:
        dimensions = sample["dimensions"][0].as_py()
        center, axes = Rotation.fit(
            _to_matrix(_deduplicate_vectors(sample, dimensions, 1), dimensions), bits
        )
        return pa.table({"center": [center], "axes": [axes.ravel()]})

    sample_key = F.pmod(seeded_hash(["vec_id", "vector_hash"]), F.lit(2**53)) / 2**53
    sample = (
        vectors.where(sample_key * rows < 2 * sample_rows)
        .orderBy(sample_key)
        .limit(sample_rows)
    )
    return _collect_rotations(
        sample.groupBy("dimensions").applyInArrow(fit_rotation, _ROTATION_SCHEMA), bits
    )


def _collect_rotations(rotations: DataFrame, bits: int) -> dict[int, tuple]:
    return {
        len(center): (np.array(center), np.reshape(axes, (-1, bits)))
        for center, axes in rotations.collect()
    }


def _encode_vectors(
    vectors: DataFrame, rotations: dict[int, tuple], bits: int
) -> DataFrame:
    """Add the packed ``code`` and the centered ``norm``. Dimensions missing from the sample use random axes."""
    broadcast_rotations = vectors.sparkSession.sparkContext.broadcast(rotations)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for dimensions in batch["dimensions"].unique().to_pylist():
                rows = pa.table(batch).filter(pc.field("dimensions") == dimensions)
                rotation = broadcast_rotations.value.get(dimensions) or Rotation.fit(
                    np.empty((0, dimensions)), bits
                )
                signs, norms = Rotation(*rotation).encode(_to_matrix(rows, dimensions))
                packed = np.packbits(signs, axis=1)
                codes = pa.Array.from_buffers(
                    pa.binary(packed.shape[1]), len(rows), [None, pa.py_buffer(packed)]
                )
                encoded = rows.append_column("code", codes.cast(pa.binary()))
                yield from encoded.append_column("norm", pa.array(norms)).to_batches()

    return vectors.mapInArrow(
        encode,
        StructType([*vectors.schema, *StructType.fromDDL("code binary, norm double")]),
    )


def _max_search_radius(bits: int, deviations: float) -> Column:
    """Return an upper bound on ``_Shard._radii`` across all shards, given a query's ``norm`` and ``reach``."""
    flip_prob = F.expr("IF(reach < norm, asin(reach / norm) / pi(), 1)")
    return F.least(
        bits * flip_prob + deviations * F.sqrt(bits * flip_prob * (1 - flip_prob)),
        F.lit(bits),
    )


def _tiles(
    vectors: DataFrame, queries: DataFrame, shards: int, blocks: int
) -> DataFrame:
    """Replicate each vector per block and each query per shard. Hashing on id avoids skew from duplicate vectors."""

    def assign_tiles(
        rows: DataFrame,
        bucket_col: str,
        num_buckets: int,
        replica_col: str,
        num_replicas: int,
    ) -> DataFrame:
        tile_exprs = [
            f"pmod(xxhash64(vec_id), {num_buckets}) AS {bucket_col}",
            f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}",
        ]
        return rows.selectExpr("*", *tile_exprs).selectExpr(
            *rows.columns, f"block * {shards} + shard AS tile"
        )

    tiled_vectors = assign_tiles(vectors, "shard", shards, "block", blocks)
    tiled_queries = assign_tiles(queries, "block", blocks, "shard", shards)
    tiles = tiled_vectors.unionByName(tiled_queries, allowMissingColumns=True)
    num_tasks = min(shards * blocks, shuffle_partitions(tiled_vectors))
    return tiles.withColumn("task", F.expr(f"int(tile % {num_tasks})")).repartitionById(
        num_tasks, "task"
    )


def _to_matrix(rows: pa.Table, dimensions: int) -> np.ndarray:
    return to_tensor(rows["embedding"], dimensions).astype(float)


def _deduplicate_vectors(
    rows: pa.Table, dimensions: int, ids_per_vector: int
) -> pa.Table:
    """Keep the rows with the ``ids_per_vector`` smallest distinct ids for each vector, sorted by id."""
    _, vector_idx = np.unique(
        _to_matrix(rows, dimensions).view(f"V{8 * dimensions}").ravel(),
        return_inverse=True,
    )
    pairs = pd.DataFrame(
        {"id": rows["vec_id"].to_numpy(), "vector": vector_idx}
    ).drop_duplicates()
    return rows.take(
        pairs.sort_values(["id", "vector"])
        .groupby("vector")
        .head(ids_per_vector)
        .index.to_numpy()
    )


class _Shard:
    """An in-memory shard of vectors with multi-index hash tables over their codes."""

    def __init__(self, rows: pa.Table, dimensions: int, bits: int, ring: _HammingRing):
        self._ids = rows["vec_id"].to_numpy()
        self._vectors = _to_matrix(rows, dimensions)
        self._bits = bits
        self._ring = ring
        norms = rows["norm"].to_numpy()
        self._tables = SubstringTables(self._unpacked(rows))
        self._norm_range = norms.min(initial=np.inf), norms.max(initial=0)

    def search(self, queries: pa.Table, k: int) -> list[np.ndarray]:
        """Return query row indices, neighbour ids and distances for up to ``k`` neighbours per query."""
        results = [_empty_neighbours()]
        batch_size = 1 + _PAIRS_PER_BATCH // max(len(self._ids), 1)
        for start in range(0, len(queries), batch_size):
            query_idx, ids, scores = self._search(queries.slice(start, batch_size), k)
            results.append([start + query_idx, ids, scores])
        return [np.concatenate(parts) for parts in zip(*results)]

    def _search(self, queries: pa.Table, k: int) -> list[np.ndarray]:
        query_ids = queries["vec_id"].to_numpy()
        vectors = _to_matrix(queries, self._vectors.shape[1])
        norms = queries["norm"].to_numpy()
        max_distances = queries["reach"].to_numpy().copy()
        codes = self._tables.codes(self._unpacked(queries))
        top_k = _empty_neighbours()
        for step in range(self._bits + 1):
            radii = self._radii(norms, max_distances)
            if step > radii.max():
                break
            query_idx, row_idx = self._tables.probe(
                codes, radii, step, self._ring.inner
            )
            scores = self._distances(vectors, query_idx, row_idx)
            is_candidate = (scores <= max_distances[query_idx]) & (
                self._ids[row_idx] != query_ids[query_idx]
            )
            if is_candidate.any():
                column_pairs = zip(top_k, (query_idx, self._ids[row_idx], scores))
                query_idx, ids, scores = (
                    np.append(previous, new[is_candidate])
                    for previous, new in column_pairs
                )
                order = np.lexsort([ids, scores, query_idx])
                rank = np.arange(len(order)) - np.searchsorted(
                    query_idx[order], query_idx[order]
                )
                top_k = [values[order[rank < k]] for values in (query_idx, ids, scores)]
                kth_idx = order[rank == k - 1]
                max_distances[query_idx[kth_idx]] = scores[kth_idx]
        return top_k

    def _unpacked(self, rows: pa.Table) -> np.ndarray:
        packed = utf8_bytes(rows["code"].combine_chunks())[0].reshape(
            len(rows), math.ceil(self._bits / 8)
        )
        return np.unpackbits(packed, axis=1, count=self._bits).view(bool)

    def _radii(self, norms: np.ndarray, max_distances: np.ndarray) -> np.ndarray:
        """Return the Hamming radii likely to cover vectors within ``max_distances``, given centered query ``norms``.

        The law of cosines gives the maximum angle to such a vector, and each bit differs with probability angle / pi.
        """
        bits = self._bits
        with np.errstate(all="ignore"):
            neighbour_norms = np.clip(
                np.sqrt(np.maximum(norms**2 - max_distances**2, 0)), *self._norm_range
            )
            cosine = np.nan_to_num(
                (norms**2 + neighbour_norms**2 - max_distances**2)
                / (2 * norms * neighbour_norms),
                nan=-1,
                posinf=-1,
            )
            flip_prob = np.arccos(cosine.clip(-1, 1)) / np.pi
            radii = np.ceil(
                bits * flip_prob
                + self._ring.deviations * np.sqrt(bits * flip_prob * (1 - flip_prob))
            )
        return np.fmin(radii, self._ring.outer).astype(np.int32)

    def _distances(
        self, vectors: np.ndarray, query_idx: np.ndarray, row_idx: np.ndarray
    ) -> np.ndarray:
        squared_distances = np.empty(len(row_idx))
        batch_size = 1 + _COMPONENTS_PER_BATCH // vectors.shape[1]
        for start in range(0, len(row_idx), batch_size):
            batch = slice(start, start + batch_size)
            diffs = vectors.take(query_idx[batch], axis=0)
            diffs -= self._vectors.take(row_idx[batch], axis=0)
            squared_distances[batch] = np.einsum("ij,ij->i", diffs, diffs)
        return np.sqrt(squared_distances)


def _empty_neighbours() -> list[np.ndarray]:
    return [np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0)]
