"""Tests for multi-index hashing against a brute-force reference. The vectors are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.llm import vector_search
from skyledger.llm.binary_codes import Rotation, SubstringTables
from skyledger.llm.documents import EMBEDDING_SCHEMA, read_embeddings
from skyledger.llm.jobs import nearest_vectors
from skyledger.llm.vector_search import VectorIndex, find_nearest_neighbours
from skyledger.sources.store import Store
from skyledger.sources.tables import local_table
from tests.llm.brute_force import nearest

NAN, INF = float("nan"), float("inf")


def enumerate_vectors(matrix):
    return list(enumerate(matrix.astype(np.float32).tolist()))


def search(spark, vectors, queries, k=10, **options):
    input_dfs = (
        local_table(spark, rows, EMBEDDING_SCHEMA) for rows in (vectors, queries)
    )
    return sorted(
        map(tuple, find_nearest_neighbours(*input_dfs, k, **options).collect())
    )


def assert_same_neighbours(actual, expected):
    assert [row[:3] for row in actual] == [row[:3] for row in sorted(expected)]
    assert [row[3] for row in actual] == pytest.approx(
        [row[3] for row in sorted(expected)], rel=1e-14
    )


def recall(actual, expected):
    return len(
        {(row[0], row[2]) for row in actual} & {(row[0], row[2]) for row in expected}
    ) / len(expected)


@pytest.mark.parametrize(("rows", "bits"), [(5, 9), (300, 24), (3000, 70)])
def test_probe_returns_each_code_within_radius_exactly_once(rows, bits):
    rng = np.random.default_rng(rows)
    codes = rng.random((rows, bits)) < 0.3
    queries = rng.random((bits + 1, bits)) < 0.3
    tables = SubstringTables(codes)
    radii = np.arange(bits + 1)
    query_codes = tables.codes(queries)
    matches = [
        pair for step in radii for pair in zip(*tables.probe(query_codes, radii, step))
    ]
    assert sorted(matches) == list(
        zip(*np.nonzero((queries[:, None] != codes).sum(axis=2) <= radii[:, None]))
    )


def test_learned_rotation_reduces_quantisation_loss():
    sample = np.random.default_rng(0).standard_normal((2000, 16)) * np.geomspace(
        1, 0.05, 16
    )
    learned_axes = Rotation.fit(sample, 16).axes
    random_axes = Rotation.fit(sample[:0], 16).axes
    np.testing.assert_allclose(learned_axes @ learned_axes.T, np.eye(16), atol=1e-12)
    random_loss, learned_loss = (
        ((sample @ axes - np.sign(sample @ axes)) ** 2).sum()
        for axes in (random_axes, learned_axes)
    )
    assert learned_loss < 0.98 * random_loss


@pytest.mark.parametrize(
    "shape",
    ["isotropic", "clustered", "mixed lengths", "far from the origin", "a plane"],
)
def test_recall_is_at_least_90_percent(spark, shape):
    rng = np.random.default_rng(1)
    noise = rng.standard_normal((3000, 32))
    vectors = enumerate_vectors(
        {
            "isotropic": noise,
            "clustered": noise[:30].repeat(100, axis=0) + 0.2 * noise,
            "mixed lengths": noise * rng.lognormal(0, 1, (3000, 1)),
            "far from the origin": noise + 100,
            "a plane": noise[:, :2],
        }[shape]
    )
    assert (
        recall(
            search(spark, vectors, vectors[::50]), nearest(vectors, vectors[::50], 10)
        )
        >= 0.9
    )


def test_full_recall_is_exact_with_small_tiles_and_many_duplicates(large_spark):
    matrix = np.random.default_rng(2).integers(1, 5, (900, 6))
    matrix[::3] = matrix[0]
    vectors = enumerate_vectors(matrix)
    actual = search(
        large_spark,
        vectors,
        vectors[::2],
        recall=1,
        sample_rows=50,
        tile_components=1_000,
    )
    assert_same_neighbours(actual, nearest(vectors, vectors[::2], 10))


@pytest.mark.parametrize("first_radius", [0, 35, 128])
def test_two_pass_search_has_no_missing_or_duplicate_neighbours(spark, first_radius):
    vectors = enumerate_vectors(np.random.default_rng(3).standard_normal((600, 8)))
    actual = search(
        spark,
        vectors,
        vectors[::20],
        recall=1,
        first_radius=first_radius,
        tile_components=1_000,
    )
    assert_same_neighbours(actual, nearest(vectors, vectors[::20], 10))


def test_first_pass_resolves_queries_with_neighbours_across_many_shards(
    spark, monkeypatch
):
    rng = np.random.default_rng(4)
    passes = []
    original_tiles = vector_search._tiles
    clusters = rng.standard_normal((100, 32)).repeat(
        12, axis=0
    ) + 0.1 * rng.standard_normal((1200, 32))
    vectors = enumerate_vectors(np.vstack([clusters, rng.standard_normal((1, 32))]))

    def tiles_spy(vectors_df, queries_df, num_shards, num_blocks):
        passes.append((queries_df.count(), num_shards))
        return original_tiles(vectors_df, queries_df, num_shards, num_blocks)

    monkeypatch.setattr(vector_search, "_tiles", tiles_spy)
    actual = search(spark, vectors, vectors[::24], tile_components=2_000)
    assert passes == [(51, 20), (1, 20)]
    assert (
        len(actual) == 510
        and recall(actual, nearest(vectors, vectors[::24], 10)) >= 0.98
    )


def test_saved_index_accepts_new_vectors_and_preserves_codes(spark, tmp_path):
    rng = np.random.default_rng(5)
    store = Store(spark, tmp_path)
    vectors = enumerate_vectors(rng.standard_normal((400, 8))) + [
        (400, [1.0, 2.0]),
        (401, [2.0, 1.0]),
    ]
    subsets = vectors[:300], vectors[300:], vectors[::40]
    initial_df, new_df, queries_df = (
        local_table(spark, rows, EMBEDDING_SCHEMA) for rows in subsets
    )
    with store.publish("vectors") as version:
        (initial_index := VectorIndex.build(initial_df, code_bits=70)).save(version)
    updated_index = VectorIndex.load(store.latest("vectors")).add(new_df)
    assert sorted(updated_index.rows.collect()) == sorted(
        initial_index.add(new_df).rows.collect()
    )
    assert (updated_index.count, updated_index.components) == (402, 3204)
    assert_same_neighbours(
        sorted(map(tuple, updated_index.search(queries_df, recall=1).collect())),
        nearest(vectors, vectors[::40], 10),
    )


def test_handles_edge_case_rows(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (3, [1.0, 0.0]),
        (4, [5.0] * 3),
        (5, [2.0**127] * 3),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [None, None],
        [NAN, 1.0],
        [INF, 1.0],
        [1.0, -INF],
    ]
    rows = [
        *valid_rows,
        valid_rows[0],
        (6, [7.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 10),
    ]
    conflicting_columns = dict.fromkeys(
        ["tile", "dimensions", "is_query", "vector_hash", "score", "rank", "a.b"],
        F.lit("mine"),
    )
    vectors_df = local_table(spark, rows, EMBEDDING_SCHEMA).withColumns(
        conflicting_columns
    )
    actual = find_nearest_neighbours(vectors_df, vectors_df, sample_rows=1).collect()
    assert_same_neighbours(
        sorted(map(tuple, actual)), nearest(valid_rows, valid_rows, 10)
    )
    assert search(spark, [], valid_rows) == search(spark, valid_rows, []) == []


def test_nearest_vectors_job_reaches_90_percent_recall_with_exact_distances(
    spark, data_dir
):
    vectors = dict(read_embeddings(spark, data_dir).collect())
    actual = sorted(map(tuple, nearest_vectors(spark, data_dir).collect()))
    expected = nearest(
        vectors.items(),
        [(n, vector) for n, vector in sorted(vectors.items()) if n % 100 == 0],
        10,
    )
    assert [row[:2] for row in actual] == [row[:2] for row in expected] and recall(
        actual, expected
    ) >= 0.9
    distances = [
        np.linalg.norm(np.subtract(vectors[query_id], vectors[neighbour_id]))
        for query_id, _, neighbour_id, _ in actual
    ]
    assert [row[3] for row in actual] == pytest.approx(distances, rel=1e-14)
