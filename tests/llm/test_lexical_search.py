"""Tests for ranked search against a brute-force reference that scores every document. All texts are synthetic."""

import random
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm.documents import BENCHMARK_SCHEMA
from skyledger.llm.lexical_search import SearchIndex
from skyledger.llm.maxscore import Intersection, Postings, find_top_k_candidates
from skyledger.sources.store import Store
from skyledger.sources.tables import local_table
from tests.llm.brute_force import rank_documents
from tests.llm.corpus import documents, sort_rows, generate_text, collect_sorted_tuples

impact_lists = st.lists(
    st.dictionaries(st.integers(0, 19), st.integers(0, 9), min_size=1), max_size=7
)


def postings(impacts):
    docs = sorted(impacts)
    return Postings(
        np.array(docs), np.array([impacts[doc] for doc in docs]), max(impacts.values())
    )


def pairwise_intersections(posting_lists):
    return [
        (first, second, Intersection.of(posting_lists[first], posting_lists[second]))
        for first, second in combinations(posting_lists, 2)
    ]


@settings(database=None, deadline=None, max_examples=400)
@given(impact_lists, st.integers(1, 4), st.integers(1, 20), st.sampled_from([20, 200]))
def test_pruning_keeps_all_top_k_documents(impacts, k, min_score, num_docs):
    posting_lists = {
        str(term): postings(term_impacts) for term, term_impacts in enumerate(impacts)
    }
    scores = [
        sum(term_impacts.get(doc, 0) for term_impacts in impacts)
        for doc in range(num_docs)
    ]
    threshold = max(min_score, sorted(scores)[-k])
    candidates = find_top_k_candidates(
        posting_lists, pairwise_intersections(posting_lists), num_docs, k, min_score
    )
    assert dict(zip(candidates.docs, candidates.scores)) == {
        doc: score for doc, score in enumerate(scores) if score >= threshold
    }


def test_pair_bounds_prune_more_than_per_term_bounds():
    posting_lists = {
        str(term): postings({doc: 10 for doc in range(term, 4000, 4)})
        for term in range(4)
    }
    posting_lists["rare"] = postings({7: 25})
    without_pairs, with_pairs = (
        find_top_k_candidates(posting_lists, pairs, 4000, k=1, floor=1)
        for pairs in ([], pairwise_intersections(posting_lists))
    )
    assert list(without_pairs.docs) == list(with_pairs.docs) == [7]
    assert with_pairs.entries_read < 10 and without_pairs.entries_read > 1000


@pytest.fixture(scope="module")
def corpus():
    """Return a corpus where a third of the documents are identical and one term occurs in every document."""
    rng = random.Random(4)
    return [
        (
            n,
            f"the {generate_text(n if n % 3 else 0, rng.randint(1, 90) if n % 3 else 40)}",
        )
        for n in range(600, 0, -1)
    ]


@pytest.mark.parametrize(("shard_bytes", "block_terms"), [(2**24, 2**17), (6_000, 100)])
def test_ranking_matches_brute_force_for_any_shard_size(
    either_spark, corpus, shard_bytes, block_terms
):
    queries = [(n, f"The {generate_text(n, 1 + n)}") for n in range(25)]
    queries_df = local_table(either_spark, queries, BENCHMARK_SCHEMA)
    index = SearchIndex.build(
        documents(either_spark, corpus), queries_df, shard_bytes=shard_bytes
    )
    result_df = index.with_pairs(queries_df, block_terms).search(
        queries_df, block_terms=block_terms
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        rank_documents(corpus, queries)
    )


def test_saved_index_answers_queries_not_in_query_log(spark, corpus, tmp_path):
    query_log_df = local_table(
        spark, [(n, generate_text(n, 30)) for n in range(5)], BENCHMARK_SCHEMA
    )
    with Store(spark, tmp_path).publish("index") as version:
        SearchIndex.build(documents(spark, corpus)).with_pairs(query_log_df).save(
            version
        )
    index = SearchIndex.load(Store(spark, tmp_path).latest("index"))
    queries = [(n, generate_text(n, 50)) for n in range(3, 9)]
    assert index.pairs.filter("joint > 0 AND length(docs) > 0").count() > 0
    result_df = index.search(local_table(spark, queries, BENCHMARK_SCHEMA), k=3)
    assert collect_sorted_tuples(result_df) == sort_rows(
        rank_documents(corpus, queries, k=3)
    )


def test_incremental_index_ranking_matches_brute_force(spark, corpus):
    queries = [(n, f"The {generate_text(n, 1 + n)}") for n in range(25)]
    queries_df = local_table(spark, queries, BENCHMARK_SCHEMA)
    new_rows = [*corpus[100:], corpus[0], (None, "the"), (0, None)]
    initial_index = (
        SearchIndex.build(documents(spark, []))
        .add(documents(spark, corpus[:100]), 6_000)
        .with_pairs(queries_df)
    )
    updated_index = initial_index.add(documents(spark, new_rows), 6_000).add(
        documents(spark, [])
    )
    expected = sort_rows(rank_documents(corpus[:100] + new_rows, queries))
    assert (
        collect_sorted_tuples(updated_index.search(queries_df))
        == collect_sorted_tuples(
            updated_index.with_pairs(queries_df).search(queries_df)
        )
        == expected
    )


def test_restricted_index_rejects_unindexed_terms_after_reload_and_add(spark, tmp_path):
    indexed_query_df, unindexed_query_df = (
        local_table(spark, [(1, text)], BENCHMARK_SCHEMA)
        for text in ("rain hail", "rain snow")
    )
    with Store(spark, tmp_path).publish("index") as version:
        SearchIndex.build(
            documents(spark, [(1, "rain snow")]), only_for=indexed_query_df
        ).save(version)
    index = SearchIndex.load(Store(spark, tmp_path).latest("index")).add(
        documents(spark, [(2, "snow hail")])
    )
    assert collect_sorted_tuples(index.search(indexed_query_df)) == sort_rows(
        rank_documents([(1, "rain snow"), (2, "snow hail")], [(1, "rain hail")])
    )
    with pytest.raises(ValueError, match="cannot score 'snow'"):
        index.search(unindexed_query_df)


def test_handles_more_documents_than_shard_id_range(spark):
    docs = spark.range(70_000, numPartitions=1).selectExpr(
        "id AS doc_id", "IF(id < 69999, 'a', 'b') AS text"
    )
    result_df = SearchIndex.build(docs).search(
        local_table(spark, [(1, "b")], BENCHMARK_SCHEMA)
    )
    assert [row.doc_id for row in result_df.collect()] == [69_999]


def test_handles_edge_case_rows(spark):
    rows = [
        *[(1, "Rain_RAIN été")] * 2,
        (None, "rain rain été"),
        (2, None),
        (3, ""),
        (4, "?! \x00"),
        (5, "ÉTÉ 雨の日—snow"),
        (-6, f"snow {generate_text(6, 400_000)} rain"),
        (7, "x" * 20_000),
    ]
    queries = [(1, "rain, rain")] * 2 + [
        (1, "snow"),
        (None, "ÉtÉ"),
        (2, None),
        (3, "…?"),
    ]
    queries += [(4, "x" * 20_000), (5, "th he")]
    conflicting_columns = dict.fromkeys(
        ["term", "terms", "shard", "block", "query", "doc_rank", "score", "a.b"],
        F.lit("mine"),
    )
    queries_df = local_table(spark, queries, BENCHMARK_SCHEMA).withColumns(
        conflicting_columns
    )
    index = SearchIndex.build(
        documents(spark, rows).withColumns(conflicting_columns), queries_df
    ).with_pairs(queries_df)
    assert collect_sorted_tuples(index.search(queries_df)) == sort_rows(
        rank_documents(rows, queries)
    )
    assert index.search(queries_df.limit(0)).collect() == []
    assert (
        SearchIndex.build(documents(spark, []))
        .with_pairs(queries_df)
        .search(queries_df)
        .collect()
        == []
    )
