"""Tests for spelling variant grouping against a brute-force reference. The words and misspellings are synthetic."""

import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.llm import spelling
from skyledger.llm.documents import read_documents
from skyledger.llm.jobs import word_variants
from skyledger.llm.sorted_scan import SortedList
from skyledger.llm.spelling import (
    group_variants,
    build_vocabulary_blocks,
    extract_words,
)
from skyledger.sources.tables import local_table
from tests.llm.brute_force import is_one_edit_apart, spelling_groups
from tests.llm.corpus import documents, sort_rows, collect_sorted_tuples


def find_near_words(words):
    return SortedList(pa.array(words, pa.string()), np.arange(len(words)) == 0).near(
        np.arange(len(words))
    )


def make_word_occurrences(spark, counts):
    return local_table(spark, counts.items(), "word string, n int").selectExpr(
        "explode(array_repeat(word, n)) AS word"
    )


@settings(database=None, deadline=None)
@given(st.sets(st.text("abé\N{GRINNING FACE}", min_size=1, max_size=5), max_size=40))
def test_scan_finds_exactly_the_pairs_one_edit_apart(words):
    words = sorted(words)
    query_indices, match_indices, append_flags, _ = find_near_words(words)
    expected = [
        (a, b, b[:-1] == a) for a, b in product(words, words) if is_one_edit_apart(a, b)
    ]
    assert (
        sorted(
            (words[a], words[b], is_append)
            for a, b, is_append in zip(query_indices, match_indices, append_flags)
        )
        == expected
    )


def test_scan_reuses_shared_prefixes_and_prunes_unmatchable_ones():
    words = ["".join(letters) for letters in product("abc", repeat=5)]
    prefixes = {word[:length] for word in words for length in range(1, 6)}

    def can_match(prefix, query):
        return any(is_one_edit_apart(prefix, query[:length]) for length in range(6))

    assert find_near_words(words).rows_filled == sum(
        can_match(prefix[:-1], query) for prefix, query in product(prefixes, words)
    )


@pytest.mark.parametrize("block_words", [8, 4_096])
def test_dense_vocabulary_groups_match_brute_force_for_any_block_size(
    either_spark, monkeypatch, block_words
):
    monkeypatch.setattr(spelling, "_WORDS_PER_SCAN", 100)
    rng = random.Random(3)
    words = ["".join(rng.choices("aabÿ", k=rng.randint(1, 8))) for _ in range(1500)]
    counts = {word: rng.choice([1, 5, 5, 6, 25, 25, 125, 700]) for word in words}
    result_df = group_variants(
        make_word_occurrences(either_spark, counts),
        min_length=1,
        block_words=block_words,
    )
    assert collect_sorted_tuples(result_df) == sort_rows(
        spelling_groups(counts, min_length=1)
    )


def test_words_with_long_common_prefix_are_split_into_bounded_blocks(spark):
    words = [("w" * 12 + "".join(suffix), 5) for suffix in product("abcdef", repeat=4)]
    blocks_df = build_vocabulary_blocks(
        local_table(spark, words, "word string, n bigint"), block_words=100
    )
    assert blocks_df.groupBy("block").count().agg(F.max("count")).first()[0] <= 100


def test_variant_chains_resolve_to_root_and_ties_break_lexicographically(spark):
    chain_counts = {"b" * (6 - step) + "c" * step: 5 ** (step + 1) for step in range(6)}
    tied_counts = {
        "garden": 5,
        "gardén": 25,
        "gardens": 25,
        "warden": 24,
        "harden": 4,
        "arden": 99,
    }
    actual = {
        row.word: tuple(row)[1:]
        for row in group_variants(
            make_word_occurrences(spark, chain_counts | tied_counts)
        ).collect()
    }
    assert {actual[word][1] for word in chain_counts} == {"bccccc"}
    assert actual["garden"] == ("gardens", "gardens", 5, 3, 25)
    assert actual["warden"] == (None, "warden", 24, 1, None)
    assert not {"harden", "arden"} & actual.keys()


def test_handles_edge_case_documents(spark):
    long_word = "x" * 5_000
    rows = [
        *[(1, "Weather, WEATHER; ÉTÉtés étéTÉS")] * 5,
        (None, "weathar1weathar_weatharΩweathar weathar"),
        (2, None),
        (3, ""),
        (4, "weather " * 300_000),
        (5, f"{long_word} " * 25 + f"{long_word}y " * 5),
    ]
    conflicting_columns = dict.fromkeys(
        ["word", "part", "run", "n", "form", "root", "a.b"], F.lit("mine")
    )
    words_df = extract_words(
        documents(spark, rows).withColumns(conflicting_columns)
    ).withColumn("n", F.lit("mine"))
    counts = {"weather": 300_010, "weathar": 5, "ÉtÉtés": 5, "ététÉs": 5}
    long_word_rows = [
        (long_word, None, long_word, 25, 1, None),
        (f"{long_word}y", long_word, long_word, 5, 1, 25),
    ]
    assert collect_sorted_tuples(group_variants(words_df)) == sort_rows(
        spelling_groups(counts) + long_word_rows
    )
    assert group_variants(extract_words(documents(spark, []))).collect() == []


def test_word_variants_job_matches_brute_force(spark, small_dir):
    texts = [
        (row.text or "").encode().lower().decode()
        for row in read_documents(spark, small_dir).collect()
    ]
    expected = spelling_groups(Counter(re.findall("[a-zÀ-ÿ]+", " ".join(texts))))
    assert collect_sorted_tuples(word_variants(spark, small_dir)) == sort_rows(expected)


def test_extracts_all_words_from_long_text_with_non_bmp_characters(spark):
    docs = spark.range(1).selectExpr(
        "id AS doc_id", "repeat('Sunshine \N{GRINNING FACE} ', 200000) AS text"
    )
    assert dict(extract_words(docs).groupBy("word").count().collect()) == {
        "sunshine": 200_000
    }
