import hashlib
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import substring_dedup
from skyledger.llm.documents import key_columns, read_documents
from skyledger.llm.fm_index import FMIndex
from skyledger.llm.jobs import repeated_passages
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.text import sizes_to_offsets
from tests.llm.brute_force import deduplicate_substrings, words
from tests.llm.corpus import documents, sort_rows, generate_text, collect_sorted_tuples

passages_with_owners = st.lists(
    st.tuples(st.text("123", min_size=1, max_size=12), st.integers(0, 4)),
    min_size=1,
    max_size=6,
)


def encode_passages(passages):
    texts, owners = zip(*passages)
    return (
        np.array([int(symbol) for symbol in "".join(texts)]),
        sizes_to_offsets(list(map(len, texts))),
        np.array(owners),
    )


@settings(deadline=None)
@given(passages_with_owners, passages_with_owners)
def test_matching_statistics_equal_naive_search(passages, queries):
    passages = [*passages, ("123", 9)]
    expected = [
        max(
            n
            for n in range(end + 1)
            if n == 0
            or any(
                query[end - n : end] in p
                for p, owner in passages
                if owner < query_owner
            )
        )
        for query, query_owner in queries
        for end in range(1, len(query) + 1)
    ]
    assert (
        FMIndex(*encode_passages(passages))
        .matching_statistics(*encode_passages(queries))
        .tolist()
        == expected
    )


def assert_equals_brute_force(spark, rows, window, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), window_words=window, **options
    ).collect()
    expected = [
        (doc_id, len(words(text)), len(words(text)) - len(kept_words), kept_words)
        for (doc_id, text), kept_words in zip(
            rows, deduplicate_substrings(rows, window)
        )
    ]
    assert sort_rows(
        (row.doc_id, row.n_words, row.n_removed, words(row.text)) for row in actual
    ) == sort_rows(expected)


def test_reports_removed_spans_and_preserves_remaining_whitespace(spark):
    rows = [
        (2, " x\ty a b\nc d  z\n"),
        (1, "a b c d"),
        (3, "a b q c d"),
        (4, "p q r p q r"),
        (5, "b c d"),
    ]
    actual = (
        remove_repeated_passages(documents(spark, rows), window_words=3)
        .orderBy("doc_id")
        .collect()
    )
    assert [([tuple(span) for span in row.spans], row.text) for row in actual] == [
        ([], "a b c d"),
        ([(2, 6)], " x\ty z\n"),
        ([], "a b q c d"),
        ([], "p q r p q r"),
        ([(0, 3)], ""),
    ]


@pytest.mark.parametrize("window", [1, 9])
def test_handles_repetitive_texts_and_edge_case_rows(large_spark, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices(["a", "é"], k=rng.randint(0, 40))))
        for n in range(-5, 60)
    ]
    rows += [
        (70, None),
        (None, rows[9][1]),
        (None, "b " * 20),
        rows[12],
        (12, "c " * 500),
        (80, "c " * 900),
    ]
    assert_equals_brute_force(large_spark, rows, window, shard_words=1000)


def test_removal_requires_full_window_match(spark):
    passage = [f"w{n}" for n in range(120)]
    excerpts = [
        passage,
        passage[:49],
        passage[10:60],
        [*passage[:55], "x", *passage[56:]],
    ]
    excerpts.append(passage[:49] + passage[50:99])
    rows = [
        (
            n,
            f"{generate_text(n, 70)} ({n} {' '.join(excerpt)} {n}) {generate_text(-n, 30)}",
        )
        for n, excerpt in enumerate(excerpts)
    ]
    result_df = remove_repeated_passages(documents(spark, rows)).select(
        "doc_id", "n_removed"
    )
    assert collect_sorted_tuples(result_df) == [
        (0, 0),
        (1, 0),
        (2, 50),
        (3, 119),
        (4, 0),
    ]


def test_frequent_phrase_in_varying_contexts_does_not_skew_shards(spark):
    rng = random.Random(2)
    contexts = [generate_text(n, 6) for n in range(40)]
    rows = [
        (n, f"{rng.choice(contexts)} {generate_text(0, 10)} {rng.choice(contexts)}")
        for n in range(600)
    ]
    _, passages_df = substring_dedup._find_shared_passages(
        documents(spark, rows).select(*key_columns(), "text"), 12, 400
    )
    assert (
        passages_df.groupBy("anchor")
        .sum("length")
        .filter("`sum(length)` > 400")
        .isEmpty()
    )
    assert_equals_brute_force(spark, rows, 12, shard_words=400)


def test_repeated_passages_job_matches_brute_force_on_sample_corpus(spark, data_dir):
    rows = read_documents(spark, data_dir).select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            len(words(text)),
            len(words(text)) - len(kept_words),
            hashlib.sha256(" ".join(kept_words).encode()).hexdigest(),
        )
        for (doc_id, text), kept_words in zip(rows, deduplicate_substrings(rows, 50))
    ]
    assert collect_sorted_tuples(repeated_passages(spark, data_dir)) == sort_rows(
        expected
    )
