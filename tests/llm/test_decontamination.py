"""Tests for benchmark decontamination. The benchmark items defined here are synthetic."""

import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skyledger.llm import seeds
from skyledger.llm.alignment import align, align_each
from skyledger.llm.benchmark_index import BenchmarkIndex
from skyledger.llm.decontamination import decontaminate, find_contamination
from skyledger.llm.documents import BENCHMARK_SCHEMA, read_benchmark, read_documents
from skyledger.llm.jobs import benchmark_contamination
from skyledger.llm.seeds import SeedTable, Sensitivity, word_splitter
from skyledger.sources.store import Store
from skyledger.sources.tables import local_table
from tests.llm.brute_force import alignment_score
from tests.llm.corpus import documents, generate_text

BENCHMARK_WORDS = [
    f"{word}{i}" for i, word in enumerate(generate_text("item", 40).split())
]
sequences = st.lists(st.integers(0, 3), max_size=14)


def matches(spark, texts, items, sensitivity=Sensitivity(), **options):
    docs_df = documents(spark, list(enumerate(texts)))
    index = BenchmarkIndex.build(
        local_table(spark, items, BENCHMARK_SCHEMA), docs_df, sensitivity
    )
    result_df = find_contamination(
        docs_df, index, list_members=True, **options
    ).orderBy("doc_id")
    return [row.matches for row in result_df.collect()]


def planted(words, seed=0):
    return (
        f"{generate_text(seed, 100)} {' '.join(words)} {generate_text(seed + 1, 100)}"
    )


@settings(deadline=None)
@given(sequences, sequences)
def test_alignment_matches_brute_force(item, passage):
    alignment = align(np.array(item), np.array(passage))
    assert (alignment.score if alignment else 0) == alignment_score(item, passage)
    assert (
        not alignment
        or alignment_score(item, passage[alignment.start : alignment.end])
        == alignment.score
    )


@settings(deadline=None)
@given(sequences, st.lists(sequences, max_size=6), sequences)
def test_batch_alignment_matches_individual_alignment(prefix, suffixes, passage):
    items, passage = [np.array(prefix + suffix, int) for suffix in suffixes], np.array(
        passage, int
    )
    passages = [passage[offset:] for offset in range(len(items))]
    assert align_each(items, passages, [3] * len(items)) == [
        align(*pair, 3) for pair in zip(items, passages)
    ]


@pytest.mark.parametrize("block_bytes", [300, 10_000])
def test_detects_and_scores_edited_copies(spark, block_bytes):
    copies = [
        BENCHMARK_WORDS,
        [f"“{word.upper()}”,\n" for word in BENCHMARK_WORDS],
        ["changed" if i % 5 == 4 else word for i, word in enumerate(BENCHMARK_WORDS)],
        [
            f"{word} um" if i % 6 == 0 else word
            for i, word in enumerate(BENCHMARK_WORDS)
            if i % 11 != 10
        ],
        BENCHMARK_WORDS[20:] + BENCHMARK_WORDS[:20],
        BENCHMARK_WORDS[7:20],
    ]
    clean = [BENCHMARK_WORDS[7:19], BENCHMARK_WORDS[::-1], ["yes", "indeed"]]
    items = [(1, " ".join(BENCHMARK_WORDS))] * 2 + [
        (2, generate_text("unused", 60)),
        (3, "Yes, indeed."),
        (4, None),
        (5, ""),
    ]
    texts = [*map(planted, copies + clean), None, ""]
    actual = matches(spark, texts, items, block_bytes=block_bytes)
    scores = [
        alignment_score(BENCHMARK_WORDS, re.findall(r"\w+", text.lower()))
        for text in texts[: len(copies)]
    ]
    assert [[match[:2] for match in doc_matches] for doc_matches in actual] == [
        [(1, score)] for score in scores
    ] + [[]] * 5
    assert tuple(actual[0][0]) == tuple(actual[1][0]) == (1, 80, 1.0, 100, 140)


def test_detects_heavily_duplicated_item_of_common_words(large_spark):
    item = "to be or not to be or to be not"
    actual = matches(
        large_spark,
        [f"{item} {n % 7}" for n in range(3000)] + ["to be or not"],
        [(None, item)],
    )
    assert [[match[:2] for match in doc_matches] for doc_matches in actual] == [
        [(None, 20)]
    ] * 3000 + [[]]


@pytest.mark.parametrize("block_bytes", [3_000, 100_000])
def test_long_shared_template_matches_all_items_and_scores_copied_item_highest(
    spark, block_bytes
):
    template = generate_text("template", 20)
    items = [
        (
            n,
            (
                f"{template} q{n} {generate_text(n, 20, 'de')}"
                if n < 30
                else " ".join(BENCHMARK_WORDS)
            ),
        )
        for n in range(60)
    ]
    texts = [template, items[4][1], planted(BENCHMARK_WORDS)]
    template_matches, item_matches, duplicate_matches = matches(
        spark, texts, items, block_bytes=block_bytes
    )
    assert [match[:2] for match in template_matches] == [(n, 40) for n in range(30)]
    scores = [
        (n, alignment_score(text.split(), texts[1].split())) for n, text in items[:30]
    ]
    assert [match[:2] for match in item_matches] == scores
    assert [match.item_id for match in item_matches if match.similarity == 1] == [4]
    assert [match.item_id for match in duplicate_matches] == list(range(30, 60))


@pytest.mark.parametrize("holders", [16, 17, 300])
def test_detects_shared_passage_regardless_of_item_count(spark, holders):
    passage = [
        f"{word}{i}" for i, word in enumerate(generate_text("passage", 200).split())
    ]
    item_parts = [
        (" ".join(passage), generate_text(n, 10, "ru")) for n in range(holders)
    ]
    items = [
        (n, " ".join(parts if n % 2 else parts[::-1]))
        for n, parts in enumerate(item_parts)
    ]
    copy_matches, phrase_matches, unrelated_matches = matches(
        spark, [planted(passage), planted(passage[:9]), planted([])], items
    )
    assert [tuple(match) for match in copy_matches] == [
        (n, 400, 400 / 420, 100, 300) for n in range(holders)
    ]
    assert phrase_matches == unrelated_matches == []


@pytest.mark.parametrize("block_bytes", [60, 10_000])
def test_short_rare_items_match_exactly_or_with_one_substitution(spark, block_bytes):
    three_words = BENCHMARK_WORDS[:3]
    five_words = BENCHMARK_WORDS[3:8]
    eight_words = BENCHMARK_WORDS[8:16]
    nine_words = BENCHMARK_WORDS[16:25]
    common_words = ["it", "is", "so", "now"]
    cases = [
        (three_words, [(0, 6)]),
        (three_words[:2], []),
        ([three_words[0], "changed", three_words[2]], []),
        (five_words[:3], []),
    ]
    for item_id, item in enumerate([five_words, eight_words, nine_words], 1):
        edited = [
            [*item[:i], "changed", *item[i + 1 :]] for i in range(1, len(item) - 1)
        ]
        cases += [(words, [(item_id, 2 * len(item) - 3)]) for words in edited]
    cases.append((common_words * 500, []))
    items = [
        (item_id, " ".join(item))
        for item_id, item in enumerate(
            [three_words, five_words, eight_words, nine_words, common_words]
        )
    ]
    actual = matches(
        spark, [planted(words) for words, _ in cases], items, block_bytes=block_bytes
    )
    assert [[match[:2] for match in doc_matches] for doc_matches in actual] == [
        expected for _, expected in cases
    ]


def test_unspaced_scripts_are_matched_by_character(spark):
    chinese = "山谷里的气象站每天清晨记录风速和温度"
    japanese = "谷の観測所は毎朝かぜのはやさをメモする"
    texts = [
        f"据说{chinese}的变化",
        chinese.replace("清晨", "傍晚"),
        f"また{japanese}そうだ",
        "山谷里的人",
    ]
    actual = matches(spark, texts, [(1, chinese), (2, japanese)])
    assert [[match[:2] for match in doc_matches] for doc_matches in actual] == [
        [(1, 36)],
        [(1, 30)],
        [(2, 38)],
        [],
    ]
    assert tuple(actual[0][0]) == (1, 36, 1.0, 2, 20)


@pytest.mark.parametrize(
    "items", [[], [(1, None), (2, ""), (3, "?!")]], ids=["no items", "no words"]
)
def test_empty_benchmark_matches_nothing(spark, items):
    assert matches(spark, [planted(BENCHMARK_WORDS), None], items) == [[], []]


def test_matches_do_not_cross_document_boundaries(spark):
    docs_df = documents(
        spark,
        [(1, " ".join(BENCHMARK_WORDS[:6])), (2, " ".join(BENCHMARK_WORDS[6:12]))],
    ).coalesce(1)
    assert (
        decontaminate(
            docs_df,
            local_table(spark, [(1, " ".join(BENCHMARK_WORDS[:12]))], BENCHMARK_SCHEMA),
        ).count()
        == 2
    )


def test_job_flags_documents_with_long_ngram_overlap(spark, data_dir):
    def extract_ngrams(text, length):
        words = re.findall(r"[^\W_]+", text.lower())
        return {
            tuple(words[start : start + length])
            for start in range(len(words) - length + 1)
        }

    def find_overlapping_doc_ids(length):
        benchmark_ngrams = set().union(
            *(
                extract_ngrams(item.text, length)
                for item in read_benchmark(spark, data_dir).collect()
            )
        )
        return {
            row.doc_id
            for row in read_documents(spark, data_dir).collect()
            if extract_ngrams(row.text, length) & benchmark_ngrams
        }

    flagged_ids = {
        row.doc_id
        for row in benchmark_contamination(spark, data_dir)
        .where("contaminated")
        .collect()
    }
    assert (
        set()
        < find_overlapping_doc_ids(13)
        <= flagged_ids
        <= find_overlapping_doc_ids(6)
    )


def test_multi_block_benchmark_is_not_collected_and_matches_each_item_once(
    either_spark, monkeypatch
):
    items = [(item_id, generate_text(item_id, 20)) for item_id in range(60)] + [
        (None, generate_text("long", 2_000))
    ]
    texts = [text for _, text in items]
    items_with_duplicates = items + items[:1] * 100 + [(60, "?!")]
    broadcast_matches = matches(either_spark, texts, items_with_duplicates)

    df_class = type(either_spark.range(0))
    collected_columns = []
    original_to_arrow = df_class.toArrow
    monkeypatch.setattr(
        df_class,
        "toArrow",
        lambda df: collected_columns.extend(df.columns) or original_to_arrow(df),
    )
    join_matches = matches(
        either_spark, texts, items_with_duplicates, block_bytes=1_500
    )
    assert (
        not {"text", "words"} & set(collected_columns)
        and join_matches == broadcast_matches
    )
    assert [
        [(match.item_id, match.similarity) for match in doc_matches]
        for doc_matches in join_matches
    ] == [[(n, 1)] for n, _ in items]


def test_corpus_scan_count_does_not_grow_with_benchmark_size(spark):
    scan_count = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scan_count.add(1)
        yield from batches

    docs_df = documents(
        spark, [(1, generate_text(0, 20)), (2, generate_text("clean", 20))]
    ).coalesce(1)
    benchmark_df = local_table(
        spark,
        [(item_id, generate_text(item_id, 20)) for item_id in range(60)],
        BENCHMARK_SCHEMA,
    )
    clean_df = decontaminate(
        docs_df.mapInArrow(count_scans, docs_df.schema), benchmark_df, block_bytes=1_500
    )
    assert [row.doc_id for row in clean_df.collect()] == [2] and scan_count.value <= 4


def test_joined_benchmark_without_seeds_matches_nothing(spark):
    assert matches(
        spark, [planted(BENCHMARK_WORDS), None], [(1, "?!")], block_bytes=1
    ) == [[], []]


EDITS = {
    "every second replaced": lambda i, word, rng: [word] if i % 2 else ["changed"],
    "every third replaced": lambda i, word, rng: [word] if i % 3 else ["changed"],
    "every third deleted": lambda i, word, rng: [word] if i % 3 else [],
    "a word after each": lambda i, word, rng: [word, "um"],
    "a word after every second": lambda i, word, rng: [word, "um"] if i % 2 else [word],
    "random replacements": lambda i, word, rng: rng.choices([word, "changed"], [7, 3]),
    "random edits": lambda i, word, rng: rng.choice(
        [[word]] * 6 + [[], ["changed"], [word, "um"]]
    ),
}


@pytest.mark.parametrize("exact", [False, True])
def test_recall_per_edit_type_against_all_pairs_alignment(spark, data_dir, exact):
    rng = random.Random(5)
    benchmark_df = read_benchmark(spark, data_dir)
    items = {
        row.item_id: re.findall(r"[^\W_]+", row.text.lower())
        for row in benchmark_df.collect()
    }
    edit_types, texts = [], []
    for (edit_type, edit), item in product(EDITS.items(), items.values()):
        edited = [
            new_word for i, word in enumerate(item) for new_word in edit(i, word, rng)
        ]
        edit_types.append(edit_type)
        texts.append([*generate_text(len(texts), 10).split(), *edited])
    hashed_pairs = [
        [np.array(list(map(hash, words))) for words in pair]
        for pair in product(items.values(), texts)
    ]
    min_scores = [max(16, min(len(item), 26)) for item, _ in hashed_pairs]
    alignments = zip(
        product(items, range(len(texts))), align_each(*zip(*hashed_pairs), min_scores)
    )
    expected = {(*pair, alignment.score) for pair, alignment in alignments if alignment}

    sensitivity = Sensitivity(exact=True, sure_bits=0) if exact else Sensitivity()
    index = BenchmarkIndex.build(
        benchmark_df, read_documents(spark, data_dir), sensitivity
    )
    rows = find_contamination(
        documents(spark, list(enumerate(map(" ".join, texts)))), index
    ).collect()
    actual = {
        (match.item_id, row.doc_id, match.score)
        for row in rows
        for match in row.matches
    }
    assert actual <= expected
    for edit_type in EDITS:
        expected_for_type = {
            match for match in expected if edit_types[match[1]] == edit_type
        }
        assert (
            len(expected_for_type & actual)
            >= (1 if exact else 0.9) * len(expected_for_type)
            > 0
        )


def test_common_phrases_are_not_flagged(spark):
    common_phrase = "in the end it is not what it was but what it is to be"
    phrases = [
        "どうぞよろしくお願いいたします",
        "ขอบคุณมากสำหรับความช่วยเหลือ",
        common_phrase,
    ]
    questions = [
        "。谷の観測所が記録した気温を答えよ",
        "สถานีบนภูเขาวัดลมได้เท่าไร",
        f" {generate_text(1, 30)}",
    ]
    items = [phrase + question for phrase, question in zip(phrases, questions)]
    unrelated = [
        f"来週の会議の件、{phrases[0]}",
        f"{phrases[1]}เมื่อวานนี้",
        *[f"well, {common_phrase}"] * 700,
    ]
    actual = matches(spark, items + unrelated, list(enumerate(items)))
    assert [[match.item_id for match in doc_matches] for doc_matches in actual] == [
        [0],
        [1],
        [2],
    ] + [[]] * len(unrelated)


def test_word_rarity_reflects_corpus_frequency(spark):
    docs_df = spark.range(2**20).selectExpr("concat('w', id, ' the') AS text")
    benchmark_df = local_table(spark, [(1, "the w7 unheard")], BENCHMARK_SCHEMA)
    assert BenchmarkIndex.build(benchmark_df, docs_df).entries.first().bits == [
        1,
        20,
        21,
    ]


def test_shared_passage_is_aligned_once_and_linked_to_all_its_items(
    spark, write_corpus, tmp_path, monkeypatch
):
    template = " ".join(BENCHMARK_WORDS[:15])
    passages = [f"s{n} {generate_text(n, 30, 'fr')} s{n}" for n in range(50)]
    item_parts = [
        [template, f"q{n} {generate_text(n, 8, 'ru')} q{n}", passages[n % 50]]
        for n in range(2_000)
    ]
    items = [
        (n, " ".join(np.roll(parts, n % 50))) for n, parts in enumerate(item_parts)
    ]
    texts = [planted([template]), planted([passages[7]]), items[3][1]]
    corpus_dir = write_corpus(list(enumerate(texts)), items)
    rows = (
        benchmark_contamination(spark, corpus_dir, f"{tmp_path}/out")
        .orderBy("doc_id")
        .collect()
    )
    members = Store(spark, f"{tmp_path}/out").table("shared_passage_items").toPandas()

    def get_linked_item_ids(row):
        return set(
            members.item_id[
                members.entry.isin(
                    [int(match.split(":")[0]) for match in row.shared.split(",")]
                )
            ]
        )

    assert [(row.contaminated, row.similarity) for row in rows] == [
        (True, 0),
        (True, 0),
        (True, 1),
    ]
    assert rows[2].matches.startswith("3:0:57") and rows[2].n_items < 10
    assert list(map(get_linked_item_ids, rows)) == [
        set(range(2_000)),
        set(range(7, 2_000, 50)),
        set(range(2_000)),
    ]

    aligned_items = []
    index = BenchmarkIndex.build(
        read_benchmark(spark, corpus_dir), read_documents(spark, corpus_dir)
    )
    monkeypatch.setattr(
        seeds,
        "align_each",
        lambda *args: aligned_items.extend(args[0]) or align_each(*args),
    )
    SeedTable(index.entries.toArrow()).search(word_splitter()(pa.array(texts[:1])))
    assert len(aligned_items) <= 10


def test_template_below_match_threshold_contributes_to_item_score(spark):
    template = BENCHMARK_WORDS[:7]
    suffixes = [list(suffix) for suffix in product(["so", "it", "is"], repeat=3)]
    items = [template + suffix for suffix in suffixes] + [
        template + generate_text(n, 30).split() for n in range(2, 32)
    ]
    texts = [*map(planted, [template, items[5], items[40][:13]]), "so it is " * 50_000]
    template_matches, short_item_matches, partial_matches, _ = matches(
        spark, texts, list(enumerate(map(" ".join, items)))
    )
    assert (
        template_matches == []
        and (5, 20) in [match[:2] for match in short_item_matches]
        and [match[:2] for match in partial_matches] == [(40, 26)]
    )


@pytest.mark.parametrize("block_bytes", [1_000, 100_000])
def test_shared_and_unique_words_combine_to_reach_match_threshold(spark, block_bytes):
    items = [
        BENCHMARK_WORDS[:20] + [f"own{n}x{i}" for i in range(20)] for n in range(20)
    ]
    copies = [
        [*items[3][8:20], "so", "so", *items[3][22:24]],
        [*items[4][8:19], "so", "so", *items[4][21:24]],
    ]
    texts = [
        planted(words)
        for words in (*copies, BENCHMARK_WORDS[8:20], BENCHMARK_WORDS[:20])
    ]
    actual = matches(
        spark, texts, list(enumerate(map(" ".join, items))), block_bytes=block_bytes
    )
    scores = [
        [(n, alignment_score(item, text.split())) for n, item in enumerate(items)]
        for text in texts
    ]
    expected = [
        [(n, score) for n, score in doc_scores if score >= 26] for doc_scores in scores
    ]
    assert [
        [match[:2] for match in doc_matches] for doc_matches in actual
    ] == expected and list(map(len, actual)) == [1, 1, 0, 20]
