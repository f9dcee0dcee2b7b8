"""Test every operator and stage with nulls, duplicates, very long texts, empty tables and conflicting column names."""

import hashlib

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from corpus_pipeline import STAGES
from skyledger.llm.benchmark_index import BenchmarkIndex
from skyledger.llm.decontamination import find_contamination
from skyledger.llm.documents import BENCHMARK_SCHEMA, read_benchmark
from skyledger.llm.exact_dedup import DigestIndex
from skyledger.llm.language import LanguageModel
from skyledger.llm.line_dedup import remove_boilerplate
from skyledger.llm.mixing import Level, mix_sources
from skyledger.llm.pii import find_personal_data
from skyledger.llm.simhash import near_duplicate_groups
from skyledger.llm.substring_dedup import remove_repeated_passages
from skyledger.llm.token_counts import count_tokens
from skyledger.sources.tables import local_table
from tests.llm.brute_force import fingerprint
from tests.llm.corpus import documents, generate_text, collect_sorted_tuples

TEXT = generate_text(1, 80)
ROWS = [
    (1, TEXT, "en", "a"),
    (1, TEXT, "en", "a"),
    (1, generate_text(2, 80, "de"), "de", "b"),
    (None, TEXT, None, "b"),
    (None, None, None, None),
    (2, "", "en", None),
    (3, " \n ", "", ""),
    (-4, generate_text(3, 250_000), "en", "a"),
    (5, "x" * 20_000, "fr", "c"),
]
INTERMEDIATE_COLUMNS = (
    "row doc_rank text_hash path tokens draw budget fingerprint leader digest anchor start end site line lines "
    "removed place prediction match item_id keep_id count _salt a.b"
).split()
RESULT_COLUMNS = "spans score rejected n_lines n_tokens matches shared epoch".split()


@pytest.fixture
def operators(spark, small_dir, byte_tokenizer, tmp_path):
    benchmark_df = read_benchmark(spark, small_dir)
    return {
        "personal data": find_personal_data,
        "language": lambda docs: LanguageModel.fit(docs).identify(docs),
        "lines": lambda docs: remove_boilerplate(docs, min_sites=2),
        "token counts": lambda docs: count_tokens(docs, byte_tokenizer),
        "near copies": near_duplicate_groups,
        "exact copies": lambda docs: DigestIndex(spark, str(tmp_path)).add(docs),
        "contamination": lambda docs: find_contamination(
            docs, BenchmarkIndex.build(benchmark_df, docs)
        ),
        "mixing": lambda docs: mix_sources(docs, [Level("lang"), Level("source")]),
        "passages": remove_repeated_passages,
    }


def with_conflicting_columns(docs):
    return docs.withColumns(
        {name: F.lit("mine") for name in INTERMEDIATE_COLUMNS + RESULT_COLUMNS}
    )


@pytest.mark.parametrize(
    ("name", "rows", "passes_columns"),
    [
        ("personal data", 9, True),
        ("language", 9, True),
        ("lines", 9, True),
        ("token counts", 9, True),
        ("near copies", 9, False),
        ("exact copies", 9, False),
        ("contamination", 9, True),
        ("mixing", 6, True),
        ("passages", 9, False),
    ],
)
def test_operators_handle_edge_case_rows(spark, operators, name, rows, passes_columns):
    assert operators[name](documents(spark, [])).collect() == []
    result_df = operators[name](with_conflicting_columns(documents(spark, ROWS)))
    actual = result_df.collect()
    assert len(actual) == rows and len(set(result_df.columns)) == len(result_df.columns)
    assert not passes_columns or {
        row[column] for row in actual for column in INTERMEDIATE_COLUMNS
    } == {"mine"}


def test_operators_do_not_truncate_long_text(spark, operators, byte_tokenizer):
    # The email address is fictitious.
    first_line = generate_text(3, 250_000)
    last_line = f"{TEXT} ada@example.org"
    text = f"{first_line}\n{last_line}"
    docs = documents(
        spark,
        [
            (1, last_line, "en", "a"),
            (2, text, "en", "b"),
            (3, generate_text(2, 80, "de"), "de", "b"),
        ],
    )

    def run_operator(name):
        return operators[name](docs).filter("doc_id = 2").first()

    assert [span[:3] for span in run_operator("personal data").spans] == [
        ("email", len(text) - 15, len(text))
    ]
    assert (
        run_operator("language").lang_pred == "en"
        and run_operator("lines").text == first_line
    )
    assert run_operator("token counts").n_tokens == len(
        Tokenizer.from_str(byte_tokenizer).encode(text)
    )
    assert run_operator("near copies").fingerprint % 2**64 == fingerprint(text)
    assert (
        run_operator("exact copies").digest
        == hashlib.sha256(f"{first_line} {last_line}".encode()).digest()
    )
    assert (
        run_operator("mixing").n_tokens == -(-len(text) // 3)
        and run_operator("passages").n_removed == 81
    )
    index = BenchmarkIndex.build(
        local_table(spark, [(7, TEXT)], BENCHMARK_SCHEMA), docs
    )
    assert find_contamination(docs, index).filter("doc_id = 2").first().matches == [
        (7, 160, 1, 250_000, 250_080)
    ]


@pytest.mark.parametrize(
    ("stage", "kept"),
    [
        ("language_id", [0, 1, 2, 3, 7]),
        ("simhash_near_dedup", [0, 2, 5, 7, 8]),
        ("benchmark_decontamination", range(9)),
        ("source_mixing", [0, 1, 2, 3, 7, 8]),
    ],
)
def test_filtering_stages_handle_edge_case_rows(spark, small_dir, stage, kept):
    assert dict(STAGES)[stage](spark, documents(spark, []), small_dir).collect() == []
    result_df = dict(STAGES)[stage](
        spark, with_conflicting_columns(documents(spark, ROWS)), small_dir
    )
    assert collect_sorted_tuples(result_df) == collect_sorted_tuples(
        with_conflicting_columns(documents(spark, [ROWS[i] for i in kept]))
    )


def test_output_stage_handles_edge_case_rows(spark, small_dir):
    stage = dict(STAGES)["token_output"]
    assert stage(spark, documents(spark, []), small_dir).collect() == []
    output_rows = (
        stage(spark, with_conflicting_columns(documents(spark, ROWS)), small_dir)
        .orderBy("start")
        .collect()
    )
    assert [row.doc_id for row in output_rows] == [-4, 1, 1, 1, 2, 3, 5, None, None]
