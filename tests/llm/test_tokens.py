import json
import random
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skyledger.llm import simple8b
from skyledger.llm.documents import read_documents
from skyledger.llm.jobs import token_counts, token_shards
from skyledger.llm.text import sizes_to_offsets
from skyledger.llm.token_counts import (
    _TokenCounter,
    _build_frequent_piece_table,
    count_tokens,
)
from skyledger.llm.token_files import Shard, read_tokens, write_tokens
from skyledger.llm.token_ids import CachedTokenizer
from tests.llm.corpus import documents, sort_rows, generate_text, collect_sorted_tuples

# Synthetic, deliberately garbled text fragments that exercise every tokenizer rule.
FRAGMENTS = [
    *"ab AZ  ..,,''!7\n\n\t\r\x0b\x1c\x00\x85\xa0\u2003\u3000\u0301\u200béßΣİ²٣中😀\U00011f04",
    *[
        "'s",
        "'ll",
        "'re",
        "the",
        "word" * 9,
        "<|endoftext|>",
        "<|startoftext|>",
        "<|",
        "<|ENDOFTEXT|>",
    ],
]


def generate_fuzz_texts(count):
    rng = random.Random(7)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randint(0, 30))) for _ in range(count)]


def reference_token_ids(tokenizer_json, texts):
    tokenizer = Tokenizer.from_str(tokenizer_json)
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


@pytest.mark.parametrize("sizes", [{}, {"table_bits": 3, "cache_bits": 4}])
def test_counts_match_reference_tokenizer_for_any_table_size(
    spark, byte_tokenizer, sizes
):
    texts = [
        *generate_fuzz_texts(8000),
        None,
        "x" * 5000,
        " " * 300,
        generate_text(1, 200_000, "ru"),
        *generate_fuzz_texts(500),
    ]
    counts_df = count_tokens(
        documents(spark, list(enumerate(texts))), byte_tokenizer, **sizes
    ).orderBy("doc_id")
    expected = list(map(len, reference_token_ids(byte_tokenizer, texts)))
    assert [row.n_tokens for row in counts_df.select("n_tokens").collect()] == expected


def test_broadcast_table_contains_common_pre_tokens_without_scanning_input(
    spark, byte_tokenizer
):
    table = _build_frequent_piece_table(byte_tokenizer, table_bits=17)
    entries = {
        key.tobytes()[:-1].rstrip(b"\0"): length
        for key, length in zip(table.keys, table.values)
        if length
    }
    assert len(entries) > 45_000 and entries[b" the"] == entries[b" weather"] == 1
    count_tokens(
        spark.range(1).selectExpr("string(raise_error('was read')) AS text"),
        byte_tokenizer,
    )


def test_chunking_long_texts_preserves_token_counts(byte_tokenizer, monkeypatch):
    monkeypatch.setattr("skyledger.llm.text.CHUNK_BYTES", 3)
    texts = ["".join(generate_fuzz_texts(1500)), "", "空 の\nь  \n a"]
    table = _build_frequent_piece_table(byte_tokenizer, table_bits=3)
    counts = _TokenCounter(
        byte_tokenizer, table.keys, table.values, cache_bits=12
    ).count(pa.array(texts))
    assert counts.to_pylist() == list(
        map(len, reference_token_ids(byte_tokenizer, texts))
    )


def test_token_counts_job_is_exact_and_avoids_shuffle(spark, small_dir, byte_tokenizer):
    doc_ids, texts = zip(
        *read_documents(spark, small_dir).select("doc_id", "text").collect()
    )
    counts = map(len, reference_token_ids(byte_tokenizer, texts))
    result_df = token_counts(spark, small_dir)
    assert collect_sorted_tuples(result_df) == sort_rows(
        (i, len(text.encode()), n, n > 512)
        for i, text, n in zip(doc_ids, texts, counts)
    )
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_count_tokens_rejects_non_byte_level_tokenizer(spark, word_tokenizer):
    with pytest.raises(ValueError, match="byte-level"):
        count_tokens(documents(spark, []), word_tokenizer)


@pytest.mark.parametrize("kind", ["word_tokenizer", "byte_tokenizer"])
@pytest.mark.parametrize("cache_bits", [3, 16])
def test_cached_ids_match_reference_tokenizer(request, kind, cache_bits):
    tokenizer_json = request.getfixturevalue(kind)
    texts = generate_fuzz_texts(2000)
    tokenizer = CachedTokenizer(tokenizer_json, cache_bits)
    for batch in ([text for text in texts if "<|end" not in text], texts, [""]):
        ids, offsets = tokenizer.encode(pa.array(batch))
        assert [
            part.tolist() for part in np.split(ids, offsets[1:-1])
        ] == reference_token_ids(tokenizer_json, batch)


def test_words_bypassing_normalizer_match_reference_tokenizer(word_tokenizer):
    rng = random.Random(3)
    letters = list(filter(str.isalpha, map(chr, range(0x600))))
    text = " ".join(
        [
            "ΟΔΟΣ",
            "İİ",
            *(
                "".join(rng.choices(letters, k=rng.randint(1, 6)))
                for _ in range(20_000)
            ),
        ]
    )
    ids, _ = CachedTokenizer(word_tokenizer, 4).encode(pa.array([text]))
    assert [ids.tolist()] == reference_token_ids(word_tokenizer, [text])


def test_ignores_tokenizer_truncation_config(word_tokenizer):
    truncation_config = {
        "direction": "Right",
        "max_length": 2,
        "strategy": "LongestFirst",
        "stride": 0,
    }
    tokenizer = CachedTokenizer(
        json.dumps(json.loads(word_tokenizer) | {"truncation": truncation_config}), 4
    )
    assert [tokenizer.encode(pa.array(["a b c d"]))[0].tolist()] == reference_token_ids(
        word_tokenizer, ["a b c d"]
    )


def test_simple8b_packs_with_densest_selector():
    values = np.array(
        [*[0] * 240, *[1] * 60, 5, 6, 7, 2**15 - 1, 2**31, 3, 4], np.uint32
    )
    words, offsets = simple8b.pack(values, np.array([0, 304, 304, 307]))
    four_value_word = 12 << 60 | (2**15 - 1) << 45 | 7 << 30 | 6 << 15 | 5
    assert words.tolist() == [
        0,
        2 << 60 | 2**60 - 1,
        four_value_word,
        15 << 60 | 2**31,
        14 << 60 | 4 << 30 | 3,
    ]
    assert offsets.tolist() == [0, 3, 3, 5]


def test_large_id_is_escaped_instead_of_increasing_bit_width():
    main, escapes = simple8b.encode_ids(
        np.array([9000, 40_000, 9000, 9000], np.uint32), np.array([0, 4])
    )
    assert (
        simple8b.unpack(main.words).tolist() == [9001, 0, 9001, 9001]
        and len(main.words) == 1
    )
    assert simple8b.unpack(escapes.words).tolist() == [
        40_000 - simple8b.ESCAPE_THRESHOLD
    ]


ids = (
    st.sampled_from([0, 1, 32_766, 32_767, 32_768, 2**32 - 1])
    | st.integers(0, 2**32 - 1)
    | st.integers(0, 99)
)
runs = st.lists(st.tuples(ids, st.sampled_from([1, 1, 2, 7, 61, 250])), max_size=6)


@settings(deadline=None)
@given(
    st.lists(
        runs.map(
            lambda block_runs: [
                value for value, run_length in block_runs for _ in range(run_length)
            ]
        ),
        max_size=5,
    )
)
def test_each_block_decodes_independently(blocks):
    values = np.array([value for block in blocks for value in block], np.uint32)
    streams = simple8b.encode_ids(
        values, sizes_to_offsets([len(block) for block in blocks])
    )
    assert (
        simple8b.decode_ids(*(stream.words for stream in streams)).tolist()
        == values.tolist()
    )
    for i, block in enumerate(blocks):
        block_words = (words[offsets[i] : offsets[i + 1]] for words, offsets in streams)
        assert simple8b.decode_ids(*block_words).tolist() == block


def test_shards_round_trip_in_doc_id_order(either_spark, word_tokenizer, tmp_path):
    texts = [
        None,
        "",
        generate_text(0, 3000, "fr"),
        *generate_fuzz_texts(200),
        "twice",
        "twice",
        "no id",
    ]
    doc_ids = [*range(-3, 200), 500, 500, None]
    rows = random.Random(0).sample(list(zip(doc_ids, texts)), len(texts))
    output_dir = f"{tmp_path}/with space"
    manifest_df = write_tokens(
        documents(either_spark, rows), output_dir, word_tokenizer, 2, shard_ids=100
    )

    expected = [
        [*token_ids, 2] for token_ids in reference_token_ids(word_tokenizer, texts)
    ]
    actual = read_tokens(either_spark, output_dir).orderBy("start").collect()
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == expected
    assert [(row.doc_id, row.start) for row in actual] == list(
        zip(doc_ids, sizes_to_offsets(list(map(len, expected))))
    )
    files = sorted(Path(output_dir).rglob("*.s8b"))
    assert [file.name for file in files] == [
        row.file for row in manifest_df.orderBy("start").collect()
    ]
    with pytest.raises(ValueError, match="header"):
        Shard.parse(files[0].read_bytes()[:-8])


def test_read_tokens_ignores_old_versions_and_files_from_failed_attempts(
    spark, word_tokenizer, tmp_path
):
    write_tokens(documents(spark, [(1, "old")]), str(tmp_path), word_tokenizer, 2)
    write_tokens(documents(spark, [(2, "new")]), str(tmp_path), word_tokenizer, 2)
    shard_path = max(tmp_path.rglob("*.s8b"))
    shard_path.with_name("0000000-00000-lost.s8b").write_bytes(shard_path.read_bytes())
    assert collect_sorted_tuples(
        read_tokens(spark, str(tmp_path)).select("doc_id", "start")
    ) == [(2, 0)]


def test_token_shards_job_reports_offsets_lengths_and_checksums(
    spark, small_dir, word_tokenizer
):
    doc_ids, texts = zip(
        *read_documents(spark, small_dir)
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )
    ids_with_eos = [
        np.array([*token_ids, 2], "<u4")
        for token_ids in reference_token_ids(word_tokenizer, texts)
    ]
    expected = zip(
        doc_ids,
        sizes_to_offsets(list(map(len, ids_with_eos))).tolist(),
        map(len, ids_with_eos),
        map(zlib.crc32, ids_with_eos),
    )
    assert collect_sorted_tuples(token_shards(spark, small_dir)) == sort_rows(expected)
