import pyarrow as pa

import corpus_pipeline
from skyledger.llm.documents import read_documents
from skyledger.llm.token_files import read_tokens
from skyledger.sources.scratch import materialize
from tests.llm.corpus import generate_text


def test_each_stage_processes_previous_stage_output(spark, write_corpus, tmp_path):
    benchmark_text = generate_text("a made-up benchmark item", 30)
    clean_rows = [
        (n, generate_text(n, 150, language), language, f"src{n % 3}")
        for n, language in enumerate(["en", "fr"] * 40)
    ]
    bad_rows = [
        (100, "1 2 3 4"),
        (101, clean_rows[0][1].upper().lower() + " "),
        (102, f"{generate_text(102, 90)} {benchmark_text}"),
    ]
    corpus_dir = write_corpus(clean_rows + bad_rows, [(0, benchmark_text)])

    docs, doc_ids_by_stage = read_documents(spark, corpus_dir), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = materialize(stage(spark, docs, corpus_dir))
        assert docs.dtypes == read_documents(spark, corpus_dir).dtypes
        doc_ids_by_stage.append(sorted(row.doc_id for row in docs.collect()))
    assert doc_ids_by_stage[:3] == [
        [*range(80), 101, 102],
        [*range(80), 102],
        [*range(80)],
    ]
    assert 58 <= len(set(doc_ids_by_stage[3])) == len(doc_ids_by_stage[3]) <= 70

    output_df = corpus_pipeline.run(spark, corpus_dir, f"{tmp_path}/out").orderBy(
        "start"
    )
    assert [row.doc_id for row in output_df.collect()] == doc_ids_by_stage[3]
    assert read_tokens(spark, f"{tmp_path}/out").count() == len(doc_ids_by_stage[3])


def test_limits_arrow_batch_size_without_changing_session_config(spark, write_corpus):
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    corpus_dir = write_corpus([(1, generate_text(1, 50))])
    original_value = spark.conf.get(config_key)
    filtered_df = corpus_pipeline.identify_language(
        spark, read_documents(spark, corpus_dir), corpus_dir
    )
    texts_df = filtered_df.selectExpr("explode(sequence(1, 2000)) AS n").selectExpr(
        "repeat(string(n), 1000) AS text"
    )
    batch_sizes_df = texts_df.mapInArrow(
        lambda batches: (pa.record_batch({"n": [b.nbytes]}) for b in batches),
        "n bigint",
    )
    assert (
        max(row.n for row in batch_sizes_df.collect()) < 2**20
        and spark.conf.get(config_key) == original_value
    )
