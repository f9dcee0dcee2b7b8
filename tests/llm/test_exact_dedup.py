import hashlib
import random
import re
from collections import defaultdict
from importlib.resources import files

import duckdb
import pyarrow.parquet as pq

from skyledger.llm.exact_dedup import DigestIndex
from skyledger.llm.jobs import exact_duplicates
from skyledger.sources.scratch import materialize
from tests.llm.corpus import documents, sort_rows, collect_sorted_tuples


def add_and_collect_results(index, spark, rows):
    return collect_sorted_tuples(index.add(documents(spark, rows)).drop("digest"))


def test_normalizes_whitespace_and_keeps_smallest_id(either_spark, tmp_path):
    rows = [
        (4, "a b"),
        (2, "a \t\n b"),
        (2, "a \t\n b"),
        (None, "a\rb"),
        (5, "a b "),
        (6, "A b"),
        (7, "a\xa0b"),
    ]
    rows += [(9, None), (8, ""), (10, " "), (None, "alone")]
    assert add_and_collect_results(
        DigestIndex(either_spark, str(tmp_path)), either_spark, rows
    ) == sort_rows(
        [
            *[
                (4, 2, 4, False),
                (2, 2, 4, True),
                (2, 2, 4, False),
                (None, 2, 4, False),
                (9, 8, 2, False),
                (8, 8, 2, True),
            ],
            *[(doc_id, doc_id, 1, True) for doc_id in (5, 6, 7, 10, None)],
        ]
    )


def test_returns_and_counts_duplicate_rows_and_null_ids(either_spark, write_corpus):
    corpus_dir = write_corpus([(None, "no id")] * 1_000 + [(7, "repeated")] * 3)
    result_df = exact_duplicates(either_spark, corpus_dir)
    expected = [(None, None, 1_000, i == 0) for i in range(1_000)] + [
        (7, 7, 3, i == 0) for i in range(3)
    ]
    assert collect_sorted_tuples(result_df.drop("text_sha256")) == sort_rows(expected)
    with duckdb.connect() as connection:
        connection.read_parquet(
            f"{corpus_dir}/documents.parquet/*.parquet"
        ).create_view("documents")
        sql_rows = connection.sql(
            (files("skyledger.llm") / "exact_duplicates.sql").read_text()
        ).fetchall()
    assert collect_sorted_tuples(result_df) == sort_rows(sql_rows)


def test_canonical_document_repeated_in_later_batch_is_kept_once(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path))
    add_and_collect_results(index, spark, [(10, "old")])
    expected = sort_rows([(1, 10, 3, False), (10, 10, 3, True), (10, 10, 3, False)])
    assert (
        add_and_collect_results(index, spark, [(1, "old"), (10, "old"), (10, "old")])
        == expected
    )


def test_index_persists_after_catalog_drop_and_add_is_idempotent(spark, tmp_path):
    path = f"{tmp_path}/it's an index"
    add_and_collect_results(
        DigestIndex(spark, path, buckets=3), spark, [(10, "old"), (11, "older")]
    )
    for table in spark.catalog.listTables(pattern="digest_index_*"):
        spark.sql(f"DROP TABLE {table.name}")

    index = DigestIndex(spark, path, buckets=50)
    batch = [(1, "old"), (21, "new"), (20, "new")]
    expected = sort_rows([(1, 10, 1, False), (20, 20, 2, True), (21, 20, 2, False)])
    assert (
        add_and_collect_results(index, spark, batch)
        == add_and_collect_results(index, spark, batch)
        == expected
    )
    assert index.buckets == 3 and collect_sorted_tuples(
        index.entries().select("keep_id")
    ) == [(10,), (11,), (20,)]


def test_index_is_bucketed_sorted_and_not_shuffled_in_join(spark, tmp_path):
    index = DigestIndex(spark, f"{tmp_path}/index", buckets=4)
    for start in (0, 100):
        added_df = index.add(
            documents(
                spark, [(doc_id, str(doc_id)) for doc_id in range(start, start + 150)]
            )
        )
    plan = (
        index.unseen(materialize(added_df))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert (
        "SortMergeJoin" in plan
        and "LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count("Exchange") == 1
    )

    assert collect_sorted_tuples(
        index.compacted(f"{tmp_path}/compact").entries()
    ) == collect_sorted_tuples(index.entries())
    buckets = [
        pq.read_table(file)["digest"].to_pylist()
        for file in (tmp_path / "compact").rglob("*.parquet")
    ]
    assert (
        len(buckets) == 4
        and sum(map(len, buckets)) == 250
        and all(bucket == sorted(bucket) for bucket in buckets)
    )


def test_job_matches_python_reference_and_anti_join_removes_later_duplicates(
    spark, write_corpus, monkeypatch
):
    rng = random.Random(2)
    ids_by_digest = defaultdict(list)
    removed_counts = []
    original_unseen = DigestIndex.unseen
    rows = [
        (n, "".join(rng.choices("ab \t\n", k=rng.randint(0, 6))))
        for n in range(-200, 400)
    ]
    for doc_id, text in rows:
        ids_by_digest[
            hashlib.sha256(re.sub(r"\s+", " ", text).encode()).hexdigest()
        ].append(doc_id)

    def spy_on_unseen(index, digests_df):
        removed_counts.append(
            digests_df.count() - original_unseen(index, digests_df).count()
        )
        return original_unseen(index, digests_df)

    monkeypatch.setattr(DigestIndex, "unseen", spy_on_unseen)
    expected = [
        (n, ids[0], len(ids), n == ids[0], digest)
        for digest, ids in ids_by_digest.items()
        for n in ids
    ]
    assert collect_sorted_tuples(
        exact_duplicates(spark, write_corpus(rows[::-1]))
    ) == sort_rows(expected)
    assert [count > 0 for count in removed_counts] == [False, True, True]
