"""Tests for one-hot encoding. All weather conditions are synthetic."""

from pyspark.ml.linalg import SparseVector
from pyspark.ml.stat import Summarizer
from pyspark.sql import functions as F

from skyledger.operators.encoding import Vocabulary
from skyledger.plans.preparation.conditions import VOCABULARY_TABLE, one_hot_conditions
from skyledger.sources.store import Store
from tests.comparing import collect_rounded_rows
from tests.tables import make_feed_line, write_test_tables


def test_normalizes_case_and_padding_and_reserves_slots_for_unseen_and_missing_labels(
    either_spark, tmp_path
):
    training_labels = [
        "light rain",
        "\tLIGHT RAIN\N{NO-BREAK SPACE}",
        "light  rain",
        "éclair",
        "Zephyr",
        " ",
        None,
    ]
    feed_lines = [
        make_feed_line(condition_text=text) for text in (" zephyr", "eclair", "")
    ] + ["junk"]
    tables = {
        "observations": [{"condition_text": t} for t in training_labels],
        "feed_lines": [{"raw_line": t} for t in feed_lines],
    }
    actual = one_hot_conditions(
        either_spark,
        write_test_tables(either_spark, tmp_path / "data", **tables),
        tmp_path,
    )
    expected_slots = [2, 4, 5, 1, 1, 0, 3, 2, 5, 5]
    assert [row[3:] for row in collect_rounded_rows(actual)] == [
        (slot, 6) for slot in expected_slots
    ]

    store = Store(either_spark, tmp_path)
    assert collect_rounded_rows(store.table(VOCABULARY_TABLE)) == [
        ("Light  Rain", 0),
        ("Light Rain", 1),
        ("Zephyr", 2),
        ("Éclair", 3),
    ]
    vectors = store.table("condition_vectors").orderBy("origin", "source_id").collect()
    assert [row.vector for row in vectors] == [
        SparseVector(6, {slot: 1}) for slot in expected_slots
    ]
    assert {type(row.vector) for row in vectors} == {SparseVector}


def test_large_vocabulary_avoids_driver_collection_and_works_with_spark_ml(
    large_spark, tmp_path, monkeypatch
):
    labels_df = large_spark.range(90_000).selectExpr(
        "id", "IF(id % 3 = 0, 'hot', format_string('%05d', id)) AS label"
    )
    with monkeypatch.context() as patch, Store(large_spark, tmp_path).publish(
        "vocabulary"
    ) as version:
        for collect_method in ("collect", "toArrow", "toPandas", "toLocalIterator"):
            patch.setattr(type(labels_df), collect_method, None)
        encoded = Vocabulary.learn(labels_df, version).encode(labels_df, "id")
    assert "Python" not in encoded._jdf.queryExecution().executedPlan().toString()
    assert encoded.where(
        "slot != IF(label = 'hot', 60000, id - id div 3 - 1)"
    ).isEmpty()
    assert list(encoded.agg(Summarizer.sum(F.col("vector"))).first()[0]) == [
        1
    ] * 60_000 + [30_000, 0, 0]
