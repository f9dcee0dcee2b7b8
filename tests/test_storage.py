from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from skyledger.plans.series.daily import daily_country_series
from skyledger.sources.keyed_table import KeyedTable
from skyledger.sources.scratch import materialize
from skyledger.sources.store import MissingOutputError, Store
from skyledger.sources.tables import local_table
from skyledger.sources.workspace import Workspace
from tests.comparing import collect_rows
from tests.tables import EDGE_CASE_NAMES, write_test_tables


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "outputs")


def test_overwrite_replaces_table_and_retains_previous_version(spark, store):
    previous_df = store.write_table("numbers", spark.range(3))
    store.write_table("numbers", spark.range(5))
    assert (store.table("numbers").count(), previous_df.count()) == (5, 3)


def test_failed_write_keeps_previous_version_current(spark, store):
    store.write_table("numbers", spark.range(3))
    with pytest.raises(PySparkException):
        store.write_table(
            "numbers", spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
        )
    assert store.table("numbers").count() == 3
    assert (
        store.write_table("numbers", spark.range(4)).count()
        == store.table("numbers").count()
        == 4
    )


def test_concurrent_writes_are_isolated(spark, store):
    with store.publish("numbers") as first_writer, store.publish(
        "numbers"
    ) as second_writer:
        first_writer.write_table(spark.range(3))
        second_writer.write_table(spark.range(5))
    assert sorted(version.table().count() for version in store.history("numbers")) == [
        3,
        5,
    ]


def test_missing_output_raises_descriptive_error(store):
    with pytest.raises(MissingOutputError, match="no finished 'numbers'"):
        store.table("numbers")


def test_document_and_csv_round_trips_preserve_text(spark, store):
    store.write_document("names", EDGE_CASE_NAMES)
    store.write_csv(
        "table",
        local_table(spark, enumerate(EDGE_CASE_NAMES[1:]), "n int, name string"),
    )
    csv_df = spark.read.csv(
        f"{store.latest('table').path}/rows", header=True, escape='"'
    )
    assert store.document("names") == EDGE_CASE_NAMES
    assert [row.name for row in csv_df.orderBy("n").collect()] == EDGE_CASE_NAMES[1:]


def test_upserts_keep_latest_value_per_key_across_compaction(spark, store):
    table = KeyedTable(store, "pairs", ["key"], compact_after=3)
    expected = {}
    for step in range(8):
        updates = {step: step, step // 2: step, 0: step}
        table.upsert(
            local_table(spark, updates.items(), "key int, value int"), step=step
        )
        expected |= updates
        assert sorted(collect_rows(table.read())) == sorted(expected.items())
        assert table.note("step") == step
    assert len({Path(file).parent for file in table.read().inputFiles()}) == 3


def test_compaction_rewrites_only_changed_month_partitions(spark, store):
    def make_daily_df(values):
        return local_table(
            spark,
            [(date(2025, *month_day), value) for month_day, value in values.items()],
            "day date, value int",
        )

    table = KeyedTable(store, "days", ["day"], date="day", compact_after=2)
    original_files = set(
        table.replace(
            make_daily_df({(1, 5): 1, (2, 5): 2, (2, 6): 3, (3, 5): 4})
        ).inputFiles()
    )
    table.upsert(make_daily_df({(2, 5): 20}))
    assert collect_rows(
        table.matching(make_daily_df({(2, 5): 0, (3, 9): 0})), "value"
    ) == [(20,)]
    table.upsert(make_daily_df({(4, 1): 50}))

    compacted_df = KeyedTable(store, "days", ["day"]).read()
    assert collect_rows(compacted_df.orderBy("day"), "value") == [
        (1,),
        (20,),
        (3,),
        (4,),
        (50,),
    ]
    unchanged_files = original_files & set(compacted_df.inputFiles())
    new_files = set(compacted_df.inputFiles()) - original_files
    assert {Path(file).parent.name[-10:-3] for file in unchanged_files} == {
        "2025-01",
        "2025-03",
    }
    assert {Path(file).parent.name[-10:-3] for file in new_files} == {
        "2025-02",
        "2025-04",
    }


def test_materialize_writes_to_checkpoint_directory(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


def test_saved_table_is_reused_only_while_inputs_are_unchanged(spark, tmp_path):
    reading = {"country": "A", "last_updated": datetime(2025, 1, 1)}
    data_dir = write_test_tables(
        spark, tmp_path / "data", observations=[reading], country_fixes=[]
    )
    daily_country_series(spark, data_dir, tmp_path)
    assert Workspace(spark, data_dir, tmp_path).saved("daily_series").count() == 1
    assert Workspace(spark, data_dir).saved("daily_series") is None

    write_test_tables(
        spark, tmp_path / "data", country_fixes=[{"raw_name": "A", "country": "B"}]
    )
    assert Workspace(spark, data_dir, tmp_path).saved("daily_series") is None


def test_standalone_run_trains_model_once_per_data_version(spark, tmp_path):
    training_row_counts = []

    def train(session, data_dir):
        workspace = Workspace(session, data_dir)
        row_count = workspace.source("observations").count()
        with workspace.publish_model("counter"):
            training_row_counts.append(row_count)

    for row_count in (1, 2):
        data_dir = write_test_tables(spark, tmp_path, observations=[{}] * row_count)
        for _ in range(2):
            Workspace(spark, data_dir).saved_model("counter", train)
    assert training_row_counts == [1, 2]
    with pytest.raises(MissingOutputError):
        Workspace(spark, data_dir, tmp_path / "elsewhere").saved_model("counter", train)
