"""Tests that per-window costs stay low, since training windows are many times larger than their source series."""

import re

import numpy as np
import pyarrow as pa
import pytest

from skyledger.models import forecasters
from skyledger.operators.batches import to_lists
from skyledger.operators.scaling import Scaler, damp
from skyledger.plans.series import windows
from skyledger.plans.training import hybrid
from skyledger.sources import sizing
from skyledger.sources.workspace import Workspace


def test_saved_windows_use_zstd_compression(spark, small_dir):
    files = windows.hybrid_training_windows(spark, small_dir).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_training_window_plan_shuffles_by_country_once(spark, small_dir, capsys):
    windows.multivariate_training_windows(spark, small_dir).explain()
    assert (
        len(
            re.findall(
                r"Exchange hashpartitioning\(country#\d+, \d+\)",
                capsys.readouterr().out,
            )
        )
        == 1
    )


def test_sequence_forecaster_damps_only_used_values(monkeypatch):
    features = list(windows.MULTIVARIATE_WINDOWS.features)
    damped_sizes = []
    monkeypatch.setattr(
        forecasters,
        "damp",
        lambda values: damped_sizes.append(values.size) or damp(values),
    )
    scaler = Scaler(features, [0.0] * 25, [1.0] * 25, 1)
    inputs = np.ones((4, 30, 25))
    forecasters.SequenceForecaster({"dynamic": scaler}, 30, 7).design(
        pa.record_batch({"inputs": to_lists(inputs)})
    )
    assert sum(damped_sizes) < inputs.size / 3


def count_shuffled_rows(plan):
    """Return the total shuffle records written by the Exchange nodes of an executed plan."""
    node_name = plan.nodeName()
    if node_name == "AdaptiveSparkPlan" or node_name.endswith("QueryStage"):
        return count_shuffled_rows(
            plan.executedPlan() if node_name == "AdaptiveSparkPlan" else plan.plan()
        )
    records_written = (
        plan.metrics().apply("shuffleRecordsWritten").value()
        if node_name == "Exchange"
        else 0
    )
    return records_written + sum(
        count_shuffled_rows(plan.children().apply(i))
        for i in range(plan.children().size())
    )


@pytest.mark.parametrize("busy_readings", [0, 30_000])
def test_resampling_shuffles_once_and_preaggregates_skewed_country(
    spark, busy_readings
):
    readings_df = spark.range(0, 1_000 + busy_readings, numPartitions=2).selectExpr(
        "IF(id < 1000, string(id div 10), 'busy') AS country",
        "CAST(date_add('2025-01-01', int(id % 10)) AS timestamp_ntz) AS last_updated",
        "id AS a",
    )
    daily_df = windows.resample_daily(readings_df)
    expected_means = (
        readings_df.groupBy("country", readings_df.last_updated.cast("date"))
        .avg("a")
        .collect()
    )
    assert sorted(
        (row.country, row.obs_date, row.a) for row in daily_df.collect()
    ) == sorted(map(tuple, expected_means))
    assert count_shuffled_rows(daily_df._jdf.queryExecution().executedPlan()) == (
        1_030 if busy_readings else 1_000
    )


def test_saved_forecasts_use_zstd_compression(spark, small_dir, tmp_path):
    files = hybrid.train_hybrid_forecaster(spark, small_dir, str(tmp_path)).inputFiles()
    assert files and all(file.endswith(".zstd.parquet") for file in files)


def test_task_input_size_is_bounded_regardless_of_core_count(
    spark, small_dir, monkeypatch
):
    monkeypatch.setattr(sizing, "BYTES_PER_TASK", 2**13)
    prepared_df = windows.load_prepared(
        Workspace(spark, small_dir), windows.HYBRID_WINDOWS
    )
    assert sizing.task_count(prepared_df) > max(
        sizing.shuffle_partitions(spark.range(1)), 4
    )
    assert prepared_df.sparkSession.conf.get(
        "spark.sql.files.maxPartitionBytes"
    ) == str(2**13)
    assert spark.conf.get("spark.sql.files.maxPartitionBytes") != str(2**13)
