"""Tests for the saved ML pipeline against equivalent steps in NumPy."""

import json
import subprocess
import sys
from pathlib import Path

import numpy as np
import pytest

import skyledger
from skyledger.plans.training.bundle import (
    BUNDLE,
    fit_bundle,
    score_feed_with_bundle,
    score_with_bundle,
)
from skyledger.sources.store import Store
from skyledger.sources.tables import read_table
from skyledger.streaming.runner import LandingZone, StreamRunner, await_queries
from tests.comparing import assert_same_rows
from tests.tables import make_table

SCORING_SCRIPT = """
import sys
from skyledger.plans.training.bundle import BUNDLE, score_with_bundle
from skyledger.session import build_session
from skyledger.sources.feed import parse_readings
from skyledger.sources.workspace import Workspace

space = Workspace(build_session("local[1]"), *sys.argv[1:])
scored = score_with_bundle(space.models.latest(BUNDLE), parse_readings(space.source("feed_lines")))
print([predicted for _, predicted in sorted(scored.select("line_id", "predicted").collect())])
"""


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("bundle"))


@pytest.fixture(scope="module")
def scores(spark, awkward_nan_dir, store):
    return (
        score_feed_with_bundle(spark, awkward_nan_dir, store.root)
        .toPandas()
        .sort_values("line_id")
    )


def test_bundle_reproduces_scores_in_separate_application(
    scores, awkward_nan_dir, store
):
    command = [sys.executable, "-c", SCORING_SCRIPT, awkward_nan_dir, store.root]
    stdout = subprocess.check_output(
        command, cwd=Path(skyledger.__file__).parents[1], text=True, timeout=300
    )
    assert json.loads(stdout.splitlines()[-1]) == list(scores.predicted)


def test_scoring_preserves_input_columns_and_reports_missing_columns(
    spark, scores, small_dir, store
):
    readings = read_table(spark, small_dir, "observations")
    assert_same_rows(
        score_with_bundle(store.latest(BUNDLE), readings).drop("predicted"), readings
    )
    with pytest.raises(ValueError, match="missing columns: cloud"):
        score_with_bundle(store.latest(BUNDLE), readings.drop("cloud"))


def test_streaming_scores_match_batch_scores(spark, scores, small_dir, store, tmp_path):
    readings = read_table(spark, small_dir, "observations")
    bundle = store.latest(BUNDLE)
    readings.write.parquet(f"{tmp_path}/landed")
    runner = StreamRunner(
        Store(spark, tmp_path), {"observations": LandingZone(f"{tmp_path}/landed")}
    )
    await_queries(
        [
            runner.append(
                "scored", score_with_bundle(bundle, runner.read("observations"))
            )
        ]
    )
    expected = score_with_bundle(bundle, readings)
    assert_same_rows(runner.appended("scored", expected.schema), expected)


def test_ignores_constant_and_all_null_features_and_omits_cv_mae_for_small_input(spark):
    # Synthetic data: wind is 1, 3, 2 after imputation, so its extremes are 1.5 ** 0.5 standard deviations from the mean.
    rows = [
        {"temperature_celsius": t, "wind_kph": w, "cloud": 7}
        for t, w in [(0.0, 1.0), (8.0, 3.0), (4.0, np.nan)]
    ]
    model, validation = fit_bundle(
        make_table(spark, "observations", [*rows, {"wind_kph": 99.0}]), 5, [1.0]
    )
    test_df = make_table(
        spark, "observations", [{}, {"wind_kph": 3.0, "cloud": 100, "humidity": 5}]
    )
    assert [
        row.predicted for row in model.transform(test_df).orderBy("row_id").collect()
    ] == pytest.approx([4, 7])
    assert validation["cv_mae"] is None


def test_cross_validation_selects_best_penalty_and_refits(spark):
    train_df = make_table(
        spark,
        "observations",
        [{"temperature_celsius": 2.0 * (n % 7), "cloud": n % 7} for n in range(28)],
    )
    model, validation = fit_bundle(train_df, 2, [100.0, 1e-6])
    assert validation == {"penalty": 1e-6, "cv_mae": pytest.approx(0, abs=1e-5)}
    assert (
        model.transform(train_df)
        .selectExpr("max(abs(predicted - temperature_celsius))")
        .first()[0]
        < 1e-5
    )
