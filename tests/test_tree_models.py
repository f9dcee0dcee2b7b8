"""Tests for the tree ensemble jobs, using few trees to keep the suite fast."""

import shutil

import numpy as np
import pandas as pd
import pytest
from skyledger.plans.serving.points import climatology_point_predictions
from skyledger.plans.training import climatology
from skyledger.sources.store import Store
from skyledger.streaming.readings import stream_score_observations
from tests.tables import read_pandas_table


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("trees"))


def ridge(x, y):
    design = np.column_stack([np.ones(len(x)), x])
    return np.linalg.solve(
        design.T @ design + np.diag([0] + [1] * x.shape[1]), design.T @ y
    )


def test_climatology_holds_out_next_year_given_enough_rows(spark, data_dir):
    split_type, train_df, test_df = climatology.split_by_year(
        spark.read.parquet(f"{data_dir}/observations.parquet")
    )
    valid_pdf = read_pandas_table(data_dir, "observations").dropna(
        subset=["latitude", "longitude", "temperature_celsius"]
    )
    years = valid_pdf.last_updated.dt.year
    assert (split_type, train_df.count(), test_df.count()) == (
        "year",
        (years == 2024).sum(),
        (years == 2025).sum(),
    )
