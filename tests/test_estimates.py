"""Test approximate, sampling and non-SQL jobs against exact results computed with pandas."""

from statistics import NormalDist

import numpy as np
import pytest
from skyledger.plans.analysis.distributions import approx_country_outliers
from skyledger.plans.analysis.spatial import sample_observations
from skyledger.plans.evaluation.errors import residual_qq_points
from skyledger.plans.quality.profiles import (
    approx_column_profile,
    describe,
    sketch_profile,
)
from skyledger.sources.schemas import NUMERIC_COLUMNS, SOURCE_COLUMNS
from skyledger.sources.tables import read_table
from tests.comparing import expected_frame
from tests.tables import read_pandas_table, make_table


def assert_close_in_rank(values, estimate, p):
    assert (values == estimate).any()
    assert (values <= estimate).sum() >= (p - 0.005) * len(values) - 1
    assert (values < estimate).sum() <= (p + 0.005) * len(values) + 1


def test_approx_profile_is_close_to_exact_profile(spark, data_dir):
    readings = read_pandas_table(data_dir, "observations")
    profile = approx_column_profile(spark, data_dir).collect()
    assert sorted(row.column_name for row in profile) == sorted(SOURCE_COLUMNS)
    for name, count, distinct_count, *quartiles in profile:
        values = readings[name].dropna()
        assert count == len(values)
        assert distinct_count == pytest.approx(values.nunique(), rel=0.05, abs=2)
        if name in NUMERIC_COLUMNS:
            for estimate, p in zip(quartiles, (0.25, 0.5, 0.75)):
                assert_close_in_rank(values, estimate, p)
        else:
            assert quartiles == [None] * 3


def test_profiles_include_all_null_column(spark):
    null_df = make_table(spark, "observations", [{}])
    assert tuple(sketch_profile(null_df, ["cloud"], ["cloud"]).first()) == (
        "cloud",
        0,
        0,
        None,
        None,
        None,
    )
    assert tuple(describe(null_df, ["cloud"]).first()) == ("cloud", 0, *[None] * 7)


def test_country_outlier_counts_are_exact_for_approx_iqr_bounds(
    either_spark, awkward_dir
):
    readings = expected_frame("fixed_readings", awkward_dir).dropna(
        subset="temperature_celsius"
    )
    temperatures = dict(list(readings.groupby("country").temperature_celsius))
    for row in approx_country_outliers(either_spark, awkward_dir).collect():
        values = temperatures.pop(row.country)
        margin = 1.5 * (row.p75 - row.p25)
        assert_close_in_rank(values, row.p25, 0.25)
        assert_close_in_rank(values, row.p75, 0.75)
        assert (row.records, row.lower_bound, row.upper_bound) == (
            len(values),
            row.p25 - margin,
            row.p75 + margin,
        )
        assert (
            row.outliers
            == (~values.between(row.lower_bound - 1e-9, row.upper_bound + 1e-9)).sum()
        )
    assert not temperatures


def test_sample_matches_population_distribution(spark, data_dir):
    sample = sample_observations(spark, data_dir).toPandas()
    population = read_pandas_table(data_dir, "observations").dropna(
        subset=sample.columns
    )
    population["tenth"] = np.ceil(10 * population.row_id.rank(pct=True))
    sampled = population.merge(sample)
    assert len(sampled) == sampled.row_id.nunique() == 10_000
    for column in ("country", "tenth"):
        sample_freq, population_freq = (
            df[column].value_counts(normalize=True) for df in (sampled, population)
        )
        assert (sample_freq - population_freq).abs().max() < 0.025


def test_residual_qq_points_match_reference(either_spark, awkward_dir):
    pairs = expected_frame("forecast_actual_pairs", awkward_dir).dropna(subset="error")
    result = (
        residual_qq_points(either_spark, awkward_dir).orderBy("error_rank").toPandas()
    )
    assert len(result) == len(pairs)
    for model, points in result.groupby("model_name"):
        errors = np.sort(pairs.error[pairs.model_name == model])
        n = len(points)
        positions = (np.arange(1, n + 1) - 0.3175) / (n + 0.365)
        positions[[0, -1]] = 1 - 0.5 ** (1 / n), 0.5 ** (1 / n)
        quantiles = np.array([NormalDist().inv_cdf(p) for p in positions])
        fitted_line = (
            np.polyval(np.polyfit(quantiles, errors, 1), quantiles)
            if n > 1
            else [np.nan]
        )
        expected = np.column_stack(
            [np.arange(1, n + 1), errors, quantiles, fitted_line]
        )
        np.testing.assert_allclose(
            points.drop(columns="model_name"), expected, atol=1e-9
        )
