"""Test differencing and ARMA order selection against textbook formulas, published tables and synthetic series."""

import math
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.models import kalman
from skyledger.operators.stationarity import kpss_p_value
from skyledger.plans.training import orders
from skyledger.plans.training.diagnostics import unit_root_significance
from skyledger.sources.tables import local_table
from tests.comparing import expected_frame, run_jobs
from tests.test_diagnostics import (
    DAYS_SCHEMA,
    arma_covariance,
    dense_log_likelihood_terms,
    is_admissible,
)


def make_train_days(spark, **series):
    start = date(2024, 1, 1)
    rows = [
        (name, start + timedelta(n), float(x), "train")
        for name in series
        for n, x in enumerate(series[name])
    ]
    return local_table(spark, rows, DAYS_SCHEMA)


def reference_kpss(values, lags):
    residuals, n = values - values.mean(), len(values)
    weighted = sum(
        (1 - k / (lags + 1)) * residuals[k:] @ residuals[:-k]
        for k in range(1, lags + 1)
    )
    return (
        (residuals.cumsum() ** 2).sum()
        / n**2
        / ((residuals @ residuals + 2 * weighted) / n)
    )


@pytest.fixture(scope="module")
def results(spark, large_spark, awkward_dir):
    noise = np.random.default_rng(3).standard_normal(601)
    ar_series = np.convolve(noise, 0.7 ** np.arange(60))[:600]
    degenerate = {"flat": [4] * 40, "endless": [*noise[:40], math.inf], "single": [1]}
    integrated = make_train_days(
        spark,
        noise=noise,
        walk=noise.cumsum(),
        glide=noise.cumsum().cumsum(),
        **degenerate,
    )
    known_arma = make_train_days(
        spark, noise=noise, ar=ar_series, ma=noise[1:] + 0.8 * noise[:-1], **degenerate
    )
    return run_jobs(
        differences=lambda: orders.differencing_orders(large_spark, awkward_dir),
        significance=lambda: unit_root_significance(spark, awkward_dir),
        fits=lambda: orders.arma_order_selection(large_spark, awkward_dir),
        known_differences=lambda: orders.run_differencing_tests(integrated, 2, 0.05),
        known_orders=lambda: orders.rank_and_weight_orders(
            orders.fit_all_arma_orders(known_arma), "bic"
        ),
        no_differences=lambda: orders.run_differencing_tests(
            make_train_days(spark), 2, 0.05
        ),
        no_orders=lambda: orders.fit_all_arma_orders(make_train_days(spark)),
    )


@pytest.fixture(scope="module")
def series(awkward_dir):
    return dict(
        list(
            expected_frame("series_features", awkward_dir)
            .sort_values("obs_date")
            .groupby("country")
        )
    )


def test_kpss_p_values_match_published_table(spark):
    published = {
        0.0: 1,
        0.02480: 0.99,
        0.11888: 0.5,
        0.34730: 0.1,
        0.46136: 0.05,
        0.74346: 0.01,
        1.16786: 0.001,
    }
    statistics = local_table(
        spark, [(value,) for value in [*published, 50.0, None]], "statistic double"
    )
    actual = dict(
        statistics.select("statistic", kpss_p_value(F.col("statistic"))).collect()
    )
    assert actual.pop(None) is None and 0 <= actual.pop(50.0) < 1e-100
    assert actual == pytest.approx(published, abs=2e-5)


def test_stationarity_statistics_match_reference(results, series):
    for result in results["differences"].itertuples():
        pdf = series[result.country]
        values = np.diff(
            pdf.temperature_celsius[pdf.split == "train"].to_numpy(), result.differences
        )
        lags = min(math.ceil(12 * (len(values) / 100) ** 0.25), len(values) - 1)
        assert (result.sample_size, result.kpss_lags) == (len(values), lags)
        assert result.kpss_statistic == pytest.approx(reference_kpss(values, lags))
    levels = (
        results["differences"]
        .query("differences == 0")
        .merge(results["significance"], on="country")
    )
    assert 3 * len(levels) == len(results["differences"]) > 0
    np.testing.assert_allclose(levels.adf_p_value, levels.p_value)


def test_differencing_order_matches_order_of_integration(results):
    tests = results["known_differences"]
    assert tests[tests.is_chosen].set_index("country").differences.to_dict() == {
        "noise": 0,
        "walk": 1,
        "glide": 2,
    }
    assert (
        tests.query("country == 'walk' and differences == 0").verdict.item()
        == "unit_root"
    )
    degenerate = tests[tests.country.isin(["flat", "endless", "single"])]
    assert len(degenerate) == 7 and degenerate[
        ["kpss_p_value", "adf_p_value", "verdict"]
    ].isna().all(axis=None)


def test_recovers_known_orders_and_excludes_degenerate_series(results):
    best = results["known_orders"].query("order_rank == 1").itertuples()
    assert {fit.country: (fit.ar_order, fit.ma_order) for fit in best} == {
        "noise": (0, 0),
        "ar": (1, 0),
        "ma": (0, 1),
    }
    assert results["no_differences"].empty and results["no_orders"].empty


def test_likelihoods_weights_and_errors_match_dense_gaussian_reference(results, series):
    assert set(results["fits"].country) == set(results["significance"].country)
    for country, fits in results["fits"].groupby("country"):
        days = series[country].obs_date.map(date.toordinal).to_numpy()
        train, test = np.split(
            series[country].temperature_celsius.to_numpy(),
            [n := fits.train_size.iloc[0]],
        )
        averaged_forecast = 0
        for fit in fits.itertuples():
            cov = arma_covariance(days, fit.params)
            k = fit.ar_order + fit.ma_order + 2
            assert is_admissible(fit.params) and np.count_nonzero(fit.params) <= k
            assert fit.log_likelihood == pytest.approx(
                dense_log_likelihood_terms(days[:n], train, fit.params).sum(), abs=1e-5
            )
            assert fit.aicc == pytest.approx(
                2 * (k - fit.log_likelihood + k * (k + 1) / (n - k - 1))
            )
            forecast = fit.params[0] + (train - fit.params[0]) @ np.linalg.solve(
                cov[:n, :n], cov[:n, n:]
            )
            assert fit.test_mae == pytest.approx(abs(forecast - test).mean(), abs=1e-5)
            averaged_forecast += fit.weight * forecast
        relative_likelihoods = np.exp((fits.aicc.min() - fits.aicc) / 2)
        np.testing.assert_allclose(
            fits.weight, relative_likelihoods / relative_likelihoods.sum()
        )
        np.testing.assert_allclose(
            fits.averaged_mae, abs(averaged_forecast - test).mean(), atol=1e-5
        )
        assert fits.sort_values("order_rank").aicc.is_monotonic_increasing


def test_higher_order_never_lowers_the_likelihood(results):
    ordered = results["fits"].sort_values(["country", "ar_order", "ma_order"])
    likelihoods = ordered.log_likelihood.to_numpy().reshape(-1, 3, 3)
    assert min(np.diff(likelihoods, axis=axis).min() for axis in (1, 2)) > -1e-8


def test_rejects_unknown_criterion(spark):
    with pytest.raises(ValueError, match="aic, aicc, bic"):
        orders.rank_and_weight_orders(
            orders.fit_all_arma_orders(make_train_days(spark)), "r2"
        )


def test_vectorised_fit_runs_kalman_filter_in_bounded_batches(monkeypatch):
    walks = np.random.default_rng(2).normal(size=(7, 30)).cumsum(axis=1)
    lanes = kalman.Lanes.of(
        [np.column_stack([np.arange(30), walk, np.ones(30)]) for walk in walks]
    )
    expected = kalman.fit_orders(lanes)
    batch_sizes = []
    original = kalman.kalman_filter
    monkeypatch.setattr(kalman, "_NUDGED_LANES_AT_ONCE", 10)
    monkeypatch.setattr(
        kalman,
        "kalman_filter",
        lambda *args: batch_sizes.append(args[1].shape[1]) or original(*args),
    )
    np.testing.assert_allclose(
        list(kalman.fit_orders(lanes).values()), list(expected.values()), atol=1e-4
    )
    assert max(batch_sizes) < 15
