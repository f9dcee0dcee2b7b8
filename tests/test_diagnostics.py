"""Test exact ARMA fits against a dense Gaussian, changepoints against brute force and p-values against published tables."""

import math
from datetime import date, timedelta
from fractions import Fraction
from functools import cache
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from skyledger.functions.normal import normal_cdf
from skyledger.models.changepoints import find_segment_bounds
from skyledger.models.kalman import Lanes, fit_exact_armas, log_densities
from skyledger.plans.training import diagnostics
from skyledger.plans.training.per_country import stationarity_test
from skyledger.sources.store import Store
from skyledger.sources.tables import local_table
from tests.comparing import expected_frame, collect_rounded_rows, run_jobs

DAYS_SCHEMA = "country string, obs_date date, temperature_celsius double, split string"


def arma_covariance(days, params):
    """Build the ARMA(2, 2) covariance matrix, solving for the first three autocovariances and recursing for the rest."""
    _, ar1, ar2, ma1, ma2, sigma2 = params
    psi1 = ar1 + ma1
    ma_terms = [1 + ma1 * psi1 + ma2 * (ar1 * psi1 + ar2 + ma2), ma1 + ma2 * psi1, ma2]
    autocovariances = list(
        np.linalg.solve(
            [[1, -ar1, -ar2], [-ar1, 1 - ar2, 0], [-ar2, -ar1, 1]], ma_terms
        )
    )
    while len(autocovariances) <= days[-1] - days[0]:
        autocovariances.append(ar1 * autocovariances[-1] + ar2 * autocovariances[-2])
    return sigma2 * np.array(autocovariances)[abs(days[:, None] - days)]


def dense_log_likelihood_terms(days, values, params):
    """Return each observation's contribution to the joint log-likelihood."""
    cholesky_factor = np.linalg.cholesky(arma_covariance(days, params))
    return (
        -np.log(cholesky_factor.diagonal())
        - (
            math.log(math.tau)
            + np.linalg.solve(cholesky_factor, values - params[0]) ** 2
        )
        / 2
    )


def is_admissible(params):
    polynomials = [1, -params[1], -params[2]], [1, params[3], params[4]]
    return all(
        abs(root) < 1 for coefficients in polynomials for root in np.roots(coefficients)
    )


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("diagnostics"))


@pytest.fixture(scope="module")
def results(spark, awkward_dir, data_dir, store):
    return run_jobs(
        armas=lambda: diagnostics.arma_likelihood_intervals(
            spark, awkward_dir, store.root
        ),
        segments=lambda: diagnostics.temperature_changepoints(spark, awkward_dir),
        significance=lambda: diagnostics.unit_root_significance(spark, data_dir),
        statistics=lambda: stationarity_test(spark, data_dir),
    )


@pytest.fixture(scope="module")
def fits(results, awkward_dir):
    """Return (ARMA fit, date ordinals of all rows, training temperatures) for each fitted country."""
    series_by_country = dict(
        list(
            expected_frame("series_features", awkward_dir)
            .sort_values("obs_date")
            .groupby("country")
        )
    )
    fits_with_series = [
        (fit, series_by_country[fit.country]) for fit in results["armas"].itertuples()
    ]
    return [
        (
            fit,
            rows.obs_date.map(date.toordinal).to_numpy(),
            rows.temperature_celsius[rows.split == "train"].to_numpy(),
        )
        for fit, rows in fits_with_series
    ]


@pytest.mark.parametrize(
    "params",
    [(3, 1.2, -0.5, 0.4, -0.3, 2), (0, 0, 0, 0, 0, 1), (-1, 0.1, 0.89, -1.5, 0.7, 0.1)],
)
def test_kalman_likelihood_matches_dense_gaussian_across_gaps(params):
    rng = np.random.default_rng(0)
    days = np.cumsum(rng.choice([1, 1, 1, 2, 3, 7, 400], 60))
    values = rng.standard_normal(60)
    actual = log_densities(
        Lanes.of([np.column_stack([days, values, np.ones(60)])]),
        np.array(params, float)[:, None],
    )
    np.testing.assert_allclose(
        actual[:, 0], dense_log_likelihood_terms(days, values, params), rtol=1e-8
    )


def test_recovers_true_parameters_with_one_third_of_days_missing():
    rng = np.random.default_rng(1)
    true_params = [10, 1.2, -0.6, 0.5, 0.3, 4]
    series = [0, 0]
    shocks = 2 * rng.standard_normal(3000)
    for t in range(2, 3000):
        series.append(
            1.2 * series[-1]
            - 0.6 * series[-2]
            + shocks[t]
            + 0.5 * shocks[t - 1]
            + 0.3 * shocks[t - 2]
        )
    rows = np.column_stack([range(3000), np.add(series, 10), np.arange(3000) < 2000])[
        rng.random(3000) < 2 / 3
    ]
    (fit, _), held_out = (
        fit_exact_armas([rows, rows[:40]], 0.95),
        rows[rows[:, 2] == 0, 1],
    )
    assert (abs(fit["params"] - true_params) < 3 * fit["std_errors"]).all()
    assert 0.92 < np.mean((fit["lower"] < held_out) & (held_out < fit["upper"])) < 0.98


def test_likelihoods_and_intervals_are_consistent_with_fitted_parameters(fits):
    for fit, days, values in fits:
        n = len(values)
        joint_cov = arma_covariance(days, fit.params)
        assert is_admissible(fit.params) and (fit.train_size, fit.test_size) == (
            n,
            len(days) - n,
        )
        assert fit.log_likelihood == pytest.approx(
            dense_log_likelihood_terms(days[:n], values, fit.params).sum(), abs=1e-5
        )
        assert fit.aic == pytest.approx(12 - 2 * fit.log_likelihood)
        weights = np.linalg.solve(joint_cov[:n, :n], joint_cov[:n, n:])
        mean = fit.params[0] + (values - fit.params[0]) @ weights
        margin = 1.959963985 * np.sqrt(
            (joint_cov[n:, n:] - joint_cov[n:, :n] @ weights).diagonal()
        )
        np.testing.assert_allclose(
            [fit.lower, fit.forecast, fit.upper],
            mean + np.outer([-1, 0, 1], margin),
            atol=1e-5,
        )


def test_fits_are_local_maxima_with_outer_product_standard_errors(fits):
    std_error_matches = []
    for fit, days, values in (case for case in fits if case[0].train_size >= 50):
        likelihood_terms = cache(
            lambda *params: dense_log_likelihood_terms(
                days[: len(values)], values, params
            )
        )
        perturbed_params = filter(
            is_admissible,
            (
                fit.params + sign * step
                for sign, step in product([0.01, -0.01], np.eye(6))
            ),
        )
        scores = (
            np.array(
                [
                    likelihood_terms(*fit.params + step)
                    - likelihood_terms(*fit.params - step)
                    for step in 1e-6 * np.eye(6)
                ]
            )
            / 2e-6
        )
        std_errors = np.sqrt(abs(np.linalg.inv(scores @ scores.T).diagonal()))
        assert (
            max(likelihood_terms(*params).sum() for params in perturbed_params)
            < fit.log_likelihood + 0.05
        )
        std_error_matches.append(
            fit.std_errors is not None
            and np.allclose(fit.std_errors, std_errors, rtol=0.05)
        )
    assert np.mean(std_error_matches) >= 0.9


def test_saved_summary_has_p_value_for_every_coefficient(results, store):
    summary = store.table("exact_arma_coefficients").toPandas()
    assert len(summary) == 6 * len(results["armas"])
    np.testing.assert_allclose(
        summary.p_value,
        (abs(summary.estimate / summary.std_error) / 2**0.5).map(math.erfc),
    )


def test_residual_checks_use_whitened_training_data(
    large_spark, awkward_dir, store, fits
):
    checks_df = diagnostics.arma_residual_checks(large_spark, awkward_dir, store.root)
    checks_by_country = {row.country: row for row in checks_df.collect()}
    test_df = (
        expected_frame("series_features", awkward_dir)
        .query("split == 'test'")
        .sort_values("obs_date")
    )
    assert len(checks_by_country) == len(fits)
    for fit, days, values in fits:
        whitened = np.linalg.solve(
            np.linalg.cholesky(arma_covariance(days[: len(values)], fit.params)),
            values - fit.params[0],
        )
        actual, z = (
            checks_by_country[fit.country],
            (whitened - whitened.mean()) / whitened.std(),
        )
        assert actual.autocorrelations == pytest.approx(
            [z[k:] @ z[:-k] / len(z) for k in range(1, 11)], abs=1e-5
        )
        assert (
            actual.skewness == pytest.approx(np.mean(z**3), abs=1e-5)
            and 0 <= actual.ljung_box_p <= 1
        )
        held_out = test_df.temperature_celsius[test_df.country == fit.country]
        assert actual.covered_pct == pytest.approx(
            100 * held_out.between(fit.lower, fit.upper).mean()
        )


def test_degenerate_series_yield_nulls_or_valid_fit_without_failing_others(spark):
    # Synthetic countries; the last one's first observation is dated two thousand years earlier.
    generators = {
        "constant": lambda n: 5.0 if n < 30 else 6.0,
        "infinite": lambda n: math.inf if n == 3 else float(n),
        "ramp": float,
        "zigzag": lambda n: float(n % 2),
        "ancient": lambda n: float(n * n % 7),
    }
    rows = [
        (
            name,
            date(2025, 1, 1) + timedelta(n or -730_000 * (name == "ancient")),
            generate(n),
            ("test", "train")[n < 30],
        )
        for (name, generate), n in product(generators.items(), range(36))
    ]
    daily_df = local_table(spark, rows, DAYS_SCHEMA)
    actual = {
        row.country: row
        for row in diagnostics.fit_country_armas(daily_df, 0.95).collect()
    }
    assert (
        actual.pop("constant")[1:] == actual.pop("infinite")[1:] == (30, 6, *[None] * 7)
    )
    assert all(
        is_admissible(row.params) and np.isfinite([*row.lower, *row.upper]).all()
        for row in actual.values()
    )
    segments = diagnostics.fit_trend_segments(daily_df.where("split = 'train'"))
    assert collect_rounded_rows(segments, "country") == [
        ("ancient",),
        ("constant",),
        ("ramp",),
        ("zigzag",),
    ]


def brute_force_changepoints(days, values, penalty, min_size):
    """Return minimum-cost segment bounds without pruning, breaking ties by fewest segments, then earliest changepoints."""

    def compute_segment_rss(start, stop):
        x = days[start:stop]
        y = values[start:stop]
        n = stop - start
        xx, xy, yy = (
            n * (a @ b) - a.sum() * b.sum() for a, b in ((x, x), (x, y), (y, y))
        )
        return (yy - xy * xy / xx) / n

    @cache
    def find_best_segmentation(start):
        if start == len(days):
            return 0, 0, [start]
        splits = (
            (compute_segment_rss(start, stop), *find_best_segmentation(stop))
            for stop in range(start + min_size, len(days) + 1)
        )
        candidates = (
            (rss + penalty + cost, segment_count + 1, [start, *bounds])
            for rss, cost, segment_count, bounds in splits
        )
        return min(candidates, default=(math.inf, 0, []))

    return find_best_segmentation(0)[2]


@settings(database=None, deadline=None, max_examples=300)
@given(
    st.lists(st.tuples(st.integers(1, 2), st.integers(0, 3)), min_size=5, max_size=18),
    st.data(),
)
def test_pruned_search_matches_exact_brute_force_including_ties(rows, data):
    penalty = data.draw(st.sampled_from([0, 0.5, 2]))
    min_size = data.draw(st.integers(2, 5))
    days = np.cumsum([gap for gap, _ in rows])
    values = np.array([value for _, value in rows])
    exact_inputs = [
        np.array([Fraction(int(number)) for number in numbers])
        for numbers in (days, values)
    ]
    expected = brute_force_changepoints(*exact_inputs, Fraction(penalty), min_size)
    assert (
        find_segment_bounds(days.astype(float), values.astype(float), penalty, min_size)
        == expected
    )


def test_country_segments_and_trend_lines_match_brute_force(results, awkward_dir):
    daily_df = expected_frame("daily_country_series", awkward_dir).dropna(
        subset="temperature_celsius"
    )
    eligible_df = daily_df.groupby("country").filter(lambda group: len(group) >= 30)
    expected = []
    for country, rows in eligible_df.sort_values("obs_date").groupby("country"):
        dates, values = list(rows.obs_date), rows.temperature_celsius.to_numpy()
        days = np.array([(day - dates[0]).days for day in dates], float)
        penalty = (
            3
            * math.log(len(days))
            * max(np.var(values - np.polyval(np.polyfit(days, values, 1), days)), 0.01)
        )
        for segment_number, (start, stop) in enumerate(
            pairwise(brute_force_changepoints(days, values, penalty, 14)), 1
        ):
            coefficients = np.polyfit(
                days[start:stop] - days[start], values[start:stop], 1
            )
            approx_values = map(pytest.approx, (*coefficients, penalty))
            expected.append(
                (
                    country,
                    segment_number,
                    dates[start],
                    dates[stop - 1],
                    stop - start,
                    *approx_values,
                )
            )
    assert sorted(results["segments"].itertuples(index=False, name=None)) == expected
    assert results["segments"].segment.max() > 1


def test_normal_cdf_is_accurate_in_extreme_tails(spark):
    z_scores = [*np.linspace(-37, 9, 461), -math.inf, math.inf]
    actual = local_table(spark, zip([*z_scores, None]), "z double").select(
        normal_cdf(F.col("z"))
    )
    expected = [math.erfc(-z / math.sqrt(2)) / 2 for z in z_scores]
    assert [p for (p,) in actual.collect()] == [
        *(pytest.approx(p, rel=1e-12, abs=0) for p in expected),
        None,
    ]


def test_p_values_and_critical_values_match_published_tables(spark):
    # The 1%, 5% and 10% critical values for the Dickey-Fuller test with a constant, from Fuller (1976).
    critical_values = {
        25: (-3.75, -3.00, -2.63),
        100: (-3.51, -2.89, -2.58),
        500: (-3.44, -2.87, -2.57),
    }
    p_values = {
        -3.43: 0.01,
        -2.86: 0.05,
        -2.57: 0.1,
        -0.44: 0.9,
        -0.07: 0.95,
        0.6: 0.99,
        -18.9: 0,
        2.75: 1,
    }
    rows = [
        ("made up", size + 3, 2, statistic)
        for size, statistic in product(critical_values, p_values)
    ]
    rows.append(("none", 9, None, None))
    statistics_df = local_table(
        spark, rows, "country string, train_size bigint, used_lag int, statistic double"
    )
    *actual, null_row = diagnostics.with_significance(statistics_df).collect()
    assert tuple(null_row) == ("none", *[None] * 7)
    for row in actual:
        assert row[4:7] == pytest.approx(critical_values[row.sample_size], abs=0.03)
        assert row.p_value == pytest.approx(p_values[row.statistic], rel=0.01)


def test_significance_is_consistent_with_per_country_statistics(results):
    joined = results["significance"].merge(
        results["statistics"], on="country", how="outer", suffixes=("", "_alone")
    )
    np.testing.assert_allclose(joined.statistic, joined.statistic_alone)
    assert (joined.sample_size == joined.train_size - 1 - joined.used_lag).all()
    assert (joined.is_stationary == (joined.p_value < 0.05)).all()
    assert joined.sort_values("statistic").p_value.is_monotonic_increasing
