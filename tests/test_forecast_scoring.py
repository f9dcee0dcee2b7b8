"""Test scoring and ensembling of external forecasts, using synthetic data with hand-computed results."""

from datetime import date, datetime

import pytest

from skyledger.plans.evaluation import ensembles, errors, pairs
from tests.comparing import collect_rounded_rows
from tests.tables import write_test_tables

START = date(2025, 1, 1)


def forecast(model, country, latitude, temps):
    return {
        "model_name": model,
        "country": country,
        "latitude": latitude,
        "start_date": START,
        "temps": temps,
    }


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a function that runs a job on forecasts. Actuals are 10 and 20 degrees for A (days 1-2), 0 for B and C."""
    readings = [
        ("A", 1, 9.0),
        ("a", 1, 11.0),
        ("A", 2, 20.0),
        ("A", 3, None),
        ("B", 1, 0.0),
        ("C", 1, 0.0),
    ]
    tables = {
        "observations": [
            {
                "country": country,
                "last_updated": datetime(2025, 1, day, 12),
                "temperature_celsius": value,
            }
            for country, day, value in readings
        ],
        "country_fixes": [{"raw_name": "a", "country": "A"}],
    }

    def run_job(job, *forecasts, **options):
        path = write_test_tables(
            spark,
            tmp_path_factory.mktemp("issued"),
            issued_forecasts=list(forecasts),
            **tables
        )
        return job(spark, path, **options)

    return run_job


# Forecast errors: "wide" has 2 and -2 in A, 2 in B and 6 in C; "close" has 1 in A.
SCORED_FORECASTS = [
    forecast("wide", "A", 23.5, [12.0, 18.0, 99.0]),
    forecast("wide", "B", None, [2.0]),
    forecast("wide", "C", 23.5, [6.0]),
    forecast("close", "A", 0.0, [11.0]),
]


def test_zone_ensemble_handles_boundaries_reissues_and_missing_model(run):
    ensemble_df = run(
        ensembles.zone_weighted_ensemble,
        forecast("boosted", "A", 0.0, [99.0, 99.0, 99.0, 99.0]),
        forecast("boosted", "A", 23.4, [10.0, None, 7.0]),
        forecast("transformer", "A", 80.0, [20.0, 5.0]),
        forecast("forest", "A", 0.0, [99.0] * 7),
        forecast("boosted", "B", -35.0, [10.0]),
        forecast("transformer", "B", None, [20.0]),
        forecast("boosted", "C", None, [10.0]),
        forecast("transformer", "C", None, [20.0, *[None] * 6, 99.0]),
        forecast("boosted", None, 0.0, [99.0]),
    )
    assert collect_rounded_rows(
        ensemble_df,
        "country",
        "horizon",
        "climate_zone",
        "ensemble",
        "lower_bound",
        "upper_bound",
    ) == [
        ("A", 1, "Tropical", 14, 9, 19),
        ("A", 2, "Tropical", 5, 3, 7),
        ("A", 3, "Tropical", 7, 5, 9),
        ("B", 1, "Temperate", 16, 11, 21),
        ("C", 1, None, 15, 10, 20),
    ]


def test_inverse_mae_ensemble_weights_scored_models_and_falls_back_to_mean(run):
    ensemble_df = run(
        ensembles.inverse_mae_ensemble,
        forecast("good", "A", 0.0, [11.0, 19.0, 4.0]),
        forecast("poor", "A", 0.0, [7.0, None, 8.0]),
        forecast("perfect", "B", 0.0, [0.0]),
        forecast("poor", "B", 0.0, [6.0]),
        forecast("good", "unobserved", 0.0, [1.0]),
        forecast("poor", "unobserved", 0.0, [3.0]),
    )
    assert collect_rounded_rows(ensemble_df.drop("start_date")) == [
        ("A", 1, 2, 10, 2, 8, 12, 10),
        ("A", 2, 1, 19, 0, 19, 19, 20),
        ("A", 3, 2, 5, 2, 3, 7, None),
        ("B", 1, 2, 0, 3, -3, 3, 0),
        ("unobserved", 1, 2, 2, 1, 1, 3, None),
    ]


def test_fixed_weight_ensembles_are_scored_only_where_all_three_models_predict(run):
    scores = run(
        ensembles.fixed_weight_ensemble_scores,
        forecast("forest", "A", 0.0, [12.0, 0.0]),
        forecast("boosted", "A", 0.0, [8.0, 0.0]),
        forecast("ridge", "A", 0.0, [13.0]),
    )
    assert collect_rounded_rows(
        scores, "predictor_rank", "predictor", "case_count", "mae"
    ) == [
        (1, "weighted", 1, 0.75),
        (2, "average", 1, 1),
        (3, "boosted", 1, 2),
        (4, "forest", 1, 2),
        (5, "ridge", 1, 3),
    ]


def test_empty_reissue_withdraws_forecast(run):
    result = run(
        pairs.forecast_actual_pairs,
        *SCORED_FORECASTS[:2],
        forecast("wide", "B", None, [])
    )
    assert collect_rounded_rows(
        result, "target_date", "predicted", "actual", "error"
    ) == [
        (START, 12, 10, 2),
        (date(2025, 1, 2), 18, 20, -2),
        (date(2025, 1, 3), 99, None, None),
    ]


def test_response_joins_actuals_by_date_across_gaps(run):
    forecasts = forecast("m", "A", -66.5, [None, 23.0, 20.0]), forecast(
        "m", "unobserved", None, [5.0]
    )
    assert collect_rounded_rows(
        run(pairs.forecast_response_documents, *forecasts).drop("model_name", "country")
    ) == [
        (
            *(0, "Polar", "Southern"),
            [
                (2, date(2025, 1, 2), "Thursday", 23, 20, 3),
                (3, date(2025, 1, 3), "Friday", 20, None, None),
            ],
            (20, 23, 21.5, "cooling", 1, 3),
        ),
        (
            1,
            None,
            None,
            [(1, START, "Wednesday", 5, None, None)],
            (5, 5, 5, "stable", 0, None),
        ),
    ]


def test_leaderboard_scores_and_ranks_models(run):
    assert collect_rounded_rows(
        run(errors.forecast_model_leaderboard, *SCORED_FORECASTS)
    ) == [
        ("close", 1, 1, 1, 10, 0, 1, 66.666667),
        ("wide", 4, 3, 3.464102, 15, 0.825455, 2, 0),
    ]


def test_errors_by_horizon_and_zone_include_totals(run):
    result = run(errors.forecast_error_by_horizon_and_zone, *SCORED_FORECASTS[:3])
    assert collect_rounded_rows(
        result, "climate_zone", "horizon", "pair_count", "mae"
    ) == [
        *[("All", 0, 4, 3), ("All", 1, 3, 3.333333), ("All", 2, 1, 2)],
        *[
            ("Subtropical", 0, 3, 3.333333),
            ("Subtropical", 1, 2, 4),
            ("Subtropical", 2, 1, 2),
        ],
        *[("Unknown", 0, 1, 2), ("Unknown", 1, 1, 2)],
    ]


def test_country_error_ranking_breaks_ties_by_name(run):
    assert collect_rounded_rows(
        run(errors.forecast_error_by_country, *SCORED_FORECASTS)
    ) == [
        ("close", "A", 1, 1, 1, 1, "best"),
        ("wide", "A", 2, 2, 2, 1, "best"),
        ("wide", "B", 1, 2, 2, 2, "median"),
        ("wide", "C", 1, 6, 6, 3, "worst"),
    ]


def test_residual_skewness_and_kurtosis_are_null_for_zero_variance(run):
    assert collect_rounded_rows(
        run(errors.residual_distribution, *SCORED_FORECASTS)
    ) == [
        ("close", 1, 1, 0, None, None, 1),
        ("wide", 4, 2, 2.828427, 0, -1, 5.4),
    ]


def test_histogram_assigns_interior_edge_values_to_upper_bin(run):
    result = run(errors.residual_histogram, *SCORED_FORECASTS, bins=4)
    assert collect_rounded_rows(result) == [
        (0, -2, 0, 1, 2),
        (1, 0, 2, 1, 1),
        (2, 2, 4, 2, 1),
        (3, 4, 6, 1, 1),
    ]
