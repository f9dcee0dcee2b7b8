"""Test the shared forecasters for held-out accuracy and training/serving consistency."""

from dataclasses import replace
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from skyledger.models.forecasters import HorizonForecaster, SequenceForecaster
from skyledger.models.linear import LinearModel
from skyledger.plans.series.daily import (
    GLOBAL_LAG_FEATURES,
    MEASURES,
    build_lag_features,
)
from skyledger.plans.series.windows import MULTIVARIATE_WINDOWS
from skyledger.plans.serving import blended, points, recursive, scenarios
from skyledger.plans.serving.requests import filter_valid_requests, with_model_input
from skyledger.plans.training import hybrid, next_day, promotion, sequences
from skyledger.sources.store import MissingOutputError, Store
from tests.comparing import expected_frame, expected_rows, run_jobs
from tests.tables import read_pandas_table, make_table

WINDOW_KEY = ["country", "window_start"]


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("forecasters"))


@pytest.fixture(scope="module")
def trained(spark, data_dir, store):
    return run_jobs(
        hybrid=lambda: hybrid.train_hybrid_forecaster(spark, data_dir, store.root),
        sequence=lambda: sequences.train_sequence_forecaster(
            spark, data_dir, store.root
        ),
        horizon=lambda: sequences.train_per_horizon_models(spark, data_dir, store.root),
        by_country=lambda: next_day.train_global_lag_model(spark, data_dir, store.root),
        by_location=lambda: next_day.train_location_lag_model(
            spark, data_dir, store.root
        ),
    )


@pytest.fixture(scope="module")
def served(large_spark, data_dir, store, trained):
    return run_jobs(
        evaluation=lambda: hybrid.evaluate_saved_forecaster(
            large_spark, data_dir, store.root
        ),
        what_if=lambda: scenarios.what_if_forecast(large_spark, data_dir, store.root),
        historical=lambda: scenarios.historical_comparison(
            large_spark, data_dir, store.root
        ),
        points=lambda: points.point_forecast_responses(
            large_spark, data_dir, store.root
        ),
        blended=lambda: blended.per_horizon_ensemble_forecast(
            large_spark, data_dir, store.root
        ),
        retrained=lambda: promotion.retrain_and_promote(
            large_spark, data_dir, store.root
        ),
        recursive=lambda: recursive.recursive_country_forecast(
            large_spark, data_dir, store.root
        ),
    )


@pytest.fixture(scope="module")
def actuals(data_dir):
    daily_df = expected_frame("daily_lag_features", data_dir)
    return dict(
        zip(zip(daily_df.country, daily_df.obs_date), daily_df.temperature_celsius)
    )


def make_forecast_requests(spark, *overrides):
    defaults = {"latitude": -45.0, "longitude": 9.0, "start_date": "2025-03-05"}
    return filter_valid_requests(
        make_table(
            spark, "forecast_requests", [defaults | fields for fields in overrides]
        )
    )


def forecast_errors(windows, split):
    split_df = windows[windows.split == split]
    return np.stack(split_df.predicted) - np.stack(split_df.targets)


def mae_relative_to_baseline(windows, split):
    train_mean = np.stack(windows.query("split == 'train'").targets).mean()
    baseline_errors = train_mean - np.stack(windows[windows.split == split].targets)
    return (
        np.abs(forecast_errors(windows, split)).mean() / np.abs(baseline_errors).mean()
    )


def assert_same_windows(actual, expected):
    actual = actual.sort_values(WINDOW_KEY)
    expected = expected.sort_values(WINDOW_KEY)
    assert (
        actual[WINDOW_KEY].to_numpy().tolist()
        == expected[WINDOW_KEY].to_numpy().tolist()
    )
    np.testing.assert_allclose(
        np.stack(actual.targets), np.stack(expected.targets), atol=1e-9
    )


def test_hybrid_forecaster_beats_baseline_on_random_split(trained, data_dir, store):
    windows = trained["hybrid"]
    assert_same_windows(windows, expected_frame("hybrid_training_windows", data_dir))
    split_fractions = dict(windows.split.value_counts(normalize=True))
    assert split_fractions == pytest.approx(
        {"train": 0.7, "validation": 0.15, "test": 0.15}, abs=0.02
    )
    assert mae_relative_to_baseline(windows, "test") <= 0.7
    recorded_mae = store.latest(hybrid.HYBRID_MODEL).document("run")["errors"][
        "validation"
    ]["overall"]["mae"]
    assert recorded_mae == pytest.approx(
        np.abs(forecast_errors(windows, "validation")).mean()
    )


def test_saved_model_evaluation_reproduces_test_metrics(trained, served):
    errors = forecast_errors(trained["hybrid"], "test")
    actual = np.stack(trained["hybrid"].query("split == 'test'").targets)
    assert sorted(served["evaluation"].horizon) == list(range(8))
    for horizon, *metrics in served["evaluation"].to_numpy():
        day_index = int(horizon) - 1 if horizon else slice(None)
        e, a = errors[:, day_index], actual[:, day_index]
        assert metrics == pytest.approx(
            [
                len(e),
                np.abs(e).mean(),
                np.sqrt((e**2).mean()),
                100 * np.abs(e / (a + 1e-8)).mean(),
            ]
        )


def test_sequence_forecaster_beats_persistence_in_unseen_countries(trained, data_dir):
    windows = trained["sequence"].sort_values(WINDOW_KEY)
    assert_same_windows(
        windows,
        expected_rows("multivariate_training_windows", data_dir)
        .drop_columns("inputs")
        .to_pandas(),
    )
    assert (windows.split == "train").tolist() == [
        n < len(windows) * 4 // 5 for n in range(len(windows))
    ]
    test = windows.query("split == 'test'")
    assert (
        np.abs(forecast_errors(test, "test")).mean()
        < np.abs(np.stack(test.targets - test.last_temperature)).mean()
    )


def test_all_25_features_affect_sequence_forecast(trained, store):
    model = SequenceForecaster.load(store.latest(sequences.SEQUENCE_MODEL))
    scaler = model.scalers["dynamic"]
    assert (
        scaler.features == MULTIVARIATE_WINDOWS.features
        and len(set(scaler.features)) == 25
    )
    windows = np.tile(scaler.center, (26, 30, 1))
    windows[1:, -1] += np.diag(scaler.scale)
    design_matrix, _ = model.design(pa.record_batch({"inputs": windows.tolist()}))
    baseline, *perturbed = design_matrix @ model.weights[1:, 0]
    assert all(abs(forecast - baseline) > 1e-9 for forecast in perturbed)


def test_extreme_scenarios_produce_distinct_forecasts(spark, trained, store):
    extremes = [
        {"precip_mm": 10.0},
        {"precip_mm": 50.0},
        {"wind_kph": 80.0},
        {"wind_kph": 150.0},
    ]
    windows = with_model_input(
        make_forecast_requests(
            spark, *[{"scenario": scenario} for scenario in extremes]
        )
    )
    model = replace(
        hybrid.SavedHybrid.load(store.latest(hybrid.HYBRID_MODEL)),
        fallback_country="Never resampled",
    )
    forecasts = model.predict(windows, ["request_id"], "request_id").collect()
    assert len({round(row.predicted[0], 6) for row in forecasts}) == 4
    assert {row.model_country for row in forecasts} == {"Never resampled"}


def test_per_horizon_input_covers_14_days_before_start_date(spark, trained, store):
    model = HorizonForecaster.load(store.latest(sequences.HORIZON_MODELS))
    inputs = (
        blended.with_horizon_input(
            make_forecast_requests(spark, {"history": [{"humidity": 77.0}]}), model
        )
        .first()
        .inputs
    )
    for step, day, humidity in (
        (inputs[0], date(2025, 2, 19), 50),
        (inputs[13], date(2025, 3, 4), 77),
    ):
        angles = (
            2 * np.pi * np.array([day.month / 12, day.timetuple().tm_yday / 365, 0])
        )
        weather_features = [
            humidity,
            1013,
            10,
            50,
            0,
            5,
            10,
            15,
            180,
            50,
            15,
            20,
            500,
            10,
        ]
        cyclical_features = np.column_stack([np.sin(angles), np.cos(angles)]).ravel()
        assert step == pytest.approx(
            [-45, 9, 45, 0.5, 0, *weather_features, *cyclical_features]
        )


def test_ensemble_weights_what_if_forecast_by_zone(served):
    df = served["blended"].merge(
        served["what_if"],
        on=["request_id", "day_index", "forecast_date", "climate_zone"],
    )
    assert len(df) == len(served["blended"]) == len(served["what_if"])
    weight = df.climate_zone.map(
        {"Tropical": 0.6, "Polar": 0.6, "Temperate": 0.4}
    ).fillna(0.5)
    ensemble = weight * df.per_horizon + (1 - weight) * df.hybrid
    margin = (df.per_horizon - df.hybrid).abs() / 2
    result = df[["temperature_y", "temperature_x", "lower_bound", "upper_bound"]].T
    np.testing.assert_allclose(
        result, [df.hybrid, ensemble, ensemble - margin, ensemble + margin], atol=0.0501
    )
    zone_means = df.groupby("climate_zone").per_horizon.mean()
    assert zone_means["Tropical"] > max(zone_means["Subarctic"], zone_means["Polar"])


def test_candidate_is_evaluated_on_latest_days_of_combined_data(served, trained):
    df = served["retrained"]
    maes = [
        (df[model] - df.actual).abs().mean() for model in ("production", "candidate")
    ]
    ((*recorded_maes, verdict),) = (
        df[["production_mae", "candidate_mae", "verdict"]].drop_duplicates().to_numpy()
    )
    assert (
        recorded_maes == pytest.approx(maes)
        and verdict == promotion.verdict(*maes) != "promote"
    )
    assert df.obs_date.max() > trained["by_location"].obs_date.max()
    original_test = trained["by_location"].query("split == 'test'")
    assert (
        max(maes) < 1.3 * (original_test.predicted - original_test.actual).abs().mean()
    )


@pytest.mark.parametrize(
    ("candidate", "verdict"),
    [
        (7.9, "promote"),
        (8.0, "minor_improvement"),
        (10.0, "no_improvement"),
        (None, "no_improvement"),
    ],
)
def test_promotion_requires_error_reduction_over_20_percent(candidate, verdict):
    assert promotion.verdict(10.0, candidate) == verdict


def test_production_model_is_replaced_only_on_promotion(
    spark, trained, store, small_dir, tmp_path
):
    model = LinearModel.load(store.latest(next_day.LOCATION_LAG_MODEL))
    tmp_store = Store(spark, tmp_path)
    with tmp_store.publish(next_day.LOCATION_LAG_MODEL) as bundle:
        replace(model, weights=[0.0] * len(model.weights)).save(bundle)
    verdicts = [
        promotion.retrain_and_promote(spark, small_dir, tmp_path).first().verdict
        for _ in range(2)
    ]
    assert verdicts == ["promote", "no_improvement"]
    promoted_model, initial_model = map(
        LinearModel.load, tmp_store.history(promotion.PRODUCTION_MODEL)
    )
    assert any(promoted_model.weights) and not any(initial_model.weights)


def test_per_horizon_models_use_ordered_split(trained):
    windows = trained["horizon"].sort_values(WINDOW_KEY)
    n_train = 7 * len(windows) // 10
    n_validation = 3 * len(windows) // 20
    n_test = len(windows) - n_train - n_validation
    assert (
        windows.split.tolist()
        == ["train"] * n_train + ["validation"] * n_validation + ["test"] * n_test
    )
    assert mae_relative_to_baseline(windows, "train") <= 0.6
    assert mae_relative_to_baseline(windows, "test") <= 0.8


def test_next_day_models_use_chronological_split(trained, data_dir):
    daily_df = expected_frame("daily_lag_features", data_dir).sort_values(
        ["obs_date", "country"]
    )
    cutoff = sorted(set(daily_df.obs_date))[daily_df.obs_date.nunique() * 4 // 5]
    train_masks = {
        "by_country": daily_df.obs_date < cutoff,
        "by_location": np.arange(len(daily_df)) < len(daily_df) * 4 // 5,
    }
    for model, expected in train_masks.items():
        joined_df = daily_df.merge(trained[model], how="left")
        assert (joined_df.split == "train").tolist() == list(expected)
        test = joined_df.query("split == 'test'")
        assert (test.predicted - test.actual).abs().mean() < 1.1 * (
            test.temp_lag_1 - test.actual
        ).abs().mean()


def test_recursive_forecast_matches_training_feature_pipeline(spark, trained, store):
    model = LinearModel.load(store.latest(next_day.GLOBAL_LAG_MODEL))
    start = pd.Timestamp("2024-12-28").date()
    location = {
        "country": "A",
        "country_encoded": 3,
        "latitude": 48.0,
        "longitude": 9.0,
    }
    seed_df = spark.createDataFrame(
        pd.DataFrame([{**location, "start_day": start, "seed_temperature": 30.0}])
    )
    temps = recursive.forecast_recursively(seed_df, model).first().temps

    dates = [start + timedelta(day) for day in range(-30, 7)]
    series = pd.DataFrame(
        {**location, "obs_date": dates, "temperature_celsius": [30.0] * 30 + temps}
    )
    scored_df = (
        build_lag_features(spark.createDataFrame(series))
        .orderBy("obs_date")
        .select(model.prediction())
    )
    assert model.scaler.features == GLOBAL_LAG_FEATURES
    assert [row[0] for row in scored_df.collect()] == pytest.approx(temps)


def test_valid_requests_for_known_countries_get_7_day_forecast(
    served, actuals, data_dir
):
    stats = expected_frame("country_location_stats", data_dir).set_index("country")
    requests = (
        expected_frame("checked_requests", data_dir)
        .set_index("request_id")
        .sort_index()
    )
    requests = requests[requests.is_valid & requests.country.isin(stats.index)]
    df = served["recursive"]
    assert sorted(zip(df.request_id, df.day_index)) == [
        (n, day) for n in requests.index for day in range(1, 8)
    ]
    for day in df.itertuples():
        start = requests.start_day[day.request_id]
        assert day.forecast_date == start + timedelta(day.day_index - 1)
        assert day.day_name == day.forecast_date.strftime("%A")
        assert day.seed_temperature == pytest.approx(
            stats[f"temp_mean_month_{start.month}"][day.country]
        )
        assert day.actual == pytest.approx(
            actuals.get((day.country, day.forecast_date), np.nan), nan_ok=True
        )
    assert (
        df.query("day_index == 1").eval("abs(temperature - seed_temperature)").mean()
        <= 4
    )


def test_point_forecast_matches_training_prediction_for_same_window(
    spark, trained, store, data_dir
):
    windows = (
        expected_rows("multivariate_training_windows", data_dir)
        .to_pandas()
        .sort_values(WINDOW_KEY)
    )
    fixed_location_df = windows[
        [np.ptp(np.stack(steps)[:, :2], axis=0).max() == 0 for steps in windows.inputs]
    ]
    contiguous_df = fixed_location_df[
        fixed_location_df.target_start - fixed_location_df.window_start == timedelta(30)
    ]
    window = contiguous_df.merge(trained["sequence"], on=WINDOW_KEY).iloc[0]
    request = {
        **dict(zip(["latitude", "longitude"], window.inputs[0])),
        **{
            "request_id": 1,
            "country": "A",
            "data_source": "internal",
            "start_day": window.target_start,
        },
        "history": [
            dict(zip(MEASURES, day[-len(MEASURES) :])) for day in window.inputs
        ],
        "actuals": [0.0] * 7,
    }
    forecaster = SequenceForecaster.load(store.latest(sequences.SEQUENCE_MODEL))
    response = points.build_point_responses(
        spark.createDataFrame(pd.DataFrame([request])), forecaster
    ).first()
    assert [day.temperature for day in response.forecast] == pytest.approx(
        window.predicted, abs=0.0501
    )


def test_point_responses_match_history_source_and_summarise_forecast(
    served, actuals, data_dir
):
    cascade = expected_frame("forecast_history_cascade", data_dir)
    history = cascade.sort_values("history_date").groupby("request_id").last()
    responses = served["points"].set_index("request_id").sort_index()
    assert responses[["country", "data_source"]].equals(
        history[["country", "data_source"]]
    )
    for r in responses.itertuples():
        observed = pd.Series(
            [
                actuals.get((r.country, r.start_day + timedelta(day)), np.nan)
                for day in range(7)
            ]
        )
        assert r.actuals == pytest.approx(observed.to_numpy(), nan_ok=True)
        expected = (
            observed.count(),
            min(r.temps),
            max(r.temps),
            np.mean(r.temps),
            (observed - r.temps).abs().mean(),
        )
        assert (
            r.actual_days,
            r.min_temp,
            r.max_temp,
            r.avg_temp,
            r.mae,
        ) == pytest.approx(expected, nan_ok=True)
        assert (
            r.trend
            == ["stable", "warming", "cooling"][int(np.sign(r.temps[-1] - r.temps[0]))]
        )
    internal = responses.query("data_source == 'internal'")
    persistence_errors = np.stack(
        internal.actuals - history.temperature_celsius[internal.index]
    )
    assert np.nanmean(np.abs(np.stack(internal.actuals - internal.temps))) < np.nanmean(
        np.abs(persistence_errors)
    )


def test_what_if_forecasts_fall_back_to_most_frequent_country(served, data_dir):
    known_countries = set(expected_frame("resample_daily_gap_fill", data_dir).country)
    fallback_country = expected_frame("prepare_observations", data_dir).country.mode()[
        0
    ]
    requests = expected_frame("checked_requests", data_dir).query("is_valid")
    forecasts = served["what_if"]
    assert len(forecasts) == 7 * len(requests)
    assert dict(zip(forecasts.request_id, forecasts.model_country)) == {
        request.request_id: (
            request.country if request.country in known_countries else fallback_country
        )
        for request in requests.itertuples()
    }
    zone_means = forecasts.groupby("climate_zone").temperature.mean()
    assert zone_means["Tropical"] > zone_means["Temperate"] > zone_means["Polar"]


def test_historical_comparison_covers_archived_days_in_each_range(served, data_dir):
    requests = (
        read_pandas_table(data_dir, "backtest_requests")
        .drop_duplicates()
        .round({"latitude": 2, "longitude": 2})
    )
    for column in ("start_date", "end_date"):
        requests[column] = pd.to_datetime(
            requests[column].where(requests[column].str.len() == 10),
            format="%Y-%m-%d",
            errors="coerce",
        )
    archive_df = requests.merge(expected_frame("flatten_archive_responses", data_dir))
    expected = archive_df[
        pd.to_datetime(archive_df.archive_date).between(
            archive_df.start_date, archive_df.end_date
        )
    ]
    result = served["historical"].merge(expected, on=["request_id", "archive_date"])
    assert len(result) == len(expected) == len(served["historical"])
    np.testing.assert_allclose(result.actual, result.temperature_celsius)
    np.testing.assert_allclose(
        result.request_mae,
        (result.predicted - result.actual)
        .abs()
        .groupby(result.request_id)
        .transform("mean"),
    )
    assert result.predicted.corr(result.actual) > 0.5


def test_serving_without_saved_model_raises_missing_output_error(
    spark, small_dir, tmp_path
):
    with pytest.raises(MissingOutputError, match="sequence_forecaster"):
        points.point_forecast_responses(spark, small_dir, tmp_path)
