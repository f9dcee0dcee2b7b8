"""Tests for daily series, features and windows on synthetic data rising one degree a day, with hand-computed results."""

from datetime import date, datetime, timedelta

import pytest

from skyledger.catalog import find_jobs
from skyledger.sources.schemas import NUMERIC_COLUMNS
from tests.comparing import collect_rounded_rows
from tests.tables import write_test_tables

JOBS = find_jobs()
WEATHER = {
    "humidity": 40,
    "pressure_mb": 1000.0,
    "wind_kph": 1.0,
    "precip_mm": 0.5,
    "cloud": 9,
    "uv_index": 2.0,
}
EXTRA_WEATHER = {
    "visibility_km": 3.0,
    "gust_kph": 4.0,
    "wind_degree": 5,
    "air_quality_ozone": 6.0,
    "air_quality_pm2_5": 7.0,
}


def day(number):
    return date(2025, 1, 1) + timedelta(number)


@pytest.fixture(scope="module")
def run(spark, tmp_path_factory):
    """Return a job runner over readings of ``n`` degrees on day ``n`` (from 0): 68 days for A, 19 for B, 20 for C."""
    readings = [
        {
            "country": country,
            "latitude": -35.0,
            "longitude": 8.0,
            "temperature_celsius": float(n),
            **WEATHER,
            **EXTRA_WEATHER,
        }
        | {
            "last_updated": datetime(2025, 1, 1, 12) + timedelta(n),
            "uv_index": float(n),
        }
        for country, num_days in {"A": 68, "B": 19, "C": 20}.items()
        for n in range(num_days)
    ]
    data_dir = write_test_tables(
        spark, tmp_path_factory.mktemp("ramp"), observations=readings, country_fixes=[]
    )
    return lambda name: JOBS[name](spark, data_dir)


def test_lag_and_rolling_features_exclude_current_day(run):
    features_df = run("daily_lag_features")
    history_columns = [
        "temp_lag_1",
        "temp_lag_30",
        "temp_rolling_mean_7",
        "temp_rolling_mean_14",
        "temp_rolling_std_7",
    ]
    rows = collect_rounded_rows(
        features_df,
        "obs_date",
        "country_encoded",
        "day_of_week",
        "is_weekend",
        *history_columns,
    )
    assert len(rows) == 38
    assert rows[:2] == [
        (day(30), 0, 4, 0, 29, 0, 26, 22.5, 2.160247),
        (day(31), 0, 5, 1, 30, 1, 27, 23.5, 2.160247),
    ]


def test_country_location_month_and_zone_statistics(run):
    columns = [
        "temp_mean",
        "climate_zone",
        "latitude_band",
        *(f"temp_mean_month_{month}" for month in (1, 3, 9)),
    ]
    assert collect_rounded_rows(run("country_location_stats"), *columns) == [
        (48.5, "Subtropical", 3, 30, 63, 48.5)
    ]
    assert collect_rounded_rows(run("country_month_statistics")) == [
        ("A", 1, 1, 30, None, -18.5),
        ("A", 2, 28, 44.5, 8.225975, -4),
        ("A", 3, 9, 63, 2.738613, 14.5),
    ]
    assert collect_rounded_rows(run("country_zone_statistics")) == [
        ("Subtropical", 1, 48.5, None, 48.5, 48.5)
    ]


def test_temporal_split_scales_test_rows_with_train_statistics(run):
    scaled_df = run("temporal_split_scaling")
    rows = collect_rounded_rows(
        scaled_df.selectExpr(
            "target", "split", "features[15] AS lag", "features[1] AS lat"
        )
    )
    assert rows[29:31] == [(59, "train", 1.675247, 0), (60, "test", 1.790781, 0)]


def test_per_country_features_eligibility_folds_and_baseline(run):
    features_df = run("series_features").filter("country = 'A'")
    rows = collect_rounded_rows(
        features_df,
        "obs_date",
        "temp_lag_7",
        "temp_rolling_mean_7",
        "temp_rolling_mean_14",
        "split",
    )
    assert (
        rows[0] == (day(13), 6, 10, 6.5, "train")
        and [row[-1] for row in rows] == ["train"] * 44 + ["test"] * 11
    )
    assert collect_rounded_rows(run("model_eligibility_gates")) == [
        ("A", 68, 55, 11, "eligible", 1),
        ("B", 19, 6, 2, "insufficient_daily_data", 1),
        ("C", 20, 7, 2, "insufficient_after_features", 1),
    ]
    folds_df = (
        run("walk_forward_folds")
        .filter("country = 'A' AND fold IN (1, 5)")
        .drop("country")
    )
    assert collect_rounded_rows(folds_df) == [
        (1, 10, 9, day(13), day(22), day(23), day(31)),
        (5, 46, 9, *map(day, (13, 58, 59, 67))),
    ]
    assert collect_rounded_rows(run("naive_baseline_scores").drop("mape")) == [
        ("A", 11, 1, 1)
    ]


def test_multivariate_and_hybrid_training_windows(run):
    windows_df = run("multivariate_training_windows")
    multivariate_df = windows_df.selectExpr(
        "window_start", "target_start", "inputs[29][18] AS last", "targets"
    )
    assert collect_rounded_rows(multivariate_df) == [
        (day(30), day(60), 59, list(range(60, 67))),
        (day(31), day(61), 60, list(range(61, 68))),
    ]
    hybrid_rows = collect_rounded_rows(
        run("hybrid_training_windows").selectExpr(
            "country", "targets", "statics", "inputs[13] AS last"
        )
    )
    last_input = [40, 1000, 1, 9, 0.5, 13, 3, 4, 5, 6, 7, 0.5, 0.866025]
    assert len(hybrid_rows) == 48 and hybrid_rows[0] == (
        "A",
        list(range(14, 21)),
        [-35, 8, 35, 0],
        last_input,
    )


def test_scalers_weight_days_equally_or_by_train_window_count(run):
    exported_df = (
        run("export_scaling_artifacts")
        .filter("feature IN ('uv_index', 'latitude')")
        .drop("scale")
    )
    assert collect_rounded_rows(exported_df) == [
        ("latitude", "static", 1, -35, 107, 3),
        ("uv_index", "dynamic", 6, 24.663551, 107, 3),
    ]
    window_scaler_df = run("window_split_scaler").filter(
        "feature IN ('uv_index', 'cloud')"
    )
    assert collect_rounded_rows(window_scaler_df) == [
        ("cloud", 4, 9, 1, 33, 7, 8),
        ("uv_index", 6, 22.5, 10.340052, 33, 7, 8),
    ]


def test_resampling_interpolates_first_two_days_of_gap(spark, tmp_path):
    base_row = dict.fromkeys(NUMERIC_COLUMNS, 1) | {"country": "A"}
    readings = [
        base_row
        | {
            "row_id": n,
            "last_updated": datetime(2025, 1, day_of_month, n),
            "temperature_celsius": value,
        }
        for n, (day_of_month, value) in enumerate([(1, 0.0), (1, 2.0), (6, 11.0)])
    ]
    daily_df = JOBS["resample_daily_gap_fill"](
        spark, write_test_tables(spark, tmp_path, observations=readings)
    )
    rows = collect_rounded_rows(
        daily_df, "obs_date", "is_filled", "temperature_celsius"
    )
    assert rows == [
        (day(0), False, 1),
        (day(1), True, 3),
        (day(2), True, 5),
        (day(5), False, 11),
    ]
