"""Tests for seven-day forecasts from gradient-boosted trees."""

from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from skyledger.operators.splits import get_cutoff_dates
from skyledger.plans.training import week_ahead
from skyledger.plans.training.week_ahead import (
    WeekAheadModel,
    explode_horizons,
    forecast_origins,
    split_by_period,
)
from skyledger.sources.scratch import materialize
from skyledger.sources.store import Store
from tests.comparing import assert_same_rows, expected_rows, collect_rounded_rows
from tests.tables import write_test_tables


@pytest.fixture(scope="module")
def store(spark, tmp_path_factory):
    return Store(spark, tmp_path_factory.mktemp("week_ahead"))


@pytest.fixture(scope="module")
def errors(spark, data_dir, store):
    return week_ahead.train_week_ahead_trees(
        spark, data_dir, store.root, trees=5, learning_rate=0.3
    )


@pytest.fixture(scope="module")
def daily(spark, data_dir):
    return materialize(
        spark.createDataFrame(expected_rows("daily_country_series", data_dir))
    )


def test_forecast_origins_use_calendar_day_offsets(daily):
    for _, country_pdf in (
        forecast_origins(daily).toPandas().sort_values("obs_date").groupby("country")
    ):
        series = country_pdf.temperature_celsius.set_axis(
            pd.to_datetime(country_pdf.obs_date)
        )
        future_values = [
            series.reindex(series.index + timedelta(horizon)) for horizon in range(1, 8)
        ]
        np.testing.assert_allclose(
            np.array(list(country_pdf.actuals), float), np.transpose(future_values)
        )
        np.testing.assert_allclose(
            country_pdf.usual, series.rolling("7D").median(), atol=1e-9
        )
        np.testing.assert_allclose(
            country_pdf.country_level, series.expanding().mean(), atol=1e-9
        )


def test_features_do_not_leak_future_data(daily):
    corrupted_temperature = F.expr(
        "IF(obs_date > '2025-01-01', 999, temperature_celsius)"
    )
    expected_df, actual_df = (
        explode_horizons(forecast_origins(df))
        .where("obs_date = '2025-01-01'")
        .selectExpr(
            "country", "horizon", f"array({', '.join(week_ahead.FEATURES)}) AS inputs"
        )
        for df in (
            daily,
            daily.withColumn("temperature_celsius", corrupted_temperature),
        )
    )
    assert_same_rows(actual_df, expected_df)


def test_split_targets_do_not_overlap_next_period(daily):
    splits = split_by_period(
        explode_horizons(forecast_origins(daily)), [date(2025, 1, 1), date(2025, 2, 1)]
    )
    train_range, calibration_range, test_range = (
        df.agg(F.min("obs_date"), F.max("forecast_date")).first() for df in splits
    )
    assert list(map(str, [train_range[1], *calibration_range, test_range[0]])) == [
        "2024-12-31",
        "2025-01-01",
        "2025-01-31",
        "2025-02-01",
    ]


def test_model_beats_baselines_and_prediction_intervals_are_calibrated(errors):
    metrics_pdf = errors.orderBy("horizon").toPandas()
    assert (
        list(metrics_pdf.horizon) == list(range(1, 8))
        and metrics_pdf.margin[0] < metrics_pdf.margin[6]
    )
    assert (metrics_pdf.mae < metrics_pdf.naive_mae).all() and (
        metrics_pdf.mae < metrics_pdf.usual_mae
    ).all()
    assert metrics_pdf.mae.mean() < metrics_pdf.first_guess_mae.mean()
    assert metrics_pdf.covered_pct.between(85, 95).all()


def test_saved_model_reproduces_metrics_and_forecasts_every_country(
    spark, data_dir, store, errors, daily
):
    origins_df = forecast_origins(daily)
    model = WeekAheadModel.load(store.latest(week_ahead.WEEK_AHEAD_MODEL))
    *_, test_df = split_by_period(
        explode_horizons(origins_df),
        get_cutoff_dates(origins_df, "obs_date", week_ahead.SPLIT_START_PERCENTS),
    )
    assert_same_rows(week_ahead.errors_by_horizon(model.predict(test_df)), errors)

    latest_dates = (
        daily.where("temperature_celsius IS NOT NULL")
        .groupBy("country")
        .agg(F.max("obs_date"))
        .collect()
    )
    outlook = sorted(
        week_ahead.week_ahead_outlook(spark, data_dir, store.root).collect()
    )
    expected = [
        (country, horizon, day + timedelta(horizon))
        for country, day in sorted(latest_dates)
        for horizon in range(1, 8)
    ]
    assert [row[:3] for row in outlook] == expected and all(
        row.lower < row.predicted < row.upper for row in outlook
    )


@pytest.mark.parametrize("temperatures", [[], [4.0, None, np.inf]])
def test_forecast_falls_back_to_rolling_median_without_training_data(
    spark, tmp_path, temperatures
):
    daily_temperatures = enumerate(temperatures, 1)
    rows = [
        {
            "country": "A",
            "last_updated": datetime(2025, 1, day),
            "temperature_celsius": t,
        }
        for day, t in daily_temperatures
    ]
    outlook_df = week_ahead.week_ahead_outlook(
        spark, write_test_tables(spark, tmp_path, observations=rows, country_fixes=[])
    )
    assert (
        collect_rounded_rows(outlook_df, "predicted", "lower", "upper")
        == [(median, None, None) for median in temperatures[:1]] * 7
    )


def test_outlook_computes_forecast_origins_once_when_training(
    spark, small_dir, tmp_path, monkeypatch
):
    calls = []
    small_estimator = week_ahead.boosted_trees(1, 2)
    monkeypatch.setattr(
        week_ahead,
        "forecast_origins",
        lambda daily_df: calls.append(daily_df) or forecast_origins(daily_df),
    )
    monkeypatch.setattr(week_ahead, "boosted_trees", lambda *_: small_estimator)
    (tmp_path / "data").symlink_to(small_dir)
    first_outlook = week_ahead.week_ahead_outlook(
        spark, str(tmp_path / "data")
    ).toArrow()
    assert first_outlook.num_rows and len(calls) == 1
    assert_same_rows(
        first_outlook, week_ahead.week_ahead_outlook(spark, str(tmp_path / "data"))
    )
