"""Tests for per-country model training and evaluation."""

import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.models.series import RidgeSettings, dickey_fuller
from skyledger.plans.training import per_country
from skyledger.sources.store import Store
from tests.comparing import assert_same_rows, expected_frame, expected_rows, run_jobs
from tests.tables import EDGE_CASE_NAMES


@pytest.fixture(scope="module")
def output_dir(tmp_path_factory):
    return tmp_path_factory.mktemp("country_models")


@pytest.fixture(scope="module")
def results(spark, data_dir, output_dir):
    return run_jobs(
        regressors=lambda: per_country.per_country_models(spark, data_dir, output_dir),
        armas=lambda: per_country.arma_country_forecast(spark, data_dir),
        additives=lambda: per_country.additive_seasonal_forecast(spark, data_dir),
        unit_roots=lambda: per_country.stationarity_test(spark, data_dir),
        comparison=lambda: per_country.series_model_comparison(spark, data_dir),
        folds=lambda: per_country.walk_forward_validation(spark, data_dir),
        trials=lambda: per_country.hyperparameter_search(spark, data_dir, output_dir),
    )


@pytest.fixture(scope="module")
def naive(data_dir):
    return expected_frame("naive_baseline_scores", data_dir).set_index("country")


@pytest.fixture(scope="module")
def temperatures(data_dir):
    """Return date-ordered temperatures keyed by (country, split)."""
    features = expected_frame("series_features", data_dir).sort_values("obs_date")
    return {
        key: group.temperature_celsius.to_numpy()
        for key, group in features.groupby(["country", "split"])
    }


def test_regressors_beat_baseline_and_report_correct_metrics(
    results, naive, temperatures
):
    assert sorted(results["regressors"].country) == sorted(naive.index)
    assert results["regressors"].mae.mean() < naive.mae.mean()
    for row in results["regressors"].itertuples():
        errors = row.predicted - temperatures[row.country, "test"]
        assert (row.mae, row.rmse) == pytest.approx(
            (np.abs(errors).mean(), np.sqrt((errors**2).mean()))
        )
        assert (row.train_size, row.test_size) == (
            len(temperatures[row.country, "train"]),
            len(errors),
        )


def test_ineligible_countries_are_listed_as_skipped(
    spark, results, data_dir, output_dir
):
    skipped = spark.read.csv(
        f"{Store(spark, output_dir).latest('skipped_countries').path}/rows", header=True
    )
    ineligible = expected_frame("model_eligibility_gates", data_dir).query(
        "status != 'eligible'"
    )
    assert dict(skipped.collect()) == dict(zip(ineligible.country, ineligible.status))


def test_country_models_are_independent_and_fit_failures_are_isolated(spark, small_dir):
    features = spark.createDataFrame(expected_rows("series_features", small_dir))
    country_df = features.filter(
        F.col("country")
        == features.groupBy("country").count().orderBy(F.desc("count")).first().country
    )
    renamed_df = country_df.withColumn("country", F.explode(F.lit(EDGE_CASE_NAMES)))
    invalid_df = country_df.withColumns(
        {"country": F.lit("Broken"), "humidity": F.lit(float("inf"))}
    )
    expected_weights = (
        per_country.fit_regressors(country_df, RidgeSettings()).first().weights
    )
    models = per_country.fit_regressors(renamed_df.union(invalid_df), RidgeSettings())
    assert dict(models.select("country", "weights").collect()) == {
        **dict.fromkeys(EDGE_CASE_NAMES, expected_weights),
        "Broken": None,
    }


def test_regressors_extrapolate_beyond_training_range(spark, small_dir):
    features = spark.createDataFrame(expected_rows("series_features", small_dir))
    high_wind_df = features.limit(1).withColumn(
        "wind_kph", F.explode(F.lit([300.0, 400.0, 500.0]))
    )
    predicted = per_country.apply_regressors(
        high_wind_df, per_country.fit_regressors(features, RidgeSettings())
    )
    assert predicted.select("predicted").distinct().count() == 3


def test_country_with_failed_fits_is_reported_in_all_outputs(spark, small_dir):
    features = spark.createDataFrame(expected_rows("series_features", small_dir))
    country_df = features.filter(
        F.col("country")
        == features.groupBy("country").count().orderBy(F.desc("count")).first().country
    )
    infinite_target = F.expr("IF(split = 'train', double('inf'), temperature_celsius)")
    input_df = country_df.union(
        country_df.withColumns(
            {"country": F.lit("Broken"), "temperature_celsius": infinite_target}
        )
    )

    armas = per_country.fit_arma_models(input_df)
    assert [row.forecast for row in armas.filter("country = 'Broken'").collect()] == [
        None
    ]
    models = (
        per_country.fit_regressors(input_df, RidgeSettings()),
        armas,
        per_country.fit_additive_models(input_df),
    )
    comparison = per_country.compare_ensemble_members(
        per_country.predict_ensemble_members(input_df, *models)
    ).filter("country = 'Broken'")
    weights = dict(comparison.select("model_name", "weight").collect())
    assert weights == {
        "naive": 1,
        "arma": 0,
        "regressor": 0,
        "additive": 0,
        "ensemble": None,
    }
    cv_result = per_country.evaluate_hyperparameters(
        input_df, [RidgeSettings()], folds=3
    ).first()
    assert (cv_result.fold_count, cv_result.failed_folds) == (6, 3) and np.isfinite(
        cv_result.cv_mae
    )


def test_arma_forecasts_are_consistent_with_coefficients(results, naive, temperatures):
    assert sorted(results["armas"].country) == sorted(naive.index)
    for model in results["armas"].itertuples():
        y = temperatures[model.country, "train"]
        centered = list(y[:2] - model.mu)
        residuals = [0.0, 0.0]
        for t in range(2, model.train_size + model.test_size):
            expected = (
                model.ar1 * centered[-1]
                + model.ar2 * centered[-2]
                + model.ma1 * residuals[-1]
                + model.ma2 * residuals[-2]
            )
            centered.append(y[t] - model.mu if t < len(y) else expected)
            residuals.append(centered[-1] - expected)
        assert model.forecast == pytest.approx(
            model.mu + np.array(centered[len(y) :]), abs=1e-6
        )
        assert model.residual_mse == pytest.approx(
            np.mean(np.square(residuals[2 : len(y)]))
        )
        ar_rss = np.linalg.lstsq(
            np.column_stack([np.ones(len(y) - 2), y[1:-1], y[:-2]]), y[2:]
        )[1][0]
        assert model.residual_mse <= 1.02 * ar_rss / (len(y) - 2)


def test_additive_components_sum_to_prediction_and_capture_seasonality(results):
    forecasts = results["additives"]
    assert (
        forecasts.trend + forecasts.weekly + forecasts.yearly
    ).to_numpy() == pytest.approx(forecasts.predicted.to_numpy())
    train_stats = (
        forecasts.query("split == 'train'")
        .groupby("country")
        .actual.agg(usual="mean", days="size")
    )
    long_series = forecasts.join(train_stats, on="country").query("days >= 365")
    model_mae, baseline_mae = (
        (prediction - long_series.actual).abs().groupby(long_series.split).mean()
        for prediction in (long_series.predicted, long_series.usual)
    )
    assert model_mae["train"] <= 0.6 * baseline_mae["train"]
    assert model_mae["test"] <= 1.3 * baseline_mae["test"]


def test_unit_root_tests_use_training_data_in_date_order(results, naive, temperatures):
    actual = {
        row.country: (row.used_lag, row.statistic)
        for row in results["unit_roots"].itertuples()
    }
    assert actual == {
        country: pytest.approx(dickey_fuller(temperatures[country, "train"]))
        for country in naive.index
    }
    assert (
        results["unit_roots"].is_stationary == (results["unit_roots"].statistic < -2.86)
    ).all()


def test_model_comparison_matches_individual_jobs(results, naive, temperatures):
    errors, weights = (
        results["comparison"].pivot(index="country", columns="model_name", values=v)
        for v in ("mae", "weight")
    )
    additive = results["additives"].query("split == 'test'")
    expected = {
        "naive": naive.mae,
        "regressor": results["regressors"].set_index("country").mae,
        "arma": {
            m.country: np.abs(m.forecast - temperatures[m.country, "test"]).mean()
            for m in results["armas"].itertuples()
        },
        "additive": (additive.predicted - additive.actual)
        .abs()
        .groupby(additive.country)
        .mean(),
    }
    for model, mae in expected.items():
        assert dict(errors[model]) == pytest.approx(dict(mae))
    inverse_mae = 1 / errors[list(expected)]
    np.testing.assert_allclose(
        weights[list(expected)], inverse_mae.div(inverse_mae.sum(axis=1), axis=0)
    )
    assert (errors.ensemble <= (weights * errors).sum(axis=1) + 1e-9).all()


def test_walk_forward_validation_uses_expected_folds(spark, results, naive, data_dir):
    folds = results["folds"]
    columns = ["country", "fold", "train_size", "test_size"]
    expected = expected_frame("walk_forward_folds", data_dir).query(
        "country in @naive.index"
    )
    assert_same_rows(
        spark.createDataFrame(folds[columns]), spark.createDataFrame(expected[columns])
    )
    assert folds.mae_std.to_numpy() == pytest.approx(
        folds.groupby("country").mae.transform("std").to_numpy()
    )
    assert (
        folds.query("train_size >= 100").mae.mean()
        < folds.query("train_size >= 100").naive_mae.mean()
    )


def test_fold_metrics_match_model_fitted_on_same_training_window(spark, small_dir):
    features = spark.createDataFrame(expected_rows("series_features", small_dir))
    last_folds = spark.createDataFrame(
        expected_rows("walk_forward_folds", small_dir)
    ).filter("fold = 5")
    split = F.expr("IF(obs_date <= train_end, 'train', 'test')")
    fold_features = features.join(
        last_folds.select("country", "train_end"), "country"
    ).withColumn("split", split)
    scored = per_country.apply_regressors(
        fold_features, per_country.fit_regressors(fold_features, RidgeSettings())
    )
    mae_exprs = [
        metrics.mae(prediction_column, "temperature_celsius")
        for prediction_column in ("predicted", "temp_lag_1")
    ]
    expected = (
        scored.filter("split = 'test'")
        .groupBy("country")
        .agg(*mae_exprs)
        .toDF("country", "mae", "naive_mae")
    )
    actual = per_country.compute_walk_forward_errors(
        features, [RidgeSettings()], folds=5
    ).filter("fold = 5")
    assert_same_rows(
        actual.selectExpr("country", "maes[0] AS mae", "naive_mae"), expected
    )


def test_hyperparameter_search_starts_from_defaults_and_saves_best_params(
    spark, results, naive, output_dir
):
    trials = results["trials"].sort_values("trial").set_index("trial")
    assert trials.params.nunique() == 50
    assert json.loads(trials.params[0]) == vars(RidgeSettings())
    assert (trials.fold_count == 3 * len(naive)).all()
    assert trials.best_so_far.tolist() == trials.cv_mae.cummin().tolist()
    assert trials.improvement_pct.to_numpy() == pytest.approx(
        100 * (1 - trials.cv_mae.to_numpy() / trials.cv_mae[0])
    )
    assert trials.index[trials.is_best].tolist() == [trials.cv_mae.idxmin()]
    assert Store(spark, output_dir).document("best_parameters") == json.loads(
        trials.params[trials.cv_mae.idxmin()]
    )
