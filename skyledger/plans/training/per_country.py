"""Train, compare and tune per-country models for countries with sufficient data."""

import json
from collections.abc import Iterator, Sequence
from itertools import product

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.columns import drop_null_rows, ordered_list
from skyledger.models import series
from skyledger.models.series import RidgeSettings, fit_per_series
from skyledger.operators.scaling import damp_sql
from skyledger.operators.splits import SEED
from skyledger.operators.timeseries import DAY_KEY, country_date_window
from skyledger.plans.series.daily import load_daily
from skyledger.plans.series.single import (
    eligibility_report,
    build_country_features,
    build_eligible_features,
    filter_eligible,
)
from skyledger.session import run_concurrently
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import local_table
from skyledger.sources.workspace import Workspace

# The regressor predicts the day-over-day change; older lags and rolling means are relative to lag 1.
TEMPERATURE_CHANGE_SQL = f"{TEMPERATURE} - temp_lag_1"
REGRESSOR_TERMS = [
    "temp_lag_1",
    "temp_lag_2 - temp_lag_1",
    "temp_lag_3 - temp_lag_1",
    "temp_lag_7 - temp_lag_1",
    "temp_rolling_mean_7 - temp_lag_1",
    "temp_rolling_mean_14 - temp_lag_1",
    "temp_rolling_std_7",
    "humidity",
    "pressure_mb",
    "wind_kph",
    "cloud",
    "uv_index",
    "day_sin",
    "day_cos",
]
ARMA_TERMS = ["mu", "ar1", "ar2", "ma1", "ma2"]
ENSEMBLE_MEMBERS = ["naive", "arma", "regressor", "additive"]

# Hyperparameter grid for the random search.
PENALTIES = [0.001, 0.003, 0.01, 0.03, 0.1, 0.2, 0.5, 1.0, 2.0, 5.0, 10.0, 30.0, 100.0]
HALF_LIVES = [None, 15.0, 30.0, 60.0, 120.0, 240.0, 480.0]


def fit_regressors(features_df: DataFrame, settings: RidgeSettings) -> DataFrame:
    """Fit a ridge regressor per country on ``REGRESSOR_TERMS``.

    Returns the feature ``center`` and ``scale`` and the model ``weights``, which are null if the fit fails.
    """

    def fit(train: np.ndarray) -> Iterator[dict]:
        center, scale, (weights,) = series.fit_ridge(
            train[:, :-1], train[:, -1], [settings]
        )
        is_finite = np.isfinite(weights).all()
        yield {
            "train_size": len(train),
            "center": center,
            "scale": scale,
            "weights": weights if is_finite else None,
        }

    schema = "train_size bigint, center array<double>, scale array<double>, weights array<double>"
    return fit_per_series(
        features_df.filter("split = 'train'"),
        [*REGRESSOR_TERMS, TEMPERATURE_CHANGE_SQL],
        fit,
        schema,
    )


def apply_regressors(
    df: DataFrame, models_df: DataFrame, output_col: str = "predicted"
) -> DataFrame:
    """Add predictions from each country's regressor, or null where the fit failed."""
    damped_terms = [
        damp_sql(f"({term} - center[{i}]) / scale[{i}]")
        for i, term in enumerate(REGRESSOR_TERMS)
    ]
    change_sql = " + ".join(
        f"weights[{i}] * {term}" for i, term in enumerate(["1", *damped_terms])
    )
    return df.join(models_df, "country").selectExpr(
        *df.columns, "train_size", f"temp_lag_1 + {change_sql} AS {output_col}"
    )


def fit_arma_models(df: DataFrame) -> DataFrame:
    """Fit an ARMA(2,2) model on each country's train split and forecast its full test split.

    Countries with a non-finite training temperature get null coefficients and a null ``forecast``.
    """

    def fit(samples: np.ndarray) -> Iterator[dict]:
        train = samples[samples[:, 1] == 1, 0]
        record = {"train_size": len(train), "test_size": len(samples) - len(train)}
        if np.isfinite(train).all():
            model, residuals = series.fit_arma(train)
            forecast = series.forecast_arma(
                train, model, residuals, record["test_size"]
            )
            record |= {
                **dict(zip(ARMA_TERMS, model)),
                "residual_mse": np.mean(residuals**2),
                "forecast": forecast,
            }
        yield record

    double_fields = ", ".join(
        f"{name} double" for name in [*ARMA_TERMS, "residual_mse"]
    )
    schema = (
        f"train_size bigint, test_size bigint, {double_fields}, forecast array<double>"
    )
    return fit_per_series(df, [TEMPERATURE, "split = 'train'"], fit, schema)


def fit_additive_models(df: DataFrame) -> DataFrame:
    """Fit trend, weekly and yearly seasonality coefficients on each country's train split."""
    schema = "level double, " + ", ".join(
        f"{field} array<double>" for field in ["knots", "bends", *series.SEASONALITIES]
    )
    train_df = df.filter("split = 'train'")
    return fit_per_series(
        train_df,
        ["unix_date(obs_date)", TEMPERATURE],
        lambda train: [series.fit_additive(*train.T)],
        schema,
    )


def apply_additive_models(
    df: DataFrame, models_df: DataFrame, output_col: str = "predicted"
) -> DataFrame:
    """Add the ``trend``, ``weekly`` and ``yearly`` components, and their sum as ``output_col``."""
    components = series.additive_components("unix_date(obs_date)")
    decomposed_df = df.join(models_df, "country").withColumns(components)
    return decomposed_df.selectExpr(
        *df.columns, *components, f"{' + '.join(components)} AS {output_col}"
    )


def run_unit_root_tests(df: DataFrame) -> DataFrame:
    """Run the Dickey-Fuller test on each country's train split; results are null for degenerate series."""

    def run_adf_test(train: np.ndarray) -> Iterator[dict]:
        lag, statistic = series.dickey_fuller(train[:, 0]) or (None, None)
        yield {"train_size": len(train), "used_lag": lag, "statistic": statistic}

    schema = "train_size bigint, used_lag int, statistic double"
    results_df = fit_per_series(
        df.filter("split = 'train'"), [TEMPERATURE], run_adf_test, schema
    )
    return results_df.withColumn(
        "is_stationary", F.col("statistic") < series.ADF_CRITICAL_VALUE
    )


def compute_walk_forward_errors(
    features_df: DataFrame, settings: Sequence[RidgeSettings], folds: int
) -> DataFrame:
    """Compute the naive baseline MAE and each setting's errors (``maes``, ``rmses``) per country and fold."""

    def cross_validate(samples: np.ndarray) -> Iterator[dict]:
        test_size = len(samples) // (folds + 1)
        for fold in range(1, folds + 1 if test_size else 0):
            test_start = len(samples) - (folds + 1 - fold) * test_size
            train = samples[:test_start]
            test = samples[test_start : test_start + test_size]
            errors = (
                series.fit_ridge(train[:, :-1], train[:, -1], settings).predict(
                    test[:, :-1]
                )
                - test[:, -1]
            )
            yield {
                "fold": fold,
                "train_size": test_start,
                "test_size": test_size,
                "maes": np.abs(errors).mean(axis=1),
                "rmses": np.sqrt((errors**2).mean(axis=1)),
                "naive_mae": np.abs(test[:, -1]).mean(),
            }

    schema = "fold int, train_size bigint, test_size bigint, maes array<double>, rmses array<double>, naive_mae double"
    return fit_per_series(
        features_df, [*REGRESSOR_TERMS, TEMPERATURE_CHANGE_SQL], cross_validate, schema
    )


def sample_hyperparameters(num_trials: int, seed: int = SEED) -> list[RidgeSettings]:
    """Return the default setting followed by others sampled from the grid without replacement."""
    default = RidgeSettings()
    grid = [RidgeSettings(*values) for values in product(PENALTIES, HALF_LIVES)]
    candidates = [setting for setting in grid if setting != default]
    sampled_indices = np.random.default_rng(seed).choice(
        len(candidates), num_trials - 1, replace=False
    )
    return [default, *(candidates[index] for index in sampled_indices)]


def evaluate_hyperparameters(
    features_df: DataFrame, settings: Sequence[RidgeSettings], folds: int
) -> DataFrame:
    """Return one row per setting with its mean walk-forward MAE.

    Each country's data is sent to a task once and reused for all settings. ``fold_count`` includes
    ``failed_folds``, which have no finite error and are excluded from the mean.
    """
    cv_mae = F.avg("mae").alias("cv_mae")
    scores_df = (
        compute_walk_forward_errors(features_df, settings, folds)
        .selectExpr("posexplode(maes) AS (trial, mae)")
        .withColumn("mae", F.expr("IF(mae < double('inf'), mae, NULL)"))
        .groupBy("trial")
        .agg(
            F.expr("count(*) AS fold_count"),
            F.expr("count_if(mae IS NULL) AS failed_folds"),
            cv_mae,
        )
    )
    trial_params = enumerate(json.dumps(vars(setting)) for setting in settings)
    trials_df = local_table(
        features_df.sparkSession, trial_params, "trial int, params string"
    ).join(scores_df, "trial", "left")
    return trials_df.fillna({"fold_count": 0, "failed_folds": 0}).select(
        "*",
        F.expr("min(cv_mae) OVER (ORDER BY trial) AS best_so_far"),
        F.expr("row_number() OVER (ORDER BY cv_mae NULLS LAST, trial) = 1 AS is_best"),
        metrics.improvement_pct(
            F.expr("first(cv_mae) OVER (ORDER BY trial)"), "cv_mae"
        ).alias("improvement_pct"),
    )


def predict_ensemble_members(
    df: DataFrame, regressors_df: DataFrame, arma_df: DataFrame, additive_df: DataFrame
) -> DataFrame:
    """Return ``actual`` and one prediction column per model in ``ENSEMBLE_MEMBERS`` for each test row."""
    test_df = df.filter("split = 'test'").withColumn(
        "step", F.row_number().over(country_date_window())
    )
    test_df = apply_regressors(test_df, regressors_df, "regressor")
    test_df = apply_additive_models(test_df, additive_df, "additive").withColumn(
        "additive", F.expr("nanvl(additive, NULL)")
    )
    test_df = test_df.join(arma_df.select("country", "forecast"), "country").withColumn(
        "arma", F.expr("forecast[step - 1]")
    )
    return test_df.withColumnsRenamed(
        {TEMPERATURE: "actual", "temp_lag_1": "naive"}
    ).select("country", "actual", *ENSEMBLE_MEMBERS)


def compare_ensemble_members(forecasts_df: DataFrame) -> DataFrame:
    """Score and rank ``ENSEMBLE_MEMBERS`` and their inverse-error weighted ensemble per country.

    A member whose fit failed has null metrics, carries no weight and ranks last.
    """
    mae_exprs = {
        name: f"avg(abs({name} - actual)) OVER (PARTITION BY country)"
        for name in ENSEMBLE_MEMBERS
    }
    raw_weights = {
        f"{name}_trust": metrics.inverse_error_weight(mae_expr)
        for name, mae_expr in mae_exprs.items()
    }
    weights = {
        name: f"try_divide({name}_trust, {' + '.join(raw_weights)})"
        for name in ENSEMBLE_MEMBERS
    }
    members_sql = ", ".join(
        f"'{name}', {name}, {weight}" for name, weight in weights.items()
    )
    ensemble_sql = " + ".join(
        f"coalesce({name}, 0) * {weight}" for name, weight in weights.items()
    )
    stack_sql = f"stack({len(ENSEMBLE_MEMBERS) + 1}, {members_sql}, 'ensemble', {ensemble_sql}, NULL) AS (model_name, predicted, weight)"
    metric_cols = [
        F.count("*").alias("test_size"),
        metrics.mae(),
        metrics.rmse(),
        metrics.mape(),
    ]
    return (
        forecasts_df.withColumns(raw_weights)
        .selectExpr("country", "actual", stack_sql)
        .groupBy("country", "model_name")
        .agg(*metric_cols, F.max("weight").alias("weight"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY country ORDER BY mae NULLS LAST, model_name) AS model_rank",
        )
    )


def per_country_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    penalty: float = 1.0,
    half_life: float | None = None,
) -> DataFrame:
    """Fit, evaluate and save a regressor for each eligible country, and report skipped countries."""
    workspace = Workspace(spark, data_dir, output_dir)
    daily_df = materialize(load_daily(workspace))
    features_df = materialize(build_country_features(daily_df))
    eligible_df = filter_eligible(features_df)
    models_df = workspace.save(
        "country_regressors",
        fit_regressors(eligible_df, RidgeSettings(penalty, half_life)),
    )

    ineligible_df = (
        eligibility_report(daily_df, features_df)
        .filter("status != 'eligible'")
        .selectExpr("country", "status AS reason")
    )
    failed_df = models_df.filter("weights IS NULL").selectExpr(
        "country", "'fit_failed' AS reason"
    )
    workspace.outputs.write_csv(
        "skipped_countries", ineligible_df.unionByName(failed_df)
    )

    predictions_df = apply_regressors(
        eligible_df.filter("split = 'test'"), models_df, "estimate"
    )
    metric_cols = [
        metric("estimate", TEMPERATURE)
        for metric in (metrics.mae, metrics.rmse, metrics.mape)
    ]
    results_df = predictions_df.groupBy("country", "train_size").agg(
        F.count("*").alias("test_size"),
        ordered_list("estimate", "obs_date").alias("predicted"),
        *metric_cols,
    )
    return workspace.save("country_results", results_df)


def arma_country_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save an ARMA(2,2) model per country and forecast its whole test period."""
    workspace = Workspace(spark, data_dir, output_dir)
    return workspace.save(
        "country_arma_models",
        fit_arma_models(build_eligible_features(load_daily(workspace))),
    )


def additive_seasonal_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Decompose each country's temperatures into trend, weekly and yearly components and forecast its test period."""
    workspace = Workspace(spark, data_dir, output_dir)
    series_df = materialize(
        build_eligible_features(load_daily(workspace)).select(
            *DAY_KEY, "split", TEMPERATURE
        )
    )
    models_df = workspace.save(
        "country_additive_models", fit_additive_models(series_df)
    )
    return apply_additive_models(series_df, models_df).withColumnRenamed(
        TEMPERATURE, "actual"
    )


def stationarity_test(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test every country's temperatures for a unit root with the augmented Dickey-Fuller statistic."""
    return run_unit_root_tests(
        build_eligible_features(load_daily(Workspace(spark, data_dir)))
    )


def series_model_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare four forecasting models and their ensemble on each country's test split; save models and results."""
    workspace = Workspace(spark, data_dir, output_dir)
    features_df = materialize(build_eligible_features(load_daily(workspace)))
    store = workspace.outputs
    regressors_df, arma_df, additive_df = run_concurrently(
        spark,
        lambda: store.write_table(
            "country_regressors", fit_regressors(features_df, RidgeSettings())
        ),
        lambda: store.write_table("country_arma_models", fit_arma_models(features_df)),
        lambda: store.write_table(
            "country_additive_models", fit_additive_models(features_df)
        ),
    )
    forecasts_df = predict_ensemble_members(
        features_df, regressors_df, arma_df, additive_df
    )
    comparison_df = store.write_table(
        "series_model_comparison", compare_ensemble_members(forecasts_df)
    )
    weights_df = drop_null_rows(comparison_df.select("country", "model_name", "weight"))
    store.write_json_lines("series_ensemble_weights", weights_df)
    return comparison_df


def walk_forward_validation(
    spark: SparkSession, data_dir: str, *, folds: int = 5
) -> DataFrame:
    """Evaluate each country's regressor with expanding-window walk-forward validation."""
    errors_df = compute_walk_forward_errors(
        build_eligible_features(load_daily(Workspace(spark, data_dir))),
        [RidgeSettings()],
        folds,
    )
    return errors_df.selectExpr(
        "country",
        "fold",
        "train_size",
        "test_size",
        "maes[0] AS mae",
        "rmses[0] AS rmse",
        "naive_mae",
        "avg(maes[0]) OVER (PARTITION BY country) AS mae_mean",
        "stddev_samp(maes[0]) OVER (PARTITION BY country) AS mae_std",
    )


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    trials: int = 50,
) -> DataFrame:
    """Tune the country regressors by random search on walk-forward MAE, and compare the best setting with the default."""
    workspace = Workspace(spark, data_dir, output_dir)
    features_df = materialize(build_eligible_features(load_daily(workspace)))
    settings = sample_hyperparameters(trials)
    trials_df = workspace.save(
        "search_trials", evaluate_hyperparameters(features_df, settings, folds=3)
    )
    best = settings[trials_df.filter("is_best").first().trial]
    workspace.outputs.write_document("best_parameters", vars(best))
    workspace.outputs.write_csv(
        "default_against_best",
        evaluate_hyperparameters(features_df, [RidgeSettings(), best], folds=5),
    )
    return trials_df.drop("failed_folds")
