"""Train seven-day forecasters that represent location by coordinates only and are tested mostly on unseen countries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import TIME_CYCLES
from skyledger.models.forecasters import (
    HorizonForecaster,
    SequenceForecaster,
    WindowForecaster,
)
from skyledger.operators.splits import TRAIN_TEST, TRAIN_VALIDATION_TEST
from skyledger.operators.timeseries import DAY_KEY, SlidingWindows, country_date_window
from skyledger.plans.series.windows import (
    FORECAST_DAYS,
    HYBRID_WEATHER_FEATURES,
    MULTIVARIATE_WINDOWS,
    load_features_with_geo,
    load_resampled,
)
from skyledger.plans.training.reports import window_scores
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.workspace import Workspace

SEQUENCE_MODEL = "sequence_forecaster"
HORIZON_MODELS = "per_horizon_models"

# Features used by the per-horizon models for each day in the input window.
HORIZON_FEATURES = [
    "latitude",
    "longitude",
    "abs_latitude",
    "latitude_normalized",
    "hemisphere_encoded",
    *HYBRID_WEATHER_FEATURES,
    "air_quality_nitrogen_dioxide",
    "air_quality_carbon_monoxide",
    "air_quality_sulphur_dioxide",
    *TIME_CYCLES,
]
HORIZON_WINDOWS = SlidingWindows(HORIZON_FEATURES, TEMPERATURE, 14, FORECAST_DAYS)


def fit_window_forecaster(
    forecaster_cls: type[WindowForecaster], windows: SlidingWindows, split_df: DataFrame
) -> WindowForecaster:
    """Fit a scaler and a forecaster on the training windows of ``split_df``."""
    forecaster = forecaster_cls(
        {"dynamic": windows.fit_scaler(split_df)},
        windows.input_days,
        windows.target_days,
    )
    return forecaster.fit(windows.steps(split_df, ["split"]), assemble=windows.assemble)


def load_horizon_models(workspace: Workspace) -> HorizonForecaster:
    return HorizonForecaster.load(
        workspace.saved_model(HORIZON_MODELS, train_per_horizon_models)
    )


def load_sequence_forecaster(workspace: Workspace) -> SequenceForecaster:
    return SequenceForecaster.load(
        workspace.saved_model(SEQUENCE_MODEL, train_sequence_forecaster)
    )


def _publish(
    workspace: Workspace,
    model_name: str,
    forecaster: WindowForecaster,
    forecasts_df: DataFrame,
) -> DataFrame:
    predictions_df = workspace.save(f"{model_name}_predictions", forecasts_df)
    with workspace.publish_model(model_name) as bundle:
        forecaster.save(bundle)
        bundle.write_document("errors", window_scores(predictions_df))
    return predictions_df


def train_sequence_forecaster(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save a model that forecasts any location from its last 30 days of weather."""
    workspace = Workspace(spark, data_dir, output_dir)
    windows = MULTIVARIATE_WINDOWS
    split_df = windows.split_in_order(
        load_features_with_geo(workspace).select(*DAY_KEY, *windows.features),
        TRAIN_TEST,
    )
    forecaster = fit_window_forecaster(SequenceForecaster, windows, split_df)
    last_temperature = (
        F.lead(TEMPERATURE, windows.input_days - 1)
        .over(country_date_window())
        .alias("last_temperature")
    )
    output_cols = ["country", "window_start", "split", "last_temperature", "targets"]
    forecasts_df = forecaster.predict(
        windows.steps(split_df, ["split", last_temperature]),
        output_cols,
        windows.assemble,
    )
    return _publish(workspace, SEQUENCE_MODEL, forecaster, forecasts_df)


def train_per_horizon_models(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and save one model per forecast horizon on flattened 14-day windows."""
    workspace = Workspace(spark, data_dir, output_dir)
    windows = HORIZON_WINDOWS
    resampled_df = load_resampled(workspace, windows)
    eligible_countries_df = (
        resampled_df.groupBy("country").count().filter(f"count > {windows.length}")
    )
    features_df = resampled_df.join(
        eligible_countries_df, "country", "left_semi"
    ).select(*DAY_KEY, *windows.features, windows.target)
    split_df = windows.split_in_order(features_df, TRAIN_VALIDATION_TEST)
    forecaster = fit_window_forecaster(HorizonForecaster, windows, split_df)
    output_cols = ["country", "window_start", "split", "targets"]
    forecasts_df = forecaster.predict(
        windows.steps(split_df, ["split"]), output_cols, windows.assemble
    )
    return _publish(workspace, HORIZON_MODELS, forecaster, forecasts_df)
