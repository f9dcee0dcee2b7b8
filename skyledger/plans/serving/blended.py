"""Forecasts that blend the per-horizon models with the hybrid forecaster."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import cyclical_encoding_sql
from skyledger.functions.geo import READING_ZONES, latitude_features
from skyledger.models.forecasters import HorizonForecaster
from skyledger.plans.evaluation.ensembles import zone_weight_sql
from skyledger.plans.series.windows import HYBRID_WEATHER_FEATURES
from skyledger.plans.serving.requests import (
    load_and_validate_requests,
    with_model_input,
)
from skyledger.plans.training.hybrid import SavedHybrid, load_hybrid
from skyledger.plans.training.sequences import load_horizon_models
from skyledger.sources.sizing import repartition_if_small
from skyledger.sources.workspace import Workspace

# Air quality defaults for the per-horizon models, since requests cannot specify these features.
DEFAULT_AIR_QUALITY = {
    "air_quality_nitrogen_dioxide": 20,
    "air_quality_carbon_monoxide": 500,
    "air_quality_sulphur_dioxide": 10,
}


def with_horizon_input(requests: DataFrame, model: HorizonForecaster) -> DataFrame:
    """Add the per-horizon models' ``inputs``: the request's weather at midnight on the days before ``start_day``."""
    date_sql = f"date_sub(start_day, {model.input_days} - offset)"
    feature_exprs = {
        **{
            name: f"stated[{index}]"
            for index, name in enumerate(HYBRID_WEATHER_FEATURES)
        },
        **DEFAULT_AIR_QUALITY,
        **cyclical_encoding_sql("month", f"month({date_sql})", 12),
        **cyclical_encoding_sql("day_year", f"dayofyear({date_sql})", 365),
        **cyclical_encoding_sql("hour", "0", 24),
    }
    timestep_sql = ", ".join(
        f"double({feature_exprs.get(name, name)})"
        for name in model.scalers["dynamic"].features
    )
    enriched = with_model_input(requests).withColumns(latitude_features())
    return enriched.selectExpr(
        *requests.columns,
        f"transform(inputs, (stated, offset) -> array({timestep_sql})) AS inputs",
    )


def blend_daily_forecasts(forecasts: DataFrame) -> DataFrame:
    """Explode the ``per_horizon`` and ``hybrid`` arrays to one row per day and blend them with climate zone weights.

    The bounds are the blended value plus or minus half the absolute difference between the two predictions.
    """
    daily = forecasts.withColumn(
        "climate_zone", READING_ZONES.name("latitude")
    ).selectExpr(
        "request_id",
        "start_day",
        "climate_zone",
        "posexplode(arrays_zip(per_horizon, hybrid)) AS (offset, day)",
    )
    blend_sql = f"{zone_weight_sql()} * day.per_horizon + (1 - {zone_weight_sql()}) * day.hybrid"
    margin_sql = "abs(day.per_horizon - day.hybrid) / 2"
    return daily.selectExpr(
        "request_id",
        "offset + 1 AS day_index",
        "date_add(start_day, offset) AS forecast_date",
        "climate_zone",
        "day.*",
        f"bround({blend_sql}, 1) AS temperature",
        f"bround({blend_sql} - {margin_sql}, 1) AS lower_bound",
        f"bround({blend_sql} + {margin_sql}, 1) AS upper_bound",
    )


def blended_forecasts(
    requests: DataFrame, horizon_model: HorizonForecaster, hybrid_model: SavedHybrid
) -> DataFrame:
    """Return seven rows per request, with each model's prediction and the blended forecast."""
    horizon_preds = horizon_model.predict(
        with_horizon_input(requests, horizon_model),
        ["request_id", "latitude", "start_day"],
    )
    hybrid_preds = hybrid_model.predict(
        with_model_input(requests), ["request_id"], "request_id"
    )
    hybrid_preds = hybrid_preds.select("request_id", F.col("predicted").alias("hybrid"))
    return blend_daily_forecasts(
        horizon_preds.withColumnRenamed("predicted", "per_horizon").join(
            hybrid_preds, "request_id"
        )
    )


def per_horizon_ensemble_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Generate a forecast for each valid request by blending the saved per-horizon and hybrid models."""
    workspace = Workspace(spark, data_dir, output_dir)
    horizon_model = load_horizon_models(workspace)
    hybrid_model = load_hybrid(workspace)
    requests = load_and_validate_requests(workspace, "country", "scenario", "history")
    return blended_forecasts(
        repartition_if_small(requests, "request_id"), horizon_model, hybrid_model
    )
