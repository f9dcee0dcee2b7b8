"""Validate forecast requests and build model inputs. Invalid requests are quarantined without failing the batch."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import (
    cyclical_encoding_sql,
    day_name,
    parse_strict_date,
)
from skyledger.functions.columns import double_array, ordered_list
from skyledger.functions.geo import latitude_features
from skyledger.operators.rules import range_violations, violations
from skyledger.plans.preparation.cleaning import build_feature_vectors
from skyledger.plans.quality.checks import COORDINATE_RANGES, WEATHER_RANGES
from skyledger.plans.series.windows import (
    HYBRID_STATIC_FEATURES,
    HYBRID_WEATHER_FEATURES,
    HYBRID_WINDOWS,
)
from skyledger.sources.schemas import SCENARIO_FIELDS, SCENARIO_TYPE
from skyledger.sources.scratch import materialize
from skyledger.sources.tables import read_table
from skyledger.sources.workspace import Workspace

# Defaults for weather features that a request does not specify.
DEFAULT_WEATHER = {
    "humidity": 50,
    "pressure_mb": 1013,
    "wind_kph": 10,
    "cloud": 50,
    "precip_mm": 0,
    "uv_index": 5,
    "visibility_km": 10,
    "gust_kph": 15,
    "wind_degree": 180,
    "air_quality_ozone": 50,
    "air_quality_pm2_5": 15,
}


def validate_requests(requests: DataFrame) -> DataFrame:
    """Add ``start_day`` and any coordinate, date or scenario ``violations``, and deduplicate by ``request_id``."""
    is_date_missing = F.expr("coalesce(start_date, '') = ''")
    start_day = F.when(is_date_missing, F.to_date("received_at")).otherwise(
        parse_strict_date("start_date")
    )
    violation_conditions = {
        **range_violations(COORDINATE_RANGES, required=True),
        "start_date": F.isnull("start_day"),
        **range_violations(WEATHER_RANGES, prefix="scenario."),
    }
    validated = requests.withColumn("start_day", start_day).withColumn(
        "violations", violations(violation_conditions)
    )
    return validated.dropDuplicates(["request_id"])


def filter_valid_requests(requests: DataFrame) -> DataFrame:
    return validate_requests(requests).filter("size(violations) = 0").drop("violations")


def load_and_validate_requests(workspace: Workspace, *extra_cols: str) -> DataFrame:
    """Return valid requests with their coordinates, ``start_day`` and ``extra_cols``, and save the rejected ones."""
    output_cols = ["request_id", "latitude", "longitude", "start_day", *extra_cols]
    validated = materialize(
        validate_requests(workspace.source("forecast_requests")).select(
            *output_cols, "violations"
        )
    )
    workspace.outputs.write_table(
        "rejected_requests", validated.filter("size(violations) > 0")
    )
    return validated.filter("size(violations) = 0").drop("violations")


def with_model_input(requests: DataFrame) -> DataFrame:
    """Add ``input_source`` and the hybrid forecaster's ``inputs`` and ``statics``.

    The input window ends on ``start_day``. A ``scenario`` applies to every day. Otherwise, a short ``history``
    is left-padded and a long one is truncated to its first entries. Both columns are optional.
    """
    num_days = HYBRID_WINDOWS.input_days
    optional_types = {"scenario": SCENARIO_TYPE, "history": f"array<{SCENARIO_TYPE}>"}
    missing_cols = {
        name: F.lit(None).cast(dtype)
        for name, dtype in optional_types.items()
        if name not in requests.columns
    }
    provided_weather_sql = f"coalesce(scenario, get(history, day - {num_days} + least(size(history), {num_days}) - 1))"
    weather_exprs = [
        (
            f"coalesce(stated.{name}, {DEFAULT_WEATHER[name]}D)"
            if name in SCENARIO_FIELDS
            else f"{DEFAULT_WEATHER[name]}D"
        )
        for name in HYBRID_WEATHER_FEATURES
    ]
    month_exprs = cyclical_encoding_sql(
        "month", f"month(date_sub(start_day, {num_days - 1} - offset))", 12
    ).values()
    timesteps_sql = f"transform(sequence(1, {num_days}), day -> {provided_weather_sql})"
    return requests.withColumns({**missing_cols, **latitude_features()}).select(
        *requests.columns,
        F.expr(
            "nvl2(scenario, 'scenario', IF(size(history) > 0, 'history', 'defaults')) AS input_source"
        ),
        F.expr(
            f"transform({timesteps_sql}, (stated, offset) -> array({', '.join([*weather_exprs, *month_exprs])})) AS inputs"
        ),
        double_array(HYBRID_STATIC_FEATURES).alias("statics"),
    )


def build_ensemble_inputs(
    requests: DataFrame, num_days: int = HYBRID_WINDOWS.input_days
) -> DataFrame:
    """Concatenate each request's ensemble feature vectors for ``num_days`` days starting at ``start_day``.

    A ``scenario`` applies to every day. Otherwise, ``history`` fills the first days and defaults fill the rest.
    """
    timesteps = requests.selectExpr(
        "*", f"explode(sequence(0, {num_days - 1})) AS step"
    ).selectExpr(
        "request_id",
        "step",
        "latitude",
        "longitude",
        "CAST(date_add(start_day, step) AS timestamp_ntz) AS last_updated",
        "coalesce(scenario, get(history, step)) AS stated",
    )
    vectors = build_feature_vectors(
        timesteps.select("*", "stated.*"), key=["request_id", "step"]
    )
    return vectors.groupBy("request_id").agg(
        F.flatten(ordered_list("features", "step")).alias("inputs")
    )


def explode_forecast(forecasts: DataFrame, temperatures_col: str) -> DataFrame:
    """Explode forecasts to one row per day.

    Adds ``day_index``, ``forecast_date``, ``day_name`` and ``temperature``, rounded to one decimal place.
    """
    daily = forecasts.select(
        "*", F.posexplode(temperatures_col).alias("_offset", "_exact")
    )
    forecast_date = F.date_add("start_day", "_offset")
    return daily.withColumns(
        {
            "day_index": F.expr("_offset + 1"),
            "forecast_date": forecast_date,
            "day_name": day_name(forecast_date),
            "temperature": F.bround("_exact", 1),
        }
    ).drop(temperatures_col, "_offset", "_exact")


def validate_forecast_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate each forecast request, resolve its start day, and quarantine invalid requests with all columns."""
    workspace = Workspace(spark, data_dir, output_dir)
    validated = validate_requests(workspace.source("forecast_requests"))
    workspace.save("quarantined_requests", validated.filter("size(violations) > 0"))
    return validated.selectExpr(
        "request_id", "start_day", "violations", "size(violations) = 0 AS is_valid"
    )


def request_input_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid request's scenario or partial history to the flattened 14-day model input."""
    prepared = with_model_input(
        filter_valid_requests(read_table(spark, data_dir, "forecast_requests"))
    )
    return prepared.selectExpr(
        "request_id", "input_source", "flatten(inputs) AS inputs", "statics"
    )


def ensemble_input_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each valid request to the ensemble's flattened input of 14 days by 25 features."""
    return build_ensemble_inputs(
        filter_valid_requests(read_table(spark, data_dir, "forecast_requests"))
    )
