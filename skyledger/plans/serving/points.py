"""Forecasts for arbitrary coordinates, using the best available nearby history."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions import metrics
from skyledger.functions.calendar import day_features_sql, time_features
from skyledger.functions.columns import existing_columns, ordered_list
from skyledger.functions.geo import COUNTRY_ZONES, place_labels
from skyledger.models.forecasters import SequenceForecaster
from skyledger.operators.joins import lookup_join
from skyledger.operators.nearest import ON_SPHERE, POINT, nearest_site
from skyledger.operators.rules import filter_in_range
from skyledger.plans.quality.checks import COORDINATE_RANGES
from skyledger.plans.series.countries import (
    MONTHLY_MEAN_COLUMNS,
    country_climate,
    load_country_climate,
    geo_features,
    climatological_temperature,
)
from skyledger.plans.series.daily import MEASURES, load_complete_days
from skyledger.plans.series.windows import FORECAST_DAYS, MULTIVARIATE_WINDOWS
from skyledger.plans.serving.requests import (
    load_and_validate_requests,
    explode_forecast,
    filter_valid_requests,
)
from skyledger.plans.training.climatology import load_climatology_forest
from skyledger.plans.training.sequences import load_sequence_forecaster
from skyledger.session import run_concurrently
from skyledger.sources.archive import (
    ARCHIVE_POINT_KEY,
    archive_days,
    rename_archive_coordinates,
    with_archive_point,
)
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import repartition_if_small
from skyledger.sources.workspace import Workspace

HISTORY_DAYS = MULTIVARIATE_WINDOWS.input_days

# Fallback values for measures missing from the history.
DEFAULT_DAILY_MEASURES = {
    "temperature_celsius": 20,
    "humidity": 50,
    "pressure_mb": 1013,
    "wind_kph": 10,
    "precip_mm": 0,
    "cloud": 50,
    "uv_index": 5,
}


def with_nearest_country(requests: DataFrame, climate: DataFrame) -> DataFrame:
    """Add the nearest ``country`` by mean coordinates, those coordinates and the ``distance`` in km."""
    sites = climate.selectExpr(
        "country", "latitude AS site_latitude", "longitude AS site_longitude"
    )
    nearest = materialize(nearest_site(requests, sites, ON_SPHERE, tie_break="country"))
    return lookup_join(requests, nearest, POINT, "request_id", "inner")


def collect_daily_sequences(
    requests: DataFrame,
    daily: DataFrame,
    place: Sequence[str],
    offsets: range,
    value_sql: str,
    name: str,
) -> DataFrame:
    """Collect ``value_sql`` at the day ``offsets`` from ``start_day`` into an array per ``place`` and ``start_day``.

    ``daily`` has one row per location and ``obs_date``; missing days produce null elements.
    Request keys are deduplicated so that frequently requested locations are looked up only once.
    """
    key_cols = [*place, "start_day"]
    dates = F.expr(
        f"explode(sequence(date_add(start_day, {offsets[0]}), date_add(start_day, {offsets[-1]})))"
    )
    lookup_keys = requests.select(*key_cols).distinct().withColumn("obs_date", dates)
    joined = lookup_keys.join(
        daily.selectExpr(*place, "obs_date", f"{value_sql} AS _found"),
        [*place, "obs_date"],
        "left",
    )
    return joined.groupBy(*key_cols).agg(ordered_list("_found", "obs_date").alias(name))


def with_actuals(requests: DataFrame, daily: DataFrame) -> DataFrame:
    """Add ``actuals``: the country's observed temperatures on the forecast days, null where missing."""
    actuals = collect_daily_sequences(
        requests, daily, ["country"], range(FORECAST_DAYS), TEMPERATURE, "actuals"
    )
    return lookup_join(
        requests, materialize(actuals), ["country", "start_day"], "request_id"
    )


def with_history(
    requests: DataFrame, climate: DataFrame, daily: DataFrame, archive: DataFrame
) -> DataFrame:
    """Add the nearest ``country`` and a ``history`` of the measures for the 30 days before ``start_day``.

    The history comes from the first source that covers all 30 days, recorded in ``data_source``: the country's
    ``daily`` series, the ``archive`` at the requested point, or defaults with the monthly mean temperature.
    """
    enriched = with_archive_point(with_nearest_country(requests, climate))
    archive = rename_archive_coordinates(archive).withColumnRenamed(
        "archive_date", "obs_date"
    )
    internal_histories, archive_histories = run_concurrently(
        requests.sparkSession,
        partial(_get_complete_histories, enriched, daily, ["country"], "internal"),
        partial(
            _get_complete_histories, enriched, archive, ARCHIVE_POINT_KEY, "archive"
        ),
    )
    enriched = lookup_join(
        enriched,
        climate.select("country", *MONTHLY_MEAN_COLUMNS),
        ["country"],
        "request_id",
    )
    enriched = enriched.withColumn(
        "usual", climatological_temperature("start_day")
    ).drop(*MONTHLY_MEAN_COLUMNS)
    enriched = lookup_join(
        enriched, internal_histories, ["country", "start_day"], "request_id"
    )
    enriched = lookup_join(
        enriched, archive_histories, [*ARCHIVE_POINT_KEY, "start_day"], "request_id"
    )
    default_history_sql = (
        f"array_repeat({_history_struct_sql({TEMPERATURE: 'usual'})}, {HISTORY_DAYS})"
    )
    return enriched.selectExpr(
        *requests.columns,
        "country",
        "nvl2(internal, 'internal', nvl2(archive, 'archive', 'defaults')) AS data_source",
        f"coalesce(internal, archive, {default_history_sql}) AS history",
    )


def _get_complete_histories(
    requests: DataFrame, source: DataFrame, place: Sequence[str], name: str
) -> DataFrame:
    struct_sql = _history_struct_sql(
        {measure: measure for measure in existing_columns(source, MEASURES)}
    )
    histories = collect_daily_sequences(
        requests, source, place, range(-HISTORY_DAYS, 0), struct_sql, name
    )
    return materialize(histories.filter(f"forall({name}, day -> day IS NOT NULL)"))


def _history_struct_sql(column_map: Mapping[str, str]) -> str:
    """Build SQL for a struct of the measures from ``column_map``, using defaults for unmapped or null values."""
    fields = [
        f"coalesce({column_map.get(name, 'NULL')}, {DEFAULT_DAILY_MEASURES[name]}D) AS {name}"
        for name in MEASURES
    ]
    return f"struct({', '.join(fields)})"


def build_point_responses(
    requests: DataFrame, forecaster: SequenceForecaster
) -> DataFrame:
    """Build one nested response per request. Requires the ``history`` and ``actuals`` columns."""
    feature_exprs = {
        **day_features_sql(f"date_sub(start_day, {HISTORY_DAYS} - offset)"),
        **{m: f"day.{m}" for m in MEASURES},
    }
    timestep_sql = ", ".join(
        f"double({feature_exprs.get(name, name)})"
        for name in forecaster.scalers["dynamic"].features
    )
    windows = (
        repartition_if_small(requests, "request_id")
        .withColumns(geo_features("latitude"))
        .withColumn(
            "inputs",
            F.expr(f"transform(history, (day, offset) -> array({timestep_sql}))"),
        )
    )
    labels = place_labels("latitude", COUNTRY_ZONES)
    forecasts = forecaster.predict(
        windows,
        ["request_id", *POINT, "country", "data_source", "start_day", "actuals"],
    )
    return (
        explode_forecast(forecasts.withColumns(labels), "predicted")
        .withColumn("actual", F.expr("actuals[day_index - 1]"))
        .groupBy(
            "request_id",
            F.struct(*POINT, "country", *labels).alias("location"),
            "data_source",
            "start_day",
        )
        .agg(
            F.expr(
                "sort_array(collect_list(struct(forecast_date, day_name, temperature, actual))) AS forecast"
            ),
            F.struct(*metrics.forecast_summary("temperature", "day_index")).alias(
                "summary"
            ),
        )
    )


def load_archive(workspace: Workspace) -> DataFrame:
    """Load the saved daily archive if it is up to date, otherwise compute it from the archive responses."""
    return workspace.saved("archive_days") or archive_days(
        workspace.source("archive_responses")
    )


def nearest_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the nearest known country to each requested point, with the point's climate zone and hemisphere."""
    workspace = Workspace(spark, data_dir)
    points = filter_in_range(
        workspace.source("forecast_requests").select("request_id", *POINT),
        COORDINATE_RANGES,
    ).distinct()
    nearest = with_nearest_country(
        points, country_climate(load_complete_days(workspace))
    )
    return nearest.withColumns(place_labels("latitude", COUNTRY_ZONES)).selectExpr(
        "request_id",
        "country",
        "distance AS distance_km",
        "site_latitude AS country_latitude",
        "site_longitude AS country_longitude",
        "climate_zone",
        "hemisphere",
    )


def forecast_history_cascade(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build a 30-day history per valid request from internal data, falling back to the archive, then defaults."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests = materialize(
        filter_valid_requests(workspace.source("forecast_requests")).select(
            "request_id", *POINT, "start_day"
        )
    )
    daily = materialize(load_complete_days(workspace))
    histories = with_history(
        requests, load_country_climate(workspace, daily), daily, load_archive(workspace)
    )
    return histories.select(
        "*", F.posexplode("history").alias("offset", "day")
    ).selectExpr(
        "request_id",
        f"date_sub(start_day, {HISTORY_DAYS} - offset) AS history_date",
        "country",
        "data_source",
        "day.*",
    )


def point_forecast_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the saved sequence forecaster on each valid request, and save the responses as JSON."""
    workspace = Workspace(spark, data_dir, output_dir)
    forecaster = load_sequence_forecaster(workspace)
    daily = materialize(load_complete_days(workspace))
    histories = with_history(
        load_and_validate_requests(workspace),
        load_country_climate(workspace, daily),
        daily,
        load_archive(workspace),
    )
    responses = materialize(
        build_point_responses(with_actuals(materialize(histories), daily), forecaster)
    )
    workspace.outputs.write_json_lines("point_forecasts", responses)
    return responses.selectExpr(
        "request_id",
        "location.country",
        "data_source",
        "start_day",
        "location.climate_zone",
        "location.hemisphere",
        "forecast.temperature AS temps",
        "forecast.actual AS actuals",
        *[
            f"summary.{name}"
            for name in (
                "actual_days",
                "min_temp",
                "max_temp",
                "avg_temp",
                "trend",
                "mae",
            )
        ],
    )


def climatology_point_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the typical noon temperature for each requested location and day with the saved climatology forest."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests = filter_valid_requests(workspace.source("forecast_requests")).select(
        "request_id", *POINT, "start_day"
    )
    noon_requests = requests.withColumn(
        "noon", F.expr("CAST(start_day AS timestamp_ntz) + INTERVAL 12 HOURS")
    )
    predictions = load_climatology_forest(workspace).predict(
        noon_requests.withColumns(time_features("noon")), "expected_temperature"
    )
    return predictions.select(*requests.columns, "expected_temperature")
