"""What-if forecasts from the hybrid model, and backtests against the weather archive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.functions.calendar import parse_strict_date
from skyledger.functions.geo import READING_ZONES, place_labels
from skyledger.operators.joins import range_join
from skyledger.operators.rules import all_in_range
from skyledger.plans.quality.checks import COORDINATE_RANGES
from skyledger.plans.serving.points import load_archive
from skyledger.plans.serving.requests import (
    load_and_validate_requests,
    explode_forecast,
    with_model_input,
)
from skyledger.plans.training.hybrid import SavedHybrid, load_hybrid
from skyledger.sources.archive import (
    ARCHIVE_POINT_KEY,
    rename_archive_coordinates,
    with_archive_point,
)
from skyledger.sources.schemas import TEMPERATURE
from skyledger.sources.scratch import materialize
from skyledger.sources.sizing import repartition_if_small, spread
from skyledger.sources.workspace import Workspace


def scenario_forecasts(requests: DataFrame, model: SavedHybrid) -> DataFrame:
    """Return seven daily forecast rows per request, with the model country, zone and hemisphere."""
    windows = with_model_input(repartition_if_small(requests, "request_id"))
    forecasts = model.predict(
        windows, ["request_id", "latitude", "start_day"], "request_id"
    )
    labels = place_labels("latitude", READING_ZONES)
    return explode_forecast(forecasts.withColumns(labels), "predicted").select(
        "request_id",
        "day_index",
        "forecast_date",
        "day_name",
        "model_country",
        *labels,
        "temperature"
    )


def validate_range_requests(request_log: DataFrame) -> DataFrame:
    """Parse ``first_day`` and ``last_day``, deduplicate requests and flag those with valid coordinates and dates."""
    date_cols = parse_strict_date("start_date").alias("first_day"), parse_strict_date(
        "end_date"
    ).alias("last_day")
    requests = request_log.select(
        "request_id", "country", "latitude", "longitude", *date_cols
    ).distinct()
    is_valid = (
        all_in_range(COORDINATE_RANGES)
        & F.isnotnull("first_day")
        & F.isnotnull("last_day")
    )
    return requests.withColumn("is_valid", F.coalesce(is_valid, F.lit(False)))


def compare_with_archive(
    requests: DataFrame, archive: DataFrame, model: SavedHybrid
) -> DataFrame:
    """Return the actual temperature and first-day forecast for each archived day in each request's date range."""
    actuals = rename_archive_coordinates(archive).withColumnsRenamed(
        {"archive_date": "start_day", TEMPERATURE: "actual"}
    )
    request_days = range_join(
        with_archive_point(requests),
        materialize(actuals.select(*ARCHIVE_POINT_KEY, "start_day", "actual")),
        on=ARCHIVE_POINT_KEY,
        row_key="request_id",
        bounds=("unix_date(first_day)", "unix_date(last_day)"),
        position="unix_date(start_day)",
    )
    windows = with_model_input(spread(request_days, "request_id"))
    return (
        model.predict(windows, ["request_id", "start_day", "actual"], "request_id")
        .selectExpr(
            "request_id",
            "start_day AS archive_date",
            "actual",
            "bround(predicted[0], 1) AS predicted",
        )
        .selectExpr(
            "*",
            "avg(abs(predicted - actual)) OVER (PARTITION BY request_id) AS request_mae",
            "avg(actual) OVER (PARTITION BY request_id) AS request_avg_actual",
        )
    )


def what_if_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Forecast seven days for each valid request, using the weather scenario or history it supplies."""
    workspace = Workspace(spark, data_dir, output_dir)
    model = load_hybrid(workspace)
    return scenario_forecasts(
        load_and_validate_requests(workspace, "country", "scenario", "history"), model
    )


def historical_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backtest the hybrid model against the archive, writing invalid or unmatched requests to a separate table."""
    workspace = Workspace(spark, data_dir, output_dir)
    requests = validate_range_requests(workspace.source("backtest_requests"))
    comparisons = materialize(
        compare_with_archive(
            requests.filter("is_valid"), load_archive(workspace), load_hybrid(workspace)
        )
    )
    unmatched_requests = requests.join(
        comparisons.select("request_id").distinct(), "request_id", "left_anti"
    )
    reasons = unmatched_requests.selectExpr(
        "request_id", "IF(is_valid, 'no_archive_data', 'invalid') AS reason"
    )
    workspace.outputs.write_table("uncompared_requests", reasons)
    return comparisons
